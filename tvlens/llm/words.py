"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy inside tasks.

Words are the runs of characters between ASCII white space. They are found and hashed in the bytes
of many texts at once, without a Python object for each. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

#: Bytes of text taken at once, a bound on a task's memory, which holds some 100 bytes for each; a single longer text is taken whole.
CHUNK_BYTES = 1 << 18
#: What a word is, as a regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE = 5
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def polynomials(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function of starts and ends that gives a polynomial in ``BASE`` of the values of each run; mix before use."""
    size = 1 << max(CHUNK_BYTES.bit_length(), len(data).bit_length())  # the same powers for every chunk
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(data)], out=sums[1:])
    inverse = _powers(pow(BASE, -1, 2**64), size)
    return lambda starts, ends: (sums[ends] - sums[starts]) * inverse[starts]


def run_polynomials(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial in ``BASE`` of the values of each run, as a difference of running sums; mix before use."""
    return polynomials(data)(starts, ends)


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in an array of UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + CHUNK_BYTES, "right")))
        hashes[first:last] = run_polynomials(data[at:ends[last - 1]], starts[first:last] - at, ends[first:last] - at)
        first = last
    return starts, ends, mix64(hashes ^ (ends - starts).astype(np.uint64) * np.uint64(BASE))


def joined(texts: list[str | None], fold: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of texts: their bytes with a line feed after each, and where each text ends. Null is empty.

    ``fold`` puts A-Z in lower case and leaves other letters.
    """
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        held.append(data.lower() if fold else data)
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield _join(held)
            held, size = [], 0
    if held:
        yield _join(held)


def _join(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"\n".join([*held, b""]), np.uint8), np.cumsum([len(h) + 1 for h in held])


def chunks(texts: list[str | None], fold: bool = False) -> Iterator[list[np.ndarray]]:
    """Word hashes of each text, in order, in chunks of texts."""
    for data, text_ends in joined(texts, fold):
        starts, _, hashes = find_words(data)
        yield np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def hash_words(text: str | None) -> np.ndarray:
    """Word hashes of one text."""
    return next(chunks([text]))[0]


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` word hashes; nothing if there are fewer."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:len(hashes) - n + 1 + i]
    return mix64(out)


def shingles(hashes: np.ndarray, n: int = SHINGLE) -> np.ndarray:
    """Hashes of the ``n``-word shingles; a shorter text is one shingle of all its words."""
    return rolling(hashes, min(n, len(hashes))) if len(hashes) else hashes
