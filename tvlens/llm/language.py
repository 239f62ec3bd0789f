"""Language of texts with a small convolutional network over bytes.

Bytes of lower-cased UTF-8 are embedded, filters of several widths slide over them, the strongest
answer of each filter in a window goes into a softmax over the languages. The network is trained in
numpy on a bounded sample of labelled texts and applied to all fixed-length windows of every text;
a text's probabilities are the mean over its windows, weighted by the letters in them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
#: Labelled texts per language that training looks at, and the characters it takes from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 1200
#: Bytes of letters from which on a window, or a text, tells its language.
LEAST_LETTERS = WINDOW // 8
#: Windows computed at once, a bound on a task's memory.
BLOCK = 1024


@dataclass
class Network:
    """Embedding, one filter bank per width, and the output layer."""

    languages: list[str]
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 8
    dims: int = 6
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, seed: int) -> None:
        """Random weights, the same for the same seed."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"embed": draw(256, self.dims) * 8, "out": draw(len(self.widths) * self.filters, len(self.languages)),
                        "bias": np.zeros(len(self.languages), np.float32)}
        for w in self.widths:
            self.weights |= {f"conv{w}": draw(w * self.dims, self.filters), f"shift{w}": np.zeros(self.filters, np.float32)}

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer of each filter, cut off at 0, and where in the window it was."""
        n, at = len(windows), []
        embedded = self.weights["embed"][windows].reshape(n, -1)
        out = []
        for w in self.widths:
            steps = windows.shape[1] - w + 1
            spans = np.lib.stride_tricks.as_strided(
                embedded, (n, steps, w * self.dims), (embedded.strides[0], self.dims * 4, 4))
            answer = (spans.reshape(-1, w * self.dims) @ self.weights[f"conv{w}"]).reshape(n, steps, self.filters)
            at.append(answer)
            out.append(np.maximum(answer.max(axis=1) + self.weights[f"shift{w}"], 0))
        return np.concatenate(out, axis=1), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        score = self.pooled(windows)[0] @ self.weights["out"] + self.weights["bias"]
        e = np.exp(score - score.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; the maximum passes it on to one place per filter and window."""
        pooled, answers = self.pooled(windows)
        score = pooled @ self.weights["out"] + self.weights["bias"]
        e = np.exp(score - score.max(axis=1, keepdims=True))
        error = e / e.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        grads = {"out": pooled.T @ error, "bias": error.sum(axis=0), "embed": np.zeros_like(self.weights["embed"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(windows))[:, None]
        for i, w in enumerate(self.widths):
            part = back[:, i * self.filters:(i + 1) * self.filters]
            seen = windows[rows[..., None], answers[i].argmax(axis=1)[..., None] + np.arange(w)]
            inputs = self.weights["embed"][seen].reshape(len(windows), self.filters, -1)
            grads[f"conv{w}"] = np.einsum("nfi,nf->if", inputs, part)
            grads[f"shift{w}"] = part.sum(axis=0)
            into = np.einsum("nf,if->nfi", part, self.weights[f"conv{w}"]).reshape(*seen.shape, self.dims)
            np.add.at(grads["embed"], seen, into)
        return grads


def windows_of(text: str) -> np.ndarray:
    """Bytes of a text in rows of ``WINDOW``, the last filled up with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def letters(windows: np.ndarray) -> np.ndarray:
    """Letter bytes in each window: a to z and those of longer UTF-8 sequences."""
    return ((windows >= 97) & (windows <= 122) | (windows >= 128)).sum(axis=1)


def has_letter(text: str) -> bool:
    """Whether any character is a letter in Unicode's sense."""
    return any(map(str.isalpha, text))


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> Network:
    """A network fitted to labelled texts with Adam; the same input gives the same network."""
    network = Network(sorted(set(languages)))
    network.start(seed)
    cut = [windows_of(t) for t in texts]
    windows = np.concatenate([np.empty((0, WINDOW), np.uint8), *cut])
    labels = np.repeat(np.searchsorted(network.languages, languages), [len(c) for c in cut]).astype(int)
    useful = letters(windows) >= LEAST_LETTERS
    windows, labels = windows[useful], labels[useful]
    if len(network.languages) < 2 or not len(windows):
        return network
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    step = 0
    for epoch in range(epochs):
        for chosen in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            step += 1
            for k, g in network.gradients(windows[chosen], labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                network.weights[k] -= np.float32(rate * (1 - epoch / epochs)) * move.astype(np.float32)
    return network


def train_on(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network:
    """Trains on ``text`` and ``lang`` of at most ``sample_texts`` different texts of each language.

    Texts are taken in order of a hash of the text, and of each text a stretch of ``SAMPLE_CHARS``
    characters from a hashed place, so that the driver gets a bounded number of characters.
    """
    place = F.xxhash64("text")
    start = F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    ranked = (labelled.where("text is not null and lang is not null")
              .select("lang", place.alias("place"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).distinct()
              .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy("place", "text"))))
    rows = ranked.where(F.col("rank") <= sample_texts).orderBy("lang", "rank").select("lang", "text").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def judge(network: Network, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
    """Language and probability of each text, over all its windows, and how clear the windows are.

    That is the mean probability of each window's own best language, so a text in several languages
    is as clear as its parts. Null, texts without a letter and any text if no language was learned
    give ``und`` and 0.
    """
    found, scores, clear = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
    known = len(network.languages)
    pending: list[tuple[int, np.ndarray]] = []
    totals, best_of_each = np.zeros((len(texts), known)), np.zeros(len(texts))

    def flush() -> None:
        windows = np.concatenate([w for _, w in pending])
        owner = np.repeat([i for i, _ in pending], [len(w) for _, w in pending])
        weighted = network.probabilities(windows) * (letters(windows) + 1e-3)[:, None]
        np.add.at(totals, owner, weighted)
        np.add.at(best_of_each, owner, weighted.max(axis=1))
        pending.clear()

    held = 0
    spoken = [i for i, t in enumerate(texts) if t is not None and known and has_letter(t)]
    for i in spoken:
        windows = windows_of(texts[i])
        for at in range(0, len(windows), BLOCK):
            pending.append((i, windows[at:at + BLOCK]))
            held += len(pending[-1][1])
            if held >= BLOCK:
                flush()
                held = 0
    if pending:
        flush()
    for i in spoken:
        best = int(totals[i].argmax())
        found[i], scores[i] = network.languages[best], float(min(1.0, totals[i][best] / totals[i].sum()))
        clear[i] = float(min(1.0, best_of_each[i] / totals[i].sum()))
    return found, scores, clear


def predict(network: Network, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and probability of each text as ``judge`` finds them."""
    return judge(network, texts)[:2]


def language_of(text: Column, network: Network) -> Column:
    """Struct of ``lang``, ``score`` and ``clear`` for a text column, as ``judge`` finds them."""

    @F.pandas_udf("struct<lang:string,score:double,clear:double>")
    def named(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang", "score", "clear"), judge(network, texts.tolist()), strict=True)))

    # Otherwise a filter on the result would have the network run twice.
    return named.asNondeterministic()(text)
