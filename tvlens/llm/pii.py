"""Personal data in text: patterns propose spans, checksums confirm them, context words score them.

E-mail addresses, IP addresses, payment cards and international phone numbers count as found once
their own check holds (parts of an address in range, the Luhn digit, the number of digits). Three
kinds more look like ordinary text and need more: account numbers (IBAN) must have the length
of their country and the right remainder modulo 97; social security numbers, and secrets such as access tokens (long
strings that mix letters and digits as if drawn at random), are kept only if words near them speak of one. Texts are searched whole, in time proportional to their length.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind skips the inside of a run of digits, where no match can start that its first digit lacks.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")
SSN = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
#: Where a string goes on with another kind of character: small letter, capital or digit.
CHANGE = re.compile(r"[a-z][^a-z]|[A-Z][^A-Z]|[0-9][^0-9]")

#: Length of account numbers by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30,
}
#: Words that make a kind likelier if they stand near a span.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "server", "host", "login"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "pay"),
    "phone": ("phone", "tel", "call", "mobile", "fax"), "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social security", "tax id"),
    "secret": ("token", "key", "api_?key", "secret", "password", "passwd", "credential", "bearer"),
}
#: Score of a confirmed span, what context adds, and the least score of the kinds beyond the base ones.
PRIOR = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "secret": 0.3}
CONTEXT_BONUS, CONTEXT_CHARS, LEAST_SCORE = 0.2, 50, 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without blanks has the remainder 1 that its check digits give it."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of addresses, leftmost first, found from their @ signs."""
    out, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            after = domain.end()
            out.append((start, after))
        at = text.find("@", max(at + 1, after))
    return out


def accounts(text: str) -> list[tuple[int, int]]:
    """Spans of account numbers; the search goes on where a number ends, or one character after a start that has none."""
    out, m = [], IBAN.search(text)
    while m:
        at = m.start() + 1
        # The pattern may run on into the next word or number; the country tells where the number ends.
        marks = [i for i, c in enumerate(m[0]) if c != " "][:IBAN_LENGTHS.get(m[0][:2], 0)]
        if marks and len(marks) == IBAN_LENGTHS[m[0][:2]] and mod97("".join(m[0][i] for i in marks)):
            at = m.start() + marks[-1] + 1
            out.append((m.start(), at))
        m = IBAN.search(text, at)
    return out


def looks_random(text: str) -> bool:
    """Whether letters and digits mix as often as in a drawn string; words, dates and paths do so rarely."""
    return 5 * len(CHANGE.findall(text)) >= len(text) and any(map(str.isdigit, text)) and any(map(str.isalpha, text))


def _candidates(text: str):
    yield from (("email", s, e) for s, e in emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    yield from (("iban", s, e) for s, e in accounts(text))
    for m in SSN.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0][0] != "9" and m[0][4:6] != "00" and m[0][-4:] != "0000":
            yield "ssn", *m.span()
    for m in SECRET.finditer(text):
        if looks_random(m[0]):
            yield "secret", *m.span()


def find(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans as (kind, start, end, score), by kind and then start; code points, end exclusive; null has none."""
    out = []
    for kind, start, end in _candidates(text or ""):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
        found = any(re.search(rf"\b{word}", near) for word in CONTEXT[kind])
        score = round(PRIOR[kind] + CONTEXT_BONUS * found, 2)
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            out.append((kind, start, end, score))
    return out


def redact(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by the kind of its first, like ``[EMAIL]``."""
    pieces, at = [], 0
    for kind, start, end, _ in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


def personal_data(text: Column) -> Column:
    """Array of the spans in a text column; empty for null and for texts without personal data."""
    names = ("kind", "start", "end", "score")

    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(names, s, strict=True)) for s in find(t)])

    return F.pandas_udf(found, SPANS)(F.coalesce(text, F.lit("")))


def without_personal_data(text: Column) -> Column:
    """A text column with personal data replaced by its kind; null stays null.

    All kinds hold a digit or an @ sign, so only texts with one are searched, and only changed texts come back.
    """

    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (new := redact(t)) == t else new, na_action="ignore")

    return F.coalesce(F.pandas_udf(redacted, "string")(F.when(F.regexp_like(text, F.lit("[0-9@]")), text)), text)
