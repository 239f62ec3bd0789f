"""Keyword text expressions.

``fold_keyword`` folds the spellings of one title together: Unicode canonical decomposition
(NFD), combining marks removed, 'đ'/'Đ' to 'd', lower case, every run of white space to one
space, and spaces trimmed. It runs in the JVM: the decomposition is ICU's, which Spark ships
for its collations, called through the built-in ``reflect`` expression.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one or more combining marks (general category M: Mn, Mc, Me).
_MARKS = r"\p{M}+"
# Java regex with Unicode classes: a run of white space (the Unicode White_Space property).
_WHITE_SPACE = r"(?U)\s+"
# The Unicode White_Space characters, for the plain-Python version.
_PY_WHITE_SPACE = re.compile(
    "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfd(c: Column | str) -> Column:
    """Canonical decomposition (NFD) of a string column; null stays null."""
    c = _col(c)
    decomposed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(False)
    )
    return F.when(c.isNotNull(), decomposed)


def fold_keyword(c: Column | str) -> Column:
    """Folded form of a keyword (see the module docstring); null stays null, may be ''."""
    s = F.regexp_replace(nfd(c), _MARKS, "")
    s = F.translate(s, "đĐ", "dd")
    s = F.lower(s)
    s = F.regexp_replace(s, _WHITE_SPACE, " ")
    return F.trim(s)


def trim_spaces(c: Column | str) -> Column:
    """Trim the space character U+0020 (only) at both ends."""
    return F.trim(_col(c))


def fold_text(s: str | None) -> str | None:
    """Plain-Python version of ``fold_keyword`` for one string (used by checks and helpers)."""
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s)
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    s = s.replace("đ", "d").replace("Đ", "d").lower()
    return _PY_WHITE_SPACE.sub(" ", s).strip(" ")
