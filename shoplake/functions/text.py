"""Loose text comparison: edge white space, case and accents.

Accents are removed in two steps that both stay inside Spark's code-generated expressions:
combining marks (text stored in decomposed form) are deleted with a regular expression, and
precomposed letters are mapped to their base letter with ``translate``.  The translate table is
derived from the Unicode decomposition rule at import time, not written out by hand.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge white space in the Unicode sense: spaces, tabs, newlines, no-break spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"
_COMBINING = r"\p{M}+"


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters whose canonical decomposition is one base letter plus marks."""
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and all(unicodedata.category(m).startswith("M") for m in nfd[1:]):
            base = nfd[0]
            if not unicodedata.category(base).startswith("M"):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def fold_text(s: str | None) -> str | None:
    """Python form of :func:`fold_key`, used for literals such as enum labels."""
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s.strip())
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    return s.lower()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_ws(c: str | Column) -> Column:
    """Make every inner run of white space one space."""
    return F.regexp_replace(_col(c), _INNER_WS, " ")


def strip_accents(c: str | Column) -> Column:
    src, dst = _accent_table()
    return F.translate(F.regexp_replace(_col(c), _COMBINING, ""), src, dst)


def fold_key(c: str | Column, collapse: bool = False) -> Column:
    """Comparison key: trimmed, optionally inner white space collapsed, accents removed,
    lower-cased.  NULL stays NULL."""
    t = trim_ws(c)
    if collapse:
        t = collapse_ws(t)
    return F.lower(strip_accents(t))


def canonical_label(c: str | Column, labels: tuple[str, ...] | list[str]) -> Column:
    """The label the value equals ignoring edge white space, case and accents; else NULL."""
    key = fold_key(c)
    out = None
    for label in labels:
        cond = key == F.lit(fold_text(label))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))
