"""Case-insensitive literal matching under simple Unicode case folding.

Spark has no case-folding function, so folding is one ``translate`` call whose
mapping is generated from Python's Unicode tables when first used: every code
point whose simple case folding is a different single code point.  Simple
folding maps one code point to one code point, so ``Microſoft`` folds to
``microsoft`` while ``ß`` stays ``ß`` (full folding would turn it into ``ss``).
The translation runs inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_fold_char(ch: str) -> str:
    """Simple case folding of one code point.

    Where full folding yields one code point it equals simple folding; where it
    yields several, simple folding is the single-code-point lower case mapping
    if there is one, else the code point itself.
    """
    folded = ch.casefold()
    if len(folded) == 1:
        return folded
    lowered = ch.lower()
    if len(lowered) == 1:
        return lowered
    return ch


def simple_fold(text: str) -> str:
    return "".join(simple_fold_char(c) for c in text)


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: all code points that fold."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = simple_fold_char(ch)
        if folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def fold_case(col: Column | str) -> Column:
    """Simple Unicode case folding of a string column."""
    src, dst = fold_table()
    return F.translate(F.col(col) if isinstance(col, str) else col, src, dst)


@lru_cache(maxsize=1)
def full_fold_table() -> tuple[str, str, dict[str, str]]:
    """Code points that fold to one other code point, as for ``translate``, and those that fold to several."""
    src, dst, several = [], [], {}
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        folded = ch.casefold()
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            several[ch] = folded
    return "".join(src), "".join(dst), several


def full_fold_case(col: Column | str) -> Column:
    """Full Unicode case folding (``ß`` to ``ss``, ``ſ`` to ``s``).

    The few characters that fold to several are replaced only in texts that
    hold one of them.
    """
    src, dst, several = full_fold_table()
    c = F.translate(F.col(col) if isinstance(col, str) else col, src, dst)
    expanded = c
    for ch, folded in several.items():
        expanded = F.replace(expanded, F.lit(ch), F.lit(folded))
    return F.when(c.rlike("[" + "".join(several) + "]"), expanded).otherwise(c)
