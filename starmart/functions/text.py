"""Normal forms for zip, city and state text, used by the normalised location match.

The exact lookups never normalise; these are only for recovering matches that spelling breaks.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and their base letters.

    Built by rule: every code point whose canonical
    decomposition (NFD) is one base character followed only by combining marks.
    """
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        d = unicodedata.normalize("NFD", ch)
        if len(d) > 1 and all(unicodedata.combining(x) for x in d[1:]):
            src.append(ch)
            dst.append(d[0])
    return "".join(src), "".join(dst)


def strip_accents(col: Column | str) -> Column:
    """Canonical decomposition with combining marks dropped, evaluated in the JVM.

    Precomposed letters are mapped to their base letter with ``translate``; marks that arrive already
    decomposed are removed by the ``\\p{M}`` pattern.
    """
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_c(col), src, dst), r"\p{M}+", "")


def normal_zip(col: Column | str, width: int = 5) -> Column:
    """Trim blanks and left-pad with ``0`` to ``width`` characters (longer values are kept whole)."""
    z = F.trim(_c(col))
    return F.when(F.length(z) >= width, z).otherwise(F.lpad(z, width, "0"))


def normal_city(col: Column | str) -> Column:
    """Trim, make inner blank runs one space, lower-case and strip accents.

    ``'São  Paulo '`` becomes ``'sao paulo'``.
    """
    c = F.lower(F.regexp_replace(F.trim(_c(col)), " +", " "))
    return strip_accents(c)


def normal_state(col: Column | str) -> Column:
    """Trim and upper-case."""
    return F.upper(F.trim(_c(col)))
