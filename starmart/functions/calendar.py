"""Calendar labels for the date dimension.

The default label set is Polish with northern-hemisphere seasons. Callers may pass other labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polish month names for months 1..12.
MONTH_NAMES_PL = (
    "Styczeń", "Luty", "Marzec", "Kwiecień", "Maj", "Czerwiec",
    "Lipiec", "Sierpień", "Wrzesień", "Październik", "Listopad", "Grudzień",
)

# Polish season names: spring (months 3-5), summer (6-8), autumn (9-11), winter (the rest).
SEASONS_PL = ("Wiosna", "Lato", "Jesień", "Zima")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_name(month: Column | str, labels: Sequence[str] = MONTH_NAMES_PL) -> Column:
    """Name of a month number 1..12, taken from ``labels``."""
    if len(labels) != 12:
        raise ValueError("month labels need exactly 12 entries")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _c(month).cast("int"))


def quarter_label(quarter: Column | str, prefix: str = "Q") -> Column:
    """``Q`` followed by the quarter digit."""
    return F.concat(F.lit(prefix), _c(quarter).cast("string"))


def season_of_month(month: Column | str, labels: Sequence[str] = SEASONS_PL) -> Column:
    """Season of a month number: months 3-5, 6-8, 9-11 and the rest map to ``labels[0..3]``."""
    if len(labels) != 4:
        raise ValueError("season labels need exactly 4 entries")
    m = _c(month)
    return (
        F.when(m.isin(3, 4, 5), F.lit(labels[0]))
        .when(m.isin(6, 7, 8), F.lit(labels[1]))
        .when(m.isin(9, 10, 11), F.lit(labels[2]))
        .otherwise(F.lit(labels[3]))
    )
