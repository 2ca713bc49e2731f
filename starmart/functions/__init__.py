"""Column-level building blocks shared by the table builders."""

from starmart.functions.calendar import (
    MONTH_NAMES_PL,
    SEASONS_PL,
    month_name,
    quarter_label,
    season_of_month,
)
from starmart.functions.geo import haversine_km
from starmart.functions.money import money, round2
from starmart.functions.text import normal_city, normal_state, normal_zip, strip_accents
from starmart.functions.timing import (
    elapsed_days,
    elapsed_days_floor,
    elapsed_hours,
    elapsed_micros,
    months_between_floor,
)

__all__ = [
    "MONTH_NAMES_PL",
    "SEASONS_PL",
    "elapsed_days",
    "elapsed_days_floor",
    "elapsed_hours",
    "elapsed_micros",
    "haversine_km",
    "money",
    "month_name",
    "months_between_floor",
    "normal_city",
    "normal_state",
    "normal_zip",
    "quarter_label",
    "round2",
    "season_of_month",
    "strip_accents",
]
