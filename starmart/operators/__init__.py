"""DataFrame operators used to compose the star schema."""

from starmart.operators.dedup import first_occurrence, keep_first
from starmart.operators.inspect import preview
from starmart.operators.keys import dense_key, small_domain_key
from starmart.operators.series import (
    date_spine,
    fill_forward_backward,
    month_spine,
    running_product,
)

__all__ = [
    "date_spine",
    "dense_key",
    "fill_forward_backward",
    "first_occurrence",
    "keep_first",
    "month_spine",
    "preview",
    "running_product",
    "small_domain_key",
]
