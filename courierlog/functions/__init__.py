"""Column-level helpers: predicates, time arithmetic and exact decimal rounding."""

from courierlog.functions.columns import (
    is_blank,
    is_assigned,
    is_named_partner,
    elapsed_seconds,
    elapsed_minutes,
    ratio_half_up,
    months_between_keys,
)

__all__ = [
    "is_blank",
    "is_assigned",
    "is_named_partner",
    "elapsed_seconds",
    "elapsed_minutes",
    "ratio_half_up",
    "months_between_keys",
]
