"""Net cost, order-size class, popularity label and promotion flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldbrew.schemas import (
    ERRONEOUS,
    LARGE,
    MEDIUM,
    POPULARITY_PRECEDENCE,
    PROMO_TEMPERATURE_C,
    SMALL,
    TINY,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def real_total_cost(total_cost: Column | str = "total_cost", discount: Column | str = "discount") -> Column:
    """``total_cost - total_cost * discount``; the discount is a fraction and is
    not range-checked, NULL in either input gives NULL.  Written in this form
    rather than ``total*(1-discount)``, which can differ in the last bit."""
    t = _c(total_cost)
    return t - t * _c(discount)


def order_size(items_count: Column | str = "items_count") -> Column:
    """Size class: NULL or <= 0 Erroneous, 1 Tiny, 2-3 Small, 4-10 Medium,
    anything else Large."""
    n = _c(items_count)
    return (
        F.when(n.isNull() | (n <= 0), F.lit(ERRONEOUS))
        .when(n == 1, F.lit(TINY))
        .when(n.between(2, 3), F.lit(SMALL))
        .when(n.between(4, 10), F.lit(MEDIUM))
        .otherwise(F.lit(LARGE))
    )


def most_popular_order_type(counts: dict[str, Column] | None = None) -> Column:
    """The largest class with a count above 0, else Erroneous.

    A precedence rule, not a mode: one Large order beats any number of Tiny.
    ``counts`` maps class label to its count column (default: columns named
    after the labels).
    """
    counts = counts or {c: F.col(c) for c in POPULARITY_PRECEDENCE}
    expr = None
    for label in POPULARITY_PRECEDENCE:
        cond = counts[label] > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ERRONEOUS))


def promo_flag(avg_tmpr_c: Column | str = "avg_tmpr_c", threshold: float = PROMO_TEMPERATURE_C) -> Column:
    """True above the threshold (NaN counts above every number), false
    otherwise, NULL included."""
    return F.coalesce(_c(avg_tmpr_c) > F.lit(float(threshold)), F.lit(False))
