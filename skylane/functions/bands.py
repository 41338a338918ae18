"""Dashboard colour bands: label a value by inclusive lower bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, steps) -> Column:
    """``steps`` is ascending ``((None, base_label), (bound, label), ...)``.

    A null value gets a null band.
    """
    expr = None
    for bound, label in reversed(steps[1:]):
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    base = F.lit(steps[0][1])
    out = base if expr is None else expr.otherwise(base)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out)


def band_rank(value: Column, steps) -> Column:
    """Index of the band (0 for the lowest), null for a null value."""
    expr = None
    for i, (bound, _) in reversed(list(enumerate(steps))[1:]):
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    out = F.lit(0) if expr is None else expr.otherwise(F.lit(0))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(out)
