"""Rounding a double to n decimals, half to even, on its exact binary value.

Spark's ``round`` and ``bround`` round the shortest decimal spelling of a
double (``1118.65`` is treated as a tie), while the tracker's figures are
rounded on the exact binary value (``1118.65`` is really
``1118.650000000000090...`` and rounds up). Position data carries two
decimals, so such ties are common and the difference is visible.

The expression below stays in plain double arithmetic, so it runs inside
whole-stage code generation:

* ``p = x * 10^n`` is split into ``p + e == x * 10^n`` exactly with
  Dekker's error-free product (``10^n`` has few bits, so one split of
  ``x`` suffices);
* ``r = p % 1`` and ``t = p - r`` are exact;
* the sign of ``(r -/+ 0.5) + e`` tells whether the exact product lies
  above, below or exactly on the half-way point;
* the chosen integer ``k`` is divided by ``10^n``; IEEE division is
  correctly rounded, so the result is the double nearest to ``k / 10^n``.

Values whose magnitude times ``10^n`` reaches 1e15, NaN and infinities are
returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, Dekker's splitting constant
_LIMIT = 1e15


def round_half_even(x, n: int) -> Column:
    """Round ``x`` to ``n`` decimals, half to even on the exact binary value.

    ``x`` may be a column name, which builds the expression from SQL text in
    one call (much cheaper to plan than composing Column objects).
    """
    if isinstance(x, str):
        return F.expr(round_half_even_sql(f"`{x}`", n))
    c = float(10 ** n)
    p = x * F.lit(c)
    s = x * F.lit(_SPLIT)
    hi = s - (s - x)
    lo = x - hi
    e = (hi * F.lit(c) - p) + lo * F.lit(c)
    r = p % F.lit(1.0)
    t = p - r
    even_t = (t % F.lit(2.0)) == F.lit(0.0)
    d_pos = (r - F.lit(0.5)) + e
    d_neg = (r + F.lit(0.5)) + e
    k_pos = (F.when(d_pos > 0, t + 1.0).when(d_pos < 0, t)
             .otherwise(F.when(even_t, t).otherwise(t + 1.0)))
    k_neg = (F.when(d_neg < 0, t - 1.0).when(d_neg > 0, t)
             .otherwise(F.when(even_t, t).otherwise(t - 1.0)))
    k = F.when(p >= 0, k_pos).otherwise(k_neg)
    passthrough = F.isnan(x) | (F.abs(x) * F.lit(c) >= F.lit(_LIMIT))
    return F.when(passthrough, x).otherwise(k / F.lit(c))


def round_half_even_sql(x: str, n: int) -> str:
    """The same rounding as SQL text, valid in Spark SQL and DuckDB."""
    c = repr(float(10 ** n))
    p = f"(({x}) * {c})"
    s = f"(({x}) * {_SPLIT!r})"
    hi = f"({s} - ({s} - ({x})))"
    lo = f"(({x}) - {hi})"
    e = f"((({hi} * {c}) - {p}) + ({lo} * {c}))"
    r = f"({p} % 1.0)"
    t = f"({p} - {r})"
    d_pos = f"(({r} - 0.5) + {e})"
    d_neg = f"(({r} + 0.5) + {e})"
    even_t = f"(({t} % 2.0) = 0.0)"
    k_pos = (f"(CASE WHEN {d_pos} > 0 THEN {t} + 1.0 WHEN {d_pos} < 0 THEN {t} "
             f"WHEN {even_t} THEN {t} ELSE {t} + 1.0 END)")
    k_neg = (f"(CASE WHEN {d_neg} < 0 THEN {t} - 1.0 WHEN {d_neg} > 0 THEN {t} "
             f"WHEN {even_t} THEN {t} ELSE {t} - 1.0 END)")
    return (f"(CASE WHEN isnan({x}) OR abs({x}) * {c} >= {_LIMIT!r} THEN ({x}) "
            f"WHEN {p} >= 0 THEN {k_pos} / {c} ELSE {k_neg} / {c} END)")


def round_display_decimal(x: Column, n: int) -> Column:
    """Round half away from zero on the decimal spelling (12.35 gives 12.4).

    This is how the dashboards round after a cast to a decimal type.
    """
    return F.round(x.cast("decimal(38,12)"), n).cast("double")
