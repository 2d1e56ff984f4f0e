"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of one sales series.
SERIES = ["item_id", "store_id"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_zero(c: str | Column) -> Column:
    """max(0, x) that keeps NULL as NULL (and turns NaN into NULL).

    Spark's ``greatest`` skips NULL arguments, so ``greatest(0, NULL)`` is 0;
    the guard keeps a missing value missing instead.
    """
    c = col(c)
    return F.when(c.isNotNull() & ~F.isnan(c), F.greatest(F.lit(0.0), c.cast("double")))


def seeded_order_key(seed: int, c: str | Column) -> Column:
    """Hex md5 of the seed's decimal text followed by the value: a repeatable shuffle key."""
    return F.md5(F.concat(F.lit(str(seed)), col(c).cast("string")))


def _hex_unit(hex_digits: Column) -> Column:
    """Map 8 hex digits to a number in (0, 1)."""
    as_int = F.conv(hex_digits, 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(float(16**8))


def hashed_standard_normal(seed: int, *cols: str | Column) -> Column:
    """A standard normal draw fixed by the key columns (Box-Muller on an md5).

    Unlike a sequential random generator, the draw of a row depends only on its
    key, so it is the same whatever the partitioning or row order.
    """
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), *[col(c).cast("string") for c in cols]))
    u1 = _hex_unit(F.substring(key, 1, 8))
    u2 = _hex_unit(F.substring(key, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def error_metrics(actual: str = "actual_sales", predicted: str = "predicted_sales") -> list[Column]:
    """n, rmse, mae and mape over the pairs where both sides are present.

    mape is 100 * mean(|a - p| / |a|) over pairs with a != 0; every metric is
    NULL when no pair qualifies.  The ``when`` guards also keep ANSI mode from
    raising on a division by zero.
    """
    a, p = F.col(actual), F.col(predicted)
    pair = a.isNotNull() & p.isNotNull()
    err = F.when(pair, a - p)
    return [
        F.count(err).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(pair & (a != 0), F.abs(err) / F.abs(a)))).alias("mape"),
    ]


def rmse_expr(actual: str = "actual_sales", predicted: str = "predicted_sales") -> Column:
    a, p = F.col(actual), F.col(predicted)
    err = F.when(a.isNotNull() & p.isNotNull(), a - p)
    return F.sqrt(F.avg(err * err))

