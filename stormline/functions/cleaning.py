"""Missing-value handling.

The archive marks a missing measurement either as NULL or as NaN.  Spark's
aggregates treat NaN as a number (it poisons ``avg`` and ``max`` and compares
greater than every value), so every job turns NaN into NULL first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_if_nan(c: Column | str) -> Column:
    """The value, or NULL when it is NaN."""
    return F.nanvl(F.col(c) if isinstance(c, str) else c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the given columns that the frame holds."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_nan(c) for c in present})
