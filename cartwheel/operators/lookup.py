"""Key lookups against large stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def present_values(values: DataFrame, column: str, stored: DataFrame, stored_column: str,
                   name: str = "value", in_range: bool = False) -> DataFrame:
    """Distinct non-null values of ``values[column]`` that occur in ``stored[stored_column]``.

    With ``in_range`` the scan of the stored table is limited to the smallest and largest value
    asked for, which costs one aggregation over ``values``.  Incoming keys are mostly recent, so
    Parquet's statistics then skip the row groups of older keys.  Either way the two sets of values
    are joined, whatever their size, and adaptive execution broadcasts a side that it measures small.
    """
    wanted = values.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    have = stored.select(F.col(stored_column).alias(name)).where(F.col(name).isNotNull())
    if in_range:
        lowest, highest = wanted.agg(F.min(name), F.max(name)).first()
        if lowest is None:
            return wanted.limit(0)
        have = have.where(F.col(name).between(lowest, highest))
    # The stored side is not de-duplicated (that would shuffle the whole key column); the
    # small join result is instead.
    return wanted.join(have, name, "inner").distinct()
