"""Left equi-joins along a snowflake.

No join is forced to broadcast: Spark does so by the sizes that it measures as
the query runs, and splits skewed keys of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join keeping every left row; the right key column is dropped.

    Null keys match nothing; a key matching several right rows repeats the
    left row.
    """
    return left.join(right, left[left_key] == right[right_key], "left").drop(right[right_key])
