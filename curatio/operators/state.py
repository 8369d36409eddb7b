"""Latest-state tables: keep one current record per key.

The newest version of a key is chosen with ``max_by`` over an ordering
struct, which Spark aggregates partially before the shuffle, so a key with
very many versions is reduced on the map side. Merging a batch into a stored
state is the same reduction over the state and the batch together: new keys
are inserted, newer versions replace older ones, and re-applying a batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values."""
    values = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in values])


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The state after merging ``batch``: per key, the newest of both."""
    combined = batch if state is None else state.unionByName(batch)
    return latest_by_key(combined, key, order).select(*batch.columns)
