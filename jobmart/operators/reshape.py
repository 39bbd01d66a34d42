"""Roll-ups and per-entity windows used to build the usage layer.

All of these are aggregates with partial (map-side) aggregation, so an entity
holding a large share of the rows is combined inside each task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators.tables import stored_once


def sorted_distinct(c: str | Column) -> Column:
    """Aggregate: the distinct non-NULL values as an array sorted by code point."""
    return F.array_sort(F.collect_set(c))


def collect_distinct(df: DataFrame, keys: Sequence[str], col: str,
                     out: str | None = None) -> DataFrame:
    """One row per key with the sorted array of its distinct values."""
    return df.groupBy(*keys).agg(sorted_distinct(col).alias(out or col))


def rollup_list(df: DataFrame, keys: Sequence[str], col: str, sep: str, out: str,
                date_col: str | None = "ingest_date") -> DataFrame:
    """One row per key with its distinct values joined by ``sep`` in code-point order.

    With ``date_col``, the row also carries the latest date among the key's rows.
    """
    aggs = [F.concat_ws(sep, sorted_distinct(col)).alias(out)]
    if date_col:
        aggs.append(F.max(date_col).alias(date_col))
    return df.groupBy(*keys).agg(*aggs)


def partition_max(df: DataFrame, keys: Sequence[str], outputs: Mapping[str, str]) -> DataFrame:
    """Put each entity's maximum of some columns on every one of its rows.

    Computed as a grouped aggregate joined back on the key rather than a window
    over the whole partition.  The aggregate combines map-side.  It is stored before the
    join, because adaptive execution splits the rows of a hot entity only when neither side
    of the join is itself an aggregate.
    """
    maxima = df.groupBy(*keys).agg(*[F.max(src).alias(out) for out, src in outputs.items()])
    return df.join(stored_once(maxima), list(keys), "left")
