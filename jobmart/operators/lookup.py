"""Joins against lookup tables: size-checked broadcast, enrichment, key validation.

Lookup tables (industries, skills) are small and fixed, so joining them by
broadcast avoids shuffling the large side.  A broadcast is only requested after
the lookup's row count has been checked against a bound; beyond the bound the
join is left to the planner (sort-merge, or adaptive execution's own runtime
broadcast when the measured size allows it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup is broadcast.  Lookup rows are a few short
# columns, so this keeps a broadcast well under the default 8 GB hard limit.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_enrich(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                  cols: Sequence[str], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join that adds ``cols`` from the lookup; an unmatched row gets NULLs.

    The lookup must hold one row per key, so the join never duplicates a row.
    """
    on = [on] if isinstance(on, str) else list(on)
    return df.join(bounded_broadcast(lookup.select(*on, *cols), max_rows), on, "left")
