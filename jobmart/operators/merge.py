"""Merges of a batch of deliveries into a stored table, written as Spark joins and windows.

A stored table has no MERGE statement on Parquet, so every merge returns the
*next state* of its target as a DataFrame, which the caller publishes.

Two families live here:

* **Replays** (``replay_*``) apply any number of dated deliveries, oldest first,
  to an optional current state in one pass.  Per key they line up the stored row
  (``_ord = 0``) followed by the delivered rows (``_ord = 1``) ordered by delivery
  date, and read the final state off that sequence.  This is exactly what folding
  the one-day merge over the deliveries produces, but costs one shuffle on the
  key (plus one for the per-delivery reduction) however many days are applied, so a first load, a daily load, a backfill
  and a replay of old days are the same code.
* **Single-step merges** (``insert_new``, ``update_changed``, ``upsert``,
  ``merge_conditional``, ``insert_unless_any``) are the one-delivery merge shapes
  as anti-, semi- and outer joins.  Insert-only loads use ``insert_new`` so that
  only new rows are appended and the stored table is never rewritten.

Keys always match NULL-safely (NULL equals NULL), except in
``insert_unless_any``, whose compatibility semantics use plain equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORD = "_ord"
DAY = "_d"


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def differs(a: Sequence[Column], b: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any pair differs; NULL-safely, or with plain inequality (NULL never differs)."""
    if null_safe:
        parts = [~x.eqNullSafe(y) for x, y in zip(a, b)]
    else:
        parts = [F.coalesce(x != y, F.lit(False)) for x, y in zip(a, b)]
    return reduce(lambda p, q: p | q, parts, F.lit(False))


def _sequence(source: DataFrame, keys: Sequence[str], cols: Sequence[str], date_col: str,
              target: DataFrame | None, target_date: str) -> DataFrame:
    """Stored rows (``_ord`` 0, dated by their stored date) then delivered rows (``_ord`` 1)."""
    sel = [F.col(c) for c in (*keys, *cols)]
    seq = source.select(*sel, F.lit(1).alias(ORD), F.col(date_col).alias(DAY))
    if target is not None:
        seq = target.select(*sel, F.lit(0).alias(ORD), F.col(target_date).alias(DAY)).unionByName(seq)
    return seq


def _greatest_per_day(seq: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keep one row per key and delivery: the greatest by ``cols`` in order, NULL lowest.

    An aggregate (``max`` over a struct) with map-side combine, so a key repeated
    many times within a delivery is reduced inside each task before any shuffle.
    The windows that follow see at most one row per key and delivery.
    """
    return (seq.groupBy(*keys, ORD, DAY).agg(F.max(F.struct(*cols)).alias("_g"))
            .select(*keys, *[F.col("_g")[c].alias(c) for c in cols], ORD, DAY))


def replay_scd1(source: DataFrame, keys: Sequence[str], tracked: Sequence[str], *,
                date_col: str = "delivered_on", target: DataFrame | None = None,
                target_date: str = "ingest_date", out_date: str = "ingest_date") -> DataFrame:
    """Overwrite-on-change merge (update changed rows, insert new ones), replayed.

    A delivered row overwrites the stored one and takes its delivery date when
    any tracked column differs NULL-safely; otherwise the stored row and its date
    stay.  The final row therefore has the latest delivery's values and the date
    of the last change.  Repeated keys within one delivery keep the greatest row.
    """
    seq = _greatest_per_day(_sequence(source, keys, tracked, date_col, target, target_date),
                            keys, tracked)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    first = F.row_number().over(w) == 1
    changed = first | differs([F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked])
    pos = F.struct(ORD, DAY)
    seq = seq.withColumn("_chg", changed)
    return (seq.groupBy(*keys)
            .agg(F.max_by(F.struct(*tracked), pos).alias("_v"),
                 F.max_by(F.col(DAY), F.when(F.col("_chg"), pos)).alias(out_date))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in tracked], out_date))


def replay_scd1_literal(source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                        nullable: str, *, date_col: str = "delivered_on",
                        target: DataFrame | None = None, target_date: str = "ingest_date",
                        out_date: str = "ingest_date") -> DataFrame:
    """Overwrite-on-change with plain inequality, replayed (compatibility mode).

    A stored row is overwritten only when some tracked pair is non-NULL on both
    sides and different, so a change only to or from NULL is missed.  All tracked
    columns but ``nullable`` are assumed never NULL (they are filled first); then
    the stored non-NULL columns always equal the latest delivery's, and the
    nullable one is folded within each run of deliveries that agree on the rest:
    it stays NULL for the whole run if the run starts NULL, and otherwise follows
    the run's non-NULL values.
    """
    fixed = [c for c in tracked if c != nullable]
    seq = _greatest_per_day(_sequence(source, keys, tracked, date_col, target, target_date),
                            keys, tracked)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    first = F.row_number().over(w) == 1
    seq = seq.withColumn(
        "_seg_start", first | differs([F.lag(c).over(w) for c in fixed], [F.col(c) for c in fixed]))
    seq = seq.withColumn("_seg", F.sum(F.col("_seg_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ws = Window.partitionBy(*keys, "_seg").orderBy(ORD, DAY)
    n = F.col(nullable)
    seg_first = F.first(n).over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_nn = F.last(n, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    upto_nn = F.last(n, ignorenulls=True).over(
        ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seq = (seq.withColumn("_seg_first", seg_first)
           .withColumn("_upd", F.col("_seg_start") | (
               F.col("_seg_first").isNotNull() & n.isNotNull() & (prev_nn != n)))
           .withColumn("_stored", F.when(F.col("_seg_first").isNotNull(), upto_nn)))
    pos = F.struct(ORD, DAY)
    state = [F.col("_stored").alias(c) if c == nullable else F.col(c) for c in tracked]
    return (seq.groupBy(*keys)
            .agg(F.max_by(F.struct(*state), pos).alias("_v"),
                 F.max_by(F.col(DAY), F.when(F.col("_upd"), pos)).alias(out_date))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in tracked], out_date))


def replay_touch_only(source: DataFrame, keys: Sequence[str], tracked: Sequence[str], *,
                      date_col: str = "delivered_on", target: DataFrame | None = None,
                      target_date: str = "ingest_date",
                      out_date: str = "ingest_date") -> DataFrame:
    """Merge whose update only moves the date (compatibility mode of the benefit load).

    The first row of a key fixes the tracked values forever; every later
    delivery whose tracked values differ (plain inequality) moves the date to its
    own delivery date.  Repeated keys within one delivery keep the greatest row.
    """
    seq = _greatest_per_day(_sequence(source, keys, tracked, date_col, target, target_date),
                            keys, tracked)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    firsts = [F.first(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
              for c in tracked]
    first = F.row_number().over(w) == 1
    seq = seq.withColumn("_chg", first | differs(firsts, [F.col(c) for c in tracked], False))
    pos = F.struct(ORD, DAY)
    return (seq.groupBy(*keys)
            .agg(F.min_by(F.struct(*tracked), pos).alias("_v"),
                 F.max_by(F.col(DAY), F.when(F.col("_chg"), pos)).alias(out_date))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in tracked], out_date))


def replay_upsert(source: DataFrame, keys: Sequence[str], cols: Sequence[str], *,
                  date_col: str = "delivered_on", target: DataFrame | None = None,
                  target_date: str = "ingest_date", out_date: str = "ingest_date") -> DataFrame:
    """Overwrite every matched key and insert the rest, replayed.

    The final row of a key is its latest delivery's (the greatest row within that
    delivery, NULL lowest) dated by that delivery; a stored key not delivered again
    stays.  A plain aggregate, so hot keys are combined before the shuffle.
    """
    seq = _sequence(source, keys, cols, date_col, target, target_date)
    return (seq.groupBy(*keys).agg(F.max(F.struct(ORD, DAY, *cols)).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in cols],
                    F.col("_v")[DAY].alias(out_date)))


def replay_first(source: DataFrame, keys: Sequence[str], cols: Sequence[str] = (), *,
                 prefer: Sequence[Column] = (), date_col: str = "delivered_on",
                 target: DataFrame | None = None, target_date: str = "ingest_date",
                 out_date: str = "ingest_date") -> DataFrame:
    """Insert-only merge, replayed: a key keeps the row it was first inserted with.

    A stored key never changes.  A new key takes its earliest delivery, and within
    that delivery the row that sorts first by ``prefer`` (ascending sort keys built
    from the row's columns).  A plain aggregate with map-side combine.
    """
    seq = _sequence(source, keys, cols, date_col, target, target_date)
    order = F.struct(F.col(ORD), F.col(DAY), *[p.alias(f"_p{i}") for i, p in enumerate(prefer)])
    if not cols:
        return (seq.groupBy(*keys).agg(F.min(F.struct(ORD, DAY)).alias("_o"))
                .select(*keys, F.col("_o")[DAY].alias(out_date)))
    return (seq.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols, F.col(DAY)), order).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in cols],
                    F.col("_v")[DAY].alias(out_date)))


def replay_versions(source: DataFrame, keys: Sequence[str], tracked: Sequence[str], *,
                    date_col: str = "delivered_on", target: DataFrame | None = None) -> DataFrame:
    """Every version of a key, with ``valid_from`` and ``valid_to`` (NULL for the current one).

    A key's first delivery starts a version, and so does each later one whose tracked values
    differ NULL-safely from the delivery before.  ``target`` is the stored history that newer
    deliveries extend: its closed versions stay as they are.
    """
    current = None if target is None else target.filter("valid_to is null")
    seq = _greatest_per_day(_sequence(source, keys, tracked, date_col, current, "valid_from"), keys, tracked)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    starts = (F.row_number().over(w) == 1) | differs(
        [F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked])
    versions = seq.withColumn("_starts", starts).filter("_starts").select(
        *keys, *tracked, F.col(DAY).alias("valid_from"), F.lead(DAY).over(w).alias("valid_to"))
    return versions if target is None else versions.unionByName(target.filter("valid_to is not null"))


def merge_outcomes(source: DataFrame, keys: Sequence[str], tracked: Sequence[str] = (), *,
                   overwrite: str, date_col: str = "delivered_on",
                   target: DataFrame | None = None, target_date: str = "ingest_date") -> DataFrame:
    """What a replayed merge does with every delivered row, counted per delivery.

    Of the rows that share a key within one delivery one is kept; the others are ``repeated``.
    A kept row is ``inserted`` if its key is not stored yet, else ``updated`` or ``unchanged``:
    ``overwrite`` says whether the merge overwrites a stored row ``"always"``, ``"never"`` or
    when a tracked value is ``"changed"``.  Returns ``date_col``, ``delivered`` and these four.
    """
    if overwrite not in ("always", "never", "changed"):
        raise ValueError(f"overwrite must be always, never or changed, not {overwrite!r}")
    compare = list(tracked) if overwrite == "changed" else []
    seq = _sequence(source, keys, compare, date_col, target, target_date)
    greatest = [F.max(F.struct(*compare)).alias("_g")] if compare else []
    seq = seq.groupBy(*keys, ORD, DAY).agg(F.count(F.lit(1)).alias("_n"), *greatest)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    new = F.row_number().over(w) == 1
    updated = {"always": F.lit(True), "never": F.lit(False)}.get(overwrite)
    if updated is None:
        updated = ~F.lag("_g").over(w).eqNullSafe(F.col("_g"))
    outcome = F.when(new, "inserted").when(updated, "updated").otherwise("unchanged")
    kept = seq.withColumn("_outcome", outcome).filter(F.col(ORD) == 1)
    return kept.groupBy(F.col(DAY).alias(date_col)).agg(
        F.sum("_n").alias("delivered"), F.sum(F.col("_n") - 1).alias("repeated"),
        *[F.count_if(F.col("_outcome") == o).alias(o) for o in ("inserted", "updated", "unchanged")])


# ------------------------------------------------------------ single-step merges

def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not stored yet: what an insert-only merge appends."""
    return source.join(target, null_safe_on(source, target, keys), "left_anti")


def update_changed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], updates: Sequence[str] | None = None,
                   null_safe: bool = True) -> DataFrame:
    """Next state after updating matched rows whose tracked columns differ; inserts nothing.

    ``updates`` are the columns copied from the source on a change (default: the
    tracked ones).  ``source`` must hold one row per key.
    """
    updates = list(updates if updates is not None else tracked)
    t = target.alias("t")
    s = source.withColumn("_present", F.lit(True)).alias("s")
    joined = t.join(s, null_safe_on(t, s, keys), "left")
    chg = F.col("s._present").isNotNull() & differs(
        [F.col(f"t.{c}") for c in tracked], [F.col(f"s.{c}") for c in tracked], null_safe)
    return joined.select(*[
        (F.when(chg, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in updates
         else F.col(f"t.{c}")).alias(c) for c in target.columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite every matched row with the source row and insert the rest."""
    kept = target.join(source, null_safe_on(target, source, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_conditional(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      condition: Sequence[str], updates: Sequence[str]) -> DataFrame:
    """Update ``updates`` of matched rows whose ``condition`` columns differ; insert new rows.

    Stored rows without a source match stay unchanged.  One full outer join.
    """
    t = target.withColumn("_present", F.lit(True)).alias("t")
    s = source.withColumn("_present", F.lit(True)).alias("s")
    joined = t.join(s, null_safe_on(t, s, keys), "full_outer")
    in_t, in_s = F.col("t._present").isNotNull(), F.col("s._present").isNotNull()
    chg = in_t & in_s & differs([F.col(f"t.{c}") for c in condition],
                                [F.col(f"s.{c}") for c in condition])
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c in updates:
            out.append(F.when(~in_t | chg, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def insert_unless_any(target: DataFrame, source: DataFrame,
                      key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Source rows matching no stored row on *any* of the key sets (plain equality).

    A disjunctive anti-join written as one equi anti-join per key set, so no
    nested-loop join is planned.  NULL matches nothing.  Returns the rows to append.
    """
    out = source
    for ks in key_sets:
        out = out.join(target.select(*ks).distinct(), list(ks), "left_anti")
    return out.select(*source.columns)


def change_points(source: DataFrame, keys: Sequence[str], tracked: Sequence[str], *,
                  date_col: str = "delivered_on") -> DataFrame:
    """One row per key and delivery (the greatest row of that delivery) with ``changed``.

    ``changed`` is true when the delivery's tracked values differ NULL-safely from
    the key's previous delivery; a key's first delivery is not a change.
    """
    seq = _greatest_per_day(_sequence(source, keys, tracked, date_col, None, date_col),
                            keys, tracked)
    w = Window.partitionBy(*keys).orderBy(ORD, DAY)
    prev_exists = F.row_number().over(w) > 1
    changed = prev_exists & differs([F.lag(c).over(w) for c in tracked],
                                    [F.col(c) for c in tracked])
    return seq.select(*keys, *tracked, F.col(DAY).alias(date_col), changed.alias("changed"))
