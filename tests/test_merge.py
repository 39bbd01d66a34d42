"""Merge operators: replays equal the one-day fold, single-step merge shapes, properties."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmart.operators import merge

SCHEMA = "k bigint, a string, b int, delivered_on date"
DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["x", "y", None]),
              st.sampled_from([0, 1, None]), st.sampled_from(DAYS)),
    min_size=0, max_size=25)


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def fold(spark, rows, step):
    """Apply ``step`` one delivery day at a time, oldest first."""
    state = None
    for day in sorted({r[3] for r in rows}):
        src = spark.createDataFrame([r for r in rows if r[3] == day], SCHEMA)
        state = step(src, state)
        state = spark.createDataFrame(state.collect(), state.schema)
    return state


SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_replay_scd1_equals_daily_fold(spark, rows):
    step = lambda src, tgt: merge.replay_scd1(src, ["k"], ["a", "b"], target=tgt)
    whole = step(spark.createDataFrame(rows, SCHEMA), None)
    daily = fold(spark, rows, step)
    assert collect(whole) == (collect(daily) if daily is not None else [])


@SETTINGS
@given(rows=rows_strategy)
def test_replay_scd1_literal_equals_daily_fold(spark, rows):
    rows = [(k, a if a is not None else "N/A", b, d) for k, a, b, d in rows]
    step = lambda src, tgt: merge.replay_scd1_literal(src, ["k"], ["a", "b"], "b", target=tgt)
    whole = step(spark.createDataFrame(rows, SCHEMA), None)
    daily = fold(spark, rows, step)
    assert collect(whole) == (collect(daily) if daily is not None else [])


@SETTINGS
@given(rows=rows_strategy)
def test_replay_upsert_and_first_equal_daily_fold(spark, rows):
    for step in (lambda s, t: merge.replay_upsert(s, ["k"], ["a", "b"], target=t),
                 lambda s, t: merge.replay_first(s, ["k", "a"], ["b"], target=t,
                                                 prefer=[F.col("b")])):
        whole = step(spark.createDataFrame(rows, SCHEMA), None)
        daily = fold(spark, rows, step)
        assert collect(whole) == (collect(daily) if daily is not None else [])


@SETTINGS
@given(rows=rows_strategy)
def test_replaying_applied_deliveries_changes_nothing(spark, rows):
    src = spark.createDataFrame(rows, SCHEMA)
    once = merge.replay_scd1(src, ["k"], ["a", "b"])
    state = spark.createDataFrame(once.collect(), once.schema)
    twice = merge.replay_scd1(src, ["k"], ["a", "b"], target=state)
    assert collect(twice) == collect(once)


def test_scd1_change_from_null_is_seen_only_in_fixed_mode(spark):
    rows = [(1, "x", None, DAYS[0]), (1, "x", 3, DAYS[1])]
    src = spark.createDataFrame(rows, SCHEMA)
    assert collect(merge.replay_scd1(src, ["k"], ["a", "b"])) == [(1, "x", 3, DAYS[1])]
    assert collect(merge.replay_scd1_literal(src, ["k"], ["a", "b"], "b")) == [
        (1, "x", None, DAYS[0])]


def test_repeated_key_in_one_delivery_keeps_greatest_row(spark):
    rows = [(1, "x", 1, DAYS[0]), (1, "y", None, DAYS[0]), (1, "y", 0, DAYS[0])]
    src = spark.createDataFrame(rows, SCHEMA)
    assert collect(merge.replay_scd1(src, ["k"], ["a", "b"])) == [(1, "y", 0, DAYS[0])]
    assert collect(merge.replay_upsert(src, ["k"], ["a", "b"])) == [(1, "y", 0, DAYS[0])]


def test_null_keys_match_each_other(spark):
    rows = [(None, "x", 1, DAYS[0]), (None, "x", 1, DAYS[1])]
    src = spark.createDataFrame(rows, SCHEMA)
    assert collect(merge.replay_first(src, ["k"], ["a"])) == [(None, "x", DAYS[0])]


def test_single_step_merges(spark):
    tgt = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (None, "z", 3)], "k bigint, a string, b int")
    src = spark.createDataFrame([(1, "x", 9), (2, "q", 2), (4, "w", 4), (None, "z", 3)],
                                "k bigint, a string, b int")
    assert collect(merge.insert_new(tgt, src, ["k"])) == [(4, "w", 4)]
    assert collect(merge.update_changed(tgt, src, ["k"], ["a"])) == [
        (1, "x", 1), (2, "q", 2), (None, "z", 3)]
    assert collect(merge.upsert(tgt, src, ["k"])) == collect(src)
    assert collect(merge.merge_conditional(tgt, src, ["k"], ["a"], ["b"])) == [
        (1, "x", 1), (2, "y", 2), (4, "w", 4), (None, "z", 3)]
    # Any-key-set anti-join with plain equality: a NULL key matches nothing.
    got = merge.insert_unless_any(tgt, src, [["k", "a"], ["b"]])
    assert collect(got) == [(4, "w", 4)]


def test_change_points_first_delivery_is_not_a_change(spark):
    rows = [(1, "x", 1, DAYS[0]), (1, "x", 1, DAYS[1]), (1, "y", 1, DAYS[2])]
    got = collect(merge.change_points(spark.createDataFrame(rows, SCHEMA), ["k"], ["a", "b"]))
    assert [r[-1] for r in sorted(got, key=lambda r: r[3])] == [False, False, True]
