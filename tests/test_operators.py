"""Tests that compare the generic operators with native window functions and brute-force results."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    nullifzero,
    spark_partition_id,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.operators import ordered, skew, state_machine
from subtally.operators.components import connected_components
from subtally.operators.intervals import (
    forward_fill_points,
    compute_distinct_interval_totals,
)
from subtally.operators.joins import skew_safe_join, null_safe_join
from subtally.operators.ordered import OrderedGroups
from subtally.operators.sieve import (
    BLOOM_FILTER_WORDS_SETTING,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from subtally.operators.skew import MAX_GROUP_ROWS_SETTING
from subtally.operators.writes import (
    apply_defaults,
    delete_by_key,
    insert_if_absent,
    update_by_key,
)
from subtally.schema import PAYMENTS
from subtally.session import STARTUP_SETTINGS
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    at,
    physical_plan,
    collect_records,
    settings,
    shown,
)


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with a hot key, a large null-key group and mostly tied times."""
    id_col = col("id")
    key = when(id_col < 1500, 0).when(id_col < 2500, id_col % 300)
    return spark.range(3000, numPartitions=6).select(
        id_col,
        *alias_columns(
            key=key,
            time=when(id_col % 50 == 0, id_col % 7).otherwise(3),
            value=F.hash(id_col) % 100,
        ),
    )


@pytest.mark.parametrize(
    ("keys", "max_group_rows", "max_listed"),
    [
        (["key"], 10_000, 1000),
        (["key"], 100, 1000),
        (["key"], 2, 5),
        ([], 10_000, 1000),
    ],
    ids=["whole groups", "sliced groups", "too many to list", "one group"],
)
def test_scans_match_native_window_functions(
    spark, monkeypatch, lopsided, keys, max_group_rows, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    sparse_value = when(col("id") % 400 == 7, col("value"))
    row_filter = col("total") % 5 == 0
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = lopsided.withColumns(
        {
            "total": F.sum("value").over(window),
            "whole": F.sum("value").over(Window.partitionBy(*keys)),
            "peak": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "first": first("id").over(window),
            "latest": last(sparse_value, ignorenulls=True).over(window),
            "before": lag("id").over(window),
        }
    )
    expected_df = expected_df.where(row_filter).withColumn(
        "after", lead("id").over(window)
    )

    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        groups = OrderedGroups.of(lopsided, keys, ["time", "id"])
    scanned = groups.scan(
        total=ordered.RunningSum("value"),
        whole=ordered.GroupSum("value"),
        peak=ordered.PrecedingMax("value"),
        first=ordered.FirstValue("id"),
        latest=ordered.LastNonNull(sparse_value),
        before=ordered.Lag("id"),
    )
    assert_same_rows(
        scanned.where(row_filter).scan(after=ordered.Lead("id")).rows, expected_df
    )


def test_oversized_group_is_split_across_partitions(spark, lopsided):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 100, **no_coalesce_conf}):
        groups = OrderedGroups.of(lopsided, ["key"], ["time", "id"])
        scanned_df = groups.scan(n=ordered.RunningSum(1)).rows
        records = collect_records(scanned_df.withColumn("task", spark_partition_id()))
    partition_ids = [row["task"] for row in records if row["key"] == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_skew_safe_join_lets_aqe_split_hot_key_between_aggregations(spark, lopsided):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    min_ids_df = lopsided.groupBy("key").agg(F.min("id").alias("lowest"))
    with settings(spark, low_threshold_conf):
        result_df = (
            skew_safe_join(lopsided, min_ids_df, "key")
            .groupBy("key")
            .agg(expr("sum(id - lowest)"))
        )
        assert len(result_df.collect()) == 301
        assert "skew=true" in physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_salts_hot_keys_when_aqe_is_disabled(spark, lopsided, how):
    lookup_df = spark.range(0, 300, 2).select(
        *alias_columns(key=col("id").cast("int"), found="id")
    )
    no_aqe_conf = {"spark.sql.adaptive.enabled": False, MAX_GROUP_ROWS_SETTING: 100}
    repartitioned_df = lopsided.repartition(6, "id")
    with settings(spark, {**NO_BROADCASTS, **no_aqe_conf}):
        joined = skew_safe_join(repartitioned_df, lookup_df, "key", how).withColumn(
            "task", spark_partition_id()
        )
        joined = joined.toArrow()
    assert_same_rows(
        joined.drop_columns("task"), null_safe_join(lopsided, lookup_df, ["key"], how)
    )
    hot_key = None if how == "left_anti" else 0
    assert (
        len({row["task"] for row in collect_records(joined) if row["key"] == hot_key})
        > 1
    )


@pytest.mark.parametrize(
    ("partitions", "started_with", "splits"),
    [("2000", {}, True), ("2001", {}, False), ("2001", STARTUP_SETTINGS, True)],
)
def test_aqe_skew_join_requires_startup_settings_above_2000_partitions(
    partitions, started_with, splits
):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": partitions,
    }
    assert (
        skew.is_aqe_skew_join_enabled(SimpleNamespace(conf=conf | started_with))
        == splits
    )


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 20_000), (200, 500), (2**20, 0)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most_strays
):
    table_df = spark.range(20_000).select(nullifzero("id").alias("key"))
    batch_df = table_df.where("key IS NULL OR key % 20 = 0").select(
        col("key").cast("int")
    )
    with settings(spark, {**NO_BROADCASTS, BLOOM_FILTER_WORDS_SETTING: words}):
        candidates, excluded = map(
            shown, split_by_bloom_filter(table_df, batch_df.union(batch_df), "key")
        )
    assert sorted(candidates + excluded) == sorted(shown(table_df))
    assert set(shown(batch_df)) <= set(candidates)
    assert len(candidates) - batch_df.count() <= most_strays


def test_bloom_filter_from_empty_batch_matches_no_rows(spark, lopsided):
    with settings(spark, NO_BROADCASTS):
        assert apply_bloom_filter(
            lopsided, lopsided.where("value > 100"), ["key", "time"]
        ).isEmpty()


def test_interval_totals_match_brute_force_at_every_point(frame):
    rng = random.Random(3)
    intervals = [
        {
            "member": rng.choice([0, 0, rng.randrange(9)]),
            "opens": rng.randrange(20),
            "closes": rng.choice([None, *range(25)]),
            "weight": rng.randrange(-5, 50),
        }
        for _ in range(60)
    ]
    start_col = col("opens")
    end_col = col("closes")
    totals_df = compute_distinct_interval_totals(
        frame(intervals), [], "member", start_col, end_col, w="weight"
    )
    for row in collect_records(forward_fill_points(totals_df, [], 30)):
        point = row["point"]
        started = [interval for interval in intervals if interval["opens"] <= point]
        active = [
            interval
            for interval in started
            if interval["closes"] is None or point < interval["closes"]
        ]
        assert row["intervals"] == len(active)
        assert row["members"] == len({interval["member"] for interval in active})
        assert row["w"] == sum(interval["weight"] for interval in active)


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "hub", "random"])
def test_connected_components_match_naive_union_find(frame, shape):
    rng, nodes = random.Random(5), list(range(300))
    shuffled = rng.sample(nodes, len(nodes))
    edges = {
        "sorted chain": list(zip(nodes, nodes[1:])),
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hub": [(299, node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)] * 2,
    }[shape]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = connected_components(frame([{"a": a, "b": b} for a, b in edges])).collect()
    assert sorted(map(tuple, actual)) == [
        (n, min(components[n])) for n in nodes if min(components[n]) != n
    ]


@pytest.mark.parametrize("block_steps", [4, 1000])
def test_state_machine_matches_sequential_loop(spark, frame, monkeypatch, block_steps):
    monkeypatch.setattr(state_machine, "BLOCK_STEPS", block_steps)
    rng = random.Random(7)
    steps = []
    expected = []
    states = {}
    for step_index in range(600):
        key = rng.choice([0, rng.randrange(60)])
        transitions = {
            state: rng.randrange(6) for state in rng.sample(range(6), rng.randrange(3))
        }
        state_before = states.get(key, key % 6)
        states[key] = transitions.get(state_before, state_before)
        steps.append(
            {
                "key": key,
                "turn": step_index,
                "initial": key % 6,
                "a": [*transitions],
                "b": [*transitions.values()],
            }
        )
        expected.append(f"{step_index} {state_before} {states[key]}")

    steps_df = (
        frame(steps).withColumn("moves", map_from_arrays("a", "b")).repartition(5)
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 50}):
        result_df = state_machine.run_state_machine(steps_df, "key", ["turn"])
    assert (
        shown(result_df.orderBy("turn"), "turn", "state_before", "state_after")
        == expected
    )


def test_apply_defaults_fills_missing_columns_but_not_nulls(spark):
    df = spark.range(2).select(*alias_columns(amount=lit(5), status=lit(None)))
    result_df = apply_defaults(df, PAYMENTS, at("2025-03-01"))
    assert shown(result_df.drop("id")) == ["None None 5 card None 2025-03-01T00:00"] * 2
    assert len(set(shown(result_df, "id"))) == 2


def test_insert_if_absent_keeps_existing_rows_and_deduplicates_new_keys(frame):
    target_df = frame([{"name": "a", "price": 1}])
    incoming_df = frame(
        [{"name": name, "price": price} for name, price in zip("abb", (9, 3, 2))]
    )
    result_df = insert_if_absent(target_df, incoming_df, "name")
    assert sorted(shown(result_df)) == ["a 1", "b 2"]
    assert_same_rows(insert_if_absent(result_df, incoming_df, "name"), result_df)


def test_update_by_key_writes_nulls_and_ignores_unmatched_keys(frame, at_both_sizes):
    target_df = frame([{"id": n, "plan": "old", "seats": n} for n in (1, 2, 3)])
    updates_df = frame(
        [{"id": 1, "plan": "new"}, {"id": 2, "plan": None}, {"id": 9, "plan": "new"}]
    )
    assert sorted(shown(update_by_key(target_df, updates_df, "id"))) == [
        "1 new 1",
        "2 None 2",
        "3 old 3",
    ]


def test_delete_by_key_removes_exactly_the_matching_rows(
    frame, lopsided, at_both_sizes
):
    remaining_df = delete_by_key(
        lopsided, frame([{"key": 0}, {"key": None}, {"key": -1}])
    )
    assert_same_rows(remaining_df, lopsided.where("key > 0"))
