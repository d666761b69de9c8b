"""Tests for the data skew utilities and the physical plans of the core jobs."""

import pytest
from pyspark.sql import functions as F

from outskirts.operators import skew
from outskirts.operators.ordering import RankSelector, with_row_index
from outskirts.plans import grid, items, outliers, outliers_sql
from tests.helpers import assert_matches_sql, make_df, collect_sorted


@pytest.fixture
def lopsided(spark, setting):
    """Disable automatic broadcast joins and return 60,000 rows, a third of which share one hot key."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(60_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_salted_across_shards_with_limited_replication(spark, lopsided):
    right_df = spark.range(60_000).selectExpr("id AS key")
    salted_df, replicated_df, join_keys = skew.HotKeys(lopsided, ["key"]).split(
        lopsided, right_df
    )
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 10_000
    assert replicated_df.count() < 1.25 * 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    right_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (3, "d"), (None, "e")],
        "key int, label string",
    )
    assert collect_sorted(
        skew.salted_join(lopsided, right_df, ["key"], how)
    ) == collect_sorted(lopsided.join(right_df, "key", how))


def test_lookup_is_broadcast_only_within_size_limit(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    for label, is_broadcast in (("short", True), ("long" * 1_000, False)):
        joined_df = skew.lookup_join(
            lopsided, make_df(spark, [(0, label)], "key bigint, label string"), ["key"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 20_000


@pytest.mark.parametrize(
    "job", ["exact_outliers", "neighbor_counts", "radius_pairs", "isolated_events"]
)
def test_jobs_are_exact_with_salted_shuffle_joins(
    spark, table_dirs, monkeypatch, setting, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_FACTOR", 1)
    result_df = getattr(outliers, job)(spark, table_dirs["awkward"])
    assert "_shard" in get_executed_plan(result_df)
    assert_matches_sql(
        result_df.toArrow(), getattr(outliers_sql, job.upper()), table_dirs["awkward"]
    )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_group(spark, limit):
    df = spark.range(9_000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    result_df = skew.top_n_per_group(df, ["key"], [F.desc("id")], limit)
    expected = [
        (key, 9_000 + key - 2 * rank, rank)
        for key in (0, 1)
        for rank in range(1, limit + 1)
    ]
    assert collect_sorted(result_df) == sorted(expected)


def test_row_index_is_global_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1_000).selectExpr("-id * id AS key", "id % 3 AS size")
    indexed_df, total = with_row_index(df, ["key"], "number")
    assert total == 1_000 and [row[2] for row in collect_sorted(indexed_df)] == list(
        range(1_000)
    )
    weighted_df, total = with_row_index(df, ["key"], "start", weight="size")
    _, sizes, offsets = zip(*collect_sorted(weighted_df), strict=True)
    assert total == sum(sizes) and list(offsets) == [
        sum(sizes[:i]) for i in range(1_000)
    ]


def test_rank_selector_handles_full_bigint_range(spark):
    values = sorted(
        [-(2**63), 2**63 - 1, *[5] * 300, *(i**3 for i in range(-200, 500))]
    )
    selector = RankSelector(
        make_df(spark, [(value,) for value in values + [None]], "v bigint"), "v"
    )
    ranks = [1, 2, 201, 204, 503, 504, 900, len(values)]
    assert selector.values_at(ranks) == {rank: values[rank - 1] for rank in ranks}
    with pytest.raises(ValueError, match="ranks must lie"):
        selector.values_at([len(values) + 1])


@pytest.mark.parametrize(
    "job",
    [
        outliers.exact_outliers,
        outliers.radius_pairs,
        grid.approx_outliers,
        items.sticky_frequent_items,
    ],
)
def test_core_plans_use_equi_joins_and_no_python_udfs(spark, table_dirs, job):
    plan = get_executed_plan(job(spark, table_dirs["sample"]))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python", "InPandas")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [(grid.approx_outliers, 1), (outliers.resolve_uncertain_points, 3)],
)
def test_cell_counts_are_computed_once(spark, table_dirs, job, n_scans):
    result_df = job(spark, table_dirs["sample"])
    result_df.collect()
    assert (
        get_executed_plan(result_df).partition("Initial Plan")[0].count("FileScan")
        == n_scans
    )


def test_per_cell_limit_precedes_shuffle_and_range_filter_is_pushed_down(
    spark, table_dirs
):
    plan = get_executed_plan(outliers.exact_outliers(spark, table_dirs["sample"]))
    assert "row_number(), 6, Partial" in plan
    assert "GreaterThanOrEqual(x,-1.0E9)" in plan
