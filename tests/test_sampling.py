"""Verify the guarantees of the item log sampling and summary jobs against exact counts computed in Python."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from outskirts.operators import sampling
from outskirts.operators.frequent import frequent_items, with_item_rank
from outskirts.operators.summaries import DailySummaries
from outskirts.params import Frequency
from outskirts.plans import items as jobs
from tests.helpers import (
    connect_duckdb,
    make_df,
    is_within_sampling_error,
    collect_sorted,
)

PHI, EPSILON, DELTA = 0.015, 0.005, 0.01

JOBS = [
    jobs.reservoir_sample,
    jobs.reservoir_frequent_items,
    jobs.sticky_counts,
    jobs.sticky_frequent_items,
    jobs.label_estimates,
    jobs.frequent_items_report,
    jobs.sticky_epsilon_sweep,
    jobs.approx_distinct_items,
    jobs.merge_reservoirs,
    jobs.merge_item_summaries,
]


class InMemoryItemLog:
    """In-memory copy of the item log, excluding null items."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.rows = (
            connect_duckdb(data_dir)
            .sql(
                """SELECT seq, item, endpoint, make_timestamp(epoch_us(received_at))::date
               FROM item_log WHERE item IS NOT NULL ORDER BY seq"""
            )
            .fetchall()
        )
        self.n = len(self.rows)
        self.counts = Counter(row[1] for row in self.rows)

    def with_share(self, min_support: float) -> set[str]:
        return {
            item for item, count in self.counts.items() if count >= min_support * self.n
        }

    def expected_tracked(self, epsilon: float = EPSILON) -> float:
        rate = Frequency(PHI, epsilon, DELTA).admission_rate(self.n)
        return sum(1 - (1 - rate) ** count for count in self.counts.values())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def log(request, table_dirs):
    return InMemoryItemLog(table_dirs[request.param])


@pytest.fixture(scope="module")
def results(spark, log):
    """Run every job on the log and return the sorted result rows, keyed by job."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(lambda job: collect_sorted(job(spark, log.data_dir)), JOBS),
                strict=True,
            )
        )


def assert_uniform(sampled_seqs: set[int], rows: list[tuple], sample_size: int):
    """Assert that the sample has the expected size and proportions by item, endpoint and sequence decile."""
    assert len(sampled_seqs) == min(sample_size, len(rows))
    for key_fn in (
        lambda _, row: row[1],
        lambda _, row: row[2],
        lambda i, _: 10 * i // len(rows),
    ):
        population_counts = Counter(key_fn(i, row) for i, row in enumerate(rows))
        sample_counts = Counter(
            key_fn(i, row) for i, row in enumerate(rows) if row[0] in sampled_seqs
        )
        assert all(
            is_within_sampling_error(
                sample_counts[key], count * len(sampled_seqs) / len(rows)
            )
            for key, count in population_counts.items()
        )


def test_derived_parameters():
    params = Frequency(0.07, 0.03, 0.1)
    assert params.reservoir_size == 15
    assert params.admission_rate(1_000) == pytest.approx(0.16539, abs=1e-5)
    assert params.admission_rate(100) == 1


def test_threshold_is_inclusive_in_double_precision_and_items_sort_numerically(spark):
    counts = {"10": 8, "x": 8, "7": 8, "07": 8, "-3": 8, "9" * 19: 53, "2": 7}
    items_df = make_df(
        spark, [(item,) for item in Counter(counts).elements()], "item string"
    )
    # In double precision, 0.07 * 100 is slightly above 7, while 0.08 * 100 is exactly 8.
    for phi in (0.07, 0.08):
        ranked = collect_sorted(
            with_item_rank(frequent_items(items_df, phi)), "place", "item"
        )
        assert [item for _, item in ranked] == ["-3", "07", "7", "10", "9" * 19, "x"]


def test_reservoir_is_uniform(results, log):
    sample = results[jobs.reservoir_sample]
    assert set(sample) <= {row[:2] for row in log.rows}
    assert_uniform({seq for seq, _ in sample}, log.rows, 1_000)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(50_000).selectExpr("id AS seq")
    sample = collect_sorted(sampling.uniform_sample(df, 20))
    assert collect_sorted(sampling.merge_samples(df.repartition(5), 20)) == sample
    assert collect_sorted(sampling.uniform_sample(df, 20, seed=1)) != sample


def test_reservoir_estimate(results, log):
    actual = results[jobs.reservoir_frequent_items]
    assert sum(row[1] for row in actual) == min(67, log.n)
    assert sorted(row[3] for row in actual) == list(range(1, len(actual) + 1))
    for item, n_sampled, is_frequent, _ in actual:
        assert is_frequent == (log.counts[item] >= PHI * log.n)
        assert n_sampled <= log.counts[item] and is_within_sampling_error(
            n_sampled, 67 * log.counts[item] / log.n
        )


def test_sticky_counts_are_exact_after_admission(results, log):
    actual = results[jobs.sticky_counts]
    admission_seqs = {item: seq for item, seq, _ in actual}
    assert {(seq, item) for item, seq in admission_seqs.items()} <= {
        row[:2] for row in log.rows
    }
    expected_counts = Counter(
        item for seq, item, *_ in log.rows if seq >= admission_seqs.get(item, seq + 1)
    )
    assert {item: count for item, _, count in actual} == expected_counts
    assert all(
        undercount <= 2 * EPSILON * log.n
        for undercount in (log.counts - expected_counts).values()
    )
    assert is_within_sampling_error(len(actual), log.expected_tracked())


def test_sticky_estimate(results, log):
    actual = results[jobs.sticky_frequent_items]
    assert (
        log.with_share(PHI)
        <= {row[0] for row in actual}
        <= log.with_share(PHI - EPSILON)
    )
    for item, est_count, n_occurrences, is_frequent, _ in actual:
        assert (
            n_occurrences - 2 * EPSILON * log.n
            <= est_count
            <= n_occurrences
            == log.counts[item]
        )
        assert is_frequent == (n_occurrences >= PHI * log.n)


def test_report_aggregates_labeled_estimates(results, log):
    frequent = log.with_share(PHI)
    labeled = results[jobs.label_estimates]
    assert all(is_frequent == (item in frequent) for _, item, is_frequent in labeled)
    exact, reservoir, sticky = results[jobs.frequent_items_report]
    assert exact == ("exact", len(log.counts), len(frequent), 0, 0)
    assert reservoir[1] == 67 and is_within_sampling_error(
        sticky[1], log.expected_tracked()
    )
    for method, _, *metrics in (reservoir, sticky):
        reported = {item for name, item, _ in labeled if name == method}
        assert metrics == [
            len(reported),
            len(reported - frequent),
            len(frequent - reported),
        ]


def test_epsilon_sweep(results, log):
    actual = results[jobs.sticky_epsilon_sweep]
    assert [row[0] for row in actual] == [1, 2, 5, 10]
    for permille, n_tracked, n_reported, n_false_positives, n_frequent in actual:
        assert is_within_sampling_error(
            n_tracked, log.expected_tracked(permille / 1000)
        )
        assert n_reported <= len(log.with_share(PHI - permille / 1000))
        assert n_reported - n_false_positives == n_frequent == len(log.with_share(PHI))


def test_distinct_estimates(results, log):
    items_by_scope = defaultdict(list, {("all", ""): [row[1] for row in log.rows]})
    for _, item, endpoint, _ in log.rows:
        items_by_scope["endpoint", endpoint].append(item)
    actual = results[jobs.approx_distinct_items]
    assert [row[:3] for row in actual] == sorted(
        (*scope, len(items)) for scope, items in items_by_scope.items()
    )
    for *scope, _, estimate in actual:
        n_distinct = len(set(items_by_scope[tuple(scope)]))
        assert abs(estimate - n_distinct) <= max(3, 0.05 * n_distinct)


def test_merged_reservoirs(results, log):
    actual = results[jobs.merge_reservoirs]
    assert_uniform(
        {seq for seq, _, _, in_merged in actual if in_merged}, log.rows, 1_000
    )
    for endpoint in {row[2] for row in log.rows}:
        endpoint_rows = [row for row in log.rows if row[2] == endpoint]
        assert_uniform(
            {row[0] for row in actual if row[1] == endpoint}, endpoint_rows, 1_000
        )


def test_weekly_frequent_items_from_daily_summaries(results, log):
    actual = results[jobs.merge_item_summaries]
    dates = {row[3] for row in log.rows}
    assert {row[0] for row in actual} == dates
    for end_date in dates:
        week_counts = Counter(
            row[1]
            for row in log.rows
            if end_date - timedelta(days=6) <= row[3] <= end_date
        )
        reported = {
            item: (estimate, n_week)
            for day, item, estimate, n_week in actual
            if day == end_date
        }
        n_week = week_counts.total()
        assert {
            item for item, count in week_counts.items() if count >= PHI * n_week
        } <= set(reported)
        for item, (estimate, reported_total) in reported.items():
            assert (
                reported_total == n_week
                and week_counts[item] >= (PHI - EPSILON) * n_week
            )
            assert abs(estimate - week_counts[item]) <= EPSILON * n_week


def test_reloading_date_replaces_its_summary(spark, tmp_path):
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    summaries = DailySummaries(spark, str(tmp_path), epsilon=0.1)
    summaries.load(
        make_df(
            spark, [(day1, "a")] * 30 + [(day2, "b")] * 5, "log_date date, item string"
        )
    )
    summaries.load(
        make_df(
            spark, [(day2, str(i)) for i in range(50)], "log_date date, item string"
        )
    )
    assert collect_sorted(
        summaries.table.read().selectExpr("log_date", "size(counts)")
    ) == [(day1, 1), (day2, 0)]
    weekly_df = summaries.trailing_frequent_items(0.2, n_days=7)
    assert collect_sorted(weekly_df, "log_date", "item", "est_count", "n_period") == [
        (day1, "a", 30, 30),
        (day2, "a", 30, 80),
    ]
