"""Test streaming jobs across multiple micro-batches, including recovery from a mid-batch crash."""

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outskirts.operators import sampling
from outskirts.operators.estimates import MethodComparison
from outskirts.operators.tiles import region_id
from outskirts.params import Frequency
from outskirts.plans import streams, streams_sql
from outskirts.sources.streams import LineSource, read_folder_stream, read_text_stream
from outskirts.sources.tables import load_centers, load_items, load_points
from outskirts.streaming import lines, points, samples
from outskirts.streaming.text_logs import TextLogsJob
from outskirts.streaming.timed_outliers import DailyOutliersJob, RecentOutliersJob
from outskirts.streaming.windowed_items import WindowFrequentItemsJob
from tests import awkward_tables, brute_force
from tests.awkward_tables import HOUR, START
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    make_df,
    is_within_sampling_error,
    collect_sorted,
)

TABLES = awkward_tables.build_tables()
BATCHES = {row[0]: row[2] or [] for row in TABLES["item_batches"]}
LINES = [line for payload in BATCHES.values() for line in payload if line is not None]
FIRST_LINES = LINES[:-7]
FREQUENCY = Frequency(0.05, 0.03, 0.1)


class MicroBatchFiles:
    """Split a table's rows into Parquet files and stream one file per micro-batch."""

    def __init__(self, spark, tmp_path):
        self._spark = spark
        self.folder = tmp_path / "arrivals"
        self.folder.mkdir()
        self._n_files = 0
        self.job_folder = str(tmp_path / "job")

    def deliver(self, table_name, rows=None, n_files=3):
        """Write rows to new files in the source directory and return a stream that reads it."""
        rows = TABLES[table_name] if rows is None else rows
        for start, end in pairwise(
            len(rows) * file_index // n_files for file_index in range(n_files + 1)
        ):
            path = self.folder / f"{self._n_files}.parquet"
            pq.write_table(make_arrow_table(rows[start:end], table_name), path)
            self._n_files += 1
            os.utime(path, (1e9 + self._n_files,) * 2)
        return read_folder_stream(
            self._spark, str(self.folder), table_name, max_files=1
        )

    def run_with_crash(self, job_class, table_name, crash_on, job_args):
        """Crash just before the second batch is written to the table ``crash_on``, then resume in a new job."""
        stream = self.deliver(table_name)
        failing_job, resumed_job = (
            job_class(self._spark, self.job_folder, *job_args) for _ in range(2)
        )
        crash_before_version(getattr(failing_job, crash_on), 1)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            failing_job.catch_up(stream)
        resumed_job.catch_up(stream)
        return resumed_job


def crash_before_version(table, crash_version):
    def inject_failure(write):
        def wrapper(df, version, **options):
            if version == crash_version:
                raise OSError("simulated crash")
            write(df, version, **options)

        return wrapper

    table.append, table.replace, table.upsert = map(
        inject_failure, (table.append, table.replace, table.upsert)
    )


@pytest.fixture
def arrivals(spark, tmp_path):
    return MicroBatchFiles(spark, tmp_path)


@pytest.fixture(scope="module")
def data_dir(table_dirs):
    return table_dirs["awkward"]


@pytest.fixture(scope="module")
def resumed(spark, data_dir, tmp_path_factory):
    """Crash and restart each job type in a thread pool, yielding futures keyed by job class."""
    scenarios = {
        lines.IngestLinesJob: ("item_batches", "lines", ()),
        lines.ItemCountsJob: ("item_batches", "counts", ()),
        lines.FrequentLinesJob: (
            "item_batches",
            "lines",
            (len(FIRST_LINES), FREQUENCY),
        ),
        samples.ReservoirJob: ("item_log", "sample", (50,)),
        samples.StickyJob: ("item_log", "tracked", (0.02,)),
        samples.HeavyHittersJob: ("item_log", "frequent", (0.012, 0.01)),
        WindowFrequentItemsJob: ("item_log", "closed", (0.015,)),
        points.GridOutliersJob: ("point_feed", "flagged", (10, 5)),
        points.ScorePointsJob: (
            "point_feed",
            "flagged",
            (load_points(spark, data_dir), 10, 5),
        ),
        points.CenterRadiusJob: (
            "point_feed",
            "daily",
            (load_centers(spark, data_dir, "medium"),),
        ),
        DailyOutliersJob: ("point_feed", "pending", (10, 5)),
        RecentOutliersJob: ("point_feed", "pending", (10, 5)),
        points.KCenterJob: ("point_feed", "candidates", (8,)),
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job_class: pool.submit(
                MicroBatchFiles(spark, tmp_path_factory.mktemp("job")).run_with_crash,
                job_class,
                *scenario,
            )
            for job_class, scenario in scenarios.items()
        }
        pool.shutdown(cancel_futures=True)


def test_ingests_each_line_exactly_once(resumed, data_dir):
    job = resumed[lines.IngestLinesJob].result()
    assert_matches_sql(
        job.lines.read().toArrow(), streams_sql.READ_ITEM_STREAM, data_dir
    )


def test_reingesting_folder_adds_only_new_batches(spark, arrivals):
    for rows in (
        [(1, START, ["a", None, " b"])],
        [(1, START, ["a", None, " b"]), (2, START, [""])],
    ):
        arrivals.deliver("item_batches", rows, n_files=1)
        ingested_df = streams.ingest_lines(
            spark, LineSource(str(arrivals.folder)), output_dir=arrivals.job_folder
        )
    assert collect_sorted(ingested_df, "batch_id", "line_no", "item") == [
        (1, 1, "a"),
        (1, 2, " b"),
        (2, 1, ""),
    ]


def test_counts_ignore_redelivered_batches(resumed):
    job = resumed[lines.ItemCountsJob].result()
    assert dict(collect_sorted(job.counts.read())) == Counter(LINES)


def test_streaming_method_comparison_matches_batch_on_first_lines(spark, resumed):
    job = resumed[lines.FrequentLinesJob].result()
    assert collect_sorted(job.lines.read()) == list(enumerate(FIRST_LINES))
    batch_comparison = MethodComparison.of_table(
        make_df(spark, enumerate(FIRST_LINES), "seq bigint, item string"), FREQUENCY
    )
    assert collect_sorted(job.comparison().labeled_items()) == collect_sorted(
        batch_comparison.labeled_items()
    )


def test_first_lines_fails_on_short_stream_and_resumes_to_limit(spark, arrivals):
    job = lines.FirstLinesJob(spark, arrivals.job_folder, 4)
    started_queries = []

    def start_and_record_query(stream, **trigger):
        started_queries.append(lines.FirstLinesJob.start(job, stream, **trigger))
        return started_queries[-1]

    job.start = start_and_record_query
    with pytest.raises(lines.StreamEndedError, match="after 2 of 4 lines"):
        job.run(
            arrivals.deliver("item_batches", [(1, START, ["a", None, "b"])], n_files=1)
        )
    later_batches = [
        (3, START, ["d", "e"]),
        (1, START, ["a", None, "b"]),
        (2, START, ["c"]),
    ]
    job.run(
        arrivals.deliver("item_batches", later_batches, n_files=1), idle_seconds=600
    )
    assert collect_sorted(job.lines.read()) == list(enumerate("abcd"))
    assert len(started_queries) == 2 and not any(
        query.isActive for query in started_queries
    )
    with pytest.raises(ValueError, match="holds the state of FirstLinesJob,n=4"):
        lines.FirstLinesJob(spark, arrivals.job_folder, 3).run(
            arrivals.deliver("item_batches", [], n_files=1)
        )


def test_first_lines_does_not_read_payloads_beyond_limit(spark, arrivals):
    interleaved_batches = [
        (1, START, ["a"]),
        (3, START, ["c", "d"]),
        (2, START, ["b"]),
        (1, START, ["a"]),
    ]
    arrivals.deliver("item_batches", interleaved_batches, n_files=2)
    arrivals.deliver("item_batches", [(4, START, ["e"]), (5, START, ["f"])], n_files=2)
    # These files deliberately use the wrong payload type, so reading their payloads would fail.
    for batch_id in range(10, 30):
        invalid_table = make_arrow_table(
            [(batch_id, START, [0.5])],
            "batch_id bigint, batch_time timestamp, payload array<double>",
        )
        pq.write_table(invalid_table, arrivals.folder / f"later {batch_id}.parquet")
    job = lines.FirstLinesJob(spark, arrivals.job_folder, 3)
    job.run(read_folder_stream(spark, str(arrivals.folder), "item_batches"))
    assert collect_sorted(job.lines.read()) == list(enumerate("abc"))


def test_first_lines_supports_stream_without_file_metadata(spark, arrivals):
    stream = arrivals.deliver(
        "item_batches", [(1, START, ["a"]), (2, START, ["b", "c"])], n_files=2
    )
    job = lines.FirstLinesJob(spark, arrivals.job_folder, 2)
    job.run(stream.union(stream))
    assert collect_sorted(job.lines.read()) == list(enumerate("ab"))


def test_first_lines_rejects_out_of_order_batches(spark, arrivals):
    stream = arrivals.deliver(
        "item_batches",
        [(2, START, ["c", "d"]), (2, START, ["c", "d"]), (1, START, ["a", "b"])],
    )
    with pytest.raises(StreamingQueryException, match="batch 1 arrived after batch 2"):
        lines.FirstLinesJob(spark, arrivals.job_folder, 3).run(stream)


def test_sticky_sampling_rejects_out_of_order_rows(spark, arrivals):
    stream = arrivals.deliver(
        "item_log", [(seq, "a", "here", START, START) for seq in (7, 5)], n_files=2
    )
    with pytest.raises(StreamingQueryException, match="seq 5 arrived after seq 7"):
        samples.StickyJob(spark, arrivals.job_folder, 0.5).catch_up(stream)


@pytest.mark.parametrize(("max_files", "crash_on"), [(1, "counts"), (3, "totals")])
def test_text_logs_job_reports_frequent_items_after_each_file(
    spark, arrivals, max_files, crash_on
):
    logs = [
        ["a"] * 5 + ["", " a"],
        [],
        ["b", "", ""],
        ["c", "d"] * 4,
        ["a", "é"],
        ["a"] * 9 + ["b"],
    ]
    expected_frequent = []
    expected_lines = []
    counts = Counter()
    for file_index, items in enumerate(logs):
        path = arrivals.folder / f"log {file_index}.txt"
        path.write_text("".join(f"{item}\n" for item in items), encoding="utf-8")
        os.utime(path, (1e9 + file_index,) * 2)
        counts.update(items)
        expected_lines += [(path.name, *line) for line in enumerate(items, start=1)]
        frequent = [
            entry
            for entry in counts.items()
            if items and entry[1] >= 0.28 * counts.total()
        ]
        expected_frequent += [
            (path.name, *entry, counts.total(), len(counts))
            for entry in sorted(frequent)
        ]

    stream = read_text_stream(spark, str(arrivals.folder), max_files)
    failing_job, job = (TextLogsJob(spark, arrivals.job_folder, 0.28) for _ in range(2))
    crash_before_version(getattr(failing_job, crash_on), 2 if max_files == 1 else 1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.catch_up(stream)
    job.catch_up(stream)
    assert (collect_sorted(job.frequent.read()), collect_sorted(job.lines.read())) == (
        expected_frequent,
        expected_lines,
    )

    (arrivals.folder / "log 3b.txt").write_text("late\n")
    with pytest.raises(
        StreamingQueryException, match="log 3b.txt arrived after log 5.txt"
    ):
        job.catch_up(stream)


def test_line_jobs_support_text_file_source(spark, arrivals, monkeypatch):
    monkeypatch.setattr("outskirts.sources.streams.LINES_PER_BATCH", 3)
    source = LineSource(str(arrivals.folder), text=True)
    input_lines = list("abacadae") + ["", " a"]
    first_lines_job = lines.FirstLinesJob(spark, f"{arrivals.job_folder}/first", 9)
    for file_name, file_lines in (
        ("2.log", input_lines[4:7]),
        ("1.log", input_lines[:4]),
    ):
        (arrivals.folder / file_name).write_text(
            "".join(f"{line}\n" for line in file_lines)
        )
    with pytest.raises(lines.StreamEndedError, match="after 7 of 9 lines"):
        first_lines_job.run(source.open(spark))
    (arrivals.folder / "3.log").write_text(
        "".join(f"{line}\n" for line in input_lines[7:])
    )
    first_lines_job.run(source.open(spark))
    assert collect_sorted(first_lines_job.lines.read()) == list(
        enumerate(input_lines[:9])
    )

    assert [
        row[2]
        for row in collect_sorted(
            streams.ingest_lines(spark, source), "batch_id", "line_no", "item"
        )
    ] == input_lines
    counts_job = lines.ItemCountsJob(spark, f"{arrivals.job_folder}/counts")
    counts_job.catch_up(source.open(spark))
    assert dict(collect_sorted(counts_job.counts.read())) == Counter(input_lines)


def test_socket_like_stream_preserves_line_order_until_idle_timeout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("outskirts.sources.streams.LINES_PER_BATCH", 4)
    input_lines = [str(i * 7 % 11) for i in range(10)] + [""]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_text(
        "".join(f"{line}\n" for line in input_lines)
    )
    fake_socket_stream = spark.readStream.text(str(tmp_path / "in"))
    assert (
        fake_socket_stream.dtypes
        == LineSource(host="never.contacted.invalid", port=1).open(spark).dtypes
    )
    job = lines.FirstLinesJob(spark, str(tmp_path / "job"), 99)
    with pytest.raises(lines.StreamEndedError, match="after 11 of 99 lines"):
        job.run(fake_socket_stream, idle_seconds=2)
    assert collect_sorted(job.lines.read()) == list(enumerate(input_lines))


def test_frequent_items_report_on_sample_stream(spark, table_dirs):
    counts = Counter(
        item
        for _, item in connect_duckdb(table_dirs["sample"])
        .sql(streams_sql.STREAM_FIRST_N)
        .fetchall()
    )
    n = counts.total()
    frequent = {item for item, count in counts.items() if count >= 0.015 * n}
    report = collect_sorted(streams.stream_frequent_items(spark, table_dirs["sample"]))
    items_by_method = {
        method: {row[1] for row in report if row[0] == method}
        for method in ("exact", "reservoir", "sticky")
    }
    size_by_method = {row[0]: row[4] for row in report}
    assert all(row[3] == (row[1] in frequent) for row in report)
    assert items_by_method["exact"] == frequent <= items_by_method["sticky"]
    assert all(counts[item] >= 0.01 * n for item in items_by_method["sticky"])
    assert len(items_by_method["reservoir"]) <= size_by_method["reservoir"] == 67
    assert (
        size_by_method["exact"] == len(counts)
        and size_by_method["sticky"] <= 1.2 * 1_761
    )


def test_summary_includes_all_methods_and_matches_reported_items(
    spark, table_dirs, tmp_path
):
    counts = Counter(
        dict(
            connect_duckdb(table_dirs["sample"])
            .sql(streams_sql.STREAM_ITEM_COUNTS)
            .fetchall()
        )
    )
    summary = collect_sorted(
        streams.stream_method_summary(
            spark, table_dirs["sample"], output_dir=str(tmp_path)
        )
    )
    reported = collect_sorted(spark.read.parquet(f"{tmp_path}/reported"))
    assert [row[:3] for row in summary] == [
        (permille, method, counts.total())
        for permille in (15, 200)
        for method in ("exact", "reservoir", "sticky")
    ]
    for permille, method, n, size, n_reported, n_false_positives in summary:
        frequency = Frequency(permille / 1000, 0.005, 0.01)
        frequent = {
            item for item, count in counts.items() if count >= frequency.phi * n
        }
        items = {row[2] for row in reported if row[:2] == (permille, method)}
        assert (n_reported, n_false_positives) == (len(items), len(items - frequent))
        if method == "sticky":
            expected_size = sum(
                1 - (1 - frequency.admission_rate(n)) ** count
                for count in counts.values()
            )
            assert frequent <= items and is_within_sampling_error(size, expected_size)
        else:
            assert (
                size
                == {"exact": len(counts), "reservoir": frequency.reservoir_size}[method]
            )
    assert summary[0][4] > 0 == summary[0][5] == summary[3][4]
    with pytest.raises(ValueError, match="n must be a positive integer"):
        streams.stream_method_summary(spark, table_dirs["empty"])


def test_streaming_summary_plans_on_full_table(spark, data_dir):
    items_df = load_items(spark, data_dir)
    counts = Counter(row[1] for row in TABLES["item_log"] if row[1] is not None)
    sample = collect_sorted(streams.stream_reservoir_sample(spark, data_dir))
    assert len(sample) == 1_000 and sample == collect_sorted(
        sampling.uniform_sample(items_df, 1_000), "seq", "item"
    )

    sticky_df = sampling.build_sticky_table(
        items_df, FREQUENCY.admission_rate(counts.total())
    ).drop("n_occurrences")
    assert collect_sorted(
        streams.stream_sticky_counts(spark, data_dir, frequency=FREQUENCY)
    ) == collect_sorted(sticky_df)

    heavy_hitters = {
        row[0]
        for row in collect_sorted(
            streams.stream_frequent_unknown_length(spark, data_dir)
        )
    }
    required, allowed = (
        {item for item in counts if counts[item] >= phi * counts.total()}
        for phi in (0.015, 0.01)
    )
    assert set() < required <= heavy_hitters <= allowed

    valid_points = list(
        {
            row[:3]
            for row in TABLES["point_feed"]
            if row[1:3] not in awkward_tables.INVALID_POSITIONS
        }
    )
    centers = collect_sorted(streams.stream_kcenter(spark, data_dir))
    assert len(centers) == 32 and centers[0][3] == len(valid_points)
    covering_radius = brute_force.radius(valid_points, [row[:3] for row in centers])
    assert (
        covering_radius
        <= centers[0][4]
        <= 4 * brute_force.farthest_first_traversal(valid_points, 32)[-1][2]
    )


def test_streaming_reservoir_sample_matches_batch(spark, resumed, data_dir):
    job = resumed[samples.ReservoirJob].result()
    expected_df = sampling.uniform_sample(load_items(spark, data_dir), 50)
    assert collect_sorted(job.sample.read()) == collect_sorted(
        expected_df, "seq", "item"
    )


def test_streaming_sticky_table_matches_batch(spark, resumed, data_dir):
    job = resumed[samples.StickyJob].result()
    expected_df = sampling.build_sticky_table(load_items(spark, data_dir), 0.02).drop(
        "n_occurrences"
    )
    assert collect_sorted(job.tracked.read()) == collect_sorted(expected_df)


def test_heavy_hitters_include_early_and_late_items(resumed):
    job = resumed[samples.HeavyHittersJob].result()
    counts = Counter(row[1] for row in TABLES["item_log"] if row[1] is not None)
    n = counts.total()
    heavy_hitters = collect_sorted(job.frequent.read())
    assert (
        {"10", "2"}
        <= {item for item, count in counts.items() if count >= 0.012 * n}
        <= {row[0] for row in heavy_hitters}
    )
    for item, estimate, n_total in heavy_hitters:
        assert (
            n_total == n
            and counts[item] >= 0.002 * n
            and 0 <= counts[item] - estimate <= 0.01 * n
        )
    assert job.counters.read().count() <= 200


def test_heavy_hitters_error_bound_holds_when_counter_capacity_is_exceeded(
    spark, tmp_path
):
    job = samples.HeavyHittersJob(spark, str(tmp_path), phi=0.3, epsilon=0.25)
    for version in range(3):
        items = ["steady"] * 5 + [f"{version}-{i}" for i in range(11)]
        job.absorb(make_df(spark, enumerate(items), "seq bigint, item string"), version)
        assert job.counters.read().count() <= 16
    [(item, estimate, n_total)] = collect_sorted(job.frequent.read())
    assert (item, n_total) == ("steady", 48) and 15 - 0.25 * 48 <= estimate < 15


def test_each_window_is_written_exactly_once(resumed, data_dir):
    job = resumed[WindowFrequentItemsJob].result()
    assert_matches_sql(
        job.result().toArrow(), streams_sql.STREAM_WINDOW_FREQUENT_ITEMS, data_dir
    )
    assert not job.closed.read().isEmpty() and not job.still_open.read().isEmpty()
    expected_quarantined = [
        row[:1]
        for row in TABLES["item_log"]
        if row[3] is None or not row[3] <= row[4] <= row[3] + HOUR
    ]
    assert collect_sorted(job.set_aside.read(), "seq") == expected_quarantined


def test_window_job_quarantines_late_rows_when_started_directly(spark, arrivals):
    job = WindowFrequentItemsJob(spark, arrivals.job_folder, 0.5)
    rows = [(1, "a", "here", START, START), (2, "b", "here", START, START + 2 * HOUR)]
    job.start(
        arrivals.deliver("item_log", rows, n_files=1), availableNow=True
    ).awaitTermination()
    assert collect_sorted(job.set_aside.read(), "seq", "reason") == [(2, "late")]


def test_overlapping_windows_do_not_duplicate_pending_rows(spark, arrivals):
    job = WindowFrequentItemsJob(spark, arrivals.job_folder, 0.5)
    rows = [(seq, str(max(seq, 49)), "here", START, START) for seq in range(100)]
    job.catch_up(arrivals.deliver("item_log", rows, n_files=1))
    assert (
        collect_sorted(job.result(), "item", "n_occurrences", "n_window")
        == [("49", 50, 100)] * 4
    )
    assert not Path(job.checkpoint, "state").exists()
    assert job.pending.read().count() == 51

    later_time = START + 26 * HOUR
    job.catch_up(
        arrivals.deliver(
            "item_log", [(100, "new", "here", later_time, later_time)], n_files=1
        )
    )
    assert (
        collect_sorted(job.closed.read(), "item", "n_occurrences", "n_window")
        == [("49", 50, 100)] * 4
    )
    assert collect_sorted(job.pending.read(), "item") == [("new",)]


def test_crash_after_windows_close_does_not_double_count(spark, arrivals):
    rng = random.Random(3)
    hour_pairs = [
        (hour - rng.randint(0, 1), hour)
        for hour in [*range(30), *[29] * 15, *range(29, 44)]
        for _ in range(3)
    ]
    items = rng.choices(["7", "07", "", "8"], k=len(hour_pairs))
    epoch = START.replace(year=1970, month=1, day=1)
    rows = [
        (seq, items[seq], "here", *(epoch + hour * HOUR for hour in pair))
        for seq, pair in enumerate(hour_pairs)
    ]
    stream = arrivals.deliver("item_log", rows, n_files=4)
    failing_job, job = (
        WindowFrequentItemsJob(spark, arrivals.job_folder, 0.3, 10, 4) for _ in range(2)
    )
    crash_before_version(failing_job.pending, 1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.catch_up(stream)
    job.catch_up(stream)

    expected = []
    for start in range(-8, 44, 4):
        counts = Counter(
            item
            for item, (event_hour, _) in zip(items, hour_pairs, strict=True)
            if start <= event_hour < start + 10
        )
        window_start, total = (epoch + start * HOUR).replace(
            tzinfo=None
        ), counts.total()
        expected += [
            (window_start, item, count, total)
            for item, count in counts.items()
            if count >= 0.3 * total
        ]
    assert collect_sorted(job.result()) == sorted(expected)


def bytes_read(spark):
    """Return the total bytes this process has read through Hadoop's local file system."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def test_spatially_local_batch_scans_small_fraction_of_stored_cells(spark, tmp_path):
    job = points.GridOutliersJob(spark, str(tmp_path), 10, 5)
    select_exprs = [
        "id DIV 64 AS i",
        "pmod(xxhash64(id), 512) + id % 64 * 512 AS j",
        "id AS size",
    ]
    cells_df = spark.range(2_000_000).selectExpr(*select_exprs)
    job.cells.replace(
        cells_df.withColumn("region", region_id(["i", "j"], job.REGION_WIDTH_BITS)), 0
    )
    stored_bytes = sum(
        path.stat().st_size for path in Path(job.cells.path).rglob("*.parquet")
    )
    bytes_read_before = bytes_read(spark)
    job.absorb(make_df(spark, [(1, -500.0, -500.0, START, START)], "point_feed"), 1)
    assert 0 < bytes_read(spark) - bytes_read_before < stored_bytes / 4
    assert collect_sorted(job.flagged.read(), "status") == [("sure",)]


def test_deduplication_uses_rocksdb_state_store(resumed):
    job = resumed[points.KCenterJob].result()
    assert (
        "RocksDBStateStoreProvider" in Path(job.checkpoint, "offsets", "0").read_text()
    )


def test_cells_that_become_dense_are_removed_from_flagged_table(resumed, data_dir):
    job = resumed[points.GridOutliersJob].result()
    assert_matches_sql(
        job.flagged.read().toArrow(), streams_sql.STREAM_GRID_OUTLIERS, data_dir
    )
    assert set(collect_sorted(job.flagged.read(as_of=0), "i", "j")) - set(
        collect_sorted(job.flagged.read(), "i", "j")
    )


def test_each_feed_point_is_scored_exactly_once(resumed, data_dir):
    job = resumed[points.ScorePointsJob].result()
    assert_matches_sql(
        job.flagged.read().toArrow(), streams_sql.STREAM_SCORE_POINTS, data_dir
    )
    assert job.quarantine.read().count() == len(awkward_tables.INVALID_POSITIONS)


def test_late_rows_update_past_daily_aggregates(resumed, data_dir):
    job = resumed[points.CenterRadiusJob].result()
    assert_matches_sql(
        job.daily.read().toArrow(), streams_sql.STREAM_CENTER_RADIUS, data_dir
    )


def test_watermark_bounds_deduplication_state(spark, arrivals):
    job = points.CenterRadiusJob(
        spark, arrivals.job_folder, make_df(spark, [(1, "a", 0.0, 0.0)], "center_sets")
    )
    old_row = (1, 3.0, 4.0, START, START)
    new_row = (2, 0.0, 1.0, START, START + 9 * HOUR)
    for rows in ([old_row, new_row], [old_row, new_row]):
        job.catch_up(
            arrivals.deliver("point_feed", rows, n_files=1).withWatermark(
                "received_at", "1 hour"
            )
        )
    assert collect_sorted(job.daily.read(), "n_points", "radius") == [(2, 5)]
    assert collect_sorted(
        spark.read.format("statestore").load(job.checkpoint).select("key.feed_id")
    ) == [(2,)]


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (DailyOutliersJob, streams_sql.STREAM_WINDOW_OUTLIERS),
        (RecentOutliersJob, streams_sql.STREAM_RECENT_OUTLIERS),
    ],
    ids=["daily", "recent"],
)
def test_timed_outliers_remain_exact_after_old_points_are_evicted(
    resumed, data_dir, job_class, sql
):
    job = resumed[job_class].result()
    assert_matches_sql(job.result().toArrow(), sql, data_dir)
    assert min(collect_sorted(job.pending.read(), "observed_at"))[0].day == 7
    assert {("bad_position",), ("untimed",), ("early",), ("late",)} == set(
        collect_sorted(job.set_aside.read(), "reason")
    )
    expected_quarantined = {
        (feed_id,)
        for feed_id, x, y, observed_at, received_at in TABLES["point_feed"]
        if (x, y) in awkward_tables.INVALID_POSITIONS
        or observed_at is None
        or not observed_at <= received_at <= observed_at + HOUR
    }
    assert collect_sorted(job.set_aside.read(), "feed_id") == sorted(
        expected_quarantined
    )


def test_quarantine_ignores_redelivered_rows(spark, arrivals):
    valid_row = (1, 0.0, 0.0, START, START)
    late_row = (2, 0.0, 0.0, START, START + 2 * HOUR)
    newer_row = (3, 0.0, 0.0, *[START + 72 * HOUR] * 2)
    closed_window_row = (4, 0.0, 0.0, START, START)
    job = DailyOutliersJob(spark, arrivals.job_folder, 10, 5)
    job.catch_up(
        arrivals.deliver(
            "point_feed",
            [valid_row, late_row, newer_row, valid_row, late_row, closed_window_row],
            n_files=2,
        )
    )
    assert collect_sorted(job.set_aside.read(), "feed_id", "reason") == [
        (2, "late"),
        (4, "already_closed"),
    ]
    assert collect_sorted(job.result(), "feed_id") == [(1,), (3,)]


def test_open_alert_is_retracted_when_neighbor_arrives_later(spark, arrivals):
    job = RecentOutliersJob(spark, arrivals.job_folder, 10, max_neighbors=1)
    first_row = (1, 0.0, 0.0, START, START + HOUR)
    job.catch_up(arrivals.deliver("point_feed", [first_row], n_files=1))
    assert collect_sorted(job.result(), "feed_id") == [(1,)]
    later_rows = [
        first_row,
        (2, 6.0, 8.0, START, START + HOUR),
        (3, 6.0, 18.0, *[START + 6 * HOUR] * 2),
    ]
    job.catch_up(
        arrivals.deliver(
            "point_feed",
            [*later_rows, (4, 0.0, 0.0, *[START + 7 * HOUR] * 2)],
            n_files=2,
        )
    )
    assert collect_sorted(job.result(), "feed_id") == [(4,)]


def test_streaming_kcenter_covers_all_points_within_radius_bound(resumed):
    job = resumed[points.KCenterJob].result()
    valid_points = list(
        {
            row[:3]
            for row in TABLES["point_feed"]
            if row[1:3] not in awkward_tables.INVALID_POSITIONS
        }
    )
    centers = collect_sorted(job.centers.read())
    [(n_points, radius_bound)] = {row[3:] for row in centers}
    assert (
        n_points == len(valid_points)
        and len(centers) == 8
        and {row[:3] for row in centers} <= set(valid_points)
    )
    # The optimal radius is at least half the radius found by farthest-first traversal.
    assert (
        brute_force.radius(valid_points, [row[:3] for row in centers])
        <= radius_bound
        <= 4 * brute_force.farthest_first_traversal(valid_points, 8)[-1][2]
    )
    assert job.candidates.read().count() < len(valid_points) / 4


def test_streaming_kcenter_is_initially_exact_and_adapts_to_increasing_distances(
    spark, arrivals
):
    job = points.KCenterJob(spark, arrivals.job_folder, 2)
    initial_points = [(1, 1e9, 0.0), (2, 1e9, 1e-12), (3, 1e9, 0.0)]
    job.catch_up(
        arrivals.deliver(
            "point_feed", [(*point, None, START) for point in initial_points], n_files=1
        )
    )
    assert collect_sorted(job.centers.read(), "feed_id", "radius_bound") == [
        (1, 0),
        (2, 0),
    ]
    rng = random.Random(2)
    later_points = [
        (feed_id, 1e9, rng.random() * 10.0 ** (feed_id - 20))
        for feed_id in range(4, 24)
    ]
    job.catch_up(
        arrivals.deliver(
            "point_feed", [(*point, None, START) for point in later_points]
        )
    )
    centers = collect_sorted(job.centers.read())
    covering_radius = brute_force.radius(
        initial_points + later_points, [row[:3] for row in centers]
    )
    assert (
        covering_radius
        <= centers[0][4]
        <= 5 * brute_force.optimal_radius(initial_points + later_points, 2)
    )
