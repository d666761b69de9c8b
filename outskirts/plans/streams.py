"""Jobs that read a table as a stream, process all available data, and return the stored output.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.frequent import with_item_rank
from outskirts.params import DEFAULT_SEED, Frequency
from outskirts.plans.defaults import (
    FREQUENCY,
    MAX_NEIGHBORS,
    N_CENTERS,
    PREFIX_PERCENT,
    RADIUS,
    SAMPLE_SIZE,
)
from outskirts.sources.published import publish
from outskirts.sources.streams import (
    LineSource,
    table_glob,
    read_table_stream,
    read_text_stream,
)
from outskirts.sources.tables import load_centers, load_items, load_points, read_table
from outskirts.streaming.lines import (
    FirstLinesJob,
    FrequentLinesJob,
    ItemCountsJob,
    IngestLinesJob,
)
from outskirts.streaming.points import (
    CenterRadiusJob,
    GridOutliersJob,
    KCenterJob,
    ScorePointsJob,
)
from outskirts.streaming.samples import HeavyHittersJob, ReservoirJob, StickyJob
from outskirts.streaming.text_logs import TextLogsJob
from outskirts.streaming.timed_outliers import DailyOutliersJob, RecentOutliersJob
from outskirts.streaming.windowed_items import WindowFrequentItemsJob
from outskirts.workspace import new_scratch_path

# Idle timeout after which a socket stream is considered to have ended.
SOCKET_IDLE_SECONDS = 60.0


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")


def _default_stream_length(
    spark: SparkSession, data_dir: str, percent: int = PREFIX_PERCENT
) -> int:
    """Return ``percent`` % of the total line count of the deduplicated stored batches."""
    batches = read_table(spark, data_dir, "item_batches")
    batch_sizes = batches.selectExpr(
        "batch_id", "array_size(array_compact(payload)) AS n"
    )
    return (batch_sizes.distinct().agg(F.sum("n")).first()[0] or 0) * percent // 100


def frequent_lines_report(
    spark: SparkSession,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    source: LineSource,
    *,
    idle_seconds: float | None = None,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report the frequent items in the first ``n`` lines of a socket or directory, using three methods.

    Returns one row of ``method, item, place, is_frequent, structure_size`` per item reported by exact
    counting, reservoir sampling or sticky sampling. Raises ``StreamEndedError`` if there are fewer
    than ``n`` lines; for a directory source, a later call with the same ``output_dir`` resumes the job.
    """
    job = FrequentLinesJob(
        spark, _folder(spark, output_dir), n, Frequency(phi, epsilon, delta), seed=seed
    )
    if source.is_socket:
        idle_seconds = idle_seconds or SOCKET_IDLE_SECONDS
    job.run(source.open(spark), idle_seconds)
    report = with_item_rank(job.comparison().labeled_items(), by=["method"])
    return report.select("method", "item", "place", "is_frequent", "structure_size")


def ingest_lines(
    spark: SparkSession,
    source: LineSource,
    *,
    follow: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each line from a socket or directory to the output table once, and return that table.

    For a directory source, only the available files are processed. For a socket, or when ``follow``
    is set, the query runs until it is stopped.
    """
    job = IngestLinesJob(spark, _folder(spark, output_dir))
    stream = source.open(spark)
    if follow or source.is_socket:
        job.start(stream).awaitTermination()
    else:
        job.catch_up(stream)
    return job.lines.read()


def frequent_log_items(
    spark: SparkSession,
    phi: float,
    folder: str,
    *,
    follow: bool = False,
    max_files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest text logs (one item per line) under ``folder`` and report cumulative frequent items after each file.

    The columns are ``file_name, item, n_occurrences, n_total, n_distinct``. File names must sort in arrival
    order. Only the available files are processed, unless ``follow`` keeps the query running until it is stopped.
    """
    job = TextLogsJob(spark, _folder(spark, output_dir), phi)
    stream = read_text_stream(spark, folder, max_files)
    if follow:
        job.start(stream).awaitTermination()
    else:
        job.catch_up(stream)
    return job.frequent.read()


def stream_frequent_items(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    frequency: Frequency = FREQUENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the frequent items in the first ``n`` streamed lines (default: 80%) by exact counting and sampling."""
    return frequent_lines_report(
        spark,
        _default_stream_length(spark, data_dir) if n is None else n,
        frequency.phi,
        frequency.epsilon,
        frequency.delta,
        LineSource(table_glob(data_dir, "item_batches")),
        output_dir=output_dir,
    )


def stream_method_summary(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    phi_permilles: Sequence[int] = (15, 200),
    frequency: Frequency = FREQUENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each method's structure size, reported item count and false positive count, even if it reports nothing.

    All thresholds share a single pass over ``n`` lines (default: all). The items are written to ``reported``.
    """
    params_by_permille = {
        permille: replace(frequency, phi=permille / 1000) for permille in phi_permilles
    }
    n = _default_stream_length(spark, data_dir, percent=100) if n is None else n
    job = FrequentLinesJob(
        spark, _folder(spark, output_dir), n, *params_by_permille.values()
    )
    job.run(read_table_stream(spark, data_dir, "item_batches"))
    reported, summaries = [], []
    for permille, params in params_by_permille.items():
        comparison = job.comparison(params)
        threshold_expr = f"{permille} AS phi_permille"
        reported.append(comparison.labeled_items().selectExpr(threshold_expr, "*"))
        metric_exprs = [f"{n}L AS n", "structure_size", "n_reported", "n_false"]
        summaries.append(
            comparison.summary().selectExpr(threshold_expr, "method", *metric_exprs)
        )
    publish(reduce(DataFrame.union, reported), f"{job.folder}/reported")
    return reduce(DataFrame.union, summaries)


def read_item_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each streamed line exactly once, along with its batch metadata."""
    return ingest_lines(
        spark, LineSource(table_glob(data_dir, "item_batches")), output_dir=output_dir
    )


def stream_first_n(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Index and ingest exactly the first ``n`` streamed lines (default: 80%), then stop."""
    job = FirstLinesJob(
        spark,
        _folder(spark, output_dir),
        _default_stream_length(spark, data_dir) if n is None else n,
    )
    job.run(read_table_stream(spark, data_dir, "item_batches"))
    return job.lines.read()


def stream_item_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored table of exact item counts."""
    job = ItemCountsJob(spark, _folder(spark, output_dir))
    job.catch_up(read_table_stream(spark, data_dir, "item_batches"))
    return job.counts.read()


def stream_reservoir_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a uniform reservoir sample of a stream of unknown length."""
    job = ReservoirJob(spark, _folder(spark, output_dir), size)
    job.catch_up(read_table_stream(spark, data_dir, "item_log"))
    return job.sample.read()


def stream_sticky_counts(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    frequency: Frequency = FREQUENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the sticky-sampling table over a stream of ``n`` occurrences (default: the stored count)."""
    rate = frequency.admission_rate(
        load_items(spark, data_dir).count() if n is None else n
    )
    job = StickyJob(spark, _folder(spark, output_dir), rate)
    job.catch_up(read_table_stream(spark, data_dir, "item_log"))
    return job.tracked.read()


def stream_frequent_unknown_length(
    spark: SparkSession,
    data_dir: str,
    frequency: Frequency = FREQUENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the frequent items of an unbounded stream with a fixed number of counters."""
    job = HeavyHittersJob(
        spark, _folder(spark, output_dir), frequency.phi, frequency.epsilon
    )
    job.catch_up(read_table_stream(spark, data_dir, "item_log"))
    return job.frequent.read()


def stream_window_frequent_items(
    spark: SparkSession,
    data_dir: str,
    phi: float = FREQUENCY.phi,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the frequent items in one-day event-time (``sent_at``) windows that slide every six hours."""
    job = WindowFrequentItemsJob(spark, _folder(spark, output_dir), phi)
    job.catch_up(read_table_stream(spark, data_dir, "item_log"))
    return job.result()


def stream_grid_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain grid cell counts over the point feed, and publish the outlier and uncertain cells."""
    job = GridOutliersJob(spark, _folder(spark, output_dir), radius, max_neighbors)
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.flagged.read()


def stream_window_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the exact outliers in each daily window of the point feed."""
    job = DailyOutliersJob(spark, _folder(spark, output_dir), radius, max_neighbors)
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.result()


def stream_recent_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each feed point with at most ``max_neighbors`` neighbors in its trailing six-hour window."""
    job = RecentOutliersJob(spark, _folder(spark, output_dir), radius, max_neighbors)
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.result()


def stream_score_points(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag the feed points that are outliers relative to the stored reference points."""
    job = ScorePointsJob(
        spark,
        _folder(spark, output_dir),
        load_points(spark, data_dir),
        radius,
        max_neighbors,
    )
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.flagged.read()


def stream_center_radius(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "medium",
    output_dir: str | None = None,
) -> DataFrame:
    """Track the daily feed point count and cluster radius for each center in the given set."""
    job = CenterRadiusJob(
        spark, _folder(spark, output_dir), load_centers(spark, data_dir, set_name)
    )
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.daily.read()


def stream_kcenter(
    spark: SparkSession,
    data_dir: str,
    k: int = N_CENTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain ``k`` centers over the point feed from a bounded set of candidates."""
    job = KCenterJob(spark, _folder(spark, output_dir), k)
    job.catch_up(read_table_stream(spark, data_dir, "point_feed"))
    return job.centers.read()
