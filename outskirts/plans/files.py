"""Jobs that process raw point files, from parsing to end-to-end outlier reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES, has_valid_coordinates
from outskirts.functions.parsing import classify_line, parse_fields
from outskirts.operators import grid
from outskirts.operators.assignment import compute_covering_radius
from outskirts.operators.kcenter import select_two_stage_centers
from outskirts.operators.outliers import exact_outliers, get_top_outliers
from outskirts.operators.skew import LookupTable, lookup_join
from outskirts.operators.traversal import traverse_groups
from outskirts.operators.vectors import find_vector_outliers
from outskirts.params import DEFAULT_SEED, parse_positive_decimal, parse_positive_int
from outskirts.plans.defaults import MAX_NEIGHBORS, RADIUS
from outskirts.sources import point_files
from outskirts.sources.published import publish
from outskirts.sources.tables import read_table, unpack_vectors, vector_axes
from outskirts.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    new_scratch_path,
)


def _ingest_points(
    lines: DataFrame, output_dir: str | None, n_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Parse the lines once, quarantine invalid ones, and return the valid points and their count."""
    output_dir = output_dir or new_scratch_path(lines.sparkSession, "intake")
    parsed = point_files.parse_xy(lines).withColumn(
        "line", F.when(~has_valid_coordinates(), F.col("line"))
    )
    if n_partitions:
        parsed = parsed.repartition(n_partitions, "line_id")
    parsed, metrics = materialize_with_metrics(
        parsed, n_points=F.count_if(has_valid_coordinates())
    )
    publish(point_files.get_planar_rejects(parsed), f"{output_dir}/quarantine")
    return parsed.filter(has_valid_coordinates()).drop("line"), metrics["n_points"]


def _numbered(top_rows: DataFrame) -> DataFrame:
    return top_rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*top_rows.columns))
    )


def outlier_report(
    spark: SparkSession,
    path: str,
    radius: float | str,
    max_neighbors: int | str,
    limit: int | str,
    n_partitions: int | str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build an outlier report with columns ``kind, place, n, x, y, i, j`` from the point files at ``path``.

    The kinds ``points``, ``outliers``, ``sure`` and ``uncertain`` each hold one count: all points, exact
    outliers, and the grid-based outlier bounds. ``top_outlier`` lists the ``limit`` outliers with the
    fewest neighbors and ``small_cell`` the ``limit`` non-empty cells with the fewest points. Numeric
    parameters may be passed as strings.
    """
    radius = parse_positive_decimal("radius", radius)
    max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    limit = parse_positive_int("limit", limit)
    n_partitions = parse_positive_int("n_partitions", n_partitions)
    points, _ = _ingest_points(
        point_files.read_lines(spark, path), output_dir, n_partitions
    )

    # The outliers and cells are each used by two report sections, which reuse the same shuffle output.
    outliers = exact_outliers(points.drop("file_name"), radius, max_neighbors)
    cells = grid.count_cells(points, radius)
    bounds = grid.compute_outlier_bounds(grid.with_block_sums(cells), max_neighbors)
    totals_expr = "stack(3, 'points', 1, n_points, 'sure', 1, n_sure, 'uncertain', 1, n_uncertain) AS (kind, place, n)"
    sections = [
        bounds.selectExpr(totals_expr),
        outliers.selectExpr("'outliers' AS kind", "1 AS place", "count(*) AS n"),
        _numbered(
            get_top_outliers(outliers, limit).selectExpr(
                "'top_outlier' AS kind", "n_neighbors AS n", *XY_AXES
            )
        ),
        _numbered(
            grid.smallest_cells(cells, limit).selectExpr(
                "'small_cell' AS kind", "size AS n", "i", "j"
            )
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def auto_radius_outliers(
    spark: SparkSession,
    path: str,
    max_neighbors: int | str,
    k: int | str,
    n_groups: int | str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` centers from the files at ``path`` and compute grid-based outlier bounds at their covering radius.

    The radius is derived from clustering, so the user need not know the data's scale. Returns one row per
    center (``center_rank, x, y``), with ``n_points, radius, n_sure, n_uncertain`` repeated on each row.
    """
    max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    k = parse_positive_int("k", k)
    n_groups = parse_positive_int("n_groups", n_groups)
    points, n_points = _ingest_points(point_files.read_lines(spark, path), output_dir)
    if n_points == 0:
        raise ValueError(f"{path} holds no points")

    centers = select_two_stage_centers(points, k, n_groups, "line_id", seed=seed)
    radius = compute_covering_radius(points, centers)
    if radius == 0:
        raise ValueError(
            f"the radius is 0 because {path} has at most {k} distinct positions; choose a smaller k"
        )
    bounds = grid.compute_outlier_bounds(
        grid.compute_neighborhood_counts(points, radius), max_neighbors
    ).first()
    return centers.selectExpr(
        "center_rank",
        *XY_AXES,
        f"{n_points}L AS n_points",
        f"{radius!r}d AS radius",
        f"{bounds.n_sure}L AS n_sure",
        f"{bounds.n_uncertain}L AS n_uncertain",
    )


def vector_report(
    spark: SparkSession,
    path: str,
    radius: float | str,
    max_neighbors: int | str,
    k: int | str,
    n_groups: int | str,
    n_dims: int | str | None = None,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a report with columns ``kind, place, axis, n, coordinate, radius`` from point files of any dimension.

    Valid lines have ``n_dims`` numeric fields (default: the most common field count among numeric lines); the rest
    are quarantined. The kinds ``points``, ``rejected`` and ``outliers`` each hold one count. ``top_outlier`` lists
    the ``k`` outliers with the fewest neighbors and ``center`` the ``k`` centers, each with one row per axis.
    """
    radius = parse_positive_decimal("radius", radius)
    max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    k = parse_positive_int("k", k)
    n_groups = parse_positive_int("n_groups", n_groups)
    points, axes, n_points, n_rejected = _ingest_vectors(
        point_files.read_lines(spark, path), n_dims, output_dir
    )

    outliers, n_outliers = materialize_with_count(
        find_vector_outliers(points, radius, max_neighbors, axes, "line_id")
    )
    top_outliers = get_top_outliers(points.join(outliers, "line_id"), k, axes)
    centers = select_two_stage_centers(points, k, n_groups, "line_id", axes, seed)
    covering_radius = F.lit(compute_covering_radius(points, centers, axes)).cast(
        "double"
    )
    ranked = _numbered(
        top_outliers.selectExpr("'top_outlier' AS kind", "n_neighbors AS n", *axes)
    ).unionByName(
        centers.selectExpr(
            "'center' AS kind", "center_rank AS place", *axes
        ).withColumn("radius", covering_radius),
        allowMissingColumns=True,
    )
    exploded = ranked.selectExpr(
        "*", f"posexplode(array({', '.join(axes)})) AS (offset, coordinate)"
    )
    totals = spark.range(1, numPartitions=1).selectExpr(
        f"stack(3, 'points', {n_points}L, 'rejected', {n_rejected}L, 'outliers', {n_outliers}L) AS (kind, n)"
    )
    return exploded.selectExpr(
        "kind", "place", "offset + 1 AS axis", "n", "coordinate", "radius"
    ).unionByName(
        totals.selectExpr("*", "1 AS place", "0 AS axis"), allowMissingColumns=True
    )


def _ingest_vectors(
    lines: DataFrame, n_dims: int | str | None, output_dir: str | None
) -> tuple[DataFrame, list[str], int, int]:
    """Parse lines into one column per axis and return the points, axis names, point count and quarantined count."""
    validated = lines.withColumn("verdict", classify_line("line"))
    validated = validated.withColumn(
        "coords", F.when(F.expr("verdict = 'ok'"), parse_fields("line"))
    )
    parsed, n_lines = materialize_with_count(validated)
    if n_dims is None:
        n_dims = (
            parsed.agg(F.mode(F.array_size("coords"), deterministic=True)).first()[0]
            or 1
        )
    n_dims = parse_positive_int("n_dims", n_dims)
    rejects = parsed.filter(~F.array_size("coords").eqNullSafe(n_dims)).replace(
        "ok", "wrong_arity", "verdict"
    )
    publish(
        rejects.drop("coords"),
        f"{output_dir or new_scratch_path(lines.sparkSession, 'intake')}/quarantine",
    )
    points, n_points = materialize_with_count(
        unpack_vectors(parsed.select("line_id", "coords"), n_dims)
    )
    return points, vector_axes(n_dims), n_points, n_lines - n_points


def load_point_files(
    spark: SparkSession, path: str, strict: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Load the files at ``path`` into a ``points`` table of any dimension, writing invalid lines to ``quarantine``.

    Returns ``file_name, line_no, axis, coordinate, verdict``: one ``ok`` row per coordinate and one row with axis 0
    per invalid line, marked ``first_bad`` for the first in each file and ``bad`` otherwise. With ``strict``, the
    first invalid line raises ``BadLineError`` before anything is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "parsed")
    tables = point_files.split_points(
        point_files.read_numbered_lines(spark, path), strict=strict
    )
    points, rejects = (
        publish(df.withColumnRenamed("line_id", "line_no"), f"{output_dir}/{name}")
        for name, df in zip(("points", "quarantine"), tables, strict=True)
    )
    coordinates = points.selectExpr(
        "file_name", "line_no", "posexplode(coords) AS (offset, coordinate)"
    )
    first_rejects = rejects.groupBy("file_name").agg(F.min("line_no").alias("first_no"))
    invalid_rows = lookup_join(rejects, first_rejects, ["file_name"]).selectExpr(
        "file_name",
        "line_no",
        "0",
        "double(NULL)",
        "if(line_no = first_no, 'first_bad', 'bad')",
    )
    valid_rows = coordinates.selectExpr(
        "file_name", "line_no", "offset + 1 AS axis", "coordinate", "'ok' AS verdict"
    )
    return valid_rows.union(invalid_rows)


def clean_lines(
    lines: DataFrame, radius: float, max_neighbors: int, output_dir: str
) -> point_files.PointFolder:
    """Write the inliers as point files, one directory per source file, and return the output folder.

    All lines are treated as one dataset. Outliers and invalid lines are written alongside the files, to
    ``outliers`` and ``quarantine``. Rerunning with the same ``output_dir`` overwrites all three outputs.
    """
    points, _ = _ingest_points(lines, output_dir)
    outliers = publish(
        exact_outliers(points, radius, max_neighbors), f"{output_dir}/outliers"
    )
    cleaned = point_files.PointFolder(lines.sparkSession, f"{output_dir}/points")
    cleaned.write(points.join(outliers, "line_id", "left_anti"))
    return cleaned


def clean_folder(
    spark: SparkSession,
    path: str,
    radius: float | str,
    max_neighbors: int | str,
    output_dir: str,
) -> DataFrame:
    """Clean the point files at ``path`` with ``clean_lines`` and return the remaining point count per file."""
    radius = parse_positive_decimal("radius", radius)
    max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    cleaned = clean_lines(
        point_files.read_lines(spark, path), radius, max_neighbors, output_dir
    )
    return cleaned.read().groupBy("file_name").agg(F.count("*").alias("n_points"))


def clean_point_files(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the raw point files without invalid lines or outliers, and read the new files back."""
    lines = read_table(spark, data_dir, "point_lines")
    return clean_lines(
        lines, radius, max_neighbors, output_dir or new_scratch_path(spark, "cleaned")
    ).read()


def read_points(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse points of any dimension, write them to a typed table, and return one row per coordinate.

    Invalid lines are quarantined, or fail the job if ``strict`` is set.
    """
    output_dir = output_dir or new_scratch_path(spark, "parsed")
    points, rejects = point_files.split_points(
        read_table(spark, data_dir, "point_lines"), strict=strict
    )
    publish(rejects, f"{output_dir}/quarantine")
    return (
        publish(points, f"{output_dir}/points")
        .selectExpr(
            "line_id",
            "size(coords) AS n_dims",
            "posexplode(coords) AS (offset, coordinate)",
        )
        .selectExpr("line_id", "offset + 1 AS axis", "n_dims", "coordinate")
    )


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate lines as 2D points and report the line count and first line ID per file and validation result."""
    return point_files.audit_lines(read_table(spark, data_dir, "point_lines"))


def outliers_per_file(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count points, rejected lines and exact outliers, and compute grid-based bounds, independently for each file."""
    keys = ["file_name"]
    parsed = materialize(
        point_files.parse_xy(read_table(spark, data_dir, "point_lines")).select(
            *keys, *XY_AXES
        )
    )
    points = parsed.filter(has_valid_coordinates())
    reject_counts = parsed.groupBy(*keys).agg(
        F.count_if(~has_valid_coordinates()).alias("n_rejected")
    )
    outlier_counts = (
        exact_outliers(points, radius, max_neighbors, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_outliers"))
    )
    bounds = grid.compute_outlier_bounds(
        grid.compute_neighborhood_counts(points, radius, keys), max_neighbors, keys
    )
    return (
        reject_counts.join(outlier_counts, keys, "left")
        .join(bounds, keys, "left")
        .fillna(0)
        .select(
            "file_name", "n_points", "n_rejected", "n_outliers", "n_sure", "n_uncertain"
        )
    )


def auto_radius_per_file(
    spark: SparkSession, data_dir: str, k: int = 16, max_neighbors: int = MAX_NEIGHBORS
) -> DataFrame:
    """Derive a radius per file by farthest-first traversal and compute grid-based outlier bounds at that radius."""
    keys = ["file_name"]
    points = materialize(
        point_files.planar_points(read_table(spark, data_dir, "point_lines"))
    )
    centers = traverse_groups(points, k, "file_name", "line_id")
    file_stats = LookupTable(
        centers.groupBy(*keys).agg(
            F.sum("weight").alias("n_points"), F.min("radius").alias("radius")
        )
    )
    with_radius = file_stats.join(points, keys).filter("radius > 0")
    bounds = grid.compute_outlier_bounds(
        grid.compute_neighborhood_counts(with_radius, F.col("radius"), keys),
        max_neighbors,
        keys,
    )
    return file_stats.rows.join(bounds.drop("n_points"), keys, "left")
