"""Tests for the jobs that read text files and for the CLI."""

import pytest

from outskirts import cli
from outskirts.operators import grid
from outskirts.plans import clustering, files, vectors
from outskirts.sources import point_files
from outskirts.sources.published import read_published
from tests import brute_force
from tests.helpers import make_df, collect_sorted, write_tables

# Synthetic files with nine valid points, a header, a blank line and a malformed number.
TEXTS = {
    "a+b 1.csv": "x,y\n0.5,0.5\n0.5, 0.5\r\n1,1e0\n-.5,+0.5\n\n4,5\n",
    "east/far.csv": "20,20\n23,24\n-30,-30\n2.5d,1\n-4,0.5",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in TEXTS.items():
        path = tmp_path / "points" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "points")


def read_quarantine(spark, output_dir):
    return collect_sorted(
        read_published(spark, f"{output_dir}/quarantine"),
        "file_name",
        "line",
        "verdict",
    )


def test_outlier_report(spark, folder, tmp_path):
    report = files.outlier_report(
        spark, folder, "5.", "3", "2", "4", str(tmp_path / "out")
    )
    assert collect_sorted(report) == [
        ("outliers", 1, 4, None, None, None, None),
        ("points", 1, 9, None, None, None, None),
        ("small_cell", 1, 1, None, None, -17, -17),
        ("small_cell", 2, 1, None, None, -3, 0),
        ("sure", 1, 3, None, None, None, None),
        ("top_outlier", 1, 1, -30, -30, None, None),
        ("top_outlier", 2, 2, 4, 5, None, None),
        ("uncertain", 1, 2, None, None, None, None),
    ]
    assert read_quarantine(spark, tmp_path / "out") == [
        ("a+b 1.csv", "", "blank"),
        ("a+b 1.csv", "x,y", "not_numeric"),
        ("east/far.csv", "2.5d,1", "not_numeric"),
    ]


@pytest.mark.parametrize(
    "radius", ["0", "-1", "1e1", "1.2.3", " 1", "", "nan", None, float("inf")]
)
def test_radius_must_be_positive_plain_decimal(radius):
    with pytest.raises(ValueError, match="radius must be"):
        files.outlier_report(None, "unread", radius, 5, 20, 4)


@pytest.mark.parametrize("bad", ["0", "-1", "2.0", "five", None, 1.5, True])
@pytest.mark.parametrize("place", range(3))
def test_counts_must_be_positive_integers(bad, place):
    counts = [bad if i == place else 5 for i in range(3)]
    with pytest.raises(ValueError, match="must be a positive integer"):
        files.outlier_report(None, "unread", 10, *counts)
    with pytest.raises(ValueError, match="must be a positive integer"):
        files.auto_radius_outliers(None, "unread", *counts)


def test_auto_radius_outliers(spark, tmp_path):
    points = brute_force.edge_case_points()
    (tmp_path / "all.csv").write_text("".join(f"{x},{y}\n" for _, x, y in points))
    report = collect_sorted(
        files.auto_radius_outliers(spark, str(tmp_path / "all.csv"), 5, 12, 8)
    )
    centers = [row[:3] for row in report]
    assert [row[0] for row in report] == list(range(1, 13))
    assert {center[1:] for center in centers} <= {point[1:] for point in points}
    distances = [
        brute_force.radius([centers[rank]], centers[:rank]) for rank in range(1, 12)
    ]
    assert distances == sorted(distances, reverse=True) and distances[-1] > 0
    radius = brute_force.radius(points, centers)
    [(n_points, *bounds)] = collect_sorted(
        grid.compute_outlier_bounds(
            grid.compute_neighborhood_counts(make_df(spark, points), radius), 5
        )
    )
    assert {row[3:] for row in report} == {(n_points, radius, *bounds)}


@pytest.mark.parametrize(
    ("text", "message"),
    [("x,y\n", "holds no points"), ("1,1\n1,1\n2,2\n", "radius is 0")],
)
def test_auto_radius_requires_more_distinct_points_than_centers(
    spark, tmp_path, text, message
):
    (tmp_path / "few.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        files.auto_radius_outliers(spark, str(tmp_path / "few.csv"), 5, 2, 3)


def test_auto_radius_handles_cell_index_overflow_from_tiny_radius(spark, tmp_path):
    tiny_radius_points = [
        (0.3, 0.0),
        (0.30000000000000004, 0.0),
        *((100.0 * step, 7.0 * step) for step in range(1, 16)),
    ]
    tiny_radius_points = [
        (i, *coords)
        for i, coords in enumerate(
            [
                *tiny_radius_points,
                *[tiny_radius_points[-1]] * 5,
                *[tiny_radius_points[0]] * 4,
            ]
        )
    ]
    regular_points = [(100 + i, float(i**2 % 31), float(i)) for i in range(40)]
    lines = [
        (point_id, f"file {point_id // 100}", f"{x},{y}")
        for point_id, x, y in tiny_radius_points + regular_points
    ]
    data_dir = write_tables(
        tmp_path / "tables", point_lines=lines, planar_points=tiny_radius_points
    )
    radii = [
        brute_force.farthest_first_traversal(points, 16)[-1][2]
        for points in (tiny_radius_points, regular_points)
    ]
    expected = [
        (radius, *brute_force.grid_bounds(points, radius, 5))
        for points, radius in zip((tiny_radius_points, regular_points), radii)
    ]
    assert radii[0] < 1e-16 and 0 < expected[0][1] < len(tiny_radius_points)

    metric_cols = ("radius", "n_sure", "n_uncertain")
    assert (
        collect_sorted(files.auto_radius_per_file(spark, data_dir), *metric_cols)
        == expected
    )
    assert (
        collect_sorted(
            clustering.auto_radius_sweep(spark, data_dir).filter("k = 16"), *metric_cols
        )
        == expected[:1]
    )
    (tmp_path / "tiny.csv").write_text(
        "".join(f"{x},{y}\n" for _, x, y in tiny_radius_points)
    )
    report = files.auto_radius_outliers(spark, str(tmp_path / "tiny.csv"), 5, 16, 4)
    assert set(collect_sorted(report, *metric_cols)) == {expected[0]}


def test_vector_report_on_3d_points(spark, tmp_path):
    (tmp_path / "space.csv").write_text("0,0,0\n0,0,0\n0,0,100\n0,0\nx,y,z\n")
    report = files.vector_report(
        spark, f"{tmp_path}/space.csv", "1", "1", "3", "2", output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted(report.filter("kind != 'center'").drop("radius")) == [
        ("outliers", 1, 0, 1, None),
        ("points", 1, 0, 3, None),
        ("rejected", 1, 0, 2, None),
        *(
            ("top_outlier", 1, axis, 1, value)
            for axis, value in enumerate([0, 0, 100], start=1)
        ),
    ]
    assert collect_sorted(
        report.filter("kind = 'center' AND axis = 3"), "coordinate", "radius"
    ) == [(0, 0), (100, 0)]
    rejected_rows = [
        ("space.csv", "0,0", "wrong_arity"),
        ("space.csv", "x,y,z", "not_numeric"),
    ]
    assert read_quarantine(spark, tmp_path / "out") == rejected_rows


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "997")
    lines = [
        "?" if line_no % 300 == 0 else f"{line_no},{-line_no}"
        for line_no in range(1, 1_001)
    ]
    line_endings = ["\n", "\r\n", "\r"]
    path = tmp_path / "long.csv"
    path.write_bytes(
        (
            "\ufeff"
            + "".join(line + line_endings[i % 3] for i, line in enumerate(lines))
        ).encode()
    )
    result_df = files.load_point_files(
        spark, str(path), output_dir=str(tmp_path / "out")
    )
    valid_rows = [(line_no, line_no) for line_no in range(1, 1_001) if line_no % 300]
    assert (
        collect_sorted(result_df.filter("axis = 1"), "line_no", "coordinate")
        == valid_rows
    )
    assert collect_sorted(result_df.filter("axis = 0"), "line_no", "verdict") == [
        (300, "first_bad"),
        (600, "bad"),
        (900, "bad"),
    ]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/points"), "line_no", "coords"
    )[-1] == (1_000, [1_000, -1_000])
    assert (
        read_quarantine(spark, tmp_path / "out")
        == [("long.csv", "?", "not_numeric")] * 3
    )
    with pytest.raises(point_files.BadLineError, match="line 300 of long.csv"):
        files.load_point_files(spark, str(path), strict=True)


def test_invalid_points_and_vectors_are_quarantined(spark, tmp_path):
    lines = [(1, "a", "1,2,3"), (2, "a", None), (3, "b", "1e10,0"), (4, "b", "1;2")]
    vector_rows = [
        (1, [0.0] * 8),
        (2, None),
        (3, [0.0] * 7),
        (4, [float("nan")] * 8),
        (5, [None] * 8),
    ]
    data_dir = write_tables(
        tmp_path / "tables", point_lines=lines, vector_points=vector_rows
    )
    files.read_points(spark, data_dir, output_dir=str(tmp_path))
    expected = [
        ("a", None, "blank"),
        ("b", "1;2", "not_numeric"),
        ("b", "1e10,0", "out_of_range"),
    ]
    assert read_quarantine(spark, tmp_path) == expected
    assert collect_sorted(
        vectors.vector_outliers(spark, data_dir, output_dir=str(tmp_path))
    ) == [(1, 1)]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/quarantine"), "vector_id"
    ) == [(2,), (3,), (4,), (5,)]


def test_strict_parsing_reports_first_bad_line(spark, folder):
    with pytest.raises(
        point_files.BadLineError, match="of far.csv is not_numeric: '2.5d,1'"
    ):
        point_files.split_points(
            point_files.read_lines(spark, f"{folder}/east/far.csv"), strict=True
        )


def test_cleaned_files_round_trip_and_are_replaced_on_rerun(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    assert collect_sorted(files.clean_folder(spark, folder, 5, 3, output_dir)) == [
        ("a+b 1.csv", 4),
        ("east/far.csv", 1),
    ]
    assert collect_sorted(read_published(spark, f"{output_dir}/outliers"), "x") == [
        (-30,),
        (4,),
        (20,),
        (23,),
    ]

    coords = (0.1 + 0.2, -1.2345678901234567e-8)
    file_names = ["", "東京都渋谷区の測定地点データ" * 5 + ".csv"]
    lines_df = make_df(
        spark,
        [
            (*id_and_name, f"{coords[0]},{coords[1]}")
            for id_and_name in enumerate(file_names)
        ],
        "point_lines",
    )
    assert collect_sorted(files.clean_lines(lines_df, 5, 1, output_dir).read()) == [
        (name, *coords) for name in file_names
    ]
    assert spark.read.text(f"{output_dir}/points").count() == 2
    reloaded_df = point_files.planar_points(
        point_files.read_lines(spark, f"{output_dir}/points")
    )
    assert collect_sorted(reloaded_df, "x", "y") == [coords] * 2
    assert read_quarantine(spark, output_dir) == []


def test_cli_runs_job_with_options(spark, table_dirs, tmp_path, capsys):
    cli.main(
        [
            "run",
            "smallest_cells",
            table_dirs["awkward"],
            "limit=3",
            "--output-dir",
            str(tmp_path),
        ],
        spark,
    )
    assert read_published(spark, f"{tmp_path}/result").count() == 3
    assert "|size|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "condition", "n_rows"),
    [
        ("vector-report {} 5 3 2 4", "kind = 'outliers' AND n = 4", 1),
        ("load {}", "verdict = 'first_bad'", 2),
        ("frequent-logs 0.1 {}", "n_total = 7", 7),
        ("frequent-items 7 0.1 0.05 0.1 --folder {} --text", "method = 'exact'", 7),
        ("ingest --folder {} --text", "true", 12),
    ],
)
def test_cli_commands_process_text_files(
    spark, folder, tmp_path, command, condition, n_rows
):
    cli.main(
        [*command.format(folder).split(), "--output-dir", f"{tmp_path}/out"], spark
    )
    assert (
        read_published(spark, f"{tmp_path}/out/result").filter(condition).count()
        == n_rows
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "outliers 10 5 20 4 /no/such/points",
            "no point file or folder at /no/such/points",
        ),
        ("outliers ten 5 20 4 anywhere", "radius must be a positive plain decimal"),
        ("auto-radius anywhere 5 0 4", "k must be a positive integer"),
        (
            "frequent-items 0 0.1 0.05 0.1 --folder anywhere",
            "n must be a positive integer",
        ),
        ("frequent-items 9 0.1 0.1 0.1 --folder anywhere", "0 < epsilon < phi"),
        ("frequent-items 9 0.1 0.05 1 --folder anywhere", "0 < delta < 1"),
        ("frequent-items 9 0.1 0.05 0.1", "either a folder, or a host and a port"),
        (
            "vector-report /no/such/points 4 5 20 64",
            "no point file or folder at /no/such/points",
        ),
        (
            "vector-report anywhere 4e0 5 20 64",
            "radius must be a positive plain decimal",
        ),
        ("load /no/such/points --strict", "no point file or folder at /no/such/points"),
        (
            "frequent-logs 0.1 /no/such/logs",
            "no folder to stream from at /no/such/logs",
        ),
        ("frequent-logs 1.5 anywhere", "phi must be above 0 and at most 1"),
        ("run cell_counts anywhere side=3", "cell_counts has no option side"),
    ],
)
def test_cli_rejects_invalid_arguments_with_error_message(
    spark, capsys, command, message
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split(), spark)
    assert message in capsys.readouterr().err
