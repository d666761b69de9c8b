"""Tests for versioned and published tables, the workspace, and tables updated incrementally from edits."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from outskirts import workspace
from outskirts.operators.edits import PointStore, StoredCellCounts, StoredOutliers
from outskirts.operators.grid import count_cells
from outskirts.plans import edits, edits_sql, grid
from outskirts.plans.common_sql import VALID_POINT_FILTER
from outskirts.sources import filesystem, stored_table
from outskirts.sources.published import publish, read_published
from outskirts.sources.stored_table import StoredTable
from outskirts.sources.tables import load_points, read_table
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_sorted,
    write_tables,
)

SCHEMA = "name string, amount bigint"


def test_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 3)
    table = StoredTable(spark, str(tmp_path / "odd [name] {1}"), SCHEMA, key=["name"])
    expected = {}
    for step in range(8):
        previous_snapshot = sorted(expected.items())
        changes = {"always": step + 1, f"key {step % 3}": step % 2}
        table.upsert(
            make_df(spark, changes.items(), SCHEMA), delete_if=F.expr("amount = 0")
        )
        expected = {
            name: amount for name, amount in (expected | changes).items() if amount
        }
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(table.read(as_of=6)) == previous_snapshot
    assert len(list(Path(table.path).iterdir())) < 8


@pytest.mark.parametrize("key", [[], ["name"]], ids=["appends", "upserts"])
def test_small_writes_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 6)
    table = StoredTable(spark, str(tmp_path), SCHEMA, key=key)
    table.replace(spark.range(100_000).selectExpr("string(id) AS name", "1L AS amount"))
    [base_dir] = table.folders()
    for step in range(50):
        batch_df = make_df(spark, [(str(step), 0), ("always", step + 2)], SCHEMA)
        if key:
            table.upsert(batch_df, delete_if=F.expr("amount = 0"))
        else:
            table.append(batch_df)
        assert len(table.folders()) <= 6 and len(list(tmp_path.iterdir())) <= 7
    assert table.folders()[0] == base_dir
    expected = (99_951, 99_950 + 51) if key else (100_100, 100_000 + sum(range(2, 52)))
    assert collect_sorted(table.read().selectExpr("count(*)", "sum(amount)")) == [
        expected
    ]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for version, amount in ((0, 1), (0, 2), (1, 3)):
        table.append(make_df(spark, [("a", amount)], SCHEMA), version, mark=-amount)
    assert collect_sorted(table.read()) == [("a", 1), ("a", 3)]
    assert (
        table.version,
        table.mark(),
        table.mark(as_of=0),
        table.mark(as_of=-1, default=9),
    ) == (1, -3, -1, 9)


def test_write_without_success_marker_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [("old", 1)], SCHEMA))
    table.replace(make_df(spark, [("unfinished", 2)], SCHEMA))
    (Path(table.folders()[-1]) / "_SUCCESS").unlink()
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(reopened.read()) == [("old", 1)]
    reopened.replace(make_df(spark, [("new", 3)], SCHEMA))
    assert collect_sorted(reopened.read()) == [("new", 3)]


def test_preexisting_files_are_never_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    StoredTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, [("a", 0)], SCHEMA)
    )
    existing_paths = set(tmp_path.iterdir())
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for amount in range(3):
        table.replace(make_df(spark, [("a", amount)], SCHEMA))
    assert existing_paths < set(tmp_path.iterdir())


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_file = Path(
            urlparse(workspace.materialize(outer_df).inputFiles()[0]).path
        )
        assert inner_file.is_relative_to(
            urlparse(workspace.get_shared_root(spark)).path
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_labels_are_partitioned_by_status_and_replaced_on_rerun(
    spark, table_dirs, tmp_path
):
    output_dir = tmp_path / "labels"
    grid.label_points(spark, table_dirs["awkward"], output_dir=str(output_dir))
    assert {path.name for path in output_dir.glob("status=*")} == {
        "status=inlier",
        "status=sure",
        "status=uncertain",
    }
    rerun_data_dir = write_tables(tmp_path / "tables", planar_points=[(1, -0.5, 0.5)])
    assert collect_sorted(
        grid.label_points(spark, rerun_data_dir, output_dir=str(output_dir))
    ) == [(1, -0.5, 0.5, -1, 0, "sure")]
    assert collect_sorted(spark.read.parquet(str(output_dir))) == [
        (1, -0.5, 0.5, -1, 0, "sure")
    ]
    assert spark.read.parquet(str(output_dir), recursiveFileLookup=True).count() == 1


def test_publish_archives_replaced_files_and_preserves_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    (tmp_path / "name=taken").mkdir()
    publish(make_df(spark, [("a", 1)], SCHEMA), str(tmp_path), ["name"])
    [original_file] = (tmp_path / "name=a").glob("*.parquet")
    publish(make_df(spark, [("b", 2)], SCHEMA), str(tmp_path), ["name"])
    with pytest.raises(FileExistsError, match="name=taken"):
        publish(make_df(spark, [("taken", 3)], SCHEMA), str(tmp_path), ["name"])
    assert {path.name for path in tmp_path.glob("[a-z]*")} == {
        "notes.txt",
        "name=taken",
        "name=b",
    }
    assert list(tmp_path.glob(f"_runs/*/replaced/name=a/{original_file.name}"))


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_unmanaged_files_are_ignored_on_read(spark, tmp_path, partition_by):
    path = tmp_path / "odd [name] {1}"
    publish(make_df(spark, [("nested", 0)], SCHEMA), f"{path}/other table")
    (path / "notes.txt").write_text("mine")
    for rows in ([("a*", 1)], [], [("b", 2)]):
        assert (
            collect_sorted(
                publish(make_df(spark, rows, SCHEMA), str(path), partition_by)
            )
            == rows
        )


def test_interrupted_publish_is_detected_and_recovers_on_rerun(
    spark, tmp_path, monkeypatch
):
    publish(make_df(spark, [("old", 1)], SCHEMA), str(tmp_path))
    original_move = filesystem.move

    def fail_on_success_marker(session, path, new_path):
        if new_path == f"{tmp_path}/_SUCCESS":
            raise OSError("simulated crash")
        original_move(session, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(filesystem, "move", fail_on_success_marker)
        publish(make_df(spark, [("unfinished", 2)], SCHEMA), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    assert collect_sorted(
        publish(make_df(spark, [("new", 3)], SCHEMA), str(tmp_path))
    ) == [("new", 3)]


@pytest.mark.parametrize("applied_before_the_stop", ["true", "edit_id < 100"])
def test_reports_are_complete_after_crash_between_store_and_derived_table_writes(
    spark, table_dirs, tmp_path, applied_before_the_stop
):
    data_dir = table_dirs["awkward"]
    store = PointStore(spark, str(tmp_path))
    store.load(load_points(spark, data_dir))
    StoredCellCounts(store, 10).refresh()
    StoredOutliers(store, 10, 5).refresh()
    store.apply(
        read_table(spark, data_dir, "point_edits").filter(applied_before_the_stop)
    )
    for job in (edits.update_cell_counts, edits.update_outliers):
        report = job(spark, data_dir, output_dir=str(tmp_path)).toArrow()
        assert len(report) > 0
        assert_matches_sql(report, getattr(edits_sql, job.__name__.upper()), data_dir)


def test_applying_edits_is_idempotent(spark, table_dirs, tmp_path):
    data_dir = table_dirs["awkward"]
    assert collect_sorted(
        edits.update_cell_counts(spark, data_dir, output_dir=str(tmp_path))
    )
    assert (
        collect_sorted(
            edits.update_cell_counts(spark, data_dir, output_dir=str(tmp_path))
        )
        == []
    )
    merged_df = edits.merge_point_edits(spark, data_dir, output_dir=str(tmp_path))
    assert_matches_sql(merged_df.toArrow(), edits_sql.MERGE_POINT_EDITS, data_dir)
    store = PointStore(spark, str(tmp_path))
    assert store.table.version == 1
    invalid_edits_sql = f"SELECT DISTINCT edit_id FROM point_edits WHERE (is_delete OR {VALID_POINT_FILTER}) IS NOT TRUE"
    assert (
        collect_sorted(store.ignored_edits.read(), "edit_id")
        == sorted(connect_duckdb(data_dir).sql(invalid_edits_sql).fetchall())
        != []
    )


def test_derived_tables_match_full_recompute_with_out_of_order_edit_batches(
    spark, table_dirs, tmp_path
):
    data_dir = table_dirs["awkward"]
    store = PointStore(spark, str(tmp_path))
    store.load(load_points(spark, data_dir))
    counts = StoredCellCounts(store, 10)
    outliers = StoredOutliers(store, 10, 5)
    counts.refresh()
    for batch_filter in ("edit_id >= 90", "edit_id < 110"):
        outliers.apply(read_table(spark, data_dir, "point_edits").filter(batch_filter))
        counts.refresh()
        points = collect_sorted(store.points(), "point_id", "x", "y")
        assert collect_sorted(
            outliers.table.read(), "point_id", "n_neighbors"
        ) == brute_force.outliers(points, 10, 5)
        assert set(collect_sorted(outliers.table.read(), "point_id", "x", "y")) <= set(
            points
        )
        assert collect_sorted(counts.table.read()) == collect_sorted(
            count_cells(store.points(), 10)
        )
    assert_matches_sql(store.points().toArrow(), edits_sql.MERGE_POINT_EDITS, data_dir)

    store.load(make_df(spark, [(1, 0.0, 0.0)]))
    counts.refresh()
    assert collect_sorted(counts.table.read()) == [(0, 0, 1)]
