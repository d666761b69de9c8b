"""Publish batch job output as plain directories that any reader can load and a rerun replaces.

Files are staged under the hidden ``_runs`` directory and moved into place once all are written. Output from
previous runs is archived in ``_runs/<run>/replaced``, which readers ignore. Nothing is ever deleted, and
files that no run wrote are left untouched. ``_SUCCESS`` is absent while the old and new files are swapped.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outskirts.sources import filesystem

_SUCCESS_MARKER = "_SUCCESS"


def publish_files(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a new staging directory, then publish its output to ``path``."""
    run_dir = f"{path}/_runs/{uuid.uuid4().hex}"
    write_fn(f"{run_dir}/new")
    staged = filesystem.list_names(spark, f"{run_dir}/new")
    existing = set(filesystem.list_names(spark, path))
    published = _read_manifest_names(spark, path)
    if conflicts := sorted(existing.intersection(staged) - published):
        raise FileExistsError(
            f"{path} holds {', '.join(conflicts)} from elsewhere; choose another folder"
        )

    filesystem.write_text(spark, f"{run_dir}/names", "/".join(staged))
    for name in sorted(existing & published, key=lambda name: name != _SUCCESS_MARKER):
        filesystem.move(spark, f"{path}/{name}", f"{run_dir}/replaced/{name}")
    for name in sorted(staged, key=lambda name: name == _SUCCESS_MARKER):
        filesystem.move(spark, f"{run_dir}/new/{name}", f"{path}/{name}")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the data read back from it."""
    publish_files(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
    return read_published(df.sparkSession, path, df.schema).select(
        *(f"`{name}`" for name in df.columns)
    )


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the data last published at ``path``, ignoring unmanaged files. The publish must have completed."""
    escaped_path = filesystem.escape_glob(path)
    if not filesystem.glob(spark, f"{escaped_path}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"nothing is published at {path}")
    names = _read_manifest_names(spark, path).intersection(
        filesystem.list_names(spark, path)
    )
    paths = [
        f"{escaped_path}/{filesystem.escape_glob(name)}"
        for name in sorted(names)
        if not name.startswith("_")
    ]
    return spark.read.load(paths, file_format, schema, basePath=path)


def _read_manifest_names(spark: SparkSession, path: str) -> set[str]:
    manifests = filesystem.glob(spark, f"{filesystem.escape_glob(path)}/_runs/*/names")
    return {
        name
        for manifest in manifests
        for name in filesystem.read_text(spark, manifest).split("/")
    }
