"""Intermediate tables on the cluster's shared storage.

Materializing a result truncates its lineage, protects it from executor loss, and gives the optimizer
accurate size statistics. Everything is written under ``spark.checkpoint.dir``. Intermediate tables are
removed when their ``scratch_scope`` ends, or at process exit if they were created outside a scope.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.sources import filesystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="outskirts-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return _unique_path(_scope.get() or f"{get_shared_root(spark)}/outskirts", prefix)


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_process_scratch_dir(context: SparkContext, root: str) -> str:
    """Return the directory for intermediate tables created outside any ``scratch_scope``."""
    scratch_dir = _unique_path(f"{root}/outskirts", "scope")
    remove = filesystem.make_remover(context, scratch_dir)

    @atexit.register
    def cleanup_if_spark_running() -> None:
        with suppress(Py4JError, ConnectionError):
            remove()

    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's intermediate tables on exit. DataFrames that read them are valid only inside the block."""
    scratch_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.remove(spark, scratch_dir)


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back, using ``session`` if given."""
    spark = session or rows.sparkSession
    path = _unique_path(
        _scope.get()
        or _get_process_scratch_dir(spark.sparkContext, get_shared_root(spark)),
        "step",
    )
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]
