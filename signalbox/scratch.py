"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from signalbox.files import HadoopDirectory

# Intermediate result folders, keyed by application id and checkpoint folder.
_INTERMEDIATE_FOLDERS: dict[tuple[str, str], str] = {}

# Overrides the intermediate folder while ``materialize_with_cleanup`` builds a result.
_SCOPED_FOLDER: ContextVar[str | None] = ContextVar("steps", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    local_temp_folder = HadoopDirectory(spark, f"file://{tempfile.gettempdir()}")
    context.setCheckpointDir(local_temp_folder.create_temporary("signalbox"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for use when no output path is given."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage, avoids recomputation and gives the planner accurate size statistics.
    The files are removed when the application ends.
    """
    spark = rows.sparkSession
    path = f"{_SCOPED_FOLDER.get() or _get_intermediate_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it created."""
    with HadoopDirectory(
        spark, _get_intermediate_folder(spark)
    ).temporary() as temp_folder:
        token = _SCOPED_FOLDER.set(temp_folder)
        try:
            rows = build()
        finally:
            _SCOPED_FOLDER.reset(token)
        return materialize(rows)


def _get_intermediate_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = spark.sparkContext.applicationId, parent
    if key not in _INTERMEDIATE_FOLDERS:
        _INTERMEDIATE_FOLDERS[key] = HadoopDirectory(spark, parent).create_temporary(
            "intermediates"
        )
    return _INTERMEDIATE_FOLDERS[key]
