"""Raw deliveries: a folder with one ``<table>.parquet`` file or directory per table.

Rows have the declared types, a ``row_id`` and a ``delivery_no``, but have not been validated.
The folder may also contain ``feed_files``, a table of unparsed CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.files import HadoopDirectory
from signalbox.schema import TABLES

_SCHEMAS = {
    **{name: spec.schema for name, spec in TABLES.items()},
    "feed_files": (
        "file_id bigint, package_id bigint, received_at timestamp_ntz, "
        "file_name string, content string"
    ),
}


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_raw(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream, ingesting Parquet files as they arrive in its directory."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    basename = f"{name}.parquet"
    # The streaming file source requires a directory or a glob, so match a single file with a glob.
    pattern = (
        f"{{{basename}}}"
        if HadoopDirectory(spark, folder).is_file(basename)
        else basename
    )
    return reader.parquet(f"{folder}/{pattern}")
