"""Streaming readers for the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayflow import schemas
from relayflow.session import configure


def stream_path(source: str, name: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob."""
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        folder, _, file = source.rpartition("/")
        return f"{folder}/{file.replace('.', '[.]')}"
    return f"{source}/{name}[.]parquet"


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source, name))


def run_available(query_builder, checkpoint: str):
    """Start a stream writer with ``trigger(availableNow=True)`` and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
