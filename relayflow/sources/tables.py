"""Fixed-schema readers for the relay log, the receiving log, the outbox and relays.

``source`` may be a folder holding ``<name>.parquet`` or the table path itself.
Columns are selected by name and cast to the fixed schema, so extra columns in
storage are ignored and Parquet's pushdown and pruning still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow import schemas
from relayflow.session import configure


def table_path(source: str, name: str) -> str:
    source = source.rstrip("/")
    if source.endswith(".parquet") or source.endswith(f"/{name}"):
        return source
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    configure(spark)
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(source, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_frames(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "frames")


def read_inbound(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "inbound")


def read_outbox(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "outbox")


def read_relays(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "relays")
