"""Intermediate tables on the cluster's shared storage, and joins that check a side's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.session import new_run_dir

#: A side of a join is sent to every executor only up to this many (narrow) rows.
BROADCAST_ROWS = 1_000_000


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that later steps neither
    repeat its work nor lose it with an executor."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for a broadcast join if a count shows at most ``rows`` rows; with more
    rows Spark plans a shuffle join.  Meant for staged tables, whose count reads no data."""
    return F.broadcast(df) if df.count() <= rows else df
