"""How many trucks were active in any range of days, from figures stored once per day.

A day's figures are its number of pings and a HyperLogLog sketch of its trucks.  Sketches of
several days merge into that of all their trucks, so a truck active on many days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DateType, LongType

from pingflow.sources.tables import SILVER, WITHDRAWN, read_snapshot, read_table, read_table_stream, table_schema, without_listed, write_snapshot

FIGURES = table_schema(("day", DateType(), False), ("trucks", BinaryType(), True), ("pings", LongType(), True))
#: Sketches of 2 ** 14 registers err by 0.8 % on average.
SKETCH_BITS = 14


def daily_figures(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.col("event_date").alias("day")).agg(F.hll_sketch_agg("truck_id", SKETCH_BITS).alias("trucks"), F.count("*").alias("pings"))


def update_figures(spark: SparkSession, days: Sequence[date], silver: DataFrame, figures_path: str) -> None:
    """Take the figures of ``days`` anew from silver, of which only those days are read."""
    stored = read_snapshot(spark, figures_path, FIGURES).where(~F.col("day").isin(days))
    write_snapshot(stored.unionByName(daily_figures(silver.where(F.col("event_date").isin(days)))), figures_path, FIGURES, "figures")


def keep_figures(spark: SparkSession, silver_path: str, figures_path: str, checkpoint: str, trigger: dict | None = None,
                 withdrawn_path: str | None = None) -> StreamingQuery:
    """Start the stream that brings the figures of every day with new pings up to date.

    Days are counted anew rather than added to, so a batch that is worked off twice counts once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("event_date").distinct().collect()]  # one value per calendar day
        if days:
            update_figures(spark, days, without_listed(read_table(spark, silver_path, SILVER), withdrawn_path, WITHDRAWN), figures_path)

    w = read_table_stream(spark, silver_path, SILVER).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def trucks_by_range(figures: DataFrame) -> DataFrame:
    """For every two days with figures, the first not after the second: the estimated number of
    trucks active from one to the other, and the exact number of pings.

    Each range adds one day to the one before, so its sketch is merged once.
    """
    first = figures.select(F.col("day").alias("from_date"))
    ranges = first.join(figures.withColumnRenamed("day", "to_date"), F.col("from_date") <= F.col("to_date"))
    so_far = Window.partitionBy("from_date").orderBy("to_date")
    return ranges.select(
        "from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("trucks").over(so_far)).cast("double").alias("trucks"), F.sum("pings").over(so_far).alias("pings")
    )
