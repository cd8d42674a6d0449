"""Reports over the layers: counts, key checks, lag, lateness and reconciliation.

All are aggregations or joins that Spark partitions and pre-aggregates; none collects
rows to the driver.  Where a per-truck scan would put one busy truck into a single
task, the work is split by landing hour first (see ``late_rows``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.pings import utc_date
from pingflow.operators.quality import QUARANTINE_KEYS
from pingflow.sources.tables import ATTRIBUTES


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# ----------------------------------------------------------------------------- counts
def layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row with each table's row count, as uncorrelated scalar subqueries."""
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1).select(
        *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in tables.items()]
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def key_health(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: rows, keys held more than once, rows with a NULL key column."""
    parts = []
    for name, (df, keys) in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.max(any_null.cast("int")).alias("null_key"),
        )
        parts.append(per_key.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col("null_key") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def ordered_report(df: DataFrame, columns: Sequence[str], order: Sequence[str] = ("truck_id",)) -> DataFrame:
    """Selected columns in code-point order of ``order`` (a global, range-partitioned sort)."""
    return df.select(*columns).orderBy(*order)


# ------------------------------------------------------------------------ lateness
def late_rows(silver: DataFrame, bucket: str = "hour") -> DataFrame:
    """Silver rows that landed after a newer ping of the same truck.

    For each row, the greatest event time among the truck's rows that landed earlier
    (by ``_landed_at``, ``source_file``, ``line_no``) is the truck's running maximum.  To
    keep a busy truck from landing in one task, rows are cut into landing ``bucket``s:
    the maximum of all earlier buckets comes from a small per-(truck, bucket) aggregate,
    and the running maximum inside a bucket is a window over (truck, bucket) only.
    """
    b = silver.withColumn("_bucket", F.date_trunc(bucket, "_landed_at"))
    per_bucket = b.groupBy("truck_id", "_bucket").agg(F.max("event_ts").alias("_bmax"))
    before = Window.partitionBy("truck_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("truck_id", "_bucket", F.max("_bmax").over(before).alias("_prior"))
    inside = (
        Window.partitionBy("truck_id", "_bucket")
        .orderBy("_landed_at", "source_file", "line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prefix = b.join(prefix, on=["truck_id", "_bucket"], how="inner")
    newest_earlier = F.greatest(F.col("_prior"), F.max("event_ts").over(inside))
    return (
        with_prefix.withColumn("_newer", newest_earlier)
        .filter(F.col("_newer") > F.col("event_ts"))
        .select(
            "truck_id", "event_ts", "_landed_at",
            seconds_between(F.col("_newer"), F.col("event_ts")).alias("behind_seconds"),
        )
    )


def future_rows(silver: DataFrame) -> DataFrame:
    """Silver rows stamped after their file landed; ``is_current`` marks gold's row."""
    latest = silver.groupBy("truck_id").agg(F.max("event_ts").alias("_latest"))
    ahead = silver.filter(F.col("event_ts") > F.col("_landed_at"))
    return ahead.join(latest, on="truck_id", how="inner").select(
        "truck_id", "event_ts", "_landed_at",
        seconds_between(F.col("event_ts"), F.col("_landed_at")).alias("ahead_seconds"),
        (F.col("event_ts") == F.col("_latest")).alias("is_current"),
    )


def arrival_lag_by_day(valid: DataFrame) -> DataFrame:
    lag = seconds_between(F.col("_landed_at"), F.col("event_ts"))
    return valid.select(utc_date(F.col("_landed_at")).alias("landing_date"), lag.alias("lag")).groupBy(
        "landing_date"
    ).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_over_hour"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
        F.max("lag").alias("max_lag_seconds"),
    )


def arrival_lag_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 of landing lag per landing day from a mergeable sketch
    (``percentile_approx``), so a busy day never gathers its rows in one place."""
    lag = seconds_between(F.col("_landed_at"), F.col("event_ts"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return valid.select(utc_date(F.col("_landed_at")).alias("landing_date"), lag.alias("lag")).groupBy(
        "landing_date"
    ).agg(F.count(F.lit(1)).alias("pings"), q.alias("_q")).select(
        "landing_date", "pings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def active_trucks_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct trucks per event day from a HyperLogLog++ sketch, with exact ping counts."""
    return silver.groupBy(utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.approx_count_distinct("truck_id", rsd).cast("double").alias("trucks"),
        F.count(F.lit(1)).alias("pings"),
    )


# --------------------------------------------------------------------- reconciliation
def landing_inventory(lines: DataFrame, valid: DataFrame) -> DataFrame:
    files = lines.groupBy("source_file").agg(
        F.min("_landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    span = valid.groupBy("source_file").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    return files.join(span, on="source_file", how="left")


def validation_balance(lines: DataFrame, classified: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    per_line = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("empty"),
    )
    per_ping = classified.groupBy("source_file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    kept = silver.groupBy("source_file").agg(F.count(F.lit(1)).alias("silver_kept"))
    quar = quarantine.groupBy("source_file").agg(F.count(F.lit(1)).alias("quarantined"))
    zero = F.lit(0).cast("bigint")
    return (
        per_line.join(per_ping, "source_file", "left")
        .join(kept, "source_file", "left")
        .join(quar, "source_file", "left")
        .select(
            "source_file", "lines", "empty",
            (F.col("lines") - F.col("empty")).alias("pings"),
            F.coalesce("valid", zero).alias("valid"),
            F.coalesce("rejected", zero).alias("rejected"),
            F.coalesce("silver_kept", zero).alias("silver_kept"),
            F.coalesce("quarantined", zero).alias("quarantined"),
        )
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content (lines in order) repeats an earlier-landed file.

    Files are first grouped by an order-sensitive fingerprint (line count plus two
    independent hashes of every (line_no, line)); each candidate is then verified line
    by line against the earliest file of its group with a join, so a hash collision can
    never report a false duplicate.
    """
    fp = lines.groupBy("source_file").agg(
        F.min("_landed_at").alias("_landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.bit_xor(F.hash("line", "line_no").cast("bigint")).alias("_h2"),
    )
    w = Window.partitionBy("lines", "_h1", "_h2")
    first = F.min(F.struct("_landed_at", "source_file")).over(w)
    cands = fp.withColumn("_first", first).filter(
        F.col("_first.source_file") != F.col("source_file")
    ).select("source_file", F.col("_first.source_file").alias("original_file"), "lines")
    a = lines.select("source_file", "line_no", "line").alias("a")
    o = lines.select(F.col("source_file").alias("original_file"), "line_no", F.col("line").alias("o_line"))
    o = o.join(cands.select("original_file"), "original_file", "left_semi")  # before lines are shuffled
    matched = (
        cands.join(a, "source_file")
        .join(o, ["original_file", "line_no"])
        .groupBy("source_file", "original_file", "lines")
        .agg(F.count(F.when(F.col("line") == F.col("o_line"), 1)).alias("_same"))
    )
    return matched.filter(F.col("_same") == F.col("lines")).select("source_file", "original_file", "lines")


# ------------------------------------------------------------------------- dimension
def unknown_trucks(silver: DataFrame, dim: DataFrame) -> DataFrame:
    missing = silver.join(dim.select("truck_id"), "truck_id", "left_anti")
    return missing.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def silent_trucks(dim: DataFrame, silver: DataFrame) -> DataFrame:
    return dim.join(silver.select("truck_id"), "truck_id", "left_anti").select(
        "truck_id", "home_depot", "driver"
    )


def stale_attributes(gold: DataFrame, dim: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    g = gold.select("truck_id", *attrs).alias("g")
    d = dim.select("truck_id", *attrs).alias("d")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"g.{a}").eqNullSafe(F.col(f"d.{a}")), F.lit(a)) for a in sorted(attrs)
    ]))
    return g.join(d, F.col("g.truck_id") == F.col("d.truck_id"), "left").select(
        F.col("g.truck_id").alias("truck_id"), diff.alias("stale")
    ).filter(F.size("stale") > 0)


def geofence_occupancy(gold: DataFrame) -> DataFrame:
    return gold.groupBy("region").agg(
        F.count(F.lit(1)).alias("trucks"),
        F.count(F.when(F.col("in_geofence"), 1)).alias("inside"),
    )


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected pings per reason, and how many quarantine rows they make (one per payload and
    file, which also settles the reason)."""
    payloads = rejected.groupBy("reason", *QUARANTINE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    return payloads.groupBy("reason").agg(F.sum("_copies").alias("rejected"), F.count(F.lit(1)).alias("quarantined"))


def quarantine_by_file(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


def rescued_field_counts(fields: DataFrame) -> DataFrame:
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("source_file").alias("files")
    )


def duplicate_ping_keys(valid: DataFrame) -> DataFrame:
    return valid.groupBy("truck_id", "event_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("latitude", "longitude").alias("distinct_positions"),
        F.count_distinct("source_file").alias("files"),
    ).filter(F.col("copies") > 1)


def batch_dedupe(valid: DataFrame) -> DataFrame:
    """Per landed file: one row per key, coordinates of its smallest line, and copies."""
    return valid.groupBy("source_file", "truck_id", "event_ts").agg(
        F.min(F.struct("line_no", "latitude", "longitude")).alias("_f"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "source_file", "truck_id", "event_ts",
        F.col("_f.latitude").alias("latitude"), F.col("_f.longitude").alias("longitude"),
        F.col("_f.line_no").alias("first_line"), "copies",
    )


def table_diff(before: DataFrame, after: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows added, changed and removed between two states of a table (one row).

    With keys: added/removed count keys present on one side only, changed counts keys on
    both sides whose rows differ in any column (audit times included, NULL equal to
    NULL).  Without keys, rows are compared whole as multisets and nothing is "changed".
    """
    if not keys:
        return before.sparkSession.range(1).select(
            after.exceptAll(before).agg(F.count(F.lit(1))).scalar().alias("rows_added"),
            F.lit(0).cast("bigint").alias("rows_changed"),
            before.exceptAll(after).agg(F.count(F.lit(1))).scalar().alias("rows_removed"),
        )
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    j = b.join(a, list(keys), "full")
    return j.agg(
        F.count(F.when(F.col("_b").isNull(), 1)).alias("rows_added"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull()
                       & ~F.col("_b").eqNullSafe(F.col("_a")), 1)).alias("rows_changed"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias("rows_removed"),
    )


def fault_log(silver: DataFrame) -> DataFrame:
    """Fault codes in the ``diag`` object (as text) that a silver row's ping carried.

    ``codes`` is its array of codes, of which strings count, and ``fw`` the firmware, if a string.
    One row per truck and code: in how many pings, from when to when, and the firmware in the last.
    """
    diag = F.try_parse_json("diag").try_cast("map<string,variant>")
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))
    codes = F.array_distinct(F.array_compact(F.transform(diag["codes"].try_cast("array<variant>"), text)))
    reported = silver.where("diag IS NOT NULL").select("truck_id", "event_ts", text(diag["fw"]).alias("fw"), F.explode(codes).alias("code"))
    return reported.groupBy("truck_id", "code").agg(
        F.count("*").alias("reports"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.max_by("fw", "event_ts").alias("fw")
    )
