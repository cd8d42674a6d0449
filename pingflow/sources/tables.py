"""Declared tables on plain Parquet: schemas, conforming writes and versioned snapshots.

Stock Spark cannot update Parquet rows in place, so tables come in two kinds:

* **append-only** tables (bronze, silver, quarantine) live in one directory and only
  ever receive new files.  A table that is rewritten now and then (silver) also has a
  compacted version beside it, which stands for all rows appended before it;
* **snapshot** tables (gold, the truck dimension, the position board) are rewritten as a
  whole new version directory ``v0000000001`` ...; readers take the highest version
  that carries ``_SUCCESS``.  A writer never overwrites a path that a reader may be
  scanning, and a half-written version is simply ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pingflow.session import new_run_dir

S, D, I, T, B = StringType(), DoubleType(), IntegerType(), TimestampType(), BooleanType()


def table_schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


ATTRIBUTES = ("make", "model", "capacity_lbs", "home_depot", "region", "driver")

BRONZE = table_schema(
    ("source_file", S, True), ("line_no", I, True),
    ("truck_id", S, True), ("latitude", S, True), ("longitude", S, True), ("event_ts", S, True),
    ("_rescued_data", S, True), ("_landed_at", T, True), ("_ingested_at", T, True),
)
SILVER = table_schema(
    ("truck_id", S, False), ("latitude", D, False), ("longitude", D, False), ("event_ts", T, False),
    ("source_file", S, True), ("line_no", I, True), ("_landed_at", T, True),
    ("_ingested_at", T, True), ("_processed_at", T, True), ("event_date", DateType(), True),
)
QUARANTINE = table_schema(
    ("truck_id", S, True), ("latitude", S, True), ("longitude", S, True), ("event_ts", S, True),
    ("reason", S, True), ("source_file", S, True), ("line_no", I, True), ("_landed_at", T, True),
    ("_ingested_at", T, True), ("_quarantined_at", T, True), ("landing_date", DateType(), True),
)
DIMENSION = table_schema(
    ("truck_id", S, False), ("make", S, True), ("model", S, True), ("capacity_lbs", I, True),
    ("home_depot", S, True), ("region", S, True), ("driver", S, True), ("_updated_at", T, True),
)
GOLD = table_schema(
    ("truck_id", S, False), ("latitude", D, True), ("longitude", D, True), ("event_ts", T, True),
    ("make", S, True), ("model", S, True), ("capacity_lbs", I, True), ("home_depot", S, True),
    ("region", S, True), ("driver", S, True), ("_updated_at", T, True), ("in_geofence", B, True),
)
#: Ledgers: changes made to tables, undeclared ping fields that became columns, landed files taken back, quarantined lines that became valid.
WITHDRAWN = table_schema(("source_file", S, False), ("_withdrawn_at", T, True))
MIGRATIONS = table_schema(("name", S, False), ("_applied_at", T, True))
PROMOTED = table_schema(("column", S, False), ("field", S, True), ("_applied_at", T, True))
REPAIRED = table_schema(("source_file", S, False), ("line_no", I, False), ("_repaired_at", T, True))


# --------------------------------------------------------------------------- file system
def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created in the same run (e.g. a failed attempt)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


# ------------------------------------------------------------------------ conforming
def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto a declared schema: columns by name, declared types and order.

    A declared column the input lacks is NULL.  A NULL in a NOT NULL column fails the
    job with ``raise_error`` before any file is committed, so the table is left as it was.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if not f.nullable:
            msg = f"NULL in NOT NULL column {table}.{f.name}"
            c = F.when(c.isNull(), F.raise_error(F.lit(msg)).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows, known as such to the planner: joins with them are dropped before anything runs."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, for reports that use rows
    several times and shouldn't parse the landed lines for each."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -------------------------------------------------------------------- append-only tables
def ensure_table(spark: SparkSession, path: str) -> None:
    """Create an append-only table directory if it is missing (empty table)."""
    if not path_exists(spark, path):
        make_dirs(spark, path)


#: Partition of appended rows: the compacted version that they follow.
AFTER = "after_version"


def compacted_path(path: str) -> str:
    return f"{path}_compacted"


def with_columns(schema: StructType, columns: Iterable[str]) -> StructType:
    """The schema with further nullable DOUBLE columns at its end."""
    return StructType([*schema.fields, *(StructField(c, D, True) for c in columns)])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch scan of an append-only table; a missing or empty table reads as no rows.

    Of a compacted table, the newest version and the rows appended after it: a new version
    takes over from all that it holds at the moment it is complete.
    """
    if not path_exists(spark, path):
        return empty(spark, schema)
    appended, names = spark.read.schema(schema).parquet(path), schema.names
    version = current_version(spark, compacted_path(path))
    if version is None:
        return appended.select(*names)
    whole = read_snapshot(spark, compacted_path(path), schema).select(*names)
    if AFTER not in appended.columns:
        return whole
    return whole.union(appended.where(F.col(AFTER) >= version).select(*names))


def without_listed(rows: DataFrame, ledger_path: str | None, schema: StructType) -> DataFrame:
    """``rows`` less those that a ledger lists by ``source_file`` (and ``line_no``, if it has
    one).  With no ledger, which is the usual case, ``rows`` themselves."""
    if ledger_path is None or not path_exists(rows.sparkSession, ledger_path):
        return rows
    keys = [f.name for f in schema.fields if not f.nullable]
    listed = read_table(rows.sparkSession, ledger_path, schema).select(*keys)
    return rows.join(listed, keys, "left_anti").select(*rows.columns)


def read_table_stream(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Rows appended to an append-only table since the stream's checkpoint; compaction adds none."""
    ensure_table(spark, path)
    reader = spark.readStream.schema(StructType([*schema.fields, StructField(AFTER, I, True)]))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.parquet(path).select(*schema.names)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_by_day(df: DataFrame, path: str, day: str, after: bool = False) -> None:
    """Append rows partitioned by ``day``: about one file for each, more for a day of many rows.
    ``after`` marks them as newer than the table's compacted version."""
    rows = df.hint("rebalance", day)
    if after:
        version = current_version(df.sparkSession, compacted_path(path)) or 0
        append(rows.withColumn(AFTER, F.lit(version)), path, [AFTER, day])
    else:
        append(rows, path, [day])


# ----------------------------------------------------------------------- snapshot tables
VERSION_PREFIX = "v"


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_dir_names(spark, path):
        if name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version (one with ``_SUCCESS``), or None for an empty table."""
    for v in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/{VERSION_PREFIX}{v:010d}/_SUCCESS"):
            return v
    return None


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType, drop: Sequence[str] = ()
) -> DataFrame:
    """Batch scan of a snapshot table's current version, less unwanted columns.

    Reading inside each micro-batch picks up a new version without restarting a stream.
    """
    v = current_version(spark, path)
    df = empty(spark, schema) if v is None else spark.read.schema(schema).parquet(
        f"{path}/{VERSION_PREFIX}{v:010d}"
    )
    return df.drop(*drop) if drop else df


def write_snapshot(df: DataFrame, path: str, schema: StructType, table: str = "table", partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the table's next version and return its number.

    The number follows every version directory on disk, committed or not, so a retry
    never reuses a half-written one and a restarted stream (whose batch ids start over)
    never collides with an earlier run.
    """
    spark = df.sparkSession
    nxt = max(_versions(spark, path), default=0) + 1
    conform(df, schema, table).write.mode("errorifexists").partitionBy(*partition_by).parquet(
        f"{path}/{VERSION_PREFIX}{nxt:010d}"
    )
    return nxt


def remove_own_version(spark: SparkSession, path: str, version: int) -> None:
    """Delete a version that this process wrote in the same run and has since replaced."""
    remove_own(spark, f"{path}/{VERSION_PREFIX}{version:010d}")
