"""Changes to the shape of a filled silver table: fewer files, and further columns.

Both write silver's rows as a new compacted version beside the appended files.  Readers move to
it at once when it is complete, and streams go on reading appended files only, so they neither
miss a row nor see one again.  The files that a version stands for stay in place, for streams
that start over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.functions import pings as P
from pingflow.operators import quality
from pingflow.sources.tables import (
    AFTER,
    BRONZE,
    GOLD,
    PROMOTED,
    SILVER,
    append,
    compacted_path,
    conform,
    current_version,
    list_dir_names,
    path_exists,
    read_snapshot,
    read_table,
    with_columns,
    write_snapshot,
)
from pingflow.streaming.layout import Layout
from pingflow.streaming.lock import RootLock


def promoted_fields(spark: SparkSession, lay: Layout) -> dict[str, str]:
    """Columns of silver and gold that hold undeclared ping fields (column: field), oldest first."""
    if not path_exists(spark, lay.promoted):
        return {}
    listed = read_table(spark, lay.promoted, PROMOTED).orderBy("_applied_at", "column").collect()  # a row per change
    return {r["column"]: r["field"] for r in listed}


def write_silver(silver: DataFrame, path: str, columns: Iterable[str] = ()) -> None:
    """Silver's rows as its next version: a day's files each hold a range of trucks, and in them a
    truck's rows follow each other in time.  Days stay apart, as late pings look theirs up."""
    order = ("event_date", *quality.SILVER_KEYS)
    clustered = silver.repartitionByRange(*order).sortWithinPartitions(*order)
    write_snapshot(clustered, compacted_path(path), with_columns(SILVER, columns), "silver", ["event_date"])


def compact_silver(spark: SparkSession, root: str) -> bool:
    """Rewrite silver, grown by many small appends, into fewer files.  No row changes.

    Returns False, and writes nothing, if no row was appended since the last time.
    """
    lay = Layout(root)
    with RootLock(spark, lay.lock):
        version = current_version(spark, compacted_path(lay.silver)) or 0
        if f"{AFTER}={version}" not in list_dir_names(spark, lay.silver):
            return False
        columns = promoted_fields(spark, lay)
        write_silver(read_table(spark, lay.silver, with_columns(SILVER, columns)), lay.silver, columns)
        return True


def promote_field(spark: SparkSession, root: str, field: str, column: str) -> bool:
    """Make the undeclared ping field ``field``, a number, a column of silver and gold.

    The column comes last and is NULL where a ping lacks the field or holds no number there.
    Rows already there get the value of the ping that they were kept from, from bronze; nothing
    else in them changes.  Later passes fill new rows.  Returns False, and writes nothing, if
    the column is there already.
    """
    lay = Layout(root)
    with RootLock(spark, lay.lock):
        before = promoted_fields(spark, lay)
        if column in before:
            return False
        columns, line = [*before, column], ["source_file", "line_no"]
        value = P.rescued_number(F.col("_rescued_data"), field).alias(column)
        values = read_table(spark, lay.bronze, BRONZE).select(*line, value).where(F.col(column).isNotNull())
        silver = read_table(spark, lay.silver, with_columns(SILVER, before))
        write_silver(silver.join(values, line, "left"), lay.silver, columns)
        known = read_table(spark, lay.silver, with_columns(SILVER, columns)).where(F.col(column).isNotNull())
        gold = read_snapshot(spark, lay.gold, with_columns(GOLD, before))
        filled = gold.join(known.select(*quality.SILVER_KEYS, column), list(quality.SILVER_KEYS), "left")
        write_snapshot(filled, lay.gold, with_columns(GOLD, columns), "gold")
        entry = spark.range(1).select(F.lit(column).alias("column"), F.lit(field).alias("field"), F.current_timestamp().alias("_applied_at"))
        append(conform(entry, PROMOTED), lay.promoted)
        return True
