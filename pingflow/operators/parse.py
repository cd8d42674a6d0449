"""From landed lines to raw pings: declared fields as text, undeclared fields set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions import pings as P


def _with_json(lines: DataFrame) -> DataFrame:
    """Drop empty lines and parse each remaining line once into ``_arr`` (see ``json_array_of_line``)."""
    return lines.filter(F.col("line") != "").withColumn("_arr", P.json_array_of_line(F.col("line")))


def with_json_object(lines: DataFrame) -> DataFrame:
    """Drop empty lines and parse each remaining line once into ``_obj``
    (``map<string, variant>``, NULL when the line is not exactly one JSON object)."""
    return P.evaluate_once(_with_json(lines), {"_obj": P.object_of_array(F.col("_arr"), F.col("line"))}).drop("_arr")


def parse_pings(lines: DataFrame, fields=P.DECLARED_FIELDS, keep_line: bool = False) -> DataFrame:
    """One row per non-empty line with the declared fields as text and ``_rescued_data``.

    A declared field is taken from the key with exactly its name: a JSON string gives its
    text, a number its decimal text, any other value its JSON text, null or absent NULL.
    A line that is not one JSON object gives NULL fields and is kept whole in
    ``_rescued_data``.  The table's schema never widens for new device fields.
    """
    arr, line = F.col("_arr"), F.col("line")
    texts = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    parsed = P.evaluate_once(_with_json(lines), {
        "_ping": P.object_of_array(arr, line, texts),
        "_undeclared": P.undeclared_json(P.object_of_array(arr, line), fields),
    })
    out = parsed.select(
        *lines.columns, *[F.col(f"_ping.{f}").alias(f) for f in fields],
        F.when(F.col("_ping").isNull(), P.corrupt_record(line)).otherwise(F.col("_undeclared")).alias("_rescued_data"),
    )
    return out if keep_line else out.drop("line")


def stamp_lineage(df: DataFrame, clock=None) -> DataFrame:
    """Add ``_ingested_at`` (processing time, or the given clock column)."""
    return df.withColumn("_ingested_at", clock if clock is not None else F.current_timestamp())


def rescued_fields(lines: DataFrame, fields=P.DECLARED_FIELDS) -> DataFrame:
    """Pings that carry undeclared keys, and lines that are not JSON objects.

    ``rescued_keys`` is the sorted list of undeclared top-level key names (empty for a
    non-object line); ``rescued`` is those fields as a JSON object, or the line wrapped as
    ``{"_corrupt_record": ...}``.
    """
    parsed = with_json_object(lines)
    obj = F.col("_obj")
    extra = P.undeclared(obj, fields)
    return parsed.select(
        "source_file",
        "line_no",
        F.when(obj.isNull(), F.array().cast("array<string>"))
        .otherwise(F.array_sort(F.map_keys(extra)))
        .alias("rescued_keys"),
        P.rescued_json(obj, F.col("line"), fields).alias("rescued"),
    ).filter(F.col("rescued").isNotNull())


def field_names(lines: DataFrame, fields=P.DECLARED_FIELDS) -> DataFrame:
    """One row per (ping, undeclared top-level key) for JSON-object pings."""
    parsed = with_json_object(lines).filter(F.col("_obj").isNotNull())
    return parsed.select(
        "source_file",
        "line_no",
        F.explode(F.map_keys(P.undeclared(F.col("_obj"), fields))).alias("field"),
    )


def malformed(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not exactly one complete JSON object."""
    return with_json_object(lines).filter(F.col("_obj").isNull()).select(
        "source_file", "line_no", "line"
    )
