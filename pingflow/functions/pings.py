"""Ping schema, parsing expressions, the six validation rules and the yard geofence.

Everything here is a Spark ``Column`` expression built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four declared payload fields of a ping line, in table order.
DECLARED_FIELDS = ("truck_id", "latitude", "longitude", "event_ts")

# Rejection reasons, in the order the rules are checked (first failing rule wins).
REASON_MISSING_ID = "missing truck_id"
REASON_BAD_TS = "missing or invalid event_ts"
REASON_BAD_LAT = "missing or invalid latitude"
REASON_BAD_LON = "missing or invalid longitude"
REASON_LAT_RANGE = "latitude out of range"
REASON_LON_RANGE = "longitude out of range"

# An ISO-8601 instant: date, 'T' or one space, hh:mm:ss, optional fraction, optional
# 'Z' or +hh:mm / -hh:mm offset.  Anything else (bare numbers, a date alone, a time
# alone, free text) is not an instant, even where Spark's cast would accept it.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# A decimal number with optional exponent and surrounding white space, or one of the
# special values NaN, Infinity, -Infinity.  Rejects '41,8', '41.8d', '1_0' and ''.
DECIMAL_NUMBER = (
    r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*\z"
)


@dataclass(frozen=True)
class GeoBox:
    """A closed latitude/longitude box; bounds are inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """Three-valued test: NULL coordinates give NULL unless the other is outside."""
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


# The depot yard: latitude 41.80 to 41.90, longitude -87.70 to -87.60.
YARD = GeoBox(lat_min=41.80, lat_max=41.90, lon_min=-87.70, lon_max=-87.60)


def evaluate_once(df, exprs: dict):
    """Add columns computed in one ``Generate`` node (``inline`` of a one-row array).

    Catalyst pushes filters below projections by inlining the projected expressions,
    so a filter on a value derived from a parsed line would parse the line once per
    reference.  A filter on a generator's output cannot move below the generator, so
    the expressions here are evaluated exactly once per row.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(packed)))


def _seal(line: Column) -> Column:
    """Text that no line holds by chance: its own hash."""
    return F.xxhash64(line).cast("string")


def json_array_of_line(line: Column) -> Column:
    """The line and its seal, parsed together as a variant array (NULL if invalid).

    ``try_parse_json`` ignores text after the first value.  With the seal as the second of
    two elements, a second value, a closing bracket or other text after the line's value
    shows: the seal is missing or in another place.

    The variant parser refuses objects that repeat a key.  Those are read as plain text
    values, and a key's last value counts.
    """
    parse = lambda value: F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), _seal(line), F.lit('"]')))
    text = F.from_json(F.concat(F.lit("["), line, F.lit(',{"seal":"'), _seal(line), F.lit('"}]')), "array<map<string,string>>")
    entries = F.filter(F.transform(F.array(text), lambda t: F.when((F.size(t) == 2) & (F.get(t, 1)["seal"] == _seal(line)), F.map_entries(F.get(t, 0)))), lambda e: e.isNotNull())
    last = F.transform(entries, lambda e: F.map_from_entries(
        F.filter(e, lambda x, i: ~F.exists(F.slice(e, i + 2, F.size(e)), lambda y: y["key"] == x["key"]))
    ))
    return F.coalesce(parse(line), parse(F.to_json(F.get(last, 0))))


def object_of_array(arr: Column, line: Column, data_type: str = "map<string,variant>") -> Column:
    """The line's value as a map, or as a struct of some of its fields, when it is a single object."""
    return F.when(F.try_variant_get(arr, "$[1]", "string") == _seal(line), F.try_variant_get(arr, "$[0]", data_type))


def utc_date(instant: Column) -> Column:
    """The instant's calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def field_text(obj: Column, name: str) -> Column:
    """A declared field as text: strings unescaped, numbers as decimal text, other
    values as their JSON text; JSON null or an absent key gives NULL."""
    return obj.getItem(name).cast("string")


def undeclared(obj: Column, declared=DECLARED_FIELDS) -> Column:
    """The object's entries whose key is not one of the declared fields (exact match)."""
    return F.map_filter(obj, lambda k, v: ~k.isin(*declared))


def undeclared_json(obj: Column, declared=DECLARED_FIELDS) -> Column:
    """Undeclared fields as a JSON object text, NULL when there are none."""
    extra = F.filter(F.array(undeclared(obj, declared)), lambda fields: F.size(fields) > 0)  # evaluated once, used twice
    return F.to_json(F.get(extra, 0))


def rescued_json(obj: Column, line: Column, declared=DECLARED_FIELDS) -> Column:
    """``undeclared_json``; a line that is not a JSON object is kept whole as ``{"_corrupt_record": line}``."""
    return F.when(obj.isNull(), corrupt_record(line)).otherwise(undeclared_json(obj, declared))


def corrupt_record(line: Column) -> Column:
    return F.to_json(F.struct(line.alias("_corrupt_record")))


def rescued_field(rescued: Column, name: str) -> Column:
    """An undeclared field of ``_rescued_data`` as text (see ``field_text``)."""
    fields = F.when(F.contains(rescued, F.lit(name)), F.try_parse_json(rescued)).try_cast("map<string,variant>")
    return field_text(fields, name)


def rescued_number(rescued: Column, name: str) -> Column:
    """An undeclared field, read as coordinates are; NULL if it isn't a number."""
    return clean_number(rescued_field(rescued, name))


def clean_id(raw: Column) -> Column:
    """Trim ASCII spaces only; tabs, no-break spaces and case are kept."""
    return F.trim(raw)


def clean_instant(raw: Column) -> Column:
    """Read an ISO-8601 instant; no offset means UTC; digits past microseconds drop."""
    has_offset = raw.endswith("Z") | F.substring(raw, -6, 1).isin("+", "-")  # of text that is an instant
    zoned = F.when(has_offset, raw).otherwise(F.concat(raw, F.lit("Z")))
    return F.when(raw.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def clean_number(raw: Column) -> Column:
    """Read a decimal number as DOUBLE; anything else gives NULL."""
    return F.when(raw.rlike(DECIMAL_NUMBER), raw.try_cast("double"))


def reject_reason(id_: Column, ts: Column, lat: Column, lon: Column) -> Column:
    """The first failing rule's reason, or NULL for a valid ping.

    NaN and the infinities fail the range rules: ``between`` is false for them.
    """
    return (
        F.when(id_.isNull() | (id_ == ""), F.lit(REASON_MISSING_ID))
        .when(ts.isNull(), F.lit(REASON_BAD_TS))
        .when(lat.isNull(), F.lit(REASON_BAD_LAT))
        .when(lon.isNull(), F.lit(REASON_BAD_LON))
        .when(~lat.between(-90.0, 90.0) | F.isnan(lat), F.lit(REASON_LAT_RANGE))
        .when(~lon.between(-180.0, 180.0) | F.isnan(lon), F.lit(REASON_LON_RANGE))
    )
