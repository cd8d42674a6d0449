"""Keyed merges on plain Parquet, written as joins.

Each merge returns the rows to write; the caller appends them (insert-only merges) or
writes them as a new table version (upserts).  Applying any merge twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"


def _null_safe_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks (insert-only merge; first stored row wins).

    Only the target's key columns are read, so the scan prunes every other column.
    """
    return source.join(target.select(*keys), on=list(keys), how="left_anti")


def insert_new_null_safe(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge where NULL matches NULL; planned as an equi-join on ``<=>``."""
    t = target.select(*keys).alias("_t")
    s = source.alias("_s")
    cond = reduce(lambda a, b: a & b, [F.col(f"_s.{k}").eqNullSafe(F.col(f"_t.{k}")) for k in keys])
    return s.join(t, on=cond, how="left_anti")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    stamp: Mapping[str, Column],
) -> DataFrame:
    """Merge a full export into a dimension (SCD type 1), never deleting.

    New keys are inserted; a present key is updated only when one of ``attrs`` differs
    under NULL-safe, exact comparison; unchanged and absent keys keep their row and
    their ``stamp`` columns (e.g. ``_updated_at``).  The result carries ``_action``
    ('inserted', 'updated', 'unchanged', 'absent_kept') and ``_changed`` (sorted names of
    the attributes that differ) for reporting; drop them before writing.
    """
    t = target.alias("_t")
    s = source.alias("_s")
    joined = t.join(s, on=[F.col(f"_t.{k}") == F.col(f"_s.{k}") for k in keys], how="full")
    t_present = reduce(lambda a, b: a & b, [F.col(f"_t.{k}").isNotNull() for k in keys])
    s_present = reduce(lambda a, b: a & b, [F.col(f"_s.{k}").isNotNull() for k in keys])
    changed_names = F.array_compact(
        F.array(*[F.when(_differs(F.col(f"_t.{a}"), F.col(f"_s.{a}")), F.lit(a)) for a in sorted(attrs)])
    )
    action = (
        F.when(~t_present, F.lit("inserted"))
        .when(~s_present, F.lit("absent_kept"))
        .when(F.size(changed_names) > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    take_source = F.col(ACTION).isin("inserted", "updated")
    staged = joined.withColumn(ACTION, action)
    cols = [
        F.coalesce(F.col(f"_t.{k}"), F.col(f"_s.{k}")).alias(k) for k in keys
    ] + [
        F.when(take_source, F.col(f"_s.{a}")).otherwise(F.col(f"_t.{a}")).alias(a) for a in attrs
    ] + [
        F.when(take_source, expr).otherwise(F.col(f"_t.{name}")).alias(name) for name, expr in stamp.items()
    ] + [
        F.col(ACTION),
        F.when(F.col(ACTION) == "updated", changed_names).otherwise(F.array().cast("array<string>")).alias("_changed"),
    ]
    return staged.select(*cols)


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("truck_id",),
    order: str = "event_ts",
) -> DataFrame:
    """Insert new keys; replace a whole row only when the source's ``order`` is strictly
    greater than a non-NULL target value.  Equal, older or NULL-target rows are kept as
    they are, audit columns included.  Adds ``_action`` ('inserted', 'replaced', 'kept').

    ``source`` must hold one row per key (see ``latest_per_key``) and carry every
    target column; the output has the target's columns.
    """
    cols = target.columns
    t = target.alias("_t")
    s = source.alias("_s")
    joined = t.join(s, on=[F.col(f"_t.{k}") == F.col(f"_s.{k}") for k in keys], how="full")
    t_present = reduce(lambda a, b: a & b, [F.col(f"_t.{k}").isNotNull() for k in keys])
    s_present = reduce(lambda a, b: a & b, [F.col(f"_s.{k}").isNotNull() for k in keys])
    action = (
        F.when(~t_present, F.lit("inserted"))
        .when(s_present & F.col(f"_t.{order}").isNotNull() & (F.col(f"_s.{order}") > F.col(f"_t.{order}")),
              F.lit("replaced"))
        .otherwise(F.lit("kept"))
    )
    staged = joined.withColumn(ACTION, action)
    take = F.col(ACTION).isin("inserted", "replaced")
    return staged.select(
        *[F.when(take, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c) for c in cols],
        F.col(ACTION),
    )


def keep_stamps(old: DataFrame, new: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """``new`` with the old ``stamp`` (an audit time) of every row that is otherwise as it was."""
    values = lambda df: F.struct(*[c for c in new.columns if c != stamp])
    was = old.select(*keys, F.col(stamp).alias("_was"), values(old).alias("_old"))
    same = F.col("_old").eqNullSafe(values(new))
    return new.join(was, list(keys), "left").withColumn(stamp, F.when(same, F.col("_was")).otherwise(F.col(stamp))).select(*new.columns)


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a nullable column at the end; a no-op when the column already exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def backfill_nulls(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Compute ``name`` only where it is NULL; set values (and every other column) stay."""
    return df.withColumn(name, F.coalesce(F.col(name), expr))
