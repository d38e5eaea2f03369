"""Dimension loads over daily full snapshots.

Three policies are offered for a dimension fed by full daily snapshots:

* insert-only (the warehouse default): a key is inserted by the first day
  that lists it and never changed afterwards;
* type 1: new keys are inserted and changed attributes overwritten in place,
  with ``update_dt`` set to the batch time of the change;
* type 2: every run of days with one attribute value becomes a version with
  validity dates.

Each comes in two shapes: a daily step (previous dimension plus one staged
snapshot gives the next dimension) used by the warehouse load, and a
whole-history form over all snapshot rows tagged with ``batch_date``. The
whole-history forms use windows keyed by the dimension key whose size is at
most the number of delivered days, because snapshot rows are de-duplicated
per day (with partial aggregation) first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import FAR_FUTURE

TERMINAL_ATTRS = ("terminal_type", "terminal_city", "terminal_address")


def far_future() -> Column:
    return F.lit(FAR_FUTURE).cast("timestamp_ntz")


def _bounded(df: DataFrame) -> DataFrame:
    # Tables with one row per delivered day: the broadcast size is bounded by the day count.
    return F.broadcast(df)


def stamp_audit(df: DataFrame, create_dt: Column) -> DataFrame:
    """Add ``create_dt`` and the open-ended ``update_dt`` stamp."""
    return df.withColumn("create_dt", create_dt).withColumn("update_dt", far_future())


def attrs_differ(left: Sequence[str], right: Sequence[str]) -> Column:
    """True when any attribute differs as exact text; NULL to a value or back counts."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~F.col(a).eqNullSafe(F.col(b))
    return cond


# --- whole history --------------------------------------------------------------------------------

def insert_only_history(rows: DataFrame, key: str, batch_times: DataFrame) -> DataFrame:
    """Rows inserted by an insert-only load over all days, with their inserting ``batch_date``.

    Every row of a key's first listing day is inserted (a key listed twice
    that day is inserted twice); later changes and disappearances are ignored.
    """
    first = rows.groupBy(key).agg(F.min("batch_date").alias("batch_date"))
    inserted = rows.join(first, [key, "batch_date"])
    return stamp_audit(inserted.join(_bounded(batch_times.select("batch_date", "batch_time")), "batch_date", "left"),
                       F.col("batch_time")).drop("batch_time")


def terminal_cities(terminals_dim: DataFrame) -> DataFrame:
    """City lookup for the mart: the smallest city of each terminal in the dimension."""
    return terminals_dim.groupBy("terminal_id").agg(F.min("terminal_city").alias("terminal_city"))


def daily_values(rows: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per (batch_date, key): the key's single distinct value that day, or a conflict.

    ``value`` is a struct of the attributes, NULL when the day lists the key
    with more than one distinct row. Exact repeats count once.
    """
    distinct_rows = rows.select("batch_date", key, *attrs).distinct()
    return (distinct_rows.groupBy("batch_date", key)
            .agg(F.count(F.lit(1)).alias("variants"), F.min(F.struct(*attrs)).alias("value"))
            .select("batch_date", key, "variants",
                    F.when(F.col("variants") == 1, F.col("value")).alias("value")))


def scd1_history(rows: DataFrame, key: str, attrs: Sequence[str], batch_times: DataFrame) -> DataFrame:
    """Type-1 dimension after all days.

    Attributes are those of the latest accepted listing; ``create_dt`` is the
    batch time of the first accepted day, ``update_dt`` the batch time of the
    last day the attributes changed (open-ended if they never did). Keys
    listed with conflicting rows on a day are set aside for that day; keys
    missing from a snapshot keep their row.
    """
    vals = daily_values(rows, key, attrs).where(F.col("value").isNotNull())
    vals = vals.join(_bounded(batch_times.select("batch_date", "batch_time")), "batch_date", "left")
    w = Window.partitionBy(key).orderBy("batch_date")
    prev = F.lag("value").over(w)
    changed = prev.isNotNull() & ~prev.eqNullSafe(F.col("value"))
    marked = vals.withColumn("changed", changed)
    agg = marked.groupBy(key).agg(
        F.max_by("value", "batch_date").alias("value"),
        F.min_by("batch_time", "batch_date").alias("create_dt"),
        F.max(F.when(F.col("changed"), F.col("batch_time"))).alias("last_change"),
    )
    return agg.select(key, *[F.col(f"value.{a}").alias(a) for a in attrs], "create_dt",
                      F.coalesce("last_change", far_future()).alias("update_dt"))


def snapshot_dates(rows: DataFrame) -> DataFrame:
    """Distinct snapshot days with their position and the previous and next day."""
    w = Window.orderBy("batch_date")
    return (rows.select("batch_date").where(F.col("batch_date").isNotNull()).distinct()
            .select("batch_date", F.row_number().over(w).alias("day_index"),
                    F.lag("batch_date").over(w).alias("previous_date"),
                    F.lead("batch_date").over(w).alias("next_date")))


def scd2_history(rows: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Type-2 versions: runs of consecutive snapshot days listing a key with one value.

    A day listing the key with several different rows continues the current
    version. A version ends on the first snapshot day where the value differs
    or the key is missing; that day is ``valid_to`` (NULL when the run reaches
    the last snapshot).
    """
    dates = snapshot_dates(rows)
    vals = daily_values(rows, key, attrs).join(_bounded(dates.select("batch_date", "day_index")), "batch_date")
    w = Window.partitionBy(key).orderBy("day_index")
    island = F.col("day_index") - F.row_number().over(w)
    vals = vals.withColumn("island", island)
    wi = (Window.partitionBy(key, "island").orderBy("day_index")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = vals.withColumn("value", F.last("value", ignorenulls=True).over(wi)).where(F.col("value").isNotNull())
    prev_idx = F.lag("day_index").over(w)
    prev_val = F.lag("value").over(w)
    starts = prev_idx.isNull() | (F.col("day_index") != prev_idx + 1) | ~F.col("value").eqNullSafe(prev_val)
    runs = (filled.withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = runs.groupBy(key, "run").agg(F.min("day_index").alias("first_index"),
                                            F.max("day_index").alias("last_index"),
                                            F.first("value").alias("value"))
    starts_on = _bounded(dates.select(F.col("day_index").alias("first_index"), F.col("batch_date").alias("valid_from")))
    ends_on = _bounded(dates.select((F.col("day_index") - 1).alias("last_index"), F.col("batch_date").alias("valid_to")))
    out = versions.join(starts_on, "first_index").join(ends_on, "last_index", "left")
    return out.select(key, *[F.col(f"value.{a}").alias(a) for a in attrs], "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def snapshot_deletions(rows: DataFrame, key: str) -> DataFrame:
    """Keys present in one snapshot and missing from the next one, tagged with the later day."""
    dates = snapshot_dates(rows)
    ids = rows.select("batch_date", key).distinct()
    carried = (ids.join(_bounded(dates.select("batch_date", "next_date")), "batch_date")
               .where(F.col("next_date").isNotNull())
               .select(F.col("next_date").alias("batch_date"), key))
    return carried.join(ids, ["batch_date", key], "left_anti")


def snapshot_changes(rows: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per snapshot day after the first: new, changed, deleted and unchanged keys.

    A key's value on a day is its set of distinct attribute rows, compared as
    exact text with NULLs equal.
    """
    dates = snapshot_dates(rows)
    sets = (rows.groupBy("batch_date", key)
            .agg(F.array_sort(F.collect_set(F.struct(*attrs))).alias("value")))
    prev = (sets.join(_bounded(dates.select("batch_date", "next_date")), "batch_date")
            .where(F.col("next_date").isNotNull())
            .select(F.col("next_date").alias("batch_date"), key, F.col("value").alias("prev_value")))
    both = sets.join(prev, ["batch_date", key], "full")
    cur, old = F.col("value"), F.col("prev_value")
    counts = both.groupBy("batch_date").agg(
        F.count_if(old.isNull()).alias("new_ids"),
        F.count_if(cur.isNotNull() & old.isNotNull() & ~cur.eqNullSafe(old)).alias("changed_ids"),
        F.count_if(cur.isNull()).alias("deleted_ids"),
        F.count_if(cur.isNotNull() & old.isNotNull() & cur.eqNullSafe(old)).alias("unchanged_ids"),
    )
    later = _bounded(dates.where(F.col("previous_date").isNotNull()).select("batch_date"))
    cols = ["new_ids", "changed_ids", "deleted_ids", "unchanged_ids"]
    return (later.join(counts, "batch_date", "left")
            .select("batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


# --- daily steps ----------------------------------------------------------------------------------

def insert_new_keys(dim: DataFrame, stage: DataFrame, key: str, columns: Sequence[str],
                    batch_time: Column | None) -> DataFrame:
    """Staged rows whose key is not yet in the dimension, stamped when ``batch_time`` is given.

    Duplicated new keys within one batch are all inserted. Rows with a NULL
    key always count as new, as in a left join with an IS NULL test.
    """
    new = stage.select(*columns).join(dim.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return stamp_audit(new, batch_time) if batch_time is not None else new


def scd1_upsert(dim: DataFrame, stage: DataFrame, key: str, attrs: Sequence[str],
                batch_time: Column) -> tuple[DataFrame, DataFrame]:
    """One type-1 step: returns (next dimension, keys set aside as conflicting this batch).

    Changed rows keep ``create_dt`` and get ``update_dt = batch_time``; new
    keys are inserted with an open-ended ``update_dt``; keys missing from the
    snapshot keep their row. A key staged with more than one distinct row is
    set aside and keeps its stored row.
    """
    distinct_rows = stage.select(key, *attrs).distinct()
    counted = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("variants"),
                                             F.min(F.struct(*attrs)).alias("value"))
    conflicts = counted.where(F.col("variants") > 1).select(key, "variants")
    accepted = (counted.where(F.col("variants") == 1)
                .select(key, *[F.col(f"value.{a}").alias(f"new_{a}") for a in attrs], F.lit(True).alias("_staged")))
    joined = dim.select(key, *attrs, "create_dt", "update_dt", F.lit(True).alias("_in_dim")).join(accepted, key, "full")
    in_dim = F.coalesce(F.col("_in_dim"), F.lit(False))
    staged = F.coalesce(F.col("_staged"), F.lit(False))
    differs = attrs_differ(list(attrs), [f"new_{a}" for a in attrs])
    take_new = staged & (~in_dim | differs)
    cols = [F.when(take_new, F.col(f"new_{a}")).otherwise(F.col(a)).alias(a) for a in attrs]
    create = F.when(in_dim, F.col("create_dt")).otherwise(batch_time).alias("create_dt")
    update = (F.when(~in_dim, far_future())
              .when(staged & differs, batch_time).otherwise(F.col("update_dt")).alias("update_dt"))
    return joined.select(key, *cols, create, update), conflicts


def deleted_keys(dim: DataFrame, stage: DataFrame, key: str) -> DataFrame:
    """Dimension keys missing from a full snapshot."""
    return dim.select(key).distinct().join(stage.select(key).distinct(), key, "left_anti")


def apply_deletions(dim: DataFrame, stage: DataFrame, key: str, action: str = "flag") -> DataFrame:
    """Carry deletions of a full snapshot to the dimension.

    ``flag`` adds ``deleted`` (true for keys missing from the snapshot);
    ``drop`` removes those rows.
    """
    present = stage.select(key).distinct().withColumn("_present", F.lit(True))
    marked = dim.join(present, key, "left")
    if action == "drop":
        return marked.where(F.col("_present")).drop("_present")
    if action == "flag":
        return marked.withColumn("deleted", F.col("_present").isNull()).drop("_present")
    raise ValueError(f"unknown deletion action {action!r}; use 'flag' or 'drop'")
