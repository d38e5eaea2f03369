"""Ordered operations within a group, safe for very large groups.

The fraud sequence rules compare each operation on a card with the card's
previous one, and the client timeline numbers a client's operations. A
window partitioned by card alone would put every operation of a busy card
into one task, and a single card can carry a large share of all rows.

Instead, rows are range-partitioned on the group key *and* the order
columns, so a large group is cut into several contiguous segments of
similar size. The window then runs per (group, segment). Only the first
group of a segment can continue from the previous segment, so fixing the
segment boundaries needs just one summary row per segment: the last row (or
the last group's running count) of each segment. That summary has at most
as many rows as there are segments, which is what makes its broadcast safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

SEG = "_segment"
POS = "_position"
#: The place of a row in the order of all rows: rises within a segment and from one segment to the next.
PLACE = "_place"
#: About how many rows one task sorts at most.
SEGMENT_ROWS = 500_000


def segments_for(spark: SparkSession, rows: int) -> int:
    """How many parts to deal ``rows`` into, so that a task's memory doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SEGMENT_ROWS))


def _num_segments(df: DataFrame, num_segments: int | None) -> int:
    return num_segments or segments_for(df.sparkSession, 0)


def _segmented(df: DataFrame, group: Sequence[str], order: Sequence[str], num_segments: int | None) -> DataFrame:
    """Range-partition and sort on group and order columns, and tag each row with its segment and place.

    The result is written to a run folder and read back: the windowed rows and
    the per-segment summary must see the same range bounds, which two range
    exchanges could sample differently. A lost executor costs no segment, and
    nothing stays behind that a later query over changed input could pick up.
    """
    keys = [F.col(c).asc_nulls_last() for c in (*group, *order)]
    n = _num_segments(df, num_segments)
    path = f"{new_run_dir(df.sparkSession, 'segments')}/rows"
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered.select("*", F.spark_partition_id().alias(SEG), F.monotonically_increasing_id().alias(PLACE)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _dealt(seg: DataFrame, group: Sequence[str], num_segments: int | None) -> DataFrame:
    """Deal the parts of each segment out for a window.

    Left to itself, the window would use the session's number of partitions, so each task would sort more as the table grows.
    """
    n = _num_segments(seg, num_segments)
    return seg.repartition(n, *group, SEG) if n > segments_for(seg.sparkSession, 0) else seg


def _last_rows(rows: DataFrame, seg: DataFrame) -> DataFrame:
    """The last one of ``rows`` in each segment.

    Its place is a number, so finding it needs no sort. The greatest row by the order columns would: it is text in part, and
    a task that reads many segments would sort them all.
    """
    last = seg.groupBy(SEG).agg(F.max(PLACE).alias(PLACE))
    return rows.join(F.broadcast(last), [SEG, PLACE])  # one row per segment


def _same_group(group: Sequence[str], prefix: str):
    cond = F.col(f"{prefix}exists")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
    return F.coalesce(cond, F.lit(False))


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  num_segments: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each carried column and ``has_prev`` for each row.

    Rows are ordered by ``order`` (NULLs last) within each ``group``; the
    first row of a group has ``has_prev = false`` and NULL ``prev_`` values.
    """
    seg = _segmented(df, group, order, num_segments)
    w = Window.partitionBy(*group, SEG).orderBy(PLACE)
    local = _dealt(seg, group, num_segments).select("*", F.row_number().over(w).alias(POS),
                                                    *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    tails = _last_rows(seg, seg)
    ws = Window.orderBy(SEG)  # one row per segment
    prev_tails = tails.select(SEG, F.lag(F.lit(True)).over(ws).alias("_pt_exists"),
                              *[F.lag(c).over(ws).alias(f"_pt_{c}") for c in (*group, *carry)])
    joined = local.join(F.broadcast(prev_tails), SEG, "left")
    continues = (F.col(POS) == 1) & _same_group(group, "_pt_")
    out = joined.select(
        *df.columns,
        *[F.when(continues, F.col(f"_pt_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry],
        ((F.col(POS) > 1) | continues).alias("has_prev"),
    )
    return out


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq",
                num_segments: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` (NULLs last).

    Rows tied on every order column take consecutive numbers in an arbitrary order.
    """
    seg = _segmented(df, group, order, num_segments)
    w = Window.partitionBy(*group, SEG).orderBy(PLACE)
    local = _dealt(seg, group, num_segments).select("*", F.row_number().over(w).alias(POS))
    # The position of a segment's last row tells how many rows its group has there.
    tails = _last_rows(local, seg)
    # Running count of the same last group over consecutive segments.
    wg = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ws = Window.orderBy(SEG)  # one row per segment
    cum = tails.withColumn("_cum", F.sum(POS).over(wg))
    prev_tails = cum.select(SEG, F.lag(F.lit(True)).over(ws).alias("_pt_exists"),
                            *[F.lag(c).over(ws).alias(f"_pt_{c}") for c in group],
                            F.lag("_cum").over(ws).alias("_pt_cum"))
    joined = local.join(F.broadcast(prev_tails), SEG, "left")
    offset = F.when(_same_group(group, "_pt_"), F.col("_pt_cum")).otherwise(F.lit(0))
    return joined.select(*df.columns, (F.col(POS) + offset).cast("int").alias(name))
