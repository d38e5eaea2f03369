"""Writing warehouse tables and the report export.

Tables keyed by the batch day are written one ``batch_date`` partition at a
time: running a day again overwrites that day's output and never touches other days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.report import REPORT_COLUMNS

EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXPORT_COLUMNS = ("row_index", "event_dt", "passport", "fio", "phone", "event_type", "report_dt")


def run_together(*writes: Callable[[], None]) -> None:
    """Run independent writes as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for write in [pool.submit(write) for write in writes]:
            write.result()


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table (staging tables); returns the rows as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch_partition(df: DataFrame, path: str) -> None:
    """Replace the ``batch_date`` partitions present in ``df`` and leave all others alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(path))


def replace_day(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace a day's whole ``batch_date`` partition, also by nothing."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch_date={day}")


def export_name(watermark) -> str:
    """``report_<yyyy-MM-dd_HHmmss>`` of the newest loaded operation time (no colons in file names)."""
    return "report_" + watermark.strftime("%Y-%m-%d_%H%M%S")


def export_report_csv(report: DataFrame, directory: str, name: str) -> str:
    """Write the report as one UTF-8 CSV file with a header and a 0-based unnamed index column.

    Times are written ``yyyy-MM-dd HH:mm:ss``, NULLs as empty fields, and
    text exactly (trailing spaces kept). An empty report gives a header-only
    file. Rows are numbered in the order in which they reach the file, without
    a sort. The finished file gets its name in one step, in place of an earlier
    one. Returns its path; a failed write raises.
    """
    numbered = report.repartition(1).select(F.monotonically_increasing_id().alias(""), *REPORT_COLUMNS)
    out, unfinished = f"{directory.rstrip('/')}/{name}.csv", f"{directory.rstrip('/')}/_{name}-{uuid.uuid4().hex}"
    (numbered.write
     .options(header=True, timestampNTZFormat=EXPORT_TIME_FORMAT, ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False, emptyValue="", encoding="UTF-8")
     .csv(unfinished))
    move_only_file(report.sparkSession, unfinished, out)
    return out


def move_only_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one data file that a job wrote to ``folder`` to ``target``, on whatever file system they are."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    files = hadoop.FileContext.getFileContext(source.toUri(), spark._jsc.hadoopConfiguration())
    (part,) = files.util().globStatus(hadoop.Path(source, "part-*"))
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files.rename(part.getPath(), hadoop.Path(target), overwrite)
    files.delete(source, True)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back as text fields, with ``row_index`` as an integer."""
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    df = (spark.read.schema(schema)
          .options(header=True, enforceSchema=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                   encoding="UTF-8")
          .csv(path))
    return df.withColumn("row_index", F.col("row_index").cast("int"))


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows with lists in them as one file of JSON lines; return the file read back."""
    df.repartition(1).write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
