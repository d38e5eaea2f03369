"""Keep the warehouse current from a folder where text files and workbooks land in any order.

Each micro-batch is a delivery of whole files. Their rows are kept beside the warehouse under the delivery's number, and
all days from the earliest one in it on are loaded again, so a file that lands late counts as if it had come in time. A
delivery that is replayed after a stop takes its own place, so no file is lost or counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.plans.corrections import reload_days
from cardwatch.plans.daily_load import LandingFeeds
from cardwatch.plans.warehouse import Warehouse

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The files of a landing folder and its subfolders as they arrive, whole: path and content."""
    return (spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true").load(landing_dir)
            .select("path", "content"))


def stream_landed_files(spark: SparkSession, files: DataFrame, bank_root: str, warehouse_root: str, checkpoint: str,
                        available_now: bool = True, **options) -> StreamingQuery:
    """Start the stream over ``files`` (path, content); with ``available_now`` it takes in everything landed and stops.

    The bank tables are read from ``bank_root``; ``options`` are those of the daily load.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.init()
    feeds = LandingFeeds(spark, None, bank_root, wh.path("landed"))

    def each(delivered: DataFrame, number: int) -> None:
        earliest = feeds.take_in(delivered, number)
        if earliest:
            reload_days(spark, wh, feeds, earliest, **options)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
