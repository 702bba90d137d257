"""Purchase lots as a stream: documents and lines wait for each other in Spark's state store.

Copies of a document or line are dropped by id, also if they arrive batches later,
and each line meets its document once, in whatever order they come.  A batch reads
only its own files; what earlier batches brought lies in the state store, on disk
and spread by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.schema import SCHEMAS

FILES_PER_BATCH = 100
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of raw table ``name`` arriving in ``folder``, in file
    order, with the table's declared schema.

    The table may be files named after it or folders of part files."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (``availableNow``).  State is kept on disk, not on the heap."""
    spark = stream.sparkSession
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ON_DISK)
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_PROVIDER, before)
    query.awaitTermination()


def document_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving purchase documents with lower-case ids, each once."""
    return file_stream(spark, folder, "purchase_header", files_per_batch).withColumn("header_id", F.lower("header_id")).dropDuplicates(["header_id"])


def lot_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving lines joined to their documents: each lot once, in the batch that completes it."""
    lines = file_stream(spark, folder, "purchase_line", files_per_batch)
    lines = lines.withColumns({c: F.lower(c) for c in ("line_id", "header_id")}).dropDuplicates(["line_id"])
    return lines.join(document_stream(spark, folder, files_per_batch), "header_id").select(
        "line_id", "header_id", "unit_id", "business_date", "entered_at", "item_id", "quantity", "cost"
    )
