"""Streaming ingestion of request messages.

Messages are read as a file stream with the declared schema. Each micro-batch
drops the messages that the request table or the quarantine already holds,
validates the others with the same expression as the batch path and appends
them. The tables themselves say what is stored, so nothing else is remembered:
a batch that runs again after a failure adds only what is missing, a delivery
repeated after months is dropped, and the stream keeps no growing state. The
running counts work alike, with a table of the messages they have counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.operators import requests as rq
from logsift.sources.tables import SCHEMAS
from logsift.session import path_kind, ship_package


def table_stream(spark: SparkSession, path: str, table: str = "requests_raw",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` as its Parquet files arrive: those of the folder ``path``, or that one file."""
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(path)
    folder, file_glob = (path, "*.parquet") if kind == "folder" else path.rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stored_tables(spark: SparkSession, folders: list[str], *columns: str) -> DataFrame | None:
    """``columns`` of those ``folders`` that have been written, as one table."""
    tables = [spark.read.parquet(f).select(*columns) for f in folders if path_kind(spark, f)]
    return reduce(DataFrame.unionByName, tables) if tables else None


def new_messages(batch: DataFrame, folders: list[str]) -> DataFrame:
    """One delivery of each message in ``batch`` that none of the tables in ``folders`` holds.

    Message numbers rise with time, so of a long table only the files around
    the numbers of the batch are read, and only their ``msg_id``."""
    stored = stored_tables(batch.sparkSession, folders, "msg_id")
    if stored is not None:
        low, high = batch.agg(F.min("msg_id"), F.max("msg_id")).first()
        if low is not None:
            batch = batch.join(stored.where(F.col("msg_id").between(low, high)), "msg_id", "left_anti")
    return batch.dropDuplicates(["msg_id"])


def start_ingest(stream: DataFrame, accepted_dir: str, rejects_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate new messages and append them to the request table or the quarantine.

    Starting again with the same folders goes on where the last start ended.
    ``start`` counts the starts that stored something; each row keeps the one
    that stored it."""
    spark = stream.sparkSession
    ship_package(spark)
    folders = [accepted_dir, rejects_dir]
    earlier = stored_tables(spark, folders, "start")
    start = ((earlier.agg(F.max("start")).first()[0] if earlier is not None else None) or 0) + 1

    def write(batch: DataFrame, batch_id: int) -> None:
        inspected = rq.inspect_requests(new_messages(batch, folders), dedupe=False).persist()
        try:
            for rows, folder in ((rq.accepted(inspected), accepted_dir), (rq.rejected(inspected), rejects_dir)):
                rows.withColumn("start", F.lit(start)).write.mode("append").parquet(folder)
        finally:
            inspected.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def count_batch(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Requests per (host, method) over all micro-batches up to this one.

    ``folder``/messages lists every message with the micro-batch that counted
    it, so a repeated delivery is dropped however late it comes. Totals are those
    of the batch before plus the messages listed under this batch; a batch that
    runs again lists only what is missing and comes to the same totals."""
    spark = batch.sparkSession
    messages, totals = f"{folder}/messages", f"{folder}/totals"
    inspected = rq.inspect_requests(new_messages(batch, [messages]), dedupe=False)
    (inspected.select("msg_id", F.lit(batch_id).cast("long").alias("batch"), "inspection.host", "inspection.method",
                      F.col("inspection.reason").isNull().alias("accepted"))
     .write.mode("append").parquet(messages))
    counts = rq.counts_by_host_method(spark.read.parquet(messages).where((F.col("batch") == batch_id) & F.col("accepted")))
    if batch_id:
        before = spark.read.parquet(f"{totals}/{batch_id - 1}")
        counts = before.unionByName(counts).groupBy("host", "method").agg(F.sum("requests").alias("requests"))
    counts.write.mode("overwrite").parquet(f"{totals}/{batch_id}")
    return spark.read.parquet(f"{totals}/{batch_id}")


def start_counts(stream: DataFrame, table_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the running request count per (host, method) as a table that
    every micro-batch replaces with the complete, current result.

    What was counted lies beside the stream's progress in ``checkpoint``, so the
    two are kept or lost together, and the stream itself holds no state."""
    ship_package(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, f"{checkpoint}/counted").write.mode("overwrite").parquet(table_dir)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/progress")
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of a table that a stream writes; empty before its first micro-batch."""
    if path_kind(spark, folder) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
