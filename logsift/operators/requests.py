"""Request messages and the stored request table.

Batch and streaming ingestion share :func:`inspect_requests`; the stored
table is edited by returning new DataFrames (written as new table versions
by the caller), never in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.requests import REQUEST_FIELDS, inspect_request
from logsift.session import ship_package

STORE_COLUMNS = ["req_id", *REQUEST_FIELDS, "stored_at"]


def inspect_requests(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw deliveries, one per msg_id, with an ``inspection`` struct."""
    ship_package(raw.sparkSession)
    rows = raw.dropDuplicates(["msg_id"]) if dedupe else raw
    return rows.withColumn("inspection", inspect_request(F.col("body")))


def accepted(inspected: DataFrame) -> DataFrame:
    """Accepted messages as request rows."""
    return (inspected.where(F.col("inspection.reason").isNull())
            .select("msg_id", "received_at",
                    *[F.col(f"inspection.{c}").alias(c) for c in REQUEST_FIELDS]))


def rejected(inspected: DataFrame) -> DataFrame:
    """Quarantine: rejected msg_ids with their first failing reason."""
    return (inspected.where(F.col("inspection.reason").isNotNull())
            .select("msg_id", F.col("inspection.reason").alias("reason")))


def counts_by_host_method(requests: DataFrame) -> DataFrame:
    return requests.groupBy("host", "method").agg(F.count(F.lit(1)).alias("requests"))


def unknown_keys(inspected: DataFrame) -> DataFrame:
    """Unexpected top-level keys of decodable JSON objects, with the number of
    distinct messages carrying each."""
    known = F.array(*[F.lit(c) for c in REQUEST_FIELDS])
    keys = F.array_except(F.col("inspection.keys"), known)
    return (inspected.where(F.col("inspection.keys").isNotNull())
            .select("msg_id", F.explode(keys).alias("key"))
            .groupBy("key").agg(F.count_distinct("msg_id").alias("messages")))


# ------------------------------------------------------------ stored table edits

def update_where(table: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``condition`` is true get the assigned values; rows where it
    is false or unknown are unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; unknown keeps the row.
    Written as ``NOT cond OR cond IS NULL`` so the scan can skip row groups."""
    return table.where(~condition | condition.isNull())


def lookup_first(table: DataFrame, condition: Column, order: str = "req_id") -> DataFrame:
    """The first matching row by ``order``, or no row (a filter keeps only
    rows where the condition is true, and is pushed to the scan)."""
    return table.where(condition).orderBy(order).limit(1)


def append_requests(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The stored table plus accepted requests not stored yet (by msg_id).

    New rows take ``stored_at = received_at`` and req_ids above every stored
    one: max(req_id) + 1 + (msg_id - smallest new msg_id), unique because
    msg_ids are. Appending the same messages again adds nothing.
    """
    if "msg_id" not in store.columns:
        store = store.withColumn("msg_id", F.lit(None).cast("long"))
    stored_ids = store.where(F.col("msg_id").isNotNull()).select("msg_id")
    fresh = new_rows.join(stored_ids, "msg_id", "left_anti")
    top = store.agg(F.max("req_id")).collect()[0][0] or 0
    low = fresh.agg(F.min("msg_id")).collect()[0][0]
    if low is None:
        return store.select(*STORE_COLUMNS, "msg_id")
    added = fresh.select((F.lit(top + 1) + F.col("msg_id") - F.lit(low)).alias("req_id"),
                         *REQUEST_FIELDS, F.col("received_at").alias("stored_at"), "msg_id")
    return store.select(*STORE_COLUMNS, "msg_id").unionByName(added)
