"""Jobs over gateway request messages and the stored request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import requests as rq
from logsift.session import fresh_dir
from logsift.sources.tables import read_table, table_path
from logsift.streaming import requests as stream

OLD_HOST = "portal.corp.example"
NEW_HOST = "gateway.corp.example"
DELETE_METHOD = "DELETE"
LOOKUP_HOST = "portal.corp.example"
LOOKUP_METHOD = "POST"
ACCEPTED_SCHEMA = "msg_id bigint, received_at timestamp, host string, method string, user_agent string"
STORED_SCHEMA = "msg_id bigint, start int, received_at timestamp, host string, method string, user_agent string"
REJECTS_SCHEMA = "msg_id bigint, reason string"
COUNTS_SCHEMA = "host string, method string, requests bigint"


def _inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.inspect_requests(read_table(spark, data_dir, "requests_raw"))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_store")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rejected request messages with the first failing reason."""
    return rq.rejected(_inspected(spark, data_dir))


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the stream's result: one row per accepted msg_id."""
    return rq.accepted(_inspected(spark, data_dir))


def unknown_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected top-level keys of request messages and how many messages carry each."""
    return rq.unknown_keys(_inspected(spark, data_dir))


def _raw_stream(spark: SparkSession, data_dir: str):
    return stream.table_stream(spark, table_path(data_dir, "requests_raw"))


def ingest_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream over everything available, then read the request table."""
    out = fresh_dir(spark, "request-ingest")
    query = stream.start_ingest(_raw_stream(spark, data_dir), f"{out}/accepted", f"{out}/rejects",
                                f"{out}/checkpoint")
    query.awaitTermination()
    return stream.read_stored(spark, f"{out}/accepted", ACCEPTED_SCHEMA)


def resume_ingest(spark: SparkSession, messages: str, out_dir: str) -> DataFrame:
    """Bring the request table in ``out_dir`` up to date with the message files in ``messages``.

    The first start makes the table; each later one goes on where the last
    ended. Rejected messages are kept in ``out_dir``/rejects. Returns the
    accepted rows with the ``start`` that stored each."""
    stream.start_ingest(stream.table_stream(spark, messages), f"{out_dir}/requests", f"{out_dir}/rejects",
                        f"{out_dir}/checkpoint").awaitTermination()
    return stream.read_stored(spark, f"{out_dir}/requests", STORED_SCHEMA)


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting stream over everything available; return requests per host and method."""
    out = fresh_dir(spark, "request-counts")
    query = stream.start_counts(_raw_stream(spark, data_dir), f"{out}/counts", f"{out}/checkpoint")
    query.awaitTermination()
    return stream.read_stored(spark, f"{out}/counts", COUNTS_SCHEMA)


def append_requests_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored request table plus every accepted message not stored yet."""
    return rq.append_requests(_store(spark, data_dir), rq.accepted(_inspected(spark, data_dir)))


def append_to_store_table(spark: SparkSession, store_dir: str, requests_dir: str) -> DataFrame:
    """Append accepted messages not yet stored to the table at ``store_dir``
    in one bulk write (one job commit), and return the table as written."""
    store = spark.read.parquet(store_dir)
    new = rq.accepted(rq.inspect_requests(spark.read.parquet(requests_dir)))
    result = rq.append_requests(store, new)
    added = result.join(store.select("req_id"), "req_id", "left_anti")
    added.write.mode("append").parquet(store_dir)
    return spark.read.parquet(store_dir)


def update_where_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored request table with the portal host renamed."""
    store = _store(spark, data_dir)
    return rq.update_where(store, F.col("host") == F.lit(OLD_HOST), {"host": F.lit(NEW_HOST)})


def delete_where_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored request table without DELETE requests (unknown methods stay)."""
    return rq.delete_where(_store(spark, data_dir), F.col("method") == F.lit(DELETE_METHOD))


def lookup_first_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored POST request to the portal host, if any."""
    cond = (F.col("host") == F.lit(LOOKUP_HOST)) & (F.col("method") == F.lit(LOOKUP_METHOD))
    return rq.lookup_first(_store(spark, data_dir), cond)


def store_edit_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, find, update, find again and delete a probe row on a copy of
    the stored table; every step writes a new version, so a failed write
    leaves the previous version current. Returns the final listing."""
    base = fresh_dir(spark, "request-store")
    versions = iter(range(1, 100))

    def commit(df: DataFrame) -> str:
        path = f"{base}/v{next(versions)}"
        df.write.parquet(path)
        return path

    current = commit(_store(spark, data_dir))
    table = spark.read.parquet(current)
    top = table.agg(F.max("req_id")).collect()[0][0] or 0
    probe = spark.createDataFrame(
        [(top + 1, "probe.corp.example", "GET", None)],
        "req_id bigint, host string, method string, user_agent string"
    ).withColumn("stored_at", F.to_timestamp(F.lit("2022-06-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    current = commit(table.unionByName(probe))
    found = rq.lookup_first(spark.read.parquet(current), F.col("host") == "probe.corp.example").collect()
    if [r["req_id"] for r in found] != [top + 1]:
        raise AssertionError("inserted row not found by host")
    current = commit(rq.update_where(spark.read.parquet(current), F.col("req_id") == top + 1,
                                     {"method": F.lit("HEAD")}))
    found = rq.lookup_first(spark.read.parquet(current),
                            (F.col("host") == "probe.corp.example") & (F.col("method") == "HEAD")).collect()
    if [r["req_id"] for r in found] != [top + 1]:
        raise AssertionError("updated row not found")
    current = commit(rq.delete_where(spark.read.parquet(current), F.col("req_id") == top + 1))
    return spark.read.parquet(current).select(*rq.STORE_COLUMNS)


def export_request_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored table, split into req_id ranges for parallel export."""
    return _store(spark, data_dir).repartitionByRange("req_id")


# ------------------------------------------------------------ reference SQL

UPDATE_WHERE_REQUESTS_SQL = f"""
SELECT req_id, CASE WHEN host = '{OLD_HOST}' THEN '{NEW_HOST}' ELSE host END AS host,
  method, user_agent, stored_at
FROM request_store
"""

DELETE_WHERE_REQUESTS_SQL = f"""
SELECT * FROM request_store WHERE method IS DISTINCT FROM '{DELETE_METHOD}'
"""

LOOKUP_FIRST_REQUEST_SQL = f"""
SELECT * FROM request_store WHERE host = '{LOOKUP_HOST}' AND method = '{LOOKUP_METHOD}'
ORDER BY req_id LIMIT 1
"""

STORE_EDIT_ROUNDTRIP_SQL = "SELECT * FROM request_store"

EXPORT_REQUEST_STORE_SQL = "SELECT * FROM request_store"
