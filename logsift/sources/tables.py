"""Declared schemas of the security-log tables and a reader for them.

Every table is read with its declared schema, so no pass over the data is
spent on inference and a drifted file fails loudly instead of silently
changing types. Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five activity logs and the answer key share these leading columns.
_EVENT_HEAD = "id string, date string, user string, pc string"

SCHEMAS = {
    "logon_log": f"{_EVENT_HEAD}, activity string",
    "device_log": f"{_EVENT_HEAD}, activity string",
    "email_log": (f"{_EVENT_HEAD}, `to` string, cc string, bcc string, `from` string, "
                  "size bigint, attachments int, content string"),
    "file_log": f"{_EVENT_HEAD}, filename string, content string",
    "http_log": f"{_EVENT_HEAD}, url string, content string",
    "answer_keys": ("source string, id string, date string, user string, pc string, "
                    "detail string, key_file string"),
    "flows": ("flow_id bigint, capture string, "
              + ", ".join(f"f{i} {'string' if i in (14, 15) else 'double'}" for i in range(78))
              + ", label string"),
    "requests_raw": "msg_id bigint, received_at timestamp, peer string, body binary",
    "request_store": ("req_id bigint, host string, method string, user_agent string, "
                      "stored_at timestamp"),
    "gateway_log": ("log_id bigint, at timestamp, peer string, user string, host string, method string, "
                    "target string, status int, bytes bigint"),
    "access_rules": "rule_id bigint, host string, method string, path_prefix string, action string",
}

# Log kind -> table holding that kind of event.
LOG_TABLES = {
    "logon": "logon_log",
    "device": "device_log",
    "email": "email_log",
    "file": "file_log",
    "http": "http_log",
}
LOG_KINDS = tuple(LOG_TABLES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five activity logs, keyed by log kind."""
    return {kind: read_table(spark, data_dir, table) for kind, table in LOG_TABLES.items()}
