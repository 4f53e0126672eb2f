"""Relational-database source and sink through Spark's JDBC data source.

The gateway's request table may live in a database. Reads are split into
``num_partitions`` ranges of a numeric column so executors read in parallel;
appends insert in bulk, each task in its own transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, isolation: str = "READ_COMMITTED") -> None:
    """Append rows in bulk: batched inserts, one transaction per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("isolationLevel", isolation)
    df.write.jdbc(url, table, mode="append", properties=props)
