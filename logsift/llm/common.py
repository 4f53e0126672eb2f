"""Shared helpers: written intermediates, running totals and byte words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.session import fresh_dir, ship_package

# Texts that Spark hands to Python at once; its default of 10,000 fills the memory with long ones.
BATCH_TEXTS = 1_000
# Pieces that a group is cut into for running totals.
PIECE_BITS = 12


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of ``data_dir``; Python workers can import this package after it.

    It also sets the session's Arrow batches to BATCH_TEXTS rows."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder.

    It cuts the lineage, so that a lost executor never makes the steps before
    it run again, and pins values such as row numbers."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_piece(key: Column) -> Column:
    """Piece of a signed 64-bit hash, rising with the hash."""
    return F.shiftright(key, 64 - PIECE_BITS)


def running_total(df: DataFrame, group: str, order: list[str], piece: Column, value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` that come earlier in ``order``.

    ``piece`` must never fall along ``order``. Each piece of a group is summed
    by itself and shifted by the total of the pieces before it, so no task
    holds a whole group. With ``value`` 1 the result is a rank from 0.
    ``group`` must not be null. ``df`` is read twice: pass a written table.
    """
    df = df.withColumn("__piece", piece).withColumn("__value", value.cast("long"))
    ahead = Window.partitionBy(group).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "__piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(group, "__piece").agg(F.sum("__value").alias("__sum"))
              .select(group, "__piece", F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias("__ahead")))
    inner = df.withColumn("__before", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    return (inner.join(totals, [group, "__piece"])
            .withColumn(name, F.col("__ahead") + F.col("__before"))
            .drop("__piece", "__value", "__ahead", "__before"))
