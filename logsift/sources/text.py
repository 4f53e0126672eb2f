"""Comma-separated text sources and sinks.

Readers always take a declared schema: headed files are read positionally
(``enforceSchema``), so a header row is never taken as data and never
renames a column; headerless files get numbered or given names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsift.session import path_kind

# Quotes inside a value are doubled. Only a missing value is null: quoted empty text
# stays text, which takes a null marker that no value equals.
QUOTING = {"escape": '"'}
READ = {**QUOTING, "nullValue": "\x00"}

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_csv_header(spark: SparkSession, path: str | Sequence[str], schema: str,
                    multiline: bool = True, header: bool = True) -> DataFrame:
    """Headed CSV file(s) read with ``schema`` by position.

    Values can hold line breaks; a file is then read by one task. Without
    ``multiline`` they end the row, and several tasks share a large file."""
    return (spark.read.schema(schema).options(header=str(header).lower(), enforceSchema="true", mode="PERMISSIVE",
                                              multiLine=str(multiline).lower(), **READ).csv(path))


def read_csv_positional(spark: SparkSession, path: str | Sequence[str], schema: str,
                        header: bool = False, multiline: bool = True) -> DataFrame:
    """CSV whose columns are known only by position; ``schema`` names them."""
    return read_csv_header(spark, path, schema, multiline, header)


def read_answer_keys(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every headerless answer-key file of ``folder``: the first two fields are
    the log kind and the flagged id; further fields are ignored. An empty
    folder gives an empty table."""
    return (spark.read.schema("source string, id string").option("header", "false")
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").csv(folder))


# Positional fields of a capture file: 78 features (f14 and f15 kept as text,
# they hold words such as NaN or Infinity) and the class label.
CAPTURE_FIELDS = ", ".join(
    f"f{i} {'string' if i in (14, 15) else 'double'}" for i in range(78)) + ", label string"


def read_captures(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed flow-capture CSV files as one flows table.

    Fields are taken by position (the header row is skipped, never read as
    data); ``capture`` is the file name without its extension and
    ``flow_id`` a unique number per flow."""
    from pyspark.sql import functions as F

    raw = read_csv_header(spark, paths, CAPTURE_FIELDS, multiline=False)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1)
    return raw.select(F.monotonically_increasing_id().alias("flow_id"), name.alias("capture"),
                      *[F.col(f"f{i}") for i in range(78)], "label")


def read_flagged_ids(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Flagged ids of one log kind from a folder written with one sub-folder
    per kind (``source=<kind>``, headerless ``id`` files). A kind with no
    folder gives an empty table of the same type."""
    path = f"{folder.rstrip('/')}/source={kind}"
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], "id string")
    return spark.read.schema("id string").option("header", "false").csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, success_marker: bool = True,
              partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write CSV in parallel (one file per task). ``partition_by`` writes one
    folder per value, e.g. per class or per log kind."""
    writer = df.write.mode(mode).options(header=str(header).lower(), ignoreLeadingWhiteSpace="false",
                                         ignoreTrailingWhiteSpace="false", **QUOTING)
    if not success_marker:
        writer = writer.options(**NO_SUCCESS_MARKER)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    """Write Parquet, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
