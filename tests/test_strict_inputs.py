"""Odd inputs: tables stored as folders, near-miss dates and numbers, hostile messages. All values are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsift.functions.events import event_time
from logsift.functions.numeric import is_finite_decimal
from logsift.functions.requests import inspect_body
from logsift.operators.ordering import positions_in_groups
from logsift.plans import request_jobs
from logsift.sources.text import read_csv_header, read_csv_positional, write_csv

BODIES = [b'{"host":"a.example","method":"GET","user_agent":"x"}', b'{"host":"\\ud800","method":"GET"}', b'{}', b'[]',
          b'{"host":1e400}']


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    rows = [(i, dt.datetime(2022, 3, 1), "10.0.0.1:80", BODIES[i % len(BODIES)]) for i in range(30)]
    raw = spark.createDataFrame(rows, "msg_id long, received_at timestamp, peer string, body binary")
    raw.repartition(3).write.parquet(f"{tmp_path}/requests_raw.parquet")
    batch = {tuple(r) for r in request_jobs.accepted_requests(spark, str(tmp_path)).collect()}
    assert len(batch) == 24
    assert {tuple(r) for r in request_jobs.ingest_requests_stream(spark, str(tmp_path)).collect()} == batch
    counts = request_jobs.request_counts_stream(spark, str(tmp_path))
    assert counts.agg(F.sum("requests")).first()[0] == 24


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        request_jobs.ingest_requests_stream(spark, str(tmp_path))


@pytest.mark.parametrize("value, text", [
    ('"\\ud800"', "\ufffd"), ("1e400", "1e400"), ("1E5", "1E5"), ("9" * 5000, "9" * 5000),
    ('[1.0, {"a": true}]', '[1.0,{"a":true}]'), ("null", None), ('"\\ud83d\\ude00"', "\U0001f600")])
def test_any_valid_message_has_a_storable_result(value, text):
    out = inspect_body(f'{{"host": {value}}}'.encode())
    assert out["reason"] is None and out["host"] == text
    json.dumps(out).encode()


def test_deep_nesting_is_malformed():
    assert inspect_body(b'{"host":' + b"[" * 200_000 + b"]" * 200_000 + b"}")["reason"] == "malformed"


def test_near_misses_are_no_dates_or_numbers(spark):
    rows = [("01/02/2022 23:59:59", "1.5"), ("01/02/2022 23:59:60", "1.5\n"), ("01/02/2022 23:59:59\n", "1.5 ")]
    out = spark.createDataFrame(rows, "d string, n string").select(event_time(F.col("d")).isNotNull(),
                                                                   is_finite_decimal(F.col("n")))
    assert [tuple(r) for r in out.collect()] == [(True, True), (False, False), (False, False)]


def test_written_text_keeps_its_blanks(spark, tmp_path):
    write_csv(spark.createDataFrame([(" a ",)], "x string"), f"{tmp_path}/t")
    assert [r.x for r in read_csv_header(spark, f"{tmp_path}/t", "x string").collect()] == [" a "]


def test_ranking_reads_its_input_once(spark, tmp_path):
    spark.range(100).withColumn("g", F.col("id") % 3).write.parquet(f"{tmp_path}/t")
    ranked = positions_in_groups(spark.read.parquet(f"{tmp_path}/t"), ["g"], ["id"], F.col("id") / 10)
    assert {(r.id, r.pos) for r in ranked.collect()} == {(i, i // 3 + 1) for i in range(100)}
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 or "ReusedExchange" in plan


@pytest.mark.parametrize("header", [True, False])
def test_any_text_survives_a_csv_round_trip(spark, tmp_path, header):
    texts = ["", None, " ", "a\nb", "a\r\nb\n", 'say "no"', '"', '\\', 'a\\"b\\', "a,b", "é☃", "null", "#x", "\t"]
    rows = [(i, t, 1.5) for i, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, "i int, t string, x double"), f"{tmp_path}/t", header=header)
    read = read_csv_header if header else read_csv_positional
    assert sorted(map(tuple, read(spark, f"{tmp_path}/t", "i int, t string, x double").collect())) == rows
