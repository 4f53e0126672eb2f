"""Written outputs: folders, markers and text round trips."""

import os
import tempfile
from collections import Counter
from urllib.parse import unquote

import pytest

from logsift.operators import sequences as seq
from logsift.plans import activity_jobs, exports
from logsift.sources.text import read_answer_keys, read_csv_header, read_csv_positional, write_csv
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def activity_out(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="export-", dir=spark.conf.get("spark.checkpoint.dir")), "a")
    report = exports.export_activity(spark, sf001, out)
    return out, report


def test_activity_export_layout(activity_out):
    out, report = activity_out
    kinds = sorted(p for p in os.listdir(f"{out}/flagged_ids") if p.startswith("source="))
    assert kinds == sorted(f"source={k}" for k in report["flagged_ids"])
    assert not os.path.exists(f"{out}/chunks/_SUCCESS")
    assert os.path.exists(f"{out}/events/_SUCCESS")


def test_windows_from_stored_text_equal_position_windows(spark, sf001, activity_out):
    out, _ = activity_out
    stored = spark.read.schema("user string, day date, actions string").option("header", "true") \
        .csv(f"{out}/action_windows")
    want = activity_jobs.action_windows(spark, sf001)
    assert Counter(spark_rows(stored)) == Counter(spark_rows(want))


def test_sequences_round_trip(spark, sf001, activity_out):
    out, _ = activity_out
    stored = read_csv_header(spark, f"{out}/action_sequences", "user string, day date, actions string") \
        .fillna({"actions": ""})
    assert Counter(spark_rows(stored)) == Counter(spark_rows(activity_jobs.action_sequences(spark, sf001)))
    inclusive = seq.windows_from_text(stored, include_last=True)
    assert Counter(spark_rows(inclusive)) == Counter(spark_rows(activity_jobs.action_windows_inclusive(spark, sf001)))


def test_positional_and_answer_key_readers(spark):
    folder = tempfile.mkdtemp(prefix="text-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up answer-key rows: ragged lines and a header-less layout.
    with open(os.path.join(folder, "r1.csv"), "w") as f:
        f.write("file,f1,01/02/2010 08:15:00,u1,p1,extra\nhttp,h1\n")
    with open(os.path.join(folder, "r2.csv"), "w") as f:
        f.write("file,f1,01/02/2010 08:15:00,u1,p1\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("device,ignored\n")
    keys = sorted(tuple(r) for r in read_answer_keys(spark, folder).collect())
    assert keys == [("file", "f1"), ("file", "f1"), ("http", "h1")]
    empty = tempfile.mkdtemp(prefix="keys-", dir=spark.conf.get("spark.checkpoint.dir"))
    assert read_answer_keys(spark, empty).count() == 0
    df = spark.createDataFrame([(1, "a", None), (2, "b", 2.5)], "k long, s string, x double")
    path = os.path.join(folder, "out")
    write_csv(df, path, header=False)
    back = read_csv_positional(spark, path, "k long, s string, x double")
    assert sorted(map(tuple, back.collect())) == [(1, "a", None), (2, "b", 2.5)]
    headed = os.path.join(folder, "headed")
    write_csv(df, headed, header=True)
    assert read_csv_positional(spark, headed, "k long, s string, x double", header=True).count() == 2


def test_flagged_ids_read_back_per_kind(spark, activity_out):
    from logsift.sources.text import read_flagged_ids

    out, report = activity_out
    for kind, n in report["flagged_ids"].items():
        assert read_flagged_ids(spark, f"{out}/flagged_ids", kind).count() == n
    assert read_flagged_ids(spark, f"{out}/flagged_ids", "print").count() == 0


def test_capture_files_read_positionally(spark):
    from logsift.operators import flows as fl
    from logsift.sources.text import read_captures

    folder = tempfile.mkdtemp(prefix="captures-", dir=spark.conf.get("spark.checkpoint.dir"))
    header = ",".join([f" Feature {i}" for i in range(78)] + [" Label"])
    # Made-up capture rows: one clean, one with the literal dirty words.
    clean = ",".join(["1"] * 14 + ["2.5", "3"] + ["0"] * 62 + ["BENIGN"])
    dirty = ",".join(["1"] * 14 + ["Nan", "Infinity"] + ["0"] * 62 + ["dos – flood"])
    for name, rows in (("cap-mon.csv", [clean, dirty]), ("cap-tue.csv", [clean])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join([header, *rows]) + "\n")
    flows = read_captures(spark, [os.path.join(folder, "cap-mon.csv"), os.path.join(folder, "cap-tue.csv")])
    rows = flows.collect()
    assert len(rows) == 3
    assert sorted(r["capture"] for r in rows) == ["cap-mon", "cap-mon", "cap-tue"]
    assert len({r["flow_id"] for r in rows}) == 3
    assert {r["label"] for r in rows} == {"BENIGN", "dos – flood"}
    assert fl.clean(flows, "literal").count() == 2


def test_flow_export(spark, sf001):
    from logsift.plans import flow_jobs

    out = os.path.join(tempfile.mkdtemp(prefix="export-", dir=spark.conf.get("spark.checkpoint.dir")), "f")
    report = exports.export_flows(spark, sf001, out)
    merged = spark.read.csv(f"{out}/merged")
    assert merged.count() == flow_jobs.flow_merge(spark, sf001).count()
    classes = spark.read.parquet(f"{out}/balanced_by_class")
    assert {r["label"]: r["count"] for r in classes.groupBy("label").count().collect()} == report["balanced_per_class"]
    for label in report["balanced_per_class"]:  # a folder for each class, readable by itself
        part = [p for p in os.listdir(f"{out}/balanced_by_class") if unquote(p) == f"label={label}"]
        assert spark.read.parquet(f"{out}/balanced_by_class/{part[0]}").count() == report["balanced_per_class"][label]
    assert spark.read.parquet(f"{out}/encoded").where("code is not null").select("label").distinct().count() == len(report["codes"])


def test_request_export(spark, sf001):
    from logsift.plans import request_jobs

    out = os.path.join(tempfile.mkdtemp(prefix="export-", dir=spark.conf.get("spark.checkpoint.dir")), "r")
    report = exports.export_requests(spark, sf001, out)
    stored = request_jobs.append_requests_to_store(spark, sf001)
    assert report["stored_rows"] == stored.count() == spark.read.parquet(f"{out}/request_store").count()
    assert sum(report["rejects"].values()) == request_jobs.request_rejects(spark, sf001).count()
    ids = {int(r[0]) for r in spark.read.csv(f"{out}/request_store_text", multiLine=True).select("_c0").collect()}
    assert ids == {r["req_id"] for r in stored.select("req_id").collect()}
