"""Request validation, streaming ingestion and stored-table edits."""

import json
import os
import random
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsift.functions.requests import inspect_body, inspect_request, is_plain
from logsift.operators import requests as rq
from logsift.plans import request_jobs
from logsift.sources.tables import SCHEMAS
from logsift.streaming import requests as stream
from tests.oracle import spark_rows

# Made-up message bodies covering each acceptance rule.
MESSAGES = [
    (b'{"host":"a.example","method":"GET","user_agent":"x"}', None, ("a.example", "GET", "x")),
    (b'{"host":"a.example"}', None, ("a.example", None, None)),
    (b"{}", None, (None, None, None)),
    (b' {"host":"A.EXAMPLE","method":"get"}\n', None, ("A.EXAMPLE", "get", None)),
    (b'{"host":null,"method":"POST"}', None, (None, "POST", None)),
    (b'{"host":"a","user_agent":"' + "é".encode() * 900 + b'"}', None, ("a", None, "é" * 900)),
    (b'{"host":{"b":1,"b":2}}', None, ('{"b":2}', None, None)),
    (b'{"host":7}', None, ("7", None, None)),
    (b'{"host":"a.example","extra":1}', "unknown_key", None),
    (b"[1]", "not_object", None),
    (b"7", "not_object", None),
    (b"null", "not_object", None),
    (b'{"host":', "malformed", None),
    (b"{'host':'a'}", "malformed", None),
    (b'{"host":"a",}', "malformed", None),
    (b'{"host":"a"} x', "malformed", None),
    (b'{"host":NaN}', "malformed", None),
    (b'{"host":"a","host":"b"}', "duplicate_key", None),
    (b'{"path":"/","path":"/x"}', "duplicate_key", None),
    (b"\xff", "not_utf8", None),
    (b'{"host":"\xff"}', "not_utf8", None),
]


@pytest.mark.parametrize("body,reason,fields", MESSAGES)
def test_inspect_body(body, reason, fields):
    out = inspect_body(body)
    assert out["reason"] == reason
    if fields is not None:
        assert (out["host"], out["method"], out["user_agent"]) == fields


def test_inspection_in_spark_matches_helper(spark):
    raw = spark.createDataFrame([(i, body) for i, (body, _, _) in enumerate(MESSAGES)],
                                "msg_id long, body binary")
    got = {r["msg_id"]: r["reason"] for r in rq.inspect_requests(raw)
           .select("msg_id", "inspection.reason").collect()}
    assert got == {i: reason for i, (_, reason, _) in enumerate(MESSAGES)}


def test_plain_messages_are_read_alike_without_python(spark):
    rng = random.Random(5)
    # Made-up messages, most of them plain, with near misses of every rule.
    names = ['"host"', '"method"', '"user_agent"', '"path"', '"ho\\u0073t"', "host"]
    values = ['"a.example"', '""', '"é ☃"', "null", '"host"', '"{:,}"', "7", '"a\\"b"', '"tab\there"', "{}", "nul", '"\x7f"']

    def message() -> bytes:
        plain = rng.random() < 0.7
        pairs = [f"{rng.choice(names[:3] if plain else names)}{rng.choice(['', ' '])}:{rng.choice(values[:6] if plain else values)}"
                 for _ in range(rng.randrange(4))]
        end = rng.choice(["}", "} ", "}\n"] if plain else ["}", "}x", "", ",}"])
        return (rng.choice(["{", " {", "\n{ "]) + rng.choice([",", " , "]).join(pairs) + end).encode()

    bodies = [message() for _ in range(3000)] + [b'{"host":"\xff"}', b'{"host":"a"}\x00', None, '\ufeff{"host":"a"}'.encode()]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body binary").select(
        "i", is_plain(F.col("body")).alias("plain"), inspect_request(F.col("body")).alias("found")).collect()
    for r in rows:
        want = inspect_body(bodies[r["i"]])
        found = r["found"].asDict()
        assert {k: sorted(v) if k == "keys" and v else v for k, v in found.items()} == \
            {k: sorted(v) if k == "keys" and v else v for k, v in want.items()}, bodies[r["i"]]
        assert not r["plain"] or want["reason"] is None
    accepted = sum(inspect_body(b)["reason"] is None for b in bodies)
    assert sum(r["plain"] for r in rows) > 0.8 * accepted > 800


def test_rejects_and_accepted_partition_the_messages(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/requests_raw.parquet")
    ids = raw.select("msg_id").distinct().count()
    rejects = request_jobs.request_rejects(spark, sf001)
    accepted = request_jobs.accepted_requests(spark, sf001)
    assert rejects.count() + accepted.count() == ids
    assert accepted.join(rejects, "msg_id").count() == 0
    assert {r["reason"] for r in rejects.collect()} <= set(
        ["not_utf8", "malformed", "not_object", "duplicate_key", "unknown_key"])
    brute = Counter(inspect_body(r["body"])["reason"] for r in raw.dropDuplicates(["msg_id"]).collect())
    assert brute[None] == accepted.count()


def test_unknown_keys(spark, sf001):
    keys = {r["key"]: r["messages"] for r in request_jobs.unknown_request_keys(spark, sf001).collect()}
    assert "host" not in keys and keys


def test_stream_equals_batch(spark, sf001):
    streamed = request_jobs.ingest_requests_stream(spark, sf001)
    batch = request_jobs.accepted_requests(spark, sf001)
    assert Counter(spark_rows(streamed)) == Counter(spark_rows(batch))
    counts = request_jobs.request_counts_stream(spark, sf001)
    batch_counts = rq.counts_by_host_method(batch)
    assert Counter(spark_rows(counts)) == Counter(spark_rows(batch_counts))


def test_command_line_starts_go_on_where_the_last_ended(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/requests_raw.parquet")
    work = tempfile.mkdtemp(prefix="ingest-", dir=spark.conf.get("spark.checkpoint.dir"))

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{work}/requests_raw.parquet")

    def start():
        run = subprocess.run([sys.executable, "-m", "logsift", "ingest", "--data", work, "--out", f"{work}/out",
                              "--master", "local[2]"], capture_output=True, text=True, timeout=300,
                             env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
        assert run.returncode == 0, run.stderr
        stored = spark.read.parquet(f"{work}/out/requests")
        return json.loads(run.stdout), Counter(spark_rows(stored.select(*request_jobs.accepted_requests(spark, sf001).columns)))

    arrive(raw.where("msg_id % 3 = 0"))
    first, _ = start()
    assert list(first["stored_by_start"]) == ["1"]
    arrive(raw.where("msg_id % 3 = 1"))
    arrive(raw.where("msg_id % 3 != 1"))  # repeats all messages of the first start
    second, rows = start()
    assert second["stored_by_start"]["1"] == first["stored_by_start"]["1"]
    assert rows == Counter(spark_rows(request_jobs.accepted_requests(spark, sf001)))
    assert sum(second["rejects"].values()) == request_jobs.request_rejects(spark, sf001).count()
    assert start() == (second, rows)


def test_batch_that_runs_again_adds_only_what_is_missing(spark):
    work = tempfile.mkdtemp(prefix="again-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up messages; two are stored before the progress of the stream is lost.
    spark.createDataFrame([(i, None, "", b'{"host":"a"}' if i % 2 else b"[]") for i in range(6)],
                          SCHEMAS["requests_raw"]).write.parquet(f"{work}/inbox")
    spark.createDataFrame([(1, None, "a", None, None, 1), (5, None, "a", None, None, 1)],
                          f"{request_jobs.ACCEPTED_SCHEMA}, start int").write.parquet(f"{work}/out/requests")
    stored = request_jobs.resume_ingest(spark, f"{work}/inbox", f"{work}/out")
    assert sorted((r["msg_id"], r["start"]) for r in stored.collect()) == [(1, 1), (3, 2), (5, 1)]


def test_store_edits(spark, sf001):
    store = spark.read.parquet(f"{sf001}/request_store.parquet")
    n = store.count()
    updated = request_jobs.update_where_requests(spark, sf001)
    assert updated.count() == n
    assert updated.where(F.col("host") == request_jobs.OLD_HOST).count() == 0
    deleted = request_jobs.delete_where_requests(spark, sf001)
    assert deleted.count() == n - store.where("method = 'DELETE'").count()
    assert deleted.where("method IS NULL").count() == store.where("method IS NULL").count()
    listing = request_jobs.store_edit_roundtrip(spark, sf001)
    assert Counter(spark_rows(listing)) == Counter(spark_rows(store))


def test_append_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    store_dir = os.path.join(work, "store")
    (spark.read.parquet(f"{sf001}/request_store.parquet")
     .withColumn("msg_id", F.lit(None).cast("long")).write.parquet(store_dir))
    first = request_jobs.append_to_store_table(spark, store_dir, f"{sf001}/requests_raw.parquet")
    rows = spark_rows(first)
    second = request_jobs.append_to_store_table(spark, store_dir, f"{sf001}/requests_raw.parquet")
    assert Counter(spark_rows(second)) == Counter(rows)
    accepted = request_jobs.accepted_requests(spark, sf001).count()
    assert len(rows) == spark.read.parquet(f"{sf001}/request_store.parquet").count() + accepted
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    appended = request_jobs.append_requests_to_store(spark, sf001)
    assert appended.count() == len(rows)


def test_count_stream_restart_counts_each_message_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/requests_raw.parquet")
    work = tempfile.mkdtemp(prefix="counts-", dir=spark.conf.get("spark.checkpoint.dir"))
    inbox = os.path.join(work, "inbox")
    table, checkpoint = os.path.join(work, "counts"), os.path.join(work, "checkpoint")

    def run():
        stream.start_counts(stream.table_stream(spark, inbox), table, checkpoint).awaitTermination()

    raw.where("msg_id % 2 = 0").write.parquet(inbox)
    run()
    raw.where("msg_id % 2 = 1").write.mode("append").parquet(inbox)
    raw.where("msg_id % 4 = 0").write.mode("append").parquet(inbox)
    run()
    got = spark.read.parquet(table)
    want = rq.counts_by_host_method(request_jobs.accepted_requests(spark, sf001))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_counting_drops_late_repeats_and_survives_a_batch_that_runs_again(spark):
    work = tempfile.mkdtemp(prefix="counted-", dir=spark.conf.get("spark.checkpoint.dir"))

    def count(batch_id, ids):  # made-up messages: every third is rejected, the others name one of two hosts
        bodies = [(i, None, "", b"[]" if i % 3 == 0 else b'{"host":"h%d"}' % (i % 2)) for i in ids]
        found = stream.count_batch(spark.createDataFrame(bodies, SCHEMAS["requests_raw"]), batch_id, work).collect()
        return {r["host"]: r["requests"] for r in found}

    def wanted(ids):
        return dict(Counter(f"h{i % 2}" for i in ids if i % 3))

    assert count(0, [*range(10), 4, 4]) == wanted(range(10))
    assert count(1, range(5, 20)) == wanted(range(20))
    assert count(1, range(5, 20)) == wanted(range(20))  # as after a failure
    # The batch had listed some of its messages before it failed.
    spark.createDataFrame([(20, 2, "h0", None, True)], "msg_id long, batch long, host string, method string, accepted boolean"
                          ).write.mode("append").parquet(f"{work}/messages")
    assert count(2, [*range(18, 30), 1]) == wanted(range(30))
    assert count(3, []) == wanted(range(30))


def test_count_stream_holds_no_state(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stateless-", dir=spark.conf.get("spark.checkpoint.dir"))
    query = stream.start_counts(stream.table_stream(spark, f"{sf0001}/requests_raw.parquet"), f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
