"""Properties of jobs whose result is random, approximate or has no SQL form."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logsift.operators import flows as fl
from logsift.operators import sequences as seq
from logsift.operators.ordering import hash_prefix_bucket, positions_in_groups
from logsift.plans import activity_jobs, flow_jobs
from tests.oracle import duck, spark_rows

LENGTHS_SQL = """
WITH raw AS (
  SELECT 'logon' AS source, id, date, "user" FROM logon_log UNION ALL SELECT 'device', id, date, "user" FROM device_log
  UNION ALL SELECT 'email', id, date, "user" FROM email_log UNION ALL SELECT 'file', id, date, "user" FROM file_log
  UNION ALL SELECT 'http', id, date, "user" FROM http_log),
ev AS (SELECT DISTINCT source, id, date, "user" FROM raw),
t AS (SELECT "user", CAST(try_strptime(date, '%m/%d/%Y %H:%M:%S') AS DATE) AS day FROM ev
      WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT "user", day FROM t WHERE "user" IS NOT NULL AND day IS NOT NULL
"""


def test_positions_equal_row_number_with_a_hot_group(spark):
    # One group holds most rows; many ties on the bucket column.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") * 7919 % 1000).alias("t"), F.col("id").alias("k"))
    got = positions_in_groups(df, ["g"], ["t", "k"], F.floor(F.col("t") / 10), "pos", "n")
    want = df.withColumn("pos2", F.row_number().over(Window.partitionBy("g").orderBy("t", "k")))
    joined = got.join(want, ["g", "t", "k"])
    assert joined.count() == 20000
    assert joined.where(F.col("pos") != F.col("pos2")).count() == 0
    sizes = {r["g"]: r["n"] for r in got.select("g", "n").distinct().collect()}
    assert sizes["hot"] == 14000


def test_positions_unchanged_by_repartitioning(spark, sf001):
    events = activity_jobs._events(spark, sf001)
    a = spark_rows(seq.all_chunks(events))
    b = spark_rows(seq.all_chunks(events.repartition(13, "id")))
    assert Counter(a) == Counter(b)


def test_chunk_laws(spark, sf001):
    events = activity_jobs._events(spark, sf001)
    sequenced = events.where("user IS NOT NULL AND ts IS NOT NULL")
    chunks = seq.all_chunks(events)
    totals = chunks.agg(F.sum(F.size("features")), F.sum("danger")).first()
    assert totals[0] == sequenced.count()
    assert totals[1] == sequenced.agg(F.sum("label")).first()[0]
    assert events.count() == events.select("source", "id").distinct().count()


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    rows = duck(sf001).execute(f"SELECT count(*) AS n FROM ({LENGTHS_SQL}) GROUP BY \"user\", day").fetchall()
    lengths = sorted(r[0] for r in rows)
    n = len(lengths)
    got = activity_jobs.approx_sequence_length_quantiles(spark, sf001).first()
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = got[col]
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks, f"{col} is not an actual length"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_users_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        f"SELECT day, count(DISTINCT \"user\") FROM ({LENGTHS_SQL}) GROUP BY day").fetchall())
    got = {r["day"]: r["users"] for r in activity_jobs.approx_distinct_users_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, users in got.items():
        assert abs(users - exact[day]) <= math.ceil(0.05 * exact[day])


def test_stratified_split_is_exact_and_seeded(spark, sf001):
    split = flow_jobs.stratified_split(spark, sf001)
    counts = split.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("part") == "train").alias("train")).collect()
    for r in counts:
        assert r["train"] == math.floor(0.8 * r["n"])
    again = flow_jobs.stratified_split(spark, sf001)
    assert Counter(spark_rows(split)) == Counter(spark_rows(again))


def test_split_of_ten_and_five(spark):
    df = spark.createDataFrame([(i, "a" if i < 10 else "b") for i in range(15)], "flow_id long, label string")
    parts = {(r["label"], r["part"]): r["n"] for r in
             fl.stratified_split(df, 0.8, 3).groupBy("label", "part").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert parts == {("a", "train"): 8, ("a", "test"): 2, ("b", "train"): 4, ("b", "test"): 1}


def test_sample_size_and_seed(spark, sf001):
    n = spark.read.parquet(f"{sf001}/flows.parquet").count()
    got = flow_jobs.sample_flows(spark, sf001)
    k = got.count()
    assert abs(k - 0.03 * n) <= 4 * math.sqrt(0.03 * 0.97 * n) + 1
    assert Counter(spark_rows(got)) == Counter(spark_rows(flow_jobs.sample_flows(spark, sf001)))
    assert got.select("flow_id").distinct().count() == k


def test_standardized_flows_have_zero_mean_unit_deviation(spark, sf001):
    z = flow_jobs.standardize_flows(spark, sf001)
    stats = z.select(F.posexplode("z").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    assert len(stats) == 78
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1) < 1e-9 or abs(r["s"]) < 1e-12


def test_standardize_small_case(spark):
    rows = [(1, "a", 1.0, 5.0), (2, "a", 3.0, 5.0)]
    cols = ", ".join(f"f{i} {'string' if i in (14, 15) else 'double'}" for i in range(78))
    base = [0.0] * 78
    data = []
    for fid, label, x, y in rows:
        v = list(base)
        v[0], v[1] = x, y
        data.append((fid, label, *[str(a) if i in (14, 15) else a for i, a in enumerate(v)]))
    df = spark.createDataFrame(data, f"flow_id long, label string, {cols}")
    z = {r["flow_id"]: r["z"][:2] for r in fl.standardize(df).collect()}
    assert z == {1: [-1.0, 0.0], 2: [1.0, 0.0]}


def test_oversample_sizes(spark):
    sizes = [1, 21, 375, 1500, 2999, 3000, 5000]
    df = spark.createDataFrame([(f"c{n}",) for n in sizes for _ in range(n)], "label string")
    plan = {r["label"]: r["rows_after"] for r in fl.oversample_plan(df).collect()}
    assert [plan[f"c{n}"] for n in sizes] == [4096, 5376, 3000, 3000, 5998, 3000, 5000]
    assert fl.oversample(df).count() == sum(plan.values())


def test_label_encoders(spark):
    df = spark.createDataFrame([(0, "scan"), (1, "benign"), (2, "scan"), (3, "dos"), (4, None)],
                               "flow_id long, label string")
    encoded, _ = fl.encode_first_seen(df)
    assert [r["code"] for r in encoded.orderBy("flow_id").collect()] == [0, 1, 0, 2, None]
    assert {r["label"]: r["code"] for r in fl.encode_sorted(df).collect()} == {"benign": 0, "dos": 1, "scan": 2}


def test_shuffled_batches_laws(spark, sf001):
    batches = activity_jobs.shuffled_batches(spark, sf001)
    n = activity_jobs.chunk_feature_vectors(spark, sf001).count()
    per_epoch = batches.groupBy("epoch").agg(F.count(F.lit(1)).alias("rows"),
                                             F.countDistinct("user", "day", "chunk_no").alias("chunks"),
                                             F.max("batch").alias("batches")).collect()
    assert len(per_epoch) == 20
    for r in per_epoch:
        assert r["rows"] == n and r["chunks"] == n and r["batches"] == math.ceil(n / 20)
    sizes = batches.groupBy("epoch", "batch").count().where(F.col("count") != 20).collect()
    assert all(r["batch"] == math.ceil(n / 20) for r in sizes)
    again = activity_jobs.shuffled_batches(spark, sf001)
    assert Counter(spark_rows(batches)) == Counter(spark_rows(again))


@pytest.mark.parametrize("bits", [4, 20])
def test_hash_pieces_keep_order(spark, bits):
    df = spark.range(5000).select(F.xxhash64("id").alias("h"), F.lit("g").alias("g"))
    got = positions_in_groups(df, ["g"], ["h"], hash_prefix_bucket(F.col("h"), bits), "pos")
    ordered = [r["h"] for r in got.orderBy("pos").collect()]
    assert ordered == sorted(ordered)


def test_labels_equal_matched_flagged_ids(spark, sf001):
    events = activity_jobs.unified_activity_log(spark, sf001)
    matched = activity_jobs.flagged_counts_by_source(spark, sf001).agg(F.sum("matched_ids")).first()[0]
    assert events.agg(F.sum("label")).first()[0] == matched
    assert events.count() == events.select("source", "id").distinct().count()
