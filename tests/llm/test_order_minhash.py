"""Fingerprints: edited texts, equality, sensitivity to order, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from logsift.llm import order_minhash as om

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sta", "tre") for b in ("n", "r", "lo", "mi", "x", "st", "gu")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def fingerprinted(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return {r["i"]: r["f"] for r in om.with_fingerprint(rows, "text", "f").collect()}


def alike(a, b):
    return sum(x == y for x, y in zip(a, b)) / om.ENTRIES


def test_likeness_falls_with_edits_and_with_reordering(spark):
    words = prose(1, 2000).split()
    few = words[:]
    for i in range(100, 2000, 400):
        few[i] = "changed"
    many = words[:]
    for i in range(0, 2000, 8):
        many[i] = "changed"
    blocks = [words[i:i + 20] for i in range(0, 2000, 20)]
    random.Random(2).shuffle(blocks)
    moved = [w for b in blocks for w in b]  # nearly the same runs, in another order
    f = fingerprinted(spark, [" ".join(w) for w in (words, few, many, moved)] + [prose(3, 2000)])
    assert alike(f[0], f[1]) > 0.9 > alike(f[0], f[2]) + 0.2
    assert 0.3 < alike(f[0], f[3]) < 0.7  # half of the pairs of runs keep their order
    assert alike(f[0], f[4]) < 0.05


def test_repeated_runs_count(spark):
    f = fingerprinted(spark, ["tick tock " * 10, "tick tock " * 500, "tick  tock\n" * 10, "", " \t", "one"])
    assert f[0] == f[2] and f[3] == f[4] and f[3] != f[5]
    assert alike(f[0], f[1]) < 0.5
    assert all(len(x) == om.ENTRIES for x in f.values())


def test_each_copy_ends_like_the_next_document_begins(spark):
    # Made-up texts over many pieces, with gaps and an order that the rows don't have.
    texts = {i * 3: prose(i, i % 50) + "é☃𝄞"[: i % 4] for i in range(500)}
    docs = spark.createDataFrame(random.Random(0).sample(sorted(texts.items()), len(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in om.edited_fingerprints(docs.repartition(7)).collect()}
    assert rows.keys() == texts.keys()
    ids = sorted(texts)
    for i, doc_id in enumerate(ids):
        own, after = texts[doc_id], ids[(i + 1) % len(ids)]
        half = len(own) // 2
        assert rows[doc_id]["edited"] == own[:len(own) - half] + texts[after][:half]
        assert rows[doc_id]["n_chars"] == len(own)
        assert rows[doc_id]["next_entries"] == rows[after]["entries"]


@pytest.mark.parametrize("rows,edited", [
    ([], []),
    ([(7, "abcd", "x")], ["abab"]),
    ([(1, None, None), (2, "abcd", "x")], ["", "ab"]),
    ([(None, "wxyz", "x"), (5, "abcd", None)], ["abwx", "wxab"]),
    ([(3, "bb", "x"), (3, "aa", "x"), (3, "aa", "x")], ["aa", "ab", "ba"]),
])
def test_odd_rows(spark, rows, edited):
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string").withColumn("order", F.lit(1))
    assert sorted(r["edited"] for r in om.edited_fingerprints(docs).collect()) == edited
