"""Source divergences equal a direct computation, however the stripes are cut."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logsift.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string"
LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(rows):
    rows = [[x or "" for x in row[1:4]] for row in rows]
    out = []
    for lang in {row[1] for row in rows}:
        counts, docs = {}, Counter()
        for text, _, source in (r for r in rows if r[1] == lang):
            found = [w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            counts.setdefault(source, Counter()).update(found)
            docs.update(set(found))
        kept = [w for w, n in docs.items() if n >= 3]

        def shares(c):
            total = sum(c[w] for w in kept) + len(kept)
            return {w: 1 + 10 ** 9 * (c[w] + 1) // total for w in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in p:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o.encode(), o) for o in p if o != s]
            leading = [(-((p[s][w] - q[w]) ** 2 // q[w]), w.encode(), w) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(leading)[:200])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def audited(spark, rows):
    return sorted(map(tuple, sd.source_divergences(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_terms_are_letters_and_other_alphabets():
    assert [t.decode() for t in sd.terms("It's ÉTÉ_no2 ça\u00a0va—Ω[x]@")] == ["it", "s", "ÉtÉ", "no", "ça\u00a0va—Ω", "x"]


def test_a_term_leaves_a_task_once_for_each_source():
    # Made-up documents in two batches.
    batches = [pa.RecordBatch.from_pylist([{"text": t, "lang": "en", "source": s} for t, s in part]) for part in
               ([("a b a", "x"), ("b", "y")], [("c B", "x"), ("", "z")])]
    found = [tuple(r.values()) for batch in sd.count_terms(iter(batches)) for r in batch.to_pylist()]
    assert sorted(found) == [("en", "x", "a", 2, 1), ("en", "x", "b", 2, 2), ("en", "x", "c", 1, 1), ("en", "y", "b", 1, 1)]


def test_equals_direct_computation_when_stripes_spill(spark, monkeypatch):
    for name, size in (("STRIPES", 50), ("SENT", 7), ("BLOCK_TERMS", 40), ("CELLS", 60)):
        monkeypatch.setattr(sd, name, size)
    rng = random.Random(3)
    vocabulary = [f"{a}{b}{c}" for a in "kLmñ" for b in "aeiÖu" for c in ("n", "r", "ß", "st", "")]
    # Made-up documents; one source holds a third of them, and each source has favourite words.
    rows = [(i, " ".join(rng.choice(vocabulary[i % 7 * 9:] if rng.random() < 0.5 else vocabulary) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de"]), "hot" if i % 3 == 0 else f"s{i % 7}", None) for i in range(300)]
    rows.append((300, " ".join(vocabulary) + " the" * 5000, "en", "long", None))
    assert audited(spark, rows) == by_hand(rows)


@pytest.mark.parametrize("rows", [
    [],
    [(1, None, None, None, None)],
    [(1, "a b", "en", "x", None), (2, "a b", "en", "y", None)],  # no term is in three documents
    [(1, "A a", "en", "x", "t"), (1, "A a", "en", "x", "t"), (2, "a 7", "en", None, None), (3, "", "en", "z", None), (4, "a", None, "x", None)],
])
def test_odd_rows(spark, rows):
    assert audited(spark, rows) == by_hand(rows)


def test_shares_stay_exact_for_large_counts():
    counts = np.array([9_300_000_000, 12_345_678_901, 0], dtype=np.int64)
    total = int(counts.sum())
    assert sd.shares(counts, total, 3).tolist() == [1 + 10 ** 9 * (int(c) + 1) // (total + 3) for c in counts]
