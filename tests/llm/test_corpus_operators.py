"""The corpus operators against brute force on small rows that the tests make up."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from logsift.llm import (chat, embedding_dedup, linking, mixing, near_dedup, packing, quality_model, quality_rules,
                         repeat_removal, sharding, url_filter)
from logsift.llm.common import written
from logsift.session import fresh_dir, ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard int, words long, row long"


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(count))


def texts() -> list[str | None]:
    """Null, empty and long texts, copies, near copies, a shared passage and a line repeated many times."""
    passage, base = words(1, 40), words(2, 100)
    return [None, "", " \n ", "a", "é" * 300, words(3, 20_000), *[base] * 30, base + " end", base + " end it",
            *[f"{words(10 + i, 30)} {passage} {words(60 + i, 30)}" for i in range(20)], "Is it. " * 400, None, ""]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "b", "a"][i % 3], 1, 2, 3, 4) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


def test_repeats_match_a_scan_of_all_windows(docs):
    found = {r.doc_id: r.rest for r in repeat_removal.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            window = raw[s:s + 100]
            if window in seen:
                gone[s:s + 100] = True
            seen.add(window)
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest()), i


def test_repeated_rows_do_not_remove_each_other(spark):
    docs = spark.createDataFrame([(1, words(5, 60)), (1, words(5, 60)), (None, "x")], "doc_id long, text string")
    assert {r.rest.n_removed for r in repeat_removal.remove_repeats(docs).collect()} == {0}


def test_finding_repeats_takes_little_memory():
    """Workers keep what their tasks once took, so a few megabytes of text must not need a hundred."""
    batch = pd.DataFrame({"doc": range(60), "twin": 0, "text": [words(i, 8_000) for i in range(60)]})
    tracemalloc.start()
    try:
        found = list(repeat_removal.find_runs(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(runs["windows"].abs().sum() for runs in found) == (batch["text"].str.len() - 99).sum()
    assert peak < 40e6


def classes_by_all_pairs(found: list[str | None]) -> dict[int, int]:
    sets, parent = {}, {}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in enumerate(found):
        w = (text or "").split()
        sets[i], parent[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set(), i
        for j in range(i):
            if found[j] == text or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in parent}


def test_near_duplicate_classes_match_all_pairs(docs):
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_by_all_pairs(texts())


def test_long_lists_of_similar_texts_keep_their_classes(spark, monkeypatch):
    monkeypatch.setattr(linking, "CHUNK", 8)
    monkeypatch.setattr(linking, "LEADERS", 2)
    pick = random.Random(6)
    made = []
    for group in range(3):  # near the limit, so that many texts are like some of their group only
        base = words(300 + group, 120).split()
        for _ in range(90):
            copy = list(base)
            at = pick.randrange(100)
            copy[at:at + pick.choice([2, 9, 14])] = words(pick.randrange(10**6), 5).split()
            made.append(" ".join(copy))
        made += [" ".join(base[n:] + words(400 + group, n).split()) for n in range(0, 60, 6)]  # a chain
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = near_dedup.near_duplicates(rows).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_by_all_pairs(made)


def test_registers_agree_as_often_as_the_probability_jaccard():
    sets = [np.arange(0, 4000, dtype=np.uint64), np.arange(1000, 5000, dtype=np.uint64)]
    many = [near_dedup.signatures([near_dedup.mix(s + np.uint64(10_000 * k)) for s in sets]) for k in range(40)]
    assert np.mean([a == b for a, b in many]) == pytest.approx(0.6, abs=0.04)


def test_near_copies_are_found_though_their_added_part_repeats(spark):
    rows = [(2 * i + k, words(100 + i, 200) + k * (" " + words(200 + i, 38)) * 40) for i in range(8) for k in (0, 1)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_different_texts_that_share_an_id_both_stay(spark):
    rows = [(1, words(1, 50)), (1, words(2, 50)), (2, words(2, 50)), (3, words(1, 50)), (3, words(3, 50)), (None, "x")]
    kept = corpus_pipeline.keep_first_of_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (0, 1, 4, 5)], key=str)


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    centre = pick.normal(size=(6, 16))
    rows = [(i, (centre[i % 6] + 0.05 * pick.normal(size=16)).tolist(), i % 2) for i in range(700)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [2.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    found = embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = {r.vec_id: r.n_links for r in found}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 1000 or i == 2001]
    for i, v, label in usable:
        assert links[i] == sum(k == label and v @ w >= 0.98 for _, w, k in usable) - 1
    assert [links[1000 + i] for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and links[2000] == 0


def test_shards_are_gapless_even_and_keep_copies_together(spark):
    rows = [(i, f"k{i // 3}", 10 + i % 50) for i in range(3000)] + [(9000 + i, "hot", 40) for i in range(1500)]
    table = written(spark.createDataFrame(rows, "id long, k string, size long"), "shard-test")
    found = sharding.shard_records(table, 8, "k", "size", ["id"]).collect()
    slots, sizes, keys = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        keys[r.k].add(r.shard)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(len(s) == 1 for k, s in keys.items() if k != "hot")


def test_group_that_fits_in_a_shard_is_never_divided(spark):
    rows = [(i, f"k{i}", 50) for i in range(2000)] + [(9000 + i, f"big{i % 3}", 50) for i in range(1440)]
    table = written(spark.createDataFrame(rows, "id long, k string, size long"), "shard-test")
    shards, sizes = defaultdict(set), Counter()
    for r in sharding.shard_records(table, 7, "k", "size", ["id"]).collect():  # 491 rows fit, each big group has 480
        shards[r.k].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())


@pytest.mark.parametrize("lengths", [[1] * 9, [2048] * 5, [1500, 700, 548, 1348] * 40, list(range(1, 2049))])
def test_packing_fills_sequences_without_gaps_or_overlaps(lengths):
    places = sorted(packing.plan_sequences(Counter(lengths)), key=lambda p: (p.length, p.rank))
    sequences = defaultdict(list)
    for length, count in Counter(lengths).items():
        mine = [p for p in places if p.length == length]
        for rank in range(count):
            p = next(p for p in reversed(mine) if p.rank <= rank)
            turn, place = divmod(rank - p.rank, p.each)
            sequences[p.first + turn].append((p.offset + place * length, length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= 1.02 * -(-sum(lengths) // 2048) + 1


def test_word_memo_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, memo, pick = Tokenizer.from_file(path), packing.WordTokens(path), random.Random(4)
    parts = ["a", "B", "\u03a3", "\u0130", "e\u0301", "'s", "_", "..", " ", "\n", "\t", "1", "<|endoftext|>", "\u65e5"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=8))
        assert memo.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_workers_drop_the_word_memo_with_their_next_task(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(spark)
    assert packing.token_pieces(docs.repartition(8), path).count() >= docs.count()

    def memos(batches):
        for batch in batches:
            gc.collect()
            yield pd.DataFrame({"memos": [sum(type(x) is packing.WordTokens for x in gc.get_objects())]})

    assert {r.memos for r in spark.range(0, 16, 1, 16).mapInPandas(memos, "memos long").collect()} == {0}


def test_mix_meets_its_targets(docs, spark):
    found = mixing.mixed_texts(docs)
    assert found.columns == docs.columns
    sizes = Counter()
    for i, t in enumerate(texts()):
        sizes[i % 3] += len((t or "").split())
    targets = mixing.target_words([sizes[2], sizes[1], sizes[0]])
    taken, largest = Counter(), Counter()
    for r in found.collect():
        assert r.text in texts()  # whole
        taken[r.source] += len(r.text.split())
        largest[r.source] = max(largest[r.source], len(r.text.split()))
    for source, target in zip(("a", "b", None), targets):
        assert abs(taken[source] - target) <= largest[source] / 2 + 3
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_in_a_large_corpus(spark):
    sizes = [25_000_000] * 3 + [100 + 150 * i for i in range(20)]
    docs = spark.createDataFrame([(i, i * 2**57, f"{i:02}", n) for i, n in enumerate(sizes)],
                                 "row long, key long, source string, size long")
    sources, spans = mixing.mix_documents(docs)
    taken = {r.row: r.words for r in spans.groupBy("row").sum("words").toDF("row", "words").collect()}
    assert taken == {r.source_no: int(r.target) for r in sources.collect()}
    turns = [r.slot for r in spans.where("row > 2").select("slot").distinct().collect()]
    last = spans.agg({"slot": "max"}).first()[0]
    assert min(turns) < 0.2 * last and max(turns) > 0.8 * last


def test_only_maximal_conversations_are_rendered(spark):
    # Chats made up for the test; 2 and 3 log 1 before it went on, 4 repeats it.
    turns = [("user", "hi"), ("assistant", None), ("user", "bye")]
    rows = [(c, i, *turns[i]) for c, n in ((1, 3), (2, 1), (3, 2), (4, 3)) for i in range(n)]
    rows += [(1, 0, "user", "hi"), (5, 0, "user", "other"), (None, 0, "user", "x")]
    found = chat.rendered_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 3, 2, "<|user|>\nhi\n<|assistant|>\n\n<|user|>\nbye\n"), (5, 1, 1, "<|user|>\nother\n")}


def test_chats_match_a_comparison_of_all_pairs(spark):
    # Chats made up for the test: many share beginnings, turn numbers, roles or texts, or lack them.
    pick = random.Random(8)
    rows = [(c, pick.choice([None, 0, 1, 1, 2]), pick.choice([None, "a", "b"]), pick.choice([None, "", "x", "y"]))
            for c in range(400) for _ in range(pick.randint(1, 4))]
    rows += pick.sample(rows, 50)

    def order(turn):
        return [(value is not None, value) if value is not None else (False,) for value in turn]

    chats = {c: tuple(sorted({r[1:] for r in rows if r[0] == c}, key=order)) for c in range(400)}
    # Turn numbers order the turns; a conversation is what was said by whom.
    said = {c: tuple(t[1:] for t in turns) for c, turns in chats.items()}
    begun = {s[:n] for s in said.values() for n in range(1, len(s))}
    wanted = {}
    for c, s in said.items():
        if s not in begun:
            first, count = wanted.get(s, (c, 0))
            wanted[s] = first, count + 1
    found = chat.rendered_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.snapshots, r.text) for r in found.collect()} == {
        (c, len(s), n, "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n" for role, text in s))
        for s, (c, n) in wanted.items()}


def test_url_rules(spark):
    urls = {"http://a.com/x": "allow", "http://EXAMPLE.com/en/1": "block", "http://www.example.com/en/": "allow",
            "http://notexample.com/en/": "allow", "x://a.net/es/?q": "block", "x://spam-farm.org": "block",
            "x://a.org/spam": "allow", None: "allow", "no host": "allow", "x://net": "allow"}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, filter string")
    assert {r.url: r.filter.verdict for r in url_filter.filter_urls(pages).collect()} == urls


def test_many_url_rules_match_trying_each(spark):
    pick = random.Random(5)
    names = [f"n{i}" for i in range(40)]
    sites = {(f"{pick.choice(names)}.{pick.choice(names)}", pick.choice(["/", "/a", "/a/", "/a/b/"])): pick.choice(
        ["allow", "block"]) for _ in range(1500)}
    urls = [f"http://{pick.choice(['', 'www.', 'x'])}{pick.choice(names)}.{pick.choice(names)}{path}"
            for path in ("/", "/ab?q", "/a/b", "/a/b/c#d", "") for _ in range(100)]
    rules = [url_filter.site_rule(verdict, host, path) for (host, path), verdict in sites.items()]
    found = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), site_rules=rules).collect()
    for r in found:
        host, path = r.filter.host, r.filter.path
        fits = [h + p for h, p in sites if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert r.filter.rule == max(fits, key=len, default=None), r.url


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeat_removal.remove_repeats(none).count() == 0
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.rendered_conversations(chats).count() == 0
    pages = spark.createDataFrame([], "url string")
    assert url_filter.filter_urls(pages).count() == 0


def test_quality_rules_and_repeats():
    page = quality_rules.Page("a b c d e f g h x a b c d e f g h\n\na\na")
    assert (len(page.words), page.n_repeat_words, page.n_dup_lines) == (19, 16, 1)
    rules = quality_rules.RULES
    assert quality_rules.cascade(quality_rules.Page(words(7, 50)), rules)
    assert not quality_rules.cascade(quality_rules.Page("BUY!! NOW!! " * 20), rules)


def test_measurements_match_plain_counting(docs):
    found = {r.doc_id: r.rules for r in quality_rules.judge_texts(docs).collect()}
    for i, text in enumerate(texts()):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(w[j:j + 8]) for j in range(len(w) - 7)]
        times = Counter(windows)
        again = len({j + k for j, window in enumerate(windows) if times[window] > 1 for k in range(8)})
        wanted = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again,
                  len(w) < 20 or 100 * again > 30 * len(w))
        assert tuple(found[i])[:6] == wanted, i
        assert not (found[i].base_failed and found[i].kept)


def test_rules_are_ordered_by_what_they_reject_after_the_base(spark):
    short = quality_rules.Rule("short", lambda p: len(p.words) < 20)  # the base has rejected these
    marked = quality_rules.Rule("marked", lambda p: p.text.startswith("mark"))
    made = [words(i, 5) for i in range(200)] + ["mark " + words(i, 50) for i in range(10)]
    table = spark.createDataFrame([(t,) for t in made], "text string")
    assert [r.name for r in quality_rules.rule_order(table, [short, marked])] == ["marked", "short"]


def test_classifier_learns_from_positives_alone(spark):
    good, bad = [words(i, 60) for i in range(300)], [words(i, 60).replace(" ", "## ") for i in range(400, 500)]
    known = spark.createDataFrame([(t,) for t in good[:150]], "text string")
    rest = spark.createDataFrame([(t,) for t in good[150:] + bad], "text string")
    model = quality_model.fit_quality(known, rest, 0.6)
    scores = [r.score for r in model.add_scores(rest).collect()]
    assert np.mean(np.array(scores[:150]) > 0.5) > 0.95 and np.mean(np.array(scores[150:]) < 0.3) > 0.95
    empty = model.add_scores(spark.createDataFrame([(None,), ("",)], "text string")).collect()
    assert all(0 <= r.score <= 1 for r in empty)


def test_repeated_passages_leave_the_texts(spark):
    passage = words(900, 60)
    rows = [(i, f"{words(700 + i, 30)} {passage} {words(800 + i, 30)}", 0) for i in range(3)]
    cut = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    found = {r.doc_id: r for r in cut.collect()}
    assert [passage in found[i].text for i in range(3)] == [True, False, False]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_pipeline_packs_good_documents_once_classed(spark):
    good = [words(i, 60) for i in range(300)]
    copies = [good[0]] * 20 + [good[1] + " end"]
    bad = [words(i, 60).replace(" ", "## ") for i in range(400, 500)]
    made = list(enumerate([*good, *copies, *bad]))
    work = fresh_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in made],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(i, int("##" not in t)) for i, t in made], "doc_id long, quality int"
                          ).write.parquet(f"{work}/labels.parquet")
    pieces = corpus_pipeline.run(spark, work).collect()
    packed, sequences = {r.doc_id for r in pieces}, defaultdict(list)
    assert len(packed & set(range(300))) > 285 and not packed & set(range(300, 321))
    assert len(packed & set(range(321, 421))) < 5
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
