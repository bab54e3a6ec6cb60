"""Operators that compare documents with each other or with a benchmark, and the pipeline."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, TEXTS, by_id, odd_documents

import corpus_pipeline
from barwise.llm import components, decontaminate, line_dedup, mixing, simhash


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_leave_out_any_four_bits():
    masks = simhash.covering_masks(4)
    draw = random.Random(0)
    for _ in range(3000):
        bits = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)
    assert all(28 <= m.bit_count() <= 36 for m in masks)


def _groups(prints):
    """Smallest id reachable over links of at most four bits, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(4)
    rows = list(TEXTS)
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(200)]
        for _ in range(6):
            if draw.random() < 0.7:
                words[draw.randrange(200)] = "changed"
            rows.append((len(rows) + 10, " ".join(words), "a"))
    got = simhash.near_duplicates(odd_documents(spark, rows)).collect()
    prints = {i: _fingerprint(t) for i, t, _ in rows if i is not None}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got if r.doc_id} == prints
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == _groups(prints)
    assert len(got) == len(rows)
    kept = simhash.drop_near_duplicates(odd_documents(spark, rows))
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i) == sorted(set(_groups(prints).values()))
    assert kept.columns == odd_documents(spark).columns


def test_large_buckets_are_cut_into_blocks(spark):
    """A chain of one-bit steps must stay one component when buckets exceed the limit."""
    draw = random.Random(9)
    chain = [draw.getrandbits(62)]
    for i in range(200):
        chain.append(chain[-1] ^ (1 << draw.randrange(62)))
    prints = spark.createDataFrame([(p,) for p in set(chain)], "fingerprint long")
    for most in (5, 200_000):
        roots = components.components(simhash.near_fingerprints(prints, 4, most))
        assert {r.root for r in roots.collect()} == {min(chain)}
        assert roots.count() == len(set(chain)) - 1


def test_boilerplate_lines_are_judged_per_host(spark):
    rows = [(i, f"own line {i}\n  menu \nown end {i}" + ("\nrare" if i < 2 else ""), "big") for i in range(30)]
    rows += [(50 + i, "menu\nonly here", "small") for i in range(2)] + [(60, "menu", "big"), (61, "menu", None), *TEXTS]
    docs = odd_documents(spark, rows)
    got = defaultdict(list)
    for r in line_dedup.drop_boilerplate(docs).collect():
        got[r.doc_id].append(r.text)
    want = defaultdict(list)
    for i, t, host in rows:
        want[i].append(t.replace("\n  menu ", "") if host == "big" and i != 60 else t)
    assert got == want
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_lines_on_a_few_hundredths_of_the_pages_go(spark):
    rows = [(i, f"own line {i}\n" + ("see also" if i % 25 == 0 else "twice" if i in (1, 2) else f"end {i}"), "big")
            for i in range(500)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(odd_documents(spark, rows)).collect()}
    assert got == {i: t.replace("\nsee also", "") for i, t, _ in rows}


def _contaminated(text, items, window):
    words, hit, names = decontaminate_words(text), set(), set()
    for name, item in items:
        item = decontaminate_words(item)
        n = min(window, len(item))
        for a in range(len(item) - n + 1) if item else []:
            for b in range(len(words) - n + 1):
                if words[b:b + n] == item[a:a + n]:
                    hit |= set(range(b, b + n))
                    names.add(name)
    return len(words), len(hit), len(names), bool(hit)


def decontaminate_words(text):
    out = "".join(c.lower() if c.isascii() and c.isalnum() else c if ord(c) > 127 else " " for c in text or "")
    return [w for w in out.split(" ") if w]


def test_passages_match_plain_python(spark):
    draw = random.Random(6)
    words = ["the", "of", "and", "É", "é", "x1", "rare", "other", "more", "words"]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 8])))) for i in range(12)] + [(20, None)]
    rows = [(i + 10, ", ".join(draw.choices(words, k=30)).title(), "a") for i in range(60)] + TEXTS
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_documents(spark, rows)
    got = by_id(decontaminate.mark_contaminated(docs, benchmark, window=4), "n_words", "n_hit", "n_items", "contaminated")
    assert got == {i: _contaminated(t, items, 4) for i, t, _ in rows}
    left = decontaminate.drop_contaminated(docs, benchmark, window=4)
    assert Counter(r.doc_id for r in left.collect()) == Counter(i for i, t, _ in rows if not _contaminated(t, items, 4)[3])
    assert left.columns == docs.columns


def test_proximity_finds_words_out_of_place(spark):
    item = "alpha beta gamma delta epsilon zeta"
    rows = [(1, f"x {item} y", "a"), (2, "alpha beta gamma big delta epsilon zeta", "a"), (3, "alpha x x x x beta gamma", "a")]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = by_id(decontaminate.mark_contaminated(odd_documents(spark, rows), benchmark, window=6, slop=1), "n_items", "n_near_items")
    assert got == {1: (1, 0), 2: (0, 1), 3: (0, 0)}


def test_items_without_or_with_shared_ids_are_found(spark):
    passages = ["one two three four five six", "ten nine eight seven zero none"]
    rows = [(i, f"before {text} after", "a") for i, text in enumerate(passages)]
    for ids, found in (((None, 4), (0, 1)), ((4, 4), (1, 1)), ((4, 5), (1, 1))):
        benchmark = spark.createDataFrame(list(zip(ids, passages)), "item_id long, text string")
        got = by_id(decontaminate.mark_contaminated(odd_documents(spark, rows), benchmark), "n_hit", "n_items")
        assert got == {0: (6, found[0]), 1: (6, found[1])}


@pytest.mark.parametrize("cycle", [(5, 2, 1), (40, 1)])
def test_mix_reaches_targets(spark, cycle):
    draw = random.Random(8)
    rows = [(i, draw.choice([1, 7, 7, 30, draw.randrange(1, 400)]), f"s{i % 5}" if i % 6 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, 0, "s0"), (9001, 0, "empty")], "doc_id long, size long, source string")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, cycle=cycle))
    got = mixed.collect()
    assert len(got) == 3002 and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in got)
    sources = mixed.filter("source_size > 0").groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sum(s.target for s in sources) == pytest.approx(sum(s for _, s, _ in rows))
    for s in sources:
        assert s.target <= 3 * s.source_size + 1e-6 and abs(s.taken - s.target) <= 0.01 * s.target
    assert sorted(mixed.collect()) == sorted(got)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    draw = random.Random(3)
    clean = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(60)), f"s{i % 3}") for i in range(100, 160)]
    item = " ".join(f"b{i}" for i in range(12))
    rows = TEXTS + clean + [(200, clean[0][1], "s0"), (201, f"{clean[1][1]} {item}", "s1")]
    odd_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item), (None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(100, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        seen[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    before_mix = seen["benchmark decontamination"]
    assert {i for i, _, _ in clean} <= before_mix and not {200, 201} & before_mix
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_empty_tables(spark):
    none = odd_documents(spark).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert decontaminate.mark_contaminated(odd_documents(spark), items).filter("contaminated").count() == 0
    assert mixing.repeat_documents(none, mixing.cycled_weights(none)).count() == 0
