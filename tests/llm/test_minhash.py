"""Near copies by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
from tests.llm.rows import TEXTS, odd_documents

from barwise.llm import minhash


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _groups(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


def test_groups_match_all_pairs(spark):
    draw = random.Random(8)
    rows = [r for r in TEXTS if r[0] is not None]
    for group in range(25):
        words = [f"g{group}w{i}" for i in range(draw.choice([2, 5, 12, 60, 300]))]
        for _ in range(8):  # a chain: each text changes the one before it
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((len(rows) + 10, " ".join(words), "a"))
    draw.shuffle(rows)
    got = minhash.near_duplicates(odd_documents(spark, rows + [(None, rows[0][1], "a")]), shingle=4).collect()
    sets = {i: _set(t) for i, t, _ in rows}
    want = _groups(sets)
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert 25 < len(set(want.values())) < len(want) - 25


def test_bins_agree_as_often_as_sets():
    draw = np.random.default_rng(2)
    for size in (5, 50, 2000):
        agree = []
        for _ in range(300):
            both = draw.integers(0, 2**64, size, dtype=np.uint64)
            a, b = np.sort(both), np.sort(both[:size * 4 // 5])
            agree.append((minhash.min_hashes(a) == minhash.min_hashes(b)).mean())
        assert abs(np.mean(agree) - 0.8) < 0.02


def test_no_documents(spark):
    assert minhash.near_duplicates(odd_documents(spark).limit(0)).isEmpty()
