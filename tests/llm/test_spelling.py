"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.rows import odd_documents

from barwise.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts) -> dict:
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = Counter()
    for w, n in words.items():
        lower[w.encode().lower().decode()] += n
    counts = {w: n for w, n in lower.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if _near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (n, len(near), best if near and counts[best] >= 5 * n else None)
    return out


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    base = ["letter", "lettter", "bananas", "Élançée", "zzzzzz", "aaaaaab", "aabaab", "quatre", "letters"]
    texts = []
    for _ in range(250):
        w = draw.choice(base)
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2])):
            i = draw.randrange(len(w))
            w = w[:i] + draw.choice(["", "a", "b", w[i] * 2, "ÿ"]) + w[i + 1:]
        texts.append((w + " ") * draw.choice([1, 5, 9, 40, 300]))
    texts += [None, "", "x" * 50_000 + " " + "Letter×letter 中文letter"] + ["y" * 3000 + " "] * 5
    got = spelling.spelling_variants(odd_documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    want = _expected(texts)
    assert len(got) == len(want)
    assert {r.word: (r.n, r.n_near, r.form) for r in got} == want
    for r in got:
        root = r.word
        while want[root][2]:
            root = want[root][2]
        assert r.root == root and r.form_n == (want[r.form][0] if r.form else None)
    assert sum(r.form is not None for r in got) > 10


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(odd_documents(spark).limit(0)).isEmpty()
