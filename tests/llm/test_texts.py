"""Operators that judge each text: words, quality, tokens, secrets, languages, likelihoods, toxicity."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.rows import TEXTS, by_id, odd_documents

from barwise.llm import language, lm_scores, quality, secret_scan, token_counts, toxicity
from barwise.llm.words import SPACE, split_words, text_bytes


def test_words_hash_alike_only_if_equal():
    texts = [t for _, t, _ in TEXTS] + ["a b", "b a", "x" * 3_000_000 + " a"]
    words = split_words(*text_bytes(pa.array(texts)), SPACE)
    plain = [w for t in texts for w in (t or "").encode().split()]
    assert words.counts.tolist() == [len((t or "").encode().split()) for t in texts]
    seen = {}
    assert all(seen.setdefault(w, h) == h for w, h in zip(plain, words.hashes.tolist()))
    assert len(set(seen.values())) == len(seen)


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark):
    texts = [*TEXTS, (8, "x\nx\n x\n\n\n# a b c a b c\nx", "d")]
    got = by_id(quality.judge_documents(odd_documents(spark, texts)), "n_words", "word_chars", "n_symbols",
                "n_dup_lines", "n_repeat_words")
    assert got == {i: _measures(t) for i, t, _ in texts}


def test_host_verdict_spares_small_hosts(spark):
    good = "some quite ordinary words that differ {} " * 12
    rows = [(i, "too short", "junk.example") for i in range(40)] + [(40, good, "junk.example")]
    rows += [(100 + i, " ".join(f"word{i}x{k}" for k in range(60)), f"site{i % 9}") for i in range(90)]
    rows += [(200, "too short", "new.example"), (201, " ".join(f"other{k}" for k in range(60)), "new.example")]
    rows += [(202, " ".join(f"free{k}" for k in range(60)), None)]
    rows[40] = (40, " ".join(f"fine{k}" for k in range(60)), "junk.example")
    got = by_id(quality.judge_documents(odd_documents(spark, rows)), "base_failed", "kept")
    assert got[40] == (False, False)  # condemned by its host
    assert got[201] == got[202] == got[100] == (False, True)
    assert got[200] == (True, False)


def test_hosts_decide_about_doubtful_documents(spark):
    fine = " ".join(f"word{k}" for k in range(60))
    code = fine + " # % & | # % & | #"
    rows = [(i, "too short" if i < 20 else fine, "careless.example") for i in range(100)]
    rows += [(100 + i, fine, "careful.example") for i in range(100)]
    rows += [(200, code, "careless.example"), (201, code, "careful.example"), (202, code, None)]
    got = by_id(quality.judge_documents(odd_documents(spark, rows)), "base_failed", "kept")
    assert got[50] == got[150] == got[201] == got[202] == (False, True)
    assert got[200] == (False, False)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_token_counts_equal_the_library(spark, tokenizer_json):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(tokenizer_json)
    draw = random.Random(3)
    strange = "".join(chr(draw.choice([draw.randrange(1, 0x250), draw.randrange(0x250, 0xD800),
                                       draw.randrange(0xE000, 0x2FFFF)])) for _ in range(4000))
    texts = [*TEXTS, (8, strange, "d"), (9, "I'll can't WE'VE 123 İstanbul é", "d")]
    docs = odd_documents(spark, texts)
    frequent = token_counts.frequent_pretokens(docs, tokenizer_json, share=0.01)
    assert frequent["word"] == 1 and len(frequent) <= 100
    got = by_id(docs.select("doc_id", token_counts.count_tokens(docs, tokenizer_json, frequent).alias("n")), "n")
    assert got == {i: (len(library.encode(t or "", add_special_tokens=False).ids),) for i, t, _ in texts}


def test_secrets_are_found_in_place_and_split_by_owners(spark):
    # All credentials here are made up for the test.
    own, copied = "Zx81Qp07Lm55Kd93Rt20Bv64", "Aa11Bb22Cc33Dd44Ee55Ff66"
    texts = [
        (1, f"é password = 'abc' Token: {'f' * 30} and {own}", "a"),
        (8, "AKIA" + "Z" * 16 + " AKIA short; password=token : abcdefgh", "b"),
        *[(10 + i, f"example {copied} end", f"owner{i}") for i in range(5)],
        *TEXTS[1:],
    ]
    got = by_id(secret_scan.scan_secrets(odd_documents(spark, texts)), "base", "spans", "n_live", "n_copied")
    start = texts[0][1].index("Token")
    base = f"assign:{start}:{start + 37},hex:{start + 7}:{start + 37}"
    at = texts[0][1].index(own)
    assert got[1] == (base, f"{base},opaque:{at}:{at + 24}", 3, 0)
    assert got[8][0] == "access:0:20"
    assert got[10] == ("", "", 0, 1)
    assert got[6] == got[None] == ("", "", 0, 0)


def _base_spans(text):
    kinds = [(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    found = [(m.start(), i, m.end()) for i, (pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{['assign', 'access', 'hex'][i]}:{a}:{b}" for a, i, b in sorted(found))


def test_secrets_match_plain_python(spark):
    """Random scraps of made-up credentials, and a long list of checksums."""
    draw = random.Random(12)
    scraps = ["password=", "Token : ", "api_key='", "AKIA", "é", "\n", " ", "'", "deadbeef" * 4, "QWERTY12" * 3, "abc", "9f", "=", "中"]
    rows = [(i, "".join(draw.choices(scraps, k=draw.randrange(1, 60))), "a") for i in range(10, 200)]
    rows.append((200, "\n".join(f"{draw.getrandbits(256):064x}" for _ in range(40_000)), "a"))
    got = by_id(secret_scan.scan_secrets(odd_documents(spark, rows + TEXTS)), "base")
    assert got == {i: (_base_spans(t),) for i, t, _ in rows + TEXTS}


def test_secrets_in_many_repositories_are_copies(spark):
    """Also under one owner or none. The credentials are made up for the test."""
    keys = {"one": "Qa11Wb22Ec33Rd44Te55Yf66", None: "Pz98Ox87Ic76Uv65Yb54Tn43"}
    texts = [(i, f"example {keys[owner]} end", owner) for i in range(40) for owner in [["one", None][i % 2]]]
    texts += [(50, "my Lk12Jh34Gf56Ds78Aq90Wx21 end", None)]
    got = by_id(secret_scan.scan_secrets(odd_documents(spark, texts)), "spans", "n_live", "n_copied", "n_repositories")
    assert got == {i: ("", 0, 1, 20) for i in range(40)} | {50: ("opaque:3:27", 1, 0, 1)}


def test_corpus_totals_beyond_32_bits():
    keys = pa.array([(7).to_bytes(8, "little")] * 2, pa.binary())
    counts = pa.array([lm_scores._pack_counts(np.array([n])) for n in (2**32 - 1, 6)], pa.binary())
    asked = pa.table({"size": pa.array([1, 1], pa.int32()), "part": pa.array([0, 0], pa.int32()), "block": [1, 2],
                      "keys": keys, "counts": counts})
    got = lm_scores._add_up(asked)
    assert lm_scores._unpack_counts(got["totals"]).tolist() == [2**32 + 5] * 2 and got["tokens"][0].as_py() == 2**32 + 5


def test_language_of_texts_left_out(spark):
    words = {"xx": ["bla", "blub", "blim", "lubb"], "yy": ["kor", "rako", "okra", "karo"]}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang) for i in range(60) for lang in [["xx", "yy"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.fit_trees(docs.filter("doc_id < 40"))
    new = odd_documents(spark, [(i, t, lang) for i, t, lang in rows[40:]] + [(90, None, "a"), (91, "12 !", "a"), (92, "", "a")])
    got = by_id(new.select("doc_id", language.predict_language(new, trees).alias("p")).select("doc_id", "p.*"), "lang")
    assert got == {i: (lang,) for i, _, lang in rows[40:]} | {i: ("und",) for i in (90, 91, 92)}
    assert language.fit_trees(docs.limit(0)) is None


def test_context_trees_give_every_byte_a_share():
    grams = [("aab" * 9)[i:i + 4].encode() for i in range(20)]
    trees = language._build(["xx"], *(pa.array(x).to_numpy() for x in (
        [0] * 20, [int.from_bytes(g, "big") for g in grams], [1] * 20)))
    shares = 2.0 ** -trees.bits[0].reshape(-1, trees.symbols)
    assert (shares > 0).all() and (shares.sum(1) <= 1 + 1e-6).all()


def test_likelihoods(spark):
    draw = random.Random(5)
    chain = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        w = [draw.choice("abcdefghij")]
        while len(w) < 40:
            w.append(draw.choice(chain[w[-1]]))
        return " ".join(w)

    texts = [(100 + i, text().upper() if i % 2 else text(), "a") for i in range(80)] + TEXTS
    docs = odd_documents(spark, texts).selectExpr("*", "doc_id >= 160 as held")
    got = {r.doc_id: r for r in lm_scores.fit_and_score(docs, "held").collect()}
    split = {i: (t or "").encode().lower().split() + [None] for i, t, _ in texts}
    counts = Counter(w for i, t, _ in texts if not (i and i >= 160) for w in (t or "").encode().lower().split() + [None])
    n = sum(counts.values())
    for i, words in split.items():
        base = sum(log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in words)
        assert got[i].n_tokens == len(words) and got[i].train_tokens == n
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert abs(got[i].base_score - base) < 1e-6 * abs(base)
    new = [r for i, r in got.items() if i and i >= 160]
    assert sum(r.score for r in new) > 0.7 * sum(r.base_score for r in new)  # both are negative


def test_likelihoods_do_not_depend_on_the_blocks(spark):
    """Weights come from all texts, so cutting two unlike sources into many blocks changes no score."""
    draw = random.Random(7)
    texts = [(i, " ".join(["tick tock"] * 40 if i < 60 else draw.choices("abcdefghij", k=80)), "a") for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").selectExpr("*", "doc_id % 5 = 0 as held")
    whole, cut = (by_id(lm_scores.fit_and_score(docs, "held", block_bytes=size), "score") for size in (5 << 20, 2000))
    assert all(cut[i][0] == pytest.approx(whole[i][0], rel=1e-9) for i in whole)


def test_toxic_words_are_learned(spark):
    # The insults are made up for the test.
    draw = random.Random(2)
    plain = [f"w{i}" for i in range(3000)]
    texts = [(i, " ".join(draw.choices(plain, k=40) + (["grobian"] * 2 if i % 4 == 0 else [])), "a") for i in range(200)]
    docs = odd_documents(spark, texts + [(900, None, "a"), (901, "", "a"), (902, "Grobian!", "a")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(5, 0), (7, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = by_id(docs.select("doc_id", toxicity.toxicity(docs, model).alias("score")), "score")
    assert all((got[i][0] >= 0.5) == (i % 4 == 0) for i in range(120, 200))
    assert got[900][0] == got[901][0] < 0.5 <= got[902][0]
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 0")) is None


def test_rare_insults_count(spark):
    """A hundred insults, each in 1% of the toxic texts. They are made up for the test."""
    draw = random.Random(4)
    plain = [f"w{i}" for i in range(500)]
    texts = [(i, " ".join(draw.choices(plain, k=20) + ([f"insult{i // 4 % 100}"] if i % 4 == 0 else [])), "a")
             for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(3600)], "doc_id long, toxic int")
    got = by_id(docs.select("doc_id", toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels)).alias("score")), "score")
    right = sum((got[i][0] >= 0.5) == (i % 4 == 0) for i in range(3600, 4000))
    assert right >= 380
