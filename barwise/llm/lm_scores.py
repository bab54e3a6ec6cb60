"""Score texts with a word-pair language model smoothed by deleted interpolation.

A word's probability mixes its relative frequency after the word before it, its
relative frequency anywhere, and an equal share for every word. The weights depend on
how often the word before was seen. Expectation-maximisation learns them on counts from
which the text at hand is deleted, so they fit texts the model has not seen.

The counts are far too many to send to every task, and looking up each word by a join
would move every word. So texts are packed in blocks. A block asks for each of its
distinct words and pairs once, in blobs that are dealt out by hash range, and gets
back their totals over the corpus. However common a pair is, a block asks for it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table, stored
from barwise.llm.words import LOWER, U64, chain, mix, small_parts, split_words, text_bytes
from barwise.session import ship_package

START, END = U64(1), U64(2)
KEY_BYTES = {1: 8, 2: 5}  # of a hash; the range it is sent to tells the rest well enough for pairs
BUCKETS = 24  # of the count of the word before, by powers of two
_REQUEST = "size int, part int, block long, keys binary, counts binary"
_TOTALS = "size int, part int, block long, totals binary, kinds long, tokens long"


class Model(NamedTuple):
    tokens: int  # in training texts, ends of texts included
    kinds: int  # distinct ones
    weights: np.ndarray  # per bucket, of pair, word and equal share


class Tokens(NamedTuple):
    """Tokens of a batch: the words of each text and its end."""

    words: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    text: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    data, at = text_bytes(texts)
    words = split_words(LOWER[data], at)
    n = len(at) - 1
    ends = words.first[1:] + np.arange(n)
    tokens = np.full(len(words.hashes) + n, END)
    tokens[np.delete(np.arange(len(tokens)), ends)] = words.hashes
    first = np.concatenate([[0], ends + 1])
    before = np.concatenate([[START], tokens[:-1]])
    before[first[:-1]] = START
    return Tokens(tokens, chain(before, tokens), first, np.repeat(np.arange(n), np.diff(first)))


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Turn rows (text, doc_id, held_out) into compressed blocks of at most ``most`` bytes."""
    draw = np.random.default_rng()
    for batch in batches:
        low = 0
        for part in small_parts(batch.column(0), most):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(low, len(part)))
            low += len(part)
            yield pa.RecordBatch.from_pydict({"block": pa.array([int(draw.integers(2**62))]),
                                              "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _unpack(blob: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(blob.as_buffer()).read_all().combine_chunks()


def _pack_counts(counts: np.ndarray) -> bytes:
    """The width that the largest count needs, then all lowest bytes, all second ones and so on.

    Most counts are small, so their upper bytes compress well.
    """
    width = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    whole = counts.astype(U64)
    return bytes([width]) + b"".join((whole >> U64(8 * i)).astype(np.uint8).tobytes() for i in range(width))


def _unpack_counts(blobs: pa.ChunkedArray) -> np.ndarray:
    out = []
    for blob in blobs.to_pylist():
        planes = np.frombuffer(blob, np.uint8, offset=1).reshape(blob[0], -1)
        out.append(sum(plane.astype(U64) << U64(8 * i) for i, plane in enumerate(planes)))
    return np.concatenate(out)


def _keys(tokens: Tokens) -> dict[int, np.ndarray]:
    """The distinct words (and the start of a text) and pairs of a block, sorted."""
    return {1: np.union1d(tokens.words, [START]), 2: np.unique(tokens.pairs)}


def _requests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per block and hash range: the keys, and how often the block's training texts have them."""
    for batch in batches:
        for block, blob in zip(batch.column(0), batch.column(1)):
            rows = _unpack(blob)
            tokens = tokenize(rows["text"])
            training = ~rows["held_out"].to_numpy()
            mine = training[tokens.text]
            for size, keys in _keys(tokens).items():
                asked, times = np.unique((tokens.words, tokens.pairs)[size - 1][mine], return_counts=True)
                counts = np.zeros(len(keys), np.int64)
                counts[np.searchsorted(keys, asked)] = times
                if size == 1:
                    counts[np.searchsorted(keys, START)] = training.sum()
                part = ((keys >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                raw = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES[size]]
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(len(cuts) - 1, size, np.int32)),
                    "part": pa.array(part[cuts[:-1]].astype(np.int32)),
                    "block": pa.array([block.as_py()] * (len(cuts) - 1), pa.int64()),
                    "keys": pa.array([raw[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "counts": pa.array([_pack_counts(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """Answer all blocks that ask for one hash range with the totals of their keys."""
    size = table["size"][0].as_py()
    width = KEY_BYTES[size]
    raw = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, width)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :width] = raw
    found, back = np.unique(keys.view(U64).ravel(), return_inverse=True)
    counts = _unpack_counts(table["counts"])
    sums = np.bincount(back, counts, len(found))
    ends = np.cumsum([len(k) // width for k in table["keys"].to_pylist()])
    totals = np.split(sums[back], ends[:-1])
    real = found != START if size == 1 else np.zeros(len(found), bool)
    n = len(table)
    return pa.table({"size": table["size"], "part": table["part"], "block": table["block"],
                     "totals": pa.array([_pack_counts(t) for t in totals], pa.binary()),
                     "kinds": pa.array([int((sums[real] > 0).sum())] * n, pa.int64()),
                     "tokens": pa.array([int(sums[real].sum())] * n, pa.int64())})


def _corpus_counts(tokens: Tokens, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: corpus counts of its pair, of the word and of the one before."""
    answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
    totals = _unpack_counts(answers["totals"]).astype(float)
    keys = _keys(tokens)
    words, pairs = totals[:len(keys[1])], totals[len(keys[1]):]
    of_word = words[np.searchsorted(keys[1], tokens.words)]
    return (pairs[np.searchsorted(keys[2], tokens.pairs)], of_word,
            _one_before(of_word, tokens, words[np.searchsorted(keys[1], START)]))


def _one_before(values: np.ndarray, tokens: Tokens, start: float) -> np.ndarray:
    """For each token, the value of the token before it in its text, or ``start``."""
    before = np.concatenate([[start], values[:-1]])
    before[tokens.first[:-1]] = start
    return before


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(int), BUCKETS - 1)


def _in_own_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each token, how often its text has the same key."""
    _, back, n = np.unique(chain(mix(text.astype(U64)), keys), return_inverse=True, return_counts=True)
    return n[back]


def _learn_weights(cells: dict[str, np.ndarray]) -> np.ndarray:
    """Expectation-maximisation per bucket over (bucket, pair, word, share, n); empty buckets mix evenly."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    p = np.stack([cells["pair"], cells["word"], cells["share"]], 1)
    for _ in range(100):
        joint = weights[cells["bucket"]] * p
        joint *= (cells["n"] / joint.sum(1))[:, None]
        sums = np.stack([np.bincount(cells["bucket"], joint[:, k], BUCKETS) for k in range(3)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def fit_and_score(docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text",
                  block_bytes: int = 5 << 20) -> DataFrame:
    """One row per input row: counts and log10 probabilities of the whole text.

    Rows whose boolean column ``held_out`` is true are scored but not learned from. Words
    lie between ASCII white space, with A to Z in lower case; the end of a text counts as
    a token, also in null and empty texts. ``base_score`` uses word frequencies alone.
    The number of blobs exchanged is the square of the number of blocks, so very large
    corpora call for larger blocks, as far as the executors' memory allows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[text].alias("text"), docs[doc_id].alias("doc_id"),
                       F.coalesce(docs[held_out], F.lit(False)).alias("held_out"))
    blocks = stored(rows.mapInArrow(lambda b: _pack(b, block_bytes), "block long, rows binary"), "text-blocks")
    parts = max(1, blocks.count())
    answers = stored(blocks.mapInArrow(lambda b: _requests(b, parts), _REQUEST)
                     .groupBy("size", "part").applyInArrow(_add_up, _TOTALS), "ngram-totals")
    by_part = answers.filter("size = 1").groupBy("part").agg(F.max("kinds").alias("kinds"), F.max("tokens").alias("tokens"))
    total = by_part.agg(F.sum("kinds").alias("kinds"), F.sum("tokens").alias("tokens")).first()
    n, kinds = total["tokens"] or 0, total["kinds"] or 0
    share = 1 / (kinds + 1)

    def tabulate(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Count the cases (bucket, pair frequency, word frequency) of training texts, each left out."""
        table = _unpack(block["rows"][0])
        tokens = tokenize(table["text"])
        pair, word, before = _corpus_counts(tokens, answers)
        mine = (~table["held_out"].to_numpy())[tokens.text]
        own = _in_own_text(tokens.words, tokens.text)  # a word comes before another as often as it occurs
        pair, word, before = pair - _in_own_text(tokens.pairs, tokens.text), word - own, before - _one_before(own, tokens, 1)
        steps = [np.where(c > 0, np.round(2 * np.log2(np.maximum(c, 1) / np.maximum(of, 1))), 1)
                 for c, of in ((pair, before), (word, np.full(len(word), n)))]
        # Steps lie between -64 and 64, so a case fits in one number, which sorts much faster than three.
        case = (_bucket(np.maximum(before, 0)) * 256 + steps[0] + 128) * 256 + steps[1] + 128
        cases, count = np.unique(case[mine].astype(np.int32), return_counts=True)
        cases = cases.astype(np.int64)
        return pa.table({"bucket": cases >> 16, "pair": (cases >> 8 & 255) - 128, "word": (cases & 255) - 128, "n": count})

    def with_answers(some: DataFrame):
        return some.groupBy("block").cogroup(answers.groupBy("block"))

    # Frequencies are told apart by half powers of two, which bounds the table of cases. It is
    # sorted so that the same texts give the same weights to the last bit.
    order = [(c, "ascending") for c in ("bucket", "pair", "word")]
    cases = (with_answers(blocks).applyInArrow(tabulate, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))).toArrow().sort_by(order)
    cells = {c: cases[c].to_numpy() for c in ("bucket", "pair", "word", "n")}
    for c in ("pair", "word"):
        cells[c] = np.where(cells[c] > 0, 0.0, np.exp2(cells[c] / 2))
    model = Model(n, kinds, _learn_weights(cells | {"share": np.full(len(cells["n"]), share)}))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        table = _unpack(block["rows"][0])
        tokens = tokenize(table["text"])
        pair, word, before = _corpus_counts(tokens, answers)
        w = model.weights[_bucket(before)]
        p = (w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(model.tokens, 1) + w[:, 2] * share)
        base = (word + 0.5) / (model.tokens + 0.5 * (model.kinds + 1))
        starts = tokens.first[:-1]
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"],
            "n_tokens": pa.array(np.diff(tokens.first), pa.int64()),
            "n_known": pa.array(np.add.reduceat(word > 0, starts, dtype=np.int64)),
            "train_tokens": pa.array(np.full(len(table), model.tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(np.log10(base), starts)),
            "score": pa.array(np.add.reduceat(np.log10(p), starts))})

    kind = dict(rows.dtypes)["doc_id"]
    return with_answers(blocks).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = read_text_table(spark, folder, "documents")
    return fit_and_score(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1), "held_out")
