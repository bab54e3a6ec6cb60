"""Identify languages by prediction by partial matching (PPM).

Each language gets a tree of byte contexts. A byte's probability comes from the
longest known context; a byte unseen there costs an escape to the next shorter one.
The trees are frozen after training, so every byte has a fixed code length after its
context, and the language that encodes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table
from barwise.llm.words import LOWER, in_small_parts, small_parts, text_bytes
from barwise.session import ship_package

DEPTH = 3  # bytes of context
LEAST_SEEN = 30  # a full-depth context rarer than this is cut to its last two bytes
UNKNOWN = "und"


class ContextTrees(NamedTuple):
    """Code lengths in bits: ``bits[language][node * symbols + symbol]``."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; bytes never seen share the last one
    symbols: int
    node: np.ndarray  # for each sequence of three symbols, the longest context kept
    bits: list[np.ndarray]


def _before(data: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
    """The value ``back`` places earlier in the same text, or a line end before its start."""
    earlier = np.full_like(data, LOWER[10])
    earlier[back:] = data[:-back]
    for k in range(back):
        starts = at[:-1] + k
        earlier[starts[starts < len(data)]] = LOWER[10]
    return earlier


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each byte with the three before it, per language, over (text, lang) rows."""
    for batch in batches:
        for lang in batch.column(1).unique():
            for part in small_parts(batch.filter(pc.equal(batch.column(1), lang)).column(0)):
                data, at = text_bytes(part)
                if not len(data):
                    continue
                data = LOWER[data]
                grams = data.astype(np.int64)
                for back in range(1, DEPTH + 1):
                    grams += _before(data, at, back).astype(np.int64) << 8 * back
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(found)), pa.array(found), pa.array(n)],
                                                 ["lang", "gram", "n"])


def _probabilities(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """PPM (method C) from counts (context, symbol) and the probabilities after an escape."""
    total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
    known = np.where(seen > 0, seen, kinds * shorter) / np.maximum(total + kinds, 1)
    return np.where(total > 0, known, shorter)


def _build(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
    parts = [(gram >> 8 * back) & 255 for back in range(DEPTH, -1, -1)]
    used = np.union1d(np.unique(np.concatenate(parts)), [10])
    size = len(used) + 1
    symbol = np.full(256, size - 1, np.int32)
    symbol[used] = np.arange(len(used))
    a, b, c, x = (symbol[p].astype(np.int64) for p in parts)
    context = (a * size + b) * size + c
    deep = np.flatnonzero(np.bincount(context, n, size**3) >= LEAST_SEEN)
    node = np.tile(np.arange(size**2, dtype=np.int32), size)
    node[deep] = size**2 + np.arange(len(deep))
    slot = np.searchsorted(deep, context)
    is_deep = node[context] >= size**2
    bits = []
    for k in range(len(languages)):
        mine = lang == k

        def counted(contexts, where, rows):
            return np.bincount(contexts[where] * size + x[where], n[where], rows * size).reshape(rows, size)

        p = _probabilities(counted(np.zeros_like(c), mine, 1), np.full((1, size), 1 / 256))
        p = _probabilities(counted(c, mine, size), p)
        p = _probabilities(counted(b * size + c, mine, size**2), np.tile(p, (size, 1)))
        p_deep = _probabilities(counted(slot, mine & is_deep, len(deep)), p[deep % size**2])
        bits.append(-np.log2(np.concatenate([p, p_deep])).astype(np.float32).ravel())
    return ContextTrees(languages, symbol, size, node, bits)


def fit_trees(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
              most_texts: int = 1000) -> ContextTrees | None:
    """Fit one tree per value of ``lang`` on at most ``most_texts`` of its texts, chosen by a hash.

    Rows without text or language are skipped; None if no others exist. The size of the
    trees is bounded by the number of byte contexts, not by the texts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[text].alias("text"), docs[lang].alias("lang"), docs[doc_id].alias("id")).filter(
        "text <> '' and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("lang", "id").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= most_texts).select("id").distinct())
    grams = (rows.join(F.broadcast(chosen), "id").select("text", "lang")
             .mapInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toArrow()
    if not grams.num_rows:
        return None
    coded = grams["lang"].combine_chunks().dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), dtype=object)
    languages = sorted(names)
    rank = np.searchsorted(np.array(languages, dtype=object), names)
    return _build(languages, rank[coded.indices.to_numpy()], grams["gram"].to_numpy(), grams["n"].to_numpy())


def code_lengths(texts: pa.Array, trees: ContextTrees) -> np.ndarray:
    """Bits per text (row) and language (column)."""
    data, at = text_bytes(texts)
    out = np.zeros((len(texts), len(trees.languages)))
    filled = at[:-1] < at[1:]
    if filled.any():
        data = LOWER[data]
        context = np.zeros(len(data), np.int32)
        for back in range(DEPTH, 0, -1):
            context = context * trees.symbols + trees.symbol[_before(data, at, back)]
        places = trees.node[context] * np.int32(trees.symbols) + trees.symbol[data]
        for k, bits in enumerate(trees.bits):
            out[filled, k] = np.add.reduceat(bits[places], at[:-1][filled], dtype=np.float64)
    return out


def predict_language(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> Column:
    """Struct of the predicted ``lang`` and its ``score``: the share of the probability that all trees give.

    Null texts, texts without a letter, and all texts when there are no trees, are ``und``
    with score 0. Of languages with equal bits, the first in order of names is taken.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @in_small_parts
    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = code_lengths(texts, shared.value)
        best = bits.argmin(1) if len(bits) else np.empty(0, int)
        score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1) if len(bits) else np.empty(0)
        names = pa.array(shared.value.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    guess = F.arrow_udf(predict_batch, "lang string, score double")(docs[text])
    return F.when(docs[text].rlike(r"\p{L}"), guess).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_text_table(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 3 == 1
    trees = fit_trees(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(docs, trees).alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))
