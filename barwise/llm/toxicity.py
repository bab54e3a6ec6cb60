"""Tell toxic from ordinary texts by two Kneser-Ney models that share their backoff.

Each class has a model of the words in its texts. Absolute discounting takes a part of
one text off every word's count and hands it to a lower-order distribution, for which a
word counts by the number of different texts it appears in, as with Kneser and Ney. Both
classes share it. A text is judged by the difference of the two log-likelihoods per word.
Every word counts, by how surely its rates in the classes differ: a text has hundreds of
words that differ by chance, which would otherwise drown a single insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table
from barwise.llm.words import (LOWER, NOT_ALNUM, Words, chain, in_small_parts, mix, small_parts, split_words,
                               text_bytes)
from barwise.session import ship_package

DISCOUNT = 0.75  # of a text, off the number of texts of a class that have a word
#: Likelihood-ratio statistics at which a word may count half; the training texts choose one.
CLEAR = [2.5 * 2**i for i in range(7)]


class WordCounts(NamedTuple):
    """Per word, sorted by hash: the training texts of either class that have it; and how many texts there are."""

    words: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray
    texts: tuple[float, float]


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of all words seen in training; others say nothing."""

    words: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    middle: float = 0.0


def _words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    return split_words(LOWER[data], at, NOT_ALNUM)


def _places(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some texts stands among the ``known`` ones, and whether it does."""
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    return at, known[at] == words.hashes


def _means(words: Words, ratios: np.ndarray) -> np.ndarray:
    """Mean ratio of each text's words; 0 without words."""
    sums = np.concatenate([[0.0], np.cumsum(ratios)])
    return np.where(words.counts > 0, np.diff(sums[words.first]) / np.maximum(words.counts, 1), 0.0)


def log_ratios(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Toxic less ordinary log-likelihood per word; 0 without words."""
    words = _words(texts)
    at, known = _places(words, model.words)
    return _means(words, np.where(known, model.ratios[at], 0.0))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that contain a word, summed over parts of (text, toxic) rows."""
    for batch in batches:
        low = 0
        for part in small_parts(batch.column(0)):
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[low:low + len(part)]
            low += len(part)
            words = _words(part)
            _, once = np.unique(chain(mix(words.text_ids.astype(np.uint64)), words.hashes), return_index=True)
            hashes, back = np.unique(words.hashes[once], return_inverse=True)
            in_toxic = np.bincount(back, toxic[words.text_ids[once]], len(hashes)).astype(np.int64)
            total = np.bincount(back, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(in_toxic), pa.array(total - in_toxic)],
                ["word", "toxic", "ordinary"])


def _logistic(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float, float]:
    """Log loss, slope and middle of the logistic curve through the share of toxic texts at each x."""
    scale = max(float(np.std(x)), 1e-9)
    design, weights, total = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2), toxic + ordinary
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (toxic - total * p) - 1e-3 * weights
        curvature = (design * (total * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    slope = max(weights[0], 1e-6)
    odds = np.clip(design @ [slope, weights[1]], -30, 30)
    loss = float(toxic @ np.log1p(np.exp(-odds)) + ordinary @ np.log1p(np.exp(odds)))
    return loss, slope / scale, -weights[1] / slope * scale


def weighted_ratios(toxic: np.ndarray, ordinary: np.ndarray, model: WordCounts, clear: float) -> np.ndarray:
    """Log-likelihood ratio of words found in so many texts of either class, times their weight."""
    total = toxic + ordinary
    known = np.maximum(total, 1)
    sums = [max(c.sum(), 1) for c in (model.toxic, model.ordinary)]
    spare = [max(DISCOUNT * np.count_nonzero(c), 1) / n for c, n in zip((model.toxic, model.ordinary), sums)]
    rates = [np.maximum(c - DISCOUNT, 0) / n + s * known / sum(sums) for c, n, s in zip((toxic, ordinary), sums, spare)]
    surprise = sum(2 * c * np.log(np.maximum(c, 1) / (known * n / sum(model.texts)))
                   for c, n in zip((toxic, ordinary), model.texts))
    weight = surprise ** 2 / (surprise ** 2 + clear ** 2)
    return np.where(total > 0, weight * np.log(rates[0] / rates[1]), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", most_labels: int = 50_000) -> ToxicityModel | None:
    """Fit both models on the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``most_labels`` labels are used, chosen by a hash of their id; that bounds
    the table of words sent to the executors. The weight of words and the curve from likelihoods
    to scores are chosen on these same texts, each judged by counts from which it is left out. None
    without words, or without toxic or ordinary texts.
    """
    ship_package(docs.sparkSession)
    sample = (labels.select(labels[doc_id].alias("id"), labels[toxic].cast("double").alias("toxic"))
              .filter("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_labels))
    texts = (docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
             .join(F.broadcast(sample), "id").select("text", "toxic"))
    n = texts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).first()
    if not n["toxic"] or not n["ordinary"]:
        return None

    counts = (texts.mapInArrow(_text_counts, "word long, toxic long, ordinary long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))).toArrow()
    if not counts.num_rows:
        return None
    order = np.argsort(words := counts["word"].to_numpy().view(np.uint64))
    model = WordCounts(words[order], *(counts[c].to_numpy().astype(float)[order] for c in ("toxic", "ordinary")),
                       (n["toxic"], n["ordinary"]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            low = 0
            for part in small_parts(batch.column(0)):
                toxic = batch.column(1).slice(low, len(part))
                low += len(part)
                words = _words(part)
                at, _ = _places(words, known.words)
                own = toxic.to_numpy()[words.text_ids]
                for clear in CLEAR:
                    ratios = weighted_ratios(known.toxic[at] - own, known.ordinary[at] - (1 - own), known, clear)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), clear)), pa.array(_means(words, ratios)), toxic],
                                                     ["clear", "x", "toxic"])

    by_ratio = (texts.mapInArrow(judge, "clear double, x double, toxic double").groupBy("clear", F.round("x", 4).alias("x"))
                .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))).toArrow().to_pandas()
    (_, slope, middle), clear = min((_logistic(*(some[c].to_numpy(float) for c in ("x", "toxic", "ordinary"))), clear)
                                    for clear, some in by_ratio.sort_values(["clear", "x"]).groupby("clear"))
    return ToxicityModel(model.words, weighted_ratios(model.toxic, model.ordinary, model, clear), slope, middle)


def _ratio(docs: DataFrame, model: ToxicityModel, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @in_small_parts
    def ratio_batch(texts: pa.Array) -> pa.Array:
        return pa.array(log_ratios(texts, shared.value), pa.float64())

    return F.arrow_udf(ratio_batch, "double")(docs[text])


def toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> Column:
    """Score of whole texts from 0 to 1, from 0.5 on toxic; without a model all score 0.

    Null and empty texts score like texts whose words say nothing.
    """
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(F.lit(-model.slope) * (_ratio(docs, model, text) - model.middle)))


def in_training(doc_id: Column) -> Column:
    """Four fifths of the documents; the rest is held out to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents not held out."""
    docs = read_text_table(spark, folder, "documents")
    labels = read_text_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.filter(in_training(labels["doc_id"])))
    return (docs.select("doc_id", (~in_training(docs["doc_id"])).alias("held_out"), toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
