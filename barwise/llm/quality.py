"""Drop poor documents, and all documents of hosts that mostly publish poor ones.

Every document is measured against a few plain rules. A host's share of failing
documents is then shrunk towards the share that is usual among hosts, with a beta
prior fitted to all hosts, so that one bad page does not condemn a small host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table, stored
from barwise.llm.words import (NEWLINE, SPACE, byte_set, chain, in_small_parts, mix, split_words,
                               sums_by_text, text_bytes)
from barwise.session import ship_package

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = byte_set(b"#*$%&|<>")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which elements occur more than once."""
    _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[back] > 1


@in_small_parts
def measure_batch(texts: pa.Array) -> pa.Array:
    """The five counts of each text; see ``measure_texts``."""
    data, at = text_bytes(texts)
    words = split_words(data, at)
    in_word = ~SPACE[data]
    characters = in_word & ((data & 0xC0) != 0x80)  # a code point's first byte

    lines = split_words(data, at, NEWLINE)
    visible = np.concatenate([[0], np.cumsum(in_word)])
    real = visible[lines.ends] > visible[lines.starts]
    owner = lines.text_ids[real]
    _, first = np.unique(chain(mix(owner.astype(np.uint64)), lines.hashes[real]), return_index=True)
    size = len(at) - 1
    duplicates = np.bincount(owner, minlength=size) - np.bincount(owner[first], minlength=size)

    covered = np.zeros(len(words.hashes), bool)
    if len(covered) > 2:
        h, text = words.hashes, words.text_ids
        whole = text[:-2] == text[2:]  # windows do not cross texts
        keys = chain(chain(chain(mix(text[:-2].astype(np.uint64)), h[:-2]), h[1:-1]), h[2:])
        again = np.zeros(len(whole), bool)
        again[whole] = _repeats(keys[whole])
        for k in range(3):
            covered[k:len(covered) - 2 + k] |= again

    columns = [words.counts, sums_by_text(characters, at), sums_by_text(_SYMBOLS[data], at),
               duplicates, sums_by_text(covered, words.first)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _MEASURES)


def measure_texts(docs: DataFrame, text: str = "text") -> Column:
    """Struct of counts per whole text; a null text counts as empty.

    n_words: runs without ASCII white space. word_chars: their code points.
    n_symbols: characters of ``#*$%&|<>``. n_dup_lines: lines with a word that equal
    an earlier line. n_repeat_words: words in three-word windows found at least
    twice in the text.
    """
    ship_package(docs.sparkSession)
    return F.arrow_udf(measure_batch, ", ".join(f"{m} long" for m in _MEASURES))(docs[text])


def rule_failures() -> dict[str, Column]:
    """Rules over the measures; true means that the document fails."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_short": n < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "word_length": (chars < 2 * n) | (chars > 15 * n),
        "copied_lines": 5 * F.col("n_dup_lines") > n,
    }


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Documents and the share that fails any rule, per host, shrunk to the usual share.

    The prior beta(a, b) has the mean and the spread of the hosts' own shares, less the
    spread that chance alone explains (method of moments). Null hosts are left out.
    """
    any_failed = F.greatest(*[c.cast("int") for c in rule_failures().values()])
    hosts = (measured.filter(F.col(host).isNotNull())
             .groupBy(host).agg(F.count("*").alias("n_docs"), F.sum(any_failed).alias("n_failed")))
    share = F.col("n_failed") / F.col("n_docs")
    usual = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = usual["mean"] or 0.0
    chance = mean * (1 - mean)
    spread = max((usual["spread"] or 0.0) - chance * (usual["noise"] or 0.0), 1e-6)
    strength = max(chance / spread - 1, 1.0)
    return hosts.withColumn("fail_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    max_fail_rate: float = 0.5, max_rate_if_doubtful: float = 0.1) -> DataFrame:
    """One row per input row: measures, ``base_failed``, the host's rate and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows. Other documents are kept unless their host's shrunk failure
    rate exceeds ``max_fail_rate``. One that fails a weaker rule (symbols, word length,
    copied lines) may be fine, as on a page of code, so its host decides: it needs a rate of
    ``max_rate_if_doubtful`` at most. A document without a host has no such rate and
    is kept. Repeated rows are judged alike, and an empty table gives no rows.
    """
    measured = stored(
        docs.select(docs[doc_id].alias("doc_id"), docs[host].alias("host"),
                    measure_texts(docs, text).alias("m"))
        .select("doc_id", "host", "m.*"), "text-measures")
    rates = host_rates(measured, "host").select("host", "fail_rate")
    rules = rule_failures()
    failed = rules["too_short"] | rules["repetitive"]
    doubtful = rules["symbols"] | rules["word_length"] | rules["copied_lines"]
    limit = F.when(doubtful, max_rate_if_doubtful).otherwise(max_fail_rate)
    trusted = F.coalesce(F.col("fail_rate") <= limit, F.lit(True))
    return (measured.join(rates, "host", "left")
            .select("doc_id", *_MEASURES, failed.alias("base_failed"), (~failed & trusted).alias("kept"),
                    F.col("fail_rate").alias("host_fail_rate")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own text and by its source's record."""
    return judge_documents(read_text_table(spark, folder, "documents"))
