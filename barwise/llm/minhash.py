"""Find near copies of documents by their shared word shingles, with MinHash.

A document is the set of its shingles. One hash function deals the shingles out to bins, of which
each keeps the least; an empty bin borrows from a filled one that its own random order names
(one-permutation hashing with optimal densification). Any bin of two sets agrees with a
probability equal to their similarity. Sets that agree in a whole band of bins share a bucket.
Within a bucket only one set is compared with the others, so candidates grow with the documents
and not with their pairs: the one that meets the most sets in all its buckets, which in a
group of edited copies is the text that they come from. Similarity is always confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import components
from barwise.llm.decontaminate import document_key
from barwise.llm.tables import read_text_table, stored
from barwise.llm.words import LOWER, U64, chain, mix, small_parts, split_words, text_bytes
from barwise.session import ship_package

BINS, BAND = 1024, 4
PLANES = 2  # bits of every bin that a sketch keeps
#: Bands in use; a pair at a similarity of 0.8 shares none with a probability of 5e-8.
BANDS = 32
#: For each bin, the order in which it looks for a filled one.
_ORDERS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.int16)

_SKETCH = "n_shingles long, content long, bands array<long>, bits array<long>"


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``shingle`` words; a shorter text is one shingle."""
    for part in small_parts(texts):
        data, at = text_bytes(part)
        words = split_words(LOWER[data], at)
        joined = reduce(chain, (np.roll(words.hashes, -i) for i in range(shingle)))
        for low, high in zip(words.first[:-1], words.first[1:]):
            if high - low >= shingle:
                yield np.unique(joined[low:high - shingle + 1])
            else:
                yield mix(reduce(chain, words.hashes[low:high, None])) if high > low else np.empty(0, U64)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The least of the sorted ``hashes`` in every bin, or of the bin that an empty one borrows from."""
    places = np.searchsorted(hashes >> U64(54), np.arange(BINS, dtype=U64))
    filled = np.diff(places, append=len(hashes)) > 0
    source, empty = np.arange(BINS), np.flatnonzero(~filled)
    for tries in (8, 64, BINS):  # most find a filled bin soon
        near = filled[_ORDERS[empty, :tries]]
        source[empty] = _ORDERS[empty, near.argmax(axis=1)]
        empty = empty[~near.any(axis=1)]
    return hashes[places[source]]


def _sketch(hashes: np.ndarray) -> dict:
    if not len(hashes):
        return {"n_shingles": 0, "content": None, "bands": None, "bits": None}
    mins = min_hashes(hashes)
    bands = reduce(chain, mins[:BANDS * BAND].reshape(BANDS, BAND).T, np.arange(BANDS, dtype=U64))
    planes = mix(mins) >> np.arange(40, 40 + PLANES, dtype=U64)[:, None] & U64(1)
    return {"n_shingles": len(hashes), "content": xxhash.xxh64_intdigest(hashes.tobytes()) - 2**63,
            "bands": bands.view(np.int64), "bits": np.packbits(planes == 1, axis=1).view(np.int64).ravel()}


def sketch(docs: DataFrame, text: str, shingle: int) -> Column:
    """Set size, set digest, bucket of each band, and some bits of each bin; nulls for texts without words."""
    ship_package(docs.sparkSession)
    numbers = pa.list_(pa.int64())
    kind = pa.struct([("n_shingles", pa.int64()), ("content", pa.int64()), ("bands", numbers), ("bits", numbers)])

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_sketch(hashes) for hashes in shingle_sets(texts, shingle)], kind)

    return F.arrow_udf(sketch_batch, _SKETCH)(docs[text])


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sketches can belong to sets of that similarity.

    Sizes rule out pairs for certain. The bits of a bin agree if the bins do, and else once in
    2 ** PLANES times; the limit leaves four standard deviations.
    """
    agree = percent / 100 + (1 - percent / 100) / 2**PLANES
    most = BINS * (1 - agree) + 4 * (BINS * agree * (1 - agree)) ** 0.5
    words = BINS // 64
    differing = reduce(Column.__add__, [F.bit_count(reduce(Column.bitwiseOR, [
        F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i)))
        for i in range(word, words * PLANES, words)])) for word in range(words)])
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing <= most)


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets have at least ``percent`` of their union in common."""
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left, shingle), shingle_sets(right, shingle)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b"))
    return both.filter(F.arrow_udf(similar, "boolean")("a_text", "b_text")).select("a", "b")


def similar_sets(sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Rows (node, root) that connect all sets of that similarity.

    In a second round, buckets whose sets are still apart are searched fully: each set outside the
    bucket's largest group meets those of the other groups, if their sketches are alike. Buckets
    of copies are in one piece by then, so the round has little to do.
    """
    me = F.struct("node", "n_shingles", "bits", "bands").alias("me")
    filed = sets.select(F.explode("bands").alias("bucket"), "node")
    sizes = filed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    placed = stored(filed.join(sizes, "bucket"), "shared-buckets")
    ranked = placed.groupBy("node").agg(F.struct(F.sum("members").alias("met"), "node").alias("rank"))
    hubs = placed.join(ranked, "node").groupBy("bucket").agg(F.max("rank")["node"].alias("hub"))
    paired = placed.join(hubs, "bucket").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    sketches = sets.select("node", me)
    stars = stored(paired.join(sketches.select(F.col("node").alias("a"), "me"), "a")
                   .join(sketches.select(F.col("node").alias("b"), F.col("me").alias("hub")), "b")
                   .filter(_alike("me", "hub", percent)).select("a", "b"), "candidates")
    links = stored(confirmed(stars, texts, shingle, percent), "links")
    roots = stored(components(links), "groups")

    grouped = (placed.filter("members > 2").join(roots, "node", "left")
               .select("bucket", "node", F.coalesce("root", "node").alias("root")))
    apart = (grouped.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max_by("root", "n").alias("main"), F.count("*").alias("groups")).filter("groups > 1"))
    rest = stored(grouped.join(apart.select("bucket", "main"), "bucket").join(sketches, "node"), "buckets-apart")
    other = rest.select("bucket", F.col("me").alias("you"), F.col("root").alias("your_root"))
    first_shared = F.array_min(F.array_intersect("me.bands", "you.bands")) == F.col("bucket")
    missed = (rest.filter("root <> main").join(other, "bucket")
              .filter((F.col("root") != F.col("your_root")) & _alike("me", "you", percent) & first_shared)
              .select(F.greatest("me.node", "you.node").alias("a"), F.least("me.node", "you.node").alias("b")).distinct()
              .join(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = stored(confirmed(missed, texts, shingle, percent), "more-links")
    return roots if more.isEmpty() else components(links.union(more))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the words they share, in shingles of ``shingle`` words, make up at least
    ``percent`` percent of their union. ``component_id`` is the smallest doc_id that links
    reach, the document's own included, and ``kept`` marks that document. A null text, or one without words, is
    linked with nothing. A document without id takes part, but never names a group.
    """
    prints = stored(docs.select(docs[doc_id].alias("doc_id"), document_key(docs, doc_id, text).alias("doc"),
                                sketch(docs, text, shingle).alias("s")).select("doc_id", "doc", "s.*"), "sketches")
    # Documents with equal sets count as one from here on.
    sets = stored(prints.filter("content is not null").groupBy("content")
                  .agg(F.min_by(F.struct("doc", "n_shingles", "bands", "bits"), "doc").alias("s"), F.min("doc_id").alias("first_id"))
                  .select("content", "first_id", F.col("s.doc").alias("node"), "s.n_shingles", "s.bands", "s.bits"), "shingle-sets")
    texts = docs.select(document_key(docs, doc_id, text).alias("node"), docs[text].alias("text"))
    roots = similar_sets(sets, texts, shingle, percent)
    rooted = (sets.select("content", "first_id", "node").join(roots, "node", "left")
              .select("content", "first_id", F.coalesce("root", "node").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = prints.join(rooted.join(named, "root").select("content", "component_id"), "content", "left")
    component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document, by shingles of four words."""
    return near_duplicates(read_text_table(spark, folder, "documents"), shingle=4)
