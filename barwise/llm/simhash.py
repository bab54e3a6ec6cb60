"""Find near copies of documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles, so near copies differ in few bits. To find all fingerprints within
r bits without comparing every pair, each is filed 2**(r + 1) - 1 times, every time
under another half of its bits. The halves come from a linear code, which makes
sure that any r differing bits are all left out at least once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import components
from barwise.llm.tables import read_text_table, stored
from barwise.session import ship_package

_PAIR = "bucket long, a long, b long"


def fingerprint_text(text: bytes, shingle: int = 4) -> int:
    """64-bit fingerprint of a UTF-8 text, as a signed integer; 0 for a text without words."""
    words = text.lower().split()  # for bytes both work on ASCII characters alone
    if not words:
        return 0
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for low in range(0, n, 1 << 16):
        high = min(n, low + (1 << 16))
        ends = starts[low + shingle:high + shingle] if len(words) >= shingle else [len(joined) + 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], 42)
                              for a, b in zip(starts[low:high], ends)), "<u8", high - low)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4) -> Column:
    """Column of fingerprints of whole texts; a null text counts as one without words."""
    ship_package(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text((t.as_py() or "").encode(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(fingerprint_batch, "long")(docs[text])


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all clear in at least one of them.

    Bit i gets a nonzero vector of ``radius`` + 1 binary digits. A mask belongs to a
    vector v and keeps the bits whose vector has an odd product with v. The vectors of
    ``radius`` bits span too little to rule out every v, so some mask keeps none of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [i % len(vectors) + 1 for i in range(64)]
    return [sum(1 << i for i, x in enumerate(of_bit) if (x & v).bit_count() % 2) for v in vectors]


def _close(a: np.ndarray, b: np.ndarray | np.int64, radius: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``radius`` bits (numpy counts the bits of absolute values)."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= radius


def _spanning_links(members: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough links within ``radius`` to connect all members that such links connect."""
    links, rest = [], members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = _close(rest, one, radius)
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), one), found))
                frontier.extend(found)
    return links


def _link_buckets(filed: DataFrame, radius: int, most: int | None) -> DataFrame:
    """Links (a, b) among the fingerprints of each bucket.

    Buckets with over ``most`` members come back unlinked, as rows with a null b.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        buckets, prints, skipped = nothing, nothing, None

        def batch(bucket, a, b):
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (bucket, a, b)],
                                              ["bucket", "a", "b"])

        def links(buckets, prints):
            edges = np.flatnonzero(np.diff(buckets, prepend=~buckets[:1], append=~buckets[-1:]))
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            near = pairs[_close(prints[pairs], prints[pairs + 1], radius)]
            found = [(prints[near], prints[near + 1])]
            for low, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
                found += _spanning_links(prints[low:low + size], radius)
            a, b = (np.concatenate(x) for x in zip(*found))
            return batch(np.zeros(len(a), np.int64), a, b)

        for part in batches:
            new_buckets, new_prints = (part.column(i).to_numpy() for i in (0, 1))
            if skipped is not None:
                same = np.searchsorted(new_buckets, skipped, side="right")
                if same:
                    yield batch(new_buckets[:same], new_prints[:same], [None] * int(same))
                    new_buckets, new_prints = new_buckets[same:], new_prints[same:]
            buckets, prints = np.concatenate([buckets, new_buckets]), np.concatenate([prints, new_prints])
            if not len(buckets):
                continue
            last = np.searchsorted(buckets, buckets[-1])  # the last bucket may go on
            if last:
                yield links(buckets[:last], prints[:last])
            buckets, prints = buckets[last:], prints[last:]
            if most and len(buckets) > most:
                skipped = buckets[0]
                yield batch(buckets, prints, [None] * len(buckets))
                buckets, prints = nothing, nothing
        if len(buckets):
            yield links(buckets, prints)

    return (filed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(link, _PAIR))


def near_fingerprints(prints: DataFrame, radius: int, most: int = 200_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A group of k near copies gives about k links per mask, not k * k. A bucket with more
    than ``most`` fingerprints is cut into blocks, and each pair of blocks is searched by
    a task of its own, so that no task holds a whole large group.
    """
    signed = [m - 2**64 if m >= 2**63 else m for m in covering_masks(radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)])
    filed = prints.select(F.explode(keys).alias("bucket"), "fingerprint")
    found = stored(_link_buckets(filed, radius, most), "fingerprint-links")
    links, large = found.filter("b is not null").select("a", "b"), found.filter("b is null")
    if large.isEmpty():
        return links
    blocks = large.groupBy("bucket").agg(F.ceil(2 * F.count("*") / most).alias("blocks"))
    mine = F.pmod(F.xxhash64("a"), F.col("blocks"))
    paired = (large.join(blocks, "bucket")
              .select("bucket", "a", mine.alias("mine"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
              .select(F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"), "a"))
    return links.union(_link_buckets(paired, radius, None).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Texts without words all have fingerprint 0 and are linked like others.
    """
    prints = stored(docs.select(docs[doc_id].alias("doc_id"), fingerprint(docs, text, shingle).alias("fingerprint")),
                    "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_fingerprints(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                         radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest doc_id.

    Of equal rows one stays. Documents without doc_id only go when a copy has one and
    no other document lacks it.
    """
    groups = near_duplicates(docs, doc_id, text, shingle, radius)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept"))
    return (docs.join(kept, docs[doc_id].eqNullSafe(F.col("__kept")), "left_semi")
            .dropDuplicates([doc_id, text]))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = near_duplicates(read_text_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
