"""Find benchmark passages in training documents with a positional inverted index.

The index holds a posting (term, document, position) for every training word that
occurs in the benchmark at all. A passage is looked up by its two rarest words: where
their postings, shifted by the words' places in the item, meet, item and document are
aligned. The shifted postings of the item's other words then confirm or reject that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table, stored

#: Everything but ASCII letters (in lower case), digits and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words of a whole text, with A to Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), "")


def item_key(items: DataFrame, text: str = "text") -> Column:
    """Tells items apart by their words, as ids may be null or shared; items of equal words are one passage."""
    return F.xxhash64(_words(items[text]))


def item_terms(items: DataFrame, text: str = "text") -> DataFrame:
    """Rows (item, place, term, item_words) for every word of every item; a term is a word's hash."""
    words = items.select(item_key(items, text).alias("item"), _words(items[text]).alias("words")).distinct()
    return (words.select("item", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "word"))
            .select("item", "place", F.xxhash64("word").alias("term"), "item_words"))


def document_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Tells documents apart also where ids are null or repeated; equal rows share a key."""
    return F.xxhash64(docs[doc_id], docs[text])


def build_index(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (term, doc, position) of all words of ``docs`` that are among ``terms``, written to storage."""
    wanted = terms.select("term").distinct()
    postings = (docs.select(document_key(docs, doc_id, text).alias("doc"),
                            F.posexplode(_words(docs[text])).alias("position", "word"))
                .select(F.xxhash64("word").alias("term"), "doc", "position"))
    return stored(postings.join(wanted, "term", "left_semi"), "postings")


def find_alignments(index: DataFrame, terms: DataFrame, window: int, slop: int) -> DataFrame:
    """Places (item, doc, shift) where the two rarest words of some window meet in a document.

    Word ``place`` of the item would then stand at position ``place`` + ``shift`` of the
    document, give or take ``slop``. A window with a word that no document has is skipped.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    start = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1),
                                 F.least("place", F.greatest(F.lit(0), F.col("item_words") - window))))
    rare = (terms.join(frequency, "term", "left").withColumn("start", start)
            .groupBy("item", "start")
            .agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("words"),
                 F.count("n").alias("known"))
            .filter(F.col("known") == F.size("words"))
            .select("item", F.col("words")[0].alias("a"), F.element_at(F.slice("words", 1, 2), -1).alias("b")))
    pairs = stored(rare.select("item", F.col("a.place").alias("a"), F.col("a.term").alias("a_term"),
                               F.col("b.place").alias("b"), F.col("b.term").alias("b_term")).distinct(), "rare-pairs")

    def shifts(which: str) -> DataFrame:
        return (index.join(pairs.withColumnRenamed(f"{which}_term", "term"), "term")
                .select("item", "a", "b", "doc", (F.col("position") - F.col(which)).alias("shift")))

    off = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    return (shifts("a").withColumn("off", off).withColumn("shift", F.col("shift") + F.col("off"))
            .join(shifts("b"), ["item", "a", "b", "doc", "shift"], "left_semi")
            .select("item", "doc", (F.col("shift") - F.col("off")).alias("shift")).distinct())


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, doc_id: str = "doc_id",
                  text: str = "text", item_text: str = "text") -> DataFrame:
    """Stretches of documents that repeat ``window`` or more consecutive words of an item.

    An item with fewer words must occur whole. Returns (doc, item, first, last, exact)
    with word positions from 0, ``doc`` from ``document_key`` and ``item`` from ``item_key``. With ``slop`` > 0, words may
    also stand up to that many positions off their place; ``exact`` is false for
    stretches found only so. Null and empty texts match nothing.
    """
    terms = stored(item_terms(items, item_text), "item-terms")
    index = build_index(docs, terms, doc_id, text)
    alignments = stored(find_alignments(index, terms, window, slop), "alignments")
    near = index.join(stored(alignments.select("doc").distinct(), "aligned-documents"), "doc", "left_semi")
    expected = (alignments.join(terms, "item")
                .withColumn("off", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
                .withColumn("position", F.col("shift") + F.col("place") + F.col("off")))
    found = (expected.join(near, ["doc", "position", "term"])
             .groupBy("item", "doc", "shift", "place", "item_words").agg(F.min(F.abs("off")).alias("off")))

    def stretches(met: DataFrame, exact: bool) -> DataFrame:
        in_order = Window.partitionBy("doc", "item", "shift").orderBy("place")
        return (met.withColumn("run", F.col("place") - F.row_number().over(in_order))
                .groupBy("doc", "item", "shift", "item_words", "run")
                .agg(F.min("place").alias("a"), F.max("place").alias("b"))
                .filter(F.col("b") - F.col("a") + 1 >= F.least(F.lit(window), "item_words"))
                .select("doc", "item", (F.col("shift") + F.col("a")).alias("first"),
                        (F.col("shift") + F.col("b")).alias("last"), F.lit(exact).alias("exact")))

    whole = stretches(found.filter("off = 0"), True)
    if not slop:
        return whole.distinct()
    loose = stretches(found, False)
    return whole.union(loose.join(whole, ["doc", "item"], "left_anti")).distinct()


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per input row: words, words inside exact passages, and the items they come from.

    ``items_sha256`` is a digest of the sorted item ids; ``n_near_items`` counts the items
    found only with words out of place. Documents without matches get zeros. An item without id
    counts as a hit but has no place among the ids.
    """
    passages = stored(find_passages(docs, items, window, slop, doc_id, text, item_text), "passages")
    earlier = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("last") - F.greatest(F.col("first") - 1, F.max("last").over(earlier))
    hits = (passages.filter("exact").select("doc", "first", "last").distinct()
            .withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy("doc").agg(F.sum("fresh").alias("n_hit")))
    ids = F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))
    near = F.count_distinct(F.when(~F.col("exact"), F.col("item_id")))
    names = items.select(item_key(items, item_text).alias("item"), items[item_id].alias("item_id")).distinct()
    of_doc = passages.select("doc", "item", "exact").distinct().join(names, "item").groupBy("doc").agg(ids.alias("items"), near.alias("near"))
    found = of_doc.join(hits, "doc", "left")
    return (docs.select(docs[doc_id].alias("doc_id"), document_key(docs, doc_id, text).alias("doc"),
                        F.size(_words(docs[text])).cast("long").alias("n_words"))
            .join(found, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join(F.array_sort("items"), ","), F.lit("")), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
                    F.coalesce("near", F.lit(0)).alias("n_near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id",
                      text: str = "text", item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold an exact passage of an item."""
    passages = find_passages(docs, items, window, 0, doc_id, text, item_text)
    found = stored(passages.select(F.col("doc").alias("__doc")).distinct(), "contaminated")
    return docs.join(found, document_key(docs, doc_id, text) == F.col("__doc"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents that hold ten consecutive words of a benchmark item, or nearly so."""
    return mark_contaminated(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"), slop=2)
