"""Group spelling variants: words one letter apart, the rare under the frequent one.

Every word of the vocabulary runs from the root of a trie, and read backwards from the
root of another. A pair (prefix node, suffix node) thus names a word with a hole in it.
Two words are one edit apart exactly if they meet in a pair: both with a letter skipped
at the hole, or one with a letter skipped and the other whole. No candidates need checking.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import stored
from barwise.session import ship_package

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_BITS = 40  # of a node number, those below say which node of its block it is


def vocabulary(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words (word, n) of Latin letters, with A to Z in lower case, and how often they occur in all texts."""
    letters = F.lit(rf"[a-zÀ-ÿ]{{{min_letters},}}")
    found = F.regexp_extract_all(F.translate(docs[text], _UPPER, _LOWER), letters, F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def number_nodes(words: DataFrame, key: Column, name: str) -> DataFrame:
    """``words`` with a column of the trie nodes on the way to ``key``, from the root on.

    Nodes are numbered in the order of the sorted keys, so the last node of a key also
    tells its rank. Each partition numbers its own stretch; the few nodes that begin in an earlier
    one then get their number from there. For that, two keys a partition reach the driver.
    """
    ship_package(words.sparkSession)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        last, nodes, fresh = "", [block << BLOCK_BITS], (block << BLOCK_BITS) + 1
        for batch in batches:
            paths = []
            for word in batch["key"].to_pylist():
                shared = _shared(last, word)
                new = len(word) - shared
                nodes = nodes[:shared + 1] + list(range(fresh, fresh + new))
                last, fresh = word, fresh + new
                paths.append(nodes)
            yield (batch.append_column("block", pa.array([block] * len(paths), pa.int64()))
                   .append_column("nodes", pa.array(paths, pa.list_(pa.int64()))))

    keyed = words.withColumn("key", key)
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema) + ", block long, nodes array<long>"
    numbered = stored(ordered.mapInArrow(number, schema), f"{name}-nodes")

    path = F.struct("key", "nodes")
    ends = numbered.groupBy("block").agg(F.min_by(path, "key").alias("first"), F.max_by(path, "key").alias("last"))
    earlier, last_word, last_nodes = [], "", []
    for block, first, last in ends.orderBy("block").collect():
        known = last_nodes[:_shared(last_word, first["key"]) + 1]
        earlier.append((block, known))
        own = _shared(first["key"], last["key"]) + 1
        last_word, last_nodes = last["key"], known[:own] + last["nodes"][len(known[:own]):]
    known = words.sparkSession.createDataFrame(earlier, "block long, known array<long>")

    def settle(node: Column) -> Column:
        place = F.least(node.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)), F.size("known").cast("long")).cast("int")
        return F.coalesce(F.get("known", place), node)

    return (numbered.join(F.broadcast(known), "block")
            .withColumn(name, F.transform("nodes", settle)).select(*words.columns, name))


def _holes(words: DataFrame) -> DataFrame:
    """Rows (before, after, n, rank, skips) for each hole in a word.

    ``skips`` is null where the word is whole and has a letter to either side of the hole, else
    it says whether the skipped letter differs from the one before it: skipping any letter of
    a repetition gives the same rest, which must count once.
    """
    size = F.size("letters")
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("prefixes", i).alias("before"), F.get("suffixes", size - i).alias("after"), F.lit(None).cast("boolean").alias("skips")))
    skipped = F.transform("letters", lambda letter, i: F.struct(
        F.get("prefixes", i).alias("before"), F.get("suffixes", size - i - 1).alias("after"),
        (~letter.eqNullSafe(F.get("letters", i - 1))).alias("skips")))
    return (words.withColumn("letters", F.split("word", ""))
            .select("n", "rank", F.inline(F.concat(whole, skipped))))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (rank, n_near, best) for each word with near ones; ``best`` (n, place) is the most frequent of them.

    The words that meet in a pair differ in one letter, so there are no more of them than the
    alphabet has letters, and each looks only at the best two.
    """
    member = F.struct("n", (-F.col("rank")).alias("place"), "skips")
    met = (_holes(words).groupBy("before", "after").agg(F.sort_array(F.collect_list(member), asc=False).alias("all"))
           .filter(F.size("all") > 1)
           .select(F.filter("all", lambda m: m["skips"].isNotNull()).alias("skipped"),
                   F.get(F.filter("all", lambda m: m["skips"].isNull()), F.lit(0)).alias("whole"))
           .withColumn("shorter", F.filter("skipped", lambda m: m["skips"])))
    seen = lambda m: F.when(m.isNotNull(), F.struct(m["n"].alias("n"), m["place"].alias("place")))

    def of_skipped(m: Column) -> Column:
        top, next_ = F.get("skipped", F.lit(0)), F.get("skipped", F.lit(1))
        other = F.when(m["place"] == top["place"], seen(next_)).otherwise(seen(top))
        added = m["skips"] & F.col("whole").isNotNull()
        return F.struct((-m["place"]).alias("rank"), (F.size("skipped") - 1 + added.cast("int")).alias("near"),
                        F.greatest(other, F.when(added, seen(F.col("whole")))).alias("best"))

    of_whole = F.struct((-F.col("whole.place")).alias("rank"), F.size("shorter").alias("near"),
                        seen(F.get("shorter", F.lit(0))).alias("best"))
    each = F.concat(F.transform("skipped", of_skipped), F.array(of_whole))
    return (met.select(F.inline(each)).filter("near > 0")
            .groupBy("rank").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def follow(forms: DataFrame) -> DataFrame:
    """Rows (rank, root) for each row (rank, form): the end of the chain of forms.

    Each step doubles the distance; a chain is short, as every form is several times as frequent as its variant.
    """
    roots = stored(forms.select("rank", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("rank").alias("root"), F.col("root").alias("onward"))
        further = roots.join(onward, "root", "left")
        if further.filter("onward is not null").isEmpty():
            return roots
        roots = stored(further.select("rank", F.coalesce("onward", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """One row per word: ``word``, ``n``, ``n_near``, its ``form`` and ``form_n``, and its ``root``.

    Words are near if one inserted, deleted or replaced letter turns one into the other. A word's
    form is the most frequent near word (ties: the first by code points), if that is at least
    ``ratio`` times as frequent; the root is the last form on the way. Null texts have no words.
    """
    counted = stored(vocabulary(docs, text, min_letters, min_count), "vocabulary")
    forward = number_nodes(counted, F.col("word"), "prefixes").withColumn("rank", F.element_at("prefixes", -1))
    words = stored(number_nodes(forward, F.reverse("word"), "suffixes"), "words")
    best = F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.place"))
    found = stored(words.select("word", "n", "rank").join(near_words(words), "rank", "left")
                   .select("word", "n", "rank", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), best.alias("form")),
                   "near-words")
    roots = follow(found.filter("form is not null"))
    names = found.select(F.col("rank").alias("named"), F.col("word").alias("name"), F.col("n").alias("name_n"))
    linked = (found.join(roots, "rank")
              .join(names, F.col("form") == F.col("named"))
              .select("word", "n", "n_near", F.col("name").alias("form"), F.col("name_n").alias("form_n"), "root")
              .join(names, F.col("root") == F.col("named"))
              .select("word", "n", "n_near", "form", "form_n", F.col("name").alias("root")))
    alone = found.filter("form is null").select("word", "n", "n_near", F.lit(None).cast("string").alias("form"),
                                                F.lit(None).cast("long").alias("form_n"), F.col("word").alias("root"))
    return linked.unionByName(alone)
