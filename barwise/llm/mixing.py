"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to reach it, the rates
at which its documents are repeated should stay as close to 1 as possible. That
convex problem has rates exp(tilt * size), cut off at the most copies allowed,
with one tilt per source, which Newton's method finds. The rates are then rounded
to whole copies so that a source's total stays near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.tables import cut, read_text_table, stored

TOLERANCE = 1e-7  # of a source's target
TOGETHER = 50_000  # documents of one source and size that are ranked in one task
PHASES = 32


def source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target`` to rows (source_id, weight, source_size).

    All targets sum to all sizes and are in proportion to the weights, but stop at
    ``max_copies`` times a source's size; what is cut off there is shared among the
    others again, until no target is above its limit. Only sums reach the driver.
    """
    limit = max_copies * F.col("source_size")
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        s = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("fixed"),
                        F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        rest = (s["all"] or 0) - (s["fixed"] or 0)
        higher = rest / s["open"] if s["open"] else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))
        level = higher


def _tilts(sizes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Tilt per source_id such that its rates reach the target, by Newton steps kept in a bracket.

    ``sizes`` has the number ``n`` of documents per source_id and size. That suffices,
    as documents of one size share a rate, and makes a step cheap however many
    documents there are.
    """
    far = 1e6
    state = cut(sources.filter("target > 0").select(
        "source_id", "target", (F.col("source_size") / F.col("n_docs")).alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(-far).alias("low"), F.lit(far).alias("high"), F.lit(1.0).alias("gap")))
    x = F.col("size") / F.col("mean")
    rate = F.exp(F.least(F.col("tilt") * x, F.log(F.lit(float(max_copies)))))
    free = F.when(F.exp(F.col("tilt") * x) < max_copies, F.col("n") * F.col("size") * x * rate).otherwise(0.0)
    while state.filter(F.abs("gap") > TOLERANCE).limit(1).count():
        sums = (sizes.join(state, "source_id")
                .groupBy("source_id").agg(F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                                          F.sum(free).alias("slope")))
        over = F.col("words") > F.col("target")
        newton = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        gap = (F.col("words") - F.col("target")) / F.col("target")
        state = cut(
            state.join(sums, "source_id")
            .withColumns({"gap": gap, "high": F.when(over, F.col("tilt")).otherwise(F.col("high")),
                          "low": F.when(over, F.col("low")).otherwise(F.col("tilt")), "step": newton})
            .withColumn("gap", F.when(F.col("high") - F.col("low") < 1e-9, 0.0).otherwise(F.col("gap")))
            .withColumn("tilt", F.when(F.abs("gap") <= TOLERANCE, F.col("tilt"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source_id", "target", "mean", "tilt", "low", "high", "gap"))
    return state.select("source_id", "mean", "tilt")


def _copies_by_size(sizes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Rate per source_id and size, and ``before``: where its documents start in the source's running sum.

    A document gets the whole numbers that the running sum of rates passes at it. With
    documents in order of size, the errors of neighbours cancel, which leaves half the
    largest document at most. Of several starting points, the one that comes nearest
    to the target is taken.
    """
    x = F.col("size") / F.col("mean")
    full = F.col("target") >= max_copies * F.col("source_size")
    rated = (sizes.filter("size > 0").join(sources, "source_id").join(_tilts(sizes, sources, max_copies), "source_id")
             .withColumn("rate", F.when(full, float(max_copies)).otherwise(
                 F.exp(F.least(F.col("tilt") * x, F.log(F.lit(float(max_copies))))))))
    order = Window.partitionBy("source_id").orderBy(F.desc("size"))
    summed = (rated.withColumn("after", F.sum(F.col("n") * F.col("rate")).over(order))
              .withColumn("before", F.col("after") - F.col("n") * F.col("rate")))

    def passed(phase: float):
        return F.floor(F.col("after") + phase) - F.floor(F.col("before") + phase)

    phases = [i / PHASES for i in range(PHASES)]
    best = (summed.groupBy("source_id")
            .agg(F.array_min(F.array(*[F.struct(F.abs(F.sum(F.col("size") * passed(p)) - F.first("target")).alias("gap"),
                                                F.lit(p).alias("phase")) for p in phases])).alias("best"))
            .select("source_id", "best.phase"))
    return (summed.join(best, "source_id")
            .select("source_id", "size", "n", "rate", (F.col("before") + F.col("phase")).alias("before")))


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", size: str = "size",
                source: str = "source", max_copies: int = 3) -> DataFrame:
    """How often to take each document so that sources come out in proportion to ``weights``.

    ``weights`` has one row (source, weight) per source; null is a source like any other.
    Returns one row per document of a listed source: doc_id, size, source_size, target,
    copies (0 to ``max_copies``) and taken = copies * size. Documents of size 0 get one
    copy. The choice depends on doc_id alone, so reruns agree.
    """
    named = cut(weights.select(weights["source"], weights["weight"].cast("double").alias("weight"))
                .withColumn("source_id", F.xxhash64(F.col("source").isNull(), "source")))
    docs = (docs.select(docs[doc_id].alias("doc_id"), docs[size].cast("long").alias("size"),
                        F.xxhash64(docs[source].isNull(), docs[source]).alias("source_id")))
    sizes = cut(docs.groupBy("source_id", "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy("source_id").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                            F.sum("n").alias("n_docs"))
    # Stored tables have a known size, so small ones reach the documents without moving them.
    sources = stored(source_targets(named.join(totals, "source_id"), max_copies)
                     .select("source_id", "source_size", "n_docs", "target"), "source-targets")
    rates = stored(_copies_by_size(sizes, sources, max_copies), "copy-rates")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / TOGETHER))
    rank = F.row_number().over(Window.partitionBy("source_id", "size", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    start = F.col("before") + F.col("part") * 0.618  # the parts of a large group start at different points
    copies = F.floor(start + F.col("rank") * F.col("rate")) - F.floor(start + (F.col("rank") - 1) * F.col("rate"))
    return (docs.join(rates, ["source_id", "size"], "left").join(sources, "source_id")
            .withColumn("part", F.coalesce(part, F.lit(0)))
            .withColumn("rank", rank)
            .withColumn("copies", F.coalesce(F.least(copies, F.lit(max_copies)), F.lit(1)).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def cycled_weights(docs: DataFrame, source: str = "source", cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """One weight per source, dealt in turn to the sources in code-point order, null last."""
    names = docs.select(docs[source].alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("weight", F.array(*map(F.lit, cycle))[(turn % len(cycle)).cast("int")])


def word_count(text: Column) -> Column:
    """Number of words of a whole text; none for null."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("long")


def repeat_documents(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     source: str = "source", max_copies: int = 3) -> DataFrame:
    """``docs`` mixed to ``weights``: each row as often as the mix takes it, or not at all.

    Equal rows share their copies evenly. Columns stay as they are.
    """
    key = F.xxhash64(docs[doc_id], docs[text], docs[source])
    sized = stored(docs.select(key.alias("doc_id"), docs[source].alias("source"), word_count(docs[text]).alias("size")),
                   "document-sizes")
    copies = (mix_sources(sized, weights, max_copies=max_copies)
              .groupBy(F.col("doc_id").alias("__key")).agg(F.round(F.avg("copies")).cast("int").alias("__copies")))
    return (docs.join(copies, key == F.col("__key"))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies"))))
            .select(*docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, with weights 5, 2 and 1 dealt in turn to the sources."""
    docs = read_text_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "document-sizes")
    return mix_sources(sized, cycled_weights(sized))
