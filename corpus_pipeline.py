"""From raw documents to a training mix, in five steps that each write their result.

Every stage takes the documents that the one before it kept and returns them with
the columns they had, so a run can be resumed from any stage's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.llm.decontaminate import drop_contaminated
from barwise.llm.line_dedup import drop_boilerplate
from barwise.llm.mixing import cycled_weights, repeat_documents
from barwise.llm.simhash import drop_near_duplicates
from barwise.llm.tables import read_text_table, stored
from barwise.llm.toxicity import fit_toxicity, toxicity
from barwise.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model of the labelled ones among them."""
    model = fit_toxicity(docs, read_text_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(docs, model) < 0.5)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many of its pages; all documents stay."""
    return drop_boilerplate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares of the words."""
    return repeat_documents(docs, cycled_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
