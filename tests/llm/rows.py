"""Small made-up documents that every operator must cope with."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, source string, n_words string, host string, doc string, size string, part string"

#: Null, empty and blank texts, null ids and sources, equal rows, a long text and odd characters.
TEXTS = [
    (1, "One small step for a man, one giant leap for mankind.\nShared footer", "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \n\t ", "b"),
    (None, "a text without an id but with words", "b"),
    (5, "the same row twice " * 20, "b"),
    (5, "the same row twice " * 20, "b"),
    (6, "word " * 60_000, "c"),
    (7, "Ünïcödé Σ ΑΣ “quotes” \u0085 \x1c 中文 <|endoftext|> 🙂", "c"),
]


def odd_documents(spark, texts=TEXTS):
    """The texts with extra columns that bear names the operators use inside."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x", "x") for row in texts], SCHEMA)


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.collect()}
