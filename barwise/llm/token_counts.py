"""Count the tokens that a word-splitting BPE tokenizer gives for every text.

Encoding is slow, but a text's token count is the sum over its pre-tokens (the
pieces that merges never cross), and most pre-tokens are old acquaintances. The
lengths of frequent ones are broadcast in one small table; each Python worker
encodes a rarer one once and remembers it. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm.tables import read_text_table
from barwise.session import ship_package

REMEMBERED = 300_000  # pre-tokens a worker keeps before it starts afresh
_LATIN_END = 0x250


def _class(kind: str) -> str:
    """Latin characters of a general category, as the inside of a regex class."""
    return "".join(re.escape(chr(c)) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == kind)


class PreTokenizer:
    """Split texts as the tokenizer file says: NFC, lower case, then its own pattern."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert"):
            raise ValueError("the tokenizer must lower-case texts and match its pre-tokens by a pattern")
        pattern = split["pattern"]["Regex"]
        self._any = regex.compile(pattern)
        # Spelt-out classes run twice as fast, and suffice for most texts in Latin script.
        for name, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):
            pattern = pattern.replace(name, _class(kind))
        self._latin = re.compile(pattern.replace(r"\s", " \t-\r\x85\xa0"))
        self._is_latin = re.compile(f"[\x00-{chr(_LATIN_END - 1)}]*").fullmatch

    def __call__(self, text: str) -> list[str] | None:
        """The pre-tokens, or None where Unicode versions might disagree on a character."""
        if self._is_latin(text):
            return self._latin.findall(text.lower())
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            return None
        # str.lower() treats a final capital sigma specially, the tokenizer does not.
        return self._any.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class Lengths(dict):
    """Tokens per pre-token: the frequent ones given, others encoded when first met."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pretoken: str) -> int:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(pretoken)
        n = sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in pieces)
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        if len(pretoken) <= 64:
            self[pretoken] = n
        return n


class TokenCounter:
    """Tokens of a text, equal to what the tokenizer library returns for it."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self.given = (tokenizer_json, frequent)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split = PreTokenizer(tokenizer_json)
        self.lengths = Lengths(self.tokenizer, frequent)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __reduce__(self):
        return TokenCounter, self.given

    def __call__(self, text: str) -> int:
        pretokens = None if any(s in text for s in self.special) else self.split(text)
        if pretokens is None:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.lengths.__getitem__, pretokens))


def frequent_pretokens(docs: DataFrame, tokenizer_json: str, text: str = "text",
                       share: float = 1e-4) -> dict[str, int]:
    """Tokens of each pre-token that makes up at least ``share`` of the whole corpus.

    A pre-token that frequent overall is as frequent in some partition, so each task
    reports only its own frequent ones, and at most 1 / share of their sums come back.
    A task drops its rarest pre-tokens when it holds too many (Misra-Gries counting),
    which bounds its memory and shortens a count by a tenth of ``share`` at most.
    """
    ship_package(docs.sparkSession)
    capacity = int(10 / share)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts, seen = PreTokenizer(tokenizer_json), Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                pretokens = split(value.as_py() or "") or []
                counts.update(pretokens)
                seen += len(pretokens)
                if len(counts) > 2 * capacity:
                    least = sorted(counts.values())[-capacity]
                    counts = Counter({p: n - least for p, n in counts.items() if n > least})
        kept = {p: n for p, n in counts.items() if n >= 0.9 * share * seen}
        yield pa.RecordBatch.from_pydict({"pretoken": pa.array(kept.keys(), pa.string()),
                                          "n": pa.array(kept.values(), pa.int64())})

    top = (docs.select(docs[text].alias("text")).mapInArrow(count_partition, "pretoken string, n long")
           .groupBy("pretoken").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "pretoken").limit(int(1 / share)))
    lengths = TokenCounter(tokenizer_json, {}).lengths
    return {row.pretoken: lengths[row.pretoken] for row in top.collect()}


def count_tokens(docs: DataFrame, tokenizer_json: str, frequent: dict[str, int],
                 text: str = "text") -> Column:
    """Column of token counts of whole texts, without begin or end tokens; a null text has none.

    Strings of special tokens inside a text count as those tokens, as the library
    does by default. ``frequent`` (see ``frequent_pretokens``) only saves time: any
    such table, also one from another corpus, gives the same counts.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_json, frequent))

    def count_batch(texts: pa.Array) -> pa.Array:
        counter = shared.value
        return pa.array([counter(text.as_py() or "") for text in texts], pa.int64())

    return F.arrow_udf(count_batch, "long")(docs[text])


def token_budget(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The tokenizer file is read here and sent to the executors; by default it is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer_json = file.read()
    docs = read_text_table(spark, folder, "documents")
    n_tokens = count_tokens(docs, tokenizer_json, frequent_pretokens(docs, tokenizer_json))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
