"""Reading raw strategy answers into an advice word plus extra fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.json import parsed, whole_object

# The advice words a strategy may answer with.
ADVICE_WORDS = ["long", "short", "hold"]

# Keys of an answer object that carry the advice itself; every other key is an extra.
ADVICE_KEYS = ["advice", "action"]


def read_responses(answers: DataFrame, response: str = "response") -> DataFrame:
    """``answers`` with the ``advice`` and ``extras`` of each raw strategy answer.

    A bare word is the advice itself, with no extras. A JSON object gives its
    ``advice`` key when present and non-null, else its ``action`` key; its
    other keys, with their JSON types kept, form ``extras`` (NULL when there are
    none). Advice is NULL unless it is exactly one of the advice words: case
    and white space matter. Each answer is parsed once: Spark would copy a plain column
    of parsed values into everything that reads it, but not one that a generator makes.
    """
    once = answers.select("*", F.explode(F.array(parsed(response))).alias("_parsed"))
    raw, obj = F.col(response), F.try_variant_get(whole_object(F.col("_parsed")), "$", "map<string,variant>")

    def key(name: str) -> Column:
        return F.try_variant_get(F.element_at(obj, F.lit(name)), "$", "string")

    word = F.when(raw.isin(ADVICE_WORDS), raw).otherwise(F.coalesce(key("advice"), key("action")))
    advice = F.when(word.isin(ADVICE_WORDS), word)
    rest = F.map_filter(obj, lambda k, v: ~k.isin(ADVICE_KEYS))
    extras = F.when(F.size(rest) > 0, F.to_json(rest))
    return once.withColumns({"advice": advice, "extras": extras}).drop("_parsed")
