"""Find credentials in texts, and tell live-looking ones from examples that everybody copies.

Patterns alone cannot tell the two apart. Ownership can: the key of a tutorial turns
up with many owners or in many repositories of one, a leaked one in few places. So all
candidates of the corpus are counted by distinct repositories and owners, by a digest
instead of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table, stored

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, the group that holds the credential, and the fewest characters it needs.
#: A run of hex digits or of an access key cannot start anew inside itself, so there the
#: pattern may ask for the length. An assignment uses up its text also when it is too short.
BASE_KINDS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
OPAQUE = ("opaque", "[A-Za-z0-9+/_=-]{24,}", 0, 24)
#: Opaque strings mix digits, capitals and small letters; words and identifiers rarely do.
MIXED = "(?=.*[0-9].*[0-9])(?=.*[A-Z])(?=.*[a-z])"
STRETCH = 256  # matches that are placed in one go
_SPAN = "struct<start:int, rank:int, end:int, kind:string, digest:string>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int,
           value_pattern: str = "") -> Column:
    """All matches with their places in code points, by adding up the texts between and in them.

    Adding a span copies those before it, so a text with very many matches is worked through in stretches.
    """
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda match, gap: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("length")))
    valued = F.zip_with(matches, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                        lambda m, value: F.struct(m["gap"].alias("gap"), m["length"].alias("length"), value.alias("value")))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["length"]).alias("end"),
                        F.lit(kind).alias("kind"), F.sha2(m["value"], 256).alias("digest"))
        kept = F.when((F.char_length(m["value"]) >= least) & m["value"].rlike(value_pattern), F.array(span)).otherwise(_none())
        return F.struct((start + m["length"]).alias("at"), F.concat(state["spans"], kept).alias("spans"))

    matched = F.filter(valued, lambda m: m["length"].isNotNull())  # the last gap has no match after it

    def place(matches: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / STRETCH).cast("int")),
                                lambda k: F.slice(matches, k * STRETCH + 1, STRETCH))
        lengths = F.transform(stretches, lambda stretch: F.aggregate(
            stretch, F.lit(0), lambda total, m: total + m["gap"] + m["length"]))
        placed = F.zip_with(stretches, F.transform(lengths, lambda _, k: F.aggregate(
            F.slice(lengths, 1, k), F.lit(0), lambda total, length: total + length)), lambda stretch, at: F.aggregate(
                stretch, F.struct(at.alias("at"), _none().alias("spans")), add, lambda state: state["spans"]))
        return F.flatten(placed)

    found = F.element_at(F.transform(F.array(matched), place), 1)  # names the matches, so that they are found once
    return F.when(text.rlike(pattern), found).otherwise(_none())


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_candidates(docs: DataFrame, text: str = "text") -> tuple[Column, Column]:
    """Columns of spans: those of the base kinds, and opaque strings that touch none of them."""
    whole = F.coalesce(docs[text], F.lit(""))
    base = F.concat(*[_spans(whole, i, *kind) for i, kind in enumerate(BASE_KINDS)])
    opaque = F.filter(_spans(whole, len(BASE_KINDS), *OPAQUE, MIXED),
                      lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return base, opaque


def count_owners(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners per digest, from rows (digest, repository, owner)."""
    return spans.groupBy("digest").agg(F.count_distinct("repository").alias("n_repositories"),
                                       F.count_distinct("owner").alias("n_owners"))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", most_owners: int = 2, most_repositories: int = 10) -> DataFrame:
    """One row per input row: ``base`` and ``spans`` (sorted, kind:start:end), and counts.

    A credential is live if at most ``most_owners`` owners and ``most_repositories``
    repositories have it; the second also judges those without an owner. Base kinds always
    stay in ``spans``, opaque strings only if live. ``n_live`` counts the live spans,
    ``n_copied`` the others, and ``n_repositories`` is that of the most copied one. Null
    texts are empty; null owners and repositories are not counted.
    """
    base, opaque = find_candidates(docs, text)
    found = stored(docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], docs[text]).alias("doc"),
                               docs[repository].cast("string").alias("repository"),
                               docs[owner].cast("string").alias("owner"), base.alias("base"), opaque.alias("opaque")),
                   "secret-candidates")
    spans = (found.filter("size(base) + size(opaque) > 0")
             .select("doc", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span")))
    owners = count_owners(spans.select("span.digest", "repository", "owner"))
    live = (F.col("n_owners") <= most_owners) & (F.col("n_repositories") <= most_repositories)
    judged = (spans.select("doc", "span", F.col("span.digest").alias("digest")).distinct().join(owners, "digest")
              .groupBy("doc").agg(
                  F.collect_list(F.when(live & (F.col("span.kind") == OPAQUE[0]), F.col("span"))).alias("added"),
                  F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"),
                  F.max("n_repositories").alias("n_repositories")))
    return (found.join(judged, "doc", "left")
            .select("doc_id", *[_count(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in BASE_KINDS],
                    _listed(F.col("base")).alias("base"),
                    _listed(F.concat("base", F.coalesce("added", _none()))).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
                    F.coalesce("n_repositories", F.lit(0)).alias("n_repositories")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; sources are the owners and documents their repositories."""
    found = scan_secrets(read_text_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_copied", "n_repositories")
