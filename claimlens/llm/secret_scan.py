"""Find credentials in texts, and tell live-looking ones from examples that everybody copies.

Patterns give candidates. How many repositories and owners hold a candidate's
value in the whole corpus decides what it is: a value that many owners or very many
repositories have is an example from some manual; any other looks live. Exact
copies of a text count once, since a mirrored document says nothing about its values.

Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import checkpointed, own_columns


@dataclass(frozen=True)
class Kind:
    """A pattern; `value` is the group that holds the credential, of `least` characters or more, with `behind` characters of the match after it."""

    name: str
    pattern: str
    value: int
    least: int
    behind: int = 0


#: Always reported.
GENERAL = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Formats of well-known services; reported where the value looks live.
SERVICES = (
    Kind("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Kind("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Kind("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Kind("url", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 6, 1),
)
KINDS = GENERAL + SERVICES

#: A value that more owners or more repositories than this have, each with a text of its own, is an example.
MOST_OWNERS = 5
MOST_REPOSITORIES = 50
MASK = "[SECRET]"
#: Copies of one text are masked in so many parts.
PARTS = 16


def spans(text: Column, kind: Kind, place: int) -> Column:
    """Leftmost matches that don't overlap: start, place of the kind, stop, value; in characters.

    What lies between the matches gives their positions.
    """
    between, whole, values = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        stop = start + F.length(F.coalesce(x["whole"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(place).alias("kind"), stop.alias("stop"), x["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(F.length(x["value"]) >= kind.least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(text.rlike(kind.pattern), F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(empty)


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One stored row per document: doc_id, row (unique), repository, owner and its spans in order; `text_hash` tells texts apart."""
    found = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    found = found.select("doc_id", "repository", "owner", F.xxhash64("_text").alias("text_hash"), F.array_sort(F.concat(*[spans(F.col("_text"), k, i) for i, k in enumerate(KINDS)])).alias("spans"))
    return checkpointed(found.withColumn("row", F.monotonically_increasing_id()))


def with_ownership(found: DataFrame, most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Adds `live`: of the spans, those whose values at most `most_owners` owners and `most_repositories` repositories have.

    Copies of one text count for one of their owners and repositories only. Where
    the owner isn't known, the repository counts as one.
    """
    each = found.where(F.size("spans") > 0).select("row", "text_hash", "repository", F.coalesce("owner", F.concat(F.lit("repository "), "repository"), F.lit("")).alias("owner"), F.explode("spans").alias("span")).withColumn("value", F.sha2(F.col("span.value"), 256))
    texts = each.groupBy("value", "text_hash").agg(F.min(F.struct("owner", "repository")).alias("first"))
    owned = texts.groupBy("value", "first.owner", "first.repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = owned.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = each.join(spread.where((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)), "value").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("live"))
    none = F.array().cast(found.schema["spans"].dataType)
    return found.join(live, "row", "left").withColumn("live", F.coalesce("live", none))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: counts of the general kinds, all reported spans and how many values look live.

    Spans read kind:start:end. `base_spans` has those of the general kinds,
    `spans` also live-looking ones of known services. Null texts count as empty.
    """
    found = with_ownership(candidates(docs, repository, owner))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    general = F.filter("spans", lambda s: s["kind"] < len(GENERAL))
    services = F.filter("live", lambda s: s["kind"] >= len(GENERAL))
    of_kind = lambda place: F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long")
    counts = [of_kind(i).alias(f"n_{k.name}") for i, k in enumerate(GENERAL)]
    return found.select("doc_id", *counts, said(general).alias("base_spans"), said(F.array_sort(F.concat(general, services))).alias("spans"), F.size("live").cast("long").alias("n_live"))


def _masked(text: Column, live: Column) -> Column:
    """The text with each span's value replaced by the mask; values that overlap get one mask."""
    behind = F.array(*[F.lit(k.behind) for k in KINDS])

    def place(span: Column) -> Column:
        stop = span["stop"] - F.get(behind, span["kind"])
        return F.struct((stop - F.length(span["value"])).alias("start"), stop.alias("stop"), span["value"].alias("value"))

    # spans were found by a hash of the text, so their values are looked at again
    held = F.filter(F.transform(live, place), lambda v: F.substring(text, v["start"] + 1, v["stop"] - v["start"]) == v["value"])

    def add(state: Column, value: Column) -> Column:
        new = F.concat(state["done"], F.substring(text, state["at"] + 1, value["start"] - state["at"]), F.lit(MASK))
        done = F.when(value["start"] >= state["at"], new).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], value["stop"]).alias("at"), done.alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.aggregate(F.array_sort(held), start, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The documents with live-looking values masked where they were found, and n_chars to match; examples stay.

    Rows without a doc_id and repeated rows are masked like others.
    """
    found = with_ownership(candidates(docs, repository, owner)).where(F.size("live") > 0)
    # which values look live depends on the text alone, so copies share their spans; many copies of one text are spread over parts
    free = "_" * (1 + max(map(len, docs.columns)))  # no column of the documents starts like this
    text, part, live = (free + name for name in ("text", "part", "live"))
    spans = found.groupBy("text_hash").agg(F.first("live").alias(live))
    spans = spans.select(F.col("text_hash").alias(text), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias(part), live)
    keyed = docs.withColumn(text, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))).withColumn(part, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    has = F.col(live).isNotNull()
    masked = keyed.join(spans, [text, part], "left").withColumn("text", F.when(has, _masked(F.col("text"), F.col(live))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(has, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*own_columns(docs))
