"""Secrets in texts, told apart by how widely each value is copied.

Finding is a chain of column functions: a regular expression gives the matches and the text between
them, and their running lengths give the positions.  The values' hashes are then counted over the whole
corpus.  A value that several owners publish is an example people copy; one that stays with its owner
looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import stored

# kind: (pattern, group that holds the secret, least characters of that group), in the order of reports.
BASE_KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Secrets that a fixed prefix or frame gives away.
FRAMED_KINDS = {
    "private_key": (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
    "prefixed": (r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|sk-|AIza)[A-Za-z0-9_-]+", 0, 20),
    "web_token": (r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    "url_login": (r"://[^\s:@/]{1,100}:([^\s:@/]{1,200})@", 1, 6),
}
KINDS = BASE_KINDS | FRAMED_KINDS
# Owners and repositories of a value that still looks live, and the least different characters it has.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 3
LIVE_CHARACTERS = 6
_SPAN = "struct<start: int, place: int, kind: string, end: int, value: string>"


def spans_of(text: str, kind: str) -> Column:
    """The matches of one kind, from left to right; positions are code points, ends exclusive."""
    pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    nothing = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start, F.lit(list(KINDS).index(kind)), F.lit(kind), end, part["value"]).cast(_SPAN)
        found = F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda s: s["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(nothing)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The secrets of each row of ``docs``: ``key`` and ``spans``, by start, then kind.

    A span has ``start``, ``end``, ``kind``, ``value_sha256``, the numbers of distinct ``repositories`` and
    ``owners`` that hold the value anywhere in the corpus, and ``live``.  Values themselves are not returned.
    Null and empty texts have no spans; null owners or repositories don't count.  Repeated rows are kept.
    """
    all_spans = F.array_sort(F.concat(*[spans_of("text", kind) for kind in KINDS]))
    rows = docs.select(F.col(key).alias("key"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.col(text).alias("text"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "key", "repository", "owner", all_spans.alias("spans"))
    hashed = F.transform("spans", lambda s: s.withField("live", F.size(F.array_distinct(F.split(s["value"], ""))) >= LIVE_CHARACTERS).withField("value", F.sha2(s["value"], 256)))
    rows = stored(rows.withColumn("spans", hashed))
    held = rows.select("row", "repository", "owner", F.explode("spans").alias("span"))
    spread = held.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    counted = held.join(spread, F.col("span.value") == F.col("value"))
    span = F.struct(
        "span.start", "span.place", "span.end", "span.kind", F.col("value").alias("value_sha256"), "repositories", "owners",
        (F.col("span.live") & (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)).alias("live"),
    )
    found = counted.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    spans = F.transform(F.coalesce("found", F.array().cast(found.schema["found"].dataType)), lambda s: s.dropFields("place"))
    return rows.join(found, "row", "left").select(F.col("key").alias(key), spans.alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
