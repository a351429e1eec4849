"""Repeated lines across a corpus: equal ones by hash, nearly equal ones by a segment join.

Two lines within ``edits`` edits share at least one of ``edits + 1`` segments, moved by a few characters at
most.  So every line gives hashes of its segments and of the substrings that could be another line's segment.
Only lines that meet another one this way are compared, by an edit distance that computes a band of the
usual table.  All steps are column functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import stored
from logpulse.operators.sizing import broadcast_if_small

# Allowed edits by the length of the shorter line, so that each of its segments has eight characters or more.
EDITS = {16: 1, 24: 2, 32: 3, 40: 4}
# Every line that isn't blank.
LEAST_CHARS = 1
# Frequent characters, whose numbers in two lines rule out most pairs before they are compared.
COUNTED = " etaoinsrhlducmpfgwyb.,"
# A line with more than one in so many places is frequent; so there are never more frequent lines than this.
FREQUENT = 10_000


def _alike(a: str, b: str, side: str) -> str:
    """SQL for how many characters of the shorter text, in eighths of it, are the same on one ``side`` of both."""
    part = [f"least(length({a}), length({b})) * {n} div 8" for n in range(7, 0, -1)]
    return f"CASE {' '.join(f'WHEN {side}({a}, {n}) = {side}({b}, {n}) THEN {n}' for n in part)} ELSE 0 END"


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether texts ``a`` and ``b`` differ by at most ``edits`` inserted, deleted or replaced characters.

    The time of Spark's edit distance grows with the square of the length, so most of what both texts have in common at
    their beginning and end is cut off first.  ``exists`` over one element names a value that is used more than once.
    """
    return F.expr(
        f"""exists(array({_alike(a, b, "left")}), n ->
            exists(array(named_struct('a', right({a}, length({a}) - n), 'b', right({b}, length({b}) - n))), t ->
                exists(array({_alike("t.a", "t.b", "right")}), m ->
                    levenshtein(left(t.a, length(t.a) - m), left(t.b, length(t.b) - m), {edits}) >= 0)))"""
    )


def counts(text: str) -> Column:
    """How often ``text`` holds each of the ``COUNTED`` characters; an edit changes at most two of these numbers by one."""
    return F.array(*[F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c))) for c in COUNTED])


def _edits_by_length(edits: int | dict[int, int]) -> dict[int, int]:
    return {0: edits} if isinstance(edits, int) else dict(sorted(edits.items(), reverse=True))


def _allowed(length: Column | str, edits: dict[int, int]) -> Column:
    """The edits that a line of ``length`` characters may be away from a longer one; null under the least length."""
    return F.coalesce(*[F.when(F.col(length) >= least, F.lit(n)) for least, n in edits.items()])


def _probes(edits: int) -> Column:
    """The substrings to take: segment ``nth`` from the start or the end, moved by ``move`` characters.

    If each of the first segments is edited, or has fewer edits before it than its number, they hold so many
    edits that the last ones, counted from the end, cannot all be edited too.  So some segment ``nth`` is
    intact with exactly ``nth`` edits on its outer side, and those move it by ``nth`` characters at most.
    """
    left = [(False, nth, move) for nth in range(edits // 2 + 1) for move in range(-nth, nth + 1)]
    right = [(True, nth, move) for nth in range((edits + 1) // 2) for move in range(-nth, nth + 1)]
    return F.expr(f"array({', '.join(f"named_struct('back', {back}, 'nth', {nth}, 'move', {move})" for back, nth, move in left + right)})")


def _window(size: Column, edits: dict[int, int]) -> Column:
    """The least of the lengths that are treated alike with ``size``; two of these windows span all near lengths."""
    step = max(4, *edits.values())
    return size - size % F.when(size < 16 * step, step).when(size < 64 * step, 4 * step).otherwise(16 * step)


def signatures(lines: DataFrame, edits: int | dict[int, int] = EDITS) -> DataFrame:
    """``lines`` with a row for each ``meeting``: a hash that a line shares with every line near to it.

    ``lines`` has the columns ``line`` and ``size``, its length.  Segments are measured by the window of lengths
    that the shorter line is in; a line also takes part in the window below if a shorter partner may be there.
    The last two bits of a hash are 0 for the first segment, 1 for the last one and 2 for others.
    """
    edits = _edits_by_length(edits)
    own, below = _window(F.col("size"), edits), _window(F.greatest(F.col("size") - max(edits.values()), F.lit(0)), edits)
    rows = lines.select("*", F.explode(F.when(own == below, F.array(own)).otherwise(F.array(own, below))).alias("window"))
    rows = rows.select("*", _allowed("window", edits).alias("edits")).where("edits IS NOT NULL")
    probes = F.coalesce(*[F.when(F.col("edits") == n, _probes(n)) for n in sorted(set(edits.values()))])
    rows = rows.select("*", F.floor(F.col("window") / (F.col("edits") + 1)).cast("int").alias("span"), F.explode(probes).alias("probe"))
    back, nth, move = (F.col(f"probe.{x}") for x in ("back", "nth", "move"))
    begin = F.when(back, F.col("size") - (nth + 1) * F.col("span")).otherwise(nth * F.col("span")) + move
    rows = rows.select("*", begin.alias("begin")).where("begin >= 0 AND begin + span <= size")
    text = F.substring("line", F.col("begin") + 1, F.col("span"))
    place = F.when(nth > 0, 2).otherwise(back.cast("int")).cast("long")
    code = F.xxhash64("window", back, nth, text)
    return rows.select(*lines.columns, code.bitwiseAND(F.lit(-4).cast("long")).bitwiseOR(place).alias("meeting"))


def numbered_lines(docs: DataFrame, key: str, text: str, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``key``, ``nth`` (from 0) and ``line`` (without white space around it) of the lines that are compared."""
    rows = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("nth", "line"))
    # Trimming spaces only is much cheaper, and enough for most lines.
    other = F.contains("line", F.lit("\t")) | F.contains("line", F.lit("\r"))
    line = F.when(other, F.btrim("line", F.lit(" \t\r"))).otherwise(F.trim("line"))
    return rows.select("key", "nth", line.alias("line")).where(F.length("line") >= least_chars)


def near_lines(lines: DataFrame, known: DataFrame, frequent: DataFrame, edits: int | dict[int, int] = EDITS) -> DataFrame:
    """The distinct lines that an earlier line of the corpus resembles within ``edits`` edits, without being equal.

    ``lines`` has the columns ``key``, ``nth``, ``line`` and ``id``, a hash of the line; ``known`` has the ``id`` and the
    ``first`` place of each distinct line.  Of the ``frequent`` ones among them only the first copy is looked at.
    """
    classes = _edits_by_length(edits)
    named = lines.where(F.length("line") >= min(classes))
    copied = F.broadcast(frequent.select(F.col("id").alias("copied"), F.col("first").alias("at")))
    few = named.join(copied, F.col("id") == F.col("copied"), "left").where(F.col("at").isNull() | (F.struct("key", "nth") == F.col("at")))
    # Both uses of these rows share one shuffle.
    asked = signatures(few.select("id", "line", F.length("line").alias("size")), edits).select("id", "meeting").repartition("meeting")
    shared = asked.groupBy("meeting").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("meeting")
    met = stored(asked.join(shared.hint("shuffle_hash"), "meeting").select("meeting", "id").distinct())
    # Texts are looked up last, at the first places of the lines that met another one.
    firsts = stored(known.select("id", "first").join(met.select("id").distinct(), "id", "left_semi"))
    few = named.join(broadcast_if_small(firsts), "id").where(F.struct("key", "nth") == F.col("first")).dropDuplicates(["first"])
    few = few.select("id", "line", "first", F.length("line").alias("size"), counts("line").alias("counts"))
    few = stored(met.join(few, "id").drop("id"))
    earlier = few.select(*[F.col(c).alias(to) for c, to in (("line", "other"), ("first", "before"), ("meeting", "met"), ("size", "length"), ("counts", "others"))])
    shorter = F.least("size", "length")
    allowed = F.coalesce(*[F.when(shorter >= least, F.lit(n)) for least, n in classes.items()])
    apart = sum(F.abs(F.get("counts", F.lit(i)) - F.get("others", F.lit(i))) for i in range(len(COUNTED)))
    possible = (F.abs(F.col("size") - F.col("length")) <= allowed) & (apart <= 2 * allowed)
    near = F.coalesce(*[F.when(shorter >= least, within_edits("line", "other", n)) for least, n in classes.items()])
    # Lines with the same first segment also meet there, and are compared there only; then the last segment.
    span = F.floor(_window(shorter, classes) / (allowed + 1)).cast("int")
    place = F.col("meeting").bitwiseAND(F.lit(3).cast("long"))
    starts = F.substring("line", F.lit(1), span) == F.substring("other", F.lit(1), span)
    ends = F.right("line", span) == F.right("other", span)
    once = (place == 0) | (~starts & ((place == 1) | ~ends))
    alike = (F.col("meeting") == F.col("met")) & (F.col("before") < F.col("first")) & possible & once & near
    return few.join(earlier, alike, "left_semi").select("line").distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int | dict[int, int] = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The lines of each document that repeat an earlier one: ``key`` and ``repeats``, sorted line numbers from 0.

    Documents come in the order of their keys, lines in the order of the text.  White space around a line
    doesn't count, and lines under ``least_chars`` characters are left alone.  A line repeats if an earlier
    document, or the same one further up, holds an equal line or one within ``edits`` edits: a number, or one
    for each least length of the shorter line.  Documents without such lines, null texts and null keys have
    no row.  Rows with the same key count as one document.
    """
    lines = numbered_lines(docs.where(F.col(key).isNotNull()), key, text, least_chars)
    lines = stored(lines.select("*", F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("check")))
    known = lines.groupBy("id", "check").agg(F.min(F.struct("key", "nth")).alias("first"), F.count("*").alias("copies"))
    known = stored(known)
    frequent = known.where(F.col("copies") > lines.count() / FREQUENT)
    if edits:
        near = near_lines(lines, known, frequent, edits).select(F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("check"), F.lit(True).alias("near"))
        known, frequent = (x.join(near, ["id", "check"], "left") for x in (known, frequent))
    else:
        known, frequent = (x.withColumn("near", F.lit(None).cast("boolean")) for x in (known, frequent))
    again = (F.struct("key", "nth") > F.col("first")) | F.col("near")
    places = lines.select("key", "nth", "id", "check")
    code = F.broadcast(frequent.select("id", "check"))
    # The many places of a frequent line stay where they are; the others go where their line is.
    found = places.join(F.broadcast(frequent), ["id", "check"]).where(again)
    rest = known.join(code, ["id", "check"], "left_anti").where("copies > 1 OR near")
    found = found.union(places.join(code, ["id", "check"], "left_anti").join(rest, ["id", "check"]).where(again))
    return found.groupBy(F.col("key").alias(key)).agg(F.array_sort(F.collect_set("nth")).alias("repeats"))


def without_lines(docs: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeats`` names; all rows and columns stay."""
    found = repeats.select(F.col(key).alias("found"), F.struct("repeats").alias("lines"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("asked")).join(found, F.col("asked") == F.col("found"), "left")
    left = F.array_join(F.filter(F.split(f"row.{text}", "\n"), lambda x, i: ~F.array_contains("lines.repeats", i)), "\n")
    new = F.when(F.col("lines").isNull(), F.col(f"row.{text}")).otherwise(left)
    return rows.select(*[new.alias(c) if c == text else F.col(f"row.{c}") for c in docs.columns])


