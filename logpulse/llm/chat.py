"""Conversations as single training texts, with the parts a model learns to write marked."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.templates import compile_template

TEMPLATE = (
    "{% for m in messages %}<turn>{{ m.role | escape }}<says>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
# A control string inside a text gets a backslash before it, and so does a backslash.
CONTROL = r"\\|<turn>|<says>|</turn>"
_TURN = re.compile(rf"<turn>((?:\\(?:{CONTROL})|(?!{CONTROL}).)*)<says>((?:\\(?:{CONTROL})|(?!{CONTROL}).)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(CONTROL, lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(rf"\\({CONTROL})", r"\1", text)


def unescaped(text: Column | str) -> Column:
    """``unescape`` for a column."""
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a text written by ``TEMPLATE``; anything else is an error."""
    turns, at = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != at:
            break
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def format_conversations(
    messages: DataFrame, template: str = TEMPLATE, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``generated``, the marked (start, end) parts.

    Messages are ordered by turn, then role and text, nulls first; repeated rows are all kept.  A null role
    or text is empty.  Rows without a conversation id form one conversation with a null id.  A conversation
    is one text in the result, so it has to fit a row.
    """
    gathered = messages.groupBy(F.col(conversation).alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")))).alias("messages")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            written = [run({"messages": m}) for m in batch.column("messages").to_pylist()]
            formatted = pa.array(["".join(w.parts) for w in written], pa.string())
            generated = pa.array([[{"start": s, "end": e} for s, e in w.spans] for w in written], spans)
            yield pa.RecordBatch.from_arrays([batch.column("key"), formatted, generated], ["key", "formatted", "generated"])

    kind = messages.schema[conversation].dataType.simpleString()
    out = gathered.mapInArrow(render, f"key {kind}, formatted string, generated array<struct<start: long, end: long>>")
    return out.withColumnRenamed("key", conversation)


def parse_conversations(formatted: DataFrame, text: str = "formatted", to: str = "turns") -> DataFrame:
    """Adds the turns read back from texts that ``TEMPLATE`` wrote, as an array of (role, text)."""
    from pyspark.sql import types as T

    @F.udf(T.ArrayType(T.StructType().add("role", "string").add("text", "string")), useArrow=True)
    def turns(value):
        return None if value is None else read_turns(value)

    return formatted.withColumn(to, turns(F.col(text)))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result: turns and training text."""
    read = parse_conversations(format_conversations(messages))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = F.transform("generated", lambda g: F.substring(F.col("formatted"), (g["start"] + 1).cast("int"), (g["end"] - g["start"]).cast("int")))
    read = read.withColumn("trained", unescaped(F.array_join(parts, "")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(turns, "UTF-8"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
