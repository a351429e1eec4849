"""Input envelopes: schema, validation and item extraction.

An input record's value is UTF-8 JSON ``{"items": [{"timesatmp": ..., "host": ...,
"level": ..., "text": ...}, ...]}``.  The value is parsed once into a VARIANT;
classification and item extraction both read that variant, so a record costs a
single JSON parse.  Items are read with the explicit :data:`ITEM_TYPE`, which
ignores unknown fields and turns a number such as ``7`` into the text ``"7"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.functions.columns import as_col

ITEM_FIELDS = ("timesatmp", "host", "level", "text")
ITEM_TYPE = "struct<timesatmp:string,host:string,level:string,text:string>"
ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])
ENVELOPE_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(ITEM_SCHEMA))])

# Reasons a record cannot be used, in the order they are checked.
BAD_REASONS = ("null_value", "not_json", "items_missing", "items_not_array", "null_item")


def with_json(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``, the one JSON value that ``text`` holds, as a VARIANT; null if it isn't exactly one.

    The parser ignores what follows a value.  So the text is parsed as the first element of an array whose
    second element is the text's hash: anything after the first value would stand where the hash should.
    """
    mark = F.xxhash64(text)
    framed = df.withColumn(out, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    whole = (F.try_variant_get(out, "$[1]", "bigint") == mark) & F.variant_get(out, "$[2]", "variant").isNull()
    return framed.withColumn(out, F.when(whole, F.variant_get(out, "$[0]", "variant")))


def _starts_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def envelope_check(value) -> Column:
    """STRUCT<reason STRING, items ARRAY<item>> for a binary record value.

    ``reason`` is null for a good envelope: UTF-8 text of one JSON object whose
    ``items`` is an array of objects, none null.  Otherwise it is the first of
    :data:`BAD_REASONS` that applies, and ``items`` is null.  An empty array is good.
    For a column of a DataFrame prefer :func:`with_envelope`, which parses once.
    """
    raw = as_col(value)
    return envelope_from_parsed(raw, F.try_parse_json(raw.cast("string")))


def envelope_from_parsed(raw: Column, parsed: Column) -> Column:
    """The envelope check given the raw value and its parsed VARIANT (see :func:`envelope_check`)."""
    text = raw.cast("string")
    items_v = F.variant_get(parsed, "$.items", "variant")
    items_kind = F.schema_of_variant(items_v)
    elements = F.try_variant_get(parsed, "$.items", "array<variant>")
    has_bad_element = F.exists(
        elements, lambda e: F.coalesce(~F.schema_of_variant(e).startswith("OBJECT"), F.lit(True))
    )
    reason = (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), F.lit("null_value"))
        .when(~F.is_valid_utf8(text) | parsed.isNull() | ~_starts_object(text), F.lit("not_json"))
        .when(items_v.isNull() | (items_kind == F.lit("VOID")), F.lit("items_missing"))
        .when(~items_kind.startswith("ARRAY"), F.lit("items_not_array"))
        .when(has_bad_element, F.lit("null_item"))
    )
    items = F.when(reason.isNull(), F.try_variant_get(parsed, "$.items", f"array<{ITEM_TYPE}>"))
    return F.struct(reason.alias("reason"), items.alias("items"))


def with_envelope(df: DataFrame, value: str = "value", out: str = "_env") -> DataFrame:
    """Add ``out``, the envelope check of ``value``, parsing the JSON once per record.

    The parse is its own projected column: the optimizer does not copy an
    expensive expression into each of the checks that read it.
    """
    parsed = with_json(df, F.col(value).cast("string"), "_parsed")
    return parsed.withColumn(out, envelope_from_parsed(F.col(value), F.col("_parsed"))).drop("_parsed")


def envelope_json(items) -> Column:
    """ARRAY<item> -> JSON text of the envelope, nulls written as JSON null."""
    return F.to_json(F.struct(as_col(items).alias("items")), {"ignoreNullFields": "false"})
