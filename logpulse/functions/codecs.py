"""Output record codecs: metrics as JSON key/value, alerts as host/8-byte double.

Metric records carry ``{"host":h,"level":l}`` as key and ``{"count":n,"rate":r}``
as value, both UTF-8 JSON with nulls written out.  Alert records carry the host
as UTF-8 key and the rate as an IEEE 754 big-endian double, the layout of
Kafka's standard double serializer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.functions.columns import as_col

_KEEP_NULLS = {"ignoreNullFields": "false"}


def utf8(col) -> Column:
    """STRING -> BINARY (UTF-8); null stays null."""
    return F.encode(as_col(col), "UTF-8")


def metric_key(host="host", level="level") -> Column:
    return utf8(F.to_json(F.struct(as_col(host).alias("host"), as_col(level).alias("level")), _KEEP_NULLS))


def metric_value(count="count", rate="rate") -> Column:
    return utf8(F.to_json(F.struct(as_col(count).alias("count"), as_col(rate).alias("rate")), _KEEP_NULLS))


def double_to_bytes(col) -> Column:
    """DOUBLE -> 8 bytes, IEEE 754 big-endian (61/60 -> 3FF0444444444444)."""
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), as_col(col).cast("double"))
    return F.when(as_col(col).isNotNull(), F.unhex(F.lpad(F.hex(bits.cast("bigint")), 16, "0")))


def bytes_to_double(col) -> Column:
    """8 bytes, IEEE 754 big-endian -> DOUBLE; null for any other length.

    Decoded with exact arithmetic on sign, exponent and mantissa, so no string
    round trip or reflection is involved.
    """
    b = as_col(col)
    h = F.hex(b)
    sign_exp = F.conv(F.substring(h, 1, 3), 16, 10).cast("int")
    exponent = F.pmod(sign_exp, F.lit(2048))
    mantissa = F.conv(F.substring(h, 4, 13), 16, 10).cast("bigint").cast("double")
    magnitude = (
        F.when(exponent == 0, mantissa * F.pow(F.lit(2.0), F.lit(-1074.0)))
        .when(exponent == 2047, F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .otherwise((mantissa + F.lit(float(2**52))) * F.pow(F.lit(2.0), (exponent - 1075).cast("double")))
    )
    value = F.when(sign_exp >= 2048, -magnitude).otherwise(magnitude)
    return F.when(F.octet_length(b) == 8, value)


# Settings text: integers are an optional sign and digits; numbers may have a fraction and exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_space(col) -> Column:
    return F.regexp_replace(as_col(col), r"^\s+|\s+$", "")


def parse_integer_setting(col, default: int, digits_only: bool = False) -> Column:
    """Raw setting text -> BIGINT; null text takes ``default``; bad text gives null."""
    c = as_col(col)
    pattern = DIGITS_TEXT if digits_only else INTEGER_TEXT
    return F.when(c.isNull(), F.lit(default).cast("bigint")).when(c.rlike(pattern), c.try_cast("bigint"))


def parse_decimal_setting(col, default: float) -> Column:
    """Raw setting text -> DOUBLE; white space around it ignored; null text takes ``default``."""
    c = as_col(col)
    s = strip_space(c)
    return F.when(c.isNull(), F.lit(float(default))).when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))
