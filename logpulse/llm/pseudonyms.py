"""Personal data replaced by pseudonyms of the same format.

A valid number or date is moved within all values of its format by a keyed Feistel permutation: equal
values get equal pseudonyms in every document, different values stay different, and only the key's
holder can undo it.  All steps are column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Dates from 1900-01-01 on are permuted among so many days, which is the product of the two numbers.
FIRST_DAY = "1900-01-01"
DAYS = (281, 260)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Countries by the length of their account numbers.
IBANS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
_ACCOUNT = "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in IBANS.items())
# National numbers: an area code and 3 + 4 digits with equal signs between, or groups after a leading zero.
_NATIONAL = r"[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}|(?!\d\d[ /-]\d\d[ /-]\d{4}(?!\d))0\d{1,4}[ /-]\d{2,8}(?:[ -]\d{2,5}){0,4}"
# Country codes of telephone numbers: those of one and two digits; the others have three.
_COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PATTERNS = {
    "iban": rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNT})(?!\w)",
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
    rf"|(?<![\w+./-])(?<!\d )(?:{_NATIONAL})(?![\w/]|[ .-]\d)",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?:(?=T\d\d:?\d\d)|(?![\w/-]|\.\d))",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def permuted(value: Column, high: Column | int, low: Column | int, tweak: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``; ``tweak`` picks one for each format."""
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low))

    def mixed(round_: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, round_, half).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def step(s: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, (s["a"] + mixed(i, s["b"], high)) % high).otherwise(s["a"])
        b = F.when(i % 2 == 1, (s["b"] + mixed(i, s["a"], low)) % low).otherwise(s["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    halves = F.struct(((value - value % low) / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step, lambda s: s["a"] * low + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, tweak: str, key: str) -> Column:
    """Up to 18 digits, as many as before."""
    size = F.length(digits)
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    low = F.floor(size / 2).cast("int")
    moved = permuted(digits.cast("long"), power(size - low), power(low), F.concat(F.lit(tweak), size.cast("string")), key)
    return F.lpad(moved.cast("string"), size, "0")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order; signs and spaces stay."""
    gaps = F.split(shape, r"\d", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _card(text: Column, key: str) -> Column:
    """Numbers whose check digit is right; the pseudonym's is right again."""
    digits = _digits(text)
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]
    return F.when(F.call_function("luhn_check", digits), _refilled(text, F.concat(body, check.cast("string"))))


def _remainder(account: Column) -> Column:
    """An account number's remainder by 97, with letters as 10 to 35."""

    def step(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(account, ""), F.lit(0), step)


def _iban(text: Column, key: str) -> Column:
    """Account numbers whose check number is right; the pseudonym's is right again.  Country and letters stay,
    and so do the bank's first digits where there are more than 18."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    country, check, body = F.substring(plain, 1, 2), F.substring(plain, 3, 2), F.substring(plain, 5, 30)
    digits = _digits(body)
    stay = F.greatest(F.length(digits) - 18, F.lit(0))
    moved = F.concat(F.substring(digits, F.lit(1), stay), _permuted_digits(F.substring(digits, stay + 1, F.lit(18)), "iban", key))
    new = F.lpad((98 - _remainder(F.concat(_refilled(body, moved), country, F.lit("00")))).cast("string"), 2, "0")
    return F.when((_remainder(F.concat(body, country, check)) == 1) & (digits != ""), _refilled(text, F.concat(new, moved)))


def _phone(text: Column, key: str) -> Column:
    """Numbers of 7 to 15 digits; a country code stays.  Separators don't matter, so all spellings stay linked."""
    code = F.regexp_extract(text, _COUNTRY_CODE, 0)
    rest = F.substring(text, F.length(code) + 1, F.length(text))
    digits = _digits(rest)
    return F.when(F.length(_digits(text)).between(7, 15), F.concat(code, _refilled(rest, _permuted_digits(digits, "phone", key))))


def _address(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.")
    value = sum((octets[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)), octets[0].cast("long") * 256**3)
    moved = permuted(value, 65536, 65536, F.lit("address"), key)
    return F.concat_ws(".", *[F.shiftright(moved, 8 * (3 - i)).bitwiseAND(F.lit(255)) for i in range(4)])


def _date(text: Column, key: str) -> Column:
    """Real days from ``FIRST_DAY`` on; a date with slashes is read day first if it can be."""
    out = []
    for form in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.datediff(F.try_to_timestamp(text, F.lit(form)), F.to_date(F.lit(FIRST_DAY)))
        moved = permuted(day.cast("long"), *DAYS, F.lit("date"), key)
        out.append(F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), F.date_format(F.date_add(F.to_date(F.lit(FIRST_DAY)), moved.cast("int")), form)))
    return F.coalesce(*out)


def _email(text: Column, key: str) -> Column:
    """The name becomes a keyed digest and the host a reserved one, so the result is an address that nobody has."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key), F.lit("|email|"), F.lower(text)), 256), 1, 16), F.lit("@example.org"))


PSEUDONYMS: dict[str, Callable[[Column, str], Column]] = {"iban": _iban, "email": _email, "phone": _phone, "address": _address, "date": _date, "card": _card}


def pseudonymised(docs: DataFrame, secret: str, text: str = "text", counts: str = "replaced") -> DataFrame:
    """``docs`` with e-mail addresses, phone numbers, IPv4 addresses, dates, card and account numbers (IBAN) in ``text`` replaced.

    ``counts`` adds a map of how many values of each kind were replaced.  A match that isn't valid (a wrong
    check digit, a 30 February) stays as it is.  ``secret`` is the permutations' key; the same key gives the
    same pseudonyms in later runs.  Null texts stay null, and all rows and other columns are kept.
    """
    source = F.col(text)

    def new(match: Column) -> Column:
        kinds = [F.when(F.regexp_like(match, F.lit(f"^(?:{PATTERNS[k]})$")), F.struct(F.lit(k).alias("kind"), make(match, secret).alias("value"))) for k, make in PSEUDONYMS.items()]
        made = F.coalesce(*kinds)
        return F.struct(F.when(made["value"].isNotNull(), made["kind"]).alias("kind"), F.coalesce(made["value"], match).alias("value"))

    matches = F.transform(F.regexp_extract_all(source, F.lit(ANY), F.lit(0)), new)
    parts = F.zip_with(F.split(source, ANY, -1), matches, lambda gap, m: F.struct(F.concat(gap, F.coalesce(m["value"], F.lit(""))).alias("text"), m["kind"].alias("kind")))
    found = F.when(F.regexp_like(source, F.lit(ANY)), parts)
    rows = docs.select(F.struct(*docs.columns).alias("row"), found.alias("parts"))
    changed = F.coalesce(F.array_join("parts.text", ""), F.col(f"row.{text}"))
    left = [F.size(F.array_remove("parts.kind", kind)) for kind in PSEUDONYMS]
    number = F.map_from_arrays(F.array(*map(F.lit, PSEUDONYMS)), F.array(*[F.coalesce(F.size("parts.kind") - n, F.lit(0)) for n in left]))
    return rows.select(*[changed.alias(c) if c == text else F.col(f"row.{c}") for c in docs.columns], number.alias(counts))
