"""The service's field rules as Spark column expressions over a parsed JSON body.

Bodies are parsed once into a VARIANT (``try_parse_json``) so that JSON types stay
visible: ``"25"`` is a string, ``25`` an integer and ``true`` a boolean.  Every rule
is a boolean column that is never NULL, so ``coalesce(when(~ok, reason), ...)``
reports the first failing rule of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest text the service accepts in any field.
MAX_TEXT = 512
# Integer JSON values as VARIANT reports them.
INT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# A password needs so many characters, and one of each of these kinds.
MIN_PASSWORD = 8
PASSWORD_KINDS = (r"\p{Nd}", r"\p{Ll}", r"\p{Lu}", r"[^\p{L}\p{Nd}_]")
# E-mail address: ASCII local part, '@', a label, a dot, further labels.
EMAIL_RE = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"
# Calendar date with month and day possibly unpadded.
DATE_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Date and time of day, 'YYYY-MM-DDTHH:MM:SS', fields possibly unpadded.
DATETIME_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# Largest valid id.
MAX_ID = 9223372036854775807


def _path(key: str) -> str:
    return f"$.{key}"


def field(v: Column, key: str) -> Column:
    """The field as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def jtype(v: Column, key: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'BOOLEAN', 'VOID' for null, ... or NULL if absent."""
    return F.schema_of_variant(field(v, key))


def has(v: Column, key: str) -> Column:
    return F.coalesce(jtype(v, key).isNotNull(), F.lit(False))


def is_null_value(v: Column, key: str) -> Column:
    return F.coalesce(jtype(v, key) == "VOID", F.lit(False))


def string(v: Column, key: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(jtype(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def integer(v: Column, key: str) -> Column:
    """The field's value when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(jtype(v, key).rlike(INT_TYPES), F.try_variant_get(v, _path(key), "bigint"))


def boolean(v: Column, key: str) -> Column:
    return F.when(jtype(v, key) == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def text_ok(s: Column, lo: int = 1, hi: int = MAX_TEXT) -> Column:
    """A string of ``lo`` to ``hi`` characters (code points)."""
    return _true(F.length(s).between(lo, hi))


def is_int(v: Column, key: str) -> Column:
    return integer(v, key).isNotNull()


def is_bool(v: Column, key: str) -> Column:
    return boolean(v, key).isNotNull()


def array_items(v: Column, key: str) -> Column:
    """The field's elements as VARIANTs when it is a JSON array, else NULL."""
    return F.try_variant_get(v, _path(key), "array<variant>")


def int_array(v: Column, key: str) -> Column:
    """The field as array<bigint> when it is a JSON array of integers, else NULL."""
    items = array_items(v, key)
    all_int = F.forall(items, lambda x: _true(F.schema_of_variant(x).rlike(INT_TYPES)))
    return F.when(_true(all_int), F.try_variant_get(v, _path(key), "array<bigint>"))


def string_array(v: Column, key: str) -> Column:
    """The field as array<string> when it is a JSON array of strings, else NULL."""
    items = array_items(v, key)
    all_str = F.forall(items, lambda x: _true(F.schema_of_variant(x) == "STRING"))
    return F.when(_true(all_str), F.try_variant_get(v, _path(key), "array<string>"))


def list_ok(arr: Column, lo: int, hi: int, distinct: bool = False) -> Column:
    ok = arr.isNotNull() & F.size(arr).between(lo, hi)
    if distinct:
        ok = ok & (F.size(F.array_distinct(arr)) == F.size(arr))
    return _true(ok)


def password_ok(s: Column) -> Column:
    ok = F.char_length(s) >= MIN_PASSWORD
    for kind in PASSWORD_KINDS:
        ok = ok & s.rlike(kind)
    return _true(ok)


def email_ok(s: Column) -> Column:
    return _true(s.rlike(EMAIL_RE))


def digits(s: Column, n: int) -> Column:
    """Exactly ``n`` ASCII digits."""
    return _true(s.rlike(rf"^[0-9]{{{n}}}\z"))


def parse_date(s: Column) -> Column:
    """'YYYY-MM-DD' with unpadded month and day allowed; NULL unless a real calendar date."""
    y = F.regexp_extract(s, DATE_RE, 1).try_cast("int")
    m = F.regexp_extract(s, DATE_RE, 2).try_cast("int")
    d = F.regexp_extract(s, DATE_RE, 3).try_cast("int")
    parsed = F.try_to_timestamp(s, F.lit("yyyy-M-d")).cast("date")
    valid = s.rlike(DATE_RE) & (y >= 1) & (F.year(parsed) == y) & (F.month(parsed) == m) & (F.dayofmonth(parsed) == d)
    return F.when(_true(valid), parsed)


def parse_datetime(s: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' with unpadded fields allowed; NULL unless a real instant."""
    parts = [F.regexp_extract(s, DATETIME_RE, i).try_cast("int") for i in range(1, 7)]
    parsed = F.try_to_timestamp(s, F.lit("yyyy-M-d'T'H:m:s")).cast("timestamp_ntz")
    valid = (
        s.rlike(DATETIME_RE)
        & (parts[0] >= 1)
        & (F.year(parsed) == parts[0])
        & (F.month(parsed) == parts[1])
        & (F.dayofmonth(parsed) == parts[2])
        & (F.hour(parsed) == parts[3])
        & (F.minute(parsed) == parts[4])
        & (F.second(parsed) == parts[5])
    )
    return F.when(_true(valid), parsed)


def date_not_after(d: Column, at: Column) -> Column:
    """A parsed date that is not after the instant ``at``."""
    return _true(d.cast("timestamp_ntz") <= at)


def path_id(s: Column) -> Column:
    """A path segment as an id: ASCII digits only, 1 to 2^63-1; else NULL."""
    n = F.when(_true(s.rlike(r"^[0-9]+\z")), s.try_cast("bigint"))
    return F.when(_true(n >= 1), n)


def path_number(s: Column) -> Column:
    """A path segment read as a whole number in ASCII digits, else NULL."""
    return F.when(_true(s.rlike(r"^[0-9]+\z")), s.try_cast("bigint"))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose column is false, NULL when all hold."""
    return F.coalesce(*[F.when(~_true(ok), F.lit(name)) for name, ok in rules])


def vtype(x: Column) -> Column:
    """JSON type of a VARIANT value (see ``jtype``)."""
    return F.schema_of_variant(x)


def vstring(x: Column) -> Column:
    return F.when(vtype(x) == "STRING", F.try_variant_get(x, "$", "string"))


def vinteger(x: Column) -> Column:
    return F.when(_true(vtype(x).rlike(INT_TYPES)), F.try_variant_get(x, "$", "bigint"))


def vboolean(x: Column) -> Column:
    return F.when(vtype(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def vint_array(x: Column) -> Column:
    items = F.try_variant_get(x, "$", "array<variant>")
    all_int = F.forall(items, lambda e: _true(F.schema_of_variant(e).rlike(INT_TYPES)))
    return F.when(_true(all_int), F.try_variant_get(x, "$", "array<bigint>"))
