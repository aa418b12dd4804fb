"""Column expressions that turn field texts into typed values; what cannot be read is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowpair.functions.text import CONTROL_AND_SPACE

# All characters with the Unicode property White_Space that lie beyond U+0020.
UNICODE_SPACE = "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_ZONE = ("NULL", "N/A")  # what exporters write for a missing zone
_MOMENT = r"^\d{4}-\d\d-\d\d(?:T\d\d:[0-5]\d:[0-5]\dZ| \d\d:[0-5]\d:[0-5]\d)\z"


def trimmed(field: Column) -> Column:
    """The field without white space and control characters at both ends."""
    return F.btrim(field, F.lit(CONTROL_AND_SPACE + UNICODE_SPACE))


def text(field: Column) -> Column:
    """The trimmed field, null if nothing is left."""
    return F.nullif(trimmed(field), F.lit(""))


def capitals(field: Column) -> Column:
    """The text with a to z as capitals; other letters stay."""
    return F.translate(text(field), _SMALL, _CAPITAL)


def zone_code(field: Column) -> Column:
    """The zone in capitals; the words that stand for a missing one are null."""
    zone = capitals(field)
    return F.when(~zone.isin(*_NO_ZONE), zone)


def whole_number(field: Column) -> Column:
    """A number of 1 to 12 digits."""
    digits = text(field)
    return F.when(digits.rlike(r"^[0-9]{1,12}\z"), digits).cast("bigint")


def utc_moment(field: Column) -> Column:
    """A time written as 2026-03-21T07:41:29Z, as 2026-03-21 07:41:29 (UTC) or as 13 digits of epoch milliseconds."""
    value = text(field)
    in_utc = F.when(value.endswith("Z"), value).otherwise(F.concat(value, F.lit("Z")))
    return F.when(value.rlike(_MOMENT), in_utc.try_cast("timestamp")).when(value.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(value.cast("bigint")))


def time_of_day(field: Column) -> Column:
    """The seconds after midnight of a time from 00:00 to 23:59."""
    value = text(field)
    seconds = F.substring(value, 1, 2).cast("int") * 3600 + F.substring(value, 4, 2).cast("int") * 60
    return F.when(value.rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"), seconds)
