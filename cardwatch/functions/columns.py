"""Scalar column functions: parsing, keys, names and expiry tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Layout of operation times in the transactions files (yyyy-MM-dd HH:mm:ss):
#: two-digit fields, hours 00-23, minutes and seconds 00-59, nothing before or
#: after, not even a line break.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
#: Amounts are digits with an optional decimal comma and one or two decimals.
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"
#: File names carry the batch day as DDMMYYYY before the extension.
FILE_DATE_PATTERN = r"([0-9]{8})\.[A-Za-z]+\z"
#: Operation types that count as spending.
SPENDING_TYPES = ("PAYMENT", "WITHDRAW")
#: Stand-in for "no end" in audit columns and open-ended expiries.
FAR_FUTURE = "9999-12-31 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into ``timestamp_ntz``; NULL when invalid.

    The strict pattern rules out other layouts and trailing text, a line break
    included; the cast gives NULL for days that do not exist (2026-02-30).
    """
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def amount_is_valid(col: Column | str) -> Column:
    """NULL, or digits with an optional comma and one or two decimals that fit decimal(18,2)."""
    c = _c(col)
    return c.isNull() | (c.rlike(AMOUNT_PATTERN) & parse_decimal_comma(c).isNotNull())


def parse_decimal_comma(col: Column | str) -> Column:
    """Read ``1046,40`` as 1046.40 (decimal(18,2)); NULL when it does not fit."""
    c = _c(col)
    return F.when(c.rlike(AMOUNT_PATTERN), F.translate(c, ",", ".").try_cast("decimal(18,2)"))


def batch_date_of(col: Column | str) -> Column:
    """The batch day encoded as DDMMYYYY in a file name."""
    return F.try_to_date(F.regexp_extract(_c(col), FILE_DATE_PATTERN, 1), "ddMMyyyy")


def card_key(col: Column | str) -> Column:
    """Card number of a transaction, trimmed of spaces, as the join key."""
    return F.trim(_c(col))


def dimension_card_key(col: Column | str) -> Column:
    """Card number of the bank's card table without its trailing space (first 19 characters)."""
    return F.substring(_c(col), 1, 19)


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Last, first and patronymic name joined by single spaces.

    A NULL part counts as empty text and both spaces stay, so a client with no
    patronymic reads ``"Last First "``. Nothing is trimmed.
    """
    return F.concat(F.coalesce(_c(last), F.lit("")), F.lit(" "), F.coalesce(_c(first), F.lit("")),
                    F.lit(" "), F.coalesce(_c(patronymic), F.lit("")))


def midnight(col: Column | str) -> Column:
    """A date as a ``timestamp_ntz`` at 00:00:00."""
    return _c(col).cast("timestamp_ntz")


def is_expired(valid_to: Column | str, at: Column | str) -> Column:
    """True when ``at`` is later than midnight of ``valid_to``; a NULL expiry never expires.

    An operation at 00:00:00 on the expiry date is still valid; one second
    later it is not.
    """
    return F.coalesce(_c(at) > midnight(valid_to), F.lit(False))


def sort_key(*cols: str) -> Column:
    """A struct that orders rows like ``ORDER BY cols NULLS LAST``.

    Struct comparison puts NULL fields first, so every column is preceded by
    its NULL flag; comparing these structs with ``max``/``min`` then follows
    the NULLS LAST order used by the sequence windows.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)
