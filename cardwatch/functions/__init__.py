"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from cardwatch.functions.columns import (
    AMOUNT_PATTERN, FAR_FUTURE, SPENDING_TYPES, TIMESTAMP_PATTERN,
    amount_is_valid, batch_date_of, card_key, dimension_card_key, full_name, is_expired, midnight,
    parse_decimal_comma, parse_timestamp, sort_key,
)

__all__ = [
    "AMOUNT_PATTERN", "FAR_FUTURE", "SPENDING_TYPES", "TIMESTAMP_PATTERN",
    "amount_is_valid", "batch_date_of", "card_key", "dimension_card_key", "full_name", "is_expired",
    "midnight", "parse_decimal_comma", "parse_timestamp", "sort_key",
]
