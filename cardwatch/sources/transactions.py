"""The daily transactions feed: reading, validating and typing.

A file is ``;``-separated text with a header, in the column order id, time,
amount, card, type, result, terminal. Every field is read as text with an
explicit schema (no inference), then validated: the time must be exactly
``yyyy-MM-dd HH:mm:ss`` and the amount NULL or digits with a decimal comma.
Valid rows become typed operations; the rest are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import amount_is_valid, batch_date_of, parse_decimal_comma, parse_timestamp
from cardwatch.schemas import RAW_TRANSACTIONS

TYPED_COLUMNS = ("batch_date", "trans_id", "trans_date", "card_num", "oper_type", "amt",
                 "oper_result", "terminal")


def read_transactions_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read transactions files as raw text rows tagged with ``source_file``.

    Text is kept exactly: no trimming of leading or trailing spaces, and the
    decimal comma is left for validation (Spark's CSV reader would otherwise
    read ``1046,40`` as a number with the comma dropped).
    """
    df = (spark.read.schema(RAW_TRANSACTIONS)
          .options(sep=";", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                   mode="PERMISSIVE", encoding="UTF-8")
          .csv(paths))
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    return df.withColumn("source_file", name)


def unpack_transactions(files: DataFrame) -> DataFrame:
    """Raw rows of whole transactions files (path, content), tagged with ``source_file``.

    The header, and with it a byte-order mark, is skipped; an empty or missing field is NULL, and carriage returns are
    no text. For files too large to be one value, use :func:`read_transactions_csv`.
    """
    text = F.replace(F.col("content").cast("string"), F.lit("\r"))
    lines = files.select(F.substring_index("path", "/", -1).alias("source_file"),
                         F.posexplode(F.split(text, "\n")).alias("number", "line"))
    fields = F.split("line", ";")
    return lines.where("number > 0 AND line != ''").select("source_file", *[
        F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(name)
        for i, name in enumerate(RAW_TRANSACTIONS.fieldNames())])


def mended_time() -> Column:
    """The time as text, with ``dd.MM.yyyy`` turned into ``yyyy-MM-dd`` and a ``T`` before the hour into a space."""
    iso = F.regexp_replace("transaction_date", r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1")
    return F.regexp_replace(iso, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")


def mended_amount() -> Column:
    """The amount as text, with a decimal comma instead of a dot."""
    return F.translate("amount", ".", ",")


def parses_when_mended() -> Column:
    """Whether a rejected row is valid but for its notation."""
    return parse_timestamp(mended_time()).isNotNull() & amount_is_valid(mended_amount())


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Attach the parsed fields and a rejection reason (NULL for valid rows) to raw rows."""
    trans_date = parse_timestamp("transaction_date")
    reason = (F.when(trans_date.isNull(), F.lit("bad_date"))
              .when(~amount_is_valid("amount"), F.lit("bad_amount")))
    return raw.select(
        "source_file", "trans_id", "transaction_date", "amount",
        batch_date_of("source_file").alias("batch_date"),
        trans_date.alias("trans_date"),
        F.col("card").alias("card_num"),
        "oper_type",
        parse_decimal_comma("amount").alias("amt"),
        "oper_result", "terminal",
        reason.alias("reason"),
    )


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed operations from the valid rows; repeated rows stay repeated."""
    return validate_transactions(raw).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, as raw text with the reason, to be fixed and resent."""
    return (validate_transactions(raw).where(F.col("reason").isNotNull())
            .select("source_file", "trans_id", "transaction_date", "amount", "reason"))
