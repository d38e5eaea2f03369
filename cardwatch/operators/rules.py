"""The four fraud rules.

1. Passport expired or blacklisted (unless rule 2 applies to the operation).
2. Operation after the account contract ended.
3. Operation in a different city from the card's previous operation.
4. Rejected operation for less than the card's previous amount (unless rule 3 applies).

Rules 1 and 2 look at each mart row on its own. Rules 3 and 4 first collapse
mart rows that share card, passport, time, amount and city into one
operation, then compare each operation with the previous one of the same card
and passport. Neither sequence rule has a time window or a minimum number of
attempts. A card's first operation compares its amount with 1000 and its
city with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import is_expired
from cardwatch.operators.sequence import number_rows, with_previous

#: Amount a card's first operation is compared with by the amount-probing rule.
FIRST_AMOUNT = 1000

SEQUENCE_GROUP = ("card_num", "passport_num")
SEQUENCE_ORDER = ("trans_date", "amt", "terminal_city")
#: What a collapsed operation tells of the card's holder; the sequence rules don't need it.
HOLDER_COLUMNS = ("client_id", "fio", "phone")


def mark_blacklisted(holders: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``blacklisted`` and ``listed_on`` to card holders.

    ``listed`` holds the listed passports, one row each, with the day each was
    first stored and maybe whether the daily loads ``missed`` it. Marking holders, not their operations, keeps a busy client's
    operations out of this join.
    """
    known = listed.select(F.col("passport_num").alias("_listed"), "listed_on", *(c for c in ("missed",) if c in listed.columns))
    return (holders.join(known, holders["passport_num"] == known["_listed"], "left")
            .withColumn("blacklisted", F.col("_listed").isNotNull()).drop("_listed"))


def flag_operations(mart: DataFrame) -> DataFrame:
    """Add ``account_expired`` and ``expired`` to mart rows of marked card holders.

    Blacklisting applies whatever the entry date, also to operations before
    the listing.
    """
    return mart.select(
        *mart.columns,
        is_expired("acc_valid_to", "trans_date").alias("account_expired"),
        is_expired("passport_valid_to", "trans_date").alias("expired"),
    )


def expired_account_operations(flagged: DataFrame) -> DataFrame:
    return (flagged.where("account_expired")
            .select("trans_id", "trans_date", "passport_num", "card_num", "acc_valid_to"))


def bad_passport_operations(flagged: DataFrame) -> DataFrame:
    return (flagged.where(~F.col("account_expired") & (F.col("expired") | F.col("blacklisted")))
            .select("trans_id", "trans_date", "passport_num", "card_num", "expired", "blacklisted"))


def document_event_type() -> F.Column:
    """'2' for an expired account, else '1' for a bad passport, else NULL."""
    return (F.when(F.col("account_expired"), F.lit("2"))
            .when(F.col("expired") | F.col("blacklisted"), F.lit("1")))


def collapse_operations(mart: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per distinct (card, passport, time, amount, city), NULLs grouping together; with ``ops`` if rows have ids.

    Few rows collapse, so they are dealt out by these columns first, into ``parts`` if given. Grouping them where they
    were joined would sort a whole join partition, in which a busy card's operations lie together, once more.
    """
    keys = (*SEQUENCE_GROUP, *SEQUENCE_ORDER)
    dealt = mart.repartition(parts, *keys) if parts else mart.repartition(*keys)
    return (dealt.groupBy(*keys)
            .agg(*[F.count(c).alias("ops") for c in ("trans_id",) if c in mart.columns], F.min("oper_result").alias("oper_result"),
                 F.max("client_id").alias("client_id"), F.max("fio").alias("fio"), F.max("phone").alias("phone")))


def card_operation_sequence(collapsed: DataFrame, first_amount: int | None = FIRST_AMOUNT,
                            num_segments: int | None = None) -> DataFrame:
    """Compare each collapsed operation with the previous one on the same card and passport.

    ``previous_amt`` is the previous operation's amount, or ``first_amount``
    for a card's first operation (NULL when ``first_amount`` is None).
    ``previous_city`` is the previous city, or the operation's own city for
    the first one. ``city_changed`` is NULL when either city is NULL.
    """
    seq = with_previous(collapsed, SEQUENCE_GROUP, SEQUENCE_ORDER, ("amt", "terminal_city"), num_segments)
    first_amt = F.lit(first_amount).cast("decimal(18,2)") if first_amount is not None else F.lit(None).cast(
        "decimal(18,2)")
    previous_amt = F.when(F.col("has_prev"), F.col("prev_amt")).otherwise(first_amt).cast("decimal(18,2)")
    previous_city = F.when(F.col("has_prev"), F.col("prev_terminal_city")).otherwise(F.col("terminal_city"))
    out = seq.select(*collapsed.columns, previous_amt.alias("previous_amt"), previous_city.alias("previous_city"))
    return out.select(
        *collapsed.columns, "previous_amt",
        (F.col("previous_amt") - F.col("amt")).cast("decimal(18,2)").alias("amount_drop"),
        "previous_city",
        (F.col("previous_city") != F.col("terminal_city")).alias("city_changed"),
    )


def city_change_operations(sequence: DataFrame) -> DataFrame:
    return sequence.where(F.col("city_changed"))


def amount_probing_operations(sequence: DataFrame) -> DataFrame:
    not_city = ~F.coalesce(F.col("city_changed"), F.lit(False))
    return sequence.where(not_city & (F.col("amount_drop") > 0) & F.col("oper_result").like("%REJECT%"))


def amount_probing_attacks(collapsed: DataFrame, num_segments: int | None = None) -> DataFrame:
    """Chains of operations on a card, each for less than the rejected one before it; one row per chain.

    ``taken_amt`` is the last amount if that operation succeeded. In a row of continuing operations, the place among all
    of the card's operations and the place among its continuing ones grow alike, so their difference names the chain.
    """
    rows = with_previous(collapsed.select(*SEQUENCE_GROUP, *SEQUENCE_ORDER, "oper_result"), SEQUENCE_GROUP, SEQUENCE_ORDER,
                         ("trans_date", "amt", "oper_result"), num_segments)
    continues = F.col("has_prev") & F.col("prev_oper_result").contains("REJECT") & (F.col("amt") < F.col("prev_amt"))
    placed = number_rows(rows.withColumn("continues", F.coalesce(continues, F.lit(False))), SEQUENCE_GROUP, SEQUENCE_ORDER,
                         "place", num_segments)
    chained = number_rows(placed.where("continues"), SEQUENCE_GROUP, SEQUENCE_ORDER, "turn", num_segments)
    chains = chained.groupBy(*SEQUENCE_GROUP, (F.col("place") - F.col("turn")).alias("chain")).agg(
        F.min_by(F.struct("prev_trans_date", "prev_amt"), "place").alias("first"),
        F.max_by(F.struct("trans_date", "amt", "oper_result"), "place").alias("last"), (F.count(F.lit(1)) + 1).alias("attempts"))
    return chains.select(
        *SEQUENCE_GROUP, F.col("first.prev_trans_date").alias("started"), F.col("last.trans_date").alias("ended"), "attempts",
        F.col("first.prev_amt").alias("first_amt"), F.col("last.amt").alias("last_amt"),
        F.when(F.col("last.oper_result") == "SUCCESS", F.col("last.amt")).alias("taken_amt"))


def sequence_event_type() -> F.Column:
    """'3' for a change of city, else '4' for amount probing, else NULL."""
    probing = (F.col("amount_drop") > 0) & F.col("oper_result").like("%REJECT%")
    return (F.when(F.coalesce(F.col("city_changed"), F.lit(False)), F.lit("3"))
            .when(F.coalesce(probing, F.lit(False)), F.lit("4")))
