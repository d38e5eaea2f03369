"""The transaction data mart: one row per spending operation of a known card.

Clients, accounts and cards are joined first (dimension-sized), and the fact
table is joined once. All joins are inner: a spending operation reaches the
mart only when its card, the card's account and the account's client exist.
The terminal's city is a left lookup, so an unknown terminal keeps the row.

The fact join is on computed keys: the fact's card number trimmed of spaces
against the bank's card number cut to 19 characters. One card can carry a
large share of the operations; adaptive execution splits that skewed join
partition. A busy terminal, or operations without one, are spread over copies
of the small city table, each of which serves a part of the operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import SPENDING_TYPES, card_key, dimension_card_key, full_name

MART_COLUMNS = ("client_id", "fio", "passport_num", "passport_valid_to", "phone", "acc_valid_to", "card_num",
                "trans_id", "trans_date", "amt", "oper_result", "terminal", "terminal_city")


#: Copies of the city table that the operations of one terminal are spread over.
CITY_COPIES = 16
#: The days from and until which a version of a client or account holds, where versions are kept.
PERIODS = ("hist_clients_from", "hist_clients_until", "hist_accounts_from", "hist_accounts_until")
#: What may be known of a card's holder before the operations are joined.
HOLDER_MARKS = ("blacklisted", "listed_on", "missed", *PERIODS)


def card_holders(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards with their account expiry and the owning client's identity."""
    cl = clients.select("client_id", full_name("last_name", "first_name", "patronymic").alias("fio"),
                        "passport_num", "passport_valid_to", "phone", *(c for c in PERIODS if c in clients.columns))
    ac = accounts.select(F.col("account_num"), F.col("valid_to").alias("acc_valid_to"),
                         F.col("client").alias("client_id"),
                         *(c for c in PERIODS if c in accounts.columns))
    cr = cards.select("card_num", "account_num", dimension_card_key("card_num").alias("card_key"))
    return cl.join(ac, "client_id").join(cr, "account_num").drop("account_num")


def spending(facts: DataFrame) -> DataFrame:
    """Spending operations: ``PAYMENT`` or ``WITHDRAW`` exactly, whatever the result."""
    return facts.where(F.col("oper_type").isin(*SPENDING_TYPES))


def transaction_mart(holders: DataFrame, facts: DataFrame, cities: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Join card holders, spending facts and terminal cities.

    ``keep`` names extra fact columns to carry (the load day, for example). What
    ``holders`` says about the blacklist is carried too.
    """
    tx = (spending(facts).where(F.col("card_num").isNotNull())
          .select(card_key("card_num").alias("card_key"), "trans_id", "trans_date", "amt", "oper_result",
                  "terminal", F.pmod(F.xxhash64("trans_id"), F.lit(CITY_COPIES)).alias("_copy"), *keep))
    copies = cities.withColumn("_city_copy", F.explode(F.sequence(F.lit(0), F.lit(CITY_COPIES - 1))))
    mart = holders.join(tx, "card_key").join(
        copies, (tx["terminal"] == copies["terminal_id"]) & (tx["_copy"] == copies["_city_copy"]), "left")
    return mart.select(*MART_COLUMNS, *(c for c in HOLDER_MARKS if c in holders.columns), *keep)
