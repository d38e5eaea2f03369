"""Connected components, and the groups of linked clients built on them."""

import random

from cardwatch.operators.components import connected_components
from cardwatch.operators.identity import linked_client_groups


def test_long_chain_busy_node_and_odd_edges(spark):
    chain = list(range(100, 1300))
    random.Random(3).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(n, 5000) for n in range(4000, 5000)] + [(1, 1), (None, 2), (7, 6), (7, 6)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(chain, 100) | dict.fromkeys(range(4000, 5001), 4000) | {6: 6, 7: 6}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_clients_linked_through_passports_and_phones(spark):
    """Made-up clients: 1 and 2 share a phone, 2 and 3 a passport; nulls link nobody."""
    clients = spark.createDataFrame(
        [("1", "p1", "t1"), ("2", "p2", "t1"), ("3", "p2", None), ("4", None, None), ("5", None, None), ("6", "p6", "t6")],
        "client_id string, passport_num string, phone string")
    assert sorted(map(tuple, linked_client_groups(clients).collect())) == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]
