"""Components and corporate families against union-find in plain Python."""

from __future__ import annotations

import os
import random

import pytest

from loadsmith.operators.graph import connected_components
from loadsmith.plans import enrich, families


def smallest_reachable(links):
    """The smallest id of the component of every id in ``links``."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def families_by_union_find(rows):
    """rows: (cust_id, hq_duns, gu_duns)."""
    links = [(("customer", c), ("number", n)) for c, *numbers in rows for n in numbers if n and n.strip()]
    top = smallest_reachable(links)
    members: dict = {}
    for c in {r[0] for r in rows}:
        members.setdefault(top.get(("customer", c), ("customer", c)), []).append(c)
    return {c: (min(group), len(group)) for group in members.values() for c in group}


def test_components_of_chains_stars_and_random_links(spark):
    chance = random.Random(1)
    chain = list(range(1000, 1400))
    chance.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(2000, 2300)]
    links += [(5000, i) for i in range(5001, 8000)] + [(4999, 7000), (9, 9)]
    links += [(chance.randrange(10_000, 11_000), chance.randrange(10_000, 11_000)) for _ in range(600)]
    found = connected_components(spark.createDataFrame(links + links[:50], "a long, b long")).collect()
    expected = smallest_reachable([(a, b) for a, b in links if a != b])
    assert len(found) == len(expected) and {r.id: r.component for r in found} == expected


def test_families_through_a_number_of_thousands(spark):
    # Made-up customers: one number shared by most of them, a chain beside it, odd numbers and repeated rows.
    rows = [(f"c{i:05d}", "900000001", None) for i in range(4000)]
    rows += [(f"k{i:03d}", f"n{i}", f"n{i + 1}") for i in range(150)]
    rows += [("x1", None, None), ("x2", " ", ""), ("x3", "\t", None), ("x4", "0012", None), ("x5", "12", None),
             ("Z", None, "n150"), ("b0", "900000001", "77"), ("b1", None, "77"), ("b1", None, "77")]
    table = spark.createDataFrame(rows, "cust_id string, hq_duns string, gu_duns string")
    found = families.corporate_families(table).collect()
    assert len(found) == len({r[0] for r in rows})
    assert {r.cust_id: (r.family_id, r.customers) for r in found} == families_by_union_find(rows)
    assert families.corporate_families(table.where("false")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_families(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    rows = [tuple(r) for r in enrich.enriched_customers(spark, tables_dir).select("cust_id", "hq_duns", "gu_duns").collect()]
    found = {r.cust_id: (r.family_id, r.customers) for r in families.customer_families(spark, tables_dir).collect()}
    assert found == families_by_union_find(rows)
