import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tallyflow.operators.components import connected_components
from tallyflow.operators.itemsets import find_frequent_itemsets
from tallyflow.plans.monitoring.patterns import device_incident_groups
from tallyflow.plans.students.reports import student_identity_groups
from tallyflow.session import overriding
from tests import brute_force
from tests.comparing import assert_rows_equal, create_df


@pytest.fixture
def without_broadcasts(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, without_broadcasts
):
    chain = list(pairwise(random.Random(3).sample(range(1000, 10**6), 1500)))
    star = [(999, leaf) for leaf in range(500)]
    edges = [*chain, *star, *star, (-1, -1)]
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    assert_rows_equal(components_df, brute_force.find_connected_components(edges))


def test_groups_devices_by_shared_messages(spark, tables):
    cliques = (
        [(tid, did) for tid, _, did in keys if None not in (tid, did)]
        for _, keys in brute_force.warning_messages(tables)
    )
    expected = [
        (*node, *min_node, size)
        for node, min_node, size in brute_force.find_connected_components(cliques)
    ]
    assert_rows_equal(device_incident_groups(spark, tables), expected)


def test_groups_students_by_shared_identity_numbers(spark, tables):
    id_pairs = [
        (row["idcardnum"], (row["column1"] or {}).get("identy_num"))
        for row in brute_force.table_rows(tables, "students")
    ] + [
        (
            row["idcardnum"],
            row["identy_num"] if "identy_num" in row["set_columns"] else None,
        )
        for row in brute_force.table_rows(tables, "student_upserts")
        if row["idcardnum"] is not None
    ]
    identity_numbers = {number for _, number in id_pairs} - {None, "", "pending"}
    cliques = [[card_id] for card_id, _ in id_pairs]
    cliques += [
        [card_id for card_id, linked_number in id_pairs if linked_number == number]
        for number in identity_numbers
    ]
    assert_rows_equal(
        student_identity_groups(spark, tables),
        brute_force.find_connected_components(cliques),
    )


def test_frequent_itemsets_respect_max_size_for_large_basket(spark, without_broadcasts):
    rng = random.Random(4)
    baskets = [(sorted(rng.sample(range(12), rng.randint(1, 6))), 2) for _ in range(80)]
    baskets.append((list(range(10, 50)), 6))
    support_counts = Counter()
    for items, weight in baskets:
        for size in (1, 2, 3):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))

    baskets_df = create_df(spark, "items array<int>, n long", baskets)
    itemsets_df = find_frequent_itemsets(baskets_df, min_count=6, max_size=3)
    assert_rows_equal(
        [(tuple(items), n) for items, n in itemsets_df.collect()],
        [(items, n) for items, n in support_counts.items() if n >= 6],
    )
