"""Test account-device clusters against a brute-force connected components implementation."""

import random

import pytest

from poolsight.operators.clusters import EDGES_PER_TASK, account_device_clusters
from tests.support import assert_same_rows, make_input_df, request, collect_sorted_rows


def reference_clusters(edges):
    clusters = []
    for edge in edges:
        overlapping = [cluster for cluster in clusters if cluster & set(edge)]
        clusters = [cluster for cluster in clusters if cluster not in overlapping]
        clusters.append(set(edge).union(*overlapping))
    for cluster in clusters:
        customer_ids = {node for node in cluster if isinstance(node, int)}
        for customer_id in customer_ids:
            yield customer_id, min(customer_ids), len(customer_ids), len(
                cluster - customer_ids
            )


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 100])
def test_merges_long_chains_and_high_degree_devices_across_tasks(spark, edges_per_task):
    customer_ids = random.Random(5).sample(
        [*range(-200, 0), *range(1, 600), 2**63 - 1], 500
    )
    chain_ids = customer_ids[:300]
    shared_device_customer_ids = customer_ids[300:450]
    isolated_ids = customer_ids[450:]
    edges = [
        *(
            (customer_id, f"link {index + offset}")
            for index, customer_id in enumerate(chain_ids)
            for offset in (0, 1)
        ),
        *((customer_id, "kiosk") for customer_id in shared_device_customer_ids),
        *((shared_device_customer_ids[0], f"screen {index}") for index in range(50)),
        *((customer_id, f"own {customer_id}") for customer_id in isolated_ids),
        (isolated_ids[0], "KIOSK"),
    ]
    invalid_edges = [
        *(
            (customer_id, device)
            for customer_id in isolated_ids
            for device in (None, "", "00:00:00:00:00:00")
        ),
        *(
            (customer_id, device)
            for customer_id in (0, None)
            for device in ("kiosk", "link 1")
        ),
    ]
    rows = [request(*edge, "2020-04-03") for edge in edges * 2 + invalid_edges]
    requests_df = make_input_df(spark, "key_requests", rows)
    clusters_df = account_device_clusters(requests_df, edges_per_task=edges_per_task)
    assert_same_rows(collect_sorted_rows(clusters_df), reference_clusters(edges))
