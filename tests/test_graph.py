"""Tests for the iterative graph algorithms."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from botsieve.operators.graph import connected_components, propagate_suspicion
from botsieve.operators.joins import BROADCAST_BYTES_CONF, RepeatedJoin
from botsieve.rule import DEFAULT_RULE
from tests.support import create_df, hits, physical_plan, create_requests_df


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(300)]
    edges += [("hub", f"spoke {n}") for n in range(300)] + [
        ("loop", "loop"),
        ("hub", "spoke 0"),
    ]
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(100)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        component = expected[src] | expected[dst]
        expected |= dict.fromkeys(component, component)

    labels = dict(
        connected_components(
            create_df(spark, edges, "one STRING, other STRING")
        ).collect()
    )
    assert {
        node: {peer for peer in labels if labels[peer] == labels[node]}
        for node in labels
    } == expected


def test_long_chain_converges_to_single_component(spark):
    chain_df = spark.range(100_000).selectExpr("id", "id + 1")
    assert [
        size
        for _, size in connected_components(chain_df)
        .groupBy("leader")
        .count()
        .collect()
    ] == [100_001]


def test_suspicion_propagates_one_hop_per_iteration(spark):
    visits = [
        ("near", "/a"),
        ("near", "/a"),
        ("near", "/b"),
        ("far", "/b"),
        ("apart", "/c"),
        ("no urls", None),
    ]
    traffic = hits(20, "seed", 0, url="/a") + [
        hit for ip, url in visits for hit in hits(1, ip, 0, url=url)
    ]
    scores_df = propagate_suspicion(
        create_requests_df(spark, traffic), DEFAULT_RULE, iterations=2
    ).drop("is_seed")
    assert dict(scores_df.collect()) == pytest.approx(
        {"seed": 1, "near": 0.375, "far": 0.125, "apart": 0, "no urls": 0}
    )


def test_shuffle_join_gives_same_scores_when_cumulative_broadcast_size_exceeds_limit(
    spark, configure
):
    visits = [
        hit
        for n in range(100)
        for page in (n, n + 1)
        for hit in hits(1, str(n), 0, url=f"/{page}")
    ]
    requests_df = create_requests_df(spark, hits(20, "seed", 0, url="/0") + visits)
    expected = dict(
        propagate_suspicion(requests_df, DEFAULT_RULE).drop("is_seed").collect()
    )
    original_join, plans = RepeatedJoin.join, []

    def join_and_capture_plan(repeated_join, lookup_df):
        joined_df = original_join(repeated_join, lookup_df)
        plans.append(physical_plan(joined_df))
        return joined_df

    configure(BROADCAST_BYTES_CONF, 8000)
    with mock.patch.object(RepeatedJoin, "join", join_and_capture_plan):
        scores = dict(
            propagate_suspicion(requests_df, DEFAULT_RULE).drop("is_seed").collect()
        )
    assert scores == pytest.approx(expected)
    assert len(plans) == 20
    assert not any(
        f"BroadcastHashJoin [{key}" in plan
        for plan in plans
        for key in ("ip_no", "url_no")
    )


def test_ips_and_urls_stay_distinct_after_initial_hash_collision(spark):
    requests_df = create_requests_df(
        spark,
        hits(20, "seed", 0) + hits(1, "near", 0) + hits(1, "apart", 0, url="/other"),
    )
    xxhash64 = F.xxhash64
    with mock.patch.object(
        F,
        "xxhash64",
        lambda seed, col: F.when(seed == 0, 0).otherwise(xxhash64(seed, col)),
    ):
        scores_df = propagate_suspicion(requests_df, DEFAULT_RULE, iterations=1).drop(
            "is_seed"
        )
    assert dict(scores_df.collect()) == {"seed": 1, "near": 0.5, "apart": 0}
