"""Iterative graph algorithms. Lineage is truncated via shared storage, so a lost executor costs at most one step."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import LookupTable, RepeatedJoin
from botsieve.operators.windows import summarize_windows
from botsieve.rule import Rule
from botsieve.session import materialize, observe, stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each node maps to the lowest-hashing node among itself and its neighbours, and edges are relabelled accordingly.
    Reseeding the hash in each iteration shrinks any graph by a constant factor on average, including long chains.
    """
    edges = materialize(edges.toDF("node", "neighbour"))
    mappings: list[LookupTable] = []
    while True:
        representatives = LookupTable(
            _choose_representatives(edges, seed=len(mappings)), "node"
        )
        mappings.append(representatives)
        partly_relabelled = representatives.join_to(edges).selectExpr(
            "neighbour AS node", "leader AS neighbour"
        )
        contracted_edges, observation = observe(
            representatives.join_to(partly_relabelled)
            .filter("leader != neighbour")
            .selectExpr(
                "least(leader, neighbour) AS node",
                "greatest(leader, neighbour) AS neighbour",
            )
            .distinct(),
            edges=F.count("*"),
        )
        # A checkpoint would retain Spark's size estimate, which is cubed in each iteration until query planning hangs.
        edges = stage_as_parquet(contracted_edges)
        if not observation.get["edges"]:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.join_to(
            mapping.rows.selectExpr("node AS member", "leader AS node")
        )
        components = LookupTable(
            resolved.selectExpr("member AS node", "coalesce(leader, node) AS leader"),
            "node",
        )
    return components.rows


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, node) <= xxhash64({seed}, neighbour), node, neighbour) AS candidate"
    return (
        edges.selectExpr(
            min_hash_endpoint, "explode(array(node, neighbour)) AS either_end"
        )
        .groupBy(F.expr("either_end AS node"))
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def propagate_suspicion(
    requests: DataFrame, rule: Rule, iterations: int = 10
) -> DataFrame:
    """Propagate suspicion scores over the bipartite IP-URL graph, seeded by the IPs that violate the rule.

    Seed scores are fixed at 1 and all other IPs start at 0. Each iteration sets every URL's score to the mean over
    the IPs that requested it, then every non-seed IP's score to the mean over its URLs.
    """
    # Every iteration joins on IPs and on URLs, which can be kilobytes long, so give both numeric surrogate keys first.
    visits = requests.filter("url IS NOT NULL")
    ips = materialize(
        summarize_windows(requests, rule).selectExpr("ip", "bot_windows > 0 AS is_seed")
    )
    urls = materialize(visits.select("url").distinct())
    ip_no = _collision_free_hash(ips, "ip").alias("ip_no")
    url_no = _collision_free_hash(urls, "url").alias("url_no")
    ips = ips.select("*", ip_no)
    seeds = LookupTable(ips.filter("is_seed").select("ip_no", "is_seed"), "ip_no")
    edges = stage_as_parquet(
        seeds.join_to(visits.filter("ip IS NOT NULL").select(ip_no, url_no)).distinct()
    )

    ip_scores = ips.selectExpr("ip_no", "double(is_seed) AS score")
    url_scores = urls.select(url_no, F.expr("0D AS score"))
    with (
        RepeatedJoin(edges, "ip_no", like=ip_scores, rounds=iterations) as edges_by_ip,
        RepeatedJoin(
            edges, "url_no", like=url_scores, rounds=iterations
        ) as edges_by_url,
    ):
        for _ in range(iterations):
            url_scores = (
                edges_by_ip.join(ip_scores)
                .groupBy("url_no")
                .agg(F.expr("avg(score) AS score"))
            )
            url_scores_by_ip = edges_by_url.join(url_scores).groupBy("ip_no")
            ip_scores = materialize(
                url_scores_by_ip.agg(F.expr("avg(if(is_seed, 1, score)) AS score"))
            )
    return ips.join(ip_scores, "ip_no", "left").selectExpr(
        "ip", "is_seed", "nvl(score, double(is_seed)) AS score"
    )


def _collision_free_hash(df: DataFrame, column: str) -> Column:
    """Return a hash expression with no collisions on a unique column. Other tables can compute it without a join."""
    hashes = (F.xxhash64(F.lit(seed), column) for seed in itertools.count())
    return next(
        hash_col
        for hash_col in hashes
        if not df.groupBy(hash_col).count().filter("count > 1").count()
    )
