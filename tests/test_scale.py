"""Tests for the physical plan properties that determine how jobs scale on a cluster."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from botsieve.functions.records import PLAIN_RECORD_PATTERN, POSITIONAL_RECORD_PATTERN
from botsieve.operators.joins import (
    BROADCAST_BYTES_CONF,
    KeyScreen,
    LookupTable,
    RepeatedJoin,
    HotKeySalter,
)
from botsieve.plans.catalog import QUERIES
from botsieve.session import (
    CHECKPOINT_SETTING,
    default_settings,
    create_scratch_dir,
    get_shared_dir,
)
from botsieve.sources.logs import LogArchive
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows share one hot key and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 != 0 THEN string(id % 1000) END AS key"
    return spark.range(0, 64_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(500).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS value"
    )


def test_detection_uses_one_shuffle_with_partial_aggregation_and_pruned_scan(
    spark, sample_dir
):
    plan = physical_plan(QUERIES["bot_windows"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<ip:string,event_time:bigint,event_type:string>" in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(event_time,0\)", plan)


@pytest.mark.parametrize(
    ("name", "costly_call"),
    [
        ("parse_log_lines", "from_json"),
        ("parse_log_lines", PLAIN_RECORD_PATTERN),
        ("parse_messages_positional", POSITIONAL_RECORD_PATTERN),
        ("parse_messages_positional", PLAIN_RECORD_PATTERN),
        ("parser_disagreements", "from_json"),
    ],
)
def test_records_are_parsed_once_without_python_udfs(
    spark, sample_dir, name, costly_call
):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count(costly_call) == 1
    assert "Python" not in plan


def test_marking_broadcasts_small_blocklist_without_shuffling_requests(
    spark, sample_dir
):
    plan = physical_plan(QUERIES["mark_as_of"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_ranking_applies_partial_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        physical_plan(QUERIES["top_bots_per_hour"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["bot_share_timeline", "url_clean_clicks", "top_bots_per_hour", "traffic_rollup"],
)
def test_reports_prune_unused_columns_when_broadcast_is_disabled(
    spark, odd_dir, no_broadcast, name
):
    plan = physical_plan(QUERIES[name](spark, odd_dir))
    assert "request_id" not in plan and "arrived_at" not in plan
    assert ("Join" in plan) == (name != "bot_share_timeline")


def test_active_bot_set_pushes_down_ttl_filter(spark, sample_dir):
    plan = physical_plan(QUERIES["bot_set_active"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(flagged_at,", plan)


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    configure(BROADCAST_BYTES_CONF, 10_000)
    assert LookupTable(
        spark.range(10).selectExpr("repeat('x', 100) AS key"), "key"
    ).is_small
    assert not LookupTable(
        spark.range(10).selectExpr("repeat('x', 1000) AS key"), "key"
    ).is_small
    assert not LookupTable(
        spark.range(10).selectExpr("struct(array(repeat('x', 1000))) AS key"), "key"
    ).is_small


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed, lookup, how):
    assert_same_rows(
        LookupTable(lookup, "key").join_to(skewed, how), skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filter_is_used_only_for_inner_and_semi_joins(
    configure, skewed, lookup, how
):
    configure(BROADCAST_BYTES_CONF, 4000)
    joined_df = LookupTable(lookup, "key").join_to(skewed, how)
    assert ("set_bits" in physical_plan(joined_df)) == (how in ("inner", "left_semi"))
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_bloom_filter_is_skipped_when_it_would_be_saturated(configure, skewed, lookup):
    configure(BROADCAST_BYTES_CONF, 400)
    assert "set_bits" not in physical_plan(
        LookupTable(lookup, "key").join_to(skewed, "inner")
    )


@pytest.mark.parametrize(("words", "share_of_others"), [(2000, 0.002), (250, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, words, share_of_others
):
    facts_df = spark.range(104_000).selectExpr(
        "id", "struct(string(id % 7) AS name) AS kind"
    )
    filtered_df = KeyScreen(facts_df.filter("id < 4000"), words).sift(facts_df)
    assert (
        filtered_df.columns == facts_df.columns
        and filtered_df.filter("id < 4000").count() == 4000
    )
    assert filtered_df.filter("id >= 4000").count() <= 100_000 * share_of_others


def test_bloom_filter_has_no_false_negatives_when_key_types_differ(spark):
    facts_df = spark.range(100).selectExpr("int(id) AS id")
    assert (
        KeyScreen(spark.range(10), 100).sift(facts_df).filter("id < 10").count() == 10
    )


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_only_hot_key_is_salted(configure, skewed, input_partitions):
    configure("spark.sql.shuffle.partitions", 16)
    facts_df = skewed.coalesce(input_partitions)
    salt_counts_df = (
        HotKeySalter(facts_df, ["key"]).scatter(facts_df).groupBy("key", "salt").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 64_000 / 8
    assert {row.key for row in salt_counts_df.filter("salt > 0").collect()} == {"hot"}


def test_duplicate_rows_are_spread_across_salts(skewed):
    keys_df = skewed.select("key")
    assert (
        HotKeySalter(keys_df, ["key"])
        .scatter(keys_df)
        .filter("key = 'hot'")
        .distinct()
        .count()
        >= 4
    )


def test_repeated_join_does_not_reshuffle_large_table(no_broadcast, skewed, lookup):
    with RepeatedJoin(skewed, "key", like=lookup) as repeated_join:
        assert_same_rows(repeated_join.join(lookup), skewed.join(lookup, "key"))
        plan = physical_plan(repeated_join.join(lookup))
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_large_log_file_is_archived_in_parallel_preserving_line_order(spark, tmp_path):
    lines_df = spark.range(1, 4001).selectExpr(
        "'large.json' AS file_name",
        "id AS line_no",
        "string(id) AS line_text",
        "timestamp_seconds(5) AS landed_at",
    )
    LogArchive(spark, str(tmp_path)).deliver(lines_df)
    parts = [
        path.read_text().split()
        for path in sorted(tmp_path.glob("log=5000000_large.json/*.txt"))
    ]
    assert max(map(len, parts)) < 2000
    assert [line for part in parts for line in part] == [
        str(line_no) for line_no in range(1, 4001)
    ]


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (create_scratch_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_shared_dir_does_not_fall_back_to_local_temp_dir_on_cluster(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(
    spark, configure
):
    configure("spark.botsieve.chosen", "mine")
    with default_settings(
        spark, {"spark.botsieve.chosen": "default", "spark.botsieve.open": "default"}
    ):
        assert (
            spark.conf.get("spark.botsieve.chosen"),
            spark.conf.get("spark.botsieve.open"),
        ) == ("mine", "default")
    assert spark.conf.get("spark.botsieve.open", None) is None
