"""Tests for model quality on held-out labels, label leakage and scoring invariants."""

from collections import Counter

import numpy as np

from botsieve.models.features import (
    MINUTE_FEATURES,
    compute_ip_stats,
    compute_minute_stats,
)
from botsieve.models.unlabelled import cluster_ips, score_anomalies
from botsieve.operators.requests import filter_on_time_requests
from botsieve.plans import replays, scoring
from botsieve.rule import DEFAULT_RULE
from botsieve.schemas import WEB_REQUESTS_SCHEMA
from botsieve.sources.playback import TableReplay
from botsieve.sources.tables import read_labels, read_table
from botsieve.streaming.aggregates import with_watermark
from botsieve.streaming.scoring import MinuteScorer, train_minute_model
from tests.brute_force import area_under_roc, filter_valid_requests
from tests.odd_tables import make_edge_case_tables, make_edge_case_traffic
from tests.support import (
    MicroBatchFeed,
    assert_same_rows,
    failing_write,
    hits,
    create_requests_df,
    write_tables,
)


def test_classifier_meets_auc_threshold_on_held_out_labels(spark, sample_dir):
    rows = scoring.bot_classifier(spark, sample_dir).collect()
    assert len({row.ip for row in rows}) == len(rows)
    assert all(
        0 <= row.score <= 1 and (row.label is None) == (row.role == "unlabelled")
        for row in rows
    )
    assert (
        area_under_roc([(row.label, row.score) for row in rows if row.role == "test"])
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    opposite_labels = {"bot": "human", "human": "bot"}
    tables["ip_labels"] = [
        (
            ip,
            (
                opposite_labels.get(label)
                if labelled_at.timestamp() >= scoring.TRAIN_BEFORE
                else label
            ),
            labelled_at,
        )
        for ip, label, labelled_at in tables["ip_labels"]
    ]
    original_df = scoring.bot_classifier(spark, odd_dir)
    flipped_df = scoring.bot_classifier(spark, write_tables(tmp_path, **tables))
    assert {row.role for row in original_df.collect()} == {
        "train",
        "test",
        "unlabelled",
    }
    assert_same_rows(original_df.drop("label"), flipped_df.drop("label"))


def test_retraining_in_same_work_dir_on_single_class_gives_neutral_scores(
    spark, odd_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    assert (
        scoring.bot_classifier(spark, odd_dir, work_dir=work_dir)
        .select("score")
        .distinct()
        .count()
        > 1
    )
    tables = make_edge_case_tables()
    tables["ip_labels"] = [label for label in tables["ip_labels"] if label[1] == "bot"]
    scores_df = scoring.bot_classifier(
        spark, write_tables(tmp_path, **tables), work_dir=work_dir
    ).select("score")
    assert_same_rows(scores_df.distinct(), [(0.5,)])


def test_variety_feature_is_high_when_all_urls_are_distinct(spark):
    requests_df = create_requests_df(
        spark,
        [hit for page in range(1000) for hit in hits(1, "gateway", 0, url=f"/{page}")],
    )
    assert (
        compute_minute_stats(with_watermark(requests_df, 0))
        .selectExpr(MINUTE_FEATURES["variety"])
        .first()[0]
        > 0.9
    )


def test_anomaly_scores_meet_auc_threshold(spark, sample_dir):
    rows = scoring.ip_anomaly_scores(spark, sample_dir).collect()
    assert area_under_roc([(row.label, row.score) for row in rows]) >= 0.8


def test_anomaly_scores_are_finite_and_independent_of_ip(spark):
    traffic = filter_valid_requests(make_edge_case_traffic(seed=1))
    cloned_traffic = [hit._replace(ip=f"twin of {hit.ip}") for hit in traffic]
    ip_stats_df = compute_ip_stats(
        create_requests_df(spark, traffic + cloned_traffic), DEFAULT_RULE
    )
    scores = dict(score_anomalies(ip_stats_df).select("ip", "score").collect())
    assert all(
        np.isfinite(scores[hit.ip]) and scores[hit.ip] == scores[f"twin of {hit.ip}"]
        for hit in traffic
    )


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    pdf = scoring.ip_behaviour_clusters(spark, sample_dir).toPandas()
    features = np.column_stack(
        [np.log(pdf.requests), np.log(pdf.peak), np.log1p(pdf.urls), pdf.click_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster) == set(range(5))

    centroids = np.array(
        [features[pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == pdf.cluster).mean() >= 0.95
    assert ((features - centroids[pdf.cluster]) ** 2).sum() <= (features**2).sum() / 2


def test_ips_share_one_cluster_when_features_have_zero_variance(spark):
    traffic = [
        hit
        for ip in "abc"
        for hit in hits(2, ip, 0) + hits(2, ip, 10, kind=None, url=None)
    ]
    clustered_df = cluster_ips(create_requests_df(spark, traffic), DEFAULT_RULE)
    assert_same_rows(clustered_df, [(ip, 4, 2, 1, 0.5, 0) for ip in "abc"])


def test_minute_scores_cover_all_minutes_and_meet_held_out_auc_threshold(
    spark, sample_dir
):
    scores_df = replays.stream_model_scoring(spark, sample_dir)
    requests = (
        filter_on_time_requests(read_table(spark, sample_dir, "web_requests"))
        .select("ip", "event_time")
        .collect()
    )
    counts = Counter((ip, event_time // 60 * 60) for ip, event_time in requests)
    assert_same_rows(
        scores_df.where("score BETWEEN 0 AND 1").drop("score"),
        [(*key, n) for key, n in counts.items()],
    )

    held_out_df = read_labels(spark, sample_dir).where(
        f"unix_seconds(labelled_at) >= {scoring.TRAIN_BEFORE}"
    )
    max_scores_df = (
        scores_df.join(held_out_df, "ip").groupBy("ip", "label").max("score").drop("ip")
    )
    assert area_under_roc(max_scores_df.collect()) >= 0.8


def test_minute_score_is_unchanged_when_input_is_split_across_restart(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    train_minute_model(
        read_table(spark, sample_dir, "web_requests"),
        read_labels(spark, sample_dir),
        model_path,
    )
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    initial_hits = [
        hit for ip in ("whole", "split") for hit in hits(1, ip, 5, kind=None, url=None)
    ]
    for traffic in (initial_hits + hits(9, "whole", 12), hits(9, "split", 12)):
        feed.send(traffic)
        job = MinuteScorer(spark, str(tmp_path / "job"), model_path)
        job.run(feed)

    split_row, single_batch_row = job.latest().orderBy("ip").drop("ip").collect()
    assert split_row == single_batch_row
    assert (
        single_batch_row.score
        > spark.read.parquet(job.updates.folder.path)
        .where("requests = 1")
        .first()
        .score
    )


def test_streaming_scores_match_batch_scores_without_state_store(
    spark, odd_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    history_df = read_table(spark, odd_dir, "web_requests")
    train_minute_model(history_df, read_labels(spark, odd_dir), model_path)
    replay = TableReplay(spark, odd_dir, "web_requests")
    next(replay.deliveries(1))
    with failing_write("updates/load=2"):
        MinuteScorer(spark, str(tmp_path / "job"), model_path).run(replay.feed)
    job = MinuteScorer(spark, str(tmp_path / "job"), model_path)
    job.run(replay.feed)

    batch_scores_df = job.classifier.score(
        compute_minute_stats(with_watermark(filter_on_time_requests(history_df), 0))
    )
    assert_same_rows(job.latest(), batch_scores_df.select(*job.updates.columns))
    assert not list(tmp_path.glob("job/checkpoint/state/*"))
