"""Validate sketches against exact counts, and models against brute-force results or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.plans.merge_requests import prediction
from fleetledger.plans.merge_requests import queries as merge_requests
from fleetledger.plans.merge_requests.prediction import (
    predict_merges,
    evaluate_predictions,
)
from fleetledger.plans.mining import queries as mining
from fleetledger.plans.mining import roles
from fleetledger.plans.mining.anomalies import compute_anomaly_scores
from fleetledger.plans.timeline import queries as timeline
from tests.support import (
    make_package_entry,
    expected_rows,
    make_mr_fetch,
    create_df,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    run_sql,
    settings,
    utc,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def get_package_names_by_server(data_dir):
    _, rows = run_sql(
        data_dir, "SELECT uuid, list(package) FROM {{holdings}} GROUP BY uuid"
    )
    return {uuid: frozenset(names) for uuid, names in rows}


def squared_distances_to_mean(package_sets):
    means = {
        name: count / len(package_sets)
        for name, count in Counter(
            n for names in package_sets.values() for n in names
        ).items()
    }
    return {
        uuid: sum(((name in names) - mean) ** 2 for name, mean in means.items())
        for uuid, names in package_sets.items()
    }


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = expected_rows(
        data_dir, timeline.approx_unique_builds, "exact_unique_builds"
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(timeline.approx_unique_builds(spark, data_dir))
    }
    assert estimated == {row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact}


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = expected_rows(
        data_dir, timeline.approx_install_age_quantiles, "sorted_install_ages"
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            timeline.approx_install_age_quantiles(spark, data_dir)
        )
    }
    assert len(estimated) == len(exact)
    for run_id, level, ages in exact:
        count, *quantiles = estimated[run_id, level]
        assert count == len(ages)
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((fraction - 0.005) * count), 1)
            max_rank = math.ceil((fraction + 0.005) * count)
            assert ages[min_rank - 1] <= quantile <= ages[max_rank - 1]


def test_nearest_peers_approximate_brute_force_jaccard_search(spark, data_dir):
    package_sets = get_package_names_by_server(data_dir)
    nearest_peers = {
        uuid: (peer, similarity)
        for uuid, peer, similarity in collect_sorted_rows(
            mining.server_nearest_peer(spark, data_dir)
        )
    }
    assert nearest_peers
    for uuid, names in package_sets.items():
        similarities = {
            peer: len(names & other) / len(names | other)
            for peer, other in package_sets.items()
            if peer != uuid
        }
        max_similarity = max(similarities.values())
        if max_similarity >= 0.8 or uuid in nearest_peers:
            peer, similarity = nearest_peers[uuid]
            assert (
                similarity
                == similarities[peer]
                >= max(0.7, 1 if max_similarity == 1 else max_similarity - 0.1)
            )


def test_role_clusters_have_exact_distances_and_reduce_variance(spark, data_dir):
    package_sets = get_package_names_by_server(data_dir)
    rows = collect_sorted_rows(mining.server_role_clusters(spark, data_dir))
    clusters = defaultdict(dict)
    for uuid, cluster, _, _ in rows:
        clusters[cluster][uuid] = package_sets[uuid]
    assert len(rows) == len(package_sets) and set(clusters) <= set(range(24))
    assert len({(package_sets[uuid], cluster) for uuid, cluster, _, _ in rows}) == len(
        set(package_sets.values())
    )
    for uuid, cluster, size, distance in rows:
        assert (size, distance) == (
            len(clusters[cluster]),
            pytest.approx(squared_distances_to_mean(clusters[cluster])[uuid]),
        )
    assert sum(row[3] for row in rows) <= 0.75 * sum(
        squared_distances_to_mean(package_sets).values()
    )


def test_role_clusters_do_not_depend_on_partitioning(spark, odd_dir):
    baseline = collect_sorted_rows(
        mining.server_role_clusters(spark, odd_dir), "uuid", "cluster"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        assert (
            collect_sorted_rows(
                mining.server_role_clusters(spark, odd_dir), "uuid", "cluster"
            )
            == baseline
        )


def test_identical_servers_form_one_cluster(spark):
    fleet_df = create_records_df(
        spark,
        [
            make_snapshot_record(1, "a", ["x"]),
            make_snapshot_record(1, "b", ["x", "x"]),
            make_snapshot_record(1, "bare", None),
        ],
    )
    assert collect_sorted_rows(roles.cluster_server_roles(fleet_df)) == [
        ("a", 0, 2, 0.0),
        ("b", 0, 2, 0.0),
    ]


def test_each_distinct_package_set_gets_own_cluster_when_fewer_than_k(spark):
    fleet_df = create_records_df(
        spark,
        [make_snapshot_record(1, str(n), ["base", f"role{n % 3}"]) for n in range(6)],
    )
    assert set(
        collect_sorted_rows(roles.cluster_server_roles(fleet_df).drop("uuid"))
    ) == {(cluster, 2, 0.0) for cluster in range(3)}


def test_clustering_separates_roles_with_high_cardinality_package_names(spark):
    package_lists = [
        [f"{role}{n}" for n in range(size)]
        for role, size in (("a", 30_000), ("a", 29_990), ("b", 30_000))
    ]
    fleet_df = create_records_df(
        spark,
        [
            make_snapshot_record(1, str(n), names)
            for n, names in enumerate(package_lists)
        ],
    )
    assert collect_sorted_rows(
        roles.cluster_server_roles(fleet_df, 2).drop("cluster")
    ) == [("0", 2, 2.5), ("1", 2, 2.5), ("2", 1, 0)]


def test_group_prediction_meets_accuracy_threshold_on_held_out_servers(
    spark, data_root
):
    assert (
        roles.compute_group_accuracy(
            mining.server_group_prediction(spark, str(data_root / "sf0.1"))
        )
        >= 0.85
    )


def test_group_prediction_has_no_label_leakage(spark):
    training_records = [
        make_snapshot_record(1, f"{group}{n}", [group, "base"], server_group=group)
        for group in ("web", "db")
        for n in range(3)
    ]
    predictions = set()
    for own_group in ("db", "one of a kind", None):
        fleet_df = create_records_df(
            spark,
            [
                *training_records,
                make_snapshot_record(
                    1, "probe", ["web", "rare"], server_group=own_group
                ),
            ],
        )
        predictions |= set(
            collect_sorted_rows(
                roles.predict_groups(fleet_df).where("uuid = 'probe'"),
                "predicted_group",
                "confidence",
            )
        )
    ((predicted_group, _),) = predictions
    assert predicted_group == "web"


def test_sole_labeled_server_gets_no_prediction(spark):
    fleet_df = create_records_df(
        spark,
        [
            make_snapshot_record(1, "a", None, server_group="web"),
            make_snapshot_record(1, "b", None),
        ],
    )
    assert collect_sorted_rows(roles.predict_groups(fleet_df)) == [
        ("a", "web", None, None),
        ("b", None, "web", 1.0),
    ]


def test_injected_anomalies_score_highest_with_expected_main_signal(spark):
    def make_base_packages(version="2", days=(20,), year=25):
        install_times = [f"12/{day}/{year} 01:00:00 PM UTC" for day in days] * 6
        return [
            make_package_entry(f"base{n}", version, installtime=install_times[n])
            for n in range(6)
        ]

    anomalies = {
        "rare_packages": [
            *make_base_packages(),
            make_package_entry("miner", installtime=None),
        ],
        "rare_versions": make_base_packages(version="1"),
        "patch_delay": make_base_packages(year=21),
        "patch_frequency": make_base_packages(days=range(15, 21)),
    }
    servers = (
        {f"plain{n}": make_base_packages() for n in range(40)}
        | anomalies
        | {"bare": None}
    )
    records = [
        make_snapshot_record(1, uuid, packages, server_group="web")
        for uuid, packages in servers.items()
    ]
    records += [
        make_snapshot_record(1, f"rig{n}", ["miner"], server_group=None)
        for n in range(5)
    ]
    scores_df = compute_anomaly_scores(
        create_records_df(spark, records), F.lit(utc("2026-01-01T00:00"))
    )
    ranked = scores_df.orderBy(F.desc("score")).collect()

    assert len(ranked) == len(records)
    assert {row.uuid: row.main_signal for row in ranked[:4]} == {
        signal: signal for signal in anomalies
    }
    assert ranked[3].score > 3 and ranked[4].score < 1
    assert (
        next(row.rarest_package for row in ranked if row.uuid == "rare_packages")
        == "miner"
    )


def test_every_server_gets_a_finite_anomaly_score(spark, odd_dir):
    scores = dict(
        collect_sorted_rows(
            mining.server_anomaly_scores(spark, odd_dir), "uuid", "score"
        )
    )
    assert sorted(scores) == sorted(
        uuid for (uuid,) in run_sql(odd_dir, "SELECT uuid FROM {{fleet}}")[1]
    )
    assert all(0 <= score < math.inf for score in scores.values())


def test_reviewer_rank_converges_to_pagerank_fixed_point(spark, odd_dir):
    edges = expected_rows(odd_dir, merge_requests.reviewer_rank, "approval_network")
    rows = collect_sorted_rows(merge_requests.reviewer_rank(spark, odd_dir))
    scores = {name: score for name, score, _ in rows}
    assert set(scores) == {name for edge in edges for name in edge[:2]}
    dangling_mass = sum(
        score
        for name, score in scores.items()
        if name not in {edge[0] for edge in edges}
    )
    for name, score, approvals_given in rows:
        incoming_edges = [edge for edge in edges if edge[1] == name]
        incoming_rank = sum(
            scores[author] * weight / total
            for author, _, weight, total in incoming_edges
        )
        assert score == pytest.approx(
            (0.15 + 0.85 * dangling_mass) / len(rows) + 0.85 * incoming_rank, rel=1e-7
        )
        assert approvals_given == sum(edge[2] for edge in incoming_edges)


def test_merge_prediction_meets_auc_threshold_on_temporal_holdout(spark, data_root):
    metrics = evaluate_predictions(
        merge_requests.mr_merge_prediction(spark, str(data_root / "sf0.1"))
    )
    assert metrics["decided"] >= 3000 and metrics["auc"] >= 0.72


def test_merge_prediction_has_no_target_leakage(spark):
    training_fetches = [
        make_mr_fetch(1, n, title=title, state=state, created_at="2025-01-06T09:00:00Z")
        for n, (title, state) in enumerate(
            [("Fix it", "merged"), ("Try it", "closed")] * 30
        )
    ]
    holdout_fetches = [
        make_mr_fetch(
            1, 100, title="Fix that", state="closed", created_at="2025-06-01T09:00:00Z"
        ),
        make_mr_fetch(
            1,
            101,
            title="Fix that",
            state="merged",
            merged_by="bo",
            created_at="2025-06-01T09:00:00Z",
        ),
        make_mr_fetch(
            1, 102, title="Try that", state="opened", created_at="2025-06-01T09:00:00Z"
        ),
        make_mr_fetch(9, 103, created_at="2025-06-01"),
        make_mr_fetch(9, 104),
    ]
    requests_df = create_df(
        spark, schemas.MERGE_REQUESTS, training_fetches + holdout_fetches
    )
    closed, merged, unlikely, unknown = collect_sorted_rows(
        predict_merges(requests_df, date(2025, 6, 1))
    )
    assert [row[2] for row in (closed, merged, unlikely, unknown)] == [
        False,
        True,
        None,
        None,
    ]
    assert closed[3] == merged[3] > unknown[3] > unlikely[3]


def test_merge_prediction_raises_when_model_does_not_converge(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(prediction, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="converged"):
        merge_requests.mr_merge_prediction(spark, odd_dir)


def test_single_class_training_data_yields_smoothed_prior(spark):
    fetches = [
        make_mr_fetch(1, 1, state="merged", created_at="2025-01-01"),
        make_mr_fetch(1, 2, created_at="2025-07-01"),
    ]
    predictions_df = predict_merges(
        create_df(spark, schemas.MERGE_REQUESTS, fetches), date(2025, 6, 1)
    )
    assert collect_sorted_rows(predictions_df) == [(1, 2, None, 0.6667)]


def test_roc_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([True, False, None]), rng.randrange(11) / 10) for _ in range(200)
    ]
    merged, closed = (
        [p for outcome, p in rows if outcome is label] for label in (True, False)
    )
    expected = sum((a > b) + (a == b) / 2 for a in merged for b in closed) / (
        len(merged) * len(closed)
    )
    metrics = evaluate_predictions(
        create_df(spark, "outcome boolean, merge_probability double", rows)
    )
    assert metrics["auc"] == pytest.approx(expected)
