"""Tests for physical plan properties that only matter on large or skewed data."""

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetledger.operators import similarity
from fleetledger.operators.joins import build_key_filter, lookup
from fleetledger.operators.keyed import latest_per_key
from fleetledger.operators.ordered import sort_groups, sort_with_row_numbers
from fleetledger.operators.similarity import (
    BAND_DEPTHS,
    generate_bucket_candidates,
    find_nearest_sets,
)
from fleetledger.plans.drift.queries import package_drift
from fleetledger.plans.fleet.queries import (
    group_baseline_deviations,
    top_packages_per_owner,
    weekly_installs,
)
from fleetledger.plans.merge_requests.outputs import write_sheets_with_row_numbers
from fleetledger.plans.merge_requests.report import (
    REPORT_FIELDS,
    ReportOptions,
    build_report_rows,
)
from fleetledger.plans.timeline.packages import get_builds_as_of
from fleetledger.plans.timeline.queries import (
    package_change_events,
    server_absence_spells,
    snapshot_diff,
)
from fleetledger.plans.timeline.trends import compute_group_trend
from fleetledger.scratch import materialize, scratch_scope, get_shared_folder
from fleetledger.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    auto_shuffle_partitions,
)
from fleetledger.sources.tables import Tables
from tests.support import (
    make_approval_response,
    assert_same_rows,
    make_package_entry,
    expected_rows,
    make_mr_fetch,
    get_final_plan,
    create_df,
    collect_plan_metrics,
    read_csv,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    create_runs_df,
    settings,
    write_tables,
)

# Lower Spark's size thresholds so that the test data is treated as large.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), "id", F.md5(F.col("id").cast("string")).alias("text")
    )


def get_executed_plan(df):
    return get_final_plan(df).partition("== Initial Plan ==")[0]


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        latest_per_key(skewed, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, skewed, how):
    with settings(spark, TINY_CLUSTER_CONF):
        assert "skew=true" in get_executed_plan(
            lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        )


def test_sort_groups_splits_skewed_group_across_slices(spark, skewed):
    with settings(spark, TINY_CLUSTER_CONF):
        sliced_df = sort_groups(skewed, ["key"], ["id"]).sliced
    assert (
        max(row["count"] for row in sliced_df.groupBy("_slice").count().collect())
        < 5000
    )


@pytest.mark.parametrize("max_literals", [1, 1000])
def test_key_filter_returns_same_rows_with_literals_or_join(spark, max_literals):
    facts = create_df(spark, "key long", [(None,), (-(2**63),), (2,), (2,), (3,)])
    keys = create_df(spark, "key long", [(None,), (-(2**63),), (2,), (2,), (4,)])
    assert collect_sorted_rows(build_key_filter(keys, max_literals)(facts)) == [
        (-(2**63),),
        (2,),
        (2,),
    ]
    assert build_key_filter(keys.limit(0), max_literals)(facts).isEmpty()


def test_report_shuffles_only_rows_of_selected_project(spark, tmp_path):
    keys = [(project_id, iid) for project_id in range(1000) for iid in range(7)]
    fetches = [make_mr_fetch(*key) for key in keys]
    approvals = [make_approval_response(*key, ["ana"]) for key in keys]
    tables = Tables(
        spark, write_tables(tmp_path, merge_requests=fetches, mr_approvals=approvals)
    )
    selected_projects = create_df(spark, "project_id long", [(5,)])
    report_df = build_report_rows(
        tables.merge_requests,
        tables.approvals,
        ReportOptions(approvals=True),
        selected_projects,
    )
    assert collect_plan_metrics(report_df, "Exchange", "shuffleRecordsWritten") == [
        7,
        7,
    ]


def test_trend_prunes_runs_before_lookback_window(spark, tmp_path):
    records = create_records_df(
        spark,
        [
            make_snapshot_record(run_id, str(n))
            for run_id in range(1, 6)
            for n in range(100)
        ],
    )
    records.repartitionById(6, F.col("run_id").cast("int")).write.parquet(
        str(tmp_path / "records")
    )
    runs = create_runs_df(
        spark, "2025-01-01", "2026-01-01", "2025-12-31", "2025-06-01", "2026-04-01"
    )
    trend = compute_group_trend(spark.read.parquet(str(tmp_path / "records")), runs)
    assert collect_plan_metrics(trend, "Scan parquet", "numOutputRows") == [200]


def test_as_of_query_prunes_runs_after_last_requested_date(spark, tmp_path):
    records = create_records_df(
        spark,
        [
            make_snapshot_record(run_id, str(n), ["x"])
            for run_id in range(1, 5)
            for n in range(100)
        ],
    )
    records.repartitionById(5, F.col("run_id").cast("int")).write.parquet(
        str(tmp_path / "records")
    )
    runs = create_runs_df(spark, "2025-01-01", "2026-01-01", "2025-12-31", "2026-04-01")
    builds = get_builds_as_of(
        spark.read.parquet(str(tmp_path / "records")), runs, [date(2025, 12, 31)]
    )
    assert collect_plan_metrics(builds, "Scan parquet", "numOutputRows") == [200]


def test_fleet_reports_push_down_latest_run_filter(spark, odd_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[([^\]]*)", get_executed_plan(package_drift(spark, odd_dir))
    )
    assert "EqualTo(run_id,12)" in pushed_filters[1]


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (package_drift, "installtime"),
        (top_packages_per_owner, "version"),
        (server_absence_spells, "extra_packages"),
    ],
)
def test_unused_package_fields_are_pruned_from_read_schema(
    spark, odd_dir, query, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = re.findall(
            r"ReadSchema: (.*)", get_executed_plan(query(spark, odd_dir))
        )
    assert read_schemas
    assert not any(unread in schema for schema in read_schemas)


def test_per_server_operations_reuse_fleet_partitioning(spark, odd_dir):
    assert (
        get_executed_plan(weekly_installs(spark, odd_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [snapshot_diff, package_change_events, group_baseline_deviations, weekly_installs],
)
def test_large_package_array_is_not_copied_to_each_exploded_row(spark, tmp_path, query):
    package_lists = [
        [
            make_package_entry(f"package{n}", str(run_id if n % 100 == 0 else 0))
            for n in range(30_000)
        ]
        for run_id in (1, 2)
    ]
    servers = [
        make_snapshot_record(1, "long", package_lists[0]),
        make_snapshot_record(2, "long", package_lists[1]),
        *(make_snapshot_record(2, str(n)) for n in range(20)),
    ]
    input_dir = write_tables(
        tmp_path,
        server_snapshots=[
            {**row, "record_id": n, "server_group": "web"}
            for n, row in enumerate(servers)
        ],
    )
    assert_same_rows(
        collect_sorted_rows(query(spark, input_dir)),
        expected_rows(input_dir, query, query.__name__),
    )


def test_near_duplicate_sets_are_matched_without_enumerating_all_pairs(spark):
    shared_items = F.lit([f"base{n:02}" for n in range(13)])
    unique_items = F.array(
        *(F.concat(F.lit(prefix), F.col("id").cast("string")) for prefix in ("x", "y"))
    )
    # Set 0 has only one unique item, so its Jaccard similarity to every other set is 13/16 and every set must get a match.
    items = F.concat(
        shared_items,
        F.when(F.col("id") == 0, F.slice(unique_items, 1, 1)).otherwise(unique_items),
    )
    peers = find_nearest_sets(spark.range(60_000).withColumn("items", items))
    counts_by_similarity = dict(
        collect_sorted_rows(peers.groupBy("similarity").count())
    )
    assert set(counts_by_similarity) <= {13 / 16, 13 / 17}
    assert sum(counts_by_similarity.values()) == 60_000


def test_candidate_pairs_grow_linearly_for_sets_just_below_similarity_threshold(spark):
    def count_candidates_per_set(num_sets):
        items_expr = "array_union(sequence(-12L, -1L), transform(sequence(1, 3), n -> pmod(xxhash64(id, n), 300))) AS items"
        return (
            generate_bucket_candidates(
                spark.range(num_sets).selectExpr("id", items_expr, "1 AS copies")
            ).count()
            / num_sets
        )

    small_input_ratio = count_candidates_per_set(2000)
    large_input_ratio = count_candidates_per_set(16_000)
    assert large_input_ratio < min(1.5 * small_input_ratio, len(BAND_DEPTHS))


@pytest.mark.parametrize("slack", [0, 0.1])
def test_two_phase_search_scores_few_pairs_of_large_sets_and_finds_expected_peers(
    spark, monkeypatch, slack
):
    pair_counts = []
    score_pairs = similarity._measured
    rng = random.Random(1)

    def count_and_score_pairs(pairs, sets):
        pair_counts.append((pairs := materialize(pairs)).count())
        return score_pairs(pairs, sets)

    monkeypatch.setattr(similarity, "_measured", count_and_score_pairs)
    optional_items = [rng.sample(range(480), 240) for _ in range(270)]
    optional_items += [
        [*items[:215], *range(1000, 1025)] for items in optional_items[:30]
    ]
    sets = create_df(
        spark,
        "id int, items array<int>",
        enumerate([*range(-60, 0), *sorted(items)] for items in optional_items),
    )
    expected_pairs = [(n, n + 270) for n in range(30)] + [
        (n + 270, n) for n in range(30)
    ]
    assert (
        collect_sorted_rows(find_nearest_sets(sets, slack=slack), "id", "peer")
        == expected_pairs
    )
    assert len(pair_counts) == 2 and sum(pair_counts) < 0.05 * 300 * 299


def test_row_numbering_preserves_order_across_partitions_without_extra_shuffle(spark):
    df = spark.range(5000, numPartitions=4).selectExpr("id * 7919 % 5000 AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = sort_with_row_numbers(df, ["value"], "line")
        assert list(map(tuple, numbered_df.collect())) == [
            (n, n + 1) for n in range(5000)
        ]
        assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8
        assert "rangepartitioning" not in get_final_plan(numbered_df)


def test_skewed_sheet_is_written_by_multiple_tasks_and_numbered_without_extra_sort(
    spark, skewed, tmp_path
):
    empty_columns = [
        f"'' AS {field}" for field in (*REPORT_FIELDS[1:], "month", "created_text")
    ]
    report_df = skewed.selectExpr(
        "string(key % 9) AS sheet", "-id AS iid", *empty_columns
    )
    written_df = write_sheets_with_row_numbers(
        report_df, str(tmp_path / "sheets")
    ).select("sheet", "row_no", "iid")
    assert (
        sum(collect_plan_metrics(written_df, "Exchange", "shuffleRecordsWritten")) < 100
    )
    expected_df = report_df.select(
        "sheet", F.expr("row_number() OVER (PARTITION BY sheet ORDER BY iid)"), "iid"
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(expected_df)
    skewed_sheet_dir = tmp_path / "sheets" / "sheet=0"
    assert len(list(skewed_sheet_dir.glob("*.csv"))) > 2
    assert [int(row[1]) for row in read_csv(skewed_sheet_dir)[1]] == list(
        range(-59_997, 1, 3)
    )


def test_shuffle_partitions_are_auto_sized_only_when_unset(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "1234"}):
        with auto_shuffle_partitions(spark):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "1234"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        with auto_shuffle_partitions(spark):
            assert (
                int(spark.conf.get(SHUFFLE_PARTITIONS))
                == spark.sparkContext.defaultParallelism
            )
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_tables_created_in_other_threads(spark):
    with scratch_scope():
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
