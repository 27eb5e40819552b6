import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetledger.llm.frames import document_key
from fleetledger.llm.mixing import (
    MixConfig,
    allocate_copies,
    weights_from_table,
    mix_documents,
    round_robin_weights,
)
from fleetledger.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

SOURCE_COLUMN_DDL = ", source string"


def compute_capped_targets(source_sizes):
    """Cap each source's target at twice its size, redistributing the excess until no target exceeds its cap."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(allocations, rows):
    sizes_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes_by_source[source].append(len(split_words(text)))
    assert len(allocations) == len(rows)
    for source, target in compute_capped_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    ).items():
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sum(sizes_by_source[source]), target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(sizes_by_source[source]) / 2
        )
        assert all(
            abs(row.copies - target / row.source_size) < 1
            for row in source_rows
            if row.size
        )


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Z", "a", "a", "é", "￮", "🙂", "", None, None]
    rows = [(n, "w " * rng.randint(0, 200), rng.choice(sources)) for n in range(400)]
    rows += [
        (None, None, "wordless"),
        (None, "w " * 200_000, "hot"),
        (3, "same id", None),
    ]
    df = create_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    allocations_df = allocate_copies(df, TRAINING_MIX)
    assert_meets_targets(allocations_df.collect(), rows)
    assert collect_sorted_rows(
        allocate_copies(df.repartition(7), TRAINING_MIX)
    ) == collect_sorted_rows(allocations_df)


def test_allocation_matches_reference_pareto_order_sampling(spark):
    rng = random.Random(2)
    sizes = {n: rng.randint(1, 300) for n in range(300)}
    df = create_documents_df(
        spark,
        [(n, "w " * size, "only") for n, size in sizes.items()],
        SOURCE_COLUMN_DDL,
    )
    hashes = collect_sorted_rows(df, "doc_id", F.xxhash64(document_key(), F.lit(0)))
    uniform = {
        n: 1 - ((hash_value % 2**64 >> 12) + 0.5) / 2**52 for n, hash_value in hashes
    }
    remaining_budget = 0.4 * sum(sizes.values())
    scale = remaining_budget / sum(size * size.bit_length() for size in sizes.values())

    def odds(probability):
        return probability / (1 - probability)

    expected_copies = {}
    for n in sorted(
        sizes, key=lambda n: odds(uniform[n]) / odds(scale * sizes[n].bit_length())
    ):
        expected_copies[n], remaining_budget = (
            1 + (sizes[n] / 2 <= remaining_budget),
            remaining_budget - sizes[n],
        )
    assert (
        dict(
            collect_sorted_rows(
                allocate_copies(df, MixConfig(round_robin_weights(1), volume=1.4)),
                "doc_id",
                "copies",
            )
        )
        == expected_copies
    )


def test_inclusion_probability_scales_with_importance_and_is_capped_at_one(spark):
    rows = [(n, "w " * (1, 2, 1, 2, 10)[n % 5], "only") for n in range(10_000)]
    config = MixConfig(
        round_robin_weights(1), volume=26 / 32, importance=lambda size: size
    )
    inclusion_rates_df = (
        allocate_copies(create_documents_df(spark, rows, SOURCE_COLUMN_DDL), config)
        .groupBy("size")
        .agg(F.avg("copies"))
    )
    assert dict(inclusion_rates_df.collect()) == {
        1: pytest.approx(0.3, abs=0.025),
        2: pytest.approx(0.6, abs=0.025),
        10: 1,
    }


def test_mix_upsamples_rows_and_preserves_extra_columns(spark):
    extra_columns = ["size", "odds", "plan", "copy_plan", "target"]
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (3, "c d e f", None),
        (4, "g h i j", "unlisted"),
    ]
    weights = weights_from_table(
        create_df(spark, "source string, weight double", [("x", 9.0), (None, 1.0)])
    )
    mixed_df = mix_documents(
        with_extra_columns(
            create_documents_df(spark, rows, SOURCE_COLUMN_DDL), "copy", *extra_columns
        ),
        MixConfig(weights, volume=1.0),
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copy")) == {
        (1, 1): 2,
        (1, 2): 2,
        (3, 1): 1,
    }
    assert_extra_columns_preserved(mixed_df, *extra_columns)
    assert mix_documents(
        create_documents_df(spark, [], SOURCE_COLUMN_DDL), TRAINING_MIX
    ).isEmpty()


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir, sample):
    assert_meets_targets(
        source_mix(spark, sample_dir).collect(),
        sample("documents", "doc_id", "text", "source"),
    )
