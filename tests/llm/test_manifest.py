import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetledger.llm.manifest import (
    ManifestConfig,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from fleetledger.llm.midstate_trees import ParentNode
from fleetledger.llm.queries import manifest_audit
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_extra_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def leaf_of(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_proof(nodes, index, fan_out):
    """Return the Merkle root of ``nodes`` and the concatenated sibling hashes on the path from ``index`` to the root."""
    siblings = ""
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        siblings += "".join(
            node
            for slot, node in enumerate(groups[index // fan_out])
            if slot != index % fan_out
        )
        nodes, index = [sha256("".join(group)) for group in groups], index // fan_out
    return nodes[0], siblings


def brute_force_audit(rows, transform=lambda row: row, fan_out=2):
    """Yield the expected audit result for each row by rebuilding the tree with only that row transformed."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    shards = [list(group) for _, group in groupby(sorted_rows, lambda row: row[2])]
    leaves = [list(map(leaf_of, shard)) for shard in shards]
    subroots = [
        build_merkle_proof(shard_leaves, 0, fan_out)[0] for shard_leaves in leaves
    ]
    for shard_index, (shard, shard_leaves) in enumerate(
        zip(shards, leaves, strict=True)
    ):
        root, upper_proof = build_merkle_proof(subroots, shard_index, fan_out)
        for index, row in enumerate(shard):
            new_subroot, lower_proof = build_merkle_proof(
                [
                    *shard_leaves[:index],
                    leaf_of(transform(row)),
                    *shard_leaves[index + 1 :],
                ],
                index,
                fan_out,
            )
            new_root, _ = build_merkle_proof(
                [*subroots[:shard_index], new_subroot, *subroots[shard_index + 1 :]],
                0,
                fan_out,
            )
            yield row[0], shard_leaves[index], subroots[shard_index], root, sha256(
                lower_proof + upper_proof
            ), new_root, new_root == root


def generate_corpus(**sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)] + [
        None,
        None,
        "",
        "～",
        "\U0001f4e6",
    ]
    return [
        (
            37 * n % 1009 - 20,
            f"s{n % 3}",
            lang,
            n,
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
        )
        for n, lang in enumerate(langs)
    ]


def retitled(row):
    return (row[0], "other", *row[2:]) if row[0] % 3 == 0 else row


@given(st.lists(st.binary(max_size=70), min_size=1, max_size=5), st.binary(max_size=70))
def test_parent_node_resumes_hashing_from_midstate(children, replacement):
    parent = ParentNode(list(children))
    for slot in range(len(children)):
        expected = hashlib.sha256(
            b"".join([*children[:slot], replacement, *children[slot + 1 :]])
        ).hexdigest()
        parent.children[slot] = None
        assert [parent.digest_with(slot, replacement).decode() for _ in range(2)] == [
            expected
        ] * 2


@pytest.mark.parametrize(("fan_out", "block_levels"), [(2, 2), (3, 1)])
def test_multi_block_trees_match_brute_force(spark, any_slicing, fan_out, block_levels):
    rows = generate_corpus(a=1, b=4, c=5, d=16, e=17, f=27)
    manifest = build_manifest(
        create_df(spark, SCHEMA, rows),
        ManifestConfig(fan_out=fan_out, block_levels=block_levels),
    )
    result = manifest.verify(create_df(spark, SCHEMA, map(retitled, rows)))
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256)
    root = compute_root_from_proof(F.col("leaf"), F.col("proof"))
    actual = collect_sorted_rows(
        result, "key", "leaf", "subroot", root, proof_digest, "folded_root", "verified"
    )
    assert_same_rows(actual, brute_force_audit(rows, retitled, fan_out))
    assert {row[3] for row in actual} == {manifest.root}


def test_audit_flags_only_changed_rows_in_sample_data(spark, sample):
    rows = sample("documents", "doc_id", "source", "lang", "n_chars", "text")
    actual = collect_sorted_rows(
        manifest_audit(
            create_df(spark, SCHEMA, rows),
            create_df(spark, SCHEMA, map(retitled, rows)),
        )
    )
    assert_same_rows(actual, brute_force_audit(rows, retitled))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, None, None, None)],
        [(None,) * 5] * 2
        + [
            (1, "s", "a", 1, text)
            for text in ("x", "x", "", None, "-", "é" * 2_000_000)
        ],
    ],
    ids=["no rows", "one row", "ties, repeats and a long text"],
)
def test_audit_handles_edge_case_inputs(spark, rows):
    df = with_extra_columns(
        create_df(spark, SCHEMA, rows),
        "tree",
        "key",
        "digest",
        "copy",
        "position",
        "size",
        "block",
    )
    assert_same_rows(
        collect_sorted_rows(manifest_audit(df, df)), brute_force_audit(rows)
    )


def test_detects_missing_and_added_rows(spark):
    rows = generate_corpus(a=3)
    added_row = (5000, "s", "a", 1, "new")
    manifest = build_manifest(create_df(spark, SCHEMA, rows))
    copy_df = create_df(spark, SCHEMA, [*rows[1:], added_row])
    assert collect_sorted_rows(
        manifest.verify(copy_df).where("NOT verified"), "key", "folded_root"
    ) == [(rows[0][0], None)]
    assert collect_sorted_rows(manifest.unlisted(copy_df)) == [added_row]
    assert collect_sorted_rows(
        manifest.proofs(), compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ) == [(manifest.root,)] * len(rows)


def test_each_copied_row_verifies_at_most_one_leaf(spark):
    def create_corpus_df(**texts_by_case):
        return create_df(
            spark,
            SCHEMA,
            [
                (n, "s", "a", 1, text)
                for n, texts in enumerate(texts_by_case.values())
                for text in texts
            ],
        )

    manifest = build_manifest(
        create_corpus_df(
            one_lost="xxx", one_changed="xx", other_lost="xy", one_gained="x"
        )
    )
    result = manifest.verify(
        create_corpus_df(
            one_lost="xx", one_changed="xz", other_lost="y", one_gained="xx"
        )
    )
    status = (
        F.when(F.col("verified"), "same")
        .when(F.isnull("folded_root"), "gone")
        .otherwise("changed")
    )
    assert collect_sorted_rows(
        result.groupBy("key").agg(F.sort_array(F.collect_list(status)))
    ) == [
        (0, ("gone", "same", "same")),
        (1, ("changed", "same")),
        (2, ("gone", "same")),
        (3, ("same",)),
    ]


@pytest.mark.parametrize("sizes", [{"a": 5, "b": 1}, None])
def test_saved_manifest_verifies_copy_without_original_data(spark, tmp_path, sizes):
    rows = generate_corpus(**sizes) if sizes else []
    config = ManifestConfig(fan_out=3, block_levels=1)
    build_manifest(create_df(spark, SCHEMA, rows), config).save(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    result = manifest.verify(create_df(spark, SCHEMA, map(retitled, rows)))
    expected = [(*row[:4], *row[5:]) for row in brute_force_audit(rows, retitled, 3)]
    assert manifest.layout == config
    assert_same_rows(
        collect_sorted_rows(
            result, "key", "leaf", "subroot", "root", "folded_root", "verified"
        ),
        expected,
    )


def test_diffs_releases_using_only_manifests(spark):
    def build_release_manifest(*rows):
        return build_manifest(
            create_df(
                spark, SCHEMA, [(key, "s", lang, 1, text) for key, lang, text in rows]
            )
        )

    common_rows = [
        (1, "same", "x"),
        (8, "same", "x"),
        (2, "a", "x"),
        (6, None, "repeated"),
    ]
    old_manifest = build_release_manifest(
        *common_rows,
        (3, "a", "gone"),
        (4, "a", "old"),
        (5, "a", "moves"),
        (None, "a", None),
    )
    new_manifest = build_release_manifest(
        *common_rows,
        (4, "a", "new"),
        (5, "b", "moves"),
        common_rows[-1],
        (7, "b", "x"),
        (8, "b", "x"),
        (None, "a", ""),
    )
    changed = [(key, "changed") for key in (None, 4, 5, 6, 8)]
    assert_same_rows(
        collect_sorted_rows(old_manifest.changes_to(new_manifest)),
        [*changed, (3, "removed"), (7, "added")],
    )
    assert old_manifest.changes_to(old_manifest).isEmpty()


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        ManifestConfig(fan_out=1)
