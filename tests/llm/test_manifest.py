"""Tests for manifests and inclusion proofs against in-memory reference Merkle trees."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from stakeline.llm.manifest import (
    ManifestLayout,
    _find_differing_leaves,
    build_manifest,
    compare_manifests,
    extract_proofs,
    compute_root_from_proof,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm.made_up import EDGE_CASE_ROWS, to_sorted_tuples, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Cover a single-leaf tree and sizes around complete-subtree boundaries. The last two keys would
# sort in the opposite order in UTF-16.
GROUP_SIZES = {
    None: 3,
    "": 1,
    "-": 2,
    "de": 16,
    "en": 17,
    "fr": 65,
    "\uff21": 4,
    "\U0001f600": 5,
}
ROWS = [
    (1000 - 7 * row_idx - 500 * group_idx, "web", lang, row_idx, f"text {row_idx}")
    for group_idx, (lang, size) in enumerate(GROUP_SIZES.items())
    for row_idx in range(size)
]


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            sibling_idx = (leaf_idx >> height) ^ 1
            proof.append(
                (
                    nodes[sibling_idx] if sibling_idx < len(nodes) else None,
                    sibling_idx % 2 == 0,
                )
            )
        nodes, height = [
            sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], proofs


def reference_manifest(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    trees = [build_merkle_tree([leaf(row) for row in group]) for group in sorted_groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return root, [
        (row[0], leaf(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def table(spark, rows):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    return docs_df.withColumns(
        {name: lit(name) for name in ("tree", "digest", "leaf", "proof")}
    )


def collect_proofs(proofs_df):
    return to_sorted_tuples(
        (*row[:3], [tuple(step) for step in row.proof]) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(table(spark, ROWS), ManifestLayout(stride=2))


def test_root_and_proofs_match_reference(manifest):
    root, expected = reference_manifest(ROWS)
    assert manifest.root == root
    assert collect_proofs(extract_proofs(manifest)) == to_sorted_tuples(expected)


def test_only_every_second_level_is_stored(manifest):
    assert [level.filter("tree = '=fr'").count() for level in manifest.trees] == [
        65,
        17,
        5,
        2,
        1,
    ]
    assert [level.count() for level in manifest.crown] == [8, 2, 1]


def test_stored_manifest_proves_selected_rows_without_documents(
    spark, manifest, tmp_path
):
    write_manifest(manifest, str(tmp_path))
    stored = read_manifest(spark, str(tmp_path))
    assert stored[:2] == manifest[:2]
    ids = [ROWS[0][0], ROWS[70][0], ROWS[70][0], 123_456, None]
    proofs_df = extract_proofs(
        stored, spark.createDataFrame([(i,) for i in ids], "doc_id long")
    )
    assert to_sorted_tuples(
        proofs_df.select("doc_id", compute_root_from_proof("leaf", "proof"))
    ) == to_sorted_tuples((doc_id, manifest.root) for doc_id in ids[:2])


def test_only_modified_rows_fail_verification(spark, manifest):
    rows = [list(row) for row in ROWS]
    changes = [(1, None), (2, "en"), (3, 99), (4, ""), (4, "text 4 "), (0, 123_456)]
    for row, (field, value) in zip(rows, changes):
        row[field] = value
    results = {
        row.doc_id: row
        for row in verify_documents(table(spark, rows), manifest).collect()
    }
    assert [results[row[0]].verified for row in rows] == [False] * 6 + [True] * (
        len(rows) - 6
    )
    assert [results[row[0]].leaf for row in ROWS[:5]] == [leaf(row) for row in ROWS[:5]]
    assert all(len(results[row[0]].folded_root) == 64 for row in ROWS[:5])
    assert results[123_456][1:] == (None, None, None, None, False)


def test_manifest_diff_reports_added_removed_and_altered_rows(spark, manifest):
    edited = (*ROWS[45][:4], None)
    moved = (ROWS[4][0], "web", "de", *ROWS[4][3:])
    new_rows = [edited, moved, ROWS[0], (5000, "web", "en", 1, ""), *[(None,) * 5] * 2]
    rows = [
        row for row_idx, row in enumerate(ROWS) if row_idx not in (3, 4, 30, 45)
    ] + new_rows
    new_manifest = build_manifest(table(spark, rows), manifest.layout)

    removed, added = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((ROWS, rows), (rows, ROWS))
    )
    changes = {i: "added" if i not in removed else "altered" for i in added}
    assert to_sorted_tuples(
        compare_manifests(manifest, new_manifest)
    ) == to_sorted_tuples(
        (i, changes.get(i, "removed"), removed[i], added[i]) for i in removed | added
    )
    assert (
        _find_differing_leaves(new_manifest, manifest).filter("tree = '=fr'").count()
        == 4
    )
    assert compare_manifests(manifest, manifest).collect() == []
    with pytest.raises(ValueError, match="layout"):
        compare_manifests(manifest, new_manifest._replace(layout=ManifestLayout()))


def test_every_edge_case_row_becomes_a_leaf(spark):
    texts = [
        *EDGE_CASE_ROWS,
        (9004, "another text under that id"),
        (None, None),
        *[(5, "copy")] * 300,
    ]
    rows = [(doc_id, None, None, None, text) for doc_id, text in texts]
    manifest, (root, expected) = build_manifest(table(spark, rows)), reference_manifest(
        rows
    )
    assert manifest.root == root
    assert collect_proofs(extract_proofs(manifest)) == to_sorted_tuples(expected)
    result_df = verify_documents(table(spark, rows), manifest).select(
        "doc_id", "verified"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, True) for doc_id, _ in texts
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_df = table(spark, ROWS[:1])
    empty_df = table(spark, [])
    digest = leaf(ROWS[0])
    manifest = build_manifest(single_row_df)
    assert verify_documents(single_row_df, manifest).first()[1:] == (
        digest,
        digest,
        [],
        digest,
        True,
    )
    assert verify_documents(empty_df, manifest).collect() == []

    empty_manifest = build_manifest(empty_df)
    assert (
        empty_manifest.root is None and extract_proofs(empty_manifest).collect() == []
    )
    assert verify_documents(single_row_df, empty_manifest).first().verified is False
    assert to_sorted_tuples(compare_manifests(manifest, empty_manifest)) == [
        (ROWS[0][0], "removed", 1, 0)
    ]
