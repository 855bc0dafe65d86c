"""Merkle manifests for datasets, with inclusion proofs for individual rows.

The rows of each group, sorted by id, form the leaves of a binary tree. The group roots form the
leaves of a top-level tree (``crown``), whose root commits to the whole dataset. Each node is the
SHA-256 of its two children, or of its only child. All digests are lower-case hex strings.

Only every ``stride``-th level is stored. Intermediate nodes belong to aligned, fixed-size subtrees,
which are rebuilt on demand from the stored level below to supply the sibling hashes for a proof.
Texts are hashed during the scan and never shuffled, and no task holds more than one subtree at once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stakeline.operators.joins import lookup_join, stack
from stakeline.operators.ranking import rank_in_slices
from stakeline.sources.files import Folder
from stakeline.sources.scratch import materialize

# One struct per proof step. The sibling is null when a node is its parent's only child.
PROOF_TYPE = "array<struct<sibling: string, on_left: boolean>>"
SUBTREE_KEY = ["tree", "parent"]
HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest settings: the ``fields`` hashed into each leaf, the grouping column and the stride.

    Every ``stride``-th level is stored, which adds about one internal node per 2 ** stride leaves.
    Building a proof costs about 2 ** stride hashes per stored level.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    stride: int = 8

    def __post_init__(self) -> None:
        if not self.fields or not 1 <= self.stride <= 16:
            raise ValueError("a leaf needs a field, and stride must be from 1 to 16")


class Manifest(NamedTuple):
    """The ``root`` hash and stored levels of the per-group ``trees`` and the top-level ``crown``.

    Levels are listed from the leaves up. Each node has a ``tree`` key, a ``digest``, and a
    ``position`` among the ``width`` nodes on that level of its tree.
    """

    layout: ManifestLayout
    root: str | None
    trees: list[DataFrame]
    crown: list[DataFrame]


def build_manifest(docs: DataFrame, layout: ManifestLayout | None = None) -> Manifest:
    """Build a manifest for ``docs``, which needs an integer ``doc_id`` and the layout's columns.

    Every row is a leaf, so duplicate rows change the root. Each field is encoded as its byte
    length, a colon and its full value, or as a dash if null, so nulls and empty strings hash
    differently. Null is a separate group and sorts first, as do null ids within a group. Rows with
    the same id are sorted by digest. Other columns are ignored, and an empty input has no root.
    """
    layout = layout or ManifestLayout()
    group_key = docs[layout.group_by].cast("string")
    tree_key = coalesce(concat(lit("="), group_key), lit("")).alias("tree")
    leaves = docs.select(
        tree_key, col("doc_id").cast("long"), _leaf_hash(layout).alias("digest")
    )
    # A unique tiebreaker lets even identical rows be spread across tasks.
    leaves = materialize(
        leaves.withColumn("serial", monotonically_increasing_id()), "leaf_digests"
    )
    trees = _build_tree_levels(
        _assign_leaf_positions(leaves, ["doc_id", "digest", "serial"]).drop("serial"),
        layout.stride,
    )

    subroots = stack(*trees).filter(col("width") == 1)
    subroots = subroots.select(
        col("tree").alias("subtree"), lit("").alias("tree"), "digest"
    )
    top_tree = _build_tree_levels(
        _assign_leaf_positions(subroots, ["subtree"]), layout.stride
    )
    root_row = top_tree[-1].first()
    return Manifest(layout, root_row and root_row.digest, trees, top_tree)


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write the manifest to a new directory. The header is written last, as a commit marker."""
    header = {"layout": asdict(manifest.layout), "root": manifest.root}
    for tier, levels in (("trees", manifest.trees), ("crown", manifest.crown)):
        header[tier] = [
            f"{tier}/level_{n * manifest.layout.stride}" for n in range(len(levels))
        ]
        for name, nodes in zip(header[tier], levels):
            nodes.write.parquet(f"{path}/{name}")
    folder = Folder(manifest.trees[0].sparkSession, path)
    folder.create_text(HEADER_FILE, json.dumps(header, indent=1))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :func:`write_manifest`."""
    header = json.loads(Folder(spark, path).read_text(HEADER_FILE))
    layout = ManifestLayout(
        **{**header["layout"], "fields": tuple(header["layout"]["fields"])}
    )
    trees, top_tree = (
        [spark.read.parquet(f"{path}/{name}") for name in header[tier]]
        for tier in ("trees", "crown")
    )
    return Manifest(layout, header["root"], trees, top_tree)


def extract_proofs(
    manifest: Manifest, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for all leaves or ``requested_ids``.

    A proof has one step per level, from the leaf through its group's subroot to the root. Only the
    manifest is needed, not the documents. Null or unknown requested ids produce no rows.
    """
    leaves = manifest.trees[0].withColumnRenamed("digest", "leaf")
    if requested_ids is not None:
        ids = requested_ids.select(col("doc_id").cast("long")).distinct()
        leaves = materialize(
            lookup_join(leaves, ids, "doc_id", "left_semi"), "wanted_leaves"
        )
    return _build_proofs(leaves, manifest).select("doc_id", "leaf", "subroot", "proof")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and its proof. Return null if the proof is null."""

    def parent_hash(node: Column, step: Column) -> Column:
        children = when(step.on_left, concat(step.sibling, node))
        return sha2(children.otherwise(concat_ws("", node, step.sibling)), 256)

    return aggregate(proof, leaf, parent_hash)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of ``docs`` independently against the manifest.

    Returns the columns of :func:`extract_proofs`, plus ``folded_root``, the root recomputed from
    the row's current values and its proof, and ``verified``, whether that matches the manifest root.
    Each row uses the proof of the first leaf with the same digest, falling back to the first with
    the same id. Unmatched rows have null proof columns and fail verification. Every row gets a
    result, including duplicates and rows with a null id.
    Other columns are ignored, and an empty input returns an empty result.
    """
    leaves = manifest.trees[0]
    first_leaf = F.min(struct("tree", "position", col("digest").alias("leaf")))
    by_digest = leaves.groupBy("digest").agg(first_leaf.alias("equal"))
    by_id = leaves.groupBy("doc_id").agg(first_leaf.alias("namesake"))
    doc_digests = docs.select(
        col("doc_id").cast("long"), _leaf_hash(manifest.layout).alias("digest")
    )
    with_positions = (
        lookup_join(
            lookup_join(doc_digests, by_digest, "digest"),
            by_id,
            "doc_id",
            scatter_by="digest",
        )
        .withColumn("place", coalesce("equal", "namesake"))
        .select("doc_id", "digest", "place.*")
    )
    expected_root = lit(manifest.root).cast("string")
    return (
        _build_proofs(materialize(with_positions, "claims"), manifest)
        .withColumn("folded_root", compute_root_from_proof("digest", "proof"))
        .select("doc_id", "leaf", "subroot", "proof", "folded_root")
        .withColumn(
            "verified", (col("folded_root") == expected_root) & isnotnull("folded_root")
        )
    )


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two versions, using only their manifests.

    Unlike row verification, this also detects deleted rows. ``rows_removed`` and ``rows_added``
    include duplicates, and ``change`` is 'removed', 'added' or, if both apply, 'altered'.
    Rows with a null id are reported together. Either manifest may be empty.

    Subtrees with the same position and digest in both versions are skipped. That is nearly all of
    them after updates and appends, but an insert or delete within a group shifts all later leaves.
    """
    if old.layout != new.layout:
        raise ValueError("only manifests of one layout can be compared")
    delta = col("gain")
    leaves = stack(
        _find_differing_leaves(old, new).withColumn("gain", lit(-1)),
        _find_differing_leaves(new, old).withColumn("gain", lit(1)),
    )
    net_changes = (
        leaves.groupBy("doc_id", "digest")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
    )
    removed, added = (F.sum(greatest(count, lit(0))) for count in (-delta, delta))
    change_type = (
        when(added == 0, "removed").when(removed == 0, "added").otherwise("altered")
    )
    return net_changes.groupBy("doc_id").agg(
        change_type.alias("change"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
    )


def _find_differing_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
    """Return the leaves of ``manifest``, skipping stored subtrees that also appear in ``other``."""
    leaves = manifest.trees[0]
    if min(len(manifest.trees), len(other.trees)) == 1:
        return leaves
    changed_nodes = manifest.trees[1].join(
        other.trees[1], ["tree", "position", "digest"], "left_anti"
    )
    subtrees = materialize(
        changed_nodes.select("tree", "position").toDF(*SUBTREE_KEY), "changed_subtrees"
    )
    subtree_leaves = lookup_join(
        _with_parent(leaves, manifest.layout.stride), subtrees, SUBTREE_KEY, "left_semi"
    )
    return stack(subtree_leaves, leaves.filter(col("width") == 1))


def _leaf_hash(layout: ManifestLayout) -> Column:
    values = [col(name).cast("string") for name in layout.fields]
    length_prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def _assign_leaf_positions(leaves: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    weighted = leaves.withColumn("one", lit(1))
    return (
        rank_in_slices(
            weighted, ["tree"], [asc_nulls_first(name) for name in sort_cols], "one"
        )
        .withColumns({"position": col("rank") - 1, "width": col("group_total")})
        .drop("one", "rank", "group_total")
    )


def _build_tree_levels(leaves: DataFrame, stride: int) -> list[DataFrame]:
    """Materialize the leaves and every ``stride``-th level above, up to each tree's root."""
    levels = [materialize(leaves, "merkle_level")]
    while not (non_root_nodes := levels[-1].filter(col("width") > 1)).isEmpty():
        subtree_roots = _rebuild_subtrees(
            _with_parent(non_root_nodes, stride), stride
        ).select(
            "tree",
            col("parent").alias("position"),
            (shiftright(col("width") - 1, stride) + 1).alias("width"),
            element_at("layers", -1)[0].alias("digest"),
        )
        levels.append(materialize(subtree_roots, "merkle_level"))
    return levels


def _with_parent(nodes: DataFrame, stride: int) -> DataFrame:
    """Add the position of each node's ancestor on the next stored level."""
    return nodes.withColumn("parent", shiftright("position", stride))


def _rebuild_subtrees(nodes: DataFrame, stride: int) -> DataFrame:
    """Recompute the ``layers`` of each aligned subtree, from its stored nodes up to its root."""

    def add_layer(layers: Column, _: Column) -> Column:
        children = element_at(layers, -1)
        left_indices = sequence(lit(0), size(children) - 1, lit(2))
        parents = transform(
            left_indices,
            lambda i: sha2(concat_ws("", F.slice(children, i + 1, 2)), 256),
        )
        return array_append(layers, parents)

    levels_to_root = when(col("width") > 1, length(F.bin(col("width") - 1))).otherwise(
        0
    )
    steps = array_repeat(lit(0), least(levels_to_root, lit(stride)))
    stored_digests = sort_array(collect_list(struct("position", "digest"))).getField(
        "digest"
    )
    layers = aggregate(steps, array("stored").cast("array<array<string>>"), add_layer)
    subtrees = nodes.groupBy(*SUBTREE_KEY, "width").agg(stored_digests.alias("stored"))
    return subtrees.select(*SUBTREE_KEY, "width", layers.alias("layers"))


def _build_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    stride = manifest.layout.stride
    root_proof = manifest.crown[-1].select(
        "tree", array().cast(PROOF_TYPE).alias("proof")
    )
    subroots = _with_proofs(manifest.crown[0], manifest.crown[:-1], root_proof, stride)
    subroots = subroots.select("subtree", "digest", "proof").toDF(
        "tree", "subroot", "proof"
    )
    return _with_proofs(leaves, manifest.trees[:-1], subroots, stride)


def _with_proofs(
    targets: DataFrame, levels: Sequence[DataFrame], roots: DataFrame, stride: int
) -> DataFrame:
    """Add a ``proof`` and the columns of ``roots`` to ``targets``, which are nodes of ``levels[0]``.

    All nodes in a subtree share the proof steps above it, so those steps are computed and shuffled
    once per subtree. Full proofs are only assembled in the final step.
    """
    if not levels:
        return lookup_join(targets, roots, "tree")
    targets = _with_parent(targets, stride)
    subtree_keys = targets.select(SUBTREE_KEY).distinct()
    parent_proofs = _with_proofs(
        subtree_keys.toDF("tree", "position"), levels[1:], roots, stride
    )
    nodes = _with_parent(levels[0], stride).join(subtree_keys, SUBTREE_KEY, "left_semi")
    subtrees = parent_proofs.withColumnRenamed("position", "parent").join(
        _rebuild_subtrees(nodes, stride).drop("width"), SUBTREE_KEY, "left"
    )

    def proof_step(height: int) -> Column:
        index = shiftright(col("position") % 2**stride, height).cast("int")
        sibling = get(get("layers", height), index.bitwiseXOR(1))
        return struct(sibling.alias("sibling"), (index % 2 == 1).alias("on_left"))

    n_steps = coalesce(array_size("layers") - 1, lit(0))
    steps = F.slice(array([proof_step(height) for height in range(stride)]), 1, n_steps)
    proofs = lookup_join(targets, subtrees, SUBTREE_KEY).withColumn(
        "proof", concat(steps, "proof")
    )
    return proofs.drop("parent", "layers")
