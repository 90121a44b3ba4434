"""Build a Merkle manifest of a dataset: one root hash, and an inclusion proof for every row.

Every row is a leaf. Each source's leaves, sorted by `doc_id`, form a tree whose root is that
source's subroot; the subroots, sorted by source, form the tree that gives the dataset root. Until
one node remains, each group of `fanout` consecutive nodes (the last may be smaller) is hashed into
a parent. Hashes are SHA-256, encoded and concatenated as lowercase hexadecimal strings.

Each tree is split into partitions that are whole subtrees, which are merged by a butterfly
exchange: in round r, partitions whose indices differ only in the r-th digit exchange their current
roots, and each computes the parent hash independently. Every partition ends up with the tree's
root and its own proof, so no top-down pass is needed. No group ever exceeds `fanout` rows.
"""

from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    transform,
)

from zenithal.functions.formulas import select_columns, derive_columns, struct_expr
from zenithal.llm.tasks import doc_id
from zenithal.operators.joins import LookupTable, skew_join
from zenithal.operators.ordering import number_rows
from zenithal.workspace import stage

# One step per level: the left and right siblings of the node on the path to the root.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """The fields hashed into each leaf, and the tree's fanout and partition size."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 3
    local_levels: int = 6
    """A partition holds `fanout ** local_levels` leaves in one row. Does not affect any hash."""

    def __post_init__(self):
        if self.fanout < 2 or self.local_levels < 1 or self.partition_leaves > 2**16:
            raise ValueError(
                "Need a fanout of at least 2, and 2 to 65,536 leaves per partition."
            )

    @property
    def partition_leaves(self) -> int:
        """The number of leaves in a full partition."""
        return self.fanout**self.local_levels

    def leaf(self) -> Column:
        """Hash a row's fields, each encoded as `<UTF-8 byte length>:<value>`, or `-` if null."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = (
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        )
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256
        )


DEFAULT_SHAPE = TreeShape()


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees. To save them, write `partitions` (about 100 bytes per document).

    Each row holds a partition's `doc_ids`, the `levels` of its subtree and that subtree's `upper`
    proof. The much larger per-document proofs are only materialized on read.
    """

    partitions: DataFrame
    shape: TreeShape = DEFAULT_SHAPE

    def root(self) -> str | None:
        """Return the root hash to publish, or None for an empty dataset."""
        return next((root for (root,) in self.partitions.select("root").take(1)), None)

    def entries(self) -> DataFrame:
        """Return one row per leaf.

        Columns are `doc_id`, `source`, `position` in the source, `leaf`, `subroot`, `root`, `proof`.
        """
        slots = self.partitions.selectExpr("*", "posexplode(doc_ids) AS (slot, doc_id)")
        with_positions = derive_columns(
            slots, position=f"part * {self.shape.partition_leaves} + slot"
        )
        return _with_proofs(
            with_positions,
            self.shape,
            "doc_id",
            "source",
            "position",
            "subroot",
            "root",
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs`, which may be any subset of the dataset, against the manifest.

        Returns `doc_id`; the entry's `subroot`, `root`, `leaf` and `proof`; the `folded_root`
        recomputed from the current row and that proof; and whether the roots match (`verified`).

        Rows are matched on id (null-safe), using the first entry with the same leaf hash or else
        the first with that id. Rows with an unknown id get nulls and fail verification.
        """
        size = self.shape.partition_leaves
        slots = self.partitions.selectExpr("*", "posexplode(doc_ids) AS (slot, doc_id)")
        leaf_locations = select_columns(
            slots, **_keys("levels[0][slot]"), place=f"first_leaf * {size} + slot"
        )
        hashed = docs.select(doc_id(), self.shape.leaf().alias("own_leaf"))
        keyed_docs = derive_columns(
            hashed, **_keys("own_leaf"), claim="monotonically_increasing_id()"
        )
        for name, join_keys in {
            "same_leaf": ["id_key", "leaf_key"],
            "same_id": ["id_key"],
        }.items():
            first_matches = leaf_locations.groupBy(*join_keys).agg(
                F.min("place").alias(name)
            )
            keyed_docs = skew_join(
                stage(keyed_docs), "claim", first_matches, join_keys, "left"
            )
        location = "coalesce(same_leaf, same_id)"
        location_exprs = {
            "first_leaf": f"{location} DIV {size}",
            "slot": f"int({location} % {size})",
        }
        located_docs = stage(
            select_columns(keyed_docs, "doc_id", "own_leaf", "claim", **location_exprs)
        )
        joined = skew_join(
            located_docs, "claim", self.partitions, ["first_leaf"], "left"
        )
        with_proofs = _with_proofs(
            joined, self.shape, "doc_id", "own_leaf", "subroot", "root"
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof("own_leaf", "proof")
        )
        return derive_columns(with_roots, verified="(folded_root = root) IS TRUE").drop(
            "own_leaf"
        )


def build_manifest(docs: DataFrame, shape: TreeShape = DEFAULT_SHAPE) -> Manifest:
    """Build a manifest of all rows. Texts are read once and fully hashed; only hashes are shuffled.

    Sources are sorted by UTF-8 bytes, nulls first. Within a source, null ids sort first and ties
    on id are broken by leaf hash. Duplicate rows each get their own leaf. A null field hashes
    differently from an empty one. Empty input produces an empty manifest.
    """
    # A non-null key with the same sort order as the source.
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    leaves = docs.select(tree_key, doc_id(), shape.leaf()).toDF(
        "tree", "member", "node"
    )
    subtrees, upper_proofs = _build_trees(leaves, shape)
    subroots = select_columns(
        upper_proofs.filter("part = 0"), member="tree", node="top", tree="''"
    )
    top_subtrees, top_upper_proofs = _build_trees(subroots, shape)
    sources = top_subtrees.join(top_upper_proofs, ["tree", "part"]).selectExpr(
        "levels", "upper", "top AS root", "posexplode(members) AS (slot, tree)"
    )
    source_proofs = LookupTable(
        _with_proofs(sources, shape, "tree", "root"), ["tree"], "1 + size(proof)"
    )
    partitions = select_columns(
        subtrees.join(source_proofs.join(upper_proofs, "part"), ["tree", "part"]),
        "part",
        "first_leaf",
        "levels",
        "root",
        source="IF(tree = '', NULL, substr(tree, 2))",
        doc_ids="members",
        subroot="top",
        upper="concat(upper, proof)",
    )
    return Manifest(stage(partitions), shape)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and its `PROOF_SCHEMA` proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat_ws("", step.before, node, step.after), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a `PROOF_SCHEMA` proof, ordered bottom-up and left to right."""
    siblings = flatten(transform(proof, lambda step: concat(step.before, step.after)))
    return sha2(array_join(siblings, ""), 256)


def _keys(leaf_expr: str) -> dict[str, str]:
    return {"id_key": "xxhash64(doc_id)", "leaf_key": f"xxhash64({leaf_expr})"}


def _build_trees(leaves: DataFrame, shape: TreeShape) -> tuple[DataFrame, DataFrame]:
    """Build a Merkle tree for each `tree` key from its `node` hashes, sorted by `member`.

    Returns each partition's (`part`) local subtree, and its merged root (`top`) and `upper` proof.
    """
    # Salt the sort key so that even a heavily duplicated row can be spread across tasks.
    salted = stage(derive_columns(leaves, salt="monotonically_increasing_id()"))
    numbered = number_rows(salted, ["tree", "member", "node", "salt"], "serial")
    tree_stats = numbered.groupBy("tree").agg(
        F.min("serial").alias("origin"), F.count("*").alias("n")
    )
    powers = takewhile(lambda power: power < 2**63, (shape.fanout**n for n in count()))
    height = (
        f"size(filter(array({', '.join(f'{p}L' for p in powers)}), power -> power < n))"
    )
    trees = LookupTable(
        select_columns(tree_stats, "tree", "origin", height=height), ["tree"]
    )

    partition_id = expr(f"(serial - origin) DIV {shape.partition_leaves} AS part")
    sorted_leaves = expr(
        "sort_array(collect_list(struct(serial, member, node))) AS leaves"
    )
    grouped = (
        trees.join(numbered, "serial")
        .groupBy("tree", "height", partition_id)
        .agg(sorted_leaves)
    )
    children = ", ".join(
        f"get(element_at(below, -1), at + {n})" for n in range(shape.fanout)
    )
    parents = f"""transform(sequence(0, size(element_at(below, -1)) - 1, {shape.fanout}),
                            at -> sha2(concat_ws('', {children}), 256))"""
    subtrees = select_columns(
        grouped,
        "tree",
        "part",
        first_leaf="leaves[0].serial",
        members="leaves.member",
        levels=f"""aggregate(array_repeat(0, least(height, {shape.local_levels})),
                             array(leaves.node), (below, _) -> array_append(below, {parents}))""",
    )
    subtrees = stage(subtrees)
    return subtrees, stage(_butterfly_merge(subtrees, trees.table, shape))


def _butterfly_merge(
    subtrees: DataFrame, trees: DataFrame, shape: TreeShape
) -> DataFrame:
    """Run the rounds each tree needs, and return each partition's root (`top`) and `upper` proof.

    Trees are padded with empty partitions to a power of the fanout. These add no hash, but relay
    the hashes of an incomplete last subtree to partitions that would otherwise have no peer in it.
    """
    trees = derive_columns(
        trees, n_rounds=f"greatest(0, height - {shape.local_levels})"
    )
    n_rounds = trees.agg(F.max("n_rounds")).first()[0] or 0
    padded = select_columns(trees, "tree", "n_rounds", part="0L")
    for round_idx in range(n_rounds):
        digits = (
            f"explode(sequence(0, IF(n_rounds > {round_idx}, {shape.fanout - 1}, 0)))"
        )
        padded = derive_columns(
            derive_columns(padded, digit=digits),
            part=f"part + digit * {shape.fanout**round_idx}L",
        )
    local_roots = select_columns(
        subtrees, "tree", "part", top="element_at(levels, -1)[0]", is_filled="true"
    )
    state = derive_columns(
        padded.join(local_roots, ["tree", "part"], "left"),
        upper=f"cast(array() AS {PROOF_SCHEMA})",
    )

    for round_idx in range(n_rounds):
        stride = f"{shape.fanout**round_idx}L"
        is_active = f"n_rounds > {round_idx}"
        group_key = expr(f"part - part DIV {stride} % {shape.fanout} * {stride}")
        window = Window.partitionBy("tree", group_key).orderBy("part")
        frames = {"before": (1 - shape.fanout, -1), "after": (1, shape.fanout - 1)}
        with_siblings = state.withColumns(
            {
                side: collect_list("top").over(window.rowsBetween(*bounds))
                for side, bounds in frames.items()
            }
        )
        parent = "sha2(nullif(concat_ws('', before, top, after), ''), 256)"
        state = derive_columns(
            with_siblings,
            top=f"IF({is_active}, {parent}, top)",
            upper=f"IF({is_active}, array_append(upper, struct(before, after)), upper)",
        )
    return state.filter("is_filled").select("tree", "part", "top", "upper")


def _with_proofs(slots: DataFrame, shape: TreeShape, *columns: str) -> DataFrame:
    """Select `columns` plus the `leaf` and `proof` for each row's `slot` in its partition."""
    steps = []
    for level in range(shape.local_levels):
        nodes = f"get(levels, {level})"
        node_index = f"int(slot DIV {shape.fanout**level})"
        n_before = f"{node_index} % {shape.fanout}"
        before = f"slice({nodes}, {node_index} + 1 - {n_before}, {n_before})"
        after = f"slice({nodes}, {node_index} + 2, {shape.fanout - 1} - {n_before})"
        steps.append(struct_expr(before=before, after=after))
    proof = (
        f"concat(slice(array({', '.join(steps)}), 1, array_size(levels) - 1), upper)"
    )
    # The `inline` generator keeps this in codegen, which reads a partition's levels in place. If
    # collapsed into a projection with a caller's lambdas, it would copy the levels for every leaf.
    return slots.selectExpr(
        f"inline(array({struct_expr(*columns, leaf='levels[0][slot]', proof=proof)}))"
    )
