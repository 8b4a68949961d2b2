"""Merkle manifest of a corpus: one root digest that commits to every document, and a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the roots of those trees (the subroots). A
change to one source therefore leaves the other subroots unchanged.

Proofs are built by pointer jumping. Every node holds an ancestor pointer and the siblings on the path to it. A
self-join appends the ancestor's path and adopts its pointer, which doubles the distance, so the number of joins is
logarithmic in the tree height. Leaves with the same parent share its path, and add their own siblings in a final join.

Digests are lowercase hex SHA-256, and a parent's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.running import with_running_total
from topicloom.operators.skew import salted_join
from topicloom.session import checkpoint_and_clean_shuffles

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGITS = 64
_PROOF_STEP_SQL = f"""array(struct(
    left(children, {_DIGITS} * slot) AS before, substring(children, {_DIGITS} * (slot + 1) + 1) AS after))"""


@dataclass(frozen=True)
class Manifest:
    """The ``nodes`` of all trees, and the ``fields`` hashed into each leaf. Save ``nodes`` to verify documents later.

    Each row has a ``node`` address, a ``digest``, a ``parent`` and its ``slot`` in that parent. Leaves also have a
    ``doc_id``, internal nodes have their child digests in ``children``, and each source's root has its digest in
    ``subroot``.
    """

    nodes: DataFrame
    fields: Sequence[str] = FIELDS

    @cached_property
    def root(self) -> str | None:
        """The root digest to publish, or ``None`` for an empty corpus."""
        return self.nodes.filter("parent IS NULL").selectExpr("max(digest)").first()[0]

    def proofs(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` (see ``root_from_proof``)."""
        return self._with_proofs(self._leaves().select("doc_id", "place.*"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning its leaf's ``proofs`` columns, ``folded_root`` and ``verified``.

        A row is matched to the first leaf with the same content, falling back to the first with the same id
        (null-safe). Unmatched rows have no proof and fail verification. Duplicate rows are preserved, and other
        columns are ignored.
        """
        hashed = checkpoint_and_clean_shuffles(
            docs.select(
                F.expr("bigint(doc_id) AS doc_id"),
                leaf_digest(self.fields).alias("own"),
            )
        )
        hashed = hashed.withColumns(
            {"id": F.struct("doc_id"), "task": F.spark_partition_id()}
        )
        leaves = self._leaves().selectExpr(
            "place.leaf AS own", "struct(doc_id) AS id", "place"
        )
        matched = hashed
        for join_key in ("own", "id"):
            first_leaves = leaves.groupBy(join_key).agg(
                F.min("place").alias(f"by_{join_key}")
            )
            matched = salted_join(
                matched, first_leaves, join_key, "left", ["task"], hot=hashed
            )
        matched = matched.withColumn("place", F.coalesce("by_own", "by_id")).select(
            "doc_id", "own", "place.*"
        )
        recomputed = self._with_proofs(
            checkpoint_and_clean_shuffles(matched)
        ).withColumn("folded_root", root_from_proof("own", "proof"))
        return recomputed.withColumn(
            "verified", F.expr("(folded_root = root) IS TRUE")
        ).drop("own")

    def _leaves(self) -> DataFrame:
        position_sql = "struct(node, digest AS leaf, subroot, parent, slot) AS place"
        return self.nodes.filter("children IS NULL").selectExpr("doc_id", position_sql)

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        parents = self._paths().selectExpr(
            "node AS parent", "children", "path", "subroot AS subroot_above"
        )
        leaves_with_paths = salted_join(
            leaves.withColumn("task", F.spark_partition_id()),
            parents,
            "parent",
            "left",
            ["task"],
        )
        # A leaf without a parent is the root itself.
        proof_sql = f"CASE WHEN parent IS NOT NULL THEN concat({_PROOF_STEP_SQL}, path) WHEN leaf IS NOT NULL THEN array() END"
        return leaves_with_paths.select(
            *(
                name
                for name in leaves.columns
                if name not in ("node", "subroot", "parent", "slot")
            ),
            F.coalesce("subroot", "subroot_above").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            F.expr(proof_sql).alias("proof"),
        )

    def _paths(self) -> DataFrame:
        """Return each internal ``node`` with its ``children``, its ``path`` to the root and that path's ``subroot``."""
        internal_nodes = self.nodes.filter("children IS NOT NULL")
        parents = internal_nodes.selectExpr("node AS parent", "children")
        initial_path_sql = f"if(parent IS NULL, array(), {_PROOF_STEP_SQL}) AS path"
        nodes_with_parents = internal_nodes.drop("children").join(
            parents, "parent", "left"
        )
        paths = checkpoint_and_clean_shuffles(
            nodes_with_parents.selectExpr(
                "node", "parent AS ancestor", initial_path_sql, "subroot"
            )
        )
        while not (incomplete_paths := paths.filter("ancestor IS NOT NULL")).isEmpty():
            ancestor_paths = paths.selectExpr(
                "node AS ancestor", "struct(ancestor, path, subroot) AS next"
            )
            extended_paths = salted_join(
                incomplete_paths, ancestor_paths, "ancestor", "inner", ["node"]
            ).selectExpr(
                "node",
                "next.ancestor",
                "concat(path, next.path) AS path",
                "ifnull(subroot, next.subroot) AS subroot",
            )
            paths = checkpoint_and_clean_shuffles(
                extended_paths.union(paths.filter("ancestor IS NULL"))
            )
        return paths.join(internal_nodes.select("node", "children"), "node")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> Manifest:
    """Build a manifest with one leaf per row, hashing every ``fan_out`` consecutive nodes into a parent up to the root.

    Each source's leaves are sorted by ``doc_id``, then digest, and subroots by ``source`` as UTF-8 bytes, both with
    nulls first. The last group of a level may be smaller, and a source's only leaf is its own subroot. Duplicate rows
    give duplicate leaves, texts are hashed in full, columns not in ``fields`` are ignored, and empty input gives no
    nodes.
    """
    if fan_out < 2:
        raise ValueError("A parent needs room for at least two children.")
    hashed = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        F.expr("string(source) AS source"),
        leaf_digest(fields),
    )
    ranked = with_running_total(
        checkpoint_and_clean_shuffles(hashed),
        "1",
        ["doc_id", "digest"],
        within=["source"],
    )
    address_sql = f"{_node_address_sql(False, 0, 'before')} AS node"
    leaves = ranked.selectExpr(
        "*", address_sql, "string(NULL) AS children", "string(NULL) AS subroot"
    )
    source_levels, subroots = _build_merkle_trees(leaves, False, fan_out)
    ranked = with_running_total(subroots.drop("before", "total"), "1", ["source"])
    top_leaves = ranked.withColumns(
        {"subroot": F.col("digest"), "source": F.expr("string(NULL)")}
    )
    top_levels, root = _build_merkle_trees(top_leaves, True, fan_out)
    nodes = reduce(
        DataFrame.unionByName,
        [*source_levels, *top_levels, _with_parent(root, True, 0, fan_out)],
    )
    return Manifest(
        nodes.select(
            "node", "digest", "parent", "slot", "doc_id", "children", "subroot"
        ),
        fields,
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or as ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    ).alias("digest")


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf. Each proof step has the sibling digests ``before`` and ``after`` the node."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def sibling_digests(proof: Column | str) -> Column:
    """Concatenate all digests of a proof into one string, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def _build_merkle_trees(
    nodes: DataFrame, is_top: bool, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build a tree per ``source`` from nodes at index ``before`` of ``total``, and return the levels and the roots."""
    levels, roots = [], []
    for level in count(1):
        nodes = checkpoint_and_clean_shuffles(nodes)
        roots.append(nodes.filter("total = 1"))
        child_nodes = _with_parent(nodes.filter("total > 1"), is_top, level, fan_out)
        if child_nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(child_nodes)
        child_digests = F.expr(
            "array_join(sort_array(collect_list(struct(slot, digest))).digest, '') AS children"
        )
        nodes = (
            child_nodes.groupBy("parent", "total")
            .agg(child_digests)
            .selectExpr(
                "parent AS node",
                "parent.source",
                "parent.index AS before",
                f"(total + {fan_out - 1}) DIV {fan_out} AS total",
                "sha2(children, 256) AS digest",
                "children",
                "bigint(NULL) AS doc_id",
                "string(NULL) AS subroot",
            )
        )


def _with_parent(nodes: DataFrame, is_top: bool, level: int, fan_out: int) -> DataFrame:
    parent_exprs = {
        "parent": _node_address_sql(is_top, level, f"before DIV {fan_out}"),
        "slot": f"int(before % {fan_out})",
    }
    return nodes.withColumns(
        {
            name: F.expr(f"if(total > 1, {expr}, NULL)")
            for name, expr in parent_exprs.items()
        }
    )


def _node_address_sql(is_top: bool, level: int, index_sql: str) -> str:
    return f"struct({is_top} AS is_top, source, {level} AS level, {index_sql} AS index)"
