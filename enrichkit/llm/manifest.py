"""A hash tree over the rows of a dataset, to prove which rows it holds.

Every row is a leaf.  The leaves of a group (a source, say) form a tree in which up to
sixteen nodes share a parent, and the groups' roots form another one, whose root names
the whole dataset.  A node's digest is the SHA-256 of its children's.

A parent keeps a copy of its hash state before each child.  When a child is replaced, the
parent's new digest comes from that state, the replacement and the children to the right;
those to the left are not hashed again.

Trees are built and walked in blocks of a few levels, so that a task holds some thousand
nodes however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StringType, StructField, StructType

from enrichkit.llm.texts import column, without
from enrichkit.operators.lookups import lookup
from enrichkit.operators.ordinals import in_order
from enrichkit.session import saved

CHILDREN = 16
BLOCK_LEVELS = 3  # levels of a tree that one task builds at a time
DIGEST = 64  # characters of a digest as text


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values as hex text; a null reads differently from every value."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in (value.cast("string") for value in values))), 256)


class Slot(NamedTuple):
    """A child's place in its parent: the hash state before it and the digests around it."""

    state: hashlib._Hash
    before: bytes
    after: bytes

    def fold(self, digest: bytes) -> bytes:
        """The parent's digest with this child replaced."""
        state = self.state.copy()
        state.update(digest + self.after)
        return state.hexdigest().encode()


def slots_of(children: Sequence[bytes]) -> tuple[list[Slot], bytes]:
    """The slot of each child, and the parent's digest."""
    state, whole, slots = hashlib.sha256(), b"".join(children), []
    for at in range(0, len(whole), DIGEST):
        slots.append(Slot(state.copy(), whole[:at], whole[at + DIGEST:]))
        state.update(whole[at:at + DIGEST])
    return slots, state.hexdigest().encode()


def build_block(nodes: Sequence[bytes], tree_nodes: int, most_levels: int = BLOCK_LEVELS) -> tuple[list[list[Slot]], bytes]:
    """The slots of a block, level by level, and its top; its tree has ``tree_nodes`` at this height."""
    levels = []
    while tree_nodes > 1 and len(levels) < most_levels:
        families = [slots_of(nodes[at:at + CHILDREN]) for at in range(0, len(nodes), CHILDREN)]
        levels.append([slot for slots, _ in families for slot in slots])
        nodes, tree_nodes = [digest for _, digest in families], -(-tree_nodes // CHILDREN)
    (top,) = nodes
    return levels, top


def way_up(levels: Sequence[Sequence[Slot]], k: int) -> list[Slot]:
    """The slots from node ``k`` of a block to its top."""
    return [slots[k // CHILDREN ** height] for height, slots in enumerate(levels)]


def block_nodes(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    """A block's rows in order, their digests, and how many nodes their tree has at this height."""
    table = table.sort_by("_place")
    return table, [node.encode() for node in table["_node"].to_pylist()], table["_nodes"][0].as_py()


def in_blocks(nodes: DataFrame, most_levels: int) -> DataFrame:
    return nodes.withColumn("_block", F.expr(f"_place div {CHILDREN ** most_levels}"))


_NODE = "_tree long, _place long, _nodes long, _node string"


def grow(nodes: DataFrame, most_levels: int) -> list[DataFrame]:
    """Tables of nodes (tree, place, number of nodes, digest), each made of the tops of the
    blocks before it, up to the trees' roots."""
    def top(table: pa.Table) -> pa.Table:
        _, digests, tree_nodes = block_nodes(table)
        _, digest = build_block(digests, tree_nodes, most_levels)
        return pa.table({"_tree": table["_tree"][:1], "_place": table["_block"][:1],
                         "_nodes": [-(-tree_nodes // block_size)],
                         "_node": [digest.decode()]})

    block_size, rounds = CHILDREN ** most_levels, [nodes]
    most = nodes.agg(F.max("_nodes")).first()[0] or 0
    while most:
        below = in_blocks(rounds[-1].select("_tree", "_place", "_nodes", "_node"), most_levels)
        rounds.append(saved(below.groupBy("_tree", "_block").applyInArrow(top, _NODE), "tree-tops"))
        most = -(-most // block_size) if most > block_size else 0
    return rounds


_WAY = "_tree long, _place long, _before array<binary>, _after array<binary>, subroot string"


def descend(nodes: DataFrame, above: DataFrame, most_levels: int) -> DataFrame:
    """The way up from every node; ``above`` holds that of every block's top."""
    def ways(table: pa.Table, top: pa.Table) -> pa.Table:
        table, digests, tree_nodes = block_nodes(table)
        levels, _ = build_block(digests, tree_nodes, most_levels)
        slots = [way_up(levels, k) for k in range(len(digests))]
        before, after = top["_before"][0].as_py(), top["_after"][0].as_py()
        return pa.table({
            "_tree": table["_tree"], "_place": table["_place"],
            "_before": pa.array([[slot.before for slot in way] + before for way in slots], pa.list_(pa.binary())),
            "_after": pa.array([[slot.after for slot in way] + after for way in slots], pa.list_(pa.binary())),
            "subroot": pa.array([top["subroot"][0].as_py()] * len(slots), pa.string())})

    return saved(with_tops(nodes, above, most_levels).applyInArrow(ways, _WAY), "tree-ways")


def with_tops(nodes: DataFrame, above: DataFrame, most_levels: int) -> PandasCogroupedOps:
    """Every block of nodes together with the row of its top."""
    return in_blocks(nodes, most_levels).groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_place"))


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", found: str = "found",
               most_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over the digests in ``leaf`` and check the digests in ``found`` against it.

    Adds ``subroot`` (the root of the row's group), ``root`` (of the dataset), ``proof_sha256``
    (the SHA-256 of all digests that prove the row, from its neighbours up to the root, each
    level from left to right), ``folded_root`` (the root as it follows from ``found`` and that
    proof) and ``verified`` (whether it is the root).

    Leaves stand in the order of ``order``, null first, and equal ones by their digest;
    groups in the order of their names, null first.  Both digests are given for every row.
    The other columns stay, unless a new one has their name.
    """
    results = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = F.struct(*map(column, without(rows.columns, results))).alias("_kept")
    # A name for every group, null included, that joins can compare and that keeps their order.
    named = F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit(""))
    leaves = in_order(rows.select(kept, named.alias("_group"), column(order).alias("_order"),
                                  column(leaf).alias("_node"), column(found).alias("_found")),
                      ["_group", "_order", "_node"], "_ordinal")
    groups = leaves.groupBy("_group").agg(F.min("_ordinal").alias("_first"), F.count("*").alias("_nodes"))
    groups = in_order(groups.withColumnRenamed("_group", "_name"), ["_name"], "_tree")
    placed = lookup(leaves, groups, "_group", "_name", on_miss="error").withColumn(
        "_place", F.col("_ordinal") - F.col("_first")).select(
        "_kept", "_found", "_tree", "_place", "_nodes", "_node")

    trees = grow(placed, most_levels)
    n_groups = groups.count()
    forest = grow(trees[-1].select(F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_place"),
                                   F.lit(n_groups).cast("long").alias("_nodes"), "_node"), most_levels)
    root = forest[-1].first()
    none = F.array().cast("array<binary>")
    above = forest[-1].select("_tree", "_place", none.alias("_before"), none.alias("_after"), F.lit("").alias("subroot"))
    for nodes in reversed(forest[:-1]):
        above = descend(nodes, above, most_levels)
    # A group's root is a leaf of the upper tree and the top of its own.
    subroots = trees[-1].select("_tree", F.col("_node").alias("subroot"))
    above = above.select(F.col("_place").alias("_tree"), F.lit(0).cast("long").alias("_place"), "_before", "_after").join(
        subroots, "_tree").select("_tree", "_place", "_before", "_after", "subroot")
    for nodes in reversed(trees[1:-1]):
        above = descend(nodes, above, most_levels)

    fields = [placed.schema["_kept"], *(StructField(name, StringType()) for name in ("subroot", "proof_sha256", "folded_root"))]

    def prove(table: pa.Table, top: pa.Table) -> pa.Table:
        table, digests, tree_nodes = block_nodes(table)
        levels, _ = build_block(digests, tree_nodes, most_levels)
        outer = [Slot(hashlib.sha256(before), before, after)
                 for before, after in zip(top["_before"][0].as_py(), top["_after"][0].as_py())]
        proofs, folded = [], []
        for k, digest in enumerate(table["_found"].to_pylist()):
            way = way_up(levels, k) + outer
            proofs.append(hashlib.sha256(b"".join(part for slot in way for part in (slot.before, slot.after))).hexdigest())
            digest = digest.encode()
            for slot in way:
                digest = slot.fold(digest)
            folded.append(digest.decode())
        subroot = pa.array([top["subroot"][0].as_py()] * len(proofs), pa.string())
        return pa.table([table["_kept"], subroot, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                        [field.name for field in fields])

    proved = with_tops(placed, above, most_levels).applyInArrow(prove, StructType(fields))
    root = F.lit(root._node if root else None).cast("string")
    return proved.select("_kept.*", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
