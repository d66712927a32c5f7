"""A Merkle manifest of a dataset: one root for all rows, and a short proof for each of them.

The rows of each group, in order, are the leaves of a tree in which every three consecutive
nodes have one parent; the groups' roots are in turn the leaves of the tree above.

Proofs are made as one multiproof per block of leaves.  A block works out the coordinates of
the nodes that its leaves need and cannot derive themselves, each once, and fetches just
those.  It derives the interiors that its leaves share and expands the proof of every leaf
from them, so a node is neither sent nor hashed once per leaf.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.positions import with_positions
from tidemark.llm.storage import broadcast_if_small, stored

FAN = 3
#: Levels within a block of leaves, which then has 3 ** 7 = 2187 of them at most.
BLOCK_LEVELS = 7
_PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ":" and itself, or "-" where null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give; a row is as recorded if this is the known root."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _parents(level: list[str]) -> list[str]:
    return [sha256("".join(level[i : i + FAN]).encode()).hexdigest() for i in range(0, len(level), FAN)]


def _height(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that prove the leaves `first` to `last` of `size`.

    On each level these are the siblings, at the two ends, of the nodes known so far.
    """
    found, level = [], 0
    while size > 1:
        start, stop = first // FAN * FAN, min(last // FAN * FAN + FAN, size)
        found += [(level, i) for i in (*range(start, first), *range(last + 1, stop))]
        first, last, size, level = first // FAN, last // FAN, -(-size // FAN), level + 1
    return found


def _block_root(levels: int, key: tuple, leaves: pa.Table) -> pa.Table:
    """The root of a block, and the coordinates of what its leaves need from elsewhere."""
    level, size = leaves["leaf"].take(pa.array(np.argsort(leaves["position"].to_numpy()))).to_pylist(), leaves["size"][0].as_py()
    first, height = key[1].as_py() * FAN**levels, min(levels, _height(size))
    wanted = [{"level": at, "position": i} for at, i in missing_nodes(first, first + len(level) - 1, size)]
    for _ in range(height):
        level = _parents(level)
    columns = [pa.array([key[0].as_py()]), pa.array([height], pa.int32()), pa.array([key[1].as_py()]), pa.array([-(-size // FAN**height)]), pa.array(level)]
    columns.append(pa.array([wanted], pa.list_(pa.struct([("level", pa.int32()), ("position", pa.int64())]))))
    return pa.table(columns, ["tree", "level", "position", "size", "digest", "wanted"])


def _nodes_above(levels: int, key: tuple, nodes: pa.Table) -> pa.Table:
    """All nodes above a run of nodes of one level."""
    digests, size = nodes["digest"].take(pa.array(np.argsort(nodes["position"].to_numpy()))).to_pylist(), nodes["size"][0].as_py()
    at, first, rows = nodes["level"][0].as_py(), key[1].as_py() * FAN**levels, []
    for _ in range(min(levels, _height(size))):
        digests, at, first, size = _parents(digests), at + 1, first // FAN, -(-size // FAN)
        rows += [(key[0].as_py(), at, first + i, size, digest) for i, digest in enumerate(digests)]
    return pa.table([pa.array(column) for column in zip(*rows)], ["tree", "level", "position", "size", "digest"]).cast(_NODE)


_NODE = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])


def _block(levels: int) -> Column:
    return F.call_function("div", F.col("position"), F.lit(FAN**levels))


def _upper_nodes(blocks: DataFrame, name: str, levels: int) -> DataFrame:
    """The roots of all blocks and every node above them."""
    found = newest = blocks.drop("wanted")
    while not (newest := newest.where("size > 1")).isEmpty():
        above = newest.groupBy("tree", _block(levels).alias("block")).applyInArrow(
            lambda key, nodes: _nodes_above(levels, key, nodes), "tree string, level int, position long, size long, digest string"
        )
        above = stored(above, f"{name}-nodes")
        found = found.unionByName(above)
        newest = above.where(F.col("level") % levels == 0)
    return found


def _expanded(key: tuple, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf of a block with the root and its own proof."""
    leaves = leaves.take(pa.array(np.argsort(leaves["position"].to_numpy())))
    positions, size = leaves["position"].to_numpy(), leaves["size"][0].as_py()
    elsewhere = {(n["level"], n["position"]): n["digest"] for part in fetched["nodes"].to_pylist() for n in part}
    known, first = leaves["leaf"].to_pylist(), int(positions[0])
    left, right, places, base = [], [], [], 0
    for level in range(_height(size)):
        start, stop = first // FAN * FAN, min((first + len(known) - 1) // FAN * FAN + FAN, size)
        row = [elsewhere[level, i] for i in range(start, first)] + known
        row += [elsewhere[level, i] for i in range(first + len(known), stop)]
        for i in range(first - start, first - start + len(known)):
            left.append("".join(row[i // FAN * FAN : i]))
            right.append("".join(row[i + 1 : i // FAN * FAN + FAN]))
        places.append(positions // FAN**level - first + base)
        base += len(known)
        known, first, size = _parents(row), start // FAN, -(-size // FAN)
    runs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    runs = runs.take(pa.array(np.stack(places, axis=1).ravel() if places else np.empty(0, np.int64)))
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * len(places), pa.int32()), runs)
    return pa.table([leaves["tree"], leaves["kept"], pa.array(known * len(leaves)), proofs], ["tree", "kept", "root", "proof"])


def _proved(leaves: DataFrame, name: str, levels: int) -> DataFrame:
    """(tree, kept, root, proof) of leaves (tree, at, leaf, kept), for each tree by itself."""
    leaves = with_positions(leaves, "tree", ["at", "leaf"], name).drop("at").withColumn("block", _block(levels))
    blocks = leaves.drop("kept").groupBy("tree", "block").applyInArrow(
        lambda key, part: _block_root(levels, key, part), "tree string, level int, position long, size long, digest string, wanted array<struct<level: int, position: long>>"
    )
    blocks = stored(blocks, f"{name}-blocks")
    nodes = broadcast_if_small(_upper_nodes(blocks, name, levels).drop("size"), f"{name}-upper-nodes")
    wanted = blocks.select("tree", F.col("position").alias("block"), F.inline("wanted"))
    fetched = wanted.join(nodes, ["tree", "level", "position"]).groupBy("tree", "block").agg(F.collect_list(F.struct("level", "position", "digest")).alias("nodes"))
    kept = leaves.schema["kept"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expanded, f"tree string, kept {kept}, root string, proof {_PROOF}")


def prove(leaves: DataFrame, group_column: str, order_column: str, leaf_column: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """All rows and columns, with `subroot`, `root` and `proof` appended.

    `leaf_column` holds the digest of each row, as from `row_digest`.  The leaves of a group
    ascend by `order_column` (nulls first, equal ones by digest), the groups by their text
    (null, which is a group, first).  `subroot` is the root of the row's group, `root` that of
    all groups, and `proof` lists, from the leaf to the root, the digests to the left and right
    of each node in its run.  An empty table gives none.  Input columns named like the new
    ones are replaced.  Keep the rows narrow: they are sorted and grouped with their leaves.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order_column).alias("at"), F.col(leaf_column).alias("leaf"), F.struct(*leaves.columns).alias("kept"))
    within = stored(_proved(rows, "manifest-leaves", block_levels), "manifest-group-proofs")
    subroots = within.select("tree", F.col("root").alias("leaf")).distinct()
    above = _proved(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("at"), "leaf", F.struct("tree").alias("kept")), "manifest-groups", block_levels)
    above = broadcast_if_small(above.select("kept.tree", F.col("root").alias("top"), F.col("proof").alias("rest")), "manifest-group-roots")
    return within.join(above, "tree").select("kept.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof"))
