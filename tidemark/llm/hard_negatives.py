"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Anchors are scored in blocks against shards of all rows.  Within a block they form a
spanning tree of short edges.  Moving an anchor by a distance changes its inner product with
a candidate by no more than that distance times the candidate's norm, so the scores at an
anchor bound those at its children: only candidates whose bounds reach what is looked for
are scored again.  The results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.positions import with_positions
from tidemark.llm.storage import stored

#: Anchors that share a spanning tree, and numbers in the vectors of a shard.
BLOCK = 2048
SHARD_NUMBERS = 1 << 19
#: Edges of at least this share of an anchor's norm bound too little; such an anchor is a root.
LONGEST_EDGE = 0.5
#: Bounds are kept for the anchors between a root and the present one, so trees end here.
DEEPEST = 32
_ROOTS_AT_ONCE = 64


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, edge length) of all vectors, parents first and each subtree in one run.

    Grown from the nearest vector outside the tree, as for a least spanning tree; a vector
    too far from all others, or too deep, is a root, with parent -1.
    """
    squares = (vectors**2).sum(axis=1)
    count, norms = len(vectors), np.sqrt(squares)
    nearest, parent, depth = np.full(count, np.inf), np.full(count, -1), np.zeros(count, int)
    outside, children = np.ones(count, bool), [[] for _ in range(count + 1)]
    for _ in range(count):
        new = int(np.argmin(np.where(outside, nearest, np.inf)))
        outside[new] = False
        if parent[new] >= 0 and (nearest[new] >= LONGEST_EDGE * norms[new] or depth[parent[new]] + 1 >= DEEPEST):
            parent[new] = -1
        depth[new] = depth[parent[new]] + 1 if parent[new] >= 0 else 0
        children[parent[new]].append(new)
        distance = np.sqrt(np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0))
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], new
    order, waiting = [], children[-1][::-1]
    while waiting:
        order.append((at := waiting.pop(), int(parent[at]), float(nearest[at])))
        waiting += children[at][::-1]
    return order


def scored(anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, places of rows, their exact scores) for every anchor.

    `wanted(anchor, low, high)` chooses the places from bounds of all rows' scores.
    """
    tree, norms = spanning_tree(anchors), np.linalg.norm(rows, axis=1)
    roots, ready, bounds = [i for i, parent, _ in tree if parent < 0], {}, {}
    path: list[int] = []
    for anchor, parent, edge in tree:
        if parent < 0:
            if anchor not in ready:
                some, roots = roots[:_ROOTS_AT_ONCE], roots[_ROOTS_AT_ONCE:]
                ready = dict(zip(some, anchors[some] @ rows.T))
            path, bounds = [], {}
            low = high = ready[anchor]
        else:
            while path[-1] != parent:  # a finished subtree
                del bounds[path.pop()]
            reach = edge * norms * (1 + 1e-9) + (edge > 0)
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
        places = wanted(anchor, low, high)
        unknown = places[low[places] < high[places]]
        low[unknown] = high[unknown] = rows[unknown] @ anchors[anchor]
        path.append(anchor)
        bounds[anchor] = low, high
        yield anchor, places, low[places]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    found = np.zeros((len(lists), width))
    found[np.arange(width) < lengths[:, None]] = values
    return found


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _nearest_alike(count: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor, the best `count` rows of its label in one shard."""
    width = _width(anchors, rows)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    alike = {label: np.flatnonzero(labels == label) for label in set(anchor_labels.tolist())}

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = alike[anchor_labels[anchor]]
        same = same[ids[same] != anchor_ids[anchor]]
        if len(same) <= count:
            return same
        return same[high[same] >= np.partition(low[same], -count)[-count]]

    found = []
    for anchor, places, scores in scored(_matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
        best = np.lexsort((ids[places], -scores))[:count]
        found += [(anchor_ids[anchor], ids[places[i]], scores[i]) for i in best.tolist()]
    return _table(["anchor_id", "positive_id", "positive_score"], found)


def _best_in_windows(count: int, low_percent: int, high_percent: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor and positive, the best `count` rows of other labels in the positive's window."""
    width = _width(anchors, rows)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    windows = [[(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100) for p in some] for some in positives]
    unlike = {label: labels != label for label in set(anchor_labels.tolist())}

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        reached = np.zeros(len(ids), bool)
        for least, most in set(windows[anchor]):
            reached |= (high >= least) & (low <= most)
        return np.flatnonzero(reached & unlike[anchor_labels[anchor]])

    found = []
    for anchor, places, scores in scored(_matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
        order = np.lexsort((ids[places], -scores))
        descending = -scores[order]
        for positive, (least, most) in zip(positives[anchor], windows[anchor]):
            start, stop = np.searchsorted(descending, -most, "left"), np.searchsorted(descending, -least, "right")
            for i in order[start : min(stop, start + count)].tolist():
                found.append((anchor_ids[anchor], positive["id"], positive["score"], ids[places[i]], scores[i]))
    return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)


def _table(names: list[str], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else ([] for _ in names)
    return pa.table([pa.array(np.array(column, np.int64)) for column in columns], names)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors.

    Scores are inner products of the components times `scale`, rounded down, and must stay
    within 2 ** 53.  An anchor's positives are its best rows of the same label; for each, the
    best rows of other labels with a score of `low_percent` to `high_percent` hundredths of the
    positive's are returned.  Ties go to the smaller id.  Rows with a null id or label or
    without a finite vector take no part; a shorter vector counts as one that ends in zeros.
    Of anchors that share an id, one counts; no row is a partner of its own id.  An anchor
    without positives, or without rows in a window, has no rows there.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    used = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    used = used.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    used = stored(used, "usable-vectors")
    numbers = used.agg(F.sum(F.size("vector") + 1).alias("n")).first()["n"] or 0
    shards = -(-numbers // SHARD_NUMBERS) or 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    # Anchors in order of their vectors, so that copies and near ones share a tree.
    anchors = used.where("is_anchor").dropDuplicates(["id"]).select("id", "label", "vector", F.lit(0).alias("all"))
    anchors = with_positions(anchors, "all", ["vector", "id"], "anchors").withColumn("block", F.call_function("div", "position", F.lit(BLOCK)))
    anchors = stored(anchors.select("id", "label", "vector", "block"), "anchor-blocks")
    blocks = (anchors.agg(F.max("block").alias("last")).first()["last"] or 0) + 1
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    rows = used.select("id", "label", "vector", shard.alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")
    dealt = lambda some: some.withColumn("shard", every(shards)).groupBy("shard", "block")

    alike = dealt(anchors).cogroup(rows).applyInArrow(
        lambda some, shard: _nearest_alike(positives, some, shard), "anchor_id long, positive_id long, positive_score long"
    )
    best = _first(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    ready = stored(anchors.join(best, "id"), "anchors-with-positives")
    near = dealt(ready).cogroup(rows).applyInArrow(
        lambda some, shard: _best_in_windows(negatives, low_percent, high_percent, some, shard),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    found = _first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
