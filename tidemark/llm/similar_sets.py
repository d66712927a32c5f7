"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

All shingles have one global order, that of their hashes, which is cut into fragments.
Two sets that may differ in `d` shingles agree in one of `d + 1` fragments at least, so
documents meet only where a whole fragment is the same.  For the pairs that meet, the
shingles in common are counted fragment by fragment and the counts summed per pair.

Large groups of copies stay cheap.  Equal sets are one node from the start.  Each shared
fragment has a hub, the node that shares the most; the others are compared with the hub,
and with each other only where the hub does not already join them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces, utf8_rows
from tidemark.llm.components import connected_components
from tidemark.llm.storage import broadcast_if_small, stored

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Up to this many fragments, empty ones count; more are cut finer, so that those with shingles suffice.
FEW_FRAGMENTS = 80
#: Parts into which a pair's common shingles are counted.
COUNTED_FRAGMENTS = 4
_SKETCH = [f"bits{i}" for i in range(8)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct `size`-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words has its whole sequence as one shingle; one without words has none.
    """
    data, bounds = utf8_rows(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    if not len(data):
        yield from (np.empty(0, np.uint64) for _ in range(len(texts)))
        return
    fold = np.arange(1, 257, dtype=np.uint64)
    fold[65:91] += np.uint64(32)
    in_word = ~np.isin(np.arange(256), [32, *range(9, 14)])[data]
    cut = np.zeros(len(data) + 1, bool)  # a word may not go on past these places
    cut[bounds] = True
    cut[:-1] |= ~in_word
    cut[1:] |= ~in_word
    starts, ends = np.flatnonzero(in_word & cut[:-1]), np.flatnonzero(in_word & cut[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(fold[data] * _powers(_BASE, len(data)), out=total[1:])
    words = _mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])
    for a, b in zip(np.searchsorted(starts, bounds[:-1]), np.searchsorted(starts, bounds[1:])):
        count = max(b - a - size + 1, 1) if b > a else 0
        hashes = np.full(count, min(b - a, size), np.uint64)
        for i in range(min(size, b - a)):
            hashes = _mix(hashes + words[a + i : a + i + count])
        yield np.unique(hashes)


def _bands(percent: int, most: int) -> list[int]:
    """Least sizes of consecutive bands; a set links only within its band or into the next."""
    bands = [1]
    while bands[-1] <= most:
        bands.append(bands[-1] * 100 // percent + 1)
    return [*bands, bands[-1] * 100 // percent + 1]


def _fragments(found: np.ndarray, count: int, scheme: int) -> np.ndarray:
    """One hash for each range of the global order, of all shingles in it; `count` at least.

    Two sets that may link differ in less than `count` ranges.  An empty range says little,
    so many ranges are an eighth more, and the empty ones are left out where `count` others
    remain: one of those is then the same in the other set.
    """
    ranges = count if count <= FEW_FRAGMENTS else count + count // 8
    at = np.searchsorted(((found >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(found))])[at]
    hashes = _mix(np.diff(total) + _mix(np.arange(ranges, dtype=np.uint64) + np.uint64(scheme << 32)))
    used = np.diff(at) > 0
    return hashes[used] if ranges > count and used.sum() >= count else hashes


def _node(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(_mix(np.sum(_mix(found ^ np.uint64(_BASE)), dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _signatures(found: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """Fragment hashes under the two cuttings that the set shares with all it may link with."""
    band = int(np.searchsorted(bands, len(found), side="right")) - 1
    cuttings = []
    for scheme in range(max(band - 1, 0), band + 1):
        smaller, larger = bands[scheme + 1] - 1, min(bands[scheme + 2] - 1, (bands[scheme + 1] - 1) * 100 // percent)
        if differ := (smaller + larger) * (100 - percent) // (100 + percent):
            cuttings.append(_fragments(found, differ + 1, scheme))
    return np.concatenate(cuttings) if cuttings else np.empty(0, np.uint64)


def _described(size: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 1 << 20):
                rows = []
                for found in shingle_sets(batch.column("text"), size):
                    parity = np.packbits(np.bincount(found & np.uint64(511), minlength=512) & 1 == 1).view(np.int64)
                    rows.append((len(found), _node(found), parity))
                sizes, nodes, parities = zip(*rows)
                columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
                columns += [pa.array(bits) for bits in np.stack(parities).T]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", *_SKETCH])

    return described


def _fragmented(size: int, percent: int):
    def fragmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _bands(percent, 1000)
        for whole in batches:
            for batch in pieces(whole, "text", 1 << 20):
                nodes, signatures = [], []
                for found in shingle_sets(batch.column("text"), size):
                    if len(found) >= bands[-3]:
                        bands = _bands(percent, 2 * len(found))
                    nodes.append(_node(found))
                    signatures.append(_signatures(found, percent, bands).view(np.int64))
                offsets = np.append(0, np.cumsum([len(s) for s in signatures])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(signatures)))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes, pa.int64()), lists], ["id", "node", "signatures"])

    return fragmented


def _cut_sets(size: int):
    def cut_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 1 << 20):
                # Rows may share an id; only those with the wanted set count.
                wanted = zip(shingle_sets(batch.column("text"), size), batch.column("node").to_pylist())
                sets = {node: found for found, node in wanted if _node(found) == node}
                if not sets:
                    continue
                nodes, sets = np.repeat(np.array(list(sets)), COUNTED_FRAGMENTS), list(sets.values())
                parts = np.tile(np.arange(COUNTED_FRAGMENTS, dtype=np.int32), len(sets))
                edges = np.arange(1, COUNTED_FRAGMENTS, dtype=np.uint64) << np.uint64(62)
                offsets, base = [0], 0
                for found in sets:
                    offsets += [base + int(i) for i in np.searchsorted(found, edges)] + [base + len(found)]
                    base += len(found)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(parts), lists], ["node", "part", "shingles"])

    return cut_sets


def _close_enough(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _may_link(one: Callable[[str], Column], other: Callable[[str], Column], percent: int) -> Column:
    """False only where two sets cannot be similar enough.

    Sizes must be alike, and the parities of both sets, hashed to 512 places, must not
    differ in more places than the sets may differ in shingles.
    """
    apart = F.lit(0)
    for bits in _SKETCH:
        apart = apart + F.bit_count(one(bits).bitwiseXOR(other(bits)))
    sizes = F.least(one("size"), other("size")) * 100 >= F.greatest(one("size"), other("size")) * percent
    return sizes & (apart * (100 + percent) <= (one("size") + other("size")) * (100 - percent))


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int, repeated: bool) -> DataFrame:
    """Those of the pairs (a, b, size_a, size_b) whose similarity is high enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = nodes.join(wanted, "node", "left_semi").select(F.col("id").alias("chosen"), "node")
    chosen = broadcast_if_small(chosen, "compared-documents")
    sets = texts.join(chosen, F.col("id") == F.col("chosen")).select("node", "text").mapInArrow(_cut_sets(size), "node long, part int, shingles array<long>")
    if repeated:  # a set given twice would count twice
        sets = sets.dropDuplicates(["node", "part"])
    sets = stored(sets, "shingle-sets")
    one = sets.select(F.col("node").alias("a"), "part", F.col("shingles").alias("shingles_a"))
    other = sets.select(F.col("node").alias("b"), "part", F.col("shingles").alias("shingles_b"))
    partial = pairs.join(one, "a").join(other, ["b", "part"]).select("a", "b", "size_a", "size_b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"))
    summed = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
    return summed.where(_close_enough(F.col("common"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def similar_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_shingles, component) for every document.

    Two documents link when their shingles' Jaccard similarity is `percent` hundredths or
    more; `component` is the least id that can be reached over links, the document itself
    included.  Null texts and texts without words have no shingles and link with nothing.
    Rows without an id are left out; of rows that share an id, all count as one document's.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    sketch = ", ".join(f"{name} long" for name in _SKETCH)
    described = stored(texts.mapInArrow(_described(shingle_words), f"id {id_type}, n_shingles long, node long, {sketch}"), "described-documents")
    members = described.select("id", "n_shingles", "node").where("n_shingles > 0")
    repeated = not _repeated(described, "id").isEmpty()

    nodes = stored(members.groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size")), "nodes")
    copies = members.join(nodes.select("node", F.col("id").alias("least")), "node").where("id <> least")
    copies = broadcast_if_small(copies.select("id", "node").distinct(), "copies")
    # Fragments are many times the rest in size: they are not stored, and shuffled once.
    fragments = texts.mapInArrow(_fragmented(shingle_words, percent), f"id {id_type}, node long, signatures array<long>")
    meeting = fragments.join(copies, ["id", "node"], "left_anti").select("node", F.explode("signatures").alias("signature"))
    together = Window.partitionBy("signature")
    shared = stored(meeting.withColumn("crowd", F.count("*").over(together)).where("crowd > 1"), "shared-fragments")
    weight = shared.groupBy("node").agg(F.sum("crowd").alias("weight"))
    weighted = shared.select("signature", "node").join(weight, "node")
    hub = F.max(F.struct("weight", "node")).over(together)["node"]
    placed = stored(weighted.select("signature", "node", hub.alias("hub")), "placed-fragments")

    about = ["node", "size", *_SKETCH]
    sketches = described.withColumnRenamed("n_shingles", "size").join(weight.select("node"), "node", "left_semi")
    sketches = stored(sketches.select(about).dropDuplicates(["node"]), "sketches")
    one, other = (sketches.select(*(F.col(c).alias(f"{c}_{side}") for c in about)) for side in "ab")
    with_hub = stored(placed.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    likely = with_hub.join(one, F.col("a") == F.col("node_a")).join(other, F.col("b") == F.col("node_b"))
    likely = likely.where(_may_link(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"), percent)).select("a", "b", "size_a", "size_b")
    links = stored(_linked(likely, nodes, texts, shingle_words, percent, repeated), "hub-links")

    # What the hub does not join: a node far from the hub against the others of the fragment.
    apart = with_hub.join(links, ["a", "b"], "left_anti").select(F.col("a").alias("node"), F.col("b").alias("hub"), F.lit(True).alias("far"))
    joined = placed.where("node <> hub").join(apart, ["node", "hub"], "left").select("signature", "node", F.col("far").isNotNull().alias("far"))
    joined = joined.withColumn("any_far", F.max("far").over(together)).where("any_far").drop("any_far")
    joined = stored(joined.join(sketches, "node"), "loose-fragments")
    far = joined.where("far").select("signature", *(F.col(c).alias(f"far_{c}") for c in about))
    once = ~F.col("far") | (F.col("node") < F.col("far_node"))
    rest = joined.join(far, "signature").where(once & _may_link(lambda c: F.col(c), lambda c: F.col(f"far_{c}"), percent))
    rest = rest.select(F.col("node").alias("a"), F.col("far_node").alias("b"), F.col("size").alias("size_a"), F.col("far_size").alias("size_b"))
    more = _linked(rest.distinct(), nodes, texts, shingle_words, percent, repeated)

    groups = connected_components(links.unionByName(more)).withColumnRenamed("component", "root")
    rooted = nodes.select("node", "id").join(groups, "node")
    least = rooted.groupBy("root").agg(F.min("id").alias("least"))
    named = rooted.join(least, "root").select("node", "least")
    alone = nodes.select("node", F.col("id").alias("own"))
    known = alone.join(named, "node", "left").select("node", F.coalesce("least", "own").alias("component"))
    found = members.join(known, "node").select("id", "n_shingles", "component")
    return found.unionByName(described.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component")))


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(F.col(column).alias("_repeated_id"))


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each linked group, the one with the least id.

    Rows without an id stay.  Of rows that share an id, one stays.
    """
    found = similar_groups(documents, id_column=id_column, text_column=text_column, **options)
    gone = broadcast_if_small(found.where("id != component").select(F.col("id").alias("_duplicate_id")).distinct(), "duplicates")
    kept = documents.join(gone, documents[id_column] == gone["_duplicate_id"], "left_anti")
    twice = _repeated(documents, id_column)
    if twice.isEmpty():
        return kept
    twice = broadcast_if_small(twice, "repeated-ids")
    once = kept.join(twice, kept[id_column] == twice["_repeated_id"], "left_anti")
    return once.unionByName(kept.join(twice, kept[id_column] == twice["_repeated_id"], "left_semi").dropDuplicates([id_column]))


def near_duplicate_report(spark, root: str) -> DataFrame:
    """Per document: its number of 3-word shingles and the group of 90 % similar texts it is in."""
    found = similar_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
