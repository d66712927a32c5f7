"""Roots and proofs against a tree built level by level from its definition."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = i // 3 * 3
        found += [level[j] for j in range(run, min(run + 3, len(level))) if j != i]
        i //= 3
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_equal_those_of_the_plain_tree(spark, block_levels):
    groups = {None: 1, "": 2, "=": 3, "ab": 4, "b": 57, "é": 28, "z": 1, "中": 10}
    rows = [(i, group, f"text {i}", 0) for i, group in enumerate(g for g, n in groups.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, grp string, text string, tree int").repartition(5)
    proved = manifest.prove(frame.withColumn("leaf", manifest.row_digest([F.col("id"), F.col("text")])), "grp", "id", block_levels=block_levels)
    proved = proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaf = {i: hashed(f"{len(str(i))}:{i}{len(text)}:{text}") for i, _, text, _ in rows}
    members = {g: sorted(i for i, group, _, _ in rows if group == g) for g in order}
    trees = {g: levels_of([leaf[i] for i in members[g]]) for g in order}
    top = levels_of([trees[g][-1][0] for g in order])
    assert sorted(r.id for r in proved) == sorted(leaf)
    for row in proved:
        expected = siblings(trees[row.grp], members[row.grp].index(row.id)) + siblings(top, order.index(row.grp))
        assert "".join(run.left + run.right for run in row.proof) == "".join(expected)
        assert (row.leaf, row.subroot, row.root, row.folded, row.tree) == (leaf[row.id], trees[row.grp][-1][0], top[-1][0], top[-1][0], 0)


def test_missing_nodes_are_the_fewest_that_prove_a_run_of_leaves():
    for size in (1, 2, 3, 4, 10, 28):
        for first in range(size):
            for last in range(first, size):
                wanted = manifest.missing_nodes(first, last, size)
                known, count = {(0, i) for i in range(first, last + 1)}, size
                for level in range(manifest._height(size)):
                    known |= {n for n in wanted if n[0] == level}
                    runs = {i // 3 for at, i in known if at == level}
                    assert all((level, j) in known for r in runs for j in range(3 * r, min(3 * r + 3, count)))
                    derived = {(level + 1, r) for r in runs}
                    assert not derived & set(wanted)
                    known, count = known | derived, -(-count // 3)
                assert len(set(wanted)) == len(wanted)


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = [(None, "a"), ("-", "a"), ("", "a"), ("a", None), ("a", ""), ("é", "a"), ("1:a", ""), ("", "1:a")]
    digests = spark.createDataFrame(rows, "a string, b string").select("a", manifest.row_digest([F.col("a"), F.col("b")]).alias("d")).collect()
    assert len({r.d for r in digests}) == len(rows)
    assert next(r.d for r in digests if r.a == "é") == hashed("2:é1:a")


def test_a_changed_row_does_not_fold_to_the_root(spark):
    frame = spark.createDataFrame([(i, "s", f"t{i}") for i in range(20)], "id long, grp string, text string")
    proved = manifest.prove(frame.withColumn("leaf", manifest.row_digest([F.col("text")])), "grp", "id")
    changed = manifest.row_digest([F.concat("text", F.lit("!"))])
    assert proved.where(manifest.fold(changed, F.col("proof")) == F.col("root")).count() == 0


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "id long, grp string, leaf string")
    assert manifest.prove(empty, "grp", "id").count() == 0
    twice = spark.createDataFrame([(1, "s", hashed("a"))] * 2 + [(None, None, hashed("b"))], "id long, grp string, leaf string")
    rows = manifest.prove(twice, "grp", "id").collect()
    assert len(rows) == 3 and {r.subroot for r in rows} == {hashed(hashed("a") * 2), hashed("b")}
