from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.llm.texts import ODD, frame, invented
from tidemark.llm.similar_sets import keep_one_of_each_group, similar_groups
from tidemark.session import checkpoint_root


def by_comparing_all(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts: list[str | None] = list(ODD)
    for base in range(12):
        words = invented(rng.choice([4, 9, 12, 40, 150, 900]), base).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, copy])):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    found = {row.id: (row.n_shingles, row.component) for row in similar_groups(frame(spark, texts), size, percent).collect()}
    assert [found[i] for i in range(len(texts))] == by_comparing_all(texts, size, percent)


def test_one_of_each_group_stays(spark):
    docs = frame(spark, [None, "", "b b b b b b", "B b  b b b b", "other words altogether here now"])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 4]


def test_long_texts_and_repeated_rows_equal_comparing_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for base in range(3):
        words = invented(6000, 100 + base).split()
        for share in (0, 0.015, 0.019, 0.022, 0.025, 0.05):  # around the threshold, as a changed word changes five shingles
            changed = list(words)
            for i in rng.sample(range(len(words)), int(share * len(words))):
                changed[i] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    expected = by_comparing_all(texts, 5, 80)
    docs = frame(spark, texts)
    for rows in (docs, docs.unionByName(docs)):
        found = {row.id: (row.n_shingles, row.component) for row in similar_groups(rows).collect()}
        assert [found[i] for i in range(len(texts))] == expected
    kept = sorted(row.doc_id for row in keep_one_of_each_group(docs.unionByName(docs)).collect())
    assert kept == [i for i, (_, group) in enumerate(expected) if i == group]


def test_what_is_stored_on_the_way_is_small_beside_the_texts(spark):
    def stored_bytes() -> int:
        return sum(file.stat().st_size for file in Path(checkpoint_root(spark)).rglob("*.parquet"))

    texts = [invented(1500, 5000 + i) for i in range(300)]
    docs, before = frame(spark, texts), stored_bytes()
    assert similar_groups(docs).where("id <> component").isEmpty()
    assert stored_bytes() - before < sum(map(len, texts)) / 4
