from __future__ import annotations

import random
import re

from tests.llm.texts import ODD, frame, invented
from tidemark.llm.decontaminate import _by_rarest_word, drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spelled(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparing_all(text: str | None, items: dict[str, str], window: int) -> tuple[int, int, list[str]]:
    words, hit, found = spelled(text), set(), set()
    for name, item in items.items():
        w = spelled(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            run = w[i : i + window]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_hits_equal_comparing_every_window(spark):
    rng = random.Random(2)
    items = {str(i): " ".join(rng.choices(["the", "a", "of", "Rare", "Éa"], k=rng.choice([0, 3, 6, 12]))) for i in range(30)}
    items |= {"40": invented(20, 1), "41": ""}
    texts = [" ".join(rng.choices(["The", "a", "OF", "rare", "Éa", "éa"], k=40)) for _ in range(60)]
    texts += [f"{invented(9, 3)} {invented(20, 1).upper()}, {invented(9, 5)}", *(t if t is None or len(t) < 9000 else t[:300] for t in ODD)]
    benchmark = spark.createDataFrame([*items.items(), ("42", None)], "item_id string, text string")
    for block in (100_000, 10):
        found = {(r.id): (r.n_words, r.n_hit, r["items"]) for r in find_contamination(frame(spark, texts), benchmark, 6, windows_per_broadcast=block).collect()}
        assert found == {i: by_comparing_all(t, items, 6) for i, t in enumerate(texts)}


def test_clean_documents_stay(spark):
    item = invented(20, 1)
    docs = frame(spark, [item, f"{item} {invented(900, 2)}", invented(50, 3), None])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, nothing).count() == 4


def test_words_are_counted_before_they_are_looked_up(spark):
    # Tables known to be small: for these Spark moves a semi join below a count.
    texts = spark.range(9).selectExpr("concat('a b ', id) AS text")
    windows = spark.range(9).selectExpr("array('a', string(id)) AS window", "array('i') AS items")
    plan = _by_rarest_word(windows, texts)._jdf.queryExecution().optimizedPlan().toString()
    counting = plan[plan.index("count(1)") :]
    assert "Join" not in counting[: counting.index("Generate explode")]
