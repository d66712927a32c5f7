from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.texts import ODD, frame
from tidemark.llm.pii import BASE_KINDS, find_pii, mask_pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_search(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    tests = (
        (EMAIL, lambda m: True),
        (ADDRESS, lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    )
    return sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(tests) for m in pattern.finditer(text) if valid(m))


def test_spans_equal_a_plain_pattern_search(spark):
    # All addresses and numbers here are made up for the test.
    rng = random.Random(4)
    texts = ["".join(rng.choices("0123456789.-+@ab ()é", weights=[3] * 10 + [6, 2, 2, 3, 3, 3, 4, 1, 1, 1], k=60)) for _ in range(3000)]
    texts += ["4111 1111 1111 1111, a@b.c@d.ef; 1.2.3.4.5.6.7.8 and +49 (30) 123456-78", *(t or "" for t in ODD)]
    rows = find_pii(frame(spark, texts)).orderBy("id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        assert [(s.start, BASE_KINDS.index(s.kind), s.end) for s in row.spans if s.kind in BASE_KINDS] == plain_search(text)


def test_masks_keep_rows_and_columns(spark):
    docs = frame(spark, [*ODD, "write to jo@example.org or (555) 123-4567 now"])
    masked = mask_pii(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where(F.col("doc_id") == len(ODD)).first().text == "write to <email> or <local_phone> now"
    assert masked.where("text is null").count() == 1
    assert mask_pii(docs.limit(0)).count() == 0
