"""Packed sequences against the tokenizer itself, and against a plain search for the best fit."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing

TEXTS = [
    None,
    "",
    " ",
    "One two, three. One two.",
    "don't stop... (now)!? 12.5% of it,, x'. a.b",
    "ẖ Ḧ H̱. ÉCOLE. İstanbul. Σας ΣΑΣ. 中文，字。",
    "<|endoftext|>. <|startoftext|> a<|endoftext|>b",
    "tab\tline\r\nbreak\x0bform\x0cfeed\x1c sign wide space.\n\n.\n",
    "word " * 5000,
    "One two, three. One two.",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def packed(spark, path, tmp_path_factory):
    documents = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")
    folder = str(tmp_path_factory.mktemp("pieces") / "pieces")
    packing.token_pieces(documents, path).repartition(2).write.parquet(folder)
    return packing.pack_pieces(spark.read.parquet(folder)).persist()


def test_pieces_hold_the_ids_of_whole_texts(packed, path):
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for row in sorted(packed.collect(), key=lambda r: (r.id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == len(found.get(row.id, []))
        assert row.length == 2048 or row.piece == packed.where(f"id = {row.id}").count() - 1
        found.setdefault(row.id, []).extend(ids)
    for i, text in enumerate(TEXTS):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_words_forgotten_are_encoded_again(path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordTokens(path)
    for texts in (["one two. three", "four"], ["two. five two", ""], ["one. five, six"]):
        ids, sizes = encoder.encode(texts)
        assert ids.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]
        assert sizes.tolist() == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_sequences_have_neither_gaps_nor_overlaps(packed):
    places = {}
    for row in packed.collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()}
    assert joined == {s: sum(n for _, n in parts) for s, parts in places.items()}


def test_a_piece_goes_to_the_fullest_sequence_with_room():
    rng = random.Random(5)
    found, plain, most = packing.OpenSequences(50, 4), {}, 4
    for opened in range(2000):
        length = rng.randint(1, 50)
        sequence, offset = found.place(length)
        room = [free for free in plain.values() if free >= length]
        if room:
            assert 50 - offset == min(room) == plain[sequence]
        else:
            assert offset == 0 and sequence not in plain
            if len(plain) == most:
                fullest = min(plain.values())
                closed = [s for s, free in plain.items() if free == fullest][-1]
                del plain[closed]
        free = (min(room) if room else 50) - length
        plain.pop(sequence, None)
        if free:
            plain[sequence] = free
        assert sorted(plain.values()) == sorted(f for f, s in enumerate(found.by_free) for _ in s)


def test_little_space_is_wasted(spark, tmp_path):
    rng = random.Random(6)
    lengths = [min(2048, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(20_000)]
    spark.createDataFrame([(n,) for n in lengths], "length long").coalesce(1).write.parquet(str(tmp_path / "p"))
    used = packing.pack_pieces(spark.read.parquet(str(tmp_path / "p"))).select("sequence_id").distinct().count()
    assert used <= 1.01 * sum(lengths) / 2048 + 1


def test_report_over_empty_and_odd_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert packing.packing_report(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string").write.parquet(str(tmp_path / "some" / "documents.parquet"))
    rows = {r.doc_id: r for r in packing.packing_report(spark, str(tmp_path / "some")).collect()}
    assert (rows[1].length, rows[1].start, rows[1].piece) == (1, 0, 0)
    assert rows[1].ids_crc32 == zlib.crc32(bytes(4)) and rows[2].length == 3
