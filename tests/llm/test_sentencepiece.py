from __future__ import annotations

import os
import random

import sentencepiece

from tests.llm.texts import ODD, frame, invented
from tidemark.llm.sentencepiece import decode_pieces, encode_and_decode, encode_texts, load_pieces
from tidemark.llm.token_counts import context_table, length_histogram

TEXTS = [*ODD, "  two  spaces ", "中文 梦ข𝒳 \x00 \n\n tab\t", "internationalization, 12345 tokens!", *(invented(60, i) for i in range(30))]


def test_pieces_equal_those_of_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("aehinorst  .,\n1é=", k=40)) for _ in range(500)]
    model = load_pieces()
    for row in decode_pieces(encode_texts(frame(spark, texts), model), model).collect():
        assert row.pieces == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text
    docs = frame(spark, texts).withColumnRenamed("node", "pieces")
    separate = {row.doc_id: row for row in decode_pieces(encode_texts(docs, model), model).collect()}
    for row in encode_and_decode(docs, model).collect():
        assert row == separate[row.doc_id]


def test_context_table_equals_cutting_every_document(spark):
    docs, model = frame(spark, TEXTS), load_pieces()
    lengths = [len(row.pieces or []) for row in encode_texts(docs, model).collect()]
    rows = context_table(length_histogram(docs, model)).collect()
    assert sorted(row.context_limit for row in rows) == sorted(set(lengths))
    for row in rows:
        limit = row.context_limit
        assert row.kept_tokens == sum(min(n, limit) for n in lengths)
        assert (row.n_docs, row.docs_longer) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert (row.tokens_longer, row.total_tokens) == (sum(n for n in lengths if n > limit), sum(lengths))
    assert context_table(length_histogram(docs.limit(0), model)).count() == 0
