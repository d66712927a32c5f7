"""Scores texts by a masked language model: how well both sides of each token predict it.

Tokens are SentencePiece pieces; a character without a piece is one token, whatever its
number of bytes.  The model is the corpus itself: the counts of every window of a token and
its neighbours, and of every part of such a window.  A token's probability given both
neighbours is smoothed by those given one of them, and these by its overall frequency.
A text's score is the sum of the logarithms over all its tokens.

The counts grow with the corpus, so no process holds them all.  Texts are encoded once, in
chunks.  Each chunk sends its different windows and their parts, dealt by hash, to where
they are added up, and gets back the counts of just those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces
from tidemark.llm.sentencepiece import PieceModel, encoder_for, load_pieces
from tidemark.llm.storage import stored

#: Tokens of a chunk, unless one text has more.
CHUNK = 4_000_000
#: The weight of the smoother estimate, in occurrences.
PRIOR = 5.0
_EDGE, _FIRST = 1, 2  # what lies beyond a text's ends, the first real token; 0 stands for any
_BITS, _BUCKET_BITS = 21, 10
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = (1 << _BITS) - 1
_LEFT, _OWN, _RIGHT = _ONE << 2 * _BITS, _ONE << _BITS, _ONE
#: The parts of a window that are counted, from the whole window down to none of it (all tokens).
_PARTS = (_LEFT | _OWN | _RIGHT, _LEFT | _RIGHT, _LEFT | _OWN, _LEFT, _OWN | _RIGHT, _RIGHT, _OWN, 0)


def whole_characters(tokens: np.ndarray, sizes: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Pieces numbered from `_FIRST`, with the bytes of each character without a piece joined into one token."""
    byte_of = np.full(len(model.surface), -1)
    byte_of[list(model.byte_ids)] = np.arange(256)
    spelled = byte_of[tokens]
    joined = tokens.astype(np.int32) + _FIRST
    if not (spelled >= 0).any():
        return joined, sizes
    first = np.flatnonzero((spelled >= 0) & (spelled & 0xC0 != 0x80))
    lead = spelled[first]
    more = (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(more > 0, lead & (0x3F >> more), lead)
    for i in (1, 2, 3):
        some = more >= i
        code[some] = code[some] << 6 | spelled[first[some] + i] & 0x3F
    joined[first] = _FIRST + len(model.surface) + code
    kept = (spelled < 0) | (spelled & 0xC0 != 0x80)
    ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))]
    return joined[kept], np.diff(ends)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), codec="zstd", asbytes=True) if len(numbers) else b""


def _unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    if not count:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def encoded_chunks(documents: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(chunk, ids, sizes, n_tokens, tokens): all texts as tokens, many to a row."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = encoder_for(model), TaskContext.get().partitionId(), 0
        ids, sizes, tokens, held = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            every = pa.concat_arrays(ids)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), x) for x in (every, pa.array(np.concatenate(sizes), pa.int64()))]
            row = [pa.array([task << 32 | made]), *lists, pa.array([held]), pa.array([_packed(np.concatenate(tokens))], pa.binary())]
            return pa.RecordBatch.from_arrays(row, ["chunk", "ids", "sizes", "n_tokens", "tokens"])

        for whole in batches:
            for batch in pieces(whole, "text", 2 << 20):
                found, lengths = encoder.encode(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
                found, lengths = whole_characters(found, lengths, model)
                if held and held + len(found) > CHUNK:
                    yield chunk()
                    ids, sizes, tokens, held, made = [], [], [], 0, made + 1
                ids.append(batch.column("id"))
                sizes.append(lengths)
                tokens.append(found)
                held += len(found)
        if ids:
            yield chunk()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"chunk long, ids array<{kind}>, sizes array<long>, n_tokens long, tokens binary")


def _windows(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token with its neighbours, as one number."""
    sizes = sizes[sizes > 0]
    ends = np.cumsum(sizes)
    windows = tokens.astype(np.int64) << _BITS
    for away, edges, shift in ((1, ends - sizes, 2 * _BITS), (-1, ends - 1, 0)):
        neighbours = np.roll(tokens, away).astype(np.int64)
        neighbours[edges] = _EDGE
        neighbours <<= shift
        windows |= neighbours
    return windows


def _dealt_parts(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All parts of different windows by bucket, the buckets, and for each kind of part its place for every window."""
    parts, places, start = [], [], 0
    for part in _PARTS:
        found, place = np.unique(windows & part, return_inverse=True) if part != _PARTS[0] else (windows, np.arange(len(windows)))
        parts.append(found)
        places.append(place + start)
        start += len(found)
    parts = np.concatenate(parts)
    buckets = (parts.view(np.uint64) * _MIX >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return parts[order], buckets[order], [rank[place] for place in places]


def _part_counts(chunks: DataFrame, asked: bool, counted: bool) -> DataFrame:
    """(bucket, chunk, size, parts, counts): the parts of each chunk's windows, dealt by hash.

    `chunk` is null if no answer is wanted, all counts are 0 if the chunk is not of the corpus.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk, sizes, total, data = (batch.column(c)[row] for c in range(4))
                tokens = _unpacked(data.as_py(), total.as_py(), np.int32)
                windows, times = np.unique(_windows(tokens, sizes.values.to_numpy()), return_counts=True)
                parts, buckets, places = _dealt_parts(windows)
                counts = np.zeros(len(parts), np.int64)
                if counted:
                    for place in places:
                        counts += np.bincount(place, times, len(parts)).astype(np.int64)
                cuts = np.searchsorted(buckets, np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint16))
                used = np.flatnonzero(np.diff(cuts))
                spans = [slice(cuts[b], cuts[b + 1]) for b in used]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int32()),
                        pa.array([chunk.as_py() if asked else None] * len(used), pa.int64()),
                        pa.array(np.diff(cuts)[used], pa.int64()),
                        pa.array([_packed(np.diff(parts[s], prepend=0)) for s in spans], pa.binary()),
                        pa.array([_packed(counts[s]) for s in spans], pa.binary()),
                    ],
                    ["bucket", "chunk", "size", "parts", "counts"],
                )

    wanted = chunks.select("chunk", "sizes", "n_tokens", "tokens")
    return wanted.mapInArrow(dealt, "bucket int, chunk long, size long, parts binary, counts binary")


def _added_up(table: pa.Table) -> pa.Table:
    """The counts in the whole corpus of what each chunk sent to one bucket."""
    chunks, sizes = table["chunk"].to_pylist(), table["size"].to_pylist()
    unpack = lambda name: [_unpacked(data, n, np.int64) for data, n in zip(table[name].to_pylist(), sizes)]
    parts, place = np.unique(np.concatenate([np.cumsum(steps) for steps in unpack("parts")]), return_inverse=True)
    totals = np.zeros(len(parts), np.int64)
    np.add.at(totals, place, np.concatenate(unpack("counts")))
    answers = np.split(totals[place], np.cumsum(sizes)[:-1])
    rows = [(chunk, len(a), _packed(a)) for chunk, a in zip(chunks, answers) if chunk is not None]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
    bucket = pa.array([table["bucket"][0].as_py()] * len(rows), pa.int32())
    return pa.table([columns[0], bucket, *columns[1:]], ["chunk", "bucket", "size", "counts"])


def log_probabilities(counts: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """The logarithm of each token's probability between its neighbours, from the counts of the parts of its window."""
    both_own, both, left_own, left, own_right, right, own, every = counts
    alone = (own + 1) / (every + vocabulary)
    after = (left_own + PRIOR * alone) / (left + PRIOR)
    before = (own_right + PRIOR * alone) / (right + PRIOR)
    return np.log((both_own + PRIOR * (after + before) / 2) / (both + PRIOR))


def score_texts(
    documents: DataFrame, model: PieceModel, corpus: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_tokens, log_likelihood) for every row, under a model of `corpus`.

    Without a corpus the documents are their own, and each token is predicted from all
    others: its own occurrence is not counted.  The sum runs over all tokens of the whole
    text; null and empty texts have no tokens and the sum 0.  Repeated rows each give a row.
    """
    chunks = stored(encoded_chunks(documents, model, id_column, text_column), "encoded-texts")
    sent = _part_counts(chunks, asked=True, counted=corpus is None)
    if corpus is not None:
        sent = sent.unionByName(_part_counts(encoded_chunks(corpus, model, id_column, text_column), asked=False, counted=True))
    answers = sent.groupBy("bucket").applyInArrow(_added_up, "chunk long, bucket int, size long, counts binary")
    itself, vocabulary = int(corpus is None), len(model.surface)
    kind = chunks.schema["ids"].dataType.elementType.simpleString()

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        ids, sizes = texts["ids"].combine_chunks().flatten(), texts["sizes"].combine_chunks().flatten().to_numpy()
        sums = np.zeros(len(sizes))
        if sizes.any():
            tokens = _unpacked(texts["tokens"][0].as_py(), texts["n_tokens"][0].as_py(), np.int32)
            windows, place = np.unique(_windows(tokens, sizes), return_inverse=True)
            answers = answers.sort_by("bucket")
            counts = np.concatenate([_unpacked(data, n, np.int64) for data, n in zip(answers["counts"].to_pylist(), answers["size"].to_pylist())])
            logs = log_probabilities([counts[p] - itself for p in _dealt_parts(windows)[2]], vocabulary)
            filled = np.flatnonzero(sizes)
            sums[filled] = np.add.reduceat(logs[place], (np.cumsum(sizes) - sizes)[filled])
        return pa.table([ids, pa.array(sizes, pa.int64()), pa.array(sums)], ["id", "n_tokens", "log_likelihood"])

    together = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return together.applyInArrow(scored, f"id {kind}, n_tokens long, log_likelihood double")


def likelihood_report(spark, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document, in total and per token, under a model of the corpus itself."""
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), load_pieces())
    per_token = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return scores.select(F.col("id").alias("doc_id"), "n_tokens", "log_likelihood", per_token.alias("mean_log_likelihood"))
