"""Documents packed into training sequences of a fixed number of tokens.

Packing is bounded-space online best-fit.  A task holds a fixed number of open
sequences in a bitset keyed by free space: the lowest set bit at or above a piece's length
is the fullest sequence that still takes it.  If none does, a new sequence opens, and where
too many are open, the fullest closes first.  Each task packs its own pieces, in runs taken
longest first, so nothing is shuffled and the waste does not grow with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces as runs_of_rows
from tidemark.llm.storage import stored

CAPACITY = 2048
#: Sequences that a task holds open, and pieces that it takes together, the longest first.
OPEN_SEQUENCES = 4096
LOOK_AHEAD = 2000
#: Words of each kind whose tokens a Python worker remembers; later ones are encoded again when they recur.
REMEMBERED_WORDS = 400_000
#: Signs that are tokens of their own after a letter or digit.
_STOPS = ".,;:!?%"
#: A rare sign that is one token, set between the words that go through the tokenizer together.
_BETWEEN = "^"
_TOGETHER = 100


class WordTokens:
    """Token ids of whole texts by a tokenizer that never joins across white space.

    Every different word goes through the tokenizer once, without the stops at its end;
    the ids of a text are then gathered from those of its words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.between,) = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.cores: dict[str, list[int]] = {"": []}
        self.place = {"": 0}
        self.starts, self.lengths, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _tokenized(self, parts: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each part with its ids; all go through the tokenizer as one text, with a sign between them.

        Parts that hold the sign, or a character that the tokenizer turns into it, would add
        more of it to the result.  These are then encoded one by one.
        """
        ids = self.tokenizer.encode_batch_fast([f" {_BETWEEN} ".join(parts)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(np.array(ids, np.int64) == self.between).tolist()
        if len(ends) != len(parts) - 1:
            return zip(parts, [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        return zip(parts, [ids[start + 1 : end] for start, end in zip([-1, *ends], [*ends, len(ids)])])

    def _encoded(self, words: list[str]) -> list[list[int]]:
        parts = []
        for word in words:
            core = word.rstrip(_STOPS)
            if word.isascii() and core[-1:].isalnum():
                parts.append((core.lower(), word[len(core) :]))
            else:
                parts.append((word, ""))
        known, found = self.cores, {}
        if new := [part for part in dict.fromkeys(p for pair in parts for p in pair) if part not in known]:
            found = {part: ids for i in range(0, len(new), _TOGETHER) for part, ids in self._tokenized(new[i : i + _TOGETHER])}
            if len(known) < REMEMBERED_WORDS:
                known.update(found)
        ids_of = lambda part: found[part] if part in found else known[part]
        return [ids_of(core) + ids_of(stops) for core, stops in parts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = [word for part in split for word in part]
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        starts, lengths, ids = self.starts, self.lengths, self.ids
        if (new := np.flatnonzero(at < 0)).size:
            first: dict[str, int] = {}
            at[new] = [len(starts) + first.setdefault(words[i], len(first)) for i in new.tolist()]
            found = self._encoded(list(first))
            counts = np.fromiter(map(len, found), np.int64, len(found))
            starts = np.concatenate([starts, len(ids) + np.cumsum(counts) - counts])
            lengths = np.concatenate([lengths, counts])
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))])
            if len(starts) <= REMEMBERED_WORDS:
                self.place.update(zip(first, range(len(self.place), len(starts))))
                self.starts, self.lengths, self.ids = starts, lengths, ids
        lengths = lengths[at]
        ends = np.cumsum(lengths)
        ids = ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends + lengths, lengths)] if len(at) else ids[:0]
        last = np.cumsum([len(part) for part in split])
        return ids, np.diff(ends[last - 1], prepend=0)


_encoders: dict[str, WordTokens] = {}


def _encoder(path: str) -> WordTokens:
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = WordTokens(path)
    return _encoders[path]


def token_pieces(
    documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): the token ids of every whole text, ended by `end_id`.

    Only texts of more than `capacity` tokens are cut; `start` counts the ids before a
    piece, which holds its ids as unsigned 32-bit little-endian integers.  A null text
    counts as an empty one, whose one piece is the end.  Other columns are dropped.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for whole in batches:
            for batch in runs_of_rows(whole, "text", 2 << 20):
                found, sizes = encoder.encode(batch.column("text").fill_null("").to_pylist())
                ids = np.insert(found, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(batch)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                bounds = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids.tobytes())])
                columns = [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), binary]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences with room left, in a bitset keyed by free space."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.some_with = 0  # bit f is set while a sequence with f free places is open
        self.count = self.opened = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.some_with ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        if fitting := self.some_with >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.most_open:  # the fullest closes
                self._take((self.some_with & -self.some_with).bit_length() - 1)
            free, sequence = self.capacity, self.opened
            self.opened += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.some_with |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """All rows and columns of stored pieces, with `sequence_id` and `offset` appended.

    Each task of the scan packs the pieces that it reads.  `length` must lie between 1 and
    `capacity`.  Input columns named like the new ones are replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    names = [*kept.columns, "sequence_id", "offset"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "sequence_id long", "offset long"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for whole in batches:
            for first in range(0, len(whole), LOOK_AHEAD):
                batch = whole.slice(first, LOOK_AHEAD)
                lengths = batch.column("length").to_numpy()
                order = np.argsort(-lengths, kind="stable")
                placed = np.empty((len(batch), 2), np.int64)
                placed[order] = [sequences.place(n) for n in lengths[order].tolist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + task), pa.array(placed[:, 1].copy())], names)

    return kept.mapInArrow(packed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, its pieces joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_report(spark, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces, "token-pieces"))
