"""SentencePiece encoding and decoding of whole columns with numpy.

A text is cut where no piece can reach across (before each run of spaces), so every
different word is encoded once per task.  New words of equal length advance together
through a Viterbi pass: substring hashes probe the sorted piece keys, and for each end
position the best admissible piece is kept with its backpointer.

For a byte-pair model, a piece is admissible after another if merging their joint text
would end in just those two pieces.  Exactly one piece per position is, so the path
found is the segmentation that the SentencePiece library gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces as runs_of_rows

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 40
#: The number of last characters that bound how long a piece can be.
_TAIL = 3
#: Words that a Python worker remembers, some 200 bytes each; later ones are encoded again when they recur.
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair SentencePiece vocabulary as arrays; identity normalisation is assumed.

    `keys` and `ids` are the sorted hashes of the pieces and the pieces themselves;
    `rank` says when a piece is merged (-1: a single character), `left` and `right` from
    what; `pairs` and `pair_rank` hold every mergeable pair, `tails` and `tail_lengths` the
    hashed last characters of the longer pieces with their lengths.  The id `len(surface)` stands
    for a character without a piece, which is written as its bytes.
    """

    surface: tuple[bytes, ...]
    byte_ids: tuple[int, ...]
    keys: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    tails: np.ndarray
    tail_lengths: np.ndarray
    longest: int


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of the prefixes of each row of code points; found[j] has those of length j."""
    found = np.zeros((codes.shape[1] + 1, codes.shape[0]), np.uint64)
    for j in range(codes.shape[1]):
        found[j + 1] = found[j] * _BASE + codes[:, j] + np.uint64(1)
    return found


def _merge(symbols: list[int], merged: dict[tuple[int, int], tuple[int, int]]) -> tuple[list[int], tuple[int, int]]:
    """Merge the best pair, the leftmost among equals, until none is left; also the last pair merged."""
    last = (-1, -1)
    while found := min(((merged[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merged), default=None):
        i = found[1]
        last = (symbols[i], symbols[i + 1])
        symbols = [*symbols[:i], merged[last][1], *symbols[i + 2 :]]
    return symbols, last


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a byte-pair `.model` file; by default the one in the folder TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.vocab_size()
    text = [model.id_to_piece(i) for i in range(size)]
    plain = {text[i]: i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    when = {i: int(-model.get_score(i)) for i in plain.values()}
    merged = {}
    for word, i in plain.items():
        for cut in range(1, len(word)):
            if (a := plain.get(word[:cut])) is not None and (b := plain.get(word[cut:])) is not None:
                merged[a, b] = (when[i], i)
    rank, left, right = np.full(size + 1, -1), np.full(size + 1, -1), np.full(size + 1, -1)
    usable = []
    for word, i in plain.items():
        if len(word) > 1:
            symbols, (left[i], right[i]) = _merge([plain.get(c, size) for c in word], merged)
            rank[i] = when[i]
            if symbols != [i]:
                continue
        usable.append((word, i))
    hashed = lambda word: int(_hashes(np.array([[ord(c) for c in word]], np.uint64))[-1, 0])
    key = {hashed(word): i for word, i in usable}
    tails = {}
    for word, _ in usable:
        if len(word) > _TAIL:
            tails[word[-_TAIL:]] = max(tails.get(word[-_TAIL:], 0), len(word))
    keys = np.array(sorted(key), np.uint64)
    pairs = np.array(sorted((a * (size + 1) + b, r) for (a, b), (r, _) in merged.items()), np.int64)
    bytes_at = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    surface = [t.replace(SPACE, " ").encode() if i in when else b"" for i, t in enumerate(text)]
    for b, i in enumerate(bytes_at):
        surface[i] = bytes([b])
    return PieceModel(
        tuple(surface), bytes_at, keys, np.array([key[int(k)] for k in keys]), rank, left, right, pairs[:, 0].copy(), pairs[:, 1].copy(),
        np.array([hashed(t) for t in tails], np.uint64), np.array(list(tails.values()), np.int8), max(map(len, plain))
    )


class _Lookup:
    """Values by sorted key.  A table of key prefixes settles most misses without a search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.keys, self.values, self.missing = keys, values, missing
        self.taken = np.zeros(1 << 20, bool)
        self.taken[_slot(keys)] = True

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        found = np.full(len(wanted), self.missing)
        likely = np.flatnonzero(self.taken[_slot(wanted)])
        some = wanted[likely]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == some, self.values[at], self.missing)
        return found


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * _BASE) >> np.uint64(44)


def _admissible(model: PieceModel, merge_time: _Lookup, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the text of a[i] and b[i] ends in these two pieces.

    Undoes the merges of both sides, latest first: had the symbols then facing each other
    merged sooner than the merge undone, the pieces would never have formed.
    """
    good = np.ones(len(a), bool)
    rows, until, size = np.arange(len(a)), np.full(len(a), _NEVER), len(model.rank)
    while len(rows):
        sooner = merge_time(a * size + b) < until
        good[rows[sooner]] = False
        on = ~sooner & ((model.rank[a] >= 0) | (model.rank[b] >= 0))
        rows, a, b = rows[on], a[on], b[on]
        undo_left = model.rank[a] > model.rank[b]
        # Equal merges run from left to right, so one across the border precedes one on its right.
        until = np.where(undo_left, model.rank[a], model.rank[b] + 1)
        a, b = np.where(undo_left, model.right[a], a), np.where(undo_left, b, model.left[b])
    return good


class _Tables:
    """What the Viterbi pass looks up, with the answers already found."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.piece_of, self.merge_time = _Lookup(model.keys, model.ids, -1), _Lookup(model.pairs, model.pair_rank, _NEVER)
        self.asked, self.answer = np.full(1 << 20, -1), np.zeros(1 << 20, bool)
        self.reach = np.full(1 << 20, _TAIL, np.int8)
        np.maximum.at(self.reach, _slot(model.tails), model.tail_lengths)

    def admissible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * len(self.model.rank) + b
        slot = _slot(pair)
        good = self.answer[slot]
        if (new := np.flatnonzero(self.asked[slot] != pair)).size:
            good[new] = _admissible(self.model, self.merge_time, a[new], b[new])
            pair, place = np.unique(pair[new], return_index=True)
            slot, at = np.unique(slot[new][place], return_index=True)  # one pair for each slot
            self.asked[slot], self.answer[slot] = pair[at], good[new][place][at]
        return good


def _encode_equal(tables: _Tables, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of words of equal length, one row of code points each.

    Returns the pieces of all words in a row, the character each starts at, and how many
    pieces each word has.
    """
    model = tables.model
    count, length = codes.shape
    unknown = len(model.surface)
    hashes = _hashes(codes.astype(np.uint64))
    piece = np.full((length + 1, count), -1)
    back = np.zeros((length + 1, count), np.int64)
    powers = _BASE ** np.arange(model.longest + 1, dtype=np.uint64)
    for end in range(1, length + 1):
        open_rows = np.arange(count)
        reach = tables.reach[_slot(hashes[end] - hashes[end - _TAIL] * powers[_TAIL])] if end > _TAIL else np.full(count, end)
        for size in range(min(end, model.longest), 0, -1):
            start = end - size
            some = open_rows[reach[open_rows] >= size] if size > _TAIL else open_rows
            if not len(some):
                continue
            ids = tables.piece_of(hashes[end, some] - hashes[start, some] * powers[size])
            if size == 1:
                ids[ids < 0] = unknown
            held = np.flatnonzero(ids >= 0)
            if start and len(held):
                held = held[tables.admissible(piece[start, some[held]], ids[held])]
            if not len(held):
                continue
            piece[end, some[held]] = ids[held]
            back[end, some[held]] = start
            open_rows = open_rows[piece[end, open_rows] < 0]
            if not len(open_rows):
                break
    rows, at = np.arange(count), np.full(count, length)
    used = np.zeros((count, length), bool)
    chosen = np.zeros((count, length), np.int64)
    while len(rows):
        start = back[at, rows]
        used[rows, start] = True
        chosen[rows, start] = piece[at, rows]
        rows, at = rows[start > 0], start[start > 0]
    return chosen[used], np.nonzero(used)[1], used.sum(axis=1)


def encode_words(tables: _Tables, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in a row, and how many each word has.

    Spaces must already be written as SPACE; no word may be empty.
    """
    model = tables.model
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    tokens, counts = [np.empty(0, np.int64)], np.zeros(len(words), np.int64)
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(words) else []:
        length = int(sizes[rows[0]])
        for first in range(0, len(rows), step := max(1, 400_000 // length)):
            some = rows[first : first + step]
            codes = np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), np.uint32).reshape(-1, length)
            found, starts, counts[some] = _encode_equal(tables, codes)
            if (odd := np.flatnonzero(found == len(model.surface))).size:  # characters without a piece become bytes
                word = np.repeat(np.arange(len(some)), counts[some])
                spelled = [[model.byte_ids[b] for b in chr(codes[word[i], starts[i]]).encode()] for i in odd]
                np.add.at(counts, some[word[odd]], [len(s) - 1 for s in spelled])
                between = np.split(found, odd)
                found = np.concatenate([between[0], *(part for s, rest in zip(spelled, between[1:]) for part in (s, rest[1:]))]).astype(np.int64)
            tokens.append(found)
    place = np.empty(len(words), np.int64)
    place[order] = np.cumsum(counts[order]) - counts[order]
    ends = np.cumsum(counts)
    flat = np.concatenate(tokens)
    return flat[np.arange(len(flat)) + np.repeat(place - ends + counts, counts)], counts


class _Encoder:
    """Encodes texts; remembers the pieces of the first words it sees."""

    def __init__(self, model: PieceModel):
        self.tables = _Tables(model)
        self.place = {b"\xfe": 0}  # stands for the end of a text
        self.starts, self.lengths, self.tokens = np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0, np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces in a row, and how many each text has."""
        joined = (b" " + b"\xfe ".join(texts) + b"\xfe").replace(b" ", b"\xff ").replace(b" \xff", b" ").replace(b"\xfe", b"\xff\xfe")
        words = joined.split(b"\xff")[1:]
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        starts, lengths, tokens = self.starts, self.lengths, self.tokens
        if (new := np.flatnonzero(at < 0)).size:
            first = {}
            at[new] = [len(starts) + first.setdefault(words[i], len(first)) for i in new.tolist()]
            more, counts = encode_words(self.tables, [word.decode().replace(" ", SPACE) for word in first])
            starts = np.concatenate([starts, len(tokens) + np.cumsum(counts) - counts])
            lengths, tokens = np.concatenate([lengths, counts]), np.concatenate([tokens, more.astype(np.int32)])
            if len(starts) <= REMEMBERED_WORDS:
                self.place.update(zip(first, range(len(self.place), len(starts))))
                self.starts, self.lengths, self.tokens = starts, lengths, tokens
        lengths = lengths[at]
        ends = np.cumsum(lengths)
        tokens = tokens[np.arange(ends[-1]) + np.repeat(starts[at] - ends + lengths, lengths)]
        sizes = np.diff(ends[at == 0], prepend=0)
        empty = np.array([not text for text in texts])
        if empty.any():  # the space set before every text is no text of its own
            tokens, sizes = tokens[~np.repeat(empty, sizes)], np.where(empty, 0, sizes)
        return tokens, sizes


_encoders: dict[int, _Encoder] = {}


def encoder_for(model: PieceModel) -> _Encoder:
    """The worker's encoder for this model; it outlives tasks, as words recur in all of them."""
    key = hash(model.surface)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _Encoder(model)
    return _encoders[key]


def _appended(df: DataFrame, name: str, kind: str) -> tuple[DataFrame, str, list[str]]:
    kept = df.drop(name)
    return kept, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{name}` {kind}"]), [*kept.columns, name]


def _encoding(model: PieceModel, text_column: str, names: list[str]):
    """A step that appends the piece ids of a text column to batches."""
    place = names.index(text_column)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model)
        for whole in batches:
            for batch in runs_of_rows(whole, text_column, 2 << 20):
                texts = batch.column(place)
                tokens, sizes = encoder.encode(texts.fill_null("").cast(pa.binary()).to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append(texts.is_null().to_numpy(False), False))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(tokens))], names)

    return encoded


def _decoding(model: PieceModel, pieces_column: str, names: list[str]):
    """A step that appends the text of a column of piece ids to batches."""
    place = names.index(pieces_column)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.array(model.surface, object)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                lists = batch.column(place)
                parts, bounds = spelled[lists.values.to_numpy(False)], lists.offsets.to_numpy()
                texts = [b"".join(parts[a:b].tolist())[1:].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(False))], names)

    return decoded


def encode_texts(documents: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """All rows and columns, with the piece ids of the whole text appended as `pieces`.

    A null text has null pieces, an empty one none.  An input column of that name is replaced.
    """
    kept, schema, names = _appended(documents, "pieces", "array<int>")
    return kept.mapInArrow(_encoding(model, text_column, names), schema)


def decode_pieces(encoded: DataFrame, model: PieceModel, pieces_column: str = "pieces") -> DataFrame:
    """All rows and columns, with the text that the pieces spell appended as `decoded`.

    Null pieces give null, no pieces the empty text, bytes that are no UTF-8 the
    replacement character.  An input column of that name is replaced.
    """
    kept, schema, names = _appended(encoded, "decoded", "string")
    return kept.mapInArrow(_decoding(model, pieces_column, names), schema)


def encode_and_decode(documents: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """`encode_texts` and `decode_pieces` in one step, so that each task needs one Python worker."""
    kept, schema, names = _appended(documents.drop("pieces"), "decoded", "string")
    names = [*names[:-1], "pieces", "decoded"]
    schema = schema.removesuffix("`decoded` string") + "`pieces` array<int>, `decoded` string"
    encoded, decoded = _encoding(model, text_column, names[:-1]), _decoding(model, "pieces", names)
    return kept.mapInArrow(lambda batches: decoded(encoded(batches)), schema)


def piece_report(spark, root: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the same text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = encode_and_decode(documents, load_pieces())
    return decoded.select(
        "doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")
    )
