"""Main text of web pages: a bidirectional LSTM labels every block of a page.

A page is cut into blocks at its block-level tags.  Each block is described by hashed
vectors of its tag path (names, classes and ids of the open elements) and of its words,
with its length and share of link text.  The network reads the blocks in order from both
ends, so every label takes the whole page into account.  It is trained with numpy on a
bounded sample of the pages themselves: blocks whose surroundings say plainly what they are
(article, nav, footer, ...) serve as examples, next to inserted boilerplate of known kinds.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces

# A quote opens a value only after "="; elsewhere in a tag it is part of a name.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!?/?[A-Za-z](?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+>|<|[^<]+", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SILENT = frozenset("script style noscript template svg head title textarea select iframe object".split())
_RAW = frozenset("script style title textarea".split())
_IN_HEAD = frozenset("html head title style script noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Element names, classes and ids that tell what a part of a page is.
BOILERPLATE = frozenset(
    "nav menu navbar breadcrumb header masthead footer aside sidebar related widget ad ads advert advertisement banner sponsor promo cookie consent "
    "notice popup modal newsletter subscribe form button login search share social comment comments reply disqus".split()
)
CONTENT = frozenset("article main content post entry story".split())

_WIDTH, _HIDDEN = 24, 24
INPUTS = 2 * _WIDTH + 3
#: Characters of a block that training sees.
_TRAINED_CHARS = 20_000
_BLOCKS = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("text", pa.string()), ("linked", pa.int64())]))


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def split_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order; character references decoded, white space as written.

    Scripts, styles, comments and the head have no blocks.  Unclosed elements end with the
    element around them; an unclosed head ends at the body, or at the first text or element
    that cannot stand in it.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    block, silent = None, 0
    closed = page.rfind(">") + 1  # no tag ends after this place
    tokens = _TOKEN.finditer(page[:closed] + re.sub("<(?=/?[A-Za-z])", "&lt;", page[closed:]))
    raw_end = 0
    for token in tokens:
        if token.start() < raw_end:
            continue
        part = token[0]
        if part[0] != "<" or part == "<":
            if stack and stack[-1][0] == "head" and part.strip():
                stack.pop()
                silent -= 1
                path = tuple(w for _, words in stack for w in words)
            if not silent:
                if block is None:
                    block = Block(path)
                    blocks.append(block)
                text = html.unescape(part)
                block.parts.append(text)
                if any(name == "a" for name, _ in stack):
                    block.linked += len(text)
            continue
        if part[1] == "!":
            continue
        closing = part[1] == "/"
        name = re.match(r"</?([A-Za-z][^\s/>]*)", part)[1].lower()
        if name == "br" and block is not None:
            block.parts.append(" ")
        if name in _VOID:
            continue
        if name not in _INLINE:
            block = None
        if closing:
            if any(open_name == name for open_name, _ in stack):
                while True:
                    last, _ = stack.pop()
                    silent -= last in _SILENT
                    if last == name:
                        break
        elif not part.endswith("/>"):
            if any(open_name == "head" for open_name, _ in stack) and (name == "body" or stack[-1][0] == "head" and name not in _IN_HEAD):
                while True:
                    last, _ = stack.pop()
                    silent -= last in _SILENT
                    if last == "head":
                        break
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            words = [w for groups in _NAMED.findall(part) for w in re.findall(r"[a-z]+", "".join(groups).lower())]
            stack.append((name, (name, *words)))
            silent += name in _SILENT
            if name in _RAW:
                end = re.compile(f"</{name}", re.I | re.A).search(page, token.end())
                raw_end = end.start() if end else len(page)
        path = tuple(w for _, words in stack for w in words)
    return [b for b in blocks if b.text]


#: One random vector for each value that words are hashed to.
_VECTORS = np.random.default_rng(7).standard_normal((1 << 14, _WIDTH)).astype(np.float32)


def _vectors(words: set[bytes]) -> np.ndarray:
    return _VECTORS[sorted({zlib.crc32(word) % len(_VECTORS) for word in words})]


@lru_cache(10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    found = _vectors({b"<" + name.encode() for name in set(path) - _INLINE - {"html", "body", "div"}})
    return found.sum(axis=0) / np.sqrt(max(len(found), 1))


def describe(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words (the mean over all of them), length and link share."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(rows, blocks):
        row[:_WIDTH] = _path_vector(block.path)
        text = block.text
        row[_WIDTH : 2 * _WIDTH] = _vectors(set(text.lower().encode().split())).mean(axis=0)
        row[2 * _WIDTH :] = np.log1p(len(text)) / 5, min(1, block.linked / len(text)), text[-1] in ".!?"
    return rows


Weights = dict[str, np.ndarray]


def _initial() -> Weights:
    random = np.random.default_rng(3)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"out": draw(2 * _HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in ("forth", "back"):
        weights[side] = draw(INPUTS + _HIDDEN, 4 * _HIDDEN)
        weights[side + "_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), _HIDDEN)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(weights: Weights, side: str, rows: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM states for a batch (pages, blocks, inputs); places without a block keep the state."""
    steps = range(rows.shape[1]) if side == "forth" else range(rows.shape[1] - 1, -1, -1)
    state = cell = np.zeros((len(rows), _HIDDEN), np.float32)
    states, trace = np.zeros((*rows.shape[:2], _HIDDEN), np.float32), []
    for t in steps:
        inputs = np.concatenate([rows[:, t], state], axis=1)
        raw = inputs @ weights[side] + weights[side + "_bias"]
        gate = _sigmoid(raw[:, : 3 * _HIDDEN])
        enter, keep, leave = np.split(gate, 3, axis=1)
        new = np.tanh(raw[:, 3 * _HIDDEN :])
        on = there[:, t, None]
        before, cell = cell, np.where(on, keep * cell + enter * new, cell)
        squashed = np.tanh(cell)
        state = np.where(on, leave * squashed, state)
        states[:, t] = state
        trace.append((t, inputs, enter, keep, leave, new, before, squashed, on))
    return states, trace


def _label(weights: Weights, rows: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
    read = {side: _read(weights, side, rows, there) for side in ("forth", "back")}
    states = np.concatenate([read["forth"][0], read["back"][0]], axis=2)
    return _sigmoid(states @ weights["out"] + weights["bias"]), states, {side: trace for side, (_, trace) in read.items()}


def _slopes(weights: Weights, rows: np.ndarray, there: np.ndarray, truth: np.ndarray, counted: np.ndarray) -> Weights:
    """Gradient of the mean logarithmic loss over the counted blocks."""
    guess, states, traces = _label(weights, rows, there)
    error = (guess - truth) * counted / max(counted.sum(), 1)
    slopes = {"out": np.einsum("pt,pth->h", error, states), "bias": error.sum(keepdims=True).reshape(1)}
    for side, part in (("forth", slice(0, _HIDDEN)), ("back", slice(_HIDDEN, None))):
        direct = error[..., None] * weights["out"][part]
        slope, bias = np.zeros_like(weights[side]), np.zeros_like(weights[side + "_bias"])
        d_state = d_cell = np.zeros((len(rows), _HIDDEN), np.float32)
        for t, inputs, enter, keep, leave, new, before, squashed, on in reversed(traces[side]):
            d_state = d_state + direct[:, t]
            inner = d_cell + d_state * leave * (1 - squashed**2)
            raw = [inner * new * enter * (1 - enter), inner * before * keep * (1 - keep), d_state * squashed * leave * (1 - leave), inner * enter * (1 - new**2)]
            raw = np.concatenate(raw, axis=1) * on
            slope += inputs.T @ raw
            bias += raw.sum(axis=0)
            d_cell = np.where(on, inner * keep, d_cell)
            d_state = np.where(on, raw @ weights[side][INPUTS:].T, d_state)
        slopes[side], slopes[side + "_bias"] = slope, bias
    return slopes


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.zeros((len(pages), max(map(len, pages)), INPUTS), np.float32)
    there = np.zeros(rows.shape[:2], bool)
    for i, page in enumerate(pages):
        rows[i, : len(page)], there[i, : len(page)] = page, True
    return rows, there


def _example(blocks: list[Block], spare: list[str], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A page as a training sequence, with labels: 1 content, 0 boilerplate, -1 unknown.

    Boilerplate of random kinds is inserted with texts of other pages, before, inside and
    after the content; at times content loses the names that give it away.
    """
    blocks = list(blocks)
    names = sorted(BOILERPLATE)
    for _ in range(random.integers(0, 5) if spare else 0):
        words = spare[random.integers(len(spare))].split()
        start, at = random.integers(len(words)), random.integers(len(blocks) + 1)
        around = blocks[min(at, len(blocks) - 1)].path if random.random() < 0.5 else ("html", "body")
        for _ in range(random.integers(1, 4)):
            text = " ".join(words[start : start + random.integers(2, 40)])
            blocks.insert(at, Block((*around, "div", names[random.integers(len(names))], "p"), [text]))
    labels = [0 if BOILERPLATE & set(b.path) else 1 if CONTENT & set(b.path) else -1 for b in blocks]
    if random.random() < 0.3:
        blocks = [Block(tuple(n for n in b.path if n not in CONTENT), b.parts, b.linked) for b in blocks]
    return describe(blocks), np.array(labels)


def _windows(longest: int):
    """A step that cuts from each page one run of at most `longest` blocks: from its start, middle or end."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, page in zip(batch.column("key").to_pylist(), batch.column("html").to_pylist()):
                blocks = split_blocks(page)
                first = max(len(blocks) - longest, 0) * (key % 3) // 2
                rows = [{"path": b.path, "text": b.text[:_TRAINED_CHARS], "linked": b.linked} for b in blocks[first : first + longest]]
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([rows], _BLOCKS)], ["key", "blocks"])

    return windows


def fit_labeller(pages: DataFrame, html_column: str = "html", sample: int = 300, longest: int = 60, turns: int = 12) -> Weights:
    """Train on at most `sample` pages, chosen by their hash, with at most `longest` blocks in a row of each.

    These bounds hold for training alone.  Without pages the network stays untrained.
    """
    rows = pages.select(F.xxhash64(html_column).alias("key"), F.col(html_column).cast("string").alias("html")).where("length(html) > 0")
    keys = [row["key"] for row in rows.select("key").distinct().orderBy("key").limit(sample).collect()]
    chosen = rows.where(F.col("key").isin(keys)).mapInArrow(_windows(longest), "key long, blocks array<struct<path: array<string>, text: string, linked: long>>")
    found = {row["key"]: row["blocks"] for row in chosen.collect()} if keys else {}
    split = [[Block(tuple(b["path"]), [b["text"]], b["linked"]) for b in found[key]] for key in sorted(found) if found[key]]
    spare = [b.text for blocks in split for b in blocks[:5]]
    weights, random = _initial(), np.random.default_rng(5)
    mean, square, step = {k: 0 * w for k, w in weights.items()}, {k: 0 * w for k, w in weights.items()}, 0
    for _ in range(turns):
        examples = [_example(blocks, spare, random) for blocks in split]
        examples.sort(key=lambda e: len(e[1]))
        batches = [examples[i : i + 16] for i in range(0, len(examples), 16)]
        for i in random.permutation(len(batches)):
            rows_, there = _padded([e[0] for e in batches[i]])
            truth = np.full(there.shape, -1)
            truth[there] = np.concatenate([e[1] for e in batches[i]])
            step += 1
            for name, slope in _slopes(weights, rows_, there, truth == 1, truth >= 0).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                weights[name] = weights[name] - 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _main_texts(weights: Weights, pages: list[str]) -> list[str]:
    split = [split_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if split[i]), key=lambda i: len(split[i]))
    start = 0
    while start < len(order):  # pages of like length together, some thousand blocks at once
        stop = start + 1
        while stop < len(order) and len(split[order[stop]]) * (stop - start + 1) <= 5000:
            stop += 1
        some = order[start:stop]
        labels = _label(weights, *_padded([describe(split[i]) for i in some]))[0]
        for i, row in zip(some, labels):
            texts[i] = " ".join(block.text for block, label in zip(split[i], row) if label > 0.5)
        start = stop
    return texts


def extract_main_text(pages: DataFrame, weights: Weights, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """(id, text) for every row: the blocks labelled as content, joined by one space in page order.

    A null or empty page, or one without content, has the empty text; repeated rows each
    give a row.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).cast("string").alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "html", 2 << 20):
                texts = _main_texts(weights, batch.column("html").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(extracted, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def main_text_report(spark, root: str) -> DataFrame:
    """The main text of every page, with its address and length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), fit_labeller(pages), id_column="page")
    return found.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))
