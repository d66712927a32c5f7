"""Language identification with string kernels.

Texts are compared by the byte 1-, 2- and 3-grams that they hold (presence, not
counts: a blended spectrum kernel).  A Nyström approximation over landmark texts
makes the kernel ridge regressions, one per language against the rest, small enough to
solve with numpy; scoring a batch is a product of its presence matrix with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import utf8_rows

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_BITS = 7
#: Parts of each language from which equally many texts are learned.
_SLICES = 10


def _symbols() -> np.ndarray:
    """Byte to symbol: 0 for ASCII other than letters, case folded, also in two-byte Latin letters."""
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = 1 + i
    table[0x80:0xC0] = 27 + (np.arange(64) & 31)
    table[0xC0:] = 59 + np.arange(64)
    return table


def _grams(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Codes of all 1-, 2- and 3-grams of a text; a gram starts with a symbol other than 0 or precedes one."""
    padded = np.zeros(len(data) + 4, np.int32)
    padded[2:-2] = table[data]
    pairs = (padded[:-1] << _BITS) | padded[1:]
    return np.concatenate([padded[2:-2], pairs, (pairs[:-1] << _BITS) | padded[2:]])


@dataclass(frozen=True)
class LanguageModel:
    """`weights[i]` are the scores that n-gram `grams[i]` adds for each language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


def _sampled_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _symbols()
    for batch in batches:
        data, bounds = utf8_rows(batch.column("text"))
        found = [np.unique(_grams(data[a:b], table)).astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("key"), pa.array(found, pa.binary())], ["lang", "key", "grams"])


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = 300,
    landmarks: int = 240,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit on at most `per_language` different texts of each language, chosen by their hash.

    Rows without text or language are left out.  With no rows at all, the model knows no
    language and finds every text undetermined.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )
    rows = rows.withColumn("key", F.xxhash64("text"))
    # Slices of the hash share the choice, so that no task sees all texts of a common language.
    slices = min(_SLICES, per_language)
    first = Window.partitionBy("lang", F.pmod("key", F.lit(slices))).orderBy("key")
    chosen = rows.select("lang", "key").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language // slices)
    keys = sorted({row["key"] for row in chosen.select("key").collect()})
    if not keys:
        return LanguageModel((), np.empty(0, np.int64), np.empty((0, 0), np.float32))
    sample = rows.where(F.col("key").isin(keys)).dropDuplicates(["lang", "key"])
    sample = sorted(
        sample.mapInArrow(_sampled_grams, "lang string, key long, grams binary").collect(), key=lambda row: (row["key"], row["lang"])
    )
    sets = [np.frombuffer(row["grams"], np.int32) for row in sample]
    languages = tuple(sorted({row["lang"] for row in sample}))
    at = _landmark_rows([row["lang"] for row in sample], landmarks)
    grams = np.unique(np.concatenate([sets[i] for i in at]))
    presence = np.zeros((len(sets), len(grams)), np.float32)
    for row, found in zip(presence, sets):
        row[np.searchsorted(grams, np.intersect1d(grams, found, assume_unique=True))] = 1
    presence /= np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
    truth = np.array([[row["lang"] == language for language in languages] for row in sample], np.float64)
    kernel = (presence @ presence[at].T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[at])
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    solved = np.linalg.solve(features.T @ features + ridge * len(sets) * np.eye(features.shape[1]), features.T @ truth)
    return LanguageModel(languages, grams.astype(np.int64), (presence[at].T @ (root @ solved)).astype(np.float32))


def _landmark_rows(languages: list[str], most: int) -> list[int]:
    """Rows of every language in turn, `most` at most, but one per language at least."""
    turn: dict[str, int] = {}
    order = []
    for i, language in enumerate(languages):
        turn[language] = turn.get(language, -1) + 1
        order.append((turn[language], i))
    return [i for _, i in sorted(order)[: max(most, len(turn))]]


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """All rows and columns, with `lang_pred` and `score` (0 to 1) appended.

    Reads nothing but the whole text.  A text that is null or has no letter gets `und` and
    score 0; ties go to the language first in the alphabet.  Columns of the input with
    those two names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, lang_pred string, score double"
    place = kept.columns.index(text_column)
    names_out = [*kept.columns, "lang_pred", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _symbols()
        present = np.zeros(1 << 3 * _BITS, np.float32)
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                data, bounds = utf8_rows(batch.column(place))
                known = np.zeros((len(batch), len(model.grams)), np.float32)
                for row, a, b in zip(known, bounds, bounds[1:]):
                    codes = _grams(data[a:b], table)
                    present[codes] = 1
                    np.take(present, model.grams, out=row)
                    present[codes] = 0
                scores = np.zeros((len(batch), 1), np.float32)
                if model.languages:
                    scores = known @ model.weights / np.sqrt(np.maximum(known.sum(axis=1, keepdims=True), 1))
                best = scores.argmax(axis=1)
                worded = [bool(model.languages and text and _LETTER.search(text)) for text in batch.column(place).to_pylist()]
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, worded)]
                values = np.where(worded, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(values)], names_out)

    return kept.mapInArrow(scored, schema)


def language_report(spark, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    `held_out` marks the third that the model has not seen, for measuring accuracy.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
