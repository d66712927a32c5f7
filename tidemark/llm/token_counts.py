"""Token counts of a corpus for every context length, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces
from tidemark.llm.sentencepiece import PieceModel, encoder_for, load_pieces
from tidemark.llm.storage import stored

#: Lengths whose sums are taken in one task.
_SPAN = 4096


def length_histogram(documents: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """(length, n_docs): how many documents encode to each number of tokens.

    Null and empty texts have length 0.  Each task adds up its own documents first.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = encoder_for(model), {}
        for whole in batches:
            for batch in pieces(whole, "text", 2 << 20):
                _, sizes = encoder.encode(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
                for length, count in zip(*(x.tolist() for x in np.unique(sizes, return_counts=True))):
                    seen[length] = seen.get(length, 0) + count
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["length", "n_docs"])

    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(counted, "length long, n_docs long").groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    * `docs_longer`, `tokens_longer`: documents above the limit, and all their tokens
    * `total_tokens`: tokens of the whole corpus
    * `kept_tokens`: tokens left when every document is cut at the limit
    * `quantile`: the share of documents that fit whole

    For a limit between two rows, take the row below: each further token of context adds
    `docs_longer` to `kept_tokens`, and the other columns are the same.  No documents, no rows.
    """
    # Read twice below; without this, every text would be encoded twice.
    histogram = stored(histogram, "length-histogram")
    rows = histogram.withColumn("span", F.floor(F.col("length") / _SPAN)).withColumn("tokens", F.col("length") * F.col("n_docs"))
    # Suffix sums within a span of lengths, then over the few spans.
    within = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    spans = rows.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(later), zero).alias("docs_later"),
        F.coalesce(F.sum("t").over(later), zero).alias("tokens_later"),
        F.sum("d").over(every).alias("total_docs"),
        F.sum("t").over(every).alias("total_tokens"),
    )
    longer = rows.select(
        "span",
        "length",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(within), zero).alias("d"),
        F.coalesce(F.sum("tokens").over(within), zero).alias("t"),
    ).join(spans, "span")
    longer = longer.withColumn("docs_longer", F.col("d") + F.col("docs_later")).withColumn("tokens_longer", F.col("t") + F.col("tokens_later"))
    return longer.select(
        F.col("length").alias("context_limit"),
        "n_docs",
        "docs_longer",
        "tokens_longer",
        "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("kept_tokens"),
        (1 - F.col("docs_longer") / F.col("total_docs")).alias("quantile"),
    )


def token_count_report(spark, root: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    return context_table(length_histogram(spark.read.parquet(f"{root}/documents.parquet"), load_pieces()))
