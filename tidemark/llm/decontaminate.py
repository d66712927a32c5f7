"""Benchmark passages in documents, found by a prefix-filtered join.

A document contains a benchmark window only if it contains the window's rarest word, so
that one word is all the join needs: words of the documents meet the windows whose rarest
word they are.  The word's place in both gives the only possible start, length bounds
discard starts too near either end, and the words of the window are then compared
exactly.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import broadcast_if_small, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())

#: Windows that one broadcast may hold: some 300 bytes each, so 30 MB at most.
WINDOWS_PER_BROADCAST = 100_000


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    plain = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def benchmark_windows(benchmark: DataFrame, window: int, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(window, items): every run of `window` words, with the items that hold it.

    An item of fewer words is one window; an item without words has none.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words(F.col(text_column)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    runs = items.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("window"))
    return runs.groupBy("window").agg(F.collect_set("item").alias("items"))


def _by_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to each window its word that the documents use least, and that word's place."""
    each = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    vocabulary = each.select("word").distinct()
    # Counted first: each task then sends a word once, however common it is.  A semi join
    # would not do, as Spark may move it below the count and shuffle every single word.
    used = texts.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count().join(vocabulary, "word")
    ranked = each.join(used, "word", "left").fillna(0, ["count"])
    rarest = F.min(F.struct("count", "word", "place")).alias("rarest")
    return ranked.groupBy("window").agg(rarest, F.first("items").alias("items")).select("window", "items", "rarest.word", "rarest.place")


def _covered(runs: Column) -> Column:
    """How many positions lie in at least one of the (start, length) runs."""
    step = lambda seen, run: F.struct(
        (seen["n"] + F.greatest(run["start"] + run["length"] - F.greatest(run["start"], seen["end"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], run["start"] + run["length"]).alias("end"),
    )
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(runs), none, step, lambda seen: seen["n"])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    windows_per_broadcast: int = WINDOWS_PER_BROADCAST,
) -> DataFrame:
    """(id, text_key, n_words, n_hit, items, contaminated) for each document.

    `n_hit` counts the document's words inside any occurrence of a benchmark window;
    `items` are the benchmark items concerned, as sorted strings.  A document is
    contaminated when at least a twentieth of its words are hit.  `text_key` is the
    xxhash64 of the text: repeated rows share one result, and rows that share an id but not
    the text have one each.  A null or wordless text has no words and is clean.

    Larger benchmarks are broadcast in blocks, so the memory taken does not grow with them.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    windows = stored(_by_rarest_word(benchmark_windows(benchmark, window), texts), "benchmark-windows")
    blocks = -(-windows.count() // windows_per_broadcast) or 1
    tokens = texts.select("id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    placed = tokens.select("id", "text_key", "w", F.posexplode_outer("w").alias("at", "token"))
    start = F.col("at") - F.col("place")
    length = F.size("window")
    same = (start >= 0) & (start + length <= F.size("w")) & (F.slice("w", start + 1, length) == F.col("window"))
    first = F.coalesce("at", F.lit(0)) == 0  # keeps a row of every document, for its number of words
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits = placed.join(F.broadcast(part), (F.col("token") == F.col("word")) & same, "left").where(F.col("window").isNotNull() | first)
        run = F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), length.alias("length")))
        hits = hits.select("id", "text_key", F.greatest(F.size("w"), F.lit(0)).alias("n_words"), run.alias("run"), "items")
        found = hits if found is None else found.unionByName(hits)
    grouped = found.groupBy("id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("run").alias("runs"), F.collect_set("items").alias("items")
    )
    counted = grouped.select(
        "id", "text_key", "n_words", _covered(F.col("runs")).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_contamination(documents, benchmark, id_column=id_column, text_column=text_column).where("contaminated")
    bad = found.select(F.col("id").alias("_contaminated_id"), F.col("text_key").alias("_contaminated_key"))
    bad = broadcast_if_small(bad, "contaminated-documents")
    same = documents[id_column].eqNullSafe(bad["_contaminated_id"]) & (F.xxhash64(documents[text_column]) == bad["_contaminated_key"])
    return documents.join(bad, same, "left_anti")


def contamination_report(spark, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items found, and the verdict."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
