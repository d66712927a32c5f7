"""Truncated totals against a sum over all documents."""

from tidemark.llm.token_counts import context_table


def test_context_table_equals_brute_force(spark):
    lengths = [0, 2, 2, 5, 4095, 4096, 9000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "length long, n_docs long")
    found = {r.context_limit: (r.docs_longer, r.tokens_longer, r.kept_tokens) for r in context_table(histogram).collect()}
    assert found == {
        k: (sum(n > k for n in lengths), sum(n for n in lengths if n > k), sum(min(n, k) for n in lengths)) for k in set(lengths)
    }
    assert context_table(histogram.where("false")).count() == 0
