"""Losses match two reference n-gram models fitted with leave-one-out over documents."""

import math
import re
from collections import Counter
from statistics import median

import pytest

from scoreloom.llm.language_model import compute_cross_entropy_differences
from scoreloom.llm.queries import target_likeness
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

END = object()


def make_target_df(spark, ids):
    return with_clashing_columns(
        table(spark, "doc_id long", [(doc_id,) for doc_id in ids])
    )


def reference_loss_differences(rows, target_ids, order, backoff):
    texts = [[*re.findall(r"\w+|[^\w\s]+", text or ""), END] for _, text in rows]
    vocab_size = len({token for tokens in texts for token in tokens})
    target_indices = [
        idx
        for idx, (doc_id, _) in enumerate(rows)
        if doc_id is not None and doc_id in target_ids
    ]
    scale = sum(len(texts[idx]) for idx in target_indices) / sum(map(len, texts))

    def extract_ngrams(tokens, context_len):
        contexts = (
            tuple(tokens[i % len(tokens)] for i in range(pos - context_len, pos))
            for pos in range(len(tokens))
        )
        return list(zip(contexts, tokens, strict=True))

    def compute_loss(idx, corpus_indices, weight):
        probs = [1 / vocab_size] * len(texts[idx])
        for context_len in range(order):
            ngrams = [
                ngram
                for i in corpus_indices
                if i != idx
                for ngram in extract_ngrams(texts[i], context_len)
            ]
            ngram_counts, context_counts = Counter(ngrams), Counter(
                context for context, _ in ngrams
            )
            prior = backoff if context_len else vocab_size
            probs = [
                (weight * ngram_counts[ngram] + prior * lower_order_prob)
                / (weight * context_counts[ngram[0]] + prior)
                for ngram, lower_order_prob in zip(
                    extract_ngrams(texts[idx], context_len), probs, strict=True
                )
            ]
        return -sum(map(math.log2, probs)) / len(probs)

    losses = [
        (
            compute_loss(idx, target_indices, 1),
            compute_loss(idx, range(len(rows)), scale),
        )
        for idx in range(len(rows))
    ]
    return [
        (row[0], len(tokens), *pair, pair[0] - pair[1])
        for row, tokens, pair in zip(rows, texts, losses)
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes", "shard_tokens"),
    [(1, 10**6, 10**6), (2, 300, 100), (3, 1000, 7)],
)
def test_edge_case_rows_match_reference_across_block_and_shard_sizes(
    spark, order, block_bytes, shard_tokens
):
    rows = [
        (n, f"{generate_text(n, 40, 60)}, of the Rest!" if n % 3 else "of the of the")
        for n in range(24)
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "alone"),
        (1, rows[1][1]),
        (None, "of the rest"),
    ]
    target_ids = [1, 1, 2, 3, 4, 30, 99, None]
    scores_df = compute_cross_entropy_differences(
        documents(spark, rows),
        make_target_df(spark, target_ids),
        order,
        5.0,
        block_bytes,
        shard_tokens,
    )
    assert_same_rows(
        scores_df.collect(), reference_loss_differences(rows, target_ids, order, 5.0)
    )


def test_text_longer_than_block_is_not_truncated(spark):
    rows = [
        (1, generate_text(1, 100_000, 10**7)),
        (2, generate_text(2, 50)),
        (3, generate_text(3, 50)),
    ]
    scores_df = compute_cross_entropy_differences(
        documents(spark, rows), make_target_df(spark, [1, 2]), 2, 5.0, 10_000, 20_000
    )
    assert_same_rows(
        scores_df.collect(), reference_loss_differences(rows, [1, 2], 2, 5.0)
    )


def test_handles_empty_inputs(spark):
    assert compute_cross_entropy_differences(
        documents(spark, []), make_target_df(spark, [1])
    ).isEmpty()
    uniform_scores_df = compute_cross_entropy_differences(
        documents(spark, [(1, "a b"), (2, "a c")]), make_target_df(spark, [])
    )
    assert collect_sorted_rows(uniform_scores_df) == [
        (1, 3, 2.0, 2.0, 0.0),
        (2, 3, 2.0, 2.0, 0.0),
    ]


def test_query_separates_non_target_documents_by_quality(spark, sample_dir):
    scores_df = target_likeness(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    non_target_rows = scores_df.filter("quality = 0 OR toxic = 1").collect()
    junk_median, good_median = (
        median(row.difference for row in non_target_rows if row.quality == label)
        for label in (0, 1)
    )
    assert junk_median > good_median + 2


def test_query_plan_has_no_hash_partitioning(spark):
    scores_df = compute_cross_entropy_differences(
        documents(spark, [(n, generate_text(n, 9)) for n in range(9)]),
        make_target_df(spark, [1]),
    )
    assert "hashpartitioning" not in get_query_plan(scores_df, "simple")
