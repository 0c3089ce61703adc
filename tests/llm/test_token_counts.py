"""Tests for token counts and the totals, quantiles and context-limit truncation derived from their histogram."""

import math
import os
import random
from fractions import Fraction

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreloom.llm.queries import CONTEXT_LIMITS, token_length_profile
from scoreloom.llm.token_counts import build_length_histogram, build_length_profile
from scoreloom.llm.tokenization import compute_token_lengths
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, "<|endoftext|> naïve 漢字"),
    *[(4, "it's")] * 2,
    (None, generate_text(0, 50_000)),
]


def get_reference_token_counter(filename):
    """Return a reference token counter. For tiktoken rank files, use the equivalent Hugging Face tokenizer."""
    path = f"{os.environ['TOKENIZER_DIR']}/{filename.replace('.tiktoken', '.json')}"
    if filename.endswith(".model"):
        return lambda text: len(
            SentencePieceProcessor(model_file=path).encode(text or "")
        )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_lengths_match_reference_for_each_tokenizer_format(spark, name):
    lengths_df = compute_token_lengths(
        documents(spark, EDGE_CASE_TEXTS), f"{os.environ['TOKENIZER_DIR']}/{name}"
    )
    count_tokens = get_reference_token_counter(name)
    assert_same_rows(
        lengths_df.collect(),
        [(doc_id, count_tokens(text)) for doc_id, text in EDGE_CASE_TEXTS],
    )


def test_token_counts_are_exact_for_long_whitespace_runs_and_words(spark):
    texts = [
        "a" + " " * 1_100_000 + "word",
        "\n" * 1_100_001 + "b" + "\n" * 1_100_000,
        "ab" * 200_000,
    ]
    lengths_df = compute_token_lengths(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(lengths_df) == list(
        enumerate(map(get_reference_token_counter("byte_bpe_50k.json"), texts))
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tiktoken"):
        compute_token_lengths(documents(spark, []), "words.txt")


def test_profile_reports_exact_truncated_totals_and_quantiles(spark):
    rng = random.Random(1)
    lengths = sorted(
        [0, 0, 3_000_000_000, *[7] * 30, *(rng.randrange(400) for _ in range(67))]
    )
    lengths_df = with_clashing_columns(
        table(spark, "tokens long", [(None,), *((length,) for length in lengths[1:])])
    )
    quantiles = [0.0, 0.07, 0.29, 0.5, 0.99, 1.0]
    profile = sorted(
        build_length_profile(
            build_length_histogram(lengths_df), [7, 8, 1000], quantiles
        ).collect()
    )

    assert {(row.total_documents, row.total_tokens) for row in profile} == {
        (100, sum(lengths))
    }
    assert {row.tokens: row.documents for row in profile} == {
        n: lengths.count(n) for n in [*lengths, 8, 1000]
    }
    for limit in [*range(1100), 4_000_000_000]:
        row = max(row for row in profile if row.tokens <= limit)
        retained_tokens = (
            row.truncated_tokens + (limit - row.tokens) * row.longer_documents
        )
        assert retained_tokens == sum(min(length, limit) for length in lengths)
    expected = [
        (q, lengths[max(1, math.ceil(Fraction(str(q)) * 100)) - 1]) for q in quantiles
    ]
    assert [(q, row.tokens) for row in profile for q in row.quantiles] == expected


def test_empty_corpus_profile_has_zero_counts(spark):
    histogram = build_length_histogram(compute_token_lengths(documents(spark, [])))
    assert collect_sorted_rows(build_length_profile(histogram, [512], [0.5])) == [
        (512, 0, 0, 0, [], 0, 0)
    ]


def test_query_covers_all_documents(spark, tiny_dir):
    count_tokens = get_reference_token_counter("byte_bpe_50k.json")
    lengths = [
        count_tokens(row.text)
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    ]
    retained_by_limit = {
        row.tokens: row.truncated_tokens
        for row in token_length_profile(spark, tiny_dir).collect()
    }
    assert retained_by_limit == {
        limit: sum(min(n, limit) for n in lengths)
        for limit in [*lengths, *CONTEXT_LIMITS]
    }
