"""Tests that decontamination detects exact and fuzzy matches of benchmark items and keeps clean documents."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from scoreloom.llm import bloom, decontamination
from scoreloom.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    smith_waterman,
    remove_contaminated,
)
from scoreloom.llm.queries import benchmark_contamination
from scoreloom.llm.words import split_words
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows

# A synthetic 20-word benchmark question.
QUESTION = (
    "Which lighthouse keeper of the northern archipelago first recorded a purple aurora during the herring season"
    " of that stormy winter"
)


def items(spark, rows):
    return with_clashing_columns(table(spark, "item_id long, text string", rows))


def reference_alignment_score(item, text):
    scores = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        diagonal = scores[i, j] + (MATCH if item[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@pytest.mark.parametrize("seed", range(30))
def test_smith_waterman_matches_full_matrix_reference(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(4, size=rng.integers(12))
    text = rng.integers(4, size=rng.integers(40))
    score, start, end = smith_waterman(item, text)
    assert (
        score
        == reference_alignment_score(item, text)
        == reference_alignment_score(item, text[start:end])
    )
    assert score == 0 or reference_alignment_score(item, text[start + 1 : end]) < score


def test_split_words_ignores_unicode_case_and_punctuation():
    ids, offsets, _ = split_words(
        pa.array(["“Ça—VA?” 漢字", "", " ... ", "ça va 漢 字"])
    )
    assert (ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 3, 0, 1, 2, 3],
        [0, 4, 4, 4, 8],
    )


@pytest.mark.parametrize(
    "filter_slots", [bloom.MAX_SLOTS, 1], ids=["roomy_filter", "saturated_filter"]
)
def test_detects_exact_fuzzy_and_partial_matches_but_not_incidental_overlap(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(bloom, "MAX_SLOTS", filter_slots)
    words = QUESTION.split()
    essay = generate_text(99, 200)
    variants = [
        QUESTION.upper().replace(" ", ",\n"),
        " ".join(
            "something" if index % 5 == 3 else word for index, word in enumerate(words)
        ),
        " ".join([*words[:7], "very", "truly", *words[7:12], *words[13:]]),
        " ".join(essay.split()[100:115]),
        " ".join(words[:6]),
        " ".join(random.Random(0).sample(words, len(words))),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 299)} before {variant} after {generate_text(n + 9, 99)}",
        )
        for n, variant in enumerate(variants)
    ]
    matches = find_contamination(
        documents(spark, rows), items(spark, [(7, QUESTION), (8, essay)])
    )
    assert_same_rows(
        matches.collect(),
        [
            (0, 7, 1.0, 300, 320),
            (1, 7, 28 / 40, 300, 320),
            (2, 7, 35 / 40, 300, 321),
            (3, 8, 15 / 200, 300, 315),
        ],
    )


def test_detects_edited_item_with_high_document_frequency(spark):
    edited = QUESTION.replace("purple", "green").replace("northern", "southern")
    rows = [
        (n, f"{generate_text(n, 200)} {edited if n % 3 == 0 else ''}")
        for n in range(300)
    ]
    matches = find_contamination(documents(spark, rows), items(spark, [(1, QUESTION)]))
    assert collect_by_key(matches, "doc_id", "item_id") == dict.fromkeys(
        range(0, 300, 3), 1
    )


def test_alignment_windows_stay_bounded_when_document_contains_benchmark_twice(
    spark, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "_aligned", aligned_spy := Mock(wraps=decontamination._aligned)
    )
    questions = [generate_text(n, 20, 10**9) for n in range(300)]
    matches = find_contamination(
        documents(spark, [(1, " ".join(questions * 2))]),
        items(spark, enumerate(questions)),
    )
    assert collect_sorted_rows(matches) == [
        (1, n, 1.0, 20 * n, 20 * n + 20) for n in range(300)
    ]
    assert aligned_spy.call_args.args[0].agg(F.max(size("words"))).first()[0] <= 5 * 20


def test_long_item_does_not_widen_candidate_passages_for_short_items(
    spark, monkeypatch
):
    monkeypatch.setattr(
        decontamination,
        "_seeded_stretches",
        seeded_spy := Mock(wraps=decontamination._seeded_stretches),
    )
    essay = generate_text(99, 3000, 10**9)
    padding = "filler " * 5000
    rows = [
        (1, f"{padding}{QUESTION} {padding}"),
        (2, f"{padding}{QUESTION} {padding}{essay} {QUESTION}"),
    ]
    matches = find_contamination(
        documents(spark, rows), items(spark, [(7, QUESTION), (8, essay)])
    )
    assert collect_sorted_rows(matches) == [
        (1, 7, 1.0, 5000, 5020),
        (2, 7, 1.0, 5000, 5020),
        (2, 8, 1.0, 10_020, 13_020),
    ]
    assert (
        seeded_spy.call_args.args[0]
        .filter("doc_id = 1")
        .agg(F.sum(size("words")))
        .first()[0]
        < 200
    )


@pytest.mark.parametrize("sharing", [16, 17, 200])
def test_shared_passage_matches_every_item_containing_it(spark, sharing):
    texts = [
        " ".join([QUESTION, *(f"q{n}w{index}" for index in range(6))])
        for n in range(sharing)
    ]
    prefix = " ".join(QUESTION.split()[:6])
    docs = documents(
        spark,
        [
            (1, f"{QUESTION} and nothing else"),
            (2, texts[5]),
            (3, f"{prefix} and nothing else"),
        ],
    )
    partial_matches = [
        (doc_id, n, 20 / 26, 0, 20)
        for doc_id in (1, 2)
        for n in range(sharing)
        if (doc_id, n) != (2, 5)
    ]
    matches = find_contamination(docs, items(spark, enumerate(texts)))
    assert_same_rows(matches.collect(), [*partial_matches, (2, 5, 1.0, 0, 26)])


def test_results_for_overlapping_items_match_brute_force_alignment(spark):
    rng, passage = random.Random(1), range(60)

    def generate_excerpt():
        start = rng.randrange(40)
        prefix, suffix = (
            rng.sample(range(100, 10**9), rng.randrange(8)) for _ in range(2)
        )
        return np.array(
            [*prefix, *passage[start : start + rng.randint(4, 30)], *suffix]
        )

    def to_text_rows(sequences):
        return [(n, " ".join(map(str, tokens))) for n, tokens in enumerate(sequences)]

    item_tokens = [generate_excerpt() for _ in range(80)]
    doc_tokens = [
        np.concatenate(
            [generate_excerpt(), np.full(rng.choice([30, 300]), 99), generate_excerpt()]
        )
        for _ in range(12)
    ]
    expected = []
    for doc_id, item_id in np.ndindex(len(doc_tokens), len(item_tokens)):
        score, start, end = smith_waterman(item_tokens[item_id], doc_tokens[doc_id])
        if score >= MATCH * min(13, len(item_tokens[item_id]) / 2):
            expected.append(
                (
                    doc_id,
                    item_id,
                    score / (MATCH * len(item_tokens[item_id])),
                    start,
                    end,
                )
            )
    docs = documents(spark, [*to_text_rows(doc_tokens), (99, "filler " * 20_000)])
    assert len(expected) > 100
    assert_same_rows(
        find_contamination(docs, items(spark, to_text_rows(item_tokens))).collect(),
        expected,
    )


@pytest.mark.parametrize("opening", [0, 3, 6])
def test_shared_tokens_are_aligned_once_regardless_of_offset(monkeypatch, opening):
    doc_tokens = np.arange(200)
    unique_tokens = [[150 + n, *range(1000 + 5 * n, 1005 + 5 * n)] for n in range(50)]
    item_tokens = [
        np.array([*tokens[:opening], *range(20, 120), *tokens[opening:]])
        for tokens in unique_tokens
    ]
    monkeypatch.setattr(
        decontamination,
        "_next_row",
        next_row_spy := Mock(wraps=decontamination._next_row),
    )
    assert set(map(decontamination._make_aligner(doc_tokens), item_tokens)) == {
        (100 * MATCH, 20, 120)
    }
    assert next_row_spy.call_count <= 100 + 50 * 6


def test_handles_null_empty_duplicate_and_long_rows(spark):
    first_half, second_half = QUESTION.split(" first ")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{QUESTION}. {QUESTION}"),
        (3, f"{QUESTION}. {QUESTION}"),
        (None, QUESTION),
        (5, f"{generate_text(5, 200_000)} {QUESTION}"),
        (6, first_half),
        (7, f"first {' '.join(second_half.split()[:7])}"),
    ]
    edge_case_items = items(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, f"{QUESTION}?"),
            (2, None),
            (3, ""),
            (4, "of the"),
        ],
    )
    match_offsets = {3: 0, None: 0, 5: 200_000}
    expected = [
        (doc_id, item_id, 1.0, start, start + 20)
        for doc_id, start in match_offsets.items()
        for item_id in (1, None)
    ]
    assert_same_rows(
        find_contamination(documents(spark, rows), edge_case_items).collect(), expected
    )
    clean_docs = remove_contaminated(documents(spark, rows), edge_case_items)
    assert_same_rows(
        clean_docs.collect(),
        [(*row, *CLASHING_NAMES) for row in rows if row[0] not in match_offsets],
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_rows = [(1, generate_text(1, 50)), (None, generate_text(2, 50))]
    clean_docs = remove_contaminated(
        documents(spark, [*clean_rows, (1, QUESTION), (None, QUESTION)]),
        items(spark, [(1, QUESTION)]),
    )
    assert_same_rows(clean_docs.select("doc_id", "text").collect(), clean_rows)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), items(spark, [(1, QUESTION)])
    ).isEmpty()
    assert (
        remove_contaminated(documents(spark, [(1, QUESTION)]), items(spark, [])).count()
        == 1
    )


def test_benchmark_contamination_returns_only_documents_containing_an_item(
    spark, sample_dir
):
    def load_normalised_texts(table_name):
        rows = spark.read.parquet(f"{sample_dir}/{table_name}.parquet").collect()
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row.text.lower()), ""])
            for row in rows
        }

    texts = load_normalised_texts("documents")
    questions = load_normalised_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, question in questions.items()
        if question in text
    }
    assert (
        expected
        and {row[:2] for row in benchmark_contamination(spark, sample_dir).collect()}
        == expected
    )
