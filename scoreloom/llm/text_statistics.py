"""Language-independent character, word and line statistics for text."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from scoreloom.llm.batches import (
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    select_texts,
)
from scoreloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from scoreloom.llm.words import split_words

CHARACTER_CLASSES = (
    "upper_case",
    "other_letter",
    "digit",
    "space",
    "line_feed",
    "stop",
    "exclamation",
    "symbol",
)
STATISTICS = (
    "log_words",
    "log_characters_per_word",
    *CHARACTER_CLASSES,
    "repeated_words",
    "repeated_word_pairs",
    "stuttered_words",
    "commonest_word",
    "repeated_lines",
)

_SCHEMA = "doc_id long, statistics array<float>"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a full-text `statistics` array, in `STATISTICS` order, for each row.

    Except for the two log features, values are square roots of ratios, which spreads out small values. Null or
    empty text yields all zeros.
    """
    return map_text_slices(select_texts(docs), _compute_batch_statistics, _SCHEMA)


def compute_text_statistics_for_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Compute text statistics for rows whose `doc_id` is in `ids`.

    Uses a Bloom filter to avoid shuffling text, so the result may include a few false positives.
    """
    id_hash = xxhash64(col("doc_id").cast("long")).alias("id_hash")
    bloom_filter = build_bloom_filter(ids.select(id_hash), "id_hash")

    def process_batch(batch: pa.RecordBatch) -> dict:
        return _compute_batch_statistics(
            batch.take(
                probe_bloom_filter(bloom_filter.value, batch["id_hash"].to_numpy())
            )
        )

    return map_text_slices(select_texts(docs, id_hash), process_batch, _SCHEMA)


def build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row of `STATISTICS` per text. `texts` must not contain nulls."""
    return (
        _compute_statistics(texts) if len(texts) else np.empty((0, len(STATISTICS)))
    ).astype(np.float32)


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    offsets = np.arange(len(batch) + 1) * len(STATISTICS)
    return {
        "doc_id": batch["doc_id"],
        "statistics": to_list_array(
            build_statistics_matrix(batch["text"]).ravel(), offsets
        ),
    }


def _compute_statistics(column: pa.Array) -> np.ndarray:
    texts = column.to_pylist()
    char_counts = np.array([len(text) for text in texts])
    word_counts, repeat_counts = _count_words_and_repeats(column)
    ratios = [
        _count_character_classes(texts, char_counts)
        / np.maximum(char_counts, 1)[:, None],
        repeat_counts / np.maximum(word_counts, 1)[:, None],
        np.array([_count_repeated_line_characters(text) for text in texts])
        / np.maximum(char_counts, 1),
    ]
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(char_counts / np.maximum(word_counts, 1)),
            *map(np.sqrt, ratios),
        ]
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper_case" if category == "Lu" else "other_letter"
    if character.isspace():
        return "line_feed" if character == "\n" else "space"
    if character in ".,;:。、，":
        return "stop"
    if character in "!?！？":
        return "exclamation"
    return "digit" if category[0] == "N" else "symbol"


def _count_character_classes(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_codes] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code)))
        for code in distinct_codes
    ]
    classes_by_text = np.split(
        class_lookup[code_points], lengths_to_offsets(lengths)[1:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _count_words_and_repeats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and repetition counts for each text.

    The repetition columns count repeated words, repeated bigrams, consecutive duplicate words and occurrences of
    the most frequent word.
    """
    ids, offsets, hashes = split_words(texts)
    text_indices = offsets_to_parent_indices(offsets)
    vocab_size = max(1, len(hashes))
    word_keys = text_indices * vocab_size + ids
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    distinct_words, word_counts = np.unique(word_keys, return_counts=True)
    distinct_bigrams, bigram_counts = np.unique(
        word_keys[bigram_ends] * vocab_size + ids[bigram_ends - 1], return_counts=True
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_words // vocab_size, word_counts)
    repeat_counts = [
        np.bincount(distinct_words // vocab_size, word_counts - 1, len(texts)),
        np.bincount(distinct_bigrams // vocab_size**2, bigram_counts - 1, len(texts)),
        np.bincount(
            text_indices[bigram_ends],
            ids[bigram_ends] == ids[bigram_ends - 1],
            len(texts),
        ),
        top_word_counts,
    ]
    return np.diff(offsets), np.column_stack(repeat_counts)


def _count_repeated_line_characters(text: str) -> int:
    lines = text.split("\n")
    return sum(map(len, lines)) - sum(map(len, set(lines)))
