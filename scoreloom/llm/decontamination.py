"""Detect exact and edited copies of benchmark items in training text, using rare n-gram seeds and local alignment.

The corpus is scanned twice and never shuffled. The first pass counts the items' words to identify n-grams that are
too rare to occur by chance. The second extracts the passages around those seeds. Only these passages are joined to
the items, and each distinct passage is aligned once, however many documents contain it. An item is aligned only
against the words around its own seeds, so a page containing a whole benchmark costs no more than its items would
separately. Alignment work is reused across items with shared text, but each item's result is independent of the rest.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    percent_rank,
    posexplode,
    product,
    size,
    struct,
    xxhash64,
)

from scoreloom.llm.batches import (
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    select_texts,
)
from scoreloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from scoreloom.llm.row_keys import row_key, anti_join_by_row_key
from scoreloom.llm.words import hash_ngrams, split_words
from scoreloom.operators.joins import lookup
from scoreloom.sources.files import checkpoint_to_shared_storage

MATCH, MISMATCH, GAP = 2, -1, -1
_SCORE_UNIT = 1 << 32

# The alignment window extends this many item lengths on either side of a seed.
_WINDOW_FACTOR = 2

# Passage extraction rounds the window radius up to a power of this, so a few Bloom filters cover all item lengths.
_WINDOW_STEP = 2

# Approximate size of the per-text cache of alignment matrix rows, shared across items. Evicted rows are recomputed.
_ROW_CACHE_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and contamination detection.

    An n-gram of `seed_words` words is rare if the product of their relative corpus frequencies is at most
    `max_chance`. Unlike the n-gram's own frequency, this barely increases when an item has leaked many times. The
    rarer half of an item's n-grams are always seeds. The number of items containing an n-gram has no effect.

    An alignment counts as contamination if it reaches `min_similarity` of an exact copy's score, or the score of
    `min_run_words` consecutive matching words, which catches excerpts of long items.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_similarity: float = 0.5
    min_run_words: int = 13


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it. Clean documents are omitted.

    Each row has `doc_id`, `item_id`, and the best Smith-Waterman alignment's `similarity` (1 for an exact copy) and
    word span in the document, from `word_start` (inclusive) to `word_end` (exclusive). Ties go to the earliest
    alignment. Case, punctuation and whitespace are ignored.

    Null or empty texts, and items shorter than a seed, never match. Rows with the same id are grouped together, and
    null is treated as a regular id. Items with duplicate text are all reported.
    """
    tokenized_items = checkpoint_to_shared_storage(
        _tokenize_items(items, rules.seed_words)
    )
    distinct_items = checkpoint_to_shared_storage(
        tokenized_items.drop("item_id").distinct()
    )
    seeds = checkpoint_to_shared_storage(
        _select_rare_seeds(docs, distinct_items, rules)
    )
    passages = checkpoint_to_shared_storage(
        _extract_candidate_passages(docs, seeds, rules.seed_words)
    )

    # Join the passages last so the alignment work is partitioned by passage rather than by item.
    candidates = (
        lookup(
            _seeded_stretches(passages, seeds),
            distinct_items.select("wording", "item_words"),
            ["wording"],
        )
        .join(passages.select("passage", "words").distinct(), "passage")
        .withColumn(
            "words", F.slice("words", col("left") + 1, col("right") - col("left"))
        )
    )
    leaks = lookup(
        passages.select("passage", "doc_id", "offset"),
        _aligned(candidates, rules),
        ["passage"],
    )
    alignment = struct(
        (-col("similarity")).alias("order"),
        (col("offset") + col("start")).alias("word_start"),
        (col("offset") + col("end")).alias("word_end"),
        "similarity",
    )
    return (
        lookup(leaks, tokenized_items.select("wording", "item_id"), ["wording"])
        .groupBy("doc_id", "item_id")
        .agg(F.min(alignment).alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", "best.word_start", "best.word_end"
        )
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    leaks = find_contamination(
        docs.select(row_key(docs).alias("doc_id"), "text"), items, rules
    )
    return anti_join_by_row_key(docs, leaks.withColumnRenamed("doc_id", "row_key"))


def smith_waterman(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in `text`."""
    return _make_aligner(text)(item)


def _make_aligner(text: np.ndarray) -> Callable[[np.ndarray], tuple[int, int, int]]:
    """Build a memoised `smith_waterman` for one text, so word sequences shared by items are aligned once.

    Each matrix row depends only on the previous row and one item word, so it can be reused across items. The effect
    of unrelated words disappears after a few rows, so shared text also hits the cache after different prefixes.
    """
    initial_row = np.arange(len(text) + 1, dtype=np.int64).tobytes()

    @lru_cache(_ROW_CACHE_BYTES // (len(initial_row) + _ROW_OVERHEAD_BYTES))
    def compute_row(above: bytes, word: int) -> tuple[bytes, tuple[int, int, int]]:
        row = _next_row(np.frombuffer(above, np.int64), text == word)
        end = int((row // _SCORE_UNIT).argmax())
        score, start = divmod(int(row[end]), _SCORE_UNIT)
        return row.tobytes(), (score, -end, start)

    def align(item: np.ndarray) -> tuple[int, int, int]:
        row, best = initial_row, (0, 0, 0)
        for word in item.tolist():
            row, row_best = compute_row(row, word)
            best = max(best, row_best)
        score, negated_end, start = best
        return score, start, -negated_end

    return align


def _next_row(above: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Compute the alignment matrix row for one item word, given the mask of text words it `matches`.

    Each cell packs its score into the high 32 bits and its start position into the low 32, so one maximum propagates
    both. Gaps along the row use a cumulative maximum, so the only Python loop is over the item's words.
    """
    initial_row = np.arange(len(above), dtype=np.int64)
    gap_penalties = initial_row * (GAP * _SCORE_UNIT)
    diagonal = above[:-1] + np.where(
        matches, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
    )
    row = np.maximum(initial_row, above + GAP * _SCORE_UNIT)
    np.maximum(row[1:], diagonal, out=row[1:])
    return np.maximum.accumulate(row - gap_penalties) + gap_penalties


def _tokenize_items(items: DataFrame, seed_words: int) -> DataFrame:
    """Hash each item's words and n-grams, and add `wording`, a fingerprint of its word sequence."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets, hashes = split_words(batch["text"])
        ngrams = [
            hash_ngrams(words, seed_words)
            for words in np.split(hashes[ids], offsets[1:-1])
        ]
        return {
            "item_id": batch["item_id"],
            "item_words": to_list_array(hashes[ids], offsets),
            "grams": pa.array(ngrams, pa.list_(pa.int64())),
        }

    schema = "item_id long, item_words array<long>, grams array<long>"
    return map_text_slices(
        select_texts(items, key="item_id"), tokenize_batch, schema
    ).withColumn("wording", xxhash64("item_words"))


def _compute_word_frequencies(docs: DataFrame, distinct_items: DataFrame) -> DataFrame:
    """Compute the relative frequency (`share`) of each item `word` that occurs in the corpus."""
    word_filter = build_bloom_filter(
        distinct_items.select(explode("item_words").alias("word")), "word"
    )

    def count_words(batch: pa.RecordBatch) -> dict:
        ids, _, hashes = split_words(batch["text"])
        hits = probe_bloom_filter(word_filter.value, hashes)
        # The extra row with a null word stores the total word count.
        return {
            "word": pa.array([*hashes[hits].tolist(), None], pa.int64()),
            "uses": np.append(np.bincount(ids)[hits], len(ids)),
        }

    partial_counts = map_text_slices(
        select_texts(docs).select("text"), count_words, "word long, uses long"
    )
    counts = checkpoint_to_shared_storage(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    total = counts.agg(F.max("uses")).first()[0] or 1
    return counts.select("word", (col("uses") / total).alias("share"))


def _select_rare_seeds(
    docs: DataFrame, distinct_items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Select each item's rare n-grams as (`wording`, `seed`) pairs, with the window radius in words (`reach`)."""
    radius = (_WINDOW_FACTOR * size("item_words")).alias("reach")
    ngrams = (
        distinct_items.select(
            "wording", "item_words", posexplode("grams").alias("place", "seed")
        )
        .select(
            "wording",
            radius,
            "seed",
            F.slice("item_words", col("place") + 1, rules.seed_words).alias("words"),
        )
        .distinct()
    )
    ngram_words = (
        ngrams.select("seed", "words")
        .distinct()
        .select("seed", explode("words").alias("word"))
    )
    ngram_probs = (
        lookup(
            ngram_words,
            _compute_word_frequencies(docs, distinct_items),
            ["word"],
            "left",
        )
        .groupBy("seed")
        .agg(product(coalesce("share", lit(0))).cast("float").alias("chance"))
    )
    item_window = Window.partitionBy("wording")
    return (
        lookup(ngrams.drop("words"), ngram_probs, ["seed"])
        .withColumn("standing", percent_rank().over(item_window.orderBy("chance")))
        .filter((col("chance") <= rules.max_chance) | (col("standing") <= 0.5))
        .select("wording", "seed", "reach")
    )


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Extract the text window around each probable seed hit, merging overlapping windows into passages.

    Each passage has its `words`, its `offset` in the document, and each `seed` with its position in it (`place`).
    """
    bucketed_seeds = seeds.withColumn("step", ceil(log(float(_WINDOW_STEP), "reach")))
    min_step, *larger_steps = sorted(
        bucketed_seeds.agg(collect_set("step")).first()[0]
    ) or [0]
    seed_filter = build_bloom_filter(seeds, "seed")
    filters_by_radius = {
        _WINDOW_STEP
        ** step: build_bloom_filter(bucketed_seeds.filter(col("step") == step), "seed")
        for step in larger_steps
    }

    def extract_passages(batch: pa.RecordBatch) -> dict:
        ids, offsets, hashes = split_words(batch["text"])
        words = hashes[ids]
        ngrams = hash_ngrams(words, seed_words)
        hits = probe_bloom_filter(seed_filter.value, ngrams)
        doc_idx = np.searchsorted(offsets, hits, side="right") - 1
        within_doc = hits + seed_words <= offsets[doc_idx + 1]
        hits = hits[within_doc]
        doc_idx = doc_idx[within_doc]
        radii = np.full(len(hits), _WINDOW_STEP**min_step)
        for radius, radius_filter in filters_by_radius.items():
            radii[probe_bloom_filter(radius_filter.value, ngrams[hits])] = radius
        starts = np.minimum.accumulate(
            np.maximum(hits - radii, offsets[doc_idx])[::-1]
        )[::-1]
        ends = np.maximum.accumulate(np.minimum(hits + radii, offsets[doc_idx + 1]))
        first_hit_idx = np.flatnonzero(starts >= np.append(0, ends)[:-1])
        hit_offsets = np.append(first_hit_idx, len(hits))
        starts, lengths = (
            starts[first_hit_idx],
            ends[hit_offsets[1:] - 1] - starts[first_hit_idx],
        )
        word_offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_idx[first_hit_idx]),
            "offset": starts - offsets[doc_idx[first_hit_idx]],
            "words": to_list_array(
                words[
                    np.arange(word_offsets[-1])
                    + np.repeat(starts - word_offsets[:-1], lengths)
                ],
                word_offsets,
            ),
            "seed": to_list_array(ngrams[hits], hit_offsets),
            "place": to_list_array(
                hits - np.repeat(starts, np.diff(hit_offsets)), hit_offsets
            ),
        }

    schema = "doc_id long, offset long, words array<long>, seed array<long>, place array<long>"
    return map_text_slices(select_texts(docs), extract_passages, schema).withColumn(
        "passage", xxhash64("words")
    )


def _seeded_stretches(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the [`left`, `right`) spans to align for each `wording` and `passage`, one per cluster of seed hits.

    Seeds shared by the same set of items (`holders`) are merged into spans before the join to those items, so a
    quotation common to many items produces one row per item rather than one per item and word.
    """
    seed_groups = seeds.groupBy("seed", "reach").agg(
        bit_xor("wording").alias("holders")
    )
    group_members = (
        lookup(seeds, seed_groups, ["seed", "reach"])
        .select("holders", "wording")
        .distinct()
    )
    hits = passages.select("passage", inline(arrays_zip("seed", "place"))).distinct()
    position = col("place").cast("int")
    radius = col("reach")
    span_bounds = {
        "left": greatest(position - radius, lit(0)),
        "right": position + radius,
    }
    group_spans = _merge_overlapping_spans(
        lookup(hits, seed_groups, ["seed"]).withColumns(span_bounds), "holders"
    )
    return _merge_overlapping_spans(
        lookup(group_spans, group_members, ["holders"]), "wording"
    )


def _merge_overlapping_spans(spans: DataFrame, group_col: str) -> DataFrame:
    """Merge overlapping spans per passage and `group_col`."""
    span_window = Window.partitionBy("passage", group_col).orderBy("left", "right")
    prev_max_right = F.max("right").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("left") >= prev_max_right)
        .withColumn("run", count_if("is_apart").over(span_window))
        .groupBy("passage", group_col, "run")
        .agg(F.min("left").alias("left"), F.max("right").alias("right"))
        .drop("run")
    )


def _aligned(candidates: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Align candidate passage-item pairs and return those that meet a threshold, with their span in the passage."""

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_aligner = lru_cache(1)(
            lambda text: _make_aligner(np.frombuffer(text, np.int64))
        )
        for batch in batches:
            alignments = np.zeros((len(batch), 3), np.int64)
            for row, (item, text) in enumerate(
                zip(batch["item_words"], batch["words"], strict=True)
            ):
                alignments[row] = get_aligner(text.values.to_numpy().tobytes())(
                    item.values.to_numpy()
                )
            scores, (starts, ends) = (
                alignments[:, 0],
                alignments.T[1:] + batch["left"].to_numpy(),
            )
            similarities = scores / (
                MATCH * batch["item_words"].value_lengths().to_numpy()
            )
            is_leak = (similarities >= rules.min_similarity) | (
                scores >= MATCH * rules.min_run_words
            )
            pairs = {"passage": batch["passage"], "wording": batch["wording"]}
            yield pa.record_batch(
                pairs | {"similarity": similarities, "start": starts, "end": ends}
            ).filter(is_leak)

    sorted_by_span = candidates.sortWithinPartitions("passage", "left", "right")
    return sorted_by_span.mapInArrow(
        align_batches,
        "passage long, wording long, similarity double, start long, end long",
    )
