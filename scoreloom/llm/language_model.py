"""Score documents by cross-entropy difference.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from scoreloom.llm.batches import num_partitions_for, select_texts
from scoreloom.llm.ngram_counts import (
    TokenBlock,
    lookup_ngram_counts,
    build_token_blocks,
)
from scoreloom.operators.joins import broadcast_if_small, union_all
from scoreloom.sources.files import checkpoint_to_shared_storage

# Block ids come from `monotonically_increasing_id`, which stores the partition id above these bits.
_ROW_NUMBER_BITS = 33


class _ModelParams(NamedTuple):
    """Parameters of the target and background models, excluding their n-gram counts."""

    order: int
    backoff: float
    vocabulary: int
    sizes: dict[str, int]
    shards: int


def compute_cross_entropy_differences(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    backoff: float = 1000.0,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Score each document by its cross-entropy under a target model minus that under a whole-corpus model.

    `target` lists the `doc_id` of each in-domain document. To target an external corpus, add it to `docs`. The result
    has `doc_id`, `tokens` (words, punctuation and an end token), `target_loss` and `background_loss` in bits per
    token, and their `difference`, which is lower for texts that are more similar to the target.

    Both models use the same `order` and the whole corpus's vocabulary, and the background counts are scaled to the
    target's size so that neither benefits from more training data. Unigrams use add-one smoothing, and each higher
    order adds `backoff` pseudo-counts distributed according to the next lower order. Scoring is leave-one-out: a
    document's own counts are subtracted from both models.

    A null or empty text has only the end token. Duplicate rows are separate documents, and a null id is never in the
    target. With an empty target, both models are uniform and every difference is 0. `block_bytes` and `shard_tokens`
    control task size and do not affect the result.
    """
    if order < 1 or backoff <= 0:
        raise ValueError("the order must be at least 1, and the backoff positive")
    target_ids = broadcast_if_small(
        target.select("doc_id").distinct().withColumn("in_target", lit(True))
    )
    blocks = build_token_blocks(
        select_texts(docs)
        .join(target_ids, "doc_id", "left")
        .fillna({"in_target": False}),
        block_bytes,
    )
    sizes = (
        blocks.agg(
            F.sum("target_size").alias("target"), F.sum("size").alias("background")
        )
        .fillna(0)
        .first()
    )
    # An odd shard count keeps shard assignment independent of a hash's low bytes, which are its key within the shard.
    num_shards = num_partitions_for(sizes.background, shard_tokens) | 1
    unigram_counts = checkpoint_to_shared_storage(
        lookup_ngram_counts(blocks, 1, num_shards)
    )
    ngram_counts = union_all(
        [
            unigram_counts,
            *(lookup_ngram_counts(blocks, n, num_shards) for n in range(2, order + 1)),
        ]
    )
    params = _ModelParams(
        order,
        backoff,
        unigram_counts.agg(F.sum("kinds")).first()[0],
        sizes.asDict(),
        num_shards,
    )

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _compute_losses(TokenBlock(block), block_counts, params)

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group by block in its original partition. Blocks are few and large, so hash partitioning would cause skew."""
        with_partition_id = df.withColumn(
            "home", shiftright("block", _ROW_NUMBER_BITS).cast("int")
        )
        return with_partition_id.repartitionById(
            max(1, blocks.rdd.getNumPartitions()), "home"
        ).groupBy("home", "block")

    return (
        group_by_block(blocks)
        .cogroup(group_by_block(ngram_counts))
        .applyInArrow(
            score_block,
            "doc_id long, tokens long, target_loss double, background_loss double",
        )
        .withColumn("difference", col("target_loss") - col("background_loss"))
    )


def _compute_losses(
    block: TokenBlock, ngram_counts: pa.Table, params: _ModelParams
) -> pa.Table:
    """Compute the mean per-token loss of each document in a block under both models."""
    doc_idx = np.repeat(np.arange(len(block.lengths)), block.lengths)
    in_model = {"target": block.in_target, "background": True}
    weights = {
        "target": 1.0,
        "background": params.sizes["target"] / params.sizes["background"],
    }
    context_counts = {
        name: size - in_model[name] * block.lengths[doc_idx]
        for name, size in params.sizes.items()
    }
    probs = dict.fromkeys(params.sizes, 1 / params.vocabulary)
    for order, ngrams in zip(range(1, params.order + 1), block.grams(), strict=False):
        prior = params.vocabulary if order == 1 else params.backoff
        in_doc_counts = _count_occurrences(doc_idx << 32 | ngrams.ids)
        order_counts = ngram_counts.filter(pc.equal(ngram_counts["order"], order))
        for name, totals in block.corpus_counts(
            ngrams, order_counts, params.shards
        ).items():
            counts = totals[ngrams.ids] - in_model[name] * in_doc_counts
            probs[name] = (weights[name] * counts + prior * probs[name]) / (
                weights[name] * context_counts[name] + prior
            )
            context_counts[name] = block.before(counts)
    losses = {
        f"{name}_loss": np.bincount(doc_idx, -np.log2(probs[name])) / block.lengths
        for name in probs
    }
    return pa.table({"doc_id": block.doc_ids, "tokens": block.lengths, **losses})


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
