"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_SLOTS = 1 << 22

# The low 24 bits of a hash select four bits within a 64-bit slot. The higher bits select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


def build_bloom_filter(keys: DataFrame, column: str) -> Broadcast:
    """Broadcast a Bloom filter of a hash column. Past the 32 MB cap, more keys only raise the false positive rate."""
    slots = np.zeros(min(MAX_SLOTS, 8 << keys.count().bit_length()), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(`{column}`, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    slot = shiftright(column, _SLOT_SHIFT).bitwiseAND(len(slots) - 1)
    slot_masks = (
        keys.groupBy(slot.alias("slot"))
        .agg(bit_or(expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(slots)


def probe_bloom_filter(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that are in the filter, possibly with false positives."""
    slot_masks = slots[(hashes >> _SLOT_SHIFT) & (len(slots) - 1)]
    indices = np.flatnonzero(slot_masks)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (slot_masks[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices
