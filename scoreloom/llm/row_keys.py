"""Row keys for joining filter results back to their source rows, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from scoreloom.operators.joins import broadcast_if_small


def row_key(docs: DataFrame) -> Column:
    """Return a 64-bit hash of `doc_id` and `text`. Including the id keeps duplicate texts from creating a hot key."""
    return xxhash64(docs["doc_id"], docs["text"])


def semi_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in `keys`."""
    return _join_by_row_key(docs, keys, "left_semi")


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `keys`."""
    return _join_by_row_key(docs, keys, "left_anti")


def _join_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select("row_key"))
    return docs.join(join_keys, row_key(docs) == join_keys["row_key"], how)
