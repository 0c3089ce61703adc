"""Data quality checks that detect source problems before scores are published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from scoreloom.functions.numbers import zero_if_null, stddev_or_zero
from scoreloom.operators.joins import union_all
from scoreloom.scoring.inputs import unpivot_features
from scoreloom.sources.catalog import Sources

# Maps each primary key to the foreign keys that reference it.
FOREIGN_KEYS = {
    "wallet_users.user_id": (
        "user_accounts.user_id",
        "wallet_txns.user_id",
        "app_feed.user_id",
    ),
    "user_accounts.account_id": (
        "account_log.account_id",
        "loans.account_id",
        "invoices.account_id",
    ),
    "loans.loan_id": ("invoices.loan_id",),
    "invoices.invoice_id": ("repayments.invoice_id",),
    "wallet_txns.transaction_id": (
        "loans.transaction_id",
        "wallet_txns.original_id",
        "app_feed.transaction_id",
    ),
    "merchants.merchant_id": ("wallet_txns.merchant_id",),
}


def profile_features(features: DataFrame) -> DataFrame:
    """Compute null and zero counts, range, mean and standard deviation per numeric feature and month."""
    value = col("value")
    return (
        unpivot_features(features, "base_month")
        .groupBy("base_month", "feature")
        .agg(
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_or_zero(value).alias("std_value"),
        )
    )


def audit_foreign_keys(src: Sources) -> DataFrame:
    """Count null and orphaned references for each foreign key in `FOREIGN_KEYS`.

    All tables are scanned once, unioned and aggregated by key value, with one counter for the primary key (role 0)
    and one per foreign key. No join is needed, and partial aggregation reduces a hot key to one row per task.
    """
    structs_by_table: dict[str, list[Column]] = {}
    for pk_index, (primary_key, foreign_keys) in enumerate(FOREIGN_KEYS.items()):
        for role, qualified_name in enumerate((primary_key, *foreign_keys)):
            table, column = qualified_name.split(".")
            key_struct = struct(
                lit(pk_index).alias("target"),
                lit(role).alias("role"),
                col(column).alias("value"),
            )
            structs_by_table.setdefault(table, []).append(key_struct)
    roles = range(1 + max(map(len, FOREIGN_KEYS.values())))
    key_counts = (
        union_all(
            src[table].select(inline(array(*key_structs)))
            for table, key_structs in structs_by_table.items()
        )
        .groupBy("target", "value")
        .agg(*(count_if(col("role") == role).alias(f"role_{role}") for role in roles))
    )

    def build_metrics(row_count: Column) -> dict[str, Column]:
        is_orphan = isnotnull("value") & (col("role_0") == 0) & (row_count > 0)
        return {
            "row_count": F.sum(row_count),
            "null_count": F.sum(when(isnull("value"), row_count)),
            "orphan_count": F.sum(when(is_orphan, row_count)),
            "orphan_keys": count_if(is_orphan),
        }

    role_metrics = [build_metrics(col(f"role_{role}")) for role in roles[1:]]
    metrics_array = array(
        *(
            struct(*(count.alias(name) for name, count in metrics.items()))
            for metrics in role_metrics
        )
    )
    report_structs = (
        struct(
            lit(foreign_key).alias("link"),
            col("found")[pk_index][fk_index].alias("counts"),
        )
        for pk_index, foreign_keys in enumerate(FOREIGN_KEYS.values())
        for fk_index, foreign_key in enumerate(foreign_keys)
    )
    return (
        key_counts.groupBy("target")
        .agg(metrics_array.alias("links"))
        .agg(map_from_entries(collect_list(struct("target", "links"))).alias("found"))
        .select(inline(array(*report_structs)))
        .select(
            "link",
            *(zero_if_null(f"counts.{name}").alias(name) for name in role_metrics[0]),
        )
    )
