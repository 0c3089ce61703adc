"""Named queries that replay a full source table through a streaming job and return its output.

Each resumes from its checkpoint when called again with the same `output_dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.scoring.cards import Scorecards
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore
from scoreloom.streaming import current_state, transactions
from scoreloom.streaming.replay import Replay, StreamJob
from scoreloom.streaming.target import StreamTarget


def stream_txn_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all wallet transactions exactly once across a restart, and return daily control totals."""
    target = StreamTarget(TableStore(spark, output_dir), "transactions")
    replay = Replay.of(data_dir, "wallet_txns", target)
    replay.run_one_batch(transactions.land_transactions)
    replay.run(transactions.land_transactions)
    return transactions.compute_daily_totals(
        spark.read.schema(replay.stream.schema).parquet(target.appended_path)
    )


def stream_funding_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match purchases to the deposits and credit payouts that funded them, as soon as both sides arrive."""
    target = StreamTarget(TableStore(spark, output_dir), "funding_pairs")
    Replay.of(data_dir, "wallet_txns", target).run(transactions.pair_fundings)
    return spark.read.parquet(target.appended_path)


def stream_net_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain monthly net revenue per merchant as refunds and disputes adjust past payments."""
    job = partial(
        transactions.keep_net_takings,
        merchants=Sources.parquet(spark, data_dir)["merchants"],
        as_of=as_of,
    )
    return _run_stream_and_read_table(
        job, data_dir, "wallet_txns", TableStore(spark, output_dir), "net_takings"
    )


def stream_usage_time_of_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's monthly count of mini-program opens by time of day."""
    job = current_state.keep_usage_counts
    return _run_stream_and_read_table(
        job, data_dir, "app_feed", TableStore(spark, output_dir), "usage_counts"
    )


def stream_account_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each account's last known status, limit and balance from out-of-order changes."""
    job = current_state.keep_account_states
    return _run_stream_and_read_table(
        job, data_dir, "account_log", TableStore(spark, output_dir), "last_known_states"
    )


def stream_invoice_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each invoice's paid and outstanding amounts as repayments arrive."""
    job = partial(
        current_state.keep_settlements,
        invoices=Sources.parquet(spark, data_dir)["invoices"],
    )
    return _run_stream_and_read_table(
        job, data_dir, "repayments", TableStore(spark, output_dir), "settlements"
    )


def stream_latest_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score feature rows on arrival, and maintain each user's latest score and reasons for the app."""
    cards = Scorecards.load(Sources.parquet(spark, data_dir)["scorecards"])
    job = partial(current_state.keep_latest_scores, cards=cards)
    return _run_stream_and_read_table(
        job, data_dir, "feature_history", TableStore(spark, output_dir), "latest_scores"
    )


def _run_stream_and_read_table(
    job: StreamJob, data_dir: str, source: str, store: TableStore, table: str
) -> DataFrame:
    Replay.of(data_dir, source, StreamTarget(store, table)).run(job)
    return store.read(table)
