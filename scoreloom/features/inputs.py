"""Shared inputs for feature blocks."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from scoreloom.as_of import AsOf
from scoreloom.identity.persons import PERSON_KEY, get_person_user_pairs
from scoreloom.lending import balances
from scoreloom.lending.accounts import get_accounts
from scoreloom.operators.joins import repartition_unless_skewed, has_hot_key
from scoreloom.sources.catalog import Sources
from scoreloom.wallet.mobility import get_paid_parking
from scoreloom.wallet.payments import compute_net_spending

# The longest lookback window of any lending feature.
HISTORY_MONTHS = 24

# The feeds that features read besides usage, devices and parking. Each is a small fraction of `app_feed`.
MINOR_FEEDS = (
    "call",
    "car_info",
    "command",
    "game",
    "kyc",
    "order",
    "penalty",
    "saved_car",
)


class FeatureInputs:
    """The sources and as-of date of a run, plus the base tables shared by feature blocks.

    A base table is derived from the sources unless `stored` provides it by name. The monthly run materialises
    each one once, and filters `people`, and therefore the user-keyed base tables, to the persons being scored.
    """

    def __init__(
        self, src: Sources, as_of: AsOf, stored: Mapping[str, DataFrame] | None = None
    ) -> None:
        self.src = src
        self.as_of = as_of
        self._bases = dict(stored or {})
        self._is_narrowed = "people" in self._bases

    @property
    def people(self) -> DataFrame:
        """The person-to-user mapping used to attribute features."""
        return self._base("people", lambda: get_person_user_pairs(self.src))

    @property
    def credit_accounts(self) -> DataFrame:
        """The credit lines of each person-user pair."""
        return self._base(
            "credit_accounts",
            lambda: self.with_person(get_accounts(self.src, "CREDIT").drop("product")),
        )

    @property
    def credit_months(self) -> DataFrame:
        """The monthly limit and balance of each credit line, repeated for each person who holds it."""
        date_range = self.as_of.last_months(HISTORY_MONTHS)
        return self._base(
            "credit_months",
            lambda: self.with_person(balances.credit_months(self.src, date_range)),
        )

    @property
    def bnpl_months(self) -> DataFrame:
        """The monthly limit and balance of each BNPL account, repeated for each person who holds it."""
        is_recent = self.in_last(HISTORY_MONTHS)
        return self._base(
            "bnpl_months",
            lambda: self.with_person(balances.bnpl_months(self.src).filter(is_recent)),
        )

    @property
    def payments(self) -> DataFrame:
        """Net spending, with one row per payment."""
        return self._base(
            "payments",
            lambda: self._narrowed(compute_net_spending(self.src, self.as_of)),
        )

    @property
    def parking(self) -> DataFrame:
        """Paid parking records through the end of the base month, with their payloads parsed."""
        end_date = self.as_of.month_end()
        return self._base(
            "parking",
            lambda: self._narrowed(get_paid_parking(self.src["app_feed"], end_date)),
        )

    @property
    def minor_feeds(self) -> DataFrame:
        """All `MINOR_FEEDS` records, not filtered by user. Materialising them avoids a full scan for each feed."""
        return self._base(
            "minor_feeds",
            lambda: self.src["app_feed"].filter(col("feed").isin(*MINOR_FEEDS)),
        )

    def in_last(self, months: int) -> Column:
        """Return a predicate for `year_month` values in the last `months` months before the base month."""
        return col("year_month").between(
            self.as_of.month(-months), self.as_of.month(-1)
        )

    def with_person(self, df: DataFrame) -> DataFrame:
        """Join rows to every person mapped to their `user_id`. Pre-aggregate per user, as row counts can be skewed."""
        return df.join(self.people, "user_id")

    def with_account_person(self, df: DataFrame, *products: str) -> DataFrame:
        """Join rows to every person who holds their `account_id`, keeping only accounts of the given products.

        If `df` has a `product` column, it is included in the join key.
        """
        join_keys = (
            ["account_id", "product"] if "product" in df.columns else ["account_id"]
        )
        return self.with_person(df.join(get_accounts(self.src, *products), join_keys))

    def by_user(self, df: DataFrame, *source_tables: str) -> DataFrame:
        """Drop rows with a null `user_id` and repartition by that key unless it is skewed.

        `source_tables` names the tables that `df` is derived from, which are used for the skew check.
        """
        source_keys = (self.src[table].select("user_id") for table in source_tables)
        return repartition_unless_skewed(
            df.filter(isnotnull("user_id")), "user_id", *source_keys
        )

    def by_person(self, df: DataFrame) -> DataFrame:
        """Repartition by person, unless a person has enough users or accounts to cause skew.

        Expects few rows per user or account. The skew check is only cheap enough when `people` is materialised;
        otherwise `df` is returned unchanged.
        """
        return (
            df.repartition(PERSON_KEY)
            if self._is_narrowed and not self._has_hot_person
            else df
        )

    @cached_property
    def _has_hot_person(self) -> bool:
        account_holders = self.src["user_accounts"].select("user_id").dropna()
        return has_hot_key(self.people.select(PERSON_KEY)) or has_hot_key(
            account_holders
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        """Filter to the users in `people` if it is materialised. Otherwise it covers everyone, so skip the join."""
        return df.join(self.people, "user_id", "semi") if self._is_narrowed else df

    def _base(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._bases:
            self._bases[name] = build_fn()
        return self._bases[name]
