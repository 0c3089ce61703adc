"""Profile features: tenure, age, KYC and phone number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    day,
    greatest,
    lit,
    month,
    nullif,
    regexp_extract,
    when,
    year,
)

from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.dates import SECONDS_PER_DAY
from scoreloom.functions.numbers import first_match
from scoreloom.functions.parsing import iso_day, slashed_day
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.identity.phones import resolve_phone_numbers
from scoreloom.sources.feed import extract_timestamped_records

# Regexes that extract the signing time (epoch milliseconds) from the profile text, in priority order.
SIGNING_TIME_PATTERNS = {
    "signedAt": r"signedAt\D*+(\d{13})",
    "FILE": r"FILE_(\d{13})",
    "IDENTIFIER": r"IDENTIFIER_(\d{13})",
}

# Digit patterns for which mobile operators charge a premium.
VANITY_NUMBER_PATTERNS = {
    "same_double": r"^(..)\1",
    "double_double": r"^(.)\1(.)\2",
    "triple_start": r"^(\d)\1{2}",
    "triple_end": r"^.(\d)\1{2}",
    "valid_bronze": r"^(.)(.)\2\1",
    "premium_index": r"^(8888|8811|9999|9911)",
    "gold_pre": r"^(8800|8810|990\d|9910)",
    "silver_pre": r"^(8911|8611|880[1-9])",
    "gold_e": r"^.{4}(\d)\1{3}\z",
    "cons_gold": r"(\d)\1{4}",
    "sub_super_end": r"^.{3}(\d)\1{4}\z",
    "super_ended": r"^.{2}(\d)\1{5}\z",
}


def contracts(wallet_users: DataFrame) -> DataFrame:
    """Extract each user's `contract_date` and the matching rule (`found_by`). Both are null if no rule matches."""
    profile = col("ims_account")
    matched_rule = first_match(
        [
            (profile.rlike(pattern), rule)
            for rule, pattern in SIGNING_TIME_PATTERNS.items()
        ]
    )
    return wallet_users.select(
        "user_id",
        _parse_contract_date().alias("contract_date"),
        matched_rule.alias("found_by"),
    )


def tenure(inputs: FeatureInputs) -> DataFrame:
    """Count days from first registration and from first signing to the base month, excluding the signing day."""

    def days_since(column: str) -> Column:
        days = datediff(lit(inputs.as_of.month_start()), F.min(column))
        return when(days >= 0, days)

    users = inputs.src["wallet_users"].select(
        "user_id", "created_on", _parse_contract_date().alias("contract_date")
    )
    return (
        inputs.with_person(users)
        .groupBy(PERSON_KEY)
        .agg(
            days_since("created_on").alias("dynamic_app_tenure"),
            (days_since("contract_date") - 1).alias("dynamic_sign_tenure"),
        )
    )


def age(inputs: FeatureInputs) -> DataFrame:
    """Compute age in whole years at the start of the base month, from the earliest birth date of a person's users."""
    dob = col("dob")
    reference_date = inputs.as_of.month_start()
    users = inputs.src["wallet_users"].filter(dob.isNotNull())
    users = users.select(
        "user_id", coalesce(iso_day(dob), slashed_day(dob)).alias("born")
    )
    birth_date = F.min("born")
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date)
        > reference_date.month * 100 + reference_date.day
    )
    age_years = reference_date.year - year(birth_date) - is_before_birthday.cast("int")
    return inputs.with_person(users).groupBy(PERSON_KEY).agg(age_years.alias("age"))


def kyc(inputs: FeatureInputs) -> DataFrame:
    """Return the KYC type approved before the base month, taking the lexicographic maximum rather than the latest."""
    fields = ["kyctype", "isvisibletoadmin", "adminaction"]
    is_approved = (col("isvisibletoadmin") == "True") & (
        col("adminaction") == "ADMIN_APPROVED"
    )
    user_kyc = (
        extract_timestamped_records(
            inputs.minor_feeds, "kyc", fields, last=inputs.as_of.month_end(-1)
        )
        .groupBy("user_id")
        .agg(F.max(when(is_approved, col("kyctype"))).alias("kyctype"))
    )
    return (
        inputs.with_person(user_kyc)
        .groupBy(PERSON_KEY)
        .agg(F.max("kyctype").alias("last_kyctype_true"))
    )


def phone_number(inputs: FeatureInputs) -> DataFrame:
    """Resolve each person's primary user and phone number."""
    return resolve_phone_numbers(
        inputs.src.replacing(app_feed=inputs.minor_feeds), inputs.people, inputs.as_of
    )


def number_patterns(inputs: FeatureInputs) -> DataFrame:
    """Compute a 0/1 flag per vanity pattern for each person's phone number, plus `is_number_valued` for any match."""
    pattern_flags = (
        when(col("device_no").rlike(f"(?s){pattern}"), 1).otherwise(0).alias(name)
        for name, pattern in VANITY_NUMBER_PATTERNS.items()
    )
    flagged_df = phone_number(inputs).select(PERSON_KEY, "device_no", *pattern_flags)
    return flagged_df.withColumn("is_number_valued", greatest(*VANITY_NUMBER_PATTERNS))


def number_value(inputs: FeatureInputs) -> DataFrame:
    """Flag persons with a vanity phone number. The number itself is excluded from the feature set."""
    return number_patterns(inputs).select(PERSON_KEY, "is_number_valued")


def _parse_contract_date() -> Column:
    matches = (
        regexp_extract("ims_account", pattern, 1)
        for pattern in SIGNING_TIME_PATTERNS.values()
    )
    epoch_ms = coalesce(*(nullif(digits, lit("")) for digits in matches)).cast("long")
    return date_from_unix_date((epoch_ms / (1000 * SECONDS_PER_DAY)).cast("int"))
