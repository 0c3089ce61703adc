"""Tests that the feature step extracts the low-volume feeds from `app_feed` in a single scan."""

from scoreloom.features import cars, games, profile
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.plans.steps import (
    FEED_EXTRACT_TABLE,
    POOL_TABLE,
    USER_MAP_TABLE,
    Batch,
    base_tasks,
)
from tests.support import JULY_3, collect_by_key, make_feed_record, make_df, sources


def test_feature_blocks_read_materialized_extract_instead_of_full_feed(spark, store):
    timestamp = "2025-05-05 08:00:00"
    approval_fields = {"isvisibletoadmin": "True", "adminaction": "ADMIN_APPROVED"}
    records = [
        make_feed_record(1, "usage", 1, timestamp),
        make_feed_record(2, "kyc", 1, timestamp, kyctype="BANK", **approval_fields),
        make_feed_record(3, "car_info", None, timestamp, plate_number="A"),
    ]
    src = sources(spark, app_feed=records, wallet_users=[{"user_id": 1}])
    store.replace("whole_feed", src["app_feed"])
    for table in (POOL_TABLE, USER_MAP_TABLE):
        store.replace(
            table, make_df(spark, f"{PERSON_KEY} long, user_id long", [(1, 1)])
        )
    batch = Batch(
        src.replacing(app_feed=store.read("whole_feed")),
        store,
        JULY_3,
        JULY_3.base_month,
    )
    base_tables = ["people", "parking", FEED_EXTRACT_TABLE]
    for tasks in base_tasks(batch, base_tables):
        for task in tasks.values():
            task()
    inputs = batch.feature_inputs(base_tables)
    assert collect_by_key(store.read(FEED_EXTRACT_TABLE), "record_id", "feed") == {
        2: "kyc",
        3: "car_info",
    }
    assert collect_by_key(profile.kyc(inputs), PERSON_KEY, "last_kyctype_true") == {
        1: "BANK"
    }
    for block in (profile.kyc, profile.number_value, cars.car_ownership, games.gaming):
        assert set(block(inputs).inputFiles()).isdisjoint(
            batch.src["app_feed"].inputFiles()
        )
