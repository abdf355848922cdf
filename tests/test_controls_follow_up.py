import datetime as dt

import pytest

from controlscope.plans import access, changes, entitlements, receivables


def test_periods_end_at_the_next_snapshot_and_start_anew(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    snapshots = spark.createDataFrame([(10, day(1)), (7, day(2)), (8, day(2)), (3, day(4))], "export_id bigint, exported_at timestamp_ntz")
    rows = [(10, "ann"), (10, "ann"), (7, "ann"), (3, "ann"), (8, "bo")]
    held = spark.createDataFrame([(i, user, "erp", "") for i, user in rows], "export_id bigint, user_id string, system string, access_level string")
    got = {tuple(r) for r in entitlements.periods(held, snapshots).drop("system", "access_level").collect()}
    assert got == {("ann", 10, day(1), day(2), 2), ("ann", 3, day(4), None, 1), ("bo", 8, day(2), day(4), 1)}


def test_history_covers_every_accepted_record(spark, sf01):
    got = entitlements.history_job(spark, sf01)
    assert got.where("snapshots < 1 or removed_at < granted_at").isEmpty() and not got.isEmpty()
