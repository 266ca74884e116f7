"""Load by hour of the week and use of permissions, on requests made up for the tests."""

import datetime as dt

from ledgerlake.operators.governance import HOUR, hourly_load, permission_usage

LOG = "request_id long, start_time timestamp_ntz, elapsed_us long, is_user_process boolean, login_name string, schema_name string, table_name string, permission_name string"


def _log(spark, rows):
    return spark.createDataFrame([(i, *r, *[None] * (7 - len(r))) for i, r in enumerate(rows)], LOG)


def test_requests_over_several_hours(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [
        (monday + dt.timedelta(minutes=30), 2 * HOUR, True),  # half of 0 h, all of 1 h, half of 2 h
        (monday + dt.timedelta(hours=3), None, True),
        (monday + dt.timedelta(hours=2), 5 * HOUR, False),
        (monday + dt.timedelta(days=8, hours=1), 50 * HOUR, True),  # the log ends with the hour it starts in
        (None, HOUR, True),
    ]
    got = {(r.day_of_week, r.hour_of_day): r for r in hourly_load(_log(spark, rows)).collect()}
    assert len(got) == 168
    busy = {k: r.busy_us / HOUR for k, r in got.items() if r.busy_us}
    assert busy == {(1, 0): 0.5, (1, 1): 1, (1, 2): 0.5, (2, 1): 1}
    assert got[1, 0].hours_logged == 2 and got[2, 1].hours_logged == 2 and got[2, 2].hours_logged == 1
    assert got[3, 0].quiet_rank == 1 and got[1, 0].quiet_rank == 165 and got[1, 1].quiet_rank == got[2, 1].quiet_rank == 167


def test_more_than_a_week(spark):
    start = dt.datetime(1969, 12, 28, 22)
    rows = [(start, 400 * HOUR, True), (start + dt.timedelta(hours=399), 1, False)]
    got = hourly_load(_log(spark, rows)).collect()
    assert sum(r.busy_us for r in got) == 400 * HOUR
    assert all(r.avg_busy_us == HOUR and r.quiet_rank == 1 for r in got)
    assert hourly_load(_log(spark, [])).count() == 0


def test_denied_requests_use_nothing(spark):
    at = dt.datetime(2024, 1, 1)
    log = _log(spark, [(at, 1, True, "Ann", "Sales", "Orders", "SELECT"), (at, 1, True, "bob", "sales", "orders", "select"), (at, 1, True, "ann", "hr", "pay", "SELECT")])
    rows = [
        ("MEMBER", "clerks", "ann", None, None, None, None, None),
        ("MEMBER", "guests", "bob", None, None, None, None, None),
        ("PERMISSION", "clerks", None, "SCHEMA", "Sales", None, "SELECT", "GRANT"),
        ("PERMISSION", "clerks", None, "SCHEMA", "Sales", None, "SELECT", "GRANT"),
        ("PERMISSION", "clerks", None, "DATABASE", None, None, "CONTROL", "GRANT"),
        ("PERMISSION", "clerks", None, "OBJECT_OR_COLUMN", "hr", "pay", "SELECT", "DENY"),
        ("PERMISSION", "empty", None, "DATABASE", None, None, "SELECT", "GRANT"),
    ]
    entitlements = spark.createDataFrame(rows, "entry_kind string, role_name string, member_name string, class_desc string, schema_name string, table_name string, permission_name string, state_desc string")
    got = sorted((r.role_name, r.class_desc, r.requests, r.logins, r.last_used) for r in permission_usage(log, entitlements).collect())
    assert got == [("clerks", "DATABASE", 1, 1, at), ("clerks", "SCHEMA", 1, 1, at), ("empty", "DATABASE", 0, 0, None)]
