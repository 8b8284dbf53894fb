"""Alerts from reports and watchlists that arrive in any order, across restarts.

All people and numbers are made up for the tests.
"""

import datetime
import json

from golden import A, B, C, D, INC, M, OUT, report, t
from ringlens.streaming import alert_stream

LINES = "batch_file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, value STRING"


def day(n):
    return datetime.datetime(2017, 7, n)


def reports_frame(spark, n, *values):
    return spark.createDataFrame([("2017-07/up.txt", 100 * n + i, day(n), v) for i, v in enumerate(values)], LINES)


def list_frame(spark, n, *numbers):
    doc = json.dumps({str(i): v for i, v in enumerate(numbers)})
    return spark.createDataFrame([(n, day(n), doc)], alert_stream.LIST_SCHEMA)


def log(spark, state):
    """The alerts as they were given, one tuple each."""
    return sorted((r["user_mobile"], r["number"]) for r in spark.read.parquet(f"{state}/alerts").collect())


def test_either_side_may_come_first_and_restarts_neither_lose_nor_repeat(spark, scratch):
    reports, lists, state = (f"{scratch}/{n}" for n in ("reports", "lists", "state"))

    def run():
        alert_stream.run_alert_stream(spark, reports, lists, state, files_per_batch=1)

    reports_frame(spark, 1, report(A, [(C, t(1), "60", OUT), (B, t(2), "0", OUT), (M, t(1), "5", OUT)])).write.parquet(f"{reports}/part=1")
    list_frame(spark, 2, D, A).write.parquet(f"{lists}/part=1")
    run()
    assert log(spark, state) == []
    # the contact came first, then its list; D was listed before the contact comes
    list_frame(spark, 3, C, C, B).write.parquet(f"{lists}/part=2")
    run()
    assert log(spark, state) == [(A, C)]
    reports_frame(spark, 4, report(B, [(D, t(4), "9", INC), (A, t(4), "9", INC)]), report(A, [(C, t(1), "60", OUT), (A, t(3), "7", OUT)])).write.parquet(f"{reports}/part=2")
    list_frame(spark, 5, C, M).write.parquet(f"{lists}/part=3")
    run()
    run()
    assert log(spark, state) == sorted([(A, C), (B, D), (B, A), (A, M)])
    got = {tuple(r) for r in alert_stream.overdue_alerts(spark, state).collect()}
    assert got == {(A, C, day(1), day(3), day(3)), (B, D, day(4), day(2), day(4)), (B, A, day(4), day(2), day(4)), (A, M, day(1), day(5), day(5))}


def test_a_replayed_epoch_gives_the_same_alerts(spark, scratch):
    state = f"{scratch}/state"
    apply = alert_stream._apply_epoch(state)
    contacts = alert_stream.contact_events(reports_frame(spark, 1, report(A, [(C, t(1), "60", OUT)])))
    listings = alert_stream.listing_events(list_frame(spark, 2, C))
    apply(contacts, 0)
    for _ in range(2):  # as after a crash between writing and committing
        apply(listings, 1)
        assert log(spark, state) == [(A, C)]
    apply(contacts.unionByName(listings), 2)
    assert log(spark, state) == [(A, C)]


def test_times_are_the_earliest_even_when_files_come_late(spark, scratch):
    state = f"{scratch}/state"
    apply = alert_stream._apply_epoch(state)
    call = report(A, [(C, t(1), "60", OUT)])
    apply(alert_stream.contact_events(reports_frame(spark, 6, call)).unionByName(alert_stream.listing_events(list_frame(spark, 5, C))), 0)
    apply(alert_stream.contact_events(reports_frame(spark, 2, call)).unionByName(alert_stream.listing_events(list_frame(spark, 3, C))), 1)
    assert [tuple(r) for r in alert_stream.overdue_alerts(spark, state).collect()] == [(A, C, day(2), day(3), day(3))]
    assert log(spark, state) == [(A, C)]
