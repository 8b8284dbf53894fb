"""Call classes, messages, accounts and subscriber rows against results worked out by hand.

All people, numbers and account details here are made up for the tests.
"""

import json

import pytest

from golden import A, B, C, D, FWD, LINES, M, lines_frame, t
from ringlens.operators import audit, calls
from ringlens.plans.builds import subscriber_table
from ringlens.sources import reports as rep

DETAILS = json.dumps({"user_mobile": A, "channel_attr": "x", "channel_code": "7", "task_data": {
    "account_info": {"balance": 12.5, "level": "gold", "plan": None, "tags": ["a"]},
    "sms_info": [{"sms_record": [{"msg_other_num": B, "msg_start_time": t(1), "msg_type": "in"},
                                 {"msg_other_num": "10086"}]},
                 {"sms_record": None},
                 {"sms_record": [{"msg_other_num": B, "msg_type": 2}]}],
    "bill_info": []}})


@pytest.fixture(scope="module")
def deduped(spark):
    return calls.dedup_calls(calls.explode_calls(rep.parse_lines(lines_frame(spark)))).cache()


@pytest.fixture(scope="module")
def detailed(spark):
    return rep.parse_lines(lines_frame(spark, [*LINES, DETAILS]))


def keys(rows):
    return {(r.user_mobile, r.call_other_number, r.call_start_time) for r in rows.collect()}


def test_call_classes(deduped):
    assert keys(calls.self_calls(deduped)) == {(A, A, t(5))}
    assert keys(calls.non_mobile_calls(deduped)) == {(A, "95533", t(4))}
    assert keys(calls.bad_length_calls(deduped)) == {(A, "95533", t(4))}
    assert keys(calls.unknown_type_calls(deduped)) == {(A, D, t(8))}
    masked = keys(calls.human_calls(deduped)) - keys(calls.digit_human_calls(deduped))
    assert masked == {(B, M, t(9))}


def test_missing_numbers_and_types(spark):
    odd = spark.createDataFrame([(A, None, None, 5), (A, "", FWD, 5), (A, "1" * 12, FWD, 5)],
                                "user_mobile string, call_other_number string, "
                                "call_type_name string, call_time long")
    assert calls.self_calls(odd).count() == 0
    assert calls.non_mobile_calls(odd).count() == 2
    assert calls.bad_length_calls(odd).count() == 3
    assert calls.unknown_type_calls(odd).count() == 3
    assert audit.unknown_type_count(odd).first().n == 2
    assert calls.human_calls(odd).count() == 0


def test_quality_shares(spark, deduped):
    assert tuple(audit.call_quality_shares(deduped).first()) == (11, 1, 1, 1, 1, *[1 / 11] * 4)
    none = audit.call_quality_shares(deduped.where("false")).first()
    assert tuple(none) == (0, 0, 0, 0, 0, None, None, None, None)


def test_prefixes_and_classes(spark, deduped):
    shapes = audit.number_shapes(deduped)
    assert [tuple(r) for r in audit.prefix_histogram(shapes).collect()] == [
        ("137", 11, 3), ("138", 11, 3), ("139", 11, 2), ("150", 11, 1), ("158", 11, 1)]
    assert audit.mobile_shapes(shapes).count() == 10
    prefixes = spark.createDataFrame([("hotline", "95"), ("bank", "955"), ("fixed", "0")],
                                     "kind string, prefix string")
    unnumbered = deduped.limit(1).selectExpr(f"'{C}' AS user_mobile",
                                             "CAST(NULL AS string) AS call_other_number")
    found = audit.non_mobile_class_counts(
        deduped.select("user_mobile", "call_other_number").union(unnumbered), prefixes)
    assert {tuple(r) for r in found.collect()} == {
        (A, "bank", 1), (A, "other", 7), (B, "other", 3), (C, "missing", 1)}


def test_timeline_and_preview(deduped):
    found = [(r.file_phone, r.phone1, r.phone2, r.dt, r.times)
             for r in calls.pair_timeline(deduped, B, A).collect()]
    assert found == [(A, A, B, t(1), 60), (B, A, B, t(1), 61), (A, A, B, t(2), 31),
                     (A, B, A, t(6), 40), (B, B, A, t(6), 42)]
    assert [(r.call_other_number, r.call_start_time)
            for r in calls.preview_calls(deduped, 3).collect()] == [(B, t(1)), (B, t(2)), (C, t(3))]


def test_subscriber_rows(spark):
    found = {(r.line_no, r.id, r.call_count, r.calltime_sum, r.calltime_mean, r.address_dict)
             for r in subscriber_table(lines_frame(spark)).collect()}
    assert found == {(1, A, 8, 181, 22.625, '{"北京":8}'), (2, A, 8, 181, 22.625, '{"北京":8}'),
                     (3, B, 3, 128, 128 / 3, '{"北京":3}')}
