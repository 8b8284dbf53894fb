"""A small hand-worked set of report lines, with results worked out by hand.

All people, numbers and identity codes here are made up for the tests.
"""

import datetime
import json

A, B, C, D, M = "13700000001", "13800000002", "13900000003", "15000000004", "158********"
OUT, INC, FWD = "主叫", "被叫", "呼转"


def t(n: int) -> str:
    return f"2017-04-0{n} 10:00:00"


def report(owner, calls, **profile):
    body = {"user_mobile": owner, **profile}
    records = [{"call_other_number": o, "call_start_time": s, "call_time": d,
                "call_type_name": k, "call_address": "北京"} for o, s, d, k in calls]
    body["task_data"] = {"call_info": [{"call_record": records}]}
    return json.dumps(body, ensure_ascii=False)


LINES = [
    report(A, [(B, t(1), "60", OUT), (B, t(2), "30", OUT), (C, t(3), "10", INC),
               ("95533", t(4), "20", OUT), (A, t(5), "5", OUT)],
           real_name="Ann", created_time="2017-05-01"),
    report(A, [(B, t(2), "31", OUT), (B, t(6), "40", INC), (C, t(7), "0", OUT),
               (D, t(8), "15", FWD)],
           real_name="Ann", identity_code="ID-A", created_time="2017-06-01"),
    report(B, [(A, t(1), "61", INC), (A, t(6), "42", OUT), (M, t(9), "25", OUT)],
           real_name="Bo", created_time="2017-05-02"),
    report(C, [(A, t(3), "10", OUT), (B, t(4), "n/a", OUT)],
           real_name="Cy", created_time="2017-05-03"),
    '{"user_mobile":"1',
    " \t　 ",
    '{"real_name":"x"}',
]

WATCHLIST_DOC = json.dumps({"0": C})

RECEIVED = datetime.datetime(2017, 7, 1)


def lines_frame(spark, lines=LINES, batch="2017-06/upload-0.txt"):
    rows = [(batch, i + 1, RECEIVED, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(
        rows, "batch_file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, value STRING")


def watchlist_frame(spark, doc=WATCHLIST_DOC):
    return spark.createDataFrame([(1, RECEIVED, doc)],
                                 "list_id BIGINT, received_at TIMESTAMP_NTZ, doc STRING")
