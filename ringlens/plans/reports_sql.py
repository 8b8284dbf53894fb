"""Reference SQL (DuckDB dialect) for the report-line jobs in ``reports.py``.

These state what each job returns, independently of the Spark code: they
parse the raw lines with DuckDB's JSON functions and are compared with the
jobs' results in the tests.  Tables are visible under their own names
(``report_lines``, ``number_prefixes``).
"""

# Lines (copies collapsed), the parse, the three flags, raw calls and the
# deduplicated call table.  Unicode White_Space is spelled out because RE2's
# \s is ASCII only.
REPORT_CTES = r"""
WITH lines AS (
  SELECT DISTINCT batch_file, line_no, value FROM report_lines
),
nonblank AS (
  SELECT * FROM lines WHERE regexp_matches(value, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
),
objs AS (
  SELECT batch_file, line_no, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM nonblank
),
docs AS (
  SELECT batch_file, line_no, value, is_obj,
         CASE WHEN is_obj THEN value::JSON END AS doc,
         md5(value) AS report_hash
  FROM objs
),
checked AS (
  SELECT *,
    doc ->> '$.user_mobile' AS user_mobile,
    json_extract(doc, '$.task_data.call_info[*]') AS infos,
    json_extract(doc, '$.task_data.call_info[*].call_record[*]') AS recs,
    coalesce(json_type(doc, '$.task_data') = 'OBJECT', false)
      AND coalesce(json_type(doc, '$.task_data.call_info') = 'ARRAY', false)
      AND coalesce(json_array_length(doc, '$.task_data.call_info') > 0, false) AS info_ok
  FROM docs
),
flagged AS (
  SELECT batch_file, line_no, value, doc, report_hash, recs,
    CASE WHEN is_obj THEN user_mobile END AS user_mobile,
    NOT is_obj AS bad_json,
    is_obj AND coalesce(user_mobile = '', true) AS no_owner,
    is_obj AND NOT (info_ok
      AND coalesce(list_bool_and(list_transform(infos,
            lambda e: coalesce(json_type(e, '$.call_record') = 'ARRAY', false))), true)
      AND coalesce(list_bool_and(list_transform(recs,
            lambda r: coalesce(json_type(r, '$.call_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                          AND regexp_full_match(r ->> '$.call_time', '-?[0-9]+')
                          AND try_cast(r ->> '$.call_time' AS BIGINT) IS NOT NULL, false))),
          true)) AS bad_calls
  FROM checked
),
owned AS (
  SELECT * FROM flagged WHERE NOT bad_json AND NOT no_owner
),
raw_calls AS (
  SELECT batch_file, line_no, pos, user_mobile, created_time, report_hash,
    rec ->> '$.call_other_number' AS call_other_number,
    rec ->> '$.call_start_time' AS call_start_time,
    rec ->> '$.call_address' AS call_address,
    CAST(rec ->> '$.call_time' AS BIGINT) AS call_time,
    rec ->> '$.call_type_name' AS call_type_name
  FROM (
    SELECT batch_file, line_no, user_mobile, report_hash,
           doc ->> '$.created_time' AS created_time,
           unnest(recs) AS rec, unnest(range(len(recs))) AS pos
    FROM owned WHERE NOT bad_calls
  )
),
dedup AS (
  SELECT user_mobile, call_other_number, call_start_time, call_address, call_time, call_type_name
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_mobile, call_other_number, call_start_time
      ORDER BY created_time DESC NULLS LAST, report_hash DESC, pos DESC) AS rn
    FROM raw_calls
  ) WHERE rn = 1
),
human AS (
  SELECT * FROM dedup
  WHERE starts_with(call_other_number, '1') AND length(call_other_number) = 11
    AND call_other_number <> user_mobile AND call_time > 0
),
oriented AS (
  SELECT CASE WHEN call_type_name = '主叫' THEN user_mobile ELSE call_other_number END AS src,
         CASE WHEN call_type_name = '主叫' THEN call_other_number ELSE user_mobile END AS dst,
         user_mobile AS observer, call_start_time, call_time
  FROM human
),
observed AS (
  SELECT src, dst, observer, CAST(sum(call_time) AS BIGINT) AS calltime_sum,
         count(*) AS calltime_cnt
  FROM oriented GROUP BY src, dst, observer
),
edges AS (
  SELECT src, dst, calltime_sum, calltime_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst
                                 ORDER BY calltime_cnt DESC, calltime_sum DESC) AS rn
    FROM observed) WHERE rn = 1
),
profiles_raw AS (
  SELECT batch_file, line_no, user_mobile,
    doc ->> '$.real_name' AS real_name, doc ->> '$.identity_code' AS identity_code,
    doc ->> '$.channel_src' AS channel_src, doc ->> '$.channel_attr' AS channel_attr,
    doc ->> '$.created_time' AS created_time, doc ->> '$.channel_type' AS channel_type,
    doc ->> '$.channel_code' AS channel_code, true AS file_people, report_hash
  FROM owned
)
"""

CALL_COLS = "user_mobile, call_other_number, call_start_time, call_address, call_time, call_type_name"

PARSE_REPORTS_SQL = REPORT_CTES + """
SELECT batch_file, line_no, user_mobile, bad_json, no_owner, bad_calls FROM flagged
"""

SCAN_JSON_INFERRED_SQL = REPORT_CTES + """
SELECT batch_file, line_no, doc ->> '$.user_mobile' AS user_mobile,
  doc ->> '$.real_name' AS real_name, doc ->> '$.identity_code' AS identity_code,
  doc ->> '$.channel_src' AS channel_src, doc ->> '$.channel_attr' AS channel_attr,
  doc ->> '$.created_time' AS created_time, doc ->> '$.channel_type' AS channel_type,
  doc ->> '$.channel_code' AS channel_code
FROM flagged WHERE NOT bad_json
"""

EXTRACT_PROFILES_SQL = REPORT_CTES + "SELECT * FROM profiles_raw"

EXTRACT_CALLS_SQL = REPORT_CTES + f"""
SELECT batch_file, line_no, pos, user_mobile, created_time,
       call_other_number, call_start_time, call_address, call_time, call_type_name
FROM raw_calls
"""

EXTRACT_ACCOUNTS_SQL = REPORT_CTES + """
SELECT batch_file, line_no, user_mobile, k AS key,
       CASE WHEN json_type(doc, '$.task_data.account_info."' || k || '"') = 'NULL' THEN NULL
            ELSE doc ->> ('$.task_data.account_info."' || k || '"') END AS value
FROM (
  SELECT batch_file, line_no, user_mobile, doc,
         unnest(json_keys(doc, '$.task_data.account_info')) AS k
  FROM owned
  WHERE json_type(doc, '$.task_data') = 'OBJECT'
    AND json_type(doc, '$.task_data.account_info') = 'OBJECT'
)
"""

EXTRACT_SMS_SQL = REPORT_CTES + """
SELECT batch_file, line_no, pos, user_mobile,
       m ->> '$.msg_other_num' AS msg_other_num, m ->> '$.msg_start_time' AS msg_start_time,
       m ->> '$.msg_type' AS msg_type
FROM (
  SELECT batch_file, line_no, user_mobile, unnest(ms) AS m, unnest(range(len(ms))) AS pos
  FROM (
    SELECT batch_file, line_no, user_mobile,
           json_extract(doc, '$.task_data.sms_info[*].sms_record[*]') AS ms
    FROM owned WHERE json_type(doc, '$.task_data') = 'OBJECT'
  )
)
"""

FIRST_PROFILES_SQL = REPORT_CTES + """
SELECT user_mobile, real_name, identity_code, channel_src, channel_attr, created_time,
       channel_type, channel_code, file_people
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_mobile
    ORDER BY created_time ASC NULLS LAST, report_hash, batch_file, line_no) AS rn
  FROM profiles_raw
) WHERE rn = 1
"""

MERGE_PROFILES_SQL = REPORT_CTES + """
SELECT user_mobile, real_name, identity_code, channel_src, channel_attr, earliest AS created_time,
       channel_type, channel_code, file_people
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_mobile
      ORDER BY (real_name IS NOT NULL)::INT + (identity_code IS NOT NULL)::INT
             + (channel_src IS NOT NULL)::INT + (channel_attr IS NOT NULL)::INT
             + (created_time IS NOT NULL)::INT + (channel_type IS NOT NULL)::INT
             + (channel_code IS NOT NULL)::INT DESC,
        created_time ASC NULLS LAST, report_hash, batch_file, line_no) AS rn,
    min(created_time) OVER (PARTITION BY user_mobile) AS earliest
  FROM profiles_raw
) WHERE rn = 1
"""

DEDUP_CALLS_SQL = REPORT_CTES + f"SELECT {CALL_COLS} FROM dedup"

HUMAN_CALLS_SQL = REPORT_CTES + f"SELECT {CALL_COLS} FROM human"

DIGIT_HUMAN_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM human WHERE regexp_full_match(call_other_number, '[0-9]{{11}}')
"""

SELF_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup WHERE call_other_number = user_mobile
"""

NON_MOBILE_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup WHERE NOT coalesce(starts_with(call_other_number, '1'), false)
"""

BAD_LENGTH_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup WHERE length(call_other_number) IS DISTINCT FROM 11
"""

UNKNOWN_TYPE_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup
WHERE call_type_name IS NULL OR call_type_name NOT IN ('主叫', '被叫')
"""

ORIENT_CALLS_SQL = REPORT_CTES + "SELECT * FROM oriented"

OBSERVER_EDGES_SQL = REPORT_CTES + "SELECT * FROM observed"

DOUBLY_OBSERVED_EDGES_SQL = REPORT_CTES + """
SELECT src, dst, count(DISTINCT observer) AS n FROM observed GROUP BY src, dst HAVING n > 1
"""

NUMBER_SHAPES_SQL = REPORT_CTES + """
SELECT substring(call_other_number, 1, 3) AS otherphone_3,
       CAST(length(call_other_number) AS BIGINT) AS len
FROM dedup
"""

MOBILE_SHAPES_SQL = REPORT_CTES + """
SELECT substring(call_other_number, 1, 3) AS otherphone_3,
       CAST(length(call_other_number) AS BIGINT) AS len
FROM dedup WHERE starts_with(call_other_number, '1') AND length(call_other_number) = 11
"""

PREFIX_HISTOGRAM_SQL = REPORT_CTES + """
SELECT substring(call_other_number, 1, 3) AS otherphone_3, CAST(11 AS BIGINT) AS len,
       count(*) AS cnt
FROM dedup WHERE length(call_other_number) = 11
GROUP BY 1 ORDER BY otherphone_3, cnt
"""

UNKNOWN_TYPE_COUNT_SQL = REPORT_CTES + """
SELECT count(*) AS n FROM (
  SELECT DISTINCT call_type_name FROM dedup
  WHERE call_type_name IS NULL OR call_type_name NOT IN ('主叫', '被叫'))
"""

CALL_QUALITY_SHARES_SQL = REPORT_CTES + """
SELECT n_calls, n_self, n_non_mobile, n_bad_length, n_unknown_type,
  n_self / nullif(n_calls, 0) AS share_self,
  n_non_mobile / nullif(n_calls, 0) AS share_non_mobile,
  n_bad_length / nullif(n_calls, 0) AS share_bad_length,
  n_unknown_type / nullif(n_calls, 0) AS share_unknown_type
FROM (
  SELECT count(*) AS n_calls,
    count(*) FILTER (WHERE call_other_number = user_mobile) AS n_self,
    count(*) FILTER (WHERE NOT coalesce(starts_with(call_other_number, '1'), false)) AS n_non_mobile,
    count(*) FILTER (WHERE length(call_other_number) IS DISTINCT FROM 11) AS n_bad_length,
    count(*) FILTER (WHERE call_type_name IS NULL
                        OR call_type_name NOT IN ('主叫', '被叫')) AS n_unknown_type
  FROM dedup)
"""

CHANNEL_COMPLETENESS_SQL = REPORT_CTES + """
SELECT channel_attr, channel_code, count(*) AS n FROM profiles_raw GROUP BY ALL
"""

PAYLOAD_SHAPES_SQL = REPORT_CTES + """
SELECT shape, md5(shape) AS shape_md5, count(*) AS n FROM (
  SELECT array_to_string(list_sort(list_distinct(json_keys(doc, '$.task_data'))), ',') AS shape
  FROM owned WHERE json_type(doc, '$.task_data') = 'OBJECT')
GROUP BY shape
"""

UPLOAD_VOLUME_SQL = REPORT_CTES + """
SELECT o.user_mobile, coalesce(CAST(sum(c.n) AS BIGINT), 0) AS n_calls, count(*) AS n_reports
FROM owned o
LEFT JOIN (SELECT batch_file, line_no, count(*) AS n FROM raw_calls GROUP BY ALL) c
  USING (batch_file, line_no)
GROUP BY o.user_mobile
"""

SUBSCRIBER_STATS_SQL = REPORT_CTES + """
SELECT user_mobile, count(*) AS call_count, CAST(sum(call_time) AS BIGINT) AS calltime_sum,
       sum(call_time) / count(*) AS calltime_mean
FROM dedup GROUP BY user_mobile
"""

ADDRESS_HISTOGRAM_SQL = REPORT_CTES + """
SELECT user_mobile, call_address, count(*) AS n FROM dedup GROUP BY ALL
"""

SMS_PEER_STATS_SQL = EXTRACT_SMS_SQL.replace(REPORT_CTES, REPORT_CTES + ", sms AS (", 1) + """)
SELECT user_mobile, count(*) AS n_sms, count(DISTINCT msg_other_num) AS n_peers
FROM sms WHERE length(msg_other_num) = 11 GROUP BY user_mobile
"""

NON_MOBILE_CLASS_COUNTS_SQL = REPORT_CTES + """
, classed AS (
  SELECT d.user_mobile, d.call_other_number,
    (SELECT p.kind FROM number_prefixes p
     WHERE starts_with(d.call_other_number, p.prefix)
     ORDER BY length(p.prefix) DESC LIMIT 1) AS kind
  FROM dedup d
)
SELECT user_mobile,
  CASE WHEN call_other_number IS NULL THEN 'missing' ELSE coalesce(kind, 'other') END AS kind,
  count(*) AS n
FROM classed GROUP BY ALL
"""

PAIR_TIMELINE_SQL = REPORT_CTES + """
SELECT user_mobile AS file_phone,
  CASE WHEN call_type_name = '被叫' THEN call_other_number ELSE user_mobile END AS phone1,
  CASE WHEN call_type_name = '被叫' THEN user_mobile ELSE call_other_number END AS phone2,
  call_start_time AS dt, call_address AS area, call_time AS times, call_type_name AS type
FROM dedup
WHERE (user_mobile = '13400000000' AND call_other_number = '13700000000')
   OR (user_mobile = '13700000000' AND call_other_number = '13400000000')
ORDER BY dt NULLS FIRST, file_phone NULLS FIRST
"""

PREVIEW_CALLS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup
ORDER BY user_mobile NULLS FIRST, call_start_time NULLS FIRST, call_other_number NULLS FIRST
LIMIT 20
"""

REPORT_QUALITY_AUDIT_SQL = REPORT_CTES + """
SELECT
  (SELECT count(*) FROM lines) AS lines,
  (SELECT count(*) FROM lines) - (SELECT count(*) FROM nonblank) AS blank_lines,
  (SELECT count(*) FILTER (WHERE bad_json) FROM flagged) AS bad_json,
  (SELECT count(*) FILTER (WHERE no_owner) FROM flagged) AS no_owner,
  (SELECT count(*) FILTER (WHERE bad_calls) FROM flagged) AS bad_calls,
  (SELECT count(*) FROM raw_calls) AS raw_calls,
  (SELECT count(*) FROM dedup) AS dedup_calls,
  (SELECT count(*) FROM human) AS human_calls,
  (SELECT count(DISTINCT user_mobile) FROM owned) AS owners
"""

TABLE_COUNTS_SQL = REPORT_CTES + """
SELECT 'lines' AS name, count(*) AS n FROM flagged
UNION ALL SELECT 'profiles', count(DISTINCT user_mobile) FROM owned
UNION ALL SELECT 'raw_calls', count(*) FROM raw_calls
UNION ALL SELECT 'calls', count(*) FROM dedup
UNION ALL SELECT 'human_calls', count(*) FROM human
UNION ALL SELECT 'edges', count(*) FROM edges
UNION ALL SELECT 'vertices', count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
"""

MONTHLY_UPLOAD_QUALITY_SQL = REPORT_CTES + r"""
, by_line AS (
  SELECT split_part(batch_file, '/', 1) AS month, count(*) AS lines,
         count(*) FILTER (WHERE NOT regexp_matches(value, '[^\t\n\x0B\f\r\x{85}\p{Z}]'))
           AS blank_lines
  FROM lines GROUP BY 1
),
by_flag AS (
  SELECT split_part(batch_file, '/', 1) AS month,
    count(*) FILTER (WHERE bad_json) AS bad_json,
    count(*) FILTER (WHERE no_owner) AS no_owner,
    count(*) FILTER (WHERE bad_calls) AS bad_calls,
    count(DISTINCT CASE WHEN NOT bad_json AND NOT no_owner THEN user_mobile END) AS owners,
    count(*) FILTER (WHERE NOT bad_json AND NOT no_owner
                       AND left(doc ->> '$.created_time', 7) < split_part(batch_file, '/', 1))
      AS late_reports
  FROM flagged GROUP BY 1
),
by_call AS (
  SELECT split_part(batch_file, '/', 1) AS month, count(*) AS raw_calls FROM raw_calls GROUP BY 1
)
SELECT l.month, l.lines, l.blank_lines,
  coalesce(f.bad_json, 0) AS bad_json, coalesce(f.no_owner, 0) AS no_owner,
  coalesce(f.bad_calls, 0) AS bad_calls, coalesce(f.owners, 0) AS owners,
  coalesce(f.late_reports, 0) AS late_reports, coalesce(c.raw_calls, 0) AS raw_calls
FROM by_line l LEFT JOIN by_flag f USING (month) LEFT JOIN by_call c USING (month)
"""
