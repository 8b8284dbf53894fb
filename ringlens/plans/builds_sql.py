"""Reference SQL (DuckDB dialect) for the build jobs in ``builds.py``."""

from ringlens.plans import reports_sql as _reports

_MONTH_LINES = "FROM report_lines WHERE starts_with(batch_file, '2024-03/')"

# Per-number totals over the edges CTE, with a profile table ``prof``
# attached; the text is appended after a query that defines ``prof``.
_VERTICES = """)
, ends AS (
  SELECT src AS user_mobile, true AS out, calltime_sum AS s, calltime_cnt AS c FROM edges
  UNION ALL
  SELECT dst, false, calltime_sum, calltime_cnt FROM edges
),
stats AS (
  SELECT user_mobile, CAST(sum(s) AS BIGINT) AS calltime_sum, CAST(sum(c) AS BIGINT) AS call_cnt,
    CAST(sum(s) FILTER (WHERE out) AS BIGINT) AS callingtime_sum,
    CAST(sum(c) FILTER (WHERE out) AS BIGINT) AS calling_cnt,
    CAST(sum(s) FILTER (WHERE NOT out) AS BIGINT) AS calledtime_sum,
    CAST(sum(c) FILTER (WHERE NOT out) AS BIGINT) AS called_cnt
  FROM ends GROUP BY user_mobile
)
SELECT s.*, p.real_name, p.identity_code, p.channel_src, p.channel_attr, p.created_time,
       p.channel_type, p.channel_code, p.file_people
FROM stats s LEFT JOIN prof p USING (user_mobile)
"""

# The vertex table of the full build: reconciled edges, per-number totals and
# merged profiles.
BUILD_CALL_GRAPH_SQL = _reports.MERGE_PROFILES_SQL.replace(_reports.REPORT_CTES, _reports.REPORT_CTES + ", prof AS (", 1) \
    + _VERTICES

# The same over one month's files, with first profiles.
BUILD_MONTH_GRAPH_SQL = (_reports.FIRST_PROFILES_SQL.replace(_reports.REPORT_CTES, _reports.REPORT_CTES + ", prof AS (", 1)
                         + _VERTICES).replace("FROM report_lines", _MONTH_LINES, 1)

BUILD_SUBSCRIBER_TABLE_SQL = (_reports.REPORT_CTES + """
, stats AS (
  SELECT user_mobile, count(*) AS call_count, CAST(sum(call_time) AS BIGINT) AS calltime_sum,
         sum(call_time) / count(*) AS calltime_mean
  FROM dedup GROUP BY user_mobile
),
addr AS (
  SELECT user_mobile,
         '{' || string_agg(to_json(k) || ':' || n, ',' ORDER BY k) || '}' AS address_dict
  FROM (SELECT user_mobile, coalesce(call_address, '') AS k, count(*) AS n
        FROM dedup GROUP BY ALL)
  GROUP BY user_mobile
)
SELECT f.batch_file, f.line_no, f.user_mobile AS id,
  f.doc ->> '$.real_name' AS real_name, f.doc ->> '$.identity_code' AS identity_code,
  f.doc ->> '$.channel_src' AS channel_src, f.doc ->> '$.channel_attr' AS channel_attr,
  f.doc ->> '$.created_time' AS created_time, f.doc ->> '$.channel_type' AS channel_type,
  f.doc ->> '$.channel_code' AS channel_code,
  s.call_count, s.calltime_sum, s.calltime_mean, a.address_dict
FROM flagged f JOIN stats s USING (user_mobile) JOIN addr a USING (user_mobile)
WHERE NOT f.bad_json
""").replace("FROM report_lines", _MONTH_LINES, 1)

RANK_OVERDUE_CONTACTS_SQL = _reports.REPORT_CTES + """
, und AS (
  SELECT greatest(src, dst) AS a, least(src, dst) AS b,
         sum(calltime_sum) AS calltime_sum, sum(calltime_cnt) AS calltime_cnt
  FROM edges WHERE src <> dst GROUP BY 1, 2
),
sym AS (
  SELECT a AS src, b AS dst, calltime_sum, calltime_cnt FROM und
  UNION ALL SELECT b, a, calltime_sum, calltime_cnt FROM und
),
watch AS (
  SELECT DISTINCT v AS user_mobile FROM (
    SELECT unnest(json_extract_string(doc, '$.*')) AS v FROM overdue_lists
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE v IS NOT NULL
),
fl AS (SELECT s.*, s.dst IN (SELECT user_mobile FROM watch) AS flagged FROM sym s),
expo AS (
  SELECT src AS user_mobile, count(*) FILTER (WHERE flagged) AS over_num,
    CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(calltime_sum) END
      AS over_calltime_mean,
    CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(calltime_cnt) END
      AS over_callcnt_mean
  FROM fl GROUP BY src
)
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY over_num DESC, user_mobile) AS rank FROM expo)
WHERE rank <= 200
"""

EXPOSURE_BY_MONTH_SQL = _reports.REPORT_CTES + """
, month_calls AS (
  SELECT month, user_mobile, call_other_number, call_start_time, call_time, call_type_name
  FROM (
    SELECT split_part(batch_file, '/', 1) AS month, *,
      row_number() OVER (
        PARTITION BY split_part(batch_file, '/', 1), user_mobile, call_other_number, call_start_time
        ORDER BY created_time DESC NULLS LAST, report_hash DESC, pos DESC) AS rn
    FROM raw_calls)
  WHERE rn = 1
),
month_oriented AS (
  SELECT month,
    CASE WHEN call_type_name = '主叫' THEN user_mobile ELSE call_other_number END AS src,
    CASE WHEN call_type_name = '主叫' THEN call_other_number ELSE user_mobile END AS dst,
    user_mobile AS observer, call_time
  FROM month_calls
  WHERE starts_with(call_other_number, '1') AND length(call_other_number) = 11
    AND call_other_number <> user_mobile AND call_time > 0
),
month_observed AS (
  SELECT month, src, dst, observer, sum(call_time) AS s, count(*) AS c
  FROM month_oriented GROUP BY ALL
),
month_edges AS (
  SELECT month, src, dst, s, c FROM (
    SELECT *, row_number() OVER (PARTITION BY month, src, dst ORDER BY c DESC, s DESC) AS rn
    FROM month_observed) WHERE rn = 1
),
month_pairs AS (
  SELECT month, greatest(src, dst) AS a, least(src, dst) AS b, sum(s) AS s, sum(c) AS c
  FROM month_edges WHERE src <> dst GROUP BY ALL
),
month_sym AS (
  SELECT month, a AS src, b AS dst, s, c FROM month_pairs
  UNION ALL SELECT month, b, a, s, c FROM month_pairs
),
watch AS (
  SELECT DISTINCT v AS user_mobile FROM (
    SELECT unnest(json_extract_string(doc, '$.*')) AS v FROM overdue_lists
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE v IS NOT NULL
),
month_flagged AS (
  SELECT m.*, m.dst IN (SELECT user_mobile FROM watch) AS flagged FROM month_sym m
)
SELECT month, src AS user_mobile, count(*) FILTER (WHERE flagged) AS over_num,
  CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(s) END AS over_calltime_mean,
  CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(c) END AS over_callcnt_mean
FROM month_flagged GROUP BY month, src
"""
