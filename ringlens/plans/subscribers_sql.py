"""Reference SQL (DuckDB dialect) for the jobs in ``subscribers.py``."""

from ringlens.plans.exports_sql import WATCHED_LISTS
from ringlens.plans.reports_sql import REPORT_CTES

_TIMED = r"""
, timed AS MATERIALIZED (
  SELECT *, try_strptime(call_start_time, '%Y-%m-%d %H:%M:%S') AS ts FROM dedup
  WHERE regexp_full_match(call_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(call_start_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), timed_human AS (
  SELECT * FROM timed WHERE starts_with(call_other_number, '1') AND length(call_other_number) = 11
    AND call_other_number <> user_mobile AND call_time > 0
)
"""

CALLING_BEHAVIOUR_SQL = REPORT_CTES + _TIMED + """
, per_contact AS (
  SELECT user_mobile, call_other_number, count(*) AS n FROM timed_human GROUP BY 1, 2
), gaps AS (
  SELECT user_mobile, count(*) AS active_days, coalesce(max(gap), 0) AS longest_gap_days FROM (
    SELECT user_mobile, day - lag(day) OVER (PARTITION BY user_mobile ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_mobile, CAST(ts AS DATE) AS day FROM timed_human)) GROUP BY 1
)
SELECT user_mobile, count(*) AS n_calls, count(DISTINCT call_other_number) AS n_contacts,
  count(*) FILTER (WHERE call_type_name = '主叫') / count(*) AS outgoing_share,
  count(*) FILTER (WHERE hour(ts) < 6) / count(*) AS night_share,
  (SELECT max(n) FROM per_contact p WHERE p.user_mobile = h.user_mobile) / count(*) AS top_contact_share,
  any_value(g.active_days) AS active_days, any_value(g.longest_gap_days) AS longest_gap_days
FROM timed_human h JOIN gaps g USING (user_mobile) GROUP BY 1
"""

COLLECTOR_BURSTS_SQL = REPORT_CTES + _TIMED + """
, incoming AS (
  SELECT user_mobile, call_start_time, ts, call_other_number AS caller FROM timed
  WHERE call_type_name = '被叫' AND call_other_number <> '' AND call_other_number <> user_mobile
), starts AS (
  SELECT user_mobile, call_start_time, ts, count(*) OVER (PARTITION BY user_mobile ORDER BY ts
    RANGE BETWEEN CURRENT ROW AND INTERVAL 86399 SECOND FOLLOWING) AS n FROM incoming
), peaks AS (
  SELECT *, row_number() OVER (PARTITION BY user_mobile ORDER BY n DESC, ts) AS rn,
    count(*) OVER (PARTITION BY user_mobile) AS n_incoming FROM starts
)
SELECT p.user_mobile, any_value(n_incoming) AS n_incoming, any_value(p.call_start_time) AS peak_start,
  any_value(p.n) AS peak_calls, count(DISTINCT i.caller) AS peak_callers
FROM peaks p JOIN incoming i ON i.user_mobile = p.user_mobile AND i.ts >= p.ts AND i.ts < p.ts + INTERVAL 1 DAY
WHERE rn = 1 GROUP BY 1
"""

CROSS_CHECK_REPORTS_SQL = REPORT_CTES + _TIMED + """
, spans AS (
  SELECT user_mobile, min(ts) AS first_at, max(ts) AS last_at FROM timed GROUP BY 1
), tested AS (
  SELECT h.user_mobile, s.user_mobile IS NOT NULL AS checkable,
    s.user_mobile IS NOT NULL AND EXISTS (
      SELECT 1 FROM timed w WHERE w.user_mobile = h.call_other_number AND w.call_other_number = h.user_mobile
        AND w.ts BETWEEN h.ts - INTERVAL 1 SECOND AND h.ts + INTERVAL 1 SECOND) AS confirmed
  FROM timed_human h LEFT JOIN spans s ON s.user_mobile = h.call_other_number AND h.ts BETWEEN s.first_at AND s.last_at
)
SELECT user_mobile, count(*) AS n_calls, count(*) FILTER (WHERE checkable) AS n_checkable,
  count(*) FILTER (WHERE confirmed) AS n_confirmed,
  count(*) FILTER (WHERE confirmed) / nullif(count(*) FILTER (WHERE checkable), 0) AS confirmed_share
FROM tested GROUP BY 1
"""

SAME_PERSON_PAIRS_SQL = REPORT_CTES + """
, sets AS MATERIALIZED (
  SELECT DISTINCT user_mobile, call_other_number AS c FROM human WHERE call_other_number NOT IN ('158********', '17000000000')
), sizes AS (
  SELECT user_mobile, count(*) AS n FROM sets GROUP BY 1
), shared AS (
  SELECT x.user_mobile AS a, y.user_mobile AS b, count(*) AS n FROM sets x JOIN sets y ON x.c = y.c AND x.user_mobile < y.user_mobile GROUP BY 1, 2
)
SELECT a, b, s.n AS n_shared, s.n / (x.n + y.n - s.n) AS similarity
FROM shared s JOIN sizes x ON x.user_mobile = a JOIN sizes y ON y.user_mobile = b WHERE 5 * s.n >= x.n + y.n - s.n
"""

PROFILE_HISTORY_SQL = REPORT_CTES + """
, dated AS MATERIALIZED (
  SELECT * FROM profiles_raw WHERE created_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_mobile, created_time ORDER BY report_hash) = 1
), compared AS (
  SELECT *, row(real_name, identity_code, channel_src, channel_attr, channel_type, channel_code) AS f,
    lag(f) OVER w AS before, row_number() OVER w AS place FROM dated
  WINDOW w AS (PARTITION BY user_mobile ORDER BY created_time)
)
SELECT user_mobile, row_number() OVER w AS version, created_time AS valid_from, lead(created_time) OVER w AS valid_to,
  real_name, identity_code, channel_src, channel_attr, channel_type, channel_code
FROM compared WHERE place = 1 OR f IS DISTINCT FROM before
WINDOW w AS (PARTITION BY user_mobile ORDER BY created_time)
"""

BACKTEST_EXPOSURE_SQL = REPORT_CTES + f"""
, decisions AS (
  SELECT DISTINCT o.user_mobile, l.received_at AS ts FROM owned o JOIN report_lines l USING (batch_file, line_no)
), contacts AS MATERIALIZED (
  SELECT r.user_mobile, r.call_other_number AS number, min(l.received_at) AS known_at
  FROM raw_calls r JOIN report_lines l USING (batch_file, line_no)
  WHERE starts_with(r.call_other_number, '1') AND length(r.call_other_number) = 11
    AND r.call_other_number <> r.user_mobile AND r.call_time > 0 GROUP BY 1, 2
), listed AS (
  SELECT v AS number, min(received_at) AS listed_at FROM ({WATCHED_LISTS}) GROUP BY 1
)
SELECT d.user_mobile, d.ts AS decided_at,
  (SELECT count(*) FROM contacts c JOIN listed l USING (number)
   WHERE c.user_mobile = d.user_mobile AND c.known_at <= d.ts AND l.listed_at <= d.ts) AS over_num, s.listed_at
FROM decisions d LEFT JOIN listed s ON s.number = d.user_mobile WHERE s.listed_at IS NULL OR s.listed_at > d.ts
"""
