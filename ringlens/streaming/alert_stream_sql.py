"""Reference SQL (DuckDB dialect) for the alerts of ``alert_stream.py``."""

from ringlens.plans.exports_sql import WATCHED_LISTS
from ringlens.plans.reports_sql import REPORT_CTES

STREAM_OVERDUE_ALERTS_SQL = REPORT_CTES + f"""
, contacts AS (
  SELECT r.user_mobile, r.call_other_number AS number, min(l.received_at) AS contact_at
  FROM raw_calls r JOIN report_lines l USING (batch_file, line_no)
  WHERE starts_with(r.call_other_number, '1') AND length(r.call_other_number) = 11
    AND r.call_other_number <> r.user_mobile AND r.call_time > 0
  GROUP BY 1, 2
), listed AS (
  SELECT v AS number, min(received_at) AS listed_at FROM ({WATCHED_LISTS}) GROUP BY 1
)
SELECT user_mobile, number AS overdue_number, contact_at, listed_at, greatest(contact_at, listed_at) AS alert_at
FROM contacts JOIN listed USING (number)
"""
