"""Reference SQL (DuckDB dialect) for the jobs in ``circles.py``."""

from ringlens.plans.exports_sql import EDGE_CTES
from ringlens.plans.reports_sql import REPORT_CTES

TWO_HOP_EXPOSURE_SQL = EDGE_CTES + """
, reached AS (
  SELECT DISTINCT u.src, w.dst FROM sym u JOIN flagged w ON u.dst = w.src
  WHERE w.flagged AND u.dst NOT IN ('158********', '17000000000') AND u.src <> w.dst
)
SELECT s.src AS user_mobile, count(r.dst) AS two_hop_num,
  count(r.dst) FILTER (WHERE (r.src, r.dst) NOT IN (SELECT (src, dst) FROM sym)) AS two_hop_only_num
FROM (SELECT DISTINCT src FROM sym) s LEFT JOIN reached r ON s.src = r.src GROUP BY 1
"""

CONTACT_CLOSENESS_SQL = EDGE_CTES + """
, closed AS (
  SELECT x.src, count(*) AS n FROM sym x JOIN sym y ON x.src = y.src AND x.dst < y.dst
  JOIN sym z ON z.src = x.dst AND z.dst = y.dst GROUP BY 1
)
SELECT s.src AS user_mobile, count(*) AS n_contacts, coalesce(any_value(c.n), 0) AS n_acquainted,
  coalesce(any_value(c.n), 0) / nullif(count(*) * (count(*) - 1) / 2, 0) AS closeness
FROM sym s LEFT JOIN closed c ON s.src = c.src GROUP BY 1
"""

CONTACT_GROUPS_SQL = EDGE_CTES.replace("WITH", "WITH RECURSIVE", 1) + """
, ties AS (
  SELECT src, dst FROM sym WHERE calltime_cnt >= 10
    AND src NOT IN ('158********', '17000000000') AND dst NOT IN ('158********', '17000000000')
), reach AS (
  SELECT src, src AS dst FROM ties
  UNION
  SELECT r.src, t.dst FROM reach r JOIN ties t ON r.dst = t.src
), named AS (
  SELECT src, min(dst) AS group_id FROM reach GROUP BY 1
)
SELECT src AS user_mobile, group_id, count(*) OVER g AS group_size,
  count(*) FILTER (WHERE src IN (SELECT user_mobile FROM watch)) OVER g AS overdue_members
FROM named WINDOW g AS (PARTITION BY group_id)
"""

COMPARE_GRAPH_BUILDS_SQL = f"""{EDGE_CTES}
, new_edges AS ({REPORT_CTES} SELECT * FROM edges)
, old AS (
  SELECT src, dst, CAST(sum(calltime_sum) AS BIGINT) AS old_sum, CAST(sum(calltime_cnt) AS BIGINT) AS old_cnt FROM edges GROUP BY 1, 2
)
SELECT src, dst, CASE WHEN old_cnt IS NULL THEN 'added' WHEN calltime_cnt IS NULL THEN 'removed'
    WHEN old_sum = calltime_sum AND old_cnt = calltime_cnt THEN 'same' ELSE 'changed' END AS status,
  old_sum, old_cnt, calltime_sum AS new_sum, calltime_cnt AS new_cnt
FROM old FULL JOIN new_edges USING (src, dst)
"""
