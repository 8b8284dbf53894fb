"""Reference SQL (DuckDB dialect) for the erasure job in ``batches.py``."""

from ringlens.plans.reports_sql import CALL_COLS, REPORT_CTES

ERASE_SUBSCRIBERS_SQL = REPORT_CTES + f"""
SELECT {CALL_COLS} FROM dedup
WHERE NOT coalesce(regexp_matches(user_mobile, '13400000000|13700000000'), false)
  AND NOT coalesce(regexp_matches(call_other_number, '13400000000|13700000000'), false)
"""
