"""Reference SQL (DuckDB dialect) for the export and watchlist jobs in ``exports.py``.

Tables are visible under their own names (``edge_exports``, ``vertex_exports``,
``overdue_lists``).  CSV fields are split with a regular expression that
honours double quotes, independently of Spark's CSV parser.
"""

# Every non-null value of a list, with the time the list was received.
WATCHED_LISTS = """
  SELECT v, received_at FROM (
    SELECT unnest(json_extract_string(doc, '$.*')) AS v, received_at FROM overdue_lists
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE v IS NOT NULL
"""

# Parsed edges, the undirected and symmetric forms, the watchlist and the
# flagged symmetric edges.
EDGE_CTES = r"""
WITH distinct_lines AS (
  SELECT DISTINCT value FROM edge_exports
),
split_lines AS (
  SELECT string_split(value, ',') AS f FROM distinct_lines
),
edges AS (
  SELECT f[1] AS src, f[2] AS dst, CAST(f[3] AS BIGINT) AS calltime_sum,
         CAST(f[4] AS BIGINT) AS calltime_cnt
  FROM split_lines
  WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
),
und AS (
  SELECT greatest(src, dst) AS a, least(src, dst) AS b,
         CAST(sum(calltime_sum) AS BIGINT) AS calltime_sum,
         CAST(sum(calltime_cnt) AS BIGINT) AS calltime_cnt
  FROM edges WHERE src <> dst GROUP BY 1, 2
),
sym AS (
  SELECT a AS src, b AS dst, calltime_sum, calltime_cnt FROM und
  UNION ALL
  SELECT b AS src, a AS dst, calltime_sum, calltime_cnt FROM und
),
watch AS (
  SELECT DISTINCT v AS user_mobile FROM (
    SELECT unnest(json_extract_string(doc, '$.*')) AS v FROM overdue_lists
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE v IS NOT NULL
),
flagged AS (
  SELECT s.*, s.dst IN (SELECT user_mobile FROM watch) AS flagged FROM sym s
),
expo AS (
  SELECT src AS user_mobile, count(*) FILTER (WHERE flagged) AS over_num,
    CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(calltime_sum) END
      AS over_calltime_mean,
    CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 0.0 ELSE avg(calltime_cnt) END
      AS over_callcnt_mean
  FROM flagged GROUP BY src
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY over_num DESC, user_mobile) AS rank FROM expo
)
"""

# Vertex lines split into 15 text fields: a field is a quoted run (quotes
# removed) or an unquoted run without commas; an empty field is NULL.
VERTEX_CTES = r"""
WITH vertex_fields AS (
  SELECT list_transform(regexp_extract_all(value || ',', '("[^"]*"|[^,"]*),', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                          WHEN starts_with(x, '"') THEN x[2:-2]
                          ELSE x END) AS f
  FROM vertex_exports
),
positional_fields AS (
  SELECT f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4, f[6] AS _c5,
         f[7] AS _c6, f[8] AS _c7, f[9] AS _c8, f[10] AS _c9, f[11] AS _c10, f[12] AS _c11,
         f[13] AS _c12, f[14] AS _c13, f[15] AS _c14
  FROM vertex_fields
),
typed AS (
  SELECT _c0 AS user_mobile,
    CASE WHEN regexp_full_match(_c1, '-?[0-9]+') THEN try_cast(_c1 AS BIGINT) END AS calltime_sum,
    CASE WHEN regexp_full_match(_c2, '-?[0-9]+') THEN try_cast(_c2 AS BIGINT) END AS call_cnt,
    CASE WHEN regexp_full_match(_c3, '-?[0-9]+') THEN try_cast(_c3 AS BIGINT) END AS callingtime_sum,
    CASE WHEN regexp_full_match(_c4, '-?[0-9]+') THEN try_cast(_c4 AS BIGINT) END AS calling_cnt,
    CASE WHEN regexp_full_match(_c5, '-?[0-9]+') THEN try_cast(_c5 AS BIGINT) END AS calledtime_sum,
    CASE WHEN regexp_full_match(_c6, '-?[0-9]+') THEN try_cast(_c6 AS BIGINT) END AS called_cnt,
    _c7 AS real_name, _c8 AS identity_code, _c9 AS channel_src, _c10 AS channel_attr,
    _c11 AS created_time, _c12 AS channel_type, _c13 AS channel_code,
    CASE WHEN _c14 = 'true' THEN true WHEN _c14 = 'false' THEN false END AS file_people
  FROM positional_fields
)
"""

PARSE_EDGE_LINES_SQL = EDGE_CTES + "SELECT * FROM edges"

EDGES_BY_PREFIX_SQL = EDGE_CTES + "SELECT * FROM edges WHERE starts_with(src, '1370')"

EDGES_TO_NUMBER_SQL = EDGE_CTES + "SELECT * FROM edges WHERE dst = '17000000000'"

UNDIRECTED_EDGES_SQL = EDGE_CTES + "SELECT * FROM und"

SYMMETRIC_EDGES_SQL = EDGE_CTES + "SELECT * FROM sym"

ADJACENCY_SQL = EDGE_CTES + """
SELECT src,
       list_sort(list(struct_pack(dst := dst, calltime_sum := calltime_sum,
                                  calltime_cnt := calltime_cnt))) AS neighbours,
       count(*) AS n
FROM sym GROUP BY src
"""

VERTEX_STATS_SQL = EDGE_CTES + """
, ends AS (
  SELECT src AS user_mobile, true AS out, calltime_sum AS s, calltime_cnt AS c FROM edges
  UNION ALL
  SELECT dst, false, calltime_sum, calltime_cnt FROM edges
)
SELECT user_mobile, CAST(sum(s) AS BIGINT) AS calltime_sum, CAST(sum(c) AS BIGINT) AS call_cnt,
  CAST(sum(s) FILTER (WHERE out) AS BIGINT) AS callingtime_sum,
  CAST(sum(c) FILTER (WHERE out) AS BIGINT) AS calling_cnt,
  CAST(sum(s) FILTER (WHERE NOT out) AS BIGINT) AS calledtime_sum,
  CAST(sum(c) FILTER (WHERE NOT out) AS BIGINT) AS called_cnt
FROM ends GROUP BY user_mobile
"""

LOAD_WATCHLIST_SQL = EDGE_CTES + "SELECT * FROM watch"

FLAG_NEIGHBOURS_SQL = EDGE_CTES + "SELECT * FROM flagged"

LOG_WEIGHTS_SQL = EDGE_CTES + """
SELECT src, dst, ln(calltime_cnt + 1) / nullif(sum(ln(calltime_cnt + 1)) OVER (PARTITION BY src), 0)
  AS w_base
FROM sym
"""

LINEAR_WEIGHTS_SQL = EDGE_CTES + """
SELECT src, dst, calltime_cnt / nullif(sum(calltime_cnt) OVER (PARTITION BY src), 0) AS w_base
FROM sym
"""

BUILD_TRANSITION_WEIGHTS_SQL = EDGE_CTES + """
, w AS (
  SELECT src, dst, flagged,
    ln(calltime_cnt + 1) / nullif(sum(ln(calltime_cnt + 1)) OVER (PARTITION BY src), 0) AS w_base,
    bool_or(flagged) OVER (PARTITION BY src) AS any_listed
  FROM flagged
), r AS (
  SELECT *, sum(CASE WHEN flagged THEN w_base ELSE 0 END) OVER (PARTITION BY src) AS listed
  FROM w
)
SELECT src, dst, w_base,
  CASE WHEN NOT any_listed THEN w_base
       WHEN flagged THEN w_base * (0.5 + 0.5 / nullif(listed, 0))
       ELSE w_base * 0.5 END AS w_biased
FROM r
"""

SCORE_OVERDUE_EXPOSURE_SQL = EDGE_CTES + "SELECT * FROM expo"

WATCHLISTED_NEIGHBOUR_MEANS_SQL = EDGE_CTES + """
SELECT src AS user_mobile, count(*) FILTER (WHERE flagged) AS over_num,
  coalesce(avg(calltime_sum) FILTER (WHERE flagged), 0.0) AS over_calltime_mean,
  coalesce(avg(calltime_cnt) FILTER (WHERE flagged), 0.0) AS over_callcnt_mean
FROM flagged GROUP BY src
"""

TOP_EXPOSED_SQL = EDGE_CTES + "SELECT * FROM ranked WHERE rank <= 200"

TOP_EXPOSED_IDS_SQL = EDGE_CTES + "SELECT user_mobile FROM ranked WHERE rank <= 100000"

TOP_CUTOFF_SQL = EDGE_CTES + """
SELECT user_mobile, over_num, rank FROM ranked
WHERE rank <= 100000 AND rank > (SELECT least(count(*), 100000) FROM ranked) - 10
"""

COMPACT_PARTS_SQL = "SELECT value FROM edge_exports"

SCAN_CSV_POSITIONAL_SQL = VERTEX_CTES + "SELECT * FROM positional_fields"

SCAN_CSV_TYPED_SQL = VERTEX_CTES + "SELECT * FROM typed"

SUBSCRIBERS_ONLY_SQL = VERTEX_CTES + "SELECT * FROM typed WHERE file_people"

VERTEX_IDS_SQL = VERTEX_CTES + "SELECT user_mobile AS id FROM typed"

FLAGGED_SUBSCRIBERS_SQL = VERTEX_CTES + """
, watch AS (
  SELECT DISTINCT v AS user_mobile FROM (
    SELECT unnest(json_extract_string(doc, '$.*')) AS v FROM overdue_lists
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE v IS NOT NULL
)
SELECT user_mobile, real_name, file_people FROM typed
WHERE file_people AND user_mobile IN (SELECT user_mobile FROM watch)
"""
