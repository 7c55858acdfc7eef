"""Reference SQL for the jobs in ``feedwash.jobs``, in DuckDB's dialect.

Each statement states what its job returns over the tables registered as views
under their own names (``txn_feed``, ``feed_lines``, ``landed_files``,
``load_runs``, ``loaded_txns``). Tests run both and compare the results.
Jobs whose results are estimates, or whose work is writing, have none.
"""

from __future__ import annotations


def _money(raw: str, out: str, dtype: str = "DOUBLE") -> str:
    kept = f"regexp_replace({raw}, '[^0-9.\\-]+', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({kept}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST({kept} AS {dtype}) END AS {out}"
    )


def _location(raw: str, keep: str = "A-Za-z0-9 ") -> str:
    stripped = f"trim(regexp_replace(trim({raw}, ' '), '[^{keep}]+', '', 'g'), ' ')"
    return f"nullif(regexp_replace({stripped}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), '')"


def _repaired(money_type: str = "DOUBLE", keep: str = "A-Za-z0-9 ", extra: str = "", source: str = "txn_feed") -> str:
    return f"""
  SELECT nullif(trim(STORE_ID, ' '), '') AS store_id,
         {_location("STORE_LOCATION", keep)} AS store_location,
         nullif(trim(PRODUCT_CATEGORY, ' '), '') AS product_category,
         nullif(regexp_replace(PRODUCT_ID, '[^0-9]+', '', 'g'), '') AS product_id,
         {_money("MRP", "mrp", money_type)},
         {_money("CP", "cp", money_type)},
         {_money("DISCOUNT", "discount", money_type)},
         {_money("SP", "sp", money_type)},
         CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(Date AS DATE) END AS date{extra}
  FROM {source}"""


REPAIRED = _repaired()
REPAIRED_WITH_LANDING = _repaired(extra=", source_file, loaded_at")

CLEAN_CTE = f"""WITH repaired AS ({REPAIRED}),
clean AS (SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL)"""

CLEAN_TRANSACTIONS_SQL = f"{CLEAN_CTE}\nSELECT * FROM clean"

CLEAN_TRANSACTIONS_DECIMAL_SQL = f"""WITH repaired AS ({_repaired(money_type="DECIMAL(12,2)")})
SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

NORMALIZE_COLUMN_NAMES_SQL = """SELECT STORE_ID AS store_id, STORE_LOCATION AS store_location,
  PRODUCT_CATEGORY AS product_category, PRODUCT_ID AS product_id, MRP AS mrp, CP AS cp,
  DISCOUNT AS discount, SP AS sp, Date AS date, source_file, loaded_at FROM txn_feed"""

ORDER_OUTPUT_COLUMNS_SQL = """SELECT STORE_ID AS store_id, STORE_LOCATION AS store_location,
  PRODUCT_CATEGORY AS product_category, PRODUCT_ID AS product_id, MRP AS mrp, CP AS cp,
  DISCOUNT AS discount, SP AS sp, Date AS date FROM txn_feed"""

REQUIRE_KEYS_SQL = f"SELECT * FROM ({NORMALIZE_COLUMN_NAMES_SQL}) WHERE store_id IS NOT NULL AND product_id IS NOT NULL"

TRIM_TEXT_COLUMNS_SQL = """SELECT trim(STORE_ID, ' ') AS store_id, trim(STORE_LOCATION, ' ') AS store_location,
  trim(PRODUCT_CATEGORY, ' ') AS product_category, trim(PRODUCT_ID, ' ') AS product_id FROM txn_feed"""

STRIP_LOCATION_JUNK_SQL = (
    "SELECT trim(regexp_replace(STORE_LOCATION, '[^A-Za-z0-9 ]+', '', 'g'), ' ') AS store_location FROM txn_feed"
)

COLLAPSE_LOCATION_SPACES_SQL = (
    "SELECT regexp_replace(STORE_LOCATION, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS store_location FROM txn_feed"
)

DIGITS_ONLY_PRODUCT_ID_SQL = "SELECT regexp_replace(PRODUCT_ID, '[^0-9]+', '', 'g') AS product_id FROM txn_feed"

PARSE_MONEY_COLUMNS_SQL = f"""SELECT {_money("MRP", "mrp")}, {_money("CP", "cp")},
  {_money("DISCOUNT", "discount")}, {_money("SP", "sp")} FROM txn_feed"""

PARSE_SALE_DATE_SQL = """SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(Date AS DATE) END AS date FROM txn_feed"""

BLANK_TEXT_TO_NULL_SQL = f"SELECT store_id, store_location, product_category, product_id FROM ({REPAIRED})"

DEDUPE_TYPED_ROWS_SQL = f"SELECT DISTINCT * FROM ({REPAIRED})"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM txn_feed"

RECONCILE_COUNTS_SQL = f"""{CLEAN_CTE}
SELECT (SELECT count(*) FROM txn_feed) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM clean) AS removed_rows"""

REMOVAL_BREAKDOWN_SQL = f"""{CLEAN_CTE}
SELECT 'no_store_id' AS cause, count(*) AS n_rows FROM repaired WHERE store_id IS NULL AND product_id IS NOT NULL
UNION ALL SELECT 'no_product_id', count(*) FROM repaired WHERE store_id IS NOT NULL AND product_id IS NULL
UNION ALL SELECT 'no_keys', count(*) FROM repaired WHERE store_id IS NULL AND product_id IS NULL
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
  - (SELECT count(*) FROM clean)"""

CLEAN_NULL_PROFILE_SQL = f"""{CLEAN_CTE}
SELECT column_name, null_rows, total_rows FROM (
  SELECT 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows, count(*) AS total_rows FROM clean
  UNION ALL SELECT 'store_location', count(*) FILTER (WHERE store_location IS NULL), count(*) FROM clean
  UNION ALL SELECT 'product_category', count(*) FILTER (WHERE product_category IS NULL), count(*) FROM clean
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM clean
  UNION ALL SELECT 'mrp', count(*) FILTER (WHERE mrp IS NULL), count(*) FROM clean
  UNION ALL SELECT 'cp', count(*) FILTER (WHERE cp IS NULL), count(*) FROM clean
  UNION ALL SELECT 'discount', count(*) FILTER (WHERE discount IS NULL), count(*) FROM clean
  UNION ALL SELECT 'sp', count(*) FILTER (WHERE sp IS NULL), count(*) FROM clean
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), count(*) FROM clean)"""

_RAW_AS = ", ".join(f"{c} AS raw_{c}" for c in ("STORE_ID", "STORE_LOCATION", "PRODUCT_CATEGORY", "PRODUCT_ID", "MRP", "CP", "DISCOUNT", "SP", "Date"))

PARSE_FAILURE_PROFILE_SQL = f"""WITH both_ AS ({_repaired(extra=", " + _RAW_AS)})
SELECT 'STORE_ID' AS field, count(raw_STORE_ID) AS present, count(*) FILTER (WHERE raw_STORE_ID IS NOT NULL AND store_id IS NULL) AS lost FROM both_
UNION ALL SELECT 'STORE_LOCATION', count(raw_STORE_LOCATION), count(*) FILTER (WHERE raw_STORE_LOCATION IS NOT NULL AND store_location IS NULL) FROM both_
UNION ALL SELECT 'PRODUCT_CATEGORY', count(raw_PRODUCT_CATEGORY), count(*) FILTER (WHERE raw_PRODUCT_CATEGORY IS NOT NULL AND product_category IS NULL) FROM both_
UNION ALL SELECT 'PRODUCT_ID', count(raw_PRODUCT_ID), count(*) FILTER (WHERE raw_PRODUCT_ID IS NOT NULL AND product_id IS NULL) FROM both_
UNION ALL SELECT 'MRP', count(raw_MRP), count(*) FILTER (WHERE raw_MRP IS NOT NULL AND mrp IS NULL) FROM both_
UNION ALL SELECT 'CP', count(raw_CP), count(*) FILTER (WHERE raw_CP IS NOT NULL AND cp IS NULL) FROM both_
UNION ALL SELECT 'DISCOUNT', count(raw_DISCOUNT), count(*) FILTER (WHERE raw_DISCOUNT IS NOT NULL AND discount IS NULL) FROM both_
UNION ALL SELECT 'SP', count(raw_SP), count(*) FILTER (WHERE raw_SP IS NOT NULL AND sp IS NULL) FROM both_
UNION ALL SELECT 'Date', count(raw_Date), count(*) FILTER (WHERE raw_Date IS NOT NULL AND date IS NULL) FROM both_"""

PREVIEW_CLEAN_ROWS_SQL = f"""{CLEAN_CTE}
SELECT * FROM clean ORDER BY store_id NULLS LAST, store_location NULLS LAST, product_category NULLS LAST,
  product_id NULLS LAST, mrp NULLS LAST, cp NULLS LAST, discount NULLS LAST, sp NULLS LAST, date NULLS LAST LIMIT 10"""

QUARANTINE_REJECTED_ROWS_SQL = """SELECT *, CASE
    WHEN nullif(trim(STORE_ID, ' '), '') IS NULL AND nullif(regexp_replace(PRODUCT_ID, '[^0-9]+', '', 'g'), '') IS NULL THEN 'no_keys'
    WHEN nullif(trim(STORE_ID, ' '), '') IS NULL THEN 'no_store_id'
    ELSE 'no_product_id' END AS reason
FROM txn_feed
WHERE nullif(trim(STORE_ID, ' '), '') IS NULL OR nullif(regexp_replace(PRODUCT_ID, '[^0-9]+', '', 'g'), '') IS NULL"""

DAILY_STORE_SALES_SQL = f"""{CLEAN_CTE}
SELECT store_id, date, count(*) AS n_rows, sum(sp) AS total_sp, sum(discount) AS total_discount, sum(mrp) AS total_mrp
FROM clean GROUP BY store_id, date"""

CATEGORY_MARGIN_SUMMARY_SQL = f"""{CLEAN_CTE}
SELECT product_category, count(*) AS n_rows,
  sum(sp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) AS total_sp,
  sum(cp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) AS total_cp,
  sum(sp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) - sum(cp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) AS margin,
  CASE WHEN sum(sp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) <> 0 THEN
    (sum(sp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) - sum(cp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL))
    / sum(sp) FILTER (WHERE sp IS NOT NULL AND cp IS NOT NULL) END AS margin_rate
FROM clean GROUP BY product_category"""

TOP_PRODUCTS_BY_STORE_SALES_SQL = f"""{CLEAN_CTE},
totals AS (SELECT store_id, product_id, round(sum(CAST(coalesce(sp, 0) AS DECIMAL(38,6))), 2) AS total
           FROM clean GROUP BY store_id, product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total DESC, product_id) AS rank FROM totals)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(total AS DOUBLE) AS total_sp FROM ranked WHERE rank <= 10"""

PRICE_IDENTITY_VIOLATIONS_SQL = f"""{CLEAN_CTE}
SELECT *, sp - (mrp - discount) AS gap FROM clean
WHERE mrp IS NOT NULL AND discount IS NOT NULL AND sp IS NOT NULL AND abs(mrp - discount - sp) > 0.005"""

FILL_MISSING_CATEGORY_FROM_PRODUCT_SQL = f"""{CLEAN_CTE},
counts AS (SELECT product_id, product_category, count(*) AS n FROM clean WHERE product_category IS NOT NULL
           GROUP BY product_id, product_category),
mode AS (SELECT product_id, arg_min(product_category, (-n, product_category)) AS fill FROM counts GROUP BY product_id)
SELECT DISTINCT c.store_id, c.store_location, coalesce(c.product_category, m.fill) AS product_category, c.product_id,
  c.mrp, c.cp, c.discount, c.sp, c.date
FROM clean c LEFT JOIN mode m ON c.product_id = m.product_id"""

LOCATION_SPELLINGS_PER_STORE_SQL = f"""WITH r AS (SELECT * FROM ({_repaired(extra=", STORE_LOCATION AS raw_loc")}) WHERE store_id IS NOT NULL),
tops AS (SELECT store_id, store_location, count(*) AS n FROM r WHERE store_location IS NOT NULL GROUP BY 1, 2),
top AS (SELECT store_id, arg_min(store_location, (-n, store_location)) AS top_location FROM tops GROUP BY store_id)
SELECT r.store_id, count(DISTINCT raw_loc) AS raw_spellings, count(DISTINCT store_location) AS clean_locations,
  any_value(top.top_location) AS top_location
FROM r LEFT JOIN top ON r.store_id = top.store_id GROUP BY r.store_id"""

CLEAN_ROW_LINEAGE_SQL = f"""WITH r AS ({REPAIRED_WITH_LANDING}),
k AS (SELECT * FROM r WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date,
  count(*) AS copies, count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at,
  arg_min(source_file, (loaded_at, source_file)) AS first_file
FROM k GROUP BY ALL"""

STORE_ID_NEAR_DUPLICATES_SQL = f"""{CLEAN_CTE},
s AS (SELECT store_id, count(*) AS n_rows,
        regexp_replace(store_id, '[ \\t\\n\\r\\f\\x0B\\x{{A0}}]', '', 'g') AS raw_fold FROM clean GROUP BY store_id),
f AS (SELECT store_id, n_rows, translate(raw_fold, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded FROM s),
v AS (SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM f)
SELECT store_id, folded, variants, n_rows FROM v WHERE variants > 1"""

PER_FILE_RECONCILE_SQL = f"""WITH r AS ({REPAIRED_WITH_LANDING})
SELECT source_file, loaded_at, count(*) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
     FROM r r2 WHERE r2.source_file = r.source_file AND r2.loaded_at = r.loaded_at
       AND r2.store_id IS NOT NULL AND r2.product_id IS NOT NULL)) AS clean_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
     FROM r r2 WHERE r2.source_file = r.source_file AND r2.loaded_at = r.loaded_at
       AND r2.store_id IS NOT NULL AND r2.product_id IS NOT NULL)) AS removed_rows
FROM r GROUP BY source_file, loaded_at"""

LATEST_LANDING_ROWS_SQL = """SELECT t.* FROM txn_feed t
JOIN (SELECT source_file, max(loaded_at) AS m FROM txn_feed GROUP BY source_file) l
  ON t.source_file = l.source_file AND t.loaded_at = l.m"""

_DATED = """SELECT source_file, loaded_at, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(Date AS DATE) END AS d FROM txn_feed"""

LATE_ARRIVALS_BY_FILE_SQL = f"""WITH x AS ({_DATED})
SELECT source_file, loaded_at, count(*) AS parsed_rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - d > 7) AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - d) AS INTEGER) AS max_lag_days
FROM x WHERE d IS NOT NULL GROUP BY source_file, loaded_at"""

DATE_COVERAGE_BY_LANDING_SQL = f"""WITH x AS ({_DATED})
SELECT source_file, loaded_at, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS n_dates,
  count(*) FILTER (WHERE d IS NULL) AS unparsed_rows
FROM x GROUP BY source_file, loaded_at HAVING count(d) > 0"""

PENDING_LANDINGS_SQL = """WITH latest AS (
  SELECT source_file, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at
  FROM landed_files GROUP BY source_file)
SELECT l.file_id, l.source_file, l.landed_at,
  (SELECT count(*) FROM load_runs r WHERE r.file_id = l.file_id) AS attempts,
  (SELECT arg_max(status, (started_at, run_id)) FROM load_runs r WHERE r.file_id = l.file_id) AS last_status
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.file_id = l.file_id AND r.status = 'success')"""

STALLED_RUNS_SQL = """SELECT run_id, file_id, source_file, attempt, started_at FROM load_runs x
WHERE finished_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM load_runs y WHERE y.file_id = x.file_id AND y.started_at > x.started_at)"""

RUN_HISTORY_BY_FILE_SQL = """WITH f AS (SELECT source_file, count(*) AS landings FROM landed_files GROUP BY source_file),
a AS (SELECT l.source_file, r.* EXCLUDE (source_file) FROM load_runs r JOIN landed_files l ON r.file_id = l.file_id)
SELECT f.source_file, f.landings,
  (SELECT count(*) FROM a WHERE a.source_file = f.source_file) AS attempts,
  (SELECT count(*) FROM a WHERE a.source_file = f.source_file AND a.status = 'failed') AS failures,
  (SELECT arg_max(status, (started_at, run_id)) FROM a WHERE a.source_file = f.source_file) AS last_status,
  (SELECT max(finished_at) FROM a WHERE a.source_file = f.source_file AND a.status = 'success') AS last_success_at
FROM f"""

MANIFEST_FEED_MISMATCH_SQL = """WITH fl AS (SELECT source_file, loaded_at, count(*) AS n FROM txn_feed GROUP BY 1, 2)
SELECT 'no_rows' AS kind, m.source_file, m.landed_at, CAST(0 AS BIGINT) AS n_rows FROM landed_files m
WHERE NOT EXISTS (SELECT 1 FROM fl WHERE fl.source_file = m.source_file AND fl.loaded_at = m.landed_at)
  AND NOT EXISTS (SELECT 1 FROM feed_lines x WHERE x.source_file = m.source_file)
UNION ALL
SELECT 'no_manifest', fl.source_file, fl.loaded_at, fl.n FROM fl
WHERE NOT EXISTS (SELECT 1 FROM landed_files m WHERE m.source_file = fl.source_file AND m.landed_at = fl.loaded_at)"""

TARGET_CHANGE_SET_SQL = f"""{CLEAN_CTE}
SELECT *, 'insert' AS change FROM (SELECT * FROM clean EXCEPT SELECT * FROM loaded_txns)
UNION ALL
SELECT *, 'delete' AS change FROM (SELECT * FROM loaded_txns EXCEPT SELECT * FROM clean)"""

APPEND_NEW_CLEAN_ROWS_SQL = f"""{CLEAN_CTE}
SELECT * FROM loaded_txns UNION ALL (SELECT * FROM clean EXCEPT SELECT * FROM loaded_txns)"""

OVERWRITE_DATES_FROM_FEED_SQL = f"""{CLEAN_CTE}
SELECT * FROM loaded_txns l WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.date IS NOT DISTINCT FROM l.date)
UNION ALL SELECT * FROM clean"""

UPSERT_BY_SALE_KEY_SQL = f"""{CLEAN_CTE}
SELECT * FROM loaded_txns l WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.store_id = l.store_id
  AND c.product_id = l.product_id AND c.date IS NOT DISTINCT FROM l.date)
UNION ALL SELECT * FROM clean"""

WRITE_PARQUET_SNAPSHOT_SQL = CLEAN_TRANSACTIONS_SQL

WRITE_PARTITIONED_SNAPSHOT_SQL = f"{CLEAN_CTE}\nSELECT *, strftime(date, '%Y-%m') AS sale_month FROM clean"

WRITE_JDBC_FULL_LOAD_SQL = CLEAN_TRANSACTIONS_SQL

RERUN_AFTER_FAILURE_SQL = CLEAN_TRANSACTIONS_SQL

READ_BACK_LOADED_TABLE_SQL = "SELECT count(*) AS n_rows FROM loaded_txns"

LAND_RAW_FEED_SQL = "SELECT STORE_ID, STORE_LOCATION, PRODUCT_CATEGORY, PRODUCT_ID, MRP, CP, DISCOUNT, SP, Date FROM txn_feed"

STREAM_CLEAN_NEW_FILES_SQL = CLEAN_TRANSACTIONS_SQL

STREAM_LAND_RAW_FILES_SQL = "SELECT * FROM txn_feed"

STREAM_RUN_METRICS_PER_FILE_SQL = PER_FILE_RECONCILE_SQL

STREAM_DAILY_STORE_SALES_WITH_LATE_ROWS_SQL = f"""WITH r AS ({REPAIRED_WITH_LANDING}),
firsts AS (SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date,
             min(loaded_at) AS arrived FROM r WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT store_id, date, count(*) AS n_rows, sum(sp) AS total_sp, sum(discount) AS total_discount
FROM firsts WHERE date IS NOT NULL AND CAST(arrived AS DATE) - date <= 7 GROUP BY store_id, date"""

INCREMENTAL_LOAD_PENDING_SQL = f"""WITH latest AS (
  SELECT source_file, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at
  FROM landed_files GROUP BY source_file),
pending AS (SELECT * FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.file_id = l.file_id AND r.status = 'success')),
repaired AS ({REPAIRED_WITH_LANDING}),
batch AS (SELECT DISTINCT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
  FROM repaired r WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM pending p WHERE p.source_file = r.source_file AND p.landed_at = r.loaded_at))
SELECT * FROM loaded_txns UNION ALL (SELECT * FROM batch EXCEPT SELECT * FROM loaded_txns)"""

# Physical lines without their line ending, split into raw field tokens.
_TOKENS = """SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS t,
  regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS toks
FROM feed_lines"""

_FIELD = """CASE WHEN starts_with(x, '"')
  THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)("?)(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"((?:[^"]|"")*)("?)(.*)$', 3)
  ELSE nullif(x, '') END"""

READ_RAW_CSV_FEED_SQL = f"""WITH tk AS ({_TOKENS}),
v AS (SELECT source_file, list_transform(toks, lambda x: {_FIELD}) AS f FROM tk
      WHERE line_no > 1 AND NOT regexp_full_match(t, '[ \\t\\n\\x0B\\f\\r]*'))
SELECT f[1] AS STORE_ID, f[2] AS STORE_LOCATION, f[3] AS PRODUCT_CATEGORY, f[4] AS PRODUCT_ID, f[5] AS MRP,
  f[6] AS CP, f[7] AS DISCOUNT, f[8] AS SP, f[9] AS Date, source_file FROM v"""

READ_FEED_FROM_OBJECT_STORE_SQL = READ_RAW_CSV_FEED_SQL

CSV_SHAPE_AUDIT_SQL = f"""WITH tk AS ({_TOKENS}),
x AS (SELECT *, line_no > 1 AND NOT regexp_full_match(t, '[ \\t\\n\\x0B\\f\\r]*') AS rec FROM tk)
SELECT source_file,
  count(*) FILTER (WHERE rec) AS records,
  count(*) FILTER (WHERE rec AND len(toks) < 9) AS short_records,
  count(*) FILTER (WHERE rec AND len(toks) > 9) AS long_records,
  count(*) FILTER (WHERE line_no > 1 AND t = '') AS blank_lines,
  bool_or(t <> (SELECT line FROM feed_lines f WHERE f.source_file = x.source_file AND f.line_no = x.line_no)) AS crlf,
  coalesce(bool_or(line_no = 1 AND regexp_replace(t, '^\\x{{FEFF}}', '') =
    'STORE_ID,STORE_LOCATION,PRODUCT_CATEGORY,PRODUCT_ID,MRP,CP,DISCOUNT,SP,Date'), false) AS header_ok
FROM x GROUP BY source_file"""

FULL_LOAD_CLEAN_TRANSACTIONS_SQL = f"""WITH parsed AS ({READ_RAW_CSV_FEED_SQL}),
repaired AS ({_repaired(source="parsed")}),
clean AS (SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
SELECT (SELECT count(*) FROM parsed) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
  (SELECT count(*) FROM parsed) - (SELECT count(*) FROM clean) AS removed_rows"""

DAILY_LAND_LOAD_CHECK_SQL = f"""WITH parsed AS ({READ_RAW_CSV_FEED_SQL}),
repaired AS ({_repaired(source="parsed")})
SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

JUNK_CHARACTER_COUNTS_SQL = """WITH c AS (SELECT row_number() OVER () AS rid, regexp_extract_all(STORE_LOCATION, '[^A-Za-z0-9 ]', 0) AS chars
  FROM txn_feed WHERE STORE_LOCATION IS NOT NULL),
u AS (SELECT rid, unnest(chars) AS ch FROM c)
SELECT ch, CAST(unicode(ch) AS INTEGER) AS code_point, count(*) AS occurrences, count(DISTINCT rid) AS n_rows
FROM u GROUP BY ch"""

_RAW9 = ("STORE_ID", "STORE_LOCATION", "PRODUCT_CATEGORY", "PRODUCT_ID", "MRP", "CP", "DISCOUNT", "SP", "Date")

RELANDED_FILE_CHANGES_SQL = f"""WITH counts AS (SELECT source_file, loaded_at, {", ".join(_RAW9)}, count(*) AS n FROM txn_feed GROUP BY ALL),
land AS (SELECT DISTINCT source_file, loaded_at FROM txn_feed),
pairs AS (SELECT source_file, loaded_at AS later,
            lag(loaded_at) OVER (PARTITION BY source_file ORDER BY loaded_at) AS earlier FROM land),
p AS (SELECT * FROM pairs WHERE earlier IS NOT NULL),
a AS (SELECT p.later, c.* FROM p JOIN counts c ON c.source_file = p.source_file AND c.loaded_at = p.later),
b AS (SELECT p.later, c.* FROM p JOIN counts c ON c.source_file = p.source_file AND c.loaded_at = p.earlier),
j AS (SELECT coalesce(a.source_file, b.source_file) AS source_file, coalesce(a.later, b.later) AS loaded_at,
        {", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in _RAW9)},
        coalesce(a.n, 0) - coalesce(b.n, 0) AS d
      FROM a FULL JOIN b ON a.source_file = b.source_file AND a.later = b.later
        AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _RAW9)})
SELECT source_file, loaded_at, CASE WHEN d > 0 THEN 'added' ELSE 'dropped' END AS change,
  {", ".join(_RAW9)}, abs(d) AS n FROM j WHERE d <> 0"""

# Characters a Unicode-aware location keeps: letters and decimal digits of any script, and the space.
_UNICODE_KEEP = "\\p{L}\\p{Nd} "

CLEAN_LOCATIONS_KEEP_UNICODE_SQL = f"""WITH repaired AS ({_repaired(keep=_UNICODE_KEEP)})
SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

LOAD_ATTEMPT_DURATIONS_SQL = """WITH a AS (SELECT l.source_file, r.* EXCLUDE (source_file)
  FROM load_runs r JOIN landed_files l ON r.file_id = l.file_id),
s AS (SELECT source_file, count(*) AS attempts,
  avg(epoch(finished_at) - epoch(started_at)) AS mean_seconds,
  max(epoch(finished_at) - epoch(started_at)) AS max_seconds,
  count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate,
  min(finished_at) FILTER (WHERE status = 'success') AS first_success
  FROM a GROUP BY source_file),
f AS (SELECT source_file, min(landed_at) AS first_landing FROM landed_files GROUP BY source_file)
SELECT f.source_file, s.attempts, s.mean_seconds, s.max_seconds, s.failure_rate,
  (epoch(s.first_success) - epoch(f.first_landing)) / 3600.0 AS hours_to_success
FROM f JOIN s ON f.source_file = s.source_file"""

CATEGORY_SPELLING_VARIANTS_SQL = f"""{CLEAN_CTE},
c AS (SELECT product_category, count(*) AS n_rows,
  translate(regexp_replace(product_category, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
  FROM clean WHERE product_category IS NOT NULL GROUP BY product_category),
v AS (SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM c)
SELECT product_category, folded, variants, n_rows FROM v WHERE variants > 1"""

QUARANTINE_BY_LANDING_SQL = """WITH r AS (SELECT source_file, loaded_at,
    nullif(trim(STORE_ID, ' '), '') IS NULL AS s_null,
    nullif(regexp_replace(PRODUCT_ID, '[^0-9]+', '', 'g'), '') IS NULL AS p_null FROM txn_feed)
SELECT source_file, loaded_at, count(*) AS raw_rows,
  count(*) FILTER (WHERE s_null AND NOT p_null) AS no_store_id,
  count(*) FILTER (WHERE p_null AND NOT s_null) AS no_product_id,
  count(*) FILTER (WHERE s_null AND p_null) AS no_keys
FROM r GROUP BY source_file, loaded_at HAVING count(*) FILTER (WHERE s_null OR p_null) > 0"""

DAILY_SALES_CHANGE_AFTER_RELOAD_SQL = f"""{CLEAN_CTE},
before AS (SELECT store_id, date, count(*) AS n, sum(sp) AS s FROM loaded_txns l
  WHERE EXISTS (SELECT 1 FROM clean c WHERE c.date IS NOT DISTINCT FROM l.date) GROUP BY store_id, date),
after AS (SELECT store_id, date, count(*) AS n, sum(sp) AS s FROM clean GROUP BY store_id, date)
SELECT coalesce(a.store_id, b.store_id) AS store_id, coalesce(a.date, b.date) AS date,
  coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, b.s AS sp_before, a.s AS sp_after
FROM after a FULL JOIN before b ON a.store_id = b.store_id AND a.date IS NOT DISTINCT FROM b.date"""

STORE_LOCATION_DRIFT_SQL = f"""{CLEAN_CTE},
c AS (SELECT store_id, strftime(date, '%Y-%m') AS sale_month, store_location, count(*) AS n FROM clean
      WHERE date IS NOT NULL AND store_location IS NOT NULL GROUP BY ALL),
m AS (SELECT store_id, sale_month, arg_min(store_location, (-n, store_location)) AS main_location, sum(n) AS n_rows
      FROM c GROUP BY store_id, sale_month),
p AS (SELECT *, lag(main_location) OVER (PARTITION BY store_id ORDER BY sale_month) AS previous_location FROM m)
SELECT store_id, sale_month, main_location, CAST(n_rows AS BIGINT) AS n_rows, previous_location,
  CASE WHEN previous_location IS NOT NULL THEN main_location <> previous_location END AS changed FROM p"""

# Connected components by label propagation: each step sends the labels that
# just changed to neighbours and keeps a label only when it is smaller.
LOCATION_SPELLING_CLUSTERS_SQL = f"""WITH RECURSIVE
keyed AS (SELECT store_id, store_location FROM ({REPAIRED}) WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT DISTINCT store_id, store_location FROM keyed),
stores AS (SELECT DISTINCT store_id FROM pairs),
links AS (SELECT DISTINCT 's' || store_id AS a, 'l' || store_location AS b FROM pairs WHERE store_location IS NOT NULL),
edges AS (SELECT a AS src, b AS dst FROM links UNION ALL SELECT b, a FROM links),
nodes AS (SELECT 's' || store_id AS node, store_id AS label FROM stores
          UNION ALL SELECT DISTINCT 'l' || store_location, NULL FROM pairs WHERE store_location IS NOT NULL),
lab(node, label) USING KEY (node) AS (
  SELECT node, label FROM nodes
  UNION
  (SELECT e.dst, min(w.label)
   FROM lab w JOIN edges e ON w.node = e.src
   JOIN recurring.lab cur ON cur.node = e.dst
   WHERE w.label IS NOT NULL
   GROUP BY e.dst, cur.label
   HAVING cur.label IS NULL OR min(w.label) < cur.label)
),
sc AS (SELECT substr(node, 2) AS store_id, label AS cluster FROM lab WHERE node LIKE 's%'),
lc AS (SELECT DISTINCT substr(node, 2) AS loc, label AS cluster FROM lab WHERE node LIKE 'l%')
SELECT sc.store_id, sc.cluster,
  (SELECT count(*) FROM sc s2 WHERE s2.cluster = sc.cluster) AS n_stores,
  (SELECT count(*) FROM lc WHERE lc.cluster = sc.cluster) AS n_locations
FROM sc"""

SALES_WEEK_COMPLETENESS_SQL = f"""WITH r AS ({REPAIRED_WITH_LANDING}),
f AS (SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date, min(loaded_at) AS first
  FROM r WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS sale_week, sp, CAST(first AS DATE) AS landed FROM f),
a AS (SELECT sale_week, CAST(floor((landed - sale_week) / 7.0) AS INTEGER) AS age_weeks, sp FROM w),
g AS (SELECT DISTINCT sale_week, age_weeks FROM a)
SELECT g.sale_week, g.age_weeks, count(*) FILTER (WHERE a.age_weeks = g.age_weeks) AS new_rows,
  count(*) FILTER (WHERE a.age_weeks <= g.age_weeks) AS rows_so_far,
  sum(sp) FILTER (WHERE a.age_weeks <= g.age_weeks) AS sp_so_far,
  count(*) FILTER (WHERE a.age_weeks <= g.age_weeks) / count(*) AS share
FROM g JOIN a ON a.sale_week = g.sale_week GROUP BY g.sale_week, g.age_weeks"""

PRODUCT_PRICE_PERIODS_SQL = f"""{CLEAN_CTE},
c AS (SELECT product_id, date, sp, count(*) AS n FROM clean WHERE date IS NOT NULL AND sp IS NOT NULL GROUP BY ALL),
d AS (SELECT product_id, date, arg_min(sp, (-n, sp)) AS price FROM c GROUP BY product_id, date),
i AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY date) AS island FROM d),
p AS (SELECT product_id, min(date) AS first_date, max(date) AS last_date, price, count(*) AS n_dates
      FROM i GROUP BY product_id, price, island)
SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY first_date) AS previous_price FROM p"""

DROP_PARTIAL_COPIES_SQL = f"""{CLEAN_CTE},
n AS (SELECT *, (store_location IS NOT NULL)::INT + (product_category IS NOT NULL)::INT + (mrp IS NOT NULL)::INT
  + (cp IS NOT NULL)::INT + (discount IS NOT NULL)::INT + (sp IS NOT NULL)::INT + (date IS NOT NULL)::INT AS known FROM clean)
SELECT * EXCLUDE (known) FROM n a WHERE NOT EXISTS (SELECT 1 FROM n b
  WHERE b.store_id = a.store_id AND b.product_id = a.product_id AND b.known > a.known
    AND coalesce(a.store_location = b.store_location, a.store_location IS NULL)
    AND coalesce(a.product_category = b.product_category, a.product_category IS NULL)
    AND coalesce(a.mrp = b.mrp, a.mrp IS NULL) AND coalesce(a.cp = b.cp, a.cp IS NULL)
    AND coalesce(a.discount = b.discount, a.discount IS NULL) AND coalesce(a.sp = b.sp, a.sp IS NULL)
    AND coalesce(a.date = b.date, a.date IS NULL))"""

REBUILD_TARGET_FROM_LANDINGS_SQL = f"""WITH raw AS (
  SELECT {", ".join(_RAW9)} FROM ({LATEST_LANDING_ROWS_SQL}) UNION ALL SELECT {", ".join(_RAW9)} FROM ({READ_RAW_CSV_FEED_SQL})),
repaired AS ({_repaired(source="raw")})
SELECT DISTINCT * FROM repaired WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

# A row is held at a landing time when some file's latest landing by then has it; periods start and end between such times.
CLEAN_TABLE_HISTORY_SQL = f"""WITH r AS ({REPAIRED_WITH_LANDING}),
l AS (SELECT source_file, loaded_at, lead(loaded_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY source_file ORDER BY loaded_at) AS until
  FROM (SELECT DISTINCT source_file, loaded_at FROM txn_feed)),
h AS (SELECT DISTINCT r.* EXCLUDE (source_file), l.until FROM r JOIN l USING (source_file, loaded_at)
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
k AS (SELECT hash(store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date) AS k, * FROM h),
edges AS (SELECT k, loaded_at AS t, 1 AS d FROM k UNION ALL SELECT k, until, -1 FROM k),
steps AS (SELECT k, t, sum(d) AS d FROM edges GROUP BY k, t),
levels AS (SELECT k, t, sum(d) OVER (PARTITION BY k ORDER BY t) AS held, sum(d) OVER (PARTITION BY k ORDER BY t) - d AS held_before FROM steps),
turns AS (SELECT k, t, held, lead(t) OVER (PARTITION BY k ORDER BY t) AS next_turn FROM levels WHERE (held = 0) <> (held_before = 0)),
rows_ AS (SELECT DISTINCT * EXCLUDE (loaded_at, until) FROM k)
SELECT rows_.* EXCLUDE (k), t AS valid_from, nullif(next_turn, TIMESTAMP '9999-12-31') AS valid_to
FROM turns JOIN rows_ USING (k) WHERE held > 0"""

# Name of each job to its reference SQL.
REFERENCE_SQL = {
    "sales_week_completeness": SALES_WEEK_COMPLETENESS_SQL,
    "product_price_periods": PRODUCT_PRICE_PERIODS_SQL,
    "drop_partial_copies": DROP_PARTIAL_COPIES_SQL,
    "rebuild_target_from_landings": REBUILD_TARGET_FROM_LANDINGS_SQL,
    "clean_table_history": CLEAN_TABLE_HISTORY_SQL,
    "location_spelling_clusters": LOCATION_SPELLING_CLUSTERS_SQL,
    "store_location_drift": STORE_LOCATION_DRIFT_SQL,
    "quarantine_by_landing": QUARANTINE_BY_LANDING_SQL,
    "daily_sales_change_after_reload": DAILY_SALES_CHANGE_AFTER_RELOAD_SQL,
    "load_attempt_durations": LOAD_ATTEMPT_DURATIONS_SQL,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS_SQL,
    "read_raw_csv_feed": READ_RAW_CSV_FEED_SQL,
    "csv_shape_audit": CSV_SHAPE_AUDIT_SQL,
    "full_load_clean_transactions": FULL_LOAD_CLEAN_TRANSACTIONS_SQL,
    "junk_character_counts": JUNK_CHARACTER_COUNTS_SQL,
    "relanded_file_changes": RELANDED_FILE_CHANGES_SQL,
    "clean_locations_keep_unicode": CLEAN_LOCATIONS_KEEP_UNICODE_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_transactions_decimal": CLEAN_TRANSACTIONS_DECIMAL_SQL,
    "normalize_column_names": NORMALIZE_COLUMN_NAMES_SQL,
    "order_output_columns": ORDER_OUTPUT_COLUMNS_SQL,
    "require_keys": REQUIRE_KEYS_SQL,
    "trim_text_columns": TRIM_TEXT_COLUMNS_SQL,
    "strip_location_junk": STRIP_LOCATION_JUNK_SQL,
    "collapse_location_spaces": COLLAPSE_LOCATION_SPACES_SQL,
    "digits_only_product_id": DIGITS_ONLY_PRODUCT_ID_SQL,
    "parse_money_columns": PARSE_MONEY_COLUMNS_SQL,
    "parse_sale_date": PARSE_SALE_DATE_SQL,
    "blank_text_to_null": BLANK_TEXT_TO_NULL_SQL,
    "dedupe_typed_rows": DEDUPE_TYPED_ROWS_SQL,
    "row_count": ROW_COUNT_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "removal_breakdown": REMOVAL_BREAKDOWN_SQL,
    "clean_null_profile": CLEAN_NULL_PROFILE_SQL,
    "parse_failure_profile": PARSE_FAILURE_PROFILE_SQL,
    "preview_clean_rows": PREVIEW_CLEAN_ROWS_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "daily_store_sales": DAILY_STORE_SALES_SQL,
    "category_margin_summary": CATEGORY_MARGIN_SUMMARY_SQL,
    "top_products_by_store_sales": TOP_PRODUCTS_BY_STORE_SALES_SQL,
    "price_identity_violations": PRICE_IDENTITY_VIOLATIONS_SQL,
    "fill_missing_category_from_product": FILL_MISSING_CATEGORY_FROM_PRODUCT_SQL,
    "location_spellings_per_store": LOCATION_SPELLINGS_PER_STORE_SQL,
    "clean_row_lineage": CLEAN_ROW_LINEAGE_SQL,
    "store_id_near_duplicates": STORE_ID_NEAR_DUPLICATES_SQL,
    "per_file_reconcile": PER_FILE_RECONCILE_SQL,
    "latest_landing_rows": LATEST_LANDING_ROWS_SQL,
    "late_arrivals_by_file": LATE_ARRIVALS_BY_FILE_SQL,
    "date_coverage_by_landing": DATE_COVERAGE_BY_LANDING_SQL,
    "pending_landings": PENDING_LANDINGS_SQL,
    "stalled_runs": STALLED_RUNS_SQL,
    "run_history_by_file": RUN_HISTORY_BY_FILE_SQL,
    "manifest_feed_mismatch": MANIFEST_FEED_MISMATCH_SQL,
    "target_change_set": TARGET_CHANGE_SET_SQL,
    "append_new_clean_rows": APPEND_NEW_CLEAN_ROWS_SQL,
    "overwrite_dates_from_feed": OVERWRITE_DATES_FROM_FEED_SQL,
    "upsert_by_sale_key": UPSERT_BY_SALE_KEY_SQL,
    "write_parquet_snapshot": WRITE_PARQUET_SNAPSHOT_SQL,
    "write_partitioned_snapshot": WRITE_PARTITIONED_SNAPSHOT_SQL,
    "rerun_after_failure": RERUN_AFTER_FAILURE_SQL,
    "land_raw_feed": LAND_RAW_FEED_SQL,
    "stream_clean_new_files": STREAM_CLEAN_NEW_FILES_SQL,
    "stream_land_raw_files": STREAM_LAND_RAW_FILES_SQL,
    "stream_run_metrics_per_file": STREAM_RUN_METRICS_PER_FILE_SQL,
    "stream_daily_store_sales_with_late_rows": STREAM_DAILY_STORE_SALES_WITH_LATE_ROWS_SQL,
    "incremental_load_pending": INCREMENTAL_LOAD_PENDING_SQL,
}
