"""Reference SQL for the ledger jobs, written for DuckDB.

Each constant states in plain SQL what a job returns, over the same tables
registered as views under their table names.  The test suite runs these with
DuckDB and compares them with the Spark jobs.  ``CLEAN_LEDGER_SQL`` is the
canonical ledger L that the other statements build on.
"""

# Unicode white space, as a character class (same set as Java's (?U)\s).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\pL+|\\PL+)'), "
        "lambda x: CASE WHEN regexp_matches(x, '^\\pL') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')"
    )


_AMOUNT_TEXT = _strip("amount")
_DATE_TEXT = _strip("date")
_DATE_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
_NUM_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

PARSED_SHEETS_SQL = f"""
SELECT *,
  CASE WHEN regexp_matches({_AMOUNT_TEXT}, '{_NUM_RE}')
       THEN TRY_CAST({_AMOUNT_TEXT} AS DECIMAL(18,2)) END AS p_amount,
  CASE WHEN regexp_matches({_DATE_TEXT}, '{_DATE_RE}')
       THEN TRY_CAST(printf('%s-%s-%s',
              regexp_extract({_DATE_TEXT}, '{_DATE_RE}', 1),
              lpad(regexp_extract({_DATE_TEXT}, '{_DATE_RE}', 2), 2, '0'),
              lpad(regexp_extract({_DATE_TEXT}, '{_DATE_RE}', 3), 2, '0')) AS DATE) END AS p_day,
  CASE WHEN date IS NULL OR {_DATE_TEXT} = '' THEN 'date_missing' END AS r1
FROM ledger_csv
"""

REJECT_REASON_SQL = """
CASE WHEN date IS NULL OR r1 IS NOT NULL THEN 'date_missing'
     WHEN p_amount IS NULL THEN 'amount_invalid'
     WHEN p_amount <= 0 THEN 'amount_not_positive'
     WHEN p_day IS NULL THEN 'date_invalid' END
"""

_VENDOR = "CASE WHEN vendor IS NULL OR vendor = '' THEN 'UNKNOWN' ELSE vendor END"
_VENDOR_CLEAN = _title(
    _strip(f"regexp_replace(regexp_replace(lower({_VENDOR}), '[-_/()]', ' ', 'g'), '{_WS}+', ' ', 'g')")
)
_UNIT = (
    f"CASE WHEN classes IS NULL OR {_strip('classes')} = '' THEN 'UNCATEGORIZED' "
    f"ELSE upper({_strip('classes')}) END"
)

CLEAN_LEDGER_SQL = f"""
SELECT p_day AS day, date_trunc('month', p_day)::DATE AS month,
       strftime(p_day, '%b %Y') AS month_label,
       {_VENDOR} AS vendor, {_VENDOR_CLEAN} AS vendor_clean, {_UNIT} AS unit,
       p_amount AS amount, upload_id, uploaded_at::TIMESTAMP AS uploaded_at, bill_no, remarks
FROM ({PARSED_SHEETS_SQL}) p
WHERE ({REJECT_REASON_SQL}) IS NULL
"""


def with_ledger(body: str, ctes: str = "") -> str:
    """``body`` over L (the ledger), D (daily totals) and W (the wastage index)."""
    return (
        f"WITH L AS ({CLEAN_LEDGER_SQL}),\n"
        "D AS (SELECT day, sum(amount) AS total FROM L GROUP BY day),\n"
        "M AS (SELECT date_trunc('month', day)::DATE AS m, sum(total)::DOUBLE / count(*) AS mean, "
        "sum(total) AS s, count(*) AS c FROM D GROUP BY 1),\n"
        "W AS (SELECT day, strftime(day, '%b %Y') AS month_label, total, mean AS month_mean, "
        "CASE WHEN mean <> 0 THEN total::DOUBLE / mean * 100 END AS index, "
        "coalesce(total * c > s AND mean IS NOT NULL, false) AS high_risk "
        "FROM D JOIN M ON date_trunc('month', day) = m)"
        f"{ctes}\n{body}"
    )


CLEANED_LEDGER_SQL = with_ledger("SELECT * FROM L")

INGEST_REJECTS_SQL = f"""
SELECT upload_id, uploaded_at::TIMESTAMP AS uploaded_at, date, amount, vendor, classes, bill_no, reason FROM (
  SELECT *, {REJECT_REASON_SQL} AS reason FROM ({PARSED_SHEETS_SQL}) p) WHERE reason IS NOT NULL
"""

INGEST_SUMMARY_SQL = with_ledger(
    "SELECT count(*) AS records, count(DISTINCT vendor_clean) AS vendors, count(DISTINCT unit) AS units FROM L"
)

VENDOR_NAME_MAP_SQL = with_ledger(
    "SELECT vendor, vendor_clean, count(*) AS payments FROM L GROUP BY vendor, vendor_clean ORDER BY vendor"
)

DAILY_TOTALS_SQL = with_ledger("SELECT day, total FROM D ORDER BY day")

MONTHLY_TOTALS_SQL = with_ledger("""
SELECT month, strftime(month, '%b %Y') AS month_label, sum(amount) AS total,
       sum(amount)::DOUBLE / 100000 AS total_lakhs
FROM L GROUP BY month ORDER BY month""")

SPEND_OVERVIEW_SQL = with_ledger("""
SELECT sum(amount) AS total_spend, count(*) AS payments,
       (sum(amount) / NULLIF(count(DISTINCT day), 0))::DOUBLE AS mean_daily_spend,
       count(DISTINCT vendor_clean) AS vendors FROM L""")

UNIT_SHARE_SQL = with_ledger("""
SELECT unit, sum(amount) AS total,
       sum(amount)::DOUBLE / (SELECT sum(amount) FROM L)::DOUBLE * 100 AS share_pct
FROM L GROUP BY unit ORDER BY total DESC, unit""")

TOP_VENDORS_SQL = with_ledger("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, vendor_clean) AS INTEGER) AS rank, vendor_clean, total
FROM (SELECT vendor_clean, sum(amount) AS total FROM L GROUP BY vendor_clean)
ORDER BY total DESC, vendor_clean LIMIT 10""")

AVERAGE_DAILY_SPEND_SQL = with_ledger("""
SELECT date_trunc('month', day)::DATE AS month, count(*) AS days, sum(total)::DOUBLE / count(*) AS mean_daily
FROM D GROUP BY 1 ORDER BY 1""")

MOVING_AVERAGE_SPEND_SQL = with_ledger("""
SELECT a.day, a.total, (SELECT avg(b.total::DOUBLE) FROM D b WHERE b.day BETWEEN a.day - 6 AND a.day) AS ma7
FROM D a ORDER BY a.day""")

WASTAGE_INDEX_SQL = with_ledger("SELECT * FROM W ORDER BY day")

HIGH_RISK_DAYS_SQL = with_ledger(
    "SELECT day, month_label, total, month_mean, index FROM W WHERE high_risk ORDER BY day"
)

TOP_RISK_DAYS_SQL = with_ledger("""
SELECT CAST(row_number() OVER (ORDER BY index DESC, day) AS INTEGER) AS rank, day, month_label, total, index
FROM W WHERE high_risk ORDER BY index DESC, day LIMIT 20""")

UNIT_RISK_PROFILE_SQL = with_ledger("""
, C AS (SELECT day, unit, sum(amount) AS cell FROM L GROUP BY day, unit),
O AS (SELECT CASE WHEN sum(cell) = 0 THEN 1.0 ELSE sum(cell)::DOUBLE / count(*) END AS overall FROM C)
SELECT date_trunc('month', day)::DATE AS month, strftime(date_trunc('month', day), '%b %Y') AS month_label,
       unit, sum(cell)::DOUBLE / count(*) AS mean_cell, sum(cell)::DOUBLE / count(*) / any_value(overall) * 100 AS index
FROM C, O GROUP BY 1, 2, 3 ORDER BY 1, 3""")

MONTHLY_WASTAGE_SUMMARY_SQL = with_ledger("""
SELECT date_trunc('month', day)::DATE AS month, strftime(date_trunc('month', day), '%b %Y') AS month_label,
       count(*) AS days, sum(total) AS total, count(*) FILTER (WHERE high_risk) AS high_risk_days,
       max(index) AS peak_index, arg_min(day, (-index, day)) FILTER (WHERE index IS NOT NULL) AS peak_day
FROM W GROUP BY 1, 2 ORDER BY 1""")

WASTAGE_CALENDAR_SQL = with_ledger("""
SELECT g.day::DATE AS day, (g.day::DATE - CAST(isodow(g.day) - 1 AS INTEGER)) AS week_start,
       CAST(isodow(g.day) AS INTEGER) AS weekday, W.index
FROM (SELECT unnest(generate_series((min(day) - CAST(isodow(min(day)) - 1 AS INTEGER))::TIMESTAMP, (max(day) + CAST(7 - isodow(max(day)) AS INTEGER))::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM D) g
LEFT JOIN W ON W.day = g.day::DATE ORDER BY 1""")

ZSCORE_OUTLIERS_SQL = with_ledger("""
, S AS (SELECT avg(amount::DOUBLE) AS mu, stddev_samp(amount::DOUBLE) AS sd FROM L)
SELECT day, vendor_clean, unit, amount, (amount::DOUBLE - mu) / sd AS z
FROM L, S WHERE sd > 0 AND abs((amount::DOUBLE - mu) / sd) > 3""")

SPEND_BY_PERIOD_SQL = with_ledger("""
SELECT p.period_id, p.period_name, p.kind, count(D.day) AS days, sum(D.total) AS total,
       (sum(D.total) / NULLIF(count(D.day), 0))::DOUBLE AS mean_daily,
       (sum(D.total) / NULLIF(count(D.day), 0))::DOUBLE / (SELECT sum(total)::DOUBLE / count(*) FROM D) * 100 AS index
FROM calendar_periods p LEFT JOIN D
  ON D.day >= p.start_date AND (p.end_date IS NULL OR D.day <= p.end_date)
GROUP BY 1, 2, 3 ORDER BY 1""")

DUPLICATE_PAYMENTS_SQL = with_ledger("""
SELECT day, vendor, unit, amount, bill_no, count(*) AS copies, count(DISTINCT upload_id) AS sheets,
       min(upload_id) AS first_upload_id, min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen,
       CASE WHEN count(DISTINCT upload_id) = 1 THEN 'same_sheet'
            WHEN count(*) = count(DISTINCT upload_id) THEN 'resent_sheet' ELSE 'both' END AS kind
FROM L GROUP BY day, vendor, unit, amount, bill_no HAVING count(*) > 1
ORDER BY copies DESC, day, vendor, unit, amount""")
