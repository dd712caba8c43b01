"""Reference SQL for the statistics and Benford jobs, written for DuckDB."""

from spendlens.plans.ledger_sql import with_ledger

_X = "amount::DOUBLE"

MOMENTS_SQL = with_ledger(f"""
SELECT count({_X}) AS n, avg({_X}) AS mean, stddev_samp({_X}) AS std_dev, var_samp({_X}) AS variance,
       min({_X}) AS min, max({_X}) AS max FROM L""")

QUARTILES_SQL = with_ledger(f"""
SELECT q[1] AS q1, q[2] AS median, q[3] AS q3, q[3] - q[1] AS iqr
FROM (SELECT quantile_cont({_X}, [0.25, 0.5, 0.75]) AS q FROM L)""")

MODAL_AMOUNT_SQL = with_ledger("""
SELECT m.mode, m.occurrences FROM (SELECT 1) d LEFT JOIN (
  SELECT amount AS mode, count(*) AS occurrences FROM L GROUP BY amount
  ORDER BY occurrences DESC, amount LIMIT 1) m ON true""")

SHAPE_STATS_SQL = with_ledger(f"""
, S AS (SELECT avg({_X}) AS mu FROM L),
C AS (SELECT avg(power({_X} - mu, 2)) AS m2, avg(power({_X} - mu, 3)) AS m3, avg(power({_X} - mu, 4)) AS m4 FROM L, S)
SELECT CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM C""")

SUMMARY_STATS_BY_UNIT_SQL = with_ledger(f"""
SELECT unit, count(*) AS n, avg({_X}) AS mean, quantile_cont({_X}, 0.5) AS median,
       stddev_samp({_X}) AS std_dev, min({_X}) AS min, max({_X}) AS max
FROM L GROUP BY unit""")


def _histogram(x: str) -> str:
    return with_ledger(f"""
, V AS (SELECT {x} AS x FROM L),
S AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             CAST(least(60, greatest(10, floor(count(*) / 20))) AS INTEGER) AS b FROM V),
B AS (SELECT CASE WHEN hi > lo THEN CAST(least(floor(b * (x - lo) / (hi - lo)) + 1, b) AS INTEGER) ELSE 1 END AS bin,
             count(*) AS c FROM V, S GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / b) AS lower, lo + g.bin * ((hi - lo) / b) AS upper,
       coalesce(B.c, 0) AS count
FROM S, (SELECT unnest(generate_series(1, (SELECT b FROM S))) AS bin) g LEFT JOIN B ON B.bin = g.bin
WHERE n > 0 ORDER BY 1""")


AMOUNT_HISTOGRAM_SQL = _histogram(_X)
LOG_AMOUNT_HISTOGRAM_SQL = _histogram(f"log10({_X})")

_FENCES = f"""
, Q AS (SELECT q[1] AS q1, q[2] AS med, q[3] AS q3, q[3] - q[1] AS iqr
        FROM (SELECT quantile_cont({_X}, [0.25, 0.5, 0.75]) AS q FROM L)),
F AS (SELECT q1, med, q3, q1 - 1.5 * iqr AS lf, q3 + 1.5 * iqr AS uf FROM Q)"""

BOX_SUMMARY_SQL = with_ledger(_FENCES + f"""
SELECT any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3, any_value(lf) AS lower_fence,
       any_value(uf) AS upper_fence, min({_X}) FILTER (WHERE {_X} >= lf) AS lower_whisker,
       max({_X}) FILTER (WHERE {_X} <= uf) AS upper_whisker,
       count(*) FILTER (WHERE {_X} < lf OR {_X} > uf) AS outliers
FROM F LEFT JOIN L ON true""")

IQR_OUTLIERS_SQL = with_ledger(_FENCES + f"""
SELECT day, vendor_clean, unit, amount, CASE WHEN {_X} < lf THEN 'low' ELSE 'high' END AS side
FROM L, F WHERE {_X} < lf OR {_X} > uf""")

AMOUNT_ECDF_SQL = with_ledger(f"""
SELECT row_number() OVER (ORDER BY {_X}) AS position, {_X} AS amount,
       row_number() OVER (ORDER BY {_X}) / count(*) OVER () AS ecdf FROM L""")

_DIGIT = "CAST(substr(CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR), 1, 1) AS INTEGER)"
_BENFORD_BASE = f"""
, G AS (SELECT unnest(generate_series(1, 9)) AS digit),
N AS (SELECT count(*) AS n FROM L WHERE amount >= 1),
O AS (SELECT {_DIGIT} AS digit, count(*) AS observed FROM L WHERE amount >= 1 GROUP BY 1),
T AS (SELECT CAST(G.digit AS INTEGER) AS digit, coalesce(O.observed, 0) AS observed, N.n,
             log10(1 + 1 / G.digit) AS p FROM G CROSS JOIN N LEFT JOIN O ON O.digit = G.digit)"""

BENFORD_TABLE_SQL = with_ledger(_BENFORD_BASE + """
SELECT digit, observed, CASE WHEN n > 0 THEN observed / n * 100 END AS observed_pct,
       CAST(greatest(1, round_even(p * n, 0)) AS BIGINT) AS expected_count, p * 100 AS expected_pct,
       CASE WHEN n > 0 THEN observed / n * 100 - p * 100 END AS deviation_pts
FROM T ORDER BY digit""")

BENFORD_TEST_SQL = with_ledger(_BENFORD_BASE + """
, X AS (SELECT any_value(n) AS n,
        sum(power(observed - greatest(1, round_even(p * n, 0)), 2) / greatest(1, round_even(p * n, 0))) AS chi2 FROM T)
SELECT n, CASE WHEN n > 0 THEN chi2 END AS chi2,
       CASE WHEN n > 0 THEN exp(-chi2 / 2) * (1 + chi2 / 2 + power(chi2 / 2, 2) / 2 + power(chi2 / 2, 3) / 6) END AS p_value,
       15.507313055865453 AS critical, CASE WHEN n > 0 THEN chi2 <= 15.507313055865453 END AS conforms
FROM X""")

BENFORD_BY_VENDOR_SQL = with_ledger(f"""
, V AS (SELECT DISTINCT vendor_clean FROM L),
G AS (SELECT vendor_clean, unnest(generate_series(1, 9)) AS digit FROM V),
O AS (SELECT vendor_clean, {_DIGIT} AS digit, count(*) AS observed FROM L WHERE amount >= 1 GROUP BY 1, 2),
T AS (SELECT G.vendor_clean, coalesce(O.observed, 0) AS observed, log10(1 + 1 / G.digit) AS p,
             sum(coalesce(O.observed, 0)) OVER (PARTITION BY G.vendor_clean) AS n
      FROM G LEFT JOIN O ON O.vendor_clean = G.vendor_clean AND O.digit = G.digit),
X AS (SELECT vendor_clean, any_value(n) AS n,
      sum(power(observed - greatest(1, round_even(p * n, 0)), 2) / greatest(1, round_even(p * n, 0))) AS chi2
      FROM T GROUP BY 1)
SELECT vendor_clean, CAST(n AS BIGINT) AS n, CASE WHEN n > 0 THEN chi2 END AS chi2,
       CASE WHEN n > 0 THEN exp(-chi2 / 2) * (1 + chi2 / 2 + power(chi2 / 2, 2) / 2 + power(chi2 / 2, 3) / 6) END AS p_value,
       CASE WHEN n > 0 THEN chi2 <= 15.507313055865453 END AS conforms
FROM X""")

_WAREHOUSE_DIGITS = """
WITH G AS (SELECT unnest(generate_series(1, 9)) AS digit),
P AS (SELECT CAST(regexp_extract(CAST(amount AS VARCHAR), '[1-9]') AS INTEGER) AS digit FROM fact_expense WHERE amount > 0),
N AS (SELECT count(*) AS n FROM P),
O AS (SELECT digit, count(*) AS observed FROM P GROUP BY 1),
T AS (SELECT CAST(G.digit AS INTEGER) AS digit, coalesce(O.observed, 0) AS observed, N.n, log10(1 + 1 / G.digit) AS p
      FROM G CROSS JOIN N LEFT JOIN O ON O.digit = G.digit)"""

BENFORD_WAREHOUSE_TABLE_SQL = _WAREHOUSE_DIGITS + """
SELECT digit, observed, p * n AS expected_count, CASE WHEN n > 0 THEN observed / n * 100 END AS observed_pct,
       p * 100 AS expected_pct FROM T ORDER BY digit"""

BENFORD_WAREHOUSE_TEST_SQL = _WAREHOUSE_DIGITS + """
, X AS (SELECT any_value(n) AS n, sum(power(observed - p * n, 2) / (p * n)) AS chi2 FROM T)
SELECT n, CASE WHEN n > 0 THEN chi2 END AS chi2, 8 AS df, 15.507313055865453 AS critical,
       CASE WHEN n > 0 THEN exp(-chi2 / 2) * (1 + chi2 / 2 + power(chi2 / 2, 2) / 2 + power(chi2 / 2, 3) / 6) END AS p_value,
       CASE WHEN n > 0 THEN chi2 < 15.507313055865453 END AS conforms FROM X"""
