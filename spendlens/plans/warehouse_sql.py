"""Reference SQL for the warehouse jobs, written for DuckDB.

The test suite runs each statement over the same tables and compares it
with the Spark job of the same name.
"""

from spendlens.plans.ledger_sql import _WS, _strip, _title

STAR = """
SELECT f.expense_id, d.full_date, v.vendor_name, u.mess_unit_name, f.amount
FROM fact_expense f JOIN dim_date d USING (date_id) JOIN dim_vendor v USING (vendor_id)
JOIN dim_mess_unit u USING (mess_unit_id)
"""

STAR_JOIN_LEDGER_SQL = STAR

_UNIT_MAP = """CASE upper({x})
  WHEN 'CDH 1' THEN 'CDH-1' WHEN 'CDH I' THEN 'CDH-1' WHEN 'CDH-01' THEN 'CDH-1'
  WHEN 'CDH 2' THEN 'CDH-2' WHEN 'CDH II' THEN 'CDH-2' WHEN 'CDH-02' THEN 'CDH-2'
  WHEN 'CAFE-1' THEN 'CAFE' WHEN 'CAFE 1' THEN 'CAFE' WHEN 'CAFÉ' THEN 'CAFE'
  ELSE upper({x}) END"""


def _unit(expr: str) -> str:
    return _UNIT_MAP.format(x=_strip(expr))


WAREHOUSE_LEDGER_EXTRACT_SQL = f"""
SELECT expense_id, full_date, upper({_strip('vendor_name')}) AS vendor_name,
       {_unit('mess_unit_name')} AS mess_unit_name, amount
FROM ({STAR}) s
WHERE full_date IS NOT NULL AND vendor_name IS NOT NULL AND mess_unit_name IS NOT NULL
  AND amount IS NOT NULL AND amount > 0
ORDER BY full_date
"""

WAREHOUSE_DAILY_TOTALS_SQL = """
SELECT d.full_date, sum(f.amount) AS total_expense
FROM fact_expense f JOIN dim_date d USING (date_id) GROUP BY 1 ORDER BY 1
"""

_NAMED = f"SELECT * FROM ({STAR}) s WHERE mess_unit_name IN ('CDH-1', 'CDH-2', 'CAFE') AND full_date IS NOT NULL"

_REPORT = f"""
WITH daily AS (SELECT full_date, sum(coalesce(amount, 0)) AS total_expense FROM ({_NAMED}) n GROUP BY 1),
mon AS (SELECT date_trunc('month', full_date)::DATE AS month, sum(total_expense)::DOUBLE / count(*) AS month_avg,
               sum(total_expense) AS s, count(*) AS c FROM daily GROUP BY 1)
"""

MONTHLY_WASTAGE_REPORT_SQL = _REPORT + """
SELECT full_date, month, total_expense, month_avg, total_expense * c > s AS high_wastage,
       CASE WHEN month_avg <> 0 THEN total_expense::DOUBLE / month_avg * 100 END AS estimated_wastage_kg
FROM daily JOIN mon ON date_trunc('month', full_date) = month ORDER BY full_date
"""

_GROUP_MEANS = f"""
SELECT date_trunc('month', full_date)::DATE AS month,
       CASE WHEN mess_unit_name = 'CAFE' THEN 'CAFE' ELSE 'MAIN_MESS' END AS unit_group,
       sum(amount)::DOUBLE / count(amount) AS mean_payment
FROM ({_NAMED}) n GROUP BY 1, 2
"""

GROUP_MEAN_PAYMENT_SQL = _GROUP_MEANS + " ORDER BY 1, 2"

GROUP_WASTAGE_SQL = _REPORT + f"""
SELECT g.month, g.unit_group, g.mean_payment, m.month_avg,
       CASE WHEN m.month_avg <> 0 THEN g.mean_payment / m.month_avg * 100 END AS estimated_wastage_kg
FROM ({_GROUP_MEANS}) g LEFT JOIN mon m USING (month) ORDER BY 1, 2
"""

UNIT_GROUP_MAP_SQL = f"""
SELECT DISTINCT mess_unit_name AS unit,
       CASE WHEN mess_unit_name = 'CAFE' THEN 'CAFE' ELSE 'MAIN_MESS' END AS unit_group
FROM ({_NAMED}) n ORDER BY 1
"""

UNIT_NAME_MAP_SQL = f"""
SELECT mess_unit_id, mess_unit_name, {_unit('mess_unit_name')} AS unit
FROM dim_mess_unit WHERE mess_unit_name IS NOT NULL
"""

_CANON = _strip("lower(vendor_name)")
for _p in ("cdh", "cafe"):
    _CANON = f"regexp_replace({_CANON}, '{_p}[-_{_WS[1:-1]}]*[0-9]*', '', 'g')"
_CANON = f"replace(regexp_replace({_CANON}, '[-_/()]', ' ', 'g'), 'vegitables', 'vegetables')"
_CANON = _title(_strip(f"regexp_replace({_CANON}, '{_WS}+', ' ', 'g')"))

VENDOR_CANONICAL_MAP_SQL = f"""
SELECT c.vendor_id, c.vendor_name, coalesce(a.canonical_name, c.canon) AS canonical
FROM (SELECT vendor_id, vendor_name, {_CANON} AS canon FROM dim_vendor WHERE vendor_name IS NOT NULL) c
LEFT JOIN vendor_aliases a ON a.alias = c.canon
"""

INTEGRITY_CHECK_SQL = """
SELECT * FROM (
  SELECT 'dim_date' AS table_name, 'date_id' AS column_name, date_id::VARCHAR AS value, 'duplicate_key' AS kind, count(*) AS rows
    FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_vendor', 'vendor_id', vendor_id::VARCHAR, 'duplicate_key', count(*)
    FROM dim_vendor WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_mess_unit', 'mess_unit_id', mess_unit_id::VARCHAR, 'duplicate_key', count(*)
    FROM dim_mess_unit WHERE mess_unit_id IS NOT NULL GROUP BY mess_unit_id HAVING count(*) > 1
  UNION ALL SELECT 'fact_expense', 'expense_id', expense_id::VARCHAR, 'duplicate_key', count(*)
    FROM fact_expense WHERE expense_id IS NOT NULL GROUP BY expense_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_date', 'full_date', strftime(full_date, '%Y-%m-%d'), 'duplicate_unique', count(*)
    FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
  UNION ALL SELECT 'dim_vendor', 'vendor_name', vendor_name, 'duplicate_unique', count(*)
    FROM dim_vendor WHERE vendor_name IS NOT NULL GROUP BY vendor_name HAVING count(*) > 1
  UNION ALL SELECT 'dim_mess_unit', 'mess_unit_name', mess_unit_name, 'duplicate_unique', count(*)
    FROM dim_mess_unit WHERE mess_unit_name IS NOT NULL GROUP BY mess_unit_name HAVING count(*) > 1
  UNION ALL SELECT 'fact_expense', 'date_id', date_id::VARCHAR, 'missing_reference', count(*)
    FROM fact_expense WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY date_id
  UNION ALL SELECT 'fact_expense', 'vendor_id', vendor_id::VARCHAR, 'missing_reference', count(*)
    FROM fact_expense WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL) GROUP BY vendor_id
  UNION ALL SELECT 'fact_expense', 'mess_unit_id', mess_unit_id::VARCHAR, 'missing_reference', count(*)
    FROM fact_expense WHERE mess_unit_id IS NOT NULL AND mess_unit_id NOT IN (SELECT mess_unit_id FROM dim_mess_unit WHERE mess_unit_id IS NOT NULL) GROUP BY mess_unit_id
) ORDER BY table_name, column_name, kind, value
"""
