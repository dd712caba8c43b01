"""Reference SQL for the basket and network jobs, written for DuckDB."""

from spendlens.plans.ledger_sql import with_ledger

_BASKETS = ", B AS (SELECT day, unit, list_sort(list_distinct(list(vendor_clean))) AS items FROM L GROUP BY day, unit)"

BASKETS_SQL = with_ledger(_BASKETS + "\nSELECT day, unit, items FROM B")

BASKET_STATS_SQL = with_ledger(_BASKETS + """
SELECT (SELECT count(*) FROM B) AS baskets, (SELECT count(DISTINCT i) FROM (SELECT unnest(items) AS i FROM B)) AS items""")

BASKET_ITEM_MATRIX_SQL = with_ledger(_BASKETS + "\nSELECT day, unit, unnest(items) AS item FROM B")

_FREQ = _BASKETS + """,
IF AS (SELECT item, count(*) AS baskets FROM (SELECT unnest(items) AS item FROM B) GROUP BY item),
TOP AS (SELECT CAST(row_number() OVER (ORDER BY baskets DESC, item) AS INTEGER) AS rank, item, baskets
        FROM IF ORDER BY baskets DESC, item LIMIT 10)"""

ITEM_FREQUENCY_SQL = with_ledger(_FREQ + "\nSELECT rank, item, baskets FROM TOP ORDER BY rank")

COOCCURRENCE_MATRIX_SQL = with_ledger(_FREQ + """
SELECT a.item AS item_a, b.item AS item_b,
       (SELECT count(*) FROM B WHERE list_contains(items, a.item) AND list_contains(items, b.item)) AS baskets
FROM TOP a CROSS JOIN TOP b ORDER BY 1, 2""")

_EDGES = ", E AS (SELECT vendor, unit, sum(amount) AS weight FROM L GROUP BY vendor, unit)"
_ENDS = _EDGES + """,
X AS (SELECT 'vendor' AS node_type, vendor AS node, weight FROM E UNION ALL SELECT 'mess', unit, weight FROM E)"""

NETWORK_EDGES_SQL = with_ledger(_EDGES + """
SELECT vendor, unit, weight, weight::DOUBLE / (SELECT sum(amount) FROM L)::DOUBLE AS share FROM E""")

NETWORK_NODES_SQL = with_ledger(_ENDS + "\nSELECT DISTINCT node_type, node FROM X")

WEIGHTED_DEGREE_SQL = with_ledger(_ENDS + "\nSELECT node_type, node, sum(weight) AS weighted_degree FROM X GROUP BY 1, 2")

DEGREE_CENTRALITY_SQL = with_ledger(_ENDS + """
SELECT node_type, node, count(*) AS degree,
       count(*)::DOUBLE / ((SELECT count(*) FROM (SELECT DISTINCT node_type, node FROM X)) - 1) AS degree_centrality
FROM X GROUP BY 1, 2""")

VENDOR_NETWORK_REPORT_SQL = """
WITH E AS (
  SELECT v.vendor_name AS vendor, u.mess_unit_name AS unit, sum(coalesce(f.amount, 0)) AS weight
  FROM fact_expense f JOIN dim_vendor v USING (vendor_id) JOIN dim_mess_unit u USING (mess_unit_id)
  WHERE v.vendor_name IS NOT NULL AND u.mess_unit_name IS NOT NULL GROUP BY 1, 2),
X AS (SELECT 'vendor' AS node_type, vendor AS node, weight FROM E UNION ALL SELECT 'mess', unit, weight FROM E),
D AS (SELECT node_type, node, sum(weight) AS weighted_degree,
             count(*)::DOUBLE / ((SELECT count(*) FROM (SELECT DISTINCT node_type, node FROM X)) - 1) AS degree_centrality
      FROM X GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY weighted_degree DESC, node_type, node) AS INTEGER) AS rank,
       node_type, node, weighted_degree, degree_centrality
FROM D ORDER BY weighted_degree DESC, node_type, node LIMIT 10"""
