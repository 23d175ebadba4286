"""DuckDB reference queries for testing the graph job outputs and the observed columns of the fitted models."""

from tillwise.operators.sql import DATED_LEDGER_SQL, VALID_SALES_SQL

HOUSEHOLDS_SQL = f"""
WITH RECURSIVE sales AS ({VALID_SALES_SQL}),
links AS (
    SELECT DISTINCT a.gid, b.gid AS other
    FROM sales a JOIN sales b USING (transaction_id, transaction_date, transaction_amount)
    WHERE a.source_feed <> b.source_feed
), labels(gid, household_id) USING KEY (gid) AS (
    SELECT DISTINCT gid, gid FROM sales
    UNION
    SELECT links.other, min(labels.household_id)
    FROM labels JOIN links USING (gid) JOIN recurring.labels known ON known.gid = links.other
    WHERE labels.household_id < known.household_id GROUP BY links.other
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size FROM labels
"""

PLACE_FLOW_RANK_SQL = f"""
WITH RECURSIVE visits AS ({DATED_LEDGER_SQL} AND place_name IS NOT NULL),
daily AS (
    SELECT gid, transaction_date, place_name FROM visits GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY gid, transaction_date
                               ORDER BY sum(transaction_amount) DESC, place_name) = 1
), moves AS (
    SELECT origin, place_name, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS part
    FROM (SELECT *, lag(place_name) OVER (PARTITION BY gid ORDER BY transaction_date) AS origin FROM daily)
    WHERE origin <> place_name GROUP BY 1, 2
), places AS (
    SELECT place_name, count(*) OVER () AS n FROM visits GROUP BY place_name
), ranks(step, place_name, flow_rank) AS (
    SELECT 0, place_name, 1 / n FROM places
    UNION ALL
    SELECT step + 1, place_name, 0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM (
        SELECT step, place_name,
               sum(if(place_name IN (SELECT origin FROM moves), 0, flow_rank)) OVER () AS stranded
        FROM ranks WHERE step < 20
    ) JOIN places USING (place_name) LEFT JOIN (
        SELECT moves.place_name, sum(part * flow_rank) AS received
        FROM moves JOIN ranks ON ranks.place_name = origin GROUP BY 1
    ) USING (place_name)
)
SELECT place_name, CAST(coalesce(sum(weight), 0) AS BIGINT) AS inflow, flow_rank
FROM ranks LEFT JOIN moves USING (place_name) WHERE step = 20 GROUP BY place_name, flow_rank
"""

_UP_TO_CUTOFF = "transaction_date <= DATE '2025-03-31'"
_LAST_QUARTER = "transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"
_NEXT_QUARTER = "transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"

SPEND_PROFILES_SQL = "SELECT gid, merchant_name, sum(transaction_amount)::DOUBLE AS spend FROM txn_ledger GROUP BY ALL"

CANDIDATE_OFFERS_SQL = f"""
WITH named AS (FROM txn_ledger WHERE merchant_name <> '其他'),
offers AS (
    SELECT DISTINCT gid, unnest((SELECT list(DISTINCT merchant_name) FROM named WHERE {_LAST_QUARTER})) AS merchant_name
    FROM (SELECT DISTINCT gid FROM named WHERE {_UP_TO_CUTOFF})
    EXCEPT SELECT gid, merchant_name FROM named WHERE {_UP_TO_CUTOFF}
)
SELECT *, (gid, merchant_name) IN (SELECT (gid, merchant_name) FROM named WHERE {_NEXT_QUARTER}) AS hit
FROM offers
"""

OBSERVED_LAPSES_SQL = f"""
SELECT gid, CAST(DATE '2025-03-31' - max(transaction_date) FILTER ({_UP_TO_CUTOFF}) AS INT) AS recency,
       NOT bool_or({_NEXT_QUARTER}) AS lapsed
FROM txn_ledger GROUP BY gid HAVING recency IS NOT NULL
"""

OBSERVED_SPEND_SQL = f"""
SELECT gid, sum(if({_LAST_QUARTER}, transaction_amount, 0)) AS previous_amount,
       sum(if({_NEXT_QUARTER}, transaction_amount, 0)) AS actual_amount
FROM txn_ledger GROUP BY gid HAVING bool_or({_UP_TO_CUTOFF})
"""

OBSERVED_DEMAND_SQL = """
SELECT merchant_category, DATE '2025-06-01' + step::INT AS forecast_date,
       count(*) FILTER (transaction_date = DATE '2025-06-01' + step::INT) AS actual_count,
       count(*) FILTER (transaction_date = DATE '2025-05-25' + (step % 7)::INT) AS baseline_count
FROM (SELECT *, unnest(range(30)) AS step FROM txn_ledger)
GROUP BY merchant_category, step HAVING min(transaction_date) <= DATE '2025-05-31'
"""

PURCHASE_HISTORIES_SQL = """
SELECT gid, count(DISTINCT transaction_date) - 1 AS repeat_days,
       CAST(max(transaction_date) - min(transaction_date) AS INT) AS last_offset,
       CAST(DATE '2025-06-30' - min(transaction_date) AS INT) AS age_days
FROM txn_ledger WHERE transaction_date <= DATE '2025-06-30' GROUP BY gid
"""
