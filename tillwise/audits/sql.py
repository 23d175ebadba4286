"""DuckDB reference queries that the tests use to verify the audit results."""

from tillwise.operators.sql import (
    DATED_LEDGER_SQL,
    FEED_ROWS_SQL,
    IS_VALID_SQL,
    MONTH_SQL,
    LATEST_VERSION_WINDOW_SQL,
    SALES_SQL,
    VALID_SALES_SQL,
    classified_places_sql,
    deduplicated_rules_sql,
    merchant_lookup_sql,
    latest_sales_sql,
)
from tillwise.plans.sql import MERCHANT_FACTS_SQL

ACCEPTED_RULE_LISTS_SQL = """
SELECT draft_no, CAST(row_number() OVER (PARTITION BY draft_no ORDER BY min(rule_order)) AS INT) AS rule_position,
       place_pattern, arg_max(merchant_name, rule_order) AS merchant_name,
       arg_max(affiliation_type, rule_order) AS affiliation_type,
       arg_max(merchant_category, rule_order) AS merchant_category,
       arg_max(sales_channel, rule_order) AS sales_channel
FROM rule_drafts
WHERE draft_no NOT IN (
    SELECT draft_no FROM rule_drafts
    WHERE place_pattern || merchant_name || affiliation_type || merchant_category || sales_channel IS NULL)
GROUP BY draft_no, place_pattern
"""

RULE_COVERAGE_SQL = f"""
WITH rules AS ({deduplicated_rules_sql("merchant_rules")}),
hits AS (
    SELECT place_name, rule_order, min(rule_order) OVER (PARTITION BY place_name) AS winner
    FROM einvoices JOIN rules ON regexp_matches(place_name, place_pattern)
), losses AS (
    SELECT rule_order, winner AS lost_to FROM hits WHERE winner <> rule_order GROUP BY rule_order, winner
    QUALIFY row_number() OVER (PARTITION BY rule_order ORDER BY count(*) DESC, winner) = 1
)
SELECT rule_order, place_pattern, count(winner) AS matched_rows,
       count(*) FILTER (winner = rule_order) AS won_rows,
       count(DISTINCT place_name) FILTER (winner = rule_order) AS won_places,
       CASE WHEN matched_rows = 0 THEN 'dead' WHEN won_rows = 0 THEN 'shadowed' ELSE 'live' END AS rule_status,
       lost_to
FROM rules LEFT JOIN hits USING (rule_order) LEFT JOIN losses USING (rule_order)
GROUP BY rule_order, place_pattern, lost_to
"""

_LATEST_INVOICES_SQL = latest_sales_sql(
    f"{VALID_SALES_SQL} AND source_feed = 'einvoice'"
)

TOP_UNMATCHED_PLACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, place_name) AS INT) AS place_rank, *
FROM (
    SELECT place_name, sum(transaction_amount) AS total_amount, count(*) AS invoice_count,
           count(DISTINCT gid) AS member_count
    FROM ({_LATEST_INVOICES_SQL}) WHERE place_name IS NOT NULL GROUP BY ALL
)
WHERE NOT EXISTS (SELECT 1 FROM merchant_rules WHERE regexp_matches(place_name, place_pattern))
QUALIFY place_rank <= 100
"""

RULE_CHANGE_IMPACT_SQL = f"""
SELECT o.merchant_name AS old_merchant, o.affiliation_type AS old_affiliation,
       o.merchant_category AS old_category, o.sales_channel AS old_channel,
       n.merchant_name AS new_merchant, n.affiliation_type AS new_affiliation,
       n.merchant_category AS new_category, n.sales_channel AS new_channel,
       count(*) AS invoice_count, count(DISTINCT i.place_name) AS place_count,
       count(DISTINCT gid) AS member_count, sum(transaction_amount) AS total_amount
FROM ({_LATEST_INVOICES_SQL}) i
JOIN ({classified_places_sql()}) o ON i.place_name IS NOT DISTINCT FROM o.place_name
JOIN ({classified_places_sql("merchant_rules_next")}) n ON i.place_name IS NOT DISTINCT FROM n.place_name
WHERE [old_merchant, old_affiliation, old_category, old_channel]
   <> [new_merchant, new_affiliation, new_category, new_channel]
GROUP BY ALL
"""

RECONCILED_LOADS_SQL = f"""
WITH checked AS (SELECT *, coalesce(is_sale AND {IS_VALID_SQL}, false) AS is_valid FROM ({FEED_ROWS_SQL})),
classed AS (
    SELECT *, if(is_sale, 'invalid', 'other_job') AS class FROM checked WHERE NOT is_valid
    UNION ALL
    SELECT *, if(row_number() OVER ({LATEST_VERSION_WINDOW_SQL}, source_feed DESC) = 1, 'kept', 'superseded')
    FROM checked WHERE is_valid
)
SELECT source_feed, _ingest_dt, count(*) AS rows_read, count(*) FILTER (class = 'other_job') AS other_job_rows,
       count(*) FILTER (class = 'invalid') AS invalid_rows,
       count(*) FILTER (class = 'superseded') AS superseded_rows, count(*) FILTER (class = 'kept') AS kept_rows,
       coalesce(sum(transaction_amount) FILTER (class = 'kept'), 0) AS kept_amount
FROM classed GROUP BY ALL
"""

LOAD_FRESHNESS_SQL = f"""
WITH loads AS (
    SELECT source_feed, _ingest_dt, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
           count(*) - count(days) AS undated_rows, count(*) FILTER (days < 0) AS future_rows,
           count(*) FILTER (days > 7) AS late_rows, list(days ORDER BY days) FILTER (days IS NOT NULL) AS lags
    FROM (
        SELECT *, CAST(CAST(make_timestamp(epoch_us(_ingest_dt)) AS DATE) - transaction_date AS INT) AS days
        FROM ({FEED_ROWS_SQL})
    ) GROUP BY ALL
)
SELECT source_feed, _ingest_dt, row_count, file_count,
       (epoch_us(_ingest_dt) - lag(epoch_us(_ingest_dt)) OVER (PARTITION BY source_feed ORDER BY _ingest_dt))
           // 1000000 AS gap_seconds,
       undated_rows, future_rows, late_rows, lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag, lags[-1] AS max_lag
FROM loads
"""


def _build_column_profile_sql(table: str, column: str, is_text: bool) -> str:
    text_expr = "v" if is_text else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           coalesce(max(copies), 0) AS top_value_rows,
           CASE WHEN {is_text} THEN count(*) FILTER ({text_expr} = '') END AS empty_count,
           CAST(min(length({text_expr})) AS INT) AS min_length, CAST(max(length({text_expr})) AS INT) AS max_length
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table})
    """


COLUMN_PROFILE_SQL = "UNION ALL".join(
    _build_column_profile_sql(table, column, column in text_columns)
    for table, text_columns, other_columns in (
        (
            "pos_receipts",
            ["rec_no", "job_id", "mid", "_source_file"],
            ["data_date", "total_sm_of_mny"],
        ),
        (
            "einvoices",
            ["invoice_number", "gid", "place_name", "_source_file"],
            ["invoice_date", "amount"],
        ),
        ("einvoice_details", ["invoice_number", "seq_number", "_source_file"], []),
    )
    for column in (*text_columns, *other_columns, "_ingest_dt")
)

OVERRIDE_SCOPE_SQL = """
WITH marks AS (
    SELECT DISTINCT invoice_number, _ingest_dt FROM einvoice_details
    WHERE seq_number = '001' AND invoice_number IS NOT NULL
), hits AS (
    SELECT _ingest_dt, count(*) AS invoice_rows, count(stamps) AS any_load_hits,
           count(*) FILTER (list_contains(stamps, _ingest_dt)) AS same_load_hits,
           count(*) FILTER (list_contains(stamps, (SELECT max(_ingest_dt) FROM einvoices))) AS latest_load_hits
    FROM einvoices
    LEFT JOIN (SELECT invoice_number, list(_ingest_dt) AS stamps FROM marks GROUP BY ALL) USING (invoice_number)
    GROUP BY _ingest_dt
), orphans AS (
    SELECT _ingest_dt, count(*) AS orphan_numbers
    FROM marks ANTI JOIN einvoices USING (invoice_number) GROUP BY ALL
)
SELECT _ingest_dt, coalesce(invoice_rows, 0) AS invoice_rows, coalesce(any_load_hits, 0) AS any_load_hits,
       coalesce(same_load_hits, 0) AS same_load_hits, coalesce(latest_load_hits, 0) AS latest_load_hits,
       coalesce(orphan_numbers, 0) AS orphan_numbers
FROM (SELECT _ingest_dt FROM einvoices UNION SELECT _ingest_dt FROM einvoice_details)
LEFT JOIN hits USING (_ingest_dt) LEFT JOIN orphans USING (_ingest_dt)
"""

UPSERT_CONFLICTS_SQL = f"""
SELECT gid, transaction_id, transaction_date, _ingest_dt, count(*) AS tied_rows,
       count(DISTINCT (transaction_amount, place_name)) AS variant_count,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount,
       count(DISTINCT source_feed) = 2 AS both_feeds
FROM (
    SELECT * FROM ({VALID_SALES_SQL})
    QUALIFY _ingest_dt = max(_ingest_dt) OVER (PARTITION BY gid, transaction_id, transaction_date)
)
GROUP BY ALL HAVING variant_count > 1
"""

MATCHED_FEEDS_SQL = f"""
WITH kept AS (
    SELECT * FROM ({VALID_SALES_SQL}) WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_feed, transaction_id, transaction_date
                               ORDER BY _ingest_dt DESC, transaction_amount DESC, gid DESC) = 1
)
SELECT transaction_id AS rec_no, transaction_date AS data_date, r.gid AS mid,
       r.transaction_amount AS receipt_amount, i.gid, i.transaction_amount AS invoice_amount,
       CASE WHEN i.gid IS NULL THEN 'no_invoice' WHEN i.gid <> r.gid THEN 'other_member'
            WHEN invoice_amount <> receipt_amount THEN 'other_amount' ELSE 'same' END AS match_status
FROM (FROM kept WHERE source_feed = 'pos') r
LEFT JOIN (FROM kept WHERE source_feed = 'einvoice') i USING (transaction_id, transaction_date)
"""

SALES_RESTATEMENT_SQL = f"""
WITH amounts AS (
    SELECT transaction_date, first(transaction_amount ORDER BY _ingest_dt DESC, transaction_amount DESC) AS at_end,
           first(transaction_amount ORDER BY _ingest_dt DESC, transaction_amount DESC)
               FILTER (epoch_us(_ingest_dt) < epoch_us({MONTH_SQL} + INTERVAL '1 month 7 days')) AS at_close
    FROM ({VALID_SALES_SQL}) WHERE transaction_date IS NOT NULL
    GROUP BY gid, transaction_id, transaction_date
)
SELECT {MONTH_SQL} AS transaction_month, count(at_close) AS closing_count,
       coalesce(sum(at_close), 0) AS closing_amount, count(*) - count(at_close) AS late_count,
       coalesce(sum(at_end) FILTER (at_close IS NULL), 0) AS late_amount,
       coalesce(sum(at_end - at_close), 0) AS correction_amount, sum(at_end) AS final_amount
FROM amounts GROUP BY ALL
"""

REDATED_TRANSACTIONS_SQL = """
SELECT gid, transaction_id, count(DISTINCT transaction_date) AS date_count,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       min(transaction_date) FILTER (place = 1) AS standing_date,
       sum(transaction_amount) FILTER (place > 1) AS surplus_amount,
       date_trunc('month', first_date) <> date_trunc('month', last_date) AS crosses_month
FROM (
    SELECT *, row_number() OVER (PARTITION BY gid, transaction_id
                                 ORDER BY _ingest_dt DESC, transaction_date DESC) AS place
    FROM txn_ledger WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
)
GROUP BY gid, transaction_id HAVING date_count > 1
"""

AMOUNT_OUTLIERS_SQL = """
WITH centred AS (
    SELECT gid, transaction_id, transaction_date, merchant_name, transaction_amount,
           quantile_disc(transaction_amount, 0.5) OVER (PARTITION BY merchant_name) AS median_amount
    FROM txn_ledger
)
SELECT *, CAST(quantile_disc(abs(transaction_amount - median_amount), 0.5) OVER (PARTITION BY merchant_name)
               AS DECIMAL(18, 2)) AS median_deviation
FROM centred
QUALIFY median_deviation > 0
    AND transaction_amount > median_amount + 20 * CAST(median_deviation AS DECIMAL(30, 2))
"""

SHARED_CARD_SUSPECTS_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY gid, transaction_date) AS day_rows FROM ({DATED_LEDGER_SQL})
)
SELECT gid, transaction_month, count(*) AS purchase_count,
       quantile_disc(count(*), 0.5) OVER (PARTITION BY transaction_month) AS median_count,
       count(DISTINCT place_name) AS place_count,
       first(transaction_date ORDER BY day_rows DESC, transaction_date) AS busiest_date,
       max(day_rows) AS busiest_count,
       sum(transaction_amount) / sum(sum(transaction_amount)) OVER (PARTITION BY transaction_month)
           AS amount_share
FROM counted GROUP BY gid, transaction_month
QUALIFY purchase_count >= 10 * median_count
"""

LABEL_DRIFT_SQL = f"""
SELECT merchant_name, s.affiliation_type, s.merchant_category, s.sales_channel, count(*) AS row_count,
       sum(transaction_amount) AS total_amount,
       CASE WHEN l.affiliation_type IS NULL THEN 'retired'
            WHEN s.merchant_category <> l.merchant_category OR s.sales_channel <> l.sales_channel
                THEN 'relabelled'
            WHEN s.affiliation_type = l.affiliation_type THEN 'current'
            WHEN s.affiliation_type = '集團內' THEN 'overridden' ELSE 'relabelled' END AS label_status
FROM txn_ledger s LEFT JOIN ({merchant_lookup_sql("merchant_rules")}) l USING (merchant_name)
GROUP BY ALL
"""

RECONCILED_MARTS_SQL = f"""
SELECT unnest(['member_month_merchant', 'member_month_affiliation',
               'monthly_sales_merchant', 'monthly_sales_affiliation']) AS mart,
       transaction_month, CAST(sum(frequency) AS BIGINT) AS reported_count, 0::BIGINT AS missing_count,
       CAST(sum(monetary) AS BIGINT) AS reported_amount,
       CAST(sum(transaction_amount) - reported_amount AS DECIMAL(38, 2)) AS missing_amount,
       true AS reconciles
FROM (
    ({MERCHANT_FACTS_SQL})
    UNION ALL BY NAME SELECT {MONTH_SQL} AS transaction_month, transaction_amount FROM txn_ledger
)
GROUP BY transaction_month
"""

UNAPPLIED_VOIDS_SQL = f"""
SELECT s.gid, s.transaction_id, s.transaction_date, s.transaction_amount AS stored_amount,
       s._ingest_dt AS stored_at, max(v._ingest_dt) AS voided_at
FROM ({latest_sales_sql(VALID_SALES_SQL)}) s
JOIN ({SALES_SQL}) v ON s.gid = v.gid AND s.transaction_id IS NOT DISTINCT FROM v.transaction_id
 AND s.transaction_date IS NOT DISTINCT FROM v.transaction_date
WHERE v.transaction_amount <= 0 AND v._ingest_dt > s._ingest_dt
GROUP BY ALL
"""

ID_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT gid, count(*) AS row_count, length(gid) IN (17, 32) AS is_valid,
           lower(array_to_string(
               [if(c BETWEEN '！' AND '～', chr(unicode(c) - 65248), c) FOR c IN string_split(trim(gid, ' '), '')],
               '')) AS plain
    FROM (SELECT gid FROM ({SALES_SQL}) UNION ALL SELECT gid FROM txn_ledger) GROUP BY gid
), mains AS (
    SELECT plain, gid AS main_gid FROM spellings WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY row_count DESC, gid) = 1
)
SELECT gid, main_gid, if(is_valid, 'split', 'dropped') AS effect, row_count
FROM spellings JOIN mains USING (plain) WHERE gid <> main_gid
"""
