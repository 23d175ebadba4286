"""Shared DuckDB SQL fragments from which each package builds the reference queries for its jobs.

The queries define each job's expected output as simply as possible, without regard for scale. Tests compare
the Spark jobs against them. Tables must be registered as views named after their files.
"""

IS_VALID_SQL = "transaction_amount > 0 AND length(gid) IN (17, 32)"

MONTH_SQL = "CAST(date_trunc('month', transaction_date) AS DATE)"

FEED_ROWS_SQL = """
SELECT 'pos' AS source_feed, mid AS gid, rec_no AS transaction_id, data_date AS transaction_date,
       total_sm_of_mny AS transaction_amount, 'OwnStore' AS place_name, _source_file, _ingest_dt,
       coalesce(job_id = '23', false) AS is_sale
FROM pos_receipts
UNION ALL
SELECT 'einvoice', gid, invoice_number, invoice_date, amount, place_name, _source_file, _ingest_dt, true
FROM einvoices
"""

SALES_SQL = f"SELECT * EXCLUDE (is_sale) FROM ({FEED_ROWS_SQL}) WHERE is_sale"

VALID_SALES_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE {IS_VALID_SQL}"

LATEST_VERSION_WINDOW_SQL = """
PARTITION BY gid, transaction_id, transaction_date
ORDER BY _ingest_dt DESC, transaction_amount DESC, place_name DESC NULLS LAST, _source_file DESC
"""

DATED_LEDGER_SQL = f"SELECT *, {MONTH_SQL} AS transaction_month FROM txn_ledger WHERE transaction_date IS NOT NULL"

CLOSED_LEDGER_SQL = (
    f"SELECT * FROM ({DATED_LEDGER_SQL}) WHERE transaction_date <= DATE '2025-06-30'"
)


def latest_sales_sql(sales_query: str) -> str:
    """Return SQL that selects the latest version of each sale in ``sales_query``."""
    return f"SELECT * FROM ({sales_query}) QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW_SQL}, source_feed DESC) = 1"


def deduplicated_rules_sql(rules_table: str) -> str:
    """Return SQL that deduplicates rules by pattern, keeping the first ``rule_order`` and the last rule's values."""
    return f"""
    SELECT * REPLACE (min(rule_order) OVER (PARTITION BY place_pattern) AS rule_order)
    FROM {rules_table} AS listed
    QUALIFY row_number() OVER (PARTITION BY place_pattern ORDER BY listed.rule_order DESC) = 1
    """


def merchant_lookup_sql(rules_table: str) -> str:
    """Return SQL that selects the labels of each merchant in a rule list, including the fallback."""
    return f"""
    SELECT merchant_name, affiliation_type, merchant_category, sales_channel
    FROM (
        SELECT * FROM ({deduplicated_rules_sql(rules_table)})
        UNION ALL SELECT NULL, NULL, '其他', '集團外', '其他', '其他'
    )
    QUALIFY row_number() OVER (PARTITION BY merchant_name ORDER BY rule_order NULLS LAST) = 1
    """


def classified_places_sql(
    rules_table: str = "merchant_rules", table: str = "einvoices"
) -> str:
    """Return SQL that selects each distinct place in ``table`` with its merchant, labels and row count."""
    return f"""
    SELECT place_name, lookup.*, invoice_rows
    FROM (
        SELECT place_name, invoice_rows, coalesce(arg_min(merchant_name, rule_order), '其他') AS merchant_name
        FROM (SELECT place_name, count(*) AS invoice_rows FROM {table} GROUP BY ALL)
        LEFT JOIN ({deduplicated_rules_sql(rules_table)}) ON regexp_matches(place_name, place_pattern)
        GROUP BY ALL
    ) JOIN ({merchant_lookup_sql(rules_table)}) AS lookup USING (merchant_name)
    """
