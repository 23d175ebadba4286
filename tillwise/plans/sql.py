"""DuckDB reference queries that the tests use to verify the ingestion, reporting and maintenance jobs."""

from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.sql import (
    MONTH_SQL,
    LATEST_VERSION_WINDOW_SQL,
    SALES_SQL,
    VALID_SALES_SQL,
    classified_places_sql,
    merchant_lookup_sql,
    latest_sales_sql,
)

NORMALISED_FEEDS_SQL = SALES_SQL

CLASSIFIED_PLACES_SQL = classified_places_sql()

MERCHANT_LOOKUP_SQL = f"""
SELECT 'current' AS rule_list, * FROM ({merchant_lookup_sql("merchant_rules")})
UNION ALL SELECT 'next', * FROM ({merchant_lookup_sql("merchant_rules_next")})
"""

_LATEST_LOAD = "(SELECT max(_ingest_dt) FROM einvoices)"

OVERRIDE_INVOICE_NUMBERS_SQL = f"""
SELECT DISTINCT invoice_number FROM einvoice_details
WHERE seq_number = '001' AND invoice_number IS NOT NULL AND _ingest_dt = {_LATEST_LOAD}
"""

ENRICHED_INVOICES_SQL = f"""
SELECT * REPLACE (if(overridden, '集團內', affiliation_type) AS affiliation_type)
FROM (
    SELECT e.*, p.* EXCLUDE (place_name, invoice_rows),
           EXISTS (SELECT 1 FROM einvoice_details d WHERE d.invoice_number = e.invoice_number
                   AND d.seq_number = '001' AND d._ingest_dt = {_LATEST_LOAD}) AS overridden
    FROM einvoices e JOIN ({CLASSIFIED_PLACES_SQL}) p ON e.place_name IS NOT DISTINCT FROM p.place_name
)
"""

QUARANTINED_SALES_SQL = f"""
SELECT *, coalesce(transaction_amount > 0, false) AS valid_amount,
       coalesce(length(gid) IN (17, 32), false) AS valid_gid
FROM ({SALES_SQL}) WHERE NOT (valid_amount AND valid_gid)
"""

TRANSACTION_HISTORY_SQL = f"""
WITH per_load AS (
    SELECT * FROM ({VALID_SALES_SQL})
    QUALIFY row_number() OVER (PARTITION BY gid, transaction_id, transaction_date, _ingest_dt
                               ORDER BY transaction_amount DESC, place_name DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM per_load
    WINDOW sale AS (PARTITION BY gid, transaction_id, transaction_date ORDER BY _ingest_dt)
    QUALIFY transaction_amount IS DISTINCT FROM lag(transaction_amount) OVER sale
         OR place_name IS DISTINCT FROM lag(place_name) OVER sale
)
SELECT gid, transaction_id, transaction_date, CAST(row_number() OVER sale AS INT) AS version_no,
       transaction_amount, place_name, _ingest_dt AS valid_from, lead(_ingest_dt) OVER sale AS valid_to
FROM starts WINDOW sale AS (PARTITION BY gid, transaction_id, transaction_date ORDER BY _ingest_dt)
"""

TRANSACTIONS_AS_OF_SQL = f"""
SELECT * FROM ({TRANSACTION_HISTORY_SQL}) WHERE valid_from < TIMESTAMPTZ '2025-10-01 00:00:00+00'
QUALIFY version_no = max(version_no) OVER (PARTITION BY gid, transaction_id, transaction_date)
"""


def labelled_sales_sql(
    rules_table: str = "merchant_rules", override_timestamp: str = _LATEST_LOAD
) -> str:
    """Return SQL that labels valid sales ``s``, with overrides from first invoice lines loaded at ``override_timestamp``."""
    return f"""
    SELECT s.gid,
           if(s.source_feed = 'pos' OR EXISTS (
                  SELECT 1 FROM einvoice_details d WHERE d.invoice_number = s.transaction_id
                  AND d.seq_number = '001' AND d._ingest_dt = {override_timestamp}),
              '集團內', p.affiliation_type) AS affiliation_type,
           if(s.source_feed = 'pos', '超商', p.merchant_category) AS merchant_category,
           if(s.source_feed = 'pos', 'OwnStore', p.merchant_name) AS merchant_name,
           if(s.source_feed = 'pos', '線下', p.sales_channel) AS sales_channel,
           s.place_name, s.transaction_date, s.transaction_id, s.transaction_amount,
           s._source_file, s._ingest_dt, s.source_feed
    FROM ({VALID_SALES_SQL}) s
    LEFT JOIN ({classified_places_sql(rules_table)}) p ON s.place_name IS NOT DISTINCT FROM p.place_name
    """


INGESTED_TRANSACTIONS_SQL = (
    f"SELECT * EXCLUDE (source_feed) FROM ({latest_sales_sql(labelled_sales_sql())})"
)

REPLAYED_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (source_feed) FROM ({latest_sales_sql(labelled_sales_sql('merchant_rules_next'))})"

MIGRATED_TRANSACTIONS_SQL = (
    f"SELECT * EXCLUDE (sales_channel) FROM ({latest_sales_sql(labelled_sales_sql())})"
)

MERGED_LEDGER_SQL = f"""
SELECT * EXCLUDE (is_stored)
FROM (
    SELECT *, true AS is_stored FROM txn_ledger
    UNION ALL BY NAME SELECT *, false AS is_stored FROM ({INGESTED_TRANSACTIONS_SQL})
)
QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW_SQL}, is_stored DESC) = 1
"""


def _month_checksums_sql(transactions: str) -> str:
    return f"""
    SELECT {MONTH_SQL} AS transaction_month, count(*) AS row_count, count(DISTINCT gid) AS member_count,
           sum(transaction_amount) AS total_amount, count(*) - count(place_name) AS null_places,
           CAST(coalesce(sum(length(place_name)), 0) AS BIGINT) AS place_characters
    FROM {transactions} GROUP BY ALL
    """


MONTH_CHECKSUMS_SQL = _month_checksums_sql("txn_ledger")

MERGED_CHECKSUMS_SQL = _month_checksums_sql(f"({MERGED_LEDGER_SQL})")

RELABELLED_TRANSACTIONS_SQL = f"""
SELECT l.* REPLACE (
           if(l.affiliation_type = '集團內', '集團內', p.affiliation_type) AS affiliation_type,
           p.merchant_category AS merchant_category, p.merchant_name AS merchant_name,
           p.sales_channel AS sales_channel),
       l.merchant_name AS old_merchant_name, l.affiliation_type AS old_affiliation_type
FROM txn_ledger l
JOIN ({classified_places_sql(table="txn_ledger")}) p ON l.place_name IS NOT DISTINCT FROM p.place_name
WHERE l.place_name IS DISTINCT FROM 'OwnStore'
  AND (l.merchant_name <> p.merchant_name OR l.merchant_category <> p.merchant_category
       OR l.sales_channel <> p.sales_channel OR l.affiliation_type NOT IN ('集團內', p.affiliation_type))
"""

_AFFILIATION_GRAIN = "transaction_month, affiliation_type"
_MERCHANT_GRAIN = f"{_AFFILIATION_GRAIN}, merchant_category, merchant_name"


def _merchant_facts_sql(transactions: str, as_of: str, run_date: str) -> str:
    return f"""
    SELECT gid, {MONTH_SQL} AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '{as_of}' - max(transaction_date) AS INT) AS recency,
           count(transaction_id) AS frequency, CAST(trunc(sum(transaction_amount)) AS BIGINT) AS monetary,
           TIMESTAMPTZ '{run_date} 00:00:00+00' AS _ingest_dt
    FROM {transactions} GROUP BY 1, 2, 3, 4, 5
    """


def _affiliation_facts_sql(merchant_facts: str) -> str:
    return f"""
    SELECT gid, {_AFFILIATION_GRAIN}, min(recency) AS recency, CAST(sum(frequency) AS BIGINT) AS frequency,
           CAST(sum(monetary) AS BIGINT) AS monetary, _ingest_dt
    FROM ({merchant_facts}) GROUP BY ALL
    """


def _sales_mart_sql(facts: str, grain: str) -> str:
    return f"""
    SELECT {grain}, count(DISTINCT gid) AS unique_member_count,
           CAST(sum(frequency) AS BIGINT) AS total_transaction_count,
           CAST(sum(monetary) AS BIGINT) AS total_transaction_amount,
           total_transaction_amount // nullif(total_transaction_count, 0) AS avg_transaction_amount,
           total_transaction_amount // unique_member_count AS avg_member_amount, _ingest_dt
    FROM ({facts}) GROUP BY {grain}, _ingest_dt
    """


def _statistics_mart_sql(facts: str, grain: str, metric: str) -> str:
    sql_type = "BIGINT" if metric == "monetary" else "INT"
    return f"""
    SELECT {grain}, count(DISTINCT gid) AS unique_member_count,
           CAST(sum({metric}) // nullif(count({metric}), 0) AS {sql_type}) AS avg_{metric},
           CAST(min({metric}) AS {sql_type}) AS min_{metric}, CAST(max({metric}) AS {sql_type}) AS max_{metric},
           CAST(quantile_disc({metric}, 0.5) AS {sql_type}) AS median_{metric}, _ingest_dt
    FROM ({facts}) GROUP BY {grain}, _ingest_dt
    """


def _date_ranges_sql(transactions: str) -> str:
    return f"""
    SELECT {MONTH_SQL} AS transaction_month, min(transaction_date) AS start_date,
           max(transaction_date) AS end_date
    FROM {transactions} GROUP BY ALL
    """


MERCHANT_FACTS_SQL = _merchant_facts_sql("txn_ledger", "2025-06-30", "2025-08-01")
AFFILIATION_FACTS_SQL = _affiliation_facts_sql(MERCHANT_FACTS_SQL)
MERCHANT_SALES_SQL = _sales_mart_sql(MERCHANT_FACTS_SQL, _MERCHANT_GRAIN)
AFFILIATION_SALES_SQL = _sales_mart_sql(MERCHANT_FACTS_SQL, _AFFILIATION_GRAIN)
MERCHANT_RECENCY_SQL = _statistics_mart_sql(
    MERCHANT_FACTS_SQL, _MERCHANT_GRAIN, "recency"
)
MERCHANT_FREQUENCY_SQL = _statistics_mart_sql(
    MERCHANT_FACTS_SQL, _MERCHANT_GRAIN, "frequency"
)
MERCHANT_MONETARY_SQL = _statistics_mart_sql(
    MERCHANT_FACTS_SQL, _MERCHANT_GRAIN, "monetary"
)
AFFILIATION_RECENCY_SQL = _statistics_mart_sql(
    AFFILIATION_FACTS_SQL, _AFFILIATION_GRAIN, "recency"
)
AFFILIATION_FREQUENCY_SQL = _statistics_mart_sql(
    AFFILIATION_FACTS_SQL, _AFFILIATION_GRAIN, "frequency"
)
AFFILIATION_MONETARY_SQL = _statistics_mart_sql(
    AFFILIATION_FACTS_SQL, _AFFILIATION_GRAIN, "monetary"
)
MONTH_DATE_RANGES_SQL = _date_ranges_sql("txn_ledger")


def _mart_control_total_sql(
    mart_name: str, mart_sql: str, total_expr: str, timestamp_expr: str = "_ingest_dt"
) -> str:
    return f"""
    SELECT '{mart_name}' AS mart, transaction_month, count(*) AS row_count,
           CAST(sum({total_expr}) AS BIGINT) AS control_total, max({timestamp_expr}) AS _ingest_dt
    FROM ({mart_sql}) GROUP BY transaction_month
    """


def _control_totals_sql(transactions: str, as_of: str, run_date: str) -> str:
    merchant_facts = _merchant_facts_sql(transactions, as_of, run_date)
    grains = {
        "merchant": (_MERCHANT_GRAIN, merchant_facts),
        "affiliation": (_AFFILIATION_GRAIN, _affiliation_facts_sql(merchant_facts)),
    }
    queries = [
        _mart_control_total_sql(
            "month_date_range",
            _date_ranges_sql(transactions),
            "end_date - start_date",
            "NULL::TIMESTAMPTZ",
        )
    ]
    for grain_name, (grain, facts) in grains.items():
        queries.append(
            _mart_control_total_sql(f"member_month_{grain_name}", facts, "monetary")
        )
        queries.append(
            _mart_control_total_sql(
                f"monthly_sales_{grain_name}",
                _sales_mart_sql(facts, grain),
                "total_transaction_amount",
            )
        )
        for metric in ("recency", "frequency", "monetary"):
            queries.append(
                _mart_control_total_sql(
                    f"{metric}_stats_{grain_name}",
                    _statistics_mart_sql(facts, grain, metric),
                    f"avg_{metric}",
                )
            )
    return "UNION ALL".join(queries)


CONTROL_TOTALS_SQL = _control_totals_sql("txn_ledger", "2025-06-30", "2025-08-01")

MERGED_MERCHANT_FACTS_SQL = _merchant_facts_sql(
    f"({MERGED_LEDGER_SQL})", "2025-12-31", "2026-01-06"
)

MERCHANT_OVERVIEW_SQL = f"""
WITH ingested AS ({INGESTED_TRANSACTIONS_SQL}),
facts AS ({_merchant_facts_sql("ingested", "2025-12-31", "2026-01-06")}),
averages AS (
    SELECT {_MERCHANT_GRAIN}, CAST(trunc(avg(recency)) AS INT) AS avg_recency,
           CAST(trunc(avg(frequency)) AS INT) AS avg_frequency,
           CAST(sum(monetary) // count(*) AS BIGINT) AS avg_monetary
    FROM facts GROUP BY ALL
)
SELECT s.* EXCLUDE (_ingest_dt), avg_recency, avg_frequency, avg_monetary, start_date, end_date, _ingest_dt
FROM ({_sales_mart_sql("FROM facts", _MERCHANT_GRAIN)}) s
JOIN averages a ON s.transaction_month IS NOT DISTINCT FROM a.transaction_month
 AND s.affiliation_type = a.affiliation_type AND s.merchant_category = a.merchant_category
 AND s.merchant_name = a.merchant_name
JOIN ({_date_ranges_sql("ingested")}) r ON s.transaction_month IS NOT DISTINCT FROM r.transaction_month
"""

_SALE_JOIN_CONDITION = " AND ".join(
    f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in TRANSACTION_KEY
)

SALES_BEFORE_AFTER_RELABELLING_SQL = f"""
WITH changed AS (SELECT * EXCLUDE (old_merchant_name, old_affiliation_type) FROM ({RELABELLED_TRANSACTIONS_SQL})),
relabelled AS (FROM changed UNION ALL BY NAME SELECT a.* FROM txn_ledger a ANTI JOIN changed b ON {_SALE_JOIN_CONDITION})
SELECT 1 AS refresh_no, * EXCLUDE (_ingest_dt) FROM ({MERCHANT_SALES_SQL})
UNION ALL
SELECT 2, * EXCLUDE (_ingest_dt) FROM ({_sales_mart_sql(_merchant_facts_sql("relabelled", "2025-06-30", "2025-08-01"), _MERCHANT_GRAIN)})
"""

WITHDRAWN_SALES_SQL = f"""
WITH with_load AS ({MERGED_LEDGER_SQL}),
other_loads AS (FROM einvoices WHERE CAST(_ingest_dt AT TIME ZONE 'UTC' AS DATE) <> DATE '2025-07-14'),
without_load AS (WITH einvoices AS (FROM other_loads) {MERGED_LEDGER_SQL})
SELECT a.gid, a.transaction_id, a.transaction_date, if(b.gid IS NULL, 'removed', 'restored') AS outcome,
       a.transaction_amount AS withdrawn_amount, b.* EXCLUDE (gid, transaction_id, transaction_date)
FROM (FROM with_load EXCEPT FROM without_load) a LEFT JOIN without_load b ON {_SALE_JOIN_CONDITION}
"""


def _table_totals_sql(transactions: str, streamed_sales: str) -> str:
    return f"""
    SELECT mart, transaction_month, row_count, CAST(control_total AS DECIMAL(38, 2)) AS control_total
    FROM ({_control_totals_sql(transactions, "2025-12-31", "2026-01-06")})
    UNION ALL SELECT 'transactions', {MONTH_SQL}, count(*), sum(transaction_amount) FROM {transactions} GROUP BY 2
    UNION ALL SELECT 'stream_member_month_value', transaction_month, count(*), sum(monetary) FROM (
        SELECT gid, {MONTH_SQL} AS transaction_month, CAST(trunc(sum(transaction_amount)) AS BIGINT) AS monetary
        FROM {streamed_sales} GROUP BY ALL
    ) GROUP BY 2
    """


ERASURE_TOTALS_SQL = f"""
WITH due AS (SELECT gid FROM erasure_requests WHERE requested_at <= TIMESTAMPTZ '2026-01-06 00:00:00+00'),
merged AS MATERIALIZED ({MERGED_LEDGER_SQL}), merged_rest AS MATERIALIZED (FROM merged ANTI JOIN due USING (gid)),
streamed AS MATERIALIZED ({latest_sales_sql(VALID_SALES_SQL)}), streamed_rest AS (FROM streamed ANTI JOIN due USING (gid))
SELECT a.mart AS table_name, a.transaction_month, a.row_count AS rows_before, coalesce(b.row_count, 0) AS rows_after,
       b.control_total
FROM ({_table_totals_sql("merged", "streamed")}) a
LEFT JOIN ({_table_totals_sql("merged_rest", "streamed_rest")}) b
  ON a.mart = b.mart AND a.transaction_month IS NOT DISTINCT FROM b.transaction_month
"""
