"""DuckDB reference queries that the tests use to validate the exact and approximate reports."""

from tillwise.operators.sql import CLOSED_LEDGER_SQL, DATED_LEDGER_SQL, FEED_ROWS_SQL
from tillwise.plans.sql import MERCHANT_FACTS_SQL


def _segmented_members_sql(as_of: str) -> str:
    return f"""
    SELECT *, CASE WHEN least(recency_score, frequency_score, monetary_score) >= 4 THEN 'best'
                   WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'loyal'
                   WHEN recency_score >= 3 THEN 'occasional'
                   WHEN frequency_score >= 3 OR monetary_score >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment
    FROM (
        SELECT *,
            CAST(1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
            CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS frequency_score,
            CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS monetary_score
        FROM (
            SELECT gid, CAST(DATE '{as_of}' - max(transaction_date) AS INT) AS recency,
                   count(transaction_id) AS frequency, CAST(trunc(sum(transaction_amount)) AS BIGINT) AS monetary,
                   sum(transaction_amount) AS spent,
                   sum(if(affiliation_type = '集團內', transaction_amount, 0)) AS spent_in_group
            FROM txn_ledger WHERE transaction_date <= DATE '{as_of}' GROUP BY gid
        )
    )
    """


SEGMENTED_MEMBERS_SQL = _segmented_members_sql("2025-06-30")

MEMBER_SCORES_SQL = (
    f"SELECT * EXCLUDE (spent, spent_in_group, segment) FROM ({SEGMENTED_MEMBERS_SQL})"
)

SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS member_count, count(*) / sum(count(*)) OVER () AS member_share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, sum(spent) AS total_amount,
       sum(spent_in_group) AS in_group_amount
FROM ({SEGMENTED_MEMBERS_SQL}) GROUP BY segment
"""

SEGMENT_MIGRATION_SQL = f"""
SELECT *, member_count / sum(member_count) OVER (PARTITION BY from_segment) AS from_share
FROM (
    SELECT coalesce(earlier.segment, 'absent') AS from_segment, later.segment AS to_segment,
           count(*) AS member_count
    FROM ({SEGMENTED_MEMBERS_SQL}) later LEFT JOIN ({_segmented_members_sql("2024-12-31")}) earlier USING (gid)
    GROUP BY ALL
)
"""


def _month_series_sql(start_month: str) -> str:
    return f"CAST(unnest(generate_series({start_month}, DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE)"


ROLLING_VALUE_SQL = f"""
WITH purchases AS ({CLOSED_LEDGER_SQL}),
snapshots AS (
    SELECT gid, {_month_series_sql("min(transaction_month)")} AS snapshot_month FROM purchases GROUP BY gid
)
SELECT gid, snapshot_month, CAST(last_day(snapshot_month) - max(transaction_date) AS INT) AS recency,
       count(transaction_id) FILTER (transaction_month >= snapshot_month - INTERVAL 2 MONTH) AS frequency_3m,
       sum(if(transaction_month >= snapshot_month - INTERVAL 2 MONTH, transaction_amount, 0)) AS amount_3m
FROM snapshots JOIN purchases USING (gid) WHERE transaction_month <= snapshot_month
GROUP BY gid, snapshot_month
"""

WALLET_SHARE_SQL = """
WITH wallets AS (
    SELECT gid, merchant_category, sum(transaction_amount) AS total_amount,
           sum(if(affiliation_type = '集團內', transaction_amount, 0)) AS in_group_amount
    FROM txn_ledger GROUP BY ALL
), rivals AS (
    SELECT gid, merchant_category, merchant_name AS top_rival, sum(transaction_amount) AS rival_amount
    FROM txn_ledger WHERE affiliation_type <> '集團內' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY gid, merchant_category ORDER BY rival_amount DESC, top_rival) = 1
)
SELECT wallets.*, in_group_amount / nullif(total_amount, 0) AS in_group_share, top_rival, rival_amount
FROM wallets LEFT JOIN rivals USING (gid, merchant_category)
"""

WIN_BACK_AUDIENCE_SQL = f"""
WITH purchases AS ({CLOSED_LEDGER_SQL} AND merchant_category <> '其他'),
regulars AS (
    SELECT gid, merchant_category, count(DISTINCT transaction_date) AS in_group_days,
           max(transaction_date) AS last_in_group_date, sum(transaction_amount) AS in_group_amount
    FROM purchases WHERE affiliation_type = '集團內' GROUP BY ALL
), rivals AS (
    SELECT gid, merchant_category, merchant_name, sum(transaction_amount) AS amount
    FROM purchases WHERE affiliation_type <> '集團內' AND transaction_date >= DATE '2025-04-01' GROUP BY ALL
)
SELECT regulars.*, sum(amount) AS recent_outside_amount,
       first(merchant_name ORDER BY amount DESC, merchant_name) AS top_rival
FROM regulars JOIN rivals USING (gid, merchant_category)
WHERE in_group_days >= 3 AND last_in_group_date < DATE '2025-04-01' GROUP BY ALL
"""

PURCHASE_GAPS_SQL = f"""
WITH gaps AS (
    SELECT *, CAST(transaction_date - lag(transaction_date)
                   OVER (PARTITION BY gid, merchant_category ORDER BY transaction_date) AS INT) AS gap
    FROM (SELECT DISTINCT gid, merchant_category, transaction_date FROM ({CLOSED_LEDGER_SQL}))
)
SELECT gid, merchant_category, count(*) AS purchase_days, avg(gap) AS avg_gap,
       quantile_disc(gap, 0.5) AS median_gap, max(gap) AS max_gap,
       CAST(DATE '2025-06-30' - max(transaction_date) AS INT) AS recency, recency > 2 * median_gap AS overdue
FROM gaps GROUP BY gid, merchant_category
"""

COHORT_RETENTION_SQL = f"""
WITH purchases AS (
    SELECT *, min(transaction_month) OVER (PARTITION BY gid) AS cohort_month FROM ({CLOSED_LEDGER_SQL})
), grid AS (
    SELECT cohort_month, count(DISTINCT gid) AS cohort_size, {_month_series_sql("cohort_month")} AS transaction_month
    FROM purchases GROUP BY cohort_month
), cells AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, transaction_month) AS INT) AS month_offset,
           cohort_size, count(DISTINCT gid) AS active_members, active_members / cohort_size AS retention,
           coalesce(sum(transaction_amount), 0) AS total_amount
    FROM grid LEFT JOIN purchases USING (cohort_month, transaction_month) GROUP BY 1, 2, 3
)
SELECT *, sum(total_amount) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
              AS cumulative_per_member
FROM cells
"""

MEMBER_LIFECYCLE_SQL = f"""
WITH members AS (
    SELECT merchant_name, gid, list(DISTINCT transaction_month) AS months, min(transaction_month) AS joined
    FROM ({CLOSED_LEDGER_SQL}) GROUP BY ALL
), states AS (
    SELECT *, list_contains(months, transaction_month) AS is_active,
           list_contains(months, CAST(transaction_month - INTERVAL 1 MONTH AS DATE)) AS was_active
    FROM members JOIN (
        SELECT merchant_name, {_month_series_sql("min(joined)")} AS transaction_month FROM members GROUP BY 1
    ) USING (merchant_name)
)
SELECT merchant_name, transaction_month, count(*) FILTER (is_active) AS active_members,
       count(*) FILTER (joined = transaction_month) AS new_members,
       count(*) FILTER (is_active AND was_active) AS retained_members,
       active_members - new_members - retained_members AS returning_members,
       count(*) FILTER (was_active AND NOT is_active) AS lost_members
FROM states GROUP BY 1, 2
"""

ROLLING_ACTIVE_MEMBERS_SQL = f"""
WITH purchases AS ({CLOSED_LEDGER_SQL}),
calendar AS (
    SELECT affiliation_type,
           CAST(unnest(generate_series(min(transaction_date), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE)
               AS activity_date
    FROM purchases GROUP BY 1
)
SELECT c.affiliation_type, activity_date,
       count(DISTINCT gid) FILTER (transaction_date = activity_date) AS members_1d,
       count(DISTINCT gid) FILTER (transaction_date > activity_date - 7) AS members_7d,
       count(DISTINCT gid) AS members_30d
FROM calendar c LEFT JOIN purchases p ON c.affiliation_type = p.affiliation_type
 AND transaction_date BETWEEN activity_date - 29 AND activity_date
GROUP BY 1, 2
"""

SALES_ROLLUP_SQL = f"""
SELECT CASE grouping(transaction_month, affiliation_type, merchant_category, merchant_name)
           WHEN 15 THEN 'total' WHEN 7 THEN 'month' WHEN 3 THEN 'month_affiliation' WHEN 5 THEN 'month_category'
           WHEN 4 THEN 'month_category_merchant' ELSE 'category_merchant' END AS grain,
       transaction_month, affiliation_type, merchant_category, merchant_name,
       count(DISTINCT gid) AS unique_member_count, CAST(sum(frequency) AS BIGINT) AS total_transaction_count,
       CAST(sum(monetary) AS BIGINT) AS total_transaction_amount,
       total_transaction_amount // nullif(total_transaction_count, 0) AS avg_transaction_amount,
       total_transaction_amount // unique_member_count AS avg_member_amount
FROM ({MERCHANT_FACTS_SQL})
GROUP BY GROUPING SETS (
    (), (transaction_month), (transaction_month, affiliation_type), (transaction_month, merchant_category),
    (transaction_month, merchant_category, merchant_name), (merchant_category, merchant_name))
HAVING count(*) > 0
"""

SALES_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT merchant_name, transaction_month, sum(transaction_amount) AS total_amount
    FROM ({DATED_LEDGER_SQL}) GROUP BY ALL
)
SELECT t.*, m.total_amount AS previous_month_amount, y.total_amount AS previous_year_amount,
       (t.total_amount - m.total_amount) / nullif(m.total_amount, 0) AS month_growth,
       (t.total_amount - y.total_amount) / nullif(y.total_amount, 0) AS year_growth,
       sum(t.total_amount) OVER (PARTITION BY t.merchant_name, year(t.transaction_month)
                                 ORDER BY t.transaction_month) AS year_to_date_amount
FROM monthly t
LEFT JOIN monthly m ON m.merchant_name = t.merchant_name
 AND m.transaction_month = t.transaction_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.merchant_name = t.merchant_name
 AND y.transaction_month = t.transaction_month - INTERVAL 12 MONTH
"""

CATEGORY_MARKET_SHARE_SQL = f"""
WITH merchants AS (
    SELECT transaction_month, merchant_category, merchant_name, sum(transaction_amount) AS total_amount,
           count(DISTINCT gid) AS member_count
    FROM ({DATED_LEDGER_SQL}) GROUP BY ALL
), categories AS (
    SELECT transaction_month, merchant_category, sum(transaction_amount) AS amount,
           count(DISTINCT gid) AS members
    FROM ({DATED_LEDGER_SQL}) GROUP BY ALL
)
SELECT merchants.*, total_amount / nullif(amount, 0) AS amount_share, member_count / members AS member_share,
       CAST(rank() OVER (PARTITION BY transaction_month, merchant_category ORDER BY total_amount DESC) AS INT)
           AS amount_rank
FROM merchants JOIN categories USING (transaction_month, merchant_category)
"""

TOP_MEMBERS_SQL = f"""
SELECT transaction_month, merchant_name,
       CAST(row_number() OVER (merchant ORDER BY total_amount DESC, gid) AS INT) AS member_rank,
       gid, total_amount, frequency, total_amount / nullif(sum(total_amount) OVER merchant, 0) AS amount_share
FROM (
    SELECT transaction_month, merchant_name, gid, sum(transaction_amount) AS total_amount,
           count(transaction_id) AS frequency
    FROM ({DATED_LEDGER_SQL}) GROUP BY ALL
)
WINDOW merchant AS (PARTITION BY transaction_month, merchant_name)
QUALIFY member_rank <= 10
"""

SPEND_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT transaction_month, affiliation_type, sum(transaction_amount) AS x,
           row_number() OVER (side ORDER BY sum(transaction_amount)) AS i, count(*) OVER side AS n
    FROM ({DATED_LEDGER_SQL}) GROUP BY transaction_month, affiliation_type, gid
    WINDOW side AS (PARTITION BY transaction_month, affiliation_type)
)
SELECT transaction_month, affiliation_type, count(*) AS member_count, sum(x) AS total_amount,
       sum(x) FILTER (i > n - (n + 99) // 100) / nullif(sum(x), 0) AS top_1_share,
       sum(x) FILTER (i > n - (n + 4) // 5) / nullif(sum(x), 0) AS top_20_share,
       sum((2 * i - n - 1) * x) / nullif(count(*) * sum(x), 0) AS gini
FROM ranked GROUP BY 1, 2
"""

_VISITS_SQL = f"""
SELECT DISTINCT transaction_month, gid, merchant_name FROM ({DATED_LEDGER_SQL}) WHERE merchant_name <> '其他'
"""

MERCHANT_OVERLAP_SQL = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_month, merchant_name) AS members,
           count(DISTINCT gid) OVER (PARTITION BY transaction_month) AS n
    FROM ({_VISITS_SQL})
)
SELECT transaction_month, a.merchant_name AS merchant_a, b.merchant_name AS merchant_b,
       a.members AS members_a, b.members AS members_b, count(*) AS shared_members,
       count(*) / (a.members + b.members - count(*)) AS jaccard,
       count(*) * max(a.n) / (a.members * b.members) AS lift
FROM visits a JOIN visits b USING (transaction_month, gid)
WHERE a.merchant_name < b.merchant_name GROUP BY 1, 2, 3, 4, 5
"""

FREQUENT_MERCHANT_SETS_SQL = f"""
WITH RECURSIVE visits AS ({_VISITS_SQL}),
baskets AS (SELECT count(DISTINCT (gid, transaction_month)) AS n FROM visits),
held AS (
    SELECT DISTINCT transaction_month, gid, []::VARCHAR[] AS merchants FROM visits
    UNION ALL
    SELECT transaction_month, gid, list_append(merchants, merchant_name)
    FROM held JOIN visits USING (transaction_month, gid)
    WHERE len(merchants) = 0 OR merchant_name > merchants[-1]
    QUALIFY count(*) OVER (PARTITION BY merchants, merchant_name)
         >= (SELECT greatest((n + 99) // 100, 5) FROM baskets)
)
SELECT merchants, CAST(len(merchants) AS INT) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) AS basket_share
FROM held WHERE len(merchants) > 0 GROUP BY merchants
"""

MERCHANT_SWITCHING_SQL = f"""
WITH main AS (
    SELECT gid, merchant_category, transaction_month, merchant_name, sum(transaction_amount) AS amount
    FROM ({DATED_LEDGER_SQL}) GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY gid, merchant_category, transaction_month
                               ORDER BY amount DESC, merchant_name) = 1
)
SELECT later.transaction_month, merchant_category, earlier.merchant_name AS from_merchant,
       later.merchant_name AS to_merchant, count(*) AS member_count, sum(later.amount) AS total_amount
FROM main earlier JOIN main later USING (gid, merchant_category)
WHERE later.transaction_month = earlier.transaction_month + INTERVAL 1 MONTH GROUP BY ALL
"""

EXACT_MEMBER_REACH_SQL = f"""
SELECT period_kind, CAST(date_trunc(period_kind, transaction_date) AS DATE) AS period_start, merchant_name,
       count(*) AS row_count, count(DISTINCT gid) AS members
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM ({DATED_LEDGER_SQL}))
GROUP BY period_kind, period_start, ROLLUP (merchant_name)
"""

SORTED_SPENDS_SQL = f"""
SELECT transaction_month, merchant_category, list(spend ORDER BY spend) AS spends
FROM (SELECT transaction_month, merchant_category, gid, sum(transaction_amount) AS spend
      FROM ({DATED_LEDGER_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

MEMBER_ROWS_PER_LOAD_SQL = f"""
SELECT source_feed, _ingest_dt, gid,
       CAST(sum(count(*)) OVER (PARTITION BY source_feed, _ingest_dt) AS BIGINT) AS load_rows, count(*) AS member_rows
FROM ({FEED_ROWS_SQL}) WHERE gid IS NOT NULL GROUP BY 1, 2, 3
"""

AUDIENCES_SQL = "SELECT merchant_name, list(DISTINCT gid) FROM txn_ledger WHERE merchant_name <> '其他' GROUP BY 1"
