"""Rule list audits: validate uploaded drafts and measure how the rules classify invoices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    col,
    count_distinct,
    desc,
    explode,
    explode_outer,
    first,
    isnotnull,
    isnull,
    lower,
    row_number,
    size,
    struct,
    when,
)

from tillwise.functions.numbers import count_total, leader, money_total
from tillwise.labels import IN_GROUP, OTHER
from tillwise.operators.feeds import TRANSACTION_KEY, invoice_rows
from tillwise.operators.quality import filter_valid_rows
from tillwise.operators.rules import (
    LABEL_COLUMNS,
    MERCHANT_COLUMNS,
    RULE_FIELDS,
    RuleList,
    deduplicate_rules,
    has_invalid_pattern,
    build_merchant_lookup,
    missing_fields,
)
from tillwise.operators.versions import greatest_per_key
from tillwise.plans.transactions import read_ledger
from tillwise.sources.readers import Sources
from tillwise.sources.store import TableStore

log = logging.getLogger(__name__)


def refused_drafts(drafts: DataFrame) -> DataFrame:
    """Return one row per rejected draft and ``missing_field``, with the first rule that lacks the field."""
    missing = drafts.select(
        "draft_no", "rule_order", explode(missing_fields()).alias("missing_field")
    )
    return missing.groupBy("draft_no", "missing_field").agg(
        F.min("rule_order").alias("first_rule_order")
    )


def get_accepted_rule_lists(drafts: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the deduplicated rules of each draft not in ``rejected``, numbered from 1."""
    rules = deduplicate_rules(
        drafts.join(rejected, "draft_no", "left_anti"), ["draft_no"]
    )
    position = row_number().over(Window.partitionBy("draft_no").orderBy("rule_order"))
    return rules.select("draft_no", position.alias("rule_position"), *RULE_FIELDS)


def find_rule_violations(drafts: DataFrame) -> DataFrame:
    """Return one row per rule and ``problem`` found. Null names and patterns do not count as duplicates."""
    name = col("merchant_name")
    pattern = col("place_pattern")
    labels = struct(*LABEL_COLUMNS)
    pattern_window, lowercase_name_window, name_window = (
        Window.partitionBy("draft_no", key).orderBy("rule_order")
        for key in (pattern, lower(name), name)
    )
    checks = {
        "missing_field": size(missing_fields()) > 0,
        "empty_field": array_contains(array(*RULE_FIELDS), ""),
        "bad_pattern": has_invalid_pattern(),
        "repeated_pattern": pattern.isNotNull()
        & (row_number().over(pattern_window) > 1),
        "repeated_name": name.isNotNull()
        & (row_number().over(lowercase_name_window) > 1),
        "label_conflict": name.isNotNull()
        & ~labels.eqNullSafe(first(labels).over(name_window)),
        "reserved_name": name == OTHER,
    }
    flagged = drafts.repartition("draft_no").withColumns(checks)
    return (
        flagged.unpivot(["draft_no", "rule_order"], list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )


def compute_rule_coverage(invoices: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count each rule's matching and first-match invoices, and find the rule that shadows it most often."""
    rules = RuleList.load(rule_table)
    match_exprs = (
        when(is_match, order)
        for order, is_match in zip(rules.orders, rules.matches(), strict=True)
    )
    matching_rules = array_compact(array(*match_exprs).cast("array<bigint>"))
    # A plain explode would add a filter that Spark pushes down, running the patterns per row, not per distinct name.
    exploded_rule_order = explode_outer("matching").alias("rule_order")
    match_counts = (
        invoices.groupBy("place_name")
        .agg(F.count("*").alias("rows"))
        .groupBy(matching_rules.alias("matching"))
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("places"))
        .select(
            exploded_rule_order, array_min("matching").alias("winner"), "rows", "places"
        )
        .groupBy("rule_order", "winner")
        .agg(F.sum("rows").alias("rows"), F.sum("places").alias("places"))
    )
    is_first_match = col("winner") == col("rule_order")
    matched_rows = count_total("rows")
    won_rows = count_total("rows", is_first_match)
    return (
        deduplicate_rules(rule_table)
        .join(match_counts, "rule_order", "left")
        .groupBy("rule_order", "place_pattern")
        .agg(
            matched_rows.alias("matched_rows"),
            won_rows.alias("won_rows"),
            count_total("places", is_first_match).alias("won_places"),
            when(matched_rows == 0, "dead")
            .when(won_rows == 0, "shadowed")
            .otherwise("live")
            .alias("rule_status"),
            leader("winner", "rows", ~is_first_match).alias("lost_to"),
        )
    )


def get_latest_invoices(invoices: DataFrame) -> DataFrame:
    """Return the latest valid version of each invoice, in the common feed schema."""
    order_columns = ["_ingest_dt", "transaction_amount", "place_name"]
    return greatest_per_key(
        filter_valid_rows(invoice_rows(invoices)), TRANSACTION_KEY, order_columns
    )


def find_top_unmatched_places(
    invoices: DataFrame, rules: RuleList, count: int = 100
) -> DataFrame:
    """Return the top ``count`` seller names that match no pattern, ranked by total spend."""
    latest_invoices, match_position = rules.first_match(get_latest_invoices(invoices))
    unmatched_places = (
        latest_invoices.filter(isnotnull("place_name") & (match_position == 0))
        .groupBy("place_name")
        .agg(
            money_total().alias("total_amount"),
            F.count("*").alias("invoice_count"),
            count_distinct("gid").alias("member_count"),
        )
    )
    order_columns = [desc("total_amount"), "place_name"]
    top_places = unmatched_places.orderBy(*order_columns).limit(count)
    return top_places.select(
        row_number().over(Window.orderBy(*order_columns)).alias("place_rank"), "*"
    )


def compute_rule_change_impact(
    invoices: DataFrame, old_rules: RuleList, new_rules: RuleList
) -> DataFrame:
    """Aggregate the invoices, places, members and amount affected by each merchant or label change."""
    fields = ("merchant", "affiliation", "category", "channel")
    old_columns, new_columns = (
        [f"{prefix}_{field}" for field in fields] for prefix in ("old", "new")
    )
    labelled = get_latest_invoices(invoices)
    for rules, label_columns in ((old_rules, old_columns), (new_rules, new_columns)):
        labelled = rules.label(labelled).toDF(*labelled.columns, *label_columns)
    return (
        labelled.filter(array(*old_columns) != array(*new_columns))
        .groupBy(*old_columns, *new_columns)
        .agg(
            F.count("*").alias("invoice_count"),
            count_distinct("place_name").alias("place_count"),
            count_distinct("gid").alias("member_count"),
            money_total().alias("total_amount"),
        )
    )


def detect_label_drift(transactions: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Compare each combination of stored labels with the rule list's merchant lookup.

    ``label_status`` is 'retired' if the merchant is no longer listed, 'current' if all labels match,
    'overridden' if only an in-group affiliation differs, and 'relabelled' otherwise.
    """
    stored = transactions.groupBy(*MERCHANT_COLUMNS).agg(
        F.count("*").alias("row_count"), money_total().alias("total_amount")
    )
    lookup = build_merchant_lookup(rule_table).select(
        "merchant_name", struct(*LABEL_COLUMNS).alias("listed")
    )
    same_affiliation, same_category, same_channel = (
        col(name) == col("listed")[name] for name in LABEL_COLUMNS
    )
    status = (
        when(isnull("listed"), "retired")
        .when(same_category & same_channel & same_affiliation, "current")
        .when(
            same_category & same_channel & (col("affiliation_type") == IN_GROUP),
            "overridden",
        )
        .otherwise("relabelled")
    )
    return stored.join(lookup, "merchant_name", "left").select(
        *stored.columns, status.alias("label_status")
    )


def run_rule_list_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load drafts as deduplicated rule lists and write rejections to the ``refused_drafts`` table."""
    drafts = Sources.under(data_dir).rule_drafts.read(spark)
    store = TableStore(spark, output_dir)
    rejected = store.publish("refused_drafts", refused_drafts(drafts))
    log.info("refused uploads and the fields they lack are listed in %s", store.root)
    return get_accepted_rule_lists(drafts, rejected)


def run_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors in the draft rule lists before they go live."""
    return find_rule_violations(Sources.under(data_dir).rule_drafts.read(spark))


def run_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of the active rule list, flagging dead and shadowed rules."""
    sources = Sources.under(data_dir)
    return compute_rule_coverage(
        sources.invoices.read(spark), sources.rules.read(spark)
    )


def run_unmatched_places_top(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List the top unmatched sellers by spend, as candidates for new rules."""
    sources = Sources.under(data_dir)
    return find_top_unmatched_places(
        sources.invoices.read(spark), RuleList.load(sources.rules.read(spark)), count
    )


def run_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the next rule list would change."""
    sources = Sources.under(data_dir)
    old_rules, new_rules = (
        RuleList.load(source.read(spark))
        for source in (sources.rules, sources.next_rules)
    )
    return compute_rule_change_impact(
        sources.invoices.read(spark), old_rules, new_rules
    )


def run_ledger_label_drift(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Measure label drift between the ledger and the active rule list.

    ``ledger`` overrides the data folder as the transaction source: a warehouse folder, or ``table:NAME``.
    """
    return detect_label_drift(
        read_ledger(spark, ledger or data_dir),
        Sources.under(data_dir).rules.read(spark),
    )
