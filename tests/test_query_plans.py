"""Test physical plan properties that only matter at scale and cannot be verified from query results."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from tests.rows import HOUSE_CARD, append_source_files, member, sale
from tillwise.audits import rules
from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.operators import layout, marts, overrides, upserts
from tillwise.operators.feeds import read_sales
from tillwise.operators.joins import BROADCAST_SETTING, Lookup
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans import staging
from tillwise.plans.transactions import TRANSACTION_TABLE, TRANSACTIONS, read_ledger
from tillwise.reports import sales, segments
from tillwise.sources.readers import Sources


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


def test_ingest_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(staging.run_ingest_dry_run(spark, sample_dir))
    assert "EqualTo(job_id,23)" in plan and "GreaterThan(amount,0.00)" in plan
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_only_latest_details_load_is_read(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(_ingest_dt,",
        plan_of(staging.run_override_marks(spark, sample_dir)),
    )


def test_mart_prunes_columns_unused_by_its_metric(spark, sample_dir, plan_of):
    grain = marts.AFFILIATION_GRAIN
    facts_df = marts.build_member_facts(
        read_ledger(spark, sample_dir), LEDGER_CLOSE.as_of, grain
    )
    plan = plan_of(marts.summarise_metrics(facts_df, grain, ["recency"]))
    assert get_scanned_columns(plan) == {"gid", "affiliation_type", "transaction_date"}


@pytest.mark.parametrize("job", [staging.run_place_classify, rules.run_rule_coverage])
def test_patterns_are_evaluated_per_distinct_name_not_per_row(
    spark, sample_dir, plan_of, job
):
    optimized_plan, _ = plan_of(job(spark, sample_dir), "cost").split(
        "== Physical Plan =="
    )
    per_name_plan, per_row_plan = re.fullmatch(
        r"(.*Aggregate \[place_name[^\n]*)(.*)", optimized_plan, re.DOTALL
    ).groups()
    assert "Contains(" in per_name_plan and "Contains(" not in per_row_plan


def test_top_members_use_partial_window_group_limit(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(sales.run_top_members_per_merchant(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("text_bytes", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_broadcast_depends_on_measured_size(
    spark, configure, plan_of, text_bytes, join
):
    configure({BROADCAST_SETTING: 50_000})
    lookup = Lookup.of(
        spark.range(100).withColumn("text", lit("x" * text_bytes)), ["id"]
    )
    assert lookup.count == 100
    assert join in plan_of(lookup.join_to(spark.range(1000)))


@pytest.mark.parametrize(
    "arrange",
    [
        layout.by_month_and_member,
        lambda df: layout.rebalance_and_sort(
            df.withColumn(MONTH, truncate_to_month()), MONTH, "gid"
        ),
    ],
    ids=["ranges", "rebalance"],
)
def test_skewed_member_and_date_is_written_by_multiple_tasks(
    spark, store, configure, arrange
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        }
    )
    skewed_df = spark.range(80_000, numPartitions=16).selectExpr(
        f"'{HOUSE_CARD}' AS gid",
        "md5(string(id)) AS transaction_id",
        "DATE '2025-07-01' AS transaction_date",
    )
    stored_df = store.publish("hot", arrange(store.publish("source", skewed_df)), MONTH)
    assert (
        max(
            row["count"]
            for row in stored_df.groupBy(input_file_name()).count().collect()
        )
        < 80_000 / 4
    )


def test_only_invoices_passing_override_prefilter_are_shuffled(
    spark, sample_dir, no_broadcasts, plan_of
):
    override_lookup = overrides.build_sales_override_lookup(
        staging.run_override_marks(spark, sample_dir)
    )
    feeds = read_sales(spark, Sources.under(sample_dir))
    plan = plan_of(
        overrides.apply_override(
            feeds, override_lookup, lambda df: df.selectExpr("*", "'' affiliation_type")
        )
    )
    _, shuffled_sales, _ = plan.split("Exchange hashpartitioning")
    assert "pos_receipts" in plan and "pos_receipts" not in shuffled_sales
    assert (
        "einvoices" in shuffled_sales and "BroadcastHashJoin [_word" in shuffled_sales
    )


def test_upsert_range_partitions_large_month_by_member(
    spark, store, sample_dir, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(upserts, "ROWS_PER_FILE", 1000)
    null_dates = {name: lit(None).cast("date") for name in ("transaction_date", MONTH)}
    changes_df = read_ledger(spark, sample_dir).withColumns(
        {**null_dates, "_precedence": lit(0)}
    )
    with store.update() as draft:
        TRANSACTION_TABLE.upsert(draft, changes_df, {None: changes_df.count()})
    file_stats_df = (
        store.read(TRANSACTIONS)
        .groupBy(input_file_name().alias("file"))
        .agg(F.min("gid"), F.max("gid"))
    )
    ranges = sorted(file_stats_df.drop("file").collect())
    assert len(ranges) > 4 and all(
        previous[1] <= current[0] for previous, current in pairwise(ranges)
    )


def test_quintile_windows_are_partitioned_by_band(spark, sample_dir, plan_of):
    rfm_df = segments.compute_member_values(
        read_ledger(spark, sample_dir), LEDGER_CLOSE.as_of
    )
    windows = re.findall(
        r"windowspecdefinition\(([^(]*value#)",
        plan_of(segments.compute_quintile_boundaries(rfm_df)),
    )
    assert windows and all("band#" in window for window in windows)


@pytest.mark.parametrize("members", [400, 800])
def test_rollup_partition_count_scales_with_ledger_size(
    spark, tmp_path, plan_of, monkeypatch, members
):
    monkeypatch.setattr(sales, "ROLLUP_SALES_PER_TASK", 2, raising=False)
    append_source_files(
        tmp_path, ledger=[sale(member(index)) for index in range(members)]
    )
    plan = plan_of(sales.run_sales_rollup(spark, str(tmp_path)))
    assert re.search(
        rf"hashpartitioning\(gid#\d+, {members // 2}\), REPARTITION_BY_NUM", plan
    )
