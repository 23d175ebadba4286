"""Graph analysis of sales: link member ids into households and rank shops by member transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, lag, lit

from tillwise.functions.dates import is_dated
from tillwise.functions.keys import prepend_key_hash
from tillwise.functions.numbers import leader
from tillwise.operators.feeds import is_receipt, read_sales
from tillwise.operators.graphs import connected_components, page_rank
from tillwise.operators.joins import join_lookup
from tillwise.operators.quality import filter_valid_rows
from tillwise.plans.transactions import read_ledger
from tillwise.sources.readers import Sources
from tillwise.sources.scratch import checkpointed


def build_id_edges(sales: DataFrame) -> DataFrame:
    """Build edges between member ids on receipts and invoices with the same transaction id, date and amount.

    If a sale appears in both feeds, all its member ids are connected. Linking each to the minimum id
    avoids pairing every receipt with every invoice.
    """
    sale_keys = ["transaction_id", "transaction_date", "transaction_amount"]
    keyed_sales = sales.filter(isnotnull("transaction_id") & is_dated())
    shared_sales = (
        keyed_sales.groupBy(*sale_keys)
        .agg(
            F.min("gid").alias("target"),
            (
                bool_or(is_receipt())
                & bool_or(~is_receipt())
                & (F.min("gid") < F.max("gid"))
            ).alias("links"),
        )
        .filter("links")
    )
    return join_lookup(
        keyed_sales.select(*sale_keys, "gid"), shared_sales, sale_keys, "inner"
    ).selectExpr("gid AS source", "target")


def assign_households(sales: DataFrame) -> DataFrame:
    """Return each member id on a valid sale with the minimum id and size of its household (connected component)."""
    valid_sales = filter_valid_rows(sales)
    components = connected_components(build_id_edges(valid_sales)).withColumnRenamed(
        "node", "gid"
    )
    households = components.groupBy("component").agg(
        F.min("gid").alias("least"), count("*").alias("ids")
    )
    return (
        valid_sales.select("gid")
        .distinct()
        .join(join_lookup(components, households, ["component"]), "gid", "left")
        .select(
            "gid",
            coalesce("least", "gid").alias("household_id"),
            coalesce("ids", lit(1)).alias("household_size"),
        )
    )


def build_shop_transitions(visits: DataFrame) -> DataFrame:
    """Build weighted edges between a member's top shops by spend on successive shopping days, without self-loops.

    With one top shop per member and day, the number of days bounds each window partition, even for the house card.
    """
    member_day_keys = ["gid", "transaction_date"]
    daily_top_shops = (
        visits.groupBy(*member_day_keys, "place_name")
        .agg(F.sum("transaction_amount").alias("amount"))
        .groupBy(*prepend_key_hash(member_day_keys))
        .agg(leader("place_name", "amount").alias("target"))
    )
    return (
        daily_top_shops.withColumn(
            "source",
            lag("target").over(Window.partitionBy("gid").orderBy("transaction_date")),
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_place_flow_rank(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each shop's weighted in-degree and PageRank over :func:`build_shop_transitions`."""
    visits = transactions.filter(is_dated() & isnotnull("place_name"))
    shops = visits.select(col("place_name").alias("node"))
    transitions = checkpointed(build_shop_transitions(visits))
    inflows = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    return (
        page_rank(shops, transitions, iterations)
        .join(inflows, "node", "left")
        .selectExpr(
            "node AS place_name", "coalesce(inflow, 0) AS inflow", "rank AS flow_rank"
        )
    )


def run_member_id_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group member ids that appear on the same sales into households."""
    return assign_households(read_sales(spark, Sources.under(data_dir)))


def run_place_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank shops by PageRank over members' transitions between successive shopping days."""
    return compute_place_flow_rank(read_ledger(spark, data_dir), iterations)
