"""Member similarity models: lookalike audiences, clustering and merchant recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    row_number,
    stddev_pop,
    struct,
)

from tillwise.functions.dates import is_on_or_before
from tillwise.models.quarters import BACKTEST_CUTOFF, in_quarter
from tillwise.operators.baskets import (
    filter_named_merchants,
    build_baskets,
    count_co_occurrences,
)
from tillwise.operators.joins import Lookup, join_lookup
from tillwise.operators.neighbours import (
    BLOCK_SIZE,
    NUM_ORDERINGS,
    find_nearest_neighbours,
)
from tillwise.operators.ranks import add_running_totals
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger
from tillwise.reports.segments import compute_member_values
from tillwise.sources.scratch import checkpointed

_POPULARITY_WEIGHT = 0.01


def find_lookalike_members(
    transactions: DataFrame,
    count: int = 5,
    orderings: int = NUM_ORDERINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each member's ``count`` nearest neighbours by cosine similarity of spend per merchant."""
    spend = (
        transactions.groupBy("gid", "merchant_name")
        .agg(F.sum("transaction_amount").alias("amount"))
        .selectExpr(
            "gid AS id",
            "xxhash64(merchant_name) AS feature",
            "double(amount) AS weight",
        )
    )
    neighbours = find_nearest_neighbours(spend, count, orderings, block_size)
    return neighbours.toDF("gid", "neighbour_rank", "neighbour_gid", "similarity")


def cluster_members(metrics: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``cluster_id`` from k-means on standardised recency, log frequency and log spend."""
    metrics = checkpointed(metrics)
    features = [
        F.col("recency").cast("double"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]
    stats = metrics.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    )
    scaled = [
        (col - mean) / std
        for col, (mean, std, has_variance) in zip(features, stats.first())
        if has_variance
    ]
    if not scaled:
        return metrics.withColumn("cluster_id", lit(0))
    training_data = metrics.select(array_to_vector(array(*scaled)).alias("features"))
    centroids = (
        KMeans(k=clusters, seed=seed, tol=0.01, maxIter=60)
        .fit(training_data)
        .clusterCenters()
    )
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled, centroid.tolist()))
            for centroid in centroids
        )
    )
    cluster_id = array_position(distances, array_min(distances)) - 1
    return metrics.withColumn("cluster_id", cluster_id.cast("int"))


def recommend_merchants(
    transactions: DataFrame, cutoff: date, count: int = 3, companions: int = 30
) -> DataFrame:
    """Recommend the top ``count`` active merchants that each member has not bought from.

    Uses item-based collaborative filtering. Each merchant in a member's history scores its ``companions`` nearest
    neighbours by the fraction of its members who also use them. The most popular merchants get a smaller fallback
    score, so no member runs out of recommendations. Training uses only purchases up to ``cutoff``;
    ``bought_later`` indicates whether the member bought from the merchant in the following quarter.
    """
    usage = checkpointed(
        filter_named_merchants(transactions)
        .filter(is_on_or_before(cutoff) | in_quarter(cutoff, 1))
        .groupBy("gid", "merchant_name")
        .agg(
            bool_or(is_on_or_before(cutoff)).alias("used"),
            bool_or(in_quarter(cutoff, 0)).alias("used_lately"),
        )
    )
    history = usage.filter("used")
    popularity = checkpointed(
        history.groupBy("merchant_name").agg(
            F.count("*").alias("members"), bool_or("used_lately").alias("is_offer")
        )
    )
    related = join_lookup(
        history,
        _find_related_merchants(history, popularity, companions),
        ["merchant_name"],
        "inner",
    )
    scores = related.select("gid", inline("companions")).unionByName(
        _score_popular_offers(history, popularity, count)
    )
    candidates = (
        scores.unionByName(usage.drop("used_lately"), allowMissingColumns=True)
        .groupBy("gid", "merchant_name")
        .agg(
            F.sum(F.col("vote").cast("decimal(18,15)")).cast("double").alias("score"),
            bool_or("used").alias("used"),
        )
        .filter("score IS NOT NULL AND used IS NOT TRUE")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("gid").orderBy(desc("score"), "merchant_name"))
        .alias("offer_rank")
    )
    ranked = candidates.select(
        "gid", rank, "merchant_name", "score", isnotnull("used").alias("bought_later")
    )
    return ranked.filter(F.col("offer_rank") <= count)


def _find_related_merchants(
    history: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Collect each merchant's top co-occurring active merchants as ``companions``, scored by member overlap."""
    symmetric_expr = "stack(2, merchant_a, merchant_b, merchant_b, merchant_a) AS (voter, merchant_name)"
    lookup = Lookup.of(popularity, ["merchant_name"])
    pairs = lookup.join_to(
        checkpointed(
            count_co_occurrences(build_baskets(history)).selectExpr(
                symmetric_expr, "shared"
            )
        )
    )
    rank = row_number().over(
        Window.partitionBy("voter").orderBy(desc("shared"), "merchant_name")
    )
    top_pairs = (
        pairs.filter("is_offer")
        .withColumn("place", rank)
        .filter(F.col("place") <= count)
    )
    enriched_pairs = lookup.join_to(
        top_pairs.selectExpr(
            "voter AS merchant_name", "merchant_name AS offer", "shared"
        )
    )
    # Smooth the denominator with a pseudocount of 2 so that merchants with few members do not give overconfident scores.
    neighbour = struct(
        F.col("offer").alias("merchant_name"),
        expr("shared / (members + 2)").alias("vote"),
    )
    return enriched_pairs.groupBy("merchant_name").agg(
        collect_list(neighbour).alias("companions")
    )


def _score_popular_offers(
    history: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Assign a small fallback score (``vote``) to enough popular merchants that ``count`` are new to each member."""
    offers = add_running_totals(
        popularity.filter("is_offer"),
        [],
        [desc("members"), "merchant_name"],
        place=lit(1),
    )
    ranks = (
        history.groupBy("gid")
        .count()
        .selectExpr("gid", f"explode(sequence(0, count + {count - 1})) AS place")
    )
    candidates = join_lookup(
        ranks, offers.select("place", "merchant_name"), ["place"], "inner"
    )
    return candidates.select(
        "gid",
        "merchant_name",
        (_POPULARITY_WEIGHT / (F.col("place") + 1)).alias("vote"),
    )


def run_lookalike_members(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    orderings: int = NUM_ORDERINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each member's lookalikes for campaign audience expansion."""
    return find_lookalike_members(
        read_ledger(spark, data_dir), count, orderings, block_size
    )


def run_member_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LEDGER_CLOSE.as_of,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster similar members as an alternative to segmenting by fixed score thresholds."""
    return cluster_members(
        compute_member_values(read_ledger(spark, data_dir), as_of), clusters, seed
    )


def run_merchant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF, count: int = 3
) -> DataFrame:
    """Recommend merchants that members have not used yet, and backtest against later purchases."""
    return recommend_merchants(read_ledger(spark, data_dir), cutoff, count)
