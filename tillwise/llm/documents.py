"""Helpers for reading corpus tables and for chunking, selecting and clustering their rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from tillwise.operators.graphs import connected_components
from tillwise.operators.joins import Lookup, join_group_columns
from tillwise.operators.ranks import add_running_totals
from tillwise.sources.scratch import checkpointed

# Maximum number of fully duplicated rows (including the id) per chunk.
REPEATS_PER_CHUNK = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its result is stored, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def assign_chunks(
    df: DataFrame, chunk_size: int = REPEATS_PER_CHUNK, order: Sequence[str] = ()
) -> DataFrame:
    """Split each ``key``'s rows, sorted by ``order``, into chunks of at most ``chunk_size``.

    The zero-based chunk index is added as ``portion``. Only keys with more than ``chunk_size`` rows are ranked.
    Ties are broken by input partition id, so even identical rows are distributed across tasks and the
    assignment is deterministic on task retry.
    """
    skewed_keys = Lookup.of(
        df.groupBy("key").count().filter(col("count") > chunk_size).select("key"),
        ["key"],
    )
    first_chunk = lit(0).cast("bigint").alias("portion")
    if not skewed_keys.count:
        return df.select("*", first_chunk)
    skewed_df = skewed_keys.join_to(df, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    ranked_df = add_running_totals(skewed_df, ["key"], [*order, "origin"], place=lit(1))
    unskewed_df = skewed_keys.join_to(df, "left_anti").select(*df.columns, first_chunk)
    return unskewed_df.union(
        ranked_df.select(*df.columns, expr(f"place div {chunk_size}"))
    )


def select_rows_by_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``documents`` for each occurrence of its ``key`` in ``keys_df``.

    Rows are first deduplicated by key, deterministically and before the shuffle.
    """
    # Matching the key types exactly lets the join reuse the window's partitioning, so texts are shuffled only once.
    key = key.cast(keys_df.schema["key"].dataType.simpleString())
    keyed_df = documents.select(key.alias("key"), struct("*").alias("row"))
    tie_breaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    key_counts = keys_df.groupBy("key").agg(count("*").alias("times"))
    replicated_df = deduplicated_df.join(key_counts.hint("merge"), "key").select(
        "row", explode(sequence(lit(1), "times"))
    )
    return replicated_df.select("row.*")


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``doc_id`` in each row's connected component.

    Rows are connected if their ``node_col`` values are equal or linked by ``edges``, which has ``source`` and
    ``target`` columns. ``df`` is read twice, so it should be materialized.
    """
    nodes = df.groupBy(node_col).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders")
    )
    components = connected_components(edges).toDF(node_col, "component").hint("merge")
    labelled_nodes = checkpointed(
        nodes.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias(output_col), count("*").alias("members")
    )
    node_lookup = join_group_columns(
        labelled_nodes, component_stats, "component"
    ).select(node_col, output_col, col("holders").alias("members"))
    return join_group_columns(df, node_lookup, node_col).select(*df.columns, output_col)
