"""Exact deduplication by sorting normalised texts and comparing adjacent rows byte for byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    first,
    isnull,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from tillwise.llm.columns import ascii_lower, null_to_empty, row_key
from tillwise.llm.documents import select_rows_by_key, read_table
from tillwise.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

_SORT_ORDER_BY_POLICY = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_SPLITTER_BYTES = 32
_RUN_BITS = 36

DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""


def find_duplicate_groups(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for each row.

    Rows are grouped by their text after ``normalise``. Exactly one row per group is kept: the one with the
    smallest or largest id, depending on ``keep``. Null and empty texts form one group. Fully duplicated rows
    all count towards the group size but are kept at most once, and a null id is kept only if its group has no
    non-null id. Texts are compared in full regardless of length, other columns are ignored, and empty input
    returns no rows.
    """
    return _mark_kept_rows(documents, normalise, keep).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_groups`, with all their columns."""
    return select_rows_by_key(
        documents, row_key(), _mark_kept_rows(documents, normalise, keep).filter("kept")
    )


def _mark_kept_rows(
    documents: DataFrame, normalise: Callable[[Column], Column], keep: KeepPolicy
) -> DataFrame:
    sort_order = _SORT_ORDER_BY_POLICY[keep]
    sorted_runs = materialize(_build_sorted_runs(documents, normalise, sort_order))
    run_stats = sorted_runs.groupBy("run").agg(
        count("key").alias("size"),
        F.max(when(col("leads"), col("key.doc_id"))).alias("leader"),
        F.max("edge").alias("edge"),
    )
    # Merge runs at partition boundaries by their full text. Every other run is already a complete group.
    group_window = Window.partitionBy("edge", when(isnull("edge"), col("run"))).orderBy(
        sort_order("leader"), "run"
    )
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = run_stats.select(
        "run",
        first("leader").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (col("run") == first("run").over(group_window)).alias("wins"),
    )
    group_members = sorted_runs.filter("key IS NOT NULL").join(
        groups.hint("merge"), "run"
    )
    return group_members.withColumn("kept", col("leads") & col("wins"))


def _build_sorted_runs(
    documents: DataFrame,
    normalise: Callable[[Column], Column],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Range-partition the texts, sort within partitions, and label each run of equal texts.

    The partition key uses a text prefix and a hash of the full text, which keeps the boundary sample small
    regardless of text length. It ends with the row key and input partition id, so a large duplicate group
    spans several partitions and no run is larger than a partition.
    """
    content = normalise(null_to_empty("text")).cast("binary")
    keyed_df = documents.select(
        row_key().alias("key"),
        content.alias("content"),
        spark_partition_id().alias("origin"),
    )
    key_type = keyed_df.schema["key"].dataType.simpleString()
    return (
        keyed_df.withColumn("text_sha256", sha2("content", 256))
        .repartitionByRange(
            substring("content", 1, _SPLITTER_BYTES), "text_sha256", "key", "origin"
        )
        .sortWithinPartitions("content", sort_order("key.doc_id"), "key")
        .mapInArrow(
            _assign_run_ids,
            f"key {key_type}, text_sha256 string, run bigint, leads boolean, edge binary",
        )
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign run ids within a sorted partition, then emit extra rows with the full text of its two boundary runs."""
    run_id, previous_content, boundary_runs = (
        TaskContext.get().partitionId() << _RUN_BITS,
        None,
        [],
    )
    for batch in batches:
        run_ids = np.empty(len(batch), np.int64)
        is_run_start = np.zeros(len(batch), bool)
        for i, (value, digest) in enumerate(
            zip(batch["content"], batch["text_sha256"].to_pylist(), strict=True)
        ):
            content = value.as_py()
            if content != previous_content:
                run_id, previous_content, is_run_start[i] = run_id + 1, content, True
                boundary_runs.append(
                    (content[:_SPLITTER_BYTES], digest, run_id, content)
                )
                boundary_runs = [min(boundary_runs), max(boundary_runs)]
            run_ids[i] = run_id
        columns = {
            "run": run_ids,
            "leads": is_run_start,
            "edge": pa.nulls(len(batch), pa.binary()),
        }
        output_batch = pa.record_batch(
            {"key": batch["key"], "text_sha256": batch["text_sha256"], **columns}
        )
        yield output_batch
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(
            [{"run": run_id, "edge": text} for _, _, run_id, text in boundary_runs],
            output_batch.schema,
        )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate groups, ignoring ASCII case and keeping the largest id in each group."""
    return find_duplicate_groups(read_table(spark, data_dir), keep="largest")
