"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length that counts as a duplicate. A BWT of the whole corpus would
not fit in a single task, so windows are first partitioned by content, without losing any matches:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so identical windows
   have the same anchor. A window with a unique anchor cannot be a duplicate.
2. Every other anchor is assigned a partition key, ``home``. Consecutive windows with the same key are
   extracted as a *piece*, and identical pieces are deduplicated and counted to reduce shuffle volume.
3. These partitions are packed into groups of bounded size. Each shard of a group is transformed
   independently, and merging the shards yields the intervals of suffixes that share a window.

A partition with too many distinct pieces is split recursively by longer anchors, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm import bwt
from tillwise.llm.arrays import (
    changes,
    flatten_bytes,
    lengths_to_offsets,
    enable_heap_reuse,
    find_true_runs,
)
from tillwise.llm.columns import null_to_empty, row_key
from tillwise.llm.documents import freeing_shuffles, assign_chunks, read_table
from tillwise.operators.joins import Lookup, join_group_columns
from tillwise.sources.scratch import checkpointed, materialize

# Number of windows per text section, which also caps the number of windows in a piece.
_SECTION_SIZE = 8192
# An anchor with more occurrences than this is used as its own partition key.
_RARE_THRESHOLD = 64
_SHARDS_PER_GROUP = 4
# A partition is skewed if its distinct pieces would fill more than this many groups.
_GROUPS_PER_HOME = 8
# Odd multipliers for the rolling hash and its final mixing step.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class RepeatSearch:
    """Finds the bytes covered by any substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8, and matches never cross document boundaries. All occurrences count, including the
    first and those that overlap within a text. Null, empty and short texts have no matches; a duplicate row
    matches in full. ``group_bytes`` is the approximate size of one merge and does not affect the result.
    """

    window: int = 200
    group_bytes: int = 1 << 18

    def remove(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, removed duplicate ``spans`` and remaining bytes (``kept``).

        Spans are maximal half-open byte ranges ``[start, end)``. They may split a multi-byte character.
        """
        rows = assign_chunks(
            documents.select(
                row_key().alias("key"),
                null_to_empty("text").cast("binary").alias("content"),
            )
        )
        # Salt the id with the chunk number so that heavily duplicated rows do not create a hot key.
        salted_id = struct(
            "key.doc_id", expr("key.text_hash ^ portion").alias("text_hash")
        )
        texts = rows.select(salted_id.alias("id"), "content", lit(1).alias("copies"))
        anchor_lengths = sorted(
            {-(-self.window // 5), self.window - self.window // 12, self.window}
        )
        with freeing_shuffles(documents.sparkSession):
            starts = self._repeated_starts(texts, anchor_lengths)
        duplicate_ranges = _merge_ranges(
            starts.withColumn("end", col("end") + self.window - 1), ["id"]
        )
        spans = sort_array(collect_list(struct("start", "end")))
        spans_by_id = duplicate_ranges.groupBy("id").agg(spans.alias("spans"))
        with_spans = texts.join(spans_by_id.hint("merge"), "id", "left").withColumn(
            "spans", coalesce("spans", array())
        )
        n_bytes = F.length("content").cast("bigint").alias("n_bytes")
        return with_spans.select(
            "id.doc_id",
            n_bytes,
            "spans",
            _remove_spans("content", "spans").alias("kept"),
        )

    def _repeated_starts(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the offset ranges ``[start, end)`` in which duplicate windows begin, for each text ``id``."""
        pieces = materialize(self._cut(texts, anchor_lengths[0]))
        piece_sizes = pieces.select(
            "home", "piece", F.length("content").alias("size")
        ).distinct()
        partition_sizes = checkpointed(
            piece_sizes.groupBy("home").agg(F.sum("size").alias("size"))
        )
        is_skewed = (col("size") > _GROUPS_PER_HOME * self.group_bytes) & lit(
            len(anchor_lengths) > 1
        )
        unskewed_bytes, has_skew = partition_sizes.agg(
            F.sum(when(~is_skewed, col("size"))), bool_or(is_skewed)
        ).first()
        num_groups = (unskewed_bytes or 0) // self.group_bytes + 1
        large_partitions = Lookup.of(
            partition_sizes.filter(col("size") > self.group_bytes), ["home"]
        )
        with_sizes = large_partitions.join_to(pieces).fillna(self.group_bytes, "size")
        matches = self._merge_groups(
            _deduplicate_pieces(with_sizes.filter(~is_skewed)), num_groups
        )
        if has_skew:
            skewed_pieces = checkpointed(
                _deduplicate_pieces(with_sizes.filter(is_skewed))
            )
            matches = matches.unionByName(
                self._repeated_starts(skewed_pieces, anchor_lengths[1:])
            )

        ranges = matches.groupBy(col("id").alias("piece")).agg(
            collect_list(struct("start", "end")).alias("ranges")
        )
        counts = pieces.groupBy("piece").agg(count("*").alias("members"))
        with_ranges = join_group_columns(
            pieces.select("id", "offset", "piece"),
            counts.join(ranges.hint("merge"), "piece"),
            "piece",
        )
        exploded = with_ranges.select("id", "offset", inline("ranges"))
        return exploded.selectExpr(
            "id", "offset + start AS start", "offset + end AS end"
        )

    def _cut(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Extract pieces with their partition key (``home``), ``offset``, ``content`` and digest (``piece``).

        A rare anchor is keyed by one of the sections that contain it. Adjacent anchors usually get the same
        key, so a copied passage is not fragmented.
        """
        id_type = texts.schema["id"].dataType.simpleString()
        schema = (
            f"id {id_type}, start int, windows int, is_multiple boolean, anchor bigint"
        )
        runs = materialize(
            texts.mapInArrow(
                partial(_find_anchor_runs, window=self.window, length=anchor_length),
                schema,
            )
        )
        section = expr(f"start div {_SECTION_SIZE}")
        anchors = runs.groupBy("anchor").agg(
            count("*").alias("members"),
            bool_or("is_multiple").alias("is_multiple"),
            F.min(xxhash64("id", section)).alias("place"),
        )
        partition_key = when(col("members") <= _RARE_THRESHOLD, col("place")).otherwise(
            col("anchor")
        )
        shared_anchors = anchors.filter("members > 1 OR is_multiple").select(
            "anchor", "members", partition_key.alias("home")
        )
        keyed_runs = join_group_columns(
            runs.drop("is_multiple"), shared_anchors, "anchor"
        ).select(
            "id",
            "home",
            section.alias("section"),
            "start",
            expr("start + windows AS end"),
        )
        grouped_ranges = _merge_ranges(keyed_runs, ["id", "home", "section"]).groupBy(
            "id"
        )
        ranges_by_id = grouped_ranges.agg(
            collect_list(struct("home", "start", "end")).alias("stretches")
        )
        content = expr(
            f"substring(content, stretch.start + 1, stretch.end - stretch.start + {self.window - 1})"
        )
        return (
            texts.join(ranges_by_id.hint("merge"), "id")
            .withColumn("stretch", explode("stretches"))
            .select(
                "id",
                "copies",
                "stretch.home",
                col("stretch.start").alias("offset"),
                content.alias("content"),
            )
            .withColumn("piece", unhex(sha2("content", 256)))
        )

    def _merge_groups(self, pieces: DataFrame, num_groups: int) -> DataFrame:
        """Build a BWT per shard, merge them per group, and return the ranges where duplicate windows begin.

        The shard count scales with the partition's ``size``, so large partitions do not produce larger shards.
        """
        num_shards = ceil(col("size") / self.group_bytes * _SHARDS_PER_GROUP)
        sharded = pieces.select(
            pmod(xxhash64("home"), lit(num_groups)).alias("group"),
            pmod(xxhash64("id"), num_shards).alias("shard"),
            "id",
            "content",
            "copies",
        )
        schema = "group bigint, transform binary, ids array<binary>, lengths array<bigint>, copies array<int>"
        transforms = sharded.groupBy("group", "shard").applyInArrow(
            _transform_shard, schema
        )
        window = self.window
        return transforms.groupBy("group").applyInArrow(
            lambda group: _merge_shards(group, window), "id binary, start int, end int"
        )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces, using the digest as ``id`` and capping the ``copies`` count at two."""
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    return pieces.groupBy("home", "size", col("piece").alias("id"), "content").agg(
        copies
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive windows that share an anchor.

    ``is_multiple`` flags a run that may contain a duplicate without matching another run: either its text
    has multiple copies, or its anchor occurs more than once within the run.
    """
    enable_heap_reuse()
    powers, inverses = (
        np.cumprod(np.full(_SECTION_SIZE + window, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        runs = []
        for row, text in enumerate(np.split(data, offsets[1:-1])):
            for start in range(0, len(text) - window + 1, _SECTION_SIZE):
                section = text[start : start + _SECTION_SIZE + window - 1]
                prefix_sums = np.cumulative_sum(
                    section * powers[: len(section)], include_initial=True
                )
                hashes = (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
                    : len(prefix_sums) - length
                ]
                hashes = ((hashes ^ hashes >> 32) * np.uint64(_MIXER)).view(np.int64)
                run_starts, run_lengths, is_multiple, anchors = _find_min_hash_runs(
                    hashes, window - length + 1
                )
                runs.append(
                    (
                        np.full(len(run_starts), row),
                        start + run_starts,
                        run_lengths,
                        is_multiple,
                        anchors,
                    )
                )
        if runs:
            rows, starts, run_lengths, is_multiple, anchors = map(
                np.concatenate, zip(*runs, strict=True)
            )
            is_multiple |= batch["copies"].to_numpy()[rows] > 1
            columns = [
                batch["id"].take(rows),
                starts.astype(np.int32),
                run_lengths.astype(np.int32),
                is_multiple,
            ]
            yield pa.record_batch(
                [*columns, anchors], ["id", "start", "windows", "is_multiple", "anchor"]
            )


def _find_min_hash_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Run-length encode the sliding minimum over ``width`` hashes as (starts, lengths, recurrence flags, values).

    The low bits of each hash are replaced with its position to distinguish occurrences of the same hash.
    """
    position_bits = (_SECTION_SIZE + width).bit_length()
    minima = hashes & (-1 << position_bits) | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    change_points = np.flatnonzero(changes(minima))
    run_offsets = np.append(
        np.flatnonzero(changes(minima[change_points] >> position_bits)),
        len(change_points),
    )
    bounds = np.append(change_points, len(minima))[run_offsets]
    return (
        bounds[:-1],
        bounds[1:] - bounds[:-1],
        run_offsets[1:] - run_offsets[:-1] > 1,
        minima[bounds[:-1]] >> position_bits,
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    enable_heap_reuse()
    data, offsets = flatten_bytes(pieces["content"].combine_chunks())
    shard = {
        "group": pieces["group"][:1],
        "transform": [bwt.transform(data, offsets).tobytes()],
        "ids": [pieces["id"].to_pylist()],
        "lengths": [np.diff(offsets)],
        "copies": [pieces["copies"].to_numpy()],
    }
    return pa.table(shard)


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    """Merge shard BWTs and find duplicate windows: those in a multi-row suffix interval or a duplicated piece."""
    enable_heap_reuse()
    ids, lengths, copies = (
        pc.list_flatten(shards[name]) for name in ("ids", "lengths", "copies")
    )
    lengths = lengths.to_numpy()
    index = bwt.ShardedBwt.of(
        [
            np.frombuffer(value.as_buffer(), bwt.SYMBOL_DTYPE)
            for value in shards["transform"]
        ]
    )
    merged_order, lcp = index.interleave(bwt.doubling_depths(window))
    matches_previous = lcp >= window
    in_interval = np.empty(len(merged_order), bool)
    in_interval[merged_order] = matches_previous | np.append(
        matches_previous[1:], False
    )

    offsets = lengths_to_offsets(lengths + 1)
    duplicate_ends = np.where(copies.to_numpy() > 1, offsets[1:] - window, 0)
    in_duplicate_piece = np.arange(len(merged_order)) < np.repeat(
        duplicate_ends, lengths + 1
    )
    starts, ends = find_true_runs(
        index.in_text_order(in_interval, lengths) | in_duplicate_piece
    )
    piece_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts, ends = (
        (bounds - offsets[piece_indices]).astype(np.int32) for bounds in (starts, ends)
    )
    return pa.table({"id": ids.take(piece_indices), "start": starts, "end": ends})


def _merge_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges, using a single shuffle on ``id``."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    with_run_ids = (
        ranges.repartition("id")
        .withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(window_spec))
    )
    return (
        with_run_ids.groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(content: str, spans: str) -> Column:
    """Concatenate the bytes outside the spans. ``array_join`` needs strings, but the casts preserve the bytes."""
    starts = concat(array(lit(0)), col(spans)["end"])
    ends = array_append(col(spans)["start"], F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 200 bytes or more, and report removed and retained content per document."""
    return (
        RepeatSearch()
        .remove(read_table(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - F.length("kept")).alias("n_removed"),
            size("spans").cast("bigint").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )
