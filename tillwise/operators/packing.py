"""Range partitioning for large tables that shuffles rows as compressed columnar blocks.

Spark's row-based shuffle compression leaves a sale at about four times its Parquet size. Here each task
sorts one bounded chunk of rows at a time and emits one small Parquet block per range for Spark to shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

RangeReducer = Callable[[pa.Table], pa.Table]

RANGE_ID = "_range"

# With more ranges than this, a chunk's blocks may have too few rows to justify the Parquet footer overhead.
MAX_RANGES = 2000
PORTION_BYTES = 48 * 1024 * 1024

_SAMPLES_PER_RANGE = 100
_ROWS_PER_BATCH = 10_000


def range_partition_packed(
    rows: DataFrame,
    key: Sequence[str],
    count: int,
    num_ranges: int,
    reducer: RangeReducer | None = None,
) -> DataFrame:
    """Range-partition ``rows`` by ``key``, given an approximate row ``count``.

    Sampling only determines the range boundaries. Equal keys are co-located, but Spark is unaware of this, so pass
    per-key processing as ``reducer``. It receives the rows of one range and must return the same schema.
    """
    sort_options = pc.SortOptions(
        [(name, "ascending") for name in key], null_placement="at_start"
    )
    sample = (
        rows.select(*key)
        .sample(min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(1, count)), seed=0)
        .toArrow()
    )
    sample = sample.take(pc.sort_indices(sample, options=sort_options))
    boundaries = (
        sample.take(np.arange(1, num_ranges) * len(sample) // num_ranges)
        if len(sample)
        else sample
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = (
            pa.BufferReader(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        )
        tables = (pq.ParquetFile(reader).read(use_threads=False) for reader in readers)
        if reducer and (buffered := list(tables)):
            tables = [reducer(pa.concat_tables(buffered))]
        for table in tables:
            yield from table.to_batches(_ROWS_PER_BATCH)

    blocks = rows.mapInArrow(
        _make_packer(boundaries, PORTION_BYTES), f"{RANGE_ID} int, block binary"
    )
    return blocks.repartitionById(num_ranges, RANGE_ID).mapInArrow(
        unpack, rows.schema.toNullable()
    )


def _make_packer(boundaries: pa.Table, chunk_bytes: int) -> Callable:
    """Build a function that packs rows into blocks by range ID. Helpers are nested so workers need not import them."""
    key = boundaries.column_names

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pa.Table.from_batches(buffered)

    def split_by_range(chunk: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        # The sort is stable, so rows equal to a boundary sort before it in every chunk.
        keys = pa.concat_tables(
            [chunk.select(key), boundaries], promote_options="permissive"
        ).combine_chunks()
        indices = pc.sort_indices(
            keys, [(name, "ascending") for name in key], null_placement="at_start"
        ).to_numpy()
        is_boundary = indices >= len(chunk)
        sorted_chunk = chunk.take(indices[~is_boundary])
        ends = np.flatnonzero(is_boundary) - np.arange(len(boundaries))
        for range_id, (start, end) in enumerate(pairwise([0, *ends, len(chunk)])):
            if end > start:
                yield range_id, sorted_chunk.slice(start, end - start)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for range_id, table in split_by_range(chunk):
                block = pa.BufferOutputStream()
                pq.write_table(
                    table,
                    block,
                    compression="zstd",
                    write_statistics=False,
                    store_schema=False,
                )
                yield pa.record_batch(
                    {
                        RANGE_ID: pa.array([range_id], pa.int32()),
                        "block": [block.getvalue().to_pybytes()],
                    }
                )

    return pack
