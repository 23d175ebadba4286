"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Blocks (the apportionment's seats) are allocated to sources by target, then to each source's shards by size.
Each shard is treated as a circular buffer of documents in seeded random order, and fills its quota with
consecutive blocks from a seeded starting block. As a result, no document is repeated until its whole shard
has been read once, and at most two documents per shard are truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.columns import row_key, word_count
from tillwise.llm.documents import assign_chunks, select_rows_by_key, read_table
from tillwise.operators.joins import join_group_columns
from tillwise.operators.ranks import add_running_totals
from tillwise.sources.scratch import checkpointed, materialize

WEIGHT_CYCLE = (5, 2, 1)

_MIN_BLOCKS_PER_SOURCE = 512


def sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add each party's ``quota`` of seats, allocated by the highest quotients ``votes / (2 * seat - 1)``.

    ``group_cols`` identifies an independent apportionment. Each row holds a party's ``votes`` plus its group's
    ``seats``, ``total_votes`` and upper bound on the number of ``parties``. Ties go to the smaller ``party_col``
    value. Most seats are guaranteed by a party's vote share and are allocated in a single row; only the
    contested seats, about three per party, are ranked individually.
    """
    vote_share = coalesce(try_divide("votes", "total_votes"), lit(0))
    min_seats = greatest(floor(vote_share * expr("seats - parties / 2")), lit(0))
    max_seats = ceil(vote_share * expr("seats + parties / 2"))
    is_contested = col("seat") > min_seats
    candidate_seats = parties.withColumn(
        "seat", explode(sequence(min_seats, max_seats))
    ).withColumns(
        {
            "claimed": when(is_contested, 1).otherwise(min_seats),
            "quotient": when(is_contested, expr("votes / (2 * seat - 1)")).otherwise(
                float("inf")
            ),
        }
    )
    ranked_df = add_running_totals(
        candidate_seats, group_cols, [desc("quotient"), party_col], given=col("claimed")
    )
    return ranked_df.groupBy(*parties.columns).agg(
        expr("sum(if(given + claimed <= seats, claimed, 0)) AS quota")
    )


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of ``share`` times the corpus's tokens, sampling each document at most ``max_passes`` times.

    Weights are given as a DataFrame of ``source`` and ``weight``. A null source is treated like any other, and
    sources without a positive weight contribute nothing. Null and empty texts have no tokens and are never
    sampled. Duplicate rows count as separate documents. The result depends on ``seed`` but not on partitioning.
    Quotient ties go to the earlier source or shard. Other columns are ignored, and empty input returns no rows.

    Blocks contain ``block_tokens`` tokens, or fewer if the smallest target needs finer granularity. Each source
    is split into shards of about ``shard_tokens`` tokens to limit how much of it a task holds. Duplicates of a
    row are distributed across the shards in chunks.
    """

    share: float = 1.0
    max_passes: int = 3
    block_tokens: int = 256
    shard_tokens: int = 1 << 15
    seed: int = 0
    count_tokens: Callable[[Column], Column] = word_count

    def plan(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

        ``taken`` is the number of the document's tokens in the selected blocks. ``copies`` rounds that to whole
        documents by counting how many times the document's middle token is selected.
        """
        plan_df = self._plan(documents, weights)
        return plan_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def apply(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the mix as full rows, repeating each document by its planned number of ``copies``."""
        plan_df = self._plan(documents, weights).filter("copies > 0")
        key = row_key("source")
        selected_keys = checkpointed(
            plan_df.select("key", "portion", explode(sequence(lit(1), "copies")))
        )
        first_chunk_df = select_rows_by_key(
            documents, key, selected_keys.filter("portion = 0")
        )
        overflow_keys = selected_keys.filter("portion > 0")
        if not overflow_keys.count():
            return first_chunk_df
        # Fetch each row that spans several chunks once, then replicate it across many tasks.
        key_counts = overflow_keys.groupBy("key").agg(count("*").alias("members"))
        row_lookup = select_rows_by_key(documents, key, key_counts).select(
            key.alias("key"), struct("*").alias("row")
        )
        return first_chunk_df.union(
            join_group_columns(
                overflow_keys, row_lookup.join(key_counts.hint("merge"), "key"), "key"
            ).select("row.*")
        )

    def _plan(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        token_count = coalesce(self.count_tokens(col("text")), lit(0)).cast("bigint")
        doc_sizes = materialize(
            documents.select(
                row_key("source").alias("key"),
                "source",
                _source_join_key(),
                token_count.alias("size"),
            )
        )
        docs_with_quotas = join_group_columns(
            assign_chunks(doc_sizes), self._source_quotas(doc_sizes, weights), "pool"
        )
        first_shard = pmod(xxhash64(lit(self.seed), "key"), col("shards"))
        sharded_df = checkpointed(
            docs_with_quotas.withColumn(
                "shard", (first_shard + col("portion")) % col("shards")
            )
        )

        shard_window = Window.partitionBy("pool", "shard").orderBy(
            xxhash64("key", lit(self.seed)), "key", "portion"
        )
        offset = F.sum("size").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")
        docs_with_offsets = sharded_df.join(
            self._selections(sharded_df).hint("merge"), ["pool", "shard"]
        ).withColumn("offset", offset)
        selected_tokens = _count_selected_tokens(col("offset"), col("size"))
        copies = _count_selected_tokens(
            expr("offset + size div 2"), expr("least(size, 1)")
        )
        return docs_with_offsets.withColumns(
            {"taken": selected_tokens, "copies": copies}
        )

    def _source_quotas(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's ``target``, quota of ``blocks`` of ``block_size`` tokens, and number of ``shards``."""
        sources = checkpointed(self._targets(doc_sizes, weights))
        min_target_expr = F.min(nullif(col("target"), lit(0.0)))
        num_sources, total_target, min_target = (
            value or 0
            for value in sources.agg(
                count("*"), F.sum("target"), min_target_expr
            ).first()
        )
        block_size = max(
            1, min(self.block_tokens, int(min_target) // _MIN_BLOCKS_PER_SOURCE)
        )
        num_blocks = lit(round(round(total_target) / block_size))
        apportionment_cols = {
            "votes": col("target"),
            "total_votes": lit(total_target),
            "parties": lit(num_sources),
            "seats": num_blocks,
        }
        return sainte_lague(sources.withColumns(apportionment_cols), [], "pool").select(
            *sources.columns,
            col("quota").alias("blocks"),
            lit(block_size).alias("block_size"),
            ceil(expr("source_size + members") / self.shard_tokens).alias("shards"),
        )

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Allocate tokens by weight, redistributing any excess over a source's cap (water-filling).

        Sources reach their caps in order of cap / weight. For each source, assuming all earlier ones are capped
        gives a candidate rate of tokens per unit weight for the rest. The actual rate is the highest candidate.
        """
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.max("weight").alias("weight"))
        )
        source_sizes = doc_sizes.groupBy("pool").agg(
            F.sum("size").alias("source_size"), count("*").alias("members")
        )
        sources = checkpointed(source_sizes.join(source_weights, "pool", "left"))
        token_budget = self.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        token_cap = col("source_size") * self.max_passes
        weight = col("weight")
        ranked_df = add_running_totals(
            sources.filter("weight > 0"),
            [],
            [token_cap / weight, "pool"],
            full=token_cap,
            served=weight,
        )
        total_weight = lit(sources.agg(F.sum(weight)).first()[0])
        tokens_per_weight = try_divide(
            lit(float(token_budget)) - col("full"), total_weight - col("served")
        )
        target = least(
            token_cap,
            coalesce(weight, lit(0))
            * (ranked_df.agg(F.max(tokens_per_weight)).first()[0] or 0.0),
        )
        return sources.select("pool", "source_size", "members", target.alias("target"))

    def _selections(self, sharded_df: DataFrame) -> DataFrame:
        """Compute each shard's selected token range [``start``, ``stop``), which wraps at the shard size ``ring``."""
        shards = sharded_df.groupBy(
            "pool",
            "shard",
            "block_size",
            col("blocks").alias("seats"),
            col("shards").alias("parties"),
            col("source_size").alias("total_votes"),
        ).agg(F.sum("size").alias("votes"))
        num_blocks = least("quota", expr(f"{self.max_passes} * votes div block_size"))
        first_block = pmod(
            xxhash64(lit(self.seed), "pool", "shard"), expr("votes div block_size + 1")
        )
        return sainte_lague(checkpointed(shards), ["pool"], "shard").select(
            "pool",
            "shard",
            greatest("votes", lit(1)).alias("ring"),
            (first_block * col("block_size")).alias("start"),
            ((first_block + num_blocks) * col("block_size")).alias("stop"),
        )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("pool")


def _count_selected_tokens(offset: Column, size: Column) -> Column:
    """Count the selected tokens among the ``size`` tokens at ``offset`` in the shard, including repeated passes."""

    def count_before(position_col: str) -> Column:
        partial_pass_tokens = least(
            greatest(expr(f"{position_col} % ring") - offset, lit(0)), size
        )
        return expr(f"{position_col} div ring") * size + partial_pass_tokens

    return count_before("stop") - count_before("start")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ranked_df = add_running_totals(
        documents.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        place=lit(1),
    )
    return ranked_df.select(
        "source",
        lit(list(weight_cycle))[(col("place") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 5, 2, 1 and at most three passes per source."""
    documents = read_table(spark, data_dir)
    return SourceMix().plan(documents, assign_cyclic_weights(documents))
