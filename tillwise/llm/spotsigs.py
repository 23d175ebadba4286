"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common anchor word plus the chain of content words that follows it. Anchors occur mostly in
prose, so menus, lists and other boilerplate have little effect on a document's signature set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    md5,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.columns import let, null_to_empty
from tillwise.llm.documents import (
    freeing_shuffles,
    read_table,
    with_connected_components,
)
from tillwise.llm.spot_index import (
    LARGE_BUCKET_SIZE,
    index_sets,
    length_partition,
    find_unlinked_candidate_pairs,
)
from tillwise.operators.joins import join_group_columns
from tillwise.sources.scratch import checkpointed, materialize

# Articles and auxiliary verbs of English, French, German and Spanish.
ANCHORS = (
    *"a an the this that is are was were be has have had".split(),
    *"le la les un une des est sont".split(),
    *"der die das den dem ein eine ist sind hat".split(),
    *"el los las una es son".split(),
)
# Prepositions, conjunctions and pronouns of the same languages. Chains skip both these and the anchors.
STOP_WORDS = (
    *"of to in on at by for from with as and or but not it".split(),
    *"de du au aux en dans sur par pour avec et ou pas que qui".split(),
    *"von zu im auf mit für als und oder nicht sich".split(),
    *"del al con por para y o no se".split(),
)


@dataclass(frozen=True)
class SpotSigs:
    """Signature scheme: an anchor plus ``chain_length`` content words, taking every ``spot_distance``-th after it."""

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column | str) -> Column:
        """Return a text's distinct signature hashes, sorted. Words are lowercased runs of letters and digits.

        The start of the text counts as an anchor, and in a text without anchors every word starts a chain. A
        text without content words falls back to a single hash of the full text. Null and empty texts have none.
        """
        text = null_to_empty(text)
        words = array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
        chains = let(
            words,
            lambda words: let(
                self._content_places(words),
                lambda positions: self._chains(words, positions),
            ),
        )
        fallback = F.filter(array(xxhash64(text)), lambda _: text != "")
        return let(
            chains,
            lambda hashes: when(size(hashes) > 0, sort_array(hashes)).otherwise(
                fallback
            ),
        )

    def _content_places(self, words: Column) -> Column:
        skip_words = sorted({*self.anchors, *self.stop_words})
        return array_compact(
            transform(words, lambda word, pos: when(~word.isin(skip_words), pos))
        )

    def _chains(self, words: Column, positions: Column) -> Column:
        """For each content word, build one signature per anchor among the skipped words directly before it."""

        def hash_chain(anchor: Column, index: Column) -> Column:
            chain_indices = (
                index + (step + 1) * self.spot_distance - 1
                for step in range(self.chain_length)
            )
            return xxhash64(
                anchor, *(get(words, get(positions, i)) for i in chain_indices)
            )

        def hash_anchored_chains(pos: Column, index: Column) -> Column:
            start = coalesce(get(positions, index - 1) + 1, lit(0))
            anchors = F.filter(
                F.slice(words, start + 1, pos - start),
                lambda word: word.isin(*self.anchors),
            )
            return when(
                pos > start,
                transform(anchors, lambda anchor: hash_chain(anchor, index)),
            )

        def add_unanchored_chains(hashes: Column) -> Column:
            starts = when(size(hashes) > 0, F.slice(positions, 1, 1)).otherwise(
                positions
            )
            return array_union(
                hashes, transform(starts, lambda _, index: hash_chain(lit(""), index))
            )

        return let(
            flatten(array_compact(transform(positions, hash_anchored_chains))),
            add_unanchored_chains,
        )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Encode a signature set as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(transform(signatures, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if it is below ``threshold``, which must be positive.

    The intersection is skipped when the length partitions or set sizes rule out a match. Two empty sets
    have similarity 1.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    is_candidate = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    similarity = let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    score = let(
        similarity, lambda value: when(value >= threshold, value).otherwise(0.0)
    )
    return (
        when(max_size == 0, 1.0)
        .when(is_candidate & (min_size / max_size >= threshold), score)
        .otherwise(0.0)
    )


def match_documents(
    documents: DataFrame, threshold: float = 0.8, scheme: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` (the cluster's minimum id).

    Documents are linked if their signature similarity is at least ``threshold``, with no false negatives.
    Sets are deduplicated before matching, so duplicate rows share a cluster, as do all null and empty texts. Null
    ids are skipped when choosing ``class_id``, other columns are ignored, and each input row gives one output row.
    """
    fingerprints = documents.select(
        "doc_id", scheme.signatures("text").alias("signatures")
    )
    fingerprints = materialize(
        fingerprints.withColumns(
            {"id": md5(signatures_to_hex("signatures")), "size": size("signatures")}
        )
    )
    with freeing_shuffles(documents.sparkSession):
        edges = link_sets(
            materialize(
                fingerprints.select("id", "size", "signatures").dropDuplicates(["id"])
            ),
            threshold,
        )
    clusters = with_connected_components(
        fingerprints.select("doc_id", "id", "size"), "id", edges, "class_id"
    )
    return clusters.select("doc_id", col("size").alias("n_signatures"), "class_id")


def link_sets(
    sets: DataFrame, threshold: float, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Return ``source``/``target`` edges that transitively connect all sets with similarity at least ``threshold``.

    Each set is first compared with its bucket's representative, which clusters near-duplicates without
    enumerating all pairs. Then only sets outside the bucket's largest cluster are compared with the others.
    ``large_bucket_size`` trades indexing work against comparisons and does not affect the connected components.
    """
    postings, initial_pairs = index_sets(sets, threshold, large_bucket_size)
    initial_edges = _verify_pairs(initial_pairs, sets, threshold)
    return initial_edges.unionByName(
        _verify_pairs(
            find_unlinked_candidate_pairs(postings, initial_edges), sets, threshold
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the ``source``/``target`` pairs whose Jaccard similarity is at least ``threshold``."""
    pairs = pairs_with_sets = checkpointed(pairs.filter("source != target").distinct())
    for side in pairs.columns:
        pair_counts = pairs.groupBy(side).agg(count("*").alias("members"))
        side_sets = pair_counts.join(
            sets.selectExpr(f"id AS {side}", f"signatures AS {side}_set"), side
        )
        pairs_with_sets = join_group_columns(pairs_with_sets, side_sets, side).drop(
            "members"
        )
    is_similar = pruned_jaccard(col("source_set"), col("target_set"), threshold) > 0
    return checkpointed(pairs_with_sets.filter(is_similar).select("source", "target"))


def run_spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively linked by a spot signature Jaccard similarity of at least 0.8."""
    return match_documents(read_table(spark, data_dir))
