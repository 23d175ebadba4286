import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tillwise.llm.mixing import (
    SourceMix,
    assign_cyclic_weights,
    run_source_mix,
    sainte_lague,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_sainte_lague(votes, seats):
    quotas = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        quotas[
            max(
                range(len(votes)),
                key=lambda party: (
                    Fraction(votes[party], 2 * quotas[party] + 1),
                    -party,
                ),
            )
        ] += 1
    return quotas


def test_sainte_lague_quotas_match_sequential_reference(spark):
    rng = random.Random(3)
    elections = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([9, 3, 1], 0),
        ([3, 1], 2),
    ]
    elections += [
        (rng.choices(range(40), k=rng.randint(1, 12)), rng.randint(1, 300))
        for _ in range(60)
    ]
    rows = [
        (election_id, party, party_votes, seats, sum(votes), len(votes))
        for election_id, (votes, seats) in enumerate(elections)
        for party, party_votes in enumerate(votes)
    ]
    parties_df = table(
        spark,
        rows,
        "election int, party int, votes int, seats int, total_votes int, parties int",
    )
    actual = to_sorted_rows(
        sainte_lague(parties_df, ["election"], "party").select(
            "election", "party", "quota"
        )
    )
    assert [quota for *_, quota in actual] == [
        quota for election in elections for quota in reference_sainte_lague(*election)
    ]
    assert [quota for *_, quota in actual[:6]] == [3, 2, 2, 2, 1, 1]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark,
        [(1, "", source) for source in (None, "𠮷", "ｚ", "a", "Z", "", "a")],
        DOCUMENT_SCHEMA,
    )
    assert dict(to_sorted_rows(assign_cyclic_weights(docs_df))) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "ｚ": 5,
        "𠮷": 2,
        None: 1,
    }


def test_plan_redistributes_excess_and_handles_edge_case_rows(spark):
    rows = [
        (1, "w " * 10, "a"),
        (2, None, "a"),
        (3, "w " * 40, "b"),
        (3, "w " * 40, "b"),
        (None, "w\n" * 700, None),
        (4, "w " * 210, "unweighted"),
        (5, "", "wordless"),
    ]
    weights = [
        ("a", 5.0),
        ("b", 1.0),
        (None, 1.0),
        ("wordless", 9.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    plan_df = SourceMix().plan(
        docs_df, table(spark, weights, "source string, weight double")
    )
    assert to_sorted_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (None, 700, 700, 730.0, 730),
        (1, 10, 10, 30.0, 30),
        (2, 0, 10, 30.0, 0),
        (3, 40, 80, 240.0, 120),
        (3, 40, 80, 240.0, 120),
        (4, 210, 210, 0.0, 0),
        (5, 0, 0, 0.0, 0),
    ]


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, configure):
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 20 + doc_id % 30),
            "hot" if doc_id % 4 else "cold",
        )
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [*rows, (400, generate_prose("long", 20_000), "hot")],
            DOCUMENT_SCHEMA,
        )
    )
    mix = SourceMix(shard_tokens=1000)
    weights_df = table(spark, [("cold", 1), ("hot", 3)], "source string, weight int")
    planned_copies = dict(
        mix.plan(docs_df, weights_df)
        .where("copies > 0")
        .select("doc_id", "copies")
        .collect()
    )
    configure({"spark.sql.shuffle.partitions": "2"})
    mixed_df = mix.apply(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert set(planned_copies.values()) == {1, 2, 3} and len(planned_copies) < len(rows)


def test_heavily_duplicated_row_meets_target_across_multiple_partitions(spark):
    rows = [
        *[(None, "one and the same", "hot")] * 900,
        *((doc_id, f"text {doc_id}", "cold") for doc_id in range(600)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    weights_df = table(spark, [("cold", 1), ("hot", 1)], "source string, weight int")
    mixed_df = SourceMix(shard_tokens=400).apply(docs_df, weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    mixed_rows = mixed_df.select(
        "source", "text", spark_partition_id().alias("task")
    ).collect()
    word_counts = Counter(row.source for row in mixed_rows for _ in row.text.split())
    assert word_counts == pytest.approx({"hot": 2400, "cold": 2400}, rel=0.02)
    assert len({row.task for row in mixed_rows if row.source == "hot"}) > 2


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    assert SourceMix().plan(docs_df, assign_cyclic_weights(docs_df)).collect() == []


def test_every_source_meets_target_on_sample_corpus(spark, sample_dir):
    plan_pdf = run_source_mix(spark, sample_dir).toPandas()
    source_stats = plan_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (source_stats["size"] == source_stats.source_size).all()
    assert source_stats.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert list(source_stats.taken) == pytest.approx(
        list(source_stats.target), rel=0.005
    )
    assert plan_pdf.taken.between(0, 3 * plan_pdf["size"]).all()
