import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from tests.compare import assert_matches_sql, to_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillwise.llm import exact_dedup
from tillwise.llm.columns import ascii_lower
from tillwise.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    find_duplicate_groups,
    run_exact_dedup,
)

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "École Bleue"),
    (4, "ÉCOLE BLEUE"),
    (5, "école bleue"),
    (6, "École Bleue "),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT.upper() + "A"),
    (10, "twice"),
    (10, "twice"),
    (None, "Twice"),
    (None, "no id"),
]


@pytest.mark.parametrize(
    ("keep", "empty", "school", "long"), [("smallest", 1, 3, 7), ("largest", 2, 4, 9)]
)
def test_handles_edge_case_rows(spark, keep, empty, school, long):
    groups_df = find_duplicate_groups(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), keep=keep
    )
    keep_ids = {
        1: empty,
        2: empty,
        3: school,
        4: school,
        5: 5,
        6: 6,
        7: long,
        8: 8,
        9: long,
    }
    assert to_sorted_rows(groups_df.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 10, 3, False),
        *(
            (doc_id, keep_id, list(keep_ids.values()).count(keep_id), doc_id == keep_id)
            for doc_id, keep_id in keep_ids.items()
        ),
        (10, 10, 3, False),
        (10, 10, 3, True),
    ]
    assert (
        groups_df.filter("doc_id = 4").first().text_sha256
        == hashlib.sha256("École bleue".encode()).hexdigest()
    )


def test_removes_duplicates_and_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = to_sorted_rows(deduplicated_df)
    assert [row[0] for row in rows] == [None, 1, 3, 5, 6, 7, 8, 10]
    assert set(rows) <= set(to_sorted_rows(docs_df))


def test_skewed_key_forms_one_group_across_range_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    text_expr = "repeat('same opening ', 5) || if(id % 3 = 0, 'hot', string(id % 700))"
    docs_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    run_counts_df = (
        exact_dedup._build_sorted_runs(docs_df, ascii_lower, asc).groupBy("run").count()
    )
    assert run_counts_df.agg(F.max("count")).first()[0] < 500
    expected_df = docs_df.selectExpr(
        "doc_id",
        *(
            f"{agg_func}(doc_id) OVER (PARTITION BY text)"
            for agg_func in ("min", "count")
        ),
    )
    assert to_sorted_rows(
        find_duplicate_groups(docs_df).select("doc_id", "keep_id", "group_size")
    ) == to_sorted_rows(expected_df)


def test_handles_empty_input(spark):
    assert find_duplicate_groups(table(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        run_exact_dedup(spark, sample_dir), sample_dir, DUPLICATE_GROUPS_SQL
    )
