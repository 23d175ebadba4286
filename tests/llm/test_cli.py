"""Tests for the text operator CLI. All texts, turns and credentials are synthetic."""

import pytest

from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_prose, table
from tillwise.llm.cli import main

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, quality int, weight int"
)
STORY = generate_prose("story", 60)
SETTING = "password=0f3a9c41d7e2"
ROWS = [
    (1, STORY, "web", "aa", None, 0),
    (2, STORY, "web", "aa", None, 0),
    (3, SETTING, "code", None, None, 1),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a documents table that also serves as the labels and weights input, and return its path."""
    path = f"{tmp_path_factory.mktemp('corpus')}/documents"
    table(spark, ROWS, DOCUMENT_SCHEMA).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("quality --threshold 0.6 --labels {}", "source", []),
        ("exact-dedup --keep largest", "text", [(2, STORY), (3, SETTING)]),
        ("near-dedup --max-distance 1", "text", [(1, STORY), (3, SETTING)]),
        (
            "cut-repeats --window 50",
            "kept",
            [(1, b""), (2, b""), (3, SETTING.encode())],
        ),
        ("match --threshold 0.9", "class_id", [(1, 1), (2, 1), (3, 3)]),
        ("languages --labelled {}", "lang_pred", [(1, "aa"), (2, "aa"), (3, "aa")]),
        ("mix --max-passes 2 --weights {}", "source", [(3, "code"), (3, "code")]),
    ],
)
def test_command_writes_operator_output(
    spark, corpus, tmp_path, command, column, expected
):
    main([*(arg.format(corpus) for arg in command.split()), corpus, f"{tmp_path}/out"])
    assert (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id", column))
        == expected
    )


def test_secret_scanner_trains_on_reviewed_candidates(spark, corpus, tmp_path):
    main(["candidates", corpus, f"{tmp_path}/found"])
    spark.read.parquet(f"{tmp_path}/found").selectExpr(
        "*", "true AS is_secret"
    ).write.parquet(f"{tmp_path}/reviewed")
    main(["secrets", corpus, f"{tmp_path}/out", "--reviewed", f"{tmp_path}/reviewed"])
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "start", "length")
    ) == [(3, 9, 12)]


def test_encode_decode_round_trip(spark, corpus, tmp_path):
    main(["encode", corpus, f"{tmp_path}/ids"])
    main(["decode", f"{tmp_path}/ids", f"{tmp_path}/out"])
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (row[0], row[1].encode()) for row in ROWS
    ]


def test_chats_command_accepts_plain_text_turns(spark, tmp_path):
    turns_df = table(
        spark, [(1, 0, "bot", "Hi")], "conv_id int, turn int, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/in")
    main(["chats", f"{tmp_path}/in", f"{tmp_path}/out", "--trained-roles", "bot"])
    chat = spark.read.parquet(f"{tmp_path}/out").first()
    assert (chat.text, chat.loss_spans) == ("<turn>bot<content>Hi</turn>\n", [(18, 2)])


def test_does_not_overwrite_existing_output(spark, corpus):
    with pytest.raises(SystemExit, match="already exists"):
        main(["exact-dedup", corpus, corpus])
    assert to_sorted_rows(spark.read.parquet(corpus)) == ROWS
