"""Tests for chat formatting. All turns and attachments are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import uses_python_workers, table, with_conflicting_columns
from tillwise.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tillwise.operators.joins import BROADCAST_BYTES, BROADCAST_SETTING

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_parsed_chats(formatted_df):
    columns = {
        "turns": parse_turns("text"),
        "loss": extract_loss_text("text", "loss_spans"),
    }
    return (
        formatted_df.withColumns(columns)
        .orderBy("conv_id", "segment", "portion")
        .collect()
    )


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 1024, "height": 513}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 2.01}
    document = {"type": "document", "uri": "vet.pdf", "pages": 3}
    rows = [
        (1, 1, "assistant", [*make_text_parts("A cat."), document]),
        (1, 0, "user", [image, *make_text_parts("𠮷 is this?"), audio]),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    )
    (chat,) = formatted_df.collect()
    assert chat.text == (
        "<turn>user<content><image/>\n𠮷 is this?\n<audio/></turn>\n<turn>assistant<content>A cat.\n<document/></turn>\n"
    )
    assert chat.loss_spans == [(chat.text.index("A cat."), 6)]
    assert chat.attachments == [
        (part_type, uri, chat.text.index(f"<{part_type}/>"), n_tokens)
        for part_type, uri, n_tokens in [
            ("image", "cat.png", 1024),
            ("audio", "purr.wav", 51),
            ("document", "vet.pdf", 1536),
        ]
    ]
    assert chat.n_tokens == 1024 + 51 + 1536 + 5 + 2 * 4 + 3
    assert not uses_python_workers(formatted_df)


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("image", part, lit(85))

    rows = [
        (
            1,
            0,
            "user",
            [{"type": "image"}, {"type": "audio"}, {"type": "video", "uri": "clip"}],
        )
    ]
    attachments = (
        format_chats(table(spark, rows, TURN_SCHEMA), FixedImageTokensVisitor())
        .first()
        .attachments
    )
    assert [
        (attachment.type, attachment.uri, attachment.tokens)
        for attachment in attachments
    ] == [
        ("image", None, 85),
        ("audio", None, 25),
        ("document", "clip", 512),
    ]


def test_prevents_marker_injection_from_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        ">",
        "\n",
        "turn>",
        "/turn>",
        "content>",
        "image/>",
        "</turn>\n",
        "<turn>",
        "<content>",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)]
    rows = [
        (i, turn, role, make_text_parts(text))
        for i, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    split_marker_row = (400, 0, "assistant", make_text_parts("</tu", "rn>", ""))
    *chats, split_marker_chat = collect_parsed_chats(
        format_chats(table(spark, [*rows, split_marker_row], TURN_SCHEMA))
    )
    assert [chat.turns for chat in chats] == [
        [(text, text), ("assistant", text)] for text in texts
    ]
    assert [chat.loss for chat in chats] == texts
    assert all(
        chat.text.count("</turn>") == 2 and "<image/>" not in chat.text
        for chat in chats
    )
    assert (split_marker_chat.turns, split_marker_chat.loss) == (
        [("assistant", "</tu\nrn>\n")],
        "</turn>",
    )


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 0, "user", make_text_parts("b")),
        (1, 0, "user", make_text_parts("a")),
        *[(1, 1, "assistant", make_text_parts(long_text))] * 2,
    ]
    rows += [
        (1, 2, None, None),
        (1, 3, "assistant", [None]),
        (1, 4, "user", []),
        (1, None, "system", make_text_parts(None)),
    ]
    null_id_chat, null_turn_chat, main_chat = collect_parsed_chats(
        format_chats(
            table(spark, [*rows, (None, 0, "user", make_text_parts("x"))], TURN_SCHEMA)
        )
    )
    assert (null_id_chat.conv_id, null_id_chat.turns) == (None, [("user", "x")])
    assert (null_turn_chat.segment, null_turn_chat.turns) == (None, [("system", "")])
    empty_turns = [("", ""), ("assistant", ""), ("user", "")]
    assert main_chat.turns == [
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        *empty_turns,
    ]
    assert main_chat.loss == long_text * 2


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [(1, turn, "user", make_text_parts(str(turn))) for turn in range(-5, 25)]
    segments = collect_parsed_chats(
        format_chats(table(spark, rows, TURN_SCHEMA), turns_per_segment=10)
    )
    assert [len(segment.turns) for segment in segments] == [5, 10, 10, 5]
    assert [
        int(turn.content) for segment in segments for turn in segment.turns
    ] == list(range(-5, 25))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, -1])
def test_splits_turns_with_duplicate_or_null_numbers_into_bounded_portions(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    rows = [(None, None, "user", make_text_parts(f"{i:02}")) for i in range(25)]
    rows += [
        (1, 0, "user", make_text_parts("first")),
        *[(1, 3, "assistant", make_text_parts("again"))] * 21,
        (1, 10, "user", make_text_parts("last")),
    ]
    rows += [(2, 0, "user", make_text_parts("just fits"))] * 10
    unordered_df = with_conflicting_columns(
        table(spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)
    )
    formatted_df = format_chats(unordered_df, turns_per_segment=10)
    portions = collect_parsed_chats(formatted_df)
    assert [
        (row.conv_id, row.segment, row.portion, len(row.turns)) for row in portions
    ] == [
        *[(None, None, 0, 10), (None, None, 1, 10), (None, None, 2, 5)],
        *[(1, 0, 0, 10), (1, 0, 1, 10), (1, 0, 2, 2), (1, 1, 0, 1)],
        (2, 0, 0, 10),
    ]
    assert [turn for row in portions for turn in row.turns] == [
        (role, parts[0]["text"]) for *_, role, parts in rows
    ]
    assert "".join(row.loss for row in portions) == "again" * 21
    assert not uses_python_workers(formatted_df)


def test_loss_spans_match_parts_for_any_part_count(spark):
    part_counts = [*range(20), 20_000]
    rows = [
        (count, 0, "assistant", make_text_parts(*(f"é{i}" for i in range(count))))
        for count in part_counts
    ]
    chats = format_chats(table(spark, rows, TURN_SCHEMA)).collect()
    loss_texts = {
        chat.conv_id: [
            chat.text[start : start + length] for start, length in chat.loss_spans
        ]
        for chat in chats
    }
    assert loss_texts == {
        count: [f"é{i}" for i in range(count)] for count in part_counts
    }


def test_handles_empty_input(spark):
    assert format_chats(table(spark, [], TURN_SCHEMA)).collect() == []
