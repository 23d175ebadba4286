r"""DataFrame expressions that format conversations with text, image, audio and document parts for training.

Each turn is rendered as ``<turn>ROLE<content>PARTS</turn>`` followed by a newline, with one part per line and
a placeholder for each attachment. Markers inside a role or text are escaped with a backslash after the ``<``,
and markers that already look escaped get an additional one. This prevents marker injection, and removing
one backslash restores the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillwise.llm.columns import null_to_empty, running_sum, word_count
from tillwise.llm.documents import assign_chunks

# Schema of a content part. The type is text, image, audio or document; fields that do not apply are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

OPEN = "<turn>"
CONTENT = "<content>"
CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|content|/turn|image/|audio/|document/)>)"
_TURN_ORDER = ("turn", "role", "pieces")


def escape(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` default to null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def _make_piece(
    text: Column, tokens: Column, kind: str = "marker", uri: Column | None = None
) -> Column:
    """Build a struct holding a fragment of formatted text and its expanded token count."""
    fields = {
        "text": text,
        "tokens": tokens.cast("bigint"),
        "type": lit(kind),
        "uri": lit(uri).cast("string"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Override a method to customize rendering or token counting.

    An attachment of unknown size counts as one tile, second or page.
    """

    count_tokens: Callable[[Column], Column] = word_count
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null type is treated as text, and an unknown type as a document."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its markers escaped."""
        text = escape(null_to_empty(part["text"]))
        return _make_piece(text, self.count_tokens(text), "text")

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder with a token count based on the number of tiles covering the image."""
        n_cols, n_rows = (
            ceil(coalesce(part[dim], lit(1)) / self.tile_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, n_cols * n_rows * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a token count based on the duration."""
        return self.placeholder(
            "audio",
            part,
            ceil(coalesce(part["seconds"], lit(1)) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a token count based on the number of pages."""
        pages = coalesce(part["pages"], lit(1)).cast("bigint")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        """Build the placeholder for an attachment, including its URI."""
        return _make_piece(lit(f"<{part_type}/>"), tokens, part_type, part["uri"])


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 128,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and an array of ``parts``.

    Returns one row per ``conv_id``, ``segment`` (a range of turn numbers) and ``portion``, which is 0 unless
    duplicate turn numbers overflow the segment. Each row has at most ``turns_per_segment`` turns, so a conversation
    need not fit in one task; concatenating ``text`` in order gives the full conversation. ``loss_spans`` holds the
    ``start`` and ``length``, in code points, of text parts from ``trained_roles``. ``attachments`` lists placeholders
    in order with ``type``, ``uri``, ``start`` and ``tokens``. ``n_tokens`` is the total with placeholders expanded.

    A null role, text or parts array is treated as empty. Turns with a null number sort first, in a null segment.
    Turns sharing a number are all kept, ordered by role and content. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, extra columns are ignored, and an empty input produces an empty result.
    """
    is_trained = null_to_empty("role").isin(*trained_roles)
    pieces = transform(
        _render_turn(visitor),
        lambda piece: piece.withField(
            "in_loss", is_trained & (piece["type"] == "text")
        ),
    )
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    rendered = turns.select("conv_id", segment, "turn", "role", pieces.alias("pieces"))
    segments = (
        assign_chunks(
            rendered.withColumn("key", struct("conv_id", "segment")),
            turns_per_segment,
            _TURN_ORDER,
        )
        .groupBy("conv_id", "segment", "portion")
        .agg(flatten(sorted_turns["pieces"]).alias("pieces"))
        .withColumn("pieces", _with_start_offsets(col("pieces")))
    )

    def select_pieces(predicate: Callable[[Column], Column], *fields: str) -> Column:
        return transform(
            F.filter("pieces", predicate),
            lambda piece: struct(*(piece[f].alias(f) for f in fields)),
        )

    attachments = select_pieces(
        lambda piece: ~piece["type"].isin("text", "marker"),
        "type",
        "uri",
        "start",
        "tokens",
    )
    return segments.select(
        "conv_id",
        "segment",
        "portion",
        array_join("pieces.text", "").alias("text"),
        select_pieces(lambda piece: piece["in_loss"], "start", "length").alias(
            "loss_spans"
        ),
        attachments.alias("attachments"),
        expr("aggregate(pieces.tokens, 0L, (total, tokens) -> total + tokens)").alias(
            "n_tokens"
        ),
    )


def _render_turn(visitor: PartVisitor) -> Column:
    """Render a turn as pieces. Each turn marker, the role and each newline between parts counts as one token."""
    header = _make_piece(
        concat(lit(OPEN), escape(null_to_empty("role")), lit(CONTENT)), lit(3)
    )
    lines = flatten(
        transform(
            "parts",
            lambda part: array(_make_piece(lit("\n"), lit(1)), visitor.visit(part)),
        )
    )
    body = coalesce(F.filter(lines, lambda _, index: index > 0), array())
    return concat(array(header), body, array(_make_piece(lit(CLOSE), lit(1))))


def _with_start_offsets(pieces: Column) -> Column:
    def text_length(piece: Column) -> Column:
        return length(piece["text"])

    def add_span(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - text_length(piece)).withField(
            "length", text_length(piece)
        )

    return zip_with(pieces, running_sum(transform(pieces, text_length)), add_span)


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an unescaped ``role`` and ``content`` per turn, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, CONTENT, 1), lit(len(OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, CONTENT, -1)).alias("content"),
        )

    return transform(array_remove(split(text, CLOSE), ""), parse_turn)


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")
