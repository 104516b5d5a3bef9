r"""Chat formatting for text, image, audio and document parts, using only built-in Spark functions.

    <|turn|>user<|content|>What is this?
    <|image|><|end|>
    <|turn|>assistant<|content|>A heron.<|end|>

Every marker begins with `<|`. In roles and text, that prefix and the control strings `<s>`, `</s>`, `[INST]` and
`[/INST]` are escaped by inserting a backslash after the first character, even if backslashes are already there. This
prevents text from injecting a turn or an attachment. All other text is unchanged, and removing one backslash
restores the original.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"

_CONTROL_START = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape_text(text: Column) -> Column:
    """Escape all control strings in the text."""
    return regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape_text(text: Column) -> Column:
    """Reverse `escape_text`."""
    return regexp_replace(text, _CONTROL_START + r"\\", "$1")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PartTextVisitor(PartVisitor):
    """Renders a content part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape_text(coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class ExpandedTokensVisitor(PartVisitor):
    """Computes the number of tokens a placeholder expands to, or null for text parts.

    Attachment sizes are rounded up to whole tiles, seconds or pages. The minimum is one, even for a null or NaN size.
    """

    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 512

    def text(self, part: Column) -> Column:
        return lit(None).cast("long")

    def image(self, part: Column) -> Column:
        return (
            _ceil_units(part["width"] / self.tile_pixels)
            * _ceil_units(part["height"] / self.tile_pixels)
            * self.per_tile
        )

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"]) * self.per_second

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.per_page


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART))


def format_turns(
    turns: DataFrame,
    parts: Column,
    trained_role: str = "assistant",
    token_visitor: PartVisitor = ExpandedTokensVisitor(),
) -> DataFrame:
    """Format each turn, without a shuffle. `turns` has `conv_id`, `turn` and `role`; `parts` is an array of `PART`.

    Returns `conv_id`, `turn`, `formatted`, `loss` and `attachments`. Parts are joined with newlines. `loss` is the
    start and length of the content in characters for `trained_role` turns, and null otherwise. The k-th element of
    `attachments` corresponds to the k-th placeholder and holds its turn, part index, type, URI and token count.
    A null role, text, part or parts array is treated as empty.
    """

    def describe_part(part: Column, index: Column) -> Column:
        reference = part["type"].alias("type"), part["uri"].alias("uri")
        return struct(
            "turn",
            index.alias("part"),
            *reference,
            token_visitor.visit(part).alias("tokens"),
        )

    role = coalesce("role", lit(""))
    df = turns.select(
        "conv_id", "turn", role.alias("role"), coalesce(parts, array()).alias("parts")
    )
    df = df.select(
        "*",
        concat(lit(TURN), escape_text(col("role")), lit(CONTENT)).alias("header"),
        array_join(transform("parts", PartTextVisitor().visit), "\n").alias("content"),
    )
    span = struct(
        F.length("header").alias("start"), F.length("content").alias("length")
    )
    return df.select(
        "conv_id",
        "turn",
        concat("header", "content", lit(END)).alias("formatted"),
        when(col("role") == trained_role, span).alias("loss"),
        F.filter(
            transform("parts", describe_part), lambda part: part["tokens"].isNotNull()
        ).alias("attachments"),
    )


def join_turns(formatted_turns: DataFrame, segment_turns: int = 256) -> DataFrame:
    """Concatenate the output of `format_turns` into one row per conversation and `segment`.

    Each segment covers `segment_turns` turn numbers. A typical conversation fits in one segment, while a very long
    one is spread across many rows and tasks; concatenating its segments in order gives the full text. Returns
    `formatted`, `loss_spans` relative to it, `attachments` and their total `expanded_tokens`.

    Duplicate rows are kept as separate turns. Ties on turn number are broken by formatted text, and turns with a null
    number come last, in the null segment. Rows with a null conv_id are treated as one conversation.
    """
    df = formatted_turns.withColumn("segment", floor(col("turn") / segment_turns))
    window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "formatted", "attachments"
    )
    length = F.length("formatted")
    df = df.withColumn(
        "offset",
        F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0)) - length,
    )
    loss = (
        col("loss").withField("start", col("loss.start") + col("offset")).alias("loss")
    )
    turns = sort_array(
        collect_list(struct("offset", "formatted", loss, "attachments"))
    ).alias("turns")
    return (
        df.groupBy("conv_id", "segment")
        .agg(turns)
        .selectExpr(
            "conv_id",
            "segment",
            "array_join(turns.formatted, '') AS formatted",
            "array_compact(turns.loss) AS loss_spans",
            "flatten(turns.attachments) AS attachments",
            "aggregate(attachments, 0L, (total, attachment) -> total + attachment.tokens) AS expanded_tokens",
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the `role` and `text` of each turn. Placeholders are left in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape_text(substring_index(turn, CONTENT, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(
            formatted, lit(f"(?s){re.escape(TURN)}(.*?){re.escape(END)}")
        ),
        parse_turn,
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape_text(
            substr(formatted, span["start"] + 1, span["length"])
        ),
    )
