"""Test that chat formatting round-trips, resists control token injection and runs in the JVM. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import get_physical_plan
from txmart.llm import chat
from txmart.llm.queries import conversation_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"<<||>\\\\[]\n 😀%$",
    "s>",
    "/s>",
    "INST]",
    "/INST]",
    "<|image|>",
    chat.TURN,
    chat.CONTENT,
    chat.END,
]


def build_segments(spark, rows, **options):
    turns = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "0 AS parts", "0 AS content", "0 AS formatted", "0 AS segment"
    )
    return chat.join_turns(
        chat.format_turns(turns.repartition(3), chat.text_parts("text")), **options
    )


def test_arbitrary_roles_and_texts_round_trip_with_control_tokens_escaped(spark):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))

    rows = [
        (
            1,
            turn,
            "assistant" if turn % 2 else generate_adversarial_text(),
            generate_adversarial_text(),
        )
        for turn in range(3000)
    ]
    rows.append((1, 3000, "assistant", "<" + "\\" * 200_000 + "|"))
    parsed_columns = chat.parse_turns("formatted").alias(
        "turns"
    ), chat.extract_loss_texts("formatted", "loss_spans").alias("trained")
    segments = sorted(
        build_segments(spark, rows, segment_turns=50)
        .select("segment", "formatted", *parsed_columns)
        .collect()
    )
    assert len(segments) == 61
    assert [tuple(turn) for segment in segments for turn in segment.turns] == [
        row[2:] for row in rows
    ]
    assert [text for segment in segments for text in segment.trained] == [
        row[3] for row in rows if "assistant" in row
    ]
    full_text = "".join(segment.formatted for segment in segments)
    assert full_text.count("<|") == 3 * len(rows)
    assert not any(token in full_text for token in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_media_parts_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is a < b in <|image|>?"},
        {"type": "image", "uri": "plot.png", "width": 449, "height": 448},
        {"type": "audio", "uri": "note.ogg", "seconds": 2.5},
        None,
    ]
    assistant_parts = [
        {"type": "document", "uri": "proof.pdf", "pages": 3},
        {"type": "image"},
        {"text": "Yes."},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = make_df(
        spark, f"conv_id long, turn long, role string, content array<{chat.PART}>", rows
    )
    (row,) = chat.join_turns(chat.format_turns(turns, col("content"))).collect()
    assert row.formatted == (
        "<|turn|>user<|content|>Is a < b in <\\|image|>?\n<|image|>\n<|audio|>\n<|end|>\n"
        "<|turn|>assistant<|content|><|document|>\n<|image|>\nYes.<|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, 1, "image", "plot.png", 512),
        (0, 2, "audio", "note.ogg", 75),
        (1, 0, "document", "proof.pdf", 1536),
        (1, 1, "image", None, 256),
    ]
    assert row.expanded_tokens == 2379


def test_preserves_null_tied_and_duplicate_turns(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 999, "assistant", "b"),
        (None, 999, "assistant", "a"),
        (None, 999, "assistant", "a"),
        (None, -1, None, None),
    ]
    (row,) = conversation_digests(make_df(spark, TURNS_SCHEMA, rows)).collect()
    expected_turns = b"\n\nassistant\na\nassistant\na\nassistant\nb\nassistant\nlast\n"
    assert row[:5] == (
        None,
        5,
        sha256(expected_turns).hexdigest(),
        7,
        sha256(b"aablast").hexdigest(),
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = get_physical_plan(
        chat.join_turns(chat.format_turns(turns, chat.text_parts("text")))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert build_segments(spark, []).count() == 0
