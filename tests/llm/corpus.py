"""Helpers for building small corpora. All text in this directory's tests is synthetic, including junk and toxic text."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.building import make_df

SYLLABLES = "ka lo mi ne su ra té ñu ö vi".split()
COMMON_WORDS = "the of and a is in to".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id digest home others row removed kept items n_words hit_words contaminated score bin place".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        ) + "." * (position % 11 == 10)

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, wordless and very long texts; duplicate texts and rows; and duplicate, null and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "?!"),
        (5, "One"),
        (6, "\x00" * 70),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (8, generate_text(7)),
        (9, generate_text(9)),
        (9, generate_text(10)),
        (None, generate_text(9)),
        (None, None),
        (-(2**63), "雲のように 😀 İstanbul STRASSE " * 4),
        (2**62 + 1, generate_text(11, 30_000)),
        (12, "z" * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_df(spark, "doc_id long, text string", list(rows))
        .repartition(3)
        .selectExpr("*", *extra_columns, "1 AS `a.b`")
    )


def counted(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
