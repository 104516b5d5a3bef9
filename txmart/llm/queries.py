"""Queries that run the text operators on a dataset with production settings. Large outputs are reduced to digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    format_string,
    isnull,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from txmart.files import literal_path
from txmart.llm import chat
from txmart.llm.decontamination import find_contamination
from txmart.llm.fingerprints import SpotSigs
from txmart.llm.frames import fields, doc_id_bucket, select_id_and_text
from txmart.llm.minhash import jaccard_join
from txmart.llm.packing import pack_documents
from txmart.llm.pitman_yor import fit_language_model
from txmart.llm.quality import QualityModel, fit_quality
from txmart.llm.substring_dedup import find_duplicate_spans
from txmart.llm.token_counts import max_prefix_length, token_count, with_prefix_counts
from txmart.llm.tokenizing import read_tokenizer
from txmart.llm.toxicity import fit_toxicity_chain
from txmart.sources.dataset import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `conversations` table."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def _is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from classifier training for evaluation."""
    return doc_id_bucket(3) == 1


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def compare_fingerprints(docs: DataFrame, **other_columns: str) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and `near_<name>` for each other text column."""
    spot_sigs = SpotSigs()
    text_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in other_columns.items()
    }
    fingerprinted = docs.withColumns(
        {name: spot_sigs.fingerprint(column) for name, column in text_columns.items()}
    )
    similarities = {
        f"near_{name}": spot_sigs.likeness("fingerprint", f"{name}_fingerprint")
        for name in other_columns
    }
    return fingerprinted.withColumns(similarities)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def cost_balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pitman_yor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = doc_id_bucket(7) == 2
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns parsed back from the output and the text in its loss spans.

    Hashing is sequential, so unlike formatting it requires collecting each conversation into a single row.
    """
    segments = chat.join_turns(
        chat.format_turns(conversations, chat.text_parts("text"))
    )
    lines = transform(
        chat.parse_turns("formatted"),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    loss_texts = chat.extract_loss_texts("formatted", "loss_spans")
    parsed = struct(
        isnull("segment"), "segment", lines.alias("turns"), loss_texts.alias("trained")
    )
    aggregated = segments.groupBy("conv_id").agg(
        sort_array(collect_list(parsed)).alias("read"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    aggregated = aggregated.selectExpr(
        "*",
        "flatten(read.turns) AS turns",
        "array_join(flatten(read.trained), '') AS trained",
    )
    return aggregated.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def prefix_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of leading characters that fit within the token limit."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    return with_prefix_counts(docs, read_tokenizer(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count().cast("long").alias("n_tokens"),
        (token_count() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the given documents, excluding held-out labels."""
    return fit_quality(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def score_toxicity_categories(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Predict each document's probability per category. The last category provides `score` and `predicted`."""
    chain = fit_toxicity_chain(docs, labels.where(~_is_held_out()), categories)
    score_columns = [*(f"p_{name}" for name in categories[:-1]), "score"]
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        fields(chain.scores()).alias(*score_columns),
    )
    return scored.selectExpr(
        "doc_id", "int(score >= 0.5) AS predicted", *reversed(score_columns), "held_out"
    )
