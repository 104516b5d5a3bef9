"""Test the Pitman-Yor language model: posterior sampling, normalization and held-out scores against a unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import counted, documents, make_edge_case_rows
from txmart.llm.pitman_yor import SamplerConfig, fit_language_model
from txmart.llm.seating import PitmanYorProcess

VOCABULARY = [f"w{i}" for i in range(30)]
FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_id = random.Random(seed), 0
    return " ".join(
        VOCABULARY[word_id := (7 * word_id + rng.randrange(3)) % 30] for _ in range(80)
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_table_posterior(
    process: PitmanYorProcess,
    customers: int,
    other_tables: int,
    parent_prob: float,
    step: float,
) -> np.ndarray:
    """Compute the posterior over table counts 1, 2, ... by summing over all Chinese restaurant seating sequences."""
    weights = np.ones(1)
    for seated in range(1, customers):
        tables = np.arange(1, seated + 1)
        existing_table_weights = weights * (seated - process.discount * tables)
        new_table_weights = (
            weights
            * (process.strength + process.discount * (other_tables + tables))
            * (parent_prob + step * tables)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, new_table_weights)
        weights /= weights.sum()
    return weights


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        [*((seed, generate_markov_text(seed)) for seed in range(150)), (150, "w1 w1")],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, FAST_SAMPLER)


@pytest.mark.parametrize("discount", [0, 0.5, 0.9])
@pytest.mark.parametrize(
    "customers, tolerance", [(1, 0), (2, 0.002), (9, 0.002), (512, 0.002), (1500, 0.06)]
)
def test_sampled_table_counts_match_chinese_restaurant_posterior(
    discount, customers, tolerance
):
    process = PitmanYorProcess(discount, 900.0)
    num_draws = 1000
    constant_inputs = [np.full(num_draws, value) for value in (customers, 400, 0.3)]
    tables = process.sample_tables(
        *constant_inputs, 1e-4, (np.arange(num_draws) + 0.5) / num_draws
    )
    empirical_pmf = np.bincount(tables, minlength=customers + 1)[1:] / num_draws
    assert (
        np.abs(
            np.cumsum(
                empirical_pmf
                - compute_table_posterior(process, customers, 400, 0.3, 1e-4)
            )
        ).max()
        <= tolerance
    )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = generate_markov_text(1000)
    forward, reverse = sorted(
        model.score(
            documents(spark, [(1, text), (2, " ".join(text.split()[::-1]))])
        ).collect()
    )
    assert forward.score > 0.7 * forward.base_score and forward.perplexity < 8
    assert reverse.score < reverse.base_score == forward.base_score


def test_probabilities_of_all_texts_sum_to_one(spark, model):
    """Texts of up to two words determine the transition matrix up to rescaling, and hence the sum over all lengths."""
    words = [*VOCABULARY, "unknown"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = dict(
        model.score(documents(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    p_empty, p_single, p_pair = np.split(
        [10 ** scores[doc_id] for doc_id in range(len(texts))], [1, 1 + len(words)]
    )
    transitions = p_pair.reshape(len(words), -1) / p_single[:, None]
    assert p_empty[0] + (
        p_single @ np.linalg.inv(np.eye(len(words)) - transitions)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_scores_are_independent_of_partitioning_and_broadcast_limit(training, model):
    partitioned_model = fit_language_model(
        training.repartition(5), FAST_SAMPLER, part_bytes=6000, fan_out=3
    )
    assert counted(partitioned_model.score(training, most_broadcast=20)) == counted(
        model.score(training)
    )


def test_heavily_repeated_unseen_text_scores_the_same_without_lookups(spark, training):
    partitioned_model = fit_language_model(
        training, SamplerConfig(burn_in=0, samples=1), part_bytes=6000
    )
    skewed_docs = documents(
        spark, [(doc_id, "w1 w1 never seen w0 w2") for doc_id in range(100)]
    )

    def count_lookups(max_lookups: int) -> int:
        return sum(
            row.size
            for row in partitioned_model.questions(skewed_docs, 20, max_lookups)
            .where("kind = 'question'")
            .collect()
        )

    assert count_lookups(2**40) >= 500 and count_lookups(32) == 0
    assert counted(
        partitioned_model.score(skewed_docs, 20, most_questions=32)
    ) == counted(partitioned_model.score(skewed_docs, 20, 2**40))


def test_counts_and_base_scores_match_brute_force_on_edge_cases(spark):
    training_rows = make_edge_case_rows()[::2]
    rows = [(doc_id, text) for doc_id, text in make_edge_case_rows() if doc_id != 9]
    counts = Counter(token for _, text in training_rows for token in tokenize(text))

    def compute_expected_row(doc_id, text) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return doc_id, len(token_counts), np.count_nonzero(token_counts), base_score

    model = fit_language_model(
        documents(spark, training_rows),
        SamplerConfig(burn_in=0, samples=1),
        part_bytes=100_000,
    )
    scored = model.score(documents(spark, [*rows, (7, "same id")])).collect()
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    assert_same_rows(
        [row[:4] for row in scored],
        [compute_expected_row(*row) for row in [*rows, (7, "same id")]],
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_all_tokens_are_unknown_when_training_data_is_empty(spark):
    model = fit_language_model(
        documents(spark, []), SamplerConfig(burn_in=0, samples=1)
    )
    assert counted(model.score(documents(spark, [(1, "two words")]))) == {
        (1, 3, 0, 0.0, 0.0, 1.0): 1
    }
    assert model.score(documents(spark, [])).count() == 0
