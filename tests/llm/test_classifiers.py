"""Test the quality and toxicity classifiers on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, expr, lit

from tests.building import make_df
from tests.llm.corpus import (
    counted,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm import queries
from txmart.llm.arrays import Ragged
from txmart.llm.quality import FourierFeatures, fit_quality, fit_isotonic
from txmart.llm.toxicity import (
    Evidence,
    SpilledFeatures,
    fit_chain,
    fit_toxicity_chain,
    screen_features,
    hash_text_features,
)

# Nonsense words used as placeholders for abusive language.
INSULTS = ["grobnik", "grobniks", "snarfle"]
THREATS = ["zappity", "whomp"]
CATEGORIES = ["insult", "threat", "toxic"]
TOXIC_LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_junk_text(seed: int) -> str:
    words = generate_text(seed).split()
    return [" ".join(words[:3] * 40), "!! ".join(words).upper(), " ### ".join(words)][
        seed % 3
    ]


def comment(seed: int) -> tuple[str, tuple[int, int, int]]:
    rng = random.Random(seed)
    insult = int(rng.random() < 0.15)
    threat = int(rng.random() < 0.1)
    toxic_words = [rng.choice(INSULTS)] * insult + [rng.choice(THREATS)] * threat
    return " ".join([generate_text(seed, 40), *toxic_words]), (
        insult,
        threat,
        insult | threat,
    )


def to_ragged(*texts: str) -> Ragged:
    return Ragged.of_bytes(pa.array(texts))


def extract_cues(text: str) -> set[int]:
    return set(hash_text_features(to_ragged(text)).values.tolist())


def select_significant_cues(rows: list[tuple[str, int]]) -> set[int]:
    """Return the features that are significantly more frequent in toxic texts (G-test, p <= 0.001)."""
    class_counts = Counter(toxic for _, toxic in rows)
    doc_frequencies = Counter(
        (feature, toxic) for text, toxic in rows for feature in extract_cues(text)
    )

    def is_significant(feature: int) -> bool:
        counts = [doc_frequencies[feature, toxic] for toxic in (0, 1)]
        contingency = [
            counts,
            [class_counts[toxic] - counts[toxic] for toxic in (0, 1)],
        ]
        cells = [
            (row[toxic], sum(row) * class_counts[toxic] / len(rows))
            for row in contingency
            for toxic in (0, 1)
        ]
        statistic = 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in cells
            if observed
        )
        return (
            counts[1] * class_counts[0] > counts[0] * class_counts[1]
            and statistic >= 10.83
        )

    return {feature for feature, _ in doc_frequencies if is_significant(feature)}


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 6))
    features = FourierFeatures.drawn(np.zeros(6), np.ones(6), 20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 6))
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_matches_max_min_of_weighted_means():
    means, weights = np.random.default_rng(2).random((2, 25))

    def weighted_mean(low: int, high: int) -> float:
        return np.average(means[low : high + 1], weights=weights[low : high + 1])

    expected = [
        max(
            min(weighted_mean(low, high) for high in range(i, 25))
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic(means, weights) == pytest.approx(expected)


def test_quality_model_rejects_held_out_junk_and_scores_edge_cases(spark):
    rows = [
        (seed, generate_junk_text(seed) if seed % 5 == 0 else generate_text(seed))
        for seed in range(100, 400)
    ]
    labels = [(seed, int(seed % 5 > 0)) for seed in range(100, 300)] + [
        (7, 1),
        (7, 0),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    model = fit_quality(
        documents(spark, rows + make_edge_case_rows()),
        make_df(spark, "doc_id long, quality int", labels),
    )
    held_out_docs = documents(spark, rows[200:])
    assert counted(model.accepted(held_out_docs)) == counted(
        held_out_docs.where("doc_id % 5 > 0")
    )
    scores = (
        documents(spark, make_edge_case_rows())
        .select(coalesce("text", lit("")), model.score())
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scores) and len(set(scores)) == len(
        dict(scores)
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(8, 1)], 1.0)])
def test_accepts_all_documents_with_zero_or_one_label(spark, labels, score):
    docs = documents(spark, make_edge_case_rows())
    model = fit_quality(docs, make_df(spark, "doc_id long, quality int", labels))
    assert counted(model.accepted(docs).select(model.score())) == {
        (score,): len(make_edge_case_rows())
    }


def test_predicts_quality_for_held_out_sample_documents(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions = queries.quality_classifier(spark, sample_dir).join(labels, "doc_id")
    recalls = (
        predictions.where("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def test_predicts_each_category_for_held_out_comments(spark):
    comments = {seed: comment(seed) for seed in range(100, 900)}
    labels = [(seed, *comments[seed][1]) for seed in range(100, 700)]
    edge_case_labels = [
        (1, 0, 0, 0),
        (7, 0, None, 0),
        (7, 0, 0, 0),
        (8, None, None, None),
        (None, 1, 1, 1),
    ]
    padded_row = (1000, f"{generate_text(1, 5000)} snarfle")
    docs = documents(
        spark,
        [
            *((seed, text) for seed, (text, _) in comments.items()),
            *make_edge_case_rows(),
            padded_row,
        ],
    )
    chain = fit_toxicity_chain(
        docs,
        make_df(spark, TOXIC_LABELS_SCHEMA, labels + edge_case_labels),
        CATEGORIES,
        most_examples=550,
    )
    expected = {seed: targets for seed, (_, targets) in comments.items()} | {
        1000: (1, 0, 1)
    }
    for doc_id, scores in (
        docs.where("doc_id NOT BETWEEN 100 AND 699")
        .select("doc_id", chain.scores())
        .collect()
    ):
        assert tuple(int(score >= 0.5) for score in scores) == expected.get(
            doc_id, (0, 0, 0)
        )
    assert chain.links[-1].weights[-4:-2].min() > 1


def test_chain_trains_on_upstream_predictions_instead_of_labels():
    labels = np.random.default_rng(3).integers(2, size=400).astype(float)
    empty_features = Evidence(
        Ragged(np.empty(0, np.int16), np.zeros(401, np.int64)),
        np.empty(0),
        np.zeros(400),
    )
    feature_masks = np.empty((5, 0), bool)
    fold_ids = np.arange(400) % 4
    _, second_model = fit_chain(
        empty_features,
        feature_masks,
        np.column_stack([labels, labels]),
        fold_ids,
        penalty=0.5,
    )
    assert second_model.weights[0] < 0.1


def test_feature_screening_does_not_leak_held_out_fold_labels(spark):
    def select_features_per_fold(flipped_fold: int | None) -> list[set[int]]:
        comments = [(*comment(seed), seed % 3) for seed in range(150)]
        rows = [
            (text, targets[-1] ^ (fold == flipped_fold), fold)
            for text, targets, fold in comments
        ]
        features, feature_masks = screen_features(
            make_df(spark, "text string, toxic long, fold int", rows), folds=3
        )
        selected = [set(features[mask].tolist()) for mask in feature_masks]
        assert selected == [
            select_significant_cues([row[:2] for row in rows if row[2] != held_out])
            for held_out in range(4)
        ]
        return selected

    baseline = select_features_per_fold(None)
    flipped = select_features_per_fold(1)
    assert all(baseline)
    assert [
        before == after for before, after in zip(baseline, flipped, strict=True)
    ] == [False, True, False, False]


def test_training_deduplicates_copies_of_a_long_toxic_text(spark):
    def fit_model(rows: list[tuple[int, str, tuple]]):
        labels = make_df(
            spark,
            TOXIC_LABELS_SCHEMA,
            [(doc_id, *targets) for doc_id, _, targets in rows],
        )
        return fit_toxicity_chain(
            documents(spark, [row[:2] for row in rows]),
            labels,
            CATEGORIES,
            most_examples=601,
        )

    long_text = generate_text(2, 4000)
    originals = [
        *((seed, *comment(seed)) for seed in range(100, 700)),
        (1000, f"{long_text} snarfle", (1, 0, 1)),
    ]
    duplicates = [
        (seed, f"{replace_words(long_text, seed, seed % 2 * 5)} snarfle", (1, 0, 1))
        for seed in range(1001, 1301)
    ]
    model_with_duplicates = fit_model(originals + duplicates)
    texts, expected = zip(*map(comment, range(700, 900)))
    scores = model_with_duplicates.probabilities(to_ragged(*texts))
    assert np.count_nonzero((scores >= 0.5) != expected) == 0
    assert scores == pytest.approx(
        fit_model(originals).probabilities(to_ragged(*texts))
    )


def test_training_keeps_near_duplicates_with_different_labels(spark):
    rows = [
        (2 * seed + toxic, generate_text(seed) + " snarfle" * toxic)
        for seed in range(40)
        for toxic in (0, 1)
    ]
    labels = make_df(
        spark, "doc_id long, toxic int", [(doc_id, doc_id % 2) for doc_id, _ in rows]
    )
    chain = fit_toxicity_chain(documents(spark, rows), labels, ["toxic"])
    clean_score, toxic_score = chain.probabilities(
        to_ragged(generate_text(50), f"{generate_text(50)} snarfle")
    ).ravel()
    assert clean_score < 0.1 and toxic_score > 0.9


def test_feature_screening_does_not_cap_significant_features(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (long_text if seed < 9 else generate_text(seed), int(seed < 9), seed % 3)
        for seed in range(60)
    ]
    features, feature_masks = screen_features(
        make_df(spark, "text string, toxic long, fold int", rows), folds=3
    )
    assert set(features.tolist()) == extract_cues(long_text) and feature_masks.all()


def test_feature_indices_do_not_overflow_at_16_bits():
    long_text = " ".join(f"w{i}" for i in range(70_000))
    features = np.array(sorted(extract_cues(long_text)), np.uint64)
    indices = Evidence.of(to_ragged(long_text, "", long_text), features).cues
    assert indices.sizes.tolist() == [
        len(features),
        0,
        len(features),
    ] and np.array_equal(indices[2], np.arange(len(features)))


def test_keeps_features_significant_for_only_one_category(spark):
    rows = (
        [("whomp", 1, 1)] * 4
        + [("whomp", 0, None)] * 200
        + [("snarfle", 1, 0)] * 30
        + [("hello", 0, 0)] * 30
    )
    examples = make_df(spark, "text string, toxic int, threat int", rows).withColumn(
        "fold", lit(0)
    )
    features, _ = screen_features(examples, folds=2, labels=["toxic", "threat"])
    assert set(features.tolist()) == extract_cues("whomp snarfle")


def test_spilled_and_in_memory_features_produce_the_same_models(tmp_path):
    texts, targets = zip(*map(comment, range(300)))
    features = np.array(sorted(extract_cues(" ".join(texts))), np.uint64)
    spilled = SpilledFeatures(str(tmp_path))
    for start in range(0, 300, 70):
        spilled.add(Evidence.of(to_ragged(*texts[start : start + 70]), features))
    fit_args = (
        np.ones((5, len(features)), bool),
        np.array(targets, float),
        np.arange(300) % 4,
        0.5,
    )
    in_memory_models = fit_chain(Evidence.of(to_ragged(*texts), features), *fit_args)
    for found, expected in zip(
        fit_chain(spilled, *fit_args), in_memory_models, strict=True
    ):
        assert found.weights.max() > 0.5 and found.weights == pytest.approx(
            expected.weights, abs=0.01
        )


def test_predicts_non_toxic_when_there_are_no_labels(spark):
    chain = fit_toxicity_chain(
        documents(spark, []), make_df(spark, TOXIC_LABELS_SCHEMA, []), CATEGORIES
    )
    assert all(
        max(scores) < 0.1
        for (scores,) in documents(spark, make_edge_case_rows())
        .select(chain.scores())
        .collect()
    )
