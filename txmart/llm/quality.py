"""A quality classifier: kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed number of columns. Each
task accumulates the normal equations for its rows, so training uses every labelled document while only one small
matrix per fold is collected to the driver. Isotonic regression on out-of-fold scores then maps scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor

from txmart.llm.arrays import Ragged, run_start_mask
from txmart.llm.common_words import STOP_WORDS
from txmart.llm.frames import select_id_and_text, stored, make_text_udf
from txmart.llm.words import Words, isin_sorted, hash_ngrams, hash_distinct_words
from txmart.operators.joins import apply_bloom_filter
from txmart.session import estimate_num_partitions

# The fraction of a text in each byte class is a statistic. All other visible ASCII characters form one extra class.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_MAX_Z_SCORE = 5
_SCORE_BINS = 1000


def compute_document_statistics(texts: Ragged) -> np.ndarray:
    """Return one row of statistics per text: length, character and word composition, and repetition."""
    num_texts = len(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        texts.rows() * num_classes + _CLASS_OF_BYTE.take(texts.values),
        minlength=num_texts * num_classes,
    )
    words = Words.of(texts)
    hashes = words.hashes()
    repeats_previous = ~run_start_mask(hashes.values) & ~run_start_mask(hashes.rows())
    word_metrics = (
        np.log(words.lengths),
        words.lengths <= 3,
        isin_sorted(hashes.values, hash_distinct_words(STOP_WORDS)),
        repeats_previous,
    )
    return np.column_stack(
        [
            np.log1p(texts.sizes),
            class_counts.reshape(num_texts, num_classes)
            / np.maximum(texts.sizes, 1)[:, None],
            *(
                hashes.sums(metric) / np.maximum(hashes.sizes, 1)
                for metric in word_metrics
            ),
            *(_duplicate_fraction(hash_ngrams(hashes, length)) for length in (1, 2, 5)),
        ]
    )


def _duplicate_fraction(hashes: Ragged) -> np.ndarray:
    row_hash_keys = np.sort(hashes.rows() << 40 | (hashes.values >> 24).view(np.int64))
    return hashes.sums(~run_start_mask(row_hash_keys)) / np.maximum(hashes.sizes, 1)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel over standardised statistics, plus an intercept."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, mean: np.ndarray, std: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample the random frequencies.

        The kernel variance is the number of statistics, which is half the mean squared distance between two documents.
        """
        frequencies = np.random.default_rng(seed).normal(
            0, len(mean) ** -0.5, (len(mean), num_features // 2)
        )
        return cls(mean, np.maximum(std, 0.01), frequencies)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic score-to-probability calibration curve. An unfitted model scores every text 0.5."""

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def probabilities(self, texts: Ragged) -> np.ndarray:
        if self.features is None:
            return np.full(len(texts), 0.5)
        return np.interp(
            self.features(compute_document_statistics(texts)) @ self.weights,
            *self.curve,
        ).round(6)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based only on the text. Null is treated as empty."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )(text)

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return docs.where(self.score() >= threshold)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    reg_param: float = 0.1,
    num_folds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with `num_features` Fourier features on all documents with a `quality` of 0 or 1 in `labels`.

    Multiple labels for a doc_id are averaged and applied to each of its rows. Null labels and ids are ignored.
    With no training examples, every text scores 0.5 and is therefore accepted. Text is never shuffled, and a Bloom
    filter avoids computing statistics for most unlabelled documents.
    """
    targets = labels.selectExpr("bigint(doc_id) AS doc_id", "double(quality) AS target")
    targets = stored(
        targets.groupBy("doc_id").agg(avg("target").alias("target")).dropna()
    )
    statistics_udf = make_text_udf(
        lambda texts: _to_list_array(compute_document_statistics(texts)),
        "array<double>",
    )
    candidates = apply_bloom_filter(select_id_and_text(docs), targets.select("doc_id"))
    labelled = candidates.select(
        "doc_id", statistics_udf("text").alias("statistics")
    ).join(targets, "doc_id")
    examples = stored(
        labelled.selectExpr(
            "statistics", "target", f"pmod(xxhash64(doc_id), {num_folds}) AS fold"
        )
    )
    if examples.isEmpty():
        return QualityModel()
    examples = examples.coalesce(estimate_num_partitions(examples))
    vector = array_to_vector("statistics")
    mean, std = examples.agg(Summarizer.mean(vector), Summarizer.std(vector)).first()
    feature_map = FourierFeatures.drawn(
        mean.toArray(), std.toArray(), num_features, seed
    )
    fold_equations = _build_normal_equations(examples, feature_map, num_folds)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, reg_param)
            for held_out in fold_equations
        ]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_equations, reg_param),
        _fit_calibration(examples, feature_map, out_of_fold_weights),
    )


def fit_isotonic(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to the weighted means, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights, strict=True):
        total, length = mean * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, length = np.add(pools.pop(), (total, weight, length))
        pools.append((total, weight, int(length)))
    return np.repeat(
        [total / weight for total, weight, _ in pools],
        [length for _, _, length in pools],
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _extract_examples(
    batch: pa.RecordBatch, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = Ragged.of_lists(batch["statistics"]).values.reshape(
        len(batch), len(feature_map.mean)
    )
    return feature_map(statistics), batch["target"].to_numpy(), batch["fold"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, num_folds: int
) -> np.ndarray:
    """Return the Gram matrix X'X of each fold, with X'y appended as the last column."""
    dim = 2 * feature_map.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_folds, dim, dim + 1))
        for batch in batches:
            features, targets, fold_ids = _extract_examples(batch, feature_map)
            for fold in range(num_folds):
                sums[fold] += (
                    features[fold_ids == fold].T
                    @ np.column_stack([features, targets])[fold_ids == fold]
                )
        yield pa.record_batch(
            {
                "row": np.arange(num_folds * dim),
                "sums": _to_list_array(sums.reshape(-1, dim + 1)),
            }
        )

    partial_sums = examples.mapInArrow(sum_partition, "row long, sums array<double>")
    rows = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([rows[row].toArray() for row in range(num_folds * dim)]).reshape(
        num_folds, dim, dim + 1
    )


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit the isotonic calibration curve on the out-of-fold scores of all examples, grouped into narrow bins."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, targets, fold_ids = _extract_examples(batch, feature_map)
            yield pa.record_batch(
                {
                    "score": (features * out_of_fold_weights[fold_ids])
                    .sum(axis=1)
                    .clip(-1, 2),
                    "target": targets,
                }
            )

    bins = examples.mapInArrow(score_batches, "score double, target double").groupBy(
        floor(col("score") * _SCORE_BINS)
    )
    _, scores, means, counts = np.array(
        sorted(bins.agg(avg("score"), avg("target"), count("*")).collect())
    ).T
    return scores, fit_isotonic(means, counts).clip(0, 1)
