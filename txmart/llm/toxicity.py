"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's features (`cues`: its words and word prefixes), its length,
and the probabilities of the preceding categories. In training those probabilities are out-of-fold predictions, so a
later model does not overestimate their reliability on unseen text. Feature weights are non-negative, so harmless
words cannot offset a toxic one.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from tempfile import TemporaryDirectory

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from txmart.llm.arrays import (
    Ragged,
    run_start_mask,
    portions,
    concat_ranges,
    struct_array,
)
from txmart.llm.frames import fields, stored, make_text_udf
from txmart.llm.minhash import NgramSimilarity
from txmart.llm.similarity_join import assign_cluster_ids
from txmart.llm.words import Words, isin_sorted, mix64

# Byte lengths of the word prefixes used as stems, to cover all inflections of a word.
_PREFIX_LENGTHS = range(4, 10)
# Minimum G statistic for a feature to be included in a model (p = 0.001).
_G_TEST_THRESHOLD = 10.83
_NUM_ITERATIONS = 150
_TYPICAL_DOC_BYTES = 1500
# Training collects examples in batches of about this size, and processes a few parts of the feature counts concurrently.
_EXAMPLES_PER_BATCH = 4096
_COUNTS_PER_PART = 2**20
_MAX_CONCURRENT_PARTS = 3


def hash_text_features(texts: Ragged) -> Ragged:
    """Hash the words and word prefixes of each text, keeping duplicates."""
    words = Words.of(texts)
    hashes = np.column_stack(
        [
            words.hashes().values,
            *(mix64(words.hashes(length).values) for length in _PREFIX_LENGTHS),
        ]
    )
    long_enough = words.lengths[:, None] >= [0, *_PREFIX_LENGTHS]
    return Ragged(hashes.ravel(), words.starts.bounds * hashes.shape[1]).where(
        long_enough.ravel()
    )


@dataclass(frozen=True)
class Evidence:
    """Sparse model inputs per text: feature indices (`cues`), feature values (`strengths`) and text `length`."""

    cues: Ragged
    strengths: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, vocab: np.ndarray) -> "Evidence":
        """Extract log-scaled feature counts and text lengths. `vocab` holds feature hashes in ascending order."""
        hashes = hash_text_features(texts)
        hashes = hashes.where(isin_sorted(hashes.values, vocab))
        pairs, counts = np.unique(
            hashes.rows() << 32 | np.searchsorted(vocab, hashes.values),
            return_counts=True,
        )
        indices = Ragged.grouped(pairs.astype(np.int32), pairs >> 32, len(texts))
        return cls(
            indices,
            np.log2(1 + counts, dtype=np.float32),
            np.log(0.1 + texts.sizes / _TYPICAL_DOC_BYTES),
        )

    @classmethod
    def collected(
        cls, examples: DataFrame, vocab: np.ndarray
    ) -> tuple["Evidence", pa.Table]:
        """Collect the examples' features and non-text columns to the driver, sorted by doc_id."""

        def extract_features(texts: Ragged) -> pa.Array:
            batch = cls.of(texts, vocab)
            return struct_array(
                cues=batch.cues.to_lists(),
                strengths=batch.cues.to_lists(batch.strengths),
                length=batch.length,
            )

        features_udf = make_text_udf(
            extract_features,
            "struct<cues: array<int>, strengths: array<float>, length: double>",
        )
        table = (
            examples.select("*", fields(features_udf("text")))
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        indices = Ragged.of_lists(table["cues"])
        feature_values = Ragged.of_lists(table["strengths"])
        return cls(indices, feature_values.values, table["length"].to_numpy()), table

    def only(self, mask: np.ndarray) -> "Evidence":
        """Return a copy with only the features selected by `mask`."""
        return Evidence(
            self.cues.where(mask[self.cues.values]),
            self.strengths[mask[self.cues.values]],
            self.length,
        )

    def parts(self) -> Iterator[tuple["Evidence", slice]]:
        """Yield all rows as a single part, matching the interface of `SpilledFeatures.parts`."""
        yield self, slice(None)


class SpilledFeatures:
    """Features spilled to a local directory, so that only the part in use is held in memory."""

    def __init__(self, folder: str):
        self._folder = folder
        self._parts = []
        self._rows = 0

    def add(self, features: Evidence) -> None:
        """Append rows, writing them to disk as one or more parts."""
        for start, end in portions(features.cues.bounds, _COUNTS_PER_PART):
            path, offsets = (
                f"{self._folder}/{len(self._parts)}.npz",
                features.cues.bounds[start : end + 1],
            )
            indices, values = (
                array[offsets[0] : offsets[-1]]
                for array in (features.cues.values, features.strengths)
            )
            np.savez(
                path,
                cues=indices,
                bounds=offsets - offsets[0],
                strengths=values,
                length=features.length[start:end],
            )
            self._parts.append((path, slice(self._rows + start, self._rows + end)))
        self._rows += len(features.length)

    def parts(self) -> Iterator[tuple[Evidence, slice]]:
        """Load and yield each part with its row range, in order."""
        for path, rows in self._parts:
            with np.load(path) as saved:
                yield Evidence(
                    Ragged(saved["cues"], saved["bounds"]),
                    saved["strengths"],
                    saved["length"],
                ), rows


class _InvertedIndex:
    """Postings lists of feature values, stored in a local file that is re-read on each use."""

    def __init__(self, path: str, features: Evidence):
        order = np.argsort(features.cues.values, kind="stable")
        np.array(
            [features.cues.rows()[order], features.strengths[order].view(np.int32)],
            np.int32,
        ).tofile(path)
        self.cues, self.starts, self.sizes = np.unique(
            features.cues.values[order], True, return_counts=True
        )
        self._path = path

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature value of each posting."""
        row_indices, values = np.fromfile(self._path, np.int32).reshape(2, -1)
        return row_indices.astype(np.intp), values.view(np.float32)


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression for one category. Weight order: text features, preceding categories, length, bias."""

    weights: np.ndarray

    def probabilities(
        self, features: Evidence, previous_probs: np.ndarray
    ) -> np.ndarray:
        logits = features.cues.sums(
            self.weights.take(features.cues.values) * features.strengths
        )
        logits += (
            previous_probs @ self.weights[-2 - previous_probs.shape[1] : -2]
            + features.length * self.weights[-2]
        )
        return _sigmoid(logits + self.weights[-1])


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in the order they are applied."""

    categories: Sequence[str]
    cues: np.ndarray
    links: Sequence[CategoryModel]

    def probabilities(self, texts: Ragged) -> np.ndarray:
        features = Evidence.of(texts, self.cues)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probabilities(features, probs)])
        return probs

    def scores(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities, based only on the full text. Null is treated as empty."""

        def score_batch(texts: Ragged) -> pa.Array:
            return struct_array(
                **dict(zip(self.categories, self.probabilities(texts).T, strict=True))
            )

        return make_text_udf(
            score_batch,
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>",
        )(text)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    most_examples: int = 50_000,
    folds: int = 4,
    penalty: float = 0.5,
) -> ToxicityChain:
    """Fit a chain on the 0/1 columns `categories` of `labels`, in that order, joined to `docs` on doc_id.

    Each cluster of exact and near duplicates is reduced to one example per distinct label combination, since the few
    words that distinguish a near duplicate may be what makes it toxic. At most `most_examples` examples are used,
    sampled by a hash of their id. Feature selection runs on the executors, once on all examples and once with each of
    the `folds` held out, and only the per-example counts of the selected features are collected to the driver.

    Duplicate doc_ids resolve to the maximum label and the minimum text. A null label excludes the document from that
    category only, and a null doc_id excludes it from all. A category with no labels gets a low probability for
    every text.
    """
    label_array = F.array(
        *(F.max(col(name).cast("double")) for name in categories)
    ).alias("marks")
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(label_array)
        .where("doc_id IS NOT NULL AND array_max(marks) IS NOT NULL")
    )
    labelled = docs.select("doc_id", "text").join(stored(valid_labels), "doc_id")
    labelled = stored(
        labelled.groupBy("doc_id", "marks").agg(F.min("text").alias("text"))
    )
    clustered = labelled.drop("text").join(
        assign_cluster_ids(labelled, NgramSimilarity()), "doc_id"
    )
    deduplicated = clustered.groupBy("class_id", "marks").agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled = deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(most_examples)
    # Assign near duplicates to the same fold to prevent leakage into out-of-fold predictions.
    sampled = stored(
        sampled.select("doc_id", pmod(F.hash("class_id"), lit(folds)).alias("fold"))
    )
    # Sort by fold so that a batch rarely counts a feature for more than one fold.
    examples = stored(
        labelled.join(broadcast(sampled), "doc_id").sortWithinPartitions("fold")
    )
    vocab, fold_masks = screen_features(
        examples, folds, [col("marks")[i] for i in range(len(categories))]
    )
    with TemporaryDirectory(prefix="txmart-evidence-") as folder:
        features = SpilledFeatures(folder)
        label_tables = []
        num_batches = examples.count() // _EXAMPLES_PER_BATCH + 1
        for batch_id in range(num_batches):
            batch, table = Evidence.collected(
                examples.where(f"pmod(xxhash64(doc_id), {num_batches}) = {batch_id}"),
                vocab,
            )
            features.add(batch)
            label_tables.append(table.select(["marks", "fold"]))
        label_lists, fold_ids = pa.concat_tables(label_tables).columns
        targets = (
            label_lists.combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(categories))
        )
        return ToxicityChain(
            tuple(categories),
            vocab,
            fit_chain(features, fold_masks, targets, fold_ids.to_numpy(), penalty),
        )


def fit_chain(
    features: Evidence | SpilledFeatures,
    fold_masks: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> list[CategoryModel]:
    """Fit one model per column of `targets` (NaN is unlabelled), using earlier models' out-of-fold predictions as inputs.

    `fold_masks` comes from `screen_features`, so a model's feature selection is also independent of its held-out rows.
    """
    models, previous_probs, folds = [], np.empty((len(targets), 0)), len(fold_masks) - 1
    for position, labels in enumerate(targets.T, 1):
        held_out = np.arange(0 if position < targets.shape[1] else folds, folds + 1)
        train_masks = ~np.isnan(labels) & (fold_ids != held_out[:, None])
        train_labels = np.where(train_masks, labels, 0.0)
        feature_masks = fold_masks[held_out] & _select_model_features(
            features, fold_masks.shape[1], train_masks, train_labels
        )
        *fold_models, final_model = _fit_category_models(
            features, feature_masks, previous_probs, train_masks, train_labels, penalty
        )
        models.append(final_model)
        if fold_models:
            oof_probs = np.empty(len(labels))
            for part, rows in features.parts():
                fold_probs = np.array(
                    [
                        model.probabilities(part, previous_probs[rows])
                        for model in fold_models
                    ]
                )
                oof_probs[rows] = fold_probs[
                    fold_ids[rows], np.arange(len(part.length))
                ]
            previous_probs = np.column_stack([previous_probs, oof_probs])
    return models


def _select_model_features(
    features: Evidence | SpilledFeatures,
    num_features: int,
    train_masks: np.ndarray,
    train_labels: np.ndarray,
) -> np.ndarray:
    """Return a mask per model of the features significantly associated with positive labels in its training rows."""
    doc_counts, toxic_counts = np.zeros((2, len(train_masks), num_features))
    for part, rows in features.parts():
        for counts, flags in ((doc_counts, train_masks), (toxic_counts, train_labels)):
            counts += [
                np.bincount(
                    part.cues.values, mask.repeat(part.cues.sizes), num_features
                )
                for mask in flags[:, rows]
            ]
    return (
        np.array(
            list(
                map(
                    _g_statistic,
                    toxic_counts,
                    doc_counts,
                    train_labels.sum(axis=1),
                    train_masks.sum(axis=1),
                )
            )
        )
        >= _G_TEST_THRESHOLD
    )


def _fit_category_models(
    features: Evidence | SpilledFeatures,
    feature_masks: np.ndarray,
    previous_probs: np.ndarray,
    train_masks: np.ndarray,
    train_labels: np.ndarray,
    penalty: float,
) -> list[CategoryModel]:
    """Minimise the L1-regularised log loss of the training rows using resilient propagation (Rprop).

    `feature_masks`, `train_masks` and `train_labels` have one row per model. All models share one data pass per step.
    """

    def compute_gradients(part: tuple[_InvertedIndex, np.ndarray, slice]) -> np.ndarray:
        postings, dense_features, rows = part
        row_indices, values = postings.read()
        gradients = np.zeros_like(weights)
        terms = np.empty_like(values)
        for model, model_weights in enumerate(weights):
            # Most weights are 0 and add nothing to the logits, but every feature still has a gradient.
            active = np.flatnonzero(model_weights[postings.cues])
            positions = concat_ranges(postings.starts[active], postings.sizes[active])
            weighted = (
                model_weights[postings.cues[active]].repeat(postings.sizes[active])
                * values[positions]
            )
            logits = (
                np.bincount(row_indices[positions], weighted, len(dense_features))
                + dense_features @ model_weights[num_features:]
            )
            errors = (
                train_masks[model, rows] * _sigmoid(logits) - train_labels[model, rows]
            )
            np.multiply(
                errors.astype(np.float32).take(row_indices, out=terms, mode="wrap"),
                values,
                out=terms,
            )
            gradients[model, postings.cues] = np.add.reduceat(terms, postings.starts)
            gradients[model, num_features:] = errors @ dense_features
        return gradients

    (num_models, num_features), parts = feature_masks.shape, []
    weights = np.zeros((num_models, num_features + previous_probs.shape[1] + 2))
    step_sizes = np.full_like(weights, 0.1)
    prev_signs = np.zeros_like(weights)
    with TemporaryDirectory(prefix="txmart-fit-") as folder, ThreadPoolExecutor(
        _MAX_CONCURRENT_PARTS
    ) as pool:
        for part_id, (part_features, rows) in enumerate(features.parts()):
            dense_features = np.column_stack(
                [
                    previous_probs[rows],
                    part_features.length,
                    np.ones(len(part_features.length)),
                ]
            )
            parts.append(
                (
                    _InvertedIndex(
                        f"{folder}/{part_id}",
                        part_features.only(feature_masks.any(axis=0)),
                    ),
                    dense_features,
                    rows,
                )
            )
        for _ in range(_NUM_ITERATIONS):
            gradients = sum(pool.map(compute_gradients, parts), np.zeros_like(weights))
            gradients[:, :num_features] *= feature_masks
            gradients[:, :-2] += penalty
            # Weak priors on the length weight and bias give an unlabelled category a low probability at any length.
            gradients[:, -2] += weights[:, -2]
            gradients[:, -1] += 0.01 * (weights[:, -1] + 5)
            signs = np.sign(gradients)
            step_sizes = np.clip(
                step_sizes
                * np.choose((signs * prev_signs).astype(int) + 1, (0.5, 1, 1.2)),
                1e-6,
                1,
            )
            prev_signs = signs * (signs * prev_signs >= 0)
            weights -= prev_signs * step_sizes
            weights[:, :-2] = weights[:, :-2].clip(0)
    return [CategoryModel(model_weights.copy()) for model_weights in weights]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _g_statistic(
    toxic: np.ndarray, holding: np.ndarray, all_toxic: float, total: float
) -> np.ndarray:
    """Return the G statistic of features in `holding` documents, `toxic` of them toxic; 0 unless above the base rate."""
    observed = np.array(
        [
            toxic,
            holding - toxic,
            all_toxic - toxic,
            total - all_toxic - holding + toxic,
        ],
        float,
    )
    base_rate = all_toxic / max(total, 1)
    expected = np.array(
        [
            count * rate
            for count in (holding, total - holding)
            for rate in (base_rate, 1 - base_rate)
        ]
    )
    statistic = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    return statistic * (observed[0] > expected[0])


def screen_features(
    examples: DataFrame, folds: int, labels: Sequence[Column | str] = ("toxic",)
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features that pass the G-test for any of the 0/1 `labels`. `examples` also needs `text` and `fold`.

    Returns the sorted feature hashes and a mask of the features selected with each fold held out: one row per fold,
    plus a final row with none held out. A null label excludes the row from that label's counts.
    """
    flags = [
        flag for label in labels for flag in (coalesce(label, lit(0)), isnotnull(label))
    ]
    flag_names = [
        f"{name}_{i}" for i in range(len(labels)) for name in ("toxic", "holding")
    ]
    flagged = examples.select(
        "text",
        "fold",
        *(flag.cast("long").alias(name) for flag, name in zip(flags, flag_names)),
    )
    fold_totals = np.zeros((folds + 1, len(flag_names)), np.int64)
    for fold, *counts in flagged.groupBy("fold").sum(*flag_names).collect():
        fold_totals[fold] = counts

    @arrow_udf("array<int>")
    def find_significant_folds(fold_counts: pa.Array) -> pa.Array:
        counts = np.zeros((len(fold_counts), *fold_totals.shape), np.int64)
        counts[:, :folds] = (
            fold_counts.flatten().to_numpy().reshape(-1, folds, len(flag_names))
        )
        overall_counts = counts.sum(axis=1)
        is_significant = np.zeros(counts.shape[:2], bool)
        for fold_id in range(folds + 1):
            train_counts = (overall_counts - counts[:, fold_id]).T
            train_totals = fold_totals.sum(axis=0) - fold_totals[fold_id]
            for label_counts in zip(
                train_counts[::2],
                train_counts[1::2],
                train_totals[::2],
                train_totals[1::2],
            ):
                is_significant[:, fold_id] |= (
                    _g_statistic(*label_counts) >= _G_TEST_THRESHOLD
                )
        rows, held_out = np.nonzero(is_significant)
        return Ragged.grouped(
            held_out.astype(np.int32), rows, len(is_significant)
        ).to_lists()

    schema = ", ".join(f"{name} long" for name in ("cue", "fold", *flag_names))
    partial_counts = flagged.mapInArrow(
        lambda batches: _count_features(batches, folds, flag_names), schema
    )
    fold_counts = F.array(
        *(
            expr(f"sum(if(fold = {fold_id}, {name}, 0))")
            for fold_id in range(folds)
            for name in flag_names
        )
    )
    feature_counts = partial_counts.groupBy("cue").agg(
        fold_counts.alias("by_fold"),
        expr(f"sum({' + '.join(flag_names[::2])}) AS toxic"),
    )
    selected = stored(
        feature_counts.where("toxic > 0").select(
            "cue", explode(find_significant_folds("by_fold")).alias("left_out")
        )
    )
    hashes, held_out = (column.to_numpy() for column in selected.toArrow().columns)
    vocab, indices = np.unique(hashes.view(np.uint64), return_inverse=True)
    fold_masks = np.zeros((folds + 1, len(vocab)), bool)
    fold_masks[held_out, indices] = True
    return vocab, fold_masks


def _count_features(
    batches: Iterator[pa.RecordBatch], folds: int, flag_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the 0/1 columns per fold over the documents containing each feature, a few megabytes of text at a time."""
    for batch in batches:
        for texts in Ragged.of_bytes(batch["text"]).portions(2**21):
            hashes = hash_text_features(texts)
            fold_ids = batch["fold"].to_numpy()
            vocab, codes = np.unique(hashes.values.view(np.int64), return_inverse=True)
            pairs = np.sort(
                (codes * folds + fold_ids[hashes.rows()]) * len(texts) + hashes.rows()
            )
            group_keys, rows = np.divmod(pairs[run_start_mask(pairs)], len(texts))
            postings = Ragged(
                rows, np.append(np.flatnonzero(run_start_mask(group_keys)), len(rows))
            )
            codes, group_folds = np.divmod(group_keys[postings.bounds[:-1]], folds)
            counts = {
                name: postings.sums(batch[name].to_numpy()[rows]) for name in flag_names
            }
            yield pa.record_batch({"cue": vocab[codes], "fold": group_folds, **counts})
            batch = batch.slice(len(texts))
