"""Toxicity classifier regularized against bias toward texts that merely mention an identity group.

The model is a noisy-OR over a text's distinct words and word stems: each feature has a non-negative weight, and the
score is ``1 - exp(-sum of weights)``. A single insult is therefore not diluted in a long text. Training adds a
counterfactual pairing penalty (Garg et al., AIES 2019): identity terms in the labelled sentences are swapped, and any
resulting change in a sentence's summed weights is penalized.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    map_text_batches,
    configure_workers,
    iter_slices,
)
from claimloom.llm.corpus import sample_labels, texts, text_or_empty
from claimloom.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactual_pairs
from claimloom.llm.hashing import Words
from claimloom.scratch import materialize_to_table

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
STEM_LENGTHS = (4, 5)
# A feature is selected if most texts containing it are toxic and its p-value is at most this level.
SIGNIFICANCE = 1e-3
# L1 penalty per unit of weight, expressed as a pseudo-count of non-toxic texts containing the feature.
SPARSITY = 0.2
N_ITERATIONS = 400
_PAIRS_PER_BATCH = 32


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Noisy-OR model with selected word and stem hashes (``cues``), their ``weights`` and a bias (``background``)."""

    cues: np.ndarray
    weights: np.ndarray
    background: float

    def scores(self, batch: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices = _match_selected_features(batch, self.cues)
        return -np.expm1(
            -self.background
            - np.bincount(text_indices, self.weights[feature_indices], len(batch))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    fairness: float = 20.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_examples`` documents that have a ``toxic`` label.

    ``fairness`` weights the squared difference of each counterfactual pair against the log-likelihood; 0 disables the
    penalty. Feature counting and pair generation run in Spark. Non-toxic texts affect the likelihood only through
    those counts, so the solver needs per-example features only for the toxic examples.

    Null labels are skipped. Texts are deduplicated and treated as toxic if any duplicate is. If there are no toxic
    examples, every score is 0.
    """
    configure_workers(docs.sparkSession)
    labelled = texts(docs).join(sample_labels(labels, "toxic", max_examples), "doc_id")
    examples = materialize_to_table(
        labelled.groupBy("text").agg(F.max("positive").alias("toxic")),
        "toxicity-examples",
    )
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)

    cues, n_clean = _select_features(examples, n_toxic / n_examples)
    feature_lists = map_text_batches(
        docs.sparkSession,
        F.col("text"),
        partial(_build_feature_lists, cues=cues),
        "array<int>",
    )
    toxic_matrix = _to_sparse_counts(
        examples.where("toxic").select(feature_lists.alias("cues"), F.lit(1).alias("n"))
    )
    count_diffs = partial(
        _count_counterfactual_diffs, cues=cues, identity_terms=identity_terms
    )
    diff_matrix = _to_sparse_counts(
        examples.select("text").mapInArrow(count_diffs, "cues array<int>, n long")
    )
    weights = _fit_weights(
        toxic_matrix,
        np.append(n_clean, n_examples - n_toxic) + SPARSITY,
        diff_matrix,
        fairness,
    )
    is_active = weights[:-1] > 1e-4
    return ToxicityModel(cues[is_active], weights[:-1][is_active], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the text. Does not shuffle.

    Every row is scored on its full text, regardless of length, id or duplicates. Null and empty texts get the model's
    minimum score. Other columns are preserved, but an existing ``score`` column is overwritten.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.scores(batch.to_pylist()))

    return docs.withColumn(
        "score",
        map_text_batches(docs.sparkSession, text_or_empty(), score_batch, "double"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def _extract_features(batch: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(batch)
    text_indices, hashes = zip(
        (words.owners, words.hashes()), *map(words.stems, STEM_LENGTHS)
    )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _distinct_pairs(
    text_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | feature_indices)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)


def _match_selected_features(
    batch: Sequence[str], cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for the selected features in each text."""
    text_indices, features = _extract_features(batch)
    feature_indices = pc.index_in(features, pa.array(cues)).fill_null(-1).to_numpy()
    return _distinct_pairs(
        text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(
            get_bytes_and_offsets(batch["text"])[1], 4 * SLICE_BYTES
        ):
            text_indices, features = _extract_features(batch["text"][rows].to_pylist())
            encoded = pa.array(features).dictionary_encode()
            text_indices, feature_indices = _distinct_pairs(
                text_indices, encoded.indices.to_numpy()
            )
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_indices]
            counts = [
                np.bincount(indices, minlength=len(encoded.dictionary))
                for indices in (feature_indices, feature_indices[is_toxic])
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", "n", "n_toxic"]
            )


def _select_features(
    examples: DataFrame, toxic_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with toxicity and the number of non-toxic examples with each."""
    n, n_toxic = F.col("n"), F.col("n_toxic")

    def kl_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(F.try_divide(count, n * expected_rate))
        ).otherwise(0)

    # Chernoff bound on the binomial tail probability.
    p_value_bound = F.exp(
        -kl_term(n_toxic, toxic_rate) - kl_term(n - n_toxic, 1 - toxic_rate)
    )
    selected = (
        examples.mapInArrow(_count_features, "feature long, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
        .where(
            (2 * n_toxic > n)
            & (n_toxic > n * toxic_rate)
            & (p_value_bound <= SIGNIFICANCE)
        )
        .select("feature", (n - n_toxic).alias("n_clean"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["n_clean"].to_numpy()


def _build_feature_lists(batch: pa.Array, cues: np.ndarray) -> pa.Array:
    text_indices, feature_indices = _match_selected_features(batch.to_pylist(), cues)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(batch) + 1)),
        feature_indices.astype(np.int32),
    )


def _count_counterfactual_diffs(
    batches: Iterator[pa.RecordBatch],
    cues: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Count counterfactual pairs by feature diff, encoding a removed feature as ``index`` and an added one as ``~index``."""
    for batch in batches:
        diff_counts = Counter()
        pairs = (
            pair
            for text in batch["text"].to_pylist()
            for pair in generate_counterfactual_pairs(text, identity_terms)
        )
        while sentences := [
            sentence for pair in islice(pairs, _PAIRS_PER_BATCH) for sentence in pair
        ]:
            feature_sets = [
                set(indices)
                for indices in _build_feature_lists(
                    pa.array(sentences), cues
                ).to_pylist()
            ]
            for before, after in zip(feature_sets[::2], feature_sets[1::2]):
                diff_counts[
                    tuple(
                        sorted(
                            [*(before - after), *(~index for index in after - before)]
                        )
                    )
                ] += 1
        schema = pa.schema({"cues": pa.list_(pa.int32()), "n": pa.int64()})
        yield pa.record_batch(
            [list(diff_counts), list(diff_counts.values())], schema=schema
        )


def _to_sparse_counts(
    feature_lists: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the distinct feature lists as a sparse COO matrix: row indices, feature indices and a count per row."""
    totals = (
        feature_lists.groupBy("cues")
        .agg(F.sum("n").alias("n"))
        .withColumn("order", F.xxhash64("cues"))
    )
    lists, counts, _ = totals.toArrow().sort_by("order").columns
    return (
        pc.list_parent_indices(lists).to_numpy(),
        pc.list_flatten(lists).to_numpy(),
        counts.to_numpy(),
    )


def _fit_weights(
    toxic_matrix: tuple, costs: np.ndarray, diff_matrix: tuple, fairness: float
) -> np.ndarray:
    """Minimize the convex loss with multiplicative updates, which keep weights positive. The last weight is the bias.

    Each weight is scaled by the ratio of the negative to the positive part of its gradient, damped by the summed
    weights of the texts that contain the feature.
    """
    (text_indices, feature_indices, n_texts), (
        diff_indices,
        signed_features,
        n_pairs,
    ) = (toxic_matrix, diff_matrix)
    text_indices = np.append(text_indices, np.arange(len(n_texts)))
    feature_indices = np.append(feature_indices, [len(costs) - 1] * len(n_texts))
    sign = np.where(signed_features < 0, -1.0, 1.0)
    diff_features = np.maximum(signed_features, ~signed_features)

    def sum_by_feature(cues: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cues, values, len(costs))

    weights = np.full(len(costs), 0.01)
    for _ in range(N_ITERATIONS):
        weight_sums = np.bincount(text_indices, weights[feature_indices]).clip(1e-9, 30)
        likelihood_grad = n_texts / np.expm1(weight_sums)
        negative_grad = sum_by_feature(feature_indices, likelihood_grad[text_indices])
        damping = (
            1
            + sum_by_feature(
                feature_indices, (likelihood_grad * weight_sums)[text_indices]
            )
            / negative_grad
        )
        signed_sum, unsigned_sum = (
            np.bincount(diff_indices, factor * weights[diff_features])[diff_indices]
            for factor in (sign, 1.0)
        )
        penalty = fairness * n_pairs[diff_indices]
        negative_grad += sum_by_feature(
            diff_features, penalty * (unsigned_sum - sign * signed_sum)
        )
        positive_grad = costs + sum_by_feature(
            diff_features, penalty * (unsigned_sum + sign * signed_sum)
        )
        weights = (
            weights * (negative_grad / positive_grad) ** (1 / (1 + damping))
        ).clip(min=1e-12)
    return weights
