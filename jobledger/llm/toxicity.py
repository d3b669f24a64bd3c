"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Abuse reports provide positives, but there are no confirmed negatives. Unlabelled text is a mixture
of both classes, so its risk as negatives is corrected using the class prior, and the estimate is
clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017).

The model is linear over binary word and word-prefix features. Spark computes document frequencies
over all distinct texts and selects every feature that is significantly more frequent in positives;
numpy fits the weights on a bounded sample. Weights are non-negative, so padding a toxic passage
cannot lower its score.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.arrays import (
    Ragged,
    chunk_batches,
    from_lists,
    sorted_unique_per_row,
)
from jobledger.llm.frames import (
    StepMaterializer,
    select_id_and_text,
    pack_rows,
    unpack_rows,
)
from jobledger.llm.words import tokenize_alphanumeric
from jobledger.operators.columns import with_columns, aggregate_by

# Maximum size of each training sample (positive, unlabelled). Counts and scores cover all texts.
MAX_EXAMPLES = 50_000

# Prefix lengths in bytes, used as features alongside whole words to cover inflected forms.
STEM_BYTES = (4, 5, 6)

# Feature selection thresholds: positive count, and standard deviations above the expected count.
_MIN_POSITIVES = 2
_MIN_EXCESS = 3.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_MIN_BIAS = -4.0

# Number of non-zero feature entries per training block. Keeps intermediate arrays small.
_BLOCK_VALUES = 1 << 15

# L1 penalty on a weight, in misclassified positives, for a feature with log-likelihood ratio 1.
_L1_PENALTY = 1.2

# Fraction of features dropped per step, so a word does not rely on co-occurring words.
# About one of a word and its stems remains, so a stem alone learns to flag unseen word forms.
_DROPOUT = 0.7


class ToxicityModel(NamedTuple):
    """A linear model: feature hashes, their weights, and the logit of a text with no features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score each whole text from 0 to 1. Null and empty texts get the minimum score."""
        features, weights, bias = self

        @F.arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = pd.Index(features)
            for column in columns:
                chunks = chunk_batches([pa.record_batch({"text": column})])
                logits = [
                    _logits(
                        _feature_indices(chunk["text"], feature_index), weights, bias
                    )
                    for chunk in chunks
                ]
                yield pa.array(_sigmoid(np.concatenate([[], *logits])))

        return toxicity(F.make_valid_utf8(text))


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on toxic documents and an unlabelled corpus whose toxic fraction is `prior`.

    Only the texts are used, and they are deduplicated first. Weights are fitted on at most
    `max_examples` from each input. If either input is empty or no feature distinguishes them, the
    model gives every text the same low score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    with StepMaterializer(positives.sparkSession) as materializer:
        positives = materializer.keep(_deduplicate_texts(positives, materializer))
        unlabelled = _deduplicate_texts(unlabelled, materializer)
        features, llr_scores = _select_features(positives, unlabelled)
        if not len(features):
            return ToxicityModel(features, np.empty(0), _MIN_BIAS)
        positive_examples, unlabelled_examples = (
            _collect_examples(
                _sample_by_hash(texts, max_examples), features, max_examples
            )
            for texts in (positives, unlabelled)
        )
    return ToxicityModel(
        features,
        *minimise_risk(positive_examples, unlabelled_examples, llr_scores, prior),
    )


def train_on_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Run `train` with the documents labelled 1 in `labels` (`doc_id`, `toxic`) as positives.

    All of `docs` is the unlabelled set. A 0 label is never a negative example: it is only used to
    estimate the prior, the toxic fraction of the distinct labelled texts. Null labels are ignored,
    and a 1 takes precedence when a document or its duplicates have conflicting labels.
    """
    doc_labels = aggregate_by(
        labels.dropna(subset=["doc_id", "toxic"]), ["doc_id"], toxic="max(toxic = 1)"
    )
    with StepMaterializer(docs.sparkSession) as materializer:
        doc_labels = materializer.keep(
            doc_labels.join(_with_text_hash(docs).drop("text"), "doc_id")
        )
        text_labels = aggregate_by(doc_labels, ["text_hash"], toxic="max(toxic)")
        prior = text_labels.selectExpr("coalesce(avg(int(toxic)), 0)").first()[0]
        positive_ids = materializer.keep_for_join(
            doc_labels.where("toxic").select("doc_id")
        )
        positives = select_id_and_text(docs).join(positive_ids, "doc_id", "semi")
        return train(positives, docs, prior, max_examples)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold` unchanged, including duplicates and null ids."""
    scored = pack_rows(docs, model.score(F.col("text")).alias("score"))
    return unpack_rows(scored.where(F.col("score") < threshold))


def _extract_features(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's words and word prefixes, including duplicates."""
    return tokenize_alphanumeric(texts).hashes_with_stems(STEM_BYTES)


def _feature_indices(texts: pa.Array, feature_index: pd.Index) -> Ragged:
    """Return the distinct positions of each text's features in `feature_index`."""
    features = _extract_features(texts)
    positions = feature_index.get_indexer(features.values).astype(np.int32)
    matched_idx = np.flatnonzero(positions >= 0)
    return sorted_unique_per_row(
        Ragged(positions[matched_idx], np.searchsorted(matched_idx, features.bounds))
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` sanitised to valid UTF-8, and its `text_hash`."""
    sanitised = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return sanitised.withColumn("text_hash", F.xxhash64("text"))


def _deduplicate_texts(docs: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Return each distinct `text` with its `text_hash`, comparing only texts that share a hash."""
    texts = _with_text_hash(docs).drop("doc_id")
    hash_counts = aggregate_by(texts, ["text_hash"], copies="count(1)")
    duplicate_hashes = materializer.keep_for_join(
        hash_counts.where("copies > 1").select("text_hash")
    )
    deduplicated = materializer.keep(
        texts.join(duplicate_hashes, "text_hash", "semi").distinct()
    )
    return texts.join(duplicate_hashes, "text_hash", "anti").unionByName(deduplicated)


def _sample_by_hash(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` texts by hash, or return all if there are no more than that."""
    fraction = min(1, Fraction(sample_size, max(texts.count(), 1)))
    return texts.where(F.col("text_hash") <= int(fraction * (2**64 - 1)) - 2**63)


def _document_frequencies(texts: DataFrame, count_col: str) -> DataFrame:
    """Return each `feature` of `texts` with its document frequency in the column `count_col`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            doc_features = sorted_unique_per_row(
                _extract_features(batch["text"])
            ).values
            yield pa.record_batch(
                list(np.unique(doc_features, return_counts=True)), ["feature", "docs"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_features, "feature long, docs long"
    )
    return aggregate_by(partial_counts, ["feature"], **{count_col: "sum(docs)"})


def _select_features(
    positives: DataFrame, unlabelled: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Select all features that are significantly more frequent in positives than in the corpus.

    Also returns each feature's log-likelihood ratio (LLR) of observed against expected count.
    """
    if not (n_positives := positives.count()) or not (
        corpus_size := unlabelled.count()
    ):
        return np.empty(0, np.int64), np.empty(0)
    candidates = _document_frequencies(positives, "observed").where(
        f"observed >= {_MIN_POSITIVES}"
    )
    counts = with_columns(
        candidates.join(
            _document_frequencies(unlabelled, "holders"), "feature", "left"
        ),
        expected=f"coalesce(double(holders), 0.5D) / {corpus_size} * {n_positives}",
    )
    scored = with_columns(counts, excess="(observed - expected) / sqrt(expected)")
    selected = scored.where(F.col("excess") >= _MIN_EXCESS).toArrow()
    features, observed, expected, z_scores = (
        selected[name].to_numpy()
        for name in ("feature", "observed", "expected", "excess")
    )
    llr_scores = observed * np.log(observed / expected) - observed + expected
    order = np.lexsort((features, -observed, -z_scores))
    return features[order], llr_scores[order]


def _collect_examples(texts: DataFrame, features: np.ndarray, limit: int) -> Ragged:
    """Collect at most `limit` texts to the driver, each encoded as indices into `features`."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = pd.Index(features)
        for batch in chunk_batches(batches):
            indices = _feature_indices(batch["text"], feature_index).to_arrow()
            yield pa.record_batch({"text_hash": batch["text_hash"], "held": indices})

    vectorised = texts.mapInArrow(vectorise, "text_hash long, held array<int>")
    sample = vectorised.orderBy("text_hash", "held").limit(limit)
    return from_lists(sample.toArrow()["held"])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logits(examples: Ragged, weights: np.ndarray, bias: float) -> np.ndarray:
    logits = np.full(len(examples.bounds) - 1, float(bias))
    non_empty = examples.sizes() > 0
    logits[non_empty] += np.add.reduceat(
        weights.take(examples.values), examples.bounds[:-1][non_empty]
    )
    return logits


def _iter_blocks(examples: Ragged) -> Iterator[Ragged]:
    """Yield `examples` in blocks of whole rows, each with about `_BLOCK_VALUES` values."""
    values, bounds = examples
    block_starts = np.flatnonzero(np.diff(bounds[1:] // _BLOCK_VALUES, prepend=-1))
    for start, end in pairwise([*block_starts.tolist(), len(bounds) - 1]):
        yield Ragged(
            values[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )


def _mean_score_and_gradient(
    examples: Ragged, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss of `examples` as negatives, and its gradient (bias last)."""
    total = 0.0
    gradient = np.zeros(len(parameters))
    count = len(examples.bounds) - 1
    for block in _iter_blocks(examples):
        scores = _sigmoid(_logits(block, parameters[:-1], parameters[-1]))
        logit_grads = scores * (1 - scores)
        np.add.at(gradient, block.values, np.repeat(logit_grads, block.sizes()))
        gradient[-1] += logit_grads.sum()
        total += scores.sum()
    return total / count, gradient / count


def minimise_risk(
    positives: Ragged, unlabelled: Ragged, llr_scores: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam, minimising the non-negative PU risk plus an L1 penalty.

    With s the score, the risk is prior * (1 - mean s of positives) for false negatives, plus
    max(0, mean s of unlabelled - prior * mean s of positives) for false positives. A negative
    second term can only come from overfitting, so it then contributes no gradient. Each weight's
    penalty is inversely proportional to its feature's log-likelihood ratio in `llr_scores`.
    """
    n_features = len(llr_scores)
    rng = np.random.default_rng(0)
    parameters = np.append(np.zeros(n_features), _MIN_BIAS / 2)
    lower_bounds = np.append(np.zeros(n_features), _MIN_BIAS)
    penalty = np.append(_L1_PENALTY * prior / len(positives.sizes()) / llr_scores, 0)
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = np.append(rng.random(n_features) >= _DROPOUT, True)
        positive_score, positive_grad = _mean_score_and_gradient(
            positives, parameters * keep_mask
        )
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, parameters * keep_mask
        )
        gradient = penalty - prior * positive_grad
        if unlabelled_score - prior * positive_score > 0:
            gradient += unlabelled_grad - prior * positive_grad
        gradient *= keep_mask
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS))
        parameters = np.maximum(parameters - learning_rate * direction, lower_bounds)
    return parameters[:-1], float(parameters[-1])
