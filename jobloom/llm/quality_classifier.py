"""Score text quality with logistic regression on hashed word n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). It uses per-feature learning rates and keeps a weight at exactly zero while the
magnitude of its accumulator ``z`` is below the L1 penalty.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobloom.llm.batches import (
    Words,
    offsets_to_parent_indices,
    make_text_udf,
    hash_windows,
)
from jobloom.llm.columns import sanitise_text
from jobloom.llm.sampling import draw_bounded_sample
from jobloom.llm.shipping import share
from jobloom.llm.training import train_in_shards

_SHARD_ROWS = 2500
_BATCH_SIZE = 250
# Word-shape placeholders for runs of lowercase letters, uppercase letters and digits.
_WORD_SHAPES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
# Sentinel shape hash for a word that repeats the previous word.
_REPEAT_MARKER = np.uint64(1)
# The bias feature is scaled to roughly the frequency of a very common word.
_BIAS_VALUE = 0.1


@dataclass(frozen=True)
class NgramHasher:
    """Hash word n-grams of up to ``longest`` words into 2^``bits`` buckets.

    Feature values are counts divided by the text's word count. Each n-gram is hashed both verbatim
    and by word shape, such as 'Aa,' or 'A!!', so all-caps text, symbols and keyword stuffing are
    detected even in out-of-vocabulary words.
    """

    longest: int = 2
    bits: int = 18

    @property
    def bias_slot(self) -> int:
        return 2**self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix as (rows, feature ids, values). Coordinates may repeat."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        word_to_doc = offsets_to_parent_indices(words.offsets)
        shapes = words.vocabulary
        for pattern, placeholder in _WORD_SHAPES.items():
            shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
        shape_hashes = words.respelled(shapes).hashes()
        bigram_starts = words.window_starts(2)
        shape_hashes[
            bigram_starts[word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]]
            + 1
        ] = _REPEAT_MARKER
        length_norm = 1 / np.maximum(np.diff(words.offsets), 1)

        n_texts = len(texts)
        entries = [
            (
                np.arange(n_texts),
                np.full(n_texts, self.bias_slot),
                np.full(n_texts, _BIAS_VALUE),
            )
        ]
        for size in range(1, self.longest + 1):
            starts = words.window_starts(size)
            for hashes in (word_hashes, shape_hashes):
                feature_ids = hash_windows(hashes, size)[starts] >> np.uint64(
                    64 - self.bits
                )
                entries.append(
                    (
                        word_to_doc[starts],
                        feature_ids.astype(np.int64),
                        length_norm[word_to_doc[starts]],
                    )
                )
        rows, feature_ids, values = map(np.concatenate, zip(*entries))
        return rows, feature_ids, values


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The constants are small because feature values are frequencies."""

    alpha: float = 3.0
    beta: float = 0.02
    l1: float = 1e-4
    l2: float = 1e-4

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL-Proximal weights from the accumulators."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, feature_ids: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one example, whose feature ids must be unique.

        ``state`` holds the accumulator ``z`` and the sum of squared gradients.
        """
        z, grad_sq_sum = state[:, feature_ids]
        weights = self.weights(z, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self.alpha
        state[:, feature_ids] = (
            z + gradient - sigma * weights,
            grad_sq_sum + gradient**2,
        )


@dataclass(frozen=True)
class QualityModel:
    ngrams: NgramHasher
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids, values = self.ngrams.of(texts)
        return pa.array(
            _sigmoid(np.bincount(rows, self.weights[feature_ids] * values, len(texts)))
        )


def train_quality_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    ngrams: NgramHasher = NgramHasher(),
    ftrl: FtrlConfig = FtrlConfig(),
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model in ``epochs`` passes over at most ``max_examples`` texts labelled 1 or 0.

    Unlabelled rows are ignored, null texts are treated as empty, and duplicate rows count once.
    With no labelled rows, the model scores every text 0.5.
    """
    binary_label = (col(label).cast("int") != 0).cast("int")
    examples = labelled.select(
        sanitise_text(text).alias("text"), binary_label.alias("label")
    )
    sample = draw_bounded_sample(examples, max_examples)
    initial_state = np.zeros((2, ngrams.bias_slot + 1))
    state = train_in_shards(
        sample, initial_state, partial(_train_epoch, ngrams, ftrl), epochs, _SHARD_ROWS
    )
    return QualityModel(ngrams, ftrl.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed from each row's full text only.

    Null and empty texts are scored on the bias term alone. Needs no shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: broadcast_model.value.scores(texts), pa.float64()
    )
    return docs.withColumn("quality_score", score_udf(sanitise_text(text)))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _train_epoch(
    ngrams: NgramHasher,
    ftrl: FtrlConfig,
    shard: pa.RecordBatch,
    state: np.ndarray,
    random: np.random.Generator,
) -> None:
    """Train for one epoch in random order, hashing features in batches and updating per row."""
    order = random.permutation(len(shard))
    n_features = ngrams.bias_slot + 1
    for batch_start in range(0, len(order), _BATCH_SIZE):
        batch = shard.take(order[batch_start : batch_start + _BATCH_SIZE])
        rows, feature_ids, values = ngrams.of(batch["text"])
        flat_indices, inverse = np.unique(
            rows * n_features + feature_ids, return_inverse=True
        )
        row_ends = np.searchsorted(flat_indices, np.arange(1, len(batch)) * n_features)
        vectors = zip(
            np.split(flat_indices % n_features, row_ends),
            np.split(np.bincount(inverse, values), row_ends),
        )
        for vector, label in zip(vectors, batch["label"].to_numpy()):
            ftrl.update(state, *vector, label)
