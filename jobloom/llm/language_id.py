"""Word-level and document-level language identification for code-switched documents.

A linear-chain conditional random field scores each word by its affixes, character n-grams and
lexicon membership. Learned transition weights resolve ambiguous words from their neighbours. Only
document-level labels are needed: training sequences are synthesised by concatenating word spans
from different languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, explode, row_number

from jobloom.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
    hash_windows,
)
from jobloom.llm.chain_crf import Posterior
from jobloom.llm.columns import sanitise_text
from jobloom.llm.sampling import draw_bounded_sample
from jobloom.llm.shipping import share
from jobloom.llm.training import train_in_shards

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_HASH_BITS = 16

_SHARD_ROWS = 1000
_STEPS_PER_EPOCH = 40
_RUNS_PER_STEP = 256
_RUNS_PER_CHAIN = 4
_MEAN_RUN_WORDS = 12
_LEARNING_RATE = 0.2

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("language_score", pa.float64()),
        ("language_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has one column per language and three groups of feature rows, in
    order: the previous word's language, lexicon membership, and hashed affixes and n-grams.
    """

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features as parallel arrays of word indices and row indices into ``weights``."""
        n_languages = len(self.languages)
        word_ids = [
            np.flatnonzero(pc.is_in(vocabulary, lexicon)) for lexicon in self.lexicons
        ]
        feature_ids = [
            np.full(len(matches), n_languages + i) for i, matches in enumerate(word_ids)
        ]

        delimited = "".join(
            f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_to_word = offsets_to_parent_indices(
            lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
        )
        for size in range(1, _LONGEST_AFFIX + 2):
            hashes = hash_windows(code_points, size)
            is_feature = char_to_word[: len(hashes)] == char_to_word[size - 1 :]
            if size > _LONGEST_NGRAM:
                is_feature &= (code_points[: len(hashes)] == ord("<")) | (
                    code_points[size - 1 :] == ord(">")
                )
            word_ids.append(char_to_word[: len(hashes)][is_feature])
            feature_ids.append(
                2 * n_languages
                + (hashes[is_feature] >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def posterior(
        self, words: Words, features: tuple[np.ndarray, np.ndarray]
    ) -> Posterior:
        word_ids, feature_ids = features
        emissions = _sum_by_group(
            word_ids, self.weights[feature_ids], len(words.vocabulary)
        )
        transitions = self.weights[: len(self.languages)]
        return Posterior(emissions[words.codes], transitions, words.offsets)


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 4000,
    lexicon_words: int = 500,
    epochs: int = 3,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit the model on a language-balanced sample of at most ``max_documents`` full texts.

    Rows with no label or no letters are ignored, and duplicate rows count once. If no rows remain,
    the model has no languages and predicts every text as undetermined.
    """
    examples = labelled.select(
        sanitise_text(text).alias("text"), col(label).cast("string").alias("label")
    )
    sample = draw_bounded_sample(examples, max_documents, balanced=True)
    lexicons = _build_lexicons(sample, lexicon_words)
    shape = 2 * len(lexicons) + 2**_HASH_BITS, len(lexicons)
    make_model = partial(LanguageModel, list(lexicons), list(lexicons.values()))

    def train_shard(
        shard: pa.RecordBatch, state: np.ndarray, rng: np.random.Generator
    ) -> None:
        weights, grad_sq_sum = state
        _train_epoch(make_model(weights), grad_sq_sum, shard, rng)

    weights, _ = train_in_shards(
        sample, np.zeros((2, *shape)), train_shard, epochs, _SHARD_ROWS
    )
    return make_model(weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add language prediction columns, computed from each row's full text only.

    - ``language``: the language with the largest expected fraction of words; ties go to the first.
    - ``language_score``: that fraction.
    - ``language_spans``: spans of consecutive words with the same most likely ``language``.
      ``start`` and the exclusive ``end`` are offsets into the words that contain a letter.

    Null texts and texts with no letters get ``und``, a score of 0 and no spans. Needs no shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(broadcast_model.value, texts), _PREDICTION_TYPE
    )
    prediction = predict_udf(sanitise_text(text))
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only letters and their combining marks."""
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(
        pc.replace_substring_regex(lowercased, r"^\P{L}+|[^\p{L}\p{M}]+", "")
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group id, returning one row per group."""
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _build_lexicons(sample: DataFrame, size: int) -> dict[str, pa.Array]:
    """Return the ``size`` most frequent words per language, ordered by language name."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        offsets = words.offsets.astype(np.int32)
        return pa.ListArray.from_arrays(offsets, words.vocabulary.take(words.codes))

    word = explode(make_text_udf(tokenize, pa.list_(pa.string()))(col("text")))
    counts = sample.select("label", word.alias("word")).groupBy("label", "word").count()
    rank = row_number().over(Window.partitionBy("label").orderBy(desc("count"), "word"))
    top_words = counts.withColumn("place", rank).filter(col("place") <= size)
    lexicon_rows = top_words.groupBy("label").agg(collect_list("word")).collect()
    return {
        language: pa.array(sorted(words)) for language, words in sorted(lexicon_rows)
    }


def _train_epoch(
    model: LanguageModel,
    grad_sq_sum: np.ndarray,
    shard: pa.RecordBatch,
    rng: np.random.Generator,
) -> None:
    """Run an AdaGrad epoch on synthetic chains, updating weights and ``grad_sq_sum`` in place."""
    words = _extract_alphabetic_words(shard["text"])
    label_indices = pc.index_in(shard["label"], pa.array(model.languages, pa.string()))
    language_ids = label_indices.fill_null(-1).to_numpy()
    if not len(words.codes):
        return
    for _ in range(_STEPS_PER_EPOCH):
        gradient = _compute_gradient(
            model, *_make_code_switched_chains(words, language_ids, rng)
        )
        grad_sq_sum += gradient**2
        model.weights[:] += _LEARNING_RATE * gradient / (1 + np.sqrt(grad_sq_sum))


def _make_code_switched_chains(
    words: Words, language_ids: np.ndarray, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Return code-switched chains built from random word spans, and each word's language label."""
    word_counts = np.diff(words.offsets)
    doc_indices = rng.choice(np.flatnonzero(word_counts), _RUNS_PER_STEP)
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, len(doc_indices)), word_counts[doc_indices]
    )
    starts = words.offsets[doc_indices] + rng.integers(
        word_counts[doc_indices] - lengths + 1
    )
    used_codes, codes = np.unique(
        words.codes[concat_ranges(starts, lengths)], return_inverse=True
    )
    chains = Words(
        words.vocabulary.take(used_codes),
        codes,
        lengths_to_offsets(lengths)[::_RUNS_PER_CHAIN],
    )
    return chains, np.repeat(language_ids[doc_indices], lengths)


def _compute_gradient(
    model: LanguageModel, chains: Words, labels: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gradient: observed minus expected feature counts per language."""
    word_ids, feature_ids = features = model.features(chains.vocabulary)
    posterior = model.posterior(chains, features)
    one_hot = np.eye(len(model.languages))[labels]
    errors = _sum_by_group(
        chains.codes, one_hot - posterior.marginals, len(chains.vocabulary)
    )
    gradient = _sum_by_group(feature_ids, errors[word_ids], len(model.weights))
    bigram_starts = chains.window_starts(2)
    observed_transitions = one_hot[bigram_starts].T @ one_hot[bigram_starts + 1]
    gradient[: len(model.languages)] = (
        observed_transitions - posterior.transition_counts()
    )
    return gradient


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    words = _extract_alphabetic_words(texts)
    marginals = model.posterior(words, model.features(words.vocabulary)).marginals
    language_names = pa.array([*model.languages, UNDETERMINED])
    word_to_doc = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    language_fractions = (
        _sum_by_group(word_to_doc, marginals, len(texts))
        / np.maximum(word_counts, 1)[:, None]
    )
    doc_labels = np.where(
        word_counts > 0, language_fractions.argmax(axis=1), len(model.languages)
    )

    word_labels = marginals.argmax(axis=1)
    boundaries = np.flatnonzero(
        np.diff(word_labels, prepend=-1) | np.diff(word_to_doc, prepend=-1)
    )
    starts = boundaries - words.offsets[word_to_doc[boundaries]]
    ends = starts + np.diff(boundaries, append=len(word_labels))
    span_arrays = [
        starts.astype(np.int32),
        ends.astype(np.int32),
        language_names.take(word_labels[boundaries]),
    ]
    offsets = np.searchsorted(boundaries, words.offsets).astype(np.int32)
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(span_arrays, fields=list(_SPAN_TYPE))
    )
    scores = np.minimum(language_fractions.max(axis=1), 1.0)
    return pa.StructArray.from_arrays(
        [language_names.take(doc_labels), scores, spans], fields=list(_PREDICTION_TYPE)
    )
