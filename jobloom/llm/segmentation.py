"""SentencePiece encoding with sampled segmentations, and decoding.

Training on several segmentations of a text makes a model more robust to typos and rare words.
Segmentations are sampled without replacement using the Gumbel top-k trick (Kool et al.,
"Stochastic beams and where to find them", 2019), as an A* search over the text's lattice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, when, xxhash64
from pyspark.sql.types import StructType

from jobloom.llm.batches import lengths_to_offsets, concat_ranges, bucket_by_length
from jobloom.llm.columns import sanitise_text
from jobloom.llm.lattice import Lattice
from jobloom.llm.piece_model import PieceModel
from jobloom.llm.shipping import share

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
# Upper bound on a Gumbel variate generated from a 53-bit uniform random number.
_MAX_GUMBEL_NOISE = 37.0
# Paths are expanded in chunks, each spanning this drop in log probability.
_STRETCH = _MAX_GUMBEL_NOISE + 6


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each text with ``samples`` distinct segmentations of the full text, one per row.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    the power ``alpha``; a lower ``alpha`` gives more diverse samples. All other columns are passed
    through, and these are added:

    - ``sample``: the zero-based index in sampling order.
    - ``ids``: the piece ids.
    - ``log_prob``: the log probability, normalised over all segmentations of the text.
    - ``log_inclusion``: the log inclusion probability, conditional on the score threshold.
      Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.
    - ``round_trip``: whether the ids decode to the original text.

    Sampling is seeded only by ``key`` and ``seed``, so it is deterministic across reruns,
    repartitioning and duplicate rows; null is a valid key. A text with fewer segmentations than
    requested returns all of them, with inclusion probability 1. A null or empty text has a single
    segmentation with no ids. No shuffle is needed.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    sample_schema = StructType.fromDDL(_SAMPLE_SCHEMA)
    other_cols = docs.drop(text, *sample_schema.names).columns
    # Alias the passthrough columns by position to support arbitrary column names.
    aliased = [
        F.col(_quote_identifier(name)).alias(f"_{i}")
        for i, name in enumerate(other_cols)
    ]
    inputs = docs.select(
        sanitise_text(text).cast("binary").alias("text"),
        xxhash64(key, lit(seed)).alias("seed"),
        *aliased,
    )
    schema = StructType(inputs.schema.fields[2:] + sample_schema.fields)
    model_bc = share(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bucket_by_length(batch["text"]):
                texts, seeds, *rest = batch.take(rows).columns
                seeds = seeds.to_numpy().view(np.uint64)
                text_idx, columns = _sample_slice(
                    model_bc.value, texts, seeds, samples, alpha
                )
                yield pa.record_batch(
                    [col.take(text_idx) for col in rest] + columns, schema.names
                )

    return inputs.mapInArrow(encode, schema).toDF(*other_cols, *sample_schema.names)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    decoded = arrow_udf(decode, "binary")(ids.cast("array<long>"))
    return when(ids.isNotNull(), make_valid_utf8(decoded.cast("string")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _GumbelAStarSearch:
    """A* search over one text's lattice, with scores perturbed top-down by Gumbel noise.

    A hypothesis is a path prefix, scored by the maximum perturbed log probability of its
    completions. One child, chosen according to the edge probabilities, inherits that score, so the
    best hypothesis stays best along a random walk to the end. The children that the walk skips get
    Gumbel scores truncated at the inherited score and are added to the agenda (a priority queue).
    """

    def __init__(self, lattice: Lattice, size: int, seed: int, samples: int):
        self._lattice = lattice
        self._size = size
        self._wanted = samples
        self._random = np.random.default_rng(seed)
        self._agenda = [(self._random.gumbel(), np.empty(0, np.int64))]
        self.found: list[tuple[np.ndarray, float]] = []

    def resume_at(self) -> int:
        """Return the byte offset at which the best hypothesis ends."""
        return (
            self._lattice.length[self._agenda[0][1]].sum()
            if self._agenda
            else self._size
        )

    def draws(self) -> np.ndarray:
        return self._random.random(self._size)

    def score_to_beat(self) -> float:
        return self._agenda[0][0] if self._agenda else -np.inf

    def complete(self, suffix: np.ndarray) -> None:
        """Extend the best hypothesis with a random-walk suffix and record it as the next sample."""
        if not self._agenda:
            return
        score, prefix = self._agenda.pop(0)
        path = np.concatenate([prefix, suffix])
        cost = np.concatenate([[0.0], -self._lattice.log_prob[path]]).cumsum()
        self.found.append((self._lattice.piece[path], 0 - cost[-1]))

        # Keep one extra hypothesis to set the score threshold. Stop branching once even the maximum
        # noise cannot offset the path cost.
        top_k = self._wanted - len(self.found) + 1
        low = len(prefix)
        while low < len(path):
            if (
                len(self._agenda) == top_k
                and _MAX_GUMBEL_NOISE - cost[low] < self._agenda[-1][0]
            ):
                break
            high = min(cost.searchsorted(cost[low] + _STRETCH), len(path))
            steps, edges = self._passed_by(path, np.arange(low, high))
            noise = self._random.gumbel(size=len(edges))
            raw_scores = self._lattice.log_prob[edges] - cost[steps] + noise
            self._agenda += [
                (
                    -np.logaddexp(-score, -raw_scores[i]),
                    np.append(path[: steps[i]], edges[i]),
                )
                for i in raw_scores.argsort()[-top_k:]
            ]
            self._agenda, low = (
                sorted(self._agenda, key=lambda entry: -entry[0])[:top_k],
                high,
            )

    def _passed_by(
        self, path: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the step and edge indices of the edges the path didn't take at ``steps``."""
        nodes = self._lattice.source[path[steps]]
        edge_offsets = self._lattice.first
        degrees = edge_offsets[nodes + 1] - edge_offsets[nodes]
        steps = np.repeat(steps, degrees)
        edges = concat_ranges(edge_offsets[nodes], degrees)
        is_alternative = edges != path[steps]
        return steps[is_alternative], edges[is_alternative]


def _sample_slice(
    model: PieceModel, texts: pa.Array, seeds: np.ndarray, samples: int, alpha: float
) -> tuple[np.ndarray, list[pa.Array]]:
    """Search all texts in lockstep and return each sample's text index and the sample columns."""
    lattice = Lattice(model, texts.to_pylist(), alpha)
    searches = [
        _GumbelAStarSearch(lattice, size, seed, samples)
        for size, seed in zip(lattice.sizes, seeds)
    ]
    for _ in range(samples):
        resume_offsets = np.array([search.resume_at() for search in searches])
        draws = np.concatenate([search.draws() for search in searches])
        for search, suffix in zip(searches, lattice.walk(resume_offsets, draws)):
            search.complete(suffix)

    counts = np.array([len(search.found) for search in searches])
    text_idx = np.repeat(np.arange(len(searches)), counts)
    paths, log_probs = zip(*(sample for search in searches for sample in search.found))
    offsets = lengths_to_offsets(np.array([len(path) for path in paths]))
    ids = pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(paths))
    thresholds = np.array([search.score_to_beat() for search in searches])[text_idx]
    return text_idx, [
        pa.array(concat_ranges(np.zeros_like(counts), counts), pa.int32()),
        ids,
        pa.array(log_probs, pa.float64()),
        pa.array(_log_survival(np.array(log_probs) - thresholds)),
        pc.equal(model.decode(ids), texts.take(text_idx)),
    ]


def _log_survival(margin: np.ndarray) -> np.ndarray:
    """Compute log P(margin + Gumbel noise > 0).

    For very negative margins, this equals the margin to within floating-point precision.
    """
    return np.where(
        margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
    )
