"""Segmentation lattices for a batch of texts, stored as flat arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.batches import lengths_to_offsets
from jobloom.llm.piece_model import PieceModel


class Lattice:
    """All segmentations of the texts, with each edge's probability conditioned on its source node.

    Pieces never cross word boundaries, so each distinct word's sublattice is built once and reused.
    A node is a byte position in a distinct word. The outgoing edges of node ``n`` are
    ``first[n]:first[n + 1]``, and each has a ``source``, ``piece``, ``length`` and ``log_prob``.
    """

    def __init__(self, model: PieceModel, texts: list[bytes], alpha: float):
        prefixed = [model.prefix + text if text else text for text in texts]
        self.sizes = np.array([len(text) for text in prefixed], np.int64)
        self._bounds = lengths_to_offsets(self.sizes)
        encoded_words = self._split_into_words(
            np.frombuffer(b"".join(prefixed), np.uint8)
        )

        # Nodes are sorted by distance from the end of the word, so edges point to lower indices.
        lengths = pc.binary_length(encoded_words.dictionary).to_numpy()
        offsets = lengths_to_offsets(lengths)
        remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        positions = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        remaining_bytes = remaining_bytes[positions]
        self._end = len(positions)
        self._spelling = offsets[encoded_words.indices.to_numpy()]
        self._node_at = np.full(self._end + 1, self._end)
        self._node_at[positions] = np.arange(self._end)

        data = np.frombuffer(encoded_words.dictionary.buffers()[2], np.uint8)
        self.source, self.piece, self.length = model.matches(
            data, positions, remaining_bytes
        )
        self.first = lengths_to_offsets(np.bincount(self.source))
        next_nodes = self._node_at[positions[self.source] + self.length]
        self._target = np.where(
            self.length < remaining_bytes[self.source], next_nodes, self._end
        )
        self.log_prob = self._normalised(
            alpha * model.scores[self.piece], np.bincount(remaining_bytes)[1:]
        )
        self._prob = np.exp(self.log_prob)

    def _split_into_words(self, data: np.ndarray) -> pa.DictionaryArray:
        """Split at the start of each text and each run of spaces, then dictionary-encode."""
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        is_word_start[self._bounds[:-1][self.sizes > 0]] = True
        self._words = np.append(np.flatnonzero(is_word_start), len(data))
        self._text_of_word = (
            np.searchsorted(self._bounds, self._words[:-1], "right") - 1
        )
        buffers = [None, pa.py_buffer(self._words), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._words) - 1, buffers)
        return words.dictionary_encode()

    def _normalised(self, weights: np.ndarray, level_sizes: np.ndarray) -> np.ndarray:
        """Run the backward pass to convert edge weights to conditional log probabilities."""
        log_beta = np.zeros(self._end + 1)
        for low, high in pairwise(lengths_to_offsets(level_sizes).tolist()):
            edges = slice(self.first[low], self.first[high])
            weights[edges] += log_beta[self._target[edges]]
            starts = self.first[low:high] - edges.start
            log_beta[low:high] = np.logaddexp.reduceat(weights[edges], starts)
        return weights - log_beta[self.source]

    def walk(self, start_offsets: np.ndarray, draws: np.ndarray) -> list[np.ndarray]:
        """Sample a path of edges for each text, from its byte in ``start_offsets`` to its end.

        ``draws`` holds one uniform random number per text byte. Sampling is vectorised over words.
        """
        positions = np.maximum(
            self._words[:-1], (self._bounds[:-1] + start_offsets)[self._text_of_word]
        )
        is_active = positions < self._words[1:]
        nodes = self._node_at[
            (self._spelling + positions - self._words[:-1])[is_active]
        ]
        positions = positions[is_active]
        sampled_edges = np.full(len(draws), -1)
        while len(positions):
            sampled_edges[positions] = edges = self._pick(nodes, draws[positions])
            nodes = self._target[edges]
            is_active = nodes != self._end
            nodes = nodes[is_active]
            positions = (positions + self.length[edges])[is_active]
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[piece_starts],
            np.searchsorted(piece_starts, self._bounds[1:-1]),
        )

    def _pick(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first[nodes]
        last_edges = self.first[nodes + 1] - 1
        draws = draws - self._prob[edges]
        pending = np.flatnonzero((draws >= 0) & (edges < last_edges))
        while len(pending):
            edges[pending] += 1
            draws[pending] -= self._prob[edges[pending]]
            pending = pending[
                (draws[pending] >= 0) & (edges[pending] < last_edges[pending])
            ]
        return edges
