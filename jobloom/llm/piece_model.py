"""Array-backed SentencePiece vocabulary for vectorised piece matching and decoding."""

import os
from collections.abc import Sequence
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_REPLACEMENT_BYTES = "�".encode()


class PieceModel:
    """Subword pieces with log probabilities, plus byte fallback for out-of-vocabulary input."""

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        scores: np.ndarray,
        normal_ids: Sequence[int],
        byte_ids: Sequence[int],
        prefix: bytes,
    ):
        self.scores = scores
        self.prefix = prefix
        self._spellings = pa.array([*piece_bytes, _REPLACEMENT_BYTES], pa.binary())
        self._byte_ids = np.array(byte_ids, np.int32)

        # Build a trie. The transition from state s on byte b has the key 256 * s + b, and its
        # target state is the key's position in the index plus one.
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece_id in normal_ids:
            state = 0
            for byte in piece_bytes[piece_id]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._moves = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_states] = normal_ids

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        The model must be lossless (byte fallback, no normalisation) and split on whitespace.
        Unigram models provide their own log probabilities. BPE models only rank their pieces, so
        probabilities are derived from the ranks using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_pieces = {
            piece_id: b""
            for piece_id in ids
            if model.is_control(piece_id) or model.is_unused(piece_id)
        }
        special_pieces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_pieces[model.unk_id()] = _REPLACEMENT_BYTES
        piece_names = [
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
            for piece_id in ids
        ]
        piece_bytes = [
            special_pieces.get(piece_id, piece_names[piece_id]) for piece_id in ids
        ]
        normal_ids = [piece_id for piece_id in ids if piece_id not in special_pieces]

        round_trip_text = " A  ﬁ\t\U000f0000 "
        if model.decode(model.encode(round_trip_text)) != round_trip_text:
            raise ValueError(f"{path} normalises texts or has no byte fallback")
        if any(b" " in piece.lstrip(b" ") for piece in piece_bytes):
            raise ValueError(f"{path} has pieces that span words")

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_ids] = scores[normal_ids].min()
        prefix = b" " if model.normalize("a").startswith(_SPACE_MARKER) else b""
        return cls(piece_bytes, scores, normal_ids, byte_ids, prefix)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all pieces matching at each start within its length limit, with byte fallback.

        Returns indices into ``starts``, piece ids and lengths, ordered by index, longest first.
        """
        results = []
        has_match = np.zeros(len(starts), bool)
        active = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            state = (
                self._moves.get_indexer(256 * state + data[starts[active] + length]) + 1
            )
            length += 1
            piece_ids = self._piece_at[state]
            is_terminal = piece_ids >= 0
            results.append((active[is_terminal], piece_ids[is_terminal], length))
            has_match[active[is_terminal]] = True
            can_extend = (state > 0) & (max_lengths[active] > length)
            active = active[can_extend]
            state = state[can_extend]
        unmatched = np.flatnonzero(~has_match)
        results.append((unmatched, self._byte_ids[data[starts[unmatched]]], 1))

        start_indices, matched_ids, lengths = zip(*reversed(results))
        lengths = np.repeat(
            np.array(lengths, np.int32), [len(chunk) for chunk in start_indices]
        )
        start_indices = np.concatenate(start_indices)
        order = np.argsort(start_indices, kind="stable")
        return start_indices[order], np.concatenate(matched_ids)[order], lengths[order]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the prefix space added during encoding."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.values.fill_null(unknown_id).to_numpy()
        pieces = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)
