"""Build and sample the lattice of all segmentations of a text under a SentencePiece vocabulary.

Forward filtering sums the weights of all segmentations up to each byte. Backward sampling then
draws pieces from last to first in proportion to those sums, so each full segmentation is sampled
with probability exactly proportional to its weight (Kudo, ACL 2018).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import lengths_to_offsets, explode_indices
from skyledger.llm.words import mix64

MAX_CHUNK_LENGTH = 4096

_BYTES = 256
# Low enough that byte fallback is only sampled when no other piece can encode the character.
_BYTE_LOG_WEIGHT = -1000.0


def _to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert BPE ranks to log-probabilities with Zipf's law. Unigram scores need no conversion."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1.0
    return -np.log(ranks * np.sum(1 / ranks))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces stored as UTF-8 bytes in a suffix trie, with the word marker replaced by a space.

    The first 256 nodes are the single bytes. Node ``256 + i`` is reached by transition
    ``steps[i]``, encoded as ``256 * node + byte``. ``joins`` flags byte pairs found within a piece.
    """

    spellings: pa.Array
    lengths: np.ndarray
    log_weights: np.ndarray
    steps: pd.Index
    node_piece: np.ndarray
    joins: np.ndarray

    @classmethod
    def from_file(cls, path: str, alpha: float = 1.0) -> Vocabulary:
        """Load a model with byte fallback, weighting each piece by ``probability ** alpha``."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(_BYTES)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece).replace("▁", " ").encode(): piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        byte_pieces = {bytes([value]): piece for value, piece in enumerate(byte_ids)}
        id_to_bytes = {
            piece: text for text, piece in [*byte_pieces.items(), *pieces.items()]
        }
        surface_forms = [id_to_bytes.get(piece, b"") for piece in ids]
        log_weights = alpha * _to_log_probs(
            np.array([model.get_score(piece) for piece in ids])
        )
        log_weights[byte_ids] = _BYTE_LOG_WEIGHT

        suffixes = sorted(
            {text[start:] for text in pieces for start in range(len(text) - 1)}
        )
        nodes = {text: node for node, text in enumerate([*byte_pieces, *suffixes])}
        byte_pair_mask = np.zeros(_BYTES * _BYTES, bool)
        byte_pair_mask[[_BYTES * text[0] + text[1] for text in suffixes]] = True
        return cls(
            spellings=pa.array(surface_forms, pa.binary()),
            lengths=np.array([len(text) for text in surface_forms]),
            log_weights=log_weights,
            steps=pd.Index([_BYTES * nodes[text[1:]] + text[0] for text in suffixes]),
            node_piece=np.array(
                [pieces.get(text, byte_pieces.get(text, -1)) for text in nodes]
            ),
            joins=byte_pair_mask,
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries that no piece can cross, so chunks can be sampled independently.

        Forward filtering takes one step per byte of the longest chunk, so a run with no boundary,
        such as a long horizontal rule, is also split every ``MAX_CHUNK_LENGTH`` bytes, rounded down
        to the start of a character.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_idx, split_idx = explode_indices(
            (np.diff(chunk_offsets) - 1) // MAX_CHUNK_LENGTH
        )
        forced_splits = chunk_offsets[chunk_idx] + (split_idx + 1) * MAX_CHUNK_LENGTH
        while (is_continuation_byte := (data[forced_splits] & 0xC0) == 0x80).any():
            forced_splits -= is_continuation_byte
        return np.insert(chunk_offsets, chunk_idx + 1, forced_splits)

    def matches(
        self, data: np.ndarray, end_pos: np.ndarray, lookback: np.ndarray
    ) -> list[np.ndarray]:
        """Find pieces that end at byte ``end_pos[i]`` and start at most ``lookback[i]`` earlier.

        Returns the indices ``i`` in ascending order and their piece ids, longest piece first.
        """
        indices = np.arange(len(end_pos))
        node = data[end_pos].astype(np.int64)
        hits = []
        while len(indices):
            piece = self.node_piece[node]
            hits.append((indices[piece >= 0], piece[piece >= 0]))
            in_range = lookback[indices] >= len(hits)
            indices = indices[in_range]
            step = self.steps.get_indexer(
                _BYTES * node[in_range] + data[end_pos[indices] - len(hits)]
            )
            indices = indices[step >= 0]
            node = step[step >= 0] + _BYTES
        indices, piece = map(np.concatenate, zip(*reversed(hits)))
        order = np.argsort(indices, kind="stable")
        return [indices[order], piece[order]]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice with one state after each byte of each chunk, and its incoming edges.

    An edge emits a ``piece`` from its ``source`` state, which is -1 at the start of a chunk.
    ``chance`` is the probability of the edge given that a piece ends at its target state.
    """

    final_states: np.ndarray
    first_edges: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    piece_lengths: np.ndarray

    @classmethod
    def filter_forward(
        cls, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> Lattice:
        """Build the lattice for non-empty chunks, advancing all of them by one byte per step."""
        _, depth = explode_indices(np.diff(offsets))
        end_pos = np.argsort(depth, kind="stable")
        pos_to_state = np.empty_like(end_pos)
        pos_to_state[end_pos] = np.arange(len(end_pos))
        depth = depth[end_pos]

        target, piece = vocabulary.matches(data, end_pos, depth)
        length = vocabulary.lengths[piece]
        log_weight = vocabulary.log_weights[piece]
        source = np.where(
            length > depth[target], -1, pos_to_state[end_pos[target] - length]
        )
        first_edges = lengths_to_offsets(np.bincount(target))

        forward_scores = np.zeros(len(end_pos) + 1)
        for start, stop in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            edges = slice(first_edges[start], first_edges[stop])
            log_weight[edges] += forward_scores[source[edges]]
            group_starts = first_edges[start:stop] - edges.start
            forward_scores[start:stop] = np.logaddexp.reduceat(
                log_weight[edges], group_starts
            )
        probs = np.exp(log_weight - forward_scores[target])
        # The last edge of each state absorbs any rounding error.
        probs[first_edges[1:] - 1] = np.inf
        return cls(
            pos_to_state[offsets[1:] - 1],
            first_edges,
            source,
            piece,
            probs,
            vocabulary.lengths,
        )

    def sample_backward(
        self, chunk_ids: np.ndarray, end_offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a segmentation where chunk ``chunk_ids[i]`` ends before byte ``end_offsets[i]``.

        Returns the id of the piece ending at each byte, or -1 if there is none. The random draw for
        a byte depends only on its position plus ``seeds[i]``.
        """
        sampled_ids = np.full(end_offsets[-1], -1, np.int32)
        state = self.final_states[chunk_ids]
        pos = end_offsets - 1
        while len(state):
            draw = (mix64(seeds + pos.view(np.uint64)) >> 11) * 2.0**-53
            edge = self.first_edges[state]
            draw -= self.chance[edge]
            pending = np.flatnonzero(draw >= 0)
            while len(pending):
                edge[pending] += 1
                draw[pending] -= self.chance[edge[pending]]
                pending = pending[draw[pending] >= 0]
            sampled_ids[pos] = piece = self.piece[edge]
            state = self.source[edge]
            active = np.flatnonzero(state >= 0)
            state, seeds = state[active], seeds[active]
            pos = pos[active] - self.piece_lengths[piece[active]]
        return sampled_ids
