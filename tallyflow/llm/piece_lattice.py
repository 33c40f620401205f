"""Forward-filtering backward-sampling over the pieces of a SentencePiece model (Kudo, ACL 2018).

A word's lattice has a node after each byte and an edge for each matching piece. The forward pass
sums the weights of all paths to each node. The backward pass starts at the last node and samples
each edge in proportion to its contribution to that sum, which yields a segmentation from the exact
distribution.

Filtering is vectorized over the distinct words of a batch, and sampling over all their occurrences.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from tallyflow.llm.arrays import RaggedArray, lengths_to_bounds, mix64, run_bounds
from tallyflow.llm.words import SPACE, split_into_words

_SPACE_MARK = "▁"
_NONE = -1
_FEW_WORDS = 16


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice. Edges ``first[b]`` through ``last[b]`` end after byte ``b``."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    probability: np.ndarray

    def draw(self, nodes: np.ndarray, rng_counters: np.ndarray) -> np.ndarray:
        """Sample a piece ending at each node. Longer pieces are more likely and are tried first."""
        edges = self.last[nodes]
        first_edges = self.first[nodes]
        residual = mix64(rng_counters) / 2.0**64 - self.probability[edges]
        pending = np.flatnonzero((residual >= 0) & (edges > first_edges))
        while len(pending):
            edges[pending] -= 1
            residual[pending] -= self.probability[edges[pending]]
            is_pending = (residual[pending] >= 0) & (
                edges[pending] > first_edges[pending]
            )
            pending = pending[is_pending]
        return self.piece[edges]


def _backtrack(sizes: list[int]) -> np.ndarray:
    """Return the path back from the last node, given the size of the piece ending at each node."""
    path, node = [], len(sizes) - 1
    while node >= 0:
        path.append(node)
        node -= sizes[node]
    return np.array(path)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks * np.sum(1 / ranks))


class PieceModel:
    """A SentencePiece model with byte fallback. Text is not normalized, so encoding is lossless."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._byte_pieces = np.full(256, _NONE, np.int32)
        surfaces, normal_pieces = [b""] * len(model), []
        for piece in range(len(model)):
            if model.is_byte(piece):
                value = int(model.id_to_piece(piece).strip("<>"), 16)
                surfaces[piece], self._byte_pieces[value] = bytes([value]), piece
            elif not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                surfaces[piece] = (
                    model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
                )
                normal_pieces.append(piece)
        if _NONE in self._byte_pieces:
            raise ValueError("lossless encoding needs a model with byte fallback")

        self.surfaces = RaggedArray.of_buffers(surfaces, np.uint8)
        self._sizes = self.surfaces.lengths
        self.log_probability = np.zeros(len(model))
        self.log_probability[normal_pieces] = _log_probabilities(
            np.array(model.get_score(normal_pieces))
        )
        self._adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        self._by_word = split_into_words(self.surfaces).by_text.lengths.max() == 1
        self._build_trie(normal_pieces, surfaces)

    def _build_trie(self, pieces: list[int], surfaces: list[bytes]) -> None:
        """Build a trie over the reversed bytes of each piece. State 0 is the root."""
        transitions, piece_by_state = {}, {}
        for piece in pieces:
            state = 0
            for value in reversed(surfaces[piece]):
                state = transitions.setdefault(state << 8 | value, len(transitions) + 1)
            piece_by_state[state] = piece
        self._next_state = np.zeros(
            (len(transitions) + 1) << 8, np.min_scalar_type(len(transitions))
        )
        self._next_state[list(transitions)] = list(transitions.values())
        self._piece_at = np.full(len(transitions) + 1, _NONE, np.int32)
        self._piece_at[list(piece_by_state)] = list(piece_by_state.values())

    def _match(
        self, data: np.ndarray, ends: np.ndarray, depths: np.ndarray
    ) -> RaggedArray:
        """Return the pieces ending at each byte, shortest first, or the byte fallback if none do."""
        matches = []
        n_matches = np.zeros(len(ends), np.int32)
        nodes = np.arange(len(ends), dtype=np.int32)
        states = np.zeros(len(ends), np.int32)
        for lookback in count():
            states = self._next_state[
                states << 8 | data[ends[nodes] - lookback]
            ].astype(np.int32)
            pieces = self._piece_at[states]
            matched_nodes = nodes[is_piece := pieces != _NONE]
            matches.append((matched_nodes, n_matches[matched_nodes], pieces[is_piece]))
            n_matches[matched_nodes] += 1
            active = (states != 0) & (depths[nodes] > lookback)
            nodes, states = nodes[active], states[active]
            if not len(nodes):
                break
        bounds = lengths_to_bounds(np.maximum(n_matches, 1))
        edges = np.empty(bounds[-1], np.int32)
        edges[bounds[:-1]] = self._byte_pieces[data[ends]]
        for matched_nodes, offsets, pieces in matches:
            edges[bounds[matched_nodes] + offsets] = pieces
        return RaggedArray(edges, bounds)

    def _filter(self, words: RaggedArray, alpha: float) -> _Lattice:
        """Run the forward pass, vectorized over all bytes at the same depth within their words."""
        depths = words.positions().astype(np.min_scalar_type(words.lengths.max()))
        ends = np.argsort(depths, kind="stable")
        depths = depths[ends]
        edges = self._match(words.values, ends, depths)
        weights = alpha * self.log_probability[edges.values]
        lengths = self._sizes[edges.values]
        # The last entry of ``forward`` stays 0 and is a sentinel for the start of every word.
        sources = np.where(
            lengths > edges.spread(depths), -1, edges.spread(ends) - lengths
        )
        forward = np.zeros(len(ends) + 1)
        for first, stop in pairwise(run_bounds(depths).tolist()):
            level = slice(edges.bounds[first], edges.bounds[stop])
            path_scores = forward[sources[level]] + weights[level]
            starts = edges.bounds[first:stop]
            forward[ends[first:stop]] = np.logaddexp.reduceat(
                path_scores, starts - level.start
            )
        probability = np.exp(forward[sources] + weights - edges.spread(forward[ends]))
        first_edge, last_edge = np.empty((2, len(ends)), np.int64)
        first_edge[ends], last_edge[ends] = edges.starts, edges.bounds[1:] - 1
        return _Lattice(first_edge, last_edge, edges.values, probability)

    def sample(
        self, texts: RaggedArray, seeds: np.ndarray, alpha: float
    ) -> RaggedArray:
        """Sample a segmentation per text, weighted by its probability to the power ``alpha``.

        Each random draw depends only on the text's seed and the byte offset within the text, so
        results are independent of batching.
        """
        if not len(texts.values):
            return RaggedArray(np.zeros(0, np.int32), texts.bounds)
        if self._adds_space:
            is_nonempty = texts.lengths > 0
            prefixed = np.insert(texts.values, texts.starts[is_nonempty], SPACE)
            texts = RaggedArray(prefixed, texts.bounds + lengths_to_bounds(is_nonempty))
        words = split_into_words(texts, self._by_word)
        distinct = RaggedArray.of_bytes(words.distinct)
        occurrences = words.by_text
        lattice = self._filter(distinct, alpha)

        remaining = distinct.lengths[occurrences.values]
        lattice_starts = distinct.starts[occurrences.values]
        word_starts = lengths_to_bounds(remaining)[:-1]
        rng_offsets = occurrences.spread(mix64(seeds).view(np.int64) - texts.starts)
        piece_ending_at = np.full(len(texts.values), _NONE, np.int32)
        while len(remaining) > _FEW_WORDS:
            positions = word_starts + remaining - 1
            piece_ending_at[positions] = lattice.draw(
                lattice_starts + remaining - 1, rng_offsets + positions
            )
            remaining = remaining - self._sizes[piece_ending_at[positions]]
            active = np.flatnonzero(remaining)
            remaining = remaining[active]
            rng_offsets = rng_offsets[active]
            lattice_starts = lattice_starts[active]
            word_starts = word_starts[active]
        # The few remaining words may be very long, so it is faster to sample all their nodes at once.
        for length, rng_offset, node, word_start in zip(
            remaining, rng_offsets, lattice_starts, word_starts
        ):
            pieces = lattice.draw(
                node + np.arange(length), np.arange(length) + word_start + rng_offset
            )
            path = _backtrack(self._sizes[pieces].tolist())
            piece_ending_at[word_start + path] = pieces[path]
        positions = np.flatnonzero(piece_ending_at != _NONE)
        return RaggedArray(
            piece_ending_at[positions], np.searchsorted(positions, texts.bounds)
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of piece ids to bytes. Control pieces produce no output."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self.surfaces
        ):
            raise ValueError(f"piece ids must be from 0 to {len(self.surfaces) - 1}")
        piece_bytes = self.surfaces.take(ids.values)
        texts = RaggedArray(piece_bytes.values, piece_bytes.bounds[ids.bounds])
        has_space_prefix = (texts.lengths > 0) & self._adds_space
        has_space_prefix[has_space_prefix] = (
            texts.values[texts.starts[has_space_prefix]] == SPACE
        )
        stripped = np.delete(texts.values, texts.starts[has_space_prefix])
        return RaggedArray(stripped, texts.bounds - lengths_to_bounds(has_space_prefix))
