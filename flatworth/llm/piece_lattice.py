"""Forward filtering and backward sampling over the lattice of a SentencePiece vocabulary (Kudo, 2018).

Positions are UTF-8 byte offsets, and an edge is an occurrence of a piece. The lattice can be split at any position
that no edge crosses, so a batch consists of many short, independent segments that NumPy can vectorise over.
Filtering runs once per distinct word; sampling runs for every occurrence, with independent random numbers.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from flatworth.llm.ragged import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# SentencePiece's whitespace marker, and the placeholder text for an unknown id.
_SPACE_MARK = "\u2581"
_UNKNOWN = " \u2047 "
_SPACE = ord(" ")


@dataclass(frozen=True)
class _Lattice:
    """Edges sorted by end position. ``share`` is the cumulative probability among edges with the same end."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    share: np.ndarray
    cuts: np.ndarray


class PieceVocabulary:
    """Array representation of a SentencePiece model with byte fallback.

    Texts are not normalised, which keeps decoding lossless. A unigram model's scores are its pieces' log
    probabilities. A BPE model only ranks its pieces, so their probabilities are derived from Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_piece = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self._byte_piece.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_texts = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids
        }

        surfaces = {i: text.encode() for i, text in piece_texts.items()}
        self._build_trie(surfaces)
        surfaces |= {int(i): bytes([byte]) for byte, i in enumerate(self._byte_piece)}
        self._unknown = processor.unk_id()
        surfaces[self._unknown] = _UNKNOWN.encode()
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())
        self._is_character = np.array([len(piece_texts.get(i, "")) == 1 for i in ids])
        self._splits_at_spaces = not any(
            " " in text.lstrip(" ") for text in piece_texts.values()
        )
        self._prefix = (
            b" "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
            else b""
        )

        scores = np.array([processor.get_score(i) for i in normal_ids])
        if np.array_equal(scores, np.round(scores)):
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores

    def sample(
        self, texts: list[bytes], seeds: np.ndarray, alpha: float
    ) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability raised to the power ``alpha``.

        Each sample depends only on the text and its seed, not on the rest of the batch.
        """
        rows = [self._prefix + text if text else text for text in texts]
        data = np.frombuffer(b"".join(rows), np.uint8)
        row_offsets = lengths_to_offsets(
            np.fromiter(map(len, rows), np.int64, len(rows))
        )
        word_offsets = self._word_offsets(data, row_offsets)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        distinct_data, distinct_offsets = _get_buffers(words.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)

        # Sample backward from the end of each segment of each word occurrence.
        word_ids = words.indices.to_numpy()
        first_cut = np.searchsorted(lattice.cuts, distinct_offsets)
        segment_counts = np.diff(first_cut)[word_ids]
        segments = concat_ranges(first_cut[word_ids], segment_counts)
        position = lattice.cuts[segments + 1]
        stop = lattice.cuts[segments]
        batch_pos = position + np.repeat(
            word_offsets[:-1] - distinct_offsets[word_ids], segment_counts
        )
        row_state = mix64(seeds) - row_offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        state = np.repeat(
            row_state, np.diff(np.searchsorted(batch_pos, row_offsets, side="right"))
        )

        piece_ending_at = np.full(len(data) + 1, -1, np.int32)
        while len(position):
            uniform = (
                mix64(state + batch_pos.astype(np.uint64) * GOLDEN_GAMMA) >> 11
            ) * 2.0**-53
            edge = lattice.first_edge[position]
            pending = np.flatnonzero(uniform >= lattice.share[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= lattice.share[edge[pending]]]
            piece_ending_at[batch_pos] = lattice.piece[edge]
            length = lattice.length[edge]
            position = position - length
            batch_pos = batch_pos - length
            active = np.flatnonzero(position > stop)
            position = position[active]
            batch_pos = batch_pos[active]
            stop = stop[active]
            state = state[active]
        ends = np.flatnonzero(piece_ending_at >= 0)
        return to_list_array(
            piece_ending_at[ends], np.searchsorted(ends, row_offsets, side="right")
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. Control pieces produce no output."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self._unknown
        )
        data, offsets = _get_buffers(self.surfaces.take(valid_ids))
        row_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return [
            data[start:end].tobytes().removeprefix(self._prefix)
            for start, end in pairwise(row_offsets.tolist())
        ]

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build a double-array trie in which a node's child for a byte, if any, is at ``base[node] + byte``."""
        children: dict[bytes, set[int]] = {}
        for piece in pieces.values():
            for depth, byte in enumerate(piece):
                children.setdefault(piece[:depth], set()).add(byte)
        size = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
        )
        self._base = np.zeros(size, np.int64)
        self._parent, self._piece_at = np.full(size, -1, np.int32), np.full(
            size, -1, np.int32
        )
        nodes, next_free = {b"": 0}, 256
        for prefix in sorted(children, key=len):
            node = nodes[prefix]
            base = next_free - min(children[prefix])
            self._base[node], next_free = base, base + max(children[prefix]) + 1
            for byte in children[prefix]:
                nodes[prefix + bytes([byte])] = base + byte
                self._parent[base + byte] = node
        self._piece_at[[nodes[piece] for piece in pieces.values()]] = list(pieces)

    def _word_offsets(self, data: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[row_offsets] = True
        return np.flatnonzero(is_word_start)

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end, length and piece of every edge within the words. Unknown characters use byte fallback."""
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[offsets] = True
        covered = np.zeros(len(data), bool)
        position = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = []
        while len(position):
            child = self._base[node] + data[position]
            active = np.flatnonzero(self._parent[child] == node)
            position = position[active] + 1
            node = child[active]
            piece = self._piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append((position[terminal], piece[terminal]))
            char_ends = position[terminal[self._is_character[piece[terminal]]]]
            covered[char_ends[:, None] - 1 - np.arange(len(matches))] = True
            within_word = np.flatnonzero(~is_word_end[position])
            position = position[within_word]
            node = node[within_word]
        lengths = [*range(1, len(matches) + 1), 1]
        matches.append((np.flatnonzero(~covered) + 1, self._byte_piece[data[~covered]]))
        end, piece = map(np.concatenate, zip(*matches))
        length = np.repeat(
            np.array(lengths, np.int32), [len(ends) for ends, _ in matches]
        )
        order = np.argsort(end, kind="stable")
        return end[order], length[order], piece[order]

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Sum the weights of all paths into each position and derive the probability of each incoming edge."""
        end, length, piece = self._edges(data, offsets)
        in_degree = np.bincount(end, minlength=len(data) + 1)
        first_edge = lengths_to_offsets(in_degree)[:-1]
        start = end - length
        suffix_min_start = np.minimum.accumulate(start[::-1])[::-1][first_edge[1:]]
        is_cut = np.append(suffix_min_start >= np.arange(len(data)), True)
        cuts = np.flatnonzero(is_cut)

        log_weights = alpha * self.log_probabilities
        log_forward = np.zeros(len(data) + 1)
        edge_probs = np.ones(len(end))
        position, stop = cuts[:-1], cuts[1:]
        while len(position):
            position = position + 1
            reachable = position[in_degree[position] > 0]
            counts = in_degree[reachable]
            edge = concat_ranges(first_edge[reachable], counts)
            group_offsets = lengths_to_offsets(counts)
            score = log_forward[start[edge]] + log_weights[piece[edge]]
            max_score = np.maximum.reduceat(score, group_offsets[:-1])
            exp_score = np.exp(score - np.repeat(max_score, counts))
            total = np.add.reduceat(exp_score, group_offsets[:-1])
            # Paths restart at a cut, so its forward weight stays 1 (0 in log space).
            log_forward[reachable] = np.where(
                is_cut[reachable], 0.0, max_score + np.log(total)
            )
            edge_probs[edge] = exp_score / np.repeat(total, counts)
            active = position < stop
            position, stop = position[active], stop[active]
        return _Lattice(
            first_edge,
            piece,
            length,
            _cumulative_probabilities(edge_probs, run_offsets(end)),
            cuts,
        )


def _cumulative_probabilities(
    probabilities: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums in place, per group to keep rounding independent. Each group ends at exactly 1."""
    index, last = offsets[:-1], offsets[1:] - 1
    while len(index):
        active = np.flatnonzero(index + 1 < last)
        index, last = index[active] + 1, last[active]
        probabilities[index] += probabilities[index - 1]
    probabilities[offsets[1:] - 1] = 1.0
    return probabilities


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly built (unsliced) ``large_binary`` array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
