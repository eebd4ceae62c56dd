"""Byte-pair encoding (BPE) merges, applied to fragments split at forced boundaries.

A merge always produces a vocabulary token. If two bytes are not adjacent in any token, no merge can cross the
boundary between them, regardless of context. The fragments between these boundaries are merged independently,
which allows vectorising over thousands of them, and their token ids are concatenated.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
# Fragments longer than this many bytes are too rare to benefit from vectorisation and are merged individually.
MAX_ROW_WIDTH = 48

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_SYMBOL_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
BYTE_SYMBOLS = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]


def symbol_bytes(symbols: str) -> bytes:
    """Decode a string of byte-level symbols to raw bytes."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an unsigned 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def build_byte_pair_mask(tokens: list[bytes]) -> np.ndarray:
    """Return a mask, indexed by `byte_pairs` value, of the pairs that occur within any token."""
    data, offsets = flatten_bytes(pa.array(tokens, pa.large_binary()))
    within_token = np.ones(len(data) + 1, bool)
    within_token[offsets] = False
    return np.bincount(byte_pairs(data)[within_token[1:-1]], minlength=2**16) > 0


class MergeTable:
    """The ranked BPE merges of a byte-level vocabulary. `suffix` is the optional end-of-word marker."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = ""
    ):
        self.inner_ids = np.array(
            [vocabulary[symbol] for symbol in BYTE_SYMBOLS], np.int32
        )
        self.final_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in BYTE_SYMBOLS], np.int32
        )
        self.forced = ~build_byte_pair_mask(
            [symbol_bytes(token) for token in vocabulary]
        )
        self.merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self.stride = max(vocabulary.values()) + 1
        self.no_merge = len(merges)
        ranks = {
            vocabulary[left] * self.stride + vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.pairs = pd.Index(list(ranks), np.int64)
        self.pair_ranks = np.array([*ranks.values(), self.no_merge], np.int32)

    def fragment_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted union of a ragged byte array's offsets and its forced boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.forced[byte_pairs(data)]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, pretokens: pa.Array) -> pa.LargeBinaryArray:
        """Encode each pre-token as packed token ids. Pre-tokens must be non-empty."""
        data, offsets = flatten_bytes(pretokens)
        symbols = self.inner_ids[data]
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        boundaries = self.fragment_offsets(data, offsets)
        starts = boundaries[:-1]
        widths = np.diff(boundaries)

        # Each fragment's ids are written from its start offset, so dropping the unused slots concatenates them.
        ids = np.full(len(data), -1, np.int32)
        is_long = widths > MAX_ROW_WIDTH
        self._merge_side_by_side(symbols, starts[~is_long], widths[~is_long], ids)
        if is_long.any():
            ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            for start, width in zip(starts[is_long], widths[is_long]):
                merged = self._merge_alone(
                    symbols[start : start + width].tolist(), ranks
                )
                ids[start : start + len(merged)] = merged
        has_id = ids >= 0
        return to_binary_array(
            ids[has_id].astype(ID_TYPE), lengths_to_offsets(has_id)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer(left.astype(np.int64) * self.stride + right)
        ]

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge equal-width fragments as matrix rows, widest first, applying each row's lowest-rank merge per step."""
        initial_ranks = np.append(
            self._ranks(symbols[:-1], symbols[1:]), np.int32(self.no_merge)
        )
        tokens = ranks = np.empty(0, np.int32)
        output_offsets = np.empty(0, np.int64)
        for width in range(widths.max(initial=0), 0, -1):
            new_starts = starts[widths == width]
            output_offsets = np.append(output_offsets, new_starts)
            tokens = np.append(tokens, sliding_window_view(symbols, width)[new_starts])
            ranks = np.append(
                ranks, sliding_window_view(initial_ranks, width)[new_starts]
            )
            ranks[width - 1 :: width] = self.no_merge

            best_columns = ranks.reshape(-1, width).argmin(axis=1)
            positions = np.arange(0, len(tokens), width) + best_columns
            can_merge = ranks[positions] < self.no_merge
            sliding_window_view(ids, width, writeable=True)[
                output_offsets[~can_merge]
            ] = tokens.reshape(-1, width)[~can_merge]

            positions = positions[can_merge]
            best_columns = best_columns[can_merge]
            tokens[positions] = self.merged_ids[ranks[positions]]
            pos_with_left = positions[best_columns > 0]
            pos_with_right = positions[best_columns < width - 2]
            ranks[pos_with_left - 1] = self._ranks(
                tokens[pos_with_left - 1], tokens[pos_with_left]
            )
            ranks[pos_with_right] = self._ranks(
                tokens[pos_with_right], tokens[pos_with_right + 2]
            )
            keep_mask = np.repeat(can_merge, width)
            keep_mask[positions + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            output_offsets = output_offsets[can_merge]

    def _merge_alone(
        self, tokens: list[int | None], ranks: dict[int, int]
    ) -> list[int]:
        """Merge one long fragment in O(n log n) time, using a linked list and a heap of candidate merges."""
        end = len(tokens)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_merge_rank(left: int) -> int | None:
            if left < 0 or tokens[left] is None or next_index[left] == end:
                return None
            return ranks.get(tokens[left] * self.stride + tokens[next_index[left]])

        heap = [
            (rank, left)
            for left in range(end)
            if (rank := get_merge_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_merge_rank(left) == rank:
                right = next_index[left]
                tokens[left], tokens[right] = int(self.merged_ids[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for position in (prev_index[left], left):
                    if (rank := get_merge_rank(position)) is not None:
                        heapq.heappush(heap, (rank, position))
        return [token for token in tokens if token is not None]
