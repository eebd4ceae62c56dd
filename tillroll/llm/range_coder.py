"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the frequency of each id (order 0), the id
that usually follows the previous one (order 1), and the id that usually follows the previous two (order 2). The
weights are also adaptive, based on each order's past hit rate at the two predictors' current confidence levels.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep
and update a shared model, so a step is a few NumPy operations on thousands of ids. Every block starts from an empty
model. All arithmetic uses integers, so encoded blocks are portable across machines.

Layout, in little-endian unsigned 32-bit words: the number of ids, the alphabet size, the number of lanes, the
CRC-32 of the ids, each lane's word count, each lane's words, and the CRC-32 of all preceding bytes.
"""

import zlib

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.merges import ID_TYPE

MAX_ALPHABET_SIZE = 2**20
MAX_LANES = 4096
MIN_LANE_IDS = 256

_WORD_DTYPE = np.dtype("<u4")
_HEADER_WORDS = 4
# A coder's range starts at 62 bits. Below 30 bits, it is renormalised by shifting out a 32-bit word.
_FULL_RANGE, _LOW_BITS = 2**62, 30
# Order 0 distributes this mass on top of one unit per id. Each predictor adds at most 63 times as much.
_ORDER0_MASS, _MAX_ODDS = 2**19, 63
_ORDER2_BITS, _ORDER2_MULTIPLIER = 18, 0x9E3779B1
# Probabilities are recomputed from the counts after 1, 2, 4... steps, and then at this interval.
_REFRESH_STEPS = 128


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids do not match their checksum."""


class _MajorityVotePredictor:
    """Predicts one id per context by majority vote, with a confidence from 0 to 3."""

    # Confidence deltas at each confidence level: the first four for a miss, the last four for a hit.
    _VOTES = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)

    def __init__(self, n_contexts: int):
        self.table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self.contexts, self.entries = contexts, self.table.take(contexts)
        self.ids, self.confidence = self.entries >> 2, self.entries & 3

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        vote_index = self.confidence + hits * np.int32(4)
        replacement_delta = (vote_index == 0) * ((ids << 2) - self.entries)
        self.table[self.contexts] = (
            self.entries + self._VOTES.take(vote_index) + replacement_delta
        )


class _MixtureModel:
    """Adaptive probability model for one block. Each step calls `predict`, `find` (decoder only), then `observe`."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self.counts = np.zeros(alphabet_size, np.int64)
        self.uncounted = []
        self.order1 = _MajorityVotePredictor(alphabet_size)
        self.order2 = _MajorityVotePredictor(2**_ORDER2_BITS)
        self.last = self.second_last = np.zeros(n_lanes, np.int64)
        # Hit counts per mixing context (`situation`): neither predictor, only order 1, only order 2, and both.
        self.outcomes = np.zeros((32, 4), np.int64)
        self.steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Mix each lane's predictions and return their total mass."""
        order1, order2 = self.order1, self.order2
        order1.look_up(self.last)
        order2.look_up(
            ((self.second_last * _ORDER2_MULTIPLIER >> 12) + self.last)
            & (2**_ORDER2_BITS - 1)
        )
        self.situation = (
            (order1.confidence << 3)
            + (order2.confidence << 1)
            + (order1.ids == order2.ids)
        ).astype(np.intp)
        self.mass1, self.mass2 = self.weights1.take(self.situation), self.weights2.take(
            self.situation
        )
        return self.mass1 + self.mass2 + self.below[-1]

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`. A prediction's mass is at the start of its id's interval."""
        if self.id_at is None:
            self.id_at = np.repeat(
                np.arange(len(self.widths), dtype=np.int32), self.widths
            )
        predicted1 = self.order1.ids
        predicted2 = self.order2.ids
        offset1 = (
            points
            - self.below.take(predicted1)
            - self.mass2 * (predicted2 < predicted1)
        )
        offset2 = (
            points
            - self.below.take(predicted2)
            - self.mass1 * (predicted1 <= predicted2)
        )
        predicted_mass = np.minimum(np.maximum(offset1, 0), self.mass1) + np.minimum(
            np.maximum(offset2, 0), self.mass2
        )
        return self.id_at.take(points - predicted_mass, mode="clip")

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model with the ids."""
        predicted1 = self.order1.ids
        predicted2 = self.order2.ids
        indices = ids.astype(np.intp)
        hits1 = predicted1 == ids
        hits2 = predicted2 == ids
        start = (
            self.below.take(indices)
            + self.mass1 * (predicted1 < ids)
            + self.mass2 * (predicted2 < ids)
        )
        width = self.widths.take(indices) + self.mass1 * hits1 + self.mass2 * hits2

        self.order1.learn(ids, hits1)
        self.order2.learn(ids, hits2)
        outcome = (self.situation << 2) + (hits1 + hits2 * np.int8(2))
        self.outcomes += np.bincount(outcome, minlength=self.outcomes.size).reshape(
            -1, 4
        )
        self.uncounted.append(indices)
        self.second_last, self.last = self.last, indices
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % _REFRESH_STEPS == 0:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=len(self.counts)
            )
            self.uncounted = []
            self._refresh()
        return start, width

    def _refresh(self) -> None:
        self.widths = (
            1 + self.counts * _ORDER0_MASS // max(1, self.counts.sum())
        ).astype(np.int32)
        self.below, self.id_at = lengths_to_offsets(self.widths).astype(np.int32), None
        neither, only1, only2, both = self.outcomes.T
        mass = int(self.below[-1])
        self.weights1 = np.minimum(
            mass * only1 // (neither + 1), mass * _MAX_ODDS
        ).astype(np.int32)
        self.weights2 = np.minimum(
            mass * (only2 + both) // (neither + 1), mass * _MAX_ODDS
        ).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids below `MAX_ALPHABET_SIZE` into an independently decodable block."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET_SIZE:
        raise ValueError(f"token ids must be below {MAX_ALPHABET_SIZE}")
    n_lanes = min(MAX_LANES, max(1, len(ids) // MIN_LANE_IDS))
    ids_by_step = (
        np.pad(ids, (0, -len(ids) % n_lanes))
        .reshape(n_lanes, -1)
        .T.astype(np.int32, order="C")
    )

    model = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((len(ids_by_step) + 2, n_lanes), np.int64)
    slots = words.reshape(-1)
    next_slot = np.arange(n_lanes)
    for step_ids in ids_by_step:
        unit = range_size // model.predict()
        start, width = model.observe(step_ids)
        low += unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < 2**_LOW_BITS)
        renorm_low = low[renorm_lanes]
        slot = next_slot[renorm_lanes]
        slots[slot], next_slot[renorm_lanes] = renorm_low >> _LOW_BITS, slot + n_lanes
        low[renorm_lanes] = (renorm_low & (2**_LOW_BITS - 1)) << 32
        range_size[renorm_lanes] <<= 32
    # Flushing one word is enough if the value stays within the range regardless of the bits that follow.
    rounding = -low % 2**_LOW_BITS
    fits_one_word = rounding + 2**_LOW_BITS <= range_size
    low += rounding * fits_one_word
    slots[next_slot], slots[next_slot + n_lanes] = (
        low >> _LOW_BITS,
        (low & (2**_LOW_BITS - 1)) << 2,
    )

    lengths = next_slot // n_lanes + 2 - fits_one_word
    words = words[: lengths.max()]
    # Propagate carries: a word may have overflowed into a 33rd bit, which is added to the previous word.
    for position in range(len(words) - 1, 0, -1):
        words[position - 1] += words[position] >> 32
    stream = words.astype(_WORD_DTYPE).T[np.arange(len(words)) < lengths[:, None]]
    body = (
        np.array(
            [len(ids), alphabet_size, n_lanes, zlib.crc32(ids), *lengths], _WORD_DTYPE
        ).tobytes()
        + stream.tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlock` on a checksum mismatch."""
    if len(block) <= 4 * _HEADER_WORDS or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlock("the block's bytes do not match their checksum")
    words = np.frombuffer(block, _WORD_DTYPE).astype(np.int64)
    n_ids, alphabet_size, n_lanes, checksum = words[:_HEADER_WORDS].tolist()
    next_word = (
        _HEADER_WORDS
        + n_lanes
        + lengths_to_offsets(words[_HEADER_WORDS : _HEADER_WORDS + n_lanes])[:-1]
    )
    # The decoder looks 62 bits ahead, so its reads cross the boundaries of the encoded words.
    lookahead = (words[:-1] << _LOW_BITS) | (words[1:] >> 2)

    model = _MixtureModel(alphabet_size, n_lanes)
    value = lookahead[next_word]
    range_size = np.full(n_lanes, _FULL_RANGE)
    lookahead &= 2**32 - 1
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), np.int32)
    for step_ids in ids_by_step:
        unit = range_size // model.predict()
        step_ids[:] = model.find((value // unit).astype(np.int32))
        start, width = model.observe(step_ids)
        value -= unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < 2**_LOW_BITS)
        next_word[renorm_lanes] = word_index = next_word[renorm_lanes] + 1
        value[renorm_lanes] = (value[renorm_lanes] << 32) | lookahead[word_index]
        range_size[renorm_lanes] <<= 32
    ids = ids_by_step.T.astype(ID_TYPE, order="C").reshape(-1)[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids
