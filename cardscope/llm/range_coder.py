"""Block codec for token files: a range coder with adaptive order-0, -1 and -2 context mixing.

A block is split into lanes of consecutive token ids. Lanes advance in lockstep, one id per step, so each step takes a
few vectorized NumPy operations. Each lane has its own coder state. All lanes share one model, which is reset per block.

Layout (little-endian): ``CMR1``, CRC-32 of the rest of the block, CRC-32 of the ids, number of ids, largest id + 1,
one 16-bit word count per lane, and then the 32-bit words of each lane in turn.
"""

import struct
import zlib

import numpy as np

from cardscope.llm.arrays import lengths_to_offsets
from cardscope.llm.tokens import TOKEN_ID_DTYPE

_MAGIC = b"CMR1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
_IDS_PER_LANE = 512

# Order-0 frequencies sum to 2^20, and the three mixing weights sum to 2^7.
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 7
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

_PAIR_SLOTS = 1 << 18
_PAIR_HASH_MULTIPLIER = 0x9E3779B1
_VOTE_BITS = 2
_MAX_VOTES = (1 << _VOTE_BITS) - 1
_NUM_MIXERS = 1 << 2 * _VOTE_BITS
_STEPS_PER_UPDATE = 8
_WORD_MODULUS = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixingModel:
    """Models the probability of each lane's next token id as an integer interval in [0, 2^27).

    Order 0 uses the frequencies of all ids seen so far. Orders 1 and 2 use majority voting to predict the most frequent
    successor of the last one or two ids. The three are mixed linearly. The two vote counts select the mixing weights,
    which adapt to each order's share of the probability assigned to the observed ids.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._vocabulary = vocab_size
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._followers = np.zeros(vocab_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._credit = np.ones((2, _NUM_MIXERS))
        self._lessons = np.full(_NUM_MIXERS, 16.0)
        self._step = 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Quantize the counts into integer frequencies and weights. Every id gets a nonzero probability."""
        frequency_budget = (1 << _FREQUENCY_BITS) - self._vocabulary
        smoothed_counts = 32 * self._counts + 1
        frequencies = 1 + smoothed_counts * frequency_budget // smoothed_counts.sum()
        frequencies[frequencies.argmax()] += (1 << _FREQUENCY_BITS) - frequencies.sum()
        self._frequencies = frequencies.astype(np.int32)
        self._below = lengths_to_offsets(frequencies).astype(np.int32)
        self._id_at = None
        weights = (self._credit / self._lessons * ((1 << _WEIGHT_BITS) - 1)).astype(
            np.int32
        )
        self._weights = np.vstack(
            [(1 << _WEIGHT_BITS) - weights[0] - weights[1], weights << _FREQUENCY_BITS]
        )

    def _predict(self) -> None:
        entries = self._followers.take(self._contexts)
        self._guesses, self._votes = (
            entries >> _VOTE_BITS,
            entries.astype(np.int8) & _MAX_VOTES,
        )
        self._mixer = (self._votes[0] << _VOTE_BITS | self._votes[1]).astype(np.intp)
        weights = self._weights.take(self._mixer, axis=1)
        self._scale, self._boosts = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the token ids whose cumulative frequency intervals contain ``targets``."""
        starts = self._scale * self._below.take(self._guesses)
        is_ordered = self._guesses[0] <= self._guesses[1]
        starts[0] += self._boosts[1] * ~is_ordered
        starts[1] += self._boosts[0] * is_ordered
        boost_offsets = np.minimum(np.maximum(targets - starts, 0), self._boosts)
        if self._id_at is None:
            # This lookup table is accessed randomly, so use the smallest dtype to keep more of it in the CPU cache.
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_at = np.repeat(ids, self._frequencies)
        # Float division is faster than integer division and truncates to the same quotient at this magnitude.
        return self._id_at.take(
            ((targets - boost_offsets[0] - boost_offsets[1]) / self._scale).astype(
                np.intp
            )
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's current interval, and update the model with the ids."""
        hits = self._guesses == ids
        boost_offsets = self._boosts * (self._guesses < ids)
        hit_boosts = self._boosts * hits
        start = (
            self._scale * self._below.take(ids) + boost_offsets[0] + boost_offsets[1]
        )
        width = (
            self._scale * self._frequencies.take(ids) + hit_boosts[0] + hit_boosts[1]
        )
        if self._step % _STEPS_PER_UPDATE == 0:
            self._lessons += np.bincount(self._mixer, minlength=_NUM_MIXERS)
            self._credit += [
                np.bincount(self._mixer, boost / width, _NUM_MIXERS)
                for boost in hit_boosts
            ]
        self._learn(ids, hits)
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        majority_ids = self._guesses + (ids - self._guesses) * (self._votes == 0)
        votes = (
            self._votes
            + (hits & (self._votes < _MAX_VOTES))
            - (~hits & (self._votes > 0))
        )
        # When lanes share a context, NumPy keeps the last write, so the encoder and decoder stay in sync.
        self._followers[self._contexts.ravel()] = (
            majority_ids << _VOTE_BITS | votes
        ).ravel()
        self._contexts[1] = self._vocabulary + (
            (self._contexts[0] * _PAIR_HASH_MULTIPLIER + ids) & (_PAIR_SLOTS - 1)
        )
        self._contexts[0] = ids
        self._uncounted.append(ids)
        self._step += 1
        if self._step.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
            self._uncounted = []
            self._refresh()


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps in a block. The last lane is zero-padded."""
    return -(-num_ids // _IDS_PER_LANE), min(num_ids, _IDS_PER_LANE)


def _encode_lanes(
    ids_by_step: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode the ids and return the word count per lane and all words concatenated in lane order."""
    num_lanes = ids_by_step.shape[1]
    model = _ContextMixingModel(vocab_size, num_lanes)
    low, range_size = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD_MODULUS * _WORD_MODULUS - 1, np.uint64
    )
    pending_carry = np.zeros(num_lanes, bool)
    words = np.zeros((len(ids_by_step) + 2, num_lanes), np.uint32)
    carries = np.zeros((len(ids_by_step) + 2, num_lanes), bool)
    cursor = np.arange(num_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        positions, value = cursor[lanes], low[lanes]
        words.ravel()[positions], carries.ravel()[positions] = (
            value >> 32,
            pending_carry[lanes],
        )
        low[lanes], cursor[lanes], pending_carry[lanes] = (
            value << 32,
            positions + num_lanes,
            False,
        )
        range_size[lanes] <<= 32

    for ids in ids_by_step:
        start, width = model.advance(ids)
        unit = range_size >> _TOTAL_BITS
        offset = unit * start
        low += offset
        pending_carry |= low < offset
        np.multiply(unit, width, out=range_size)
        emit_words(np.flatnonzero(range_size < _WORD_MODULUS))
    for _ in range(2):
        emit_words(np.arange(num_lanes))

    # Propagate each carry to the previous word, which may overflow in turn.
    word_counts = cursor // num_lanes
    for row in range(word_counts.max(initial=0) - 1, 0, -1):
        words[row - 1] += carries[row]
        carries[row - 1] |= carries[row] & (words[row - 1] == 0)
    return word_counts, words.T[np.arange(len(words)) < word_counts[:, None]]


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, num_steps: int, vocab_size: int
) -> np.ndarray:
    num_lanes = len(word_counts)
    model = _ContextMixingModel(vocab_size, num_lanes)
    cursor = lengths_to_offsets(word_counts)[:-1] + 2
    code = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    range_size = np.full(num_lanes, _WORD_MODULUS * _WORD_MODULUS - 1, np.uint64)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for ids in ids_by_step:
        unit = range_size >> _TOTAL_BITS
        ids[:] = model.find((code // unit).astype(np.int32))
        start, width = model.advance(ids)
        code -= unit * start
        range_size = unit * width
        refill_lanes = np.flatnonzero(range_size < _WORD_MODULUS)
        positions = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] << 32 | words[positions],
            positions + 1,
        )
        range_size[refill_lanes] <<= 32
    return ids_by_step


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a self-contained, checksummed block. All ids must be below ``MAX_VOCABULARY``."""
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    vocab_size = int(ids.max(initial=0)) + 1
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(
            f"token ids must be below {MAX_VOCABULARY}, but one is {vocab_size - 1}"
        )
    ids_by_lane = np.zeros(_block_shape(len(ids)), np.int32)
    ids_by_lane.ravel()[: len(ids)] = ids
    word_counts, words = _encode_lanes(np.ascontiguousarray(ids_by_lane.T), vocab_size)
    header = _HEADER.pack(zlib.crc32(ids), len(ids), vocab_size)
    body = header + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return _FRAME.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the bytes or decoded ids fail their checksum."""
    body = memoryview(block)[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the bytes of a token block fail their checksum")
    checksum, num_ids, vocab_size = _HEADER.unpack_from(body)
    num_lanes, num_steps = _block_shape(num_ids)
    word_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    words = np.frombuffer(body[_HEADER.size + word_counts.nbytes :], "<u4").copy()
    ids = (
        _decode_lanes(word_counts, words, num_steps, vocab_size)
        .T.astype(TOKEN_ID_DTYPE, order="C")
        .ravel()[:num_ids]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block fail their checksum")
    return ids
