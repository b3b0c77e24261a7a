"""Static range asymmetric numeral system (rANS) coding (Duda 2013), interleaved (Giesen 2014).

Symbols are assigned to lanes round-robin. Each lane is a coder with a 64-bit state, and all lanes
share one stream of 32-bit words, so one vectorised operation advances every lane by a symbol.

At fixed intervals the encoder writes a checkpoint: the states of all lanes, the stream position,
and a checksum of the symbols up to the next checkpoint. Decoding can start at any checkpoint, and
the segments between checkpoints are decoded together in one vectorised pass.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

# States stay in [2^31, 2^63) and are renormalised one word at a time.
_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32
# Stream header: symbol count, lane count, and number of steps between checkpoints.
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

MAX_SYMBOLS = 1 << 20


class FrequencyTable:
    """Symbol frequencies summing to 2^``precision``. Zero-frequency symbols cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        total_slots = int(self.frequencies.sum())
        if total_slots.bit_count() != 1:
            raise ValueError("the frequencies must add up to a power of two")
        self.precision = total_slots.bit_length() - 1
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed symbol and the rest by largest remainder."""
        counts = counts if counts.any() else np.ones_like(counts)
        frequencies = (counts > 0).astype(np.int64)
        used_slots = int(frequencies.sum())
        free_slots = (1 << max(used_slots.bit_length() + 4, 16)) - used_slots
        remainders, floors = np.modf(counts / counts.sum() * free_slots)
        frequencies += floors.astype(np.int64)
        frequencies[
            np.argsort(-remainders, kind="stable")[: free_slots - int(floors.sum())]
        ] += 1
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        """The slot-to-symbol lookup table used by the decoder."""
        alphabet_size = len(self.frequencies)
        symbols = np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size - 1))
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("states", "<u8", (lanes,)), ("position", "<u4"), ("checksum", "<u4")]
    )


def _segment_checksums(symbols: np.ndarray, segment_size: int) -> list[int]:
    return [
        zlib.crc32(symbols[i : i + segment_size])
        for i in range(0, len(symbols), segment_size)
    ]


def encode(
    symbols: np.ndarray, table: FrequencyTable, lanes: int, interval: int
) -> bytes:
    """Encode a self-contained stream with a checkpoint every ``interval`` symbols per lane."""
    size = len(symbols)
    lanes = max(1, min(lanes, size))
    steps = -(-size // lanes)
    # Pad the last step with a symbol that spans all slots, which leaves the state unchanged.
    frequencies = np.full((steps, lanes), 1 << table.precision, np.uint64)
    first_slots = np.zeros((steps, lanes), np.uint64)
    frequencies.ravel()[:size] = table.frequencies[symbols]
    first_slots.ravel()[:size] = table.first_slots[symbols]
    if not frequencies.all():
        raise ValueError("a symbol does not occur in the frequency table")

    checkpoints = np.zeros(-(-steps // interval), _checkpoint_dtype(lanes))
    checkpoints["checksum"] = _segment_checksums(
        symbols.astype("<u4"), lanes * interval
    )
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    words_written = 0
    # rANS is last-in, first-out, so encode in reverse to decode in forward order.
    for step in reversed(range(steps)):
        (overflow_lanes,) = (
            states >> (63 - table.precision) >= frequencies[step]
        ).nonzero()
        overflow_states = states[overflow_lanes]
        words.append(overflow_states.astype("<u4"))
        words_written += len(overflow_lanes)
        states[overflow_lanes] = overflow_states >> _WORD_BITS
        quotients, remainders = np.divmod(states, frequencies[step])
        states = (quotients << table.precision) + remainders + first_slots[step]
        if step % interval == 0:
            checkpoints["states"][step // interval] = states
            checkpoints["position"][step // interval] = words_written
    checkpoints["position"] = words_written - checkpoints["position"]
    header = struct.pack(_HEADER_FORMAT, size, lanes, interval)
    return b"".join([header, checkpoints.tobytes(), *reversed(words)])


def decode(
    stream: bytes | memoryview,
    table: FrequencyTable,
    start: int = 0,
    end: int | None = None,
) -> np.ndarray:
    """Decode the symbols in ``[start, end)`` as little-endian unsigned 32-bit integers.

    Only segments overlapping the range are decoded. Raises ``ValueError`` on a checksum mismatch.
    """
    size, lanes, interval = struct.unpack_from(_HEADER_FORMAT, stream)
    segment_size = lanes * interval
    end = size if end is None else min(end, size)
    if start >= end:
        return np.zeros(0, "<u4")
    checkpoints = np.frombuffer(
        stream, _checkpoint_dtype(lanes), -(-size // segment_size), _HEADER_BYTES
    )
    words = np.frombuffer(stream, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
    selected = checkpoints[start // segment_size : -(-end // segment_size)]
    offset = start - start % segment_size
    steps = min(interval, -(-(size - offset) // lanes))
    symbols = _decode_segments(selected, words, steps, table)[: size - offset]
    if _segment_checksums(symbols, segment_size) != selected["checksum"].tolist():
        raise ValueError("decoded ids do not match their checksum")
    return symbols[start - offset : end - offset]


def _decode_segments(
    checkpoints: np.ndarray, words: np.ndarray, steps: int, table: FrequencyTable
) -> np.ndarray:
    """Decode all lanes and segments in lockstep. A short last segment ends in arbitrary symbols."""
    states = checkpoints["states"].copy()
    last_read = checkpoints["position"].astype(np.int64)[:, None] - 1
    words = np.append(words, np.uint32(0))
    symbols = np.empty((len(states), steps, states.shape[1]), "<u4")
    for step in range(steps):
        slots = states & ((1 << table.precision) - 1)
        symbols[:, step] = decoded = table.symbol_of_slot.take(
            slots.view(np.int64)
        ).astype(np.intp)
        states >>= table.precision
        states *= table.frequencies.take(decoded)
        states += slots - table.first_slots.take(decoded)
        needs_refill = states < _STATE_LOWER_BOUND
        positions = last_read + needs_refill.cumsum(axis=1)
        flat_states = states.ravel()
        refill_indices = np.flatnonzero(needs_refill)
        next_words = words.take(positions.take(refill_indices), mode="clip")
        flat_states[refill_indices] = (
            flat_states[refill_indices] << _WORD_BITS | next_words
        )
        last_read = positions[:, -1:]
    return symbols.ravel()
