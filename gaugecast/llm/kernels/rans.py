"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved coders (Giesen, 2014).

Token IDs are split into equal-length blocks. Within a block, IDs are assigned round-robin to `LANES` coders that share
one stream of 32-bit words. Each block can be decoded independently from its checkpoint (its payload offset and coder
states), so every step is vectorized across all lanes and blocks.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gaugecast.llm.kernels.arrays import offsets

PRECISION = 20
LANES = 32
MAX_BLOCK_IDS = 1024 * LANES

# A coder's state stays in [2^31, 2^63).
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when the decoded token IDs do not match those that were encoded."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION``. Nonzero counts always get a nonzero frequency."""
    is_used = counts > 0
    remaining_slots = (1 << PRECISION) - is_used.sum()
    if remaining_slots < 0:
        raise ValueError(f"at most {1 << PRECISION} different ids can be encoded")
    if not is_used.any():
        return np.zeros(len(counts), np.int64)
    cdf = offsets(counts) / counts.sum()
    return is_used + np.diff(np.rint(cdf * remaining_slots).astype(np.int64))


@dataclass(frozen=True)
class Frame:
    """Encoded blocks, each with a checkpoint (``cursors``, ``states``) and a CRC-32 of its token IDs."""

    n_tokens: int
    cursors: np.ndarray
    states: np.ndarray
    checksums: np.ndarray
    payload: np.ndarray

    @property
    def block_ids(self) -> int:
        return _ids_per_block(self.n_tokens, len(self.cursors))


class Codec:
    """An rANS encoder and decoder for a fixed frequency table produced by `scale_counts`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._starts = offsets(frequencies)[:-1]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._frequencies), dtype=np.uint32), self._frequencies
        )

    def encode(self, ids: np.ndarray) -> Frame:
        """Encode a non-empty array of token IDs, padding the final block with the last ID."""
        n_blocks = -(-len(ids) // MAX_BLOCK_IDS)
        padded = np.pad(
            ids, (0, n_blocks * _ids_per_block(len(ids), n_blocks) - len(ids)), "edge"
        )
        blocks = padded.astype("<u4").reshape(n_blocks, -1, LANES)
        states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND)
        words = np.empty(blocks.shape, "<u4")
        is_written = np.empty(blocks.shape, bool)
        for step in reversed(range(blocks.shape[1])):
            symbols = blocks[:, step].astype(np.intp)
            frequencies = self._frequencies[symbols]
            if not frequencies.all():
                raise ValueError("an id has no frequency")
            words[:, step] = states
            is_written[:, step] = would_overflow = (
                states >> 63 - PRECISION >= frequencies
            )
            quotients, remainders = np.divmod(
                states >> 32 * would_overflow, frequencies
            )
            states = (quotients << PRECISION) + remainders + self._starts[symbols]
        cursors = offsets(np.count_nonzero(is_written, axis=(1, 2)))[:-1]
        return Frame(
            len(ids),
            cursors,
            states,
            _checksums(blocks),
            words.ravel()[np.flatnonzero(is_written)],
        )

    def decode(
        self, frame: Frame, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, decoding and verifying only the blocks that contain them."""
        end = frame.n_tokens if end is None else end
        block_slice = slice(start // frame.block_ids, -(-end // frame.block_ids))
        states = frame.states[block_slice]
        last_read = frame.cursors[block_slice, None] - 1
        words = np.append(frame.payload, 0).astype(np.int64)
        blocks = np.empty((len(states), frame.block_ids // LANES, LANES), "<u4")
        for step in range(blocks.shape[1]):
            slots = states & (1 << PRECISION) - 1
            blocks[:, step] = symbols = self._id_of_slot[slots].astype(np.intp)
            states = (
                self._frequencies[symbols] * (states >> PRECISION)
                + slots
                - self._starts[symbols]
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            read_offsets = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << 32 | words.take(read_offsets, mode="clip"),
                states,
            )
            last_read = read_offsets[:, -1:]
        if (states != _STATE_LOWER_BOUND).any() or (
            _checksums(blocks) != frame.checksums[block_slice]
        ).any():
            raise CorruptFrameError("a block does not match its checksum")
        return blocks.ravel()[start % frame.block_ids :][: end - start]


def _ids_per_block(n_tokens: int, n_blocks: int) -> int:
    return -(-n_tokens // (n_blocks * LANES)) * LANES


def _checksums(blocks: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(block) for block in blocks], np.int64)
