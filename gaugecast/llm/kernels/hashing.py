"""Vectorized 64-bit hashing of byte spans and sliding windows of hashes."""

from dataclasses import dataclass

import numpy as np

from gaugecast.llm.kernels.arrays import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * _FIRST
    bits ^= bits >> 27
    bits *= _SECOND
    bits ^= bits >> 31
    return bits.view(np.int64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.view(np.uint64) * _GAMMA + second.view(np.uint64))


def window_hashes(rows: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` integers in each row."""
    return rows.holding(mix64(rows.values.astype(np.int64, copy=False))).windows(
        width, pair_hashes
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span, reading it in 8-byte chunks."""
    starts, sizes = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))

    def hash_chunks(byte_offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return pair_hashes(
            remaining,
            uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_idx] - 1) >> 3
    offsets = Ragged.of_sizes(
        8 * concat_ranges(np.ones_like(long_idx), n_tail_chunks), n_tail_chunks
    )
    tail_hashes = hash_chunks(
        offsets.spread(starts[long_idx]) + offsets.values,
        offsets.spread(sizes[long_idx]) - offsets.values,
    )
    hashes[long_idx] += offsets.holding(tail_hashes).reduce()
    return hashes


def table_size(n_codes: int) -> int:
    """Return a power-of-two hash table size for ``n_codes``, capped at 2 ** 24. Collisions increase past the cap."""
    return min(1 << 24, 16 << n_codes.bit_length())


def table_slots(codes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each unsigned 32-bit code to a slot in a hash table sized by `table_size`."""
    return (codes * 0x9E3779B1 >> 33 - n_slots.bit_length()).astype(np.intp)


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter indexed by the low bits of a hash. It has false positives but no false negatives."""

    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return (self.words[keys >> 6 & len(self.words) - 1] >> (keys & 63) & 1).astype(
            bool
        )
