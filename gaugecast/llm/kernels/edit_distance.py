"""Vectorized bounded edit distance checks for pairs of lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import (
    Batches,
    Ragged,
    offsets,
    chunk_slices,
    concat_ranges,
    is_run_start,
    to_numpy,
    rebatch_by_key,
)
from gaugecast.llm.kernels.text import code_points, split_batches

# The band of 2 * max_edits + 1 cells must fit in one machine word.
MAX_EDITS = 31

_PAIR_BATCH_SIZE = 1 << 19
_LONG_LINE_THRESHOLD = 2000


def earliest_matches(
    batches: Batches, min_chars: list[int]
) -> Iterator[pa.RecordBatch]:
    """Find the first ``earlier`` match for each line within its tile. Input must be sorted by ``tile`` and ``place``.

    ``min_chars`` lists ascending length thresholds. A pair is allowed one edit per threshold its shorter line meets.
    """
    for lines in rebatch_by_key(split_batches(batches, "line"), "tile"):
        characters = code_points(lines["line"])
        earliest = np.arange(len(lines))
        for shorter, longer in _candidate_pairs(lines, characters, len(min_chars)):
            allowed_edits = np.searchsorted(
                min_chars, characters.sizes[shorter], side="right"
            )
            is_match = np.zeros(len(shorter), bool)
            for max_edits in np.unique(allowed_edits).tolist():
                pairs = np.flatnonzero(allowed_edits == max_edits)
                is_match[pairs] = within_edit_distance(
                    characters, shorter[pairs], longer[pairs], max_edits
                )
            np.minimum.at(
                earliest,
                np.maximum(shorter, longer)[is_match],
                np.minimum(shorter, longer)[is_match],
            )
        matched = np.flatnonzero(earliest < np.arange(len(lines)))
        positions = lines["place"].combine_chunks()
        yield pa.record_batch(
            {
                "place": positions.take(matched),
                "earlier": positions.take(earliest[matched]),
            }
        )


def within_edit_distance(
    lines: Ragged, shorter: np.ndarray, longer: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return whether each pair of lines has a Levenshtein distance of at most ``max_edits``.

    Uses the banded variant of Myers' bit-vector algorithm (Hyyro, 2003), with the longer line indexing the matrix rows.
    Each bit vector covers one column of the band: ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and
    horizontal deltas, and ``d0`` marks zero diagonal deltas. The distance is tracked along the diagonal that ends in
    the final cell, and a pair is dropped as soon as it exceeds the limit.
    """
    short_start, long_start, length, length_diff = _trim_common_affixes(
        lines, shorter, longer
    )
    characters = np.pad(lines.values, (0, max_edits + 1))
    is_match = np.zeros(len(short_start), bool)
    vn = np.full(len(short_start), (1 << max_edits) - 1)
    state, column = (
        np.arange(len(short_start)),
        short_start,
        long_start,
        length,
        length_diff + max_edits,
        length_diff,
        ~vn,
        vn,
    ), 0
    while len(state[0]):
        pairs, short_start, long_start, length, diagonal, distance, vp, vn = state
        is_active = (length > column) & (distance <= max_edits)
        if not is_active.all():
            is_match[pairs[length == column]] = distance[length == column] <= max_edits
            remaining = np.flatnonzero(is_active)
            state = tuple(array[remaining] for array in state)
            continue
        current_char = characters[short_start + column]
        eq = np.zeros_like(vp)
        for bit in range(max(0, max_edits - column), 2 * max_edits + 1):
            eq |= (
                characters[long_start + (column - max_edits + bit)] == current_char
            ).astype(np.int64) << bit
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp, vn = hn | ~(d0 >> 1 | hp), d0 >> 1 & hp
        state = (
            pairs,
            short_start,
            long_start,
            length,
            diagonal,
            distance + (~d0 >> diagonal & 1),
            vp,
            vn,
        )
        column += 1
    return is_match


def _candidate_pairs(
    lines: pa.Table, characters: Ragged, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (indexed, probe) line pairs in each tile that pass the length and character parity filters.

    One edit flips the parity of at most two character counts. Lines of equal length are paired in one direction only.
    """
    tiles = np.cumsum(is_run_start(to_numpy(lines["tile"]))) - 1
    indexed, probes = (
        np.flatnonzero(to_numpy(lines[side])) for side in ("is_left", "is_right")
    )
    bounds = offsets(np.bincount(tiles[indexed], minlength=tiles[-1] + 1))
    starts = bounds[tiles[probes]]
    counts = np.diff(bounds)[tiles[probes]]
    bits = np.uint64(1) << (characters.values * 0x9E3779B1 >> 26)
    sizes = characters.sizes
    parities = characters.holding(bits).reduce(np.bitwise_xor)
    for chunk in chunk_slices(counts, _PAIR_BATCH_SIZE):
        shorter = indexed[concat_ranges(starts[chunk], counts[chunk])]
        longer = np.repeat(probes[chunk], counts[chunk])
        candidates = np.flatnonzero(
            np.bitwise_count(parities[shorter] ^ parities[longer]) <= 2 * max_edits
        )
        shorter = shorter[candidates]
        longer = longer[candidates]
        length_diff = sizes[longer] - sizes[shorter]
        is_candidate = (length_diff <= max_edits) & (length_diff >= (shorter >= longer))
        yield shorter[is_candidate], longer[is_candidate]


def _trim_common_affixes(
    lines: Ragged, shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each pair's two start offsets, the length to compare in the shorter line, and the length difference.

    A common prefix or suffix does not affect the distance. It is trimmed only for long lines, where that pays off.
    """
    short_start = lines.bounds[shorter]
    long_start = lines.bounds[longer]
    length = lines.bounds[shorter + 1] - short_start
    length_diff = lines.bounds[longer + 1] - long_start - length
    for pair in np.flatnonzero(length > _LONG_LINE_THRESHOLD):
        short_line = lines[shorter[pair]]
        long_line = lines[longer[pair]]
        prefix_length = _common_prefix_length(short_line, long_line)
        short_start[pair] += prefix_length
        long_start[pair] += prefix_length
        length[pair] -= prefix_length + _common_prefix_length(
            short_line[prefix_length:][::-1], long_line[::-1]
        )
    return short_start, long_start, length, length_diff


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    return int(np.append(shorter != longer[: len(shorter)], True).argmax())
