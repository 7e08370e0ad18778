"""Alignment seeds for runs of a repeated word, whose k-mers would match every other run of that word at every offset.

A matching passage that overlaps a run either extends to a different shared word or contains more copies of the repeated
word than a short run has. Each run is therefore keyed by its word paired with each distinct word an alignment can reach
next. A run is also looked up by its word alone only if it is long enough to form a passage or the word recurs within
reach. As the source for such a lookup, an isolated run (one whose word does not recur) contributes only its length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import Ragged, offsets, concat_ranges, is_run_start
from gaugecast.llm.kernels.chaining import Aligner
from gaugecast.llm.kernels.contexts import contexts_at
from gaugecast.llm.kernels.hashing import pair_hashes, mix64

# Affects performance only, not results.
_RUN_BATCH_SIZE = 1 << 12


def run_seeds(
    words: Ragged,
    places: np.ndarray,
    is_uncovered: np.ndarray,
    seed_words: int,
    aligner: Aligner,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Generate seeds to replace the repeated-word k-mers at ``places``, which index the flattened ``words``.

    ``is_uncovered`` marks the k-mers that are not yet covered. Yields keys, positions, a mask of the seeds to look up,
    and the run length where only the length matters (otherwise 0).
    """
    run_starts = np.flatnonzero(is_run_start(places - np.arange(len(places))))
    runs = Ragged(is_uncovered, np.append(run_starts, len(places)))
    columns = (
        places[run_starts],
        places[runs.bounds[1:] - 1],
        runs.reduce(np.logical_or),
    )
    distances = np.arange(1, aligner.reach + seed_words + 1)
    step = aligner.min_words + aligner.reach
    uncovered = np.zeros(len(words.values), bool)
    uncovered[places[is_uncovered]] = uncovered[
        places[is_uncovered] + seed_words - 1
    ] = True
    for start in range(0, len(runs), _RUN_BATCH_SIZE):
        first, last, is_probe = (
            column[start : start + _RUN_BATCH_SIZE] for column in columns
        )
        keys = mix64(words.values[first].astype(np.int64))
        sizes = last + seed_words - first
        *before, recurs_before, uncovered_before = _find_reachable_words(
            words, uncovered, first, -distances, aligner
        )
        *after, recurs_after, uncovered_after = _find_reachable_words(
            words, uncovered, first + sizes - 1, distances, aligner
        )
        recurs = recurs_before | recurs_after
        # Even a covered run can link an uncovered run of the same word to the first shared word that differs from it.
        is_link = (
            is_probe | recurs_before & uncovered_before | recurs_after & uncovered_after
        )
        for side, positions, (rows, neighbours) in (
            (-1, first, before),
            (1, last, after),
        ):
            yield pair_hashes(keys[rows] + side, neighbours), positions[rows], is_link[
                rows
            ], np.zeros_like(rows)
        is_probe = is_probe & (recurs | (sizes >= aligner.min_words))
        counts = -((first - last) // step) + 1
        steps = Ragged.of_sizes(
            step * concat_ranges(np.zeros_like(counts), counts), counts
        )
        rows = steps.owners
        isolated_run_sizes = np.where(recurs | is_probe, 0, sizes)
        yield keys[rows], np.minimum(first[rows] + steps.values, last[rows]), is_probe[
            rows
        ], isolated_run_sizes[rows]


def run_contexts(words: Ragged, places: Ragged, reach: int, run_words: int) -> pa.Array:
    """Like `contexts_at`, but around the entire run at each position, with up to ``run_words`` run words per side."""
    is_first = is_run_start(words.values, words.owners)
    bounds = np.append(np.flatnonzero(is_first), len(is_first))
    text_starts = places.spread(words.bounds[:-1])
    end_indices = offsets(is_first)[text_starts + places.values + 1]
    start = bounds[end_indices - 1] - text_starts
    end = bounds[end_indices] - text_starts
    overlap = np.minimum(end - start, run_words)
    radius = reach + run_words
    before, after = (
        Ragged.from_binary(contexts_at(words, places.holding(pos), radius), np.uint16)
        for pos in (start + overlap, end - overlap)
    )
    is_before = np.tile(np.arange(2 * radius) < radius, len(before))
    return before.holding(np.where(is_before, before.values, after.values)).to_binary()


def _find_reachable_words(
    words: Ragged,
    uncovered: np.ndarray,
    edges: np.ndarray,
    distances: np.ndarray,
    aligner: Aligner,
) -> tuple[np.ndarray, ...]:
    """Find the candidates for the first shared word beyond each run edge, other than the run's own word.

    Returns parallel arrays of edge indices and candidate words, then two flags per edge: whether an alignment can reach
    the run's word again, and whether that word has an uncovered run nearby.
    """
    end_idx = np.searchsorted(words.bounds, edges, "right")[:, None]
    pos = edges[:, None] + distances
    in_text = (pos >= words.bounds[end_idx - 1]) & (pos < words.bounds[end_idx])
    window = words.values.take(pos, mode="clip")
    is_same = in_text & (window == words.values[edges, None])
    is_different = in_text & ~is_same
    edits = np.cumsum(is_different, axis=1) - is_different
    word_recurs = (
        is_same & (edits <= aligner.most_edits_among(np.cumsum(is_same, axis=1)))
    ).any(axis=1)
    rows, columns = np.nonzero(
        is_different & (edits <= aligner.most_edits_among(aligner.reach))
    )
    pairs = np.unique(rows << 32 | window[rows, columns])
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        word_recurs,
        (is_same & uncovered.take(pos, mode="clip")).any(axis=1),
    )
