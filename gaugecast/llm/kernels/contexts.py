"""Match occurrences of a seed by their surrounding words, avoiding an all-pairs comparison."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import (
    Batches,
    Ragged,
    chunk_slices,
    concat_ranges,
    is_run_start,
    to_numpy,
    rebatch_by_key,
)
from gaugecast.llm.kernels.hashing import table_size, table_slots
from gaugecast.llm.kernels.text import split_batches

MATCH_SCHEMA = "doc_id long, at long, source_id long, source_at long"

# Performance tuning only; these do not affect the results.
_RARE_HITS = 3
_HITS_AT_ONCE = 1 << 19
_PAIRS_AT_ONCE = 1 << 13

# When an occurrence has many source documents, check this many of the earliest for a covering passage.
_INITIAL_SOURCE_COUNT = 8

# Given two contexts, returns how many words a shared passage covers, counting from the center of the first.
CoverageFn = Callable[[np.ndarray, np.ndarray], int]


def truncate_word_codes(words: Ragged) -> Ragged:
    """Reduce each word code to the 16 bits that a context stores."""
    return words.holding((words.values % 0xFFFF).astype(np.uint16))


def contexts_at(words: Ragged, places: Ragged, reach: int) -> pa.Array:
    """Return the 16-bit codes of the ``reach`` words before each position and the ``reach`` words starting at it.

    Code 0 is padding.
    """
    codes = np.zeros(len(words.values) + reach * (len(words) + 1), np.uint16)
    starts = words.bounds[:-1] + reach * np.arange(len(words))
    codes[concat_ranges(starts + reach, words.sizes)] = (
        truncate_word_codes(words).values + 1
    )
    windows = np.lib.stride_tricks.sliding_window_view(codes, 2 * reach)[
        places.spread(starts) + places.values
    ]
    return Ragged.of_sizes(
        windows.ravel(), np.full(len(windows), 2 * reach)
    ).to_binary()


def alike_places(
    batches: Batches,
    min_bigrams: int,
    cell_words: int = 1,
    cover: CoverageFn | None = None,
) -> Iterator[pa.RecordBatch]:
    """Join ``is_right`` to ``is_left`` occurrences in each tile that share at least ``min_bigrams`` context bigrams.

    The source is the document with the smaller id. Pairs with the same ``before`` word are skipped, since the seed
    starting at that word handles them. Texts are split into cells of ``cell_words`` words, and the matches between two
    cells are reduced to the two corners of their bounding box. Otherwise, two repetitive texts would match at many
    offsets and emit a row for each. If ``cover`` is given, matches are dropped when a passage from an earlier source
    is known to cover their words.
    """
    for places in rebatch_by_key(split_batches(batches, "context"), "tile"):
        contexts = Ragged.from_binary(places["context"], np.uint16).values.reshape(
            len(places), -1
        )
        bigrams = _bigram_hashes(contexts.astype(np.uint32))
        bigrams *= _may_be_shared(places, bigrams)
        candidates = np.flatnonzero(np.count_nonzero(bigrams, axis=1) >= min_bigrams)
        if not len(candidates):
            continue
        places = places.take(candidates)
        bigrams = bigrams[candidates]
        contexts = contexts[candidates]
        doc_ids = to_numpy(places["doc_id"])
        at = to_numpy(places["at"])
        cells = np.unique(
            np.column_stack([doc_ids, at // cell_words]), axis=0, return_inverse=True
        )[1].ravel()
        for probe, source in _candidate_pairs(places, bigrams, min_bigrams):
            is_match = (
                _count_shared_bigrams(bigrams[probe], bigrams[source]) >= min_bigrams
            )
            probe, source = probe[is_match], source[is_match]
            if cover:
                order = np.lexsort((at[source], doc_ids[source], probe))
                needed = order[
                    _is_source_needed(
                        contexts, doc_ids, probe[order], source[order], cover
                    )
                ]
                probe, source = probe[needed], source[needed]
            yield _corner_matches(doc_ids, at, cells, probe, source)


def _is_source_needed(
    contexts: np.ndarray,
    doc_ids: np.ndarray,
    probe: np.ndarray,
    source: np.ndarray,
    cover: CoverageFn,
) -> np.ndarray:
    """Flag each occurrence's earliest source documents, plus later ones whose match extends past their coverage."""
    is_needed = np.ones(len(probe), bool)
    center = contexts.shape[1] // 2
    doc_bounds = np.append(
        np.flatnonzero(is_run_start(probe, doc_ids[source])), len(probe)
    )
    probe_bounds = np.append(
        np.flatnonzero(is_run_start(probe[doc_bounds[:-1]])), len(doc_bounds) - 1
    )
    for i in np.flatnonzero(np.diff(probe_bounds) > 2 * _INITIAL_SOURCE_COUNT):
        initial, later = np.split(
            doc_bounds[probe_bounds[i] : probe_bounds[i + 1] + 1],
            [_INITIAL_SOURCE_COUNT],
        )
        context = contexts[probe[initial[0]]]
        later_pairs = slice(later[0], later[-1])
        is_equal = (contexts[source[later_pairs], center:] == context[center:]) & (
            context[center:] > 0
        )
        match_lengths = Ragged(
            np.where(is_equal.all(axis=1), center + 1, is_equal.argmin(axis=1)),
            later - later[0],
        )
        max_lengths = match_lengths.spread(match_lengths.reduce(np.maximum))
        for initial_source in source[initial]:
            is_needed[later_pairs] &= max_lengths > cover(
                context, contexts[initial_source]
            )
            if not is_needed[later_pairs].any():
                break
    return is_needed


def _may_be_shared(places: pa.Table, bigrams: np.ndarray) -> np.ndarray:
    """Flag bigrams that occur with more than one ``before`` word in their tile. False positives are possible."""
    tiles, prev_words = (
        to_numpy(places[name]).astype(np.uint32)[:, None] for name in ("tile", "before")
    )
    n_slots = table_size(bigrams.size // 2)
    slots = table_slots(bigrams + tiles, n_slots)
    slot_prev_word = np.empty(n_slots, np.uint32)
    has_multiple = np.zeros(n_slots, bool)
    slot_prev_word[slots] = prev_words
    has_multiple[slots[slot_prev_word[slots] != prev_words]] = True
    return has_multiple[slots]


def _corner_matches(
    doc_ids: np.ndarray,
    at: np.ndarray,
    cells: np.ndarray,
    probe: np.ndarray,
    source: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(box_ids := cells[probe] * len(cells) + cells[source])
    probe = probe[order]
    source = source[order]
    box_starts = np.flatnonzero(is_run_start(box_ids[order]))
    matches = np.stack([doc_ids[probe], at[probe], doc_ids[source], at[source]])
    low, high = (
        ufunc.reduceat(matches, box_starts, axis=1)
        for ufunc in (np.minimum, np.maximum)
    )
    corners = np.hstack([low, high[:, (low != high).any(axis=0)]])
    return pa.record_batch(list(corners), ["doc_id", "at", "source_id", "source_at"])


def _candidate_pairs(
    places: pa.Table, bigrams: np.ndarray, min_bigrams: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (probe, source) pairs using a prefix filter.

    An occurrence still shares a few bigrams with every true match after its most frequent bigrams are dropped, so a
    frequent line alone does not generate candidates. All pairs for one probe are yielded in the same batch.
    """
    doc_ids, is_left, is_right = (
        to_numpy(places[name]) for name in ("doc_id", "is_left", "is_right")
    )
    if min_bigrams < 1:
        bigrams = np.ones((len(places), 1), np.uint32)
        min_bigrams = 1
    n_rows, width = bigrams.shape
    tiles = np.cumsum(is_run_start(to_numpy(places["tile"])))
    prev_word_ids = np.unique(to_numpy(places["before"]), return_inverse=True)[1]
    entries = (
        (tiles[:, None] << 32 | bigrams) * n_rows + prev_word_ids[:, None]
    ).ravel()
    order = np.argsort(entries)
    entries, rows = entries[order], order // width
    is_indexed = is_left[rows] & (bigrams.ravel()[order] > 0)
    postings = rows[is_indexed]
    start, end = _index_ranges(entries // n_rows, is_indexed, order).reshape(
        2, n_rows, width
    )
    skip, resume = _index_ranges(entries, is_indexed, order).reshape(2, n_rows, width)

    min_hits = min(_RARE_HITS, min_bigrams)
    is_probe = np.repeat(is_right[:, None], width, axis=1)
    most_frequent = np.argsort(start - skip + resume - end, axis=1)[
        :, : min_bigrams - min_hits
    ]
    np.put_along_axis(is_probe, most_frequent, False, axis=1)
    starts = np.hstack([start, resume])
    counts = np.hstack([(skip - start) * is_probe, (end - resume) * is_probe])
    totals = counts.sum(axis=1)
    probe_rows = np.flatnonzero(totals >= min_hits)
    for chunk in chunk_slices(totals[probe_rows], _HITS_AT_ONCE):
        probe = probe_rows[chunk]
        probe, source = (
            np.repeat(probe, totals[probe]),
            postings[concat_ranges(starts[probe].ravel(), counts[probe].ravel())],
        )
        pairs, hits = np.unique(
            (probe * n_rows + source)[doc_ids[source] < doc_ids[probe]],
            return_counts=True,
        )
        pairs = pairs[hits >= min_hits]
        bounds = np.append(np.flatnonzero(is_run_start(pairs // n_rows)), len(pairs))
        for probe_chunk in chunk_slices(np.diff(bounds), _PAIRS_AT_ONCE):
            yield np.divmod(
                pairs[bounds[probe_chunk.start] : bounds[probe_chunk.stop]], n_rows
            )


def _index_ranges(
    keys: np.ndarray, is_indexed: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the start and end of each key's posting list. ``keys`` is sorted; the result is in pre-sort order."""
    bounds = np.append(np.flatnonzero(is_run_start(keys)), len(keys))
    offsets = np.append(0, np.cumsum(is_indexed))[bounds]
    ranges = np.empty((2, len(keys)), np.int32)
    ranges[0, order], ranges[1, order] = np.repeat(
        offsets[:-1], np.diff(bounds)
    ), np.repeat(offsets[1:], np.diff(bounds))
    return ranges


def _bigram_hashes(contexts: np.ndarray) -> np.ndarray:
    """Hash each bigram together with its side of the seed and its repeat index on that side. 0 means no bigram."""
    bigrams = (contexts[:, :-1] << 16 | contexts[:, 1:]) * (
        (contexts[:, :-1] > 0) & (contexts[:, 1:] > 0)
    )
    for side, half in enumerate(np.split(bigrams, [bigrams.shape[1] // 2], axis=1)):
        half.sort(axis=1)
        columns = np.arange(half.shape[1], dtype=np.uint32)
        repeat_idx = columns - np.maximum.accumulate(
            columns * (half != np.roll(half, 1, axis=1)), axis=1
        )
        half[:] = np.maximum(half + (2 * repeat_idx + side) * 0x9E3779B1, 1) * (
            half > 0
        )
    return bigrams


def _count_shared_bigrams(probe: np.ndarray, source: np.ndarray) -> np.ndarray:
    merged = np.sort(np.hstack([probe, source]), axis=1)
    return ((merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] > 0)).sum(axis=1)
