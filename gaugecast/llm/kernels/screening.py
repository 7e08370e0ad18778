"""A vectorized prefilter that discards text pairs that cannot share a passage, without aligning them."""

from math import ceil

import numpy as np

from gaugecast.llm.kernels.arrays import Ragged, is_run_start
from gaugecast.llm.kernels.hashing import table_size, table_slots, window_hashes

# Number of times each side is pruned against the other. Affects only performance.
_N_PASSES = 3
_EPSILON = 1e-3


def may_share_passage(
    words: Ragged, source: Ragged, min_words: int, tolerance: float
) -> np.ndarray:
    """Return the indices of rows where `chaining.Aligner` may find a passage, with no false negatives.

    Each text is pruned to the spans that are similar enough to what remains of the other. True passages stay intact on
    both sides, while coincidental matches shrink with every pass.
    """
    return _prune_candidates(words, source, min_words, tolerance)[0]


def seeded_spans(
    words: Ragged, source: Ragged, min_words: int, tolerance: float, seed_words: int
) -> Ragged:
    """For each span that passes the prefilter, return the start of its first shared k-mer and the end of its last."""
    _, candidates = _prune_candidates(words, source, min_words, tolerance)
    span_ids = np.zeros(len(words.values), np.int64)
    span_ids[candidates.values] = np.cumsum(
        is_run_start(
            candidates.owners, candidates.values - np.arange(len(candidates.values))
        )
    )
    kmers, source_kmers = (window_hashes(text, seed_words) for text in (words, source))
    is_shared = np.ones(len(kmers.values), bool)
    for shift in (0, 32):
        table = np.zeros(table_size(len(source_kmers.values)), bool)
        table[
            table_slots(
                (source_kmers.values >> shift).astype(np.uint32) + _salts(source_kmers),
                len(table),
            )
        ] = True
        is_shared &= table[
            table_slots(
                (kmers.values >> shift).astype(np.uint32) + _salts(kmers), len(table)
            )
        ]
    span_ids = words.holding(span_ids).windows(seed_words, np.minimum).values
    seeds = np.flatnonzero(is_shared & (span_ids > 0))
    bounds = np.append(np.flatnonzero(is_run_start(span_ids[seeds])), len(seeds))
    positions = kmers.positions
    first_seeds = seeds[bounds[:-1]]
    last_seeds = seeds[bounds[1:] - 1]
    return Ragged(
        np.column_stack([positions[first_seeds], positions[last_seeds] + seed_words]),
        np.searchsorted(first_seeds, kmers.bounds),
    )


def _prune_candidates(
    words: Ragged, source: Ragged, min_words: int, tolerance: float
) -> tuple[np.ndarray, Ragged]:
    """Return the remaining row indices and, for each row, the flat indices of its remaining ``words``."""
    rows = np.arange(len(words))
    min_source_words = max(1, ceil((1 - tolerance) * min_words - _EPSILON))
    word_indices = words.holding(np.arange(len(words.values)))
    for is_doc_side, min_length in (
        (True, min_words),
        (False, min_source_words),
    ) * _N_PASSES:
        if not len(rows):
            break
        keep_mask = _is_in_similar_span(words, source, min_length, tolerance)
        words = words.where(keep_mask)
        word_indices = word_indices.where(keep_mask) if is_doc_side else word_indices
        remaining = np.flatnonzero(words.sizes)
        rows, word_indices, words, source = (
            rows[remaining],
            word_indices.take(remaining),
            source.take(remaining),
            words.take(remaining),
        )
    return rows, word_indices


def _is_in_similar_span(
    words: Ragged, other: Ragged, min_length: int, tolerance: float
) -> np.ndarray:
    """Flag words in spans of at least ``min_length`` that start and end with shared words and fit the edit budget.

    An edited word costs half an edit for each of its two bigrams. Any other bigram missing from ``other`` implies
    either half an edit or an intervening word in ``other``, which also lengthens the passage.
    """
    row_indices = words.owners
    size = len(words.values)
    n_slots = table_size(len(other.values))
    is_shared_word, is_shared_bigram = np.zeros((2, size), bool)
    for mask, slots, other_slots in zip(
        (is_shared_word, is_shared_bigram),
        _slots(words, n_slots),
        _slots(other, n_slots),
    ):
        table = np.zeros(n_slots, bool)
        table[other_slots] = True
        mask[:] = table[slots]
    edits = np.where(
        is_shared_word | np.roll(is_shared_word, 1),
        min(0.5, 1 - tolerance) * ~is_shared_bigram,
        1,
    )
    # The penalty between rows exceeds any span's slack, so spans cannot cross row boundaries.
    slack = np.cumsum(tolerance - edits) - row_indices * (size + 1)
    suffix_max = np.maximum.accumulate(np.where(is_shared_word, slack, -np.inf)[::-1])
    thresholds = slack - (tolerance + _EPSILON)
    n_starts = max(0, size - min_length + 1)
    starts = np.flatnonzero(
        is_shared_word[:n_starts]
        & (suffix_max[:n_starts][::-1] >= thresholds[:n_starts])
    )
    ends = np.zeros(size, np.int64)
    ends[starts] = size - np.searchsorted(suffix_max, thresholds[starts])
    return np.maximum.accumulate(ends) > np.arange(size)


def _slots(words: Ragged, n_slots: int) -> list[np.ndarray]:
    """Return the hash table slots for each word and for the bigram ending at it, salted by row."""
    salts = _salts(words)
    bigrams = np.roll(words.values, 1) * 0xC2B2AE3E + words.values
    return [table_slots(codes + salts, n_slots) for codes in (words.values, bigrams)]


def _salts(rows: Ragged) -> np.ndarray:
    return rows.spread(np.arange(len(rows), dtype=np.uint32) * 0x85EBCA6B)
