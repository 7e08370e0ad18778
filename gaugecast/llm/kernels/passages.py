"""Split texts into passages and compute a fixed-length feature vector for each."""

import numpy as np

from gaugecast.llm.kernels.arrays import Column, Ragged, concat_ranges, is_run_start
from gaugecast.llm.kernels.hashing import pair_hashes
from gaugecast.llm.kernels.text import split_words

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 23


def passage_features(texts: Column, passage_words: int) -> Ragged:
    """Split each text into passages of roughly equal length and return one feature vector per passage.

    A text with no words has one passage. Features cover the byte, word and word-length distributions, repetition within
    the passage and across its text, and the length of both. None is specific to a language or type of low-quality text.
    """
    words = split_words(texts)
    hashes = words.hashes()
    passage_counts = np.maximum(-(-hashes.sizes // passage_words), 1)
    passage_indices = Ragged.of_sizes(
        concat_ranges(np.zeros_like(passage_counts), passage_counts), passage_counts
    )
    word_offsets = passage_indices.spread(hashes.bounds[:-1])
    word_offsets += (
        passage_indices.values
        * passage_indices.spread(hashes.sizes)
        // passage_indices.spread(passage_counts)
    )
    byte_offsets = np.append(words.starts.values, 0)[word_offsets]
    byte_offsets[passage_indices.bounds[:-1]] = words.text.bounds[:-1]

    passages = Ragged(hashes.values, np.append(word_offsets, len(hashes.values)))
    word_lengths = np.minimum(words.ends.values - words.starts.values, _MAX_WORD_LENGTH)
    repeat_masks = (
        ~is_run_start(hashes.values, hashes.owners),
        _is_repeated(pair_hashes(passages.owners, hashes.values)),
        _is_repeated(
            pair_hashes(
                hashes.owners,
                _extend_ngrams(hashes, _extend_ngrams(hashes, hashes.values)),
            )
        ),
    )
    columns = [
        _sqrt_frequencies(
            Ragged(words.text.values, np.append(byte_offsets, len(words.text.values))),
            256,
        ),
        _sqrt_frequencies(
            passages.holding(hashes.values & _WORD_BUCKETS - 1), _WORD_BUCKETS
        ),
        _sqrt_frequencies(passages.holding(word_lengths), _MAX_WORD_LENGTH + 1),
        *(
            passages.holding(mask).reduce() / np.maximum(passages.sizes, 1)
            for mask in repeat_masks
        ),
        np.log1p(passages.sizes) / np.log1p(passage_words),
        1 / passage_indices.spread(passage_counts),
    ]
    return passage_indices.holding(
        np.column_stack([column.astype(np.float32, copy=False) for column in columns])
    )


def _sqrt_frequencies(rows: Ragged, n_bins: int) -> np.ndarray:
    """Return the square root of each row's relative frequencies, which upweights rare values and gives unit L2 norm."""
    flat_indices = rows.spread(np.arange(len(rows)) * n_bins) + rows.values
    counts = (
        np.bincount(flat_indices, minlength=len(rows) * n_bins)
        .reshape(-1, n_bins)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(rows.sizes, 1).astype(np.float32)[:, None])


def _extend_ngrams(words: Ragged, ngrams: np.ndarray) -> np.ndarray:
    """Compute the hash of the (n + 1)-gram ending at each word from the n-gram hashes."""
    prefixes = np.roll(ngrams, 1)
    prefixes[words.bounds[:-1][words.sizes > 0]] = 0
    return pair_hashes(prefixes, words.values)


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
