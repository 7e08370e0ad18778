"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the codewords has a logistic classifier over character n-grams. Decoding
is loss-weighted (Escalera et al., 2010): each bit is weighted by its classifier's accuracy on the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import Column, Ragged, is_run_start
from gaugecast.llm.kernels.text import LETTER, Alphabet, code_points

UNDETERMINED = "und"
MAX_ORDER = 4
FEATURE_BITS = 18

# Training splits each text into snippets, cycling through these lengths, so the model also learns short texts.
_SNIPPET_CHARS = (8, 16, 32, 64, 128, 256)
_BATCH_ROWS = 128
_STEPS_PER_LANGUAGE = 80
_LEARNING_RATE = 6.0

# A text's margin is averaged over its n-grams plus this many neutral ones, which lowers confidence on short texts.
_NEUTRAL_NGRAMS = 30
_MAX_EXHAUSTIVE_LANGUAGES = 6
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``reliability`` have one row per language, ``weights`` one per feature. Columns are codeword bits.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities using the weighted loss against each codeword."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, 0)
        )
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so twice the difference of mean losses is one bit's margin.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(
        self, texts: Column, alphabet: Alphabet, min_score_gap: float
    ) -> pa.StructArray:
        features, values, has_letters = ngram_features(texts, alphabet)
        probs = self.chances(_margins(features, values, self.weights))
        second_best, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
        is_ambiguous = has_letters & (best - second_best < min_score_gap)
        labels = np.where(
            has_letters,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        columns = {
            "lang_pred": pa.array(labels, pa.string()),
            "score": np.where(labels == UNDETERMINED, 0.0, best),
            "ambiguous": is_ambiguous,
            "rejected": is_ambiguous | ~has_letters,
        }
        return pa.record_batch(columns).to_struct_array()


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, one row per language: an exhaustive code for few languages, a Hadamard code for many."""
    languages = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return np.arange(1, max(2, 1 << n_languages - 1)) >> languages & 1
    return (
        np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & languages
        ).astype(np.int64)
        & 1
    )


def ngram_features(
    texts: Column, alphabet: Alphabet
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their feature values, and whether the text contains a letter.

    Letters are lowercased and runs of non-letters collapse to one space. Values scale with the count's square root.
    """
    characters = code_points(texts, " ")
    is_letter = alphabet.kinds.take(characters.values) == LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.bounds[:-1]] = True
    letters = characters.holding(
        np.maximum(alphabet.lower.take(characters.values) * is_letter, 32)
    ).where(keep_mask)

    key_type = np.uint32 if len(letters) < 1 << 32 - FEATURE_BITS else np.uint64
    row_start_keys = np.arange(len(letters) + 1, dtype=key_type) << FEATURE_BITS
    row_prefixes = letters.spread(row_start_keys[:-1])
    hashes = np.zeros_like(letters.values)
    keys = []
    for _ in range(MAX_ORDER):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[letters.bounds[:-1]] = 0
        hashes = (prev_hashes + letters.values) * _HASH_MULTIPLIER
        keys.append(row_prefixes | hashes >> 32 - FEATURE_BITS)
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(keys))
    distinct = keys[run_starts]
    sqrt_tf = np.sqrt(np.diff(run_starts, append=len(keys)), dtype=np.float32)
    features = Ragged(
        (distinct & (1 << FEATURE_BITS) - 1).astype(np.intp),
        np.searchsorted(distinct, row_start_keys),
    )
    return (
        features,
        sqrt_tf / features.spread(features.holding(sqrt_tf).reduce() + _NEUTRAL_NGRAMS),
        letters.sizes > 1,
    )


def fit(texts: list[str], labels: list[str], seed: int) -> LanguageModel:
    """Train all bit classifiers together with Adagrad on mini-batches of snippets.

    Languages are sampled uniformly, as are the texts within a language, regardless of their length.
    """
    snippets: dict[str, list[list[str]]] = {}
    for text, label in zip(texts, labels, strict=True):
        if text_snippets := list(_iter_snippets(text)):
            snippets.setdefault(label, []).append(text_snippets)
    snippets = dict(sorted(snippets.items())) or {UNDETERMINED: [[""]]}
    pools = list(snippets.values())
    code_matrix = codewords(len(snippets))
    alphabet = Alphabet()
    rng = np.random.default_rng(seed)

    def sample_from_each(lists: list[list]) -> list:
        return [
            items[index]
            for items, index in zip(
                lists, rng.integers(list(map(len, lists))), strict=True
            )
        ]

    def sample_batch(languages: np.ndarray) -> tuple[Ragged, np.ndarray]:
        batch = sample_from_each(
            sample_from_each([pools[language] for language in languages])
        )
        return ngram_features(pa.array(batch), alphabet)[:2]

    weights = np.zeros((1 << FEATURE_BITS, code_matrix.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for _ in range(_STEPS_PER_LANGUAGE * len(pools)):
        languages = rng.integers(len(pools), size=_BATCH_ROWS)
        features, values = sample_batch(languages)
        active_features, columns = np.unique(features.values, return_inverse=True)
        design_matrix = np.zeros((_BATCH_ROWS, len(active_features)), np.float32)
        design_matrix[features.owners, columns] = values
        errors = (
            np.tanh(design_matrix @ weights[active_features] / 2) + 1
        ) / 2 - code_matrix[languages]
        gradient = design_matrix.T @ errors.astype(np.float32)
        squared_grad_sum[active_features] += gradient**2
        weights[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_features])
        )

    eval_margins = (
        _margins(*sample_batch(np.full(8 * _BATCH_ROWS, language)), weights)
        for language in range(len(pools))
    )
    n_correct = np.array(
        [
            1 + ((margins > 0) == bits).sum(axis=0)
            for margins, bits in zip(eval_margins, code_matrix, strict=True)
        ]
    )
    return LanguageModel(
        tuple(snippets),
        code_matrix,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def _margins(features: Ragged, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = zip(features, features.holding(values), strict=True)
    return np.array(
        [row_values @ weights.take(row, axis=0) for row, row_values in rows], np.float64
    )


def _iter_snippets(text: str) -> Iterator[str]:
    """Yield the snippets of a text that contain a letter, extending each to the next space if one is nearby."""
    start, sizes = 0, cycle(_SNIPPET_CHARS)
    while start < len(text):
        end = start + next(sizes)
        end = max(end, text.find(" ", end, end + _SNIPPET_CHARS[2]))
        if any(map(str.isalpha, text[start:end])):
            yield text[start:end]
        start = end
