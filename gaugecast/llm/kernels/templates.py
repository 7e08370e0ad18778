"""Tokenize texts into templates: fixed words plus typed slots for numbers, units and names."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugecast.llm.kernels.arrays import Batches, Column, Ragged, offsets, concat_ranges
from gaugecast.llm.kernels.hashing import KeyFilter, span_hashes, window_hashes
from gaugecast.llm.kernels.text import (
    DIGIT,
    OTHER,
    Alphabet,
    code_points,
    split_batches,
)

WINDOW_SCHEMA = (
    "key long, id long, is_template boolean, at long, n_windows long, start long, end long, slots array<long>, "
    "width long"
)

FIXED, NUMBER, UNIT, NAME = range(4)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, area, volume, mass, time, speed, currency and other quantities, with common abbreviations.
# Plurals with a trailing "s" also match.
UNIT_WORDS = """
    millimeter millimetre mm centimeter centimetre cm meter metre kilometer kilometre km inch inches foot feet ft yard
    mile acre hectare milliliter millilitre ml liter litre cup pint quart gallon
    milligram mg gram kilogram kilo kg ton tonne ounce oz pound lb
    second sec minute min hour hr day week month year mph kph
    cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin calorie joule watt kilowatt kwh volt ampere hertz newton byte kb mb gb
""".split()

# Tokens of the same slot type separated by one of these merge into one value, e.g. 1,250.5, twenty-one or Mary Ann.
_JOINERS = [ord(joiner) for joiner in " ',-./:"]


@dataclass(frozen=True)
class Tokens:
    """Runs of letters or of digits, each with a case-insensitive hash, a type and offsets into ``text``."""

    text: Ragged
    values: Ragged
    types: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def literal(self) -> "Tokens":
        """Return the literal tokenization, in which every token is a fixed word."""
        return Tokens(
            self.text, self.values, np.zeros_like(self.types), self.starts, self.ends
        )

    def template(self) -> "Tokens":
        """Return the template tokenization, in which each multi-token value is merged into one slot."""
        is_continuation = np.zeros(len(self.types), bool)
        pairs = np.flatnonzero(
            (self.types[1:] == self.types[:-1]) & (self.types[1:] != FIXED)
        )
        gaps = self.ends[pairs]
        is_continuation[pairs + 1] = (self.starts[pairs + 1] == gaps + 1) & np.isin(
            self.text.values[gaps], _JOINERS
        )
        group_starts = np.flatnonzero(~is_continuation)
        groups = Ragged(
            self.values.values, np.append(group_starts, len(is_continuation))
        )
        values = Ragged(
            groups.reduce(), np.searchsorted(group_starts, self.values.bounds)
        )
        return Tokens(
            self.text,
            values,
            self.types[group_starts],
            self.starts[group_starts],
            self.ends[groups.bounds[1:] - 1],
        )

    def window_keys(self, width: int) -> Ragged:
        return window_hashes(
            self.values.holding(
                np.where(self.types == FIXED, self.values.values, self.types)
            ),
            width,
        )


class TemplateTokenizer:
    """Splits texts into `Tokens`, tagging numbers (digits or numerals), units and names (other capitalized words)."""

    def __init__(self):
        self._alphabet = Alphabet()
        type_by_word = dict.fromkeys(NUMBER_WORDS, NUMBER) | {
            unit + suffix: UNIT for unit in UNIT_WORDS for suffix in ("", "s")
        }
        words = code_points(pa.array(list(type_by_word)))
        self._typed_words = pd.Index(
            span_hashes(words.values, words.bounds[:-1], words.bounds[1:])
        )
        self._word_types = np.array([*type_by_word.values(), FIXED], np.uint8)

    def __call__(self, texts: Column) -> Tokens:
        text = code_points(texts, "\n")
        char_classes = self._alphabet.kinds.take(text.values)
        lowercase = self._alphabet.lower.take(text.values)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        tokens = np.flatnonzero(char_classes[boundaries] != OTHER)
        starts = boundaries[tokens]
        ends = boundaries[tokens + 1]
        hashes = span_hashes(lowercase, starts, ends)
        types = self._word_types[self._typed_words.get_indexer(hashes)]
        types[(types == FIXED) & (lowercase[starts] != text.values[starts])] = NAME
        types[char_classes[starts] == DIGIT] = NUMBER
        return Tokens(
            text,
            Ragged(hashes, np.searchsorted(starts, text.bounds)),
            types,
            starts,
            ends,
        )


def item_windows(batches: Batches, widths: range) -> Iterator[pa.RecordBatch]:
    """Yield the widest windows that fit each text, along with their ``width``.

    Windows with more slots than fixed words are skipped because they would match too many texts. If a text has no other
    windows, its entire template is used as a single window.
    """
    for batch, is_template, tokens in _iter_tokenizations(batches):
        sizes = tokens.values.sizes
        if not is_template:
            is_eligible = sizes >= widths[0]
        slots_before = offsets(tokens.types != FIXED)
        needs_fallback = is_eligible.copy()
        for width in widths:
            keys = tokens.window_keys(width)
            window_starts = concat_ranges(tokens.values.bounds[:-1], keys.sizes)
            is_selected = keys.spread(np.minimum(sizes, widths[-1]) == width)
            is_selected &= (
                2 * (slots_before[window_starts + width] - slots_before[window_starts])
                <= width
            )
            needs_fallback[keys.owners[is_selected]] = False
            yield _build_window_batch(
                batch, is_template, tokens, width, keys, is_selected
            )
        for width in np.unique(sizes[needs_fallback]).tolist():
            keys = tokens.window_keys(width)
            yield _build_window_batch(
                batch,
                is_template,
                tokens,
                width,
                keys,
                keys.spread(needs_fallback & (sizes == width)),
            )


def document_windows(
    batches: Batches, widths: dict[bool, list], key_filter: KeyFilter
) -> Iterator[pa.RecordBatch]:
    """Yield the literal and template windows that pass ``key_filter``, for each width in ``widths[is_template]``."""
    for batch, is_template, tokens in _iter_tokenizations(batches):
        for width in widths[is_template]:
            keys = tokens.window_keys(width)
            yield _build_window_batch(
                batch, is_template, tokens, width, keys, key_filter.passes(keys.values)
            )


def _iter_tokenizations(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, bool, Tokens]]:
    tokenizer = TemplateTokenizer()
    for batch in split_batches(batches):
        tokens = tokenizer(batch["text"])
        yield batch, False, tokens.literal()
        yield batch, True, tokens.template()


def _build_window_batch(
    batch: pa.RecordBatch,
    is_template: bool,
    tokens: Tokens,
    width: int,
    keys: Ragged,
    is_selected: np.ndarray,
) -> pa.RecordBatch:
    selected = np.flatnonzero(is_selected)
    row_indices = np.searchsorted(keys.bounds, selected, side="right") - 1
    positions = selected - keys.bounds[row_indices]
    window_starts = tokens.values.bounds[row_indices] + positions
    text_starts = tokens.text.bounds[row_indices] + 1
    token_indices = Ragged(
        concat_ranges(window_starts, np.full(len(window_starts), width)),
        offsets(np.full(len(window_starts), width)),
    )
    slots = token_indices.holding(tokens.values.values[token_indices.values]).where(
        tokens.types[token_indices.values] != FIXED
    )
    columns = {
        "key": keys.values[selected],
        "id": batch["id"].take(row_indices),
        "is_template": np.full(len(selected), is_template),
        "at": positions,
        "n_windows": keys.sizes[row_indices],
        "start": tokens.starts[window_starts] - text_starts,
        "end": tokens.ends[window_starts + width - 1] - text_starts,
        "slots": slots.to_lists(),
        "width": np.full(len(selected), width),
    }
    return pa.record_batch(columns)
