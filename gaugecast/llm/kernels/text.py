"""Vectorized word tokenization and character classification. Null texts are treated as empty strings."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugecast.llm.kernels.arrays import Batches, Column, Ragged, chunk_slices, to_numpy
from gaugecast.llm.kernels.hashing import span_hashes

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Added to each row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128

OTHER, LETTER, DIGIT = range(3)


def text_chunk_slices(texts: Column, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``limit`` bytes each, since intermediate arrays are many times the input size."""
    return chunk_slices(
        to_numpy(pc.binary_length(texts).fill_null(0)) + _ROW_OVERHEAD_BYTES, limit
    )


def split_batches(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch[column], limit)
    )


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. ``starts`` and ``ends`` hold offsets into ``text``, one row per text."""

    text: Ragged
    starts: Ragged
    ends: Ragged

    def hashes(self) -> Ragged:
        """Hash each word after lowercasing ASCII letters."""
        data = self.text.values
        lowercase = data | (data - ord("A") < 26).view(np.uint8) << 5
        return self.starts.holding(
            span_hashes(lowercase, self.starts.values, self.ends.values)
        )


def split_words(texts: Column) -> Words:
    """Split UTF-8 texts into words. A newline is appended to each text so that words cannot cross text boundaries."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    text = Ragged.from_binary(
        pc.binary_join_element_wise(_as_bytes(texts), empty, newline)
    )
    word_boundaries = np.flatnonzero(np.diff(is_space(text.values), prepend=True))
    starts, ends = np.ascontiguousarray(word_boundaries.reshape(-1, 2).T)
    bounds = np.searchsorted(starts, text.bounds)
    return Words(text, Ragged(starts, bounds), Ragged(ends, bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") < 5)


def decode_utf8(texts: Column) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [raw.decode(errors="replace") for raw in _as_bytes(texts).to_pylist()]


def code_points(texts: Column, padding: str = "") -> Ragged:
    """Return the Unicode code points of each text, with ``padding`` added at both ends."""
    padded = [f"{padding}{text}{padding}" for text in decode_utf8(texts)]
    return Ragged.of_sizes(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32),
        list(map(len, padded)),
    )


class Alphabet:
    """Lookup tables mapping each Unicode code point to its character class and lowercase form."""

    def __init__(self):
        self.lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self.lower.view("U1")
        self.kinds = np.full(len(characters), OTHER, np.uint8)
        self.kinds[np.strings.isalpha(characters)] = LETTER
        self.kinds[np.strings.isdigit(characters)] = DIGIT
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self.lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]


def _as_bytes(texts: Column) -> Column:
    return texts.cast(pa.large_binary()).fill_null(b"")
