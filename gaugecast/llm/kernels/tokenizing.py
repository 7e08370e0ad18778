"""Encode texts as token ids using a tokenizer from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
from tokenizers import AddedToken, Tokenizer

from gaugecast.llm.kernels.arrays import Column, Ragged, offsets, concat_ranges
from gaugecast.llm.kernels.hashing import span_hashes
from gaugecast.llm.kernels.text import decode_utf8, split_words

CACHE_SLOTS = 1 << 21

_MAX_CACHE_LOAD_FACTOR = 0.75
_CACHE_IDS_PER_SLOT = 4

_WORD_BREAK = "\n"
_PROBE_TEXT = (
    " It's 12\t3 o'clock,\n\n. \N{COMBINING ACUTE ACCENT}e\vand\fall\r\nis  well "
)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer discards whitespace and encodes words independently of their context, a word always maps to the
    same ids. In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(
        self, definition: str, id_type: type = np.uint32, memo_slots: int = CACHE_SLOTS
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._memo_slots = memo_slots
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._encode(texts).values for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.works_by_word = np.array_equal(text_ids, word_ids)
        if self.works_by_word:
            self._tokenizer.add_tokens([AddedToken(_WORD_BREAK, normalized=False)])
            self._memo = WordCache(memo_slots, id_type)

    def __call__(self, texts: Column) -> Ragged:
        if not self.works_by_word:
            ids = self._encode(decode_utf8(texts))
            return ids.holding(ids.values.astype(self._id_type))
        words = split_words(texts)
        data = words.text.values
        starts = words.starts.values
        ends = words.ends.values
        hashes = span_hashes(data, starts, ends)
        if not self._memo.has_room(len(hashes)):
            self._memo = WordCache(
                max(self._memo_slots, 2 << len(hashes).bit_length()), self._id_type
            )
        entries = self._memo.find(hashes)
        misses = np.flatnonzero(entries == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        encoded = self._encode_words(
            data, starts[misses[first_indices]], ends[misses[first_indices]]
        )
        entries[misses] = self._memo.add(new_hashes, encoded)[inverse]
        ids = self._memo.ids.take(entries)
        return Ragged(ids.values, ids.bounds[words.starts.bounds])

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Ragged:
        """Encode all words in one tokenizer call, using a separator token to mark the end of each word's ids."""
        buffer = data[concat_ranges(starts, ends + 1 - starts)]
        buffer[np.cumsum(ends + 1 - starts) - 1] = ord(_WORD_BREAK)
        ids = self._encode([buffer.tobytes().decode(errors="replace")]).values
        is_separator = ids == self._tokenizer.token_to_id(_WORD_BREAK)
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    def _encode(self, texts: list[str]) -> Ragged:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return Ragged.of_sizes(
            np.fromiter(chain.from_iterable(rows), np.uint32), list(map(len, rows))
        )


class WordCache:
    """A fixed-size hash table with linear probing that maps 64-bit word hashes to entries (row indices of ``ids``).

    Entry 0 is the sentinel for a missing word. ``n_slots`` must be a power of two.
    """

    def __init__(self, n_slots: int, id_type: type):
        self._slots = np.zeros(n_slots, np.int32)
        self._hashes = np.zeros(n_slots, np.int64)
        self._n_entries = 1
        self.ids = Ragged(
            np.zeros(2 * _CACHE_IDS_PER_SLOT * n_slots, id_type),
            np.zeros(n_slots + 1, np.int32),
        )

    def has_room(self, n_words: int) -> bool:
        n_slots = len(self._slots)
        n_ids = self.ids.bounds[self._n_entries]
        return (
            self._n_entries + n_words <= _MAX_CACHE_LOAD_FACTOR * n_slots
            and n_ids <= _CACHE_IDS_PER_SLOT * n_slots
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        entries = self._slots[hashes & len(self._slots) - 1].astype(np.intp)
        probe_offset = 0
        pending = np.flatnonzero((self._hashes[entries] != hashes) & (entries > 0))
        while len(pending):
            probe_offset += 1
            entries[pending] = candidates = self._slots[
                hashes[pending] + probe_offset & len(self._slots) - 1
            ]
            pending = pending[
                (self._hashes[candidates] != hashes[pending]) & (candidates > 0)
            ]
        return entries

    def add(self, hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        """Insert words and return their entry indices. The words must be distinct and not already cached."""
        first_entry, self._n_entries = self._n_entries, self._n_entries + len(hashes)
        self._hashes[first_entry : self._n_entries] = hashes
        self.ids.bounds[first_entry : self._n_entries + 1] = bounds = self.ids.bounds[
            first_entry
        ] + offsets(ids.sizes)
        if bounds[-1] > len(self.ids.values):
            self.ids = self.ids.holding(np.resize(self.ids.values, bounds[-1]))
        self.ids.values[bounds[0] : bounds[-1]] = ids.values

        pending = np.arange(first_entry, self._n_entries)
        probe_offset = 0
        while len(pending):
            slots = self._hashes[pending] + probe_offset & len(self._slots) - 1
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = pending[is_free]
            pending = pending[self._slots[slots] != pending]
            probe_offset = probe_offset + 1
        return np.arange(first_entry, self._n_entries)
