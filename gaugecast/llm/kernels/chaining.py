"""Collinear chaining of exact matches between two texts, and word-level alignment along each chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, compress, count, pairwise, product
from typing import NamedTuple

import numpy as np

# Gap penalty per word that a chain skips in either text, where a matched word scores 1.
GAP_COST = 0.1

# Number of consecutive edits tolerated before an alignment extension stops.
_EXTENSION_PATIENCE = 5
_EPSILON = 1e-9


class Anchor(NamedTuple):
    """An exact match of ``size`` words, starting at ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    size: int

    @property
    def end(self) -> int:
        return self.at + self.size

    @property
    def source_end(self) -> int:
        return self.source_at + self.size


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, least: tuple):
        self._nodes = [least] * (size + 1)

    def put(self, index: int, value: tuple) -> None:
        """Record ``value`` at the 1-based ``index``, keeping the maximum."""
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


class MergedSpans:
    """Sorted, merged intervals that support containment queries in logarithmic time."""

    def __init__(self):
        self._starts, self._ends = [], []

    def add(self, start: int, end: int) -> None:
        overlap = slice(bisect_left(self._ends, start), bisect_right(self._starts, end))
        self._starts[overlap], self._ends[overlap] = [
            min([start, *self._starts[overlap]])
        ], [max([end, *self._ends[overlap]])]

    def enclose(self, start: int, end: int) -> bool:
        n_earlier = bisect_right(self._starts, start)
        return n_earlier > 0 and self._ends[n_earlier - 1] >= end


def shared_runs(words: list[int], source: list[int], least: int) -> list[Anchor]:
    """Find all maximal exact matches of ``least`` or more words between two texts."""
    kmers, source_kmers = (
        list(zip(*(text[offset:] for offset in range(least))))
        for text in (words, source)
    )
    kmer_index = {kmer: {} for kmer in set(kmers).intersection(source_kmers)}
    anchors = []
    for pos, kmer in enumerate(source_kmers):
        if kmer in kmer_index:
            kmer_index[kmer].setdefault(source[pos - 1] if pos else None, []).append(
                pos
            )
    for pos, by_prev_word in enumerate(map(kmer_index.get, kmers)):
        for prev_word in by_prev_word or ():
            if not pos or prev_word != words[pos - 1]:
                anchors += [
                    Anchor(pos, start, _common_prefix_length(words, pos, source, start))
                    for start in by_prev_word[prev_word]
                ]
    return anchors


def collinear_chains(anchors: list[Anchor]) -> Iterator[list[Anchor]]:
    """Partition anchors into collinear chains, highest score (matched words minus gap penalties) first.

    The gap penalty is the difference of one term per endpoint, so a sweep over the text only needs the best finished
    anchor that also ends early enough in the source. This is a prefix-maximum query (Abouelhoda and Ohlebusch, 2005).
    """
    anchors = sorted(anchors)
    source_ends = sorted(anchor.source_end for anchor in anchors)
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].end)
    tree = MaxFenwickTree(len(anchors), (float("-inf"), -1))
    scores = []
    parents = []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.at:
            finished = anchors[index := pending.pop()]
            priority = scores[index] + GAP_COST * (finished.end + finished.source_end)
            tree.put(bisect_right(source_ends, finished.source_end), (priority, index))
        priority, parent = tree.up_to(bisect_right(source_ends, anchor.source_at))
        gain = priority - GAP_COST * (anchor.at + anchor.source_at)
        scores.append(anchor.size + max(gain, 0))
        parents.append(parent if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = parents[index]
        if chain:
            yield chain[::-1]


def split_at_gaps(chain: list[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    splits = (
        index
        for index, (left, right) in enumerate(pairwise(chain), 1)
        if _gap(left, right) > max_gap
    )
    return (chain[start:end] for start, end in pairwise([0, *splits, len(chain)]))


@dataclass(frozen=True)
class Aligner:
    """Finds passages along a chain with at least ``min_words`` words and an edit rate of at most ``tolerance``."""

    min_words: int
    tolerance: float
    reach: int

    def passages(
        self, chain: list[Anchor], words: list[int], source: list[int]
    ) -> Iterator[Alignment]:
        """Split the chain at gaps that exceed the edit limit and yield each segment's longest matching passages."""
        chain = [
            anchor
            for anchor in chain
            if words[anchor.at : anchor.end]
            == source[anchor.source_at : anchor.source_end]
        ]
        if (
            len(chain) == 1
            and chain[0].size < self.min_words
            and self._is_enclosed(chain[0], words, source)
        ):
            return
        gap_edits = [
            self._gap_edits(left, right, words, source)
            for left, right in pairwise(chain)
        ]
        bounds = [
            0,
            *(index for index, edits in enumerate(gap_edits, 1) if edits is None),
            len(chain),
        ]
        for first, end in pairwise(bounds):
            yield from self._longest(
                chain[first:end], gap_edits[first : end - 1], words, source
            )

    def most_edits_among(self, matches: np.ndarray | int) -> np.ndarray:
        """Return an upper bound on the edits in any anchor gap or extension with ``matches`` shared words."""
        length = np.minimum(
            (matches + 2 * _EXTENSION_PATIENCE) / (1 - self.tolerance), self.reach
        )
        return np.maximum(
            2 * _EXTENSION_PATIENCE + self.tolerance * length + _EPSILON,
            self._most_edits,
        )

    def _longest(
        self, chain: list[Anchor], gap_edits: list, words: list[int], source: list[int]
    ) -> Iterator[Alignment]:
        """Yield the passage from each anchor to the furthest valid one, unless an earlier passage reaches as far."""

        @cache
        def get_extensions(
            index: int, is_forward: bool, is_relaxed: bool
        ) -> list[Alignment]:
            flanks = self._beside(chain[index], is_forward, words, source)
            if set(flanks[0][: self._sight]).isdisjoint(flanks[1][: self._sight]):
                return [Alignment(0, 0, 0, 0, 0)]
            return (
                self._ragged_extensions(*flanks)
                if is_relaxed
                else [self._extension(*flanks)]
            )

        def iter_alignments(
            first: int, last: int, is_relaxed: bool
        ) -> Iterator[Alignment]:
            for backward, forward in product(
                get_extensions(first, False, is_relaxed),
                get_extensions(last, True, is_relaxed),
            ):
                yield _extend_alignment(
                    chain[first],
                    chain[last],
                    cum_edits[last] - cum_edits[first],
                    backward,
                    forward,
                )

        cum_edits = [0, *accumulate(gap_edits)]
        covered_end = 0
        for first in range(len(chain)):
            for last in reversed(range(max(first, covered_end), len(chain))):
                (alignment,) = iter_alignments(first, last, False)
                if alignment.end - alignment.start < self.min_words and self._is_alike(
                    alignment
                ):
                    alignment = next(
                        filter(self._is_passage, iter_alignments(first, last, True)),
                        alignment,
                    )
                if self._is_passage(alignment):
                    yield alignment
                    covered_end = last + 1
                    break

    @cached_property
    def _most_edits(self) -> int:
        """The maximum edits in a passage of ``min_words``, reached when every edit deletes a source word."""
        return int(self.tolerance * self.min_words / (1 - self.tolerance) + _EPSILON)

    @cached_property
    def _sight(self) -> int:
        """The lookahead distance: no extension spans this many words without a match."""
        return max(self._most_edits, _EXTENSION_PATIENCE + 1) + 1

    def _is_enclosed(self, anchor: Anchor, words: list[int], source: list[int]) -> bool:
        (pos, source_pos, size), lookahead = anchor, self._sight
        after = (
            set(words[pos + size : pos + size + lookahead]),
            source[source_pos + size : source_pos + size + lookahead],
        )
        before = (
            set(words[max(0, pos - lookahead) : pos]),
            source[max(0, source_pos - lookahead) : source_pos],
        )
        return set.isdisjoint(*after) and set.isdisjoint(*before)

    def _is_alike(self, alignment: Alignment) -> bool:
        length = max(
            alignment.end - alignment.start,
            alignment.source_end - alignment.source_start,
        )
        return alignment.edits <= self.tolerance * length + _EPSILON

    def _is_passage(self, alignment: Alignment) -> bool:
        return alignment.end - alignment.start >= self.min_words and self._is_alike(
            alignment
        )

    def _gap_edits(
        self, left: Anchor, right: Anchor, words: list[int], source: list[int]
    ) -> int | None:
        gap_texts = (
            words[left.end : right.at],
            source[left.source_end : right.source_at],
        )
        return edit_distance(
            *gap_texts,
            limit=2 * _EXTENSION_PATIENCE + int(self.tolerance * _gap(left, right)),
        )

    def _beside(
        self, anchor: Anchor, is_forward: bool, words: list[int], source: list[int]
    ) -> list[list[int]]:
        if is_forward:
            return [
                text[pos : pos + self.reach]
                for text, pos in ((words, anchor.end), (source, anchor.source_end))
            ]
        return [
            text[max(0, pos - self.reach) : pos][::-1]
            for text, pos in ((words, anchor.at), (source, anchor.source_at))
        ]

    def _ragged_extensions(
        self, words: list[int], source: list[int]
    ) -> list[Alignment]:
        """Return relaxed prefix alignments that could complete a short passage, by ascending edit count.

        Each must end in a match and have an edit rate of at most 50%, since unrelated texts share words by chance.
        """
        max_edits = min(
            self._most_edits,
            _match_upper_bound(words, source),
            _match_upper_bound(source, words),
        )
        return [
            Alignment(0, pos, 0, pos + diagonal, edits)
            for edits, wavefront in zip(
                range(max_edits + 1), _wavefronts(words, source)
            )
            for diagonal, pos in wavefront.items()
            if pos >= 2 * edits or pos + diagonal >= 2 * edits
            if not edits or words[pos - 1] == source[pos + diagonal - 1]
        ]

    def _extension(self, words: list[int], source: list[int]) -> Alignment:
        """Return the prefix alignment with the most slack under the edit tolerance."""
        best, best_slack = Alignment(0, 0, 0, 0, 0), 0.0
        for edits, wavefront in enumerate(_wavefronts(words, source)):
            diagonal = max(wavefront, key=wavefront.get)
            if (
                slack := self.tolerance * wavefront[diagonal] - edits
            ) >= best_slack - _EPSILON:
                best = Alignment(
                    0, wavefront[diagonal], 0, wavefront[diagonal] + diagonal, edits
                )
                best_slack = slack
            if wavefront[diagonal] == len(
                words
            ) or slack < best_slack - _EXTENSION_PATIENCE * (1 - self.tolerance):
                break
        return best


def edit_distance(left: Sequence, right: Sequence, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    for edits, wavefront in zip(range(limit + 1), _wavefronts(left, right)):
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits
    return None


def _wavefronts(left: Sequence, right: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching offset into ``left`` on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    left_size = len(left)
    right_size = len(right)
    while wavefront:
        for diagonal, pos in wavefront.items():
            while (
                pos < left_size
                and pos + diagonal < right_size
                and left[pos] == right[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        prev_wavefront, wavefront = wavefront, {}
        for diagonal, pos in prev_wavefront.items():
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if (
                    wavefront.get(next_diagonal, -1) < next_pos <= left_size
                    and next_pos + next_diagonal <= right_size
                ):
                    wavefront[next_diagonal] = next_pos


def _extend_alignment(
    first: Anchor, last: Anchor, edits: int, backward: Alignment, forward: Alignment
) -> Alignment:
    return Alignment(
        start=first.at - backward.end,
        end=last.end + forward.end,
        source_start=first.source_at - backward.source_end,
        source_end=last.source_end + forward.source_end,
        edits=edits + backward.edits + forward.edits,
    )


def _match_upper_bound(left: Sequence, right: Sequence) -> int:
    """Return an upper bound on the matches in any prefix of ``left`` with a match rate of at least 50%."""
    match_positions = compress(count(1), map(set(right).__contains__, left))
    return max(
        (
            matches
            for matches, size in enumerate(match_positions, 1)
            if 2 * matches >= size
        ),
        default=0,
    )


def _common_prefix_length(
    left: Sequence, left_pos: int, right: Sequence, right_pos: int
) -> int:
    max_size = min(len(left) - left_pos, len(right) - right_pos)
    return next(
        (
            size
            for size in range(max_size)
            if left[left_pos + size] != right[right_pos + size]
        ),
        max_size,
    )


def _gap(left: Anchor, right: Anchor) -> int:
    return max(right.at - left.end, right.source_at - left.source_end)
