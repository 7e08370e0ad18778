"""Similarity join of shingle sets under the Jaccard distance, using recursive pivot partitioning.

Each region joins its ``is_left`` members to its ``is_right`` members; a member may be on both sides. The recursion
follows Jacox and Samet (2008).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import (
    Batches,
    Column,
    Ragged,
    chunk_slices,
    run_slices,
    is_run_start,
    to_numpy,
    rebatch_by_key,
)
from gaugecast.llm.kernels.hashing import window_hashes
from gaugecast.llm.kernels.text import split_batches, split_words

SAMPLE_SCHEMA = "doc_id long, n long, digest binary, sample array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, n long, shingles array<long>"
LINK_SCHEMA = "node long, other long, similarity double"
PIVOT_PARTITION_SCHEMA = "region long, doc_id long, pivot_id long, similarity double, part long, is_left boolean, is_right boolean"

N_PIVOTS = 8

_EPSILON = 1e-9
_SHINGLE_BATCH_SIZE = 1 << 20


def shingle_sets(texts: Column, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words = split_words(texts).hashes()
    padding = np.maximum(width - words.sizes, 0) * (words.sizes > 0)
    padded = Ragged.of_sizes(
        np.insert(words.values, np.repeat(words.bounds[1:], padding), 0),
        words.sizes + padding,
    )
    shingles = window_hashes(padded, width)
    for row in shingles:
        row.sort()
    return shingles.where(is_run_start(shingles.values, shingles.owners))


def sample_sets(batches: Batches, width: int, share: float) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest and sample. The sample is its shingles in the lowest ``share`` of the hash range."""
    max_hash = min(int((share - 0.5) * 2**64), 2**63 - 1)
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        digests = [blake2b(row, digest_size=16).digest() for row in sets]
        sample = sets.where(sets.values <= max_hash).to_lists()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n": sets.sizes,
                "digest": digests,
                "sample": sample,
            }
        )


def whole_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n": sets.sizes, "shingles": sets.to_lists()}
        )


@dataclass(frozen=True)
class Points:
    """Sets delta-encoded against their majority set, which makes near-duplicates cheap to compare.

    ``shared`` holds only the differences common to multiple sets, as 0-based codes; ``n_differences`` counts them all.
    """

    sizes: np.ndarray
    n_differences: np.ndarray
    shared: Ragged
    n_codes: int

    @classmethod
    def of_sets(cls, sets: Ragged) -> "Points":
        _, codes, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        rows = sets.owners
        is_majority = 2 * counts > len(sets)
        majority = np.flatnonzero(is_majority)
        in_majority = is_majority[codes]
        is_missing = np.ones((len(sets), len(majority)), bool)
        is_missing[
            rows[in_majority], (np.cumsum(is_majority) - 1)[codes[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.append(rows[~in_majority], missing_rows)
        codes = np.append(codes[~in_majority], majority[missing_cols])
        order = np.argsort(rows, kind="stable")
        differences = Ragged.of_sizes(
            codes[order], np.bincount(rows, minlength=len(sets))
        )
        is_shared = np.minimum(counts, len(sets) - counts) > 1
        return cls(
            sets.sizes,
            differences.sizes,
            differences.where(is_shared[differences.values]),
            len(counts),
        )

    def take(self, indices: np.ndarray) -> "Points":
        return Points(
            self.sizes[indices],
            self.n_differences[indices],
            self.shared.take(indices),
            self.n_codes,
        )

    def compare(self, pivot: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's Jaccard distance to ``pivot`` and whether their similarity meets ``threshold``.

        The threshold check uses exact integer arithmetic.
        """
        in_pivot = np.zeros(self.n_codes, bool)
        in_pivot[self.shared[pivot]] = True
        overlap = self.shared.holding(in_pivot[self.shared.values]).reduce()
        sym_diff = self.n_differences + self.n_differences[pivot] - 2 * overlap
        sym_diff[pivot] = 0
        union = (self.sizes + self.sizes[pivot] + sym_diff) // 2
        return (
            sym_diff / union,
            threshold.denominator * (union - sym_diff) >= threshold.numerator * union,
        )


@dataclass(frozen=True)
class Join:
    """A Jaccard similarity join that links pairs at or above ``threshold``.

    Finds all links if ``every_link`` is set, otherwise only enough to preserve the connected components.
    """

    threshold: Fraction
    every_link: bool = False

    def in_tiles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each tile's links as `LINK_SCHEMA` rows.

        Input must be sorted by tile. Connectivity-only links have a null similarity.
        """
        for rows in rebatch_by_key(_split_shingle_batches(batches), "tile"):
            ids, is_left, is_right = (
                to_numpy(rows[name]) for name in ("doc_id", "is_left", "is_right")
            )
            labels = np.arange(len(rows))
            for tile, points in _iter_tiles(rows):
                if not self.every_link:
                    labels[tile] = tile.start + self.connect(
                        points, is_left[tile], is_right[tile]
                    )
                    continue
                for pivot, linked, distances in self.links(
                    points, is_left[tile], is_right[tile]
                ):
                    endpoints = {
                        "node": ids[tile][linked],
                        "other": np.full(len(linked), ids[tile][pivot]),
                    }
                    yield pa.record_batch(endpoints | {"similarity": 1 - distances})
            min_ids = ids.copy()
            np.minimum.at(min_ids, labels, ids)
            star_links = {
                "node": ids,
                "other": min_ids[labels],
                "similarity": pa.nulls(len(ids), pa.float64()),
            }
            yield pa.record_batch(star_links).filter(min_ids[labels] < ids)

    def divide(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Run one partitioning step for large regions. Each tile holds a subset of a region and all of its pivots.

        Yields a row with ``pivot_id`` set for each link to a pivot, and one with ``part`` set for each subregion
        assignment.
        """
        for rows in rebatch_by_key(_split_shingle_batches(batches), "tile"):
            for tile, points in _iter_tiles(rows):
                members = rows[tile].select(["region", "doc_id"])
                is_pivot, is_left, is_right = (
                    to_numpy(rows[x][tile]) for x in ("is_pivot", "is_left", "is_right")
                )
                pivots = np.flatnonzero(is_pivot)
                distances, is_linked = map(
                    np.array,
                    zip(*(points.compare(pivot, self.threshold) for pivot in pivots)),
                )
                parts = self._voronoi_parts(
                    distances, is_linked, is_left & ~is_pivot, is_right & ~is_pivot
                )
                in_left, in_right = map(np.array, zip(*parts))
                (pivot, linked), (part, assigned) = np.nonzero(is_linked), np.nonzero(
                    in_left | in_right
                )
                links = {
                    "pivot_id": members["doc_id"].take(pivots[pivot]),
                    "similarity": 1 - distances[pivot, linked],
                }
                assignments = {
                    "part": part,
                    "is_left": in_left[part, assigned],
                    "is_right": in_right[part, assigned],
                }
                tables = _beside(members.take(linked), links), _beside(
                    members.take(assigned), assignments
                )
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    def connect(
        self, points: Points, is_left: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        """Label each member of a region with the lowest index in its connected component."""
        labels = np.arange(len(is_left))
        for _, linked, _ in self.links(
            points, is_left, is_right, lambda members: not np.ptp(labels[members])
        ):
            if np.ptp(linked_labels := labels[linked]):
                label_map = np.arange(len(labels))
                label_map[linked_labels] = linked_labels.min()
                labels[:] = label_map[labels]
        return labels

    def links(
        self,
        points: Points,
        is_left: np.ndarray,
        is_right: np.ndarray,
        is_done: Callable = lambda members: False,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Join a region that fits in one task, yielding each pivot with its linked members and their distances.

        Falls back to using every left member as a pivot if a region is small or retains over half its parent's pairs.
        """
        regions = [(np.arange(len(is_left)), is_left, is_right, True)]
        while regions:
            members, is_left, is_right, has_shrunk = regions.pop()
            if not (is_left.any() and is_right.any()) or is_done(members):
                continue
            region_points = points.take(members)
            left_idx = np.flatnonzero(is_left)
            comparisons = []
            should_split = has_shrunk and len(left_idx) > N_PIVOTS
            for pivot in left_idx[:N_PIVOTS] if should_split else left_idx:
                distances, is_linked = region_points.compare(pivot, self.threshold)
                comparisons += [(distances, is_linked)] * should_split
                yield members[pivot], members[is_linked], distances[is_linked]
            if should_split:
                is_non_pivot = ~np.isin(np.arange(len(members)), left_idx[:N_PIVOTS])
                sides = is_left & is_non_pivot, is_right & is_non_pivot
                for left, right in self._voronoi_parts(
                    *map(np.array, zip(*comparisons)), *sides
                ):
                    in_part = left | right
                    is_smaller = (
                        2 * left.sum() * right.sum() <= len(left_idx) * is_right.sum()
                    )
                    regions.append(
                        (
                            members[in_part],
                            left[in_part],
                            right[in_part],
                            bool(is_smaller),
                        )
                    )

    def _voronoi_parts(
        self,
        distances: np.ndarray,
        is_linked: np.ndarray,
        is_left: np.ndarray,
        is_right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right masks of each subregion, two per pivot. Input matrices have one row per pivot.

        Each left member is assigned to its nearest pivot. By the triangle inequality, any match is at most twice the
        distance threshold farther from that pivot than from its own, so right members within this margin are
        replicated into the subregion. If every left member is also a right member, they are replicated in one
        direction only. Members linked to the pivot are already connected through it. When only connectivity is needed,
        they form a separate subregion and are compared only with unlinked members within the margin of the pivot.
        """
        nearest_pivot = distances.argmin(axis=0)
        margin = 2 * float(1 - self.threshold) + _EPSILON
        is_near = distances <= distances.min(axis=0) + margin
        is_symmetric = is_left & (is_left <= is_right).all()
        for pivot, connected in enumerate(is_linked & (not self.every_link)):
            in_cell = is_left & (nearest_pivot == pivot)
            window = (
                is_right & is_near[pivot] & ~(is_symmetric & (nearest_pivot < pivot))
            )
            yield in_cell & ~connected, window
            yield in_cell & connected, window & ~connected & ~(
                is_symmetric & in_cell
            ) & (distances[pivot] <= margin)


def _beside(table: pa.Table, columns: dict) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def _split_shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = to_numpy(batch["shingles"].value_lengths())
        yield from (batch[chunk] for chunk in chunk_slices(sizes, _SHINGLE_BATCH_SIZE))


def _iter_tiles(rows: pa.Table) -> Iterator[tuple[slice, Points]]:
    sets = Ragged.from_lists(rows["shingles"])
    for tile in run_slices(to_numpy(rows["tile"])):
        yield tile, Points.of_sets(sets.take(np.arange(tile.start, tile.stop)))
