"""Executor-side kernels for passage deduplication: select seeds, chain matches per text pair, align and remove."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain as concatenated
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugecast.llm.kernels.arrays import (
    Batches,
    Column,
    Ragged,
    concat_ranges,
    run_slices,
    is_run_start,
    to_numpy,
    rebatch_by_key,
)
from gaugecast.llm.kernels.branching import pack_seeds
from gaugecast.llm.kernels.chaining import (
    Aligner,
    Alignment,
    Anchor,
    MergedSpans,
    collinear_chains,
    shared_runs,
    split_at_gaps,
)
from gaugecast.llm.kernels.contexts import contexts_at, truncate_word_codes
from gaugecast.llm.kernels.hashing import pair_hashes, mix64, window_hashes
from gaugecast.llm.kernels.screening import may_share_passage, seeded_spans
from gaugecast.llm.kernels.text import split_batches, split_words
from gaugecast.llm.kernels.word_runs import run_contexts, run_seeds

SEED_SCHEMA = "key long, doc_id long, at long"
SHORT_SEED_SCHEMA = "key long, doc_id long, at long, before int, is_right boolean, is_run boolean, lone_words int"
WORDS_SCHEMA = "doc_id long, words binary"
CHAIN_SCHEMA = "doc_id long, source_id long, start long, size long, source_start long, source_size long, anchors array<long>"
PASSAGE_SCHEMA = "doc_id long, source_id long, start long, end long, source_start long, source_end long, edits long"

# The low bits of a seed's hash are replaced with those of its position, so a window's minimum also encodes its location.
MAX_WINDOW = 64
_POSITION_MASK = MAX_WINDOW - 1
_EPSILON = 1e-9


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeated passages. See `substring_dedup.repeated_passages` for the parameters."""

    min_words: int
    min_identity: float
    seed_words: int
    window: int
    max_gap: int

    def seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each window's minimizer (the k-mer with the smallest hash), keeping its first occurrence per text."""
        for batch in split_batches(batches):
            minima = self._window_minima(word_codes(batch["text"]))
            selected = np.flatnonzero(
                is_run_start(minima.values, row_indices := minima.owners)
            )
            _, first_indices = np.unique(
                pair_hashes(
                    row_indices[selected], minima.values[selected] | _POSITION_MASK
                ),
                return_index=True,
            )
            selected = selected[np.sort(first_indices)]
            keys = minima.values[selected]
            row_indices = row_indices[selected]
            window_starts = selected - minima.bounds[row_indices]
            positions = window_starts + (keys - window_starts & _POSITION_MASK)
            yield pa.record_batch(
                {
                    "key": keys | _POSITION_MASK,
                    "doc_id": batch["doc_id"].take(row_indices),
                    "at": positions,
                }
            )

    def short_seeds(
        self, batches: Batches, key_filter=None
    ) -> Iterator[pa.RecordBatch]:
        """Yield every k-mer of `short_words` words, with its preceding word in ``before``.

        ``is_right`` is true unless ``passages`` cover the k-mer. At the start of a text and after a covered span,
        ``before`` holds a hash of the document ID instead. K-mers of a single repeated word are replaced by
        `run_seeds`, which are flagged ``is_run`` and also use that hash.
        """
        for batch in split_batches(batches):
            words = word_codes(batch["text"])
            kmers = window_hashes(words, self.short_words)
            is_covered = _is_in_passage(words, batch["passages"])
            is_uncovered = (
                ~words.holding(is_covered)
                .windows(self.short_words, np.logical_and)
                .values
            )
            doc_ids = kmers.spread(to_numpy(batch["doc_id"]))
            positions = kmers.positions
            word_indices = kmers.spread(words.bounds[:-1]) + positions
            prev_words = words.values[word_indices - 1].view(np.int32)
            is_run = self._is_run(words, word_indices)
            span_starts = np.flatnonzero(
                (positions == 0) | is_uncovered & is_run_start(is_uncovered)
            )
            prev_words[span_starts] = mix64(doc_ids[span_starts]).astype(np.int32)
            columns = {
                "key": kmers.values,
                "doc_id": doc_ids,
                "at": positions,
                "before": prev_words,
                "is_right": is_uncovered,
            }
            seed_batches = [
                pa.record_batch(
                    columns
                    | {
                        "is_run": is_run,
                        "lone_words": np.zeros(len(positions), np.int32),
                    }
                )
            ]
            if is_run.any():
                run_batches = self._run_seeds(
                    to_numpy(batch["doc_id"]),
                    words,
                    word_indices[is_run],
                    is_uncovered[is_run],
                )
                seed_batches = concatenated(
                    [seed_batches[0].filter(~is_run)], run_batches
                )
            for seeds in seed_batches:
                yield (
                    seeds.filter(key_filter.passes(to_numpy(seeds["key"])))
                    if key_filter
                    else seeds
                )

    def seed_parcels(
        self, batches: Batches, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        return pack_seeds(self.short_seeds(batches), n_buckets)

    def contexts(
        self, batches: Batches, of_runs: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Explode each text's ``places`` and attach the surrounding ``words``, as encoded by `truncate_word_codes`.

        The contexts of two runs share `sure_bigrams` bigrams whenever those of any two of their k-mers would.
        """
        extract_contexts = (
            partial(run_contexts, run_words=max(self.sure_bigrams, 0) + 1)
            if of_runs
            else contexts_at
        )
        for batch in split_batches(batches, "words"):
            words = Ragged.from_binary(batch["words"], np.uint16)
            occurrences = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            positions = Ragged.of_sizes(
                to_numpy(occurrences["at"]), to_numpy(batch["places"].value_lengths())
            )
            occurrences = occurrences.append_column(
                "doc_id", batch["doc_id"].take(positions.owners)
            )
            yield occurrences.append_column(
                "context", extract_contexts(words, positions, self.min_words)
            )

    def cover(self, context: np.ndarray, source: np.ndarray) -> int:
        """Count the words from the center of ``context`` onward that lie in one passage shared with ``source``."""
        center = np.count_nonzero(context[: self.min_words])
        sequences = [words[words > 0].tolist() for words in (context, source)]
        chains = self._chained(shared_runs(*sequences, self.short_words))
        passages = self.aligner.passages(next(chains, []), *sequences)
        return max(
            (
                passage.end - center
                for passage in passages
                if passage.start <= center < passage.end
            ),
            default=0,
        )

    def chains(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Chain seed matches. The input must be sorted by document, source, diagonal and position.

        Each chain includes the span of each text needed to align it, with anchors relative to the span starts.
        """
        for matches in rebatch_by_key(batches, "doc_id"):
            doc_ids, source_ids, positions, source_positions = (
                to_numpy(matches[x]) for x in ("doc_id", "source_id", "at", "source_at")
            )
            has_gap = np.diff(positions, prepend=0) > self.seed_words
            group_starts = np.flatnonzero(
                is_run_start(doc_ids, source_ids, positions - source_positions)
                | has_gap
            )
            sizes = (
                positions[np.append(group_starts[1:], len(positions)) - 1]
                + self.seed_words
                - positions[group_starts]
            )
            anchors = list(
                map(
                    Anchor,
                    positions[group_starts].tolist(),
                    source_positions[group_starts].tolist(),
                    sizes.tolist(),
                )
            )
            doc_ids, source_ids = doc_ids[group_starts], source_ids[group_starts]
            rows = [
                {"doc_id": doc_ids[pair.start], "source_id": source_ids[pair.start]}
                | self._framed(chain)
                for pair in run_slices(doc_ids, source_ids)
                for chain in self._chained(anchors[pair])
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def stretches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Cluster matches that are close in both texts and yield the surrounding spans as chains without anchors."""
        margin = self.margin
        for matches in rebatch_by_key(batches, "doc_id"):
            doc_ids, source_ids, doc_positions, source_positions = (
                to_numpy(matches[x]) for x in ("doc_id", "source_id", "at", "source_at")
            )
            order = np.arange(len(doc_ids))
            is_group_start = is_run_start(doc_ids, source_ids)
            for positions in (doc_positions, source_positions):
                order = order[np.lexsort((positions[order], np.cumsum(is_group_start)))]
                is_group_start[1:] |= np.diff(positions[order]) > margin
            group_starts = np.flatnonzero(is_group_start)
            columns = {
                "doc_id": doc_ids[group_starts],
                "source_id": source_ids[group_starts],
            }
            for prefix, positions in (
                ("", doc_positions[order]),
                ("source_", source_positions[order]),
            ):
                columns[f"{prefix}start"] = start = np.maximum(
                    np.minimum.reduceat(positions, group_starts) - margin, 0
                )
                columns[f"{prefix}size"] = (
                    np.maximum.reduceat(positions, group_starts) + margin - start
                )
            yield pa.record_batch(
                columns
                | {
                    "anchors": Ragged.of_sizes(
                        doc_positions[:0], np.zeros_like(group_starts)
                    ).to_lists()
                }
            )

    def align(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Align each chain's ``words`` and ``source_words`` spans and yield the matching passages.

        Spans without anchors are prefiltered, then chained on all their shared short seeds. They must be sorted by
        document and source. A span is skipped if passages from earlier sources already cover all its seeds, so a
        near-duplicate needs only a few alignments rather than one per earlier copy. Seeds spanning fewer than
        ``min_words`` words are always aligned, since their passage would have to extend beyond them.
        """
        aligner = self.aligner
        prev_doc_id = None
        covered_spans = MergedSpans()
        for batch in split_batches(batches, "words"):
            spans = [None] * len(batch)
            if not len(batch["anchors"].flatten()):
                batch = batch.take(
                    may_share_passage(
                        *_decode_word_columns(batch),
                        aligner.min_words,
                        aligner.tolerance,
                    )
                )
                spans = seeded_spans(
                    *_decode_word_columns(batch),
                    aligner.min_words,
                    aligner.tolerance,
                    self.short_words,
                )
            chains = (
                batch.select(["doc_id", "source_id", "start", "source_start"])
                .to_pydict()
                .values()
            )
            columns = [
                *chains,
                spans,
                Ragged.from_lists(batch["anchors"]),
                *_decode_word_columns(batch),
            ]
            rows = []
            for (
                doc_id,
                source_id,
                start,
                source_start,
                seed_spans,
                anchors,
                *sequences,
            ) in zip(*columns):
                if doc_id != prev_doc_id:
                    prev_doc_id, covered_spans = doc_id, MergedSpans()
                if seed_spans is not None and self._are_known(
                    (seed_spans + start).tolist(), covered_spans
                ):
                    continue
                sequences = [words.tolist() for words in sequences]
                input_chain = list(map(Anchor._make, anchors.reshape(-1, 3).tolist()))
                for chain in (
                    [input_chain]
                    if input_chain
                    else self._chained(shared_runs(*sequences, self.short_words))
                ):
                    for passage in aligner.passages(chain, *sequences):
                        covered_spans.add(start + passage.start, start + passage.end)
                        rows.append(
                            [
                                doc_id,
                                source_id,
                                *np.add(
                                    passage,
                                    (start, start, source_start, source_start, 0),
                                ),
                            ]
                        )
            names = ["doc_id", "source_id", *Alignment._fields]
            yield pa.record_batch(
                list(np.array(rows, np.int64).reshape(-1, len(names)).T), names
            )

    def unexplained_windows(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield windows of ``min_words`` words that are not covered by ``passages`` but have all seeds ``matched``."""
        for batch in split_batches(batches, "words"):
            words = Ragged.from_binary(batch["words"], np.uint32)
            matched = Ragged.from_lists(batch["matched"])
            minima = self._window_minima(words)
            seeds = pa.array(pair_hashes(minima.owners, minima.values | _POSITION_MASK))
            is_matched = to_numpy(
                pc.is_in(seeds, pa.array(pair_hashes(matched.owners, matched.values)))
            )
            may_repeat = minima.holding(is_matched).windows(
                self.min_words - self.sure_words + 1, np.logical_and
            )
            is_covered = words.holding(
                _is_in_passage(words, batch["passages"])
            ).windows(self.min_words, np.logical_and)
            if (is_candidate := may_repeat.values & ~is_covered.values).any():
                yield _build_window_batch(
                    batch, window_hashes(words, self.min_words), is_candidate
                )

    def windows_that_pass(
        self, batches: Batches, key_filter
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            windows = window_hashes(
                Ragged.from_binary(batch["words"], np.uint32), self.min_words
            )
            yield _build_window_batch(batch, windows, key_filter.passes(windows.values))

    @property
    def aligner(self) -> Aligner:
        return Aligner(self.min_words, 1 - self.min_identity, self.max_gap)

    @property
    def margin(self) -> int:
        """The padding around a span's matches, in words. Matches at most this far apart share a span."""
        return self.min_words + self.max_gap

    @property
    def sure_words(self) -> int:
        """The number of consecutive matching words that guarantees two texts share a seed."""
        return self.seed_words + self.window - 1

    @property
    def short_words(self) -> int:
        """The exact-match length guaranteed in every passage, since n edits split it into at most n + 1 runs."""
        n_unchanged = self.min_identity * self.min_words
        return max(1, ceil(n_unchanged / (self.min_words - n_unchanged + 1) - _EPSILON))

    @property
    def sure_bigrams(self) -> int:
        """The number of unchanged bigrams every passage has within ``min_words`` of some `short_words` match's start.

        Each edit breaks two bigrams. With fewer around every such match, the passage could not reach ``min_identity``
        even if its end were unchanged.
        """
        bigram_identity = 2 * self.min_identity - 1
        return ceil(
            (bigram_identity * self.min_words - 1) / (2 - bigram_identity) - _EPSILON
        )

    def _are_known(self, spans: list[list[int]], covered_spans: MergedSpans) -> bool:
        return bool(spans) and all(
            end - start >= self.min_words and covered_spans.enclose(start, end)
            for start, end in spans
        )

    def _is_run(self, words: Ragged, places: np.ndarray) -> np.ndarray:
        """Return whether the k-mer at each position consists of a single repeated word."""
        equals_next = words.values[1:] == words.values[:-1]
        is_run = np.zeros(len(words.values), bool)
        repeat_indices = np.flatnonzero(equals_next)
        if (span := self.short_words - 2) >= 0:
            starts = repeat_indices[: max(0, len(repeat_indices) - span)]
            is_run[starts[repeat_indices[span:] - starts == span]] = True
        return is_run[places]

    def _run_seeds(
        self,
        doc_ids: np.ndarray,
        words: Ragged,
        places: np.ndarray,
        is_uncovered: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        for keys, word_indices, is_right, lone_words in run_seeds(
            words, places, is_uncovered, self.short_words, self.aligner
        ):
            row_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
            columns = {
                "key": keys,
                "doc_id": doc_ids[row_indices],
                "at": word_indices - words.bounds[row_indices],
            }
            columns |= {
                "before": mix64(doc_ids[row_indices]).astype(np.int32),
                "is_right": is_right,
            }
            columns |= {
                "is_run": np.ones(len(keys), bool),
                "lone_words": lone_words.astype(np.int32),
            }
            yield pa.record_batch(columns)

    def _chained(self, anchors: list[Anchor]) -> Iterator[list[Anchor]]:
        return (
            subchain
            for chain in collinear_chains(anchors)
            for subchain in split_at_gaps(chain, self.max_gap)
        )

    def _window_minima(self, words: Ragged) -> Ragged:
        kmers = window_hashes(words, self.seed_words)
        packed_hashes = kmers.holding(
            kmers.values & ~_POSITION_MASK | kmers.positions & _POSITION_MASK
        )
        return packed_hashes.windows(self.window, np.minimum)

    def _framed(self, chain: list[Anchor]) -> dict:
        start = max(0, chain[0].at - self.max_gap)
        source_start = max(0, chain[0].source_at - self.max_gap)
        relative_anchors = (
            (anchor.at - start, anchor.source_at - source_start, anchor.size)
            for anchor in chain
        )
        return {
            "start": start,
            "size": chain[-1].end + self.max_gap - start,
            "source_start": source_start,
            "source_size": chain[-1].source_end + self.max_gap - source_start,
            "anchors": list(concatenated.from_iterable(relative_anchors)),
        }


def word_codes(texts: Column) -> Ragged:
    """Return a 32-bit hash of each word. Two distinct words collide with a probability of about one in four billion."""
    hashes = split_words(texts).hashes()
    return hashes.holding(hashes.values.astype(np.uint32))


def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "words": word_codes(batch["text"]).to_binary()}
        )


def encode_words_briefly(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": truncate_word_codes(word_codes(batch["text"])).to_binary(),
            }
        )


def cut_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each text's ``passages``, along with their trailing whitespace."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        removed = words.starts.holding(np.arange(len(words.starts.values)))
        removed = removed.where(_is_in_passage(words.starts, batch["passages"]))
        text_ends = words.text.bounds[1:] - 1
        starts = np.append(words.starts.values, len(words.text.values))
        sizes = (
            np.minimum(starts[removed.values + 1], removed.spread(text_ends))
            - starts[removed.values]
        )
        keep_mask = np.ones(len(words.text.values), bool)
        keep_mask[text_ends] = keep_mask[
            concat_ranges(starts[removed.values], sizes)
        ] = False
        cleaned = Ragged.of_sizes(
            words.text.values[keep_mask],
            words.text.sizes - 1 - removed.holding(sizes).reduce(),
        )
        text = pc.if_else(
            batch["text"].is_valid(), cleaned.to_binary().view(pa.string()), None
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "n_removed_words": removed.sizes,
                "passages": batch["passages"],
            }
        )


def _decode_word_columns(batch: pa.RecordBatch) -> list[Ragged]:
    return [
        Ragged.from_binary(batch[name], np.uint32) for name in ("words", "source_words")
    ]


def _is_in_passage(words: Ragged, passages: pa.ListArray) -> np.ndarray:
    word_offsets = np.repeat(
        words.bounds[:-1], to_numpy(passages.value_lengths().fill_null(0))
    )
    start_counts, end_counts = (
        np.bincount(
            word_offsets + to_numpy(passages.flatten().field(name)),
            minlength=len(words.values) + 1,
        )
        for name in ("start", "end")
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _build_window_batch(
    batch: pa.RecordBatch, windows: Ragged, is_selected: np.ndarray
) -> pa.RecordBatch:
    selected = windows.where(is_selected)
    positions = np.flatnonzero(is_selected) - selected.spread(windows.bounds[:-1])
    return pa.record_batch(
        {
            "key": selected.values,
            "doc_id": batch["doc_id"].take(selected.owners),
            "at": positions,
        }
    )
