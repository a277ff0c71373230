"""Benchmark decontamination by approximate string matching with a q-gram filter (Rasmussen et al., 2006).

If a passage of m characters matches part of a document with at most k edits, the two share at least
m + 1 - q(k + 1) q-grams, which lie on k + 1 adjacent diagonals of the alignment. Shared q-grams are therefore
counted in every such diagonal band, for the passage at every offset of an item, and only passages that reach this
threshold are aligned. The filter has no false negatives.
"""

import math
import pickle
import warnings
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)

from tilth.llm.arrays import concat_ranges, run_starts
from tilth.llm.tasks import map_rows
from tilth.llm.texts import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    SPACE,
    TextNormaliser,
    doc_key,
    select_keyed_texts,
    to_utf8_bytes,
)
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_QGRAM_LENGTH = 8
PASSAGES_PER_PASS = 40_000
OFFSETS_PER_SEGMENT = 512
CHARS_PER_BATCH = 1 << 16
BYTES_PER_ROW = 128
HITS_PER_BATCH = 1 << 21
BANDS_PER_BATCH = 1024
ALIGNMENTS_PER_BATCH = 4096
# Half-open code point ranges of scripts without spaces between words: Thai to Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = [
    *[
        (0x0E00, 0x10A0),
        (0x1780, 0x1800),
        (0x3005, 0x3130),
        (0x31F0, 0x3200),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
    ],
    *[(0xFF66, 0xFFA0), (0x20000, 0x40000)],
]

_LEAK_SCHEMA = "struct<item_id: bigint, edits: int, start: bigint, end: bigint>"
_SEGMENT_SCHEMA = "item_id bigint, text string, lengths binary, whole_words boolean"


@dataclass(frozen=True)
class MatchConfig:
    """Matching rules for leak detection. Case is ignored, and runs of non-alphanumeric characters become one space.

    Every window of ``passage_chars`` characters in an item is a passage, so partial leaks are detected too.
    A shorter item is a single passage. A passage matches within an edit distance of ``edits_percent`` of its length.
    Every window of ``quote_words`` words in an item is also a passage (a quote), which must match exactly.

    Items shorter than ``min_chars`` must match exactly and on word boundaries, because allowing edits would cause
    false positives. In scripts without spaces, every character boundary is a word boundary. An item consisting of
    one common word matches every text that contains that word.
    """

    passage_chars: int = 100
    min_chars: int = 30
    edits_percent: int = 10
    quote_words: int = 13

    def __post_init__(self):
        if not (
            2 <= self.min_chars <= self.passage_chars and 0 <= self.edits_percent <= 30
        ):
            raise ValueError(
                "matching needs 2 <= min_chars <= passage_chars, and edits_percent from 0 to 30"
            )
        if self.quote_words < 1:
            raise ValueError("a quote has at least one word")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``leaks`` sorted by item for every input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds the item id, the minimum ``edits`` over
    its passages, and the approximate ``start`` and ``end`` character offsets of the matches in the document. Null and
    empty texts on either side never match, and long texts are not truncated. Ids may be null or non-unique, duplicate
    rows are preserved, and other columns are ignored. Empty ``docs`` yields no rows, and an empty benchmark yields no
    leaks. Items with no alphanumeric characters are skipped, and a warning reports their count.

    The benchmark is normalised and measured on the executors. It is broadcast if its total length is at most that of
    ``passages_per_pass`` passages. Otherwise it is partitioned into blocks of about that size, which are indexed and
    searched in parallel.
    """
    leaks = _find_item_leaks(docs, benchmark, matching, passages_per_pass)
    leaks = leaks.groupBy(*DOC_KEY).agg(sort_array(collect_set("leak")).alias("leaks"))
    return lookup_join(docs.select(*doc_key()), leaks, DOC_KEY).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, with all their columns."""
    contaminated_keys = broadcast_if_small(
        _find_item_leaks(docs, benchmark, matching, passages_per_pass)
        .select(*DOC_KEY)
        .distinct()
    )
    return lookup_join(
        docs.select(*doc_key(), struct("*").alias("row")),
        contaminated_keys,
        DOC_KEY,
        "left_anti",
    ).select("row.*")


def _find_item_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, passages_per_pass: int
) -> DataFrame:
    """Return one row of ``DOC_KEY`` and ``leak`` per matching document and benchmark item."""
    segments, metrics = checkpoint_with_metrics(
        map_rows(
            benchmark.select("item_id", to_utf8_bytes("text")),
            partial(_segment_items, matching=matching),
            _SEGMENT_SCHEMA,
        ),
        chars=coalesce(F.sum(length("text")), lit(0)),
        blank=count_if(isnull("text")),
    )
    if blank_count := metrics["blank"]:
        warnings.warn(
            f"benchmark items without a letter or digit are not searched for: {blank_count}",
            stacklevel=3,
        )
    segments, schema = (
        segments.filter(isnotnull("text")),
        f"{DOC_KEY_SCHEMA}, leak {_LEAK_SCHEMA}",
    )
    block_count = math.ceil(
        metrics["chars"] / (passages_per_pass * matching.passage_chars)
    )
    if block_count <= 1:
        indexes = _build_indexes(
            [_Stretch.from_row(*row) for row in segments.collect()], matching
        )
        matches = map_rows(
            select_keyed_texts(docs if indexes else docs.limit(0)),
            partial(_scan, indexes=indexes),
            schema,
        )
    else:
        blocks = checkpoint(
            map_rows(
                segments.repartition(block_count), _serialise_block, "block binary"
            )
        )
        batches = map_rows(select_keyed_texts(docs), _serialise_batches, "batch binary")
        pairs = batches.crossJoin(blocks.hint("shuffle_replicate_nl"))
        matches = map_rows(pairs, partial(_scan_pairs, matching=matching), schema)
    aggregates = [
        F.min("leak.edits").alias("edits"),
        F.min("leak.start").alias("start"),
        F.max("leak.end").alias("end"),
    ]
    merged = checkpoint(matches).groupBy(*DOC_KEY, "leak.item_id").agg(*aggregates)
    return merged.select(
        *DOC_KEY, struct("item_id", "edits", "start", "end").alias("leak")
    )


class _Stretch(NamedTuple):
    """A segment of a benchmark item. ``lengths`` holds the passage and quote lengths at each offset, or 0 if none."""

    item_id: int | None
    codes: np.ndarray
    lengths: np.ndarray
    whole_words: bool = False

    def to_row(self) -> tuple:
        text = self.codes.astype("<u4").tobytes().decode("utf-32-le")
        return self.item_id, text, self.lengths.tobytes(), self.whole_words

    @classmethod
    def from_row(
        cls, item_id: int | None, text: str, lengths: bytes, whole_words: bool
    ) -> "_Stretch":
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        item_size = len(lengths) // (2 * len(text))
        return cls(
            item_id,
            codes,
            np.frombuffer(lengths, f"u{item_size}").reshape(-1, 2),
            whole_words,
        )


def _segment_items(items: Iterator[tuple], matching: MatchConfig) -> Iterator[tuple]:
    """Normalise each item and yield its segments as rows. An item left empty yields one row with null text."""
    normaliser = TextNormaliser(str.isalnum)
    for item_id, text in items:
        codes = normaliser(text)
        codes = codes[:-1] if len(codes) and codes[-1] == SPACE else codes
        if len(codes):
            yield from (
                segment.to_row()
                for segment in _split_into_segments(item_id, codes, matching)
            )
        else:
            yield item_id, None, None, None


def _split_into_segments(
    item_id: int | None, codes: np.ndarray, matching: MatchConfig
) -> Iterator[_Stretch]:
    """Split an item into bounded-length segments that overlap so that each passage is fully contained in one."""
    passage_length = min(len(codes), matching.passage_chars)
    lengths = np.zeros((len(codes), 2), np.min_scalar_type(passage_length))
    if passage_length < matching.min_chars:
        lengths[0, 1] = passage_length
        yield _Stretch(item_id, codes, lengths, whole_words=True)
        return
    lengths[: len(codes) - passage_length + 1, 0] = passage_length
    word_starts = np.r_[0, np.flatnonzero(codes == SPACE) + 1, len(codes) + 1]
    quote_starts = word_starts[: -matching.quote_words]
    quote_lengths = word_starts[matching.quote_words :] - 1 - quote_starts
    # Longer quotes are already covered by the passages they contain.
    lengths[quote_starts, 1] = np.where(
        quote_lengths < passage_length, quote_lengths, 0
    )
    for start in range(0, len(codes), OFFSETS_PER_SEGMENT):
        window = slice(start, start + OFFSETS_PER_SEGMENT + passage_length - 1)
        window_lengths = lengths[window].copy()
        window_lengths[OFFSETS_PER_SEGMENT:] = 0
        if window_lengths.any():
            yield _Stretch(item_id, codes[window], window_lengths)


class _QGramIndex:
    """An inverted index over benchmark segments that maps each q-gram hash to its segments and offsets."""

    def __init__(self, stretches: list[_Stretch], matching: MatchConfig):
        self.item_ids = [segment.item_id for segment in stretches]
        self.whole_words = all(segment.whole_words for segment in stretches)
        sizes = np.array([len(segment.codes) for segment in stretches], np.int64)
        self.starts = sizes.cumsum() - sizes
        self.codes = np.concatenate([segment.codes for segment in stretches])
        self.lengths = np.concatenate([segment.lengths for segment in stretches])
        self.percents = np.array([matching.edits_percent, 0])
        lengths_by_kind = [
            np.unique(kind_lengths[kind_lengths > 0]).astype(np.int64)
            for kind_lengths in self.lengths.T
        ]
        lengths = np.concatenate(lengths_by_kind)
        max_edits = np.concatenate(
            [
                kind_lengths * percent // 100
                for kind_lengths, percent in zip(lengths_by_kind, self.percents)
            ]
        )
        self.most_edits = int(max_edits.max())
        self.longest_match = int(lengths.max()) + self.most_edits
        # Longer q-grams produce fewer spurious hits, provided the threshold stays high enough to filter them out.
        valid_qs = (
            q
            for q in range(MAX_QGRAM_LENGTH, 1, -1)
            if (10 * _min_shared_qgrams(lengths, max_edits, q) >= lengths).all()
        )
        self.q = next(valid_qs, 1)
        self.least_bound = int(_min_shared_qgrams(lengths, max_edits, self.q).min())
        thresholds = np.full(len(self.codes), self.longest_match)
        for kind_lengths, percent in zip(self.lengths.T, self.percents):
            kind_lengths = kind_lengths.astype(np.int64)
            np.minimum(
                thresholds,
                _min_shared_qgrams(kind_lengths, kind_lengths * percent // 100, self.q),
                out=thresholds,
                where=kind_lengths > 0,
            )
        self.bounds = np.minimum.reduceat(thresholds, self.starts)

        qgram_counts = sizes - self.q + 1
        self.slot_bits = min(24, int(qgram_counts.sum()).bit_length() + 3)
        segment_ids = np.repeat(np.arange(len(stretches)), qgram_counts)
        offsets = concat_ranges(np.zeros_like(qgram_counts), qgram_counts)
        slots = self._slots(self.codes)[self.starts[segment_ids] + offsets]
        # Adding a text position to an entry packs the hit's segment, diagonal and offset into a single integer.
        self.width = int(sizes.max()) + self.most_edits
        self.span = CHARS_PER_BATCH + 4 * self.width
        self.entries = (
            (segment_ids * self.span + self.width - offsets) * self.width + offsets
        )[np.argsort(slots)]
        self.firsts = np.r_[
            0, np.bincount(slots, minlength=1 << self.slot_bits).cumsum()
        ].astype(np.int32)
        self.filled = np.diff(self.firsts) > 0

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self.q + 1), np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> 32 - self.slot_bits).astype(np.int64)

    def candidates(
        self, codes: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield candidates for matches that start in the given range, as rows of ``align`` arguments."""
        slots = self._slots(codes[start : end + self.longest_match])
        positions = np.flatnonzero(self.filled.take(slots))
        slots = slots[positions]
        entry_starts = self.firsts.take(slots)
        counts = self.firsts.take(slots + 1) - entry_starts
        if counts.sum() > HITS_PER_BATCH and end - start > self.longest_match:
            yield from self.candidates(codes, start, (start + end) // 2)
            yield from self.candidates(codes, (start + end) // 2, end)
            return
        hits = self.entries.take(concat_ranges(entry_starts, counts)) + np.repeat(
            positions * self.width, counts
        )
        hits.sort()
        diagonals = hits // self.width
        # Every hit starts a band. The minimum threshold over all passages prunes most of them cheaply.
        lookahead = diagonals[self.least_bound - 1 :]
        band_starts = np.flatnonzero(
            lookahead - diagonals[: len(lookahead)] <= self.most_edits
        )
        band_counts = (
            diagonals.searchsorted(
                diagonals[band_starts] + self.most_edits, side="right"
            )
            - band_starts
        )
        bands = diagonals[
            band_starts[band_counts >= self.bounds[diagonals[band_starts] // self.span]]
        ]
        # Merge nearby bands so that they are aligned together.
        bands = np.unique(bands - bands % self.span % (self.most_edits + 1))
        for batch_start in range(0, len(bands), BANDS_PER_BATCH):
            yield self._passages_in(
                bands[batch_start : batch_start + BANDS_PER_BATCH], hits, start
            )

    def _passages_in(
        self, bands: np.ndarray, hits: np.ndarray, start: int
    ) -> np.ndarray:
        """Slide a window along each band and return the passages that reach the shared q-gram threshold."""
        starts, ends = (
            hits.searchsorted((bands + shift) * self.width)
            for shift in (0, 2 * self.most_edits + 1)
        )
        counts = ends - starts
        bases = np.arange(len(bands)) * self.width
        hit_keys = np.sort(
            np.repeat(bases, counts) + hits[concat_ranges(starts, counts)] % self.width
        )
        segment_ids, diagonals = np.divmod(bands, self.span)
        ends = counts.cumsum()
        thresholds = self.bounds[segment_ids]
        min_starts = np.maximum(
            bases,
            hit_keys[ends - counts + thresholds - 1] + self.q - self.longest_match,
        )
        window_starts = concat_ranges(
            min_starts, np.maximum(0, hit_keys[ends - thresholds] + 1 - min_starts)
        )
        band_ids, offsets = np.divmod(window_starts, self.width)
        passage_starts = self.starts[segment_ids[band_ids]] + offsets
        positions = diagonals[band_ids] - self.width + start + offsets
        rows, kinds = np.nonzero(self.lengths[passage_starts])
        lengths = self.lengths[passage_starts[rows], kinds].astype(np.int64)
        max_edits = lengths * self.percents[kinds] // 100
        shared_counts = hit_keys.searchsorted(
            window_starts[rows] + lengths - self.q, side="right"
        ) - hit_keys.searchsorted(window_starts[rows])
        meets_threshold = shared_counts >= _min_shared_qgrams(
            lengths, max_edits, self.q
        )
        return np.stack(
            [passage_starts[rows], lengths, max_edits, positions[rows]], axis=1
        )[meets_threshold]

    def align(
        self,
        codes: np.ndarray,
        passage_starts: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return (segment, edits, start, end) for the best alignment near each position, if within ``max_edits``.

        ``passage_starts`` are offsets into the index. ``positions`` are the corresponding text offsets on each band's
        lowest diagonal.
        """
        band_width = 3 * self.most_edits + 1
        window_starts = positions - self.most_edits
        windows = codes.take(
            np.arange(lengths.max() + band_width)[:, None] + window_starts, mode="clip"
        )
        costs = np.zeros(
            (band_width, len(passage_starts)),
            np.min_scalar_type(self.longest_match + 1),
        )
        final_costs = costs.copy()
        last_rows = set(np.unique(lengths - 1).tolist())
        for row in range(lengths.max()):
            prev_costs = costs
            costs = costs + (
                windows[row : row + band_width]
                != self.codes.take(passage_starts + row, mode="clip")
            )
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            # Power-of-two steps combine to cover any run of insertions within the edit limit.
            for step in (1 << bit for bit in range(self.most_edits.bit_length())):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            if row in last_rows:
                finished = np.flatnonzero(lengths == row + 1)
                final_costs[:, finished] = costs[:, finished]
        edits = final_costs.min(axis=0)
        ends = window_starts + final_costs.argmin(axis=0) + lengths
        segment_ids = self.starts.searchsorted(passage_starts, side="right") - 1
        return np.stack([segment_ids, edits, ends - lengths, ends], axis=1)[
            edits <= max_edits
        ]

    def matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        pending = np.zeros((0, 4), np.int64)
        for start in range(0, len(codes), CHARS_PER_BATCH):
            for candidates in self.candidates(codes, start, start + CHARS_PER_BATCH):
                pending = np.concatenate([pending, candidates])
                while len(pending) >= ALIGNMENTS_PER_BATCH:
                    yield self.align(codes, *pending[:ALIGNMENTS_PER_BATCH].T)
                    pending = pending[ALIGNMENTS_PER_BATCH:]
        if len(pending):
            yield self.align(codes, *pending.T)


def _min_shared_qgrams(
    lengths: np.ndarray, max_edits: np.ndarray, q: int
) -> np.ndarray:
    return lengths + 1 - q * (max_edits + 1)


def _build_indexes(
    stretches: list[_Stretch], matching: MatchConfig
) -> list[_QGramIndex]:
    """Build q-gram indexes. Short items are indexed separately by maximum q, so they do not lower q for the rest."""
    groups = defaultdict(list)
    for segment in stretches:
        groups[
            min(len(segment.codes), MAX_QGRAM_LENGTH) if segment.whole_words else None
        ].append(segment)
    return [_QGramIndex(group, matching) for group in groups.values()]


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) + BYTES_PER_ROW
        if size >= 16 * CHARS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _serialise_batches(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((pickle.dumps(batch),) for batch in _batch_rows(rows))


def _serialise_block(stretches: Iterator[tuple]) -> Iterator[tuple]:
    if block := list(stretches):
        yield (zlib.compress(pickle.dumps(block)),)


def _scan_pairs(pairs: Iterator[tuple], matching: MatchConfig) -> Iterator[tuple]:
    """Scan (document batch, benchmark block) pairs. All pairs in a task share one block, which is indexed once."""
    normaliser = TextNormaliser(str.isalnum)
    for block, block_pairs in groupby(pairs, itemgetter(1)):
        indexes = _build_indexes(
            [_Stretch.from_row(*row) for row in pickle.loads(zlib.decompress(block))],
            matching,
        )
        for batch, _ in block_pairs:
            yield from _scan_batch(pickle.loads(batch), indexes, normaliser)


def _scan(rows: Iterator[tuple], indexes: list[_QGramIndex]) -> Iterator[tuple]:
    normaliser = TextNormaliser(str.isalnum)
    for batch in _batch_rows(rows):
        yield from _scan_batch(batch, indexes, normaliser)


def _scan_batch(
    rows: list[tuple], indexes: list[_QGramIndex], normaliser: TextNormaliser
) -> Iterator[tuple]:
    """Concatenate and search a batch of texts, with enough padding between them that no match can span two."""
    padding = np.zeros(3 * max(index.most_edits for index in indexes) + 1, np.uint32)
    normalised = [normaliser(text) for *_, text in rows]
    starts = np.cumsum(
        [len(padding), *(len(codes) + len(padding) for codes in normalised)]
    )
    codes = np.concatenate(
        [padding, *(part for doc_codes in normalised for part in (doc_codes, padding))]
    )
    matches_by_doc = defaultdict(list)
    for index in indexes:
        for matches in index.matches(codes):
            if index.whole_words:
                matches = matches[
                    _is_word_boundary(codes, matches[:, 2])
                    & _is_word_boundary(codes, matches[:, 3])
                ]
            for doc_index, segment_id, edits, start, end in _aggregate_matches(
                matches, starts
            ):
                matches_by_doc[doc_index].append(
                    (
                        index.item_ids[segment_id],
                        edits,
                        start - starts[doc_index],
                        end - starts[doc_index] - 1,
                    )
                )
    for doc_index, matches in matches_by_doc.items():
        *key, text = rows[doc_index]
        positions = normaliser.positions(text)
        for item_id, edits, *endpoints in matches:
            first, last = positions.take(endpoints, mode="clip").tolist()
            yield *key, (item_id, edits, first, last + 1)


def _is_word_boundary(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    adjacent_codes = codes[np.stack([positions - 1, positions])]
    is_unspaced = (
        np.ravel(UNSPACED_SCRIPT_RANGES).searchsorted(adjacent_codes, side="right") % 2
        == 1
    )
    return ((adjacent_codes <= SPACE) | is_unspaced).any(axis=0)


def _aggregate_matches(matches: np.ndarray, text_starts: np.ndarray) -> list[list[int]]:
    """Group matches by document and segment, returning (document index, segment, min edits, min start, max end)."""
    doc_indices = (
        text_starts.searchsorted((matches[:, 2] + matches[:, 3]) // 2, side="right") - 1
    )
    order = np.lexsort((matches[:, 0], doc_indices))
    doc_indices, (segment_ids, edits, starts, ends) = (
        doc_indices[order],
        matches[order].T,
    )
    group_starts = np.flatnonzero(run_starts(doc_indices) | run_starts(segment_ids))
    aggregates = (
        np.minimum.reduceat(edits, group_starts),
        np.minimum.reduceat(starts, group_starts),
        np.maximum.reduceat(ends, group_starts),
    )
    return np.stack(
        [doc_indices[group_starts], segment_ids[group_starts], *aggregates], axis=1
    ).tolist()
