"""Exact substring deduplication: use suffix arrays to remove all repeated passages of a minimum length.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *seed* is a minimizer, a substring chosen
by content alone, so equal windows have equal seeds. A *segment* (``_Stretch``) is a sequence of consecutive windows
with the same seed.

1. Count seeds across the corpus. Windows whose seed occurs only once cannot be duplicates and are pruned.
2. Pack the remaining segments into shards. Each shard's suffix array and LCP array identify the duplicates within
   it and give its distinct windows in sorted order.
3. Shuffle these sorted runs by seed and merge them with binary search to find duplicates across shards.

A skewed seed with too many windows for one merge is split into buckets by the windows' 128-bit digests, which are
then compared instead of the raw bytes. A very frequent window is emitted once per task rather than once per shard,
and runs are merged in batches, so merge memory depends only on the number of distinct windows. Identical texts are
counted up front, and only one copy goes through these steps.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tilth.llm.arrays import (
    sliding_byte_view,
    in_duplicate_run,
    concat_ranges,
    run_bounds,
    run_starts,
)
from tilth.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tilth.llm.tasks import map_rows
from tilth.llm.texts import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from tilth.operators.joins import lookup_join
from tilth.sources.scratch import checkpoint

MIN_BYTES = 400
SHARD_BYTES = 1 << 18
MERGE_WINDOWS = 1 << 17
# Select a document's seeds in batches of this many windows so that seed positions fit in 16 bits.
WINDOWS_PER_BATCH = 65_000
# Size limit of the per-task cache of duplicate windows already emitted. Eviction is safe: the window is re-emitted.
MAX_CACHED_WINDOWS = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEEDS_SCHEMA = f"{DOC_KEY_SCHEMA}, digest binary, n_bytes bigint, seeds array<bigint>, weights array<int>"
_RUN_SCHEMA = f"route bigint, {DOC_KEY_SCHEMA}, first bigint, windows int, offsets binary, keys binary, digested boolean"
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"


class _Stretch(NamedTuple):
    doc: tuple
    first: int
    windows: int
    seed: int
    merges: int
    place: int


class _SortedRun(NamedTuple):
    """Sorted windows from one segment. If ``offsets`` is None, the windows are already known to be duplicates."""

    route: int
    doc_id: int | None
    text_hash: int
    first: int
    windows: int
    offsets: bytes | None = None
    keys: bytes | None = None
    digested: bool = False


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    merge_windows: int = MERGE_WINDOWS,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes per row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in the input,
    including at an overlapping position in the same document. All occurrences are removed. Spans are maximal,
    half-open, sorted byte ranges and may split a multi-byte character.

    Null text is treated as empty, and a duplicate row counts as another occurrence of its text. Ids may be null or
    non-unique. Long texts are split across as many shards as needed. Other columns are ignored regardless of name,
    and empty input returns no rows. ``shard_bytes`` and ``merge_windows`` bound task memory and do not affect results.
    """
    if min_bytes < 24:
        raise ValueError("min_bytes has to be at least 24")
    texts = select_keyed_texts(docs)
    doc_seeds = checkpoint(
        map_rows(texts, partial(_list_seeds, width=min_bytes), _SEEDS_SCHEMA)
    )
    copy_counts = doc_seeds.groupBy("digest").agg(
        F.min(struct(*DOC_KEY)).alias("original"), count("*").alias("copies")
    )
    doc_seeds = lookup_join(
        doc_seeds, checkpoint(copy_counts.filter("copies > 1")), ["digest"]
    )
    full_text_spans = doc_seeds.filter("copies > 1").select(
        *DOC_KEY, lit(0).alias("start"), col("n_bytes").alias("end")
    )
    distinct_docs = doc_seeds.filter(
        col("copies").isNull() | (struct(*DOC_KEY) == col("original"))
    )

    candidates = lookup_join(
        texts, _find_shared_seeds(distinct_docs, merge_windows), DOC_KEY, "inner"
    )
    runs = map_rows(
        candidates,
        partial(_sort_shards, width=min_bytes, shard_bytes=shard_bytes),
        _RUN_SCHEMA,
    )
    merge = partial(_merge_runs, width=min_bytes, runs_at_once=1 + merge_windows // 32)
    duplicate_spans = map_rows(
        runs.repartition("route").sortWithinPartitions("route", "digested"),
        merge,
        _SPAN_SCHEMA,
    )

    spans = (
        duplicate_spans.union(full_text_spans)
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_set(array("start", "end"))).alias("ends"))
    )
    output_schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_rows(lookup_join(texts, spans, DOC_KEY), _remove_spans, output_schema)


def _split_into_segments(
    text: bytes, width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each segment's start offset, window count, seed, and number of positions where that seed was selected.

    A seed starts at whichever of the window's first ``n_candidates`` positions has the lowest eight-byte hash.
    """
    n_candidates = min(256, width * 2 // 3)
    seed_bytes = width - n_candidates + 1
    for batch_start in range(0, len(text) - width + 1, WINDOWS_PER_BATCH):
        batch = text[batch_start : batch_start + WINDOWS_PER_BATCH + width - 1]
        hashes = (
            sliding_byte_view(batch, "<u8")[: len(batch) - seed_bytes + 1]
            * _HASH_MULTIPLIER
        )
        minima, covered = (
            hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint64),
            1,
        )
        while step := min(covered, n_candidates - covered):
            minima, covered = np.minimum(minima[:-step], minima[step:]), covered + step
        is_new_minimum = run_starts(minima)
        seeds = (
            xxh3_64_intdigest(batch[pos : pos + seed_bytes]) >> 2
            for pos in minima[is_new_minimum].astype("u2").tolist()
        )
        for seed, group in groupby(
            zip(seeds, run_bounds(is_new_minimum)), itemgetter(0)
        ):
            bounds = [window_range for _, window_range in group]
            yield batch_start + bounds[0][0], bounds[-1][1] - bounds[0][0], seed, len(
                bounds
            )


def _list_seeds(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    """Yield each text's seeds, weighted by window count. A seed selected repeatedly in a segment is listed twice."""
    for *doc_key, text in rows:
        seeds, weights = [], []
        for _, n_windows, seed, n_positions in _split_into_segments(text, width):
            seeds += [seed] if n_positions == 1 else [seed, seed]
            weights += [n_windows] if n_positions == 1 else [n_windows, 0]
        if seeds:
            yield *doc_key, xxh3_128_digest(text), len(text), seeds, weights


def _find_shared_seeds(doc_seeds: DataFrame, merge_windows: int) -> DataFrame:
    """Return each document's (seed, merge bucket count) pairs for seeds that occur more than once in the corpus."""
    exploded_seeds = doc_seeds.select(
        *DOC_KEY, inline(arrays_zip("seeds", "weights")).alias("seed", "weight")
    )
    n_buckets = ceil(F.sum("weight") / merge_windows)
    seed_counts = exploded_seeds.groupBy("seed").agg(
        count("*").alias("n"), n_buckets.alias("merges")
    )
    shared_seeds = lookup_join(
        exploded_seeds, seed_counts.filter("n > 1"), ["seed"], "inner"
    )
    return shared_seeds.groupBy(*DOC_KEY).agg(
        flatten(collect_set(array("seed", "merges"))).alias("shared")
    )


def _sort_shards(
    rows: Iterator[tuple], width: int, shard_bytes: int
) -> Iterator[_SortedRun]:
    """Pack segments with shared seeds into shards and sort each one. Overlapping segments share bytes in a shard."""
    shard = bytearray()
    segments = []
    emitted_digests = set()
    for *doc_key, text, shared_seeds in rows:
        bucket_counts = dict(shared_seeds.reshape(-1, 2).tolist())
        copied_to = 0
        for start, n_windows, seed, _ in _split_into_segments(text, width):
            if seed not in bucket_counts:
                continue
            end = start + n_windows + width - 1
            shard += text[max(start, copied_to) : end]
            segments.append(
                _Stretch(
                    doc_key,
                    start,
                    n_windows,
                    seed,
                    bucket_counts[seed],
                    place=len(shard) - (end - start),
                )
            )
            copied_to = end
            if len(shard) >= shard_bytes:
                yield from _sort_shard(bytes(shard), segments, width, emitted_digests)
                shard, segments, copied_to = bytearray(), [], 0
    if segments:
        yield from _sort_shard(bytes(shard), segments, width, emitted_digests)


def _sort_shard(
    shard: bytes, segments: list[_Stretch], width: int, emitted_digests: set[bytes]
) -> Iterator[_SortedRun]:
    segment_starts, window_counts = np.array(
        [(segment.place, segment.windows) for segment in segments]
    ).T
    segment_by_pos = np.full(len(shard), -1, np.int32)
    segment_by_pos[concat_ranges(segment_starts, window_counts)] = np.repeat(
        np.arange(len(segments)), window_counts
    )

    suffix_array = build_suffix_array(shard)
    group_ids = np.cumsum(build_lcp_array(shard, suffix_array, width) < width)
    is_window = segment_by_pos[suffix_array] >= 0
    suffix_array = suffix_array[is_window]
    is_group_start = run_starts(group_ids[is_window])

    is_duplicate = in_duplicate_run(is_group_start)
    duplicate_positions = np.sort(suffix_array[is_duplicate])
    for begin, end in _find_contiguous_ranges(
        duplicate_positions, segment_by_pos[duplicate_positions]
    ):
        segment = segments[segment_by_pos[duplicate_positions[begin]]]
        yield _make_duplicate_run(
            segment, int(duplicate_positions[begin]) - segment.place, end - begin
        )

    # Represent equal windows by their first occurrence, which keeps a repeated passage's windows in one segment.
    distinct_positions = np.minimum.reduceat(
        suffix_array, np.flatnonzero(is_group_start)
    )
    packed_keys = np.sort(
        segment_by_pos[distinct_positions].astype(np.int64) << 32
        | np.arange(len(distinct_positions))
    )
    segment_ids = packed_keys >> 32
    ranks = packed_keys & 0xFFFFFFFF
    offsets = distinct_positions[ranks] - segment_starts[segment_ids]
    has_duplicates = is_duplicate[is_group_start][ranks]
    for begin, end in run_bounds(run_starts(segment_ids)):
        segment = segments[segment_ids[begin]]
        text = shard[segment.place : segment.place + segment.windows + width - 1]
        run_offsets = offsets[begin:end].astype(_offset_dtype(segment.windows))
        if segment.merges == 1:
            yield _SortedRun(
                segment.seed,
                *segment.doc,
                segment.first,
                segment.windows,
                run_offsets.tobytes(),
                text,
            )
        else:
            digests = [
                xxh3_128_digest(text[pos : pos + width]) for pos in run_offsets.tolist()
            ]
            yield from _partition_runs(segment, run_offsets, digests, emitted_digests)
            emitted_digests.update(compress(digests, has_duplicates[begin:end]))
    if len(emitted_digests) > MAX_CACHED_WINDOWS:
        emitted_digests.clear()


def _make_duplicate_run(segment: _Stretch, offset: int, n_windows: int) -> _SortedRun:
    start = segment.first + offset
    return _SortedRun(segment.doc[1] ^ start, *segment.doc, start, n_windows)


def _partition_runs(
    segment: _Stretch,
    offsets: np.ndarray,
    digests: list[bytes],
    emitted_digests: set[bytes],
) -> Iterator[_SortedRun]:
    """Hash-partition a segment's windows into merge buckets. Windows emitted by an earlier shard skip the merge."""
    was_emitted = np.array([digest in emitted_digests for digest in digests])
    duplicate_offsets = np.sort(offsets[was_emitted])
    for begin, end in run_bounds(
        run_starts(duplicate_offsets - np.arange(len(duplicate_offsets)))
    ):
        yield _make_duplicate_run(segment, int(duplicate_offsets[begin]), end - begin)

    segment_fields = (*segment.doc, segment.first, segment.windows)
    offsets = offsets[~was_emitted]
    keys = np.array(digests, "S16")[~was_emitted]
    buckets = keys.view("<u8")[::2] % segment.merges
    order = np.lexsort((keys, buckets))
    for begin, end in run_bounds(run_starts(buckets[order])):
        indices = order[begin:end]
        yield _SortedRun(
            segment.seed + int(buckets[indices[0]]),
            *segment_fields,
            offsets[indices].tobytes(),
            keys[indices].tobytes(),
            True,
        )


def _merge_runs(
    rows: Iterator[tuple], width: int, runs_at_once: int
) -> Iterator[tuple]:
    """Yield the spans of known duplicate windows and of windows found in multiple runs with the same ``route``."""
    for _, group in groupby(
        map(_SortedRun._make, rows), attrgetter("route", "digested")
    ):
        buffered_runs = []
        # Grow the batch size with the buffer so that re-merging buffered runs takes linear time overall.
        while batch := dict.fromkeys(
            islice(group, max(runs_at_once, len(buffered_runs)))
        ):
            for run in batch:
                if run.offsets is None:
                    yield run.doc_id, run.text_hash, run.first, run.first + run.windows + width - 1
                else:
                    buffered_runs.append(run)
            if len(buffered_runs) > 1:
                spans, buffered_runs = _find_duplicates_across_runs(
                    buffered_runs, width
                )
                yield from spans


def _find_duplicates_across_runs(
    runs: list[_SortedRun], width: int
) -> tuple[list[tuple], list[_SortedRun]]:
    """Return the spans of windows found in multiple runs, and the runs containing any window's first occurrence."""
    matches, spans = [], []

    def merge_range(low: int, high: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Merge ``runs[low:high]`` into sorted distinct windows, with the run and offset of each first occurrence."""
        if high - low == 1:
            run = runs[low]
            offsets = np.frombuffer(run.offsets, _offset_dtype(run.windows)).astype(
                np.int64
            )
            keys = (
                np.frombuffer(run.keys, "S16")
                if run.digested
                else sliding_byte_view(run.keys, f"S{width}")[offsets]
            )
            return keys, offsets + (low << 32)
        middle = (low + high) // 2
        (keys, locations), (new_keys, new_locations) = merge_range(
            low, middle
        ), merge_range(middle, high)
        insert_indices = keys.searchsorted(new_keys)
        is_duplicate = keys.take(insert_indices, mode="clip") == new_keys
        matches.extend(
            (locations[insert_indices[is_duplicate]], new_locations[is_duplicate])
        )
        if is_duplicate.all():
            return keys, locations
        if high - low == len(runs):
            return None, np.concatenate([locations, new_locations[~is_duplicate]])
        return np.insert(
            keys, insert_indices[~is_duplicate], new_keys[~is_duplicate]
        ), np.insert(
            locations, insert_indices[~is_duplicate], new_locations[~is_duplicate]
        )

    _, first_locations = merge_range(0, len(runs))
    duplicate_locations = np.unique(np.concatenate(matches))
    for begin, end in _find_contiguous_ranges(
        duplicate_locations, duplicate_locations >> 32
    ):
        run_index, offset = divmod(int(duplicate_locations[begin]), 1 << 32)
        start = runs[run_index].first + offset
        spans.append(
            (
                runs[run_index].doc_id,
                runs[run_index].text_hash,
                start,
                start + end - begin + width - 1,
            )
        )
    return spans, list(compress(runs, np.bincount(first_locations >> 32)))


def _find_contiguous_ranges(
    positions: np.ndarray, group_ids: np.ndarray
) -> list[tuple[int, int]]:
    """Return the index ranges where the sorted positions are consecutive and share a group id."""
    return run_bounds(
        run_starts(positions - np.arange(len(positions))) | run_starts(group_ids)
    )


def _offset_dtype(n_windows: int) -> str:
    return "u1" if n_windows <= 256 else "<u2"


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, _, text, span_bounds in rows:
        removed_spans, kept_parts, cursor = [], [], 0
        for start, end in (
            sorted(span_bounds.reshape(-1, 2).tolist())
            if span_bounds is not None
            else ()
        ):
            if removed_spans and start <= cursor:
                start = removed_spans.pop()[0]
            else:
                kept_parts.append(text[cursor:start])
            cursor = max(cursor, end)
            removed_spans.append((start, cursor))
        yield doc_id, len(text), removed_spans, b"".join([*kept_parts, text[cursor:]])
