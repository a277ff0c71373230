import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, prose, collect_sorted
from tilth.llm.queries import repeated_passages
from tilth.llm.substring_dedup import (
    _merge_runs,
    _SortedRun,
    _sort_shards,
    _split_into_segments,
    deduplicate_substrings,
)
from tilth.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tilth.llm.tables import load


def brute_force_substring_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, rows, width, **size_options):
    result_rows = deduplicate_substrings(
        create_documents_df(spark, rows), width, **size_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert collect_sorted(actual) == collect_sorted(
        brute_force_substring_dedup(rows, width)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=60).map(
        b"".join
    ),
    st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    suffix_array = build_suffix_array(text)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    expected = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, max_lcp).tolist() == expected


def test_exact_length_threshold_and_edge_cases(spark):
    passage = prose(0, 200).encode("ascii", "ignore").decode()
    rows = [
        *[
            (1, f"<{passage[:400]}>"),
            (2, f"[{passage[:400]}]"),
            (3, f"<{passage[-399:]}>"),
            (4, f"[{passage[-399:]}]"),
        ],
        *[
            (5, "a" * 400),
            (6, "b" * 401),
            (7, None),
            (8, ""),
            (9, prose(1, 99)),
            (9, prose(1, 99)),
            (9, prose(2, 99)),
        ],
        *[
            (None, prose(3, 99) + "é"),
            (None, prose(3, 99) + "è"),
            (10, "short"),
            (11, "short"),
        ],
        (12, prose(4, 40_000) + prose(5, 99) + prose(6, 20_000) + prose(5, 99)),
        (13, "xyz" * 50_000),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 200}, {"shard_bytes": 500, "merge_windows": 20}]
)
def test_result_is_independent_of_shard_and_merge_sizes(spark, like_a_cluster, sizes):
    rng = random.Random(0)
    passages = [prose(seed, 1 + seed) for seed in range(25)] + [
        "\0" * 20,
        "ab" * 13,
        "\0",
    ]
    rows = [
        (n, "".join(rng.choices([*passages, prose(100 + n, 9)], k=4)))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 40, **sizes)


def test_deduplicates_high_frequency_passage(spark, like_a_cluster):
    passage = prose(0, 12)
    rows = [
        (
            n,
            prose(n, 3)
            + (prose(1000 + n, 12) if n % 3 else passage)
            + prose(2000 + n, 3),
        )
        for n in range(1, 600)
    ]
    assert_matches_brute_force(
        spark, [*rows, (600, passage[7:50])], 40, shard_bytes=600, merge_windows=200
    )


def test_frequent_window_is_emitted_once_per_task_across_shards():
    texts = [f"{n}:{prose(0, 20)}".encode() for n in range(100)]
    split_seeds = np.array(
        [
            (seed, 8)
            for text in texts
            for _, _, seed, _ in _split_into_segments(text, 40)
        ]
    )
    rows = ((n, n, text, split_seeds) for n, text in enumerate(texts))
    emitted_keys = b"".join(
        run.keys for run in _sort_shards(rows, 40, shard_bytes=1000) if run.digested
    )
    # Up to three windows per text overlap its numeric prefix.
    assert len(emitted_keys) // 16 < len(texts[0]) + 3 * len(texts)


def test_merge_memory_does_not_grow_with_window_frequency():
    def measure_peak_bytes(occurrences):
        runs = (
            _SortedRun(7, n, n, 0, 1, b"\0", b"0123456789abcdef", True)
            for n in range(occurrences)
        )
        seen = bytearray(occurrences)
        tracemalloc.start()
        try:
            for doc_id, *_ in _merge_runs(runs, 40, runs_at_once=100):
                seen[doc_id] = True
            assert all(seen)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 3 * measure_peak_bytes(2000) > measure_peak_bytes(20_000)


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = list(
        map(
            tuple,
            load(spark, small_dir, "documents").select("doc_id", "text").collect(),
        )
    )
    assert_matches_brute_force(spark, rows, 400, shard_bytes=4000)


def test_repeated_passages_flags_duplicates_and_returns_remaining_text(spark, tmp_path):
    # Synthetic texts. é and è share their first UTF-8 byte, so the duplicate span ends mid-character.
    passage = prose(0, 200).encode("ascii", "ignore").decode()[:400]
    unique_text = prose(1, 300)
    rows = [
        (1, f"<{passage}é>"),
        (2, f"[{passage}è]"),
        (3, passage),
        (4, unique_text),
        (5, passage[:399]),
        (6, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = repeated_passages(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
        "text",
    ]
    assert collect_sorted(result) == [
        (1, 404, 401, 1, sha256(b"<\xa9>").hexdigest(), True, "<\ufffd>"),
        (2, 404, 401, 1, sha256(b"[\xa8]").hexdigest(), True, "[\ufffd]"),
        (3, 400, 400, 1, sha256(b"").hexdigest(), True, ""),
        (
            4,
            len(unique_text.encode()),
            0,
            0,
            sha256(unique_text.encode()).hexdigest(),
            False,
            unique_text,
        ),
        (
            5,
            399,
            0,
            0,
            sha256(passage[:399].encode()).hexdigest(),
            False,
            passage[:399],
        ),
        (6, 0, 0, 0, sha256(b"").hexdigest(), False, ""),
    ]


def test_empty_input(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).collect() == []
