import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    create_df,
    prose,
    collect_sorted,
)
from tilth.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tilth.llm.queries import benchmark_leaks
from tilth.llm.tables import SCHEMAS, load


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (passage_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(["", "x", "x" + text[offset]])
            + text[offset + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("percent", "passages_per_pass"), [(10, 100), (25, 2), (0, 100)]
)
def test_finds_all_matches_within_max_edit_distance(spark, percent, passages_per_pass):
    rng = random.Random(percent)

    def make_random_text(length):
        return "".join(rng.choices("abcd", k=length))

    items = list(
        enumerate(
            [
                make_random_text(30),
                make_random_text(45),
                make_random_text(60),
                "ab" * 20,
            ]
        )
    )
    rows = [
        (
            n,
            make_random_text(n % 3 * 10)
            + apply_random_edits(items[n % 4][1], rng.randrange(percent + 3), rng)
            + make_random_text(n % 5 * 5),
        )
        for n in range(120)
    ]
    distances = (
        (n, i, min_edit_distance(item, text), len(item))
        for n, text in rows
        for i, item in items
    )
    expected = [
        (n, i, edits)
        for n, i, edits, length in distances
        if edits <= length * percent // 100
    ]
    benchmark = create_df(spark, items, SCHEMAS["benchmark"])
    match_config = MatchConfig(60, 30, percent)
    actual = find_leaks(
        create_documents_df(spark, rows), benchmark, match_config, passages_per_pass
    ).collect()
    assert 20 < len(expected) < 110
    assert (
        sorted(
            (row.doc_id, leak.item_id, leak.edits)
            for row in actual
            for leak in row.leaks
        )
        == expected
    )


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_edited_excerpts_at_every_offset_match_brute_force(spark, percent):
    # Synthetic data: random letters, corrupted with random edits.
    rng, length = random.Random(percent), 30
    item = "".join(rng.choices("abcd", k=75))
    max_edits = length * percent // 100
    passages = [item[start : start + length] for start in range(len(item) - length + 1)]
    texts = [
        apply_random_edits(passage, rng.randrange(2 * max_edits + 2), rng)
        for passage in passages * 2
    ]
    rows = [(n, "dcb" * (n % 3) + text + "a" * (n % 4)) for n, text in enumerate(texts)]
    distances = (
        (n, min(min_edit_distance(passage, text) for passage in passages))
        for n, text in rows
    )
    expected = [(n, edits) for n, edits in distances if edits <= max_edits]
    benchmark = create_df(spark, [(1, item)], SCHEMAS["benchmark"])
    actual = find_leaks(
        create_documents_df(spark, rows),
        benchmark,
        MatchConfig(length, length, percent),
    ).collect()
    assert 20 < len(expected) < len(rows)
    assert (
        sorted((row.doc_id, leak.edits) for row in actual for leak in row.leaks)
        == expected
    )


def test_finds_every_passage_and_quote_of_long_item(spark):
    item = prose(4, 220).replace(",", "").replace(".", "")
    words = item.split()
    contaminated_texts = [item[start : start + 100] for start in range(len(item) - 99)]
    contaminated_texts += [
        " ".join(words[start : start + 13]) for start in range(len(words) - 12)
    ]
    clean_texts = [
        " ".join(words[start : start + 9]) for start in range(len(words) - 8)
    ]
    docs = create_documents_df(spark, enumerate(contaminated_texts + clean_texts))
    benchmark = create_df(spark, [(1, item)], SCHEMAS["benchmark"])
    assert sorted(
        row.text for row in drop_contaminated(docs, benchmark).collect()
    ) == sorted(clean_texts)


def test_handles_reformatted_leaks_partial_leaks_and_edge_cases(spark):
    item = prose(0, 70)
    short_item = prose(1, 12)
    long_text = prose(2, 150_000)
    benchmark = create_df(
        spark,
        [(1, item), (1, item), (2, None), (3, "Yes"), (None, short_item)],
        SCHEMAS["benchmark"],
    )
    contaminated_rows = [
        *[
            (1, f"{long_text} ¡{item}"),
            (2, item.upper().replace(" ", " ***\n")),
            (3, item[100:270]),
            (None, short_item),
        ],
        *[(4, item), (4, item), (7, "Yes")],
    ]
    clean_rows = [
        (4, prose(3, 99)),
        (5, None),
        (6, ""),
        (11, "Eyes"),
        (8, item[:60]),
        (9, item[60:120]),
        (10, long_text),
    ]
    docs = create_documents_df(spark, contaminated_rows + clean_rows)
    actual = find_leaks(docs, benchmark).collect()
    expected = [
        (doc_id, rows is contaminated_rows)
        for rows in (contaminated_rows, clean_rows)
        for doc_id, _ in rows
    ]
    assert collect_sorted(row[:2] for row in actual) == collect_sorted(expected)
    (leak,) = next(row.leaks for row in actual if row.doc_id == 1)
    assert contaminated_rows[0][1][leak.start : leak.end] == item.rstrip(",.")
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_short_items_require_exact_whole_word_match(spark):
    # The questions and texts are synthetic.
    items = [
        (1, "Who sowed the rye?"),
        (2, "今天谁去浇水"),
        (3, "ox"),
        (4, prose(0, 30)),
        (5, "?!"),
        (6, None),
    ]
    expected = {
        "Quiz: WHO sowed\nthe rye - nobody knows": [1],
        "Who sowed the ryegrass?": [],
        "Who mowed the rye?": [],
        "请问今天谁去浇水呢": [2],
        "请问明天谁去浇水呢": [],
        "box oxen": [],
        "box ox oxen": [3],
        f"ox {prose(0, 30)} who sowed the rye": [1, 3, 4],
    }
    with pytest.warns(UserWarning, match="not searched for: 2"):
        actual = find_leaks(
            create_documents_df(spark, enumerate(expected)),
            create_df(spark, items, SCHEMAS["benchmark"]),
        ).collect()
    assert [[leak.item_id for leak in row.leaks] for row in sorted(actual)] == list(
        expected.values()
    )


def test_large_benchmark_is_not_collected_and_job_count_is_constant(spark, monkeypatch):
    items = [(n, prose(n, 40)) for n in range(30)] + [(30, "ox")]
    benchmark = create_df(spark, items, SCHEMAS["benchmark"])
    docs = create_documents_df(
        spark,
        [(n, text[-150:]) for n, text in items] + [(31, prose(31, 40)), (32, None)],
    )
    expected = collect_sorted(find_leaks(docs, benchmark))
    sc = spark.sparkContext
    job_counts = []
    assert sum(contaminated for _, contaminated, _ in expected) == len(items)
    for passages_per_pass in (50, 10):
        with monkeypatch.context() as patch:
            for method_name in ("collect", "toLocalIterator"):
                patch.setattr(
                    type(benchmark),
                    method_name,
                    lambda *_: pytest.fail("rows left the tasks"),
                )
            sc.setLocalProperty(
                "spark.jobGroup.id", job_group := f"blocks of {passages_per_pass}"
            )
            leaks_df = find_leaks(docs, benchmark, passages_per_pass=passages_per_pass)
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_sorted(leaks_df) == expected
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[0] == job_counts[1]


def test_handles_text_matching_at_every_offset(spark):
    benchmark = create_df(spark, [(1, "a" * 300)], SCHEMAS["benchmark"])
    assert (
        find_leaks(create_documents_df(spark, [(1, "a" * 70_000)]), benchmark)
        .first()
        .leaks[0]
        .edits
        == 0
    )


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        create_df(spark, rows, SCHEMAS["benchmark"])
        for rows in ([], [(1, prose(0, 30))])
    )
    assert collect_sorted(
        find_leaks(create_documents_df(spark, [(1, "text")]), empty_benchmark)
    ) == [(1, False, [])]
    assert find_leaks(create_documents_df(spark, []), benchmark).collect() == []


def test_finds_all_verbatim_leaks_in_sample_dataset(spark, medium_dir):
    items = load(spark, medium_dir, "benchmark").collect()
    docs = load(spark, medium_dir, "documents").collect()
    verbatim_leaks = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    actual = {
        (row.doc_id, leak.item_id)
        for row in benchmark_leaks(spark, medium_dir).collect()
        for leak in row.leaks
    }
    assert (
        verbatim_leaks
        and verbatim_leaks <= actual
        and len(actual) <= 1.2 * len(verbatim_leaks)
    )
