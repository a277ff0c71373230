import random
import re
from itertools import combinations

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    prose,
    collect_sorted,
)
from tilth.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tilth.llm.queries import near_copies
from tilth.llm.tables import load


def brute_force_near_duplicates(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(1, len(words) - width + 1))
            }
            - {()}
        )
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    for (doc_id, _), doc_component, shingles in zip(rows, components, shingle_sets):
        min_id = min(
            (
                row[0]
                for row, component in zip(rows, components)
                if component == doc_component and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def make_numbered_words(prefix, first, last):
    return " ".join(f"{prefix}{number}" for number in range(first, last + 1))


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    long_text = prose(0, 60_000)
    rows = [
        *[
            (1, make_numbered_words("a", 0, 100)),
            (2, make_numbered_words("a", 0, 80)),
            (3, make_numbered_words("b", 0, 100)),
            (4, make_numbered_words("b", 0, 79)),
        ],
        *[
            (30 - step, make_numbered_words("c", 8 * step, 8 * step + 100))
            for step in range(8)
        ],
        *[
            (5, None),
            (6, ""),
            (7, " \t\n"),
            (8, "One"),
            (9, " oNE\n"),
            (10, "É"),
            (11, "é"),
        ],
        *[(12, "x\xa0y"), (13, "x y")],
        *[
            (14, "twice over"),
            (14, "twice over"),
            (14, "another text"),
            (None, "one"),
            (None, "alone"),
        ],
        *[(15, long_text), (16, long_text + " more")],
    ]
    assert collect_sorted(
        find_near_duplicates(create_documents_df(spark, rows), SimilarityConfig(2))
    ) == collect_sorted(brute_force_near_duplicates(rows, 2))


def test_finds_all_matches_in_skewed_buckets(spark, like_a_cluster):
    """All texts are similar enough to share buckets, but few meet the threshold against the bucket's representative."""
    rng, rows = random.Random(0), []
    for pair_id in range(60):
        text = (
            make_numbered_words("core", 0, 80)
            + " "
            + make_numbered_words(f"own{pair_id}-", 0, 10)
        )
        rows += [
            (
                rng.randrange(10**6),
                f"{text} {make_numbered_words(f'{variant}{pair_id}-', 0, 9)}",
            )
            for variant in "xy"
        ]
    expected = collect_sorted(brute_force_near_duplicates(rows, 2))
    assert sum(is_canonical for *_, is_canonical in expected) == 60
    assert (
        collect_sorted(
            find_near_duplicates(
                create_documents_df(spark, rows), SimilarityConfig(2), block=16
            )
        )
        == expected
    )


def test_keeps_one_full_row_per_connected_component(spark):
    text = prose(1, 300)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (4, prose(2, 300)),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    rows += [(100 + i, text) for i in range(50)]
    assert collect_sorted(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == collect_sorted((*row, *CONFLICTING_COLUMNS) for row in rows[2:7])


def test_matches_brute_force_on_sample_dataset(spark, small_dir):
    rows = load(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted(near_copies(spark, small_dir)) == collect_sorted(
        brute_force_near_duplicates(rows, 2)
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
