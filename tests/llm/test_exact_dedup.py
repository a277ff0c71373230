import hashlib

import pytest
from pyspark.sql.functions import col, length, when

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, create_documents_df, collect_sorted
from tilth.llm.exact_dedup import drop_copies, find_copies, sha256
from tilth.llm.queries import exact_copies
from tilth.specs import load_sql_spec

LONG_TEXT = "Wheat " * 200_000
ROWS = [
    *[
        (1, "Rice"),
        (2, "rICE"),
        (3, "rice "),
        (4, "Ärger"),
        (5, "ärger"),
        (6, "ÄRGER"),
        (7, None),
        (8, ""),
    ],
    *[
        (9, "oats"),
        (9, "oats"),
        (None, "OATS"),
        (None, "rye"),
        (10, LONG_TEXT + "a"),
        (11, LONG_TEXT + "A"),
        (12, LONG_TEXT + "b"),
    ],
]
EXPECTED_ROWS = [
    *[
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 6, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
    ],
    *[
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 3, True),
        (9, 9, 3, True),
        (None, 9, 3, False),
        (None, None, 1, True),
    ],
    *[(10, 11, 2, False), (11, 11, 2, True), (12, 12, 1, True)],
]


@pytest.mark.parametrize("digest", [sha256, length])
def test_deduplicates_by_content_despite_hash_collisions(spark, digest):
    docs = create_documents_df(spark, ROWS)
    assert collect_sorted(
        find_copies(docs, digest=digest).drop("digest")
    ) == collect_sorted(EXPECTED_ROWS)
    deduplicated_rows = [ROWS[i] for i in (1, 2, 4, 5, 7, 8, 11, 13, 14)]
    assert collect_sorted(drop_copies(docs, digest=digest)) == collect_sorted(
        (*row, *CONFLICTING_COLUMNS) for row in deduplicated_rows
    )


def test_aggregates_skewed_key_across_salts(spark, like_a_cluster):
    text = when(col("id") % 3 == 0, "Flood").otherwise(col("id").cast("string"))
    result = find_copies(
        spark.range(0, 3000, 1, 12).select(
            col("id").alias("doc_id"), text.alias("text")
        ),
        salts=4,
    )
    duplicate_groups_df = (
        result.filter("group_size > 1")
        .groupBy("keep_id", "group_size", "digest")
        .count()
    )
    assert collect_sorted(duplicate_groups_df) == [
        (2997, 1000, hashlib.sha256(b"flood").hexdigest(), 1000)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    for operator in (find_copies, drop_copies):
        result = operator(create_documents_df(spark, []))
        assert result.collect() == []
        assert "Python" not in result._jdf.queryExecution().analyzed().toString()


def test_query_matches_sql_spec(spark, small_dir):
    assert_same_rows(
        exact_copies(spark, small_dir), run_sql(load_sql_spec(exact_copies), small_dir)
    )
