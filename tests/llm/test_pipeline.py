import corpus_pipeline
from tests.llm.corpus import create_df, prose, with_conflicting_columns
from tilth.llm.tables import SCHEMAS, load

BENCHMARK_ITEM = prose(1000, 40)
CLEAN_DOCS = [(n, prose(n, 150)) for n in range(40)]
# Synthetic test data: deliberately corrupted texts and injected duplicates.
LOW_QUALITY_DOCS = [
    (n, prose(n, 150).upper().replace(" ", " ### ")) for n in range(40, 60)
]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (-1, CLEAN_DOCS[0][1]),
    (60, CLEAN_DOCS[1][1] + " ba"),
    (61, f"{prose(61, 99)} {BENCHMARK_ITEM}"),
]
EDGE_CASE_DOCS = [(62, None), (63, ""), CLEAN_DOCS[2]]


def write_tables(spark, data_dir, docs, labels, benchmark):
    tables = {
        "documents": [(*row, "xx", None, None) for row in docs],
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    labels = [(n, int(n < 40), 0) for n in range(60)]
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_AND_CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
        labels,
        [(1, BENCHMARK_ITEM)],
    )
    docs, dropped_ids = with_conflicting_columns(load(spark, data_dir, "documents")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
        assert docs.dtypes == input_docs.dtypes or name == "sentencepiece"
    assert list(dropped_ids.values()) == [
        set(range(40, 60)),
        {-1, 62},
        {60},
        {61},
        set(),
    ]
    assert sorted(row.doc_id for row in docs.filter("round_trip").collect()) == [
        *range(40),
        63,
    ]


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result.isEmpty()
    )
