"""Tests for the quality and language classifiers and their training data sampling."""

import pytest
from pyspark.sql.functions import avg, col

from tests.conftest import get_data_dir
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    create_documents_df,
    create_df,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tilth.llm.languages import train_language_model
from tilth.llm.quality import filter_by_quality, train_quality_model
from tilth.llm.queries import document_languages, quality_scores
from tilth.llm.tables import load
from tilth.llm.training import sample_labelled_texts

# Synthetic languages with real language codes. Languages in the same family share most of their syllables.
SYLLABLES_BY_LANGUAGE = {
    "da": [*SYLLABLES, "øj"],
    "nb": [*SYLLABLES, "øy"],
    "sv": [*SYLLABLES, "öj"],
    "ru": "на по ст ов ы".split(),
    "uk": "на по ст ів ї".split(),
    "xx": "山 川 田 水".split(),
}


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).upper().replace(" ", "!!! $$ ")


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = create_documents_df(spark, [(n, prose(n, 20)) for n in range(1000)])
    labels = docs.select("doc_id", (col("doc_id") < 100).alias("label"))
    sample = sample_labelled_texts(docs, labels, 80, 10**6)
    assert sample == sample_labelled_texts(
        docs.repartition(7), labels.repartition(2), 80, 10**6
    )
    assert sample.labelled_rows == {False: 900, True: 100}
    assert (
        len(sample.texts[True]) + len(sample.texts[False]) == 80
        and 25 < len(sample.texts[True]) < 55
    )
    capped_sample = sample_labelled_texts(docs, labels, 80, 6000)
    assert (
        5500
        < sum(len(text) for texts in capped_sample.texts.values() for text in texts)
        <= 6000
    )


def test_quality_score_uses_full_text(spark):
    texts = [(prose if n % 3 else junk)(n, 20 + 3 * n) for n in range(90)]
    docs = create_documents_df(spark, enumerate([*texts, None, ""]))
    labels = [(n, int(n % 3 > 0)) for n in range(92)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (500, 1),
    ]
    model = train_quality_model(
        docs, create_df(spark, labels, "doc_id bigint, quality int")
    )
    accepted_rows = [
        (1, prose(100, 80)),
        (1, prose(100, 80)),
        (None, prose(101, 100_000)),
        (2, None),
        (3, ""),
    ]
    rejected_rows = [(4, junk(102, 80)), (5, prose(103, 2000) + junk(104, 50_000))]
    held_out_df = create_documents_df(spark, accepted_rows + rejected_rows)
    assert collect_sorted(filter_by_quality(held_out_df, model)) == collect_sorted(
        (*row, *CONFLICTING_COLUMNS) for row in accepted_rows
    )
    assert (
        collect_sorted(
            held_out_df.filter("doc_id in (2, 3)").select(model.score("text"))
        )
        == [(model.prior,)] * 2
    )


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = create_documents_df(spark, [(1, "one"), (2, "two")])
    model = train_quality_model(
        docs, create_df(spark, labels, "doc_id bigint, quality int")
    )
    assert collect_sorted(docs.select(model.score("text"))) == [(prior,)] * 2
    assert filter_by_quality(create_documents_df(spark, []), model).collect() == []


def test_predicts_held_out_quality_labels(spark):
    # The smaller datasets hold out too few low-quality documents to measure a pass rate.
    data_dir = get_data_dir("sf0.1")
    scored_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    pass_rates = dict(scored_df.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.08


def test_distinguishes_closely_related_languages(spark):
    codes = list(SYLLABLES_BY_LANGUAGE)
    rows = [
        (n, prose(n, 150, SYLLABLES_BY_LANGUAGE[codes[n % 6]]), codes[n % 6])
        for n in range(240)
    ]
    noisy_rows = [
        (300, None, "da"),
        (301, "123", "zz"),
        (302, prose(0, 50), None),
        (None, "ba", "sv"),
        rows[0],
    ]
    labelled_df = create_df(
        spark, rows[:180] + noisy_rows, "doc_id long, text string, lang string"
    )
    model = train_language_model(with_conflicting_columns(labelled_df))
    assert {family.name: family.duels.shape[1] for family in model.families} == {
        "germanic": 3,
        "slavic": 1,
        "xx": 0,
    }

    mixed_language_text = prose(1, 500, SYLLABLES_BY_LANGUAGE["da"]) + prose(
        2, 250_000, SYLLABLES_BY_LANGUAGE["uk"]
    )
    edge_case_rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 … ½ _", "und"),
        (None, mixed_language_text, "uk"),
        rows[180],
    ]
    held_out_rows = [*rows[180:], *edge_case_rows, (4, rows[182][1].upper(), "sv")]
    predictions = (
        create_documents_df(spark, (row[:2] for row in held_out_rows))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    assert collect_sorted(
        (doc_id, pred.lang) for doc_id, pred in predictions
    ) == collect_sorted(row[::2] for row in held_out_rows)
    assert all(
        pred.score == 0 if pred.lang == "und" else 0.4 < pred.score <= 1
        for _, pred in predictions
    )


def test_groups_language_variants_into_same_family(spark):
    syllables_by_code = dict(
        zip(["pt-BR", "PT", "es", "xx_Cyrl", "xx"], SYLLABLES_BY_LANGUAGE.values())
    )
    rows = [
        (n, prose(n, 150, syllables_by_code[code]), code)
        for n, code in enumerate([*syllables_by_code] * 35)
    ]
    model = train_language_model(
        create_df(spark, rows[:150], "doc_id long, text string, lang string")
    )
    languages_by_family = {
        family.name: set(family.languages) for family in model.families
    }
    assert languages_by_family == {
        "romance": {"pt-BR", "PT", "es"},
        "xx": {"xx_Cyrl", "xx"},
    }
    predictions_df = create_documents_df(spark, (row[:2] for row in rows[150:])).select(
        "doc_id", model.predict("text")["lang"]
    )
    assert collect_sorted(predictions_df) == collect_sorted(
        row[::2] for row in rows[150:]
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    model = train_language_model(
        create_df(spark, [], "doc_id long, text string, lang string")
    )
    assert (
        create_documents_df(spark, [(1, "text")])
        .select(model.predict("text"))
        .first()[0]
        .lang
        == "und"
    )
    assert create_documents_df(spark, []).select(model.predict("text")).collect() == []


def test_predicts_held_out_languages(spark, medium_dir):
    docs = load(spark, medium_dir, "documents")
    predictions_df = (
        document_languages(spark, medium_dir).filter("held_out").join(docs, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        >= 0.98
    )
