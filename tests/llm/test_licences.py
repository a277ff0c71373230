import pytest

from tests.llm.corpus import create_documents_df, prose, collect_sorted
from tilth.llm.licence_texts import Example
from tilth.llm.licences import scan_licences, train_licence_model
from tilth.llm.tables import load

# Synthetic licence notices, worded differently from the training paragraphs.
HELD_OUT_EXAMPLES = {
    "Copyright 2020 Jo Doe. Our code comes to you under the MIT licence.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and more": "mit",
    '# Everything in this folder: Apache License, Version 2.0 (the "License")': "apache",
    "Share it on the conditions of the GNU\nGeneral Public License, version 2 or later.": "gpl",
    "The plug-in falls under the GNU Lesser General Public License.": "lgpl",
    "Our server uses the GNU Affero General Public License v3.": "agpl",
    "Photos by the author, CC BY 4.0.": "cc-by",
    "Photos by the author, CC BY-SA 3.0.": "cc-by-sa",
    "PHOTOS BY THE AUTHOR, CC BY-NC-SA 4.0!!": "cc-by-nc",
    "© 2024 Example Seeds Ltd. All Rights Reserved": "proprietary",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Sie fuhr mit dem Rad, mit Helm und mit Licht.": "unknown",
    "A fishing license costs ten dollars, and the general store sells it to the public.": "unknown",
    "The Apache helicopter landed; the landing pad was reserved for all.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_held_out_notices(spark, model):
    actual = (
        scan_licences(create_documents_df(spark, enumerate(HELD_OUT_EXAMPLES)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.licence for row in actual)))
        == HELD_OUT_EXAMPLES
    )


def test_scans_full_text_and_handles_edge_cases(spark, model):
    dual_licence_text = f"{prose(0, 100_000)}.\nReleased under the MIT License.\n\n{prose(1, 50)}\n\nLicensed under Apache-2.0"
    rows = [
        (1, dual_licence_text),
        (2, None),
        (3, ""),
        (4, "All rights reserved."),
        (4, "All rights reserved."),
        (None, "\n\n"),
    ]
    actual = scan_licences(create_documents_df(spark, rows), model).collect()
    expected = [
        (1, "mit", ["apache", "mit"]),
        *[(4, "proprietary", ["proprietary"])] * 2,
    ]
    assert collect_sorted(row[:3] for row in actual) == collect_sorted(
        expected + [(n, "unknown", []) for n in (2, 3, None)]
    )
    findings = next(row.findings for row in actual if row.doc_id == 1)
    matches = [
        (finding.paragraph, finding.template, finding.coverage) for finding in findings
    ]
    assert matches == [(1, "MIT License", 1), (3, "Apache-2.0", 1)]
    assert scan_licences(create_documents_df(spark, []), model).collect() == []


def test_prediction_requires_template_match(spark):
    examples = [
        Example("sow and share freely", "seed"),
        Example("rain is due", "unknown"),
    ] * 11
    model = train_licence_model(
        spark, examples, [Example("sow and share freely", "seed")]
    )
    rows = [(1, "You may sow and share freely"), (2, "sow and share")]
    full_match, partial_match = (
        scan_licences(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (full_match.licence, partial_match.licence) == ("seed", "unknown")
    assert [
        (finding.family, finding.confirmed) for finding in partial_match.findings
    ] == [("seed", False)]


def test_scans_sample_dataset_without_shuffle_or_python_udfs(spark, medium_dir, model):
    phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
    }
    phrases |= {"mit": "MIT License", "proprietary": "All rights reserved"}
    docs = load(spark, medium_dir, "documents")
    rows = docs.select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            [
                licence
                for licence in phrases
                if phrases[licence].lower() in text.lower()
            ],
        )
        for doc_id, text in rows
    ]
    licences_df = scan_licences(docs, model).select("doc_id", "licences")
    assert collect_sorted(licences_df) == collect_sorted(expected)
    plan = licences_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
