import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.licenses.notices import detect_findings, merge_into_notices
from skyledger.llm.licenses.scan import (
    fit_classifier,
    scan_licenses,
    starter_classifier,
)
from skyledger.llm.licenses.templates import generate_labelled_paragraphs
from tests.llm import plain
from tests.support import make_df

SAMPLE_NOTICES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}
# Full license texts installed by Debian-based distributions.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FAMILIES = {
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD"],
    "GPL": ["GPL-1", "GPL-2", "GPL-3"],
    "LGPL": ["LGPL-2", "LGPL-2.1", "LGPL-3"],
    "MPL": ["MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0-1.0"],
    "unknown": ["Artistic"],
}


def scan_texts(spark, texts, **options):
    return sorted(
        scan_licenses(
            make_df(spark, plain.DOCS_SCHEMA, enumerate(texts)), **options
        ).collect()
    )


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    actual = {
        row.doc_id: row.families
        for row in queries.license_scan(spark, sample_dir).collect()
    }
    texts = plain.read_sample_texts(sample_dir)
    assert actual == {
        doc_id: ",".join(
            family for marker, family in SAMPLE_NOTICES.items() if marker in text
        )
        for doc_id, text in texts
    }


def test_query_matches_per_paragraph_reference_scan(spark, sample_dir):
    model, expected = starter_classifier(), {}
    for doc_id, text in plain.read_sample_texts(sample_dir):
        paragraphs, findings = (
            re.split(r"(?<=[.!?])[ \t\r]*\n(?:\s*\n)?|\n\s*\n", text),
            [],
        )
        for i, paragraph in enumerate(paragraphs):
            probabilities = dict(
                zip(model.classes, model.probabilities(pa.array([paragraph]))[0])
            )
            findings += (
                detect_findings(i, paragraph, probabilities, 0.3, 0.8)
                if probabilities["none"] < 0.5
                else []
            )
        expected[doc_id] = [
            (notice.paragraph, notice.family)
            for notice in merge_into_notices(paragraphs, findings)
        ]
    actual = {
        row.doc_id: json.loads(row.notices)
        for row in queries.license_scan(spark, sample_dir).collect()
    }
    assert {
        key: [(notice["paragraph"], notice["family"]) for notice in actual[key]]
        for key in actual
    } == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no folder of licence texts",
)
def test_full_license_text_matches_one_family_and_does_not_mask_later_notices(spark):
    cases = {
        (SYSTEM_LICENSES_DIR / name).read_text(): {family}
        for family, names in SYSTEM_LICENSE_FAMILIES.items()
        for name in names
    }
    apache, gpl, lgpl = (
        (SYSTEM_LICENSES_DIR / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "LGPL-3")
    )
    cases[f"{lgpl}\n\n{gpl}"] = {"LGPL", "GPL"}
    cases[
        apache.partition("APPENDIX")[0]
        + "\n\nThe icons are licensed under the GNU GPL."
    ] = {"Apache", "GPL"}
    assert [
        {notice.family for notice in row.notices} for row in scan_texts(spark, cases)
    ] == list(cases.values())


def test_most_specific_license_takes_precedence_and_negated_license_is_unknown(spark):
    cases = {
        "Creative Commons Attribution Non-Commercial 4.0": "CC-BY-NC",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": "CC-BY-NC",
        "Licensed under a Creative Commons Attribution license, but not for commercial use.": "CC-BY-NC",
        "Licensed under CC BY 4.0.\nCommercial use is not permitted.": "CC-BY-NC",
        "Lizenziert unter Creative Commons Attribution, nicht kommerziell.": "CC-BY-NC",
        "Released under Creative Commons Attribution, No Derivatives.": "CC-BY-ND",
        "Copyright 2020 Kim. All rights reserved.\n\nLicensed under the Apache License, Version 2.0.": "Apache",
        "Not licensed under the MIT License": "unknown",
        "Released under the MIT License.\nThe fonts are licensed under the Quokka Font License.": "unknown",
    }
    assert {row.text: row.license for row in scan_texts(spark, cases)} == cases


def test_classifies_unseen_phrasings(spark):
    cases = {
        "Our code is made available under the terms of the MIT license, so enjoy.": "MIT",
        "# This library is free software; you can redistribute it under the\n"
        "# GNU Lesser General Public\n# License 2.1": "LGPL",
        "The server is covered by the GNU Affero General Public License.": "AGPL",
        "Photo by a visitor, shared under CC BY-SA 3.0": "CC-BY-SA",
        "Content licensed CC BY 4.0 unless noted.": "CC-BY",
        "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
        "Copyright 2015 The Authors. All rights reserved. Use is governed by a BSD-style license.": "BSD",
        "This font is licensed under the Quokka Font License, Version 1.1.": "unknown",
        "He renewed his driver's license before he drove to MIT.": "none",
        "The Apache server logs are in the public folder.": "none",
    }
    assert {row.text: row.license for row in scan_texts(spark, cases)} == cases


def test_scans_all_paragraphs_of_long_text_and_selects_most_restrictive_family(spark):
    long_text = (
        "Released under the MIT License.\n"
        + "It rained all day.\n" * 100_000
        + "Licensed under the GNU GPL."
    )
    *empty_rows, row = scan_texts(spark, [None, "", "\n\n", long_text])
    assert [(row.notices, row.license) for row in empty_rows] == [([], "none")] * 3
    assert ([notice[:2] for notice in row.notices], row.license) == (
        [(0, "MIT"), (100_001, "GPL")],
        "GPL",
    )


def test_prediction_without_template_match_is_unknown(spark):
    text = "Frobnicate this gizmo however thou pleasest."
    classifier = fit_classifier(
        make_df(
            spark, "text string, family string", [(text, "MIT")] * 40 + [(None, None)]
        )
    )
    assert (
        classifier.probabilities(pa.array([text]))[0, classifier.classes.index("MIT")]
        > 0.9
    )
    assert scan_texts(spark, [text], classifier=classifier)[0].license == "unknown"


def test_accuracy_and_calibration_on_held_out_paragraphs():
    classifier = starter_classifier()
    paragraphs, labels = zip(*generate_labelled_paragraphs(40, seed=7))
    probabilities = classifier.probabilities(pa.array(paragraphs))
    accuracy = np.mean(
        np.array(classifier.classes)[probabilities.argmax(axis=1)] == labels
    )
    assert accuracy > 0.95 and abs(accuracy - probabilities.max(axis=1).mean()) < 0.03
