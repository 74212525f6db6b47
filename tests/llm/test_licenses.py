"""Test the license classifier on notices not seen in training. All texts are synthetic."""

import random

import pytest

from kerbwatch.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from tests.llm.support import collect_column, documents, collect_sorted, random_text

UNSEEN_LICENSE_NOTICES = {
    "Copyright 2031 Example Ltd. This project is released under the MIT license.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "The tool is distributed under the terms of the GNU General Public License, version 3": "GPL",
    "Our library is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "THE SERVER IS RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "All files are licensed under the Mozilla Public License 2.0": "MPL",
    "Photos licensed under CC BY 4.0, see the credits.": "CC-BY",
    "Text is available under the Creative Commons Attribution-Share Alike License.": "CC-BY-SA",
    "The data set is licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "© 2031 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
    "He was released under supervision, and his fishing license was returned.": UNKNOWN,
    "The general public may use the commons.": UNKNOWN,
    "Licensed under the Riverside Community License.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    return train_license_model(
        documents(spark, [random_text(rng, 40) for _ in range(200)])
    )


def test_classifies_license_families_and_labels_other_text_unknown(spark, model):
    actual = collect_column(
        scan_licenses(documents(spark, list(UNSEEN_LICENSE_NOTICES)), model), "license"
    )

    assert (
        dict(zip(UNSEEN_LICENSE_NOTICES, actual, strict=True)) == UNSEEN_LICENSE_NOTICES
    )


def test_reports_all_notices_in_long_text_with_offsets(spark, model):
    rng = random.Random(6)
    notices = ["Released under the MIT License.", "All rights reserved."]
    text = "\n".join(["🙂 ünï", notices[0], random_text(rng, 30_000), "", notices[1]])

    _, row = collect_sorted(
        scan_licenses(documents(spark, ["first\ntext", text]), model)
    )

    assert [text[notice.start : notice.end] for notice in row.notices] == notices
    assert row.licenses == ["MIT", "proprietary"]
    assert all(0.9 < notice.probability <= 1 for notice in row.notices)


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    scrambled_text = "Affero AGPL GNU Affero AGPLv3 Affero General"

    (row,) = scan_licenses(documents(spark, [scrambled_text]), model).collect()

    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ]
    assert (row.license, row.licenses) == (UNKNOWN, [])


def test_supports_wrapped_paragraphs_and_custom_templates(spark):
    template = "Shared with partners under the Kerbside Data Agreement only."
    docs = documents(
        spark, ["Title\n\n" + template.replace(" the ", "\nthe "), "Nothing here."]
    )

    model = train_license_model(docs, [("house", template)] * 3)

    assert collect_column(scan_licenses(docs, model, separator="\n\n"), "license") == [
        "house",
        UNKNOWN,
    ]
