import textwrap

import pytest

from tablewash.llm.licence_texts import LICENCE_PASSAGES
from tablewash.llm.licences import fit_licence_model, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    generate_text,
)

# Synthetic notices worded differently from every template, and hard negatives that only resemble notices.
HELD_OUT = {
    "Copyright 2031 Example Org. ALL RIGHTS RESERVED": "proprietary",
    "# This library is released under the MIT licence, see the file COPYING.": "MIT",
    "The code is licensed under the Apache License 2.0": "Apache",
    "Our software is distributed under the GNU General Public License v3.": "GPL",
    "This module is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "This article is licensed under CC BY 4.0.": "CC-BY",
    "The data set is released under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Released under the Wombat Community License.": "unknown",
    "They studied at MIT and lost the driving license there.": "unknown",
    "The general public has rights, and all of the seats are reserved.": "unknown",
    "An Apache helicopter flew under the bridge.": "unknown",
    "This work is the best of the project and it is made by hand.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    # One notice makes up a third of the corpus, and the model must not learn it as non-licence text.
    rows = [
        (n, generate_text(n, 25) if n % 3 else f"Released under the MIT License. {n}")
        for n in range(300)
    ]
    return fit_licence_model(documents(spark, [*rows, *EDGE_CASE_ROWS]))


def scan_texts(spark, model, texts) -> list:
    return sorted(
        scan_licences(documents(spark, list(enumerate(texts))), model).collect()
    )


def test_classifies_held_out_notices_and_ignores_hard_negatives(spark, model):
    assert (
        dict(zip(HELD_OUT, (row.licence for row in scan_texts(spark, model, HELD_OUT))))
        == HELD_OUT
    )


def test_detects_wrapped_passages_and_multiple_licences_in_long_text(spark, model):
    wrapped = textwrap.indent(textwrap.fill(LICENCE_PASSAGES["MIT"][0], 72), " * ")
    (row,) = scan_texts(
        spark,
        model,
        [f"{generate_text(1, 50_000)}\r\n\r\n{wrapped}\nAll rights reserved."],
    )
    assert row.families == ["MIT", "proprietary"]
    assert row.findings[0].paragraph == 2 and all(
        0.5 < finding.probability <= 1 for finding in row.findings
    )


def test_edge_case_rows_have_unknown_licence(spark, model):
    actual = scan_licences(documents(spark, EDGE_CASE_ROWS), model).drop("findings")
    assert collect_sorted(actual) == sort_rows(
        (doc_id, "unknown", []) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_model_fitted_on_empty_input_uses_templates(spark):
    template_model = fit_licence_model(documents(spark, []))
    assert scan_texts(spark, template_model, []) == []
    assert scan_texts(spark, template_model, ["License: ISC"])[0].licence == "ISC"
