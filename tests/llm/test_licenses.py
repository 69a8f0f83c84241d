"""The notices in these tests are synthetic, except for standard text quoted from public licenses."""

import numpy as np
import pytest

from tallyloom.llm.license_notices import LicenseFamily, generate_examples
from tallyloom.llm.license_templates import tokenize_template
from tallyloom.llm.licenses import LicenseModel, fit_license_model
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

# None of these notices appears verbatim in the training examples.
REWORDED_NOTICES = {
    "Our widget is licensed under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2031 Acme. All rights reserved. Licensed under the Apache Licence, Version 2.0.": "Apache",
    "// spdx-license-identifier: BSD-3-Clause\nint main() {}": "BSD",
    "The viewer is released under the Mozilla Public License 2.0.": "MPL",
    "Foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License"
    " as published by\nthe Free Software Foundation, either version 3 of the License.": "GPL",
    "The library is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "Server code released under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Nobody, licensed under CC BY 2.0.": "CC-BY",
    "Maps licensed under CC-BY-SA 2.5.": "CC-BY-SA",
    "These slides are LICENSED UNDER CC BY-NC 4.0!": "CC-BY-NC",
    "The report is released under CC BY-ND 4.0.": "CC-BY-ND",
    "I declare that this work is dedicated to the public domain.": "public-domain",
    "© 2031 Acme Ltd. All Rights Reserved.": "proprietary",
    "# SPDX-License-Identifier: ISC": "ISC",
    "/* SPDX-License-Identifier: EPL-2.0 */": "EPL",
    "// SPDX-License-Identifier: MIT OR GPL-3.0": "GPL,MIT",
    "Acme Tools is dual-licensed under either the Apache License 2.0 or the MIT license.": "Apache,MIT",
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file.)": "Boost",
    '{"name": "widget", "license": "Apache-2.0"}': "Apache",
    "The parser is made available under the 3-clause BSD license.": "BSD",
    "Articles are published under a Creative Commons Attribution-Share Alike 3.0 licence.": "CC-BY-SA",
    "Copyright (c) The Regents of Nowhere.\nAll rights reserved.\n\nRedistribution and use in source and binary forms,"
    " with or without\nmodification, are permitted provided that the following conditions\nare met:": "BSD",
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nIf your program is a subroutine library, you may consider"
    " it more useful to permit linking. If this is what you want to do, use the GNU Lesser General\nPublic License"
    " instead of this License.": "GPL",
    "Licensed under the Zorblax Community License.": "",
    "SPDX-License-Identifier: OSL-3.0": "",
    "The firmware is not licensed under the MIT License.": "",
    "Acme was never released under the GPL.": "",
    "The Apache License is longer than the BSD license.": "",
    "My driving license expired while I was at MIT.": "",
    "The Apache helicopter was shown to the general public.": "",
    "Rights of way are reserved for walkers.": "",
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    fitted_model = fit_license_model(spark)
    path = str(tmp_path_factory.mktemp("licences") / "model.json")
    fitted_model.save(spark, path)
    assert LicenseModel.load(spark, path) == fitted_model
    return fitted_model


@pytest.fixture(scope="module")
def scanned(spark, model):
    texts = [
        *(
            f"{generate_text(seed, 40)}.\n{notice}"
            for seed, notice in enumerate(REWORDED_NOTICES)
        ),
        f"{generate_text(0, 150_000)}. Released under the MIT License. {generate_text(1, 500)}",
        "Released under the MIT License.\nWords.\n\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, "All rights reserved."),
        (-1, "License: MIT"),
        (-1, "License: MIT"),
        (-1, "no"),
    ]
    result_df = model.scan(
        with_conflicting_columns(
            table(spark, rows, DOCS_SCHEMA),
            "judged",
            "license",
            "confirmed",
            "findings",
        )
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and "Exchange" not in get_physical_plan(
        result_df
    )
    return lambda doc_id: [row for row in result_rows if row.doc_id == doc_id]


def test_classifies_reworded_notices_and_ignores_negations_and_near_misses(scanned):
    assert not REWORDED_NOTICES.keys() & {
        example.text for example in generate_examples()
    }
    assert {
        notice: ",".join(scanned(doc_id)[0].licenses)
        for doc_id, notice in enumerate(REWORDED_NOTICES)
    } == REWORDED_NOTICES


def test_detects_notice_in_long_paragraph(scanned):
    assert scanned(len(REWORDED_NOTICES))[0].licenses == ["MIT"]


def test_reports_findings_per_paragraph_and_uses_first_as_primary_license(scanned):
    (row,) = scanned(len(REWORDED_NOTICES) + 1)
    assert (row.license, row.licenses) == ("MIT", ["CC-BY-NC", "MIT"])
    assert [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.findings
    ] == [
        (0, "MIT", 1),
        (2, "CC-BY-NC", 1),
        (3, "MIT", 1),
    ]
    assert all(0.8 < finding.probability <= 1 for finding in row.findings)


def test_handles_edge_case_and_duplicate_rows(scanned):
    for i in range(len(EDGE_CASE_TEXTS)):
        (row,) = scanned(len(REWORDED_NOTICES) + 2 + i)
        assert (row.license, row.licenses, row.findings) == (
            "unknown",
            [],
            [],
        ) and row.unknown_probability > 0.9
    assert [row.license for row in scanned(None)] == ["proprietary"]
    assert sorted(row.license for row in scanned(-1)) == ["MIT", "MIT", "unknown"]


def test_probabilities_and_similarities_match_python_reference(spark, model):
    template_words = model.families["MIT"].wordings[0].split()
    texts = [
        " ".join([*template_words[:14], generate_text(0, gap), *template_words[14:]])
        for gap in (0, 1, 100)
    ] + [" ".join(template_words[::-1])]
    for text, row in zip(
        texts,
        sorted(model.scan(make_docs_df(spark, texts), min_probability=0).collect()),
    ):
        words = tokenize_template(text)
        ngrams, shingles = {
            *words,
            *map(" ".join, plain.ngrams(words, 2)),
        }, plain.ngrams(words, 3)
        logits = np.sum(
            [
                model.intercepts,
                *(model.weights[ngram] for ngram in ngrams & model.weights.keys()),
            ],
            axis=0,
        )
        assert [finding.probability for finding in row.findings] == pytest.approx(
            1 / (1 + np.exp(-logits))
        )
        for finding in row.findings:
            template_shingles = [
                set(plain.ngrams(tokenize_template(wording), 3))
                for wording in model.families[finding.family].wordings
            ]
            windows = (
                (template, shingles[start : start + 2 * len(template)])
                for template in template_shingles
                for start in range(len(shingles))
            )
            assert finding.similarity == max(
                (
                    len(template.intersection(window)) / len(template)
                    for template, window in windows
                ),
                default=0,
            )
        assert row.licenses == ["MIT"] * (row.doc_id < 2)


def test_custom_family_predictions_require_template_confirmation(spark):
    # Two fictional licenses.
    templates = {
        "tea": "buy the author green tea whenever you meet",
        "cake": "bake one lemon cake per copy",
    }
    labeled_df = table(
        spark,
        [("bake one lemon", ["cake"]), (None, [])],
        "text string, families array<string>",
    )
    custom_model = fit_license_model(
        spark,
        {name: LicenseFamily(wordings=(text,)) for name, text in templates.items()},
        labeled_df,
    )
    result_df = custom_model.scan(
        make_docs_df(
            spark, ["Buy the author green tea whenever you meet!", "bake one lemon"]
        )
    )
    actual = collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "license", "findings.family", "findings.confirmed"
        )
    )
    assert actual == [(0, "tea", ["tea"], [True]), (1, "unknown", ["cake"], [False])]
    assert custom_model.scan(make_docs_df(spark, [])).collect() == []
