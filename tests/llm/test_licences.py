from __future__ import annotations

import pytest

from tests.llm.support import (
    assert_no_python_or_cartesian,
    collect_by_id,
    make_corpus,
    read_exported_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir
from tillhouse.llm.licences import LicenceModel, find_notices, scan_licences
from tillhouse.llm.queries import document_licences

# Synthetic paragraphs whose wording does not appear in the training data.
UNSEEN_NOTICES = {
    "This repository is offered to you under the MIT License; see the file for details.": "MIT",
    "Our code is published under the Apache License, Version 2.0.": "Apache",
    "Everything here is licensed under the BSD 3-Clause License.": "BSD",
    "The plug-in is distributed under the Mozilla Public License.": "MPL",
    "The tool is licensed under the GNU General Public License, version 3 or later.": "GPL",
    "These bindings are released under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photos are licensed under CC BY 4.0, so please credit us.": "CC-BY",
    "Articles are available under CC BY-SA 3.0.": "CC-BY-SA",
    "All figures are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 1998 Elmport Press. All Rights Reserved.": "proprietary",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy of\n"
    '# this software and associated documentation files (the "Software"), to deal in the\n'
    "# Software without restriction, including without limitation the rights to use": "MIT",
    "This work is licensed under the Eclipse Public License.": "unknown",
    "Released under the Zebra Community License, version 1.": "unknown",
    "Licensed under the Artistic License 2.0.": "unknown",
    "Ich gehe mit dir, und du gehst mit mir.": "none",
    "The Apache helicopter landed at 2.0 metres per second.": "none",
    "A table was reserved for the general and the public relations team.": "none",
    "The album was released in 2019.": "none",
    "Call 4 0 2 3 for the project office.": "none",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    """Fit the model on an empty corpus, which is the hardest case."""
    return LicenceModel.fit(make_corpus(spark, []))


def test_query_matches_known_licence_notices_in_corpus(spark):
    family_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "proprietary",
    }
    result = document_licences(spark, get_data_dir("sf0.01"))
    actual = collect_by_id(result, "licences")
    assert_no_python_or_cartesian(result)
    for doc_id, text in read_exported_texts(spark, "sf0.01").items():
        families = [
            family for notice, family in family_by_notice.items() if notice in text
        ]
        if families or not any(keyword in text for keyword in ("icense", "rights")):
            assert actual[doc_id] == (families,)


def test_classifies_unseen_wording(spark, model):
    actual = collect_by_id(
        scan_licences(make_corpus(spark, dict(enumerate(UNSEEN_NOTICES))), model),
        "licence",
    )
    assert {
        text: actual[n][0] for n, text in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_predicted_family_requires_template_match(spark, model):
    docs = make_corpus(
        spark, {1: "Intro.\nRedistribution and use in source and binary forms is fine."}
    )
    assert collect_by_id(
        find_notices(docs, model), "paragraph", "predicted", "licence"
    ) == {1: (1, "BSD", "unknown")}
    assert collect_by_id(find_notices(docs, model, min_match=0.3), "licence") == {
        1: ("BSD",)
    }


def test_handles_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), *[(3, f"{notice}\n{notice}")] * 2, (None, notice)]
    rows.append(
        (4, f"{random_text(1, 150_000)}\n\nLicensed under the Zebra License.\n{notice}")
    )
    docs = with_clashing_columns(make_corpus(spark, rows))
    result = scan_licences(docs, LicenceModel.fit(docs))
    assert collect_by_id(result, "licence", "licences", "n_notices") == {
        1: ("none", [], 0),
        2: ("none", [], 0),
        3: ("MIT", ["MIT"], 2),
        4: ("MIT", ["MIT", "unknown"], 2),
    }
    assert scan_licences(make_corpus(spark, []), model).isEmpty()
