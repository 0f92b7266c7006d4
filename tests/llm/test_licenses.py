import math
import random
from pathlib import Path

import pytest

from kerbline.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from kerbline.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

EXPECTED_LABELS = {
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "Licensed to you under the GNU General Public License (GPL), version 2": ["gpl-2"],
    "# SPDX-License-Identifier: MIT\n# All rights reserved": [
        "all-rights-reserved",
        "mit",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "// SPDX-License-Identifier: AGPL-3.0 SPDX-License-Identifier: MPL-2.0": [
        "agpl",
        "mpl-2",
    ],
    "Licensed under CC BY 4.0.": ["cc-by"],
    "A gnu met the general public. No license, version 3, was needed.": [],
    "licensed under the GNU General Public License, in some version": [],
    "Permission is hereby granted, free of charge, to any person to park here": [],
    "reserved rights all": [],
}
# License files installed by Debian and their expected labels.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
LICENSE_FILE_LABELS = {
    "Apache-2.0": "apache-2",
    "CC0-1.0": "cc0",
    "MPL-2.0": "mpl-2",
    **{
        name: name.lower()
        for name in "GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 MPL-1.1".split()
    },
    **{name: name.lower() for name in "LGPL-2 LGPL-2.1 LGPL-3".split()},
}


def test_detects_every_template_embedded_in_text(spark):
    templates = BASE_TEMPLATES + NOTICE_TEMPLATES
    docs_df = make_documents_df(
        spark,
        [f"{random_text(0, 40)} {t.text} {random_text(1, 40)}" for t in templates],
    )
    for template_id, matches in enumerate(
        collect_by_id(scan_licenses(docs_df), "matches")
    ):
        assert (template_id, 1.0) in [
            (match.template, match.score) for match in matches
        ]


def test_requires_key_phrases_and_allows_other_words_to_vary(spark):
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, list(EXPECTED_LABELS))),
        "labels",
        "score",
    )
    assert [labels for labels, _ in actual] == list(EXPECTED_LABELS.values())
    assert all(0.5 <= score <= 1 if labels else score == 0 for labels, score in actual)


def test_missing_words_lower_score_and_overlapping_matches_are_reported(spark):
    templates = [
        LicenseTemplate("own", "one two {three four}"),
        LicenseTemplate("echo", "ho ho"),
    ]
    docs_df = make_documents_df(
        spark, ["one two three four", "two three four", "three four", "ho ho ho ho"]
    )
    scanned_df = scan_licenses(docs_df, templates, min_score=0.6)
    assert collect_by_id(scanned_df, "score") == [1, 0.75, 0, 1]
    assert [match.start for match in collect_by_id(scanned_df, "matches")[3]] == [
        0,
        1,
        2,
    ]


@pytest.mark.skipif(
    not (SYSTEM_LICENSE_DIR / "MPL-2.0").exists(), reason="no licence texts installed"
)
def test_labels_full_license_text_and_ignores_cross_references(spark):
    texts = [
        (SYSTEM_LICENSE_DIR / name).read_text() + " CC BY-SA"
        for name in LICENSE_FILE_LABELS
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)), "labels")
    assert actual == [
        sorted([label, "cc-by-sa"]) for label in LICENSE_FILE_LABELS.values()
    ]


def test_template_index_matches_brute_force():
    rng = random.Random(0)
    parts = [
        [rng.choices("abcde", k=size) for size in (n % 3, 1 + n % 4)] for n in range(12)
    ]
    templates = [
        LicenseTemplate("", f"{' '.join(prefix)} {{{' '.join(key_phrase)}}}")
        for prefix, key_phrase in parts
    ]
    idf = {
        w: math.log1p(
            12 / sum(w in prefix + key_phrase for prefix, key_phrase in parts)
        )
        for w in "abcde"
    }
    words = rng.choices("abcdexyz", k=5000)
    expected = {}
    for template_id, (prefix, key_phrase) in enumerate(parts):
        for start in range(len(words)):
            if words[start : start + len(key_phrase)] == key_phrase:
                positions = enumerate(prefix + key_phrase, start - len(prefix))
                matched = [
                    word
                    for i, word in positions
                    if word in words[max(i - 3, 0) : i + 4]
                ]
                expected[template_id, start] = sum(map(idf.get, matched)) / sum(
                    map(idf.get, prefix + key_phrase)
                )
    matches = TemplateIndex(templates, 0).matches([word.encode() for word in words])
    actual = {(template_id, start): score for template_id, _, start, score in matches}
    assert actual.keys() == expected.keys()
    assert all(
        expected[match_key] - 1e-9 <= score <= 1 for match_key, score in actual.items()
    )


def test_handles_null_empty_duplicate_and_long_input(spark):
    long_text = f"{random_text(0, 200_000)} cc by nc"
    docs_df = make_documents_df(
        spark, ["CC-BY-NC", None, "", long_text, long_text], [None, 1, 2, 3, 3]
    )
    assert collect_by_id(
        scan_licenses(with_conflicting_columns(docs_df)), "n_words", "labels", "start"
    ) == [
        (n_words, ["cc-by-nc"] * bool(n_words), "extra")
        for n_words in (3, 0, 0, 200_003, 200_003)
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []
