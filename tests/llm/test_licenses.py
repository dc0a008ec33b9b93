import random
import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
)
from tripmill.llm.license_templates import GRANTS, TEMPLATES
from tripmill.llm.licenses import find_licenses


def collect_licenses(spark, texts):
    licenses_by_doc = [[] for _ in texts]
    for row in find_licenses(
        with_clashing_columns(create_docs_from_texts(spark, texts))
    ).collect():
        licenses_by_doc[row.doc_id].append(row.license)
    return [sorted(licenses) for licenses in licenses_by_doc]


def dice_coefficient(left, right):
    left_bigrams, right_bigrams = (
        set(pairwise(text.split())) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def brute_force_best_window(text, templates):
    """Return (negated best Dice score, name) for the license sharing the most bigrams with a window of a single-notice text."""
    words, matches = text.split(), []
    for name, template in templates:
        length = len(template.split())
        for start in range(max(len(words) - length, 0) + 1):
            window = words[start : start + length]
            if (score := dice_coefficient(" ".join(window), template)) >= 0.8:
                matches.append(
                    (
                        -len(set(pairwise(window)) & set(pairwise(template.split()))),
                        -score,
                        name,
                    )
                )
    return min(
        (match[1:] for match in matches if match[2] == min(matches)[2]),
        default=(0, None),
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 30)}\n\n{template}\n\n{generate_text(2, 30)}"
        for _, template in TEMPLATES
    ]
    assert collect_licenses(spark, texts) == [[name] for name, _ in TEMPLATES]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [(f"L{size}", generate_text(0, size)) for size in (4, 9, 12, 30, 40)]
    texts = []
    for _, template in templates * 60:
        words = [word for word in template.split() if rng.random() > 0.06]
        texts.append(
            " ".join(
                [
                    *words[rng.randint(0, 3) :],
                    *generate_text(rng.random(), rng.randint(0, 6)).split(),
                ]
            )
        )
    best_matches = [
        min((-dice_coefficient(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = {
        doc_id: (name, pytest.approx(-neg_score))
        for doc_id, (neg_score, name) in enumerate(best_matches)
        if -neg_score >= 0.8
    }
    assert 50 < len(expected) < 250
    for doc_id, (neg_score, name) in enumerate(
        brute_force_best_window(text, templates) for text in texts
    ):
        if name:
            expected.setdefault(doc_id, (name, pytest.approx(-neg_score)))
    assert (
        collect_by_id(
            find_licenses(create_docs_from_texts(spark, texts), templates),
            "license",
            "dice",
        )
        == expected
    )


def test_finds_embedded_licenses_regardless_of_formatting(spark):
    license_header = textwrap.indent(
        f"Copyright 2020 Nobody\n\n{GRANTS['MIT']}\n\nmore", "# ", lambda _: True
    )
    texts = [
        f"{license_header}\n\nimport os",
        re.sub(r" (?=\d\. )", "\n\n", GRANTS["BSD-3-Clause"]),
        f"{generate_text(1, 100_000)}. RELEASED under the MIT licence! {generate_text(2, 20)}",
        "intro\nLicensed under CC BY-NC 4.0.\n(c) Nobody. All rights reserved.",
        "We talked about the license, and about rights.",
        "Released under the Imaginary License.",
    ]
    both_licenses = ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    expected = [["MIT"], ["BSD-3-Clause"], ["MIT"], both_licenses, [], []]
    assert collect_licenses(spark, [*texts, *EDGE_CASE_TEXTS]) == expected + [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_finds_every_template_mid_sentence(spark):
    texts = [
        f"{generate_text(1, 60)} {' '.join(template.split()).rstrip('.')} {generate_text(2, 60)}"
        for _, template in TEMPLATES
    ]
    assert collect_licenses(spark, texts) == [[name] for name, _ in TEMPLATES]


def test_finds_short_notices_adjacent_to_text_or_other_notices(spark):
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    # Synthetic license notices.
    notices = {
        "This project is licensed under the MIT License": ["MIT"],
        "This software is released under the MIT License": ["MIT"],
        "Copyright 2020 Acme, all rights reserved": [all_rights_reserved],
        "Licensed under the Apache License, Version 2.0, all rights reserved": [
            "Apache-2.0",
            all_rights_reserved,
        ],
        "Licensed under the MIT License.\nThe manual of this project is licensed under the ISC License": [
            "ISC",
            "MIT",
        ],
        "This project is licensed under the Imaginary License": [],
    }
    assert collect_licenses(spark, list(notices)) == list(notices.values())
    licenses_df = find_licenses(
        create_docs_from_texts(
            spark, ["one\n\ntwo\n\nThis project is licensed under the MIT License"]
        )
    )
    assert collect_by_id(licenses_df, "license", "dice", "paragraph") == {
        0: ("MIT", 1.0, 2)
    }


def test_distinguishes_notices_differing_by_one_word_or_version(spark):
    notices = {
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "SPDX-License-Identifier: CC-BY-SA-3.0": "CC-BY-SA-3.0",
        "This file is licensed under the Eclipse Public License, version 2.0.": "EPL-2.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "This work is licensed under the GNU Free Documentation License, version 1.3 or later": "GFDL-1.3",
    }
    assert collect_licenses(spark, list(notices)) == [
        [name] for name in notices.values()
    ]


def test_breaks_ties_alphabetically_and_deduplicates_rows(spark):
    docs_df = create_docs_from_rows(
        spark, [(1, "free to use"), (1, "free to use"), (None, "free to use")]
    )
    licenses_df = find_licenses(
        docs_df, [("B", "Free to use."), ("A", "free to use"), ("C", "free")]
    )
    assert collect_by_id(licenses_df, "license", "dice") == {1: ("A", 1.0)}


def test_empty_input_returns_no_rows(spark):
    assert collect_licenses(spark, []) == []
