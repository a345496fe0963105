"""Tests for license detection. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import generate_random_text, collect_records
from tests.support import create_df, values
from tripmart.llm.license_templates import RIGHTS_RESERVED, get_standard_templates
from tripmart.llm.licenses import UNRECOGNISED, scan_licenses

LONGEST_TEMPLATES = dict(
    sorted(get_standard_templates(), key=lambda template: len(template[1]))
)


def create_files_df(spark, texts_by_path: dict):
    return create_df(
        spark,
        "doc_id path text",
        [(n, *file) for n, file in enumerate(texts_by_path.items())],
    )


def test_detects_every_license_in_line_wrapped_header(spark):
    def build_source_file(license_text: str) -> str:
        lines = [
            "Copyright 2020 Someone",
            "All rights reserved.",
            "",
            *textwrap.wrap(license_text, 76),
        ]
        return "".join(f"// {line}\n" for line in lines) + generate_random_text(
            random.Random(0), 500
        )

    result_df = scan_licenses(
        create_files_df(
            spark,
            {name: build_source_file(text) for name, text in LONGEST_TEMPLATES.items()},
        )
    )
    assert values(result_df, "path", "license") == sorted(
        (name, name) for name in LONGEST_TEMPLATES
    )


def test_files_inherit_from_nearest_license_file(spark):
    texts_by_path = {
        "p/LICENSE": f"Copyright 2020 Someone\n\n{LONGEST_TEMPLATES['MIT']}",
        "p/a/b/c.py": "import os",
        "p/license.py": "def check(): pass",
        "p/own.py": "code\n# SPDX-License-Identifier: Apache-2.0\ncode",
        "p/vendor/COPYING.txt": "GNU GENERAL PUBLIC LICENSE\nVersion 2\n\nPreamble",
        "p/vendor/LICENSE": "Ask us first.",
        "./p//vendor/x/y.c": "int y;",
        "p/vendored/z.c": "int z;",
        "p/secret/Licence.md": "Ask us first.",
        "p/secret/s.c": "int s;",
        "q/r.c": "The word license alone is no notice.",
    }
    columns = "path", "license", "origin", "license_path"
    actual = {
        row[0]: row[1:]
        for row in values(
            scan_licenses(create_files_df(spark, texts_by_path)), *columns
        )
    }
    inherited_from_root = ("MIT", "inherited", "p/LICENSE")
    assert (
        actual["p/a/b/c.py"]
        == actual["p/license.py"]
        == actual["p/vendored/z.c"]
        == inherited_from_root
    )
    assert actual["p/LICENSE"] == ("MIT", "license_file", "p/LICENSE")
    assert actual["p/own.py"] == ("Apache-2.0", "notice", "p/own.py")
    assert actual["./p//vendor/x/y.c"] == (
        "GPL-2.0",
        "inherited",
        "p/vendor/COPYING.txt",
    )
    assert actual["p/secret/s.c"] == (UNRECOGNISED, "inherited", "p/secret/Licence.md")
    assert actual["q/r.c"] == (None, None, None)


def test_detects_notice_inline_with_other_text(spark):
    filler = generate_random_text(random.Random(2), 40)
    cases = {
        "LICENSE": (LONGEST_TEMPLATES["ISC"], "ISC"),
        "holder": (
            "Copyright (c) 2020 Acme Corp. All rights reserved.",
            RIGHTS_RESERVED,
        ),
        "dash": (
            "Copyright (c) 2020 Acme Bus Lines - All rights reserved",
            RIGHTS_RESERVED,
        ),
        "last": (f"{filler}. Released under the MIT License.", "MIT"),
        "middle": (
            f"{filler}! Licensed under the Apache License 2.0. {filler}.",
            "Apache-2.0",
        ),
        "wrapped": (f"# {filler}. Released under\n# the MIT License. {filler}.", "MIT"),
        "unstopped": (f"{filler}. Released under the MIT License\n{filler}", "MIT"),
        "none": (f"{filler}. Ask about the license. {filler}.", "ISC"),
    }
    result_df = scan_licenses(
        create_files_df(spark, {path: text for path, (text, _) in cases.items()})
    )
    expected = sorted((path, name) for path, (_, name) in cases.items())
    assert values(result_df, "path", "license") == expected


def test_similarity_matches_corpus_wide_tf_idf_cosine(spark):
    rng = random.Random(1)
    texts = {str(n): generate_random_text(rng, 8, 12) for n in range(80)}
    templates = [(name, generate_random_text(rng, 8, 10)) for name in "abc"]
    doc_freq = Counter(word for text in texts.values() for word in set(text.split()))

    def compute_tf_idf(text: str) -> dict[str, float]:
        weights = {
            word: (1 + math.log(count)) * (1 + math.log(81 / (1 + doc_freq[word])))
            for word, count in Counter(text.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    for row in collect_records(
        scan_licenses(create_files_df(spark, texts), templates, threshold=0.6)
    ):
        doc_vector = compute_tf_idf(texts[row["path"]])
        cosine, name = max(
            (
                sum(
                    doc_vector.get(word, 0) * weight
                    for word, weight in compute_tf_idf(license_text).items()
                ),
                name,
            )
            for name, license_text in templates
        )
        expected = (
            (name, pytest.approx(cosine, abs=1e-5)) if cosine >= 0.6 else (None, None)
        )
        assert (row["license"], row["similarity"]) == expected


def test_handles_edge_case_rows_and_ties(spark):
    trailing_notice_text = "filler words\n" * 100_000 + "All rights reserved."
    rows = [
        (1, "LICENSE-B", LONGEST_TEMPLATES["MIT"]),
        (2, "LICENSE-A", LONGEST_TEMPLATES["ISC"]),
    ]
    rows += [
        (3, "a", None),
        (3, "a", None),
        (None, "b/c", ""),
        (4, None, "text"),
        (5, "d", trailing_notice_text),
    ]
    files_df = corpora.with_conflicting_columns(
        create_df(spark, "doc_id path text", rows), "license", "own"
    )
    expected = [
        (None, "ISC"),
        (1, "MIT"),
        (2, "ISC"),
        (3, "ISC"),
        (3, "ISC"),
        (4, None),
    ]
    assert values(scan_licenses(files_df), "doc_id", "license") == [
        *expected,
        (5, RIGHTS_RESERVED),
    ]
    assert scan_licenses(files_df.limit(0)).collect() == []
