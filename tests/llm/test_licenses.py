"""Tests for license detection from notices and parent directories. Files and owners are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import count_rows_by, make_df, generate_random_words
from windrow.llm.license_templates import HEADERS, PROPRIETARY, standard_templates
from windrow.llm.licenses import UNRECOGNISED, scan_licenses

CODE = "\n".join(generate_random_words(20_000, seed=0))
COPYRIGHT_LINE = "Copyright (c) 2024 Example Works"


def header(license_id: str) -> str:
    lines = [
        COPYRIGHT_LINE,
        "All rights reserved.",
        *textwrap.wrap(HEADERS[license_id], 76),
    ]
    return "\r\n".join(f" * {line}" for line in lines)


FILES = [
    (
        "a/LICENSE",
        f"{COPYRIGHT_LINE}\n\n{HEADERS['MIT']}",
        "MIT",
        "license_file",
        "a/LICENSE",
    ),
    ("a/main.py", CODE, "MIT", "inherited", "a/LICENSE"),
    ("a/main.py", CODE, "MIT", "inherited", "a/LICENSE"),
    ("./a//b/c/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/license.py", "def check(): pass", "MIT", "inherited", "a/LICENSE"),
    (
        "a/story.txt",
        "She lost her driving licence in May.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    (
        "a/end.txt",
        f"{CODE}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "a/end.txt",
    ),
    ("a/tag.c", "// SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "notice", "a/tag.c"),
    (
        "a/lib/COPYING.md",
        HEADERS["GPL-3.0"],
        "GPL-3.0",
        "license_file",
        "a/lib/COPYING.md",
    ),
    ("a/lib/x/y.c", "", "GPL-3.0", "inherited", "a/lib/COPYING.md"),
    ("a/library/y.c", "", "MIT", "inherited", "a/LICENSE"),
    (
        "a/own/Licence.txt",
        "Ask us first.",
        UNRECOGNISED,
        "license_file",
        "a/own/Licence.txt",
    ),
    ("a/own/z.c", "", UNRECOGNISED, "inherited", "a/own/Licence.txt"),
    ("dual/LICENSE-MIT", HEADERS["MIT"], "MIT", "license_file", "dual/LICENSE-MIT"),
    ("dual/LICENSE-ISC", HEADERS["ISC"], "ISC", "license_file", "dual/LICENSE-ISC"),
    ("dual/lib.rs", "", "ISC", "inherited", "dual/LICENSE-ISC"),
    ("ab/alone.txt", CODE, None, "none", None),
    (
        "top.txt",
        f"{COPYRIGHT_LINE}. All rights reserved.",
        PROPRIETARY,
        "notice",
        "top.txt",
    ),
    (None, "Released under the MIT License.", "MIT", "notice", None),
    (None, None, None, "none", None),
]


def run_license_scan(spark, files, **options):
    files_df = make_df(spark, [(None, path, text) for path, text, *_ in files], "files")
    return scan_licenses(files_df, standard_templates(spark), **options)


@pytest.mark.parametrize("large", [False, True])
def test_resolves_licenses_across_directory_tree(spark, spark_as_if_large, large):
    scanned_df = run_license_scan(spark_as_if_large if large else spark, FILES)
    expected = Counter((path, *license_info) for path, _, *license_info in FILES)
    assert (
        count_rows_by(scanned_df, "path", "license", "origin", "license_path")
        == expected
    )


def test_detects_every_header_in_wrapped_comment(spark):
    scanned_df = run_license_scan(
        spark, [(license_id, f"{header(license_id)}\nint x;") for license_id in HEADERS]
    )
    assert count_rows_by(scanned_df, "path", "license") == Counter(
        zip(HEADERS, HEADERS)
    )


def test_root_license_applies_to_all_non_null_paths(spark):
    scanned_df = run_license_scan(
        spark, [("LICENSE", HEADERS["ISC"]), ("x", ""), ("/y/z", ""), (None, "")]
    )
    assert count_rows_by(scanned_df, "license") == {("ISC",): 3, (None,): 1}


def test_cosine_similarity_matches_brute_force(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(
            r"[a-z]+|\d+(?:\.\d+)*", re.sub(r"(?<=\d)\.0\b", "", text.lower())
        )
        return Counter(words) + Counter(pairwise(words))

    templates = standard_templates(spark).collect()
    doc_freq = Counter(
        term for template in templates for term in count_terms(template.text)
    )

    def compute_normalized_tfidf(text: str) -> Counter:
        vector = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(templates)) / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {term: x / math.hypot(*vector.values()) for term, x in vector.items()}
        )

    texts = [
        header("Apache-2.0"),
        "under the GNU licence, version 3.0",
        HEADERS["MIT"][:200],
    ]
    scanned_df = run_license_scan(
        spark, [(f"{i}/LICENSE", text) for i, text in enumerate(texts)], min_cosine=0
    )
    template_vectors = [
        compute_normalized_tfidf(template.text) for template in templates
    ]
    for row, text in zip(scanned_df.orderBy("path").collect(), texts, strict=True):
        query_vector = compute_normalized_tfidf(text)
        max_cosine = max(
            sum(x * vector[term] for term, x in query_vector.items())
            for vector in template_vectors
        )
        assert row.cosine == pytest.approx(max_cosine, abs=1e-6)


def test_handles_empty_inputs(spark):
    assert run_license_scan(spark, []).count() == 0
    files_df = make_df(spark, [(1, "x", HEADERS["MIT"])], "files")
    assert (
        scan_licenses(files_df, standard_templates(spark).limit(0)).first().origin
        == "none"
    )
