"""Test license matching and inheritance on small synthetic repositories."""

import math
import random
import textwrap

import pytest

from deedbook.llm import license_templates as known
from deedbook.llm.license_matching import TemplateIndex
from deedbook.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import generate_prose, sort_rows

SCHEMA = (
    "doc_id long, repo string, path string, text string, license string, folder string"
)


def files(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)


def build_source_with_header(header: str, comment_prefix: str) -> str:
    return (
        textwrap.indent(textwrap.fill(header, 60), comment_prefix)
        + "\nimport os\n"
        + generate_prose(0, 300)
    )


def test_detects_headers_notices_and_license_files(spark):
    copyright_notice = "Copyright (c) 2020 Example Makers. All rights reserved.\n\n"
    bsd = copyright_notice + known.BSD_CONDITIONS
    cases = [
        ("a.py", build_source_with_header(known.APACHE_HEADER, "# "), "Apache-2.0"),
        (
            "a.c",
            build_source_with_header(copyright_notice + known.MIT_GRANT, " * "),
            "MIT",
        ),
        ("a.rs", "// SPDX-License-Identifier: LGPL-2.1\nfn main() {}", "LGPL-2.1"),
        (
            "a.txt",
            generate_prose(1, 40_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        ("a.txt", "This text is licensed under CC BY 4.0", "CC-BY-4.0"),
        (
            "a.txt",
            "Distributed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        ("a.txt", copyright_notice + generate_prose(2, 50), known.ALL_RIGHTS_RESERVED),
        ("LICENSE", bsd + "\n" + known.BSD_DISCLAIMER, "BSD-2-Clause"),
        (
            "COPYING.txt",
            bsd + known.BSD_THIRD_CLAUSE + "\n" + known.BSD_DISCLAIMER,
            "BSD-3-Clause",
        ),
        ("licence.md", "Ask us for permission first.", UNRECOGNISED),
        (
            "license.py",
            "They lost their fishing license under the bridge at MIT.",
            None,
        ),
        ("a.txt", "", None),
        ("a.txt", None, None),
    ]
    files_df = files(
        spark, [(n, f"repo{n}", path, text) for n, (path, text, _) in enumerate(cases)]
    )
    actual = scan_licenses(files_df).orderBy("doc_id").collect()
    assert [row["license"] for row in actual] == [expected for _, _, expected in cases]


def test_detects_every_template_as_license_file_and_single_line(spark):
    rows, expected = [], []
    for n, (name, template_text) in enumerate(known.standard_templates()):
        line = " ".join(template_text.split())
        rows += [
            (
                n,
                f"repo{n}",
                "LICENSE",
                f"Copyright 2024 Example Makers\n\n{template_text}",
            ),
            (
                n,
                f"repo{n}",
                "stated.txt",
                f"{generate_prose(n, 50)}\n{line}\n{generate_prose(n + 1, 50)}",
            ),
            (n, f"repo{n}", "heir.txt", generate_prose(n, 50)),
        ]
        expected += [(n, "LICENSE", name, 1.0), (n, "stated.txt", name, 1.0)]
        expected += [(n, "heir.txt", name, None)]
    actual_df = scan_licenses(files(spark, rows)).select(
        "doc_id", "path", "license", "cosine"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_custom_templates_do_not_require_english_keywords(spark):
    # The license text is synthetic.
    template = known.Template("Frei", "Dieses Werk dürfen alle frei nutzen.")
    files_df = files(
        spark, [(1, "r", "a.txt", f"{generate_prose(1, 50)}\n{template.text}")]
    )
    actual = scan_licenses(files_df, [template], min_cosine=1.0).first()
    assert (actual["license"], actual["cosine"]) == ("Frei", 1.0)


def test_upper_bound_does_not_prune_matches_at_threshold():
    index = TemplateIndex(known.standard_templates())
    rng = random.Random(0)
    for _, template_text in known.standard_templates():
        # Simulate corruption by dropping about a quarter of the words after the first.
        first, *rest = template_text.split()
        text = " ".join([first, *(word for word in rest if rng.random() > 0.25)])
        name, cosine = index.best_match(text, False, min_cosine=0)
        assert index.best_match(text, False, min_cosine=cosine) == (name, cosine)


def test_detects_notice_within_longer_line(spark):
    # The notices, products and companies are fictional.
    prefix = generate_prose(1, 30)
    suffix = generate_prose(2, 30)
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "/*! Widget v3.1 | Acme Corp | Released under the MIT License */": "MIT",
        "/*! Copyright 2020 Acme Corp | Released under the ISC License */": "ISC",
        f"{prefix}. Licensed under CC BY-NC 4.0. {suffix}": "CC-BY-NC-4.0",
        f"{prefix} released under\nCC BY-SA 4.0 {suffix}": "CC-BY-SA-4.0",
        f"{prefix} all rights reserved {suffix}": known.ALL_RIGHTS_RESERVED,
        f"{prefix} we respect all rights of the tenants {suffix}": None,
        f"{prefix}. Some rights reserved. The {suffix}": None,
    }
    files_df = files(
        spark, [(n, "r", f"{n}.txt", text) for n, text in enumerate(cases)]
    )
    actual = scan_licenses(files_df).orderBy("doc_id").collect()
    assert [row["license"] for row in actual] == list(cases.values())


def test_detects_every_template_mid_sentence():
    index = TemplateIndex(known.standard_templates())
    for n, (name, template_text) in enumerate(known.standard_templates()):
        text = " ".join(
            [
                generate_prose(n, 30),
                *template_text.rstrip(".").split(),
                generate_prose(n + 1, 30),
            ]
        )
        assert index.best_match(text, False, 0.7)[0] == name


def test_sliding_window_score_matches_best_individual_window():
    rng = random.Random(1)
    template_text = "red green red blue green red blue"
    index = TemplateIndex([known.Template("A", template_text)])
    for _ in range(50):
        words = rng.choices(["red", "green", "blue", "grey", "pink"], k=40)
        words += map(str, range(100))
        windows = (
            " ".join(words[start : start + 7]) for start in range(len(words) - 6)
        )
        expected = max(index.best_match(window, False, 0)[1] or 0 for window in windows)
        assert index.best_match(" ".join(words), False, 0)[1] == pytest.approx(
            expected, abs=1e-6
        )


def test_files_inherit_from_nearest_licensed_directory(spark, tight_limits):
    cases = [
        ((1, "r", "LICENSE", known.MIT_GRANT), ("MIT", "")),
        ((2, "r", "lib/LICENSE-APACHE", known.APACHE_HEADER), ("Apache-2.0", "lib")),
        ((2, "r", "lib/LICENSE-ISC", known.ISC_GRANT), ("ISC", "lib")),
        ((3, "r", "./lib//deep/er/a.py", None), ("Apache-2.0 AND ISC", "lib")),
        ((4, "r", "library/a.py", ""), ("MIT", "")),
        ((5, "r", "vendor/COPYING", None), (UNRECOGNISED, "vendor")),
        ((None, "r", "vendor/a.py", "x"), (UNRECOGNISED, "vendor")),
        ((6, "other", "lib/a.py", "x"), (None, None)),
        ((7, "r", None, "x"), (None, None)),
        ((8, None, "LICENSE", known.MIT_GRANT), ("MIT", None)),
        ((None, None, None, None), (None, None)),
        *[
            (
                (
                    9,
                    "r",
                    "lib/own.js",
                    build_source_with_header(known.MPL_HEADER, "// "),
                ),
                ("MPL-2.0", "lib"),
            )
        ]
        * 2,
        *(
            ((n, "r", f"busy/{n % 2 * n}/{n}.py", "x"), ("MIT", ""))
            for n in range(100, 220)
        ),
    ]
    actual_df = scan_licenses(files(spark, [file for file, _ in cases]))
    expected = [(*file[:3], *license_info) for file, license_info in cases]
    columns = "doc_id", "repo", "path", "license", "inherited_from"
    assert sort_rows(actual_df.select(*columns).collect()) == sort_rows(expected)


def test_cosine_and_tie_break_match_manual_calculation(spark, tmp_path):
    (tmp_path / "B.txt").write_text("blue license")
    (tmp_path / "A.txt").write_text("red license")
    files_df = files(spark, [(1, "r", "a", "license license green")])
    actual = scan_licenses(
        files_df, known.read_templates(tmp_path), min_cosine=0.1
    ).first()
    repeated_tf = 1 + math.log(2)
    unseen_idf = 1 + math.log(3)
    rare_idf = 1 + math.log(3 / 2)
    cosine = (
        repeated_tf
        / math.hypot(repeated_tf, unseen_idf)
        / math.hypot(1, rare_idf, rare_idf)
    )
    assert (actual["license"], actual["cosine"]) == (
        "A",
        pytest.approx(cosine, abs=1e-6),
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [])).collect() == []
