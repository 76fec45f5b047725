import random
import re
from itertools import pairwise

import pytest

from chronomart.llm.licenses import scan_licenses, load_standard_templates
from tests.llm.support import documents, generate_text, replace_words
from tests.support import get_executed_plan, rows


def get_longest_template(license_id):
    return max(
        (
            template
            for name, template in load_standard_templates()
            if name == license_id
        ),
        key=len,
    )


def test_identifies_licenses_in_notices_headers_and_full_texts(spark):
    header = "\n".join(
        f"# {line}" for line in get_longest_template("GPL-2.0").splitlines()
    )
    texts = [
        "MIT Licence\n\nCopyright (c) 2021 Some One\n\n" + get_longest_template("MIT"),
        f"{generate_text(1, 300)}\n#\n{header}\n#\n{generate_text(2, 300)}",
        "Copyright 1999-2004 Some Firm. All rights reserved.\n"
        + get_longest_template("BSD-3-Clause"),
        get_longest_template("BSD-2-Clause").upper(),
        f"{generate_text(3, 60_000)}\nLicensed under CC BY-NC 4.0.",
        f"Few rights are reserved under the license of {generate_text(4, 9)}",
    ]
    assert rows(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "license",
        "licenses",
    ) == [
        (0, "MIT", ["MIT"]),
        (1, "GPL-2.0", ["GPL-2.0"]),
        (2, "BSD-3-Clause", ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]),
        (3, "BSD-2-Clause", ["BSD-2-Clause"]),
        (4, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (5, None, []),
    ]


def test_detects_licenses_across_paragraphs_and_within_lines(spark):
    def format_as_paragraphs(license_id):
        return re.sub(
            r"\s(?=\d\. |THIS SOFTWARE IS)", "\n\n", get_longest_template(license_id)
        )

    notice = "Released under the MIT License."
    statements = [
        format_as_paragraphs("BSD-2-Clause"),
        format_as_paragraphs("BSD-3-Clause"),
        f"{notice} Have fun!",
        f"{notice} {format_as_paragraphs('BSD-3-Clause')}",
        "\n\n".join(get_longest_template("GPL-3.0").split()),
        f"{format_as_paragraphs('BSD-2-Clause')}\n\n{format_as_paragraphs('BSD-3-Clause')}",
        f"Released under the {generate_text(3, 9)}. Ask the MIT License office.",
    ]
    texts = [
        f"{generate_text(1, 300)}\n{statement}\n{generate_text(2, 300)}"
        for statement in statements
    ]
    assert rows(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "license",
        "dice",
        "licenses",
    ) == [
        (0, "BSD-2-Clause", 1.0, ["BSD-2-Clause"]),
        (1, "BSD-3-Clause", 1.0, ["BSD-3-Clause"]),
        (2, "MIT", 1.0, ["MIT"]),
        (3, "BSD-3-Clause", 1.0, ["BSD-3-Clause", "MIT"]),
        (4, "GPL-3.0", 1.0, ["GPL-3.0"]),
        (5, "BSD-3-Clause", 1.0, ["BSD-2-Clause", "BSD-3-Clause"]),
        (6, None, None, []),
    ]


def test_length_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    templates = [
        (f"size {size}", generate_text(0, size)) for size in (4, 9, 13, 30, 70)
    ]
    texts = [
        replace_words(generate_text(0, n), rng.sample(range(n), rng.randint(0, n // 4)))
        for n in range(2, 190)
    ]

    def compute_expected_dice(text):
        text_bigrams = set(pairwise(re.findall(r"\w+", text)))
        template_bigrams = [
            (name, set(pairwise(template.split()))) for name, template in templates
        ]
        dice = max(
            2 * len(text_bigrams & other) / (len(text_bigrams) + len(other))
            for _, other in template_bigrams
        )
        return pytest.approx(dice) if dice >= 0.6 else None

    result = scan_licenses(documents(spark, enumerate(texts)), templates, threshold=0.6)
    assert rows(result, "doc_id", "dice") == list(
        enumerate(map(compute_expected_dice, texts))
    )


def test_handles_edge_case_rows_and_ties(spark):
    templates = [("b", "free for all"), ("a", "Free, for all!")]
    docs = documents(
        spark,
        [(None, None), (1, ""), (2, "one"), *[(3, "free for all")] * 2],
        "dice",
        "bigrams",
    )
    assert rows(
        scan_licenses(docs, templates),
        "doc_id",
        "license",
        "dice",
        "licenses",
        "bigrams",
    ) == [
        *((doc_id, None, None, [], "mine") for doc_id in (None, 1, 2)),
        *[(3, "a", 1.0, ["a"], "mine")] * 2,
    ]
    assert scan_licenses(documents(spark, []), templates).collect() == []


def test_plan_has_no_python_udfs_shuffles_or_joins(spark):
    plan = get_executed_plan(
        scan_licenses(
            spark.range(3).selectExpr("string(id) as text"), [("a", "free for all")]
        )
    )
    assert not re.search("Python|Arrow|Exchange|Join", plan)
