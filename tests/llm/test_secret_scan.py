"""All credentials in this module are synthetic test data, either handwritten or generated from a seed."""

import math
import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.llm.automata import Automaton
from chronomart.llm.queries import document_secrets
from chronomart.llm.secret_scan import RULES, fit_scanner
from tests.llm.support import documents, generate_text
from tests.support import create_df, rows

BASE62 = string.ascii_letters + string.digits
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
FRAGMENTS = [
    "ToKeN",
    "toKen",
    "api_key",
    "=",
    ": ",
    "'",
    " ",
    "é🙂",
    "AKIA",
    "Q7Q7Q7",
    "0a1b2c3d4e5f6a7b",
    "\n",
]


def make_token(seed, prefix, alphabet=BASE62, length=36):
    return prefix + "".join(random.Random(f"test {seed}").choices(alphabet, k=length))


def scan_secrets(scanner, text):
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in scanner.spans(pa.array([text]))[0].as_py()
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{generate_text(n, 50)} api_key: {make_token(n, 'acme-', string.digits, 20)}"
        for n in range(60)
    ]
    return fit_scanner(documents(spark, enumerate(texts)))


def test_state_merging_learns_prefix_and_single_loop_state():
    automaton = Automaton.learn(
        [make_token(n, "key_", "0123456789abcdef", 20).encode() for n in range(300)]
    )
    assert len(automaton.states) == 5
    assert all(
        math.isclose(sum(2**-bits for _, bits in state.values()), 1)
        for state in automaton.states
    )
    assert (
        80 < automaton.cost(b"key_" + b"0f" * 10) < 90
        and automaton.cost(b"yek_" + b"0f" * 10) == math.inf
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rules_match_reference_regexes(scanner, text):
    expected = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    spans = [
        tuple(span.values())[:3]
        for span in scanner.spans(pa.array(["é", text]))[1].as_py()
    ]
    assert [span for span in spans if span[0] in RULES] == sorted(
        expected, key=lambda span: span[1]
    )


def test_detects_unseen_tokens_in_learned_formats_without_keyword(scanner):
    for seed in range(100, 140):
        custom_token = make_token(seed, "acme-", string.digits, 20)
        vendor_token = make_token(seed, "ghp_")
        text = f"Größe 🙂 {custom_token}, see https://host.example/path/{vendor_token}."
        assert scan_secrets(scanner, text) == [
            ("like_assign", custom_token),
            ("like_github", vendor_token),
        ]


@pytest.mark.parametrize("change", [-4, -1, 1, 8])
def test_detects_and_redacts_tokens_of_unseen_lengths(spark, scanner, change):
    custom_token = make_token(100, "acme-", string.digits, 20 + change)
    vendor_token = make_token(100, "ghp_", length=36 + change)
    assert scan_secrets(scanner, f"{custom_token} or {vendor_token}") == [
        ("like_assign", custom_token),
        ("like_github", vendor_token),
    ]
    assert rows(
        scanner.redact(
            documents(spark, [(0, f"{custom_token} or {vendor_token}")]), "#"
        )
    ) == [(0, "# or #")]


def test_length_range_uses_all_values_not_just_the_sample(spark):
    lengths = [40] * 200 + [300]
    credentials = [
        ("own", make_token(n, "", "0123456789abcdef", length))
        for n, length in enumerate(lengths)
    ]
    credentials_df = create_df(spark, credentials, kind="string", value="string")
    scanner = fit_scanner(documents(spark, []), credentials_df, max_examples=50)
    short_token = make_token(999, "", "0123456789abcdef", 31)
    assert [token_format.lengths for token_format in scanner.formats] == [
        range(40, 301)
    ]
    assert scan_secrets(scanner, f"{short_token} 4111111111111111") == [
        ("like_own", short_token)
    ]


def test_ignores_long_non_secret_tokens(scanner):
    text = "internationalization 4111111111111111 123e4567-e89b-12d3-a456-426614174000 some/long/path/to_a_file"
    assert scan_secrets(scanner, f"{text} {make_token(1, 'abcd')}") == []


def test_scans_and_redacts_edge_case_rows(spark, scanner):
    long_text = generate_text(0, 50_000)
    secret = "0123abcd" * 5
    input_rows = [
        (None, None),
        (1, ""),
        *[(2, f'é token = "{secret}" {make_token(0, "npm_")}.')] * 2,
        (3, f"{long_text} {secret}"),
    ]
    docs_df = documents(spark, input_rows, "secrets", "kind")
    assert rows(scanner.scan(docs_df), "doc_id", "secrets.kind") == [
        (None, []),
        (1, []),
        *[(2, ["assign", "hex", "like_npm"])] * 2,
        (3, ["hex"]),
    ]
    redacted_rows = [
        (None, None),
        (1, ""),
        *[(2, 'é token = "#" #.')] * 2,
        (3, f"{long_text} #"),
    ]
    assert rows(scanner.redact(docs_df, "#")) == [
        (*row, "mine", "mine") for row in redacted_rows
    ]


def test_learns_no_formats_from_insufficient_or_null_credentials(spark):
    credentials = [(None, "a" * 20), ("own", None), *[("own", "b" * 20)] * 99]
    scanner = fit_scanner(
        documents(spark, []),
        create_df(spark, credentials, kind="string", value="string"),
    )
    assert scanner.formats == [] and scanner.scan(documents(spark, [])).collect() == []


def test_reported_spans_cover_full_match_including_keyword(spark, tmp_path):
    texts = [
        f'é token = "{"0123abcd" * 4}" secret=short AKIA{"Q7" * 6}',
        "API_KEY:abcdefgh",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 1, 1, "assign:2:43,hex:11:43,access:58:74"),
        (1, 0, 0, "assign:0:16"),
        (0, 0, 0, ""),
    ]
    assert rows(document_secrets(spark, str(tmp_path))) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected)
    ]
