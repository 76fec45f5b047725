"""Detect credentials in text using regex rules and formats learned from labelled credentials.

The rules only detect secrets that follow a keyword or match one of two fixed patterns. To extend coverage,
a probabilistic automaton is learned for each kind of credential, and every long token in the corpus is
scored by its log-likelihood ratio against a background model fitted on the corpus's own long tokens.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    nullifzero,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chronomart.llm.automata import Automaton
from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import Batches, map_batches, map_texts, iter_text_slices
from chronomart.llm.words import Words, byte_set, sizes_to_offsets
from chronomart.operators.rows import top_n_per_group
from chronomart.sources.scratch import scratch_folder

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "log_odds": pa.float64(),
        }
        | {"match_start": pa.int32()}
    )
)


@dataclass(frozen=True)
class Rule:
    """A regex rule whose capture group is a secret if it has at least `shortest` characters.

    `hint` is a linear-time prefilter regex. It must match every text that contains such a secret.
    """

    pattern: re.Pattern
    shortest: int
    hint: str


RULES = {
    "assign": Rule(
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
        "(?i)passw|secret|token|api_?key",
    ),
    "access": Rule(re.compile("(AKIA[A-Z0-9]+)"), 16, "AKIA"),
    "hex": Rule(re.compile("([0-9a-f]{32,})"), 32, "[0-9a-f]{32}"),
}

# Published vendor token formats: prefixes, alphabet and lengths of the random part.
_BASE62 = string.ascii_letters + string.digits
_VENDOR_SHAPES = {
    "github": (("ghp_", "gho_", "ghs_", "ghu_"), _BASE62, (36,)),
    "gitlab": (("glpat-",), _BASE62 + "_-", (20,)),
    "google": (("AIza",), _BASE62 + "_-", (35,)),
    "npm": (("npm_",), _BASE62, (36,)),
    "stripe": (("sk_live_", "sk_test_", "rk_live_"), _BASE62, (24, 34, 99)),
}

# Candidates are runs of Base64 characters, tokenized with and without "+" and "/", which are also URL delimiters.
_TOKEN_LETTERS = byte_set((_BASE62 + "_-").encode())
_BASE64_LETTERS = byte_set((_BASE62 + "_-+/").encode())
MIN_CANDIDATE_LENGTH = 12
# Penalty for a candidate that is twice a format's maximum length, or half its minimum length.
_DOUBLE_LENGTH_PENALTY_BITS = 16.0


def _iter_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, rule in RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            matches = rule.pattern.finditer(texts[row].as_py())
            yield from (
                (row, kind, match)
                for match in matches
                if len(match[1]) >= rule.shortest
            )


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Return `(kind, value)` for every secret in `docs` that matches a rule."""

    def extract_matches(batches: Batches) -> Batches:
        for _, texts in iter_text_slices(batches):
            if credentials := {
                (kind, match[1]) for _, kind, match in _iter_rule_matches(texts)
            }:
                yield pa.record_batch(
                    list(map(list, zip(*credentials, strict=True))),
                    names=["kind", "value"],
                )

    return map_batches(
        docs.select("text"), extract_matches, "kind string, value string"
    )


def generate_vendor_credentials(
    spark: SparkSession, examples_per_kind: int = 200
) -> DataFrame:
    """Generate synthetic `(kind, value)` rows in well-known token formats. None is a real credential."""
    rng = random.Random(0)
    examples = [
        {
            "kind": kind,
            "value": rng.choice(prefixes)
            + "".join(rng.choices(alphabet, k=rng.choice(lengths))),
        }
        for kind, (prefixes, alphabet, lengths) in _VENDOR_SHAPES.items()
        for _ in range(examples_per_kind)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples))


class _Candidates:
    """Tokens long enough to be secrets, with their byte bigrams."""

    def __init__(self, texts: pa.Array):
        packed_spans = []
        for alphabet in (_TOKEN_LETTERS, _BASE64_LETTERS):
            words = Words(texts, alphabet)
            packed_spans.append(
                (words.starts << 32 | words.lengths)[
                    words.lengths >= MIN_CANDIDATE_LENGTH
                ]
            )
        self.starts, self.lengths = np.divmod(np.union1d(*packed_spans), 2**32)
        self.data = words.data
        self.text_starts = words.text_starts
        # Tokens are zero-padded on both sides, so n bytes produce n + 1 bigrams.
        self.pair_offsets = sizes_to_offsets(self.lengths + 1)
        shifts = np.repeat(self.starts - self.pair_offsets[:-1], self.lengths + 1)
        second_bytes = np.frombuffer(self.data, np.uint8)[
            np.arange(len(shifts)) + shifts
        ].astype(np.int32)
        second_bytes[self.pair_offsets[1:] - 1] = 0
        self.pairs = np.roll(second_bytes, 1) * 128 + second_bytes


def _fit_background_costs(docs: DataFrame) -> np.ndarray:
    """Fit a byte bigram model on all candidates in the corpus and return its transition costs in bits."""

    def count_bigrams(batches: Batches) -> Batches:
        counts = np.zeros(128 * 128, np.int64)
        for _, texts in iter_text_slices(batches):
            counts += np.bincount(_Candidates(texts).pairs, minlength=len(counts))
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(docs.select("text"), count_bigrams, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    # Smooth with a uniform prior so the background model does not overfit to secrets in a small corpus.
    is_valid_byte = np.frombuffer(b"\1" + _BASE64_LETTERS[1:128], bool)
    counts = np.tile(np.where(is_valid_byte, 16.0, 1e-9), (128, 1))
    for bigram, count in totals.collect():
        counts.flat[bigram] += count
    return np.log2(counts.sum(axis=1, keepdims=True) / counts).ravel()


@dataclass(frozen=True)
class SecretFormat:
    kind: str
    automaton: Automaton
    lengths: range

    def length_costs(self, lengths: np.ndarray) -> np.ndarray:
        """Return penalties in bits for out-of-range lengths, since a cyclic automaton barely constrains length."""
        ratios = np.maximum(self.lengths[0] / lengths, lengths / self.lengths[-1])
        return _DOUBLE_LENGTH_PENALTY_BITS * (ratios - 1).clip(min=0)


@dataclass(frozen=True)
class SecretScanner:
    formats: list[SecretFormat]
    background: np.ndarray
    min_log_odds: float

    def _format_matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, int, int, float]]:
        """Yield (row, best kind, start, end, log odds) for candidates that match a format, ordered by position."""
        candidates = _Candidates(texts)
        background_costs = np.add.reduceat(
            self.background[candidates.pairs], candidates.pair_offsets[:-1]
        )
        first_bytes = np.frombuffer(candidates.data, np.uint8)[candidates.starts]
        best_matches: dict[tuple[int, int], tuple[float, str]] = {}
        for fmt in self.formats:
            is_eligible = np.isin(first_bytes, list(fmt.automaton.states[0]))
            base_scores = background_costs - fmt.length_costs(candidates.lengths)
            columns = (
                values[is_eligible].tolist()
                for values in (candidates.starts, candidates.lengths, base_scores)
            )
            for start, length, bits in zip(*columns, strict=True):
                log_odds = bits - fmt.automaton.cost(
                    candidates.data[start : start + length], bits - self.min_log_odds
                )
                if log_odds > best_matches.get((start, length), (-np.inf,))[0]:
                    best_matches[start, length] = log_odds, fmt.kind
        byte_offset = char_offset = 0
        for (start, length), (log_odds, kind) in sorted(best_matches.items()):
            row = int(np.searchsorted(candidates.text_starts, start, side="right")) - 1
            if byte_offset <= candidates.text_starts[row]:
                byte_offset = candidates.text_starts[row]
                char_offset = 0
            byte_offset, char_offset = start, char_offset + len(
                candidates.data[byte_offset:start].decode()
            )
            yield row, kind, char_offset, char_offset + length, log_odds

    def spans(self, texts: pa.Array) -> pa.ListArray:
        spans_by_row = [[] for _ in range(len(texts))]
        rule_coverage = [
            np.zeros(size, bool) for size in pc.binary_length(texts).to_pylist()
        ]
        for row, kind, match in _iter_rule_matches(texts):
            spans_by_row[row].append((kind, *match.span(1), None, match.start()))
            rule_coverage[row][slice(*match.span(1))] = True
        for row, kind, start, end, log_odds in self._format_matches(texts):
            if not rule_coverage[row][start:end].all():
                spans_by_row[row].append((f"like_{kind}", start, end, log_odds, start))
        return pa.array(
            [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans_by_row],
            SPANS_TYPE,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` column with `(kind, start, end, log_odds, match_start)` for each secret in the full `text`.

        `start` is the offset of the secret. `match_start` is the offset of the match, including any keyword.

        Offsets are in code points, and ends are exclusive. Each rule returns its leftmost
        non-overlapping matches, with null log odds. Format matches not fully covered by the rules are
        added as `like_<kind>`, using the most likely format. Spans are sorted by start; on ties, rule
        matches come first, in rule order. Null and empty texts have no spans. Rows are scanned
        independently, so duplicates get identical results and nulls in other columns have no effect.
        An existing `secrets` column is replaced, and empty input produces empty output.
        """
        return_type = "array<struct<kind: string, start: int, end: int, log_odds: double, match_start: int>>"
        return docs.withColumn("secrets", map_texts(docs, self.spans, return_type))

    def redact(self, docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
        """Replace each secret in `text` with `mask`, merging overlapping spans. Nulls are preserved."""

        def redact_texts(texts: pa.Array) -> pa.Array:
            spans = self.spans(texts)
            has_secrets = pc.greater(spans.value_lengths(), 0)
            redacted = []
            for text, row_spans in zip(
                texts.filter(has_secrets).to_pylist(),
                spans.filter(has_secrets),
                strict=True,
            ):
                parts, offset = [], 0
                for span in row_spans.as_py():
                    if span["start"] >= offset:
                        parts += [text[offset : span["start"]], mask]
                    offset = max(offset, span["end"])
                redacted.append("".join(parts) + text[offset:])
            return pc.replace_with_mask(
                texts, has_secrets, pa.array(redacted, pa.string())
            )

        return docs.withColumn(
            "text",
            when(col("text").isNotNull(), map_texts(docs, redact_texts, "string")),
        )


def fit_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_log_odds: float = 12.0,
    min_examples: int = 24,
    max_examples: int = 1_000,
    max_example_length: int = 256,
) -> SecretScanner:
    """Fit one format per kind in `credentials (kind, value)` and a background model on all `docs`.

    `credentials` defaults to the rule matches in `docs` plus synthetic vendor tokens. Each format is fitted
    on up to `max_examples` distinct values of at most `max_example_length` characters, sampled by hash.
    Null values and kinds with fewer than `min_examples` are skipped. A format scores candidates of any
    length and accepts those whose log odds against the background reach `min_log_odds` bits. Lengths
    outside the range of all the kind's values are penalised, increasingly so with distance from that range.
    """
    if credentials is None:
        credentials = extract_rule_credentials(docs).union(
            generate_vendor_credentials(docs.sparkSession)
        )
    # Strip trailing padding and sentence-ending periods, which candidates never include.
    valid_df = credentials.select(
        "kind", rtrim("value", lit("=.")).alias("value")
    ).dropna()
    value_length = F.length("value")
    examples = defaultdict(list)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        valid_df = MaterializedTable(
            valid_df.filter(value_length >= MIN_CANDIDATE_LENGTH).distinct(),
            scratch_dir,
        ).rows
        length_bounds = (
            valid_df.groupBy("kind")
            .agg(F.min(value_length), F.max(value_length))
            .collect()
        )
        short_df = valid_df.filter(value_length <= max_example_length)
        for row in top_n_per_group(
            short_df, ["kind"], [xxhash64("value"), "value"], max_examples, "place"
        ).collect():
            examples[row.kind].append(row.value.encode())
    length_ranges = {
        kind: range(min_length, max_length + 1)
        for kind, min_length, max_length in length_bounds
    }
    formats = [
        SecretFormat(kind, Automaton.learn(values), length_ranges[kind])
        for kind, values in sorted(examples.items())
        if len(values) >= min_examples
    ]
    return SecretScanner(formats, _fit_background_costs(docs), min_log_odds)


def expand_spans_to_keywords(spans: Column) -> Column:
    """Expand spans to include any leading keyword, then sort by the new start and by rule order."""

    def expand_span(span: Column) -> Column:
        rank = coalesce(
            nullifzero(array_position(lit(list(RULES)), span.kind)), lit(len(RULES) + 1)
        )
        return struct(
            span.match_start.alias("start"),
            rank,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    return sort_array(transform(spans, expand_span))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
