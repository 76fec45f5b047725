"""Detect licence statements by their Dice coefficient against templates, using sets of word bigrams.

The scan is a single projection of built-in functions: no shuffle, no join and no Python on executors.
"""

import json
import tomllib
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_sort,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from chronomart.llm.tables import with_struct_fields

# Copyright notices are stripped before matching because holders and years vary between copies.
_COPYRIGHT_NOTICE = r"(?:copyright|\(c\)|©)[ (c)©]{0,8}\d{4}(?:(?!all rights|licen[cs]ed|released)[^.\n]){0,80}"
_SPELLINGS = {
    "licence": "license",
    "https:": "http:",
    " & ": " and ",
    "non-commercial": "noncommercial",
}
_WORD = r"[\p{L}\p{N}]+"
# A line without letters or digits, such as a blank comment line, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"\n|[.!?;:](?![\p{L}\p{N}])"
_MATCHES_TYPE = "array<struct<minus_dice: double, minus_shared: int, license: string>>"
_EPSILON = 1e-9


def load_standard_templates() -> list[tuple[str, str]]:
    """Return `(SPDX identifier, text)` pairs for the texts, headers and one-line notices of common licences."""
    config = tomllib.loads(
        (files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    templates = []
    for identifier, entry in config["licenses"].items():
        notices = [
            notice.format(name)
            for name in entry.get("names", [])
            for notice in config["notices"]
        ]
        texts = [
            *entry.get("texts", []),
            *notices,
            f"SPDX-License-Identifier: {identifier}",
        ]
        templates += [(identifier, text) for text in texts]
    return templates


def _normalise_text(text: Column) -> Column:
    text = regexp_replace(lower(text), _COPYRIGHT_NOTICE, " ")
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _let(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _extract_bigrams(passage: Column) -> Column:
    def pair_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda word, index: concat_ws(" ", get(words, index), word)
        )

    return array_distinct(
        _let(regexp_extract_all(passage, lit(_WORD), 0), pair_adjacent_words)
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Extract each template's bigrams with the same expressions used for the documents."""
    template_col = explode(
        _typed_literal(list(templates), "array<array<string>>")
    ).alias("template")
    compiled = spark.range(1, numPartitions=1).select(template_col)
    compiled = compiled.select(
        col("template")[0], _extract_bigrams(_normalise_text(col("template")[1]))
    )
    return [
        (identifier, bigrams) for identifier, bigrams in compiled.collect() if bigrams
    ]


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), split(text, _PARAGRAPH_BREAK), split(text, "\n"))
    )


def _extract_sentence_bigrams(text: Column) -> Column:
    """Return the bigrams of each sentence that contains words.

    `own` holds the sentence's bigrams; `joined` adds the bigram linking it to the previous sentence.
    """

    def build_structs(sentences: Column) -> Column:
        def build_sentence_struct(words: Column, index: Column) -> Column:
            previous_word = element_at(get(sentences, index - 1), -1)
            own = concat_ws(" ", words)
            joined = concat_ws(" ", previous_word, words)
            return struct(
                _extract_bigrams(own).alias("own"),
                _extract_bigrams(joined).alias("joined"),
            )

        return transform(sentences, build_sentence_struct)

    tokenised = transform(
        split(text, _SENTENCE_BREAK),
        lambda sentence: regexp_extract_all(sentence, lit(_WORD), 0),
    )
    return _let(F.filter(tokenised, lambda words: size(words) > 0), build_structs)


def _match_expanding_windows(
    first_sentence: Column, next_sentences: Column, max_bigrams: Column, find_best_match
) -> Column:
    """Return the best match for each window that starts at `first_sentence`.

    The window expands over `next_sentences`, one at a time, until it exceeds `max_bigrams`.
    """

    def build_state(bigrams: Column, matches: Column) -> Column:
        return struct(
            bigrams.alias("bigrams"),
            concat(matches, array(find_best_match(bigrams))).alias("matches"),
        )

    def expand_window(acc: Column, sentence: Column) -> Column:
        expanded = _let(
            array_union(acc["bigrams"], sentence["joined"]),
            lambda merged: build_state(merged, acc["matches"]),
        )
        return when(size(acc["bigrams"]) <= max_bigrams, expanded).otherwise(acc)

    return aggregate(
        next_sentences,
        build_state(first_sentence["own"], array().cast(_MATCHES_TYPE)),
        expand_window,
        lambda acc: acc["matches"],
    )


def _suppress_overlapping_matches(
    matches_by_start: Column, max_lookahead: int, same_license: bool
) -> Column:
    """Drop matches that overlap one with a higher margin. Matches are grouped by starting sentence."""

    def suppress_at_start(matches: Column, index: Column) -> Column:
        def suppresses(other: Column, match: Column) -> Column:
            overlaps = (other["first"] <= match["last"]) & (
                match["first"] <= other["last"]
            )
            dominates = overlaps & (other["margin"] > match["margin"] + _EPSILON)
            return (
                dominates & (other["best"]["license"] == match["best"]["license"])
                if same_license
                else dominates
            )

        def drop_suppressed(others: Column) -> Column:
            return F.filter(
                matches,
                lambda match: ~exists(others, lambda other: suppresses(other, match)),
            )

        nearby = flatten(
            F.slice(
                matches_by_start,
                greatest(index - max_lookahead, lit(0)) + 1,
                2 * max_lookahead + 1,
            )
        )
        return when(size(matches) > 0, _let(nearby, drop_suppressed)).otherwise(matches)

    return transform(matches_by_start, suppress_at_start)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add `license`, `dice` and `licenses` to every row of `docs`.

    The full `text`, each paragraph and each line are compared with the `(identifier, text)`
    templates, and each is matched to its best template with a Dice coefficient of at least
    `threshold`. `licenses` lists the matched identifiers; `license` and `dice` come from the match
    with the most shared bigrams. Ties go to the higher coefficient, then to the identifier that
    sorts first.

    Every window of consecutive sentences that could have a template's size is also compared, across
    lines and paragraphs; a line feed also ends a sentence. When windows overlap, the one that exceeds
    the threshold by the most bigrams is kept, so that part of one licence is not mistaken for another.

    Sets of sizes `a` and `b` score at most `2 min(a, b) / (a + b)`, which prunes templates that are
    too long or too short before any intersection is computed. The same bound prunes passages with too
    few template bigrams, and templates with too little overlap with the full text. None of these
    filters causes false negatives.

    Texts are never truncated. If nothing matches, as with null and empty texts, `licenses` is empty
    and the other two columns are null. Rows are scanned independently, so duplicate rows get identical
    results and nulls elsewhere have no effect. Existing columns with the output names are replaced,
    and empty input gives an empty result.
    """
    compiled = _compile_templates(
        docs.sparkSession, load_standard_templates() if templates is None else templates
    )
    if not compiled or not 0 < threshold <= 1:
        raise ValueError(
            "a template of two or more words and a threshold in (0, 1] are needed"
        )
    all_templates = array(
        *(
            struct(
                lit(identifier).alias("license"),
                split(lit(",".join(bigrams)), ",").alias("bigrams"),
            )
            for identifier, bigrams in compiled
        )
    )
    vocabulary = sorted({bigram for _, bigrams in compiled for bigram in bigrams})
    max_template_size = max(len(bigrams) for _, bigrams in compiled)
    min_size_ratio = threshold / (2 - threshold) - _EPSILON
    # This many additional sentences, even of one word each, reach the longest template's size bound.
    max_lookahead = int(max_template_size * (2 - threshold) / threshold) + 1

    def filter_to_vocabulary(passage: Column) -> Column:
        return F.filter(passage, lambda bigram: bigram.isin(vocabulary))

    def could_match(passage: Column) -> Column:
        min_overlap = size(passage) * min_size_ratio
        return when(
            (min_overlap > 0) & (min_overlap <= max_template_size),
            size(filter_to_vocabulary(passage)) >= min_overlap,
        )

    def find_candidate_templates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            min_overlap = size(template["bigrams"]) * min_size_ratio
            return when(
                size(doc_bigrams) >= min_overlap,
                size(array_intersect(doc_bigrams, template["bigrams"])) >= min_overlap,
            )

        return F.filter(all_templates, is_candidate)

    def find_best_match(passage: Column, candidates: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            sizes = size(passage), size(template["bigrams"])
            return least(*sizes) >= greatest(*sizes) * min_size_ratio

        def score_template(template: Column) -> Column:
            total_size = size(passage) + size(template["bigrams"])
            return _let(
                size(array_intersect(passage, template["bigrams"])),
                lambda overlap: struct(
                    (-2 * overlap / total_size).alias("minus_dice"),
                    (-overlap).alias("minus_shared"),
                    template["license"].alias("license"),
                ),
            )

        return array_min(
            transform(F.filter(candidates, has_compatible_size), score_template)
        )

    def is_match(best: Column) -> Column:
        return -best["minus_dice"] >= threshold - _EPSILON

    def find_window_matches(sentences: Column, candidates: Column) -> Column:
        max_bigrams = (
            array_max(transform(candidates, lambda template: size(template["bigrams"])))
            / min_size_ratio
        )

        def match_from_sentence(sentence: Column, index: Column) -> Column:
            def add_margin_and_span(best: Column, offset: Column) -> Column:
                margin = -best["minus_shared"] * (
                    1 + try_divide(lit(threshold), best["minus_dice"])
                )
                span = index.alias("first"), (index + offset).alias("last")
                return struct(best.alias("best"), margin.alias("margin"), *span)

            # A window whose first sentence adds no template bigram scores at least as well without it.
            boundary_bigram = F.slice(get(sentences, index + 1)["joined"], 1, 1)
            added_bigrams = coalesce(
                concat(sentence["own"], boundary_bigram), sentence["own"]
            )
            is_start = exists(
                candidates,
                lambda template: arrays_overlap(added_bigrams, template["bigrams"]),
            )
            next_sentences = F.slice(sentences, index + 2, max_lookahead)
            windows = _match_expanding_windows(
                sentence,
                next_sentences,
                max_bigrams,
                lambda passage: find_best_match(passage, candidates),
            )
            windows = transform(
                when(is_start, windows).otherwise(array()), add_margin_and_span
            )
            return F.filter(windows, lambda window: is_match(window["best"]))

        # Resolve overlaps within each licence first, so an oversized window cannot suppress an adjacent notice.
        best_per_license = _let(
            transform(sentences, match_from_sentence),
            lambda windows: _suppress_overlapping_matches(
                windows, max_lookahead, same_license=True
            ),
        )
        return flatten(
            _let(
                best_per_license,
                lambda windows: _suppress_overlapping_matches(
                    windows, max_lookahead, same_license=False
                ),
            )
        )["best"]

    def find_all_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passages = F.filter(
                transform(_split_passages(text), _extract_bigrams), could_match
            )
            passage_matches = F.filter(
                transform(
                    passages, lambda passage: find_best_match(passage, candidates)
                ),
                is_match,
            )
            window_matches = _let(
                _extract_sentence_bigrams(text),
                lambda sentences: find_window_matches(sentences, candidates),
            )
            return when(
                size(candidates) > 0, concat(passage_matches, window_matches)
            ).otherwise(array())

        return _let(
            _let(
                filter_to_vocabulary(_extract_bigrams(text)), find_candidate_templates
            ),
            match_candidates,
        )

    def summarise_matches(matches: Column) -> Column:
        sort_fields = ("minus_shared", "minus_dice", "license")
        top_match = array_min(
            transform(
                matches,
                lambda match: struct(
                    *(match[name].alias(name) for name in sort_fields)
                ),
            )
        )
        identifiers = array_sort(array_distinct(matches["license"]))
        return struct(
            top_match["license"].alias("license"),
            (-top_match["minus_dice"]).alias("dice"),
            identifiers.alias("licenses"),
        )

    matches = _let(_normalise_text(coalesce("text", lit(""))), find_all_matches)
    return with_struct_fields(docs, _let(matches, summarise_matches))
