"""Detect licence names and notices with a positional inverted index of rare words, using only built-in Spark functions.

One pass computes the document frequency of each template word. The index then maps each template's rarest words to
their offsets in the template. It is as small as the templates and is embedded in the query plan as a literal, so the
scan itself needs no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickloom.llm.frames import (
    typed_literal,
    clean_text,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "map<string, array<struct<template: bigint, offset: bigint>>>"
_PHRASE_SCHEMA = "struct<terms: array<struct<word: string, offset: int>>, weight: double, mandatory: boolean, play: int>"
_TEMPLATES_SCHEMA = f"array<struct<label: string, phrases: array<{_PHRASE_SCHEMA}>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = 0.6,
    max_shift: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array with one ``(start, template, label, score)`` struct per match.

    A template is anchored to the text at its earliest key phrase. Its other words may be up to ``max_shift`` words
    from their expected position, which tolerates a few insertions or deletions. ``score`` is the IDF-weighted
    fraction of words matched. It must be at least ``min_score``, and every key phrase must match contiguously.
    ``start`` is a zero-based word offset, negative if the text begins partway through the template. ``template`` is an
    index into ``templates``. Case and punctuation are ignored.

    Null and empty texts have no words and no matches. Long texts are not truncated, duplicate rows are preserved,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if not templates or not 0 < min_score <= 1 or max_shift < 0:
        raise ValueError(
            "Give at least one template, a min_score above 0 and at most 1, and no negative max_shift."
        )
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _inverse_document_frequencies(docs, text_col, vocabulary)
    entries = [
        {
            "label": template.label,
            "phrases": _weighted_phrases(template, idf, max_shift),
        }
        for template in templates
    ]
    postings = defaultdict(list)
    for template_index, entry in enumerate(entries):
        for word, offset in _rarest_words(entry["phrases"], idf, min_score):
            postings[word].append({"template": template_index, "offset": offset})

    words_col = unique_column_name(docs, "words")
    rare_words_col = unique_column_name(docs, "rare_words")
    tokenized_df = with_struct_fields(
        docs, struct(_tokenize_column(text_col).alias(words_col))
    )
    rare_words_df = with_struct_fields(
        tokenized_df,
        struct(array_intersect(words_col, lit(list(postings))).alias(rare_words_col)),
    )
    alignments = _candidate_alignments(
        col(words_col),
        col(rare_words_col),
        typed_literal(postings, _POSTINGS_SCHEMA),
        len(entries),
    )
    matches = _verify_alignments(
        col(words_col),
        alignments,
        typed_literal(entries, _TEMPLATES_SCHEMA),
        len(entries),
        min_score,
    )
    output_struct = struct(
        size(words_col).cast("long").alias("n_words"), matches.alias("licenses")
    )
    return with_struct_fields(rare_words_df, output_struct).drop(
        words_col, rare_words_col
    )


def _tokenize_column(text_col: str) -> Column:
    # The Kelvin sign is the only non-ASCII character that lowercases to a plain ASCII letter.
    lowercased = lower(
        replace(
            clean_text(text_col),
            lit("\N{KELVIN SIGN}"),
            lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _inverse_document_frequencies(
    docs: DataFrame, text_col: str, vocabulary: list[str]
) -> dict[str, float]:
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    doc_terms = array_append(
        array_intersect(_tokenize_column(text_col), lit(vocabulary)), ""
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _weighted_phrases(
    template: LicenseTemplate, idf: Mapping[str, float], max_shift: int
) -> list[dict]:
    """Split a template into key phrases and single words, with weights summing to 1 and an allowed shift (``play``)."""
    words = _tokenize(template.text)
    mandatory_offsets = set()
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"A template for {template.label!r} is empty or lacks one of its own key phrases."
            )
        mandatory_offsets.update(range(starts[0], starts[0] + len(phrase)))
    total_idf = sum(idf[word] for word in words)
    boundaries = [
        offset
        for offset in range(len(words) + 1)
        if not {offset - 1, offset} <= mandatory_offsets
    ]
    return [
        {
            "terms": [
                {"word": words[offset], "offset": offset}
                for offset in range(begin, end)
            ],
            "weight": sum(idf[word] for word in words[begin:end]) / total_idf,
            "mandatory": begin in mandatory_offsets,
            "play": 0 if begin == min(mandatory_offsets) else max_shift,
        }
        for begin, end in pairwise(boundaries)
    ]


def _rarest_words(
    phrases: Sequence[dict], idf: Mapping[str, float], min_score: float
) -> Iterator[tuple[str, int]]:
    """Yield a template's rarest words at each allowed offset, stopping once every match must contain one of them."""
    rarest_terms = [
        (max(phrase["terms"], key=lambda term: idf[term["word"]]), phrase)
        for phrase in phrases
    ]
    remaining_weight = 1.0
    for term, phrase in sorted(rarest_terms, key=lambda pair: -idf[pair[0]["word"]]):
        for shift in range(-phrase["play"], phrase["play"] + 1):
            yield term["word"], term["offset"] + shift
        remaining_weight -= phrase["weight"]
        if phrase["mandatory"] or round(remaining_weight, 6) < min_score:
            return


def _candidate_alignments(
    words: Column, rare_words: Column, postings: Column, template_count: int
) -> Column:
    """Return the candidate alignments for a text's rare words, each encoded as ``start * template_count + template``."""

    def look_up_alignments(position: Column) -> Column:
        return transform(
            postings[words[position]],
            lambda posting: (position - posting.offset) * template_count
            + posting.template,
        )

    positions = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda i: array_contains(rare_words, words[i]),
    )
    return when(
        size(rare_words) > 0,
        array_distinct(flatten(transform(positions, look_up_alignments))),
    ).otherwise(array())


def _verify_alignments(
    words: Column,
    alignments: Column,
    templates: Column,
    template_count: int,
    min_score: float,
) -> Column:
    """Score the candidate alignments and keep those that reach ``min_score`` and match every key phrase."""

    def score_alignment(alignment: Column) -> Column:
        template_index = pmod(alignment, lit(template_count)).cast("int")
        start = floor(alignment / template_count)
        template = templates[template_index]
        unmatched_phrases = F.filter(
            template.phrases,
            lambda phrase: ~_phrase_matches(phrase, words, start.cast("int")),
        )
        score = aggregate(
            unmatched_phrases,
            lit(1.0),
            lambda acc, phrase: when(~phrase.mandatory, acc - phrase.weight),
        )
        fields = {
            "start": start,
            "template": template_index,
            "label": template.label,
            "score": F.round(score, 6),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return F.filter(
        transform(sort_array(alignments), score_alignment),
        lambda match: match.score >= min_score,
    )


def _phrase_matches(phrase: Column, words: Column, start: Column) -> Column:
    """Check whether a phrase matches contiguously within its allowed shift, for a template aligned at ``start``."""

    def matches_at(shifted_start: Column) -> Column:
        return forall(
            phrase.terms,
            lambda term: term.word.eqNullSafe(get(words, shifted_start + term.offset)),
        )

    return exists(sequence(start - phrase.play, start + phrase.play), matches_at)
