"""Sentence-based licence detection using DataFrame expressions, with no shuffle.

The method is from German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import first_match
from scoreloom.llm.license_rules import COMMON_LICENSES, LicenseCatalogue

UNKNOWN = "unknown"

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+[/*#;%!>-]*+[ \t]*+"

# A sentence ends at terminal punctuation (except after an abbreviation), a blank line or a line-ending colon. Other
# line breaks are treated as wrapping, unless the next line starts with a common licence notice prefix.
_SENTENCE_END_PATTERN = (
    r"(?<!\b[vV]|\bInc|\bLtd)[.!?][\"')]?\s+|:?\r?\n\s*\n|:[ \t\r]*\n"
    r"|\n(?=Copyright|Licen[cs]e[d:]|Released|Permission|Redistribution|SPDX|This |All [Rr]ights)"
)


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = COMMON_LICENSES
) -> DataFrame:
    """Return each row's `doc_id` and the licences detected in its full text.

    `sentence_ids` identifies the legal sentences in order, with `UNKNOWN` for those not in the catalogue. An
    unknown sentence breaks a rule's sequence, so a licence with an added clause does not match the original.
    Non-legal sentences are ignored. `licenses` lists the distinct matching licences in order of appearance.
    `license` is the match whose rule comes first in the catalogue, or null if there is none.

    Null or empty text yields empty arrays. Rows are scanned independently, regardless of their ids.
    """
    legal_cue_pattern = f"(?i){catalogue.cues}"

    def identify_sentence(sentence: Column) -> Column:
        return first_match(
            [
                (sentence.rlike(pattern), name)
                for name, pattern in catalogue.sentences.items()
            ],
            UNKNOWN,
        )

    sentences = split(
        regexp_replace("text", _COMMENT_PREFIX_PATTERN, ""), _SENTENCE_END_PATTERN
    )
    legal_sentences = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(legal_cue_pattern)),
        _normalise_sentence,
    )
    sentence_ids = when(
        col("text").rlike(legal_cue_pattern),
        transform(legal_sentences, identify_sentence),
    )
    sentence_ids_df = docs.select("doc_id", sentence_ids.alias("ids"))

    id_sequence = concat(lit("<"), array_join("ids", "><"), lit(">"))
    for rule_index, (_, steps) in enumerate(catalogue.rules):
        id_sequence = regexp_replace(
            id_sequence, _build_rule_pattern(steps), f"[{rule_index}]"
        )
    matched_rules = regexp_extract_all(id_sequence, lit(r"\[(\d+)]")).cast("array<int>")
    license_names = complex_literal(
        [name for name, _ in catalogue.rules], "array<string>"
    )
    return sentence_ids_df.withColumn("rules", matched_rules).select(
        "doc_id",
        get(license_names, array_min("rules")).alias("license"),
        coalesce(
            array_distinct(transform("rules", lambda rule: license_names[rule])),
            array(),
        ).alias("licenses"),
        coalesce("ids", array()).alias("sentence_ids"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    respelled = replace(lower(sentence), lit("licenc"), lit("licens"))
    without_punctuation = regexp_replace(
        respelled, r"[^\p{L}\p{N}.+©]|(?<!\d)\.|\.(?!\d)", " "
    )
    return trim(regexp_replace(without_punctuation, " +", " "))


def _build_rule_pattern(steps: Sequence[str]) -> str:
    return "".join(
        rf"(?:<\Q{step.removesuffix('?')}\E>){'?' if step.endswith('?') else ''}"
        for step in steps
    )
