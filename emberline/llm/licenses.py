"""Rule-based license detection using only built-in DataFrame functions.

Each text is split into sentences, which are normalised and mapped to the IDs of the sentence patterns they match. The
resulting ID sequence is then matched against ordered rules (German, Manabe and Inoue, "A sentence-matching method
for automatic license identification of source code files", 2010). All transformations are narrow: there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from emberline.llm.corpus import pack_row, read_documents, text_or_empty
from emberline.llm.license_rules import (
    DEFAULT_RULEBOOK,
    FAMILIES,
    OTHER_SENTENCE,
    Rulebook,
)

LICENSE_COLUMNS = ("license", "family", "licenses", "sentence_ids")

_COMMENT_MARKERS = r"(?m)^[ \t]*+(?:[#*;%>/!]++|--++|<!--)"
# Split on terminal punctuation (except the dot in "v.", "ver." or "no.") or on a blank line.
_SENTENCE_END = r"""[.!?](?<!\b(?:v|ver|no)\.)["')]*+\s|\n[ \t\r]*+\n"""
# Everything but letters, digits and the dot inside a version number.
_NOISE = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def _normalise_sentence(sentence: Column, rulebook: Rulebook) -> Column:
    """Pad with spaces, collapse punctuation and whitespace to single spaces, and apply canonical spellings."""
    normalised = regexp_replace(concat(lit(" "), sentence, lit(" ")), _NOISE, " ")
    for pattern, replacement in rulebook.spellings.items():
        normalised = regexp_replace(normalised, rf"(?<= )(?:{pattern})", replacement)
    return normalised


def _match_sentence_ids(sentence: Column, rulebook: Rulebook) -> Column:
    """Return the pattern IDs matching a normalised sentence, in order. Several can match if full stops are missing."""
    matches = array(
        *(
            struct(
                regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("place"),
                lit(name).alias("name"),
            )
            for name, pattern in rulebook.sentences.items()
        )
    )
    sentence_ids = array_join(
        sort_array(F.filter(matches, lambda match: match.place > 0))["name"], " "
    )
    return regexp_replace(sentence_ids, "^$", OTHER_SENTENCE)


def _sentence_id_sequence(lowercase_text: Column, rulebook: Rulebook) -> Column:
    """Return a text's space-delimited sentence IDs. Matching is skipped for texts and sentences without a keyword."""
    keyword_regex = "|".join(rulebook.cues)
    fragments = split(
        regexp_replace(lowercase_text, _COMMENT_MARKERS, ""), _SENTENCE_END
    )
    # Clause numbers and separator lines are split off like sentences. Drop them so they do not interrupt a sequence.
    sentences = F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}{2}"))
    normalised = transform(
        sentences,
        lambda text: when(
            text.rlike(keyword_regex), _normalise_sentence(text, rulebook)
        ),
    )
    sentence_ids = transform(
        normalised,
        lambda text: when(text.isNull(), OTHER_SENTENCE).otherwise(
            _match_sentence_ids(text, rulebook)
        ),
    )
    has_keyword = exists(
        lit(list(rulebook.cues)), lambda keyword: lowercase_text.contains(keyword)
    )
    return when(
        has_keyword, concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    ).otherwise("")


def _match_rules(sequence: Column, rulebook: Rulebook) -> Column:
    """Return the indices of matching rules, left to right. If several match at one position, the earlier rule wins."""
    patterns = [f"(?:{rule.sequence})" for rule in rulebook.rules]
    matches = regexp_extract_all(
        sequence, lit(f"(?<= )(?:{'|'.join(patterns)})(?= )"), 0
    )
    return transform(
        matches,
        lambda match: coalesce(
            *(
                when(match.rlike(f"^{pattern}$"), idx)
                for idx, pattern in enumerate(patterns)
            )
        ),
    )


def scan_licenses(docs: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK) -> DataFrame:
    """Scan each document's full text and add columns describing the licenses it declares.

    ``licenses`` lists the distinct licenses in order of appearance, and ``sentence_ids`` the matched sentence patterns.
    ``license`` and ``family`` give the effective license: the most restrictive grant, or "all rights reserved" if that
    is the only declaration. Ties go to the earlier rule. A mere mention of a license does not count as a declaration.

    Texts without a declaration, including null and empty ones, get two empty arrays, a null ``license`` and the family
    ``none``. Rows are scanned independently, so IDs may be null or duplicated. Empty input returns an empty result.
    """
    license_names = lit([rule.license for rule in rulebook.rules])
    families = lit([rule.family for rule in rulebook.rules])
    rule_precedence = sorted(
        range(len(rulebook.rules)),
        key=lambda idx: FAMILIES.index(rulebook.rules[idx].family),
    )
    effective_rule_idx = get(array_intersect(lit(rule_precedence), "rules"), 0)
    return (
        docs.select(
            pack_row(docs.columns, without=LICENSE_COLUMNS),
            lower(text_or_empty()).alias("lowered"),
        )
        .select(
            "row", _sentence_id_sequence(col("lowered"), rulebook).alias("sequence")
        )
        .withColumn("rules", _match_rules(col("sequence"), rulebook))
        .select(
            "row.*",
            get(license_names, effective_rule_idx).alias("license"),
            coalesce(get(families, effective_rule_idx), lit("none")).alias("family"),
            array_distinct(
                transform("rules", lambda idx: get(license_names, idx))
            ).alias("licenses"),
            F.filter(
                split("sequence", " "), lambda name: ~name.isin("", OTHER_SENTENCE)
            ).alias("sentence_ids"),
        )
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's declared licenses, effective license and matched sentence IDs."""
    return scan_licenses(read_documents(spark, tables)).select(
        "doc_id", *LICENSE_COLUMNS
    )
