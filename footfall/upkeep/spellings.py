"""Map search keywords to their canonical spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, over
from footfall.functions.keywords import with_normalised_keyword
from footfall.functions.kinds import IS_SEARCH
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.operators.ranking import rank_all
from footfall.sources.staging import stage

_PATTERN_COLUMNS = ["digits", "head", "tail"]


def build_spelling_map(
    log: DataFrame, min_length: int = 4, min_ratio: int = 5
) -> DataFrame:
    """Return each keyword with its normalized ``form`` (NFKC, lowercase, single spaces) and canonical ``spelling``.

    The spelling is the most searched form within one edit that has the same digits, provided it has at least
    ``min_ratio`` times as many searches and both have at least ``min_length`` code points. Otherwise it is the form
    itself.
    """
    search_counts = (
        log.filter(IS_SEARCH)
        .groupBy(*named_columns(keyword="search_keyword"))
        .agg(*named_columns(searches="count(*)"))
    )
    keywords = stage(with_normalised_keyword(search_counts, "keyword"))
    forms = keywords.groupBy("form").agg(*named_columns(weight="sum(searches)"))
    forms = stage(rank_all(forms, ["weight DESC", "form"], "place", "BIGINT"))

    best_neighbours = _find_most_frequent_neighbours(
        forms.filter(f"length(form) >= {min_length:d}"), min_ratio
    )
    corrections = (
        lookup_join(
            best_neighbours,
            forms.toDF("spelling", "spelling_searches", "best_place"),
            ["best_place"],
            keep=stage,
        )
        .join(forms.hint("merge"), "place", "right")
        .selectExpr("*", f"spelling_searches >= {min_ratio:d} * weight AS is_corrected")
    )
    return keywords.join(corrections.hint("merge"), "form").selectExpr(
        *keywords.columns,
        "IF(is_corrected, spelling, form) AS spelling",
        "IF(is_corrected, spelling_searches, weight) AS spelling_searches",
    )


def _find_most_frequent_neighbours(forms: DataFrame, min_ratio: int) -> DataFrame:
    """Map each form's rank (``place``) to the best rank (``best_place``) within one edit, including its own.

    To avoid pairwise comparisons, forms frequent enough to be a correction are indexed by edit pattern. The index
    keeps only the top-ranked form per pattern, and each form is joined to it on its own patterns.
    """
    digits_hash = "xxhash64(regexp_replace(form, '[^0-9]+', ''))"
    forms = forms.select(
        "*", *named_columns(digits=digits_hash, letters="length(form)")
    )
    frequent_forms = forms.filter(f"weight >= {min_ratio:d}")
    blocking_keys = frequent_forms.selectExpr(
        "digits", "explode(sequence(letters - 1, letters + 1)) AS letters"
    ).distinct()
    candidates = lookup_join(
        forms, stage(blocking_keys), ["digits", "letters"], "left_semi", spread="place"
    )

    pattern_index = stage(
        _generate_edit_patterns(frequent_forms)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(*named_columns(best_place="min(place)"))
    )
    # Force a sort-merge join: Spark sizes the patterns like their forms and would broadcast three rows per code point.
    matches = _generate_edit_patterns(candidates).join(
        pattern_index.hint("merge"), _PATTERN_COLUMNS
    )
    return matches.groupBy("place").agg(*named_columns(best_place="min(best_place)"))


def _generate_edit_patterns(forms: DataFrame) -> DataFrame:
    """Hash the prefix (``head``) and suffix (``tail``) around each edit. Forms within one edit share a pattern.

    A prefix hash is the XOR of its code points' hashes, each including the offset from the start; a suffix hash uses
    offsets from the end. All are derived from a running XOR, so the cost is linear in the length of the form.
    """
    # Append a line feed, which no form contains, as a sentinel so the position after the last code point gets a row.
    code_points = forms.repartition(get_shuffle_partitions(forms), "place").selectExpr(
        "place",
        "digits",
        "letters",
        "posexplode(split(concat(form, '\\n'), '')) AS (at, point)",
    )
    ordered_window = over(["place"], ["at"])
    cumulative_window = over(["place"], ["at"], "ROWS UNBOUNDED PRECEDING")
    head_char_hash = "xxhash64(at, point)"
    tail_char_hash = "xxhash64(letters - at, point)"
    context_columns = named_columns(
        before=f"bit_xor({head_char_hash}) {cumulative_window} ^ {head_char_hash}",
        after=f"bit_xor({tail_char_hash}) {over(['place'])} ^ bit_xor({tail_char_hash}) {cumulative_window}",
        next_point=f"lead(point) {ordered_window}",
    )
    deletion_pattern = "before, after"
    insertion_pattern = f"before, after ^ {tail_char_hash}"
    unordered_pair_hash = (
        "xxhash64(least(point, next_point), greatest(point, next_point))"
    )
    transposition_pattern = f"before ^ {unordered_pair_hash}, after ^ xxhash64(letters - at - 1, next_point)"
    patterns_expr = f"stack(3, {deletion_pattern}, {insertion_pattern}, {transposition_pattern}) AS (head, tail)"
    return code_points.select("*", *context_columns).selectExpr(
        "place", "digits", patterns_expr
    )
