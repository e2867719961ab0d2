"""Autocomplete suggestions for the search box."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.functions.keywords import with_normalised_keyword
from footfall.functions.kinds import HAS_SESSION, IS_SEARCH
from footfall.operators.ranking import rank_all, top_rows
from footfall.sources.staging import stage


def completions(log: DataFrame, min_sessions: int = 3, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` normalised keywords for each ``prefix``, ranked by session count.

    A keyword is eligible if at least ``min_sessions`` sessions searched for it, and ``candidates`` counts all eligible
    matches. Extensions of a prefix with a single candidate are omitted, so clients should use the longest prefix match.
    """
    searches = with_normalised_keyword(
        log.filter(f"{IS_SEARCH} AND {HAS_SESSION}"), "search_keyword"
    )
    session_counts = searches.groupBy("form").agg(
        *named_columns(sessions="count(DISTINCT session_id)")
    )
    # Materialise the counts first so the empty-keyword filter is not pushed down, normalising every search twice.
    eligible = stage(session_counts.filter(f"sessions >= {min_sessions:d}")).filter(
        "form <> ''"
    )
    exploded = stage(_with_unique_prefix_length(eligible)).selectExpr(
        "*", "explode(sequence(1, telling_length)) AS letters"
    )
    prefixes = exploded.selectExpr(
        "left(form, letters) AS prefix", "form AS suggestion", "sessions"
    )

    top_suggestions = top_rows(
        prefixes, ["prefix"], ["sessions DESC", "suggestion"], limit, "suggestion_rank"
    )
    counts = prefixes.groupBy("prefix").agg(*named_columns(candidates="count(*)"))
    return top_suggestions.join(counts, "prefix").select(
        "prefix", "suggestion_rank", "suggestion", "sessions", "candidates"
    )


def _with_unique_prefix_length(keywords: DataFrame) -> DataFrame:
    """Add each keyword's shortest unique prefix length in code points, to avoid emitting every prefix of a long one.

    A keyword's longest common prefix is always with one of its two neighbours in sort order, so only they are compared.
    """
    ranked = rank_all(keywords, ["form"], "place", "BIGINT")
    neighbours = ranked.selectExpr(
        "form AS neighbour", "explode(array(place - 1, place + 1)) AS place"
    )
    char_matches = (
        "zip_with(split(form, ''), split(neighbour, ''), (own, other) -> own <=> other)"
    )
    first_mismatch = f"coalesce(max(array_position({char_matches}, false)), 1)"
    return (
        ranked.join(neighbours, "place", "left")
        .groupBy("place", *keywords.columns)
        .agg(
            *named_columns(telling_length=f"int(least({first_mismatch}, length(form)))")
        )
    )
