"""Test line deduplication."""

import random
import re

from footfall.llm import queries
from footfall.llm.lines import drop_shared_lines
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_and_check_passthrough

FOOTER = "All rights reserved."


def test_query_matches_sql_without_python_udfs(spark, corpus):
    result_df = queries.line_dedup(spark, corpus)
    assert assert_matches_sql(queries.line_dedup, result_df, corpus)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_lines_match_brute_force(spark, without_broadcast):
    rng = random.Random(1)
    lines = [
        FOOTER,
        f"\x0b {FOOTER.upper()}\t\r",
        FOOTER[:19],
        "É" * 20,
        "é" * 20,
        "Aé" * 10,
        "aé" * 10,
        "🎁" * 19,
        "",
    ]
    lines += [f"\xa0{FOOTER}", *(f"a rarer line, number {i}" for i in range(40))]
    weights = [9] * 10 + [1] * 40
    texts = {
        doc_id: "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9)))
        for doc_id in range(-9, 50)
    }
    texts[-10] = "\n".join([FOOTER, "short"] * 100_000)
    rows = collect_and_check_passthrough(drop_shared_lines(documents(spark, texts)))
    assert {
        row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in rows
    } == brute_force.line_dedup(texts)


def test_handles_nulls_duplicate_rows_and_output_column_collision(spark):
    shared_line = "this line is in two documents only"
    rows = [
        (None, FOOTER),
        (0, None),
        (1, ""),
        (2, shared_line),
        (2, shared_line),
        (2, FOOTER),
    ]
    rows += [(3, f"{FOOTER}\n{shared_line}"), (4, FOOTER)]
    cleaned_df = drop_shared_lines(
        documents(spark, rows).selectExpr("*", "'stale' AS N_LINES")
    )
    assert rows_of(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, FOOTER, 1, 0),
        (0, None, 1, 0),
        (1, "", 1, 0),
        (2, "", 1, 1),
        (2, shared_line, 1, 0),
        (2, shared_line, 1, 0),
        (3, shared_line, 2, 1),
        (4, FOOTER, 1, 0),
    ]


def test_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
