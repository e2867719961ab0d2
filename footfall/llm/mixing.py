"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size word blocks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over
from footfall.llm.frames import carrying, restore_columns, settle, workspace
from footfall.llm.words import word_count, extract_word_ranges
from footfall.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return every document with its sampled word ``spans``, plus ``size``, ``source_size`` and ``target``.

    The word budget is ``share`` times the corpus size, divided among the sources by ``weights``: either a mapping by
    source name (0 if missing), or a list that is cycled over the sources in code point order, nulls last. Each source
    is capped at ``max_epochs`` times its word count, and any shortfall is redistributed among the others.

    The budget is allocated in blocks of ``block_words``. Sainte-Lague assigns a whole number of blocks to each source,
    then to each of its shards of about ``shard_words``, so a skewed source is spread over many tasks. Each shard treats
    its documents as a circular sequence in seeded order, and samples its quota of consecutive blocks from a seeded
    start block. This gives a uniform sample that splits at most two documents per shard. A span holds ``start`` and
    ``end`` word offsets, and a document sampled twice has two spans. A source's sampled word count is within one block
    of its target, so very small sources need a smaller ``block_words``.

    ``size`` defaults to the word count of the ``text`` column. A document without words has size 0 and no spans. Null
    sources and ids are treated as ordinary values, and duplicate rows are counted separately. The result depends only
    on the rows and the seed. Very long texts are counted in full, and empty input gives empty output. Other columns
    pass through unless they collide with an output column.
    """
    n_words = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col(source_column).cast("string").alias("name"))
    rows = carrying(docs, id=F.col(id_column), source=source, size=n_words)
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))

    with workspace(docs.sparkSession) as materialize:
        sizes = materialize(rows.select("source", "size", "draw"))
        targets = _compute_source_targets(
            sizes.groupBy("source").agg(*named_columns(source_size="sum(size)")),
            weights,
            share,
            max_epochs,
        )
        total_blocks = f"CAST(round(sum(target) OVER () / {block_words}) AS BIGINT)"
        sources = targets.select(
            "*",
            *named_columns(
                seats=total_blocks, shards=f"source_size DIV {shard_words} + 1"
            ),
        )
        sources = settle(allocate_sainte_lague(sources, [], "source", "target"))
        shards = _assign_shards(sizes, sources, sizes).groupBy(
            "source", "shard", "seats"
        )
        quotas = settle(
            allocate_sainte_lague(
                shards.agg(*named_columns(shard_size="sum(size)")),
                ["source"],
                "shard",
                "shard_size",
            )
        )
        rows = _assign_shards(rows, sources.drop("seats"), sizes)

    shard_window = over(
        ["source", "shard"], ["draw", "id", "size"], "ROWS UNBOUNDED PRECEDING"
    )
    with_offsets = rows.selectExpr("*", f"sum(size) {shard_window} - size AS offset")
    return restore_columns(
        with_offsets.join(quotas, ["source", "shard"]),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        spans=_select_spans(block_words, max_epochs, seed),
    )


def materialise_mixture(plan: DataFrame, text_column: str = "text") -> DataFrame:
    """Explode the output of ``plan_mixture`` into one row per span, replacing the text with that span's words."""
    rows = carrying(plan, size=F.col("size"), span=F.explode("spans"))
    text = F.col("row")[text_column]
    span = F.col("span")
    span_text = F.when(span.end - span.start == F.col("size"), text).otherwise(
        extract_word_ranges(text, F.array(span))
    )
    return restore_columns(rows, **{text_column: span_text}).drop("spans")


def allocate_sainte_lague(
    parties: DataFrame, group_by: Sequence[str], name_column: str, votes_column: str
) -> DataFrame:
    """Apportion each group's ``seats`` among its parties, replacing the group total with each party's allocation.

    Seats go to the highest quotients ``votes / 1, 3, 5, ...``, with ties broken by ascending ``name_column``. With n
    parties, the divisor is bounded by those for n/2 fewer and n/2 more seats. Most seats are therefore guaranteed, and
    only about four per party need to be exploded and ranked, regardless of the total.
    """
    vote_share = (
        f"coalesce(try_divide({votes_column}, sum({votes_column}) {over(group_by)}), 0)"
    )
    margin = f"count(*) {over(group_by)} / 2"
    bounds = named_columns(
        sure=f"greatest(floor({vote_share} * (seats - {margin}) - 0.5), 0)",
        most=f"ceil({vote_share} * (seats + {margin}) + 0.5)",
    )
    candidate_seats = (
        parties.select("*", *bounds)
        .selectExpr("*", f"seats - sum(sure) {over(group_by)} AS vacant")
        .selectExpr("*", "explode(sequence(sure + 1, most)) AS seat")
        .selectExpr(
            "*",
            f"row_number() {over(group_by, [f'{votes_column} / (2 * seat - 1) DESC', name_column])} <= vacant AS won",
        )
    )
    party_columns = [column for column in parties.columns if column != "seats"]
    return candidate_seats.groupBy(*party_columns).agg(
        *named_columns(seats="min(sure) + count_if(won)")
    )


def _compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its supply.

    Sources saturate in order of supply per weight. Each source yields a candidate level by assuming that all earlier
    sources are saturated. No candidate exceeds the true level and one equals it, so the true level is their maximum.
    """
    order = ["try_divide(supply, weight)", "source"]
    preceding_supply = (
        f"sum(supply) {over([], order, 'ROWS UNBOUNDED PRECEDING')} - supply"
    )
    remaining_weight = f"sum(weight) {over([], [f'{term} DESC' for term in order], 'ROWS UNBOUNDED PRECEDING')}"
    return (
        sources.withColumn("weight", _build_weight_column(weights))
        .selectExpr("*", f"if(weight > 0, {max_epochs} * source_size, 0) AS supply")
        .selectExpr(
            "*",
            f"try_divide({share}D * sum(source_size) OVER () - ({preceding_supply}), {remaining_weight}) AS level",
        )
        .selectExpr(
            "source",
            "source_size",
            "least(CAST(supply AS DOUBLE), weight * max(level) OVER ()) AS target",
        )
    )


def _build_weight_column(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        sources = F.array(
            *(F.struct(F.lit(name).cast("string").alias("name")) for name in weights)
        )
        return F.lit([0.0, *values])[
            F.array_position(sources, F.col("source")).cast("int")
        ]
    return F.lit(values)[
        F.expr(
            f"(row_number() OVER (ORDER BY source.name NULLS LAST) - 1) % {len(values)}"
        )
    ]


def _assign_shards(rows: DataFrame, sources: DataFrame, sizes: DataFrame) -> DataFrame:
    return lookup_join(rows, sources, ["source"], skew_like=sizes).selectExpr(
        "*", "pmod(draw, shards) AS shard"
    )


def _select_spans(block_words: int, max_epochs: int, seed: int) -> Column:
    """Return a whole-document span per full epoch over the shard, plus the document's overlap with the partial epoch."""
    quota = f"least(seats * {block_words}, {max_epochs} * shard_size)"
    start_offset = f"pmod(xxhash64({seed}, source, shard), ceil(shard_size / {block_words})) * {block_words}"
    full_spans = f"array_repeat(struct(0L AS start, size AS `end`), CAST({quota} DIV shard_size AS INT))"
    partial_spans = f"""transform(
        array({start_offset} - offset, {start_offset} - offset - shard_size),
        at -> struct(greatest(at, 0) AS start, least(at + {quota} % shard_size, size) AS `end`))"""
    return F.expr(
        f"if(size = 0, array(), concat({full_spans}, filter({partial_spans}, span -> span.start < span.`end`)))"
    )
