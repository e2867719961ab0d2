"""Derive a product catalog from the product-category pairs in the action log, as the inputs have no product table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.joins import lookup_join
from footfall.sources.folders import Folder
from footfall.sources.versioned import replace_table


def sightings(actions: DataFrame) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid product, with its logged category, if any.

    Product and category arrays are matched by position. If their lengths differ, the category is null.
    """

    def build_struct_expr(kind: str, products: str, categories: str) -> str:
        return f"struct('{kind}' AS kind, {products} AS products, {categories} AS categories)"

    def build_list_struct_expr(kind: str) -> str:
        products = f"{kind}_product_ids"
        categories = f"{kind}_category_ids"
        return build_struct_expr(
            kind,
            products,
            f"IF(size({categories}) = size({products}), {categories}, NULL)",
        )

    event_structs = (
        build_struct_expr(
            "click", "array(click_product_id)", "array(click_category_id)"
        ),
        build_list_struct_expr("order"),
        build_list_struct_expr("pay"),
    )
    base_columns = ("date", "session_id", "action_time")
    return (
        actions.selectExpr(*base_columns, f"inline(array({', '.join(event_structs)}))")
        .selectExpr("*", "posexplode(products) AS (place, product_id)")
        .filter("product_id IS NOT NULL")
        .selectExpr(
            *base_columns,
            "kind",
            "product_id",
            "categories[place] AS named_category_id",
        )
    )


def derive_catalog(actions: DataFrame, folder: Folder) -> DataFrame:
    """Write and return the ``products`` table, assigning each product its most frequently logged category.

    Product events logged with a different category are written to ``misfiled``.
    """
    product_events = sightings(actions)
    per_category = product_events.groupBy("product_id", "named_category_id").agg(
        *named_columns(
            times="count(*)",
            first_seen="min(action_time)",
            last_seen="max(action_time)",
        )
    )
    per_product = per_category.groupBy("product_id").agg(
        *named_columns(
            main="min(IF(named_category_id IS NULL, NULL, struct(-times AS minus_times, named_category_id AS id)))",
            categories="sort_array(collect_list(named_category_id))",
            sightings="sum(times)",
            unfiled="sum(IF(named_category_id IS NULL, times, 0))",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )
    products = replace_table(
        per_product.selectExpr(
            "product_id",
            "main.id AS category_id",
            "array_except(categories, array(main.id)) AS other_category_ids",
            "sightings",
            "sightings - unfiled + coalesce(main.minus_times, 0) AS misfiled",
            "unfiled",
            "first_seen",
            "last_seen",
        ),
        folder / "products",
    )
    multi_category_products = products.filter("misfiled > 0").select(
        "product_id", "category_id"
    )
    candidate_events = lookup_join(
        product_events, multi_category_products, ["product_id"], spread="session_id"
    )
    replace_table(
        candidate_events.filter("named_category_id <> category_id"), folder / "misfiled"
    )
    return products
