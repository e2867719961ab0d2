"""Graph analyses over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.graphs import browsing, communities, components, walks
from footfall.operators.sampling import DEFAULT_SEED
from footfall.sources.shop import Shop


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the click transition graph."""
    return walks.pagerank(Shop.in_folder(spark, data_dir).actions)


def product_order_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing onward from each product ends in an order."""
    return walks.compute_order_probabilities(Shop.in_folder(spark, data_dir).actions)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions to identify households and shared devices."""
    return components.find_account_groups(Shop.in_folder(spark, data_dir).log)


def product_communities(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Detect product communities from click transitions alone, as an independent check on the category tree."""
    edges = browsing.to_undirected_edges(
        browsing.count_product_transitions(Shop.in_folder(spark, data_dir).actions)
    )
    return communities.find_communities(edges, seed=seed)
