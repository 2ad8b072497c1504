"""Jobs that score links, vertices and whole graphs using triangle-based features."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import embeddings, learning, neighbors, suggestions
from trefoil.plans.inputs import SEED, graph_edges
from trefoil.sources.tables import load_table


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs by common neighbours, Jaccard similarity and Adamic-Adar index."""
    pairs = load_table(spark, data_dir, "candidate_pairs")
    return neighbors.score_pairs(graph_edges(spark, data_dir), pairs)


def suggest_closing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new edges per vertex, each closing at least three triangles."""
    return suggestions.suggest_closing_edges(
        graph_edges(spark, data_dir), count=5, min_common=3
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict link acceptance and score all candidate pairs."""
    pairs = load_table(spark, data_dir, "candidate_pairs")
    return learning.link_scores(graph_edges(spark, data_dir), pairs)


def spam_vertex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on local graph features and score all vertex profiles."""
    profiles = load_table(spark, data_dir, "vertex_profiles")
    return learning.spam_scores(graph_edges(spark, data_dir), profiles)


def classify_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a graph classifier on structural features and predict a label for every graph."""
    edges = load_table(spark, data_dir, "subgraph_edges")
    return learning.classify_graphs(
        edges, load_table(spark, data_dir, "subgraph_labels")
    )


def vertex_roles(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cluster vertices into five roles by degree, triangle count and clustering coefficient."""
    return learning.vertex_roles(graph_edges(spark, data_dir), roles=5, seed=seed)


def triangle_vertex_embeddings(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Learn low-dimensional embeddings that are similar for vertices that share triangles."""
    return embeddings.vertex_embeddings(graph_edges(spark, data_dir), seed=seed)
