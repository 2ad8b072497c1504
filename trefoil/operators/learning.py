"""Spark ML models trained on triangle features.

Features depend only on graph structure, never on id values. Rows marked `held_out` are scored
but excluded from training.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, transform

from trefoil.functions.literals import literal_array
from trefoil.functions.measures import choose_two, clustering
from trefoil.operators.clustering import neighborhoods
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import Graph
from trefoil.operators.neighbors import pair_structure
from trefoil.operators.triangles import count_vertex_triangles
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.blocks import num_blocks_for_table
from trefoil.runtime.joins import skew_join
from trefoil.runtime.ordering import with_position
from trefoil.runtime.staging import frees_intermediates, materialize, stage

_VERTEX_FEATURES = (
    "int(degree = 0)",
    "int(degree = 1)",
    "log1p(degree)",
    "log1p(triangles)",
    "log1p(triangles / greatest(degree, 1))",
    "clustering",
    "neighbor_log_degrees / greatest(degree, 1)",
    "log1p(neighbor_degrees / greatest(degree, 1))",
)
_PAIR_FEATURES = (
    "int(adjacent)",
    "log1p(common_neighbors)",
    "log1p(adamic_adar)",
    "jaccard",
    "log1p(least(src_degree, dst_degree))",
    "log1p(greatest(src_degree, dst_degree))",
)
# Graph-level features, aggregated over each graph's vertices.
_GRAPH_FEATURES = {
    "log_vertices": "ln(count(*))",
    "log_mean_degree": "ln(avg(degree))",
    "degree_spread": "stddev_pop(ln(degree))",
    "hub_reach": "max(degree) / count(*)",
    "leaf_share": "avg(int(degree = 1))",
    "triangle_share": "avg(int(triangles > 0))",
    "log_mean_triangles": "log1p(avg(triangles))",
    "mean_clustering": "avg(clustering)",
    "transitivity": "sum(triangles) / greatest(sum(wedges), 1)",
}
_ROLE_FEATURES = ("log1p(degree)", "log1p(triangles)", "clustering")


@frees_intermediates
def spam_scores(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return spam probabilities `(vertex, score)` for each `(vertex, is_spam, held_out)` profile."""
    vertex_stats = neighborhoods(Graph.from_edges(edges))
    joined = profiles.select("vertex", "is_spam", "held_out").join(
        vertex_stats, "vertex", "left"
    )
    examples = joined.fillna(0).withColumn("clustering", clustering())
    return _predict_probabilities(examples, "vertex", _VERTEX_FEATURES, "is_spam")


@frees_intermediates
def link_scores(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the probability of `linked` as `(pair_id, score)` for pairs with distinct endpoints."""
    examples = pair_structure(
        edges, pairs.select("pair_id", *ENDPOINTS, "linked", "held_out")
    )
    return _predict_probabilities(examples, "pair_id", _PAIR_FEATURES, "linked")


@frees_intermediates
def classify_graphs(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(graph_id, predicted_kind)` for each graph with at least one edge.

    `labels` holds `(graph_id, kind, held_out)`. Predictions are null only if there are no
    training labels.
    """
    graphs = Graph.from_edges(edges.where("graph_id IS NOT NULL"), ["graph_id"])
    vertices = count_vertex_triangles(graphs).withColumns(
        {"clustering": clustering(), "wedges": choose_two("degree", "double")}
    )
    train_labels = labels.where("NOT held_out").select("graph_id", "kind")
    graph_features = aggregate(vertices, ["graph_id"], **_GRAPH_FEATURES).join(
        train_labels, "graph_id", "left"
    )
    examples = materialize(graph_features)
    train_df = examples.where("kind IS NOT NULL")

    ranked = with_position(train_df.select("kind").distinct(), [], ["kind"])
    label_index = stage(
        ranked.selectExpr("kind", "position - 1 AS label"), only="min(kind)"
    )
    if label_index.rows < 2:
        constant_prediction = lit(label_index.totals["only"]).cast("string")
        return examples.select("graph_id", constant_prediction.alias("predicted_kind"))
    margins = _fit_margins(
        skew_join(train_df, label_index, ["kind"]), [*_GRAPH_FEATURES], "multinomial"
    )
    predictions = examples.withColumn("margins", margins).selectExpr(
        "graph_id", "array_position(margins, array_max(margins)) - 1 AS label"
    )
    return skew_join(predictions, label_index, ["label"]).selectExpr(
        "graph_id", "kind AS predicted_kind"
    )


@frees_intermediates
def vertex_roles(edges: DataFrame, roles: int = 5, seed: int = 0) -> DataFrame:
    """Return `(vertex, degree, triangles, role_id)` using k-means on standardised features.

    Vertices with the same degree and triangle count are aggregated into one weighted point.
    This greatly reduces the training set and guarantees that they are assigned the same role.
    """
    key_cols = ["degree", "triangles"]
    vertices = materialize(count_vertex_triangles(Graph.from_edges(edges)))
    stddev_exprs = {}
    for index, feature in enumerate(_ROLE_FEATURES):
        mean = f"sum({feature} * weight) / sum(weight)"
        variance = f"sum(pow({feature}, 2) * weight) / sum(weight) - pow({mean}, 2)"
        # Cast to single precision to mask rounding differences caused by summation order.
        stddev_exprs[f"spread{index}"] = f"float(sqrt(greatest({variance}, 1e-12)))"
    weighted = aggregate(vertices, key_cols, weight="count(*)").withColumn(
        "clustering", clustering()
    )
    points = stage(weighted, **stddev_exprs)
    if points.rows < 2:
        return vertices.withColumn("role_id", lit(0))

    scaled_features = [
        f"{f} / {points.totals[name]}D" for f, name in zip(_ROLE_FEATURES, stddev_exprs)
    ]
    # Partition and sort deterministically so that the seeded initialisation is reproducible.
    train_df = points.frame.repartition(
        num_blocks_for_table(points), *key_cols
    ).sortWithinPartitions(*key_cols)
    estimator = KMeans(k=roles, seed=seed, weightCol="weight", solver="row")
    model = estimator.fit(_with_feature_vector(train_df, scaled_features))
    predictions = model.transform(_with_feature_vector(points.frame, scaled_features))
    role_lookup = stage(predictions.selectExpr(*key_cols, "prediction AS role_id"))
    return skew_join(vertices, role_lookup, key_cols).select(
        "vertex", *key_cols, "role_id"
    )


def _predict_probabilities(
    df: DataFrame, key_col: str, features: Sequence[str], label_col: str
) -> DataFrame:
    """Score each row with the probability that `label_col` is true.

    If either class is missing from the training data, all rows get the smoothed positive rate.
    """
    feature_exprs = [
        f"{feature} AS feature{index}" for index, feature in enumerate(features)
    ]
    examples = stage(
        df.selectExpr(
            key_col, f"if(held_out, NULL, int({label_col})) AS label", *feature_exprs
        ),
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
    )
    positives = examples.totals["positives"]
    negatives = examples.totals["negatives"]
    if not (positives and negatives):
        smoothed_rate = (positives + 1) / (positives + negatives + 2)
        return examples.frame.select(key_col, lit(smoothed_rate).alias("score"))
    train_df = examples.frame.where("label IS NOT NULL")
    log_odds = _fit_margins(train_df, examples.frame.columns[2:], "binomial")[0]
    return examples.frame.select(key_col, (1 / (1 + exp(-log_odds))).alias("score"))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = expr(f"cast(array({', '.join(features)}) AS array<double>)")
    return df.withColumn("features", array_to_vector(feature_array))


def _fit_margins(train_df: DataFrame, features: Sequence[str], family: str) -> Column:
    """Fit a logistic regression and return its margins as a native Spark array expression."""
    estimator = LogisticRegression(family=family, regParam=0.01, maxIter=25, tol=1e-4)
    model = estimator.fit(_with_feature_vector(train_df, features))
    coefficients = zip(
        model.coefficientMatrix.toArray().tolist(), model.interceptVector.toArray()
    )
    class_params = literal_array(
        "weights array<double>, intercept double", coefficients
    )

    def compute_margin(params: Column) -> Column:
        terms = (
            params.weights[index] * col(name) for index, name in enumerate(features)
        )
        return sum(terms, params.intercept)

    return transform(class_params, compute_margin)
