"""Read the built-in jobs' Parquet input tables and write result tables."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.functions.coloring import Coloring

SCHEMAS = {
    "graph_edges": "src bigint, dst bigint",
    "subgraph_edges": "graph_id bigint, src bigint, dst bigint",
    "subgraph_labels": "graph_id bigint, kind string, held_out boolean",
    "edge_lines": "dataset string, file_name string, line_no bigint, line string",
    "edge_events": (
        "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz,"
        " op string, src bigint, dst bigint"
    ),
    "vertex_profiles": "vertex bigint, segment string, is_spam boolean, held_out boolean",
    "group_members": "group_id bigint, vertex bigint",
    "candidate_pairs": "pair_id bigint, src bigint, dst bigint, linked boolean, held_out boolean",
    "trial_colorings": "trial bigint, a bigint, b bigint",
    "run_requests": "request_id bigint, colors int, repetitions int, mode_flag int, dataset string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_colorings(spark: SparkSession, data_dir: str, colors: int) -> list[Coloring]:
    """Load the stored random coefficients as colorings with `colors` colors, in trial order."""
    coefficients = load_table(spark, data_dir, "trial_colorings").collect()
    return [Coloring(colors, a, b, trial=trial) for trial, a, b in sorted(coefficients)]


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
