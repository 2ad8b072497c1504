"""Edge-list text format: one `integer,integer` line per edge, without a header.

Spark's CSV reader is not strict enough for this format: it skips blank lines, accepts quotes
and does not detect malformed rows during a plain `count()`.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, format_string, isnull, raise_error, when

from trefoil.functions import parsing


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column, adding `src`, `dst` and `problem`.

    Valid lines have both endpoints and a null `problem`. Malformed lines have null endpoints and
    a `problem` of 'blank', 'field_count', 'not_integer' or 'out_of_range'.
    """
    is_edge = col("_shaped")
    in_range = expr("src IS NOT NULL AND dst IS NOT NULL")
    reason = when(~is_edge, parsing.malformed_reason("line")).when(
        ~in_range, "out_of_range"
    )
    return (
        lines.withColumn("_shaped", parsing.is_edge_line("line"))
        .withColumn("src", when(is_edge, parsing.field("line", 1)))
        .withColumn("dst", when(is_edge, parsing.field("line", -1)))
        .withColumn("problem", reason)
        .withColumns(
            {endpoint: when(in_range, col(endpoint)) for endpoint in ("src", "dst")}
        )
        .drop("_shaped")
    )


def malformed_line_error() -> Column:
    """Build the error message for a malformed row from `parse_lines`."""
    return format_string("Malformed edge line (%s): '%s'", "problem", "line")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as `(src, dst)`, one row per line.

    A malformed line fails any action on the result with an error that shows the line. The check
    is a filter, so that column pruning cannot remove it.
    """
    parsed = parse_lines(spark.read.text(path).selectExpr("value AS line"))
    is_valid = when(isnull("problem"), True).otherwise(
        raise_error(malformed_line_error())
    )
    return parsed.where(is_valid).select("src", "dst")


def edge_list_writer(edges: DataFrame) -> DataFrameWriter:
    """Return a text writer for edges with non-null endpoints. The caller sets the mode and path."""
    valid_edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    return valid_edges.selectExpr("concat(src, ',', dst) AS line").write.format("text")
