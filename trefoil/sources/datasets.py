"""Edge lists partitioned under one root: `<root>/dataset=<name>/file_name=<name>/<parts>`.

A logical file is a directory of part files, so no single task has to write or read a large file.
Names that are not short, plain ASCII are hashed in partition paths, and the original names are
stored in a small mapping table under `<root>/_names`.
"""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    when,
)

from trefoil.functions.literals import literal_table
from trefoil.runtime import folders
from trefoil.runtime.joins import lookup_endpoints, skew_join
from trefoil.runtime.staging import materialize, stage
from trefoil.sources.edge_list import malformed_line_error, parse_lines

FILE_KEY = ("dataset", "file_name")
LINE_KEY = (*FILE_KEY, "line_no")

_FILES_SCHEMA = "line string, dataset string, file_name string"
_LINES_PER_PARTITION = 250_000
_NAME_MAPPING_TABLE = "_names/table"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,63}\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_line_files(lines: DataFrame, root: str) -> None:
    """Append `(dataset, file_name, line_no, line)` rows to `root` as text files."""
    # Text readers strip a byte order mark at the start of a part file; double it to preserve it.
    escaped_line = regexp_replace(
        "line", f"\\A{_BYTE_ORDER_MARK}", _BYTE_ORDER_MARK * 2
    )
    partitioned = (
        _encode_partition_names(lines, root, FILE_KEY)
        .repartition(*FILE_KEY, expr(f"line_no div {_LINES_PER_PARTITION}"))
        .sortWithinPartitions(*LINE_KEY)
        .select(*FILE_KEY, escaped_line.alias("line"))
    )
    partitioned.write.mode("append").partitionBy(*FILE_KEY).text(root)


def read_line_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under `root` as `(line, dataset, file_name)`."""
    if folders.exists(spark, root) and not folders.exists(spark, f"{root}/[^_.]*"):
        return literal_table(spark, _FILES_SCHEMA)
    lines = spark.read.schema(_FILES_SCHEMA).text(root, lineSep="\n")
    return restore_original_names(_restore_lines(lines), root)


def stream_line_files(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream files as they arrive under `root`, passing `options` to Spark's file source.

    Hashed partition names are not decoded. Apply `restore_original_names` to each micro-batch
    to recover them.
    """
    reader = spark.readStream.schema(_FILES_SCHEMA).options(**options)
    return _restore_lines(reader.text(root, lineSep="\n"))


def restore_original_names(
    df: DataFrame, root: str, columns: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Replace hashed partition names in `columns` with the originals recorded under `root`."""
    spark = df.sparkSession
    path = f"{root}/{_NAME_MAPPING_TABLE}"
    if not folders.exists(spark, path):
        return df
    mapping = stage(
        spark.read.schema("folder string, name string").parquet(path).distinct()
    )
    restored = {column: coalesce(f"{column}_name", column) for column in columns}
    return (
        lookup_endpoints(df, mapping, columns, "left")
        .withColumns(restored)
        .select(*df.columns)
    )


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing regular file or the directory of one logical file."""
    if PurePosixPath(path).name.startswith("file_name="):
        return folders.exists(spark, path)
    return folders.is_file(spark, path)


def read_datasets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read and validate all datasets in one job; a malformed line rejects only its own dataset.

    Returns the `(dataset, src, dst)` rows of the valid datasets, and a `(dataset, error)` row
    that shows a malformed line for each rejected dataset.
    """
    error = when(isnotnull("problem"), malformed_line_error()).alias("error")
    lines = parse_lines(read_line_files(spark, root))
    parsed = materialize(lines.select("dataset", "src", "dst", error))
    invalid_df = parsed.where("error IS NOT NULL")
    rejected = stage(invalid_df.groupBy("dataset").agg(F.min("error").alias("error")))
    edges = skew_join(parsed.drop("error"), rejected, ["dataset"], "left_anti")
    return edges, rejected.frame


def load_with_quarantine(
    lines: DataFrame, edges_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to an edge table and malformed lines, unchanged, to a quarantine table.

    Lines already in a table are skipped, so a load can be rerun or resumed without creating
    duplicates. Returns both tables as stored; each is partitioned by dataset.
    """
    parsed = materialize(
        parse_lines(lines).withColumn("line", expr("if(problem IS NULL, NULL, line)"))
    )
    valid_df = parsed.where("problem IS NULL").select(*LINE_KEY, "src", "dst")
    invalid_df = parsed.where("problem IS NOT NULL").select(
        *LINE_KEY, "line", "problem"
    )
    return _append_missing(valid_df, edges_path), _append_missing(
        invalid_df, quarantine_path
    )


def _append_missing(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession

    def read_target() -> DataFrame:
        target_df = spark.read.schema(df.schema).parquet(path)
        return restore_original_names(target_df, path, ["dataset"]).select(*df.columns)

    new_rows = df
    if folders.exists(spark, path):
        new_rows = df.join(read_target(), list(LINE_KEY), "left_anti")
    writer = _encode_partition_names(new_rows, path, ["dataset"]).write
    writer.mode("append").partitionBy("dataset").parquet(path)
    return read_target()


def _restore_lines(lines: DataFrame) -> DataFrame:
    has_escaped_bom = col("line").startswith(_BYTE_ORDER_MARK * 2)
    line = when(has_escaped_bom, expr("substring(line, 2)")).otherwise(col("line"))
    return lines.withColumn("line", line)


def _encode_partition_names(
    df: DataFrame, root: str, columns: Sequence[str]
) -> DataFrame:
    """Hash values in `columns` that are not safe directory names, and record the mapping."""
    names = (
        df.select(*columns).distinct().select(explode(array(*columns)).alias("name"))
    )
    unsafe = names.where(~col("name").rlike(_SAFE_NAME_PATTERN))
    if not unsafe.isEmpty():
        mapping = unsafe.distinct().select(
            _encode_partition_name("name").alias("folder"), "name"
        )
        mapping.write.mode("append").parquet(f"{root}/{_NAME_MAPPING_TABLE}")
    return df.withColumns(
        {column: _encode_partition_name(column) for column in columns}
    )


def _encode_partition_name(column: str) -> Column:
    digest = concat(lit("~"), sha2(column, 256))
    return when(col(column).rlike(_SAFE_NAME_PATTERN), col(column)).otherwise(digest)
