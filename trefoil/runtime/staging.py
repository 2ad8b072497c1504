"""Stage intermediate results as Parquet tables in the shared checkpoint directory.

A staged table is computed once, survives executor loss and truncates the lineage. Its statistics
are collected during the write, so later steps can choose a strategy based on its actual size.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trefoil.runtime.folders import remove_if_owned, new_scratch_dir

# Per-row overhead in a join's hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64
_VALUE_BYTES = 8

_temp_tables: ContextVar[dict[str, "Staged"] | None] = ContextVar(
    "temporary", default=None
)


@dataclass(frozen=True)
class Staged:
    """A materialized table with its row count, in-memory size and any requested aggregates."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: Mapping[str, Any]
    folder: str

    def where(self, condition: str) -> "Staged":
        """Filter the table, keeping its statistics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *expressions: str) -> "Staged":
        """Select or rename columns, keeping the table's statistics as upper bounds."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def repeat(self, factor: int, expand: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply `expand`, which emits up to `factor` rows per row, and scale the statistics."""
        row_count = factor * self.rows
        size_bytes = factor * self.size_bytes
        return replace(
            self, frame=expand(self.frame), rows=row_count, size_bytes=size_bytes
        )

    def discard(self) -> None:
        """Delete the table's files. Call this only once nothing reads them any more."""
        remove_if_owned(self.frame.sparkSession, self.folder)


def stage(
    frame: DataFrame, *, session: SparkSession | None = None, **totals: str
) -> Staged:
    """Write `frame` to Parquet and read it back, using `session` if given.

    Each keyword in `totals` names a SQL aggregate that is computed during the same pass.
    """
    spark = session or frame.sparkSession
    path = new_scratch_dir(spark, "staged")
    metrics = {
        "_rows": "count(*)",
        "_bytes": f"sum({_row_bytes_sql(frame.schema)})",
        **totals,
    }
    observation = Observation()
    observed = frame.observe(
        observation, *(expr(f"{v} AS {k}") for k, v in metrics.items())
    )
    # Dictionary encoding and heavy compression pay off for text but only slow down writes of IDs.
    has_text = "string" in frame.schema.simpleString()
    writer = observed.write.option("parquet.enable.dictionary", has_text)
    writer.parquet(path, compression="zstd" if has_text else None)

    stats = dict(observation.get)
    row_count = stats.pop("_rows")
    size_bytes = stats.pop("_bytes") or 0
    staged_df = spark.read.schema(frame.schema).parquet(path)
    staged = Staged(staged_df, row_count, size_bytes, stats, path)
    _track(staged)
    return staged


def materialize(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse when its statistics are not needed."""
    return stage(frame).frame


@contextmanager
def temporary_tables() -> Iterator[dict[str, Staged]]:
    """Track the tables staged inside the block and delete them on exit."""
    tables: dict[str, Staged] = {}
    token = _temp_tables.set(tables)
    try:
        yield tables
    finally:
        _temp_tables.reset(token)
        for table in tables.values():
            table.discard()


def run_iteration(state: Staged, step: Callable[[Staged], Staged]) -> Staged:
    """Run one iteration, keeping only the state it returns, so that disk usage stays bounded."""
    with temporary_tables() as tables:
        next_state = step(state)
        del tables[next_state.folder]
    _track(next_state)
    state.discard()
    return next_state


def frees_intermediates[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate an operator to delete its staged tables on return, except those its result reads."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_tables() as tables:
            result = operator(*args, **kwargs)
            input_dirs = {
                PurePosixPath(file).parent.name for file in result.inputFiles()
            }
            retained = [
                tables.pop(p)
                for p in list(tables)
                if PurePosixPath(p).name in input_dirs
            ]
        _track(*retained)
        return result

    return wrapper


def _track(*tables: Staged) -> None:
    """Register tables for cleanup by the enclosing `temporary_tables` block, if there is one."""
    if (registry := _temp_tables.get()) is not None:
        registry.update({table.folder: table for table in tables})


def _row_bytes_sql(schema: StructType) -> str:
    field_sizes = (
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes])


def _value_bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL that estimates a value's in-memory size, including nested values."""
    size_exprs = []
    if isinstance(data_type, StringType | BinaryType):
        size_exprs = [f"coalesce(octet_length({value}), 0)"]
    elif isinstance(data_type, StructType):
        size_exprs = [
            _value_bytes_sql(f"{value}.`{f.name}`", f.dataType, depth)
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        element = f"_element{depth}"
        acc = f"_total{depth}"
        element_bytes = _value_bytes_sql(element, data_type.elementType, depth + 1)
        if element in element_bytes:
            array_bytes = (
                f"aggregate({value}, 0L, ({acc}, {element}) -> {acc} + {element_bytes})"
            )
        else:
            array_bytes = f"array_size({value}) * ({element_bytes})"
        size_exprs = [f"coalesce({array_bytes}, 0)"]
    return " + ".join([f"{_VALUE_BYTES}L", *size_exprs])
