"""Helpers for document keys, passthrough columns and joining results back to input rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from trefoil.runtime.joins import NO_HOT_KEYS, fits_broadcast, skew_join
from trefoil.runtime.settings import HOT_KEY_ROWS
from trefoil.runtime.staging import Staged

DOC_ID = ("doc_id",)

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ("_id", "_text_hash")

_MAX_ID = 2**63 - 1


def doc_key() -> list[Column]:
    """Build the `DOC_KEY` columns: the id, with nulls sorting last, and a hash of the text."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [doc_id.alias("_id"), xxhash64("text").alias("_text_hash")]


def named(name: str) -> Column:
    """Return a quoted column reference, so that `name` may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def non_conflicting_names(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return the `names` not in `reserved`, ignoring case as Spark does."""
    reserved_lower = {name.lower() for name in reserved}
    return [name for name in names if name.lower() not in reserved_lower]


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack `columns` into a `_kept` struct to avoid name collisions with intermediate columns."""
    fields = [named(name).alias(f"_{index}") for index, name in enumerate(columns)]
    return struct(*fields or [lit(0)]).alias("_kept")


def unpack_columns(
    df: DataFrame, columns: Sequence[str], *result_columns: str
) -> DataFrame:
    """Select the packed columns under their original names, followed by `result_columns`."""
    unpacked = (
        col(f"_kept._{columns.index(name)}").alias(name)
        for name in non_conflicting_names(columns, result_columns)
    )
    return df.select(*unpacked, *result_columns)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Only the keys are shuffled."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    return not df.groupBy(*keys).count().where(col("count") > threshold).isEmpty()


def lookup_join(
    df: DataFrame, lookup: Staged, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `skew_join` on wide rows, adding row ids and salts only if a hot key is detected."""
    needs_salting = not fits_broadcast(lookup) and has_hot_key(df, on)
    return skew_join(df, lookup, on, how, hot=None if needs_salting else NO_HOT_KEYS)
