"""Equi-joins that handle data skew.

A side is broadcast only if its measured size is under `spark.trefoil.broadcastBytes`. Otherwise
both sides are shuffled, and hot keys are salted. Columns in `on` use standard equality;
columns in `by` identify independent graphs and use null-safe equality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from trefoil.runtime.staging import Staged, stage

# Caps the broadcast table of hot keys. If there are more, the threshold is raised to their total
# row count divided by this number, and every key above that threshold is included.
MAX_HOT_KEYS = 100_000

# Row counts are estimated from a sample in which a key at the threshold has about this many rows.
_ROWS_TO_SPOT_A_KEY = 500

# The partition ID column added by `repartition_by_block`.
BLOCK = "_block"


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join on columns with the same names, keeping only the left side's join keys."""
    if not by:
        return left.join(right, list(on), how)
    aliases = {key: f"_right_{key}" for key in (*on, *by)}
    conditions = [
        f"`{k}` {'<=>' if k in by else '='} `{alias}`" for k, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys. `table` holds the `by` columns, the `on` columns, then the salt count."""

    table: DataFrame | None = None
    count: int = 0
    salt: str = "_salt"

    @classmethod
    def from_loads(
        cls, key_counts: DataFrame, load: str, count: int | None = None
    ) -> "HotKeys":
        """Select hot keys from per-key row counts. `count` is the number of hot keys, if known."""
        threshold = HOT_KEY_ROWS.get(key_counts.sparkSession)
        if count is None or count > MAX_HOT_KEYS:
            hot_keys = _stage_hottest_keys(key_counts, load, threshold)
            key_counts, count = hot_keys.frame, hot_keys.rows
        if not count:
            return cls()
        num_salts = expr(f"ceil({load} / {threshold})")
        return cls(
            key_counts.where(f"{load} > {threshold}").withColumn(load, num_salts), count
        )

    @classmethod
    def detect(cls, rows: Staged, keys: Sequence[str]) -> "HotKeys":
        """Estimate a table's hot keys by sampling. The estimate only affects partitioning."""
        threshold = HOT_KEY_ROWS.get(rows.frame.sparkSession)
        if rows.rows <= threshold:
            return cls()
        rate = min(1.0, _ROWS_TO_SPOT_A_KEY / threshold)
        key_counts = aggregate(
            rows.frame.sample(rate, seed=0), keys, _load=f"count(*) / {rate}D"
        )
        return cls.from_loads(key_counts, "_load")

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join after salting each hot key's distinct left rows and replicating its right rows."""
        if self.table is None:
            return join_on(left, right, on, how, by)
        left = self.scatter(left, on, by)
        right = self.copy(right, on, by)
        return join_on(left, right, [*on, self.salt], how, by).drop(self.salt)

    def scatter(
        self, rows: DataFrame, on: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Salt each row by hashing its contents, so that retries are deterministic."""
        hashable_cols = [
            name for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        hash_bucket = pmod(xxhash64(*hashable_cols), "_salts")
        salt = when(expr("_salts > 1"), hash_bucket).otherwise(0)
        return self._with_salts(rows, on, by).withColumn(self.salt, salt).drop("_salts")

    def copy(
        self, rows: DataFrame, on: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salt = expr("explode(sequence(0L, _salts - 1))")
        return self._with_salts(rows, on, by).withColumn(self.salt, salt).drop("_salts")

    def _with_salts(
        self, rows: DataFrame, on: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        salt_counts = broadcast(self.table.toDF(*by, *on, "_salts"))
        return join_on(rows, salt_counts, on, "left", by).fillna(1, ["_salts"])


NO_HOT_KEYS = HotKeys()


def stage_with_hot_keys(
    df: DataFrame, keys: Sequence[str], load: str, **totals: str
) -> tuple[Staged, HotKeys]:
    """Stage a table with per-key row counts in `load` and return it with its hot keys."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    staged = stage(df, hot=f"count_if({load} > {threshold})", **totals)
    if not staged.totals["hot"]:
        return staged, NO_HOT_KEYS
    return staged, HotKeys.from_loads(
        staged.frame.select(*keys, load), load, staged.totals["hot"]
    )


def skew_join(
    left: DataFrame,
    right: Staged,
    on: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `left`, which may be skewed, to a table with few rows per key.

    Pass `hot` if the hot keys are known and the left rows are distinct; it saves a pass.
    """
    if how == "left_anti" and not right.rows:
        return left
    if fits_broadcast(right):
        return join_on(left, broadcast(right.frame), on, how, by)
    if hot is None:
        # A materialized row ID lets duplicate rows get different salts.
        with_ids = stage(left.withColumn("_row", monotonically_increasing_id()))
        if how == "inner" and fits_broadcast(with_ids):
            return join_on(
                broadcast(with_ids.frame.drop("_row")), right.frame, on, how, by
            )
        left = with_ids.frame
        hot = HotKeys.detect(with_ids, [*by, *on])
    return hot.join(left, _with_shuffle_join_hint(right), on, how, by).drop("_row")


def lookup_endpoints(
    rows: DataFrame,
    lookup: Staged,
    ends: Sequence[str] = ("src", "dst"),
    how: str = "inner",
    by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each column in `ends` to `lookup`, adding its value columns as `<end>_<column>`.

    The lookup table's join key is its first column not in `by`.
    """
    key, *value_cols = (column for column in lookup.frame.columns if column not in by)
    for end in ends:
        renamed = lookup.select(
            *by, f"{key} AS {end}", *(f"{c} AS {end}_{c}" for c in value_cols)
        )
        rows = skew_join(rows, renamed, [end], how, by, hot)
    return rows


def many_to_many_join(left: Staged, right: Staged, on: Sequence[str]) -> DataFrame:
    """Inner-join tables that may both have many rows per key.

    A key whose input or output is too large for one task is salted on both sides, which splits
    its cross product into a grid of tiles.
    """
    smaller, larger = sorted((left, right), key=lambda table: table.size_bytes)
    if fits_broadcast(smaller):
        return larger.frame.join(broadcast(smaller.frame), list(on))

    threshold = HOT_KEY_ROWS.get(left.frame.sparkSession)
    key_counts = sum_by(
        on,
        left.frame.selectExpr(*on, "1 AS height"),
        right.frame.selectExpr(*on, "1 AS width"),
    )
    hot_keys = _stage_hottest_keys(
        key_counts, "(height + 1D) * (width + 1D)", threshold
    )
    if not hot_keys.rows:
        return left.frame.join(right.frame, list(on))

    def build_salts(count_col: str, other_count_col: str) -> HotKeys:
        tile_size = f"greatest({threshold} div ({other_count_col} + 1), {math.isqrt(threshold)})"
        num_salts = hot_keys.frame.selectExpr(
            *on, f"greatest(ceil({count_col} / {tile_size}), 1)"
        )
        return HotKeys(num_salts, hot_keys.rows, salt=f"_{count_col}")

    left_salts = build_salts("height", "width")
    right_salts = build_salts("width", "height")
    salt_cols = [left_salts.salt, right_salts.salt]
    salted_left = right_salts.copy(left_salts.scatter(left.frame, on), on)
    salted_right = left_salts.copy(right_salts.scatter(right.frame, on), on)
    return salted_left.join(salted_right, [*on, *salt_cols]).drop(*salt_cols)


def block_id_sql(keys: Sequence[str], blocks: int) -> str:
    """Return SQL for the block ID that `repartition_by_block` assigns to a key."""
    return f"int(pmod(xxhash64({', '.join(keys)}), {blocks}))"


def repartition_by_block(
    rows: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Hash-partition by `keys`, so that joins whose keys include `BLOCK` avoid another shuffle."""
    return rows.withColumn(BLOCK, expr(block_id_sql(keys, blocks))).repartitionById(
        blocks, BLOCK
    )


def fits_broadcast(table: Staged) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.size_bytes <= BROADCAST_BYTES.get(table.frame.sparkSession)


def _with_shuffle_join_hint(table: Staged) -> DataFrame:
    """Hint a shuffle hash join if the partitions fit in memory, otherwise a sort-merge join.

    A hash join avoids sorting the other side. Either hint also prevents Spark from broadcasting
    exploded rows, whose size it underestimates.
    """
    spark = table.frame.sparkSession
    fits_in_memory = table.size_bytes <= BROADCAST_BYTES.get(
        spark
    ) * SHUFFLE_PARTITIONS.get(spark)
    return table.frame.hint("shuffle_hash" if fits_in_memory else "merge")


def _stage_hottest_keys(key_counts: DataFrame, load: str, threshold: int) -> Staged:
    hot_keys = stage(key_counts.where(f"{load} > {threshold}"), total=f"sum({load})")
    if hot_keys.rows <= MAX_HOT_KEYS:
        return hot_keys
    return stage(
        hot_keys.frame.where(expr(load) > hot_keys.totals["total"] / MAX_HOT_KEYS)
    )
