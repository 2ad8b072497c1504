"""Running sums, row numbers and medians within groups of any size.

A plain window sorts each group in one task. Here rows are range-partitioned evenly, summed within
each partition, and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, spark_partition_id

from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.joins import join_on
from trefoil.runtime.staging import stage


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **sums: str
) -> DataFrame:
    """Add running sums of SQL expressions within each group, ordered by `order_by`.

    Each keyword `name` adds two columns: `name`, the sum up to and including the current row,
    and `name_total`, the sum over the whole group.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    staged = stage(
        partitioned.withColumn("_slice", spark_partition_id()),
        split="min(_slice) < max(_slice)",
    )
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {}
    for name, expr in sums.items():
        sum_cols[name] = F.expr(f"sum({expr})").over(running_window)
        sum_cols[f"{name}_total"] = F.expr(f"sum({expr})").over(full_window)

    result = staged.frame
    if staged.totals["split"]:
        cross_slice_totals = broadcast(_compute_cross_slice_totals(result, keys, sums))
        result = join_on(result, cross_slice_totals, ["_slice"], "left", by=keys)
        for name in sums:
            sum_cols[name] += F.expr(f"coalesce(_before_{name}, 0)")
            sum_cols[f"{name}_total"] = coalesce(
                f"_all_{name}", sum_cols[f"{name}_total"]
            )
    return result.select(
        *df.columns, *(column.alias(name) for name, column in sum_cols.items())
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number per group, and `position_total`, the group size."""
    return with_running_sums(df, keys, order_by, position="1")


def flag_median_rows(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Flag as `middle` the one or two rows per group whose mean is the exact median.

    `counts` has one row per group and distinct `value`, with its frequency in `weight`.
    """
    cumulative = with_running_sums(counts, keys, [value], _seen=weight)
    is_median = F.expr(f"_seen_total BETWEEN 2 * (_seen - {weight}) AND 2 * _seen")
    return cumulative.withColumn("middle", is_median).drop("_seen", "_seen_total")


def _compute_cross_slice_totals(
    df: DataFrame, keys: Sequence[str], sums: dict[str, str]
) -> DataFrame:
    """Return offsets and totals for groups that span partitions, at most two rows per partition."""
    agg_exprs = {f"_own_{name}": f"sum({expr})" for name, expr in sums.items()}
    subtotals = aggregate(df, ["_slice", *keys], **agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = subtotals.select(
        "_slice",
        *keys,
        count("*").over(full_window).alias("_pieces"),
        *(
            F.sum(f"_own_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in sums
        ),
        *(
            F.sum(f"_own_{name}").over(full_window).alias(f"_all_{name}")
            for name in sums
        ),
    )
    return totals.where("_pieces > 1")
