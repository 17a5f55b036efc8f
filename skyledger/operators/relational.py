"""General-purpose DataFrame operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.sources.scratch import checkpoint


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def cast_like(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Select and cast columns of ``rows`` to match the column order and types of ``reference``."""
    return rows.select(
        *[F.col(field.name).cast(field.dataType) for field in reference.schema]
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every filter that references it, but it does not
    push a filter through the output of a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*rows.columns)
    )


def upsert_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current``, matching on ``keys`` with null-safe equality."""
    update_keys = updates.select(*[F.col(key).alias(f"_updated_{key}") for key in keys])
    join_condition = [F.col(key).eqNullSafe(F.col(f"_updated_{key}")) for key in keys]
    return current.join(update_keys, join_condition, "left_anti").unionByName(updates)


def upsert_few(
    current: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert when few existing rows change, scanning ``current`` twice to avoid a full shuffle."""
    candidates, unmatched = split_by_bloom_filter(current, updates.select(*keys))
    return unmatched.unionByName(upsert_by_key(candidates, updates, keys))


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per group, without forcing a whole group into one task.

    Rows are range-partitioned and numbered by ``order_by`` within each partition. A group that
    spans partitions is then offset by its row count in the preceding ones. Only the first group
    in a partition can need an offset, so the broadcast has at most one row per partition.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subgroup_keys = [*group_by, "_range"]
    cumulative_window = Window.partitionBy(*group_by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*subgroup_keys)
        .count()
        .select(
            *subgroup_keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_shift"),
        )
        .filter(F.col("_shift") > 0)
    )
    return (
        partitioned.withColumn(
            output_column,
            F.row_number().over(Window.partitionBy(*subgroup_keys).orderBy(*order_by)),
        )
        .join(F.broadcast(offsets), subgroup_keys, "left")
        .select(
            *rows.columns,
            (F.col(output_column) + F.coalesce("_shift", F.lit(0))).alias(
                output_column
            ),
        )
    )


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add whole-table aggregates to every row using a scalar subquery."""
    subquery = rows.agg(F.struct(*alias_columns(aggregates))).scalar()
    return rows.withColumn("_totals", subquery).select(*rows.columns, "_totals.*")
