"""Merge operations that compute a table's new contents from its target (stored) and source (incoming) rows.

Keys are expected to be non-null and unique on each side, so none of these joins can be skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import all_of, is_true
from wattmart.operators.joins import join_lookup
from wattmart.operators.numbering import number_rows
from wattmart.runtime import run_concurrently
from wattmart.schema import quoted


def old(name: str) -> Column:
    """Reference a target column in an ``upsert`` expression."""
    return F.col(f"old.{quoted(name)}")


def new(name: str) -> Column:
    """Reference a source column in an ``upsert`` expression."""
    return F.col(f"new.{quoted(name)}")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_exprs: Mapping[str, Column] | None = None,
    only_if: Column | bool = True,
) -> DataFrame:
    """Insert new keys and update matched rows, even with nulls. Unmatched target rows are unchanged.

    ``update_exprs`` overrides the update for individual columns, and ``only_if`` restricts which matched rows are
    updated. Both reference columns through ``old`` and ``new``. Columns missing from the source keep their values.
    """
    overrides = update_exprs or {}
    source_columns = set(source_df.columns)
    in_target = old("_is_there").isNotNull()
    should_write = ~in_target | (new("_is_there") & only_if)

    def merge_column(name: str) -> Column:
        if name not in source_columns:
            return old(name)
        value = (
            F.when(in_target, overrides[name]).otherwise(new(name))
            if name in overrides
            else new(name)
        )
        return F.when(should_write, value).otherwise(old(name))

    def tag_side(df: DataFrame, alias: str) -> DataFrame:
        return df.withColumn("_is_there", F.lit(True)).alias(alias)

    joined_df = tag_side(target_df, "old").join(
        tag_side(source_df, "new"), all_of(old(key) == new(key) for key in keys), "full"
    )
    return joined_df.select(*map(merge_column, target_df.columns)).toDF(
        *target_df.columns
    )


def coalesce_with_stored(*columns: str) -> dict[str, Column]:
    """Build ``upsert`` update expressions that keep the target value when the source value is null."""
    return {name: F.coalesce(new(name), old(name)) for name in columns}


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows whose key is not in the target, leaving existing rows unchanged."""
    return target_df.unionByName(
        source_df.join(target_df, list(keys), "left_anti"), allowMissingColumns=True
    )


def cascade_delete(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Delete the parents that match ``condition`` along with their children. Existing orphans are kept."""
    deleted_keys = parents.filter(condition).select(
        F.struct(*keys).alias("_parent"), F.lit(True).alias("_is_doomed")
    )
    flagged_df = join_lookup(
        children.withColumn("_parent", F.struct(*keys)),
        deleted_keys,
        "_parent",
        deleted_keys.count(),
    )
    return parents.filter(~is_true(condition)), flagged_df.filter(
        F.isnull("_is_doomed")
    ).select(*children.columns)


def assign_surrogate_keys(
    members_df: DataFrame, target_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Fill null surrogate keys sequentially in natural-key order, starting after the maximum key in ``target_df``."""
    # Nulls sort first, so members without a surrogate key are numbered from 1.
    (numbered_df, _), (max_key,) = run_concurrently(
        members_df.sparkSession,
        lambda: number_rows(members_df, [surrogate_key, natural_key], "_number"),
        target_df.agg(F.max(surrogate_key)).first,
    )
    key = F.coalesce(surrogate_key, F.col("_number") + (max_key or 0))
    return numbered_df.withColumn(surrogate_key, key).drop("_number")


def resolve_keys(
    df: DataFrame, dimension_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace a natural key with the dimension's surrogate key, enforcing referential integrity.

    Unmatched rows are dropped. A matched member with a null surrogate key raises an error when the result is computed.
    """
    key = F.coalesce(
        surrogate_key, F.raise_error(f"a dimension member has no {surrogate_key}")
    )
    joined_df = df.join(dimension_df.select(natural_key, surrogate_key), natural_key)
    return joined_df.withColumn(surrogate_key, key).drop(natural_key)
