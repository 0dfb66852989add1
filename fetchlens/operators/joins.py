"""Joins with null-safe key equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column.

    Also use this to join rows back to their own aggregate. Adaptive query execution can split a
    skewed partition only if both sides come directly from a shuffle. A plain equi-join would reuse
    the aggregate's partitioning and prevent that; the null-safe join partitions differently.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def compare_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two versions of a table by key.

    Returns the keys, the non-key columns as the structs ``old`` and ``new``, and ``change_kind``:
    ``added``, ``removed``, ``changed`` or ``kept``.
    """
    values = struct(*(name for name in before.columns if name not in keys))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "kept")
        .otherwise("changed")
    )
    old_rows = before.select(*keys, values.alias("old"))
    new_rows = after.select(*keys, values.alias("new"))
    return null_safe_join(old_rows, new_rows, keys, "full").withColumn(
        "change_kind", change_kind
    )
