"""Key lookups against dimensions, written as joins instead of per-row queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def found_flag(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str,
               flag: str, unique: bool = True, take: Sequence[str] = ()) -> DataFrame:
    """Add boolean ``flag``: whether ``rows.row_key`` equals some ``dim.dim_key``.

    ``take`` names columns of the dimension to bring along (null where not found).

    Exact string matching; a null key is not found.  Dimensions are keyed, so
    their keys are unique and the join cannot multiply rows; pass
    ``unique=False`` for a lookup table that may repeat keys (it is then
    de-duplicated first, at the cost of one more shuffle).
    """
    keys = dim.select(F.col(dim_key).alias("_k"), *take)
    if not unique:
        keys = keys.distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = rows.join(keys, rows[row_key] == keys["_k"], "left")
    return joined.drop("_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def resolve(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str,
            take: dict[str, str]) -> DataFrame:
    """Inner-join ``rows`` to a dimension keyed uniquely on ``dim_key``, adding ``take`` columns."""
    picked = dim.select(F.col(dim_key).alias("_k"), *[F.col(s).alias(d) for s, d in take.items()])
    return rows.join(picked, rows[row_key] == picked["_k"], "inner").drop("_k")
