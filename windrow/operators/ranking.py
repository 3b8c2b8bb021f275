"""Global top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the ``k`` smallest rows by ``order_by``, with their 1-based rank in ``place``.

    Each task keeps only its local top ``k``, so at most ``k`` rows per task are shuffled.
    """
    entry = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
    collected = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
    )
    ranked = collected.select(F.posexplode("all.row").alias("before", "row"))
    return ranked.select((F.col("before") + 1).alias("place"), "row.*")
