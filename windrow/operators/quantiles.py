"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` holds a group's distinct values in memory. Clamping all values to a
bracket around the target rank preserves that percentile while leaving few distinct values.
For oversized groups, the bracket is found first using fixed-size quantile sketches, which
narrow it by a factor of about 50 per pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.operators.skew import find_large_groups, lookup_join
from windrow.settings import GROUP_ROWS
from windrow.sources.scratch import checkpoint

_QUANTILE_STEPS = 256
_SKETCH_ACCURACY = 8 * _QUANTILE_STEPS
_NARROWING_FACTOR = 50


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count ``n`` and a linearly interpolated value per named quantile.

    Keys and values must not be null. ``df`` is scanned more than once, so checkpoint it first.
    """
    values = df.select(*keys, value.cast("double").alias("value"))
    brackets = find_large_groups(values, keys)
    max_bracket_rows = brackets.agg(F.max("n")).first()[0] or 0
    clamped = dict.fromkeys(quantiles, F.col("value"))
    if max_bracket_rows:
        unbounded = F.lit(None).cast("struct<low:double,high:double>")
        brackets = brackets.withColumns(dict.fromkeys(quantiles, unbounded))
        while max_bracket_rows > GROUP_ROWS.of(df):
            brackets = checkpoint(_narrow_brackets(values, brackets, keys, quantiles))
            max_bracket_rows //= _NARROWING_FACTOR
        values = lookup_join(values, brackets.drop("n"), keys, "left")
        for name in quantiles:
            clamped[name] = F.greatest(f"{name}.low", F.least(f"{name}.high", "value"))
    agg_exprs = (
        F.percentile(clamped[name], p).alias(name) for name, p in quantiles.items()
    )
    return values.groupBy(*keys).agg(F.count("*").alias("n"), *agg_exprs)


def _narrow_brackets(
    values: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    agg_exprs = (
        _narrowed_bracket_agg(F.col(name), p).alias(name)
        for name, p in quantiles.items()
    )
    return lookup_join(values, brackets, keys).groupBy(*keys, "n").agg(*agg_exprs)


def _narrowed_bracket_agg(bracket: Column, quantile: float) -> Column:
    """Build an aggregate narrowing ``bracket`` to approximate quantiles around the target rank."""
    value = F.col("value")
    is_below = (value <= bracket["low"]).eqNullSafe(True)
    is_above = (value >= bracket["high"]).eqNullSafe(True)
    value_in_bracket = F.when(~is_below & ~is_above, value)
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    grid = F.percentile_approx(value_in_bracket, probabilities, _SKETCH_ACCURACY)
    rank = quantile * (F.col("n") - 1) - F.count_if(is_below)
    # Pad by one grid step plus a few ranks, which is eight times the sketch's error bound.
    low = (
        F.floor(F.try_divide((rank - 3) * _QUANTILE_STEPS, F.count(value_in_bracket)))
        - 1
    )
    high = (
        F.ceil(F.try_divide((rank + 4) * _QUANTILE_STEPS, F.count(value_in_bracket)))
        + 1
    )
    new_low = F.when(
        low >= 0, F.get(grid, F.least(low, F.lit(_QUANTILE_STEPS)).cast("int"))
    )
    new_high = F.when(
        high <= _QUANTILE_STEPS, F.get(grid, F.greatest(high, F.lit(0)).cast("int"))
    )
    return F.struct(
        F.coalesce(new_low, F.max(bracket["low"])).alias("low"),
        F.coalesce(new_high, F.min(bracket["high"])).alias("high"),
    )
