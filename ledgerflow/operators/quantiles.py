"""Exact and approximate quantiles per group, without sorting whole groups in one task.

Exact interpolated quantiles need the values at two adjacent ranks, floor(q(n-1)) and
ceil(q(n-1)).  A first pass counts each group's values in fixed value ranges, a histogram that
every task can fill by itself.  The ranges' counts tell which range holds a wanted rank, and a second
pass shuffles and sorts only the values of these ranges.  Several measures share both passes.

The ranges decide how many values are sorted, never the result: they cover all values, and their
order is that of the values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, QuantileRules
from ledgerflow.functions.text import _col

# A quantile as an exact fraction: (numerator, denominator), e.g. (1, 3) for the first tertile.
Fraction = tuple[int, int]

TERTILES: tuple[Fraction, ...] = ((1, 3), (2, 3))


def _rank_floor(n: str, fraction: Fraction):
    """floor(k * (n - 1) / m) in exact integer arithmetic."""
    k, m = fraction
    return F.expr(f"cast((({n} - 1) * {k}) div {m} as bigint)")


def _rank_ceil(n: str, fraction: Fraction):
    """ceil(k * (n - 1) / m) in exact integer arithmetic."""
    k, m = fraction
    return F.expr(f"cast((({n} - 1) * {k}) div {m} + if((({n} - 1) * {k}) % {m} = 0, 0, 1) as bigint)")


def _range_of(value: Column, steps: int) -> Column:
    """The number of a value's range: ranges are narrow near zero and widen with the value."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * steps)).cast("long")


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Sequence[Fraction],
    rules: QuantileRules = DEFAULT_RULES.quantiles,
) -> DataFrame:
    """:func:`exact_quantiles_of` a single measure, without the ``measure`` and payload columns."""
    found = exact_quantiles_of(values, groups, {value: (value, value)}, fractions, rules)
    return found.drop("measure", *[c for c in found.columns if c.endswith("_payload")])


def exact_quantiles_of(
    table: DataFrame,
    groups: Sequence[str],
    measures: dict[str, tuple[str | Column, str | Column]],
    fractions: Sequence[Fraction],
    rules: QuantileRules = DEFAULT_RULES.quantiles,
) -> DataFrame:
    """Per group and measure: ``n`` and, for fraction i, ``q{i}_low`` / ``q{i}_high`` (the values at ranks
    floor and ceil of q(n-1), 0-based) and ``q{i}_weight`` (the fractional part of q(n-1)).

    ``measures`` maps each name in the ``measure`` column to the value that is ranked and to its
    reported form, which may be rounded but never falls as the ranked value grows.  The reported forms
    of the two values are ``q{i}_low_payload`` and ``q{i}_high_payload``.  The interpolated quantile is
    ``low + weight * (high - low)``.  NULL values are ignored; groups without values are absent.
    The ranked values must be of one type, and so must the reported ones.  Both can be expressions over
    ``table``; a ranked one is then worked out only for rows near a wanted rank.

    Meant for at most some thousand groups, such as metrics and calendar dates: a few rows per
    group are broadcast, however many values a group has.
    """
    groups = list(groups)
    keys = [*groups, "measure"]

    places = {name: _range_of(_col(shown).cast("double"), rules.range_steps) for name, (_, shown) in measures.items()}
    each = [F.struct(F.lit(name).alias("measure"), place.alias("_range")) for name, place in places.items()]
    counted = table.select(*groups, F.explode(F.array(*each)).alias("_m")).where("_m._range is not null")

    by_key = Window.partitionBy(*keys)
    ranges = counted.select(*groups, "_m.*").groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"))
    ranges = ranges.withColumn("_end", F.sum("_size").over(by_key.orderBy("_range"))).withColumn(
        "n", F.sum("_size").over(by_key)
    )
    ranks = [rank for fraction in fractions for rank in (_rank_floor("n", fraction), _rank_ceil("n", fraction))]
    start = F.col("_end") - F.col("_size")
    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | ((start <= rank) & (rank < F.col("_end")))
    ranges = ranges.where(wanted).select(*keys, "_range", "n", start.alias("_before"))

    # Only the values of the wanted ranges are shuffled, as counts per distinct value.  Most rows have
    # none, and their ranked values are not even worked out.
    by_group = ranges.groupBy(*groups).agg(
        *[
            F.map_from_entries(F.collect_list(F.when(F.col("measure") == name, F.struct("_range", F.struct("n", "_before"))))).alias(f"_in_{name}")
            for name in measures
        ]
    )
    found = [
        F.when(
            F.map_contains_key(f"_in_{name}", place),
            F.struct(
                F.lit(name).alias("measure"), place.alias("_range"), F.element_at(f"_in_{name}", place).alias("_of"),
                _col(ranked).alias("_v"), _col(shown).alias("_p"),
            ),
        )
        for (name, (ranked, shown)), place in zip(measures.items(), places.values(), strict=True)
    ]
    is_near = reduce(or_, [F.map_contains_key(f"_in_{name}", place) for name, place in places.items()])
    near = table.join(F.broadcast(by_group), groups).where(is_near).select(*groups, F.explode(F.array_compact(F.array(*found))).alias("_m"))
    hist = near.select(*groups, "_m.measure", "_m._range", "_m._of.*", "_m._v", "_m._p")
    hist = hist.groupBy(*keys, "_range", "n", "_before", "_v").agg(F.count(F.lit(1)).alias("_c"), F.max("_p").alias("_p"))
    before = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = hist.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_c").over(before), F.lit(0)))
    aggs = [F.max("n").alias("n")]
    for i, fraction in enumerate(fractions):
        for side, rank in (("low", _rank_floor("n", fraction)), ("high", _rank_ceil("n", fraction))):
            covers = (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))
            aggs.append(F.max(F.when(covers, F.col("_v"))).alias(f"q{i}_{side}"))
            aggs.append(F.max(F.when(covers, F.col("_p"))).alias(f"q{i}_{side}_payload"))
    weights = [
        (F.expr(f"((n - 1) * {k}) % {m}").cast("double") / float(m)).alias(f"q{i}_weight")
        for i, (k, m) in enumerate(fractions)
    ]
    return placed.groupBy(*keys).agg(*aggs).select("*", *weights)


def interpolate(low: str, high: str, weight: str):
    """low + weight * (high - low), as a double."""
    lo = F.col(low).cast("double")
    return lo + F.col(weight) * (F.col(high).cast("double") - lo)


def approx_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Sequence[float],
    accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy,
) -> DataFrame:
    """Per group: ``n`` and ``q{i}``, a data value whose rank is within n / accuracy of q * n."""
    sketch = F.percentile_approx(value, list(fractions), accuracy)
    stats = values.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_sketch")
    )
    return stats.select(
        *groups, "n", *[F.col("_sketch")[i].alias(f"q{i}") for i in range(len(fractions))]
    )
