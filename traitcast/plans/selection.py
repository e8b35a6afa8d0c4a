"""Choice of breeding candidates by an index over predicted traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitcast.plans.predict import UnknownTraitError
from traitcast.sources.phenotypes import QUALITY, QUANTITY, Trait

# A trait whose predictions deviate less does not tell samples apart.
LEAST_DEVIATION = 1e-9


def wanted_traits(active: DataFrame, weights: dict[str, float], accepted: dict[str, list[str]]) -> list[Trait]:
    """The traits that a choice needs; one without a stored model of its kind fails."""
    kinds = {r["trait"]: r["kind"] for r in active.select("trait", "kind").collect()}  # one row per stored trait
    wanted = dict.fromkeys(weights, QUANTITY) | dict.fromkeys(accepted, QUALITY)
    unknown = [n for n, kind in wanted.items() if kinds.get(n) != kind]
    if unknown:
        raise UnknownTraitError(f"no stored model of the wanted kind for: {', '.join(unknown)}")
    return [Trait(n, kind, 1.0, 0) for n, kind in wanted.items()]


def rank_samples(table: DataFrame, weights: dict[str, float], accepted: dict[str, list[str]], k: int) -> DataFrame:
    """The best ``k`` rows of ``table`` (one per sample, one column per trait) with ``rank`` and ``index_value``.

    The index adds up each trait's weight times its deviation from the mean of all samples, in standard deviations; a
    sample without a value counts as average. Only samples whose levels are accepted are ranked."""
    stats = table.agg(F.count(F.lit(1)), *[f(F.col(f"`{n}`")) for n in weights for f in (F.avg, F.stddev_pop)]).first()
    index = F.lit(0.0)
    for i, (name, weight) in enumerate(weights.items()):
        mean, deviation = stats[2 * i + 1], stats[2 * i + 2]
        if deviation is not None and deviation >= LEAST_DEVIATION:
            index += float(weight) * F.coalesce((F.col(f"`{name}`") - mean) / deviation, F.lit(0.0))
    chosen = table.withColumn("index_value", F.round(index, 9))
    for name, levels in accepted.items():
        chosen = chosen.filter(F.col(f"`{name}`").isin(list(levels)))
    best = [F.desc("index_value"), "file_name", "sample_id"]
    # Spark keeps k rows per task for the limit, so one task can number them.
    return chosen.orderBy(*best).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*best)))
