"""What a ride should cost, learned from past trips as a small table of median fares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.taxi import PICKUP

#: Groups of trips that have a median fare of their own, the most alike first.
LEVELS = (("rate", "band"), ("rate", "wide_band"), ("rate",), ("band",))
_KEYS = ("rate", "band", "wide_band")
#: Trips that a group needs for its median to be used.
LEAST_TRIPS = 10


def _level(keys: tuple[str, ...]) -> int:
    """The number by which Spark marks the groups over ``keys``: one bit for each key that is left out."""
    return sum(2**i for i, key in enumerate(reversed(_KEYS)) if key not in keys)


def with_groups(trips: DataFrame) -> DataFrame:
    """Add the rate code and two bands of the distance, about 5 % and 65 % wide."""
    length = F.log1p(F.greatest("trip_distance", F.lit(0.0)))
    length = F.when(F.col("trip_distance").isNotNull(), length)
    return trips.withColumns({"rate": F.col("RatecodeID"), "band": F.floor(length * 20), "wide_band": F.floor(length * 2)})


def learn_fares(trips: DataFrame, before: datetime) -> DataFrame:
    """Median fares of all trips picked up before a moment: rate, band, wide_band, level, trips, fare.

    One row per group, with nulls for keys that the group leaves out; ``level`` tells them
    from missing values. Medians shrug off refunds and absurd distances. Store the result:
    estimates need nothing else.
    """
    past = trips.where((F.col(PICKUP) < F.lit(before.isoformat(" ")).cast("timestamp_ntz")) & F.col("fare_amount").isNotNull())
    sets = [[F.col(k) for k in keys] for keys in (*LEVELS, ())]
    fare = F.percentile_approx("fare_amount", 0.5, 10_000)
    groups = with_groups(past).groupingSets(sets, *_KEYS)
    return groups.agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("trips"), fare.alias("fare"))


def estimate_fares(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """``trips`` with estimated_fare, the median fare of the most alike group that was seen often enough.

    Only rate code and distance are looked at. Missing ones form groups like any value;
    the estimate is null only if nothing was learned.
    """
    rows, fares = with_groups(trips), []
    for keys in LEVELS:
        name = "fare_by_" + "_".join(keys)
        known = learned.where((F.col("level") == _level(keys)) & (F.col("trips") >= LEAST_TRIPS))
        known = known.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col("fare").alias(name))
        same = [F.col(k).eqNullSafe(F.col(f"{name}_{k}")) for k in keys]
        rows = rows.join(known, same, "left")
        fares.append(F.col(name))
    overall = learned.where(F.col("level") == _level(())).first()
    fares.append(F.lit(overall["fare"] if overall else None).cast("double"))
    return rows.select(*[F.col(c) for c in trips.columns], F.coalesce(*fares).alias("estimated_fare"))
