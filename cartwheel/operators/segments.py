"""Groups of buyers with similar habits, by k-means over three figures of each buyer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.workspace import stored

SEGMENTS = 4
MOST_STEPS = 60
#: Share of buyers that may still be nearer to another group's centre.
UNSETTLED = 0.002
FIGURES = ["a", "b", "c"]

Centre = Sequence[float]


def buyers(events: DataFrame) -> DataFrame:
    """``purchases``, ``spent`` and ``last_purchase`` of each user who bought something."""
    bought = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
    return bought.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("spent"),
        F.max("event_time").alias("last_purchase"),
    )


def _scaled(users: DataFrame) -> DataFrame:
    """``users`` with the three figures at mean 0 and standard deviation 1; NULL is the mean."""
    raw = dict(zip(FIGURES, ["purchases", "spent", F.unix_micros("last_purchase") / 1e6]))
    table = users.select("*", *[(F.col(c) if isinstance(c, str) else c).cast("double").alias(f) for f, c in raw.items()])
    shape = table.agg(*[F.avg(f).alias("mean_" + f) for f in FIGURES], *[F.stddev_pop(f).alias("sd_" + f) for f in FIGURES]).first()

    def scale(f: str) -> Column:
        mean, sd = shape["mean_" + f], shape["sd_" + f]
        # A spread of rounding errors only is none: the value is the same for all.
        return F.coalesce((F.col(f) - mean) / sd, F.lit(0.0)) if sd and sd > 1e-9 * abs(mean) else F.lit(0.0)

    return table.withColumns({f: scale(f) for f in FIGURES})


def _distance(centre: Centre) -> Column:
    parts = [(F.col(f) - F.lit(float(x))) ** 2 for f, x in zip(FIGURES, centre)]
    return parts[0] + parts[1] + parts[2]


def _nearest(centres: Sequence[Centre]) -> Column:
    """Least distance and number of the nearest centre; ties go to the first."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres)]))


def _seeds(points: DataFrame, count: int) -> list[Centre]:
    """Centres to start from: each is far from those before it, but not the farthest outlier."""
    centres: list[Centre] = []
    while len(centres) < count:
        away = points.select(*FIGURES, _nearest(centres or [[0.0] * len(FIGURES)])["distance"].alias("away")).where("away > 0")
        far = away.agg(F.percentile_approx("away", 0.95, 1000)).first()[0] or 0.0
        row = away.where(F.col("away") >= far).orderBy("away", *FIGURES).first()
        centres.append([row[f] if row else 0.0 for f in FIGURES])
    return centres


def segment_buyers(users: DataFrame, count: int = SEGMENTS) -> DataFrame:
    """``users`` with ``segment``, numbered from 1 by falling mean of ``spent``.

    Every step sends the centres out and brings back one row for each group, so the driver never
    holds more than the centres. It ends when at most ``UNSETTLED`` of the buyers are nearer to
    another group's mean. A group that loses all its members starts anew at the buyer who is farthest
    from their centre. If the buyers' figures differ in up to ``count`` ways only, equal ones form the groups.
    """
    points = stored(_scaled(users), "buyers")
    different = points.select(F.hash("purchases", "spent", "last_purchase").alias("group")).distinct().limit(count + 1)
    if different.count() <= count:
        return _numbered(points.withColumn("group", F.hash("purchases", "spent", "last_purchase")), users.columns)
    centres = _seeds(points, count)
    for _ in range(MOST_STEPS):
        grouped = points.withColumn("group", _nearest(centres)["group"])
        rows = {r["group"]: r for r in grouped.groupBy("group").agg(*[F.avg(f).alias(f) for f in FIGURES]).collect()}
        if len(rows) < count:
            far = points.select(*FIGURES, _nearest(centres)["distance"].alias("away")).orderBy(F.desc("away"), *FIGURES).first()
            empty = next(i for i in range(count) if i not in rows)
            centres = [tuple(far[f] for f in FIGURES) if i == empty else c for i, c in enumerate(centres)]
            continue
        means = [tuple(rows[i][f] for f in FIGURES) for i in range(count)]
        moved = grouped.agg(F.avg((_nearest(means)["group"] != F.col("group")).cast("double"))).first()[0]
        if moved <= UNSETTLED:
            break
        centres = means
    return _numbered(points.withColumn("group", _nearest(centres)["group"]), users.columns)


def _numbered(grouped: DataFrame, columns: Sequence[str]) -> DataFrame:
    spent = grouped.groupBy("group").agg(F.avg("spent").alias("mean")).collect()
    order = [r["group"] for r in sorted(spent, key=lambda r: (-r["mean"], r["group"]))]
    number = F.coalesce(*[F.when(F.col("group") == g, i) for i, g in enumerate(order, 1)]) if order else F.lit(1)
    return grouped.select(*columns, number.cast("int").alias("segment"))
