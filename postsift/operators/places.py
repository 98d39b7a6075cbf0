"""Places where posts gather: dense groups of points on the globe.

Points are placed in space, where a straight line tells how far apart they are, so that neither the
180th meridian nor the poles are special. Space is cut into cells so small that all posts in one
are near each other. A cell of enough posts is crowded as a whole, however many it holds; only posts
in thinly filled cells are compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.components import components

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
#: A point's neighbours lie up to two cells away along each axis.
STEPS = range(-2, 3)


def in_space() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
            (EARTH_KM * F.sin(lat)).alias("z")]


def cell_of(side: float, moved: tuple[Column | int, ...] = (0, 0, 0)) -> Column:
    """A number for the cell of a point, or of one some cells away: 21 bits for each axis."""
    at = [F.floor(F.col(a) / side).cast("long") + by + (1 << 20) for a, by in zip(AXES, moved)]
    return F.shiftleft(at[0], 42) + F.shiftleft(at[1], 21) + at[2]


def around(points: DataFrame, side: float) -> DataFrame:
    """Each point once for every cell that may hold neighbours, as ``near``."""
    for name in ("i", "j", "k"):
        points = points.withColumn(name, F.explode(F.array(*map(F.lit, STEPS))))
    return points.withColumn("near", cell_of(side, (F.col("i"), F.col("j"), F.col("k")))).drop("i", "j", "k")


def squared(gaps: list[Column]) -> Column:
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def crowded_posts(points: DataFrame, reach: float, side: float, least: int) -> DataFrame:
    """The points with at least ``least`` points within ``reach``, themselves included.

    A thinly filled cell has fewer than ``least`` points, so each point is compared with a bounded
    number of others, however crowded the next cell is.
    """
    held = points.groupBy("cell").agg(F.count("*").alias("n"))
    full = points.join(held.where(F.col("n") >= least).select("cell"), "cell", "left_semi")
    thin = points.join(held.where(F.col("n") < least).select("cell"), "cell", "left_semi")
    other = points.select(F.col("cell").alias("near"), *(F.col(a).alias(f"{a}2") for a in AXES))
    close = squared([F.col(a) - F.col(f"{a}2") for a in AXES]) <= reach * reach
    enough = (around(thin.select("post_id", *AXES), side).join(other, "near").where(close)
              .groupBy("post_id").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    return full.unionByName(thin.join(enough.select("post_id"), "post_id", "left_semi"))


def linked_cells(points: DataFrame, reach: float, side: float) -> DataFrame:
    """Pairs of cells (``u``, ``v``) that hold points within ``reach`` of each other.

    Compares the boxes that enclose the points. A pair of boxes that lies wholly within reach, or
    wholly beyond it, is settled; others are cut into eight and their parts compared, down to single
    points. So two crowded cells never have all their points compared.
    """
    def boxes(part: float) -> DataFrame:
        ends = [f(a).alias(f"{a}_{end}") for a in AXES for f, end in ((F.min, "low"), (F.max, "high"))]
        return points.groupBy("cell", *(F.floor(F.col(a) / part).alias(f"{a}_at") for a in AXES)).agg(*ends)

    def side_of(boxes: DataFrame, name: str) -> DataFrame:
        return boxes.select(F.col("cell").alias(name), F.struct(*(c for c in boxes.columns if c != "cell")).alias(f"{name}_box"))

    def compared(pairs: DataFrame) -> DataFrame:
        low, high = (lambda n, a: F.col(f"{n}_box.{a}_low")), (lambda n, a: F.col(f"{n}_box.{a}_high"))
        least = [F.greatest(low("u", a) - high("v", a), low("v", a) - high("u", a), F.lit(0.0)) for a in AXES]
        most = [F.greatest(high("u", a) - low("v", a), high("v", a) - low("u", a)) for a in AXES]
        return (pairs.where(squared(least) <= reach * reach)
                .withColumn("linked", squared(most) <= reach * reach).checkpoint())

    cells = boxes(side)
    near = around(cells.select("cell", *(F.col(f"{a}_low").alias(a) for a in AXES)), side).where("cell < near").select(
        F.col("cell").alias("u"), F.col("near").alias("v"))
    pairs = compared(near.join(side_of(cells, "u"), "u").join(side_of(cells, "v"), "v"))
    links = pairs.where("linked").select("u", "v")
    while True:
        open_ = pairs.where("not linked").join(links, ["u", "v"], "left_anti")
        if open_.isEmpty():
            return links
        side /= 2
        parts = boxes(side)
        for name in ("u", "v"):
            # A part belongs to the box whose place is half its own.
            parent = [F.floor(F.col(f"{name}_part.{a}_at") / 2) for a in AXES]
            part = side_of(parts, name).withColumnRenamed(f"{name}_box", f"{name}_part").select(
                F.col(name), f"{name}_part", *(p.alias(f"{a}_from") for a, p in zip(AXES, parent)))
            open_ = (open_.select("*", *(F.col(f"{name}_box.{a}_at").alias(f"{a}_from") for a in AXES))
                     .join(part, [name, *(f"{a}_from" for a in AXES)])
                     .drop(f"{name}_box", *(f"{a}_from" for a in AXES)).withColumnRenamed(f"{name}_part", f"{name}_box"))
        pairs = compared(open_.select("u", "v", "u_box", "v_box"))
        links = links.unionByName(pairs.where("linked").select("u", "v")).distinct().checkpoint()


def gathering_places(posts: DataFrame, within_km: float = 1.0, least: int = 5) -> DataFrame:
    """``(place_id, posts, accounts, first_at, last_at)`` for each place where posts gather.

    A post is crowded if at least ``least`` posts, itself included, lie up to ``within_km`` from it.
    Crowded posts so near each other share a place, named by its smallest ``post_id``. ``posts`` has
    one row per post; those without a valid location take no part. Cells are numbered down to a
    ``within_km`` of 0.02.
    """
    reach = 2 * EARTH_KM * math.sin(within_km / EARTH_KM / 2)
    side = reach / math.sqrt(3) * (1 - 1e-9)
    located = posts.where("latitude between -90 and 90 and longitude between -180 and 180")
    points = located.select("post_id", "user_name", "created_at", *in_space()).withColumn("cell", cell_of(side)).checkpoint()
    crowded = crowded_posts(points, reach, side, least).checkpoint()
    joined = components(linked_cells(crowded.select("cell", *AXES).distinct(), reach, side))
    place = F.coalesce("component", "cell")
    return (crowded.join(joined.withColumnRenamed("node", "cell"), "cell", "left").groupBy(place.alias("place"))
            .agg(F.min("post_id").alias("place_id"), F.count("*").alias("posts"), F.countDistinct("user_name").alias("accounts"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")).drop("place"))
