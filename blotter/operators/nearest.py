"""The nearest of many places, however far it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.operators.joins import fits_broadcast

#: Coordinates below 2**BITS are cut into cells, each into 8 x 8 smaller ones, down to single places.
BITS, STEP = 30, 3


def _squared(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return (ax - bx) * (ax - bx) + (ay - by) * (ay - by)


def nearest_places(places: DataFrame, among: DataFrame) -> DataFrame:
    """(x, y, near_x, near_y, squared): for each of `places` (x, y) all of `among`
    at the smallest distance. Coordinates are whole numbers from 0 to 2**30 - 1.

    The search goes from large cells to small ones. Each cell knows one of its
    places, so a cell that is farther off at its nearest edge than a known place
    is given up, and few cells are left for each place at any size."""
    found = places.select("x", "y").distinct().withColumns({"cx": F.lit(0), "cy": F.lit(0)})
    among = among.select("x", "y").distinct().checkpoint()
    for shift in range(BITS - STEP, -1, -STEP):
        cell = [F.shiftright(axis, shift).alias(f"c{axis}") for axis in "xy"]
        cells = among.groupBy(*cell).agg(F.min(F.struct("x", "y")).alias("one"))
        cells = cells.select("cx", "cy", "one", *(F.shiftright(f"c{axis}", STEP).alias(f"p{axis}") for axis in "xy")).checkpoint()
        small = F.broadcast(cells) if fits_broadcast(cells) else cells
        inner = found.withColumnsRenamed({"cx": "px", "cy": "py"}).join(small, ["px", "py"])
        low = [F.shiftleft(f"c{axis}", shift) for axis in "xy"]
        edge = [F.least(F.greatest(F.col(axis), start), start + (1 << shift) - 1) for axis, start in zip("xy", low, strict=True)]
        bounds = inner.withColumns({"squared": _squared(F.col("x"), F.col("y"), *edge), "known": _squared(F.col("x"), F.col("y"), F.col("one.x"), F.col("one.y"))})
        best = F.min("known").over(Window.partitionBy("x", "y"))
        found = bounds.withColumn("best", best).where("squared <= best").select("x", "y", "cx", "cy", "squared").checkpoint()
    return found.withColumnsRenamed({"cx": "near_x", "cy": "near_y"})


def nearest_rows(rows: DataFrame, among: DataFrame, columns: list[str], order: str) -> DataFrame:
    """`rows` (x, y) with `columns` of the nearest row of `among` (x, y) and its
    `distance`; of equally near ones the one with the smallest `order`. All are
    null where a row has no place, or `among` has none."""
    rest = [name for name in columns if name != order]
    first = among.groupBy("x", "y").agg(F.min(F.struct(order, *rest)).alias("first"))
    near = nearest_places(rows.where("x is not null and y is not null"), among)
    met = near.join(first.withColumnsRenamed({"x": "near_x", "y": "near_y"}), ["near_x", "near_y"])
    best = met.groupBy("x", "y").agg(F.min("first").alias("best"), F.min("squared").alias("squared"))
    on = reduce(lambda a, b: a & b, (F.col(f"own.{axis}") == F.col(f"best.{axis}") for axis in "xy"))
    joined = rows.alias("own").join(best.alias("best"), on, "left")
    return joined.select("own.*", *(F.col(f"best.best.{name}").alias(f"near_{name}") for name in columns), F.sqrt("squared").alias("distance"))
