"""Column expressions that place samples and tiles on the global grid.

All divisions are floor divisions with a non-negative remainder, written
with ``pmod`` so that they stay exact integer arithmetic inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.grid import Grid


def floor_div(a: Column, b: int) -> Column:
    """a div b rounded down, exact for any sign of a (b > 0)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("int")


def global_x(lng: Column, c: Column, grid: Grid) -> Column:
    return ((F.lit(180) + lng) * F.lit(grid.n) + c).cast("int")


def global_y(lat: Column, r: Column, grid: Grid) -> Column:
    return ((F.lit(grid.top) - lat) * F.lit(grid.n) + r).cast("int")


def tile_of(g: Column, grid: Grid) -> Column:
    """Base tile number of a global pixel coordinate."""
    return floor_div(g, grid.s)


def pixel_in_tile(g: Column, grid: Grid) -> Column:
    return F.pmod(g, F.lit(grid.s)).cast("int")


def tile_key(z: Column, x: Column, y: Column) -> Column:
    """Row key ``z/x/y`` in decimal without padding."""
    return F.concat_ws("/", z.cast("string"), x.cast("string"), y.cast("string"))


def parent_xy(v: Column) -> Column:
    """Parent tile number, v div 2 (arithmetic shift rounds down)."""
    return F.shiftright(v, 1).cast("int")


def quadrant(x: Column, y: Column) -> Column:
    """Position in the parent: 0 top-left, 1 top-right, 2 bottom-left, 3 bottom-right."""
    return (F.pmod(x, F.lit(2)) + F.lit(2) * F.pmod(y, F.lit(2))).cast("int")


def with_sample_placement(df, grid: Grid, lat="lat", lng="lng", r="r", c="c"):
    """Add gx, gy, z, x, y, px, py for sample rows (lat, lng, r, c)."""
    gx = global_x(F.col(lng), F.col(c), grid)
    gy = global_y(F.col(lat), F.col(r), grid)
    return (
        df.withColumn("gx", gx)
        .withColumn("gy", gy)
        .withColumn("z", F.lit(grid.zoom))
        .withColumn("x", tile_of(F.col("gx"), grid))
        .withColumn("y", tile_of(F.col("gy"), grid))
        .withColumn("px", pixel_in_tile(F.col("gx"), grid))
        .withColumn("py", pixel_in_tile(F.col("gy"), grid))
    )


def ancestors(df, grid: Grid, z="z", x="x", y="y", keep_self: bool = True):
    """Explode each base tile row into itself and its ancestors down to zoom 0.

    Adds columns ``az``, ``ax``, ``ay``.  An ancestor at zoom k of (zoom, x, y)
    is (k, x >> (zoom - k), y >> (zoom - k)).
    """
    top = F.col(z) if keep_self else F.col(z) - 1
    out = df.withColumn("az", F.explode(F.sequence(F.lit(0), top)))
    return out.withColumn("ax", F.expr(f"cast(shiftright(`{x}`, cast(`{z}` - az as int)) as int)")).withColumn(
        "ay", F.expr(f"cast(shiftright(`{y}`, cast(`{z}` - az as int)) as int)")
    )
