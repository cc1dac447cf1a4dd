"""Parameters of the map: tile grid geometry and elevation palette.

Both are frozen so that they can be shipped to Python workers inside closures
and used as defaults everywhere without surprises.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Grid:
    """Geometry of the equirectangular tile grid.

    n     samples per side of a 1x1 degree cell (SRTM3 layout), also pixels per degree.
    s     samples per side of a base-zoom tile, trunc(n * 360 / 512).
    t     pixels per side of an output tile.
    zoom  base zoom level; the pyramid runs from it down to 0.
    anchor  "nw" treats the latitude in a cell name as the cell's top edge (the
            map's convention); "sw" treats it as the bottom edge, as SRTM names do.

    Global pixel (gx, gy) of sample (r, c) of cell (lat, lng) is
    gx = (180 + lng) * n + c and gy = (top - lat) * n + r, with top 90 for "nw"
    and 89 for "sw"; its base tile is (gx div s, gy div s).  Because s is
    truncated, the world is slightly more than 512 tiles wide at zoom 8, so tile
    numbers are never assumed to be below 2^zoom.
    """

    n: int = 1201
    s: int = 844
    t: int = 256
    zoom: int = 8
    anchor: str = "nw"

    def __post_init__(self) -> None:
        if self.anchor not in ("nw", "sw"):
            raise ValueError(f"anchor must be 'nw' or 'sw', not {self.anchor!r}")
        if self.t % 2:
            raise ValueError("tile side t must be even so that a zoom step halves children exactly")

    @property
    def top(self) -> int:
        """Latitude offset of the first grid row: gy = (top - lat) * n + r."""
        return 90 if self.anchor == "nw" else 89

    @property
    def cell_samples(self) -> int:
        return self.n * self.n

    @property
    def cell_bytes(self) -> int:
        """Bytes of a complete height file: n * n big-endian 16-bit samples."""
        return 2 * self.n * self.n

    @property
    def tile_samples(self) -> int:
        return self.s * self.s

    @property
    def rgb_bytes(self) -> int:
        return 3 * self.t * self.t


# Map colours as (red, green, blue).
SEA = (0, 75, 255)
GRASS = (0, 179, 0)
SWAMP = (119, 119, 60)
ROCK = (115, 77, 38)
CAPPUCCINO = (204, 153, 102)
SNOW = (242, 242, 242)


@dataclass(frozen=True)
class Palette:
    """Elevation bands and their colours.

    Band 0 is sea: every height at or below ``sea_level``, voids included.
    Land band k (1..5) holds heights above ``bounds[k-2]`` (or sea level) up to
    ``bounds[k-1]``; the last band is open above.  Each land band blends two
    colours, ``low`` and ``high``.

    ``blend="flat"`` (the map's look) uses the weight p = h div
    ``blend_divisor`` capped at 1: the colour is high while h < blend_divisor
    and low from it on.  With the default divisor only the top band ever
    reaches p = 1, so heights from 9000 m are drawn in the low colour of the
    top band (cappuccino).  ``blend="fractional"`` gives a true gradient,
    (low * hc + high * (H - hc)) div H per channel with hc = min(h, H) and H
    the divisor.
    """

    sea_level: int = 0
    # Upper height bound, in metres, of land bands 1 to 4; band 5 is open above.
    bounds: tuple[int, ...] = (200, 600, 2000, 3500)
    sea: tuple[int, int, int] = SEA
    # (low, high) colours of land bands 1 to 5.
    band_colours: tuple[tuple[tuple[int, int, int], tuple[int, int, int]], ...] = field(
        default=(
            (SEA, GRASS),
            (GRASS, SWAMP),
            (SWAMP, ROCK),
            (ROCK, CAPPUCCINO),
            (CAPPUCCINO, SNOW),
        )
    )
    blend_divisor: int = 9000
    blend: str = "flat"

    def __post_init__(self) -> None:
        if len(self.band_colours) != len(self.bounds) + 1:
            raise ValueError("need one (low, high) colour pair per land band")
        if self.blend not in ("flat", "fractional"):
            raise ValueError(f"blend must be 'flat' or 'fractional', not {self.blend!r}")

    @property
    def n_bands(self) -> int:
        """Number of bands, sea included."""
        return len(self.bounds) + 2

    def band_of(self, h: int) -> int:
        """Band of one height, for small helpers and tests."""
        if h <= self.sea_level:
            return 0
        for k, b in enumerate(self.bounds, start=1):
            if h <= b:
                return k
        return len(self.bounds) + 1

    def colour_of(self, h: int) -> tuple[int, int, int]:
        """Map colour of one height, for small helpers and tests."""
        band = self.band_of(h)
        if band == 0:
            return self.sea
        low, high = self.band_colours[band - 1]
        if self.blend == "fractional":
            hc, H = min(h, self.blend_divisor), self.blend_divisor
            return tuple((lo * hc + hi * (H - hc)) // H for lo, hi in zip(low, high))
        return low if h >= self.blend_divisor else high

    def named_colours(self) -> dict[str, tuple[int, int, int]]:
        """The distinct flat colours of the map by name, sea first."""
        return {
            "sea": self.sea,
            "grass": self.band_colours[0][1],
            "swamp": self.band_colours[1][1],
            "rock": self.band_colours[2][1],
            "cappuccino": self.band_colours[3][1],
            "snow": self.band_colours[4][1],
        }


DEFAULT_GRID = Grid()
DEFAULT_PALETTE = Palette()
