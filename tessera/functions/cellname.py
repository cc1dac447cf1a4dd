"""Column expressions that read a cell's coordinates from a height file's name.

A height file is named like ``N44W001.hgt``.  Only the last 11 characters of
the path count: characters 1-2 are the latitude and 4-6 the longitude in
decimal digits; ``S``/``s`` at 0 and ``W``/``w`` at 3 negate them and any
other character there is positive.  The extension and the range are not
checked, so ``n44w001.HGT`` is cell (44, -1) while ``N44W001.hgt.zip`` is not
a valid name (its last 11 characters hold no digits in those places).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_CHARS = 11
# Digits in positions 1-2 and 4-6 of the last 11 characters.
_NAME_PATTERN = r"^.[0-9]{2}.[0-9]{3}"


def name_tail(path: Column) -> Column:
    return F.substring(path, -NAME_CHARS, NAME_CHARS)


def name_is_valid(path: Column) -> Column:
    """True when the path's last 11 characters carry cell coordinates."""
    return F.coalesce(
        (F.char_length(path) >= NAME_CHARS) & name_tail(path).rlike(_NAME_PATTERN),
        F.lit(False),
    )


def _signed(tail: Column, sign_pos: int, digits_pos: int, n_digits: int, negative: str) -> Column:
    magnitude = F.substring(tail, digits_pos + 1, n_digits).cast("int")
    sign_char = F.upper(F.substring(tail, sign_pos + 1, 1))
    return F.when(sign_char == negative, -magnitude).otherwise(magnitude)


def cell_lat(path: Column) -> Column:
    """Signed latitude from the name, null for an invalid name."""
    tail = name_tail(path)
    return F.when(name_is_valid(path), _signed(tail, 0, 1, 2, "S"))


def cell_lng(path: Column) -> Column:
    """Signed longitude from the name, null for an invalid name."""
    tail = name_tail(path)
    return F.when(name_is_valid(path), _signed(tail, 3, 4, 3, "W"))


def parse_cell_name(name: str) -> tuple[int, int] | None:
    """The same rule for one Python string, for helpers and tests."""
    if len(name) < NAME_CHARS:
        return None
    tail = name[-NAME_CHARS:]
    lat_s, lng_s = tail[1:3], tail[4:7]
    if not (all(ch in "0123456789" for ch in lat_s) and all(ch in "0123456789" for ch in lng_s)):
        return None
    lat, lng = int(lat_s), int(lng_s)
    if tail[0] in "Ss":
        lat = -lat
    if tail[3] in "Ww":
        lng = -lng
    return lat, lng
