"""Reference SQL (DuckDB dialect) for the queries that plain SQL can state.

Each file in ``sql/`` is named for what it computes and reads the input
tables as views named hgt_files, height_samples and tile_store.  The streamed
versions of a query end in the same result as the batch one, so they share
its SQL.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Query name -> SQL file (without .sql) that states its result.
ORACLE_FILES = {
    "locate_cells": "locate_cells",
    "validate_height_files": "validate_height_files",
    "count_cells": "count_cells",
    "index_cells": "index_cells",
    "cover_tiles": "cover_tiles",
    "affected_tile_keys": "affected_tile_keys",
    "dedupe_height_samples": "dedupe_height_samples",
    "quarantine_invalid_samples": "quarantine_invalid_samples",
    "latest_height_per_position": "latest_height_per_position",
    "height_spread_per_position": "height_spread_per_position",
    "cell_sample_summary": "cell_sample_summary",
    "source_summary": "source_summary",
    "late_arrival_daily": "late_arrival_daily",
    "tiles_touched_per_day": "tiles_touched_per_day",
    "sample_tile_index": "sample_tile_index",
    "height_colour_table": "height_colour_table",
    "sample_mosaic": "sample_mosaic",
    "sample_band_counts_per_tile": "sample_band_counts_per_tile",
    "max_elevation_per_tile": "max_elevation_per_tile",
    "parse_tile_keys": "parse_tile_keys",
    "tile_parents": "tile_parents",
    "stale_parent_tiles": "stale_parent_tiles",
    "ingest_samples_stream": "ingest_samples_stream",
    "stream_sample_mosaic": "sample_mosaic",
    "stream_band_counts_per_tile": "sample_band_counts_per_tile",
    "stream_latest_height_per_position": "latest_height_per_position",
    "stream_tiles_touched": "stream_tiles_touched",
    "cell_coverage_gaps": "cell_coverage_gaps",
}


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def oracle_queries() -> dict[str, str]:
    return {query: read_sql(f) for query, f in ORACLE_FILES.items()}
