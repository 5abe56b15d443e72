"""Exact geospatial nearest-neighbour search without a cross join of points and sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, struct

from tillhouse.functions.columns import column
from tillhouse.functions.geo import (
    EARTH_RADIUS_MILES,
    haversine_distance,
    is_valid_coordinate,
)
from tillhouse.operators.joins import lookup_join, with_group_totals
from tillhouse.operators.union import union_by_name
from tillhouse.runtime.scratch import materialize, temporary_scratch

# Cells with at most this many candidate sites or points are searched exhaustively, not subdivided.
DEFAULT_MAX_CANDIDATES = 16
# Each level splits a cell into a 4x4 grid. At this level, cells reach the limit of double precision.
_MAX_GRID_LEVEL = 27
_CHILD_CELLS_SQL = """transform(sequence(0, 15), n ->
    struct(_cell.row * 4 + n DIV 4 AS row, _cell.col * 4 + n % 4 AS col))"""


def nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    id_column: str,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Add the nearest site's ID and `distance_mi` to each point, with no distance limit.

    Both inputs need `lat` and `lon` in degrees; rows with invalid coordinates are dropped. Ties are
    broken by the smallest site ID.

    A grid over the points is refined adaptively, and each cell keeps only the sites that could be
    nearest to a location in it. Once a cell's site count or point count is at most
    `max_candidates`, its points are joined to its candidate sites.
    """
    points_df = points_df.where(is_valid_coordinate("lat", "lon"))
    candidates_df = (
        sites_df.where(is_valid_coordinate("lat", "lon"))
        .groupBy("lat", "lon")
        .agg(F.min(column(id_column)).alias("id"))
        .select(_cell(0).alias("_cell"), struct("lat", "lon", "id").alias("_site"))
    )
    distance = haversine_distance("lat", "lon", col("_site.lat"), col("_site.lon"))
    best_match = F.min(
        struct(distance.alias("distance_mi"), col("_site.id").alias(id_column))
    )
    with temporary_scratch() as materialize_result:
        locations_df = materialize(points_df.select("lat", "lon").distinct())
        pair_dfs = []
        for level in range(1, _MAX_GRID_LEVEL + 1):
            gridded_df = locations_df.withColumn("_cell", _cell(level))
            pruned_df = materialize(_prune_candidates(candidates_df, gridded_df, level))
            counted_df = with_group_totals(pruned_df, ["_cell"], _sites=count("*"))
            is_leaf = (least("_sites", "_points") <= max_candidates) | lit(
                level == _MAX_GRID_LEVEL
            )
            pair_dfs.append(
                lookup_join(gridded_df, counted_df.where(is_leaf), "_cell", "inner")
            )
            candidates_df = counted_df.where(~is_leaf)
            if candidates_df.isEmpty():
                break
        nearest_df = materialize_result(
            union_by_name(pair_dfs).groupBy("lat", "lon").agg(best_match.alias("_best"))
        )
    matched_df = lookup_join(points_df, nearest_df, ["lat", "lon"], "inner")
    return matched_df.select(*map(column, points_df.columns), "_best.*")


def _prune_candidates(
    candidates_df: DataFrame, locations_df: DataFrame, level: int
) -> DataFrame:
    """Select candidate sites for each non-empty cell at `level` from its parent's candidates.

    A site can only be nearest to a location in a cell if its distance from the centre is at most
    the distance from the centre to its nearest site plus the cell's diameter.
    """
    cell_size = _cell_degrees(level)
    # Add a small tolerance to cover rounding error in the distances.
    diameter = math.radians(cell_size) * math.sqrt(2) * EARTH_RADIUS_MILES + 1e-3
    centre = (
        (col("_cell.row") + 0.5) * cell_size - 90,
        (col("_cell.col") + 0.5) * cell_size - 180,
    )
    distance = haversine_distance(*centre, col("_site.lat"), col("_site.lon"))
    point_counts_df = locations_df.groupBy("_cell").agg(count("*").alias("_points"))
    exploded_df = candidates_df.selectExpr(
        f"explode({_CHILD_CELLS_SQL}) AS _cell", "_site"
    )
    child_candidates_df = lookup_join(exploded_df, point_counts_df, "_cell", "inner")
    return (
        with_group_totals(child_candidates_df, ["_cell"], _least=F.min(distance))
        .where(distance <= col("_least") + diameter)
        .select("_cell", "_site", "_points")
    )


def _cell_degrees(level: int) -> float:
    return 360 / 4**level


def _cell(level: int) -> Column:
    cell_size = _cell_degrees(level)

    def grid_index(offset: Column, extent: int) -> Column:
        return least(floor(offset / cell_size), lit(math.ceil(extent / cell_size) - 1))

    return struct(
        grid_index(col("lat") + 90, 180).alias("row"),
        grid_index(col("lon") + 180, 360).alias("col"),
    )
