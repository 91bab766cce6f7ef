"""Partition pairwise comparisons between a group's probes and members into bounded-size tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.joins import join_lookup, salted_join

_TILE_KEYS = ("group", "tile")


def assign_self_join_tiles(
    members: DataFrame, weight: Column, max_weight: int
) -> DataFrame:
    """Replicate (`group`, `node`, `probe`) rows so each probe-member pair is in exactly one tile.

    In that `tile`, the probe is flagged `as_probe` and the member `as_member`. The total weight on
    each side of a tile is approximately bounded by `max_weight`, regardless of group size.
    """
    grid_shapes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), weight)) / max_weight).alias("height"),
        F.ceil(F.sum(weight) / max_weight).alias("width"),
    )
    height, width, tile, is_probe = map(F.col, ("height", "width", "tile", "probe"))
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    column_tiles = F.sequence(column, height * width - 1, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    return (
        salted_join(members, grid_shapes.filter(height > 0), ["group"])
        .withColumn(
            "tile",
            F.explode(
                F.when(is_probe, F.array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .withColumn("as_probe", is_probe & (tile - tile % width == row * width))
        .withColumn("as_member", tile % width == column)
        .drop("height", "width")
    )


def assign_cross_join_tiles(
    df: DataFrame, is_probe: Column, is_member: Column, max_rows: int
) -> DataFrame:
    """Like `assign_self_join_tiles`, but rows have equal weight and probes need not be members."""
    flagged = df.withColumns({"as_probe": is_probe, "as_member": is_member})
    height, width, tile = map(F.col, ("height", "width", "tile"))
    is_probe = F.col("as_probe")
    is_member = F.col("as_member")
    grid_shapes = flagged.groupBy("group").agg(
        F.ceil(F.count_if(is_probe) / max_rows).alias("height"),
        F.ceil(F.count_if(is_member) / max_rows).alias("width"),
    )
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    column_tiles = F.sequence(column, height * width - 1, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tiles = F.when(is_probe & is_member, F.array_union(column_tiles, row_tiles)).when(
        is_probe, row_tiles
    )
    return (
        join_lookup(flagged, grid_shapes.filter(height * width > 0), ["group"])
        .withColumn("tile", F.explode(tiles.when(is_member, column_tiles)))
        .withColumn("as_probe", is_probe & (tile - tile % width == row * width))
        .withColumn("as_member", is_member & (tile % width == column))
        .drop("height", "width")
    )


def gather_tiles(tiled: DataFrame) -> DataFrame:
    """Return one row per tile, with its rows collected into the `members` array."""
    members = F.collect_list(F.struct("*")).alias("members")
    return (
        tiled.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(members)
        .select("members")
    )
