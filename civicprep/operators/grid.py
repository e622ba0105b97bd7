"""Operators over grid cells, given as one row per ``cell_row`` and ``cell_col``."""

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.operators.components import with_component
from civicprep.sources.folders import materialize

CELL = ("cell_row", "cell_col")
TILE_CELLS = 64

_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)
]

# A cell id is row * stride + column (shifted to be non-negative), so ids sort in row-major order.
_ROW_STRIDE = 1 << 32


def with_grid_component(cells: DataFrame, row_name: str, col_name: str) -> DataFrame:
    """Label each cell with the row and column of the first cell in its 8-connected component."""
    cells = cells.withColumn(
        "_cell", F.col("cell_row") * _ROW_STRIDE + F.col("cell_col") + _ROW_STRIDE // 2
    )
    forward_offsets = F.lit(
        [
            d_row * _ROW_STRIDE + d_col
            for d_row, d_col in _NEIGHBOUR_OFFSETS
            if (d_row, d_col) > (0, 0)
        ]
    )
    cell_offsets = cells.select("_cell", F.explode(forward_offsets).alias("step"))
    candidate_edges = cell_offsets.select(
        "_cell", (F.col("_cell") + F.col("step")).alias("neighbour")
    )
    edges = candidate_edges.join(
        cells.select(F.col("_cell").alias("neighbour")), "neighbour", "left_semi"
    )
    root_coords = {
        row_name: F.shiftright("_first", 32).cast("int"),
        col_name: (F.pmod("_first", _ROW_STRIDE) - _ROW_STRIDE // 2).cast("int"),
    }
    return (
        with_component(cells, "_cell", edges, "_first")
        .withColumns(root_coords)
        .drop("_cell", "_first")
    )


def with_smoothed_value(
    cells: DataFrame, base: Column, output_col: str, tolerance: float
) -> DataFrame:
    """Add a smoothed value: the average of a cell's ``base`` and the mean smoothed value of its neighbours.

    A cell without neighbours keeps its base value. Results are within ``tolerance`` of the exact solution.

    Each Jacobi iteration halves the error and propagates values one cell further. The grid is therefore
    partitioned into tiles, each with a halo as wide as the number of iterations, and all iterations run
    within the tile's task. This takes one shuffle instead of one per iteration.
    """
    cells = materialize(cells.withColumn(output_col, base.cast("double")))
    initial_error = cells.agg(F.max(output_col) - F.min(output_col)).first()[0]
    if not initial_error:
        return cells
    iterations = max(1, math.ceil(math.log2(initial_error / tolerance)))

    def explode_tile_indices(index_col: str) -> Column:
        first, last = (
            F.floor((F.col(index_col) + offset) / TILE_CELLS)
            for offset in (-iterations, iterations)
        )
        return F.explode(F.sequence(first, last))

    def smooth_tile(tile: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        rows, cols = (group[index_col].to_numpy() for index_col in CELL)
        smoothed = group.assign(
            **{output_col: _relax(rows, cols, group[output_col].to_numpy(), iterations)}
        )
        in_tile = (rows // TILE_CELLS == tile[0]) & (cols // TILE_CELLS == tile[1])
        return smoothed[in_tile].drop(columns=["tile_row", "tile_col"])

    tiled = cells.withColumn("tile_row", explode_tile_indices("cell_row")).withColumn(
        "tile_col", explode_tile_indices("cell_col")
    )
    return tiled.groupBy("tile_row", "tile_col").applyInPandas(
        smooth_tile, cells.schema
    )


def _relax(
    rows: np.ndarray, cols: np.ndarray, base: np.ndarray, iterations: int
) -> np.ndarray:
    rows, cols = rows - rows.min() + 1, cols - cols.min() + 1
    grid = np.zeros((rows.max() + 2, cols.max() + 2))

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        grid[rows, cols] = values
        return sum(
            grid[rows + d_row, cols + d_col] for d_row, d_col in _NEIGHBOUR_OFFSETS
        )

    neighbour_counts = sum_neighbours(np.ones_like(base))
    values = base
    for _ in range(iterations):
        values = np.where(
            neighbour_counts > 0,
            (base + sum_neighbours(values) / np.maximum(neighbour_counts, 1)) / 2,
            base,
        )
    return values
