"""Square grids over longitude and latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, shiftleft, shiftright

from emberline.functions.values import ColumnOrName, as_column

_AXIS_BITS = 20
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)

# The highest resolution at which every cell and its neighbours fit in a packed cell id.
MAX_CELLS_PER_DEGREE = _AXIS_OFFSET // 181
# Taking a cell id modulo this value strips the period.
CELLS_PER_PERIOD = 1 << 2 * _AXIS_BITS


def cell_index(coordinate: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid column or row index of a coordinate. Negative coordinates map to -1 and below."""
    return floor(as_column(coordinate) * cells_per_degree).cast("int")


def cell_columns(cells_per_degree: float) -> list[Column]:
    """Derive ``cell_x`` and ``cell_y`` from the ``x`` and ``y`` columns."""
    return [
        cell_index("x", cells_per_degree).alias("cell_x"),
        cell_index("y", cells_per_degree).alias("cell_y"),
    ]


def cell_id(period: ColumnOrName, cells_per_degree: float) -> Column:
    """Pack a period (a day number or a year) and the cell containing ``x`` and ``y`` into one bigint.

    Ids sort by period, then column, then row. Neighbouring ids differ by a fixed ``cell_id_offset``.
    """
    if not 0 < cells_per_degree <= MAX_CELLS_PER_DEGREE:
        raise ValueError(
            f"a grid may have at most {MAX_CELLS_PER_DEGREE} cells per degree, not {cells_per_degree}"
        )
    column = floor(col("x") * cells_per_degree) + _AXIS_OFFSET
    row = floor(col("y") * cells_per_degree) + _AXIS_OFFSET
    return (
        shiftleft(as_column(period).cast("bigint"), 2 * _AXIS_BITS)
        + shiftleft(column, _AXIS_BITS)
        + row
    )


def cell_id_offset(east: int, north: int) -> int:
    """Return the offset that shifts a ``cell_id`` by the given number of cells east and north."""
    return (east << _AXIS_BITS) + north


def extract_period(cell: ColumnOrName) -> Column:
    """Extract the day number or year from a ``cell_id``."""
    return shiftright(cell, 2 * _AXIS_BITS).cast("int")


def column_of(cell: ColumnOrName) -> Column:
    """Extract ``cell_x`` from a ``cell_id``."""
    return row_of(shiftright(cell, _AXIS_BITS))


def row_of(cell: ColumnOrName) -> Column:
    """Extract ``cell_y`` from a ``cell_id``."""
    return (as_column(cell).bitwiseAND((1 << _AXIS_BITS) - 1) - _AXIS_OFFSET).cast(
        "int"
    )


def z_order(cells_per_degree: int = 128) -> Column:
    """Compute the Z-order (Morton) index of ``x`` and ``y``, a sort key that preserves spatial locality."""

    def spread_bits(coordinate: str) -> Column:
        bits = floor((col(coordinate) + 256) * cells_per_degree)
        for shift, mask in (
            (8, 0x00FF00FF),
            (4, 0x0F0F0F0F),
            (2, 0x33333333),
            (1, 0x55555555),
        ):
            bits = bits.bitwiseOR(shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return spread_bits("x") * 2 + spread_bits("y")
