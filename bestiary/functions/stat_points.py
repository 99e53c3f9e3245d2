"""Bit-packing of the six stats into one integer, which is cheap to shuffle, group and compare."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.schemas import STATS
from bestiary.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each stat uses eight bits plus a high guard bit, so all six can be compared in one subtraction.
SHIFTS = tuple(9 * i for i in range(len(STATS)))
_GUARD_BITS = sum(256 << shift for shift in SHIFTS)


def pack_stats() -> Column:
    """Pack a row's stats into one integer. All stats must be between 0 and 255."""
    return F.expr(
        " | ".join(
            f"shiftleft({stat}, {shift})"
            for stat, shift in zip(STATS, SHIFTS, strict=True)
        )
    )


def unpacked_sql(point: str) -> list[str]:
    """Return SQL expressions that extract each stat from a packed point."""
    return [f"(shiftright({point}, {shift}) & 255)" for shift in SHIFTS]


def z_order(point: str) -> Column:
    """Interleave the stats' bits into a Z-order key that clusters points with similar values in all six stats."""
    bits = [shift + bit for bit in range(8) for shift in SHIFTS]
    return F.expr(
        " | ".join(
            f"shiftleft(bigint(getbit({point}, {bit})), {i})"
            for i, bit in enumerate(bits)
        )
    )


def unpack(points: np.ndarray) -> np.ndarray:
    """Unpack each point into a row of six stats."""
    return (
        (np.asarray(points, dtype=np.int64)[:, None] >> np.array(SHIFTS)) & 255
    ).astype(np.int32)


def is_dominated(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Flag Pareto-dominated packed points: those for which a different candidate is at least as high in every stat."""
    weakly_dominates = (
        (candidates | _GUARD_BITS) - points[:, None]
    ) & _GUARD_BITS == _GUARD_BITS
    return (weakly_dominates & (candidates != points[:, None])).any(axis=1)
