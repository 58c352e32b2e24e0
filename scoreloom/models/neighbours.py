"""Approximate k-nearest-neighbour search for all points in a low-dimensional space.

Points that are close in space are usually close along a Z-order curve, so the points are sorted
along the curve, split into evenly sized blocks and compared only within their block. Several
randomly rotated and shifted curves recover neighbours missed at block boundaries (Zhang, Li and
Jestes, "Efficient parallel kNN joins for large data in MapReduce", 2012). Blocks are split by row
count rather than by location, so dense regions and duplicate points do not cause skew.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.ordering import OrderedRows
from scoreloom.operators.selection import top_n_per_group

# In six dimensions, these settings give about 97% recall of the five nearest neighbours.
NUM_CURVES = 6
BLOCK_SIZE = 512
_SEED = 1


def find_nearest_neighbours(
    points: DataFrame, num_points: int, dimensions: int, k: int
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per row, or all other rows if there are fewer.

    ``points`` has ``num_points`` rows of ``id`` and a standardised ``point``. The result has
    ``id``, a 1-based rank ``place``, ``neighbour_id`` and the exact Euclidean ``distance``.
    """
    keys = _z_order_keys(num_points, dimensions)
    keyed_points = points.select("*", F.posexplode(keys).alias("curve", "key"))
    ordered = OrderedRows.of(keyed_points, ["curve"], ["key", "id"]).before(
        "earlier", F.sum, F.lit(1)
    )
    # Merge the remainder into the last block so that no block is too small to yield k neighbours.
    last_block = max(num_points // BLOCK_SIZE - 1, 0)
    block = F.least(F.floor(F.zeroifnull("earlier") / BLOCK_SIZE), F.lit(last_block))
    candidates = (
        ordered.rows.select("curve", block.alias("block"), "id", "point")
        .groupBy("curve", "block")
        .applyInPandas(
            _make_block_search(k), "id bigint, neighbour_id bigint, distance double"
        )
    )
    pairs = candidates.repartition("id").dropDuplicates(["id", "neighbour_id"])
    nearest = top_n_per_group(pairs, ["id"], ["distance", "neighbour_id"], k, "place")
    return nearest.select("id", "place", "neighbour_id", "distance")


def _z_order_keys(num_points: int, dimensions: int) -> Column:
    """Compute each point's Z-order key on every curve by interleaving its coordinate bits."""
    rng = np.random.default_rng(_SEED)
    rotations = np.linalg.qr(rng.normal(size=(NUM_CURVES, dimensions, dimensions))).Q
    shifts = rng.uniform(0.25, 0.75, size=(NUM_CURVES, 1, dimensions))
    # The sum of squares of all standardised coordinates is at most num_points * dimensions.
    radius = np.sqrt(num_points * dimensions) + 1

    @F.pandas_udf("array<binary>")
    def compute_keys(points: pd.Series) -> pd.Series:
        in_unit_cube = np.stack(points) @ rotations / (4 * radius) + shifts
        quantised = (in_unit_cube * 2**32).astype(">u4")
        bits = np.unpackbits(quantised[..., np.newaxis].view(np.uint8), axis=-1)
        interleaved = np.packbits(
            bits.transpose(1, 0, 3, 2).reshape(len(points), NUM_CURVES, -1), -1
        )
        return pd.Series([[key.tobytes() for key in point] for point in interleaved])

    return compute_keys("point")


def _make_block_search(k: int):
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        points = np.stack(block["point"])
        squared_distances = sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T)
        np.fill_diagonal(squared_distances, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        nearest = np.argpartition(squared_distances, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        return pd.DataFrame(
            {
                "id": ids.repeat(num_neighbours),
                "neighbour_id": ids[nearest].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(squared_distances, nearest, axis=1)
                ).ravel(),
            }
        )

    return search_block
