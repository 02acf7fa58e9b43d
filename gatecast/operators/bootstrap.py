"""Bootstrap confidence intervals from a single aggregation, regardless of the resample count.

Drawing a weight for every row in every resample would multiply the work by a thousand. Instead,
Spark hashes the rows into a fixed number of random blocks and aggregates each one, and the blocks
are then resampled. Random blocks of independent rows are themselves i.i.d., so a statistic of sums
has the same standard error either way, to within about 1 / sqrt(2 * NUM_BLOCKS).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from gatecast.functions.hashing import random_bits
from gatecast.operators.frames import collect_bounded

NUM_BLOCKS = 16_384
SEED = 12347


def aggregate_blocks(
    df: DataFrame, key_col: str, aggregates: Sequence[Column]
) -> np.ndarray:
    """Return one row of ``aggregates`` per non-empty block. ``key_col`` must identify each row."""
    block_id = pmod(random_bits(col(key_col), SEED), lit(NUM_BLOCKS)).alias("block")
    agg_cols = (
        expr.cast("double").alias(f"total_{i}") for i, expr in enumerate(aggregates)
    )
    table = collect_bounded(df.groupBy(block_id).agg(*agg_cols), NUM_BLOCKS).sort_by(
        "block"
    )
    return np.column_stack([column.to_numpy() for column in table.columns[1:]])


def compute_bootstrap_sums(blocks: np.ndarray, num_resamples: int) -> np.ndarray:
    """Resample the blocks with replacement and return one row of column sums per resample."""
    rng = np.random.default_rng(SEED)
    num_blocks = len(blocks)
    samples = (rng.integers(num_blocks, size=num_blocks) for _ in range(num_resamples))
    return np.array(
        [np.bincount(sample, minlength=num_blocks) @ blocks for sample in samples]
    )


def percentile_interval(estimates: np.ndarray, confidence_level: float) -> np.ndarray:
    """Return the central percentile interval along the first axis, ignoring NaN estimates."""
    return np.nanquantile(
        estimates, [(1 - confidence_level) / 2, (1 + confidence_level) / 2], axis=0
    )
