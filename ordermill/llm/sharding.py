"""A uniform shuffle into equal-sized shards, using a hypergeometric communication matrix (Gustedt, SPAA 2003).

Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate hypergeometric
distribution. Those counts are sampled first. Each partition then permutes its rows and assigns them to shards according
to its row of the matrix, and each shard permutes the rows it receives. No data row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from ordermill.functions.draws import KeyedRandom
from ordermill.llm.frames import (
    ROW_INDEX_BITS,
    POSITION,
    ROW,
    count_at_most,
    nest_columns,
    literal_table,
    checkpoint_with_positions,
    unnest_columns,
    with_random_ranks,
)


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, max_matrix_cells: int = 1 << 22
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive index within it. Shard sizes differ by at most one.

    Column values are not read, so nulls, long texts and duplicate rows do not affect placement. With fewer rows than
    shards, the last shards are empty. Existing `shard` and `slot` columns are replaced. The order is deterministic for
    a given seed and input partitioning. Partitions are coalesced if needed to keep the broadcast matrix within
    `max_matrix_cells`.
    """
    if not 1 <= shards <= max_matrix_cells:
        raise ValueError(
            f"shards must lie between 1 and {max_matrix_cells}, not {shards}."
        )
    permuted = _permute_within_partitions(
        nest_columns(df).coalesce(max_matrix_cells // shards), seed
    )
    partition_sizes = dict(sorted(permuted.groupBy("partition").count().collect()))
    total = sum(partition_sizes.values())
    shard_sizes = [
        total // shards + (shard < total % shards) for shard in range(shards)
    ]

    matrix = sample_communication_matrix(
        list(partition_sizes.values()), shard_sizes, np.random.default_rng(seed % 2**64)
    )
    shard_boundaries = zip(partition_sizes, matrix.cumsum(axis=1).tolist())
    sharded = permuted.join(
        broadcast(
            literal_table(
                df.sparkSession, shard_boundaries, "partition long, ends array<long>"
            )
        ),
        "partition",
    ).select(
        ROW, POSITION, count_at_most(col("ends"), shards, col("place")).alias("shard")
    )

    ranked = with_random_ranks(sharded, "shard", shard_sizes, seed).withColumnRenamed(
        "rank", "slot"
    )
    return unnest_columns(ranked, df, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shuffle_into_shards` output as Parquet partitioned by shard. A shard's file names sort in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add `partition` and `place`, the row's index in a random permutation of that partition.

    The result is checkpointed so that row counting and shard assignment use the same partitions.
    """
    indexed = df.withColumn("arrival", monotonically_increasing_id())
    permuted = checkpoint_with_positions(
        indexed.sortWithinPartitions(
            KeyedRandom(seed, "arrival").uniform("deal")
        ).select(ROW),
        "permuted",
    )
    return permuted.withColumns(
        {
            "partition": shiftright(POSITION, ROW_INDEX_BITS),
            "place": col(POSITION) % (1 << ROW_INDEX_BITS),
        }
    )


def sample_communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the source-to-target row counts of a uniform permutation. Row and column sums equal the given sizes."""
    remaining = np.array(source_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    for target, size in enumerate(target_sizes):
        matrix[:, target] = _sample_hypergeometric(remaining, size, rng)
        remaining -= matrix[:, target]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `n_draws` items without replacement and return the count per category.

    NumPy's own sampler is limited to a billion items. This is equivalent to giving every item a uniform random key and
    taking the smallest keys. The counts below an estimated cutoff are binomial, and correcting the shortfall or excess
    is a much smaller instance of the same problem.
    """
    sampled = np.zeros_like(population)
    while n_draws:
        below_cutoff = rng.binomial(population, n_draws / population.sum())
        if below_cutoff.sum() > n_draws:
            population = below_cutoff
        else:
            sampled = sampled + below_cutoff
            population = population - below_cutoff
            n_draws = n_draws - below_cutoff.sum()
    return sampled
