"""Repartitioning based on row count.

Spark coalesces shuffle partitions by compressed size. IDs and repeated strings compress to a few bytes per row, so a
normal-sized partition can hold many millions of rows, which take gigabytes of memory to sort or aggregate.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def repartition_by_size(
    df: DataFrame, max_rows: int, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition an input of at most ``max_rows`` rows by key, into partitions of about ``ROWS_PER_TASK`` or fewer.

    If one partition per core is enough, Spark chooses the partition count, so small tables use few tasks and files.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    num_partitions = math.ceil(max_rows / ROWS_PER_TASK)
    return (
        repartition(num_partitions, *keys)
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else repartition(*keys)
    )
