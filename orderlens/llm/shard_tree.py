"""Assign exact per-source block quotas to shards using a tree of multivariate hypergeometric samples.

Each tree node covers a range of shards and, for each source, a range of that source's *slots*. The left child's blocks
are sampled from the node's blocks without replacement, and the right child gets the rest. Each shard's source mix is
therefore distributed as it would be after a uniform shuffle of all blocks, although only counts are processed. Random
numbers are derived from hashes, so reruns and task retries are deterministic.

The number of sources per tree is capped, and additional sources go into additional trees over the same shards. Each
tree's per-shard quota comes from a round-robin assignment of the blocks of all trees, which keeps the shards balanced.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
    zip_with,
)

from orderlens.functions.money import truncating_div

SOURCES_PER_TREE = 256
_LEVELS_PER_SHUFFLE = 8


def _sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` items from a population of ``successes`` and ``failures``.

    Iterates over the outcomes, accumulating log probability ratios, and selects one with the Gumbel-max trick.
    By Hoeffding's bound, the outcomes outside the scanned range have a probability below 1e-21.
    """
    mean = draws.cast("double") * successes / (successes + failures)
    radius = 5 * sqrt(least(draws, successes))
    min_outcome = greatest(lit(0), draws - failures, floor(mean - radius))
    max_outcome = least(draws, successes, ceil(mean + radius))

    def build_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("merit"), outcome.alias("outcome"))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        current = build_state(
            acc.log_weight + log(ratio), acc.log_weight - log(-log(uniform)), outcome
        )
        return struct(
            current.log_weight.alias("log_weight"),
            greatest(acc.best, current.best).alias("best"),
        )

    initial_state = build_state(lit(0.0), lit(float("-inf")), lit(0).cast("bigint"))
    return aggregate(
        sequence(min_outcome, max_outcome), initial_state, update_state
    ).best.outcome


def _shard_range_quota(
    first_shard: Column, num_shards: Column, total_shards: int
) -> Column:
    """Count the blocks from ``tree_start`` up to ``tree_end`` that round-robin assignment gives a range of shards."""

    def prefix_quota(num_blocks: Column) -> Column:
        last_round_blocks = least(
            greatest(num_blocks % total_shards - first_shard, lit(0)), num_shards
        )
        return truncating_div(num_blocks, total_shards) * num_shards + last_round_blocks

    return prefix_quota(col("tree_end")) - prefix_quota(col("tree_start"))


def _split_nodes(nodes: DataFrame, total_shards: int, seed: int) -> DataFrame:
    """Split each node into two children, sampling the sources sequentially from the remaining blocks."""
    left_shards = shiftright("shards", 1)
    total_blocks = aggregate(
        "holdings.blocks", lit(0).cast("bigint"), lambda total, count: total + count
    )
    left_quota = _shard_range_quota(col("shard"), left_shards, total_shards)

    def sample_source(acc: Column, allocation: Column) -> Column:
        remaining_quota = acc.wanted - coalesce(
            try_element_at(acc.drawn, lit(-1)), lit(0)
        )
        other_blocks = acc.blocks - allocation.blocks
        source_seed = xxhash64(lit(seed), "shard", "shards", allocation.source_number)
        drawn = array_append(
            acc.drawn,
            _sample_hypergeometric(
                allocation.blocks, other_blocks, remaining_quota, source_seed
            ),
        )
        return struct(
            other_blocks.alias("blocks"),
            remaining_quota.alias("wanted"),
            drawn.alias("drawn"),
        )

    def build_child(first_shard: Column, num_shards: Column, allocate) -> Column:
        allocations = F.filter(
            zip_with("holdings", "drawn", allocate),
            lambda allocation: allocation.blocks > 0,
        )
        return struct(
            first_shard.alias("shard"),
            num_shards.alias("shards"),
            allocations.alias("holdings"),
        )

    def allocate_left(allocation: Column, drawn: Column) -> Column:
        return allocation.withField("blocks", drawn)

    def allocate_right(allocation: Column, drawn: Column) -> Column:
        return allocation.withField("slot", allocation.slot + drawn).withField(
            "blocks", allocation.blocks - drawn
        )

    initial_state = struct(
        total_blocks.alias("blocks"),
        left_quota.alias("wanted"),
        array().cast("array<bigint>").alias("drawn"),
    )
    left = build_child(col("shard"), left_shards, allocate_left)
    right = build_child(
        col("shard") + left_shards, col("shards") - left_shards, allocate_right
    )
    with_draws = nodes.withColumn(
        "drawn", aggregate("holdings", initial_state, sample_source).drawn
    )
    return with_draws.select(
        "tree_start", "tree_end", inline(array(left, right))
    ).filter(size("holdings") > 0)


def _build_root_nodes(
    quotas: DataFrame, num_shards: int, sources_per_tree: int
) -> DataFrame:
    zero = lit(0).cast("bigint")
    trees = quotas.filter("blocks > 0").groupBy(
        truncating_div(col("source_number"), sources_per_tree).alias("tree")
    )
    tree_end = F.sum("blocks").over(Window.orderBy("tree"))
    block_ranges = trees.agg(F.sum("blocks").alias("blocks")).select(
        "tree",
        (tree_end - col("blocks")).alias("tree_start"),
        tree_end.alias("tree_end"),
    )
    allocations = array_sort(
        collect_list(struct("source_number", zero.alias("slot"), "blocks"))
    )
    roots = trees.agg(
        zero.alias("shard"),
        lit(num_shards).cast("bigint").alias("shards"),
        allocations.alias("holdings"),
    )
    return roots.join(block_ranges, "tree")


def assign_slots_to_shards(
    quotas: DataFrame,
    num_shards: int,
    seed: int = 0,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Assign each source's ``blocks`` to shards, returning rows of ``source_number``, ``slot`` and ``shard``.

    Slots are numbered from 0 within each source. Block counts differ by at most one between shards.
    """
    nodes = _build_root_nodes(quotas, num_shards, sources_per_tree)
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism,
                "tree_start",
                "shard",
            )
        nodes = _split_nodes(nodes, num_shards, seed)
    slots = sequence("slot", col("slot") + col("blocks") - 1)
    return nodes.select("shard", inline("holdings")).select(
        "source_number", explode(slots).alias("slot"), "shard"
    )
