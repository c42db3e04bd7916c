"""Weighted stratified sampling that reduces orders to dashboard size while preserving rare categories and failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from orderlens.functions.dates import month_start
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

_STRATUM_COLUMNS = ("product_category", "month", "delivered")


def stratified_sample(
    orders: DataFrame, per_stratum: int = 100, seed: int = 0, head_start: float = 3.0
) -> DataFrame:
    """Sample up to ``per_stratum`` orders per category, month and delivery status, adding a sampling ``weight``.

    The orders with the lowest ID hashes are selected, so the sample is deterministic. To avoid shuffling large strata
    in full, a hash threshold first filters each stratum to about ``per_stratum * head_start`` rows, where
    ``head_start`` is the oversampling factor. If any stratum falls short of its quota, sampling is retried with a
    higher threshold. The threshold does not affect the final sample.
    """
    hashed_df = orders.withColumns(
        {"month": month_start(), "ticket": xxhash64("order_id", lit(seed))}
    )
    strata_df = materialize(
        hashed_df.groupBy(*_STRATUM_COLUMNS).agg(count("*").alias("stratum_size"))
    )
    quota = least(col("stratum_size"), lit(per_stratum))
    target_count = strata_df.agg(F.sum(quota)).first()[0] or 0
    joined_df = join_lookup(hashed_df, strata_df, _STRATUM_COLUMNS, "stratum_size")
    expected_rank = (col("ticket") / 2.0**64 + 0.5) * col("stratum_size")
    while True:
        sample_df = materialize(
            joined_df.filter(expected_rank <= per_stratum * head_start)
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy(*_STRATUM_COLUMNS).orderBy("ticket", "order_id")
                ),
            )
            .filter(col("place") <= per_stratum)
            .select(*orders.columns, (col("stratum_size") / quota).alias("weight"))
        )
        if (
            sample_df.count() == target_count
            or strata_df.filter(
                col("stratum_size") > per_stratum * head_start
            ).isEmpty()
        ):
            return sample_df
        head_start *= 4
