"""Replay stored tables as streams to backfill a new streaming job before it goes live."""

import math

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.scratch import Scratch


def replay(spark: SparkSession, path: str, batches: int = 3) -> DataFrame:
    """Stream every row of a Parquet table, unchanged, in approximately ``batches`` micro-batches.

    Spark streams whole files, so a table with too few files is first copied into smaller ones.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < batches:
        path = f"{Scratch(spark).folder}/arrivals"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, round(len(df.inputFiles()) / batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
