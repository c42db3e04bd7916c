"""Shared helpers for text classifiers: bounded training samples and batch scoring."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from orderlens.llm.arrays import slice_text_batches
from orderlens.llm.corpus import document_id, materialize_summary, sanitized_text


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the number of distinct texts and total bytes in a training sample.

    Texts are sampled in hash order and never truncated. Any text larger than an eighth of the byte limit is skipped.
    """

    texts: int
    text_bytes: int


def build_text_index(docs: DataFrame) -> DataFrame:
    """Index distinct rows by ``doc_id``, text hash (``lot``) and ``bytes``, so sampling shuffles only this metadata."""
    texts = docs.select(document_id(), sanitized_text())
    index = texts.select(
        "doc_id", xxhash64("text").alias("lot"), octet_length("text").alias("bytes")
    )
    return materialize_summary(index.distinct())


def with_labels(index: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join a binary ``label`` onto the index, dropping ids with no valid label or with conflicting labels."""
    label = col(label_col).cast("int")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(document_id())
        .agg(avg(label).alias("label"))
    )
    return index.join(mean_labels.filter(col("label").isin(0, 1)), "doc_id")


def sample_texts(
    docs: DataFrame, index_by_class: Mapping[str, DataFrame], limit: SampleLimit
) -> DataFrame:
    """Return a bounded sample (``lot``, ``text``) for each ``class_name``, drawn from its subset of the index."""

    def sample_class(class_name: str) -> DataFrame:
        eligible = (
            index_by_class[class_name]
            .filter(col("bytes") <= limit.text_bytes // 8)
            .select("lot", "bytes")
            .distinct()
        )
        candidates = (
            eligible.orderBy("lot")
            .limit(limit.texts)
            .withColumn("used", F.sum("bytes").over(Window.orderBy("lot")))
        )
        return candidates.filter(col("used") <= limit.text_bytes).select(
            "lot", lit(class_name).alias("class_name")
        )

    sampled_hashes = materialize_summary(
        reduce(DataFrame.union, map(sample_class, index_by_class))
    )
    texts = docs.select(xxhash64(sanitized_text()).alias("lot"), sanitized_text())
    return texts.join(broadcast(sampled_hashes), "lot").distinct()


def with_scores(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray], output_col: str
) -> DataFrame:
    """Score each row's full text into ``output_col``, replacing any existing column of that name. Does not shuffle."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(score_fn(batch["text"]), pa.float64())

    return docs.withColumn(output_col, score(sanitized_text()))
