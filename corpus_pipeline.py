"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
Each stage processes the full output of the previous stage, and all but the last preserve the input columns. Null text
is treated as an empty string, and every stage supports empty input.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import exact_dedup, mixing, packing, quality, simhash
from orderlens.llm.queries import MIX_CONFIG, read_table
from orderlens.session import get_or_create_session
from orderlens.sources.scratch import Scratch, temporary_results


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labeled documents in ``sf_dir``."""
    model = quality.train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Identical rows are also deduplicated."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per connected component (SimHash Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words, and randomize the row order.

    Documents with no words are dropped.
    """
    return mixing.mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk of token ids to a 2,048-token sequence."""
    return packing.pack_pieces(packing.split_into_token_pieces(docs))


STAGES = [
    ("quality_filter", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. The previous output and the
    stage's temporary tables are then deleted, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        output_scratch = Scratch(spark)
        with previous_scratch, temporary_results(spark):
            docs = output_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = output_scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(get_or_create_session(), arguments.data_dir)
    ).write.parquet(arguments.output_dir)
