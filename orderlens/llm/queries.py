"""Queries that run each operator on the corpus tables with production settings, as functions of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding), each stored as ``<name>.parquet``. Queries that can be expressed in plain SQL are followed by the
equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from orderlens.llm import (
    lm_scoring,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    top_k,
    toxicity,
)
from orderlens.llm.corpus import in_fold
from orderlens.llm.exact_dedup import find_duplicate_groups
from orderlens.sources.tables import table_path

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
    WINDOW same AS (PARTITION BY lowered)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with round-robin source weights of 5, 2 and 1."""
    return mixing.sampled_word_counts(
        mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    return simhash.near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


TOP_K_SEARCH_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
        FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability from a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality.train_quality_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels")
    )
    return _select_predictions(model.score(docs), held_out, quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels")
    )
    return _select_predictions(model.score(docs), held_out, toxicity.THRESHOLD)


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the known-format spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.kind != pii.DISCOVERED_KIND)
    return pii.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.SEED_PATTERNS),
        sha2(_format_spans(seed_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and token id checksum."""
    pieces = packing.split_into_token_pieces(
        read_table(spark, data_dir, "documents"), capacity=2048, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )
