"""Read raw order rows from XLSX workbooks. The format is not splittable, so decoding is parallelized by file.

An upload is a row with a unique ``workbook_id``, a ``file_name`` and the file's ``content``.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    row_number,
    spark_partition_id,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.operators.joins import broadcast_if_small
from orderlens.schema import ORDER_FIELDS
from orderlens.sources import files, xlsx
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import WORKBOOKS, table_path

# Serialize the decoder with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_COLUMNS = ", ".join(
    [
        "workbook_id bigint, sheet_row int",
        *(f"{name} string" for name in ORDER_FIELDS),
        "file_name string, missing_columns string, row_count bigint, error string",
    ]
)
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": True}


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(str(folder), "binaryFile", _FILE_COLUMNS, **_FILE_OPTIONS)


def _empty_files(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte file. Spark lists these files but produces no rows for them.

    The listing is parallelized directly from Spark's file index in the JVM, without passing through Python.
    """
    spark = files_df.sparkSession
    scala = spark._jvm.scala
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    uris_rdd = spark._jsc.parallelize(
        scala.jdk.javaapi.CollectionConverters.asJava(uris)
    )
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd.rdd(), encoder).toDF(), spark
    )
    path = regexp_replace(
        url_decode(replace("value", lit("+"), lit("%2B"))), "^([^/]*:)///", "$1/"
    )
    return listing_df.select(path.alias("path")).join(
        files_df.select("path"), "path", "left_anti"
    )


def _assign_workbook_ids(listing_df: DataFrame) -> DataFrame:
    """Assign sequential IDs from 1 by modification time, then path, using per-partition row numbers and offsets."""
    sort_keys = (asc_nulls_last("modificationTime"), "path")
    ranges_df = materialize(
        listing_df.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        ranges_df.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    workbook_id = col("earlier") + row_number().over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return materialize(
        ranges_df.join(offsets_df, "range").select(
            "path", workbook_id.alias("workbook_id"), "length"
        )
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files in a directory as uploads, assigning IDs by modification time.

    A re-uploaded file therefore gets a higher ID than its original, regardless of its name. Empty files come last.
    """
    files_df = _read_binary_files(spark, folder)
    ids_df = _assign_workbook_ids(
        files_df.drop("content").unionByName(
            _empty_files(files_df), allowMissingColumns=True
        )
    )
    non_empty_df = files_df.select("path", "content").join(
        broadcast_if_small(ids_df), "path"
    )
    uploads_df = non_empty_df.unionByName(
        ids_df.where(col("length").isNull()), allowMissingColumns=True
    )
    return uploads_df.select("workbook_id", col("path").alias("file_name"), "content")


def _to_stream_uploads(files_df: DataFrame) -> DataFrame:
    """Convert files to uploads, using a hash of the path as ``workbook_id`` so that it is stable across batches."""
    return files_df.select(
        xxhash64("path").alias("workbook_id"), col("path").alias("file_name"), "content"
    )


def stream_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``.xlsx`` files in a directory tree as uploads, excluding zero-byte files (see ``empty_uploads``)."""
    return _to_stream_uploads(
        spark.readStream.load(str(folder), "binaryFile", _FILE_COLUMNS, **_FILE_OPTIONS)
    )


def empty_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files in a streaming source directory as uploads with null content."""
    return _to_stream_uploads(
        _empty_files(_read_binary_files(spark, folder)).withColumn(
            "content", lit(None).cast("binary")
        )
    )


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read uploads from a ``.parquet`` table or a data directory's workbook table, falling back to XLSX files."""
    location = str(location).rstrip("/")
    path = (
        location if location.endswith(".parquet") else table_path(location, WORKBOOKS)
    )
    return (
        spark.read.parquet(path)
        if files.exists(spark, path)
        else read_workbook_folder(spark, location)
    )


def decode_workbooks(uploads_df: DataFrame, tab: int = 0) -> DataFrame:
    """Decode one sheet of each upload, by default the first in tab order, for both ``sheet_rows`` and ``intake_log``.

    Supports batch and streaming input. An unreadable file produces no data rows and does not fail the job.
    """
    uploads_df = uploads_df.select("workbook_id", "file_name", "content")
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    # Decoding a file costs far more than shuffling it, so repartition inputs with few partitions to use all cores.
    if uploads_df.isStreaming or uploads_df.rdd.getNumPartitions() < parallelism:
        uploads_df = uploads_df.repartition(parallelism, "workbook_id")
    schema = StructType.fromDDL(_DECODED_COLUMNS)
    decode = partial(
        xlsx.decode, tab=tab, fields=ORDER_FIELDS, schema=to_arrow_schema(schema)
    )
    return uploads_df.mapInArrow(decode, schema)


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the seven order fields as strings per ``workbook_id`` and ``sheet_row`` with any field populated."""
    return decoded_df.where(col("sheet_row").isNotNull()).select(
        "workbook_id", "sheet_row", *ORDER_FIELDS
    )


def intake_log(decoded_df: DataFrame) -> DataFrame:
    """Return one row per workbook with its ``status``, missing header columns, row count and any decoding error."""
    status = (
        when(col("error").isNotNull(), "unreadable")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("row_count") == 0, "empty")
        .otherwise("ok")
    )
    return decoded_df.where(col("sheet_row").isNull()).select(
        "workbook_id",
        "file_name",
        status.alias("status"),
        "missing_columns",
        "row_count",
        "error",
    )


def intake_totals(log_df: DataFrame) -> DataFrame:
    """Aggregate an ``intake_log`` into one row: ``workbooks``, ``unreadable_workbooks`` and ``rows_read``."""
    return log_df.agg(
        count("*").alias("workbooks"),
        count_if(col("status") == "unreadable").alias("unreadable_workbooks"),
        coalesce(F.sum("row_count"), lit(0)).alias("rows_read"),
    )
