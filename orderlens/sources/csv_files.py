"""Read and write CSV exports for dashboard tools, using UTF-8, a header row and RFC 4180 quoting."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write CSV to ``folder/name`` in overwrite mode. Nulls are written as empty fields, empty strings as ``""``."""
    rows.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}", mode="overwrite")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a ``write_csv`` export losslessly, failing if the header or any field does not match the schema."""
    # Spark reads both an empty field and "" as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        f"{folder}/{name}", schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
