"""Schema of the orders table: seven required fields, one row per order."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("product_category", StringType()),
        StructField("order_value", DecimalType(10, 2)),
        StructField("payment_method", StringType()),
        StructField("delivered", ShortType()),
    ]
)

ORDER_FIELDS = tuple(ORDER_SCHEMA.names)

# Maximum string lengths, in Unicode code points.
MAX_NAME_LENGTH = {"product_category": 100, "payment_method": 50}


class OrderDataError(ValueError):
    """Raised when rows fail strict validation; ``problems`` maps each violation type to its count."""

    def __init__(self, message: str, problems: dict[str, int]):
        details = ", ".join(f"{name}: {count}" for name, count in problems.items())
        super().__init__(f"{message} ({details})")
        self.problems = problems
