"""The raw activity extract: its declared schema and readers.

The extract is one flat export with a row per client event. Every column is
text, untrimmed and untyped; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 source columns, in source order.
EXTRACT_COLUMNS = (
    "client_number",
    "first_name",
    "last_name",
    "email",
    "mobile_number",
    "date_of_birth",
    "gender",
    "province",
    "city",
    "signup_date",
    "event_type",
    "event_date",
    "account_number",
    "product_type",
    "account_status",
    "credit_limit",
    "loan_amount",
    "account_balance",
    "channel",
    "interaction_type",
    "resolved_flag",
    "transaction_type",
    "amount",
)

# Client details repeated on every row.
CLIENT_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "mobile_number",
    "date_of_birth",
    "gender",
    "province",
    "city",
    "signup_date",
)

EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS])

# Later deliveries carry the delivery number and the time of receipt.
INCREMENT_SCHEMA = T.StructType(
    list(EXTRACT_SCHEMA.fields)
    + [
        T.StructField("batch_number", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)


class SchemaMismatchError(ValueError):
    """The source does not carry the declared columns."""


def _type_name(t: T.DataType) -> str:
    # A time of receipt stored with or without a zone is the same column.
    return "timestamp" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else t.simpleString()


def check_columns(df: DataFrame, expected: T.StructType, source: str) -> None:
    got = [(f.name, _type_name(f.dataType)) for f in df.schema.fields]
    want = [(f.name, _type_name(f.dataType)) for f in expected.fields]
    if got != want:
        raise SchemaMismatchError(f"{source}: columns {got} do not match the declared schema {want}")


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract from CSV with its declared 23-column string schema.

    The header must name the declared columns in order (checked against the
    file rather than trusted), and a malformed line fails the read.
    """
    return (
        spark.read.schema(EXTRACT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_extract_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract stored as Parquet, failing unless it carries exactly the declared columns."""
    df = spark.read.parquet(path)
    check_columns(df, EXTRACT_SCHEMA, path)
    return df


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract from CSV or Parquet, chosen by the path's suffix."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_extract_csv(spark, path)
    return read_extract_parquet(spark, path)


def read_increments(spark: SparkSession, path: str) -> DataFrame:
    """Read later deliveries of the extract (extract columns plus batch_number, received_at)."""
    df = spark.read.parquet(path)
    check_columns(df, INCREMENT_SCHEMA, path)
    return df
