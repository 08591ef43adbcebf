"""Fixed-schema readers for the operations tables.

Every table is read with its declared schema instead of an inferred one, so a
job sees the same column types on every run and the Parquet reader can prune
columns and push filters into the scan.  Tables live as ``<root>/<name>.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FF_LINES = _schema(
    ("line_id", T.LongType()), ("order_no", T.StringType()), ("sku", T.StringType()),
    ("order_date", T.DateType()), ("shipped_date", T.DateType()),
    ("cancellation_date", T.DateType()), ("report_date", T.DateType()),
    ("line_status", T.StringType()), ("b_gmv", MONEY), ("utm_source", T.StringType()),
    ("allocation_mode", T.StringType()), ("sku_type", T.StringType()),
    ("payment_mode", T.StringType()), ("allocated_vendor_code", T.LongType()),
    ("allocated_vendor_name", T.StringType()),
)

DEALER_MASTER = _schema(
    ("vendor_code", T.LongType()), ("vendor_name", T.StringType()),
    ("ops_spoc_email", T.StringType()), ("vendor_city", T.StringType()),
    ("onboarded_on", T.DateType()), ("is_active", T.BooleanType()),
)

LIQUIDATION_SKUS = _schema(
    ("sku", T.StringType()), ("report_date", T.DateType()), ("discount_pct", T.DoubleType()),
)

SPOC_OWNERS = _schema(("ops_spoc_email", T.StringType()), ("spoc", T.StringType()))

MARGIN_LINES = _schema(
    ("line_id", T.LongType()), ("order_date", T.DateType()), ("booked_device", T.StringType()),
    ("order_quantity", T.LongType()), ("order_tax", MONEY), ("coupoun_discount", MONEY),
    ("total", MONEY), ("sku", T.StringType()), ("sku_type", T.StringType()),
    ("brand", T.StringType()), ("leaf_category", T.StringType()), ("category", T.StringType()),
    ("c1_category", T.StringType()), ("payment_mode", T.StringType()),
    ("line_status", T.StringType()), ("city", T.StringType()), ("utm_source", T.StringType()),
    ("shipping_charge", MONEY), ("cod_charge", MONEY), ("bulk_discount", MONEY),
    ("utm_campaign", T.StringType()), ("utm_medium", T.StringType()),
    ("pincode", T.StringType()), ("order_no", T.StringType()),
    ("allocated_vendor_code", T.LongType()), ("warehouse_code", T.StringType()),
    ("order_check_gstin", T.StringType()), ("b_gmv", MONEY),
    ("tax_excl_incl_ship_cod", MONEY), ("total_cp_actual", MONEY), ("user_aon", T.LongType()),
    ("return_flag", T.IntegerType()), ("freight_total", MONEY),
)

SKU_DIMS = _schema(
    ("sku", T.StringType()), ("length", T.DoubleType()), ("breadth", T.DoubleType()),
    ("height", T.DoubleType()), ("weight", T.DoubleType()),
)

ORDER_CLICKS = _schema(
    ("order_no", T.StringType()), ("customer_id", T.LongType()), ("gclid", T.StringType()),
    ("order_booked_date", T.TimestampNTZType()), ("utm_campaign", T.StringType()),
    ("platform", T.StringType()),
)

CONVERSION_LOG = _schema(
    ("run_id", T.StringType()), ("google_click_id", T.StringType()),
    ("conversion_name", T.StringType()), ("conversion_time", T.StringType()),
    ("adjustment_time", T.StringType()), ("adjustmenttype", T.StringType()),
    ("adjusted_value", T.DoubleType()), ("adjusted_value_currency", T.StringType()),
    ("logged_at", T.TimestampNTZType()),
)

CHAT_EXPORTS = _schema(
    ("export_id", T.LongType()), ("file_name", T.StringType()),
    ("exported_at", T.TimestampNTZType()), ("body", T.StringType()),
)

LINE_CANCELLATIONS = _schema(
    ("line_id", T.LongType()), ("cause", T.StringType()), ("cancelled_by", T.StringType()),
    ("noted_at", T.TimestampNTZType()),
)

PREDICTION_LOG = _schema(
    ("run_id", T.StringType()), ("line_id", T.LongType()), ("utm_campaign", T.StringType()),
    ("predicted_cm", T.DoubleType()), ("scored_at", T.TimestampNTZType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "ff_lines": FF_LINES,
    "dealer_master": DEALER_MASTER,
    "liquidation_skus": LIQUIDATION_SKUS,
    "spoc_owners": SPOC_OWNERS,
    "margin_lines": MARGIN_LINES,
    "sku_dims": SKU_DIMS,
    "order_clicks": ORDER_CLICKS,
    "conversion_log": CONVERSION_LOG,
    "chat_exports": CHAT_EXPORTS,
    "desk_exports": CHAT_EXPORTS,
    "ff_history": FF_LINES,
    "line_cancellations": LINE_CANCELLATIONS,
    "prediction_log": PREDICTION_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its fixed schema.

    Columns are selected by name in schema order, so extra stored columns are
    ignored and a missing column fails loudly at analysis time.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, root, name) for name in names)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              schema_name: str | None = None) -> DataFrame:
    """Load an operational database table (or a ``SELECT``) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors
    instead of one connection streaming the whole table.  ``schema_name``
    (a table in ``SCHEMAS``) casts the result to the fixed schema.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip().rstrip(";")
    if text.lower().startswith(("select", "with")):
        # A bracketed query, unlike the "query" option, can be read in parallel.
        text = f"({text}) AS source"
    reader = reader.option("dbtable", text)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    if schema_name is not None:
        schema = SCHEMAS[schema_name]
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_chat_exports(spark: SparkSession, path: str, *, whole_files: bool = True) -> DataFrame:
    """Read raw chat-widget export files into the ``chat_exports`` layout.

    With ``whole_files`` each file is one export body (the widget writes one
    JSON document per file); otherwise the files are JSON Lines with one
    document per line.  ``export_id`` is a stable hash of the file name, and in
    JSON Lines of the document too, so that the same document of a file always
    gets the same id.  ``exported_at`` is the file's modification time.
    """
    from pyspark.sql import functions as F

    if whole_files:
        raw = (spark.read.format("binaryFile").load(path)
               .select(F.col("path").alias("file_name"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
                       F.decode(F.col("content"), "UTF-8").alias("body")))
    else:
        raw = (spark.read.text(path)
               .select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
                       F.col("value").alias("body"))
               .where(F.trim("body") != ""))
    identity = ["file_name"] if whole_files else ["file_name", "body"]
    return raw.select(F.xxhash64(*identity).alias("export_id"), "file_name", "exported_at", "body")


EXPORT_LINE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


def write_export_lines(exports: DataFrame, path: str) -> None:
    """Store chat exports as JSON Lines: one line per document, with its id, name and time.

    The document is a text inside its line, so its own line breaks are escaped
    and a broken one keeps every character.
    """
    exports.select(*CHAT_EXPORTS.fieldNames()).write.options(**EXPORT_LINE_OPTIONS).json(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read such files in the ``chat_exports`` layout; several tasks share a large one."""
    return spark.read.schema(CHAT_EXPORTS).options(**EXPORT_LINE_OPTIONS).json(path)
