"""CSV extracts of POS lines, for stores that deliver files instead of a database view."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillbook.functions.dates import sale_date
from tillbook.sources import schemas

# RFC 4180 quoting. A null is an empty field and an empty string is a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task per file), so files are kept small.
RECORDS_PER_FILE = 500_000


def write_extracts(pos_lines: DataFrame, folder: str) -> None:
    """Export POS lines to a new folder as CSV that round-trips through `read_extracts`."""
    df = pos_lines.select(*schemas.TABLE_SCHEMAS["pos_lines"])
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read extracts with the declared schema and add a `status` column.

    A record with a value that can't be parsed as its type is quarantined: that value becomes null,
    the other values are kept, and `raw_record` holds the raw text. Headers must match the schema.
    """
    records_df = (
        spark.read.schema(f"{schemas.get_schema_ddl('pos_lines')}, raw_record string")
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
        # Spark reads any string equal to nullValue as null; the default would lose empty strings.
        .options(nullValue=uuid4().hex, columnNameOfCorruptRecord="raw_record")
        # Pruned columns are not parsed, so malformed values in them would go undetected.
        .option("columnPruning", False)
        .csv(folder)
    )
    status = when(isnull("raw_record"), "loaded").otherwise("quarantined")
    return records_df.withColumn("status", status)


def load_extracts(
    spark: SparkSession, folder: str, output_dir: str, exported: int
) -> DataFrame:
    """Write extracts as Parquet to the new folder `output_dir` and return all stored records.

    A single pass writes both `status=loaded`, a typed table partitioned by day, and
    `status=quarantined`. Raises ValueError if their combined row count differs from `exported`.
    """
    records_df = read_extracts(spark, folder)
    records_df = records_df.withColumn(
        "day", when(col("status") == "loaded", sale_date())
    )
    records_df.hint("rebalance", "status", "day").write.partitionBy(
        "status", "day"
    ).parquet(output_dir)
    stored_df = spark.read.schema(records_df.schema).parquet(output_dir)
    stored_count = stored_df.count()
    if stored_count != exported:
        raise ValueError(
            f"{exported} records were exported but {stored_count} were read from {folder}"
        )
    return stored_df
