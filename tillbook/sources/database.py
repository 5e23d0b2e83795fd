"""JDBC reads of source tables from the POS or staging database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import schemas


@dataclass(frozen=True)
class DatabaseTable:
    """JDBC connection and partitioning settings for a source table.

    Attributes:
        url: The JDBC URL. The JDBC driver jar must be on Spark's classpath.
        name: The name of the table or view in the database.
        split_column: An indexed numeric, date or timestamp column used to partition the read.
        connections: The number of partitions, which also caps concurrent connections.
        columns: Maps database column names to declared schema names, where they differ.
        options: Additional JDBC options, such as credentials.
    """

    url: str = field(repr=False)
    name: str
    split_column: str
    connections: int = 16
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_database(spark: SparkSession, table: str, source: DatabaseTable) -> DataFrame:
    """Read a source table in parallel range partitions and conform it to its declared schema.

    The database computes the partition bounds, and later applies the filters and column pruning
    that Spark pushes down.
    """

    def read_jdbc(**options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=source.url, **source.options, **options)
            .load()
        )

    column = source.split_column
    lower_bound, upper_bound = read_jdbc(
        query=f"SELECT MIN({column}) lo, MAX({column}) hi FROM {source.name}"
    ).first()
    partition_options = {}
    if lower_bound is not None:
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": source.connections,
        }
    df = read_jdbc(dbtable=source.name, **partition_options)
    return schemas.conform_to_schema(df.withColumnsRenamed(dict(source.columns)), table)
