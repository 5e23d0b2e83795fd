"""Incremental reads of the files added to a table since a job last read it.

New data is detected by file rather than by a date column, so late-arriving data is never missed.
A rewritten file counts as new, so jobs must tolerate seeing a row more than once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillbook.functions.text import is_in_integers
from tillbook.sources.books import Books


class IncrementalBatch(NamedTuple):
    """The result of an incremental read.

    Attributes:
        rows: The rows of the new files, or None if there are no new files.
        files: The table's full file listing, to be recorded as processed.
    """

    rows: DataFrame | None
    files: DataFrame


def list_table_files(books: Books, table: str) -> DataFrame:
    """List the path, size and modification time of a table's files without opening them."""
    reader = books.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(books.folders(table)).select(
        col("_metadata.file_path").alias("path"),
        col("length").alias("size"),
        col("modificationTime").alias("modified_at"),
    )


def read_incremental(
    books: Books, table: str, processed_files: DataFrame | None
) -> IncrementalBatch:
    """Read the table's files that are not in `processed_files`, or all of them if it is None.

    Files are listed before the table is read, so a file that arrives in between is not recorded
    as processed and is picked up by the next run.
    """
    files_df = list_table_files(books, table)
    if processed_files is None:
        return IncrementalBatch(books[table], files_df)
    new_path_hashes = (
        files_df.join(processed_files, files_df.columns, "left_anti")
        .select(xxhash64("path"))
        .collect()
    )
    if not new_path_hashes:
        return IncrementalBatch(None, files_df)
    in_new_file = is_in_integers(
        "xxhash64(_metadata.file_path)", [path_hash for (path_hash,) in new_path_hashes]
    )
    return IncrementalBatch(books[table].filter(in_new_file), files_df)
