"""Removing the lines that many different sites share, with built-in functions only.

Each line's hash gets a HyperLogLog sketch of its sites. Tasks merge their sketches before the
shuffle, so a line costs a few kilobytes at most however many sites have it. Where the estimate is
too close to the threshold to decide, the sites are counted exactly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from tillbook.llm.lines import explode_lines, remove_lines
from tillbook.llm.rows import ROW_KEY, join_on_row_key, unique_column_name
from tillbook.operators.keyed import lookup_join, semi_join
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class BoilerplateRules:
    """A line is boilerplate if `min_sites` sites or more have it, outer white space aside.

    With `keep_first`, the lowest doc_id keeps such a line, so that an article which many sites
    mirror survives once. A sketch has 2 ** `sketch_bits` registers, and its estimate is trusted
    only beyond `standard_errors` from the threshold.
    """

    min_sites: int = 5
    keep_first: bool = False
    sketch_bits: int = 12
    standard_errors: float = 6.0

    @property
    def margin(self) -> int:
        """The distance from `min_sites` within which an estimate decides nothing."""
        relative_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(self.min_sites * relative_error * self.standard_errors)


def remove_boilerplate(
    docs: DataFrame,
    site: Column,
    spread: BoilerplateRules = BoilerplateRules(),
    name: str = "n_removed_lines",
) -> DataFrame:
    """Take boilerplate lines out of `text`, and add or replace the column `name`, their number.

    Every row stays, with an empty text if nothing else was in it. Null texts and lines without a
    word are left alone, and all null sites are one site. Repeated rows add no site, and each row
    is cleaned by its own text, however long and whatever its id. An empty table stays empty.
    """
    lines = materialize(explode_lines(docs, site).withColumn("line", xxhash64("line")))
    removed = lookup_join(
        lines, find_boilerplate_lines(lines, spread), ["line"], "inner"
    )
    if spread.keep_first:
        removed = removed.filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    positions = unique_column_name(docs, "positions")
    by_row = removed.groupBy(*ROW_KEY).agg(collect_set("position").alias(positions))
    cleaned = {
        "text": remove_lines(col("text"), col(positions)),
        name: coalesce(array_size(positions), lit(0)).cast("long"),
    }
    return join_on_row_key(docs, by_row).withColumns(cleaned).drop(positions)


def find_boilerplate_lines(lines: DataFrame, spread: BoilerplateRules) -> DataFrame:
    """Each `line` of (line, origin, doc_id) that has enough origins, and its `first_doc_id`."""
    sketch = hll_sketch_agg(xxhash64("origin"), spread.sketch_bits)
    likely = materialize(
        lines.groupBy("line")
        .agg(
            hll_sketch_estimate(sketch).alias("sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(col("sites") >= spread.min_sites - spread.margin)
    )
    is_certain = col("sites") > spread.min_sites + spread.margin
    counted = (
        semi_join(lines, likely.filter(~is_certain), ["line"])
        .groupBy("line")
        .agg(
            count_distinct("origin").alias("sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(col("sites") >= spread.min_sites)
    )
    return likely.filter(is_certain).unionByName(counted).drop("sites")
