"""Removal of lines that many different sites carry (menus, notices, share buttons)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import stored

#: log2 of the buckets of a line's sketch, and four standard errors of its estimate.
SKETCH_BITS = 10
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_key(line: Column) -> Column:
    """Lines are the same if they are so without outer blanks and letter case; blank lines have none."""
    bare = F.lower(F.btrim(line, F.lit(" \t\r")))
    return F.when(bare != "", F.xxhash64(bare))


def line_spread(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines found on ``min_sites`` different sites or more. ``lines``: ``line``, ``site``.

    Sketches of each line's sites merge on the way to the count.  Where the estimate is too
    near the threshold to decide, the sites of those lines are counted exactly.
    """
    sketches = stored(lines.groupBy("line").agg(F.count("*").alias("n"),
                                                F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
                      .where(F.col("n") >= min_sites)
                      .select("line", F.hll_sketch_estimate("sites").alias("sites")), "line-sketches")
    near = sketches.where(F.col("sites").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)))
    exact = (lines.join(near.select("line"), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sketches.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").union(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site_col: str = "source", id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``min_sites`` different sites or more carry.

    All columns stay; ``lines_removed`` is added (a column of that name is replaced).  A
    document that has nothing but blank lines left gets an empty text.  A null site counts as
    no site.  Null and empty texts, and other blank lines, stay as they are.  Rows are never
    dropped, and repeated rows get the same result.
    """
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    keys = F.array_compact(F.array_distinct(F.transform(F.split(text_col, "\n"), line_key)))
    lines = stored(docs.select(row_key.alias("row"), F.col(site_col).cast("string").alias("site"),
                               F.explode(keys).alias("line")), "line-keys")
    spread = stored(line_spread(lines.where("site is not null").select("line", "site"), min_sites), "spread-lines")
    found = (lines.select("row", "line").join(spread, "line").groupBy("row")
             .agg(F.collect_set("line").alias("spread")))
    own = [F.col(c) for c in docs.columns if c != "lines_removed"]
    table = docs.select(F.struct(*own).alias("doc"), row_key.alias("row")).join(found, "row", "left")
    text = F.col("doc").getField(text_col)
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains("spread", line_key(x)), F.lit(False)))
    table = table.withColumn("kept", F.when(F.col("spread").isNotNull(), kept))
    rest = F.array_join("kept", "\n")
    clean = F.when(F.btrim(rest, F.lit(" \t\r\n")) == "", "").otherwise(rest)
    changed = F.col("kept").isNotNull()
    return table.select(
        *(F.when(changed, clean).otherwise(text).alias(c) if c == text_col else F.col("doc").getField(c).alias(c)
          for c in docs.columns if c != "lines_removed"),
        F.when(changed, F.size(F.split(text, "\n")) - F.size("kept")).otherwise(0).alias("lines_removed"))
