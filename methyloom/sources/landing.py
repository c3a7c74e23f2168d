"""The landing folder of scanner files.

``idat_files`` is the folder listing (path, size, modified time).  An array
is a basename with a green and a red file; entries that are not plain
scanner files (compressed copies, checksums, notes) are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from methyloom.functions import text as T


def classify_listing(files: DataFrame) -> DataFrame:
    """Adds basename, name (basename after the last `/`), channel and cohort
    (folder after `landing/`); basename is NULL for other entries."""
    return (files.withColumn("basename", T.channel_suffix_stripped("path"))
            .withColumn("channel", T.channel_of("path"))
            .withColumn("name", T.last_segment("basename"))
            .withColumn("cohort", F.regexp_extract("path", r"(?:^|/)landing/([^/]+)/", 1)))


def landed_basenames(files: DataFrame) -> DataFrame:
    """Distinct (basename, name) of plain scanner files, either channel."""
    return (classify_listing(files).where(F.col("basename").isNotNull())
            .select("basename", "name").distinct())


def complete_arrays(files: DataFrame) -> DataFrame:
    """(basename, name, cohort, grn_path, red_path) of arrays whose two
    channel files are both listed."""
    c = classify_listing(files).where(F.col("basename").isNotNull())
    return c.groupBy("basename").agg(
        F.max("name").alias("name"), F.max("cohort").alias("cohort"),
        F.max(F.when(F.col("channel") == "Grn", F.col("path"))).alias("grn_path"),
        F.max(F.when(F.col("channel") == "Red", F.col("path"))).alias("red_path"),
        F.max(F.when(F.col("channel") == "Grn", F.col("modified_at"))).alias("grn_at"),
        F.max(F.when(F.col("channel") == "Red", F.col("modified_at"))).alias("red_at"),
    ).where(F.col("grn_path").isNotNull() & F.col("red_path").isNotNull())


def other_entries(files: DataFrame) -> DataFrame:
    """Listing entries that are not plain scanner files."""
    return classify_listing(files).where(F.col("basename").isNull()).select("path", "size_bytes", "modified_at")
