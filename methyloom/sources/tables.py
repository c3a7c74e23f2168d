"""Readers of the landing tables.

Every job takes the folder that holds the tables and reads them by name, so
the same code runs on a test folder or on the production warehouse path.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLES = (
    "beta_values", "pheno", "manifest", "clock_coefs", "cell_refs", "qc_params",
    "idat_files", "idat_records", "geo_sheet", "tcga_clinical", "tcga_file_map",
    "blend_samples", "blend_betas", "rescan_arrays", "rescan_records",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet scan of one table; projections and filters applied later are
    pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def read_sheet(spark: SparkSession, path: str, header_line: int = 0) -> DataFrame:
    """A clinical sheet in CSV with inferred types and `NA` as NULL.  With
    ``header_line`` > 0 the lines before the header are skipped (sheets
    exported with a title row)."""
    if header_line <= 0:
        return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")
    # zipWithIndex numbers the lines of the file consecutively in file order.
    lines = spark.read.text(path).rdd.zipWithIndex()
    kept = lines.filter(lambda t: t[1] >= header_line).map(lambda t: t[0].value)
    return spark.read.csv(kept, header=True, inferSchema=True, nullValue="NA")


def read_text_sheet(spark: SparkSession, path: str, header_line: int = 0) -> DataFrame:
    """A clinical sheet, one CSV file with ``header_line`` title lines above its header, with
    every column as text.  Quoted fields may hold commas, quotes and line breaks.  Empty
    fields and `NA` are NULL; all other text is unchanged.

    Because of the line breaks one task reads the file; a sheet has one row per sample."""
    names = next(csv.reader([row.value for row in spark.read.text(path).take(header_line + 1)][header_line:]))
    columns = [f"_c{i}" for i in range(len(names))]
    rows = spark.read.csv(path, schema=", ".join(f"{c} string" for c in columns), multiLine=True, quote='"', escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())  # counts the rows of a single file from 0
    return numbered.where(F.col("_row") > header_line).select(
        *[F.when(~F.col(c).isin("", "NA"), F.col(c)).alias(name) for c, name in zip(columns, names)])
