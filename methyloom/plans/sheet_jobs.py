"""Sample-sheet jobs: link clinical sheets of public series and tumour
projects to the arrays that landed, and merge, stack or attach sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from methyloom.functions import text as T
from methyloom.operators import sheets as SH
from methyloom.operators.cells import clean_cells
from methyloom.session import scratch_path
from methyloom.sources.landing import landed_basenames
from methyloom.sources.tables import read_table, read_text_sheet

# Landed basenames in DuckDB: plain scanner files only, suffix removed.
LANDED_CTE = """
landed AS (SELECT DISTINCT substr(path, 1, length(path) - 9) AS basename,
                  regexp_extract(substr(path, 1, length(path) - 9), '[^/]*$') AS name
           FROM idat_files WHERE suffix(path, '_Grn.idat') OR suffix(path, '_Red.idat'))
"""


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return landed_basenames(read_table(spark, root, "idat_files"))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def geo_sheet_linked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return SH.geo_sample_sheet(read_table(spark, root, "geo_sheet"), _landed(spark, root))


def geo_sample_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Formatted sheet of public-series samples that have a landed array.
    The sheet is written as a table; sheet rows without arrays are written
    to a side table for the data team."""
    sheet, unmatched = geo_sheet_linked(spark, root)
    _write_and_read(spark, unmatched, "geo-sheet-unmatched")
    return _write_and_read(spark, sheet, "geo-sheet")


GEO_SAMPLE_SHEET_SQL = f"""
WITH {LANDED_CTE},
g AS (SELECT DISTINCT * FROM geo_sheet),
best AS (SELECT split_part(name, '_', 1) AS acc, max(basename) AS Basename FROM landed GROUP BY 1)
SELECT best.Basename, g.geo_accession AS AccNum, g.disease_state AS disease, g.age AS Age, g.gender AS Sex
FROM g JOIN best ON best.acc = g.geo_accession
"""


def tcga_sheet_linked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return SH.tcga_sample_sheet(read_table(spark, root, "tcga_clinical"),
                                read_table(spark, root, "tcga_file_map"), _landed(spark, root))


def tcga_sample_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Formatted tumour-project sheet: one landed array per patient.  Patients
    without a landed array are written to a side table."""
    sheet, dropped = tcga_sheet_linked(spark, root)
    _write_and_read(spark, dropped, "tcga-sheet-dropped")
    return _write_and_read(spark, sheet, "tcga-sheet")


TCGA_SAMPLE_SHEET_SQL = f"""
WITH {LANDED_CTE},
byname AS (SELECT name, max(basename) AS basename FROM landed GROUP BY name),
fm AS (SELECT f.file_name, f.cases, b.basename,
              array_to_string(list_slice(string_split(f.cases, '-'), 1, 3), '-') AS patient
       FROM tcga_file_map f JOIN byname b ON b.name = substr(f.file_name, 1, length(f.file_name) - 9)
       WHERE suffix(f.file_name, '_Grn.idat') OR suffix(f.file_name, '_Red.idat')),
pick AS (SELECT patient, arg_max(basename, file_name) AS basename, arg_max(cases, file_name) AS cases
         FROM fm GROUP BY patient),
c AS (SELECT DISTINCT * FROM tcga_clinical)
SELECT pick.basename AS Basename, c.bcr_patient_barcode AS PatientID, c.disease, c.tumor_stage AS stage,
       c.vital_status AS vital, c.age_at_diagnosis AS age, c.gender AS Sex, c.race, c.ethnicity,
       CASE WHEN TRY_CAST(substr(split_part(pick.cases, '-', 4), 1, 2) AS INTEGER) < 10 THEN 'case'
            WHEN TRY_CAST(substr(split_part(pick.cases, '-', 4), 1, 2) AS INTEGER) < 20 THEN 'normal'
            ELSE 'control' END AS case_control
FROM c JOIN pick ON pick.patient = c.bcr_patient_barcode
"""


def custom_sheet_linked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    sheet = SH.sentrix_names(read_table(spark, root, "geo_sheet"))
    linked, rejects = SH.link_custom_sheet(sheet, _landed(spark, root), "Sentrix")
    out = linked.select("Sentrix", F.col("geo_accession").alias("AccNum"),
                        F.col("_b.basename").alias("Basename"), F.col("disease_state").alias("disease"))
    return out, rejects


def link_custom_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Sheet keyed by slide and position linked to landed basenames by their
    trailing name tokens; unmatched rows go to a reject table."""
    linked, rejects = custom_sheet_linked(spark, root)
    _write_and_read(spark, rejects, "custom-sheet-rejects")
    return linked


LINK_CUSTOM_SHEET_SQL = f"""
WITH {LANDED_CTE},
s AS (SELECT DISTINCT *, sentrix_id || '_' || sentrix_position AS Sentrix FROM geo_sheet
      WHERE sentrix_id IS NOT NULL AND sentrix_position IS NOT NULL),
m AS (SELECT min(k) AS m FROM (SELECT length(Sentrix) - length(replace(Sentrix, '_', '')) AS k FROM s
                               UNION ALL SELECT length(name) - length(replace(name, '_', '')) FROM landed)),
lk AS (SELECT array_to_string(list_slice(string_split(name, '_'), -(m.m + 1), -1), '_') AS key,
              arg_max(basename, name) AS basename
       FROM landed, m GROUP BY 1),
sk AS (SELECT s.*, array_to_string(list_slice(string_split(Sentrix, '_'), -(m.m + 1), -1), '_') AS key FROM s, m)
SELECT sk.Sentrix, sk.geo_accession AS AccNum, lk.basename AS Basename, sk.disease_state AS disease
FROM sk JOIN lk USING (key)
"""


def merge_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Public-series sheet joined to the slide-keyed sheet on Basename, the
    second sheet supplying the disease label."""
    a, _ = geo_sheet_linked(spark, root)
    b, _ = custom_sheet_linked(spark, root)
    return SH.merge_sheets(a, b, use_second=True)


MERGE_SHEETS_SQL = f"""
WITH a AS ({GEO_SAMPLE_SHEET_SQL}), b AS ({LINK_CUSTOM_SHEET_SQL})
SELECT a.Basename, a.AccNum, b.disease, a.disease AS disease_other, a.Age, a.Sex, b.Sentrix
FROM a JOIN b ON a.Basename = b.Basename
"""


def concat_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Public-series and tumour sheets stacked on their shared columns."""
    a, _ = geo_sheet_linked(spark, root)
    b, _ = tcga_sheet_linked(spark, root)
    return SH.concat_sheets(a, b)


CONCAT_SHEETS_SQL = f"""
WITH a AS ({GEO_SAMPLE_SHEET_SQL}), b AS ({TCGA_SAMPLE_SHEET_SQL})
SELECT Basename, disease, Sex, 'A' AS source FROM a
UNION ALL SELECT Basename, disease, Sex, 'B' AS source FROM b
"""


def merge_pheno(spark: SparkSession, root: str) -> DataFrame:
    """Sheet covariates attached by array basename; the new sample id is the
    basename's last segment, and the cells are trimmed to matched samples."""
    sheet = SH.sentrix_names(read_table(spark, root, "geo_sheet")).withColumn(
        "_name", F.concat_ws("_", "geo_accession", "sentrix_id", "sentrix_position"))
    pheno = read_table(spark, root, "pheno").withColumn("_name", T.last_segment("basename"))
    matched = pheno.join(sheet.select("_name", "geo_accession", "age", "gender").withColumnRenamed(
        "age", "_sheet_age"), "_name", "inner")
    out = matched.select(F.col("_name").alias("sample_id"), "disease", F.col("geo_accession").alias("AccNum"),
                         F.col("_sheet_age").alias("Age"), F.col("gender").alias("Sex"),
                         F.col("sample_id").alias("_old_id"))
    ids = out.select(F.col("_old_id").alias("sample_id"), F.col("sample_id").alias("_new_id"))
    cells = clean_cells(read_table(spark, root, "beta_values")).join(ids, "sample_id", "inner")
    trimmed = cells.select(F.col("_new_id").alias("sample_id"), "probe_id", "beta")
    _write_and_read(spark, trimmed, "merged-cells")
    return out.drop("_old_id")


MERGE_PHENO_SQL = """
WITH s AS (SELECT DISTINCT * FROM geo_sheet WHERE sentrix_id IS NOT NULL AND sentrix_position IS NOT NULL),
p AS (SELECT *, regexp_extract(basename, '[^/]*$') AS name FROM pheno)
SELECT p.name AS sample_id, p.disease, s.geo_accession AS AccNum, s.age AS Age, s.gender AS Sex
FROM p JOIN s ON p.name = s.geo_accession || '_' || s.sentrix_id || '_' || s.sentrix_position
"""


def read_custom_sheet(spark: SparkSession, path: str, header_line: int = 1, include: dict[str, str | None] | None = None) -> DataFrame:
    """A clinical CSV with title lines above its header as a formatted sheet: accession
    and disease, and the chosen covariates under new names.  Ages are numbers, all
    else stays text.  The sheet is written as a table."""
    include = {"age": "Age", "gender": "Sex", "tissue": None, "sentrix_id": None} if include is None else include
    sheet = SH.format_sheet(read_text_sheet(spark, path, header_line), {"geo_accession": "AccNum", "disease_state": "disease"}, include)
    if "Age" in sheet.columns:
        sheet = sheet.withColumn("Age", F.col("Age").cast("double"))
    return _write_and_read(spark, sheet, "custom-sheet")
