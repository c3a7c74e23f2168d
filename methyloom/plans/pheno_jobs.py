"""Jobs over the per-sample covariate table: label text, sex codes, class
filters, counts, binning, label codes, splits and subsamples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from methyloom.functions import text as T
from methyloom.operators import pheno as P
from methyloom.operators import sampling as SM
from methyloom.sources.tables import read_table
from methyloom.session import scratch_path


def _pheno(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pheno")


def split_key(spark: SparkSession, root: str) -> DataFrame:
    """Superclass of each disease label (text before the first `,`)."""
    return P.with_superclass(_pheno(spark, root)).select("sample_id", "disease", "disease_only")


SPLIT_KEY_SQL = """
SELECT sample_id, disease,
       CASE WHEN strpos(disease, ',') > 0 THEN substr(disease, 1, strpos(disease, ',') - 1) ELSE disease END
       AS disease_only
FROM pheno
"""


def strip_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Disease label with every space character removed."""
    return _pheno(spark, root).select("sample_id", T.strip_spaces("disease").alias("disease"))


STRIP_SPACES_SQL = "SELECT sample_id, replace(disease, ' ', '') AS disease FROM pheno"


def encode_sex(spark: SparkSession, root: str) -> DataFrame:
    """Recorded sex as M, F or NA, and whether the table holds one sex only.
    The sheet for normalisation is written beside it."""
    coded = P.recode_sex(_pheno(spark, root).drop("gender"))
    P.rename_if_single_sex(coded.drop("sex")).write.parquet(scratch_path(spark, "sex-coded-sheet"))
    return coded.select("sample_id", "Sex", "single_sex")


ENCODE_SEX_SQL = """
WITH c AS (SELECT sample_id, CASE WHEN lower(sex) IN ('m', 'male') THEN 'M'
                                  WHEN lower(sex) IN ('f', 'female') THEN 'F' ELSE 'NA' END AS Sex FROM pheno)
SELECT sample_id, Sex,
       NOT (coalesce((SELECT bool_or(Sex = 'M') FROM c), false) AND coalesce((SELECT bool_or(Sex = 'F') FROM c), false))
       AS single_sex
FROM c
"""


def parse_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Patient, sample code and case/normal/control of each tumour file."""
    fm = read_table(spark, root, "tcga_file_map")
    return fm.select("file_name", T.patient_of("cases").alias("patient"),
                     T.sample_code("cases").alias("sample_code"),
                     T.case_control("cases").alias("case_control"))


PARSE_BARCODE_SQL = """
WITH f AS (SELECT file_name, cases, split_part(cases, '-', 4) AS f4 FROM tcga_file_map)
SELECT file_name,
       array_to_string(list_slice(string_split(cases, '-'), 1, 3), '-') AS patient,
       CASE WHEN length(f4) > 0 THEN substr(f4, 1, 2) END AS sample_code,
       CASE WHEN TRY_CAST(substr(f4, 1, 2) AS INTEGER) < 10 THEN 'case'
            WHEN TRY_CAST(substr(f4, 1, 2) AS INTEGER) < 20 THEN 'normal' ELSE 'control' END AS case_control
FROM f
"""


def override_controls(spark: SparkSession, root: str) -> DataFrame:
    """Label `normal` where the tumour-project status says normal."""
    return P.override_controls(_pheno(spark, root)).select("sample_id", "label")


OVERRIDE_CONTROLS_SQL = """
SELECT sample_id, CASE WHEN case_control = 'normal' THEN 'normal' ELSE disease END AS label FROM pheno
"""

BIN_COUNT = 10


def bin_column(spark: SparkSession, root: str) -> DataFrame:
    """Age cut into ten equal-width right-closed bins."""
    return P.bin_column(_pheno(spark, root), "age", BIN_COUNT).select(
        "sample_id", "bin", "lower", "upper", "label")


BIN_COLUMN_SQL = f"""
WITH s AS (SELECT min(age) AS lo, max(age) AS hi FROM pheno),
e AS (SELECT lo, hi, hi - lo AS r,
             CASE WHEN hi - lo = 0 THEN lo - CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END ELSE lo END AS a,
             CASE WHEN hi - lo = 0 THEN hi + CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END ELSE hi END AS b
      FROM s),
edges AS (SELECT i, CASE WHEN i = 0 THEN (CASE WHEN r = 0 THEN a ELSE a - r * 0.001 END)
                         WHEN i = {BIN_COUNT} THEN b ELSE a + (b - a) / {BIN_COUNT} * i END AS edge
          FROM e, range(0, {BIN_COUNT} + 1) t(i)),
binned AS (SELECT p.sample_id, p.age,
                  CASE WHEN p.age IS NOT NULL THEN 1 + (SELECT count(*) FROM edges
                        WHERE edges.i BETWEEN 1 AND {BIN_COUNT} - 1 AND p.age > edges.edge) END AS bin
           FROM pheno p)
SELECT sample_id, bin, lo.edge AS lower, up.edge AS upper,
       CASE WHEN age IS NULL THEN 'nan'
            ELSE '(' || CAST(round(lo.edge, 3) AS VARCHAR) || ',' || CAST(round(up.edge, 3) AS VARCHAR) || ']' END
       AS label
FROM binned LEFT JOIN edges lo ON lo.i = bin - 1 LEFT JOIN edges up ON up.i = bin
"""


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per disease label in each cohort."""
    return P.category_counts(_pheno(spark, root), ["disease"]).select("cohort", "value", "count")


CATEGORY_COUNTS_SQL = """
SELECT cohort, coalesce(disease, 'NULL') AS value, count(*) AS count FROM pheno GROUP BY ALL
"""


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean age and size of each cohort."""
    return P.group_summary(_pheno(spark, root), "cohort")


GROUP_SUMMARY_SQL = "SELECT cohort AS grp, avg(age) AS mean_age, count(*) AS n FROM pheno GROUP BY cohort"


def filter_classes(spark: SparkSession, root: str) -> DataFrame:
    """Samples of labelled classes; no label excluded, every class kept."""
    return P.filter_classes(_pheno(spark, root), exclude=[], low_count=0).select(
        "sample_id", "disease", "class", "class_count")


FILTER_CLASSES_SQL = """
WITH c AS (SELECT disease AS class, count(*) AS class_count FROM pheno GROUP BY disease)
SELECT p.sample_id, p.disease, c.class, c.class_count FROM pheno p JOIN c ON c.class = p.disease
WHERE p.disease IS NOT NULL AND c.class_count >= 0
"""


def drop_null_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Samples with both age and disease, with their cell count; the same
    samples are dropped from the cells."""
    kept = P.drop_null_outcomes(_pheno(spark, root), ["age", "disease"])
    beta = read_table(spark, root, "beta_values").distinct()
    cells = beta.join(kept.select("sample_id"), "sample_id", "left_semi")
    n = cells.groupBy("sample_id").agg(F.count("*").alias("n_cells"))
    return kept.select("sample_id").join(n, "sample_id", "left").select(
        "sample_id", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"))


DROP_NULL_OUTCOMES_SQL = """
WITH k AS (SELECT sample_id FROM pheno WHERE age IS NOT NULL AND NOT isnan(age) AND disease IS NOT NULL),
b AS (SELECT DISTINCT sample_id, probe_id, beta, cohort FROM beta_values)
SELECT k.sample_id, count(b.sample_id) AS n_cells FROM k LEFT JOIN b USING (sample_id) GROUP BY k.sample_id
"""


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of disease labels in sorted order, and their decoding."""
    pheno = _pheno(spark, root)
    codes = P.label_codes(pheno, "disease")
    coded = P.encode_labels(pheno.select("sample_id", "disease"), codes, "disease")
    return P.decode_labels(coded, codes).select("sample_id", "disease", "code", "decoded")


ENCODE_LABELS_SQL = """
WITH l AS (SELECT label, CAST(row_number() OVER (ORDER BY CAST(label AS BLOB)) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT disease AS label FROM pheno WHERE disease IS NOT NULL))
SELECT p.sample_id, p.disease, l.code, l.label AS decoded FROM pheno p LEFT JOIN l ON l.label = p.disease
"""


def split_train_val_test(spark: SparkSession, root: str) -> DataFrame:
    """Train/validation/test of exact sizes per disease stratum (0.8, 0.1 of
    train).  The three splits are written as tables."""
    out = SM.split_train_val_test(_pheno(spark, root), 0.8, 0.1, "disease", seed=42)
    path = scratch_path(spark, "splits")
    out.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("sample_id", "split")


SPLIT_SIZES_SQL = """
WITH s AS (SELECT disease, count(*) AS n FROM pheno WHERE disease IS NOT NULL GROUP BY disease)
SELECT disease, CAST(round_even(n * 0.8, 0) AS BIGINT) AS n_train_val,
       CAST(round_even(round_even(n * 0.8, 0) * 0.1, 0) AS BIGINT) AS n_val FROM s
"""


def subsample(spark: SparkSession, root: str) -> DataFrame:
    """Half of the samples of each disease stratum, drawn without replacement.
    Their covariates and cells are written as one dataset."""
    drawn = SM.subsample(_pheno(spark, root), "disease", frac=0.5, categorical=True)
    path = scratch_path(spark, "subsample")
    SM.write_drawn(drawn, read_table(spark, root, "beta_values"), path)
    return spark.read.parquet(f"{path}/pheno").select("sample_id", "stratum")


def partition_sheet_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    """One sheet per disease superclass, written partitioned by subtype, and
    a default QC parameter row per subtype."""
    pheno = _pheno(spark, root).withColumn("subtype", T.before_first("disease", ",")).where(
        F.col("subtype").isNotNull()).withColumn("Sex", T.encode_sex("sex"))
    sheets_path = scratch_path(spark, "subtype-sheets")
    pheno.write.mode("overwrite").partitionBy("subtype").parquet(sheets_path)
    sheets = spark.read.parquet(sheets_path)
    params = sheets.groupBy("subtype").agg(
        F.count("*").alias("n_samples"),
        (~(F.max(F.col("Sex") == "M") & F.max(F.col("Sex") == "F"))).alias("single_sex"),
    ).select(
        "subtype", "n_samples", "single_sex", F.lit(-1).cast("int").alias("n_pcs"),
        *[F.lit(0.05).alias(c) for c in ("p_beadnum_samples", "p_detection_samples",
                                          "p_beadnum_cpgs", "p_detection_cpgs")],
        F.lit(5.0).alias("sex_sd"), F.lit(-2.0).alias("sex_cutoff"))
    params_path = scratch_path(spark, "subtype-params")
    params.write.mode("overwrite").parquet(params_path)
    return spark.read.parquet(params_path)


PARTITION_SHEET_BY_SUBTYPE_SQL = """
WITH p AS (SELECT CASE WHEN strpos(disease, ',') > 0 THEN substr(disease, 1, strpos(disease, ',') - 1)
                       ELSE disease END AS subtype,
                  CASE WHEN lower(sex) IN ('m', 'male') THEN 'M' WHEN lower(sex) IN ('f', 'female') THEN 'F'
                       ELSE 'NA' END AS Sex
           FROM pheno WHERE disease IS NOT NULL)
SELECT subtype, count(*) AS n_samples, NOT (bool_or(Sex = 'M') AND bool_or(Sex = 'F')) AS single_sex,
       CAST(-1 AS INTEGER) AS n_pcs, 0.05 AS p_beadnum_samples, 0.05 AS p_detection_samples,
       0.05 AS p_beadnum_cpgs, 0.05 AS p_detection_cpgs, 5.0 AS sex_sd, -2.0 AS sex_cutoff
FROM p GROUP BY subtype
"""


def overwrite_pheno(spark: SparkSession, root: str) -> DataFrame:
    """Vital status and sex replaced from the clinical table by patient (NULL
    included), race and ethnicity appended."""
    pheno = _pheno(spark, root).withColumn("_patient", T.patient_of("sample_id"))
    clin = read_table(spark, root, "tcga_clinical").distinct().select(
        F.col("bcr_patient_barcode").alias("_patient"), "vital_status",
        F.col("gender").alias("sex"), "race", "ethnicity")
    out = P.overwrite_columns(pheno, clin, "_patient", ["vital_status", "sex"], ["race", "ethnicity"])
    return out.select("sample_id", "vital_status", "sex", "race", "ethnicity")


OVERWRITE_PHENO_SQL = """
WITH c AS (SELECT DISTINCT bcr_patient_barcode, vital_status, gender, race, ethnicity FROM tcga_clinical),
p AS (SELECT *, array_to_string(list_slice(string_split(sample_id, '-'), 1, 3), '-') AS patient FROM pheno)
SELECT p.sample_id,
       CASE WHEN c.bcr_patient_barcode IS NOT NULL THEN c.vital_status ELSE p.vital_status END AS vital_status,
       CASE WHEN c.bcr_patient_barcode IS NOT NULL THEN c.gender ELSE p.sex END AS sex,
       c.race, c.ethnicity
FROM p LEFT JOIN c ON c.bcr_patient_barcode = p.patient
"""
