"""Jobs over the processed beta table: missingness, imputation, selection.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from methyloom.operators import cells as C
from methyloom.operators import matrix as M
from methyloom.operators import reports as R
from methyloom.operators import selection as S
from methyloom.sources.tables import read_table

# Cleaned cells in DuckDB: NaN as NULL, repeats once, disagreeing pairs NULL.
CELLS_CTE = """
raw AS (SELECT sample_id, probe_id, CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta
        FROM beta_values),
cells AS (SELECT sample_id, probe_id, CASE WHEN min(beta) = max(beta) THEN min(beta) END AS beta
          FROM raw GROUP BY sample_id, probe_id),
samples AS (SELECT DISTINCT sample_id FROM cells),
probes AS (SELECT DISTINCT probe_id FROM cells),
grid AS (SELECT s.sample_id, p.probe_id, c.beta FROM samples s CROSS JOIN probes p
         LEFT JOIN cells c ON c.sample_id = s.sample_id AND c.probe_id = p.probe_id)
"""

MISSING_THRESHOLD = 0.1


def load_cells(spark: SparkSession, root: str, keep_cohort: bool = False) -> DataFrame:
    return C.clean_cells(read_table(spark, root, "beta_values"), keep_cohort=keep_cohort)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Grid of all named samples and probes, gaps filled with the probe mean."""
    return M.impute_mean(C.to_grid(load_cells(spark, root)))


IMPUTE_MEAN_SQL = f"""
WITH {CELLS_CTE},
means AS (SELECT probe_id, avg(beta) AS m FROM cells GROUP BY probe_id)
SELECT g.sample_id, g.probe_id, coalesce(g.beta, means.m) AS beta
FROM grid g JOIN means USING (probe_id)
"""


def impute_zero(spark: SparkSession, root: str) -> DataFrame:
    """Grid of all named samples and probes, gaps set to 0."""
    return M.impute_zero(C.to_grid(load_cells(spark, root)))


IMPUTE_ZERO_SQL = f"""
WITH {CELLS_CTE}
SELECT sample_id, probe_id, coalesce(beta, 0.0) AS beta FROM grid
"""


def filter_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Kept grid after dropping probes and samples missing ≥ 10% of cells."""
    return M.filter_missingness(load_cells(spark, root), MISSING_THRESHOLD, MISSING_THRESHOLD)


FILTER_MISSINGNESS_SQL = f"""
WITH {CELLS_CTE},
ns AS (SELECT count(*) AS n FROM samples), np AS (SELECT count(*) AS n FROM probes),
pm AS (SELECT p.probe_id, ((SELECT n FROM ns) - count(c.beta)) / (SELECT n FROM ns) AS miss
       FROM probes p LEFT JOIN cells c USING (probe_id) GROUP BY p.probe_id),
sm AS (SELECT s.sample_id, ((SELECT n FROM np) - count(c.beta)) / (SELECT n FROM np) AS miss
       FROM samples s LEFT JOIN cells c USING (sample_id) GROUP BY s.sample_id)
SELECT g.sample_id, g.probe_id, g.beta FROM grid g
JOIN pm ON pm.probe_id = g.probe_id AND pm.miss < {MISSING_THRESHOLD}
JOIN sm ON sm.sample_id = g.sample_id AND sm.miss < {MISSING_THRESHOLD}
"""


TOP_MAD_N = 300000


def select_top_mad(spark: SparkSession, root: str) -> DataFrame:
    """(probe_id, mad, rank) of the most variable probes."""
    return S.select_top_mad(load_cells(spark, root), TOP_MAD_N)


SELECT_TOP_MAD_SQL = f"""
WITH {CELLS_CTE},
obs AS (SELECT probe_id, beta, avg(beta) OVER (PARTITION BY probe_id) AS mu FROM cells WHERE beta IS NOT NULL),
mad AS (SELECT probe_id, avg(abs(beta - mu)) AS mad FROM obs GROUP BY probe_id)
SELECT probe_id, mad, row_number() OVER (ORDER BY mad DESC, probe_id) AS rank
FROM mad QUALIFY rank <= {TOP_MAD_N}
"""


def load_dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cells, samples, probes): cleaned cells plus the grid dimensions read
    from single-column scans of the raw table."""
    raw = read_table(spark, root, "beta_values")
    return C.clean_cells(raw), C.sample_ids(raw), C.probe_ids(raw)


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Samples, probes and cells of each cohort."""
    return R.dataset_shape(read_table(spark, root, "beta_values")).select(
        "cohort", "n_samples", "n_probes", "n_cells")


DATASET_SHAPE_SQL = """
SELECT cohort, count(DISTINCT sample_id) AS n_samples, count(DISTINCT probe_id) AS n_probes,
       count(DISTINCT (sample_id, probe_id)) AS n_cells
FROM beta_values GROUP BY cohort
"""


def missingness_report(spark: SparkSession, root: str) -> DataFrame:
    """Overall, per-sample and per-probe missing shares with histograms."""
    cells, samples, probes = load_dims(spark, root)
    return R.missingness_report(cells, samples, probes)


MISSINGNESS_REPORT_SQL = f"""
WITH {CELLS_CTE},
ns AS (SELECT count(*) AS n FROM samples), np AS (SELECT count(*) AS n FROM probes),
pm AS (SELECT p.probe_id AS id, ((SELECT n FROM ns) - count(c.beta)) / (SELECT n FROM ns) AS v
       FROM probes p LEFT JOIN cells c USING (probe_id) GROUP BY p.probe_id),
sm AS (SELECT s.sample_id AS id, ((SELECT n FROM np) - count(c.beta)) / (SELECT n FROM np) AS v
       FROM samples s LEFT JOIN cells c USING (sample_id) GROUP BY s.sample_id),
bins AS (SELECT range AS b FROM range(1, 11))
SELECT 'overall' AS level, CAST(NULL AS VARCHAR) AS id,
       100.0 * (1.0 - (SELECT count(*) FROM cells WHERE beta IS NOT NULL) / ((SELECT n FROM ns) * (SELECT n FROM np)))
       AS value
UNION ALL SELECT 'sample', id, v FROM sm
UNION ALL SELECT 'probe', id, v FROM pm
UNION ALL SELECT 'sample_hist', CAST(b AS VARCHAR),
       CAST((SELECT count(*) FROM sm WHERE least(floor(round(v * 10, 9)) + 1, 10) = b) AS DOUBLE) FROM bins
UNION ALL SELECT 'probe_hist', CAST(b AS VARCHAR),
       CAST((SELECT count(*) FROM pm WHERE least(floor(round(v * 10, 9)) + 1, 10) = b) AS DOUBLE) FROM bins
"""


def beta_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample histogram and density of betas, overall and by design."""
    return R.beta_distribution(load_cells(spark, root), read_table(spark, root, "manifest"))


BETA_DISTRIBUTION_SQL = f"""
WITH {CELLS_CTE},
d AS (SELECT probe_id, max(design) AS design FROM manifest
      WHERE kind <> 'control' AND design IS NOT NULL GROUP BY probe_id),
l AS (SELECT c.sample_id, c.beta, 'all' AS design FROM cells c WHERE c.beta IS NOT NULL
      UNION ALL SELECT c.sample_id, c.beta, d.design FROM cells c JOIN d USING (probe_id) WHERE c.beta IS NOT NULL),
h AS (SELECT sample_id, design, CAST(least(floor(round(beta * 50, 9)) + 1, 50) AS INTEGER) AS bin, count(*) AS count
      FROM l GROUP BY ALL)
SELECT sample_id, design, bin, count, count / (sum(count) OVER (PARTITION BY sample_id, design) * 0.02) AS density
FROM h
"""


def probe_coverage_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Share of each platform's probes present and observed per cohort."""
    return R.probe_coverage(read_table(spark, root, "beta_values"), read_table(spark, root, "manifest"))


PROBE_COVERAGE_BY_PLATFORM_SQL = """
WITH man AS (SELECT DISTINCT platform, probe_id FROM manifest WHERE kind <> 'control'),
nm AS (SELECT platform, count(*) AS n_manifest FROM man GROUP BY platform),
per AS (SELECT cohort, probe_id, bool_or(beta IS NOT NULL AND NOT isnan(beta)) AS obs FROM beta_values GROUP BY ALL),
hits AS (SELECT cohort, platform, count(*) AS n_present, count(*) FILTER (WHERE obs) AS n_observed
         FROM per JOIN man USING (probe_id) GROUP BY ALL),
g AS (SELECT * FROM (SELECT DISTINCT cohort FROM beta_values), nm)
SELECT g.cohort, g.platform, g.n_manifest, coalesce(h.n_present, 0) AS n_present,
       coalesce(h.n_observed, 0) AS n_observed, coalesce(h.n_present, 0) / g.n_manifest AS share_present
FROM g LEFT JOIN hits h USING (cohort, platform)
"""

PLATFORM = "450k"
AUTOSOME_LIST_SQL = "(" + ", ".join(f"'chr{i}'" for i in range(1, 23)) + ")"


def sex_probe_share(spark: SparkSession, root: str) -> DataFrame:
    """Autosomal and other probes per cohort, against the 450k annotation."""
    return R.sex_probe_share(read_table(spark, root, "beta_values"), read_table(spark, root, "manifest"), PLATFORM)


SEX_PROBE_SHARE_SQL = f"""
WITH a AS (SELECT DISTINCT probe_id FROM manifest WHERE platform = '{PLATFORM}' AND chrom IN {AUTOSOME_LIST_SQL}),
p AS (SELECT DISTINCT cohort, probe_id FROM beta_values),
c AS (SELECT cohort, count(a.probe_id) AS autosomal, count(*) AS total FROM p LEFT JOIN a USING (probe_id) GROUP BY cohort)
SELECT cohort, autosomal, total - autosomal AS other, total, round_even((total - autosomal) / total, 2) AS other_fraction
FROM c
"""


def keep_autosomal(spark: SparkSession, root: str) -> DataFrame:
    """Cells of probes annotated on autosomes of the 450k platform."""
    keep = R.autosomal_probes(read_table(spark, root, "manifest"), PLATFORM)
    raw = read_table(spark, root, "beta_values").join(keep, "probe_id", "left_semi")
    return C.clean_cells(raw)


KEEP_AUTOSOMAL_SQL = f"""
WITH {CELLS_CTE}
SELECT * FROM cells WHERE probe_id IN (SELECT probe_id FROM manifest WHERE platform = '{PLATFORM}'
                                       AND kind <> 'control' AND chrom IN {AUTOSOME_LIST_SQL})
"""


def drop_snp_probes(spark: SparkSession, root: str) -> DataFrame:
    """Cells without probes overlapping a common polymorphism (450k list)."""
    snps = R.snp_probes(read_table(spark, root, "manifest"), PLATFORM)
    raw = read_table(spark, root, "beta_values").join(snps, "probe_id", "left_anti")
    return C.clean_cells(raw)


DROP_SNP_PROBES_SQL = f"""
WITH {CELLS_CTE}
SELECT * FROM cells WHERE probe_id NOT IN (SELECT probe_id FROM manifest WHERE platform = '{PLATFORM}'
                                           AND (coalesce(snp_overlap, false) OR kind = 'rs'))
"""

SUBSET_TISSUE = "whole blood"


def subset_samples(spark: SparkSession, root: str) -> DataFrame:
    """Cells and covariates of the whole-blood samples only."""
    from methyloom.session import scratch_path
    pheno = read_table(spark, root, "pheno")
    ids = pheno.where(F.col("tissue") == SUBSET_TISSUE).select("sample_id")
    raw = read_table(spark, root, "beta_values").join(ids, "sample_id", "left_semi")
    kept_pheno = pheno.join(C.sample_ids(raw), "sample_id", "left_semi")
    kept_pheno.write.mode("overwrite").parquet(scratch_path(spark, "subset-pheno"))
    return C.clean_cells(raw)


SUBSET_SAMPLES_SQL = f"""
WITH {CELLS_CTE}
SELECT * FROM cells WHERE sample_id IN (SELECT sample_id FROM pheno WHERE tissue = '{SUBSET_TISSUE}')
"""


def subset_probes(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the multi-tissue clock's probes, the heaviest probe first.  Clock
    probes that the data lack are written to a side table."""
    from methyloom.session import scratch_path
    listed = read_table(spark, root, "clock_coefs").where(
        (F.col("clock") == "multi_tissue") & (F.col("probe_id") != "(Intercept)")).select(
        "probe_id", F.row_number().over(Window.orderBy(F.abs("weight").desc_nulls_last(), "probe_id")).alias("place"))
    cells, lacking = M.subset_probes(load_cells(spark, root), listed)
    lacking.write.parquet(scratch_path(spark, "lacking-probes"))
    return cells.select("sample_id", "probe_id", "ordinal", "beta")


SUBSET_PROBES_SQL = f"""
WITH {CELLS_CTE},
l AS (SELECT probe_id, row_number() OVER (ORDER BY abs(weight) DESC NULLS LAST, probe_id) AS place
      FROM clock_coefs WHERE clock = 'multi_tissue' AND probe_id <> '(Intercept)'),
o AS (SELECT probe_id, row_number() OVER (ORDER BY min(place)) AS ordinal
      FROM l JOIN probes USING (probe_id) GROUP BY probe_id)
SELECT c.sample_id, c.probe_id, o.ordinal, c.beta FROM cells c JOIN o USING (probe_id)
"""


def set_background(spark: SparkSession, root: str) -> DataFrame:
    """Multi-tissue clock probes overwritten with the background beta of all
    other probes."""
    listed = read_table(spark, root, "clock_coefs").where(F.col("clock") == "multi_tissue").select("probe_id")
    return M.set_background(load_cells(spark, root), listed)


SET_BACKGROUND_SQL = f"""
WITH {CELLS_CTE},
l AS (SELECT DISTINCT probe_id FROM clock_coefs WHERE clock = 'multi_tissue'),
bg AS (SELECT avg(m) AS b FROM (SELECT probe_id, avg(beta) AS m FROM cells
                                WHERE probe_id NOT IN (SELECT probe_id FROM l) GROUP BY probe_id))
SELECT sample_id, probe_id, CASE WHEN probe_id IN (SELECT probe_id FROM l) THEN (SELECT b FROM bg) ELSE beta END AS beta
FROM cells
"""


def combine_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """All cohorts stacked on the probes every cohort shares; the combined
    cells and matching pheno rows are written as tables."""
    from methyloom.operators.cohorts import combine_cohorts as combine
    from methyloom.session import scratch_path
    cells, pheno = combine(read_table(spark, root, "beta_values"), read_table(spark, root, "pheno"), exclude=[])
    path = scratch_path(spark, "combined")
    cells.write.mode("overwrite").partitionBy("cohort").parquet(f"{path}/cells")
    pheno.write.mode("overwrite").parquet(f"{path}/pheno")
    return spark.read.parquet(f"{path}/cells").select("sample_id", "probe_id", "cohort", "beta")


COMBINE_COHORTS_SQL = """
WITH raw AS (SELECT sample_id, probe_id, cohort, CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta FROM beta_values),
nc AS (SELECT count(DISTINCT cohort) AS n FROM raw),
shared AS (SELECT probe_id FROM raw GROUP BY probe_id HAVING count(DISTINCT cohort) = (SELECT n FROM nc))
SELECT sample_id, probe_id, max(cohort) AS cohort, CASE WHEN min(beta) = max(beta) THEN min(beta) END AS beta
FROM raw WHERE probe_id IN (SELECT probe_id FROM shared) GROUP BY sample_id, probe_id
"""


def external_validation_set(spark: SparkSession, root: str) -> DataFrame:
    """Tumour cohorts aligned to the probes of the public-series cohorts,
    absent probes filled with the query's background beta."""
    from methyloom.operators.cohorts import align_to_training
    raw = read_table(spark, root, "beta_values")
    train = raw.where(F.col("cohort").startswith("GSE"))
    query = raw.where(F.col("cohort").startswith("TCGA"))
    return align_to_training(train, query, method="background")


EXTERNAL_VALIDATION_SET_SQL = f"""
WITH {CELLS_CTE.replace("FROM beta_values", "FROM beta_values WHERE starts_with(cohort, 'TCGA')")},
tp AS (SELECT DISTINCT probe_id FROM beta_values WHERE starts_with(cohort, 'GSE')),
bg AS (SELECT avg(m) AS b FROM (SELECT probe_id, avg(beta) AS m FROM cells GROUP BY probe_id)),
g AS (SELECT s.sample_id, tp.probe_id FROM samples s CROSS JOIN tp)
SELECT g.sample_id, g.probe_id, CASE WHEN c.probe_id IS NULL THEN (SELECT b FROM bg) ELSE c.beta END AS beta,
       c.probe_id IS NULL AS filled
FROM g LEFT JOIN cells c ON c.sample_id = g.sample_id AND c.probe_id = g.probe_id
"""


def mask_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond 3 IQR outside their probe's quartiles blanked."""
    from methyloom.operators.cohorts import mask_outliers as mask
    return mask(load_cells(spark, root), 3.0)


MASK_OUTLIERS_SQL = f"""
WITH {CELLS_CTE},
q AS (SELECT probe_id, quantile_cont(beta, 0.25) AS q1, quantile_cont(beta, 0.75) AS q3 FROM cells
      WHERE beta IS NOT NULL GROUP BY probe_id),
m AS (SELECT c.sample_id, c.probe_id, c.beta,
             coalesce(c.beta < q.q1 - 3 * (q.q3 - q.q1) OR c.beta > q.q3 + 3 * (q.q3 - q.q1), false) AS masked
      FROM cells c LEFT JOIN q USING (probe_id))
SELECT sample_id, probe_id, CASE WHEN masked THEN NULL ELSE beta END AS beta, masked FROM m
"""


def list_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sample ids, and probe ids in MAD rank order; the probe list is
    written as a table."""
    from methyloom.session import scratch_path
    raw = read_table(spark, root, "beta_values")
    ranked = S.select_top_mad(C.clean_cells(raw), None)
    path = scratch_path(spark, "probe-order")
    ranked.write.mode("overwrite").parquet(path)
    probes = spark.read.parquet(path).select(F.lit("probe").alias("kind"), F.col("probe_id").alias("id"),
                                             F.col("rank").alias("ordinal"))
    samples = C.sample_ids(raw).select(F.lit("sample").alias("kind"), F.col("sample_id").alias("id"),
                                       F.lit(None).cast("long").alias("ordinal"))
    return samples.unionByName(probes)


LIST_IDS_SQL = f"""
WITH {CELLS_CTE},
obs AS (SELECT probe_id, beta, avg(beta) OVER (PARTITION BY probe_id) AS mu FROM cells WHERE beta IS NOT NULL),
mad AS (SELECT probe_id, avg(abs(beta - mu)) AS mad FROM obs GROUP BY probe_id)
SELECT 'sample' AS kind, sample_id AS id, CAST(NULL AS BIGINT) AS ordinal FROM samples
UNION ALL SELECT 'probe', probe_id, row_number() OVER (ORDER BY mad DESC, probe_id) FROM mad
"""


def validate_beta_values(spark: SparkSession, root: str) -> DataFrame:
    """Problem counts per cohort; quarantined and clean rows are written to
    side tables."""
    from methyloom.session import scratch_path
    report, bad, clean = R.validate_beta_values(read_table(spark, root, "beta_values"),
                                                read_table(spark, root, "pheno"))
    path = scratch_path(spark, "validated")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    clean.write.mode("overwrite").partitionBy("cohort").parquet(f"{path}/clean")
    return report


VALIDATE_BETA_VALUES_SQL = """
WITH r AS (SELECT sample_id, probe_id, beta, cohort, count(*) AS copies FROM beta_values GROUP BY ALL),
p AS (SELECT sample_id, probe_id, count(DISTINCT CASE WHEN isnan(beta) THEN NULL ELSE beta END) AS d
      FROM beta_values GROUP BY ALL),
j AS (SELECT r.*, p.d, r.sample_id IN (SELECT sample_id FROM pheno) AS known FROM r JOIN p USING (sample_id, probe_id)),
l AS (SELECT cohort, 'nan' AS problem, copies AS n FROM j WHERE isnan(beta)
      UNION ALL SELECT cohort, 'out_of_range', copies FROM j WHERE NOT isnan(beta) AND (beta < 0 OR beta > 1)
      UNION ALL SELECT cohort, 'conflict', copies FROM j WHERE d >= 2
      UNION ALL SELECT cohort, 'unknown_sample', copies FROM j WHERE NOT known
      UNION ALL SELECT cohort, 'repeat', copies - 1 FROM j WHERE copies > 1)
SELECT cohort, problem, CAST(sum(n) AS BIGINT) AS n_rows FROM l GROUP BY ALL
"""
