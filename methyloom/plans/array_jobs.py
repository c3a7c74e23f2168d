"""Jobs that lead from landed scanner files to a finished result in one go: a report per
array, training sets for models, and the reliability of probes over repeated scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from methyloom.functions import text as T
from methyloom.operators import cellmix as X
from methyloom.operators import cells as C
from methyloom.operators import clocks as K
from methyloom.operators import matrix as M
from methyloom.operators import qc as Q
from methyloom.operators import reports as R
from methyloom.operators import sampling as SM
from methyloom.operators import selection as S
from methyloom.operators import signals as G
from methyloom.operators.reliability import probe_reliability as reliability
from methyloom.plans.cell_jobs import PANEL
from methyloom.plans.feature_jobs import TOP_N
from methyloom.plans.matrix_jobs import AUTOSOME_LIST_SQL
from methyloom.plans.sheet_jobs import geo_sheet_linked, tcga_sheet_linked
from methyloom.plans.signal_jobs import CONTROL_CTE, ISSUES_CTE, SIGNALS_CTE, ScannerInputs, qc_tables
from methyloom.session import scratch_path
from methyloom.sources.tables import read_table


def array_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per complete array: quality issues, predicted sex, three clocks and the main
    cell type beside the recorded age.  Arrays that fail quality control are reported too; those
    that lack a channel are written to a side table."""
    s, cells, _, issues = qc_tables(spark, root)
    path = scratch_path(spark, "array-reports")
    G.one_channel_arrays(s.files).write.parquet(f"{path}/one_channel")
    arrays = s.intens.select("sample_id", "cohort").distinct()
    named = issues.groupBy("sample_id").agg(F.array_join(F.array_sort(F.collect_set("issue")), "; ").alias("issues"))
    sexes = Q.predict_sex(cells, s.sexes()).select("sample_id", F.col("predicted").alias("predicted_sex"))
    ages = arrays.select("sample_id", *Q.sheet_key()).join(s.ages(), ["key", "kind"], "left").select(
        "sample_id", F.col("recorded_raw").alias("age"))

    betas = cells.select("sample_id", "probe_id", F.when(~G.failed_cell(), F.col("beta")).alias("beta"))
    clocks = K.estimate_age(betas, read_table(spark, root, "clock_coefs"), ages)
    profiles = X.panel_profiles(read_table(spark, root, "cell_refs"), PANEL)
    first = profiles.select(F.size("types").alias("n")).first()
    mix = X.estimate_cell_counts(betas, arrays, profiles, first.n if first else 0).where("proportion is not null")
    main = mix.groupBy("sample_id").agg(F.min(F.struct((-F.col("proportion")).alias("p"), "cell_type")).alias("_m")).select(
        "sample_id", F.col("_m.cell_type").alias("main_cell_type"), (-F.col("_m.p")).alias("main_share"))
    out = arrays
    for part in (named, sexes, clocks.drop("age"), ages, main):
        out = out.join(part, "sample_id", "left")
    out.select("sample_id", "cohort", F.coalesce("issues", F.lit("")).alias("issues"), "predicted_sex", "multi_tissue",
               "blood_clock", "mitotic", F.col("age").alias("recorded_age"), "main_cell_type", "main_share").write.parquet(f"{path}/reports")
    return spark.read.parquet(f"{path}/reports")


# The reports but for the cell types, which need a constrained fit.
ARRAY_REPORTS_SQL = f"""
WITH {SIGNALS_CTE}, {ISSUES_CTE},
b AS (SELECT sample_id, probe_id, CASE WHEN detection_p < 1e-6 AND n_beads >= 3 THEN beta END AS beta FROM cells),
k AS (SELECT sample_id, clock, count(beta) AS n, sum(weight * beta) AS total, avg(beta) AS mean
      FROM b JOIN clock_coefs USING (probe_id) WHERE beta IS NOT NULL GROUP BY ALL),
x AS (SELECT sample_id, total + (SELECT coalesce(sum(weight), 0) FROM clock_coefs WHERE clock = 'multi_tissue' AND probe_id = '(Intercept)') AS x
      FROM k WHERE clock = 'multi_tissue'),
ga AS (SELECT geo_accession AS key, max(age) AS age FROM geo_sheet GROUP BY 1),
ta AS (SELECT fm.key, max(c.age_at_diagnosis) / 365.25 AS age FROM fm JOIN tcga_clinical c ON c.bcr_patient_barcode = fm.patient GROUP BY 1),
li AS (SELECT sample_id, string_agg(issue, '; ' ORDER BY issue) AS issues FROM (SELECT DISTINCT sample_id, issue FROM issues) GROUP BY 1)
SELECT a.sample_id, a.cohort, coalesce(li.issues, '') AS issues, sx.predicted AS predicted_sex,
       CASE WHEN x.x < 0 THEN 21 * exp(x.x) - 1 ELSE 21 * x.x + 20 END AS multi_tissue, bc.total AS blood_clock, mi.mean AS mitotic,
       CASE WHEN starts_with(a.sample_id, 'GSM') THEN ga.age ELSE ta.age END AS recorded_age
FROM (SELECT DISTINCT sample_id, cohort FROM intens) a
LEFT JOIN li USING (sample_id) LEFT JOIN sx USING (sample_id) LEFT JOIN x USING (sample_id)
LEFT JOIN (SELECT * FROM k WHERE clock = 'blood_clock') bc USING (sample_id)
LEFT JOIN (SELECT * FROM k WHERE clock = 'mitotic') mi USING (sample_id)
LEFT JOIN ga ON ga.key = split_part(a.sample_id, '_', 1) LEFT JOIN ta ON ta.key = a.sample_id
"""


def arrays_to_training_sets(spark: SparkSession, root: str, n: int = TOP_N, train_p: float = 0.8, val_p: float = 0.1) -> DataFrame:
    """Landed scanner files of all cohorts to imputed train, validation and test sets.

    The arrays on the sample sheets pass quality control by cohort, without normalisation.  Cohorts are
    stacked on the autosomal probes free of polymorphisms that all of them kept, gaps take the probe's
    mean, and the ``n`` most variable probes stay.  Each split is a folder of cells and one of
    covariates; the sheets and the dropped arrays and probes are written beside them."""
    path = scratch_path(spark, "training-sets")
    sheets = [sheet.select("Basename", "disease") for sheet, _ in (geo_sheet_linked(spark, root), tcga_sheet_linked(spark, root))]
    sheets[0].unionByName(sheets[1]).groupBy("Basename").agg(F.max("disease").alias("disease")).write.parquet(f"{path}/sheet")
    sheet = spark.read.parquet(f"{path}/sheet")
    listed = sheet.select(F.col("Basename").alias("basename"))
    files = read_table(spark, root, "idat_files").withColumn("basename", T.channel_suffix_stripped("path"))
    s = ScannerInputs(spark, root, files.join(listed, "basename", "left_semi")).stored()
    cells = s.stored_cells()

    kept, dropped = Q.signal_route_qc(cells, G.control_summaries(s.intens, s.platforms, s.manifest))
    s.platforms.join(kept.select("sample_id"), "sample_id", "left_semi").write.parquet(f"{path}/kept_arrays")
    arrays = spark.read.parquet(f"{path}/kept_arrays")
    s.platforms.join(arrays, "sample_id", "left_anti").write.parquet(f"{path}/dropped_arrays")
    dropped.write.parquet(f"{path}/dropped_probes")
    cells = (cells.select("sample_id", "cohort", "probe_id", "beta").join(arrays.select("sample_id"), "sample_id", "left_semi")
             .join(spark.read.parquet(f"{path}/dropped_probes"), ["cohort", "probe_id"], "left_anti"))

    cohorts = arrays.select("cohort").distinct().count()
    probes = cells.groupBy("probe_id").agg(F.countDistinct("cohort").alias("_k")).where(F.col("_k") == cohorts).select("probe_id")
    for platform in sorted(r.platform for r in arrays.select("platform").distinct().collect()):
        probes = (probes.join(R.autosomal_probes(s.manifest, platform), "probe_id", "left_semi")
                  .join(R.snp_probes(s.manifest, platform), "probe_id", "left_anti"))
    filled = M.impute_mean(C.to_grid(cells, arrays, probes)).where("beta is not null")
    filled.write.parquet(f"{path}/filled")
    filled = spark.read.parquet(f"{path}/filled")
    best = S.select_top_mad(filled, n).select("probe_id", "rank")

    covariates = arrays.join(sheet.select(T.last_segment("Basename").alias("sample_id"), "disease"), "sample_id")
    SM.split_train_val_test(covariates, train_p, val_p).write.partitionBy("split").parquet(f"{path}/covariates")
    splits = spark.read.schema("sample_id string, split string").parquet(f"{path}/covariates")
    filled.join(best, "probe_id").join(splits, "sample_id").write.partitionBy("split").parquet(f"{path}/cells")
    return spark.read.schema("sample_id string, split string, probe_id string, beta double, rank long").parquet(f"{path}/cells").select(
        "sample_id", "split", "probe_id", "beta", "rank")


_SHEET_PATHS_CTE = """
plain AS (SELECT DISTINCT left(path, length(path) - 9) AS basename, regexp_extract(left(path, length(path) - 9), '[^/]+$') AS name
          FROM idat_files WHERE ends_with(path, '_Grn.idat') OR ends_with(path, '_Red.idat')),
on_geo AS (SELECT max(basename) AS basename, any_value(disease_state) AS disease FROM plain
           JOIN geo_sheet ON geo_accession = split_part(name, '_', 1) GROUP BY geo_accession),
on_tcga AS (SELECT arg_max(p.basename, f.file_name) AS basename, any_value(c.disease) AS disease FROM tcga_file_map f
            JOIN plain p ON p.name = left(f.file_name, length(f.file_name) - 9)
            JOIN tcga_clinical c ON c.bcr_patient_barcode = array_to_string(string_split(f.cases, '-')[1:3], '-')
            GROUP BY c.bcr_patient_barcode),
sheet AS (SELECT * FROM on_geo UNION ALL SELECT * FROM on_tcga),
sheet_files AS (SELECT path FROM idat_files WHERE left(path, length(path) - 9) IN (SELECT basename FROM sheet))"""

# The training matrix but for its splits, whose members are drawn.
TRAINING_CELLS_SQL = f"""
WITH {_SHEET_PATHS_CTE}, {SIGNALS_CTE.replace("idat_files", "sheet_files")}, {CONTROL_CTE},
c AS (SELECT *, CASE WHEN detection_p > 1e-7 OR n_beads < 3 THEN 1.0 ELSE 0.0 END AS poor,
             CASE WHEN meth + unmeth > 0 THEN log2(meth + unmeth) END AS lt FROM cells),
per AS (SELECT c.sample_id, c.cohort, avg(poor) AS poor_share, avg(lt) AS ml, avg(beta) AS mb, max(b.value) AS bis
        FROM c LEFT JOIN (SELECT sample_id, value FROM sv WHERE summary = 'bisulfite1') b USING (sample_id) GROUP BY ALL),
med AS (SELECT cohort, median(bis) AS bm, median(ml) AS lm, median(mb) AS mm FROM per GROUP BY cohort),
mad AS (SELECT cohort, median(abs(bis - bm)) AS bd, median(abs(ml - lm)) AS ld, median(abs(mb - mm)) AS md
        FROM per JOIN med USING (cohort) GROUP BY cohort),
kept AS (SELECT sample_id, cohort FROM per JOIN med USING (cohort) JOIN mad USING (cohort)
         WHERE NOT (poor_share > 0.05 OR coalesce(bis < bm - 3 * bd, false)
                    OR coalesce(abs(ml - lm) > 3 * ld, false) OR coalesce(abs(mb - mm) > 3 * md, false))),
used AS (SELECT DISTINCT platform FROM plat JOIN kept USING (sample_id)),
good AS (SELECT probe_id, cohort FROM c WHERE sample_id IN (SELECT sample_id FROM kept) GROUP BY ALL HAVING avg(poor) <= 0.05),
shared AS (SELECT probe_id FROM good GROUP BY 1 HAVING count(*) = (SELECT count(DISTINCT cohort) FROM kept)),
plain_probes AS (SELECT probe_id FROM manifest JOIN used USING (platform) GROUP BY probe_id
                 HAVING count(DISTINCT CASE WHEN kind <> 'control' AND chrom IN {AUTOSOME_LIST_SQL} THEN platform END) = (SELECT count(*) FROM used)
                    AND NOT bool_or(coalesce(snp_overlap, false) OR kind = 'rs')),
grid AS (SELECT k.sample_id, s.probe_id, c.beta FROM kept k CROSS JOIN (SELECT * FROM shared SEMI JOIN plain_probes USING (probe_id)) s
         LEFT JOIN c ON c.sample_id = k.sample_id AND c.probe_id = s.probe_id),
filled AS (SELECT sample_id, probe_id, coalesce(beta, avg(beta) OVER (PARTITION BY probe_id)) AS beta FROM grid),
about AS (SELECT probe_id, abs(beta - avg(beta) OVER (PARTITION BY probe_id)) AS d FROM filled WHERE beta IS NOT NULL),
ranks AS (SELECT probe_id, row_number() OVER (ORDER BY avg(d) DESC, probe_id) AS rank FROM about GROUP BY probe_id)
SELECT sample_id, probe_id, beta, rank FROM filled JOIN ranks USING (probe_id) WHERE rank <= {TOP_N}
"""


def probe_reliability(spark: SparkSession, root: str, min_icc: float = 0.5) -> DataFrame:
    """Reliability of every probe over repeated scans of the same DNA.  The reliable
    probes are written as a list that ``subset_probes`` reads."""
    arrays = read_table(spark, root, "rescan_arrays").select(F.col("array_id").alias("sample_id"), "specimen", "plate")
    names = arrays.select("sample_id", F.lit("rescans").alias("cohort"), F.explode(F.array(F.lit("Grn"), F.lit("Red"))).alias("channel")).withColumn(
        "path", F.concat("sample_id", F.lit("_"), "channel", F.lit(".idat")))
    records, manifest = read_table(spark, root, "rescan_records"), read_table(spark, root, "manifest")
    path = scratch_path(spark, "reliability")
    G.intensities_of(names, records.withColumn("path", T.last_segment("path"))).write.parquet(f"{path}/intensities")
    intens = spark.read.parquet(f"{path}/intensities")
    betas = G.with_ratios(G.raw_signals(intens, G.array_platforms(intens, manifest), manifest)).select("sample_id", "probe_id", "beta")
    reliability(betas, arrays, min_icc).write.parquet(f"{path}/probes")
    found = spark.read.parquet(f"{path}/probes")
    found.where("reliable").select("probe_id", F.row_number().over(Window.orderBy("probe_id")).alias("place")).write.parquet(f"{path}/reliable")
    return found


PROBE_RELIABILITY_SQL = f"""
WITH rescan_files AS (SELECT DISTINCT r.path FROM rescan_records r JOIN rescan_arrays a
                      ON regexp_extract(r.path, '[^/]+$') IN (a.array_id || '_Grn.idat', a.array_id || '_Red.idat')),
{SIGNALS_CTE.replace("idat_files", "rescan_files").replace("idat_records", "rescan_records")},
d AS (SELECT probe_id, specimen, beta - avg(beta) OVER (PARTITION BY probe_id, plate) AS v FROM cells JOIN rescan_arrays ON array_id = sample_id),
g AS (SELECT probe_id, specimen, count(v) AS n, avg(v) AS m, var_pop(v) * count(v) AS ss FROM d GROUP BY ALL),
s AS (SELECT probe_id, CAST(sum(n) AS BIGINT) AS n, count(CASE WHEN n > 0 THEN 1 END) AS s, sum(n * n) AS nn, sum(ss) AS ssw FROM g GROUP BY 1),
b AS (SELECT probe_id, sum(g.n * (g.m - o.m) ^ 2) AS ssb FROM g JOIN (SELECT probe_id, avg(v) AS m FROM d GROUP BY 1) o USING (probe_id) GROUP BY 1),
q AS (SELECT probe_id, n, s, ssb / nullif(s - 1, 0) AS msb, ssw / nullif(n - s, 0) AS msw, (n - nn / nullif(n, 0)) / nullif(s - 1, 0) AS k FROM s JOIN b USING (probe_id)),
i AS (SELECT *, CASE WHEN s >= 2 AND n > s AND abs(msb + (k - 1) * msw) > 1e-24 THEN (msb - msw) / (msb + (k - 1) * msw) END AS icc FROM q)
SELECT probe_id, n AS n_arrays, s AS n_specimens, icc, coalesce(icc >= 0.5, false) AS reliable FROM i
"""
