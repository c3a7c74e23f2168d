"""Jobs from landed scanner files to signals, cell quality and array QC.

Route: landing listing + decoded records → intensities per array and
address → signals per array and probe → detection p-values and bead counts
→ failure shares, sex check, signal and control outliers → QC-filtered betas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from methyloom.operators import qc as Q
from methyloom.operators import signals as G
from methyloom.session import scratch_path
from methyloom.sources.tables import read_table


class ScannerInputs:
    """The scanner tables of one folder and the signal tables built on them.
    Attributes are lazy DataFrames; nothing runs until an action.  With ``files``, some
    rows of the landing listing, only their arrays take part."""

    def __init__(self, spark: SparkSession, root: str, files: DataFrame | None = None):
        self.spark, self.root = spark, root
        self.files = read_table(spark, root, "idat_files") if files is None else files
        self.records = read_table(spark, root, "idat_records")
        self.manifest = read_table(spark, root, "manifest")
        self.intens = G.intensities(self.files, self.records)
        self.platforms = G.array_platforms(self.intens, self.manifest)

    def stored(self) -> ScannerInputs:
        """These inputs with intensities and platforms written once as tables,
        for jobs that use them in several branches."""
        if not hasattr(self, "_kept"):
            self._kept = scratch_path(self.spark, "scans")
            self.intens.write.mode("overwrite").parquet(f"{self._kept}/intensities")
            self.intens = self.spark.read.parquet(f"{self._kept}/intensities")
            G.array_platforms(self.intens, self.manifest).write.mode("overwrite").parquet(f"{self._kept}/platforms")
            self.platforms = self.spark.read.parquet(f"{self._kept}/platforms")
        return self

    def signals(self) -> DataFrame:
        return G.raw_signals(self.intens, self.platforms, self.manifest)

    def cells(self) -> DataFrame:
        """Signals with beta, detection p and bead count per array and probe."""
        neg = G.negative_control_stats(self.intens, self.platforms, self.manifest)
        return G.with_detection(G.with_ratios(self.signals()), neg)

    def stored_cells(self) -> DataFrame:
        """``cells()`` written once as a table and read back, for jobs that
        use the signals in several branches of one plan."""
        if not hasattr(self, "_stored"):
            path = scratch_path(self.spark, "cells")
            self.cells().write.mode("overwrite").parquet(path)
            self._stored = self.spark.read.parquet(path)
        return self._stored

    def sheets(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(read_table(self.spark, self.root, t) for t in ("geo_sheet", "tcga_file_map", "tcga_clinical"))

    def sexes(self) -> DataFrame:
        return Q.recorded_sex(*self.sheets())

    def ages(self) -> DataFrame:
        return Q.recorded_age(*self.sheets())


# Scanner tables in DuckDB: complete arrays, intensities, array platform and
# per-probe signals with detection p (same Chebyshev erfc as the library).
SIGNALS_CTE = """
lf AS (SELECT path, regexp_extract(path, '(?:^|/)landing/([^/]+)/', 1) AS cohort,
              CASE WHEN ends_with(path, '_Grn.idat') THEN 'Grn' WHEN ends_with(path, '_Red.idat') THEN 'Red' END AS channel,
              left(path, length(path) - 9) AS basename
       FROM idat_files),
arrays AS (SELECT basename, regexp_extract(basename, '[^/]+$') AS sample_id, max(cohort) AS cohort
           FROM lf WHERE channel IS NOT NULL GROUP BY basename HAVING count(DISTINCT channel) = 2),
af AS (SELECT lf.path, lf.channel, a.sample_id, a.cohort FROM lf JOIN arrays a USING (basename) WHERE lf.channel IS NOT NULL),
intens AS (SELECT af.sample_id, max(af.cohort) AS cohort, r.address,
                  max(CASE WHEN af.channel = 'Red' THEN r.mean_intensity END) AS red,
                  max(CASE WHEN af.channel = 'Grn' THEN r.mean_intensity END) AS green,
                  min(r.n_beads) AS n_beads
           FROM idat_records r JOIN af USING (path) GROUP BY af.sample_id, r.address
           HAVING red IS NOT NULL AND green IS NOT NULL),
paddr AS (SELECT DISTINCT platform, address FROM
            (SELECT platform, address_a AS address FROM manifest UNION ALL SELECT platform, address_b FROM manifest)
          WHERE address IS NOT NULL),
pc AS (SELECT i.sample_id, i.cohort, p.platform, count(*) AS n FROM intens i JOIN paddr p USING (address) GROUP BY ALL),
plat AS (SELECT sample_id, cohort, platform FROM pc
         QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, platform = 'epic' DESC) = 1),
pa AS (SELECT platform, probe_id, design, channel, chrom, 'a' AS role, address_a AS address FROM manifest WHERE kind <> 'control'
       UNION ALL SELECT platform, probe_id, design, channel, chrom, 'b', address_b FROM manifest
       WHERE kind <> 'control' AND address_b IS NOT NULL),
sig AS (SELECT p.sample_id, max(p.cohort) AS cohort, m.probe_id, max(m.design) AS design, max(m.channel) AS channel,
               max(m.chrom) AS chrom,
               CAST(max(CASE WHEN m.design = 'II' AND m.role = 'a' THEN i.green
                        WHEN m.design = 'I' AND m.role = 'b' THEN CASE m.channel WHEN 'Red' THEN i.red WHEN 'Grn' THEN i.green END
                   END) AS DOUBLE) AS meth,
               CAST(max(CASE WHEN m.design = 'II' AND m.role = 'a' THEN i.red
                        WHEN m.design = 'I' AND m.role = 'a' THEN CASE m.channel WHEN 'Red' THEN i.red WHEN 'Grn' THEN i.green END
                   END) AS DOUBLE) AS unmeth,
               CAST(min(coalesce(i.n_beads, 0)) AS INTEGER) AS n_beads
        FROM plat p JOIN pa m USING (platform)
        LEFT JOIN intens i ON i.sample_id = p.sample_id AND i.address = m.address
        GROUP BY p.sample_id, m.probe_id),
neg AS (SELECT i.sample_id, avg(red) AS mr, stddev_samp(red) AS sr, avg(green) AS mg, stddev_samp(green) AS sg
        FROM intens i JOIN plat USING (sample_id)
        JOIN (SELECT DISTINCT platform, address_a AS address FROM manifest WHERE kind = 'control' AND control_type = 'NEGATIVE') n
          ON n.platform = plat.platform AND n.address = i.address
        GROUP BY i.sample_id),
zs AS (SELECT s.*,
              CASE WHEN meth + unmeth > 0 THEN meth / (meth + unmeth) END AS beta,
              (meth + unmeth - CASE WHEN design = 'II' THEN mr + mg ELSE 2 * CASE WHEN channel = 'Red' THEN mr ELSE mg END END)
              / nullif(CASE WHEN design = 'II' THEN sqrt(sr * sr + sg * sg)
                        ELSE sqrt(2) * CASE WHEN channel = 'Red' THEN sr ELSE sg END END, 0) AS z
       FROM sig s LEFT JOIN neg USING (sample_id)),
tt AS (SELECT *, abs(z) / sqrt(2) AS x, 1.0 / (1.0 + 0.5 * abs(z) / sqrt(2)) AS t FROM zs),
cells AS (SELECT sample_id, cohort, probe_id, design, channel, chrom, meth, unmeth, n_beads, beta,
                 CASE WHEN z IS NULL THEN NULL ELSE
                 0.5 * CASE WHEN z >= 0 THEN e ELSE 2 - e END END AS detection_p
          FROM (SELECT *, t * exp(-x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418
                     + t * (-0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587
                     + t * (-0.82215223 + t * 0.17087277))))))))) AS e FROM tt))
"""


def idat_intensities(spark: SparkSession, root: str) -> DataFrame:
    """One intensity row per complete array and bead address, both channels.

    Written as a table partitioned by array; arrays with one channel file are
    quarantined and listing entries that are not plain scanner files listed
    in side tables."""
    s = ScannerInputs(spark, root)
    path = scratch_path(spark, "intensities")
    (s.intens.repartition("sample_id").write.mode("overwrite")
     .partitionBy("sample_id").parquet(f"{path}/intensities"))
    G.one_channel_arrays(s.files).write.mode("overwrite").parquet(f"{path}/one_channel")
    from methyloom.sources.landing import other_entries
    other_entries(s.files).write.mode("overwrite").parquet(f"{path}/other_entries")
    return spark.read.parquet(f"{path}/intensities").select(
        F.col("sample_id").cast("string"), "address", "red", "green", "n_beads")


IDAT_INTENSITIES_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, address, red, green, n_beads FROM intens
"""


def signal_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Methylated and unmethylated signal per array and probe, with beta,
    M-value and copy number (offset 0)."""
    s = ScannerInputs(spark, root)
    return G.with_ratios(s.signals()).select("sample_id", "probe_id", "meth", "unmeth", "beta", "m_value", "cn")


SIGNAL_RATIOS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, probe_id, meth, unmeth,
       CASE WHEN meth + unmeth <> 0 THEN meth / (meth + unmeth) END AS beta,
       CASE WHEN unmeth <> 0 AND meth / unmeth > 0 THEN log2(meth / unmeth) END AS m_value,
       CASE WHEN meth + unmeth > 0 THEN log2(meth + unmeth) END AS cn
FROM sig
"""


def raw_signals(spark: SparkSession, root: str) -> DataFrame:
    """Methylated and unmethylated signal per array and probe."""
    return ScannerInputs(spark, root).signals().select("sample_id", "probe_id", "meth", "unmeth")


RAW_SIGNALS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, probe_id, meth, unmeth FROM sig
"""


def bead_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bead count per array and probe; type I takes the smaller of two."""
    return ScannerInputs(spark, root).signals().select("sample_id", "probe_id", "n_beads")


BEAD_COUNTS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, probe_id, n_beads FROM sig
"""


def detection_pvalues(spark: SparkSession, root: str) -> DataFrame:
    """Detection p-value per array and probe against negative controls."""
    return ScannerInputs(spark, root).cells().select("sample_id", "probe_id", "detection_p")


DETECTION_PVALUES_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, probe_id, detection_p FROM cells
"""


def qc_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Arrays and probes with too many undetected or low-bead cells."""
    return Q.flag_shares(Q.qc_shares(ScannerInputs(spark, root).cells()))


SHARES_CTE = """
shares AS (
  SELECT cohort, 'sample' AS entity, sample_id AS id,
         avg(CASE WHEN detection_p IS NULL OR detection_p > 1e-6 THEN 1.0 ELSE 0.0 END) AS ds,
         avg(CASE WHEN n_beads < 3 THEN 1.0 ELSE 0.0 END) AS bs
  FROM cells GROUP BY cohort, sample_id
  UNION ALL
  SELECT cohort, 'probe', probe_id,
         avg(CASE WHEN detection_p IS NULL OR detection_p > 1e-6 THEN 1.0 ELSE 0.0 END),
         avg(CASE WHEN n_beads < 3 THEN 1.0 ELSE 0.0 END)
  FROM cells GROUP BY cohort, probe_id),
flags AS (
  SELECT cohort, entity, id, 'detection p-value' AS issue, ds AS share FROM shares WHERE ds > 0.05
  UNION ALL SELECT cohort, entity, id, 'bead number', bs FROM shares WHERE bs > 0.05)
"""

QC_FAILURE_RATES_SQL = f"""
WITH {SIGNALS_CTE}, {SHARES_CTE}
SELECT cohort, entity, id, issue, share FROM flags
"""


def mask_failed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Beta set to missing where detection failed or beads were too few."""
    cells = ScannerInputs(spark, root).cells()
    return cells.select("sample_id", "probe_id",
                        F.when(G.failed_cell(), None).otherwise(F.col("beta")).alias("beta"))


MASK_FAILED_CELLS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT sample_id, probe_id,
       CASE WHEN detection_p IS NULL OR detection_p >= 1e-6 OR n_beads < 3 THEN NULL ELSE beta END AS beta
FROM cells
"""


def predict_sex(spark: SparkSession, root: str) -> DataFrame:
    """Sex predicted from X and Y signal, against the recorded sex."""
    s = ScannerInputs(spark, root)
    return Q.predict_sex(s.signals(), s.sexes()).select(
        "sample_id", "xy_diff", "predicted", "recorded", "mismatch", "outlier")


SEX_CTE = """
xy AS (SELECT sample_id, cohort,
              quantile_cont(CASE WHEN chrom = 'chrY' AND meth + unmeth > 0 THEN log2(meth + unmeth) END, 0.5)
              - quantile_cont(CASE WHEN chrom = 'chrX' AND meth + unmeth > 0 THEN log2(meth + unmeth) END, 0.5) AS xy_diff
       FROM sig GROUP BY sample_id, cohort),
geo AS (SELECT geo_accession AS key, max(gender) AS g FROM geo_sheet GROUP BY 1),
fm AS (SELECT left(file_name, length(file_name) - 9) AS key,
              max(array_to_string(string_split(cases, '-')[1:3], '-')) AS patient
       FROM tcga_file_map WHERE ends_with(file_name, '_Grn.idat') OR ends_with(file_name, '_Red.idat') GROUP BY 1),
tc AS (SELECT fm.key, max(c.gender) AS g FROM fm JOIN tcga_clinical c ON c.bcr_patient_barcode = fm.patient GROUP BY 1),
pr AS (SELECT xy.*, CASE WHEN xy_diff < -2 THEN 'F' ELSE 'M' END AS predicted,
              CASE WHEN lower(CASE WHEN starts_with(sample_id, 'GSM') THEN geo.g ELSE tc.g END) IN ('m', 'male') THEN 'M'
                   WHEN lower(CASE WHEN starts_with(sample_id, 'GSM') THEN geo.g ELSE tc.g END) IN ('f', 'female') THEN 'F'
                   ELSE 'NA' END AS recorded
       FROM xy LEFT JOIN geo ON starts_with(xy.sample_id, 'GSM') AND geo.key = split_part(xy.sample_id, '_', 1)
       LEFT JOIN tc ON NOT starts_with(xy.sample_id, 'GSM') AND tc.key = xy.sample_id),
sx AS (SELECT sample_id, cohort, xy_diff, predicted, recorded,
              recorded IN ('M', 'F') AND recorded <> predicted AS mismatch,
              coalesce(abs(xy_diff - avg(xy_diff) OVER w) > 5 * stddev_samp(xy_diff) OVER w, false) AS outlier
       FROM pr WINDOW w AS (PARTITION BY cohort, predicted))
"""

PREDICT_SEX_SQL = f"""
WITH {SIGNALS_CTE}, {SEX_CTE}
SELECT sample_id, xy_diff, predicted, recorded, mismatch, outlier FROM sx
"""


def intensity_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Arrays off their cohort's line of median M on median U."""
    return Q.intensity_outliers(ScannerInputs(spark, root).signals())


INTENSITY_CTE = """
med AS (SELECT sample_id, cohort, quantile_cont(meth, 0.5) AS med_m, quantile_cont(unmeth, 0.5) AS med_u
        FROM sig GROUP BY sample_id, cohort),
fit AS (SELECT cohort, regr_intercept(med_m, med_u) AS a, regr_slope(med_m, med_u) AS b, count(*) AS n
        FROM med GROUP BY cohort),
res AS (SELECT med.*, CASE WHEN n >= 3 THEN med_m - (a + b * med_u) END AS residual FROM med JOIN fit USING (cohort)),
io AS (SELECT sample_id, cohort, med_m, med_u, residual,
              coalesce(abs(residual) > 3 * stddev_samp(residual) OVER (PARTITION BY cohort), false) AS outlier FROM res)
"""

INTENSITY_OUTLIERS_SQL = f"""
WITH {SIGNALS_CTE}, {INTENSITY_CTE}
SELECT * FROM io
"""


def control_probe_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Dye-balance and bisulfite-conversion summaries with cohort z-scores."""
    s = ScannerInputs(spark, root)
    return Q.control_outliers(G.control_summaries(s.intens, s.platforms, s.manifest))


CONTROL_CTE = """
ctl AS (SELECT DISTINCT platform, address_a AS address, control_type FROM manifest WHERE kind = 'control'),
cs AS (SELECT i.sample_id, i.cohort,
              avg(CASE WHEN control_type IN ('NORM_C', 'NORM_G') THEN green END) AS gn,
              avg(CASE WHEN control_type IN ('NORM_A', 'NORM_T') THEN red END) AS rn,
              avg(CASE WHEN control_type = 'BISULFITE CONVERSION I' THEN green END) AS b1,
              avg(CASE WHEN control_type = 'BISULFITE CONVERSION II' THEN red END) AS b2
       FROM intens i JOIN plat USING (sample_id) JOIN ctl ON ctl.platform = plat.platform AND ctl.address = i.address
       GROUP BY i.sample_id, i.cohort),
sv AS (SELECT sample_id, cohort, 'dye.bias' AS summary, CASE WHEN rn <> 0 AND gn / rn > 0 THEN log2(gn / rn) END AS value FROM cs
       UNION ALL SELECT sample_id, cohort, 'bisulfite1', CASE WHEN b1 > 0 THEN log2(b1) END FROM cs
       UNION ALL SELECT sample_id, cohort, 'bisulfite2', CASE WHEN b2 > 0 THEN log2(b2) END FROM cs),
co AS (SELECT sample_id, cohort, summary, value,
              (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS z
       FROM sv WINDOW w AS (PARTITION BY cohort, summary)),
cout AS (SELECT *, coalesce(abs(z) > 5, false) AS outlier FROM co)
"""

CONTROL_PROBE_OUTLIERS_SQL = f"""
WITH {SIGNALS_CTE}, {CONTROL_CTE}
SELECT sample_id, cohort, summary, value, z, outlier FROM cout
"""


def qc_tables(spark: SparkSession, root: str) -> tuple[ScannerInputs, DataFrame, DataFrame, DataFrame]:
    """(inputs, cells, failure flags, array issues)."""
    s = ScannerInputs(spark, root).stored()
    cells = s.stored_cells()
    flags = Q.flag_shares(Q.qc_shares(cells))
    sex = Q.predict_sex(cells, s.sexes())
    inten = Q.intensity_outliers(cells)
    ctl = Q.control_outliers(G.control_summaries(s.intens, s.platforms, s.manifest))
    return s, cells, flags, Q.array_issues(flags, sex, inten, ctl)


def apply_qc(spark: SparkSession, root: str) -> DataFrame:
    """Betas of arrays without serious issues, failed probes removed.  The
    issue table and the removed arrays and probes are written as tables."""
    s, cells, flags, issues = qc_tables(spark, root)
    path = scratch_path(spark, "qc")
    issues.write.mode("overwrite").parquet(f"{path}/issues")
    flags.where(F.col("entity") == "probe").write.mode("overwrite").parquet(f"{path}/removed_probes")
    issues.select("cohort", "sample_id").distinct().write.mode("overwrite").parquet(f"{path}/removed_arrays")
    issues = spark.read.parquet(f"{path}/issues")
    return Q.remove_failed(cells, issues, flags).select("sample_id", "probe_id", "beta")


ISSUES_CTE = f"""
{SHARES_CTE}, {SEX_CTE}, {INTENSITY_CTE}, {CONTROL_CTE},
issues AS (SELECT DISTINCT * FROM (
  SELECT cohort, id AS sample_id, issue FROM flags WHERE entity = 'sample'
  UNION ALL SELECT cohort, sample_id, 'sex mismatch' FROM sx WHERE mismatch
  UNION ALL SELECT cohort, sample_id, 'sex outlier' FROM sx WHERE outlier
  UNION ALL SELECT cohort, sample_id, 'Methylated vs Unmethylated' FROM io WHERE outlier
  UNION ALL SELECT cohort, sample_id, summary FROM cout WHERE outlier))
"""

APPLY_QC_SQL = f"""
WITH {SIGNALS_CTE}, {ISSUES_CTE}
SELECT sample_id, probe_id, beta FROM cells c
WHERE sample_id NOT IN (SELECT sample_id FROM issues)
  AND NOT EXISTS (SELECT 1 FROM flags f WHERE f.entity = 'probe' AND f.cohort = c.cohort AND f.id = c.probe_id)
"""


def qc_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Arrays per cohort and issue, with arrays kept and the total."""
    s, cells, flags, issues = qc_tables(spark, root)
    arrays = s.platforms.select("cohort", "sample_id")
    per_issue = issues.groupBy("cohort", "issue").agg(F.countDistinct("sample_id").alias("n_arrays"))
    flagged = issues.select("sample_id").distinct().withColumn("_bad", F.lit(True))
    tallies = arrays.join(flagged, "sample_id", "left").groupBy("cohort").agg(
        F.count(F.when(F.col("_bad").isNull(), 1)).alias("kept"), F.count("*").alias("total"))
    rest = tallies.select("cohort", F.explode(F.array(
        F.struct(F.lit("kept").alias("issue"), F.col("kept").alias("n_arrays")),
        F.struct(F.lit("total").alias("issue"), F.col("total").alias("n_arrays")))).alias("_r")).select(
        "cohort", F.col("_r.issue").alias("issue"), F.col("_r.n_arrays").alias("n_arrays"))
    return per_issue.unionByName(rest).select("cohort", "issue", F.col("n_arrays").cast("long"))


QC_ISSUE_SUMMARY_SQL = f"""
WITH {SIGNALS_CTE}, {ISSUES_CTE}
SELECT cohort, issue, count(DISTINCT sample_id) AS n_arrays FROM issues GROUP BY ALL
UNION ALL SELECT cohort, 'kept', count(*) FILTER (WHERE sample_id NOT IN (SELECT sample_id FROM issues)) FROM plat GROUP BY cohort
UNION ALL SELECT cohort, 'total', count(*) FROM plat GROUP BY cohort
"""


def qc_checkpoint_resume(spark: SparkSession, root: str, thresholds: dict | None = None) -> DataFrame:
    """Threshold-free QC shares are computed once and written; the resumed
    step reads only that table and applies the thresholds."""
    shares_path = write_qc_shares(spark, root)
    return resume_qc(spark, shares_path, thresholds)


def write_qc_shares(spark: SparkSession, root: str) -> str:
    """First run: write per-array and per-probe failure shares, then stop."""
    path = scratch_path(spark, "qc-shares")
    Q.qc_shares(ScannerInputs(spark, root).cells()).write.mode("overwrite").parquet(path)
    return path


def resume_qc(spark: SparkSession, shares_path: str, thresholds: dict | None = None) -> DataFrame:
    """Resumed run: flag the saved shares under the given thresholds."""
    return Q.flag_shares(spark.read.parquet(shares_path), thresholds)


QC_CHECKPOINT_RESUME_SQL = QC_FAILURE_RATES_SQL


def qc_filter_signals(spark: SparkSession, root: str) -> DataFrame:
    """QC of the background-correction route: poor arrays dropped by cell
    quality, bisulfite control and distribution outliers, then poor probes;
    returns the kept signals."""
    s = ScannerInputs(spark, root).stored()
    cells = s.stored_cells()
    kept, dropped = Q.signal_route_qc(cells, G.control_summaries(s.intens, s.platforms, s.manifest))
    return (cells.join(kept.select("sample_id"), "sample_id", "left_semi")
            .join(dropped, ["cohort", "probe_id"], "left_anti")
            .select("sample_id", "probe_id", "meth", "unmeth"))


QC_FILTER_SIGNALS_SQL = f"""
WITH {SIGNALS_CTE}, {CONTROL_CTE},
c AS (SELECT *, CASE WHEN coalesce(detection_p > 1e-7, false) OR n_beads < 3 THEN 1.0 ELSE 0.0 END AS poor,
             CASE WHEN meth + unmeth > 0 THEN log2(meth + unmeth) END AS lt FROM cells),
per AS (SELECT c.sample_id, c.cohort, avg(poor) AS poor_share, avg(lt) AS ml, avg(beta) AS mb, max(b.value) AS bis
        FROM c LEFT JOIN (SELECT sample_id, value FROM sv WHERE summary = 'bisulfite1') b USING (sample_id)
        GROUP BY c.sample_id, c.cohort),
med AS (SELECT cohort, median(bis) AS bm, median(ml) AS lm, median(mb) AS mm FROM per GROUP BY cohort),
mad AS (SELECT cohort, median(abs(bis - bm)) AS bd, median(abs(ml - lm)) AS ld, median(abs(mb - mm)) AS md
        FROM per JOIN med USING (cohort) GROUP BY cohort),
kept AS (SELECT sample_id, cohort FROM per JOIN med USING (cohort) JOIN mad USING (cohort)
         WHERE NOT (poor_share > 0.05 OR coalesce(bis < bm - 3 * bd, false)
                    OR coalesce(abs(ml - lm) > 3 * ld, false) OR coalesce(abs(mb - mm) > 3 * md, false))),
bad AS (SELECT cohort, probe_id FROM c WHERE sample_id IN (SELECT sample_id FROM kept)
        GROUP BY cohort, probe_id HAVING avg(poor) > 0.05)
SELECT sample_id, probe_id, meth, unmeth FROM c
WHERE sample_id IN (SELECT sample_id FROM kept)
  AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.cohort = c.cohort AND bad.probe_id = c.probe_id)
"""
