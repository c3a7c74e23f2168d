"""Jobs that turn the beta table into a feature matrix and study its
samples: grouped imputation, KNN imputation, top-MAD selection, neighbour
graphs, spectral selection, feature vectors and probe similarities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from methyloom.operators import cells as C
from methyloom.operators import cohorts as H
from methyloom.operators import grouped as G
from methyloom.operators import neighbors as N
from methyloom.operators import selection as S
from methyloom.plans.matrix_jobs import CELLS_CTE, load_cells
from methyloom.session import cut_lineage, reuse_written
from methyloom.sources.tables import read_table

KNN_K = 5
GROUP_THRESHOLD = 0.05
TOP_N = 300000
GRAPH_K = 15


def impute_knn(spark: SparkSession, root: str, k: int = KNN_K, orientation: str = "samples") -> DataFrame:
    """Grid of all named samples and probes, gaps filled from the k nearest
    samples (or probes) that observe the cell."""
    cells, raw = load_cells(spark, root), read_table(spark, root, "beta_values")
    if orientation == "samples":
        return N.knn_impute(cells, k, samples=C.sample_ids(raw))
    if orientation == "probes":
        flipped = cells.select(F.col("probe_id").alias("sample_id"), F.col("sample_id").alias("probe_id"), "beta")
        filled = N.knn_impute(flipped, k, samples=C.probe_ids(raw).select(F.col("probe_id").alias("sample_id")))
        return filled.select(F.col("probe_id").alias("sample_id"), F.col("sample_id").alias("probe_id"), "beta")
    raise ValueError(f"unknown orientation {orientation!r}")


def shared_cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(cells, samples): the cleaned cells of the probes that every cohort names, and
    all samples of the table."""
    raw = read_table(spark, root, "beta_values")
    shared = cut_lineage(H.shared_probes(raw))  # few, so their real size should count
    return C.clean_cells(raw.join(shared, "probe_id", "left_semi")), C.sample_ids(raw)


def impute_by_group(spark: SparkSession, root: str, t_probe: float = GROUP_THRESHOLD,
                    t_sample: float = GROUP_THRESHOLD) -> DataFrame:
    """Missingness filter and mean imputation within each disease group,
    recombined on the probes every group kept.  Only probes named in every
    cohort take part, so a sample is never judged by another platform's probes."""
    cells, samples = shared_cells(spark, root)
    grid = G.group_grid(cells, G.sample_groups(read_table(spark, root, "pheno")), samples)
    kept, kept_probes = G.filter_missingness_by_group(grid, t_probe, t_sample)
    shared = G.probes_kept_by_every_group(kept_probes, grid)
    filled = G.impute_mean_by_group(kept)
    return filled.join(shared, "probe_id", "left_semi").select("grp", "sample_id", "probe_id", "beta")


# Disease groups over the probes that every cohort names, in DuckDB.
GROUPS_CTE = f"""
{CELLS_CTE},
allp AS (SELECT probe_id FROM beta_values GROUP BY probe_id
         HAVING count(DISTINCT cohort) = (SELECT count(DISTINCT cohort) FROM beta_values)),
gs AS (SELECT s.sample_id, split_part(p.disease, ',', 1) AS grp FROM samples s JOIN pheno p USING (sample_id)
       WHERE p.disease IS NOT NULL),
gg AS (SELECT gs.grp, gs.sample_id, allp.probe_id, c.beta FROM gs CROSS JOIN allp
       LEFT JOIN cells c ON c.sample_id = gs.sample_id AND c.probe_id = allp.probe_id)
"""

IMPUTE_BY_GROUP_SQL = f"""
WITH {GROUPS_CTE},
pk AS (SELECT grp, probe_id FROM gg GROUP BY ALL HAVING avg(CASE WHEN beta IS NULL THEN 1.0 ELSE 0.0 END) < 0.05),
sk AS (SELECT grp, sample_id FROM gg GROUP BY ALL HAVING avg(CASE WHEN beta IS NULL THEN 1.0 ELSE 0.0 END) < 0.05),
shared AS (SELECT probe_id FROM pk GROUP BY probe_id HAVING count(DISTINCT grp) = (SELECT count(DISTINCT grp) FROM gg)),
kept AS (SELECT gg.* FROM gg JOIN pk USING (grp, probe_id) JOIN sk USING (grp, sample_id)),
m AS (SELECT grp, probe_id, avg(beta) AS mu FROM kept GROUP BY ALL)
SELECT grp, sample_id, probe_id, coalesce(beta, mu) AS beta FROM kept JOIN m USING (grp, probe_id)
WHERE probe_id IN (SELECT probe_id FROM shared)
"""


def build_feature_matrix(cells: DataFrame, pheno: DataFrame, samples: DataFrame | None = None,
                         t_probe: float | None = None, t_sample: float | None = None, k: int = KNN_K, n: int | None = TOP_N,
                         by_group: bool = True) -> tuple[DataFrame, DataFrame]:
    """(matrix, ranked probes): filter, KNN-impute within each disease group
    (or over all samples), keep the probes that every group kept and filled
    completely, then keep the n most variable probes by mean absolute deviation.
    ``samples`` (sample_id) adds samples of which ``cells`` holds nothing."""
    if t_probe is None and t_sample is None:  # every probe and sample stays, so gaps need no rows of their own
        members = C.sample_ids(cells) if samples is None else samples
        members = members.join(G.sample_groups(pheno), "sample_id") if by_group else members.withColumn("grp", F.lit(""))
        filled = cut_lineage(N.knn_impute(cells, k, group="grp", samples=members))
    else:
        if by_group:
            grid = G.group_grid(cells, G.sample_groups(pheno), samples)
        else:
            grid = C.to_grid(cells, samples).withColumn("grp", F.lit(""))
        grid = cut_lineage(grid)  # read by every step of the filter
        kept, kept_probes = G.filter_missingness_by_group(grid, t_probe, t_sample)
        shared = G.probes_kept_by_every_group(kept_probes, grid)
        filled = cut_lineage(N.knn_impute(kept.join(shared, "probe_id", "left_semi"), k, group="grp"))
    gaps = cut_lineage(filled.where(F.col("beta").isNull()).select("probe_id").distinct())
    filled = filled.join(gaps, "probe_id", "left_anti")
    ranked = S.select_top_mad(filled, n, stored=True)
    matrix = filled.join(ranked.select("probe_id", "rank"), "probe_id").select(
        "sample_id", "probe_id", "beta", F.col("rank").cast("long"))
    return matrix, ranked


def impute_select_features(spark: SparkSession, root: str, n: int | None = TOP_N) -> DataFrame:
    """Feature matrix: sparse probes and samples dropped, gaps filled from
    nearest samples within each disease group, most variable probes kept.
    The matrix and the ordered probe list are written as tables once per
    session and folder; the jobs built on the matrix read those tables."""

    def build(path: str) -> None:
        cells, samples = shared_cells(spark, root)
        matrix, ranked = build_feature_matrix(cells, read_table(spark, root, "pheno"), samples, n=n)
        ranked.write.mode("overwrite").parquet(f"{path}/probes")
        spark.read.parquet(f"{path}/probes").join(
            matrix.drop("rank"), "probe_id").select("sample_id", "probe_id", "beta", "rank").write.mode(
            "overwrite").parquet(f"{path}/matrix")

    path = reuse_written(
        spark, f"features|{root}|{n}", [f"{root}/{t}.parquet" for t in ("beta_values", "pheno")], build)
    return spark.read.parquet(f"{path}/matrix")


def knn_graph(spark: SparkSession, root: str, k: int = GRAPH_K, metric: str = "euclidean") -> DataFrame:
    """Each sample's k nearest samples over the feature matrix."""
    return N.knn_graph(impute_select_features(spark, root), k, metric)


def approx_knn_graph(spark: SparkSession, root: str, k: int = GRAPH_K) -> DataFrame:
    """Approximate k nearest samples: candidates from a random-projection
    sketch, re-ranked by exact euclidean distance."""
    return N.approx_knn_graph(impute_select_features(spark, root), k)


def select_spectral(spark: SparkSession, root: str, n: int | None = TOP_N, nn: int = GRAPH_K) -> DataFrame:
    """Probes ranked by smoothness over the sample neighbour graph."""
    matrix = impute_select_features(spark, root)
    edges = N.knn_graph(matrix, nn, "euclidean")
    return S.select_spectral(matrix, edges, n)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One ordered beta vector per sample of the feature matrix."""
    return S.feature_vectors(impute_select_features(spark, root))


SIMILARITY_PROBES = 50


def similarity_to_distance(spark: SparkSession, root: str, n: int = SIMILARITY_PROBES) -> DataFrame:
    """Symmetric distance between the most variable probes from their
    Pearson correlation over samples observing both."""
    cells = load_cells(spark, root)
    top = S.select_top_mad(cells, n).select("probe_id")
    sims = S.probe_correlations(cells.join(top, "probe_id", "left_semi"))
    return S.similarity_to_distance(sims, "i", "j", "s")


SIMILARITY_TO_DISTANCE_SQL = f"""
WITH {CELLS_CTE},
obs AS (SELECT probe_id, beta, avg(beta) OVER (PARTITION BY probe_id) AS mu FROM cells WHERE beta IS NOT NULL),
mad AS (SELECT probe_id, avg(abs(beta - mu)) AS mad FROM obs GROUP BY probe_id),
top AS (SELECT probe_id FROM mad QUALIFY row_number() OVER (ORDER BY mad DESC, probe_id) <= {SIMILARITY_PROBES}),
t AS (SELECT * FROM cells WHERE probe_id IN (SELECT probe_id FROM top)),
sim AS (SELECT a.probe_id AS i, b.probe_id AS j, corr(a.beta, b.beta) AS s
        FROM t a JOIN t b USING (sample_id) WHERE a.beta IS NOT NULL AND b.beta IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.probe_id AS i, b.probe_id AS j FROM top a CROSS JOIN top b)
SELECT p.i, p.j, 1 - (CASE WHEN isnan(x.s) THEN NULL ELSE x.s END + CASE WHEN isnan(y.s) THEN NULL ELSE y.s END) / 2
       AS distance
FROM pairs p LEFT JOIN sim x ON x.i = p.i AND x.j = p.j LEFT JOIN sim y ON y.i = p.j AND y.j = p.i
"""


def select_features_train_val(spark: SparkSession, root: str, n: int | None = TOP_N) -> DataFrame:
    """Most variable probes chosen on train and validation samples only,
    applied to every split of the mean-imputed matrix."""
    from methyloom.operators import matrix as M
    from methyloom.plans.pheno_jobs import split_train_val_test
    splits = split_train_val_test(spark, root)
    grid = C.to_grid(load_cells(spark, root))
    chosen = grid.join(splits.where("split <> 'test'").select("sample_id"), "sample_id", "left_semi")
    filled = M.impute_mean(grid, chosen)
    return S.select_on_train_val(filled, splits, n)
