"""Sample-sheet linking: clinical rows to landed arrays.

All links are equi-joins on a derived key; ties among several landed files
are broken by the greatest name with an aggregate, never by row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from methyloom.functions import text as T


def geo_sample_sheet(geo_sheet: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheet, unmatched): accession rows linked to the greatest landed
    basename whose name starts with ``<accession>_``."""
    sheet = geo_sheet.distinct()
    keyed = landed.select(F.substring_index("name", "_", 1).alias("geo_accession"), "basename")
    best = keyed.groupBy("geo_accession").agg(F.max("basename").alias("Basename"))
    linked = sheet.join(best, "geo_accession", "inner").select(
        "Basename", F.col("geo_accession").alias("AccNum"), F.col("disease_state").alias("disease"),
        F.col("age").alias("Age"), F.col("gender").alias("Sex"))
    unmatched = sheet.join(best, "geo_accession", "left_anti")
    return linked, unmatched


def tcga_sample_sheet(clinical: DataFrame, file_map: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheet, dropped patients): one landed array per patient (greatest file
    name), with clinical fields and case/control status."""
    fm = file_map.select(
        "file_name", "cases",
        F.substring(F.col("file_name"), F.lit(1), F.length("file_name") - F.lit(len(T.GREEN_SUFFIX))).alias("name"),
        (F.col("file_name").endswith(T.GREEN_SUFFIX) | F.col("file_name").endswith(T.RED_SUFFIX)).alias("_ok"),
    ).where("_ok")
    by_name = landed.groupBy("name").agg(F.max("basename").alias("basename"))
    on_disk = fm.join(by_name, "name", "inner").withColumn("PatientID", T.patient_of("cases"))
    pick = on_disk.groupBy("PatientID").agg(
        F.max_by(F.struct("basename", "cases"), F.col("file_name")).alias("_f"))
    clin = clinical.distinct().withColumnRenamed("bcr_patient_barcode", "PatientID")
    sheet = clin.join(pick, "PatientID", "inner").select(
        F.col("_f.basename").alias("Basename"), "PatientID", "disease",
        F.col("tumor_stage").alias("stage"), F.col("vital_status").alias("vital"),
        F.col("age_at_diagnosis").alias("age"), F.col("gender").alias("Sex"), "race", "ethnicity",
        T.case_control(F.col("_f.cases")).alias("case_control"))
    dropped = clin.join(pick, "PatientID", "left_anti")
    return sheet, dropped


def sentrix_names(geo_sheet: DataFrame) -> DataFrame:
    return (geo_sheet.distinct()
            .where(F.col("sentrix_id").isNotNull() & F.col("sentrix_position").isNotNull())
            .withColumn("Sentrix", F.concat_ws("_", "sentrix_id", "sentrix_position")))


def link_custom_sheet(sheet: DataFrame, landed: DataFrame, name_col: str = "Sentrix") -> tuple[DataFrame, DataFrame]:
    """(linked, rejects): a sheet keyed by slide and position linked to landed
    names on their last m+1 `_` tokens, m being the fewest `_` in any name on
    either side; the greatest landed name wins."""
    def n_us(c):
        return F.length(c) - F.length(F.replace(c, F.lit("_"), F.lit("")))

    def tail(c):
        return F.expr(f"substring_index({c}, '_', -(_m + 1))")

    m = (sheet.select(n_us(F.col(name_col)).alias("k"))
         .unionByName(landed.select(n_us(F.col("name")).alias("k")))
         .agg(F.min("k").alias("_m")))
    land = landed.crossJoin(F.broadcast(m)).withColumn("_key", tail("name"))
    best = land.groupBy("_key").agg(F.max_by(F.struct("name", "basename"), F.col("name")).alias("_b"))
    s = sheet.crossJoin(F.broadcast(m)).withColumn("_key", tail(name_col))
    linked = s.join(best, "_key", "inner")
    rejects = s.join(best, "_key", "left_anti").drop("_key", "_m")
    return linked, rejects


def merge_sheets(a: DataFrame, b: DataFrame, use_second: bool = True) -> DataFrame:
    """Inner join on Basename; the chosen side supplies ``disease`` and the
    other side's label is kept as ``disease_other``."""
    a2 = a.where(F.col("Basename").isNotNull()).select(
        "Basename", "AccNum", F.col("disease").alias("_da"), "Age", "Sex")
    b2 = b.where(F.col("Basename").isNotNull()).select(
        "Basename", F.col("disease").alias("_db"), "Sentrix")
    j = a2.join(b2, "Basename", "inner")
    first, other = ("_db", "_da") if use_second else ("_da", "_db")
    return j.select("Basename", "AccNum", F.col(first).alias("disease"), F.col(other).alias("disease_other"),
                    "Age", "Sex", "Sentrix")


def concat_sheets(a: DataFrame, b: DataFrame, tag_a: str = "A", tag_b: str = "B") -> DataFrame:
    """Rows of both sheets on their shared columns (exact names), not deduplicated."""
    shared = [c for c in a.columns if c in b.columns]
    return (a.select(*shared).withColumn("source", F.lit(tag_a))
            .unionByName(b.select(*shared).withColumn("source", F.lit(tag_b))))


def select_covariates(sheet: DataFrame, keep: list[str], renames: dict[str, str] | None = None,
                      keys: tuple[str, ...] = ("Basename", "AccNum", "disease")) -> DataFrame:
    """The key columns present plus the listed covariates, optionally renamed;
    index columns left by spreadsheet exports (``Unnamed: …``) are dropped.
    Names may hold dots, colons or spaces, so every column is quoted."""
    renames = renames or {}
    wanted = [k for k in keys if k in sheet.columns] + [c for c in keep if c in sheet.columns and c not in keys]
    wanted = [c for c in wanted if not c.startswith("Unnamed:")]
    return sheet.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in wanted])


def format_sheet(sheet: DataFrame, keys: dict[str, str], include: dict[str, str | None]) -> DataFrame:
    """The key columns and the included covariates of a sheet under new names (None
    keeps a name), in the order given.  All other columns go, such as the nameless
    index that spreadsheets add.  A column that the sheet lacks is an error."""
    wanted = keys | include
    lacking = [c for c in wanted if c not in sheet.columns]
    if lacking:
        raise ValueError(f"the sheet has no column {', '.join(map(repr, lacking))}")
    return sheet.select(*[F.col("`" + c.replace("`", "``") + "`").alias(new or c) for c, new in wanted.items()])
