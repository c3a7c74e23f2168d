"""Operators over the per-sample covariate table (pheno) and sample sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from methyloom.functions import text as T


def with_superclass(pheno: DataFrame, key: str = "disease", delimiter: str = ",") -> DataFrame:
    """Adds ``<key>_only``: the text before the first literal delimiter."""
    return pheno.withColumn(f"{key}_only", T.before_first(key, delimiter))


def recode_sex(pheno: DataFrame, col: str = "sex") -> DataFrame:
    """Adds ``Sex`` (M, F or NA) and ``single_sex``: true on every row when
    the whole table lacks one of M and F."""
    coded = pheno.withColumn("Sex", T.encode_sex(col))
    flags = coded.agg(
        (~(F.max(F.col("Sex") == "M") & F.max(F.col("Sex") == "F"))).alias("single_sex"))
    out = coded.crossJoin(F.broadcast(flags.select(F.coalesce("single_sex", F.lit(True)).alias("single_sex"))))
    return out


def rename_if_single_sex(recoded: DataFrame) -> DataFrame:
    """The table with ``Sex`` renamed to ``gender`` when it holds one sex only, so
    that normalisation does not tell the sexes apart."""
    row = recoded.select("single_sex").first()
    return recoded.drop("gender").withColumnRenamed("Sex", "gender") if row and row.single_sex else recoded


def class_column(key: str, disease_only: bool, delimiter: str) -> Column:
    return T.before_first(key, delimiter) if disease_only else F.col(key)


def filter_classes(pheno: DataFrame, exclude: list[str] | None = None, low_count: int = 0,
                   disease_only: bool = False, delimiter: str = ",", key: str = "disease") -> DataFrame:
    """Drop listed labels (full text, exact) and classes rarer than
    ``low_count``; counts are over all rows before exclusion."""
    counts = (pheno.select(class_column(key, disease_only, delimiter).alias("class"))
              .groupBy("class").agg(F.count("*").alias("class_count")))
    out = pheno.withColumn("class", class_column(key, disease_only, delimiter)).join(
        counts, "class", "left")
    keep = F.col(key).isNotNull() & (F.col("class_count") >= F.lit(low_count))
    if exclude:
        keep = keep & ~F.col(key).isin(list(exclude))
    return out.where(keep)


def drop_null_outcomes(pheno: DataFrame, outcomes: list[str]) -> DataFrame:
    """Samples with every outcome present (NaN counts as missing for doubles)."""
    keep = F.lit(True)
    types = dict(pheno.dtypes)
    for c in outcomes:
        cond = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        keep = keep & cond
    return pheno.where(keep)


def category_counts(pheno: DataFrame, columns: list[str], disease_only: bool = False,
                    delimiter: str = ",", by: str | None = "cohort") -> DataFrame:
    """Rows per value: the listed columns joined with `_`, NULL shown as `NULL`."""
    parts = []
    for c in columns:
        v = T.before_first(c, delimiter) if (disease_only and c == "disease") else F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("NULL")))
    value = F.concat_ws("_", *parts).alias("value")
    keys = ([F.col(by)] if by else []) + [value]
    return pheno.groupBy(*keys).agg(F.count("*").alias("count"))


def group_summary(pheno: DataFrame, group: str = "cohort", value: str = "age") -> DataFrame:
    return pheno.groupBy(F.col(group).cast("string").alias("grp")).agg(
        F.avg(value).alias("mean_age"), F.count("*").alias("n"))


def label_codes(train: DataFrame, key: str = "disease") -> DataFrame:
    """(label, code): distinct non-NULL training labels in binary order, coded
    from 0.  One row per class, so the ordering runs over the class list only."""
    labels = train.select(F.col(key).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.withColumn(
        "code", (F.row_number().over(Window.orderBy(F.col("label").cast("binary"))) - 1).cast("int"))


def encode_labels(df: DataFrame, codes: DataFrame, key: str = "disease") -> DataFrame:
    return df.join(codes.withColumnRenamed("label", key), key, "left")


def decode_labels(df: DataFrame, codes: DataFrame, code_col: str = "code", out: str = "decoded") -> DataFrame:
    m = codes.select(F.col("code").alias(code_col), F.col("label").alias(out))
    return df.join(m, code_col, "left")


def override_controls(pheno: DataFrame, key: str = "disease", out: str = "label") -> DataFrame:
    """Label becomes `normal` where case_control is exactly `normal`."""
    if "case_control" not in pheno.columns:
        return pheno.withColumn(out, F.col(key))
    return pheno.withColumn(
        out, F.when(F.col("case_control") == "normal", F.lit("normal")).otherwise(F.col(key)))


def bin_column(pheno: DataFrame, col: str = "age", n_bins: int = 10) -> DataFrame:
    """Equal-width right-closed bins with pandas-style labels.

    Edges come from one global min/max (a one-row aggregate, broadcast);
    the bin is found by comparing with the explicit edges, so a value on an
    edge falls in the lower bin exactly as with right-closed intervals.
    """
    n = int(n_bins)
    stats = pheno.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    r = F.col("_hi") - F.col("_lo")
    const_pad = F.when(F.col("_lo") == 0, F.lit(0.001)).otherwise(F.abs(F.col("_lo")) * 0.001)
    lo_edge = F.when(r == 0, F.col("_lo") - const_pad).otherwise(F.col("_lo"))
    hi_edge = F.when(r == 0, F.col("_hi") + const_pad).otherwise(F.col("_hi"))
    width = (hi_edge - lo_edge) / n
    edges = [lo_edge + width * i for i in range(n)] + [hi_edge]
    first = F.when(r == 0, edges[0]).otherwise(edges[0] - r * 0.001)
    edge_cols = [first] + edges[1:]
    stats = stats.select(*[e.alias(f"_e{i}") for i, e in enumerate(edge_cols)])
    x = F.col(col)
    b = F.lit(1)
    for i in range(1, n):
        b = b + F.when(x > F.col(f"_e{i}"), 1).otherwise(0)
    binned = pheno.crossJoin(F.broadcast(stats)).withColumn("bin", F.when(x.isNotNull(), b))
    edge_arr = F.array(*[F.col(f"_e{i}") for i in range(n + 1)])
    lower = F.element_at(edge_arr, F.col("bin"))
    upper = F.element_at(edge_arr, F.col("bin") + 1)

    def show(e: Column) -> Column:
        return F.round(e, 3).cast("string")

    label = F.when(x.isNull(), F.lit("nan")).otherwise(
        F.concat(F.lit("("), show(lower), F.lit(","), show(upper), F.lit("]")))
    return binned.select(*pheno.columns, "bin", lower.alias("lower"), upper.alias("upper"),
                         label.alias("label"))


def overwrite_columns(pheno: DataFrame, new: DataFrame, key: str, replace: list[str],
                      append: list[str]) -> DataFrame:
    """Replace ``replace`` columns by key from ``new`` (NULL included) where
    ``new`` has the key; append ``append`` columns (NULL without a row)."""
    n = new.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"),
                   *[F.col(c).alias(f"_n_{c}") for c in replace + append])
    j = pheno.join(n, pheno[key] == n["_k"], "left")
    cols = []
    for c in pheno.columns:
        if c in replace:
            cols.append(F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_n_{c}").alias(c) for c in append if c not in pheno.columns]
    return j.select(*cols)
