"""From decoded scanner records to per-probe signals.

``idat_records`` holds one row per scanner file and bead address.  An array
is a basename with a green and a red file in the landing listing; its two
files are joined on the bead address into one intensity row per array and
address (``intensities``).  The manifest then maps addresses to probes:

* type II probes read green (methylated) and red (unmethylated) at
  ``address_a``;
* type I probes read ``address_a`` (unmethylated) and ``address_b``
  (methylated), both in the probe's colour channel.

Every step is a join or a grouped aggregate keyed by the array, so the work
spreads over arrays and addresses; the manifest and the per-array tables are
small dimension tables that AQE broadcasts when their measured size allows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from methyloom.functions.stats import normal_upper_tail, safe_log2
from methyloom.sources.landing import complete_arrays

DETECTION_CUTOFF = 1e-6
MIN_BEADS = 3


def array_files(files: DataFrame) -> DataFrame:
    """(path, sample_id, cohort, channel) of both files of every complete
    array; sample_id is the basename after the last `/`."""
    arrays = complete_arrays(files)
    return arrays.select(
        F.col("name").alias("sample_id"), "cohort",
        F.explode(F.array(
            F.struct(F.col("grn_path").alias("path"), F.lit("Grn").alias("channel")),
            F.struct(F.col("red_path").alias("path"), F.lit("Red").alias("channel")))).alias("_f"),
    ).select(F.col("_f.path").alias("path"), "sample_id", "cohort", F.col("_f.channel").alias("channel"))


def intensities(files: DataFrame, records: DataFrame) -> DataFrame:
    """(sample_id, cohort, address, red, green, n_beads): one row per complete
    array and address present in both of its files; n_beads is the smaller
    count of the two."""
    return intensities_of(array_files(files), records)


def intensities_of(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Intensities of the arrays whose two files are listed in ``paths``
    (path, sample_id, cohort, channel).

    Repeated records need no separate distinct pass: the channel values are
    taken with max and the bead count with min, which a copy cannot change.
    """
    recs = records.select("path", "address", "mean_intensity", "n_beads")
    tagged = recs.join(paths, "path")
    return (tagged.groupBy("sample_id", "address").agg(
        F.max("cohort").alias("cohort"),
        F.max(F.when(F.col("channel") == "Red", F.col("mean_intensity"))).alias("red"),
        F.max(F.when(F.col("channel") == "Grn", F.col("mean_intensity"))).alias("green"),
        F.min("n_beads").alias("n_beads"))
        .where(F.col("red").isNotNull() & F.col("green").isNotNull())
        .select("sample_id", "cohort", "address", "red", "green", "n_beads"))


def one_channel_arrays(files: DataFrame) -> DataFrame:
    """Basenames listed with only one of their two channel files."""
    from methyloom.sources.landing import classify_listing
    c = classify_listing(files).where(F.col("basename").isNotNull())
    return (c.groupBy("basename").agg(F.max("cohort").alias("cohort"),
                                      F.collect_set("channel").alias("channels"))
            .where(F.size("channels") < 2))


def platform_addresses(manifest: DataFrame) -> DataFrame:
    """Distinct (platform, address) over every probe and control."""
    return (manifest.select("platform", F.explode(F.array("address_a", "address_b")).alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def array_platforms(intens: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sample_id, cohort, platform): the platform holding most of the
    array's addresses; a tie goes to epic."""
    counts = (intens.select("sample_id", "cohort", "address")
              .join(platform_addresses(manifest), "address")
              .groupBy("sample_id", "cohort", "platform").agg(F.count("*").alias("_n")))
    return counts.groupBy("sample_id", "cohort").agg(
        F.max_by("platform", F.struct("_n", (F.col("platform") == "epic"))).alias("platform"))


def probe_addresses(manifest: DataFrame) -> DataFrame:
    """One row per measured probe and address role (`a`, and `b` for type I)."""
    m = manifest.where(F.col("kind") != "control").select(
        "platform", "probe_id", "design", "channel", "chrom", "address_a", "address_b")
    roles = F.explode(F.array(
        F.struct(F.lit("a").alias("role"), F.col("address_a").alias("address")),
        F.struct(F.lit("b").alias("role"), F.col("address_b").alias("address"))))
    return (m.select("platform", "probe_id", "design", "channel", "chrom", roles.alias("_r"))
            .select("platform", "probe_id", "design", "channel", "chrom",
                    F.col("_r.role").alias("role"), F.col("_r.address").alias("address"))
            .where(F.col("address").isNotNull()))


def raw_signals(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sample_id, cohort, probe_id, design, channel, chrom, meth, unmeth,
    n_beads): one row per array and measured probe of its platform.  An
    absent address gives NULL signal and counts 0 beads; a type I probe
    takes the smaller bead count of its two addresses.

    There are only two platforms, so each platform's probes are split into parts and
    every array meets each part: no task gets all arrays of a platform."""
    parts = int(intens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = probe_addresses(manifest).withColumn("_part", F.pmod(F.xxhash64("probe_id"), F.lit(parts)).cast("int"))
    arrays = platforms.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    wanted = arrays.join(probes, ["platform", "_part"])
    j = wanted.join(intens.select("sample_id", "address", "red", "green", "n_beads"),
                    ["sample_id", "address"], "left")
    in_channel = F.when(F.col("channel") == "Red", F.col("red")).when(F.col("channel") == "Grn", F.col("green"))
    type2 = F.col("design") == "II"
    type1 = F.col("design") == "I"
    meth = F.when(type2 & (F.col("role") == "a"), F.col("green")).when(type1 & (F.col("role") == "b"), in_channel)
    unmeth = F.when(type2 & (F.col("role") == "a"), F.col("red")).when(type1 & (F.col("role") == "a"), in_channel)
    return j.groupBy("sample_id", "probe_id").agg(
        F.max("cohort").alias("cohort"), F.max("design").alias("design"),
        F.max("channel").alias("channel"), F.max("chrom").alias("chrom"),
        F.max(meth).cast("double").alias("meth"), F.max(unmeth).cast("double").alias("unmeth"),
        F.min(F.coalesce(F.col("n_beads"), F.lit(0))).cast("int").alias("n_beads"))


def with_ratios(signals: DataFrame, offset: float = 0.0) -> DataFrame:
    """Adds beta = M / (M + U + offset), m_value = log2(M / U) and
    cn = log2(M + U); impossible divisions and logs give NULL."""
    m, u = F.col("meth"), F.col("unmeth")
    return signals.select(
        "*",
        F.try_divide(m, m + u + F.lit(float(offset))).alias("beta"),
        safe_log2(F.try_divide(m, u)).alias("m_value"),
        safe_log2(m + u).alias("cn"))


def negative_control_stats(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per array: mean and sample standard deviation of red and green at the
    NEGATIVE control addresses of its platform."""
    neg = (manifest.where((F.col("kind") == "control") & (F.col("control_type") == "NEGATIVE"))
           .select("platform", F.col("address_a").alias("address")).distinct())
    j = intens.join(platforms.select("sample_id", "platform"), "sample_id").join(neg, ["platform", "address"])
    return j.groupBy("sample_id").agg(
        F.avg("red").alias("mu_red"), F.stddev_samp("red").alias("sd_red"),
        F.avg("green").alias("mu_grn"), F.stddev_samp("green").alias("sd_grn"))


def with_detection(signals: DataFrame, neg_stats: DataFrame) -> DataFrame:
    """Adds detection_p = P(Z > (M + U − μ) / σ) against the array's
    negative-control background in the probe's channels."""
    red = F.col("channel") == "Red"
    type2 = F.col("design") == "II"
    mu = (F.when(type2, F.col("mu_red") + F.col("mu_grn"))
          .otherwise(F.lit(2.0) * F.when(red, F.col("mu_red")).otherwise(F.col("mu_grn"))))
    sd = (F.when(type2, F.sqrt(F.col("sd_red") ** 2 + F.col("sd_grn") ** 2))
          .otherwise(F.lit(math.sqrt(2.0)) * F.when(red, F.col("sd_red")).otherwise(F.col("sd_grn"))))
    z = F.try_divide(F.col("meth") + F.col("unmeth") - mu, sd)
    return (signals.join(neg_stats, "sample_id", "left")
            .withColumn("detection_p", normal_upper_tail(z))
            .drop("mu_red", "sd_red", "mu_grn", "sd_grn"))


def failed_cell(detection_cutoff: float = DETECTION_CUTOFF, min_beads: int = MIN_BEADS) -> F.Column:
    """A cell fails when its detection p reaches the cut-off or is unknown,
    or when it has fewer than ``min_beads`` beads."""
    return (F.col("detection_p").isNull() | (F.col("detection_p") >= F.lit(detection_cutoff))
            | (F.col("n_beads") < F.lit(min_beads)))


def control_summaries(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sample_id, cohort, summary, value) of dye balance and bisulfite
    conversion controls: dye.bias = log2(mean green of NORM_C/NORM_G over
    mean red of NORM_A/NORM_T), bisulfite1 = log2 of mean green of
    BISULFITE CONVERSION I, bisulfite2 = log2 of mean red of
    BISULFITE CONVERSION II."""
    ctl = (manifest.where(F.col("kind") == "control")
           .select("platform", F.col("address_a").alias("address"), "control_type").distinct())
    j = intens.join(platforms.select("sample_id", "platform"), "sample_id").join(ctl, ["platform", "address"])
    t = F.col("control_type")
    per = j.groupBy("sample_id", "cohort").agg(
        F.avg(F.when(t.isin("NORM_C", "NORM_G"), F.col("green"))).alias("_g_norm"),
        F.avg(F.when(t.isin("NORM_A", "NORM_T"), F.col("red"))).alias("_r_norm"),
        F.avg(F.when(t == "BISULFITE CONVERSION I", F.col("green"))).alias("_bis1"),
        F.avg(F.when(t == "BISULFITE CONVERSION II", F.col("red"))).alias("_bis2"))
    rows = F.explode(F.array(
        F.struct(F.lit("dye.bias").alias("summary"), safe_log2(F.try_divide("_g_norm", "_r_norm")).alias("value")),
        F.struct(F.lit("bisulfite1").alias("summary"), safe_log2(F.col("_bis1")).alias("value")),
        F.struct(F.lit("bisulfite2").alias("summary"), safe_log2(F.col("_bis2")).alias("value"))))
    return per.select("sample_id", "cohort", rows.alias("_s")).select(
        "sample_id", "cohort", F.col("_s.summary").alias("summary"), F.col("_s.value").alias("value"))
