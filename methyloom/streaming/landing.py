"""Streaming ingest of scanner files as they land.

The landing listing is read as a stream.  A stateful step keyed by array
basename remembers which channel files have arrived and emits an array
exactly once, in the micro-batch where its second file lands; an array
whose second file never comes is held in state and never emitted.  Each
micro-batch then looks up the decoded records of the emitted arrays' two
files and appends their intensities to the output table, in a folder named
by the batch id so that a batch replayed after a restart overwrites its own
output instead of duplicating it.  Offsets and state live in the
checkpoint location, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from methyloom.operators.signals import intensities_of

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType())])

ARRAY_SCHEMA = T.StructType([
    T.StructField("basename", T.StringType()), T.StructField("sample_id", T.StringType()),
    T.StructField("cohort", T.StringType()), T.StructField("grn_path", T.StringType()),
    T.StructField("red_path", T.StringType())])

STATE_SCHEMA = T.StructType([
    T.StructField("grn_path", T.StringType()), T.StructField("red_path", T.StringType()),
    T.StructField("emitted", T.BooleanType())])


def _pair_channels(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    grn, red, emitted = (state.get if state.exists else (None, None, False))
    sample_id = cohort = None
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if row.channel == "Grn":
                grn = row.path
            elif row.channel == "Red":
                red = row.path
            sample_id, cohort = row.name, row.cohort
    if grn is not None and red is not None and not emitted:
        state.update((grn, red, True))
        yield pd.DataFrame([{"basename": key[0], "sample_id": sample_id, "cohort": cohort,
                             "grn_path": grn, "red_path": red}])
    else:
        state.update((grn, red, emitted))


def completed_arrays(listing: DataFrame) -> DataFrame:
    """Streaming (basename, sample_id, cohort, grn_path, red_path): each
    array once, when both of its plain channel files have been listed."""
    from methyloom.sources.landing import classify_listing
    files = classify_listing(listing).where(F.col("basename").isNotNull()).select(
        "basename", "name", "cohort", "channel", "path")
    return files.groupBy("basename").applyInPandasWithState(
        _pair_channels, ARRAY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def ingest_landing(spark: SparkSession, listing_dir: str, records: DataFrame, checkpoint_dir: str,
                   output_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream over ``listing_dir`` (a folder receiving listing
    files) and process everything available, appending intensities under
    ``output_dir``; returns the query (already stopped when it returns)."""
    listing = (spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
               .parquet(listing_dir))
    arrays = completed_arrays(listing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = batch.select(
            "sample_id", "cohort", F.explode(F.array(
                F.struct(F.col("grn_path").alias("path"), F.lit("Grn").alias("channel")),
                F.struct(F.col("red_path").alias("path"), F.lit("Red").alias("channel")))).alias("_f")).select(
            F.col("_f.path").alias("path"), "sample_id", "cohort", F.col("_f.channel").alias("channel"))
        out = intensities_of(paths, records)
        out.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = (arrays.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """All intensities appended so far."""
    return spark.read.parquet(output_dir).select("sample_id", "address", "red", "green", "n_beads")

