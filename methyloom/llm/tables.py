"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methyloom.session import scratch_path

HASH_BITS = 2**26


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared scratch folder.  What reads
    it neither repeats the work behind it nor depends on live executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents, for a step in Python.  Texts can be long, so the
    session hands them over a thousand rows at a time from here on."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and
    inside however many array functions ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def hashed_bits(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the hashed values of a column.  It always takes 8 MB; the more
    values there are, the more others it lets through."""
    slot = F.xxhash64(column).bitwiseAND(F.lit(HASH_BITS - 1)) + 1
    rows = df.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((HASH_BITS // 2**15, 4096), np.uint8)
    for row in rows:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def only_hashed(df: DataFrame, column: str, bits: np.ndarray, present: bool = True) -> DataFrame:
    """Rows whose value may be among those behind ``bits``, to shuffle fewer
    rows for a join; or, with ``present`` false, those that certainly are not."""
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def pick(parts):
        for part in parts:
            slot = part["_hash"].to_numpy() & (HASH_BITS - 1)
            found = shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
            kept = part.filter(pa.array(found == present))
            yield kept.select([n for n in kept.schema.names if n != "_hash"])

    return df.withColumn("_hash", F.xxhash64(column)).mapInArrow(pick, df.schema)
