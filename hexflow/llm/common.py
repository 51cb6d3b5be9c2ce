"""Helpers shared by the corpus operators: stored tables, words and rolling hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hexflow.session import new_work_dir

#: Byte tables for ``bytes.translate``: A-Z to lower case; and the same with every ASCII
#: character that is neither a letter nor a digit turned into a space.
LOWER = bytes(range(256)).lower()
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

#: Stands for a missing integer id inside NumPy code; such rows come after all others.
NO_ID = np.iinfo(np.int64).max

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and makes both
    sides of a later join plain scans, which adaptive execution can split when
    one key holds a large share of the rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): a number for every row and a struct of its columns, as a stored table.

    The numbers are stored because they are not the same in every scan: Spark packs files
    into partitions by the cores that it has at that moment.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total size of a text column; jobs derive their number of buckets from it."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every run of ``size`` consecutive word hashes.

    The prefix sums of ``word[i] * base**i`` give each window by one subtraction;
    multiplying by the inverse power makes it independent of its place.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers = np.full(len(words), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    back = np.full(len(words) - size + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return (sums[size:] - sums[:-size]) * back


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


#: Keys for :func:`prefix_cutoffs` lie below 2 ** KEY_BITS; each pass over the rows settles STEP_BITS of them.
KEY_BITS, STEP_BITS = 60, 12


def prefix_cutoffs(rows: DataFrame, amounts: dict[str, int]) -> dict[str, int]:
    """For every group the largest cutoff such that rows with ``key < cutoff`` weigh at most its amount.

    ``rows`` has (grp string, key long, weight long).  Instead of sorting a group, which
    may hold most of all rows, each pass sums the weights of 4,096 ranges of keys and
    goes on inside the range where the amount runs out.  The number of groups must be small.
    """
    low = {g: 0 for g in amounts}
    left = dict(amounts)
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        if not low:
            break
        start = F.create_map(*[F.lit(x) for pair in low.items() for x in pair])[F.col("grp")]
        part = F.shiftright(F.col("key") - start, shift)
        sums: dict[str, list] = {g: [] for g in low}
        inside = rows.where(F.col("grp").isin(list(low))).withColumn("part", part).where((F.col("part") >= 0) & (F.col("part") < 1 << STEP_BITS))
        for r in inside.groupBy("grp", "part").agg(F.sum("weight").alias("weight")).collect():
            sums[r.grp].append((r.part, r.weight))
        for group, parts in sums.items():
            for number, weight in sorted(parts):
                if weight > left[group]:
                    low[group] += number << shift
                    break
                left[group] -= weight
            else:
                low[group] += 1 << (shift + STEP_BITS)  # all of it fits
    return low


def seeded_key(seed: int, *columns: str) -> Column:
    """A pseudo-random key for :func:`prefix_cutoffs` that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - KEY_BITS)


#: (id, hash) pairs of one hash range as one row, for tables that would have a row for every word.
PACKED = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
PACKED_COLUMNS = "bucket long, ids binary, counts binary, hashes binary"


def split_by(keys: np.ndarray):
    """(start, stop) of every run of equal values."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True) if len(keys) else ()


def packed_rows(ids: np.ndarray, hashes: np.ndarray, bits: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Rows for :data:`PACKED`; the bucket is the topmost ``bits`` bits of the hashes, 8 at least. Best with ids in order."""
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, ids, hashes = bucket[order], ids[order], hashes[order]
    rows = []
    for a, b in split_by(bucket):
        starts = np.r_[0, np.flatnonzero(np.diff(ids[a:b])) + 1]
        counts = np.diff(np.r_[starts, b - a]).astype(np.uint32)
        # The bucket holds the topmost byte of a hash; ids as differences compress well.
        low = hashes[a:b].view(np.uint8).reshape(-1, 8)[:, :7]
        rows.append((int(bucket[a]), np.diff(ids[a:b][starts], prepend=0).tobytes(), counts.tobytes(), low.tobytes()))
    return rows


def unpacked(rows: pd.DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and hashes of all packed rows of one bucket."""
    ids = np.concatenate([np.repeat(np.cumsum(np.frombuffer(i, np.int64)), np.frombuffer(c, np.uint32))
                          for i, c in zip(rows["ids"], rows["counts"], strict=True)])
    low = np.frombuffer(b"".join(rows["hashes"]), np.uint8).reshape(-1, 7)
    hashes = np.zeros((len(low), 8), np.uint8)
    hashes[:, :7] = low
    hashes[:, 7] = int(rows["bucket"].iloc[0]) >> (bits - 8)
    return ids, hashes.view(np.uint64).ravel()
