"""Removal of word passages that occur earlier in the corpus.

Every window of 20 consecutive words gets a Rabin-Karp hash.  The hashes are
counted in Spark: each task keeps the first document of a window, packs the
windows of one hash range into one binary row, and the range's group finds
those that an earlier document holds too.  Overlapping repeated windows merge
into maximal intervals, which are cut out.

Packing matters: a corpus has as many windows as words, and a row for each
would cost several times the size of the corpus in shuffled data.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import (
    NO_ID,
    PACKED,
    PACKED_COLUMNS,
    covered,
    packed_rows,
    read_table,
    split_by,
    text_bytes,
    unpacked,
    window_hashes,
    word_hashes,
)

WINDOW = 20
#: Windows that a task holds before it hands them on, and text bytes for each hash range and document group.
FLUSH = 3_000_000
RANGE_BYTES = 16_000_000
GROUP_BYTES = 6_000_000

_REPEATED = "part long, ids binary, hashes binary"


def _repeated_rows(ids: np.ndarray, hashes: np.ndarray, parts: int) -> list[tuple]:
    """(document, window) pairs as one row for each group of documents."""
    part = np.mod(ids, parts)
    order = np.argsort(part, kind="stable")
    part, ids, hashes = part[order], ids[order], hashes[order]
    return [(int(part[a]), ids[a:b].tobytes(), hashes[a:b].tobytes()) for a, b in split_by(part)]


def _first_of_each(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in id order: which are the first of their hash, and which follow a smaller id."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    first, later = np.empty(len(new), bool), np.empty(len(new), bool)
    first[order] = new
    later[order] = ids[order] > smallest
    return first, later


def _pack_windows(size: int, bits: int, parts: int):
    """Task code: documents in, packed windows out.

    Repeats that the task itself finds travel along, under bucket ``-1 - part``.
    """
    def flush(found: list[tuple[int, np.ndarray]]):
        found.sort(key=lambda x: x[0])
        ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(h) for _, h in found])
        hashes = np.concatenate([h for _, h in found])
        first, later = _first_of_each(ids, hashes)
        rows = [(-1 - part, i, None, h) for part, i, h in _repeated_rows(ids[later], hashes[later], parts)]
        rows += packed_rows(ids[first], hashes[first], bits)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PACKED, strict=True)], schema=PACKED)

    def run(batches):
        found, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = window_hashes(word_hashes((text.as_py() or b"").split()), size)
                if len(hashes):
                    found.append((NO_ID if doc_id is None else doc_id, hashes))
                    held += len(hashes)
                if held >= FLUSH:
                    yield flush(found)
                    found, held = [], 0
        if found:
            yield flush(found)

    return run


def _later_windows(bits: int, parts: int):
    """Group code: of one hash range, the windows that a document with a smaller id has too."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        if bucket < 0:
            return rows.assign(part=-1 - bucket)[["part", "ids", "hashes"]]
        ids, hashes = unpacked(rows, bits)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        _, later = _first_of_each(ids, hashes)
        return pd.DataFrame(_repeated_rows(ids[later], hashes[later], parts), columns=["part", "ids", "hashes"])

    return run


def _cut(size: int, digest: bool):
    """Group code: documents and their repeated windows in, what remains of each document out."""

    def run(docs: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(repeated["ids"]), np.int64)
        hashes = np.frombuffer(b"".join(repeated["hashes"]), np.uint64)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        out = []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            key = NO_ID if pd.isna(doc_id) else int(doc_id)
            words = (text or b"").split()
            windows = window_hashes(word_hashes(words), size)
            known = hashes[np.searchsorted(ids, key): np.searchsorted(ids, key, "right")]
            again = np.ones(len(windows), bool)
            again[np.unique(windows, return_index=True)[1]] = False
            if len(known):
                again |= np.isin(windows, known)
            starts = np.flatnonzero(again)
            if len(starts):
                gone = covered(starts, size, len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
            else:
                gone, kept = starts, b" ".join(words)
            out.append((None if key == NO_ID else key, len(words), int(gone.sum()), kept))
        name = "kept_sha256" if digest else "kept"
        found = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", name]).astype({"doc_id": "Int64"})
        if digest:
            found[name] = [hashlib.sha256(k).hexdigest() for k in found[name]]
        return found

    return run


def remove_repeated_spans(docs: DataFrame, size: int = WINDOW, digest: bool = False) -> DataFrame:
    """Cut every word that a repeated window covers; returns (doc_id, n_words, n_removed, kept).

    A window of ``size`` words is a repeat when the same words also start in a
    document with a smaller ``doc_id`` or earlier in the same document.  ``kept``
    holds the remaining words joined by single spaces; with ``digest`` its SHA-256
    takes its place as ``kept_sha256``, so that the texts stay in the tasks.

    Words are runs of anything but ASCII white space.  A null or empty text has no
    words; a text shorter than the window keeps all of its own.  Rows that share a
    ``doc_id`` are never earlier than each other; rows without one come last.
    Windows are equal when their 64-bit hashes are.  Other columns are ignored.
    """
    total = text_bytes(docs)
    bits = max(8, (total // RANGE_BYTES).bit_length())
    parts = 2 * (total // GROUP_BYTES // 2) + 61
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    repeated = (texts.mapInArrow(_pack_windows(size, bits, parts), PACKED_COLUMNS)
                .groupBy("bucket").applyInPandas(_later_windows(bits, parts), _REPEATED))
    kept = "kept_sha256 string" if digest else "kept binary"
    part = F.pmod(F.coalesce("doc_id", F.lit(int(NO_ID))), F.lit(parts))
    out = (texts.withColumn("part", part).groupBy("part")
           .cogroup(repeated.groupBy("part"))
           .applyInPandas(_cut(size, digest), f"doc_id long, n_words long, n_removed long, {kept}"))
    return out if digest else out.withColumn("kept", F.col("kept").cast("string"))


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words, those removed as repeats, and the digest of the rest."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"), digest=True)
