"""Point shapefiles: detection archives delivered as ``.shp`` and ``.dbf`` files.

Many files are read in parallel: Spark's ``binaryFile`` source lists them
and each task decodes its own files with NumPy inside ``mapInPandas``, so no
file passes through the driver.  A file is decoded whole by one task; the
format itself limits a file to 2 GB.

The geometry file (``.shp``) holds the points; the dBASE table (``.dbf``)
beside it holds one attribute row per point, in the same order.  Both are
described in the ESRI Shapefile Technical Description (1998) and the dBASE
file format.  Attributes are returned as text in a map, trimmed, so that
one reader serves archives with different columns.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape types that carry a point: Point, PointZ, PointM.  Null shapes (0) give no coordinates.
POINT_SHAPES = {1, 11, 21}

POINT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

ATTRIBUTE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

SHP_HEADER_BYTES = 100
SHP_FILE_CODE = 9994


def decode_shp_points(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(record, x, y)`` of every record of a ``.shp`` file; null shapes give NaN (null in Spark).

    Files whose records are all plain points are decoded in one vectorised
    read; other files record by record.
    """
    if len(content) < SHP_HEADER_BYTES or struct.unpack_from(">i", content, 0)[0] != SHP_FILE_CODE:
        raise ValueError("not a shapefile geometry file")
    body = memoryview(content)[SHP_HEADER_BYTES:]
    point_record = np.dtype([("num", ">i4"), ("words", ">i4"), ("shape", "<i4"), ("x", "<f8"), ("y", "<f8")])
    if len(body) % point_record.itemsize == 0 and len(body) > 0:
        recs = np.frombuffer(body, dtype=point_record)
        if (recs["shape"] == 1).all() and (recs["words"] == 10).all():
            return recs["num"].astype(np.int64), recs["x"].astype(float), recs["y"].astype(float)
    nums, xs, ys = [], [], []
    offset = SHP_HEADER_BYTES
    while offset + 8 <= len(content):
        num, words = struct.unpack_from(">ii", content, offset)
        start = offset + 8
        shape = struct.unpack_from("<i", content, start)[0]
        if shape in POINT_SHAPES:
            x, y = struct.unpack_from("<dd", content, start + 4)
        else:
            x = y = float("nan")
        nums.append(num)
        xs.append(x)
        ys.append(y)
        offset = start + 2 * words
    return np.array(nums, dtype=np.int64), np.array(xs, dtype=float), np.array(ys, dtype=float)


def decode_dbf(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Field names and the text of every non-deleted record of a dBASE file.

    Records keep their 1-based position, so deleted rows leave gaps rather
    than shifting later records onto the wrong points.
    """
    n_records, header_len, record_len = struct.unpack_from("<IHH", content, 4)
    fields = []
    pos = 32
    while pos < header_len - 1 and content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        length = content[pos + 16]
        fields.append((name, length))
        pos += 32
    data = np.frombuffer(content, dtype=f"S{record_len}", count=n_records, offset=header_len)
    names = [f[0] for f in fields]
    rows = []
    for raw in data:
        raw = raw.ljust(record_len, b" ")
        if raw[:1] == b"*":
            rows.append(None)
            continue
        values, at = [], 1
        for _, length in fields:
            values.append(raw[at:at + length].decode("latin-1").strip())
            at += length
        rows.append(values)
    return names, rows


def _points_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            nums, xs, ys = decode_shp_points(bytes(content))
            yield pd.DataFrame({"path": path, "record": nums, "lon": xs, "lat": ys})


def _attributes_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            names, rows = decode_dbf(bytes(content))
            records = [k + 1 for k, r in enumerate(rows) if r is not None]
            maps = [dict(zip(names, r)) for r in rows if r is not None]
            yield pd.DataFrame({"path": path, "record": pd.Series(records, dtype="int64"), "attributes": maps})


def _files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{suffix}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def _stem(path_col: str) -> F.Column:
    return F.regexp_replace(F.col(path_col), r"\.[^./]+$", "")


def read_point_geometry(spark: SparkSession, path: str) -> DataFrame:
    """``(path, record, lon, lat)`` of every point of every ``.shp`` file under ``path``."""
    return _files(spark, path, "shp").mapInPandas(_points_of_files, POINT_SCHEMA)


def read_point_attributes(spark: SparkSession, path: str) -> DataFrame:
    """``(path, record, attributes)`` of every ``.dbf`` file under ``path``."""
    return _files(spark, path, "dbf").mapInPandas(_attributes_of_files, ATTRIBUTE_SCHEMA)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Points of every shapefile under ``path`` with their attribute rows.

    Columns ``path, record, lon, lat, attributes``; ``path`` is the
    geometry file's.  Geometry and attributes meet on the file name without
    its suffix and the record number; a point without an attribute row keeps
    null attributes.
    """
    geometry = read_point_geometry(spark, path).withColumn("_stem", _stem("path"))
    attributes = read_point_attributes(spark, path).select(_stem("path").alias("_stem"), "record", "attributes")
    return geometry.join(attributes, ["_stem", "record"], "left").select("path", "record", "lon", "lat", "attributes")


# Columns of a fire detection's attribute table, as in the archive's own tables.
DETECTION_ATTRIBUTES = {
    "brightness": "double", "acq_date": "date", "acq_time": "string", "satellite": "string", "confidence": "int",
    "version": "string", "frp": "double", "daynight": "string", "type": "int",
}
DATE_FORMATS = ("yyyyMMdd", "yyyy-MM-dd")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Records that are decoded at a time.
BLOCK = 50_000


class PointDownloads(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


class Damaged(ValueError):
    """A file that can't be read as its format."""


def shp_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(position, x, y)`` of the points of a ``.shp`` file in blocks; positions count records without a shape too.

    The last block is empty but for its position, the number of records.
    """
    if len(content) < SHP_HEADER_BYTES or struct.unpack_from(">i", content)[0] != SHP_FILE_CODE:
        raise Damaged("geometry file is no shapefile")
    end = 2 * struct.unpack_from(">i", content, 24)[0]
    if end > len(content):
        raise Damaged("geometry file is cut short")
    kind = struct.unpack_from("<i", content, 32)[0]
    if kind != 0 and kind not in POINT_SHAPES:
        raise Damaged("geometry file holds no points")
    plain = np.dtype([("number", ">i4"), ("words", ">i4"), ("shape", "<i4"), ("x", "<f8"), ("y", "<f8")])
    offset, position = SHP_HEADER_BYTES, 0
    while offset < end:
        # Most records are plain points, all of one size; the first other one ends the stretch.
        stretch = np.frombuffer(content, plain, min(BLOCK, (end - offset) // plain.itemsize), offset)
        other = np.flatnonzero((stretch["shape"] != 1) | (stretch["words"] != 10))
        stretch = stretch[: other[0]] if len(other) else stretch
        if len(stretch):
            yield np.arange(position + 1, position + 1 + len(stretch)), stretch["x"], stretch["y"]
            offset += stretch.nbytes
            position += len(stretch)
            continue
        if offset + 12 > end:
            raise Damaged("geometry file is cut short")
        _, words, shape = struct.unpack_from(">ii", content, offset) + struct.unpack_from("<i", content, offset + 8)
        if words < 2 or offset + 8 + 2 * words > end or shape != 0 and (shape not in POINT_SHAPES or words < 10):
            raise Damaged("geometry file has a damaged record")
        position += 1
        if shape:
            x, y = struct.unpack_from("<dd", content, offset + 12)
            yield np.array([position]), np.array([x]), np.array([y])
        offset += 8 + 2 * words
    yield np.array([position]), np.empty(0), np.empty(0)


def dbf_records(content: bytes) -> np.ndarray:
    """The records of a dBASE file as a structured array of bytes, field names in lower case; ``-`` marks deleted ones."""
    if len(content) < 32:
        raise Damaged("attribute file is cut short")
    count, start, size = struct.unpack_from("<IHH", content, 4)
    fields = [("-", "S1")]
    for at in range(32, min(start, len(content)) - 32, 32):
        if content[at] == 0x0D:
            break
        fields.append((content[at:at + 11].split(b"\0")[0].decode("latin-1").strip().lower(), f"S{content[at + 16]}"))
    if len({name for name, _ in fields}) < len(fields) or np.dtype(fields).itemsize != size:
        raise Damaged("attribute file is no dBASE table")
    if start + count * size > len(content):
        raise Damaged("attribute file is cut short")
    return np.frombuffer(content, fields, count, start)


def read_downloads(files: DataFrame) -> PointDownloads:
    """Fire detections from rows ``(path, content)``, one per file: a table and the downloads set aside.

    A download is a ``.shp`` and a ``.dbf`` file with the same path but for the extension, in
    upper or lower case; other files are ignored.  The table has a row for every record with
    a point: ``path`` of its ``.shp`` file, ``record`` (its position from 1), ``longitude``, ``latitude`` and
    :data:`DETECTION_ATTRIBUTES`, null where blank, deleted or of another type.  A download with
    a missing or damaged file, or with record counts that differ, gives no rows but one
    ``(path, reason)`` in the quarantine.  Files are decoded by the tasks, in blocks.
    """
    names = list(DETECTION_ATTRIBUTES)
    schema = pa.schema([("path", pa.string()), ("reason", pa.string()), ("record", pa.int32()), ("longitude", pa.float64()),
                        ("latitude", pa.float64()), *[(n, pa.binary()) for n in names]])

    def decode(shp: bytes | None, dbf: bytes | None) -> Iterator[list]:
        if shp is None or dbf is None:
            raise Damaged("geometry file is missing" if shp is None else "attribute file is missing")
        records = dbf_records(dbf)
        *_, (count, _, _) = shp_blocks(shp)  # the whole file must be sound before any row goes out
        if count[0] != len(records):
            raise Damaged(f"{count[0]} shapes but {len(records)} attribute rows")
        for position, x, y in shp_blocks(shp):
            if len(x):
                own = records[position - 1]
                kept = own["-"] != b"*"
                texts = [np.where(kept, own[n], b"").tolist() if n in own.dtype.names else [None] * len(own) for n in names]
                yield [position, x.astype("<f8"), y.astype("<f8"), *texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, shp, dbf in zip(*batch.columns, strict=True):
                try:
                    for columns in decode(shp.as_py(), dbf.as_py()):
                        n = len(columns[0])
                        filled = [[path.as_py()] * n, [None] * n, *columns]
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(filled, schema, strict=True)], schema=schema)
                except Damaged as reason:
                    yield pa.RecordBatch.from_pylist([{"path": path.as_py(), "reason": str(reason)}], schema)

    suffix = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    named = files.select("path", "content", _stem("path").alias("stem"), suffix.alias("suffix"))
    sides = [named.where(F.col("suffix") == s).select("stem", F.col("path").alias(s), F.col("content").alias(f"{s}_content")) for s in ("shp", "dbf")]
    pairs = sides[0].join(sides[1], "stem", "full").select(F.coalesce("shp", "dbf").alias("path"), "shp_content", "dbf_content")
    types = {pa.string(): "string", pa.int32(): "int", pa.float64(): "double", pa.binary(): "binary"}
    rows = pairs.mapInArrow(run, ", ".join(f"{f.name} {types[f.type]}" for f in schema))

    def typed(name: str, kind: str) -> Column:
        text = F.nullif(F.trim(F.col(name).cast("string")), F.lit(""))
        if kind == "date":
            return F.coalesce(*[F.try_to_date(text, f) for f in DATE_FORMATS]).alias(name)
        return (text if kind == "string" else F.when(text.rlike(NUMBER), text.try_cast(kind))).alias(name)

    table = rows.where("reason IS NULL").select("path", "record", "longitude", "latitude", *[typed(n, k) for n, k in DETECTION_ATTRIBUTES.items()])
    return PointDownloads(table, rows.where("reason IS NOT NULL").select("path", "reason"))
