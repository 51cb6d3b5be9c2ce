"""Removal of boilerplate lines that spread over many sites.

The sites of every line are sketched with HyperLogLog, and the sketches merge by
aggregation.  Lines whose estimate is near the threshold get an exact count of
distinct sites.  Lines found on enough sites are then cut from all texts.  Their
hashes go to the texts, which stay where they are, unless there are too many of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import numbered, read_table, stored

#: A line on at least this many sites is boilerplate.
SITES = 5
#: Sketches have 2 ** LOG_BUCKETS buckets; their relative error is about 1.04 / sqrt(buckets).
LOG_BUCKETS = 10
#: Estimates that differ from the threshold by less than this share are counted exactly; over six standard errors.
NEAR = 0.2
#: Up to this many hashes of widespread lines, of 16 bytes, are sent to all executors; more are joined with the lines.
SENT_LINES = 2_000_000


def widespread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes of the lines that stand on at least ``sites`` sites; from (h1, h2, site), with any repeats."""
    # The bounds of the site names leave out most lines, those of a single site, before sketches are made.
    line = ["h1", "h2"]
    several = stored(lines.groupBy(*line).agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a < b").select(*line), "lines-of-sites")
    found = lines.join(several, line, "left_semi") if sites > 1 else lines
    sketched = stored(
        found.groupBy(*line, F.pmod("site", F.lit(16)).alias("part")).agg(F.hll_sketch_agg("site", F.lit(LOG_BUCKETS)).alias("sketch"))
        .groupBy(*line).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("about")), "line-spread")
    near = sketched.where(F.abs(F.col("about") - sites) <= F.greatest(F.lit(1.0), F.lit(NEAR * sites)))
    exact = (found.join(near, line, "left_semi").distinct().groupBy(*line).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= sites))
    return sketched.join(near, line, "left_anti").where(F.col("about") >= sites).select(*line).unionByName(exact.select(*line))


def _content(line: Column) -> Column:
    """A line without ASCII white space around it."""
    return F.trim(line, F.lit(" \t\n\v\f\r"))


def _hashes(content: Column) -> tuple[Column, Column]:
    return F.xxhash64(content), F.xxhash64(F.lit(1), content)


def _marked_by_lookup(texts: DataFrame, gone: DataFrame) -> DataFrame:
    """``texts`` with ``cut``, which tells for each of the lines whether ``gone`` lists it; ``gone`` goes to every task."""
    found = gone.toPandas().sort_values("h1")
    known = texts.sparkSession.sparkContext.broadcast((found["h1"].to_numpy(np.int64), found["h2"].to_numpy(np.int64)))

    @F.arrow_udf("array<boolean>")
    def listed(h1: pa.Array, h2: pa.Array) -> pa.Array:
        k1, k2 = known.value
        own1, own2 = (h.flatten().to_numpy(zero_copy_only=False) for h in (h1, h2))
        at = np.minimum(np.searchsorted(k1, own1), len(k1) - 1)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(h1), 0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array((k1[at] == own1) & (k2[at] == own2)))

    h1, h2 = (F.transform("lines", lambda line: _hashes(_content(line))[0]), F.transform("lines", lambda line: _hashes(_content(line))[1]))
    return texts.withColumn("cut", listed(h1, h2))


def _marked_by_join(texts: DataFrame, placed: DataFrame, gone: DataFrame) -> DataFrame:
    """The same for any number of lines, by joins on the lines and on the texts."""
    places = stored(placed.join(gone, ["h1", "h2"], "left_semi").groupBy("row").agg(F.collect_set("place").alias("places")), "cut-lines")
    cut = F.transform("lines", lambda _, i: F.coalesce(F.array_contains("places", i), F.lit(False)))
    return texts.join(places, "row", "left").withColumn("cut", cut)


def remove_widespread_lines(docs: DataFrame, sites: int = SITES, sent_lines: int = SENT_LINES) -> DataFrame:
    """Cut lines that stand on at least ``sites`` different sites: (doc_id, n_lines, n_removed, text).

    ``docs`` has doc_id, text and source, the site.  Lines are compared without ASCII white
    space around them, by a hash of 128 bits; blank lines always stay.  A null text has no lines and
    stays null.  Rows without a source share one site.  With more than ``sent_lines`` widespread
    lines the texts are shuffled to meet them, with the same result.
    """
    content = _content(F.col("line"))
    h1, h2 = _hashes(content)

    def placed(texts: DataFrame, *columns: str) -> DataFrame:
        lines = texts.select(*columns, F.posexplode(F.split("text", "\n")).alias("place", "line")).where(content != "")
        return lines.select(*columns, "place", h1.alias("h1"), h2.alias("h2"))

    site = F.xxhash64(F.coalesce("source", F.lit(""))).alias("site")
    gone = stored(widespread_lines(placed(docs.select("text", site), "site").select("h1", "h2", "site"), sites), "widespread-lines")
    texts = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    n = gone.count()
    if not n:
        marked = texts.withColumn("cut", F.transform("lines", lambda _: F.lit(False)))
    elif n <= sent_lines:
        marked = _marked_by_lookup(texts, gone)
    else:
        rows = numbered(docs.select("doc_id", "text")).select("row", "doc.*")
        marked = _marked_by_join(rows.withColumn("lines", F.split("text", "\n")), placed(rows, "row"), gone)
    kept = F.filter("lines", lambda _, i: ~F.col("cut")[i])
    return marked.select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("cut", lambda c: c)), F.lit(0)).cast("long").alias("n_removed"), F.array_join(kept, "\n").alias("text"))


def corpus_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_widespread_lines(read_table(spark, data_dir, "documents"))


#: The same from exact counts.
WIDESPREAD_LINES_SQL = r"""
WITH placed AS (
    SELECT doc_id, coalesce(source, '') AS source, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents WHERE text IS NOT NULL),
wide AS (SELECT trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM placed WHERE trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) <> '' GROUP BY 1 HAVING count(DISTINCT source) >= 5),
marked AS (SELECT p.*, w.content IS NOT NULL AS gone FROM placed p LEFT JOIN wide w ON trim(p.line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) = w.content),
cut AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_removed, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') AS text
    FROM marked GROUP BY doc_id)
SELECT d.doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cut.text FROM documents d LEFT JOIN cut USING (doc_id)
"""
