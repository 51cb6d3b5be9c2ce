"""Exact duplicates by naming blocks, with built-in Spark functions only.

A text is cut into blocks of fixed size.  Sorting and grouping the blocks gives
equal blocks one integer name; then adjacent names are paired and the pairs
named in the same way, until every document has one name.  Two documents have
the same name exactly when their texts are equal, whatever the hashes do: a
hash only stands for a block once the grouping has shown that no other block
shares it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import numbered, read_table, stored

#: Bytes of a block: most documents are one or two blocks long, so few rounds of pairing follow.
BLOCK_BYTES = 4096


def one_spaced(text: Column) -> Column:
    """A text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(row, place, name): the smallest row number among equal parts at the same place.

    Only parts that occur more than once need a look-up.  It is stored first, so that
    both sides of the join are plain scans and a part with very many copies is split.
    """
    shared = stored(
        parts.groupBy("place", *keys).agg(F.min("row").alias("name"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "shared-names")
    same = F.lit(True)
    for key in ["place", *keys]:
        same = same & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return (parts.alias("a").join(shared.alias("b"), same, "left")
            .select("a.row", "a.place", F.coalesce("b.name", "a.row").alias("name")))


def _blocks(texts: DataFrame, seed: int) -> DataFrame:
    """(row, place, h1, h2, block) with two hashes of each block."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / BLOCK_BYTES)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1),
                      lambda i: F.substring(F.col("text"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    return (texts.select("row", F.posexplode(cut).alias("place", "block"))
            .select("row", "place", F.xxhash64(F.lit(seed), "block").alias("h1"),
                    F.xxhash64(F.lit(~seed), "block").alias("h2"), "block"))


def name_texts(texts: DataFrame) -> DataFrame:
    """(row, rounds, name) of a table (row long, text binary).

    Two texts are equal exactly when both their names and their rounds of pairing
    are: a name alone may also stand for the beginning of a longer text.
    """
    seed = 0
    while True:
        blocks = _blocks(texts, seed)
        # The grouping by content; each output row is one distinct block.
        distinct = blocks.groupBy("place", "h1", "h2", "block").agg(F.min("row").alias("name"), F.count(F.lit(1)).alias("n"))
        shared = stored(
            distinct.groupBy("place", "h1", "h2")
            .agg(F.min("name").alias("name"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents")).where("n > 1"),
            "shared-blocks")
        if shared.where("contents > 1").isEmpty():
            break
        seed += 1  # two different blocks share both hashes: take other hashes
    level = stored(
        blocks.drop("block").join(shared.select("place", "h1", "h2", F.col("name").alias("shared")), ["place", "h1", "h2"], "left")
        .select("row", "place", F.coalesce("shared", "row").alias("name")), "block-names")
    done = []
    while True:
        # A document with one name left is finished; the others have a second name.
        finished = F.lit(len(done)).alias("rounds")
        longer = stored(level.where("place = 1").select("row"), "longer-texts")
        if longer.isEmpty():
            done.append(level.select("row", finished, "name"))
            break
        done.append(level.join(longer, "row", "left_anti").select("row", finished, "name"))
        pairs = stored(
            level.join(longer, "row", "left_semi")
            .groupBy("row", F.shiftright("place", 1).alias("place"))
            .agg(F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                 F.min(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right")), "name-pairs")
        level = stored(_named(pairs, ["left", "right"]), "pair-names")
    names = done[0]
    for part in done[1:]:
        names = names.unionByName(part)
    return names


def copies_among(docs: DataFrame) -> DataFrame:
    """:func:`exact_copies` of a table from :func:`~hexflow.llm.common.numbered`; ``row`` is the number it gave."""
    rows = docs.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), one_spaced(F.col("doc.text")).alias("text"))
    names = name_texts(rows.select("row", F.col("text").cast("binary").alias("text")))
    described = rows.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"))
    members = stored(described.join(names, "row"), "named-documents")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    groups = stored(members.groupBy("rounds", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return members.join(groups, ["rounds", "name"]).select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: (row, doc_id, keep_id, group_size, kept, text_sha256), one row for each document.

    Texts are compared after :func:`one_spaced`; null and empty texts are equal.  Of a
    group the row with the smallest ``doc_id`` stays; ``keep_id`` is its id.  Among rows
    that repeat that id the one with the smallest number stays, and a missing id comes after
    all others.  Other columns are ignored.
    """
    return copies_among(numbered(docs.select("doc_id", "text")))


def corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the number of equal texts and their digest."""
    return exact_copies(read_table(spark, data_dir, "documents")).drop("row")


#: The same groups, computed from the whole texts.
COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""
