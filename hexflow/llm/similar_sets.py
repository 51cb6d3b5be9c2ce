"""Groups of texts whose sets of word n-grams are nearly equal (exact Jaccard join).

Two sets that are similar enough differ in few n-grams.  The range of n-gram
hashes is cut into more blocks than that, so similar sets agree in at least one
whole block.  An index list for each block's content leads from a set straight to
those it may be similar to; all other blocks and lists are skipped.  Small sets,
whose blocks would hold next to nothing, are listed by their first n-grams instead,
rare ones before widespread ones.

Lists of the same sets count as one.  Long lists are not compared pair by pair: their
sets are compared with the first one, and those similar to it form one group, which
need not be compared within itself any more.  What is still apart is compared with
several sets more, and the little that then remains in full.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import (
    LOWER,
    PACKED,
    PACKED_COLUMNS,
    numbered,
    packed_rows,
    read_table,
    stored,
    text_bytes,
    unpacked,
    window_hashes,
    word_hashes,
)
from hexflow.operators.graph import connected_components

#: Set sizes are put in classes whose bounds grow by this factor.
CLASS_GROWTH = 1.25
#: Texts in which widespread n-grams are looked for, and in how many of them these stand at least.
SAMPLE, WIDESPREAD = 20_000, 5
#: With how many of its sets each list is compared, round by round.
PIVOTS = (1, 8)
#: Sets in size classes up to this many n-grams are listed by n-grams rather than by blocks.
SMALL = 300
#: Length in 64-bit words of the parity marks of a set.
MARK_WORDS = 8
#: Index keys that a task holds before it sends them on; sorting them takes several times their size.
FLUSH = 1_000_000
RANGE_BYTES = 60_000_000

_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    words = word_hashes(text.translate(LOWER).split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _parity_marks(mixed: np.ndarray) -> np.ndarray:
    """One bit for each of MARK_WORDS * 64 parts of the hash range: whether an odd number of the hashes lies in it.

    Marks of two sets differ in no more bits than the sets differ in n-grams.
    """
    odd = np.bincount((mixed % np.uint64(64 * MARK_WORDS)).astype(np.int64), minlength=64 * MARK_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _class_top(number: int) -> int:
    return int(CLASS_GROWTH**number)


def _content_keys(sums: np.ndarray, found: np.ndarray, blocks: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the content of each of so many blocks of the hash range, and the blocks' edges in ``found``."""
    edges = np.searchsorted((found >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1))
    place = np.arange(blocks, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    return _mixed(sums[edges[1:]] - sums[edges[:-1]] + place), edges


def _list_keys(found: np.ndarray, percent: int, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index lists of a set, of which similar sets have at least one in common, and its places in them.

    The place is the number of n-grams before the one that the list stands for, 0 in lists of blocks.

    For every size class in which the set can have a partner, ``apart`` is the most that two
    similar sets of up to ``top`` n-grams differ in.  There are ``spare`` blocks more than needed, so
    that blocks of nothing but widespread n-grams, which would make long lists of dissimilar sets,
    can be left out.  A set with more such blocks than that also gets lists of larger blocks.
    """
    n, keys, places = len(found), [], []
    number = max(0, int(log(n) / log(CLASS_GROWTH)) - 1)
    while _class_top(number) < n:
        number += 1
    common = np.isin(found, widespread, assume_unique=True)
    mixed = _mixed(found)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mixed)]
    own = np.r_[0, np.cumsum(~common)]
    listed = False
    # The class above holds the larger partners, whose size is n * 100 / percent at most.
    while number == 0 or _class_top(number - 1) * percent < n * 100:
        top = _class_top(number)
        apart = 2 * top * (100 - percent) // (100 + percent)
        if apart and top <= SMALL:
            if not listed:
                # Smaller classes come first, so these lists do too.
                first = np.r_[mixed[~common], mixed[common]][: n - -(-n * percent // 100) + 1]
                keys.append(_mixed(first))
                places.append(np.arange(len(first)))
            listed = True
        elif apart:
            spare = ceil(0.03 * top) + 1
            key, edges = _content_keys(sums, found, apart + 1 + spare, 2 * number)
            plain = own[edges[1:]] == own[edges[:-1]]
            keys.append(key[~plain])
            if plain.sum() > spare:
                keys.append(_content_keys(sums, found, apart + 1, 2 * number + 1)[0])
        number += 1
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate(keys)
    places = np.concatenate([*places, np.zeros(len(keys) - sum(map(len, places)), np.int64)])
    return keys, places


#: What a (key, row) pair means: the row is in list ``key``; its set equals that of row ``key``; its set has
#: ``key`` n-grams; its set has the hash ``key``.
MEMBER, SAME, SIZE, NAME = range(4)


def _index_sets(size: int, percent: int, bits: int, widespread):
    """Task code: packed block keys of the sets, and what the task itself knows under negative buckets."""
    def columns(pairs: list) -> tuple:
        return tuple(np.array(c, np.int64) for c in zip(*pairs, strict=True))

    def flush(found: dict, same: list, sizes: list) -> pa.RecordBatch:
        rows = []
        names = [(int(np.uint64(name).view(np.int64)), row) for (_, name), (row, _) in found.items()]
        pairs = {SAME: columns(same), SIZE: columns(sizes), NAME: columns(names)}
        if any(len(k) for _, k in found.values()):
            ids = np.repeat(np.array([i for i, _ in found.values()], np.int64), [len(k) for _, k in found.values()])
            keys = np.concatenate([k for _, k in found.values()])
            order = np.argsort(keys, kind="stable")
            new = np.r_[True, np.diff(keys[order]) != 0]
            shared = ~(new & np.r_[new[1:], True])
            # A list that many rows of this task share goes on as it is; others only hear of its first row.
            pairs[MEMBER] = (keys[order][shared].view(np.int64), ids[order][shared])
            first = np.sort(order[new])
            rows = packed_rows(ids[first], keys[first], bits)
        salt = sizes[0][1] % 1_000_003
        rows += [(-1 - kind - 4 * salt, i.tobytes(), None, k.tobytes()) for kind, (k, i) in ((k, p) for k, p in pairs.items() if p)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PACKED, strict=True)], schema=PACKED)

    def run(batches):
        found, same, sizes, held = {}, [], [], 0
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                own = ngram_set(text.as_py() or b"", size)
                sizes.append((len(own), row))
                if not len(own):
                    continue
                name = (len(own), int(_mixed(own + np.uint64(len(own))).sum()))
                if name in found:
                    same.append((found[name][0], row))
                else:
                    found[name] = (row, _list_keys(own, percent, widespread.value)[0])
                    held += len(found[name][1])
                if held >= FLUSH or len(sizes) >= 200_000:
                    yield flush(found, same, sizes)
                    found, same, sizes, held = {}, [], [], 0
        if sizes:
            yield flush(found, same, sizes)

    return run


def _shared_keys(bits: int):
    """Group code: the rows of one range of keys that share a key with another row."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if (bucket := int(rows["bucket"].iloc[0])) < 0:
            kind = (-1 - bucket) % 4
            keys, ids = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("hashes", "ids"))
        else:
            kind = MEMBER
            ids, keys = unpacked(rows, bits)
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            new = np.r_[True, np.diff(keys) != 0]
            shared = ~(new & np.r_[new[1:], True])
            keys, ids = keys[shared].view(np.int64), ids[shared]
        return pd.DataFrame({"kind": kind, "key": keys, "row": ids})

    return run


def _widespread_ngrams(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of n-grams that stand in many of a bounded sample of texts; which ones only matters for speed."""
    def grams(batches):
        for batch in batches:
            sets = [ngram_set(t.as_py() or b"", size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64) if sets else [], pa.int64())], ["gram"])

    sample = texts.where(F.rand(seed=1) < SAMPLE / max(texts.count(), SAMPLE))
    found = sample.select("text").mapInArrow(grams, "gram long").groupBy("gram").count().where(F.col("count") >= WIDESPREAD).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by their exact intersection.

    Parity marks rule out most others first, so that few n-grams are shuffled.
    """
    def with_sets(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("row").alias(side), F.struct(*columns).alias(f"set_{side}")), side)
        return pairs

    likely = with_sets(stored(pairs, "set-pairs"), "n", "marks").where(_marks_allow("set_a", "set_b", percent)).select("a", "b")
    both = F.size(F.array_intersect("set_a.grams", "set_b.grams"))
    return (with_sets(stored(likely, "likely-pairs"), "n", "grams")
            .where(100 * both >= percent * (F.col("set_a.n") + F.col("set_b.n") - both)).select("a", "b"))


def _groups(links: DataFrame) -> DataFrame:
    """(row, label) of every row in links (a, b): the smallest row that links reach."""
    nodes = links.select(F.col("a").alias("dggid")).unionByName(links.select(F.col("b").alias("dggid"))).distinct()
    return connected_components(nodes, links.toDF("cid", "nb")).toDF("row", "label")


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether two members of a list can be similar, if they have no n-gram in common before their places in it."""
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    common = F.ceil(percent * (nx + ny) / (100 + percent) - 1e-9)
    return (F.col(f"{x}.place") + common <= nx) & (F.col(f"{y}.place") + common <= ny)


def _marks_allow(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar by their parity marks."""
    n = F.col(f"{x}.n") + F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.marks")[i].bitwiseXOR(F.col(f"{y}.marks")[i])) for i in range(MARK_WORDS)), F.lit(0))
    return apart <= n - 2 * F.ceil(percent * n / (100 + percent) - 1e-9)


def _distinct_lists(members: DataFrame) -> DataFrame:
    """Lists of the same rows as one list, where each row has the first of its places in them.

    Near copies share most of their lists, so each pair would otherwise be met once for every one.
    """
    content = F.xxhash64(F.count(F.lit(1)), F.min("row"), F.max("row"), F.bit_xor(F.xxhash64("row"))).alias("content")
    contents = members.groupBy("key").agg(content)
    return (members.join(contents, "key").groupBy("content", "row").agg(F.min("n").alias("n"), F.min("place").alias("place"), F.min("label").alias("label"))
            .withColumnRenamed("content", "key"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links (a, b) to connect all similar sets that share a list, from (key, row, n, place).

    After each round all rows that links connect have one label, so that later rounds compare
    only what is still apart.
    """
    links = None
    labelled = stored(_distinct_lists(members.withColumn("label", F.col("row"))), "distinct-lists")
    for number, pivots in enumerate(PIVOTS):
        # The smallest row of each of so many random parts of a list.
        part = F.pmod(F.xxhash64(F.lit(number), "row"), F.lit(pivots))
        firsts = F.array_compact(F.array(*[F.min(F.when(part == i, F.struct("row", "label", "n", "place"))) for i in range(pivots)]))
        lists = stored(labelled.groupBy("key").agg(firsts.alias("firsts"), F.min("label").alias("low"), F.max("label").alias("high"))
                       .where("low < high").select("key", "firsts"), "open-lists")
        if lists.isEmpty():
            break
        labelled = stored(labelled.join(lists, "key"), "list-members")
        compared = (labelled.select("row", "label", "n", "place", F.explode("firsts").alias("first")).alias("x")
                    .where("label <> first.label").where(_may_be_similar("x", "first", percent)))
        pairs = compared.select(F.least("row", "first.row").alias("a"), F.greatest("row", "first.row").alias("b")).distinct()
        found = _similar(pairs, sets, percent)
        links = stored(found if links is None else links.unionByName(found), "set-links")
        groups = _groups(links).toDF("row", "root")
        labelled = stored(labelled.where("NOT exists(firsts, f -> f.row = row)").drop("label", "firsts").join(groups, "row", "left")
                          .select("key", "row", "n", "place", F.coalesce("root", "row").alias("label")), "list-members")
    # Near copies that are just too different stay in lists together; their marks tell most of them apart.
    marked = stored(_distinct_lists(labelled).join(sets.select("row", "marks"), "row"), "marked-members")
    rest = (marked.alias("x").join(marked.alias("y"), "key").where("x.row < y.row AND x.label <> y.label")
            .where(_may_be_similar("x", "y", percent)).where(_marks_allow("x", "y", percent)))
    found = _similar(rest.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct(), sets, percent)
    return found if links is None else links.unionByName(found)


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """:func:`similar_among` for documents without row numbers."""
    return similar_among(numbered(docs.select("doc_id", "text")), size, percent)


def similar_among(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of similar texts: (row, doc_id, n_shingles, component, component_id).

    Two texts are linked when ``100 * intersection >= percent * union`` holds for their
    sets of distinct runs of ``size`` words, which are compared in lower case (A-Z) and lie
    between ASCII white space.  A shorter text counts as one run.  Null, empty and blank texts
    have no set and are linked with nothing.  ``component`` is the smallest ``row`` that links
    reach, ``component_id`` the smallest ``doc_id``; rows that repeat an id are texts of their
    own, and a group without any id has none.  ``docs`` comes from
    :func:`~hexflow.llm.common.numbered`.  Runs of words are equal when their 64-bit hashes are.
    """
    spark = docs.sparkSession
    ids = docs.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"))
    texts = docs.select("row", F.col("doc.text").cast("binary").alias("text"))
    bits = max(8, (text_bytes(texts) // RANGE_BYTES).bit_length())
    widespread = spark.sparkContext.broadcast(_widespread_ngrams(texts, size))
    index = stored(texts.mapInArrow(_index_sets(size, percent, bits, widespread), PACKED_COLUMNS)
                   .groupBy("bucket").applyInPandas(_shared_keys(bits), "kind int, key long, row long"), "set-index")
    # One row stands for all with the same set; lists without two different sets lead to nothing.
    names = index.where(F.col("kind") == NAME).select("key", "row")
    firsts = stored(names.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last"), "equal-sets")
    equal = stored(names.join(firsts, "key").where("row > first").select("first", "row"), "equal-rows")
    members = index.where(F.col("kind") == MEMBER).select("key", "row").join(equal, "row", "left_anti").select("key", "row")
    lists = members.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").select("key")
    lists = stored(lists, "index-lists")
    members = members.join(lists, "key", "left_semi")

    def sets_of(batches):
        for batch in batches:
            sets = [ngram_set(t.as_py() or b"", size) for t in batch.column("text")]
            lists = [_list_keys(s, percent, widespread.value) for s in sets]
            columns = [[s.view(np.int64) for s in sets], [_parity_marks(_mixed(s)) for s in sets], [k.view(np.int64) for k, _ in lists], [at for _, at in lists]]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *[pa.array(c, pa.list_(pa.int64())) for c in columns]], ["row", "grams", "marks", "keys", "places"])

    involved = stored(members.select("row").distinct(), "indexed-rows")
    sets = stored(texts.join(involved, "row", "left_semi").mapInArrow(sets_of, "row long, grams array<long>, marks array<long>, keys array<long>, places array<long>")
                  .withColumn("n", F.size("grams")), "ngram-sets")
    members = stored(sets.select("row", "n", F.inline(F.arrays_zip("keys", "places"))).toDF("row", "n", "key", "place")
                     .join(lists, "key", "left_semi"), "list-members")
    same = index.where(F.col("kind") == SAME).toDF("kind", "a", "b").drop("kind").unionByName(equal.toDF("a", "b"))
    groups = _groups(stored(_links(members, sets, percent).unionByName(same), "text-links")).toDF("row", "component")
    sizes = index.where(F.col("kind") == SIZE).select("row", F.col("key").alias("n_shingles"))
    rows = stored(ids.join(sizes, "row").join(groups, "row", "left").withColumn("component", F.coalesce("component", "row")), "text-groups")
    smallest = stored(rows.groupBy("component").agg(F.min("doc_id").alias("component_id")), "group-ids")
    return rows.join(smallest, "component").select("row", "doc_id", "n_shingles", "component", "component_id")


def corpus_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of 3-word runs and its group at a similarity of 0.9."""
    return similar_texts(read_table(spark, data_dir, "documents"), size=3, percent=90).select("doc_id", "n_shingles", "component_id")
