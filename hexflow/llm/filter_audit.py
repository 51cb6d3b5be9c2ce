"""How document filters overlap: what each one removes in every order of applying them.

A document fails some set of the filters.  Documents are counted by that set, so
the corpus shrinks to a few cells for each part of it.  A walk over all subsets of
filters then toggles one filter at a time and keeps the number of survivors up to
date; what a filter removes at a place in an order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexflow.llm.common import read_table, stored

#: The audited filters: few words, repeated words, capitals, symbols, copies.
FILTERS = ("A", "B", "C", "D", "E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_LAST_ID = (1 << 63) - 1
_COUNTS = ("kept", "good", "toxic")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every document; bit i of ``failed`` is set if it fails ``FILTERS[i]``.

    A text fails A with under 200 words, B if under half of its words are distinct, C if
    over 3 % of its characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if
    a document with a smaller ``doc_id`` has the same text (the same SHA-256).  ``part`` is
    the language, empty if unknown.  A null text counts as empty.  Rows that share a
    ``doc_id`` are not copies of each other; rows without one come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    n_words = F.size("words").cast("long")
    conditions = [
        n_words < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")).cast("long") < LEAST_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > MOST_CAPITALS_PERCENT * F.length("text").cast("long"),
        F.col("text").rlike(SYMBOLS),
    ]
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    judged = stored(rows.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "judged-texts")
    # Only texts that occur again; as a stored table, so that a join with a very frequent text can be split.
    first = stored(judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-copies")
    copy = F.coalesce(F.col("first") < F.coalesce("doc_id", F.lit(_LAST_ID)), F.lit(False))
    return judged.join(first, "digest", "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(conditions)).otherwise(0)).alias("failed"))


def count_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, kept, good, toxic): documents that fail the same filters, and those labelled good or toxic.

    Labels are rows (doc_id, quality, toxic); of several for one document any 1 counts.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")}
    return failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(F.count(F.lit(1)).alias("kept"), *total.values())


def walk_subsets(failed: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Survivors of every subset of filters: row s counts the cells that fail none of the filters in s.

    Subsets come in Gray-code order, each one filter away from the one before.  Every
    cell counts the filters of the present subset that it fails; it leaves the
    survivors when that number leaves 0, and returns with it.
    """
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    active = np.zeros(len(failed), np.int64)
    survivors = counts.sum(axis=0)
    states[0] = survivors
    subset = 0
    for step in range(1, 1 << n_filters):
        toggled = step & -step
        subset ^= toggled
        hit = (failed & toggled) > 0
        if subset & toggled:
            survivors = survivors - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            survivors = survivors + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def subset_states(cells: DataFrame, n_filters: int) -> DataFrame:
    """(part, kept, good, toxic): for each part three arrays with the survivors of every subset of filters.

    The subset with bits s stands at place s.  A part has at most 2 ** ``n_filters`` cells.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        states = walk_subsets(part["failed"].to_numpy(np.int64), part[list(_COUNTS)].to_numpy(np.int64), n_filters)
        return pd.DataFrame([(part["part"].iloc[0], *states.T.tolist())], columns=["part", *_COUNTS])

    return cells.groupBy("part").applyInPandas(run, "part string, " + ", ".join(f"{c} array<long>" for c in _COUNTS))


def filter_steps(states: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    ``kept`` documents are left after the step and ``removed`` go with it; ``redundant``
    ones fail the filter but went earlier; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are labelled documents among the removed, and
    ``shapley`` sums the filter's removed over all orders.
    """
    orders = F.array(*[F.lit(list(p)) for p in permutations(filters)])
    steps = states.select("*", F.explode(orders).alias("order")).select("*", F.posexplode("order").alias("place", "filter"))
    bits = {f: 1 << i for i, f in enumerate(filters)}
    everything = (1 << len(filters)) - 1
    before = sum((F.when(F.array_position("order", f) <= F.col("place"), b).otherwise(0) for f, b in bits.items()), F.lit(0))
    own = F.element_at(F.create_map(*[F.lit(x) for pair in bits.items() for x in pair]), F.col("filter"))
    steps = steps.select("*", before.alias("before"), own.alias("own"))

    def lost(count: str):
        return F.get(count, F.col("before")) - F.get(count, F.col("before") + F.col("own"))

    removed = lost("kept")
    return steps.select(
        "part", F.array_join("order", "").alias("filter_order"), (F.col("place") + 1).alias("step"), "filter",
        F.get("kept", F.col("before") + F.col("own")).alias("kept"), removed.alias("removed"),
        (F.get("kept", F.lit(0)) - F.get("kept", F.col("own")) - removed).alias("redundant"),
        (F.get("kept", F.lit(everything) - F.col("own")) - F.get("kept", F.lit(everything))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_steps` of :data:`FILTERS` for the documents of each language; no rows without documents."""
    return filter_steps(subset_states(count_cells(failed_filters(docs), labels), len(FILTERS)), FILTERS)


def corpus_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes at each step of every order, for each language of the documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


# The same audit document by document: the step that removes a document is the first whose filter it fails.
FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
                  min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
marks AS (SELECT doc_id, max(quality = 1) AS good, max(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
failing AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           (CASE WHEN len(words) < 200 THEN 'A' ELSE '' END)
           || (CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END)
           || (CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * len(text) THEN 'C' ELSE '' END)
           || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
           || (CASE WHEN first_id < coalesce(doc_id, 9223372036854775807) THEN 'E' ELSE '' END) AS failed
    FROM worded LEFT JOIN marks USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
removal AS (
    SELECT o.filter_order, f.*, coalesce(list_min(list_transform(string_split(nullif(failed, ''), ''), lambda x: instr(o.filter_order, x))), 6) AS gone
    FROM failing f, orders o
),
steps AS (
    SELECT part, filter_order, step, filter_order[step] AS filter,
           count(*) FILTER (gone > step) AS kept, count(*) FILTER (gone = step) AS removed,
           count(*) FILTER (gone < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (gone = step AND good) AS good_lost, count(*) FILTER (gone = step AND toxic) AS toxic_lost
    FROM removal, (SELECT unnest([1, 2, 3, 4, 5]) AS step) GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM steps"""
