"""Quality selection by importance resampling.

Two generative models over hashed n-grams are learned, one of texts labelled good
and one of all texts.  The ratio of a text's probabilities under them is its
importance weight.  Adding Gumbel noise to the logarithms and keeping the k
highest draws k texts without replacement in proportion to their weights.

Toxic texts can be as well written as others, so their weights don't tell them apart.
A few words do: a third model learns which tokens stand in texts labelled toxic, and
texts with strong evidence are left out of the draw.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hexflow.llm.common import KEY_BITS, prefix_cutoffs, read_table, seeded_key, stored

#: Slots for the counts of single tokens and as many for pairs; added to every count, so that rare tokens tell little.
SLOT_BITS = 16
SMOOTHING = 2.0
#: Labelled texts that are used, at most.
LABELLED = 20_000
#: Scale of the Gumbel noise beside log weights per token.
TEMPERATURE = 0.002
#: Dropping a text as toxic that isn't counts as much as keeping so many toxic ones.
CLEAN_COST = 5

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]")
_PAIR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CHUNKS = 64


def _slots(text: bytes) -> np.ndarray:
    """Slots of a text's tokens and pairs; a token that repeats itself has one slot for all tokens."""
    tokens = np.fromiter(map(xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64)
    pairs = np.where(tokens[1:] == tokens[:-1], _PAIR, (tokens[:-1] * _PAIR + tokens[1:]) * _MIX)
    down = np.uint64(64 - SLOT_BITS)
    return np.concatenate([tokens >> down, (pairs >> down) + np.uint64(1 << SLOT_BITS)]).astype(np.int64)


def learn_log_ratio(texts: DataFrame, once: bool = False) -> np.ndarray:
    """Logarithm of target to raw probability for every slot, from (text binary, target boolean).

    With ``once``, what repeats itself in a text counts once.
    """
    n = 2 << SLOT_BITS

    def count(batches):
        counts = np.zeros((2, n), np.int64)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("target").to_pylist(), strict=True):
                slots = _slots(text.as_py() or b"")
                own = np.bincount(np.unique(slots) if once else slots, minlength=n)
                counts[0] += own
                if target:
                    counts[1] += own
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_CHUNKS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, _CHUNKS, axis=1)], pa.binary())], ["chunk", "counts"])

    def add(frame):
        total = np.sum([np.frombuffer(c, np.int64) for c in frame["counts"]], axis=0)
        return frame.iloc[:1].assign(counts=total.tobytes())

    # In two steps, so that no task adds up the counts of all others.
    kind = "chunk int, salt int, counts binary"
    counted = texts.select("text", "target").mapInArrow(count, "chunk int, counts binary")
    some = counted.withColumn("salt", F.spark_partition_id() % 64).select("chunk", "salt", "counts").groupBy("chunk", "salt").applyInPandas(add, kind)
    rows = some.groupBy("chunk").applyInPandas(add, kind).orderBy("chunk").collect()
    if not rows:
        return np.zeros(n)
    raw, target = np.concatenate([np.frombuffer(r.counts, np.int64).reshape(2, -1) for r in rows], axis=1)
    share = np.repeat([target[half].sum() / max(1, raw[half].sum()) for half in (slice(0, n // 2), slice(n // 2, n))], n // 2)
    return np.log((target + SMOOTHING) / (raw * share + SMOOTHING))


def _evidence(slots: np.ndarray, toxic_ratio: np.ndarray) -> float:
    """Sum of the two highest log ratios of different single tokens, so that no token decides alone."""
    tokens = slots[slots < 1 << SLOT_BITS]
    if not len(tokens):
        return 0.0
    ratios = toxic_ratio[tokens]
    first = int(ratios.argmax())
    return float(max(ratios[first], 0.0) + ratios[tokens != tokens[first]].max(initial=0.0))


def log_weights(docs: DataFrame, log_ratio: np.ndarray, toxic_ratio: np.ndarray, columns: list[str] | None = None) -> DataFrame:
    """(doc, log_weight, toxicity): a struct of the given or all columns, the text's log weight per token and its evidence of toxicity.

    Both are 0 without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((log_ratio, toxic_ratio))

    def run(texts: pa.Array) -> pa.Array:
        weights, toxicity = [], []
        for text in texts:
            slots = _slots(text.as_py() or b"")
            weights.append(2 * float(shared.value[0][slots].mean()) if len(slots) else 0.0)
            toxicity.append(_evidence(slots, shared.value[1]))
        return pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(toxicity, pa.float64())], ["log_weight", "toxicity"])

    # Only texts go to Python. Called non-deterministic so that a filter on the result doesn't score them again.
    score = F.arrow_udf(run, "log_weight double, toxicity double").asNondeterministic()
    rows = docs.select(F.struct(*(columns or ["*"])).alias("doc"), score(F.col("text").cast("binary")).alias("score"))
    return rows.select("doc", "score.log_weight", "score.toxicity")


def _best_split(scores: list[tuple[float, bool]], cost: int = 1) -> float:
    """The value that separates good from bad with the fewest errors, in the middle of its gap; a lost good one counts ``cost`` times."""
    scores = sorted(scores)
    good = np.array([g for _, g in scores], bool)
    values = np.array([s for s, _ in scores])
    if good.all() or not len(good):
        return -np.inf
    errors = cost * np.r_[0, np.cumsum(good)] + np.r_[np.cumsum(~good[::-1])[::-1], 0]
    at = int(np.argmin(errors))
    return float(values[max(at - 1, 0): at + 1].mean())


def select_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Resample documents towards those labelled good, without toxic ones.

    Returns the documents that are kept, with all their columns, and the decision on
    every document: (doc_id, log_weight, kept).  About ``labelled`` rows of ``labels``
    (doc_id, quality and, if there is one, toxic) are used.  Half of them make the models, in
    which toxic texts are never good ones; on the other half the weight is found that best
    separates good from bad texts, and the evidence that best separates toxic from other texts.
    Documents with that much evidence go.  Of the others as many are drawn as weigh more than
    that weight.

    Null and empty texts have log weight 0.  Rows with equal ids and texts are kept or
    dropped together.  Without any label of a bad or toxic text all documents are kept.
    """
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    known = (labels.select("doc_id", "quality", toxic.cast("int").alias("toxic")).where("doc_id IS NOT NULL AND coalesce(quality, toxic) IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))
    n = known.count()
    known = known.where(seeded_key(seed, "doc_id") < int(min(1.0, labelled / max(n, 1)) * (1 << KEY_BITS)))
    sample = docs.sparkSession.createDataFrame(known.collect(), "doc_id long, quality int, toxic int").withColumn("learn", F.xxhash64("doc_id") % 2 == 0)
    target = F.coalesce(F.col("learn") & (F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False)).alias("target")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    ratio = learn_log_ratio(texts.join(F.broadcast(sample), "doc_id", "left").select("text", target))
    judged = texts.join(F.broadcast(sample.where("learn AND toxic IS NOT NULL")), "doc_id")
    toxic_ratio = learn_log_ratio(judged.select("text", (F.col("toxic") > 0).alias("target")), once=True)

    # Gumbel noise from the id, so that each pass over the documents draws the same.
    uniform = (seeded_key(seed + 1, "doc.doc_id") + 0.5) / float(1 << KEY_BITS)
    noisy = F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform))
    rank = (F.lit(1 << (KEY_BITS - 1)) - F.round(F.greatest(F.least(noisy, F.lit(1000.0)), F.lit(-1000.0)) * 2.0**45).cast("long")).alias("key")
    scored = stored(log_weights(docs, ratio, toxic_ratio, ["doc_id"]).select("doc.doc_id", "log_weight", "toxicity", rank), "log-weights")
    tested = scored.join(F.broadcast(sample.where("NOT learn")), "doc_id").select("log_weight", "toxicity", "quality", "toxic").collect()
    split = _best_split([(r.log_weight, r.quality > 0) for r in tested if r.quality is not None])
    clean = F.col("toxicity") < -_best_split([(-r.toxicity, r.toxic <= 0) for r in tested if r.toxic is not None], CLEAN_COST)
    k = scored.where(clean & (F.col("log_weight") > split)).count()
    cutoff = prefix_cutoffs(scored.where(clean).select(F.lit("all").alias("grp"), "key", F.lit(1).alias("weight")), {"all": k})["all"]
    kept = log_weights(docs, ratio, toxic_ratio).where(clean & (rank < cutoff)).select("doc.*")
    return kept, scored.select("doc_id", "log_weight", (clean & (F.col("key") < cutoff)).alias("kept"))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its log importance weight and whether it is kept."""
    return select_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))[1]
