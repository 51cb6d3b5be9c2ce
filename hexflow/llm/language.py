"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bit for every language, so one look-up tells all
languages that have an n-gram.  A text's n-grams are counted for each language,
the counts are corrected for the filter's false positives, and the highest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import read_table

#: Character n-grams, words padded by a space.
SIZES = (3, 4)
#: Texts that each language is learned from, at most, and n-grams that it contributes, the most frequent ones.
TEXTS_PER_LANGUAGE = 4000
GRAMS_PER_LANGUAGE = 60_000
#: A language has an n-gram if it is at least this share as frequent as in the language where it is most frequent.
LEAST_SHARE = 0.25
SLOT_BITS = 21
#: Multipliers of the filter's hash functions.
_HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    return np.fromiter((i if chr(i).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)


def grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams of a text in lower case; none if it has no letter."""
    codes = letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    space = codes == 32
    codes = codes[~(space & np.r_[False, space[:-1]])].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.uint64)
    found = []
    for size in SIZES:
        if len(codes) >= size:
            code = codes[: len(codes) - size + 1]
            for i in range(1, size):
                code = (code << np.uint64(16)) ^ (code >> np.uint64(48)) ^ codes[i: len(codes) - size + 1 + i]
            found.append(code)
    return np.concatenate(found)


class LanguageFilter:
    """A bit-sliced Bloom filter: ``slots[s]`` holds the bits of languages 64 s to 64 s + 63."""

    def __init__(self, languages: list[str], members: list[np.ndarray]):
        self.languages = languages
        self.slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
        for i, own in enumerate(members):
            for places in self._places(own):
                self.slots[i // 64, places] |= np.uint64(1 << i % 64)
        fill = [float(np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1))) for i in range(len(languages))]
        self.false_rate = np.array(fill) ** len(_HASHES)

    @staticmethod
    def _places(found: np.ndarray) -> list[np.ndarray]:
        return [(found * h) >> np.uint64(64 - SLOT_BITS) for h in _HASHES]

    def predict(self, found: np.ndarray) -> tuple[str, float]:
        """The language that has most of the n-grams, and their share; ties go to the first language."""
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        masks = np.bitwise_and.reduce([self.slots[:, p] for p in self._places(found)])
        hits = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])
        share = np.clip((hits / len(found) - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def learn_languages(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Learn from (text, lang); about ``texts`` texts of each language are used, drawn at random.

    Rows without a language or text are ignored.  Languages come in order of their number of texts.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").collect()
    languages = [r.lang for r in counts]
    if not languages:
        return LanguageFilter([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, texts / r.n))]), F.col("lang"))
    sample = docs.where(F.rand(seed=1) < share)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                found, n = np.unique(np.concatenate([grams(t, letters) for t in own["text"]]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": n})

    counted = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = counted.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = rated.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate", "n")).alias("langs"), F.max("rate").alias("most"))
    own = (most.select("gram", "most", F.inline("langs")).where(F.col("rate") >= LEAST_SHARE * F.col("most")).where("n > 1")
           .groupBy("lang").agg(F.expr(
               f"slice(sort_array(collect_list(struct(n, gram)), false), 1, {GRAMS_PER_LANGUAGE}).gram").alias("grams")))
    members = {r.lang: np.array(r.grams, np.int64).view(np.uint64) for r in own.collect()}
    return LanguageFilter(languages, [members.get(x, np.empty(0, np.uint64)) for x in languages])


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    ``score`` is the share of the text's n-grams that the language has.  A null or
    empty text and one without letters give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for frame in frames:
            found = [shared.value.predict(grams(t or "", letters)) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where("doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
