"""Benchmark passages in training documents, found with an FM-index per shard.

Each task indexes its documents, a shard of bounded size at a time: the words
that benchmark items use are sorted by suffix, their Burrows-Wheeler transform
goes into a wavelet matrix, and every window of benchmark words is looked up by
backward search, one word at a time and all windows at once.  Occurrences are
located through sampled suffix positions and merged into spans of words.

Stretches without enough benchmark words in a row cannot hold a window, so they
are left out of the index.  The benchmark is searched in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import ALPHANUMERIC, read_table, text_bytes

WINDOW = 10
#: Words in one shard's index, and bytes of benchmark text that a task holds at a time.
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 8_000_000
SAMPLE = 16

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


class ShardIndex:
    """FM-index of an integer sequence in which 0 separates runs; runs can be searched, 0 cannot."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        suffixes = self._sorted_suffixes(symbols)
        self.before = symbols[suffixes - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols))]
        starts_run = symbols[np.arange(n) - 1] == 0
        self.sampled = ((np.arange(n) % SAMPLE == 0) | starts_run)[suffixes]
        self.samples = suffixes[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.levels = []
        rest = self.before
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (rest >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()), np.r_[0, np.cumsum(ones)].astype(np.int32)))
            rest = np.r_[rest[ones == 0], rest[ones == 1]]

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Prefix doubling; separators differ from each other, so no comparison goes past a run."""
        n, stops = len(symbols), np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + len(stops)
        rank[stops] = np.arange(len(stops))
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-width] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
            width *= 2
            if rank[order[-1]] == n - 1 or width >= n:
                return order

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol comes in the transform before each row."""
        low = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit) & 1 == 1
            low = np.where(up, zeros + ones[low], low - ones[low])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; a pattern is a row, filled up with 0 on the left."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        for symbol in patterns.T[::-1]:
            known = np.minimum(symbol, len(self.smaller) - 2)
            step = (symbol > 0) & (low < high)
            high = np.where(step, self.smaller[known] + self.rank(known, high), high)
            low = np.where(step, self.smaller[known] + self.rank(known, low), low)
            high = np.where(known == symbol, high, low)
        found = np.repeat(np.arange(len(patterns)), high - low)
        rows = np.arange(len(found)) + np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low)
        return found, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Step back through the text until a sampled suffix tells the position."""
        at, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            at[open_[known]] = self.samples[self.sample_rank[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.rank(symbol, rows)
            steps += 1
        return at


def _benchmark_block(items: list[tuple[str | None, bytes]], size: int) -> tuple[dict, np.ndarray, np.ndarray, list]:
    """Word numbers, the windows as rows of them, their lengths, and the item of each."""
    numbers: dict[bytes, int] = {}
    windows, owners = [], []
    for name, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.translate(ALPHANUMERIC).split()]
        for i in range(max(1, len(words) - size + 1) if words else 0):
            window = words[i:i + size]
            windows.append([0] * (size - len(window)) + window)
            owners.append(name)
    patterns = np.array(windows, np.int64).reshape(-1, size)
    return numbers, patterns, (patterns > 0).sum(axis=1), owners


def _long_runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """Places of the runs of at least ``least`` symbols other than 0, each with the 0 after it."""
    stops = np.flatnonzero(symbols == 0)
    lengths = np.diff(stops, prepend=-1)
    keep = np.repeat(lengths > least, lengths)
    return np.flatnonzero(keep)


def _search_shard(texts: list[bytes], block) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """(number of words, word spans, items) of each text."""
    numbers, patterns, sizes, owners = block
    symbols, ends = [], []
    for text in texts:
        words = text.translate(ALPHANUMERIC).split()
        symbols.append(np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words)))
        symbols.append(np.zeros(1, np.int64))
        ends.append(len(words) + 1)
    symbols, ends = np.concatenate(symbols), np.cumsum(ends)
    out = [(int(n) - 1, [], []) for n in np.diff(ends, prepend=0)]
    places = _long_runs(symbols, int(sizes.min())) if len(sizes) else sizes
    if not len(places):
        return out
    found, at = ShardIndex(symbols[places]).search(patterns)
    start = places[at]
    order = np.argsort(start, kind="stable")
    for window, begin in zip(found[order].tolist(), start[order].tolist(), strict=True):
        doc = int(np.searchsorted(ends, begin, "right"))
        begin -= int(ends[doc - 1]) if doc else 0
        out[doc][1].append((begin, begin + int(sizes[window])))
        if owners[window] is not None:
            out[doc][2].append(owners[window])
    return out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, text[at:]])


def _scan(block, cut: bool):
    """Task code: adds what one block of the benchmark finds to the spans and items of each text."""
    def shard(batches: list[tuple[pa.Array, ...]]):
        found = iter(_search_shard([t or b"" for texts, _, _ in batches for t in texts.to_pylist()], block))
        for columns in batches:
            counts, spans, items, kept = [], [], [], []
            for text, old_spans, old_items in zip(*columns, strict=True):
                n, new, names = next(found)
                merged = _merged([(s["start"], s["stop"]) for s in old_spans.as_py()] + new)
                counts.append(n)
                spans.append([{"start": a, "stop": b} for a, b in merged])
                items.append(sorted({*old_items.as_py(), *names}))
                kept.append(_without(text.as_py(), merged) if cut and merged else None)
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                ["text", "n_words", "spans", "items"])

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        held, size = [], 0
        for columns in batches:
            for at in range(0, len(columns[0]), 500):
                held.append(part := tuple(c.slice(at, 500) for c in columns))
                size += part[0].nbytes // 6
                if size >= SHARD_WORDS:
                    yield from shard(held)
                    held, size = [], 0
        if held:
            yield from shard(held)

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, cut: bool = False) -> DataFrame:
    """Where benchmark items occur in documents: (doc, text, n_words, spans, items).

    ``doc`` is a struct of all columns of ``docs``.  ``spans`` are maximal spans of word
    numbers (``stop`` excluded) covered by windows of ``size`` consecutive words of an item;
    an item with fewer words is one window.  ``items`` are the ids of these items as
    sorted strings.  With ``cut``, ``text`` is the text without the spans; else as it was.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in lower
    case.  Null or empty texts have no words and no spans; empty items are never found.
    An item without an id still marks its words but isn't listed; ids that repeat count once.
    """
    blocks = max(1, -(-text_bytes(benchmark) // BLOCK_BYTES))
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans, names = "array<struct<start:long,stop:long>>", "array<string>"
    out = docs.select(F.struct("*").alias("doc"), F.expr(f"struct(cast(array() as {spans}) AS spans, cast(array() as {names}) AS items)").alias("found"))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = _benchmark_block([(r.item_id, bytes(r.text)) for r in rows], size)
        # Only texts go to Python, and only changed ones come back. Called non-deterministic so that a filter on the result doesn't search again.
        scan = F.arrow_udf(_scan(block, cut and number == blocks - 1), f"text binary, n_words long, spans {spans}, items {names}").asNondeterministic()
        out = out.select("doc", scan(F.col("doc.text").cast("binary"), "found.spans", "found.items").alias("found"))
    text = F.coalesce(F.col("found.text").cast("string"), F.col("doc.text").cast("string")).alias("text")
    return out.select("doc", text, "found.n_words", "found.spans", "found.items")


def corpus_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that benchmark items cover and the digest of these items' ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return benchmark_overlap(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
