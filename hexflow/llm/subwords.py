"""Byte-pair encoding of texts, with frequent words looked up instead of merged.

The most frequent words of the corpus are encoded once and compiled into a minimal
acyclic automaton: words share their beginnings and their ends, and each transition
carries a number, so that a word's path adds up to the place of its ids.  The
automaton is one flat file that every executor gets and its tasks map into memory.
All other words are merged pair by pair, with the same result.

The tokenizer is a ``tokenizers`` JSON file with a BPE model over bytes, an end-of-word
suffix, text in lower case and white space dropped.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import unicodedata
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import read_table, stored

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words in the automaton, the most frequent ones of the corpus, and their longest length in bytes.
LEXICON_WORDS = 1 << 16
LEXICON_BYTES = 32
#: Characters that are encoded at a time.
PIECE = 1 << 21
#: Words with more bytes are merged one by one, the others all together.
LONG_WORD = 48

_NO_RANK = np.iinfo(np.int32).max
#: Characters that str.split takes for white space, though tokenizers do not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\s")


def visible_bytes() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it can be seen, else the next one from U+0100."""
    seen = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if s else chr(256 + b - sum(seen[:b])) for b, s in enumerate(seen)]


class Merges:
    """The vocabulary and merge rules of a tokenizer file; small arrays that are broadcast to tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        names = vocab | self.special
        self.tokens = np.full(max(names.values()) + 1, None, object)
        for token, i in names.items():
            self.tokens[i] = token
        self.first = np.array([vocab[c] for c in visible_bytes()], np.int32)
        self.last = np.array([vocab[c + end] for c in visible_bytes()], np.int32)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), pairs[order, 2].astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each pair (a lower one goes first) and the token that it gives."""
        key = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], _NO_RANK), self.merged[place]

    def merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one word of any length: always the pair of lowest rank, the leftmost of equal ones."""
        ids = self.first[np.frombuffer(word, np.uint8)]
        ids[-1] = self.last[word[-1]]
        ranks, merged = self.rank(ids[:-1], ids[1:])
        ids, after = ids.tolist(), list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap = [(r, i, m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist(), strict=True)) if r != _NO_RANK]
        heapify(heap)
        best = {i: r for r, i, _ in heap}
        while heap:
            r, i, m = heappop(heap)
            if best.get(i) != r:
                continue  # one of the two has changed since
            j = after[i]
            ids[i], ids[j], after[i] = m, -1, after[j]
            best.pop(j, None)
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                best.pop(k, None)
                if k >= 0 and after[k] < len(ids):
                    rank, merged = self.rank(np.array([ids[k]]), np.array([ids[after[k]]]))
                    if rank[0] != _NO_RANK:
                        best[k] = int(rank[0])
                        heappush(heap, (best[k], k, int(merged[0])))
        return np.array([i for i in ids if i >= 0], np.int32)

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after the other, and the number of ids of each.

        Words with the same number of tokens are rows of one array.  Each round merges
        one pair in every row, so the rows that go on are one token shorter and meet
        those that began at that length.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        done: list[tuple[np.ndarray, np.ndarray]] = [
            (np.array([i]), self.merge_long(words[i])[None, :]) for i in np.flatnonzero(sizes > LONG_WORD)]
        rows, ids, ranks, merged = np.empty(0, np.int64), np.empty((0, 0), np.int32), None, None
        for n in range(int(sizes[sizes <= LONG_WORD].max(initial=0)), 0, -1):
            new = np.flatnonzero(sizes == n)
            if len(new):
                codes = np.frombuffer(b"".join([words[i] for i in new]), np.uint8).reshape(len(new), n)
                fresh = self.first[codes]
                fresh[:, -1] = self.last[codes[:, -1]]
                fresh_ranks, fresh_merged = self.rank(fresh[:, :-1], fresh[:, 1:])
                if len(rows):
                    rows, ids = np.r_[rows, new], np.r_[ids, fresh]
                    ranks, merged = np.r_[ranks, fresh_ranks], np.r_[merged, fresh_merged]
                else:
                    rows, ids, ranks, merged = new, fresh, fresh_ranks, fresh_merged
            if not len(rows):
                continue
            if n == 1:
                done.append((rows, ids))
                break
            place = ranks.argmin(axis=1)  # the first of equal ones
            every = np.arange(len(rows))
            more = ranks[every, place] != _NO_RANK
            if not more.all():
                done.append((rows[~more], ids[~more]))
                rows, ids, ranks, merged, place = rows[more], ids[more], ranks[more], merged[more], place[more]
                every = every[: len(rows)]
            ids[every, place] = merged[every, place]
            keep = np.ones(ids.shape, bool)
            keep[every, place + 1] = False
            ids = ids[keep].reshape(len(rows), n - 1)
            keep = np.ones(ranks.shape, bool)
            keep[every, place] = False
            ranks, merged = ranks[keep].reshape(len(rows), n - 2), merged[keep].reshape(len(rows), n - 2)
            for offset in (-1, 0):  # the pairs that the new token is part of
                at = place + offset
                own = every[(at >= 0) & (at < n - 2)]
                at = at[own]
                ranks[own, at], merged[own, at] = self.rank(ids[own, at], ids[own, at + 1])
        counts = np.zeros(len(words), np.int64)
        for i, found in done:
            counts[i] = found.shape[1]
        starts = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int32)
        for i, found in done:
            out[starts[i][:, None] + np.arange(found.shape[1])] = found
        return out, counts


def compile_words(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The minimal acyclic automaton of distinct words in byte order: (keys, targets, numbers, ends).

    A transition has the key ``state * 256 + byte``; keys are sorted.  The numbers on a
    word's path add up to its place among the words.  ``ends`` tells the states where
    words end; the last state is the first one of every path.
    """
    states: dict[tuple, int] = {}  # equal continuations are one state
    path: list[list] = [[False, []]]
    previous = b""

    def fold(length: int) -> None:
        while len(path) > length + 1:
            ends, following = path.pop()
            path[-1][1].append((previous[len(path) - 1], states.setdefault((ends, tuple(following)), len(states))))

    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        fold(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        previous = word
    fold(0)
    start = (path[0][0], tuple(path[0][1]))
    states.pop(start, None)  # no other state can have all words, but the empty automaton may
    states[start] = len(states)

    size, keys, targets, numbers = [], [], [], []
    for state, (ends, following) in enumerate(states):
        number = int(ends)
        for byte, target in following:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(number)
            number += size[target]
        size.append(number)
    return (np.array(keys, np.int32), np.array(targets, np.int32), np.array(numbers, np.int32),
            np.array([ends for ends, _ in states], np.int32))


class Lexicon:
    """Words with their ids, as a flat file that tasks map into memory.

    ``name`` is the file's name among Spark's files, ``sizes`` the lengths of the arrays in it.
    """

    def __init__(self, spark: SparkSession, words: Sequence[bytes], merges: Merges, pattern: regex.Pattern):
        words = sorted(set(words))
        ids, counts = encode_words([w.decode() for w in words], merges, pattern)
        arrays = [*compile_words(words), np.r_[0, np.cumsum(counts)].astype(np.int32), ids]
        self.sizes = [len(a) for a in arrays]
        handle, path = tempfile.mkstemp(prefix="lexicon-")
        with os.fdopen(handle, "wb") as f:
            f.writelines(a.tobytes() for a in arrays)
        spark.sparkContext.addFile(path)  # every executor fetches it, those that join later too
        self.name = os.path.basename(path)
        self._arrays = None

    def __getstate__(self):
        return {"name": self.name, "sizes": self.sizes, "_arrays": None}

    def find(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, counts, ids): where each word's ids stand in ``ids``; a count of -1 if the word is not known."""
        if self._arrays is None:
            file = np.memmap(SparkFiles.get(self.name), np.int32, "r")
            self._arrays = np.split(file, np.cumsum(self.sizes)[:-1])
        keys, targets, numbers, ends, starts, ids = self._arrays
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.array(words, f"S{LEXICON_BYTES}").view(np.uint8).reshape(len(words), LEXICON_BYTES)
        state, number = np.full(len(words), len(ends) - 1), np.zeros(len(words), np.int64)
        going = np.flatnonzero((sizes <= LEXICON_BYTES) & (len(keys) > 0))
        found = np.zeros(len(words), bool)
        for i in range(LEXICON_BYTES + 1):
            at_end = sizes[going] == i
            last = going[at_end]
            found[last] = ends[state[last]] > 0
            going = going[~at_end]
            if not len(going):
                break
            key = state[going] << 8 | codes[going, i]
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            right = keys[place] == key
            going, place = going[right], place[right]
            state[going] = targets[place]
            number[going] += numbers[place]
        number[~found] = 0
        return starts[number].astype(np.int64), np.where(found, starts[np.minimum(number + 1, len(starts) - 1)] - starts[number], -1), ids


def encode_words(words: Sequence[str], merges: Merges, pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words without white space, split by ``pattern`` and merged, and the number of ids of each word."""
    plain = [w.isalpha() for w in words]
    # All others in one go; a line end can't be in a word.
    split = pattern.findall("\n".join([w for w, p in zip(words, plain, strict=True) if not p]))
    parts, of, i = [], [], -1
    others = iter(split)
    for i, (word, p) in enumerate(zip(words, plain, strict=True)):
        if p:
            parts.append(word)
            of.append(i)
            continue
        for part in others:
            if part == "\n":
                break
            parts.append(part)
            of.append(i)
    codes, distinct = numbered_strings(parts)
    ids, counts = merges.merge(distinct.cast(pa.binary()).to_pylist())
    taken, total = gather(np.cumsum(counts) - counts, counts, codes, ids)
    return taken, np.bincount(np.array(of, np.int64), total, len(words)).astype(np.int64)


def numbered_strings(strings: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The number of each string among the distinct ones, and those."""
    found = pa.array(strings, pa.string()).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def gather(starts: np.ndarray, counts: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every code in turn, those of code c being ``ids[starts[c]:starts[c] + counts[c]]``; and their numbers."""
    total = counts[codes]
    shift = starts[codes] - (np.cumsum(total) - total)
    return ids[np.repeat(shift, total) + np.arange(int(total.sum()))], total


class Encoder:
    """Task code: whole texts to ids."""

    def __init__(self, merges: Merges, lexicon: Lexicon | None = None):
        self.merges, self.lexicon = merges, lexicon
        self.pattern = regex.compile(merges.pattern + "|\n")
        names = sorted(merges.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def words(self, text: str) -> list[str]:
        """Words in the tokenizer's normal form; a special token becomes a line end and its name."""
        if self.marks is not None and self.marks.search(text):
            parts = self.marks.split(text)
            return [w for i, part in enumerate(parts) for w in (["\n" + part] if i % 2 else self.words(part))]
        # Capital sigma would else depend on its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return regex.findall(r"\S+", text) if _SEPARATORS.search(text) else text.split()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.words(t) for t in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        codes, distinct = numbered_strings(list(chain.from_iterable(found)))
        words = np.array(distinct.to_pylist(), object)
        starts, counts = np.zeros(len(words), np.int64), np.full(len(words), -1)
        known = np.empty(0, np.int32)
        if self.lexicon is not None and len(words):
            starts, counts, known = self.lexicon.find(distinct.cast(pa.binary()).to_pylist())
        marks = [(i, self.merges.special[w[1:]]) for i, w in enumerate(words) if w[0] == "\n"]
        for i, _ in marks:
            counts[i] = 1
        rest = np.flatnonzero(counts < 0)
        new, counts[rest] = encode_words(words[rest], self.merges, self.pattern) if len(rest) else (known[:0], 0)
        starts[rest] = len(known) + np.cumsum(counts[rest]) - counts[rest]
        starts[[i for i, _ in marks]] = len(known) + len(new) + np.arange(len(marks))
        ids, total = gather(starts, counts, codes, np.concatenate([known, new, np.array([m for _, m in marks], np.int32)]))
        ends = np.r_[0, np.cumsum(total)][np.cumsum(lengths)]
        return ids, np.diff(ends, prepend=0)

    def __call__(self, texts: Iterable[str | None]) -> pa.ListArray:
        """The ids of every text; about :data:`PIECE` characters are held as words at a time."""
        ids, owners, counts = [np.empty(0, np.int32)], [], []
        held: list[tuple[int, str]] = []
        size = n = 0

        def flush() -> None:
            found, own = self._encode([t for _, t in held])
            ids.append(found)
            owners.extend(i for i, _ in held)
            counts.extend(own.tolist())
            held.clear()

        for n, text in enumerate(texts, 1):
            for piece in pieces(text or ""):
                held.append((n - 1, piece))
                size += len(piece)
                if size >= PIECE:
                    flush()
                    size = 0
        if held:
            flush()
        total = np.bincount(np.array(owners, np.int64), np.array(counts, np.int64), n).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(total)], pa.int32()), pa.array(np.concatenate(ids)))


def pieces(text: str) -> Iterable[str]:
    """``text`` in parts of about :data:`PIECE` characters that end with white space."""
    start = 0
    while len(text) - start > PIECE and (space := _SPACE.search(text, start + PIECE)):
        yield text[start:space.end()]
        start = space.end()
    yield text[start:]


class Subwords:
    """A tokenizer for text columns: :meth:`encode` gives an array of ids, :meth:`decode` the text of such an array.

    ``path`` names the tokenizer file, which only the driver reads.  ``docs`` are the texts
    whose frequent words go into the automaton; without them every word is merged.
    """

    def __init__(self, spark: SparkSession, path: str, docs: DataFrame | None = None, words: int = LEXICON_WORDS):
        merges = Merges(path)
        lexicon = None
        if docs is not None:
            frequent = [w.encode() for w in frequent_words(docs, words)]
            lexicon = Lexicon(spark, frequent, merges, Encoder(merges).pattern)
        self._shared = spark.sparkContext.broadcast((merges, lexicon))

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text, as array<int>; none for a null text.  Special tokens in a text get their own ids."""
        shared, made = self._shared, []

        def run(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(Encoder(*shared.value))
            return made[0](t.as_py() for t in texts)

        # Not deterministic for Spark, so that a column used twice is not computed twice.
        return F.arrow_udf(run, "array<int>").asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The tokens of an array of ids, joined by spaces; unknown ids are left out, null gives an empty text."""
        shared = self._shared

        def run(lists: pa.Array) -> pa.Array:
            tokens = shared.value[0].tokens
            return pa.array([decoded(own, tokens) for own in lists], pa.string())

        return F.arrow_udf(run, "string").asNondeterministic()(ids)

    def round_trip(self, text: str | Column) -> Column:
        """A struct to compare encodings by: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        The digests are of the ids as unsigned 32-bit integers, least byte first, and of the
        text that they decode to.  Neither leaves the task, which holds a few texts' at a time.
        """
        shared, made = self._shared, []

        def run(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(Encoder(*shared.value))
            tokens, rows = shared.value[0].tokens, []
            for some in _slices(texts):
                for own in made[0](some):
                    ids = own.values.to_numpy(zero_copy_only=False).astype("<u4")
                    rows.append({"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
                                 "decoded_sha256": hashlib.sha256(decoded(own, tokens).encode()).hexdigest()})
            return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

        return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string").asNondeterministic()(text)


def decoded(ids: pa.ListScalar, tokens: np.ndarray) -> str:
    i = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.empty(0, np.int32)
    return " ".join([t for t in tokens[i[(i >= 0) & (i < len(tokens))]].tolist() if t is not None])


def _slices(texts: pa.Array) -> Iterable[list[str | None]]:
    """The texts in lists of about :data:`PIECE` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def frequent_words(docs: DataFrame, n: int) -> list[str]:
    """The most frequent words of all texts, as far as they are short: ``n`` at most, and all or none of those about as frequent."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts = words.where(F.octet_length("word").between(1, LEXICON_BYTES)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Frequencies in steps of about 4 %, so that the driver gets few step sizes and then only the words it keeps.
    steps = stored(counts.where("n > 1").select("word", F.floor(F.log2("n") * 16).cast("int").alias("step")), "word-frequencies")
    least, total = None, 0
    for step, size in sorted(steps.groupBy("step").count().collect(), reverse=True):
        total += size
        if total > n:
            break
        least = step
    return [] if least is None else [r.word for r in steps.where(F.col("step") >= least).select("word").collect()]


def corpus_subwords(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents")
    subwords = Subwords(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), docs)
    return docs.select("doc_id", subwords.round_trip("text").alias("found")).select("doc_id", "found.*")
