"""Sampled SentencePiece segmentations without replacement, and the way back from ids to text.

The pieces that fit a text form a lattice. A segmentation's probability is the product of its pieces' weights over the
sum for all segmentations. Adding Gumbel noise to the logarithms and taking the k largest draws k different ones
without replacement; a best-first (A*) search finds them without listing the rest, since the largest noisy value of a
group of segmentations can be drawn before the group is opened.

Pieces never reach over words, so the search goes from word to word. The ways through a word are worked out once and
listed from likely to unlikely, as far as draws ask for them.

Only texts of a few words need the search. In a longer one no segmentation is likely, so independent draws hardly ever
meet: those of many texts are made together, and one that repeats an earlier one is made again. Drawing like this gives
the same probabilities as the search, and the noisy values follow from the drawn probabilities.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carepulse.llm.lattice import PieceTree, WordLattices
from carepulse.llm.words import pieces
from carepulse.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
#: How much a piece's rank among the merges tells against it.
SHARPNESS = 2.0
#: Words whose first way a worker remembers, and those of which it keeps all ways; beyond them it starts afresh, which
#: changes no result.
CACHED_WORDS, CACHED_WAYS = 100_000, 10_000
#: Ways that are listed of a word of up to so many characters, which will recur; a draw beyond them opens a group.
LISTED, SHORT = 256, 16
#: Ends of words that are worked out once for all words.
SHARED_END = 3
#: Draws from the groups before a way that isn't closed is looked for in order.
TRIES = 64
#: Log weight of each byte of a character that has no piece.
UNKNOWN_BYTE = -SHARPNESS * math.log(40_000)
#: Texts are drawn without a search if all draws together have at most this probability.
COMMON = 0.9
#: Bytes of the texts that are drawn together.
TOGETHER = 1 << 18
#: Rows that are decoded together.
DECODED = 256
#: A word with the spaces before it; pieces never reach beyond.
CHUNK = re.compile("▁*[^▁]+|▁+")
COLUMNS = "doc_id long, sample int, n_tokens long, log_probability double, inclusion double, ids array<int>"

_SAMPLERS: dict[str, "LatticeSampler"] = {}


def model_path(folder: str | None = None) -> str:
    """The model's file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _plain_pieces(model: sentencepiece.SentencePieceProcessor) -> list[int]:
    """Ids of the pieces that stand for their own characters."""
    return [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]


class WordWays:
    """All ways through a word, as (log probability, ids as 32-bit integers).

    `ways` lists some of them and `groups` holds the others by the first steps that they share: (minus log of the
    group's probability, number, log probability of the shared steps, place after them, options there that belong to
    other groups, shared steps). The order of listing depends on nothing but the word.
    """

    def __init__(self, steps: list[list[tuple]], listed: float | None = None):
        """steps: at each place the options (share, characters, ids), the likeliest first."""
        self.steps, self.ways, self.sums, self.number = steps, [], [0.0], 0
        self.listed = listed or (LISTED if len(steps) <= SHORT else 1)
        self.groups = [(0.0, 0, 0.0, 0, 0, None)]
        self._list_one()

    def _list_one(self) -> bool:
        if not self.groups or len(self.ways) >= self.listed:
            return False
        _, _, chance, place, first, path = heapq.heappop(self.groups)
        while place < len(self.steps):
            options = self.steps[place]
            if len(options) > first + 1:
                self.number += 1
                mass = chance + math.log(sum([x[0] for x in options[first + 1 :]]))
                heapq.heappush(self.groups, (-mass, self.number, chance, place, first + 1, path))
            share, size, ids = options[first]
            chance, place, first, path = chance + math.log(share), place + size, 0, (path, ids)
        self.ways.append((chance, _unrolled(path)))
        self.sums.append(self.sums[-1] + math.exp(chance))
        return True

    def _from_groups(self, random: Random) -> tuple[float, bytes]:
        """A way that isn't listed."""
        least = min(self.groups)[0]
        _, _, chance, place, first, path = random.choices(self.groups, [math.exp(least - x[0]) for x in self.groups])[0]
        while place < len(self.steps):
            options = self.steps[place][first:]
            share, size, ids = random.choices(options, [x[0] for x in options])[0]
            chance, place, first, path = chance + math.log(share), place + size, 0, (path, ids)
        return chance, _unrolled(path)

    def drawn(self, aim: float) -> tuple[float, bytes]:
        """The way at a place between 0 and 1, if all ways lie in a row by their probability."""
        while aim >= self.sums[-1] and self._list_one():
            pass
        if aim >= self.sums[-1] and self.groups:
            return self._from_groups(Random(aim))
        return self.ways[min(bisect_right(self.sums, aim), len(self.ways)) - 1]

    def left(self, closed: list[tuple]) -> float:
        """Probability of all ways but the closed ones."""
        listed = sum([math.exp(x[0]) for x in self.ways if x not in closed])
        unlisted = sum([math.exp(x[0]) for x in closed if x not in self.ways])
        return listed + max(0.0, sum([math.exp(-x[0]) for x in self.groups]) - unlisted)

    def other(self, aim: float, closed: list[tuple]) -> tuple[float, bytes] | None:
        """As `drawn`, with the closed ways taken out; None if no other is left."""
        random, aim, place, last = Random(aim), aim * self.left(closed), 0, None
        while place < len(self.ways) or self._list_one():
            if self.ways[place] not in closed:
                last = self.ways[place]
                aim -= math.exp(last[0])
                if aim < 0:
                    return last
            place += 1
        for _ in range(TRIES if self.groups else 0):
            way = self._from_groups(random)
            if way not in closed:
                return way
        if last is None and self.groups:
            every = WordWays(self.steps, math.inf)
            while every.ways[-1] in closed and every._list_one():
                pass
            last = every.ways[-1] if every.ways[-1] not in closed else None
        return last


class LatticeSampler:
    """Draws segmentations by the pieces of a SentencePiece model; unknown characters become their bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = {self.model.id_to_piece(k): (k, -SHARPNESS * math.log(2 - self.model.get_score(k))) for k in _plain_pieces(self.model)}
        self.longest = max(map(len, self.pieces))
        self.bytes = [self.model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self.tree = PieceTree(self.pieces, UNKNOWN_BYTE)
        self.begun = {piece[:size] for piece in self.pieces for size in range(1, len(piece))}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.words: list[str] = []
        self.ways: dict[int, WordWays] = {}
        self.firsts: list[bytes] = []
        self.ends: dict[str, tuple[float, list[tuple]]] = {}
        #: For each word the log probability of its first way and of all others.
        self.chances = np.zeros((1024, 2))

    def _steps(self, word: str) -> list[list[tuple]]:
        totals, steps = [0.0] * (len(word) + 1), [[]] * len(word)
        for place in range(len(word) - 1, -1, -1):
            if len(word) - place <= SHARED_END and word[place:] in self.ends:
                totals[place], steps[place] = self.ends[word[place:]]
                continue
            options = []
            for size in range(1, min(len(word) - place, self.longest) + 1):
                part = word[place : place + size]
                piece = self.pieces.get(part)
                if piece:
                    number, weight = piece
                    options.append((weight + totals[place + size], size, (number,)))
                elif size == 1:
                    raw = tuple(self.bytes[x] for x in part.encode("utf-8", "replace"))
                    options.append((totals[place + 1] + UNKNOWN_BYTE * len(raw), 1, raw))
                elif part not in self.begun:
                    break
            top = max(options)[0]
            total = totals[place] = top + math.log(sum([math.exp(x[0] - top) for x in options]))
            steps[place] = sorted([(max(math.exp(x - total), 1e-300), size, ids) for x, size, ids in options], reverse=True)
            if len(word) - place <= SHARED_END:
                self.ends[word[place:]] = totals[place], steps[place]
        return steps

    def _ways(self, number: int) -> WordWays:
        if number not in self.ways:
            if len(self.ways) >= CACHED_WAYS:
                self.ways.clear()
            self.ways[number] = WordWays(self._steps(self.words[number]))
        return self.ways[number]

    def _learn(self, word: str) -> None:
        number = len(self.words)
        self.words.append(word)
        ways = self._ways(number)
        if number == len(self.chances):
            self.chances = np.concatenate([self.chances, np.zeros_like(self.chances)])
        left = ways.left(ways.ways[:1])
        self.chances[number] = ways.ways[0][0], math.log(left) if left else -math.inf
        self.numbers[word] = number
        self.firsts.append(ways.ways[0][1])

    def _numbered(self, text: str) -> list[int]:
        if len(self.words) > CACHED_WORDS:
            self._forget()
        parts = CHUNK.findall(self.model.normalize(text))
        found = list(map(self.numbers.get, parts))
        if None in found:
            for part in parts:
                if part not in self.numbers:
                    self._learn(part)
            found = list(map(self.numbers.get, parts))
        return found

    def sample(self, text: str, count: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
        """Up to `count` different segmentations as (ids, log probability, chance of being among so many drawn)."""
        words, random = self._numbered(text), np.random.default_rng(seed)
        chances, firsts = self.chances[words], [self.firsts[x] for x in words]
        # Groups that aren't open, by the largest noisy value in them: those that share a segmentation's ways up to a
        # word and take none of the closed ways there.
        waiting: list[tuple] = []
        number = 0

        def noisy(mass, value: float, noise):
            """The largest noisy value of a group, given that it lies below that of a segmentation outside."""
            return mass - np.log(np.exp(np.minimum(700.0, mass - value)) - np.log(noise))

        def completed(begun: list[bytes], chance: float, value: float) -> tuple[float, list[bytes]]:
            """A segmentation that begins like this; all that leave it at a later word wait in groups."""
            nonlocal number
            start = len(begun)
            aims, noise = random.random((2, len(words) - start))
            own, path = chances[start:].copy(), begun + firsts[start:]
            for k in np.flatnonzero(aims >= np.exp(own[:, 0])).tolist():
                way = self._ways(words[start + k]).drawn(aims[k])
                if way[1] != path[start + k]:
                    own[k], path[start + k] = (way[0], math.log1p(-math.exp(way[0]))), way[1]
            ends = chance + np.cumsum(own[:, 0])
            values = noisy(ends - own[:, 0] + own[:, 1], value, np.maximum(noise, 1e-300))
            best = np.argpartition(-values, count)[: count + 1] if len(values) > count + 1 else np.arange(len(values))
            for k in best.tolist():
                if values[k] > -math.inf:
                    number += 1
                    heapq.heappush(waiting, (-values[k], number, start + k, ends[k] - own[k, 0], path, [(own[k, 0], path[start + k])]))
            return (float(ends[-1]) if len(ends) else chance), path

        with np.errstate(divide="ignore"):
            found = [completed([], 0.0, -math.log(-math.log(random.random() or 1e-300)))]
            while waiting and len(found) < count:
                value, _, place, chance, path, closed = heapq.heappop(waiting)
                word = self._ways(words[place])
                way = word.other(random.random(), closed)
                if way is None:
                    continue
                closed = [*closed, way]
                left = word.left(closed)
                if left > 0:
                    number += 1
                    again = noisy(chance + math.log(left), -value, random.random() or 1e-300)
                    heapq.heappush(waiting, (-again, number, place, chance, path, closed))
                found.append(completed([*path[:place], way[1]], chance + way[0], -value))
        limit = -waiting[0][0] if waiting else -math.inf
        return [(np.frombuffer(b"".join(path), dtype=np.int32), chance, 1.0 if chance - limit > 700 else -math.expm1(-math.exp(chance - limit))) for chance, path in found]

    def sample_all(self, texts: list[str], count: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """As `sample` for each text with its own seed, whatever the other texts are."""
        normalized = [self.model.normalize(text) for text in texts]
        parts = _chunks(normalized)
        found = parts.flatten().dictionary_encode()
        if not len(found):
            return [self.sample(text, count, seed) for text, seed in zip(texts, seeds)]
        words = found.indices.to_numpy().astype(np.int64)
        lattices = WordLattices(self.tree, found.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = pc.utf8_length(found.dictionary).to_numpy().astype(np.int64)[words]
        bounds = parts.offsets.to_numpy().astype(np.int64)
        owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
        likeliest = np.exp(np.bincount(owners, lattices.likeliest(lengths, words), len(texts)))
        drawn: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
        randoms = [np.random.default_rng(seed) for seed in seeds]
        waiting = np.flatnonzero(count * likeliest <= COMMON)
        while len(waiting):
            own = np.concatenate([np.arange(bounds[k], bounds[k + 1]) for k in waiting])
            ends = np.cumsum(np.bincount(owners[own], lengths[own], len(texts))[waiting]).astype(np.int64)
            noise = np.concatenate([randoms[k].random(size) for k, size in zip(waiting, np.diff(ends, prepend=0))])
            begins, options = lattices.draw(words[own], lengths[own], noise)
            text = np.searchsorted(ends, begins, side="right")
            chances = np.bincount(text, lattices.chances[options], len(waiting))
            ids, sizes = self._ids(lattices.ids[options], begins, [normalized[k] for k in waiting])
            cuts = np.cumsum(np.bincount(text, sizes, len(waiting))).astype(np.int64)
            for k, chance, way in zip(waiting.tolist(), chances.tolist(), np.split(ids, cuts[:-1])):
                if not any(np.array_equal(way, x) for x, _ in drawn[k]):
                    drawn[k].append((way, chance))
            waiting = np.array([k for k in waiting.tolist() if len(drawn[k]) < count], dtype=np.int64)
        return [
            _with_inclusion(found, random) if found else self.sample(text, count, seed)
            for found, random, text, seed in zip(drawn, randoms, texts, seeds)
        ]

    def _ids(self, ids: np.ndarray, begins: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids with those of its bytes for each unknown character (-1), and how many each one became."""
        sizes, unknown = np.ones(len(ids), dtype=np.int64), np.flatnonzero(ids < 0)
        if len(unknown):
            text = "".join(texts)
            raw = [text[k].encode("utf-8", "replace") for k in begins[unknown].tolist()]
            sizes[unknown] = list(map(len, raw))
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = np.array(self.bytes, dtype=np.int32)[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return ids, sizes

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def _chunks(texts: list[str]) -> pa.ListArray:
    """The words of normalized texts as CHUNK finds them; splitting is faster where single spaces part them."""
    if any(not text or "▁▁" in text or "\0" in text for text in texts):
        return pa.array([CHUNK.findall(text) for text in texts], pa.list_(pa.string()))
    return pc.split_pattern(pa.array([text[0] + text[1:].replace("▁", "\0▁") for text in texts], pa.string()), "\0")


def _with_inclusion(found: list[tuple[np.ndarray, float]], random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """Adds the chance of being among so many drawn, given the largest noisy value of all that weren't.

    exp(-value) of the largest noisy values grows from one draw to the next by an exponential variable, divided by the
    probability that the earlier draws left.
    """
    left = 1 - np.cumsum([0.0, *(math.exp(chance) for _, chance in found)])
    limit = float((random.exponential(size=len(left)) / left).sum())
    return [(ids, chance, -math.expm1(-math.exp(chance) * limit)) for ids, chance in found]


def _unrolled(path: tuple | None) -> bytes:
    parts = []
    while path:
        path, ids = path
        parts.append(ids)
    return array("i", [x for ids in reversed(parts) for x in ids]).tobytes()


class PieceTexts:
    """Decodes many lists of ids at once.

    A plain piece stands for the same text wherever it follows other text, and for its own at the beginning, so both are
    looked up, as are single bytes. Lists with other ids, without text in their first piece or with bytes that make no
    characters go to the model.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = self.model.get_piece_size()
        inner, firsts = [b""] * count, [b""] * count
        for k in _plain_pieces(self.model):
            inner[k], firsts[k] = self.model.id_to_piece(k).replace("▁", " ").encode(), self.model.decode([k]).encode()
        self.bytes = np.array([self.model.is_byte(k) for k in range(count)])
        for k in np.flatnonzero(self.bytes).tolist():
            inner[k] = firsts[k] = bytes([int(self.model.id_to_piece(k)[3:5], 16)])
        self.known, self.begins = (np.array([bool(x) for x in texts]) for texts in (inner, firsts))
        self.texts = pa.array([*inner, *firsts], pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list; null for null."""
        bounds = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]].astype(np.uint32)
        bounds = bounds - bounds[0]
        filled = np.flatnonzero(np.diff(bounds))
        firsts = bounds[filled]
        others = np.zeros(len(lists), dtype=bool)
        others[filled] = ~self.begins[ids[firsts]]
        others[self._owners(bounds, ~self.known[ids])] = True
        places = ids.astype(np.int32)
        places[firsts] += len(self.known)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.texts.take(pa.array(places))), b"")
        try:
            texts.cast(pa.string())
        except pa.ArrowInvalid:
            others[self._owners(bounds, self.bytes[ids])] = True
        if others.any():
            decoded = [self.model.decode(ids[bounds[k] : bounds[k + 1]].tolist()).encode() for k in np.flatnonzero(others)]
            texts = pc.replace_with_mask(texts, pa.array(others), pa.array(decoded, pa.binary()))
        texts = texts.cast(pa.string())
        return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string())) if lists.null_count else texts

    @staticmethod
    def _owners(bounds: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """The lists that the marked ids belong to."""
        return np.searchsorted(bounds, np.flatnonzero(marked), side="right") - 1


def lattice_sampler(path: str) -> LatticeSampler:
    """This worker's sampler of a model file, kept from one task to the next."""
    if path not in _SAMPLERS:
        _SAMPLERS[path] = LatticeSampler(path)
    return _SAMPLERS[path]


def sampled_segmentations(docs: DataFrame, model: str, count: int = SAMPLES, seed: int = 0) -> DataFrame:
    """`count` different segmentations of each text of (doc_id, text), or all if there are fewer, in order drawn.

    The draw depends on the seed, the doc_id and the text alone. A null or empty text has one segmentation, without
    ids; so repeated rows give repeated results, and rows without doc_id share one key.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = lattice_sampler(model)
        for batch in pieces(batches, TOGETHER):
            doc_ids = batch.column("doc_id")
            seeds = [zlib.crc32(f"{seed}:{key}".encode()) for key in doc_ids.to_pylist()]
            found = sampler.sample_all([x or "" for x in batch.column("text").to_pylist()], count, seeds)
            owners = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
            places = np.concatenate([np.arange(len(ways), dtype=np.int32) for ways in found])
            ids, chances, inclusions = zip(*chain.from_iterable(found))
            sizes = np.fromiter(map(len, ids), dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns = [doc_ids.take(owners), places, sizes, chances, inclusions, pa.ListArray.from_arrays(bounds, np.concatenate(ids))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in COLUMNS.split(", ")])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sample, COLUMNS)


def decoded_texts(segmentations: DataFrame, model: str) -> DataFrame:
    """All rows and columns with `decoded`, the text that `ids` stand for; null ids give a null text.

    That is the text as the model normalizes it, so all segmentations of a text decode to the same.
    """
    kept = [x for x in segmentations.columns if x != "decoded"]
    rows = segmentations.select(*[f"`{x}`" for x in kept])
    schema = StructType([*rows.schema.fields, StructField("decoded", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = PieceTexts(model)
        for batch in batches:
            for first in range(0, len(batch), DECODED):
                own = batch.slice(first, DECODED)
                yield pa.RecordBatch.from_arrays([*own.columns, texts.decode(own.column("ids"))], names=[*kept, "decoded"])
        # A waiting worker keeps no memory that other tasks need.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(decode, schema)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document of the documents table, with a checksum of the text they decode to."""
    found = decoded_texts(sampled_segmentations(read_table(spark, folder, "documents"), model_path()), model_path())
    return found.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
