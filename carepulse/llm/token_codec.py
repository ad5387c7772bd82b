"""A compressed file format for token ids: static range asymmetric numeral systems over shared frequency tables.

Documents lie in ascending order of doc_id in blocks of about BLOCK_TOKENS ids. A block is a row of its own with
everything but the frequency table, which lies beside the blocks and which all of them share: its documents and their lengths, interleaved coder states,
the code words, checkpoints from which decoding can start halfway, and a checksum of the ids. Blocks can therefore be
read in any order and by any number of tasks.

The ids of a block are dealt to lanes in turn. One step codes one id of every lane, which numpy does at once.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tokens import tokenizer_path, word_encoder
from carepulse.sources.tables import read_table, stored, workspace

BLOCK_TOKENS = 1 << 20
LANES = 1024
CHECKPOINT_STEPS = 256
PRECISION = 22
END_OF_DOCUMENT = 1

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
BLOCK_COLUMNS = "shard int, block int, first_token long, doc_ids array<long>, lengths array<long>, n_ids long, lanes int, words binary, states binary, checkpoints binary, crc32 long"


@dataclass(frozen=True)
class FrequencyTable:
    """Shares of 2**PRECISION for every id that occurs, at least one each."""

    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        room = (1 << PRECISION) - len(ids)
        if room < 0:
            raise ValueError(f"more than {1 << PRECISION} different ids")
        shares = 1 + np.floor(counts / max(1.0, counts.sum()) * room).astype(np.int64)
        if len(shares):
            shares[np.argmax(shares)] += (1 << PRECISION) - shares.sum()
        return cls(ids, shares.astype(np.uint64))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.shares) - self.shares

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where each of the ids lies in the table."""
        known = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int32)
        known[self.ids] = np.arange(len(self.ids))
        return known[ids]


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code words, final states and checkpoints of a block's ids."""
    lanes = int(min(LANES, 1 << max(0, (len(ids) // 64).bit_length() - 1)))
    steps = -(-len(ids) // lanes)
    places = table.places(ids)
    filler = int(np.argmax(table.shares))
    places = np.concatenate([places, np.full(steps * lanes - len(ids), filler)]).reshape(steps, lanes)
    shares, starts = table.shares[places], table.starts()[places]
    bits, limit = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    state = np.full(lanes, _LOW)
    words, checkpoints, length = [], [], 0
    for step in range(steps - 1, -1, -1):
        share = shares[step]
        full = state >= share << limit
        if full.any():
            words.append(state[full].astype("<u4"))
            length += len(words[-1])
            state[full] >>= _WORD
        whole, rest = np.divmod(state, share)
        state = (whole << bits) + rest + starts[step]
        if step and step % CHECKPOINT_STEPS == 0:
            checkpoints.append((length, state.copy()))
    marks = [np.concatenate([[np.uint64(length - at)], states]) for at, states in reversed(checkpoints)]
    return {
        "n_ids": len(ids), "lanes": lanes, "words": b"".join(x.tobytes() for x in reversed(words)), "states": state.tobytes(),
        "checkpoints": np.concatenate(marks).tobytes() if marks else b"", "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
    }


class BlockDecoder:
    """Decodes whole blocks or runs of ids within them."""

    def __init__(self, table: FrequencyTable):
        self.table, self.starts = table, table.starts()
        self.slots = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.shares.astype(np.int64))

    def decode(self, block, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids first to last of a block, from the nearest checkpoint on; a whole block is held against its checksum."""
        last = block["n_ids"] if last is None else last
        lanes = block["lanes"]
        words = np.frombuffer(block["words"], dtype="<u4").astype(np.uint64)
        state, at = np.frombuffer(block["states"], dtype=np.uint64).copy(), 0
        begin = first // lanes // CHECKPOINT_STEPS
        if begin:
            mark = np.frombuffer(block["checkpoints"], dtype=np.uint64).reshape(-1, lanes + 1)[begin - 1]
            at, state = int(mark[0]), mark[1:].copy()
        begin *= CHECKPOINT_STEPS
        places = np.empty((max(0, -(-last // lanes) - begin), lanes), dtype=np.int32)
        mask, bits = np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
        for step in range(len(places)):
            slot = state & mask
            own = places[step] = self.slots[slot.astype(np.int64)]
            state = self.table.shares[own] * (state >> bits) + slot - self.starts[own]
            low = np.flatnonzero(state < _LOW)
            if len(low):
                state[low] = (state[low] << _WORD) | words[at : at + len(low)]
                at += len(low)
        ids = self.table.ids[places.ravel()[first - begin * lanes : last - begin * lanes]]
        if first == 0 and last == block["n_ids"] and zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids is damaged: its checksum doesn't match")
        return ids


def _id_type(tokenizer: str, end: int) -> str:
    """The narrowest number type that holds all ids of a tokenizer."""
    return "<u2" if max(word_encoder(tokenizer).tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4"


def _tokenized(docs: DataFrame, tokenizer: str, end: int, kind: str) -> DataFrame:
    """The ids of each document, and for each task a row without ids that counts them."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last = word_encoder(tokenizer), end.to_bytes(4, "little")
        total = np.zeros(0, dtype=np.int64)
        for frame in frames:
            ids = [np.frombuffer(encoder.encode(x) + last, dtype="<u4").astype(kind) for x in frame["text"]]
            own = np.bincount(np.concatenate(ids)) if ids else total
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": [x.tobytes() for x in ids], "counts": None})
        yield pd.DataFrame({"doc_id": pd.array([None], dtype="Int64"), "ids": None, "counts": [total.tobytes()]})

    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return known.mapInPandas(encode, "doc_id long, ids binary, counts binary")


def _frequencies(counts: DataFrame) -> FrequencyTable:
    """Counts of all ids of the corpus; the driver gets one row per id of the vocabulary."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame["counts"]:
                own = np.frombuffer(row, dtype=np.int64)
                yield pd.DataFrame({"id": np.flatnonzero(own), "count": own[own > 0]})

    found = counts.mapInPandas(listed, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    return FrequencyTable.of_counts(found["id"].to_numpy(dtype=np.int64), found["count"].to_numpy(dtype=np.int64))


def write_token_file(docs: DataFrame, tokenizer: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode all documents of (doc_id, text) and write their ids in ascending order of doc_id.

    The folder then holds `frequencies`, the table that all blocks share, and `blocks`: all that is needed to read the
    ids again. Every document ends with the id `end`; a null or empty text is that id alone. Rows without doc_id have no
    place in the order and are left out; repeated rows are all kept, next to each other.
    """
    spark, kind = docs.sparkSession, _id_type(tokenizer, end)
    tokens = stored(_tokenized(docs, tokenizer, end, kind), "token-ids")
    table = _frequencies(tokens.select("counts").where("counts is not null"))
    shares = pd.DataFrame({"id": table.ids.astype(np.int64), "share": table.shares.astype(np.int64)})
    spark.createDataFrame(shares, "id long, share long").write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, first, width = 0, 0, np.dtype(kind).itemsize
        doc_ids, parts, held = [], [], 0

        def block() -> pd.DataFrame:
            nonlocal number, first, doc_ids, parts, held
            row = {"shard": shard, "block": number, "first_token": first, "doc_ids": doc_ids, "lengths": [len(x) // width for x in parts]}
            row |= encode_block(np.frombuffer(b"".join(parts), dtype=kind).astype(np.uint32), shared.value)
            number, first = number + 1, first + held
            doc_ids, parts, held = [], [], 0
            return pd.DataFrame([row])

        for frame in frames:
            for shard, doc_id, ids in zip(frame["shard"], frame["doc_id"], frame["ids"]):
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids) // width
                if held >= BLOCK_TOKENS:
                    yield block()
        if parts:
            yield block()

    ordered = tokens.select("doc_id", "ids").where("ids is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
    ordered.mapInPandas(blocks, BLOCK_COLUMNS).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a written file: doc_id, start (ids before it in the whole file), n_tokens, and its decoded ids."""
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks")
    shares = spark.read.schema("id long, share long").parquet(f"{path}/frequencies").toPandas().sort_values("id")
    table = FrequencyTable(shares["id"].to_numpy(dtype=np.uint32), shares["share"].to_numpy(dtype=np.uint64))
    sizes = {x["shard"]: x["size"] for x in blocks.groupBy("shard").agg(F.sum("n_ids").alias("size")).collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[k] for k in sorted(sizes))]).tolist()))
    shared = spark.sparkContext.broadcast((table, before))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, before = shared.value
        decoder = BlockDecoder(table)
        for frame in frames:
            for block in frame.to_dict("records"):
                ids = decoder.decode(block).astype("<u4")
                lengths = np.asarray(block["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                own = [ids[a:z].tobytes() for a, z in zip(ends - lengths, ends)]
                start = before[block["shard"]] + block["first_token"] + ends - lengths
                yield pd.DataFrame({"doc_id": block["doc_ids"], "start": start, "n_tokens": lengths, "ids": own})

    return blocks.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table written as token blocks and read back: place, length and checksum of each document."""
    path = f"{workspace(spark).rstrip('/')}/token-file-{uuid.uuid4().hex}"
    write_token_file(read_table(spark, folder, "documents"), tokenizer_path(), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
