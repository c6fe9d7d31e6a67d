"""Token ids in files: blocks of one concatenated id array with Elias-Fano coded document ends.

A store is a Parquet folder with one row per block of documents in ascending
``doc_id`` order. Spark's own writer commits the files, so a lost executor leaves no
half-written block. A block holds

* ``shard``: a range of ``doc_id``, numbered in ascending order;
* ``before``: how many ids earlier blocks of its shard hold;
* ``doc_ids``: ids of its documents;
* ``ids``: the token ids of all its documents, little-endian, ``width`` bytes each;
* ``low_bits``, ``low``, ``high``, ``marks``: where each document ends, see :class:`EliasFano`.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versus.llm.tables import slices
from versus.llm.tokens import PieceEncoder, encoder

# Token ids in a block, give or take one document.
BLOCK = 1 << 20
STORE_SCHEMA = "shard int, before long, doc_ids array<long>, width int, ids binary, low_bits int, low binary, high binary, marks array<int>"


@dataclass
class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(largest / length)`` bits a value.

    The low bits of each value lie packed in ``low``. The rest is written in unary in
    ``high``: value i sets bit ``(value >> low_bits) + i``. ``marks`` holds the place
    of every 256th set bit, so ``select`` reads a small part of ``high``.
    """

    low_bits: int
    low: bytes
    high: bytes
    marks: np.ndarray

    EVERY = 256

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        return cls(low_bits, pack(low.ravel()), pack(high), places[:: cls.EVERY].astype(np.int32))

    def _low(self, i: int, n: int) -> np.ndarray:
        """Low parts of ``n`` values from number ``i`` on."""
        first, last = i * self.low_bits, (i + n) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : last // 8 + 1], bitorder="little")
        bits = bits[first % 8 :][: last - first].reshape(n, self.low_bits)
        return (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value number ``i``, counted from 0."""
        mark = int(self.marks[i // self.EVERY])
        end = int(self.marks[i // self.EVERY + 1]) if i // self.EVERY + 1 < len(self.marks) else len(self.high) * 8
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[mark // 8 : end // 8 + 1], bitorder="little")
        bits[: mark % 8] = 0
        place = mark // 8 * 8 + int(np.flatnonzero(bits)[i % self.EVERY])
        return (place - i << self.low_bits) + int(self._low(i, 1)[0])

    def decode(self, n: int) -> np.ndarray:
        """All ``n`` values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        return (places - np.arange(n) << self.low_bits) + self._low(0, n)


def write_token_store(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every ``text`` of ``docs``, append ``end_id`` to each, and write a new store at ``path``.

    ``definition`` is the JSON text of a tokenizer as :class:`PieceEncoder` takes it. A
    null text is empty and has the end id alone. Rows without ``doc_id`` come first; rows that
    repeat one lie side by side. Other columns are not read.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    borders = docs.select("doc_id").approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    borders = np.unique(np.array(borders, np.float64))

    def encode(batches):
        pieces = encoder(PieceEncoder, definition)
        width = 2 if max(pieces.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        for batch in slices(batches):
            ids = [np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() + end for x in pieces.ids(batch.column("text").cast(pa.binary()).to_pylist())]
            places = np.array(batch.column("doc_id").fill_null(-(1 << 63)), np.float64)
            shard = np.searchsorted(borders, places, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), batch.column("doc_id"), pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                names=["shard", "doc_id", "width", "ids"],
            )

    def blocks(batches):
        held: list = []

        def block(before):
            width, sizes = held[0][2], [len(x[3]) for x in held]
            ends = EliasFano.encode(np.cumsum(sizes) // width)
            row = {
                "shard": held[0][0], "before": before, "doc_ids": [x[1] for x in held], "width": width, "ids": b"".join(x[3] for x in held),
                "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "marks": ends.marks.tolist(),
            }
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        before = size = 0
        for batch in slices(batches, "ids"):
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "width", "ids"))):
                if held and (size >= BLOCK or held[0][0] != row[0]):
                    same = held[0][0] == row[0]
                    yield block(before)
                    before, size = before + size if same else 0, 0
                held.append(row)
                size += len(row[3]) // row[2]
        if held:
            yield block(before)

    arrow_schema = pa.schema([
        ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()), ("ids", pa.binary()),
        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("marks", pa.list_(pa.int32())),
    ])
    encoded = docs.mapInArrow(encode, "shard int, doc_id long, width int, ids binary")
    ordered = encoded.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "ids")
    written = ordered.mapInArrow(blocks, STORE_SCHEMA).write
    # Every block is different, so looking for repeated values would be in vain.
    written.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store at ``path``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers."""
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    sizes = store.groupBy("shard").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: as many as the writing job had partitions, whatever the number of documents.
    starts = F.broadcast(sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))

    def run(batches):
        for batch in slices(batches, "ids"):
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                ends = EliasFano(row["low_bits"], row["low"], row["high"], np.array(row["marks"])).decode(n)
                starts = np.r_[0, ends[:-1]]
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return store.join(starts, "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents of the store at ``path`` whose ``doc_id`` is in ``wanted``.

    Only blocks that hold one of them are read, and in these only the boundaries next to them are looked up.
    Ids that the store lacks give no row; an id that several documents share gives one row for each.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    places = store.select("shard", "before", F.posexplode("doc_ids").alias("place", "doc_id"))
    found = places.join(wanted.select("doc_id").distinct(), "doc_id").groupBy("shard", "before").agg(F.collect_list("place").alias("places"))

    def run(batches):
        for batch in slices(batches, "ids"):
            for row in batch.to_pylist():
                ends = EliasFano(row["low_bits"], row["low"], row["high"], np.array(row["marks"]))
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                parts = [ids[ends.select(i - 1) if i else 0 : ends.select(i)].astype(np.int64) for i in row["places"]]
                doc_ids = [row["doc_ids"][i] for i in row["places"]]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(parts, pa.list_(pa.int64()))], names=["doc_id", "ids"])

    return store.join(found, ["shard", "before"]).mapInArrow(run, "doc_id long, ids array<long>")
