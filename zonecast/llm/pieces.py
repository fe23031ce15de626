"""SentencePiece encoding and decoding over a table of distinct marked words.

A marked word is a run of spaces with the letters behind it. If no piece of the model reaches from a
letter into the next space, marked words are segmented independently, and each distinct one needs it only once.
Texts are read in blocks. A block numbers its different words and keeps its texts as word numbers. The
words of all blocks meet in an exchange by word, where the model segments each word once; their ids
return to the blocks and take the places of the numbers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: A block has this many bytes of text or a single longer text, so that a task can hold it.
BLOCK_BYTES = 1 << 23
_further_space = re.compile("(?<= ) |^ ")


@lru_cache(maxsize=1)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The model file, if texts can be cut before every run of spaces without changing their pieces."""
    model = Path(path).read_bytes()
    loaded = processor(model)
    if any(re.search(f"[^{MARK}]{MARK}", loaded.id_to_piece(i)) for i in range(loaded.vocab_size())):
        raise ValueError("the model has pieces that reach into the next word")
    if loaded.normalize(" ﬁ  A ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}A{MARK}":
        raise ValueError("the model changes texts before it cuts them, or marks no first word")
    return model


def one_space_a_word(text: str | None) -> str | None:
    """The text with a single space before each marked word but the first. The model puts a mark before
    the text and reads spaces as marks, so the further spaces of a run are written as marks."""
    if not text:
        return None
    if MARK in text:
        text = text.replace(MARK, " ")
    return _further_space.sub(MARK, text) if "  " in text or text[0] == " " else text


def segment(words: list[str], model: bytes) -> list[list[int]]:
    """The piece ids of each marked word, given without its first mark."""
    lone = [processor(model).piece_to_id(MARK)]
    return [ids or lone for ids in processor(model).encode(words, num_threads=1)]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest byte of all first, then the next."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


class Block:
    """A batch of texts as ``numbers`` of their marked ``words``, of which each text has ``sizes``. The words
    are split into parts by their hash and numbered in that order; ``digest`` tells them from other words."""

    def __init__(self, texts: pa.Array, parts: int):
        texts = pc.split_pattern(pa.array(map(one_space_a_word, texts.to_pylist()), pa.string()), " ")
        self.sizes = pc.fill_null(pc.list_value_length(texts), 0).cast(pa.int32())
        found = texts.flatten().dictionary_encode()
        hashes = pd.util.hash_array(found.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        self.part = (hashes % np.uint64(parts)).astype(np.int32)
        order = np.argsort(self.part, kind="stable")
        place = np.empty(len(order), dtype=np.uint32)
        place[order] = np.arange(len(order))
        self.part, self.words = self.part[order], found.dictionary.take(pa.array(order))
        self.numbers = place[found.indices.to_numpy()]
        self.digest = int((hashes[order] * np.arange(1, 2 * len(order), 2, dtype=np.uint64)).sum().view(np.int64))


def _slices(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in blocks."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // block_bytes)) + 1), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if low < high:
            yield batch.slice(low, high - low)


def _map_blocks(docs: DataFrame, parts: int, block_bytes: int, describe, schema: T.StructType) -> DataFrame:
    """``describe(block, batch)`` of every block, with the block's key."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in (rows for batch in batches for rows in _slices(batch, block_bytes)):
            block = Block(rows.column("text"), parts)
            columns = describe(block, rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(columns[0]), number)), pa.array(np.full(len(columns[0]), block.digest)), *columns], schema=arrow)
            number += 1

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("digest", T.LongType()), *schema.fields])
    arrow = to_arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _one(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _texts_of(block: Block, batch: pa.RecordBatch) -> list[pa.Array]:
    return [_one(batch.column("doc_id")), _one(block.sizes), pa.array([pack(block.numbers)], pa.binary())]


def _words_of(block: Block, batch: pa.RecordBatch) -> list[pa.Array]:
    parts, first = np.unique(block.part, return_index=True)
    words = block.words.to_numpy(zero_copy_only=False)
    return [pa.array(parts), pa.array([zstandard.compress(" ".join(group).encode()) for group in np.split(words, first[1:])][:len(parts)], pa.binary())]


def encode(docs: DataFrame, model_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of the whole text, for each row of ``docs`` (``doc_id``, ``text``).

    The ids are those that the library gives for the text, without begin or end ids. A null or
    empty text has none. Rows are told apart by their place, so repeated and null ids stay apart.
    Other columns are ignored. ``docs`` is read twice, which takes less disk than to keep its word
    numbers. It must give its rows in the same order both times, as a stored table does; the job
    fails if it doesn't."""
    model = read_model(model_path)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_field = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    texts = _map_blocks(docs, parts, block_bytes, _texts_of, T.StructType([
        T.StructField("doc_id", T.ArrayType(id_field.dataType)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("numbers", T.BinaryType())]))
    words = _map_blocks(docs, parts, block_bytes, _words_of, T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("words", T.BinaryType())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}  # the words of one part
        for batch in batches:
            lengths, found = [], []
            for words in batch.column("words"):
                words = zstandard.decompress(words.as_py()).decode().split(" ")
                fresh = [w for w in words if w not in known]
                known.update(zip(fresh, segment(fresh, model)))
                ids = [known[w] for w in words]
                lengths.append(pack(np.fromiter(map(len, ids), dtype=np.uint32)))
                found.append(pack(np.fromiter((i for word in ids for i in word), dtype=np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keys), pa.array(lengths, pa.binary()), pa.array(found, pa.binary())], [*keys, "lengths", "ids"])

    keys = ["block", "digest", "part"]
    pieces = words.repartition(parts, "part").mapInArrow(look_up, "block long, digest long, part int, lengths binary, ids binary")

    schema = T.StructType([id_field, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def put_back(texts: pa.Table, pieces: pa.Table) -> pa.Table:
        if not texts.num_rows:
            raise ValueError("the texts came in another order when they were read again")
        pieces = pieces.sort_by("part")
        lengths, ids = ([unpack(p.as_py()) for p in pieces.column(c)] for c in ("lengths", "ids"))
        lengths, ids = (np.concatenate([np.zeros(0, dtype=np.uint32), *x]).astype(np.int32) for x in (lengths, ids))
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        numbers, sizes = unpack(texts["numbers"][0].as_py()), texts["sizes"][0].values.to_numpy()
        values, counts = [], [0]
        for words in np.split(numbers, np.cumsum(sizes[:-1], dtype=np.int64)):
            count = lengths[words]
            upto = np.cumsum(count)
            values.append(ids[np.repeat(starts[words] - upto + count, count) + np.arange(count.sum(), dtype=np.int32)])
            counts.append(len(values[-1]))
        offsets = pa.array(np.cumsum(counts).astype(np.int32))
        return pa.table([texts["doc_id"][0].values, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))], ["doc_id", "ids"])

    return texts.groupBy("block", "digest").cogroup(pieces.groupBy("block", "digest")).applyInArrow(put_back, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``ids``. Null ids decode to the empty text."""
    model = Path(model_path).read_bytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(low, 512) for batch in batches for low in range(0, batch.num_rows, 512)):
            texts = [processor(model).decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    kept = encoded.drop("decoded")
    return kept.mapInArrow(read, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def token_table(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How many pieces every document has, and digests of their ids and of the text they decode to. The
    model is by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path), model_path)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
