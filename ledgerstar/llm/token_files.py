"""Token ids of documents as searchable binary files.

The documents are laid out in ascending id order over shards, one file each. A file holds blocks of whole
documents; the ids of a block are a wavelet matrix, so that single tokens, counts and occurrences can be
looked up in the packed bit-planes. The files are Parquet, which Spark commits as a whole: a lost executor
leaves no half-written shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.columns import held, quoted
from ledgerstar.llm.wavelet import WaveletMatrix
from ledgerstar.llm.word_codec import WordCodec, read_tokenizer
from ledgerstar.session import new_work_dir

END_ID = 1
# A block is closed once it holds so many tokens; a longer document makes a block of its own size.
BLOCK_TOKENS = 1 << 17
BLOCK_SCHEMA = ("shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, "
                "planes binary, ranks binary, zeros binary")
_BLOCK = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int64())), ("planes", pa.binary()), ("ranks", pa.binary()), ("zeros", pa.binary())])


def _block(shard: int, start: int, doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """One row of a file. ``start``: tokens of the shard before the block; ``ends``: where each document ends in it."""
    ends = np.cumsum([len(i) for i in ids])
    matrix = WaveletMatrix.build(np.concatenate(ids), bits)
    row = {"shard": shard, "start": start, "n_tokens": int(ends[-1]), "doc_ids": doc_ids, "ends": ends.tolist(),
           "planes": matrix.planes.tobytes(), "ranks": matrix.ranks.tobytes(), "zeros": matrix.zeros.tobytes()}
    return pa.RecordBatch.from_pylist([row], schema=_BLOCK)


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode each whole text, append ``end_id`` and write all ids to new files under ``path``.

    The order is by id, rows without one first, then by a hash of the text, so that rows with the same id
    also have a fixed order. A null or empty text has the end id only. Other columns are left out.
    ``tokenizer_path`` is a file of the tokenizers library, by default the one that TOKENIZER_DIR holds.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    shared, key = docs.sparkSession.sparkContext.broadcast(tokenizer), hash(tokenizer)
    order = ["_id", "_tie"]
    rows = (docs.select(F.col(quoted(id_col)).cast("bigint").alias("_id"), F.col(quoted(text_col)).alias("_text"))
            .withColumn("_tie", F.xxhash64("_text")).repartitionByRange(*order).sortWithinPartitions(*order))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = held(("words", key), lambda: WordCodec(shared.value))
        bits = max(codec.size - 1, end_id).bit_length()
        shard, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        end = np.array([end_id], dtype=np.int32)
        for batch in batches:
            for doc_id, text in zip(batch["_id"].to_pylist(), batch["_text"]):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([codec.encode(text.as_py()), end]))
                size += len(ids[-1])
                if size >= block_tokens:
                    yield _block(shard, start, doc_ids, ids, bits)
                    start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield _block(shard, start, doc_ids, ids, bits)

    rows.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of all files with ``start`` counted from the first token of the first file."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file: their number is that of the tasks that wrote them.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("start") + F.col("_before")).drop("_before")


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.load(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, tokens) of every document in the files: the number of ids before it over all files,
    and its own ids, the end id included, as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = _matrix(row).values().astype("<u4").tobytes()
                edges = [0, *row["ends"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + e for e in edges[:-1]], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(edges, edges[1:])], pa.binary())], schema=schema)

    return _placed_blocks(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, tokens binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, place) of every occurrence of a token id; ``place`` counts from 0 within its document.

    The bit-planes are searched as they are: only blocks that hold the token are followed any further.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64())])

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                places = np.array(_matrix(row).places(token), dtype=np.int64)
                edges = np.array([0, *row["ends"]])
                doc = np.searchsorted(edges, places, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][d] for d in doc.tolist()], pa.int64()),
                                                  pa.array(places - edges[doc])], schema=schema)

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(occurrences, "doc_id bigint, place bigint")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often a token id occurs in the files, by counting in the bit-planes."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_matrix(batch.slice(i, 1).to_pylist()[0]).count(token) for i in range(len(batch))]
            yield pa.RecordBatch.from_pydict({"n": pa.array(found, pa.int64())})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    return blocks.mapInArrow(counts, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def summarise_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from token files."""
    return documents.select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                            F.crc32("tokens").alias("ids_crc32"))


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and tell where each document lies in them, with a checksum."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
    return summarise_documents(read_documents(spark, path))
