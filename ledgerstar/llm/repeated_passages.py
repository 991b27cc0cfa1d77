"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of each text. Of every few word starts in a row, the text is cut at the
one with the smallest hash. So a cut depends on the words around it alone, a passage is cut alike wherever
it stands, and no stretch of words goes without a cut. Chunks are deduplicated by digest: the first occurrence stays, by
document id and place, and later ones in other documents count as repeated. Repeated chunks in a row make up a passage.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, quoted

WINDOW = 7  # word starts in a row, of which one at least is a cut
HASHED_BYTES = 8
# The ends of a passage lie in chunks that also hold other text: at most a window of words at either end, and
# the three more that the first hash can reach back. Any passage of 37 words keeps this many in whole chunks.
MIN_WORDS = 20
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def _spaces(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def cut_points(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Ends of the chunks of UTF-8 bytes: the word start with the smallest hash of each ``window`` in a row.

    Kana and Chinese characters count as word starts. The end of the text is always a cut.
    """
    spaces = _spaces(data)
    starts = np.flatnonzero((spaces[:-1] & ~spaces[1:]) | (data[1:] - np.uint8(0xE3) < 7)) + 1
    if len(starts) < window:
        return np.array([len(data)])
    rolled = _GEAR[data]
    step = 1
    while step < HASHED_BYTES:  # doubles the bytes that each position's hash covers
        rolled[step:] += rolled[:-step] << np.uint32(step)
        step *= 2
    # The first of equal hashes counts as the smallest.
    least = rolled[starts - 1].astype(np.uint64) << np.uint64(32) | np.arange(len(starts), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.append(starts[chosen[np.diff(chosen, prepend=-1) > 0]], len(data))


def _digests(raw: bytes, edges: list[int]) -> list[int]:
    """A digest of each chunk with the bytes before it that decided on its start.

    So a single word beside a passage does not count as a part of it for standing somewhere else too. A chunk
    that repeats the one before it also tells how often, up to ``MIN_WORDS`` times: else a text of one word
    over and over would equal any other that has the word a few times.
    """
    out, last, times = [], None, 0
    for a, b in zip(edges, edges[1:]):
        chunk = raw[max(0, a - HASHED_BYTES):b]
        digest = xxhash.xxh3_64_intdigest(chunk)
        times = min(times + 1, MIN_WORDS) if digest == last else 0
        last = digest
        out.append(xxhash.xxh3_64_intdigest(chunk, times) if times else digest)
    return out


def chunk_texts(texts: list[str | None], window: int = WINDOW) -> pa.Array:
    """Per text a list of (digest, start, end, words): chunks that together make it up, places in code points."""
    digests: list[int] = []
    starts, ends, words, sizes = [], [], [], [0]
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if not raw:
            sizes.append(0)
            continue
        data = np.frombuffer(raw, dtype=np.uint8)
        cuts = cut_points(data, window)
        edges = [0, *cuts.tolist()]
        digests += _digests(raw, edges)
        begun = np.cumsum((data & 0xC0) != 0x80)[cuts - 1]
        starts.append(np.concatenate([[0], begun[:-1]]))
        ends.append(begun)
        words.append(np.diff(np.cumsum(_spaces(data))[cuts - 1], prepend=0))
        sizes.append(len(cuts))
    flat = lambda parts: pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.int32))
    chunks = pa.StructArray.from_arrays([pa.array(np.array(digests, dtype=np.uint64).view(np.int64)), flat(starts), flat(ends), flat(words)],
                                        names=["digest", "start", "end", "words"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), chunks)


def joined_runs(chunks: list[tuple[int, int, int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """(start, end, first document) of each run of adjoining (start, end, words, first document) with enough words."""
    runs: list[tuple[list[int], Counter]] = []
    for start, end, words, first in sorted(chunks):
        if not runs or runs[-1][0][1] != start:
            runs.append(([start, end], Counter()))
        runs[-1][0][1] = end
        runs[-1][1][first] += words
    return [(start, end, min(held, key=lambda first: (-held[first], first)))
            for (start, end), held in runs if held.total() >= min_words]


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, passages) of each document with passages that stand in a document with a smaller id.

    ``passages`` holds start and end (code points, end exclusive) and ``first_id``, the document
    that holds the first copy of most of the passage. Documents without one give no row, nor do null texts or rows
    with a null id; rows with the same id count as one document.
    """
    def compute(texts: list[str | None]) -> dict[str, object]:
        return {"chunks": chunk_texts(texts)}

    chunks = (add_columns(docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
                          .where("id is not null and text is not null"), compute, ["text"],
                          "chunks array<struct<digest:bigint,start:int,end:int,words:int>>")
              .select("id", F.explode("chunks").alias("c")).select("id", "c.*"))
    # One row per digest leaves each task, however often a chunk occurs.
    shared = (chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
              .where("first_id < last_id").select("digest", "first_id"))
    repeated = (chunks.join(shared, "digest").where("id > first_id")
                .groupBy("id").agg(F.collect_set(F.struct("start", "end", "words", "first_id")).alias("chunks")))

    def join_runs(lists: list[list[dict]]) -> dict[str, object]:
        return {"passages": [joined_runs([tuple(c.values()) for c in own], min_words) for own in lists]}

    return (add_columns(repeated, join_runs, ["chunks"], "passages array<struct<start:bigint,end:bigint,first_id:bigint>>")
            .where(F.size("passages") > 0).select(F.col("id").alias(id_col), "passages"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; the first document with a passage keeps it."""
    found = find_repeats(docs, id_col, text_col, min_words).withColumnRenamed("passages", "_to_cut")

    def compute(texts: list[str | None], passages: list[list[dict] | None]) -> dict[str, object]:
        return {text_col: [text if not own else _without(text, own) for text, own in zip(texts, passages)]}

    cut = add_columns(docs.join(found, id_col, "left"), compute, [text_col, "_to_cut"], f"{quoted(text_col)} string")
    return cut.select(*(F.col(quoted(c)) for c in docs.columns))


def _without(text: str | None, passages: list[dict]) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for passage in passages:
        parts.append(text[at:passage["start"]])
        at = passage["end"]
    return "".join(parts) + text[at:]


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of ``documents`` that repeat passages of others: those documents, the places and their length."""
    found = find_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.array_sort(F.array_distinct("passages.first_id")).alias("first_doc_ids"), "passages",
                        F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"]).alias("repeated_chars"))
