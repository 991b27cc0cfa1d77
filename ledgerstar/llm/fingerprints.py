"""SimHash fingerprints of documents, and search within a Hamming radius.

The hash of each term, a pair of neighbouring words, votes on 64 signed bits with a weight that grows
with the logarithm of its frequency. Likeness is the share of equal bits: 1 for equal texts, about a
half for unrelated ones.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, quoted
from ledgerstar.llm.simhash import block_masks, majority_bits


def weighted_terms(text: str | None) -> dict[bytes, int]:
    """Frequencies of neighbouring word pairs in lower case; a lone word is a term itself."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return Counter(map(b" ".join, zip(words, words[1:])) if len(words) > 1 else words)


def fingerprints_of(texts: list[str | None]) -> np.ndarray:
    """64-bit fingerprints as signed numbers; zero for a null or wordless text."""
    hashes: list[int] = []
    weights: list[int] = []
    sizes = []
    digest = xxhash.xxh3_64_intdigest
    for text in texts:
        terms = weighted_terms(text)
        hashes += map(digest, terms)
        weights += map(int.bit_length, terms.values())
        sizes.append(len(terms))
    return majority_bits(hashes, weights, sizes).view("int64")


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as bigint."""
    return add_columns(docs, lambda texts: {name: fingerprints_of(texts)}, [text_col], f"{quoted(name)} bigint")


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprint columns."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int, name: str = "fingerprint") -> DataFrame:
    """(query, found, distance): all distinct fingerprints within ``radius`` bits of each distinct query.

    The bits are cut into two blocks more than the radius. A table per choice of two blocks, keyed by
    their bits, holds every fingerprint; one of the tables has any match under the query's key.
    """
    def tables(df: DataFrame, as_name: str) -> DataFrame:
        masks = F.array(*map(F.lit, block_masks(radius, radius + 2)))
        return (df.select(F.col(quoted(name)).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()
                .withColumn("mask", F.explode(masks)).withColumn("block", F.col(as_name).bitwiseAND(F.col("mask"))))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return (tables(queries, "query").join(tables(fingerprints, "found"), ["mask", "block"]).where(distance <= radius)
            .select("query", "found", distance.alias("distance")).distinct())


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the following row in descending order of the id; the last is followed by the first.

    Rows are cut into ranges that end at ids of the table. The row at such an end also goes, as a
    copy, to the range that it follows, so one shuffle is enough and no range grows with the table.
    Rows with a null id are left out; of repeated ids, the order is that of the columns.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(quoted(id_col)).isNotNull())
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx(quoted(id_col), [i / ranges for i in range(1, ranges + 1)], 20 * ranges),
                    F.max(quoted(id_col))).first()
    edges = np.unique(np.array([*(ends[0] or []), *([] if ends[1] is None else [ends[1]])], dtype=np.int64))
    shared = spark.sparkContext.broadcast(edges)

    def compute(ids: list[int]) -> dict[str, object]:
        own = np.searchsorted(shared.value, np.array(ids, dtype=np.int64))
        at_end = shared.value[own] == ids
        return {"range": [[int(r), int(r + 1) % len(shared.value)] if end else [int(r)] for r, end in zip(own, at_end)]}

    placed = (add_columns(docs, compute, [id_col], "range array<bigint>")
              .select("*", F.posexplode("range").alias("copy", "in_range")))
    order = Window.partitionBy("in_range").orderBy("copy", F.col(quoted(id_col)).desc(), *map(quoted, columns))
    following = [F.lead(quoted(c)).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("*", *following).where("copy = 0").drop("copy", "in_range", "range")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint next to those of an edited version and of the next document.

    The edited text ends in the beginning of the next document, in descending order of doc_id, in place of its own last third.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(add_fingerprint(texts), "doc_id", ["text", "fingerprint"])
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    changed = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - changed),
                      F.substring("next_text", F.lit(1), changed))
    rows = rows.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = add_fingerprint(rows, "edited", "edited_fingerprint")
    as_hex = lambda c: F.lower(F.lpad(F.hex(c), 16, "0")).alias(c)
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_hex("fingerprint"),
                       as_hex("edited_fingerprint"), likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))


def run_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every row in ``documents``, compared with an edited version and the next document."""
    return compare_with_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
