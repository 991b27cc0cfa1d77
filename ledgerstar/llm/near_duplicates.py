"""Near-duplicate documents by SimHash, with links found through tables of pivot distances.

Every fingerprint has a row of Hamming distances to many fixed reference fingerprints, the pivots.
By the triangle inequality two fingerprints within d bits of each other differ by at most d in each
of these distances, so a pair with a larger difference in any of them is discarded before its bits
are compared. Pairs only arise where some blocks of bits are equal: of d + 2 blocks at least two are
untouched by d differing bits, so no link is lost.
"""

from __future__ import annotations

from functools import reduce

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, quoted
from ledgerstar.llm.components import connected_components
from ledgerstar.llm.simhash import block_masks, majority_bits
from ledgerstar.session import checkpoint_root

SHINGLE_WORDS, MAX_BITS, PIVOTS, SEED = 3, 2, 16, 42


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words`` words, A-Z in lower case; words are parted by ASCII white space."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return []
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    return [digest(run, SEED) for run in runs]


def add_fingerprints(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``simhash``, a 64-bit fingerprint as bigint; zero for a null or wordless text."""
    def compute(texts: list[str | None]) -> dict[str, object]:
        hashes: list[int] = []
        sizes = []
        for text in texts:
            own = shingle_hashes(text, words)
            hashes += own
            sizes.append(len(own))
        return {"simhash": majority_bits(hashes, None, sizes).view("int64")}

    return add_columns(docs, compute, [text_col], "simhash bigint")


def pivot_table(fingerprints: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """``fingerprints`` (simhash) with ``p0``, ``p1``, ...: Hamming distances to fixed reference fingerprints."""
    references = [xxhash.xxh64_intdigest(str(i), SEED) - (1 << 63) for i in range(pivots)]
    return fingerprints.select("*", *(F.bit_count(F.col("simhash").bitwiseXOR(F.lit(p))).cast("tinyint").alias(f"p{i}")
                                      for i, p in enumerate(references)))


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """(a, b) with a < b: all pairs of the distinct ``simhash`` values within ``max_bits`` bits."""
    keyed = (pivot_table(fingerprints, pivots)
             .withColumn("mask", F.explode(F.array(*map(F.lit, block_masks(max_bits, max_bits + 2)))))
             .withColumn("block", F.col("simhash").bitwiseAND(F.col("mask"))))
    left, right = keyed.alias("l"), keyed.alias("r")
    near = reduce(lambda x, y: x & y, (F.abs(F.col(f"l.p{i}") - F.col(f"r.p{i}")) <= max_bits for i in range(pivots)))
    exact = F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash"))) <= max_bits
    same = (F.col("l.mask") == F.col("r.mask")) & (F.col("l.block") == F.col("r.block"))
    return (left.join(right, same & (F.col("l.simhash") < F.col("r.simhash")) & near & exact)
            .select(F.col("l.simhash").alias("a"), F.col("r.simhash").alias("b")).distinct())


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, simhash, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is the
    smallest id that links lead to, the row's own included. Equal fingerprints are reduced to one
    before any pair is formed, so large groups of copies cost one row per copy. Rows with a null id
    take part but never name a component; repeated rows are returned as often as they come.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs.select(F.col(quoted(id_col)).alias(id_col), F.col(quoted(text_col)).alias("text")),
                              "text", words).select(id_col, "simhash").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(close_pairs(distinct.select("simhash"), max_bits))
    grouped = distinct.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left")
    single = grouped.where("component is null").select("simhash", F.col("least").alias("component_id"))
    linked = grouped.where("component is not null")
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(named, "component").select("simhash", "component_id")
    return marked.join(single.union(named), "simhash").select(id_col, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows with a null id stay, as no group can be named for them; of rows repeated with the kept id, all stay.
    """
    found = link_near_duplicates(docs, id_col, text_col, words, max_bits)
    extra = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*(F.col(quoted(c)) for c in docs.columns))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row in the ``documents`` table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return link_near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
