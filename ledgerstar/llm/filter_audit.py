"""How document filters interact: what each one removes under every order of applying them.

A document is a mask of the filters that it fails. Orders are ranked as their Lehmer codes count them,
that is, alphabetically. All orders that begin with the same filters then have ranks in a row, and in
these a mask is removed at the same step. So its count is added where each such run begins and taken
away where it ends, and sums over the ranks give every order's figures at once, however many documents
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.columns import quoted

_WORD = r"([^\x20\x09-\x0D]+)"
# Each letter names a filter of whole texts; a document fails it if the condition holds.
FILTERS = "ABCDE"
_MEASURES = ("documents", "good", "toxic")


def removal_runs(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank after the last) of all runs of orders that remove a mask at the same step.

    The order's filters before that step are none of the mask's, and the one at the step is.
    """
    def extend(begun: tuple[int, ...], rank: int) -> Iterator[tuple[int, int, int, int]]:
        left = [f for f in range(filters) if f not in begun]
        width = factorial(len(left) - 1)
        for digit, last in enumerate(left):  # the digit of the Lehmer code
            first = rank + digit * width
            others = [f for f in left if f != last]
            for chosen in range(1 << len(others)):
                mask = 1 << last | sum(1 << f for i, f in enumerate(others) if chosen >> i & 1)
                yield mask, len(begun) + 1, first, first + width
            if others:
                yield from extend((*begun, last), first)

    yield from extend((), 0)


def audit_part(counts: np.ndarray, filters: str) -> pd.DataFrame:
    """Figures of every order and step from the ``counts`` of one part: per mask, a column per measure."""
    n = len(filters)
    mask, step, first, last = np.array(list(removal_runs(n))).T
    changes = np.zeros((n, factorial(n) + 1, counts.shape[1]), dtype=np.int64)
    np.add.at(changes, (step - 1, first), counts[mask])
    np.subtract.at(changes, (step - 1, last), counts[mask])
    removed = changes.cumsum(axis=1)[:, :-1]  # by step, order and measure
    orders = np.array(list(permutations(range(n))))
    at_step = orders.T  # the filter of each step and order
    masks = np.arange(1 << n)
    failing = np.array([counts[masks >> f & 1 == 1, 0].sum() for f in range(n)])
    own = removed[:, :, 0]
    total = np.array([own[at_step == f].sum() for f in range(n)])
    return pd.DataFrame({
        "filter_order": np.tile(["".join(filters[f] for f in o) for o in orders], n),
        "step": np.repeat(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (counts[:, 0].sum() - own.cumsum(axis=0)).ravel(), "removed": own.ravel(),
        "redundant": (failing[at_step] - own).ravel(), "unique_fails": counts[1 << at_step, 0].ravel(),
        "good_lost": removed[:, :, 1].ravel(), "toxic_lost": removed[:, :, 2].ravel(), "shapley": total[at_step].ravel()})


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the ``filters`` and step, zeros included.

    ``masks`` has the columns part, mask (bit i: fails filter i), documents, good and toxic. A part's rows
    are summed per mask before they meet, so at most 2**filters of them come together, of any number of
    documents. ``kept``: documents left after the step; ``removed``: by its filter here; ``redundant``: that
    fail it but went before; ``unique_fails``: that fail no other; ``shapley``: what it removes over all orders.
    Rows without documents make no part.
    """
    summed = masks.groupBy("part", "mask").agg(*(F.sum(m).alias(m) for m in _MEASURES))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(filters), len(_MEASURES)), dtype=np.int64)
        counts[part["mask"]] = part[list(_MEASURES)]
        found = audit_part(counts, filters)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return summed.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
               "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_conditions(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at the text alone.

    Under 100 words; under 80 % of the words distinct; over 10 % of the characters capitals A-Z; any of #$%&*|.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD))
    n_words = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n_words < 100, F.size(F.array_distinct(words)) * 100 < n_words * 80, capitals * 100 > F.length(text) * 10,
            text.rlike("[#$%&*|]")]


def failed_filters(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", part_col: str = "lang") -> DataFrame:
    """Rows of (part, mask, documents, good, toxic) that sum up which documents fail which of ``FILTERS``.

    A null text is empty and a null part the empty string. The last filter is failed by all copies of a text but
    the first by id; rows without an id come last, and one of rows repeated with the same id stays. ``labels`` (doc_id,
    quality, toxic) mark good and toxic documents; of several labels of a document any counts.

    Copies are counted before they are shuffled, so a text that fills a third of the table is a few rows.
    """
    marks = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")))
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    flags = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_conditions(F.col("_text")))]
    judged = (docs.select(F.col(quoted(id_col)).alias("_id"), F.coalesce(F.col(quoted(part_col)), F.lit("")).alias("part"), text.alias("_text"))
              .select("_id", "part", F.unhex(F.sha2("_text", 256)).alias("_digest"), reduce(Column.bitwiseOR, flags).alias("mask"))
              .join(marks, "_id", "left"))
    groups = (judged.groupBy("_digest", "mask", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")))
    # A text has one group per part and label at most; one row of the first of them is no copy.
    place = F.row_number().over(Window.partitionBy("_digest").orderBy(F.col("_first").asc_nulls_last(), "part", "good", "toxic"))
    originals = F.when(F.col("_place") == 1, 1).otherwise(0)
    copy = 1 << len(flags)
    split = F.explode(F.array(F.struct(F.col("mask"), originals.alias("documents")),
                              F.struct(F.col("mask").bitwiseOR(F.lit(copy)).alias("mask"), (F.col("_rows") - originals).alias("documents"))))
    return (groups.withColumn("_place", place).select("part", "good", "toxic", split.alias("_s")).where("_s.documents > 0")
            .select("part", "_s.mask", "_s.documents", (F.col("good") * F.col("_s.documents")).alias("good"),
                    (F.col("toxic") * F.col("_s.documents")).alias("toxic")))


def run_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order of the five filters over the ``documents`` table, by language."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failed_filters(docs, labels), FILTERS)
