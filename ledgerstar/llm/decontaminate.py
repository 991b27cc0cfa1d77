"""Find passages of benchmark items in documents, small edits included.

Every edit of a word breaks only the few runs of words in a row that hold it. So a passage with few
enough edits still shares a known number of runs with its item, at nearly the same distance from where
the item would start. Only places with that many shared runs are compared with the item, by an exact
edit distance: no passage within the allowed edits is missed, whatever the item's length. Items too short for
an edit have to occur word for word. In scripts written without spaces, every character counts as a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, held, quoted

MAX_EDITS = 0.2  # of an item's words
RUN_WORDS = 3
BLOCK_WORDS = 250_000  # of items that one pass over the documents looks for; each takes about 1 KB in every Python worker
# Thai, Lao, Myanmar and Khmer letters, kana, and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_LEAKS = "_leaks_found"  # no column of the documents


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).split()


def edits_within(item: list[str], words: list[str]) -> int:
    """Fewest word insertions, deletions and replacements that turn ``item`` into some run of ``words``."""
    codes: dict[str, int] = {}
    text = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    ramp = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        replaced = row[:-1] + (text != codes.get(word, -1))
        row = np.concatenate([[i], np.minimum(replaced, row[1:] + 1)])
        row = np.minimum.accumulate(row - ramp) + ramp
    return int(row.min())


class LeakFinder:
    """Looks for one block of items; built once per worker process."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items = [(item, words_of(text)) for item, text in items]
        self.allowed = [int(max_edits * len(words)) for _, words in self.items]
        self._least: list[int] = []  # runs that an item shares with any passage within its allowed edits
        runs: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(self.items):
            edits = self.allowed[i]
            # Edits part an item into one more stretch than their number; the longest has this many words at least.
            run = max(1, min(RUN_WORDS, -(-(len(words) - edits) // (edits + 1))))
            self._least.append(max(1, len(words) - run + 1 - run * edits))
            for at in range(len(words) - run + 1):
                runs.setdefault(f" {' '.join(words[at:at + run])} ", []).append((i, at))
        self._runs = ahocorasick.Automaton()
        for run, places in runs.items():
            self._runs.add_word(run, (len(run), places))
        self._runs.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of each item that the text contains."""
        words = words_of(text)
        joined = f" {' '.join(words)} "
        shared: dict[int, Counter] = {}  # per item, the shared runs by where the item would start
        at = spaces = 0
        for end, (length, places) in self._runs.iter(joined):
            start = end + 1 - length
            if start >= at:
                spaces += joined.count(" ", at, start)
            else:
                spaces -= joined.count(" ", start, at)
            at = start
            for item, offset in places:
                shared.setdefault(item, Counter())[spaces - offset] += 1
        found = []
        for i, starts in shared.items():
            item, own = self.items[i]
            distance = min((edits_within(own, words[max(0, a):b]) for a, b in self._stretches(i, starts)), default=len(own))
            if distance <= self.allowed[i]:
                found.append((item, distance))
        return sorted(found)

    def _stretches(self, i: int, starts: Counter) -> list[tuple[int, int]]:
        """The parts of a text, in words, that share enough runs with an item; overlapping ones are joined."""
        size, edits = len(self.items[i][1]), self.allowed[i]
        order = sorted(starts)
        out: list[tuple[int, int]] = []
        first = runs = 0
        for start in order:
            runs += starts[start]
            while start - order[first] > edits:  # insertions and deletions shift the start by one word each
                runs -= starts[order[first]]
                first += 1
            if runs >= self._least[i]:
                begin, end = order[first] - edits, start + size + edits
                if out and begin <= out[-1][1]:
                    begin = out.pop()[0]
                out.append((begin, end))
        return out


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, min_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; one pass over the documents is made for each."""
    block, size = [], 0
    items = (benchmark.select(F.col(quoted(id_col)).cast("long").alias("item"), F.col(quoted(text_col)).alias("text"))
             .where("text is not null").distinct())
    for row in items.toLocalIterator():
        words = len(words_of(row["text"]))
        if words < max(1, min_words):
            continue
        block.append((row["item"] if row["item"] is not None else -1, row["text"]))
        size += words
        if size >= BLOCK_WORDS:
            yield sorted(block)
            block, size = [], 0
    if block:
        yield sorted(block)


def _with_leaks(docs: DataFrame, items: list[tuple[int, str]], text_col: str, max_edits: float) -> DataFrame:
    block, key = docs.sparkSession.sparkContext.broadcast(items), ("leaks", hash((tuple(items), max_edits)))

    def compute(texts: list[str | None]) -> dict[str, object]:
        finder = held(key, lambda: LeakFinder(block.value, max_edits))
        return {_LEAKS: [finder.find(t) for t in texts]}

    return add_columns(docs, compute, [text_col], f"{_LEAKS} array<struct<item_id:bigint,edits:bigint>>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_edits: float = MAX_EDITS,
               min_words: int = 1) -> DataFrame:
    """(id, item_id, edits): each document with each benchmark item that it contains.

    ``edits`` is the smallest number of changed words found, at most ``max_edits`` of the item's words.
    Items without a word are passed over; a null item id comes back as -1. An item of one or two ordinary words is
    found in every document that uses them: a higher ``min_words`` leaves such items out.
    Clean documents give no row, repeated documents one each.
    """
    texts = docs.select(F.col(quoted(id_col)).alias(id_col), F.col(quoted(text_col)).alias("text"))
    passes = [_with_leaks(texts, items, "text", max_edits).select(id_col, F.explode(_LEAKS).alias("leak"))
              .select(id_col, "leak.item_id", "leak.edits")
              for items in _item_blocks(benchmark, item_col, item_text_col, min_words)]
    if not passes:
        return texts.select(id_col, F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("edits")).limit(0)
    return reduce(DataFrame.union, passes)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", max_edits: float = MAX_EDITS, min_words: int = 1) -> DataFrame:
    """``docs`` without the rows that contain an item of ``benchmark``; columns and other rows stay as they are."""
    columns = [F.col(quoted(c)) for c in docs.columns]
    for items in _item_blocks(benchmark, item_col, item_text_col, min_words):
        docs = _with_leaks(docs, items, text_col, max_edits).where(F.size(_LEAKS) == 0).select(*columns)
    return docs


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with the item and its edits."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
