"""Token counts of the sections of documents, by the offsets of tokens in the whole text.

A document is encoded once, as training will see it. Each token's characters are laid over the
sections, and a token that crosses a boundary is allocated by one rule, so that the sections' counts
always add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.columns import add_columns, held

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the ranks file's vocabulary parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "most")
# The library's matcher gives up on longer runs of white space, as it looks ahead from every place in them.
_LONG_SPACE = re.compile(r"\s{100000,}")


class TokenOffsets:
    """Encodes texts and tells the characters of each token."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})
        self._sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
        self._sizes[list(table.values())] = [len(token) for token in table]

    def _encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            parts += [self._encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self._spaces.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        parts.append(self._encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(parts) if at else parts[0]

    def spans(self, text: str) -> np.ndarray:
        """(start, end) in code points of each token; a token that begins within a character starts there."""
        ends = np.cumsum(self._sizes[self._encode(text)])
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        if len(raw) == len(text):
            return np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1) if len(ends) else np.zeros((0, 2), np.int64)
        begun = np.cumsum((raw & 0xC0) != 0x80)  # characters begun up to each byte
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        return np.stack([begun[starts] - 1, begun[ends - 1]], axis=1)


def allocate(spans: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each section; ``edges`` holds the sections' starts, the first being zero.

    ``start``: a token counts where its first character lies. ``most``: where most of its characters
    lie, the earliest such section on a tie.
    """
    first = np.searchsorted(edges, spans[:, 0], side="right") - 1
    if rule == "most":
        last = np.searchsorted(edges, spans[:, 1] - 1, side="right") - 1
        for i in np.flatnonzero(last > first):
            inner = np.clip(np.append(edges[first[i]:last[i] + 1], spans[i, 1]), spans[i, 0], spans[i, 1])
            first[i] += int(np.diff(inner).argmax())
    return np.bincount(first, minlength=len(edges))


def line_starts(text: str) -> np.ndarray:
    """Starts of the lines of a text; a line break belongs to the line that it ends."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return np.array(starts, dtype=np.int64)


def count_section_tokens(docs: DataFrame, text_col: str = "text", starts_col: str | None = None, rule: str = "start",
                         ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole text and ``sections``: start, end (code points) and n_tokens of each.

    Sections are the lines of the text, or begin at the offsets in the array column ``starts_col``;
    together they cover the text. A null or empty text has no tokens and no sections. ``ranks_path``
    is a tiktoken ranks file, by default the 50k one in the folder that TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = f.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(ranks), hash(ranks)

    def compute(texts: list[str | None], starts: list[list[int] | None] | None = None) -> dict[str, object]:
        encoder = held(("ranks", key), lambda: TokenOffsets(shared.value))
        totals, sections = [], []
        for i, text in enumerate(texts):
            if not text:
                totals.append(0)
                sections.append([])
                continue
            spans = encoder.spans(text)
            edges = line_starts(text) if starts is None else np.array(
                sorted({0, *(s for s in starts[i] or [] if s is not None and 0 < s < len(text))}), dtype=np.int64)
            counts = allocate(spans, edges, rule)
            totals.append(len(spans))
            sections.append(list(zip(edges.tolist(), [*edges[1:].tolist(), len(text)], counts.tolist())))
        return {"n_tokens": totals, "sections": sections}

    inputs = [text_col] if starts_col is None else [text_col, starts_col]
    return add_columns(docs, compute, inputs, "n_tokens bigint, sections array<struct<start:bigint,end:bigint,n_tokens:bigint>>")


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every row in ``documents``, in total and for each line."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return count_section_tokens(docs.select("doc_id", "text")).drop("text")
