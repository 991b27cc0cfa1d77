"""SentencePiece BPE encoding by prefix tables, and decoding.

The BPE encoding of a text ends in exactly one token for each of its prefixes. An automaton lists the
pieces that end at each character; the one piece that is compatible with the last token of the
prefix before it is stored. A pair is compatible if merging its joined text gives the pair back. The
ids are then read off from the end of the text: last token, last token of the rest, and so on.

No piece holds a word mark except at its start, nor a character outside the vocabulary, so texts are
encoded in units between those, and units that recur are encoded once.
"""

from __future__ import annotations

import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, held
from ledgerstar.llm.recent import Recent

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in the model file
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6  # kinds of pieces in the model file
# Bounds on memory only: what was not used lately is encoded again.
_CACHED_UNITS, _CACHED_UNIT_CHARS, _CACHED_PAIRS = 1 << 18, 64, 1 << 19


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback, identity normalisation and a dummy prefix."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces
                or not spec.normalizer_spec.add_dummy_prefix or not spec.normalizer_spec.escape_whitespaces):
            raise ValueError("only BPE models with byte fallback, identity normalisation and a dummy prefix are supported")
        # Spaces are kept as such, which takes half the memory of the mark that stands for them in the file.
        normal = {p.piece.replace(MARK, " "): (i, p.score) for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        if any(" " in p.lstrip(" ") for p in normal):
            raise ValueError("pieces that span words are not supported")
        self._rank = {p: -score for p, (_, score) in normal.items()}
        self._id = {p: i for p, (i, _) in normal.items()}
        self._piece = {i: p for p, i in self._id.items()}
        self._byte = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self._text = [p.piece.replace(MARK, " ") if p.type == _NORMAL else "" for p in spec.pieces]
        self._bytes_of = {i: b for b, i in self._byte.items()}
        self._unknown = spec.trainer_spec.unk_surface
        self._is_special = np.array([p.type in (_UNKNOWN, _BYTE) for p in spec.pieces])
        self._pairs = Recent(self._fits, _CACHED_PAIRS)
        self._units = Recent(lambda unit: array("i", self._encode_unit(unit)).tobytes(), _CACHED_UNITS, _CACHED_UNIT_CHARS)
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._id.items():
            # A piece that merging never makes can't be a token.
            if self._merge(piece) == [piece]:
                self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        known = "".join(sorted({c for p in normal for c in p} - {" "}))
        self._split = re.compile(f" +[{re.escape(known)}]*|[{re.escape(known)}]+|[^ {re.escape(known)}]+")

    def _merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-ranked neighbours, leftmost first, while any can be joined."""
        def rank(i: int) -> float:
            return self._rank.get(parts[i] + parts[i + 1], np.inf)

        parts = list(text)
        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (best := min(ranks)) < np.inf:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return parts

    def _encode_unit(self, unit: str) -> list[int]:
        last = [0] * len(unit)  # token that ends the encoding of each prefix; 0 is no normal piece
        pairs = self._pairs
        for end, (length, token) in self._automaton.iter(unit):
            if last[end]:
                continue
            # A character outside the vocabulary parts its neighbours, so anything fits after it.
            if length > end or not (before := last[end - length]) or pairs[before << 20 | token]:
                last[end] = token
        ids: list[int] = []
        end = len(unit) - 1
        while end >= 0:
            if token := last[end]:
                ids.append(token)
                end -= len(self._piece[token])
            else:  # a character outside the vocabulary becomes its bytes
                ids += [self._byte[b] for b in reversed(unit[end].encode("utf-8", "replace"))]
                end -= 1
        return ids[::-1]

    def _fits(self, pair: int) -> bool:
        """Whether two tokens, given as ``left << 20 | right``, can stand side by side."""
        a, b = self._piece[pair >> 20], self._piece[pair & 0xFFFFF]
        return self._merge(a + b) == [a, b]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin or end ids; none for an empty or null text."""
        if not text:
            return np.empty(0, dtype=np.int32)
        units = self._split.findall(" " + text.replace(MARK, " "))
        return np.frombuffer(b"".join(map(self._units.__getitem__, units)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; byte tokens that form no valid UTF-8 become replacement characters."""
        text = self._text
        parts = [text[i] for i in ids.tolist()]
        run = bytearray()
        special = np.flatnonzero(self._is_special[ids]).tolist()
        for at, follows in zip(special, [*special[1:], -1]):
            value = self._bytes_of.get(int(ids[at]))
            if value is None:
                parts[at] = self._unknown
                continue
            run.append(value)
            if follows != at + 1 or int(ids[follows]) not in self._bytes_of:
                parts[at] = _decode_bytes(bytes(run))
                run.clear()
        joined = "".join(parts)
        return joined[1:] if joined[:1] == " " else joined


def _decode_bytes(run: bytes) -> str:
    """UTF-8 text of a run of byte tokens, one replacement character for each byte that fits nowhere."""
    try:
        return run.decode("utf-8")
    except UnicodeDecodeError as e:
        return run[:e.start].decode("utf-8") + "�" + _decode_bytes(run[e.start + 1:])


def _codec(model) -> PieceCodec:
    return held(("pieces", model.id), lambda: PieceCodec(model.value))


class _Shared:
    """A broadcast value with the id that tells one from another within a worker."""

    def __init__(self, spark: SparkSession, value: bytes):
        self._held = spark.sparkContext.broadcast(value)
        self.id = hash(value)

    @property
    def value(self) -> bytes:
        return self._held.value


def _read_model(spark: SparkSession, model_path: str | None) -> _Shared:
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        return _Shared(spark, f.read())


def encode_pieces(docs: DataFrame, text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each whole text (none for a null or empty one).

    ``model_path`` is a SentencePiece BPE model; by default the 32k model in the folder that
    TOKENIZER_DIR names. Its bytes go to the executors with the job.
    """
    model = _read_model(docs.sparkSession, model_path)

    def compute(texts: list[str | None]) -> dict[str, object]:
        codec = _codec(model)
        return {"piece_ids": _id_lists([codec.encode(t) for t in texts])}

    return add_columns(docs, compute, [text_col], "piece_ids array<int>")


def decode_pieces(docs: DataFrame, ids_col: str = "piece_ids", model_path: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text of each list of ids (empty for a null or empty list)."""
    model = _read_model(docs.sparkSession, model_path)

    def compute(lists: list[list[int] | None]) -> dict[str, object]:
        codec = _codec(model)
        return {"decoded": [codec.decode(np.array(ids or [], dtype=np.int32)) for ids in lists]}

    return add_columns(docs, compute, [ids_col], "decoded string")


def round_trip(docs: DataFrame, text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded`` made in one pass over the texts."""
    model = _read_model(docs.sparkSession, model_path)

    def compute(texts: list[str | None]) -> dict[str, object]:
        codec = _codec(model)
        ids = [codec.encode(t) for t in texts]
        return {"piece_ids": _id_lists(ids), "decoded": [codec.decode(i) for i in ids]}

    return add_columns(docs, compute, [text_col], "piece_ids array<int>, decoded string")


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=pa.int32()))


def digest_round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each document's ids and of the text they decode to."""
    made = round_trip(docs.select("doc_id", "text"), model_path=model_path)
    return made.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def run_piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids and decoded text of every row in the ``documents`` table, as counts and digests."""
    return digest_round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"))
