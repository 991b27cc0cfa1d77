"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, computed by a forward pass over its characters;
that of a text is the product over its words. The pieces' probabilities are fitted by expectation
maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.columns import add_columns, held, quoted

MODEL_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
SPACE = "▁"  # marks the start of a word in the vocabulary
_WORD = re.compile(r"[^\W\d_]+")  # also takes signs such as ½ or ①, which are no letters
_RUN = 48  # longer runs of letters are scored in parts of this length, so that no probability vanishes
_SCALE = 12.0  # per character, for the same reason; it cancels out between languages
_FLOOR = 1e-6  # probability of a character that no piece covers
_CACHED_WORDS = 1 << 18
_BLOCK = 1 << 15  # words worked on at once
SAMPLE_DOCS = 600


class PieceLattice:
    """All matches of vocabulary pieces in a list of words, ready for forward and backward sums."""

    def __init__(self, automaton: ahocorasick.Automaton, words: list[str]):
        joined = "\n".join([SPACE + w for w in words]) + "\n"
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        self.first = np.cumsum(sizes) - sizes
        self.last = self.first + sizes - 1  # position after each word's last character
        self.positions = len(joined) + 1
        found = np.fromiter((end << 32 | value for end, value in automaton.iter(joined)), dtype=np.int64)
        end = (found >> 32) + 1
        length = (found >> 24) & 0xFF
        step = end - np.repeat(self.first, sizes)[end - 1]
        order = np.argsort(step.astype(np.int32), kind="stable")
        self.end, self.start, self.piece = end[order], (end - length)[order], (found & 0xFFFFFF)[order]
        edges = np.searchsorted(step[order], np.arange(step.max(initial=0) + 2))
        # Rows of one step, with where each character's matches begin in it.
        self.steps = [(a, b, np.flatnonzero(np.diff(self.end[a:b], prepend=-1)))
                      for a, b in zip(edges[1:-1], edges[2:]) if b > a]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each position (rows), per column of ``probabilities``."""
        sums = np.zeros((self.positions, probabilities.shape[1]))
        sums[self.first] = 1.0
        for a, b, groups in self.steps:
            sums[self.end[a:b][groups]] = np.add.reduceat(sums[self.start[a:b]] * probabilities[self.piece[a:b]], groups)
        return sums

    def expected_counts(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the words in proportion to their probability."""
        ahead = self.forward(probabilities[:, None])[:, 0]
        whole = ahead[self.last]
        behind = np.zeros(self.positions)
        behind[self.last] = np.divide(weights, whole, out=np.zeros(len(whole)), where=whole > 0)
        counts = np.zeros(len(probabilities))
        for a, b, _ in reversed(self.steps):
            used = behind[self.end[a:b]] * probabilities[self.piece[a:b]]
            np.add.at(behind, self.start[a:b], used)
            counts += np.bincount(self.piece[a:b], used * ahead[self.start[a:b]], minlength=len(counts))
        return counts


def vocabulary(model: bytes) -> list[str]:
    """Lower-case pieces of letters in a SentencePiece model, then single characters that stand for the rest."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces = {p.piece.lower() for p in spec.pieces if p.type == 1}
    return sorted(p for p in pieces if p == SPACE or _WORD.fullmatch(p.removeprefix(SPACE)))


def build_automaton(pieces: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, piece in enumerate(pieces):
        automaton.add_word(piece, len(piece) << 24 | i)
    automaton.make_automaton()
    return automaton


def split_words(text: str | None) -> list[str]:
    """Runs of letters in lower case; very long runs in parts."""
    words = _WORD.findall((text or "").lower())
    if max(map(len, words), default=0) > _RUN:
        words = [w[i:i + _RUN] for w in words for i in range(0, len(w), _RUN)]
    return words


def fit_pieces(pieces: list[str], counts: dict[str, dict[str, int]], rounds: int = 6) -> tuple[list[str], np.ndarray]:
    """(languages, scaled probabilities with a column per language) from each language's word counts."""
    automaton = build_automaton(pieces)
    lengths = _SCALE ** np.array([len(p) for p in pieces], dtype=float)
    languages = sorted(counts)
    columns = []
    for language in languages:
        words = sorted(counts[language])
        lattice = PieceLattice(automaton, words)
        weights = np.array([counts[language][w] for w in words], dtype=float)
        probabilities = np.full(len(pieces), 1 / len(pieces))
        for _ in range(rounds):
            used = lattice.expected_counts(probabilities * lengths, weights) + 0.01  # an unseen piece stays possible
            probabilities = used / used.sum()
        columns.append(probabilities * lengths)
    return languages, np.stack(columns, axis=1)


class LanguageScorer:
    """Log-probabilities of whole texts per language; each distinct word is summed once while it is held."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self._automaton = build_automaton(pieces)
        self._probabilities = probabilities
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((2 * _CACHED_WORDS, probabilities.shape[1]))

    def _add(self, words: list[str]) -> None:
        """Score new words and hold them, in blocks that bound the memory of their matches."""
        for at in range(0, len(words), _BLOCK):
            block = words[at:at + _BLOCK]
            lattice = PieceLattice(self._automaton, block)
            least = _FLOOR ** np.array([min(len(w), 40) for w in block], dtype=float)[:, None]
            first = len(self._rows)
            if first + len(block) > len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[first:first + len(block)] = np.log(np.maximum(lattice.forward(self._probabilities)[lattice.last], least))
            self._rows.update(zip(block, range(first, first + len(block))))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(summed log-probabilities, number of words) of each text."""
        totals = np.zeros((len(texts), self._probabilities.shape[1]))
        sizes = np.zeros(len(texts), dtype=np.int64)
        words: list[str] = []
        since = 0
        for i, text in enumerate(texts):
            own = split_words(text)
            sizes[i] = len(own)
            words += own
            if len(words) >= _BLOCK or i == len(texts) - 1:
                self._sum(words, sizes[since:i + 1], totals[since:i + 1])
                words, since = [], i + 1
        return totals, sizes

    def _sum(self, words: list[str], sizes: np.ndarray, totals: np.ndarray) -> None:
        if not words:
            return
        if len(self._rows) > _CACHED_WORDS:  # a bound on memory: start over
            self._rows.clear()
        self._add(list({w for w in words if w not in self._rows}))
        rows = np.fromiter(map(self._rows.__getitem__, words), dtype=np.int64, count=len(words))
        full = np.flatnonzero(sizes)
        totals[full] = np.add.reduceat(self._scores[rows], (np.cumsum(sizes) - sizes)[full], axis=0)


class LanguageModel:
    """Fitted languages with the pieces' probabilities; made on the driver, used in tasks."""

    def __init__(self, pieces: list[str], languages: list[str], probabilities: np.ndarray):
        self.pieces, self.languages, self.probabilities = pieces, languages, probabilities
        self.key = ("language", hash(probabilities.tobytes()))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """(language, its probability among the languages) of each text; undetermined without letters."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        scorer = held(self.key, lambda: LanguageScorer(self.pieces, self.probabilities))
        totals, sizes = scorer.score(texts)
        best = totals.argmax(axis=1)
        shares = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = [n > 0 and any(map(str.isalpha, text)) for text, n in zip(texts, sizes)]  # stops at the first letter
        return ([self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)],
                [float(p) if known else 0.0 for p, known in zip(shares, lettered)])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       sample_docs: int = SAMPLE_DOCS, model_path: str | None = None) -> LanguageModel:
    """Fit piece probabilities on about ``sample_docs`` whole documents of each language in ``labelled``.

    The sample is drawn by a hash of the id with a rate per language, so it has a fixed size whatever
    the table's; rows without text or label are left out. ``model_path`` gives the vocabulary.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        pieces = vocabulary(f.read())
    rows = labelled.select(F.col(quoted(text_col)).alias("text"), F.col(quoted(lang_col)).alias("lang"),
                           F.col(quoted(id_col)).alias("id")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(pieces, [], np.zeros((len(pieces), 0)))
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))))
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < rate[F.col("lang")] * float(1 << 30)
    words = (rows.where(drawn & F.col("text").isNotNull())
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").count())
    counts: dict[str, dict[str, int]] = {}
    for row in words.toLocalIterator():
        if row["word"]:
            own = counts.setdefault(row["lang"], {})
            for part in split_words(row["word"]):
                own[part] = own.get(part, 0) + row["count"]
    languages, probabilities = fit_pieces(pieces, counts) if counts else ([], np.zeros((len(pieces), 0)))
    return LanguageModel(pieces, languages, probabilities)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      names: tuple[str, str] = ("lang_pred", "lang_score")) -> DataFrame:
    """``docs`` with the predicted language and its score (0 to 1), from the whole text alone.

    A null text or one without letters is ``und`` with score 0. ``names`` are those of the new columns; columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> dict[str, object]:
        languages, scores = shared.value.predict(texts)
        return dict(zip(names, (languages, scores)))

    return add_columns(docs, compute, [text_col], f"{quoted(names[0])} string, {quoted(names[1])} double")


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model is fitted on."""
    return F.crc32(F.col(quoted(id_col)).cast("string").cast("binary")) % folds == 0


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` whose language is one of the model's with at least ``least_score``; the columns stay as they are."""
    # Names of their own, so that columns called like the usual ones stay.
    found = identify_language(docs, model, names=("_kept_lang", "_kept_score"))
    return (found.where((F.col("_kept_lang") != UNDETERMINED) & (F.col("_kept_score") >= least_score))
            .select(*(F.col(quoted(c)) for c in docs.columns)))


def run_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every row in ``documents``, by a model fitted on four of five folds."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
