"""Language identification by cross-parsing.

A suffix automaton of sample text for each language finds, from any point of a
document, the longest string that the sample also holds. Cutting a document into such
longest matches gives few phrases if it is in the sample's language and many
otherwise, so the language with the fewest phrases per character wins.

Documents are parsed in pieces, thousands at a time, one character of each at every
step; phrases end at the end of a piece.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.sources.tables import read_table

UNKNOWN = "und"
#: Texts of each language to learn from, and the pieces taken from all over each of them.
TEXTS_PER_LANGUAGE = 60
PIECES, PIECE_LENGTH = 5, 80
#: Symbols of each language: no letter, its commonest letters, any other letter.
N_SYMBOLS = 64
PIECE_CHARS = 512


def _is_letter(points: np.ndarray) -> np.ndarray:
    high = points >= 65536
    found = _LETTERS[np.where(high, 0, points)]
    if high.any():
        found[high] = [chr(p).isalpha() for p in points[high]]
    return found


_LETTERS = np.array([chr(i).isalpha() for i in range(65536)])


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state of the automaton that accepts all substrings; 0 is the start."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            there = follow[at][symbol]
            if length[there] == length[at] + 1:
                link[state] = there
            else:
                copy = len(follow)
                follow.append(dict(follow[there]))
                length.append(length[at] + 1)
                link.append(link[there])
                while at >= 0 and follow[at].get(symbol) == there:
                    follow[at][symbol] = copy
                    at = link[at]
                link[there] = link[state] = copy
        last = state
    return follow


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    Each language has symbols of its own, one row of ``symbols`` for each.
    ``steps`` holds, for each state and symbol, twice the row of the next state, plus 1
    if the match breaks there and a new phrase begins.
    """

    languages: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    roots: np.ndarray

    def phrase_rates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per character for each text and language; whether the text has a letter."""
        points, offsets = T.code_points(texts)
        lengths = np.diff(offsets)
        lettered = T.segment_sums(_is_letter(points), offsets) > 0
        # One row for each character, so that all languages' symbols of it are read at once.
        codes = np.ascontiguousarray(self.symbols.T)[np.minimum(points, 65535)]

        pieces = -(-lengths // PIECE_CHARS)
        doc = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[doc] + number * PIECE_CHARS
        sizes = np.minimum(PIECE_CHARS, offsets[doc + 1] - starts)
        order = np.argsort(-sizes, kind="stable")
        doc, starts, sizes = doc[order], starts[order], sizes[order]

        state = np.repeat(self.roots[None], len(doc), axis=0)
        phrases = np.ones(state.shape, np.int32)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -step, "left"))
            state = self.steps[(state[:n] >> 1) + codes[starts[:n] + step]]
            phrases[:n] += state & 1
        counts = np.stack([np.bincount(doc, row, minlength=len(lengths)) for row in phrases.T])
        return counts / np.maximum(lengths, 1), lettered

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Best language of each text, and by which share it needs fewer phrases than the next."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rates, lettered = self.phrase_rates(texts)
        best = np.argmin(rates, axis=0)
        ranked = np.sort(rates, axis=0)
        lead = (1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(ranked) > 1
                else np.ones(len(texts)))
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, lead, 0.0)


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the automata from texts by language."""
    languages = sorted(samples)
    joined = {name: "\n".join(samples[name]).lower() for name in languages}
    symbols = np.tile(np.where(_LETTERS, N_SYMBOLS - 1, 0).astype(np.uint8), (len(languages), 1))
    for own, name in zip(symbols, languages, strict=True):
        common = Counter(c for c in joined[name] if c.isalpha() and ord(c) < 65536)
        for i, (letter, _) in enumerate(common.most_common(N_SYMBOLS - 2), 1):
            own[ord(letter)] = i
            upper = letter.upper()
            if len(upper) == 1 and ord(upper) < 65536:
                own[ord(upper)] = i

    tables, roots, base = [], [], 0
    for own, name in zip(symbols, languages, strict=True):
        points = np.frombuffer(joined[name].encode("utf-32-le"), np.uint32)
        follow = suffix_automaton(own[np.minimum(points, 65535)].tolist())
        restart = np.full(N_SYMBOLS, base * N_SYMBOLS * 2 + 1, np.int64)
        for symbol, to in follow[0].items():
            restart[symbol] = (base + to) * N_SYMBOLS * 2 + 1
        table = np.tile(restart, (len(follow), 1))
        for state, moves in enumerate(follow):
            for symbol, to in moves.items():
                table[state, symbol] = (base + to) * N_SYMBOLS * 2
        tables.append(table)
        roots.append(base * N_SYMBOLS * 2)
        base += len(follow)
    kind = np.int32 if base * N_SYMBOLS * 2 < 2**31 else np.int64
    steps = np.concatenate(tables).ravel().astype(kind) if tables else np.zeros(0, kind)
    return LanguageModel(languages, symbols, steps, np.array(roots, kind))


def pieces_of(text: str, pieces: int = PIECES, length: int = PIECE_LENGTH) -> Column:
    """Evenly spread pieces from the first to the last character of a text; a short one whole."""
    size = F.length(text)
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)),
                         lambda i: (1 + F.floor(i * (size - length) / (pieces - 1))).cast("int"))
    spread = F.array_join(F.transform(starts, lambda at: F.substring(text, at, F.lit(length))), "\n")
    return F.when(size > pieces * length, spread).otherwise(F.col(text))


def train(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a bounded sample of documents (doc_id, text, lang), chosen by a hash of the id.

    Rows without lang or any letter teach nothing. The model grows with the number of languages.
    """
    marked = documents.where("lang is not null and text rlike '\\\\p{L}'")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (marked.select("doc_id", "lang").withColumn("_n", F.row_number().over(first))
              .where(F.col("_n") <= texts_per_language).drop("_n").distinct())
    # The choice has at most texts_per_language rows for each language.
    rows = marked.select("doc_id", "lang", pieces_of("text").alias("text")).join(
        F.broadcast(chosen), ["doc_id", "lang"]).where("text is not null").collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return fit(samples)


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang_pred and score of each row, after the columns named in ``keep``.

    ``lang_pred`` is ``und``, with score 0, if the text is null or has no letter. Columns of
    these names in ``documents`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [c for c in keep if c not in ("doc_id", "lang_pred", "score")]
    rows = documents.select(F.col("doc_id").cast("long"), *names,
                            *([] if "text" in names else [F.col("text").cast("string")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.blocks(batches):
            predicted, score = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *names)), pa.array(predicted, pa.string()),
                 pa.array(score)], ["doc_id", *names, "lang_pred", "score"])

    schema = rows.select("doc_id", *names).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def language_table(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document below ``base``, learnt from four of five folds of its rows.

    Rows of the fifth fold are marked ``held_out``, so accuracy can be measured on them.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
