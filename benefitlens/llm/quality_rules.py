"""Quality rules kept as a ledger: every rule is judged once and stored as one bit.

``measure`` reads the texts a single time. ``judge`` turns the measurements into
a bit mask with one bit for each rule that a text fails. A policy is a named,
versioned set of rules, so applying another policy, or asking what a rule alone
removes (``ablation``), needs the stored masks and no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.sources.tables import read_table

#: Each rule's bit, name and the condition under which a text fails it.
RULES = {
    0: ("too_few_words", "n_words < 20"),
    1: ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    2: ("many_symbols", "10 * n_symbols > n_words"),
    3: ("repeated_lines", "2 * n_dup_lines > n_lines"),
    4: ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    5: ("few_letters", "2 * n_letters < word_chars"),
    6: ("shouting", "5 * n_exclamations > n_words"),
    7: ("stuttering", "10 * n_stutters > 3 * n_words"),
}
BASE = ("too_few_words", "repeated_windows")
#: Versioned policies: the rules that a text must pass to be kept.
POLICIES = {
    "base-1": BASE,
    "web-1": (*BASE, "many_symbols", "repeated_lines", "word_length", "few_letters", "shouting",
              "stuttering"),
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_letters", "n_exclamations", "n_stutters")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# Letters of any script: ASCII letters, and each first byte of a longer UTF-8 sequence.
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, 0 if it stands once, else 1 for its first place and 2 for later ones."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), np.int8)
    found[order[:-1][same]] = 1
    found[order[1:][same]] = 2
    return found


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.blocks(batches):
        data, offsets = T.utf8(batch.column("text"))
        n = len(offsets) - 1
        in_word, first = T.word_bytes(data), (data & 0xC0) != 0x80
        hasher = T.SpanHasher(data)
        starts, ends = T.spans(in_word, offsets)
        doc = T.owners(starts, offsets)

        words = hasher(starts, ends)
        stutters = np.flatnonzero((words[1:] == words[:-1]) & (doc[1:] == doc[:-1]))
        windows = T.window_hashes(words, 8)
        at = np.flatnonzero(doc[:len(windows)] == doc[7:]) if len(windows) else np.zeros(0, int)
        at = at[_repeats(windows[at] ^ T.mix(doc[at].astype(np.uint64) + np.uint64(1))) > 0]
        depth = np.zeros(len(doc) + 8, np.int32)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + 8, -1)
        repeated = np.cumsum(depth)[:len(doc)] > 0

        line_starts, line_ends = T.spans(data != 10, offsets)
        worded = np.concatenate([[0], np.cumsum(in_word)])
        full = worded[line_ends] > worded[line_starts]
        line_starts, line_ends = line_starts[full], line_ends[full]
        line_doc = T.owners(line_starts, offsets)
        again = _repeats(hasher(line_starts, line_ends)
                         ^ T.mix(line_doc.astype(np.uint64) + np.uint64(1))) == 2
        counts = {
            "n_words": np.bincount(doc, minlength=n),
            "word_chars": T.segment_sums(in_word & first, offsets),
            "n_symbols": T.segment_sums(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(line_doc[again], minlength=n),
            "n_repeat_words": np.bincount(doc[repeated], minlength=n),
            "n_lines": np.bincount(line_doc, minlength=n),
            "n_letters": T.segment_sums(_LETTER[data], offsets),
            "n_exclamations": T.segment_sums(data == 33, offsets),
            "n_stutters": np.bincount(doc[stutters], minlength=n),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS)],
            ["doc_id", *_COUNTS])


def measure(documents: DataFrame) -> DataFrame:
    """One row of counts for each row of ``documents`` (doc_id, text).

    A null text counts as an empty one and measures 0 throughout. Repeated rows
    are measured each for itself; other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_measure, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def _mask(names) -> int:
    bits = {name: bit for bit, (name, _) in RULES.items()}
    return sum(1 << bits[name] for name in names)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``failed_rules``: one bit for each rule that the row fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, (_, rule) in RULES.items()]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    """Whether the row's stored mask has none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that fail no other rule.

    The second count is what dropping the rule would bring back. The ledger is first
    summed by mask, of which there are few, whatever the number of rows.
    """
    whole = _mask(POLICIES[policy])
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(whole)).alias("mask")).count()
    rules = ledger.sparkSession.createDataFrame(
        [(name, _mask([name])) for name in POLICIES[policy]], "rule string, bit long")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return (rules.join(F.broadcast(masks), fails, "left").groupBy("rule").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count"))),
                   F.lit(0)).alias("n_failed_alone")))


def quality_ledger(documents: DataFrame, policy: str = "web-1") -> DataFrame:
    """Measurements, the mask of failed rules, and the verdict of ``policy`` for each row."""
    return (judge(measure(documents))
            .withColumn("base_failed", ~passes("base-1"))
            .withColumn("kept", ~F.col("base_failed") & passes(policy)))


def quality_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    """The quality ledger of every document below ``base``."""
    return quality_ledger(read_table(spark, base, "documents"))
