"""Which data dictionaries fit an organisation best, by the words they share with its profile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.session import cut_lineage

#: Scores are rounded to so many decimals.
DECIMALS = 6
#: Requests and dictionaries that one task compares at most, about, and requests it compares at once.
REQUESTS, DICTIONARIES, AT_ONCE = 4000, 2000, 128


def words(text: Column) -> Column:
    """The longest runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def dictionary_words(parsed: DataFrame) -> DataFrame:
    """doc_id, word and occurrences (tf) in each readable dictionary.

    Takes doc_id, xml_text and the columns that ``parse_dictionaries`` adds. Of dictionaries with
    the same text, only the one with the smallest doc_id counts.
    """
    readable = parsed.where(F.col("reason").isNull())
    first = readable.groupBy(F.sha2("xml_text", 256)).agg(F.min("doc_id").alias("doc_id"))
    categories = F.transform("parsed.category", lambda c: F.concat_ws(
        " ", c["_name"], c["_description"],
        F.concat_ws(" ", F.transform(c["field"], lambda f: F.concat_ws(" ", f["_name"], f["_description"])))))
    text = F.concat_ws(" ", "parsed._name", "parsed._description", F.concat_ws(" ", categories))
    return (readable.select("doc_id", F.explode(words(text)).alias("word"))
            .join(first.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id", "word").agg(F.count("*").alias("tf")))


def _best(requests: pa.Table, dictionaries: pa.Table, top: int) -> pa.Table:
    """The ``top`` dictionaries for each request, from the product of their matrices of word weights."""
    dictionaries = dictionaries.sort_by("doc_id")
    vocabulary = pc.unique(dictionaries["word"].combine_chunks().flatten())

    def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = table["word"].combine_chunks()
        word = pc.fill_null(pc.index_in(lists.flatten(), vocabulary), -1).to_numpy()
        weight = table["weight"].combine_chunks().flatten().to_numpy()
        row = pc.list_parent_indices(lists).to_numpy()
        return row[word >= 0], word[word >= 0], weight[word >= 0]

    (row, word, weight), (column, held, part) = entries(requests), entries(dictionaries)
    found = []
    for first in range(0, len(requests), AT_ONCE):
        some = slice(*np.searchsorted(row, (first, first + AT_ONCE)))
        used, at = np.unique(word[some], return_inverse=True)
        place = np.full(len(vocabulary), -1)
        place[used] = np.arange(len(used))
        asked = np.zeros((min(AT_ONCE, len(requests) - first), len(used)))
        asked[row[some] - first, at] = weight[some]
        offered = np.zeros((len(used), len(dictionaries)))
        mine = place[held] >= 0
        offered[place[held[mine]], column[mine]] = part[mine]
        scores = np.round(asked @ offered, DECIMALS)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :top]  # Equal scores stay in order of doc_id.
        request = np.repeat(np.arange(first, first + len(asked)), best.shape[1])
        found.append((request, best.ravel(), np.take_along_axis(scores, best, 1).ravel()))
    request, best, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"request": requests["request"].take(pa.array(request[score > 0])),
                     "doc_id": dictionaries["doc_id"].take(pa.array(best[score > 0])),
                     "score": score[score > 0]})


def recommend(profiles: DataFrame, dictionary_terms: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` dictionaries for each profile: profile_id, rank, doc_id, score.

    A word that n of N dictionaries hold weighs ln(1 + N/n). The score is the cosine between the
    profile's weights and the dictionary's weights times occurrences. Equal scores rank by
    doc_id. A profile without a word in any dictionary gives no row.

    Profiles with the same words in dictionaries make one request. Requests and dictionaries are
    dealt into chunks, and each pair of chunks is compared in one task, which returns only the best. So
    the scores of all pairs are never stored.
    """
    held = cut_lineage(dictionary_terms)
    total = held.agg(F.count_distinct("doc_id").alias("n")).scalar()
    weights = cut_lineage(held.groupBy("word").agg(F.log(1 + total / F.count("*")).alias("weight")))

    text = F.concat_ws(" ", "company_type", "core_business", "objective")
    asked = profiles.select("profile_id", F.array_sort(F.array_distinct(words(text))).alias("words"))
    asked = asked.withColumn("wording", F.sha2(F.concat_ws(" ", "words"), 256))
    known = (asked.groupBy("wording").agg(F.first("words").alias("words"))
             .select("wording", F.explode("words").alias("word")).join(weights, "word")
             .groupBy("wording").agg(F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("terms")))
    known = cut_lineage(known.withColumn("request", F.sha2(F.concat_ws(" ", "terms.word"), 256)))
    norm = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda n, t: n + t["weight"] ** 2))
    requests = cut_lineage(known.groupBy("request").agg(F.first("terms").alias("terms")).select(
        "request", F.col("terms.word").alias("word"),
        F.transform("terms", lambda t: t["weight"] / norm).alias("weight")))

    weighted = held.join(weights, "word").withColumn("part", F.col("weight") * F.col("tf"))
    norms = weighted.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("part") ** 2)).alias("norm"))
    terms = weighted.join(requests.select(F.explode("word").alias("word")).distinct(), "word", "left_semi")
    dictionaries = cut_lineage(terms.join(norms, "doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("word", (F.col("part") / F.col("norm")).alias("weight"))).alias("terms"))
        .select("doc_id", F.col("terms.word").alias("word"), F.col("terms.weight").alias("weight")))

    chunks = (requests.count() // REQUESTS + 1, dictionaries.count() // DICTIONARIES + 1)

    def dealt(rows: DataFrame, key: str, own: int) -> DataFrame:
        """Each row in its own chunk, once for each chunk of the other side."""
        names = ("i", "j") if own == 0 else ("j", "i")
        return (rows.withColumn(names[0], F.pmod(F.xxhash64(key), F.lit(chunks[own])).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(chunks[1 - own] - 1))))
                .repartition(chunks[0] * chunks[1], "i", "j").groupBy("i", "j"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"request": pa.array([], "string"), "doc_id": pa.array([], "int64"),
                             "score": pa.array([], "float64")})
        return _best(left, right, top)

    scores = dealt(requests, "request", 0).cogroup(dealt(dictionaries, "doc_id", 1)).applyInArrow(
        best, "request string, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "doc_id"))
    ranked = scores.withColumn("rank", rank).where(F.col("rank") <= top)
    return (asked.select("profile_id", "wording").join(known.select("wording", "request"), "wording")
            .join(ranked, "request").select("profile_id", "rank", "doc_id", "score"))
