"""The status of a case, learnt from the words of articles whose status is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.operators.recommendations import words
from benefitlens.session import cut_lineage

#: How far the articles with a word must depart from an even spread over all statuses (as a
#: likelihood ratio, G) for the word to count. Chance alone hardly ever gives this much.
TELLING = 30.0
#: Articles with an even spread that are added to those of each status, so that rare words
#: don't decide alone.
PRIOR_ARTICLES = 1.0


def _by_status(counts: DataFrame, *keys: str) -> DataFrame:
    """One row per key with its number of articles of each status, in order of the statuses."""
    return counts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("case_status", "n"))).alias("n"))


def _without(all_articles: Column, own: Column) -> Column:
    """Articles by status, less those of one page."""
    return F.transform_values(
        all_articles, lambda status, n: (n - F.coalesce(own[status], F.lit(0))).cast("double"))


def _sum(counts: Column) -> Column:
    return F.aggregate(F.map_values(counts), F.lit(0.0), lambda total, n: total + n)


def _telling(counts: Column) -> Column:
    """G of a word: how far the articles with and without it are from an even spread."""
    def cell(found: Column, expected: Column) -> Column:
        return F.when((found > 0) & (expected > 0), 2 * found * F.log(found / expected)).otherwise(0.0)

    def add(g: Column, status: Column) -> Column:
        n = counts["articles"][status]
        having = F.coalesce(counts["having"][status], F.lit(0.0))
        return g + cell(having, n * counts["share"]) + cell(n - having, n * (1 - counts["share"]))

    return F.aggregate(F.map_keys(counts["articles"]), F.lit(0.0), add)


def predict_status(articles: DataFrame, statuses: DataFrame) -> DataFrame:
    """article_id, case_status, predicted_status, confidence and suspicious for each article with text.

    ``articles`` has article_id, page_url, title and content; ``statuses`` has article_id and
    case_status, where blank ones count as unknown. A naive Bayes classifier learns which words in
    titles and contents tell a status. Counts are taken over all articles with a status; for each
    article those of its own page are taken off again, so its own status and those of other
    copies of the page never help. ``confidence`` is the probability of the predicted status.
    Where no other page has a status, both are null. ``suspicious`` tells whether a known status differs
    from the predicted one.
    """
    known = statuses.where(F.col("case_status").rlike(r"(?U)\S")).withColumn(
        "statuses", F.count("*").over(Window.partitionBy("article_id")))
    pages = articles.groupBy("page_url").agg(F.count("*").alias("copies")).where("copies > 1")
    text = articles.where(F.concat_ws(" ", "title", "content").rlike(r"(?U)\S")).select(
        "article_id", "page_url", "title", "content").join(known, "article_id", "left").join(
        pages, "page_url", "left")
    in_title = F.transform(words(F.coalesce("title", F.lit(""))), lambda w: F.concat(F.lit("title "), w))
    texts = cut_lineage(text.select(
        "article_id", "page_url", "case_status",
        F.expr("copies is not null or coalesce(statuses, 1) > 1").alias("shared"),
        F.array_distinct(F.concat(
            # Every article has the empty word, which stands for the article itself.
            F.array(F.lit("")), in_title, words(F.coalesce("content", F.lit(""))))).alias("words")))
    terms = texts.withColumn("word", F.explode("words")).drop("words")

    everywhere = _by_status(terms.where("case_status is not null").groupBy("word", "case_status").agg(
        F.count("*").alias("n")), "word").select("word", F.map_from_entries("n").alias("n"))
    totals = everywhere.where("word = ''").select("n").scalar()

    # An article that is alone on its page has only itself to take off.
    none = F.array().cast("array<struct<case_status:string,n:bigint>>")
    itself = F.when(F.col("case_status").isNotNull() & F.col("page_url").isNotNull(), F.array(
        F.struct("case_status", F.lit(1).cast("long").alias("n")))).otherwise(none)
    alone = terms.where("not shared").select("article_id", "word", itself.alias("own"), itself.alias("own_articles"))
    shared = terms.where("shared")
    own_pages = _by_status(shared.where("case_status is not null").groupBy("page_url", "word", "case_status").agg(
        F.count("*").alias("n")), "page_url", "word").withColumnRenamed("n", "own")
    own_totals = own_pages.where("word = ''").select("page_url", F.col("own").alias("own_articles"))
    rows = alone.unionByName(
        shared.join(own_pages, ["page_url", "word"], "left").join(own_totals, "page_url", "left").select(
            "article_id", "word", *(F.coalesce(c, none).alias(c) for c in ("own", "own_articles"))))

    # What a word tells depends on what is taken off, which is the same for most articles with the word.
    same = ["word", "own", "own_articles"]
    counts = F.struct(_without(F.col("n"), F.map_from_entries("own")).alias("having"),
                      _without(F.col("totals"), F.map_from_entries("own_articles")).alias("articles"))
    with_share = F.transform(F.array(counts), lambda c: F.struct(
        c["having"].alias("having"), c["articles"].alias("articles"),
        F.try_divide(_sum(c["having"]), _sum(c["articles"])).alias("share")))
    # Exploding the one-element array computes the counts of a word once, not once for each use.
    telling = (rows.select(*same).distinct().join(everywhere, "word").withColumn("totals", totals)
               .select(*same, F.explode(F.filter(
                   with_share, lambda c: (F.col("word") == "") | (_telling(c) >= TELLING))).alias("c")))
    having = F.coalesce(F.col("c.having")[F.col("status")], F.lit(0.0))
    lift = F.log((having + PRIOR_ARTICLES * F.col("c.share")) / ((F.col("n") + PRIOR_ARTICLES) * F.col("c.share")))
    weights = telling.select(*same, "c", F.explode("c.articles").alias("status", "n")).where("n > 0").select(
        *same, "status", F.when(F.col("word") == "", F.log("n")).otherwise(lift).alias("weight"))
    scores = rows.join(weights, same).groupBy("article_id", "status").agg(F.round(F.sum("weight"), 9).alias("score"))
    best = scores.groupBy("article_id").agg(
        F.max(F.struct("score", "status")).alias("best"), F.collect_list("score").alias("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("best.score")))
    return texts.select("article_id", "case_status").join(
        best.select("article_id", F.col("best.status").alias("predicted_status"),
                    (1 / odds).alias("confidence")), "article_id", "left").withColumn(
        "suspicious", F.col("case_status") != F.col("predicted_status"))
