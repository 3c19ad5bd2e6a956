"""Model-backed runs: extraction calls for pending articles, catalog answers.

The model is passed in as a zero-argument factory returning a function of
(system_prompt, user_prompt); see ``operators.model_calls``. A run calls the
model in rounds and appends the raw replies of each round to a reply store,
before any parsing. A stopped run loses the replies of its last round at most,
and a rerun only calls the articles that are still pending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.operators import extraction as X
from benefitlens.operators import prompts as P
from benefitlens.operators.model_calls import ModelFactory, call_model, spread_calls, with_new_ids
from benefitlens.plans.catalog import STUDY_CATALOGS, attach_catalogs, profile_prompts
from benefitlens.session import result_path, table_path
from benefitlens.sources.runs import Run
from benefitlens.sources.sinks import write_table
from benefitlens.sources.tables import ARTICLES, REPLIES, read_table
from benefitlens.streaming.merge import read_if_exists

RUN_COLUMNS = ("article_id", "reply_id", "case_status", "subject_name", "subject_type",
               "settlement_amount", "restitution_amount", "resolution_date", "violation_types",
               "error")


def _workspace(spark: SparkSession, base: str, workspace: str | None) -> str:
    return workspace or table_path(spark, "extraction_workspace", scope=base)


def reply_store(spark: SparkSession, base: str,
                workspace: str | None = None) -> tuple[DataFrame, str]:
    """All stored replies: the given table plus replies appended by earlier runs
    in the same workspace."""
    given = read_table(spark, base, REPLIES)
    path = _workspace(spark, base, workspace) + "/replies_appended"
    appended = read_if_exists(spark, path, given.schema)
    return (given if appended is None else given.unionByName(appended)), path


def _largest_id(replies: DataFrame) -> int:
    return replies.agg(F.coalesce(F.max("reply_id"), F.lit(0))).first()[0]


def model_extraction_calls(spark: SparkSession, base: str, factory: ModelFactory,
                           model_name: str = "caller-model", n: int | None = None,
                           system_prompt: str = P.EXTRACTION_SYSTEM_PROMPT,
                           user_template: str = P.EXTRACTION_USER_TEMPLATE,
                           partitions: int | None = None, retries: int = 0,
                           workspace: str | None = None, round_size: int = 10_000) -> DataFrame:
    """Call the model once per pending article and append one reply row per call.

    Pending articles are chosen before any call (with ``n``, the n smallest
    ids), and their prompts are stored once, by round. Each round of about ``round_size``
    articles reads its own prompts only, and its replies are stored before the
    next one starts. Returns the rows appended by this run.
    """
    articles = read_table(spark, base, ARTICLES)
    replies, store = reply_store(spark, base, workspace)
    todo = X.pending(articles, replies)
    if n is not None:
        todo = todo.orderBy("article_id").limit(n)
    with Run(spark, _workspace(spark, base, workspace) + "/runs") as run:
        todo = run.intermediate(todo.select("article_id", "attempts"))
        rounds = max(1, -(-todo.count() // round_size))
        prompts = P.extraction_prompts(articles, system_prompt, user_template).drop("system_prompt")
        turn = F.pmod(F.xxhash64("article_id"), F.lit(rounds)).cast("int")
        work = run.intermediate(prompts.join(todo, "article_id").withColumn("turn", turn)
                                .repartition("turn", F.pmod("article_id", F.lit(16))), ["turn"])
        top = _largest_id(replies)
        for i in range(rounds):
            now = spread_calls(work.where(F.col("turn") == i), ["article_id"], partitions)
            calls = call_model(now, ["article_id", "attempts"], factory, system_prompt, retries)
            used = top if i == 0 else _largest_id(reply_store(spark, base, workspace)[0])
            with_new_ids(calls, used).select(
                "reply_id", "article_id", (F.col("attempts") + 1).cast("int").alias("attempt"),
                "requested_at", F.lit(model_name).alias("model"), "stop_reason", "reply_text",
                "error_message").write.mode("append").parquet(store)
    # The rows of this run are those with ids above the previous maximum.
    return spark.read.schema(replies.schema).parquet(store).where(F.col("reply_id") > top)


def enforcement_extraction_run(spark: SparkSession, base: str, factory: ModelFactory,
                               model_name: str = "caller-model", n: int | None = None,
                               partitions: int | None = None, retries: int = 0,
                               workspace: str | None = None) -> DataFrame:
    """Entry point of the extraction study.

    Calls the model for the pending articles, appends every raw reply, then
    rebuilds the typed records and the quarantine from all stored replies.
    """
    model_extraction_calls(spark, base, factory, model_name, n, partitions=partitions,
                           retries=retries, workspace=workspace)
    articles = read_table(spark, base, ARTICLES)
    replies, _ = reply_store(spark, base, workspace)
    ws = _workspace(spark, base, workspace)
    chosen = write_table(X.chosen_replies(replies, carry=X.FAILURE_CARRY), ws + "/chosen")
    records = write_table(X.records_from_chosen(articles, chosen), ws + "/records")
    write_table(X.failures_from_chosen(articles, chosen), ws + "/quarantine")
    return records.select(*RUN_COLUMNS)


PROJECT_SYSTEM_PROMPT = ("You are a health-data strategist. Propose practical projects that use "
                         "the data catalogs included in the request.")


def catalog_prompt_answers(spark: SparkSession, base: str, factory: ModelFactory,
                           file_names: Sequence[str] = STUDY_CATALOGS, partitions: int | None = None,
                           retries: int = 0) -> DataFrame:
    """Send each organisation's catalog prompt to the model and store the answers."""
    profiles = spread_calls(profile_prompts(spark, base), ["profile_id"], partitions)
    prompts = attach_catalogs(spark, base, profiles, file_names)
    answers = call_model(prompts.withColumnRenamed("message", "user_prompt"), ["profile_id"], factory,
                         PROJECT_SYSTEM_PROMPT, retries)
    out = answers.select("profile_id", "requested_at", F.col("reply_text").alias("answer"),
                         "stop_reason", "error_message")
    return write_table(out, result_path(spark, "catalog_prompt_answers", base))
