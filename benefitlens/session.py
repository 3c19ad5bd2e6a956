"""Session settings and shared storage locations.

Jobs never invent machine-local folders: checkpoints and written tables live
under the folder the cluster names in ``spark.checkpoint.dir`` (or a folder
set explicitly with ``spark.benefitlens.outputDir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.benefitlens.outputDir"

# Settings the jobs are designed around. AQE re-plans joins from runtime sizes
# (so small lookups are broadcast only once their size is known) and splits
# skewed shuffle partitions such as the national drug-plan contract.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "benefitlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset.

    Reads ``spark.checkpoint.dir`` or the folder set with
    ``SparkContext.setCheckpointDir``.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle (Spark Connect)
            value = None
    return value.rstrip("/") if value else None


def default_parallelism(spark: SparkSession) -> int:
    """Task slots to spread per-row work over (falls back to shuffle partitions)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a SparkContext handle (Spark Connect)
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    ``spark.benefitlens.outputDir`` if set, else a folder inside the shared
    checkpoint folder, else the session's table warehouse.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt + "/benefitlens_tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/benefitlens_tables"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a frame reading the stored copy.

    Uses a reliable checkpoint when the session has a checkpoint folder,
    otherwise a Parquet copy under the output root.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = f"{output_root(spark)}/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def result_path(spark: SparkSession, name: str, base: str) -> str:
    """A new folder for one run's result table ``name`` over the input folder ``base``."""
    return f"{table_path(spark, name, scope=base)}/{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Location of result table ``name``.

    Stateful results (upserted tables, stream progress) pass the input folder
    as ``scope`` so that runs over different inputs never share state.
    """
    if scope is None:
        return f"{output_root(spark)}/{name}"
    tag = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"
