"""Calling a caller-supplied language model once per row, on the executors.

Rows are spread over a bounded number of partitions (which bounds the
number of concurrent calls) and each partition builds its own client from a
zero-argument factory, so credentials are read on the executor and nothing
passes through the driver. Calls are blocking network work, the one place
where Python runs per row; the prompts arrive and the replies leave in
Arrow batches.

Task retries make calls at-least-once, so callers store the raw replies as
soon as they return (see ``plans.model_runs``) and parse them afterwards.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.session import default_parallelism

# A model maps (system_prompt, user_prompt) to the reply text, or to a
# (text, stop_reason) pair; it raises to report a failed call.
Model = Callable[[str, str], "str | tuple[str, str | None]"]
ModelFactory = Callable[[], Model]

CALL_COLUMNS = "requested_at timestamp, reply_text string, stop_reason string, error_message string"


def _call_partitions(factory: ModelFactory, system_prompt: str, key_cols: list[str], retries: int,
                     backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            out = {c: [] for c in [*key_cols, "requested_at", "reply_text", "stop_reason",
                                   "error_message"]}
            for row in pdf.itertuples(index=False):
                text = stop = err = None
                started = pd.Timestamp.now(tz="UTC")
                for attempt in range(retries + 1):
                    try:
                        reply = model(system_prompt, row.user_prompt)
                        text, stop = reply if isinstance(reply, tuple) else (reply, "end_turn")
                        err = None
                        break
                    except Exception as exc:  # a failed call is data, not a crash
                        err = f"{type(exc).__name__}: {exc}"
                        if attempt < retries:
                            time.sleep(backoff * (2 ** attempt))
                for c in key_cols:
                    out[c].append(getattr(row, c))
                out["requested_at"].append(started)
                out["reply_text"].append(text)
                out["stop_reason"].append(stop)
                out["error_message"].append(err)
            yield pd.DataFrame(out)
    return run


def spread_calls(rows: DataFrame, key_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``rows`` dealt over as many partitions as calls may run at once.

    Do this before adding text that all prompts share, which then isn't shuffled.
    """
    return rows.repartition(partitions or default_parallelism(rows.sparkSession), *key_cols)


def call_model(prompts: DataFrame, key_cols: list[str], factory: ModelFactory, system_prompt: str,
               retries: int = 0, backoff: float = 1.0) -> DataFrame:
    """One call per prompt row: key columns plus request time, reply or failure.

    ``prompts`` needs ``key_cols`` and ``user_prompt``; only those columns are sent to
    Python. One client is built and used per partition (see ``spread_calls``). The system prompt
    is the same for all rows and travels with the task, not with each row.
    """
    narrow = prompts.select(*key_cols, "user_prompt")
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in narrow.schema.fields if f.name in key_cols)
    return narrow.mapInPandas(_call_partitions(factory, system_prompt, key_cols, retries, backoff),
                              f"{key_schema}, {CALL_COLUMNS}")


def with_new_ids(calls: DataFrame, start_after: int, id_col: str = "reply_id") -> DataFrame:
    """Give each new row an id above ``start_after`` (the largest existing id).

    The offset is ``monotonically_increasing_id``: unique per row, and stable
    under task retries because it derives from the partition and row position.
    """
    return calls.withColumn(id_col, F.lit(int(start_after)) + 1 + F.monotonically_increasing_id())
