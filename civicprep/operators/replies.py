"""Replies of a language model, asked once per prompt and kept for later runs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.sources import keyed_table, versions

#: Takes prompts and returns one reply text per prompt.
Model = Callable[[list[str]], list[str]]


def model_name(model: Model) -> str:
    """A name under which a model's replies can be kept."""
    return re.sub(r"[^\w.]", "_", f"{model.__module__}.{model.__qualname__}")


def _ask(model: Model, prompts: list[str]) -> list[tuple[str | None, str | None]]:
    """``(reply, error)`` per prompt. If the call for all of them fails, each is asked alone."""
    try:
        return [(reply, None) for reply in model(prompts)]
    except Exception as exc:  # a service's failure concerns its prompt only, the others carry on
        if len(prompts) == 1:
            return [(None, f"{type(exc).__name__}: {exc}")]
        return [_ask(model, [p])[0] for p in prompts]


def replies(prompts: DataFrame, model: Model, path: str) -> DataFrame:
    """``prompt, reply, error`` for every distinct ``prompt``, from the table of replies at ``path``.

    The table is keyed by the prompt's hash. Only prompts without a reply there are sent to the model, in
    batches, and stored at once. A prompt whose call failed has an ``error`` and no reply, and is sent again by
    the next run. Another model needs another ``path``.
    """
    spark = prompts.sparkSession
    asked = prompts.select("prompt").filter("prompt is not null").distinct().withColumn("prompt_id", F.sha2("prompt", 256))
    new = asked
    if versions.current(spark, path):
        known = keyed_table.read_keyed(spark, path, "prompt_id", "asked_at").filter("reply is not null")
        new = asked.join(known.select("prompt_id"), "prompt_id", "left_anti")

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                found = _ask(model, part["prompt"].tolist())
                yield pd.DataFrame({"prompt_id": part["prompt_id"], "reply": [r for r, _ in found], "error": [e for _, e in found]})

    called = new.mapInPandas(run, "prompt_id string, reply string, error string")
    keyed_table.merge_latest(called.withColumn("asked_at", F.current_timestamp()), path, "prompt_id", "asked_at")
    stored = keyed_table.read_keyed(spark, path, "prompt_id", "asked_at")
    return asked.join(stored, "prompt_id").select("prompt", "reply", "error")
