"""Token totals per source, language and tokenizer version, kept current by signed changes.

Totals are sums, so a change is enough to correct them: a new document adds its tokens, a
deleted one takes them away, a revised count adds the difference. A batch of changes is
summed per total and stored, and then counts from the moment its id is noted in one small file. A
batch whose id is known is left alone, so it counts once however often it is delivered. Everything
runs as built-in column functions.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.sources import files

TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
KEYS = ("source", "lang", "tokenizer")
#: What a token is, by tokenizer version.
TOKENIZERS = {"words-1": r"[^\x20\x09-\x0D]+", "pieces-1": r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"}


def count(docs: DataFrame, tokenizers: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, source, lang, tokenizer, n_tokens`` for every row of ``docs`` and tokenizer version; a null text has no tokens."""
    versions = (tokenizers or TOKENIZERS).items()
    counts = [
        F.struct(F.lit(v).alias("tokenizer"), F.coalesce(F.regexp_count(docs[text_col], F.lit(p)), F.lit(0)).cast("long").alias("n_tokens"))
        for v, p in versions
    ]
    return docs.select(docs[id_col].alias("id"), docs["source"].alias("source"), docs["lang"].alias("lang"), F.inline(F.array(*counts)))


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed changes ``source, lang, tokenizer, n_docs, n_tokens`` that lead from one set of counts to another.

    Rows of ``before`` are taken away and rows of ``after`` added, so a document whose count,
    source or language was revised appears with both signs. ``before`` may hold only the
    documents that changed or went; None if there are none.
    """
    added = after.select(*KEYS, F.lit(1).cast("long").alias("n_docs"), "n_tokens")
    if before is None:
        return added
    return added.union(before.select(*KEYS, F.lit(-1).cast("long").alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens")))


def _sum(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


def _committed(spark: SparkSession, rollup: str) -> dict[str, str]:
    """The data folder of every committed batch; of two deliveries at the same time, one counts."""
    notes = (name.rpartition(".") for name in files.names(spark, f"{rollup}/batches") if not name.startswith("."))
    return {batch: part for batch, _, part in notes}


def commit(rollup: str, batch: str, signed: DataFrame) -> None:
    """Add a batch of signed changes to the totals in the folder ``rollup``, unless it was committed before.

    Changes are summed on every task before they are shuffled, so a source with a third of
    all documents sends as few rows as any other. Without changes the batch is noted all the same. A null source or
    language is a value of its own.
    """
    spark, rollup, name = signed.sparkSession, rollup.rstrip("/"), quote(batch, safe="")
    if name not in _committed(spark, rollup):
        part = uuid.uuid4().hex
        _sum(signed).write.parquet(f"{rollup}/data/{part}")
        files.write_text(spark, f"{rollup}/batches/{name}.{part}", batch)


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches, without totals that no document is left in."""
    rollup = rollup.rstrip("/")
    parts = [f"{rollup}/data/{part}" for part in _committed(spark, rollup).values()]
    rows = spark.read.schema(TOTALS).parquet(*parts) if parts else spark.createDataFrame([], TOTALS)
    return _sum(rows).filter("n_docs <> 0 or n_tokens <> 0")
