"""Chunk index and question search with a caller-supplied embedding model.

An embedder is any callable taking a list of texts and returning a 2-D float
array, one row per text. It runs inside Arrow-batched ``mapInPandas`` tasks,
so model calls are spread over the cluster in batches. The offline default,
``hashed_term_vectors``, is a signed hashing of lower-cased word tokens,
L2-normalised; it needs no model files.

Search is exact: each index partition scores its chunks against every
question (a matrix product per Arrow batch), keeps only its own best ``k`` per
question, and a final per-question ranking over those survivors picks the
global top ``k``. Only ``k`` rows per question per partition are shuffled.
Questions are sent out in blocks of fixed size, so any number of them works.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicprep.sources.tables import materialise

Embedder = Callable[[list[str]], np.ndarray]

TOKEN_RE = re.compile(r"\w+")
BLOCK = 10_000  # questions scored in one pass over the index
TEXTS = 1_000  # texts embedded at once, so that a task holds few vectors


def hashed_term_vectors(texts: list[str], dim: int = 256) -> np.ndarray:
    """Signed feature hashing of word tokens, L2-normalised (offline default embedder)."""
    out = np.zeros((len(texts), dim), dtype=np.float32)
    for i, t in enumerate(texts):
        for tok in TOKEN_RE.findall((t or "").lower()):
            h = zlib.crc32(tok.encode("utf-8"))
            out[i, h % dim] += -1.0 if (h >> 31) & 1 else 1.0
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norms == 0, 1.0, norms)


def embed(df: DataFrame, text_col: str, embedder: Embedder = hashed_term_vectors, out_col: str = "vector") -> DataFrame:
    """Add an ``array<float>`` embedding of ``text_col``, computed in Arrow batches."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), TEXTS):
                part = pdf.iloc[start:start + TEXTS].copy()
                part[out_col] = list(np.asarray(embedder(part[text_col].fillna("").tolist()), dtype=np.float32))
                yield part

    return df.mapInPandas(run, schema)


def build_index(chunks: DataFrame, embedder: Embedder = hashed_term_vectors) -> DataFrame:
    """Chunks with vectors; each distinct chunk id is embedded once.

    ``file_name`` stays a plain column, so filters on it are pushed down
    when the index is read back from Parquet.
    """
    distinct = chunks.groupBy("chunk_id").agg(F.any_value("chunk_text").alias("chunk_text"))
    vectors = embed(distinct, "chunk_text", embedder).select("chunk_id", "vector")
    return chunks.join(vectors, "chunk_id").select("file_name", "chunk_index", "chunk_text", "chunk_id", "vector")


def search(
    index: DataFrame,
    questions: DataFrame,
    embedder: Embedder = hashed_term_vectors,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` chunks per question by cosine score; ties broken by file name and chunk index.

    ``questions`` has ``question_id``, ``question`` and an optional
    ``file_name`` (null means every file). Question vectors are computed once, on
    the executors, and broadcast in blocks of ``BLOCK``.
    """
    if "file_name" not in questions.columns:
        questions = questions.withColumn("file_name", F.lit(None).cast("string"))
    id_type = questions.schema["question_id"].dataType
    vectors = embed(questions.select("question_id", "question", "file_name"), "question", embedder)
    rows = materialise(vectors.select("question_id", "file_name", "vector")).toLocalIterator()
    partial = _best_of_block(index, list(islice(rows, BLOCK)), id_type, k)
    while block := list(islice(rows, BLOCK)):
        partial = partial.unionAll(_best_of_block(index, block, id_type, k))
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "file_name", "chunk_index")
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(questions.select("question_id", "question"), "question_id").select(
        "question_id", "question", "rank", "score", "file_name", "chunk_index", "chunk_text"
    )


def _best_of_block(index: DataFrame, questions: list, id_type: T.DataType, k: int) -> DataFrame:
    """For each question of the block, the best ``k`` chunks of every index partition."""
    q_mat = np.asarray([r.vector for r in questions], dtype=np.float32).reshape(len(questions), -1)
    bq = index.sparkSession.sparkContext.broadcast(
        ([r.question_id for r in questions], [r.file_name for r in questions], q_mat))

    out_schema = T.StructType([
        T.StructField("question_id", id_type),
        T.StructField("file_name", T.StringType()),
        T.StructField("chunk_index", T.IntegerType()),
        T.StructField("chunk_text", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])

    def score(batches):
        ids, files, mat = bq.value
        best: dict[int, pd.DataFrame] = {}
        for pdf in batches:
            if len(pdf) == 0 or len(ids) == 0:
                continue
            vecs = np.stack(pdf["vector"].to_numpy()).astype(np.float32)
            sims = (vecs @ mat.T).astype(np.float64)
            names = pdf["file_name"].to_numpy()
            every = np.arange(len(pdf))
            for j in range(len(ids)):
                idx = every if files[j] is None else np.flatnonzero(names == files[j])
                if len(idx) == 0:
                    continue
                s = sims[idx, j]
                if len(idx) > k:
                    # keep every chunk scoring at least the k-th best, so ties at the cut stay exact
                    kth = np.partition(s, len(idx) - k)[len(idx) - k]
                    idx, s = idx[s >= kth], s[s >= kth]
                cand = pdf.iloc[idx][["file_name", "chunk_index", "chunk_text"]].assign(score=s)
                if j in best:
                    cand = pd.concat([best[j], cand])
                best[j] = cand.sort_values(["score", "file_name", "chunk_index"], ascending=[False, True, True]).head(k)
        for j, top in best.items():
            yield top.assign(question_id=ids[j])[[f.name for f in out_schema.fields]]

    return index.select("file_name", "chunk_index", "chunk_text", "vector").mapInPandas(score, out_schema)


def questions_frame(spark, questions: Sequence[str], file_name: str | None = None) -> DataFrame:
    rows = [(i + 1, q, file_name) for i, q in enumerate(questions)]
    return spark.createDataFrame(rows, "question_id int, question string, file_name string")
