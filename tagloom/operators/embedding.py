"""Batch text embedding with a caller-supplied encoder.

An encoder factory is a picklable callable returning ``encode(texts) -> array (n, dim)``.
The factory runs once per task, so a model is loaded once per task and fed small batches, whose
vectors are passed on before the next batch is encoded; vectors are scaled to unit length (an all-zero output stays zero).
Each text is encoded on its own, so results do not depend on batching or partitioning.
"""

from __future__ import annotations

import hashlib
import sys
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them with the tasks so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMBEDDING_DIM = 384
ENCODE_BATCH = 64

Encoder = Callable[[list[str]], np.ndarray]
EncoderFactory = Callable[[], Encoder]

_WORD = re.compile(r"\w+")


class HashingEncoder:
    """Deterministic signed feature hashing of lower-case word tokens (Weinberger et al.,
    2009).  A stand-in for a sentence model wherever no model weights are available: each
    token adds +1 or -1 to the bucket given by the first 8 hex digits of its md5."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def __call__(self) -> Encoder:
        dim = self.dim

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim))
            for row, text in enumerate(texts):
                for token in _WORD.findall((text or "").lower()):
                    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
                    out[row, h % dim] += 1.0 if (h // dim) % 2 == 0 else -1.0
            return out

        return encode


def _unit_rows(mat: np.ndarray) -> np.ndarray:
    norms = np.sqrt((mat * mat).sum(axis=1, keepdims=True))
    return np.where(norms > 0, mat / np.where(norms > 0, norms, 1.0), 0.0)


def embed_texts(texts: DataFrame, encoder_factory: EncoderFactory, dim: int = EMBEDDING_DIM,
                batch_size: int = ENCODE_BATCH, text_col: str = "text") -> DataFrame:
    """(work_id, vector): each text encoded and scaled to unit length as ``dim`` floats."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                mat = np.asarray(model(part["text"].fill_null("").to_pylist()), dtype=np.float64)
                if mat.ndim != 2 or mat.shape[1] != dim:
                    raise ValueError(f"encoder returned shape {mat.shape}, expected (n, {dim})")
                values = pa.array(_unit_rows(mat).astype(np.float32).reshape(-1))
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * dim)
                yield pa.RecordBatch.from_arrays([part["work_id"], pa.ListArray.from_arrays(offsets, values)], ["work_id", "vector"])

    schema = T.StructType([texts.schema["work_id"], T.StructField("vector", T.ArrayType(T.FloatType()))])
    return texts.select("work_id", F.col(text_col).alias("text")).mapInArrow(encode, schema)
