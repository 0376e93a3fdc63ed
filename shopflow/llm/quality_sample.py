"""Labelled texts as numbers, for training the quality models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.textbytes import Texts, text_function

#: Labelled rows that a model is trained on at most, picked by a hash of their id.
TRAINING_ROWS = 4000


def labelled_features(docs: DataFrame, labels: DataFrame, features: Callable[[Texts], np.ndarray], rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``rows`` labelled documents, in an order that reruns keep.

    Executors turn the texts into features; the driver gets those of the sample only. Rows with
    a NULL id or label are left out.
    """
    sample = (
        labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )
    measure = text_function(lambda texts: {"features": [row.tobytes() for row in features(texts).astype(np.float32)]}, "features binary")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
    found = texts.select("id", "label", measure("text")["features"].alias("features")).toPandas()
    found = found.sort_values(["id", "label", "features"])
    matrix = np.frombuffer(b"".join(found["features"]), dtype=np.float32)
    return matrix.reshape(len(found), -1 if len(found) else features(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]).astype(float), found["label"].to_numpy(dtype=float)
