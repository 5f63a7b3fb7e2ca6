"""Sample a bounded number of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning ``text``, the 0/1 ``label_columns`` and ``draw``.

    ``draw`` is a pseudorandom sort key hashed from the id, so the sample is deterministic. Rows with a null id
    or label are dropped. Conflicts within an id resolve to the maximum label and the minimum text.
    """
    sampled_labels = materialize(
        labels.select("doc_id", *label_columns)
        .dropna()
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in label_columns))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", *label_columns).agg(F.min("text").alias("text"))
