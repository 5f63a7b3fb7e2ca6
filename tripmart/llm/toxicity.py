"""Score documents by toxicity category, then use those scores to predict overall toxicity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import from_blobs, to_blobs
from tripmart.llm.classifier_chain import ClassifierChain, SparseFeatures
from tripmart.llm.corpus import text_bytes
from tripmart.llm.labels import sample_labelled_docs
from tripmart.llm.tasks import map_slices, materialize

# Keywords that assign categories to a document already labelled as toxic.
CATEGORY_CUES = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "destroy", "hurt", "kill", "murder", "shoot"),
}


def train_toxicity_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
    n_folds: int = 3,
    max_words: int = 4096,
) -> ClassifierChain:
    """Fit a classifier chain that predicts each category, then the binary ``toxic`` column of ``labels_df``.

    A category without keywords takes its labels from the column of the same name. The others are weakly
    labelled: an example is positive if it is toxic and contains a keyword, so one overall label is enough
    to train a chain. Keywords are only used for labelling; the predictive words are learned.

    Training uses at most ``max_examples`` documents from ``sample_labelled_docs``, further limited to
    ``max_entries`` sparse feature entries in total (one per distinct word per document, 12 bytes each). A
    category with no positive examples, as with an empty table, always gets probability 0.
    """
    label_cols = [
        *(name for name, keywords in categories.items() if not keywords),
        "toxic",
    ]
    sample_df = sample_labelled_docs(docs_df, labels_df, label_cols, max_examples)
    features, labels = _collect_training_data(
        sample_df.select("draw", F.array(*label_cols).alias("known"), "text"),
        max_entries,
    )
    targets = dict(zip(label_cols, labels.reshape(-1, len(label_cols)).T > 0))
    for name, keywords in categories.items():
        if keywords:
            is_keyword = np.isin(
                features.columns,
                SparseFeatures.of_texts([word.encode() for word in keywords]).columns,
                kind="sort",
            )
            targets[name] = targets["toxic"] & (
                np.bincount(features.rows[is_keyword], minlength=features.n_rows) > 0
            )
    return ClassifierChain.fit(
        features,
        {name: targets[name] for name in (*categories, "toxic")},
        n_folds,
        max_words,
    )


def score_toxicity(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` (probability >= ``threshold``) and a ``NAME_score`` per classifier for each row.

    A null or empty text is scored as having no predictive words. Rows are scored independently, without
    a shuffle and regardless of their ids.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = chain.predict(SparseFeatures.of_texts(batch["text"].to_pylist()))
        predictions = {"doc_id": batch["doc_id"], "toxic": scores["toxic"] >= threshold}
        return predictions | {f"{name}_score": score for name, score in scores.items()}

    score_fields = ", ".join(f"`{name}_score` double" for name in reversed(chain.links))
    input_df = docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_slices(
        input_df, score_batch, f"doc_id bigint, toxic boolean, {score_fields}"
    )


def _collect_training_data(
    sample_df: DataFrame, max_entries: int
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect features and labels for the first examples, ordered by ``draw``, that fit within ``max_entries``."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = SparseFeatures.of_texts(batch["text"].to_pylist())
        bounds = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        packed = {
            "words": to_blobs(features.columns, bounds),
            "values": to_blobs(features.values, bounds),
        }
        return {
            "draw": batch["draw"],
            "known": batch["known"],
            "entries": np.diff(bounds),
        } | packed

    schema = (
        "draw bigint, known array<int>, entries bigint, words binary, values binary"
    )
    examples_df = materialize(
        map_slices(sample_df.withColumn("text", text_bytes()), featurize_batch, schema)
    )
    running_total_df = examples_df.select(
        "draw", F.sum("entries").over(Window.orderBy("draw")).alias("so_far")
    )
    max_draw = (
        running_total_df.filter(F.col("so_far") <= max_entries)
        .agg(F.max("draw"))
        .first()[0]
    )
    table = (
        examples_df.filter(F.col("draw") <= F.lit(max_draw)).orderBy("draw").toArrow()
    )
    (columns, bounds), (values, _) = from_blobs(table["words"], np.int32), from_blobs(
        table["values"], np.float32
    )
    rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(bounds))
    return SparseFeatures(len(table), rows, columns, values), np.array(
        table["known"].to_pylist()
    )
