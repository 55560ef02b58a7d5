"""Score whole documents for toxicity with a neural network trained on labelled documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.llm.corpus import (
    select_id_and_bytes,
    in_fold,
    read_corpus_table,
    read_documents,
    share,
    slice_batches,
    text_bytes,
)
from hazegraph.llm.toxicity_model import ToxicityModel, train_model
from hazegraph.workspace import materialize

THRESHOLD = 0.3

_SCORING_BATCH_BYTES = 2**20


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a stratified sample of the documents whose `toxic` label in `labels_df` is 0 or 1.

    Each class is capped at half of `max_examples` distinct texts and half of `max_bytes`, sampled
    by a seeded hash of the text. The toxic base rate is computed over all labelled documents. A
    text with conflicting labels counts as toxic. If either class has no example containing words,
    training is skipped and the model predicts the base rate (zero if there are no labels).
    """
    texts_df = select_id_and_bytes(docs_df).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    valid_labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    labelled_df = materialize(
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(valid_labels_df, "doc_id")
        .groupBy("draw", "bytes")
        .agg(
            F.max("toxic").alias("toxic"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n"),
        )
    )
    base_rate = (
        labelled_df.agg(F.sum(F.col("toxic") * F.col("n")) / F.sum("n")).first()[0]
        or 0.0
    )

    eligible_df = labelled_df.filter(F.col("bytes") <= max_bytes // 2)
    non_toxic_df, toxic_df = (
        eligible_df.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sample_keys_df = (
        non_toxic_df.union(toxic_df)
        .withColumn(
            "total", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .filter(F.col("total") <= max_bytes // 2)
    )
    sample = texts_df.join(F.broadcast(sample_keys_df), ["doc_id", "draw"]).select(
        "draw", "text", "toxic"
    )
    sample = sample.distinct().toArrow().sort_by("draw")
    return train_model(
        sample["text"].to_pylist(), sample["toxic"].to_numpy(), base_rate, seed
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the maximum toxicity probability over its windows.

    Every window is scored, so long texts are not truncated. Texts that are null, empty or contain
    no words score zero. Rows are scored independently, regardless of `doc_id`.
    """
    return docs_df.select(
        F.col("doc_id").cast("bigint"), _score(docs_df.sparkSession, model)
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs_df` that score below the threshold, regardless of `doc_id`.

    Rows are filtered within their partition, so there is no shuffle however many are dropped.
    """
    return docs_df.filter(_score(docs_df.sparkSession, model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a quarter of the labels held out, then score every document."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores_df = score_toxicity(docs_df, model)
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    load_model = share(spark, model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model().scores
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches),
            _SCORING_BATCH_BYTES,
        ):
            yield pa.array(predict(batch["text"].to_pylist()), pa.float64())

    # Mark the UDF nondeterministic so the optimizer cannot push a score filter below a repartition.
    return (
        F.arrow_udf(score, "double").asNondeterministic()(text_bytes()).alias("score")
    )
