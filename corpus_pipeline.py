"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. The four filters return rows of `docs` unchanged, including extra columns and
repeated rows. Toxicity is evaluated per row; the other three filter by `doc_id`, so they keep rows
with a null id. Null and empty texts are non-toxic and count as duplicates of each other, and the
remaining one contributes no words to the mix. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hazegraph.llm.corpus import read_corpus_table
from hazegraph.llm.decontamination import drop_contaminated
from hazegraph.llm.exact_copies import drop_exact_duplicates
from hazegraph.llm.mixing import alternating_weights, plan_mix
from hazegraph.llm.near_copies import drop_near_duplicates
from hazegraph.llm.toxicity import drop_toxic, fit_toxicity_model
from hazegraph.sources.tables import spread
from hazegraph.workspace import new_folder

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Distribute `docs` across all cores and cap Arrow batches at 4 MB unless a limit is set.

    Executors retain the off-heap buffers of their largest batches between stages. The setting is
    not restored, because a stage's plan is evaluated lazily when the caller writes it.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, "4m"))
    return spread(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the labelled data in `sf_dir`."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        _prepare_for_python_udfs(docs), fit_toxicity_model(training_docs, labels)
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the document with the largest id."""
    return drop_exact_duplicates(_prepare_for_python_udfs(docs))


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 3) and keep the smallest id per cluster."""
    return drop_near_duplicates(
        _prepare_for_python_udfs(docs), shingle_words=3, radius=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        _prepare_for_python_udfs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5x the word count: one row per copy, with `mix_epoch` and `mix_source`."""
    return plan_mix(spread(docs), alternating_weights, budget=1.5, max_passes=2).rows(
        docs
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
