import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_toxicity import make_synthetic_text
from tests.llm.texts import random_text
from tests.support.compare import assert_rows, to_records
from tests.support.inputs import arrow_table

DOCS_SCHEMA = "doc_id bigint, text string, source string"

# IDs of the synthetic documents that each filter stage is expected to drop.
DROPPED_IDS_BY_STAGE = {
    "toxicity": {*range(0, 100, 5), 200},
    "exact_dedup": {1, 301},
    "simhash_near_dedup": {202, 201, 302},
    "benchmark_decontamination": {203},
}


def write_corpus(data_dir, docs: list, labels: list, items: list) -> str:
    pq.write_table(arrow_table(docs, DOCS_SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table(labels, "doc_id bigint, toxic int"), data_dir / "labels.parquet"
    )
    pq.write_table(
        arrow_table(items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[list, str]:
    rng = random.Random(1)
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    item = random_text(rng, 20)
    texts = {n: make_synthetic_text(rng, 120, 3 * toxic) for n, toxic in labels}
    texts[2] = make_synthetic_text(rng, 50_000)
    texts |= {
        200: make_synthetic_text(rng, 120, 3),
        201: texts[1].upper(),
        202: texts[2] + " more",
    }
    texts |= {
        203: f"{make_synthetic_text(rng, 50)} {item}",
        301: None,
        302: "",
        None: "no id",
    }
    docs = [(n, text, rng.choice(["a", "b", None])) for n, text in texts.items()]
    docs.append(docs[3])
    return docs, write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, labels, [(1, item)]
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES[:-1], ids=list(DROPPED_IDS_BY_STAGE)
)
def test_each_filter_drops_expected_documents_and_preserves_edge_case_rows(
    spark, cluttered, planted, name, stage
):
    rows, data_dir = planted
    docs = cluttered(rows, DOCS_SCHEMA)
    docs = docs.select(*reversed(docs.columns))
    filtered_df = stage(spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", "source"),
        [r for r in rows if r[0] not in DROPPED_IDS_BY_STAGE[name]],
    )


def test_mix_contains_only_documents_that_pass_all_filters(spark, planted):
    rows, data_dir = planted
    mixed_rows = to_records(corpus_pipeline.run(spark, data_dir))
    retained_rows = [
        row
        for row in rows
        if row[0] not in set().union(*DROPPED_IDS_BY_STAGE.values()) - {201}
    ]
    assert {(row["doc_id"], row["text"], row["source"]) for row in mixed_rows} <= set(
        retained_rows
    )
    assert {row["mix_epoch"] for row in mixed_rows} == {0, 1} and any(
        row["doc_id"] == 201 for row in mixed_rows
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])), [])
