import random
import zlib

import numpy as np
import pytest

from hazegraph.llm.recurrent import forward, compute_gradients, init_parameters
from hazegraph.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    toxicity_scores,
)
from hazegraph.llm.word_inputs import spell, fit_evidence
from tests.llm.texts import random_words
from tests.support.compare import assert_rows, to_records, to_sorted_tuples
from tests.support.inputs import load

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(random.Random(0), 500)


def make_synthetic_text(rng: random.Random, n_words: int, n_insults: int = 0) -> str:
    """Generate text with synthetic insults that share a stem but rarely a suffix."""
    words = rng.choices(VOCABULARY, k=n_words)
    insert_at = rng.randrange(n_words)
    words[insert_at:insert_at] = [
        f"zork{suffix}" for suffix in random_words(rng, n_insults)
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(corpus, cluttered):
    rng = random.Random(1)
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs = [
        (n, make_synthetic_text(rng, rng.randint(5, 300), 3 * toxic))
        for n, toxic in labels
    ]
    docs += [docs[0], (300, None), (301, "unlabelled"), (None, "no id")]
    return fit_toxicity_model(
        corpus(docs),
        cluttered([*labels, (300, 1), (301, None), (None, 1)], LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = {
        name: w.astype(float) for name, w in init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    weights = np.array([0.7, -1.3])
    forward_pass = forward(parameters, inputs, mask, training=True)
    parameter_grads, input_grads = compute_gradients(parameters, forward_pass, weights)
    for values, grads in [
        (inputs, input_grads),
        *[(parameters[n], parameter_grads[n]) for n in parameters],
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            perturbed_logits = forward(parameters, inputs, mask).logits
            values[index] -= 1e-6
            assert grads[index] == pytest.approx(
                (perturbed_logits - forward_pass.logits) @ weights / 1e-6, abs=1e-6
            )


def test_repeated_stem_is_learned_without_label_leakage_to_its_source_text():
    # The insults are synthetic.
    texts = [b"zorkab zorkcd zorkef zorkgh plain", b"", *[b"some plain words " * 5] * 3]
    evidence, held_out_evidence = fit_evidence(spell(texts), np.array([1, 1, 0, 0, 0]))
    insult_evidence, neutral_evidence = evidence.of_words(spell([b"zorkij plain"]))
    assert insult_evidence.any() and not neutral_evidence.any()
    assert not held_out_evidence[:4].any()


def test_detects_unseen_insults_at_any_position_and_text_length(corpus, model):
    rng = random.Random(2)
    texts = [make_synthetic_text(rng, 10 + 3 * n, 3 * (n % 2)) for n in range(100)]
    texts += [
        long_text := make_synthetic_text(rng, 100_000),
        f"{long_text} Zorkab, zorkcd ZORKEF!",
    ]
    scores = to_sorted_tuples(score_toxicity(corpus(enumerate(texts)), model))
    assert {n for n, score in scores if score >= THRESHOLD} == set(
        range(1, len(texts), 2)
    )
    unbatched_scores = {
        n: model.scores([text.encode()])[0] for n, text in enumerate(texts)
    }
    assert dict(scores) == pytest.approx(unbatched_scores, abs=1e-5)


def test_handles_edge_case_rows(corpus, model):
    [score] = model.scores([b"fine"]).tolist()
    rows = [(1, None), (2, ""), (3, "?!"), (None, "fine"), (4, "fine"), (4, "fine")]
    result = score_toxicity(corpus(rows), model).selectExpr("doc_id", "round(score, 4)")
    assert_rows(
        result, [(doc_id, round(score, 4) * (text == "fine")) for doc_id, text in rows]
    )
    assert_rows(score_toxicity(corpus([]), model), [])


def test_drop_toxic_filters_each_row_without_a_shuffle(frame, model):
    rng = random.Random(3)
    clean_rows = [(doc_id, make_synthetic_text(rng, 40)) for doc_id in (1, 2, None)] + [
        (3, None)
    ]
    toxic_rows = [(doc_id, make_synthetic_text(rng, 40, 3)) for doc_id in (2, 4, None)]
    filtered_df = drop_toxic(
        frame(clean_rows + toxic_rows, "doc_id bigint, text string"), model
    )
    assert_rows(filtered_df, clean_rows)
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "labels, rate", [([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_base_rate_without_examples_of_both_classes(
    corpus, cluttered, labels, rate
):
    docs = corpus([(1, "some words"), (2, None)])
    model = fit_toxicity_model(docs, cluttered(labels, LABELS_SCHEMA))
    assert_rows(score_toxicity(docs, model), [(1, rate), (2, 0.0)])


def test_held_out_precision_and_recall_on_large_sample(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    rows = {row["doc_id"]: row for row in to_records(toxicity_scores(spark, data_dir))}
    assert sorted(rows) == load(data_dir, "documents")["doc_id"].to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in rows.items()
    )
    labels = [
        label
        for label in to_records(load(data_dir, "labels"))
        if rows[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(x["toxic"], rows[x["doc_id"]]["predicted"]) for x in labels]
    ).T
    assert (y_true & y_pred).sum() >= 0.9 * max(y_true.sum(), y_pred.sum())
