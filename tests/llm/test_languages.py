import random
import zlib

import pytest

from hazegraph.llm.languages import (
    fit_language_model,
    identify_languages,
    language_predictions,
)
from tests.llm.texts import random_text
from tests.support.compare import assert_rows, to_records
from tests.support.inputs import load

# Synthetic languages, two of which share most of their alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdeíóü", "cc": "абвгдеж"}


@pytest.fixture(scope="module")
def model(cluttered):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 300, letters), lang) for lang, letters in ALPHABETS.items()
    ] * 2
    rows += [
        (random_text(rng, 9000, letters), lang) for lang, letters in ALPHABETS.items()
    ]
    rows += [(None, "aa"), ("123 !", "dd"), ("xyz", None)]
    return fit_language_model(cluttered(rows, "text string, lang string"))


def test_fit_ignores_languages_without_alphabetic_text(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_estimates_language_shares_and_ignores_isolated_foreign_word(corpus, model):
    rng = random.Random(2)
    mixtures = [{"aa": 1}, {"bb": 0.7, "aa": 0.3}, {"cc": 0.5, "aa": 0.3, "bb": 0.2}]
    texts = [
        " ".join(
            random_text(rng, int(900 * share), ALPHABETS[lang])
            for lang, share in mixture.items()
        )
        for mixture in mixtures
    ]
    texts += [
        texts[0] + " íóü",
        random_text(rng, 2000, "abcdefgh") + " где же" * 100_000,
    ]
    mixtures += [{"aa": 1}, {"cc": 0.98, "aa": 0.02}]
    for row in to_records(identify_languages(corpus(enumerate(texts)), model)):
        expected = mixtures[row["doc_id"]]
        actual = {x["lang"]: x["share"] for x in row["languages"]}
        assert list(actual) == list(expected) and actual == pytest.approx(
            expected, abs=0.03
        )
        assert (
            row["score"]
            == pytest.approx(actual[row["lang_pred"]])
            == max(actual.values())
        )


def test_handles_edge_case_rows(corpus, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²³ _?"),
        (None, "ГДЕ ЖЕ ВЕДА"),
        *[(4, "где же веда")] * 2,
    ]
    cc_prediction = ("cc", 1.0, [{"lang": "cc", "share": 1.0}])
    expected = [(n, "und", 0.0, []) for n in (1, 2, 3)] + [
        (n, *cc_prediction) for n in (None, 4, 4)
    ]
    result_df = identify_languages(corpus(rows), model)
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 3)", "languages"),
        expected,
    )


def test_breaks_ties_alphabetically(cluttered, corpus):
    tied_model = fit_language_model(
        cluttered([("abc", "zz"), ("abc", "yy")], "text string, lang string")
    )
    result_df = identify_languages(corpus([(1, "abc")]), tied_model)
    assert_rows(result_df.select("lang_pred", "score"), [("yy", 0.5)])


def test_handles_empty_tables(cluttered, corpus, model):
    empty_model = fit_language_model(cluttered([], "text string, lang string"))
    assert_rows(
        identify_languages(corpus([(1, "abc")]), empty_model), [(1, "und", 0.0, [])]
    )
    assert_rows(identify_languages(corpus([]), model), [])


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = load(sample_dir, "documents").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    rows = to_records(language_predictions(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == docs["doc_id"]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
