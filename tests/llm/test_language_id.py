from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tierflow.llm import queries
from tierflow.llm.language_id import (
    _filter_lowest_hashes,
    fit_language_model,
    with_language,
)
from tierflow.llm.linear_chain import forward_backward
from tierflow.llm.word_cache import WordCache

# Synthetic languages. The first two share the same vowels.
ALPHABETS = {"aa": "aeibcdfg", "bb": "aeiklmnp", "cc": "αβγδεζηθ"}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 200, ALPHABETS[lang]))
        for lang in ALPHABETS
        for n in range(150)
    ]
    return fit_language_model(
        create_labelled_df(
            spark, [*rows, (None, "no label"), ("dd", None), ("ee", "1 2")]
        )
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 6, 1, 4, 6, 3, 5]
    scores = 3 * rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    is_start = np.zeros(sum(lengths), bool)
    for indices in np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1]):
        is_start[indices[0]] = True
        paths = np.array(list(product(range(3), repeat=len(indices))))
        weights = np.exp(
            scores[paths, indices].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, indices] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(scores, is_start, transitions)
    assert result.labels == pytest.approx(
        marginals
    ) and result.transitions == pytest.approx(transition_counts)


@pytest.mark.parametrize(("evidence", "stickiness"), [(3, 2), (0.01, 12), (0, 30)])
def test_long_chain_marginals_are_exact_regardless_of_mixing_rate(evidence, stickiness):
    scores = evidence * np.random.default_rng(0).normal(size=(3, 2000))
    scores[0, 0] = scores[1, -1] = 2
    emissions = np.exp(scores)
    transitions = np.exp(stickiness * np.eye(3))
    forward = emissions.copy()
    backward = np.ones_like(scores)
    for step in range(1, 2000):
        forward[:, step] *= (
            forward[:, step - 1] @ transitions / forward[:, step - 1].sum()
        )
        next_weights = emissions[:, -step] * backward[:, -step]
        backward[:, -step - 1] = transitions @ next_weights / next_weights.sum()
    expected = forward * backward / (forward * backward).sum(axis=0)
    result = forward_backward(scores, np.arange(2000) == 0, stickiness * np.eye(3))
    np.testing.assert_allclose(result.labels, expected, rtol=1e-10)


def test_detects_language_spans_in_code_switched_text(spark, model):
    segments = [("aa", 30), ("cc", 8), ("bb", 12)]
    text = " 42 \n".join(
        random_text(1000 + num_words, num_words, ALPHABETS[lang])
        for lang, num_words in segments
    )
    result = (
        with_language(documents(spark, [(1, text.upper())]), model).first().language
    )
    assert result.spans == [("aa", 0, 30), ("cc", 30, 8), ("bb", 38, 12)]
    assert (result.lang, result.score) == ("aa", pytest.approx(0.6, abs=0.02))


def test_learned_transitions_disambiguate_words_from_context(spark, model):
    rows = [(1, "bcd fgb cdfg aei dfb gcb"), (2, "klm npk lmnp aei mnk plk")]
    result = with_language(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.language.spans for row in result] == [[("aa", 0, 6)], [("bb", 0, 6)]]
    assert model.languages == list(ALPHABETS)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


@pytest.mark.parametrize("size_bytes", [0, 500, 1 << 20])
def test_cached_and_uncached_labels_match(model, size_bytes):
    cache = WordCache(model.score_words, len(model.languages), size_bytes)
    for seed in (1, 2, 1, 1):
        mixed_text = " 7 ".join(
            random_text(seed, 40, alphabet) for alphabet in ALPHABETS.values()
        )
        texts = pa.array([mixed_text, "", " 12 ... ", mixed_text.upper()])
        assert model.label(texts, cache) == model.label(texts, model.score_words)


def test_cached_words_are_not_rescored(model):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist())
        or model.score_words(words),
        3,
    )
    for words in (["bad", "", "42"], ["42", "bad"], ["", "kin", "bad"]):
        cache(pa.array(words))
    assert cache_misses == ["bad", "", "42", "kin"]


def test_word_cache_is_isolated_per_model(spark, model):
    input_df = documents(spark, [(i, "bcd fgb cdfg") for i in range(64)], partitions=8)
    rotated_model = replace(model, weights=np.roll(model.weights, 1, axis=0))
    for current_model, lang in ((model, "aa"), (rotated_model, "bb"), (model, "aa")):
        assert {
            row.language.lang
            for row in with_language(input_df, current_model).collect()
        } == {lang}


def test_handles_edge_case_documents(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (9, "12 + 34 ..."), (10, "ζ")]
    result = with_language(documents(spark, rows, partitions=12), model).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.language.lang in (ALPHABETS if has_letter else ["und"])
        assert (
            1 / 3 <= row.language.score <= 1 if has_letter else row.language.score == 0
        )
    assert with_language(documents(spark, []), model).isEmpty()


def test_hash_prefilter_reduces_skewed_language_to_near_sample_size(spark):
    hashes_df = spark.range(50_000, numPartitions=16).selectExpr(
        "if(id < 20, 'rare', 'hot') AS lang", "xxhash64(id) AS draw"
    )
    all_rows = sorted(hashes_df.collect())
    filtered_rows = _filter_lowest_hashes(hashes_df, 500).collect()
    for lang, min_count, max_count in (("rare", 20, 20), ("hot", 500, 600)):
        hashes = sorted(row.draw for row in filtered_rows if row.lang == lang)
        assert min_count <= len(hashes) <= max_count
        assert (
            hashes == [row.draw for row in all_rows if row.lang == lang][: len(hashes)]
        )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_labelled_df(spark, []))
    assert with_language(documents(spark, [(1, "a b")]), model).first().language[
        :2
    ] == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, recording):
    true_labels = dict(stored_rows(recording, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, recording).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
