"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features give an emission score for each language, and learned transition scores model switches
between languages. Labels are per document, so code-switched training examples are synthesised by
concatenating runs of words from different documents. Tasks train on shards of these examples, and
their parameters are averaged after every epoch (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, collect_list, expr

from tierflow.functions.sql import exprs
from tierflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
    text_slices,
)
from tierflow.llm.frames import VALID_TEXT_SQL, cache_per_worker
from tierflow.llm.linear_chain import Posteriors, forward_backward
from tierflow.llm.word_cache import WordCache, WordScorer
from tierflow.llm.word_features import NUM_FEATURES, extract_features, normalise_words
from tierflow.storage.scratch import materialise, stored_briefly

UNDETERMINED = "und"

_LANGUAGE_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<lang: string, first_word: long, words: long>>>"
)
_SHORTEST_RUN, _LONGEST_RUN = 4, 40
_RUNS_PER_CHAIN, _RUNS_PER_STEP = 4, 96
_NUM_SHARDS = 4
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.2


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``words`` indexes ``vocabulary``; ``bounds`` holds text offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> _TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, vocabulary_mask: np.ndarray) -> _TokenizedTexts:
        """Filter each text to the words selected by ``vocabulary_mask``."""
        word_mask = vocabulary_mask[self.words]
        return _TokenizedTexts(
            self.vocabulary,
            self.words[word_mask],
            lengths_to_offsets(word_mask)[self.bounds],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with a lexicon, feature weights and transition scores for each of ``languages``."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return emission scores of shape (words, languages), with NaN for words without letters."""
        normalised = normalise_words(words)
        scores = self._scores(*extract_features(normalised, self.lexicons))
        return np.where(normalised.have_letters(), scores, np.nan).T

    def label(self, texts: pa.Array, score_words: WordScorer) -> pa.Array:
        """Label texts using :meth:`score_words` or a cached version of it."""
        slices = (
            _TokenizedTexts.split(texts[text_slice])
            for text_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [self._label_slice(tokens, score_words) for tokens in slices]
        )

    def trained_on(self, runs: pa.Table) -> LanguageModel:
        """Return a copy trained for one AdaGrad epoch on the likelihood of concatenated runs."""
        model = replace(
            self, weights=self.weights.copy(), transitions=self.transitions.copy()
        )
        weight_accumulator = np.ones_like(self.weights)
        transition_accumulator = 1.0
        for batch in runs.combine_chunks().to_batches(_RUNS_PER_STEP):
            features, weight_grads, transition_grads = model._slopes(batch)
            weight_accumulator[:, features] += weight_grads**2
            weight_grads /= np.sqrt(weight_accumulator[:, features])
            model.weights[:, features] += _WEIGHT_RATE * weight_grads
            transition_accumulator += transition_grads**2
            model.transitions[:] += (
                _TRANSITION_RATE * transition_grads / transition_accumulator**0.5
            )
        return model

    def _slopes(
        self, runs: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's active features, their weight gradients and the transition gradients.

        Each gradient is the observed count minus the expected count.
        """
        tokens = _TokenizedTexts.split(runs["text"])
        normalised = normalise_words(tokens.vocabulary)
        tokens = tokens.only(normalised.have_letters())
        word_features, feature_offsets = extract_features(normalised, self.lexicons)
        run_ids = segment_ids(tokens.bounds)
        start_mask = run_start_mask(run_ids // _RUNS_PER_CHAIN)
        labels = pc.index_in(runs["lang"], pa.array(self.languages)).to_numpy()
        observed = np.eye(len(self.languages))[:, labels[run_ids]]
        expected = self._infer(
            self._scores(word_features, feature_offsets), tokens, start_mask
        )
        features, inverse_indices = np.unique_inverse(word_features)
        word_ids = segment_ids(feature_offsets)
        vocabulary_size = len(tokens.vocabulary)
        weight_grads = [
            np.bincount(
                inverse_indices,
                np.bincount(tokens.words, errors, vocabulary_size)[word_ids],
            )
            for errors in observed - expected.labels
        ]
        observed_transitions = (np.roll(observed, 1, axis=1) * ~start_mask) @ observed.T
        return (
            features,
            np.array(weight_grads),
            observed_transitions - expected.transitions,
        )

    def _label_slice(
        self, tokens: _TokenizedTexts, score_words: WordScorer
    ) -> pa.Array:
        scores = score_words(tokens.vocabulary).T
        tokens = tokens.only(~np.isnan(scores[0]))
        start_mask = run_start_mask(segment_ids(tokens.bounds))
        marginals = self._infer(scores, tokens, start_mask).labels
        label_names = pa.array([*self.languages, UNDETERMINED])

        best_labels = marginals.argmax(axis=0)
        span_starts = np.flatnonzero(start_mask | run_start_mask(best_labels))
        span_offsets = np.searchsorted(span_starts, tokens.bounds)
        spans = _to_struct_array(
            lang=label_names.take(best_labels[span_starts]),
            first_word=span_starts - tokens.bounds[segment_ids(span_offsets)],
            words=np.diff(span_starts, append=len(best_labels)),
        )
        word_counts = np.diff(tokens.bounds)
        fractions = np.array(
            [segment_sums(row, tokens.bounds) for row in marginals]
        ) / np.maximum(word_counts, 1)
        has_prediction = (word_counts > 0) & bool(self.languages)
        return _to_struct_array(
            lang=label_names.take(
                np.where(has_prediction, fractions.argmax(axis=0), len(self.languages))
            ),
            score=(fractions.max(axis=0) * has_prediction).round(9),
            spans=to_list_array(spans, span_offsets),
        )

    def _scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.array(
            [segment_sums(row.take(features), offsets) for row in self.weights]
        )

    def _infer(
        self, scores: np.ndarray, tokens: _TokenizedTexts, start_mask: np.ndarray
    ) -> Posteriors:
        token_scores = scores.astype(np.float64, order="C").take(tokens.words, axis=1)
        return forward_backward(token_scores, start_mask, self.transitions)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct column, computed only from the row's full ``text``.

    Words are split on ASCII whitespace and must contain a letter. ``lang`` is the language with the
    highest expected fraction of words, with ties broken alphabetically, and ``score`` is that
    fraction. ``spans`` lists runs of consecutive words with the same most likely ``lang``, each
    with a zero-based start index (``first_word``) and a length (``words``).

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Duplicate rows and other columns are preserved, and empty input produces
    empty output.
    """
    cache_factory = partial(WordCache, model.score_words, len(model.weights))
    get_cache = cache_per_worker(documents.sparkSession, cache_factory)

    @arrow_udf(_LANGUAGE_SCHEMA)
    def label(texts: pa.Array) -> pa.Array:
        return model.label(texts, get_cache())

    return documents.withColumn("language", label(expr(VALID_TEXT_SQL)))


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = 2_000,
    runs_per_language: int = 8_000,
    lexicon_size: int = 1_000,
    num_epochs: int = 2,
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    The training set is capped at ``documents_per_language`` distinct texts per language and, from
    those, ``runs_per_language`` runs of up to 40 words, both sampled by hash. A language's lexicon
    holds the ``lexicon_size`` most frequent words in its runs. Duplicate texts count once.
    """
    with stored_briefly(
        _sample_runs(documents, documents_per_language, runs_per_language)
    ) as runs:
        lexicons = _build_lexicons(runs, lexicon_size)
        num_labels = max(len(lexicons), 1)
        model = LanguageModel(
            list(lexicons),
            list(lexicons.values()),
            np.zeros((num_labels, NUM_FEATURES), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        for epoch in range(num_epochs if lexicons else 0):
            model = _train_averaged_epoch(model, runs, epoch)
    return model


def _sample_runs(documents: DataFrame, max_texts: int, max_runs: int) -> DataFrame:
    labelled = (
        documents.selectExpr("string(lang) AS lang", f"{VALID_TEXT_SQL} AS text")
        .filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        .selectExpr("*", "xxhash64(text) AS draw")
    )
    # Rank only the hashes, then broadcast the cutoff hash, which is one row per language.
    hashes = materialise(labelled.select("lang", "draw").distinct())
    sampled_hashes = _limit_per_language(
        _filter_lowest_hashes(hashes, max_texts), "draw", max_texts
    )
    cutoffs = sampled_hashes.groupBy("lang").agg(*exprs("max(draw) AS last_draw"))
    sample = (
        labelled.join(broadcast(cutoffs), "lang").filter("draw <= last_draw").distinct()
    )
    run_length_sql = (
        f"int({_SHORTEST_RUN} + pmod(draw, {_LONGEST_RUN - _SHORTEST_RUN + 1}))"
    )
    run_text_sql = "array_join(slice(words, first, length), ' ')"
    runs_sql = f"transform(sequence(1, size(words), length), first -> {run_text_sql})"
    all_runs = (
        sample.selectExpr(
            "lang", r"split(text, r'\s+') AS words", f"{run_length_sql} AS length"
        )
        .selectExpr("lang", f"explode({runs_sql}) AS text")
        .filter(r"text RLIKE r'\p{L}'")
    )
    return _limit_per_language(all_runs, "xxhash64(text)", max_runs)


def _filter_lowest_hashes(hashes: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest hashes per language, overshooting by at most about 10%.

    The cutoff comes from a log-scale histogram with eight bins per power of two. It has fewer than
    500 rows per language, regardless of the number of documents and partitions.
    """
    binned = hashes.selectExpr(
        "*", f"floor(8 * log2(shiftright(draw, 2) + {2**61 + 1})) AS bin"
    )
    count_below_sql = (
        "sum(count) OVER (PARTITION BY lang ORDER BY bin) - count AS below"
    )
    bins = (
        binned.groupBy("lang", "bin").count().selectExpr("lang", "bin", count_below_sql)
    )
    return binned.join(
        broadcast(bins.filter(f"below < {count}")), ["lang", "bin"], "left_semi"
    )


def _limit_per_language(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Keep the top ``limit`` rows per language, limiting each partition first to avoid skew."""
    df = df.selectExpr("*", "spark_partition_id() AS part")
    for partition_by in ("lang, part", "lang"):
        row_number_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
        df = (
            df.selectExpr("*", row_number_sql).filter(f"place <= {limit}").drop("place")
        )
    return df.drop("part")


def _build_lexicons(runs: DataFrame, size: int) -> dict[str, np.ndarray]:
    words_sql = r"explode(split(regexp_replace(text, r'[^\p{L} ]', ''), ' ')) AS word"
    counts = (
        runs.selectExpr("lang", words_sql)
        .filter("word != ''")
        .groupBy("lang", "word")
        .count()
    )
    top_words = _limit_per_language(counts, "count DESC, word", size)
    word_lists = top_words.groupBy("lang").agg(collect_list("word")).collect()
    return {
        lang: normalise_words(pa.array(words)).hashes()
        for lang, words in sorted(word_lists)
    }


def _train_averaged_epoch(
    model: LanguageModel, runs: DataFrame, epoch: int
) -> LanguageModel:
    """Train a replica of the model on each shard of the runs, then average their parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        trained = model.trained_on(shard.sort_by("draw"))
        params = np.hstack([trained.weights, trained.transitions], dtype=np.float32)
        return pa.table(
            {
                "label": np.arange(len(params)),
                "learned": [row.tobytes() for row in params],
            }
        )

    def average_params(replicas: pa.Table) -> pa.Table:
        params = [
            np.frombuffer(row, np.float32)
            for row in sorted(replicas["learned"].to_pylist())
        ]
        return pa.table(
            {"label": replicas["label"][:1], "learned": [np.mean(params, 0).tobytes()]}
        )

    schema = "label long, learned binary"
    averaged = (
        runs.selectExpr("*", f"xxhash64({epoch}, lang, text) AS draw")
        .selectExpr("*", f"pmod(draw, {_NUM_SHARDS}) AS shard")
        .repartitionByRange(_NUM_SHARDS, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
        .groupBy("label")
        .applyInArrow(average_params, schema)
    )
    new_params = np.array(
        [np.frombuffer(row, np.float32) for _, row in sorted(averaged.collect())]
    )
    return replace(
        model,
        weights=new_params[:, :NUM_FEATURES],
        transitions=new_params[:, NUM_FEATURES:],
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
