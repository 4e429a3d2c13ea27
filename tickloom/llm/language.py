"""Word-level language identification, with backoff to shorter character n-grams for out-of-vocabulary words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    when,
    zip_with,
)

from tickloom.folders import materialize
from tickloom.llm.characters import slice_by_budget
from tickloom.llm.columns import look_up, null_to_empty, temp_column_name
from tickloom.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges
from tickloom.validation import require_columns, require_positive

UNDETERMINED = "und"

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
# A feature's order is its n-gram length; this sentinel marks whole-word features.
_WHOLE_WORD_ORDER = 0
# Smoothing: a feature unseen in a language is scored as this many times rarer than the rarest feature of its order.
_UNSEEN_FEATURE_PENALTY = 10
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages by descending training size, and entries (lang, order, feature, log_frequency, gain).

    If all entries fit in memory, they are in `features`. Otherwise `features` holds the entries of the most frequent
    words, `counterparts` holds entries for the same words in languages where they are rare, and the materialized
    `gains` table (order, feature, per-language gains) covers every word and n-gram.
    """

    languages: tuple[str, ...]
    longest_gram: int
    features: pa.Table
    counterparts: pa.Table | None = None
    gains: DataFrame | None = None


def fit_language_model(
    docs: DataFrame, longest_gram: int = 4, max_features: int = 500_000
) -> LanguageModel:
    """Fit a model on `docs` (text, lang) by counting lowercased words and their space-padded character n-grams.

    Frequencies are computed from the full counts, and no feature is pruned. `max_features` only limits the entries
    that are held in memory and broadcast; it does not affect results. Rows with a null language or no letters are
    ignored, and duplicate rows are counted separately.
    """
    require_columns(docs, ["text", "lang"], "training")
    require_positive(longest_gram=longest_gram, max_features=max_features)
    tokens = docs.filter(col("lang").isNotNull()).select(
        "lang", explode(_extract_words("text")).alias("feature")
    )
    word_counts = materialize(
        tokens.groupBy("lang", lit(_WHOLE_WORD_ORDER).alias("order"), "feature").count()
    )
    # Each word is only a few bytes but explodes into dozens of n-grams, so size-based partitioning gives too few tasks.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_ngrams = concat(
        *(_char_ngrams("feature", order) for order in range(1, longest_gram + 1))
    )
    ngram_counts = (
        word_counts.repartition(n_partitions, "feature")
        .select("lang", "count", explode(all_ngrams).alias("feature"))
        .filter(col("feature") != " ")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", length("feature"))
    )
    counts = word_counts.unionByName(materialize(ngram_counts))

    agg_exprs = (
        F.sum("count").alias("total"),
        F.min("count").alias("rarest"),
        F.count("*").alias("n_entries"),
    )
    totals = materialize(counts.groupBy("lang", "order").agg(*agg_exprs))
    summary = sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
    languages = tuple(row.lang for row in summary if row.order == _WHOLE_WORD_ORDER)
    entries = _entries(counts, totals)
    if sum(row.n_entries for row in summary) <= max_features:
        return LanguageModel(
            languages, longest_gram, entries.drop("count").toArrow().combine_chunks()
        )

    gain_vector = array(
        *(
            F.sum(when(col("lang") == lang, col("gain")).otherwise(0.0))
            for lang in languages
        )
    )
    agg_exprs = F.max("count").alias("count"), F.count("*").alias("n_entries")
    gains = materialize(
        entries.groupBy("order", "feature").agg(gain_vector.alias("gains"), *agg_exprs)
    )
    vocabulary = gains.filter(col("order") == _WHOLE_WORD_ORDER)
    min_count = _find_min_count(vocabulary, max_features)
    common_words = vocabulary.filter(col("count") >= min_count)
    in_memory = (
        entries.join(common_words, ["order", "feature"], "left_semi")
        .select(*entries.columns)
        .toArrow()
    )
    is_common = pc.field("count") >= min_count
    features, counterparts = (
        in_memory.filter(mask).drop_columns("count") for mask in (is_common, ~is_common)
    )
    return LanguageModel(
        languages,
        longest_gram,
        features,
        counterparts,
        gains.select("order", "feature", "gains"),
    )


def add_language(
    docs: DataFrame, model: LanguageModel, drop: Sequence[str] = ()
) -> DataFrame:
    """Add `lang_pred`, the language with the highest log-likelihood over the words of `text`, and its `score`.

    An out-of-vocabulary word gets the mean score of its known n-grams, at the highest order that has any.
    `score` is the normalized likelihood of the predicted language. Ties go to the language with more training text.
    Null texts and texts without letters get `und` with score 0, as does every text if the model has no languages.

    Words missing from the in-memory model are counted per document and joined to the materialized `gains` table.
    This materializes and shuffles the rows, so list unneeded columns in `drop`. Words are never truncated. A task
    uses about 30 bytes per character of its longest text, or 150 if that text is a single word.
    """
    require_columns(docs, ["text"], "document")
    if not model.languages:
        return docs.drop(*drop).withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    languages = model.languages
    fits_in_memory = model.gains is None
    in_memory = (
        model.features
        if fits_in_memory
        else pa.concat_tables([model.features, model.counterparts])
    )
    broadcast_features = docs.sparkSession.sparkContext.broadcast(
        in_memory.drop_columns("log_frequency").combine_chunks()
    )

    @arrow_udf(
        "n_words long, totals array<double>, rest array<struct<word: string, n: long>>"
    )
    def sum_word_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(languages, broadcast_features.value)
        for word_lists in batches:
            cell_counts = (
                pc.list_value_length(word_lists).to_numpy().astype(np.int64) + 1
            ) * len(languages)
            for row_slice in slice_by_budget(cell_counts, _MAX_CELLS_PER_BATCH):
                yield scorer.add_up(word_lists[row_slice])
                # Arrow's allocator would otherwise retain the memory of every chunk's hash tables.
                pa.default_memory_pool().release_unused()

    partial_col = temp_column_name()
    totals_col = temp_column_name()
    scored = docs.withColumn(partial_col, sum_word_gains(_extract_words("text"))).drop(
        *drop
    )
    scored = (
        scored.withColumn(totals_col, col(partial_col)["totals"])
        if fits_in_memory
        else _add_language_totals(scored, partial_col, totals_col, model)
    )
    has_words = col(partial_col)["n_words"] > 0
    max_total = array_max(totals_col)
    best_language = element_at(
        lit(list(languages)), array_position(totals_col, max_total).cast("int")
    )
    score = 1 / aggregate(
        totals_col, lit(0.0), lambda acc, total: acc + exp(total - max_total)
    )
    return (
        scored.withColumn(
            "lang_pred", when(has_words, best_language).otherwise(UNDETERMINED)
        )
        .withColumn("score", when(has_words, score).otherwise(0.0))
        .drop(partial_col, totals_col)
    )


def _add_language_totals(
    scored: DataFrame, partial_col: str, output_col: str, model: LanguageModel
) -> DataFrame:
    """Add `output_col`: the totals in `partial_col` plus the gains of its unscored words, looked up in `model.gains`."""
    row_id_col = temp_column_name()
    scored = materialize(scored.withColumn(row_id_col, monotonically_increasing_id()))
    word_counts = scored.select(row_id_col, inline(col(partial_col)["rest"]))
    word_counts = look_up(
        word_counts,
        _lookup_word_gains(word_counts.select("word").distinct(), model),
        word=col("word"),
    )
    gain_vector = array(
        *(F.sum(col("n") * col("gains")[i]) for i in range(len(model.languages)))
    )
    remaining_gains = word_counts.groupBy(row_id_col).agg(gain_vector.alias(output_col))
    partial_totals = col(partial_col)["totals"]
    totals = coalesce(
        zip_with(
            partial_totals,
            output_col,
            lambda total, gain: total + coalesce(gain, lit(0.0)),
        ),
        partial_totals,
    )
    scored = scored.withColumn(partial_col, col(partial_col).dropFields("rest"))
    return (
        scored.join(remaining_gains, row_id_col, "left")
        .withColumn(output_col, totals)
        .drop(row_id_col)
    )


def _lookup_word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (word, gains) for the training vocabulary, plus any unseen word in `words` that has a known n-gram."""

    def get_gains_for_order(order: int) -> DataFrame:
        return model.gains.filter(col("order") == order).drop("order")

    word_gains = get_gains_for_order(_WHOLE_WORD_ORDER).withColumnRenamed(
        "feature", "word"
    )
    unscored = words.join(word_gains, "word", "left_anti")
    mean_gains = array(*(avg(col("gains")[i]) for i in range(len(model.languages))))
    for order in range(model.longest_gram, 0, -1):
        # Use a hash as the join key for long words; repeating the word on every n-gram row would take quadratic space.
        keyed = unscored.withColumn(
            "key", when(length("word") < 64, col("word")).otherwise(sha2("word", 256))
        )
        ngrams = keyed.select("key", explode(_char_ngrams("word", order)).alias("gram"))
        matched = look_up(
            ngrams, get_gains_for_order(order), feature=col("gram")
        ).dropna(subset="gains")
        backoff_gains = materialize(
            keyed.join(
                matched.groupBy("key").agg(mean_gains.alias("gains")), "key", "left"
            ).drop("key")
        )
        word_gains = word_gains.unionByName(
            backoff_gains.filter(col("gains").isNotNull())
        )
        unscored = backoff_gains.filter(col("gains").isNull()).select("word")
        if unscored.isEmpty():
            break
    return word_gains


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text_col)), lit(_WORD_PATTERN), 0)


def _char_ngrams(word_col: str, order: int) -> Column:
    """Extract the character n-grams of length `order` from a space-padded word in a single pass."""
    return regexp_extract_all(
        concat(lit(" "), word_col, lit(" ")), lit(f"(?s)(?=({'.' * order}))."), 1
    )


def _entries(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each feature's `log_frequency` and its `gain` over the score of an unseen feature."""
    min_log_frequency = F.min(log(col("rarest") / col("total"))).over(
        Window.partitionBy("order")
    )
    totals = totals.withColumn(
        "absent", min_log_frequency - log(lit(_UNSEEN_FEATURE_PENALTY))
    )
    return (
        counts.join(broadcast(totals), ["lang", "order"])
        .withColumn("log_frequency", log(col("count") / col("total")))
        .withColumn("gain", col("log_frequency") - col("absent"))
        .select("lang", "order", "feature", "log_frequency", "gain", "count")
    )


def _find_min_count(vocabulary: DataFrame, max_entries: int) -> int:
    """Return the lowest `count` threshold at which the retained words have at most `max_entries` entries in total.

    Only the distinct counts are sorted, and there are at most sqrt(2 * total count) of them.
    """
    cumulative_entries = 0
    for count, n_entries in sorted(
        vocabulary.groupBy("count").agg(F.sum("n_entries")).collect(), reverse=True
    ):
        cumulative_entries += n_entries
        if cumulative_entries > max_entries:
            return count + 1
    return 1


class _FeatureTable:
    """Sparse lookup table from the features of one order to their gains in the languages that contain them."""

    def __init__(self, languages: tuple[str, ...], entries: pa.Table):
        features = entries["feature"].combine_chunks().dictionary_encode()
        sort_indices = np.argsort(features.indices.to_numpy())
        self._features = features.dictionary
        self._n_languages = len(languages)
        self._bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(features.indices.to_numpy()))]
        )
        self._languages = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()[
            sort_indices
        ]
        self._gains = entries["gain"].to_numpy()[sort_indices]

    def mean_gains(
        self, features: pa.Array, word_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return a (word, language) matrix of mean gains over each word's known features, or zeros if it has none."""
        feature_ids = pc.index_in(features, self._features).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_entries = self._bounds[feature_ids + 1] - self._bounds[feature_ids]
        entry_ids = np.arange(n_entries.sum()) + np.repeat(
            self._bounds[feature_ids + 1] - np.cumsum(n_entries), n_entries
        )
        sums = np.zeros((n_words, self._n_languages))
        np.add.at(
            sums,
            (np.repeat(word_ids, n_entries), self._languages[entry_ids]),
            self._gains[entry_ids],
        )
        return sums / np.maximum(np.bincount(word_ids, minlength=n_words), 1)[:, None]


class _LanguageScorer:
    """Executor-side scorer for a language model. Each distinct word in a chunk is scored once."""

    def __init__(self, languages: tuple[str, ...], features: pa.Table):
        self._languages = languages
        orders = sorted(
            pc.unique(features["order"]).to_pylist(),
            key=lambda order: (order != _WHOLE_WORD_ORDER, -order),
        )
        self._tables = {
            n: _FeatureTable(languages, features.filter(pc.field("order") == n))
            for n in orders
        }

    def add_up(self, word_lists: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, total gain per language, and the counts of its unscored words."""
        words = word_lists.flatten().dictionary_encode()
        n_words = pc.list_value_length(word_lists).to_numpy()
        row_ids = np.repeat(np.arange(len(word_lists)), n_words)
        word_ids = words.indices.to_numpy().astype(np.intp)
        gains_by_language = np.ascontiguousarray(self._word_gains(words.dictionary).T)
        totals = np.array(
            [
                np.bincount(row_ids, gains.take(word_ids), len(word_lists))
                for gains in gains_by_language
            ]
        )
        is_unscored = (~gains_by_language.any(axis=0)).take(word_ids)
        n_distinct = max(len(words.dictionary), 1)
        row_word_keys, counts = np.unique(
            row_ids[is_unscored] * n_distinct + word_ids[is_unscored],
            return_counts=True,
        )
        unscored = pa.StructArray.from_arrays(
            [words.dictionary.take(row_word_keys % n_distinct), pa.array(counts)],
            ["word", "n"],
        )
        row_bounds = np.arange(len(word_lists) + 1)
        fields = {
            "n_words": pa.array(n_words, pa.int64()),
            "totals": pa.ListArray.from_arrays(
                row_bounds * len(self._languages),
                pa.array(totals.T.ravel(), pa.float64()),
            ),
            "rest": pa.ListArray.from_arrays(
                row_word_keys.searchsorted(row_bounds * n_distinct), unscored
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self._languages)))
        unscored = np.arange(len(words))
        for order, table in self._tables.items():
            if not len(unscored):
                break
            gains[unscored] = table.mean_gains(
                *_features(words.take(unscored), order), len(unscored)
            )
            unscored = unscored[~gains[unscored].any(axis=1)]
        return gains


def _features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return all features of the given order in `words`, and the index of the word each one came from."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    data, bounds = RaggedArray.from_binary(padded.cast(pa.binary()))
    # In UTF-8, every byte other than a continuation byte (10xxxxxx) starts a character.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    word_bounds = char_offsets.searchsorted(bounds)
    ngram_counts = np.maximum(np.diff(word_bounds) - order + 1, 0)
    starts = concat_ranges(word_bounds[:-1], ngram_counts)
    sizes = char_offsets[starts + order] - char_offsets[starts]
    ngrams = (
        RaggedArray(
            data[concat_ranges(char_offsets[starts], sizes)], sizes_to_bounds(sizes)
        )
        .to_binary()
        .cast(pa.string())
    )
    return ngrams, np.arange(len(words)).repeat(ngram_counts)
