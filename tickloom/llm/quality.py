"""Score document quality with regularised quadratic discriminant analysis (QDA) on transformed text statistics."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from tickloom.folders import materialize
from tickloom.llm.characters import CharacterBuffer, iter_decoded_chunks, scramble
from tickloom.llm.columns import null_to_empty
from tickloom.validation import require_columns

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "words_ending_in_a_symbol",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
)

_N_CHAR_CLASSES = 7
_SPACE, _LINE_FEED, _LETTER, _UPPER, _DIGIT, _STOP, _SYMBOL = range(_N_CHAR_CLASSES)
_PUNCTUATION_CHARS = ".,;:?'\"()-…‘’“”«»–—¿、。，"
# Smooth the ratios with this many extra plain words, so that one outlier word cannot dominate a short text.
_PADDING_WORDS, _PLAIN_WORD_LENGTH = 20, 5
_MIN_VARIANCE = 1e-6


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTIC_NAMES` features of a text as an array of log sizes and square-rooted ratios.

    No word list is used, so the features work for any language with space-separated words. Returns null if the text
    is null or has no words. A task uses about 50 bytes of memory per character of its longest text.
    """

    @arrow_udf("array<double>")
    def compute_text_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                [],
                *(
                    _compute_statistics(chunk).ravel()
                    for chunk in iter_decoded_chunks(texts)
                ),
            ]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
        return pa.ListArray.from_arrays(
            offsets, values, mask=pa.array(np.isnan(values[offsets[:-1]]))
        )

    return compute_text_statistics(null_to_empty(text).cast("binary"))


@dataclass(frozen=True)
class _ClassDensity:
    """Gaussian density of one class. `whitening` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_joint(self, statistics: np.ndarray) -> np.ndarray:
        mahalanobis = np.square(
            np.einsum("ij,kj->ik", statistics - self.mean, self.whitening)
        ).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities of poor (label 0) and good (label 1) documents. Model size is independent of the corpus."""

    poor: _ClassDensity
    good: _ClassDensity

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for a `text_statistics` column, or 0 where the statistics are null."""

        @arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
            log_odds = self.good.log_joint(values) - self.poor.log_joint(values)
            scores = np.zeros(len(rows))
            scores[rows.is_valid().to_numpy(zero_copy_only=False)] = np.exp(
                -np.logaddexp(0, -log_odds)
            )
            return pa.array(scores)

        return predict_probability(statistics)


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, broadcast_threshold: int = 1_000_000
) -> DataFrame:
    """Join `docs` (doc_id, text) to `labels` (doc_id, label) and return the statistics and label of each match.

    Up to `broadcast_threshold` labels, a broadcast join is used and statistics are computed only for labelled texts.
    Above that, statistics are computed for all texts before the join. Both paths give the same result and neither
    shuffles text. A null doc_id never matches. Duplicate label rows count once, while duplicate documents and
    conflicting labels for a document each produce an example.
    """
    require_columns(docs, ["doc_id", "text"], "document")
    require_columns(labels, ["doc_id", "label"], "label")
    docs = docs.select("doc_id", "text")
    statistics = text_statistics("text").alias("statistics")
    labels = labels.select("doc_id", "label").distinct()
    if labels.count() <= broadcast_threshold:
        return materialize(
            docs.join(broadcast(labels), "doc_id").select(statistics, "label")
        )
    return materialize(
        docs.select("doc_id", statistics).join(labels, "doc_id").drop("doc_id")
    )


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.01
) -> QualityModel:
    """Fit the QDA model on all `examples` (statistics, label) with a single aggregation of their moments.

    Following Friedman (1989), each class covariance is shrunk towards the pooled covariance by `pooling`, and then
    towards the diagonal of overall variances by `shrinkage`. Rows with null statistics or a label other than 0 or 1
    are ignored, and duplicate rows each count. If a class has no examples, every text scores the smoothed proportion
    of label 1, which is 0.5 for an empty table.
    """
    require_columns(examples, ["statistics", "label"], "example")
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError(
            f"pooling and shrinkage must lie in [0, 1], not {pooling!r} and {shrinkage!r}"
        )
    moments = _compute_class_moments(examples)
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    means, covariances = zip(
        *(
            _mean_and_covariance(class_moments if counts.all() else total_moments)
            for class_moments in moments
        )
    )
    pooled = np.average(covariances, axis=0, weights=priors)
    diagonal = np.diag(
        shrinkage * np.diag(_mean_and_covariance(total_moments)[1]) + _MIN_VARIANCE
    )

    def build_density(label: int) -> _ClassDensity:
        covariance = (1 - shrinkage) * (
            (1 - pooling) * covariances[label] + pooling * pooled
        ) + diagonal
        return _ClassDensity(
            means[label],
            np.linalg.inv(np.linalg.cholesky(covariance)),
            np.log(priors[label]),
        )

    return QualityModel(build_density(0), build_density(1))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter `docs` to the rows whose `text` scores at least `min_score`. Null and empty texts score 0."""
    require_columns(docs, ["text"], "document")
    return docs.filter(model.score(text_statistics("text")) >= min_score)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of [1, *statistics] with itself per label, giving counts, sums and cross products."""
    terms = ["1D", *(f"statistics[{index}]" for index in range(len(STATISTIC_NAMES)))]
    rows, columns = np.triu_indices(len(terms))
    sums = expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(rows, columns))})"
    )
    valid_examples = examples.filter(
        col("label").isin(0, 1) & col("statistics").isNotNull()
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in (
        valid_examples.groupBy(col("label").cast("int"))
        .agg(sums.alias("sums"))
        .collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def _classify_character(char: str) -> int:
    if char.isspace():
        return _LINE_FEED if char == "\n" else _SPACE
    if unicodedata.category(char)[0] in "LM":
        return _UPPER if char.isupper() else _LETTER
    if char.isdigit():
        return _DIGIT
    return _STOP if char in _PUNCTUATION_CHARS else _SYMBOL


def _compute_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of statistics per text. Texts without words get a row of NaN."""
    characters = CharacterBuffer(texts)
    rows = np.arange(len(texts))
    classes = characters.map(_classify_character, np.uint8)
    bin_indices = (
        np.repeat(rows * _N_CHAR_CLASSES, np.diff(characters.bounds)) + classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * _N_CHAR_CLASSES
    ).reshape(-1, _N_CHAR_CLASSES)

    words = characters.words(lambda char: not char.isspace())
    n_words = np.diff(words.bounds)
    hashes = words.hashes
    word_rows = np.repeat(rows, n_words)

    def count_per_row(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def count_duplicates(values: np.ndarray, value_rows: np.ndarray) -> np.ndarray:
        row_bits = len(texts).bit_length()
        keys = np.sort(
            value_rows.astype(np.uint64) << (64 - row_bits) | values >> row_bits
        )
        return count_per_row(value_rows[1:][keys[1:] == keys[:-1]])

    has_trigram = word_rows[:-2] == word_rows[2:]
    trigrams = scramble(scramble(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    word_counts = [
        count_per_row(word_rows[words.ends - words.starts <= 3]),
        count_per_row(word_rows[classes[words.ends - 1] == _SYMBOL]),
        count_per_row(
            word_rows[1:][
                (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
            ]
        ),
        count_duplicates(hashes, word_rows),
        count_duplicates(trigrams[has_trigram], word_rows[2:][has_trigram]),
    ]
    padded_words = n_words + _PADDING_WORDS
    padded_chars = (
        class_counts[:, _LETTER:].sum(axis=1) + _PADDING_WORDS * _PLAIN_WORD_LENGTH
    )
    sizes = [
        padded_words,
        padded_chars / padded_words,
        padded_words / class_counts[:, _LINE_FEED],
    ]
    ratios = [
        *(class_counts[:, _UPPER:].T / padded_chars),
        *(word_counts / padded_words),
    ]
    return np.where(n_words > 0, [*np.log(sizes), *np.sqrt(ratios)], np.nan).T
