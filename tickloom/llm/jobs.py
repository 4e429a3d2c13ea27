"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.folders import materialize
from tickloom.llm.decontamination import add_leaks
from tickloom.llm.language import add_language, fit_language_model
from tickloom.llm.license_scan import add_licenses
from tickloom.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES
from tickloom.llm.mixing import SourceMix, cyclic_weights, mix_sources
from tickloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_sequences,
)
from tickloom.llm.periodic_runs import add_periodic_runs
from tickloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    build_labelled_examples,
    text_statistics,
)
from tickloom.llm.secret_scan import (
    BASE_KINDS,
    EXAMPLE,
    TENTATIVE_KINDS,
    add_secrets,
    is_at_risk,
)
from tickloom.llm.simhash import group_near_duplicates
from tickloom.llm.sketches import distinct_shingles, sketch
from tickloom.llm.token_alignment import Alignment, align_tokenizers
from tickloom.llm.tokenization import ByteBpe, SentencePieceBpe, resolve_vocabulary_path
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

MIN_QUALITY = 0.3
# Each pair is (number of folds, index of the held-out fold).
QUALITY_FOLD, LANGUAGE_FOLD = (5, 0), (3, 1)
SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS = 3, 3
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 150% of the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    ledger = build_standard_mix(read_corpus_table(spark, data_dir, "documents")).ledger
    return ledger.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count, maximum similarity and matched spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return add_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the model used by `quality_scores`, for scoring documents outside its training set."""
    train_docs = read_corpus_table(spark, data_dir, "documents").filter(
        ~_is_held_out(*QUALITY_FOLD)
    )
    return fit_quality_model(
        build_labelled_examples(train_docs, _read_quality_labels(spark, data_dir))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep/drop prediction, training on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features = materialize(
        docs.select(
            "doc_id",
            _is_held_out(*QUALITY_FOLD),
            text_statistics("text").alias("statistics"),
        )
    )
    labels = _read_quality_labels(spark, data_dir).distinct()
    model = fit_quality_model(features.filter(~col("held_out")).join(labels, "doc_id"))
    scored = features.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts by kind, spans, and the number that are at risk or only examples.

    For base kinds the span covers the full match, so the span of an assignment starts at the variable name.
    """
    secrets = col("secrets")
    base_names = [kind.name for kind in BASE_KINDS]
    kind_order = lit([kind.name for kind in (*BASE_KINDS, *TENTATIVE_KINDS)])

    def filter_by_kind(*names: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*names))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(*base_names), secret["match_start"]).otherwise(
            secret["start"]
        )
        span_text = concat_ws(":", kind, start, secret["end"])
        return struct(
            start.alias("start"),
            array_position(kind_order, kind).alias("rank"),
            span_text.alias("text"),
        )

    def format_spans(matches: Column) -> Column:
        return array_join(sort_array(transform(matches, to_span))["text"], ",")

    return add_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        sha2(format_spans(filter_by_kind(*base_names)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        size(F.filter(secrets, is_at_risk)).cast("long").alias("n_at_risk"),
        size(F.filter(secrets, lambda secret: secret["status"] == EXAMPLE))
        .cast("long")
        .alias("n_examples"),
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated number of distinct shingles."""
    sketches = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", sketch("text").alias("sketch")
    )
    return sketches.withColumn("distinct_shingles", distinct_shingles(col("sketch")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(*LANGUAGE_FOLD), "text", "lang"
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return add_language(docs, model, drop=["text", "lang"]).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with the count and position range of base template matches."""
    licenses = col("licenses")
    base_matches = F.filter(
        licenses, lambda match: match["template"] < len(BASE_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return add_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        (*BASE_TEMPLATES, *NOTICE_TEMPLATES),
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        coalesce(array_max(licenses["score"]), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of exactly repeated words, and its words with the repeats collapsed."""
    return add_periodic_runs(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "runs", "collapsed"
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its links are in the corpus."""
    groups = col("groups")
    digest = when(col("n_groups") > 0, sha2(groups, 256)).otherwise("")
    return (
        _build_alignment(spark, data_dir, tokenizer_dir)
        .documents.withColumn("groups_sha256", digest)
        .drop(groups)
    )


def token_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each pair of overlapping byte-level and SentencePiece token ids with its document frequency."""
    return _build_alignment(spark, data_dir, tokenizer_dir).pairs


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence, its position in that sequence and a checksum of its token ids."""
    return pack_sequences(
        _build_token_pieces(spark, data_dir, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into nearly full sequences of token ids, with the start offset of each piece."""
    return assemble_sequences(
        pack_sequences(_build_token_pieces(spark, data_dir, tokenizer_dir))
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> Alignment:
    byte_tokenizer = ByteBpe(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), adds_space=True
    )
    piece_tokenizer = SentencePieceBpe(
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return align_tokenizers(_texts(spark, data_dir), byte_tokenizer, piece_tokenizer)


def _build_token_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer = ByteBpe(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), special_tokens=True
    )
    return tokenize_into_pieces(_texts(spark, data_dir), tokenizer, END_OF_DOCUMENT)


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null doc_id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


JOBS = (
    source_mix,
    benchmark_leaks,
    quality_scores,
    near_duplicates,
    url_verdicts,
    secret_report,
    document_sketches,
    document_languages,
    license_report,
    repeated_passages,
    token_alignments,
    token_pairs,
    packed_pieces,
    training_sequences,
)
