"""Detect credentials and distinguish widely copied examples from single-owner secrets, using only Spark SQL."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    decode,
    encode,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tickloom.folders import materialize
from tickloom.functions.arrays import bind_once, prefix_scan
from tickloom.functions.reshape import alias_columns
from tickloom.llm.columns import look_up, null_to_empty
from tickloom.validation import require_columns, require_positive

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
HARMLESS = "harmless"
LIVE = "live"
SHARED = "shared"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: a Java regex whose first group captures the secret and ends the match.

    Secrets shorter than `min_length` are skipped. A `tentative` kind is reported only when classified as at risk.
    An `assigned` kind matches an assigned value, which may extend past the match or be ordinary code. A `bare` kind has
    nothing in its pattern that identifies it as a credential. If every match contains one of a few `literals`, list
    them as a prefilter so that most texts skip the regex.
    """

    name: str
    pattern: str
    min_length: int = 1
    tentative: bool = False
    assigned: bool = False
    bare: bool = False
    literals: Sequence[str] = ("",)

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in `text`."""
        return reduce(operator.or_, map(text.contains, self.literals)) & text.rlike(
            self.pattern
        )


# Publicly documented credential formats.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        assigned=True,
        literals=(":", "="),
    ),
    SecretKind("access", r"(AKIA[A-Z0-9]+)", 18, literals=("AKIA",)),
    SecretKind("hex", r"([0-9a-f]{16,})", bare=True),
)
_VENDOR_MARKERS = ("_", "glpat-", "xox", "AIza")
TENTATIVE_KINDS = tuple(
    SecretKind(name, pattern, min_length, tentative=True, literals=literals)
    for name, pattern, min_length, *literals in (
        (
            "vendor",
            r"(?=[gxsrA])(?<![\w-])((?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+)",
            24,
            *_VENDOR_MARKERS,
        ),
        ("bearer", r"Bearer +([\w+/.=~-]+)", 20, "Bearer"),
        ("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 8, "://"),
        (
            "private_key",
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]+)",
            64,
            "-----BEGIN",
        ),
    )
)

# Placeholder words used in documentation, and the suffix that vendors give their example keys.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your|here|insert|password|secret|token|api|key|x{4,}|[_.-]"
_EXAMPLE_SUFFIX_PATTERN = r"EXAMPLE(KEY)?$"
# Minimum entropy of a real credential after removing placeholder words: bits per character, and total bits.
_MIN_BITS_EACH, _MIN_BITS = 2, 20

# Context keywords that identify a value when they appear shortly before it on the same line.
_CONTEXT_CHARS = 40
_CREDENTIAL_CONTEXT_PATTERN = r"(?i)(passw|secret|token|credential|bearer|(?<![a-z])(api_?)?(key|auth|pin)(?![a-z])).*\z"
_DIGEST_CONTEXT_PATTERN = r"(?i)(?<![a-z])(commit|revision|sha-?\d*|md5|checksum|digest|hash|etag|uuid)(?![a-z]).*\z"
_IDENTIFIER_PATTERN = r"^(?:[A-Z]?[a-z]{2,}+\d{0,3}+|[A-Z]{2,}+\d{0,3}+|[_.])++$"
# An unquoted value ends at whitespace, a quote, a bracket or comma preceding either, or the next field in a list.
_VALUE_SUFFIX_PATTERN = (
    r"""^(?:(?![,;)\]}]++(?:[\s"'`]|\z)|[&;,]\w+[=:])[!-~&&[^"'`<>]])*+"""
)


def add_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str | None = None,
    kinds: Sequence[SecretKind] = (*BASE_KINDS, *TENTATIVE_KINDS),
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
    name: str = "secrets",
) -> DataFrame:
    """Add an array column of the secrets detected in each `text`.

    Each element is a struct of (start, kind, end, status, n_repositories, n_owners, value_end, match_start), sorted by
    start and then by position in `kinds`. Offsets are in code points, with exclusive ends. Matches of each kind are
    leftmost-first and non-overlapping. The secret begins at `start`, and the full match, including any name it is
    assigned to, at `match_start`. An assigned value may extend to `value_end`: its closing quote, or else whitespace.
    Distinct repositories and owners are counted across all documents for each secret's SHA-256. These counts, the
    secret's characters and the preceding context determine its status:

    - `example`: found under at least `min_example_owners` owners and `min_example_repositories` repositories;
    - `placeholder`: has too little entropy once words such as `your` and `example` are removed;
    - `harmless`: an identifier or call in code, a number with no credential context, or a value labelled as a digest;
    - `live`: looks real and has one owner; `shared`: looks real and has several, but is below the example thresholds.

    If `repository` is omitted, each distinct text counts as one repository, so mirrors of a page never turn its secret
    into an example. Null counts as one owner or repository. Null and empty texts have no secrets. Duplicate rows do not
    inflate the counts, and each gets its own array. Only rows that match a pattern are materialized and joined; the
    rest are never shuffled.
    """
    require_columns(docs, ["doc_id", "text"], "document")
    require_positive(
        example_owners=min_example_owners,
        example_repositories=min_example_repositories,
        n_kinds=len(kinds),
    )
    text = null_to_empty("text")
    has_match = reduce(operator.or_, (kind.occurs_in(text) for kind in kinds))
    matched_docs = materialize(docs.filter(has_match))
    candidates = matched_docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        xxhash64(owner).alias("owner"),
        (xxhash64(text) if repository is None else xxhash64(owner, repository)).alias(
            "repository"
        ),
        inline(
            concat(
                *(
                    _extract_candidates(text, kind, rank)
                    for rank, kind in enumerate(kinds)
                )
            )
        ),
    )
    suffix = _extract_value_suffix()
    value = col("value")
    extended = candidates.withColumns(
        {"value": concat(value, suffix), "value_end": col("end") + F.length(suffix)}
    )
    classified = extended.withColumns(
        {"digest": unhex(sha2(value, 256)), "dismissed_as": _false_positive_status()}
    )
    candidates = materialize(classified.drop("value", "before", "after"))
    ownership_counts = candidates.groupBy("digest").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    status = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repositories),
            EXAMPLE,
        )
        .when(isnotnull("dismissed_as"), col("dismissed_as"))
        .when(col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    fields = (
        "start",
        "kind",
        "end",
        "status",
        "n_repositories",
        "n_owners",
        "value_end",
        "match_start",
    )
    secret = struct(*fields).alias("secret")
    secrets_by_doc = (
        look_up(candidates, ownership_counts, digest=col("digest"))
        .withColumn("status", status)
        .filter(~col("tentative") | col("status").isin(LIVE, SHARED))
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(collect_set(struct("start", "rank", secret)))["secret"].alias(
                name
            )
        )
    )
    secrets_by_doc = materialize(secrets_by_doc)
    annotated_docs = look_up(
        matched_docs, secrets_by_doc, doc_id=col("doc_id"), text_hash=xxhash64(text)
    )
    empty_array = array().cast(secrets_by_doc.schema[name].dataType)
    return annotated_docs.withColumn(name, coalesce(name, empty_array)).union(
        docs.filter(~has_match).withColumn(name, empty_array)
    )


def is_at_risk(secret: Column) -> Column:
    """Return whether an element of `secrets` may still be a valid credential (status `live` or `shared`)."""
    return secret["status"].isin(LIVE, SHARED)


def redact(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace at-risk secrets in `text` with `marker`, merging overlapping spans. Null text stays null."""

    def replace_spans(spans: Column, utf32_text: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. Its decoder strips one leading BOM, so add one.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_text, start * 4 + 1, (end - start) * 4)
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        def extract_preceding_text(span: Column, prev_end: Column) -> Column:
            trailing_text = when(
                span.isNull(), slice_text(prev_end, shiftright(F.length(utf32_text), 2))
            )
            return trailing_text.when(
                span["start"] >= prev_end, slice_text(prev_end, span["start"])
            )

        prev_ends = prefix_scan(array_prepend(spans["value_end"], 0), greatest)
        return array_join(zip_with(spans, prev_ends, extract_preceding_text), marker)

    at_risk = F.filter(secrets, is_at_risk)
    redacted = bind_once(
        encode(text, "UTF-32"), lambda utf32_text: replace_spans(at_risk, utf32_text)
    )
    return when(size(at_risk) > 0, redacted).otherwise(text)


def _extract_value_suffix() -> Column:
    def extract_match(pattern: str) -> Column:
        return regexp_extract("after", pattern, 0)

    suffix = when(~col("assigned"), "")
    for quote in "\"'":
        is_quoted = col("before").endswith(quote) & col("after").rlike(
            rf"^[^{quote}\n]*+{quote}"
        )
        suffix = suffix.when(is_quoted, extract_match(rf"^[^{quote}]*+"))
    return suffix.otherwise(extract_match(_VALUE_SUFFIX_PATTERN))


def _false_positive_status() -> Column:
    """Return `PLACEHOLDER` or `HARMLESS` if a candidate does not look like a real credential, otherwise null."""
    value, before = col("value"), col("before")

    def has_low_entropy(stripped_value: Column) -> Column:
        return _entropy_bits(stripped_value) < greatest(
            lit(_MIN_BITS), _MIN_BITS_EACH * F.length(stripped_value)
        )

    name = left(value, col("end") - col("start"))
    is_used_as_code = col("after").rlike(r"^[(\[]") | value.rlike(
        r"^[A-Za-z]*+[_.][A-Za-z_.]*[A-Za-z]$"
    )
    is_code = (
        col("assigned")
        & ~before.rlike("[\"']$")
        & name.rlike(_IDENTIFIER_PATTERN)
        & is_used_as_code
    )
    is_number_or_digest = (
        col("bare")
        & ~before.rlike(_CREDENTIAL_CONTEXT_PATTERN)
        & (value.rlike(r"^\d+$") | before.rlike(_DIGEST_CONTEXT_PATTERN))
    )
    is_placeholder = value.rlike(_EXAMPLE_SUFFIX_PATTERN) | bind_once(
        regexp_replace(value, _PLACEHOLDER_PATTERN, ""), has_low_entropy
    )
    return when(is_placeholder, PLACEHOLDER).when(
        is_code | is_number_or_digest, HARMLESS
    )


def _entropy_bits(value: Column) -> Column:
    """Return the total entropy of a string in bits: its length times its per-character Shannon entropy."""

    def add_bits(total: Column, char: Column) -> Column:
        count = F.length(value) - F.length(replace(value, char))
        return total + count * log2(F.length(value) / count)

    return aggregate(
        array_remove(array_distinct(split(value, "")), ""), lit(0.0), add_bits
    )


def _extract_candidates(text: Column, kind: SecretKind, rank: int) -> Column:
    """Extract candidate secrets of one kind with their context. Offsets are derived from match and gap lengths."""
    kind_fields = dict(
        rank=rank,
        kind=kind.name,
        tentative=kind.tentative,
        assigned=kind.assigned,
        bare=kind.bare,
    )

    def build_candidates(values: Column, matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            value = get(values, index)
            match = get(matches, index)
            before = concat(
                get(gaps, index), left(match, F.length(match) - F.length(value))
            )
            match_fields = {
                "start": end - F.length(value),
                "match_start": end - F.length(match),
                "end": end,
                "value": value,
                "before": right(before, lit(_CONTEXT_CHARS)),
                "after": (
                    substring_index(get(gaps, index + 1), "\n", 1)
                    if kind.assigned
                    else ""
                ),
            }
            return when(
                F.length(value) >= kind.min_length,
                struct(*alias_columns(match_fields | kind_fields)),
            )

        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return array_compact(
            transform(
                prefix_scan(segment_lengths, lambda acc, length: acc + length),
                build_candidate,
            )
        )

    def locate_matches(values: Column) -> Column:
        matches_and_gaps = array(
            regexp_extract_all(text, lit(kind.pattern), 0), split(text, kind.pattern)
        )
        candidates = bind_once(
            matches_and_gaps, lambda pair: build_candidates(values, pair[0], pair[1])
        )
        return when(size(values) > 0, candidates).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(kind.pattern), 1), locate_matches)
