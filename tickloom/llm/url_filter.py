"""Allow or block URLs by the longest matching rule in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
)

from tickloom.folders import materialize
from tickloom.llm.columns import ascii_lower, null_to_empty, temp_column_name
from tickloom.validation import require_columns, require_positive

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Reserved trie keys, stored alongside a node's children. Neither can occur in a host label or a path segment.
_PATHS, _RULES = "/", "?"
# Schema of a rule match, with fields in order of precedence.
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains. `path` is a prefix, and may end mid-segment."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if (
            not self.host
            or set(self.host) & set("/?#")
            or set(self.path) & set("?#")
            or self.path[:1] not in "/"
        ):
            raise ValueError(
                f"{self.host!r} and {self.path!r} are not a host and a path"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    trie_rules: int = 250_000,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, and its `verdict`.

    The host follows the first `://`, is ASCII-lowercased, and keeps any port or user info. The path runs from there
    to the query or fragment. The longest matching rule wins; ties go to the longer host, then to a block rule. If no
    rule matches, `rule` is null and the verdict is `default`. This includes URLs that are null or lack `://`, whose
    host and path are empty.

    Pages are never shuffled. Each broadcast trie holds at most `trie_rules` rules; further rules need extra passes.
    """
    require_columns(pages, ["url"], "page")
    require_positive(trie_rules=trie_rules)
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default is {ALLOW} or {BLOCK}, not {default!r}")
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    best_col = temp_column_name()
    for start in range(0, max(len(rules), 1), trie_rules):
        match = _longest_match(
            pages.sparkSession.sparkContext.broadcast(
                _build_trie(rules[start : start + trie_rules])
            )
        )
        pages = (
            materialize(pages).withColumn(best_col, greatest(best_col, match))
            if start
            else pages.withColumn(best_col, match)
        )
    verdict = coalesce(col(best_col)["verdict"], lit(default))
    return pages.withColumns({"rule": col(best_col)["rule"], "verdict": verdict}).drop(
        best_col
    )


def _build_trie(rules: Iterable[UrlRule]) -> dict:
    root = {}
    for rule in rules:
        node = root
        host = rule.host.encode().lower().decode()
        *segments, last_prefix = rule.path.split("/")
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _RULES,
            len(last_prefix),
        ):
            node = node.setdefault(key, {})
        match = (len(host + rule.path), len(host), rule.verdict, host + rule.path)
        node[last_prefix] = max(match, node.get(last_prefix, match))
    return root


def _iter_host_matches(node: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from _iter_path_matches(node[_PATHS], path)


def _iter_path_matches(node: dict, path: str) -> Iterator[tuple]:
    for segment in path.split("/"):
        for length, matches_by_prefix in node.get(_RULES, {}).items():
            if match := matches_by_prefix.get(segment[:length]):
                yield match
        if (node := node.get(segment)) is None:
            return


def _longest_match(trie: Broadcast) -> Column:
    @arrow_udf("length int, host_length int, verdict string, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_iter_host_matches(root, host, path), default=None)
                for host, path in urls
            ],
            _MATCH_TYPE,
        )

    return longest_match("host", "path")
