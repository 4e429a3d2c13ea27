import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, replace_word
from tickloom.llm.bit_slices import cluster_within_buckets
from tickloom.llm.components import find_component_roots
from tickloom.llm.jobs import near_duplicates
from tickloom.llm.simhash import drop_near_duplicates, group_fingerprints

ORIGINAL_TEXT = random_text("original", 1500)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def reference_component_roots(adjacency):
    """Return the smallest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_neighbour_roots := np.where(adjacency, roots, len(adjacency)).min(axis=1),
        roots,
    ):
        roots = min_neighbour_roots[min_neighbour_roots]
    return roots.tolist()


def hamming_adjacency(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def make_clustered_fingerprints(n_rows, n_centres, max_flips):
    rng = random.Random(n_rows)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centres - 2))]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(n_rows))
    return np.array(
        [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips],
        np.uint64,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_clustering_matches_all_pairs_comparison(radius):
    fingerprints = make_clustered_fingerprints(2600, 12, 7)
    buckets = np.repeat(np.arange(9), [1, 2, 61, 64, 1, 129, 2300, 41, 1])
    expected = reference_component_roots(
        hamming_adjacency(fingerprints, radius) & (buckets[:, None] == buckets)
    )
    assert cluster_within_buckets(buckets, fingerprints, radius).tolist() == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(n, n + 1) for n in range(60)]
    star = [(999, n) for n in range(100, 140)]
    cycle = [(-3, -2), (-2, -1), (-1, -3), (-1, -3)]
    edges = spark.createDataFrame(
        [*path, *star, *cycle, (7000, 7000)], "a long, b long"
    )
    expected = {
        **dict.fromkeys(range(1, 61), 0),
        **dict.fromkeys([999, *range(101, 140)], 100),
        -2: -3,
        -1: -3,
    }
    assert sorted(find_component_roots(edges).collect()) == sorted(expected.items())


def test_splitting_oversized_buckets_preserves_components(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    fingerprints = make_clustered_fingerprints(1500, 3, 6)
    df = session.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), "doc_id long, fingerprint long"
    )
    groups = (
        group_fingerprints(df, radius=3, bucket_rows=30).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in groups] == reference_component_roots(
        hamming_adjacency(fingerprints, 3)
    )


def test_near_duplicates_job_matches_brute_force(spark, tmp_path):
    edited_texts = [replace_word(ORIGINAL_TEXT, i) for i in range(0, 1500, 50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        ORIGINAL_TEXT,
        ORIGINAL_TEXT.upper(),
        "a b c d",
        random_text(1, 40),
        f"{random_text(2, 50)} " * 3000,
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    documents(spark, rows).withColumn("fingerprint", lit("mine")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_component_roots(hamming_adjacency(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id, _ in rows
    ]
    assert sorted(near_duplicates(spark, tmp_path).collect()) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, ORIGINAL_TEXT),
        (4, replace_word(ORIGINAL_TEXT, 0)),
        (None, ORIGINAL_TEXT),
        (5, "another text under a used id"),
        (6, "a repeated row", "en"),
        (6, "a repeated row", "de"),
        (6, "A  Repeated row"),
        *[(None, "never given an id")] * 2,
        (8, None),
        (7, ""),
    ]
    docs = documents(spark, rows).withColumns(
        {"root": lit("mine"), "count": lit(0), "a.b": create_map()}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == dict.fromkeys(
        [4, 5, 6, None, 7], 1
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
