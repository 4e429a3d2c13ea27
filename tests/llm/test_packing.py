import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, random_text
from tests.llm.test_tokenization import byte_library
from tickloom.llm import packing
from tickloom.llm.jobs import BYTE_VOCABULARY, packed_pieces, read_corpus_table
from tickloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_sequences,
)
from tickloom.llm.tokenization import ByteBpe, resolve_vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY))


def reference_pieces(text, capacity):
    ids = [*byte_library().encode(text or "", add_special_tokens=False).ids, 0]
    stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    return [
        (index, max(stop - capacity, 0), ids[max(stop - capacity, 0) : stop])
        for index, stop in enumerate(stops)
    ]


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sorted lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return sorted(sum(length for _, length in spans) for spans in sequences.values())


def packed(spark, lengths, config):
    rows = pack_sequences(
        spark.createDataFrame([(length,) for length in lengths], "length int"), config
    ).collect()
    assert sorted(row.length or 0 for row in rows) == sorted(
        length or 0 for length in lengths
    )
    return check_sequence_lengths(rows, config.capacity)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_fullest_bin_that_fits(seed):
    lengths = random.Random(seed).choices(range(41), k=500)
    bin_loads = {}
    for item, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, 40))
    ):
        candidate_loads = [load for load in bin_loads.values() if load + length <= 40]
        assert (
            offset == bin_loads[bin_id] == max(candidate_loads)
            if candidate_loads
            else (bin_id, offset) == (item, 0)
        )
        bin_loads[bin_id] = offset + length


def test_underfull_bins_are_merged_up_the_tree(as_if_huge):
    assert packed(
        as_if_huge, [1] * 200, PackingConfig(capacity=200, group_items=8, fan_in=3)
    ) == [200]


def test_tree_packing_is_nearly_as_efficient_as_global_best_fit(spark):
    rng = random.Random(0)
    lengths = [min(256, math.ceil(rng.lognormvariate(4, 1))) for _ in range(20_000)]
    n_sequences = len(
        packed(spark, lengths, PackingConfig(capacity=256, group_items=1000, fan_in=4))
    )
    assert n_sequences <= 1.003 * len(
        set(pack_best_fit(sorted(lengths, reverse=True), 256)[0])
    )


def test_unmergeable_bins_do_not_cause_task_skew(spark, monkeypatch):
    max_node_sizes = []
    pack_nodes = packing._pack_nodes

    def pack_nodes_spy(items, config):
        max_node_sizes.append(
            items.groupBy("node").count().agg(F.max("count")).first()[0]
        )
        return pack_nodes(items, config)

    monkeypatch.setattr(packing, "_pack_nodes", pack_nodes_spy)
    assert (
        packed(spark, [6] * 3000, PackingConfig(capacity=10, group_items=100, fan_in=6))
        == [6] * 3000
    )
    assert len(max_node_sizes) == 3 and max(max_node_sizes) < 150


def test_edge_case_lengths_and_empty_input(spark):
    assert sum(packed(spark, [None, 0, 10, 10, 4, 6], PackingConfig(capacity=10))) == 30
    assert packed(spark, [10, 10], PackingConfig(capacity=10)) == [10, 10]
    assert packed(spark, [], PackingConfig()) == []
    for length in (-1, 11):
        with pytest.raises(ValueError, match="length outside"):
            packed(spark, [length], PackingConfig(capacity=10))


def test_pieces_match_full_text_token_ids_chunked_from_end(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * n for n in (62, 63, 64, 127, 128)),
        f"{random_text('long', 3000)}\n" * 130,
    ]
    pieces = tokenize_into_pieces(
        documents(spark, list(enumerate(texts))), tokenizer, 0, capacity=64
    )
    assert get_executed_plan(pieces).count("ArrowEvalPython") == 1
    rows = pieces.collect()
    actual = sorted(
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    )
    assert actual == [
        (doc_id, *piece)
        for doc_id, text in enumerate(texts)
        for piece in reference_pieces(text, 64)
    ]
    assert all(4 * row.length == len(row.ids) for row in rows)


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a \xff b").cast("string").alias("text"))
    ids = np.frombuffer(
        tokenize_into_pieces(docs, tokenizer, 0).first().ids, "<u4"
    ).tolist()
    assert [(0, 0, ids)] == reference_pieces("a \ufffd b", 2048)


def test_sequences_contain_each_piece_at_its_offset(spark, tokenizer):
    rows = [
        *[(None, "the same row")] * 4,
        (1, None),
        *((n, random_text(n, 3 * n)) for n in range(40)),
    ]
    docs = documents(spark, rows).withColumns(
        {"Length": lit("old"), "offset": lit("old"), "bin": lit("mine")}
    )
    pieces = pack_sequences(
        tokenize_into_pieces(docs, tokenizer, 0, capacity=64),
        PackingConfig(64, group_items=16, fan_in=2),
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    piece_rows = pieces.collect()
    assert check_sequence_lengths(piece_rows, 64) == sorted(
        row.length for row in sequences.values()
    )
    assert len(piece_rows) == sum(len(reference_pieces(text, 64)) for _, text in rows)
    for piece in piece_rows:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets and piece.bin == "mine"
    assert assemble_sequences(
        pack_sequences(tokenize_into_pieces(docs.limit(0), tokenizer, 0))
    ).isEmpty()


def test_packed_pieces_job_packs_all_documents_near_optimally(spark, medium_data):
    docs = (
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, index, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, text in docs
        for index, start, ids in reference_pieces(text, 2048)
    ]
    result_df = packed_pieces(spark, medium_data)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(row[:5] for row in result_df.collect()) == sorted(expected)
    lengths = check_sequence_lengths(result_df.collect(), 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)
