"""Test sequence packing: exact token IDs, round trips, and best fit against a linear scan."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tickengine.llm.jobs import default_tokenizer_file, packed_pieces
from tickengine.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tickengine.llm.tokens import BatchEncoder

FRAGMENTS = [
    *" \n\t\x1f\x85\xa0 　'é漢😀<",
    " ",
    "  ",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(default_tokenizer_file()).with_name(request.param).read_text()
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous_packing(pieces: list[dict], capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    lengths, token_ids = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids.tolist() for ids in token_ids]
    assert lengths.tolist() == [*map(len, actual)]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_assigns_each_piece_to_best_fit_sequence(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity), max_size=60)), int)
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    sequence_lengths: dict[int, int] = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit_offset = max(
            (n for n in sequence_lengths.values() if n + lengths[i] <= capacity),
            default=0,
        )
        assert offsets[i] == sequence_lengths.get(sequence_ids[i], 0) == best_fit_offset
        sequence_lengths[sequence_ids[i]] = best_fit_offset + lengths[i]


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n % 17) for n in range(150)),
        generate_text(1, 9000),
        "same",
        "same",
    ]
    documents = with_extra_columns(
        create_documents_df(spark, texts), "pool", "offset", "ids"
    )
    pieces_df = pack_documents(
        documents, default_tokenizer_file(), 48, pool_bytes=40_000
    )
    rows = sorted(collect_dicts(pieces_df), key=lambda piece: piece["start"])
    sequences = collect_dicts(
        assemble_sequences(pieces_df, 48, pad_id=7), "sequence_id"
    )
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }

    reconstructed_tokens = [[] for _ in texts]
    for piece in rows:
        doc_tokens = reconstructed_tokens[piece["doc_id"]]
        assert piece["start"] == len(doc_tokens)
        doc_tokens += tokens_by_sequence[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert piece["length"] == 48 or len(doc_tokens) == piece["doc_tokens"]
    assert reconstructed_tokens == [*map(ids_of, texts)]
    assert assert_contiguous_packing(rows, 48) == len(sequences)
    for row in sequences:
        padding = 0 if row["n_tokens"].bit_count() == 1 else 48 - row["n_tokens"]
        assert (
            tokens_by_sequence[row["sequence_id"]][row["n_tokens"] :] == [7] * padding
        )

    repartitioned_df = documents.repartition(3, "text")
    assert_rows_equal(
        pack_documents(
            repartitioned_df, default_tokenizer_file(), 48, pool_bytes=40_000
        ),
        pieces_df,
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    documents = create_documents_df(spark, ["a", "a", "a", None], ids=[5, 5, 4, None])
    pieces_df = pack_documents(documents, default_tokenizer_file())
    placements_df = pieces_df.select("doc_id", "offset", "length")
    assert_rows_equal(placements_df, [(4, 0, 2), (5, 2, 2), (5, 4, 2), (None, 6, 1)])
    assert (
        pack_documents(
            create_documents_df(spark, []), default_tokenizer_file()
        ).collect()
        == []
    )


def test_distributes_duplicate_rows_across_pools_without_skew(spark):
    documents = create_documents_df(spark, ["a"] * 2000, ids=[1] * 2000)
    pieces_df = pack_documents(documents, default_tokenizer_file(), pool_bytes=13_000)
    pool_sizes = [
        size
        for _, size in pieces_df.groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    ]
    assert sum(pool_sizes) == 2000 and max(pool_sizes) < 300


def test_packed_corpus_has_valid_checksums_and_low_padding_overhead(
    spark, sample_dir, ids_of
):
    documents = collect_dicts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in documents
    }
    pieces = collect_dicts(packed_pieces(spark, sample_dir))
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens)
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert 1024 * assert_contiguous_packing(pieces, 1024) < 1.01 * total_tokens
