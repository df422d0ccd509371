import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from simledger.llm import encoding
from simledger.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = TOKENIZER_DIR / "byte_bpe_50k.json"
ROWS = [
    (-5, random_text(0, 20_000)),
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a  <|endoftext|> b",
            *(random_text(seed, seed) for seed in range(40)),
        ]
    ),
    (70, "twice"),
    (70, "twice"),
    (None, "without an id"),
]
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u3000 a1!,|'éßàíĀ×÷字",
    "bc",
    "'s",
    "'ll",
    "\r\n",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_with_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_PIECES", 20)
    tokenizer_json = (TOKENIZER_DIR / name).read_text()
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(str(BYTE_BPE_PATH))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in ROWS
    ]


@pytest.fixture(scope="module")
def manifest(scaled_out, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    documents_df = make_documents_df(scaled_out, ROWS[::-1])
    write_token_files(
        documents_df,
        output_dir,
        BYTE_BPE_PATH,
        end_id=2,
        sequence_length=64,
        batch_sequences=5,
    )
    return read_manifest(scaled_out, output_dir)


def test_round_trip_orders_documents_by_id(manifest, expected_ids):
    start_offsets = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted_tuples(
        read_documents(manifest), "start", "doc_id", "n_tokens", "ids_crc32", "ids"
    ) == [
        (start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for start, (doc_id, _), ids in zip(start_offsets, ROWS, expected_ids)
    ]


def test_sequences_are_fixed_length_and_read_zero_copy(manifest, expected_ids):
    tokens = []
    manifest_rows = collect_sorted_tuples(manifest, "path", "n_sequences")
    assert len(manifest_rows) > 1
    for path, n_sequences in manifest_rows:
        token_file, allocated_bytes = TokenFile(path), pa.total_allocated_bytes()
        sequences = [token_file[i] for i in reversed(range(len(token_file)))][::-1]
        assert (
            pa.total_allocated_bytes() == allocated_bytes
            and len(token_file) == n_sequences
        )
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            tokens += ids[mask.to_pylist()].tolist()
    assert tokens == sum(expected_ids, [])


def test_token_ids_over_16_bits_use_wider_dtype(spark, tmp_path):
    manifest_df = write_token_files(
        make_documents_df(spark, [(1, None)]), str(tmp_path), BYTE_BPE_PATH, 70_000
    )
    assert collect_sorted_tuples(read_documents(manifest_df), "ids") == [([70_000],)]


def test_empty_table(spark, tmp_path):
    manifest_df = write_token_files(
        make_documents_df(spark, []), str(tmp_path), BYTE_BPE_PATH, end_id=2
    )
    assert read_documents(manifest_df).isEmpty()
