"""Test byte-level BPE against tiktoken, and token files against the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text
from tests.support import create_df, collect_sorted_tuples
from wiresift.llm import byte_bpe, pfor
from wiresift.llm.piece_cache import PieceCache
from wiresift.llm.pretokenizer import Pretokenizer
from wiresift.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE, tokenizer_file
from wiresift.llm.text_encoder import TextEncoder
from wiresift.llm.token_files import read_token_files, write_token_files
from wiresift.llm.token_shard import ShardReader

EDGE_CASE_TEXT = st.text("'''stredvmlS  \n\t\xa0\x1c1².é語😀", max_size=25)
BATCHES = st.lists(EDGE_CASE_TEXT | st.text(max_size=20), min_size=1, max_size=6)
thorough_settings = settings(deadline=None, database=None, max_examples=400)


def ids_of(cell):
    return np.frombuffer(cell, "<u4").tolist()


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def codec():
    ranks = Path(os.environ["TOKENIZER_DIR"], BYTE_RANKS_FILE).read_text()
    return byte_bpe.Codec(byte_bpe.parse_ranks(ranks))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(
        brute_force.tokenizer(WORD_TOKENIZER_FILE).to_str(), 1, word_by_word=True
    )


@thorough_settings
@given(BATCHES, st.text("aBtsZ.,'  \u0301Σ", max_size=30))
def test_word_by_word_encoding_matches_full_text_encoding(
    word_encoder, texts, plain_text
):
    encodings = brute_force.tokenizer(WORD_TOKENIZER_FILE).encode_batch(
        [*texts, plain_text], add_special_tokens=False
    )
    encoded = word_encoder.encode(pa.array([*texts, plain_text]))
    assert list(map(ids_of, encoded.to_pylist())) == [
        [*encoding.ids, 1] for encoding in encodings
    ]


@thorough_settings
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = regex.findall(brute_force.SPLIT_PATTERN, text)
        assert [piece.decode() for piece in pieces[start:stop].to_pylist()] == expected


@thorough_settings
@given(BATCHES)
def test_token_ids_match_tiktoken(codec, texts):
    result = codec.round_trip(pa.array(texts))
    expected = list(map(brute_force.byte_encoding().encode_ordinary, texts))
    assert list(map(ids_of, result["token_ids"].to_pylist())) == expected
    assert result["decoded"].to_pylist() == [text.encode() for text in texts]


def test_decode_rejects_unknown_token_ids(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_piece_cache_is_correct_after_repeated_overflow():
    rng = random.Random(6)
    cache = PieceCache(
        lambda misses: pa.array([p * 2 for p in misses.to_pylist()], misses.type), 16
    )
    for _ in range(200):
        pieces = [b"%d" % rng.randrange(40) for _ in range(rng.randrange(20))]
        encoded = cache.encode(
            pa.array(pieces, pa.large_binary()), np.array([0, len(pieces)])
        )
        assert encoded.to_pylist() == [b"".join(piece * 2 for piece in pieces)]


def test_document_encode_decode_round_trip(spark):
    text_without_spaces = generate_text("long", 3000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        text_without_spaces,
        "a" * 20_001,
        " " * 999 + "x",
        generate_text("very long", 400_000),
    ]
    path = tokenizer_file(BYTE_RANKS_FILE)
    reference_encoding = brute_force.byte_encoding()
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path), path)
    results = index_by_doc_id(
        decoded_df, "n_tokens", "token_ids", "token_offsets", "decoded"
    )
    for doc_id, text in enumerate(texts):
        n_tokens, ids, offsets, decoded = results[doc_id]
        expected = reference_encoding.encode_ordinary(text or "")
        lengths = [0, *map(len, reference_encoding.decode_tokens_bytes(expected))]
        assert (n_tokens, ids_of(ids), decoded) == (
            len(expected),
            expected,
            (text or "").encode(),
        )
        assert ids_of(offsets) == np.cumsum(lengths)[:-1].tolist()


@thorough_settings
@given(st.integers(1, 900), st.integers(0, 32), st.integers(0, 32), st.floats(0, 1))
def test_pfor_pack_unpack_round_trip(count, inlier_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.where(rng.random(count) < 0.05, outlier_bits, inlier_bits)
    values = rng.integers(0, 1 << bit_widths).astype("<u4")
    np.testing.assert_array_equal(
        pfor.unpack(*pfor.pack(values, percentile))[:count], values
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = 70_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[100] = 4_000_000_000
    payload, (entry,) = pfor.pack(values)
    assert (entry["minimum"], entry["width"], entry["n_patches"]) == (70_000, 3, 1)
    assert len(payload) == 3 * pfor.BLOCK_SIZE // 8 + 1 + 4


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_store_all_documents_in_id_order(spark, tmp_path, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "one, two. " * 220_000,
        *(generate_text(seed, 40) for seed in range(100)),
    ]
    rows = [(None, "no id"), (-3, "twice"), (-3, "twice"), *enumerate(texts)]
    docs = create_df(spark, "doc_id long, text string", rows)
    output_dir = str(tmp_path)
    write_token_files(
        docs, output_dir, tokenizer_file(name), 1, by_word, shard_tokens=1000
    )
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "shards" / "000000-0000-lost.pfor").write_bytes(b"cut off")

    expected, start = [], 0
    for doc_id, text in rows:
        ids = [
            *brute_force.tokenizer(name)
            .encode(text or "", add_special_tokens=False)
            .ids,
            1,
        ]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == expected
    assert len(list((tmp_path / "shards").iterdir())) > 2
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, tokenizer_file(name), 1)


def test_shard_reader_rejects_truncated_shard():
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(pa.BufferReader(bytes(100)))
