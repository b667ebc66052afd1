"""Test that token shards round-trip the exact IDs produced by tokenizing each full text."""

import json
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose
from tillflow.llm import stream_vbyte, token_files, tokenizing
from tillflow.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tillflow.llm.token_shards import read_shard, shard_name

BYTE_BPE = "byte_bpe_50k.json"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_with_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert data == b"".join(
        v.to_bytes(max(1, (v.bit_length() + 7) // 8), "little") for v in values
    )
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_control_bytes_pack_four_lengths_low_bits_first():
    control, _ = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24, 300]))
    assert control == bytes([0b11_10_01_00, 0b01])


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 6)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 9000)
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encoder = tokenizing.TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    )
    fragments = [
        *"as'  \n\t1.é字\0\x1c\x85\xa0　\U0001f600",
        "ll",
        "x" * 22,
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(800)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def assert_matches_unchunked_encoding(tokenizer_json: str, texts: list[bytes]) -> None:
    ids, offsets = tokenizing.TextEncoder(tokenizer_json).encode(pa.array(texts))
    decoded = [text.decode(errors="replace") for text in texts]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        decoded, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        enc.ids for enc in expected
    ]


def test_uncached_words_are_tokenized_in_batches(monkeypatch):
    tokenizer_json = Path(resolve_tokenizer_path(BYTE_BPE)).read_text("utf-8")
    tokenizer_spy = Mock(wraps=Tokenizer.from_str(tokenizer_json))
    monkeypatch.setattr(tokenizing, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy))
    text = prose(random.Random(8), 5000)
    assert_matches_unchunked_encoding(tokenizer_json, [text.encode()])
    input_count = sum(
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    )
    assert 0 < input_count < len(set(text.split())) / 10


@pytest.mark.parametrize(
    "model",
    [
        {},
        {"end_of_word_suffix": "s"},
        {"continuing_subword_prefix": "a", "merges": []},
        {"vocab": {"a": 0, "s": 1, "as": 2}, "merges": ["a s"]},
    ],
)
def test_ids_align_with_texts_when_tokens_differ_from_input_bytes(model):
    rng = random.Random(9)
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes())
    config["model"] |= model
    # The invalid UTF-8 sequences are synthetic test data.
    fragments = [
        b" a",
        b" as",
        b"s",
        b" ",
        b"\n",
        b".",
        " é".encode(),
        b"\xff",
        b"\xc3",
        b"\xe5\xad",
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(800)]
    assert_matches_unchunked_encoding(json.dumps(config), texts)


def test_shards_store_corpus_in_doc_id_order(spark, tmp_path):
    rng = random.Random(7)
    output_dir = tmp_path / "with space"
    texts = [prose(rng, 30) for _ in range(60)] + [prose(rng, 50_000), None, "", "#"]
    rows = [(None, "no id"), *((7 * n - 20, text) for n, text in enumerate(texts))]
    rows += [(10**12, "twice")] * 2
    docs_df = documents(spark, *rng.sample(rows, len(rows)))
    manifest_df = write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(BYTE_BPE), end_id=2, shards=4
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    expected = [tokenizer.encode(text or "").ids + [2] for _, text in rows]
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    token_counts = Counter(token for ids in expected for token in ids)
    ranked_tokens = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert np.fromfile(output_dir / token_files.RANKS, "<u4").tolist() == ranked_tokens
    shard_sizes = [row.n_bytes for row in manifest_df.orderBy("shard").collect()]
    assert shard_sizes == [
        (output_dir / shard_name(shard)).stat().st_size for shard in range(4)
    ]
    assert sum(shard_sizes) < 1.4 * token_counts.total()

    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), resolve_tokenizer_path(BYTE_BPE), end_id=2
        )
    (output_dir / shard_name(0)).write_bytes(
        (output_dir / shard_name(0)).read_bytes()[:-1]
    )
    with pytest.raises(ValueError, match="control bytes"):
        list(read_shard(str(output_dir), 0))
