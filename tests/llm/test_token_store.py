from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_df, prose
from tripgauge.llm import encoding
from tripgauge.llm.perfect_hash import PerfectHash
from tripgauge.llm.token_store import read_tokens, write_token_store


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(texts, name: str = "byte_bpe_50k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "memory"),
    [
        ("byte_bpe_50k.json", 2**20),
        ("byte_bpe_50k.json", 20_000),
        ("word_bpe_49k.json", 0),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(monkeypatch, name, memory):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", memory)
    encoder = encoding.Encoder(Path(tokenizer_file(name)).read_text(), 0)
    rng = random.Random(5)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + [chr(0x180E)]
    fragments = [*"     \n\n\n..,!?:;'aZ7éß×÷à漢😀_`@[{"] * 3
    fragments += ["the", "'s", "'ll", "<|endoftext|>"] * 3
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments + whitespace, k=rng.randrange(25)))
            for _ in range(300)
        ]
        actual = [
            np.frombuffer(ids, "<u2")
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert [ids.tolist() for ids in actual] == whole(texts, name)
    assert encoder.encode(pa.array([""])).to_pylist() == [bytes(2)]


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(pa.BufferReader(serialized)).numbers(keys)) == list(
        range(size)
    )
    assert 8 * len(serialized) < 3.5 * size + 1_000


def test_fingerprints_reject_unknown_keys(spark, folder):
    docs_df = make_df(
        spark, [(f"doc {n}", "text") for n in range(5)], "doc_id string, text string"
    )
    folder_with_space = folder / "with space"
    store = write_token_store(
        docs_df, folder_with_space, tokenizer_file(), end_id=2**16, keys_per_bucket=1
    )
    assert store.get("doc 3").tolist() == [*whole(["text"])[0][:-1], 2**16]
    assert all(store.get(f"doc {n}") is None for n in range(5, 2_000))
    keys_df = make_df(
        spark, [("doc 1", 0), ("doc 1", 1), ("x", 0)], "doc_id string, copy int"
    )
    assert read_tokens(store, keys_df).select("doc_id", "start").collect() == [
        ("doc 1", 2)
    ]


def test_store_rejects_overwrite_and_detects_truncated_shard(spark, folder):
    docs_df = make_df(spark, [(1, "some words")])
    store = write_token_store(docs_df, folder, tokenizer_file(), end_id=0)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, folder, tokenizer_file(), end_id=0)
    Path(folder.path, store.shards[0]).write_bytes(b"\0")
    with pytest.raises(OSError, match="cut short"):
        store.get(1)
