"""Round trips of the range coder and of token files, against whole-text encoding."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import documents

from ringlens.llm import token_files
from ringlens.llm.range_coder import decode, encode

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR does not hold the vocabulary")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**18 - 1) | st.integers(0, 3), max_size=700))
def test_any_ids_survive(ids):
    assert decode(encode(np.array(ids, np.int64))).tolist() == ids


def test_blocks_keep_their_bytes():
    """Files written by earlier versions must stay readable."""
    assert zlib.crc32(encode(np.arange(20_000) ** 2 % 997)) == 4004588238


def test_repetitive_ids_shrink_and_damage_is_noticed():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.integers(0, 50_000, 500), 400)
    block = encode(ids)
    # 500 equally frequent ids need 9 bits each without their context
    assert (decode(block) == ids).all() and 8 * len(block) < 9 * len(ids) / 2
    for damaged in (block[:-2], block[:40] + bytes([block[40] ^ 1]) + block[41:], block[:3]):
        with pytest.raises(ValueError):
            decode(damaged)


@needs_tokenizer
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \t\n\r 　 \x85ab'sl1é漢.!<|>") | st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    import pyarrow as pa

    encoder = token_files.TextEncoder(TOKENIZER)
    texts = texts + ["a <|endoftext|> b<|endoftext|>", "x  y \n z"]
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder(pa.array(texts))] == [x.ids for x in whole]


@needs_tokenizer
def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rows = documents(families=3) + [(10_000, "twice"), (10_000, "again"), (None, "no id")]
    random.Random(1).shuffle(rows)
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/tokens", TOKENIZER, 2)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    start, encoder = 0, token_files.TextEncoder(TOKENIZER)._tokenizer
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] or -1, r[1] or "")), found, strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)


@needs_tokenizer
def test_an_empty_table(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", TOKENIZER, 2)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
