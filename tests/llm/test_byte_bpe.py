import base64
import os
import random
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_clashing_columns
from tests.support import (
    normalize_rows,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)
from watchstats.llm import byte_bpe, jobs
from watchstats.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from watchstats.llm.perfect_hash import MinimalPerfectHash

TEXTS = st.text(st.characters(exclude_categories=["Cs"])) | st.text("aes'tl 1\n\xa0.")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}'s" for char in batch) for batch in batched(characters, 64)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_full_cache_does_not_change_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 2)
    texts = ["zqxa zqxb zqxc zqxd", "zqxa zqxd"]
    for text in texts:
        assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array(
        [[0], None, [], [0, -1], [10**6], [None], [0, 0]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids[1:]).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"!!",
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 30_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = pa.array([str(number).encode() for number in range(size)])
    table = MinimalPerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert 0 <= table.slots(pa.array([b"no key"]))[0] < size


def test_job_hashes_token_ids_and_decoded_bytes(spark, medium, expected_ids):
    expected = []
    for doc in read_records(medium, "documents"):
        ids = expected_ids(doc["text"])
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    digests = jobs.token_digests(spark, medium)
    assert (
        collect_sorted_rows(digests) == normalize_rows(expected)
        and get_physical_plan(digests).count("by_slice(") == 1
    )


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    long_word = "".join(random.Random(1).choices("aeinst", k=30_000))
    rows = (
        list(
            enumerate(
                [*EDGE_CASE_TEXTS, "<|endoftext|>", long_word, "so long " * 200_000]
            )
        )
        * 2
    )
    docs = with_clashing_columns(create_documents_df(spark, rows))
    actual = collect_sorted_rows(
        decode_ids(encode_texts(docs, vocabulary), vocabulary), "token_ids", "decoded"
    )
    assert actual == normalize_rows(
        (expected_ids(text), (text or "").encode()) for _, text in rows
    )
    assert (
        decode_ids(
            encode_texts(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
