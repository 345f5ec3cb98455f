"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickloom.llm import bpe
from clickloom.llm.queries import bpe_round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"ab e'stl1.=-\n\t é語😀  \x85",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
    "٣",
    "é",
]
# A letter and a digit that are unassigned in Unicode 16.
TEXT_FRAGMENTS += ["\u088f", "\U00011de0"]


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("match_special", [True, False])
def test_encode_matches_tokenizers_and_round_trips(spark, path, match_special):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not match_special
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    long_words = [
        "".join(c * rng.choice([1, 1, 2, 3, 300]) for c in rng.choices(s, k=3_000))
        for s in ("aeht", "-=*.")
    ]
    texts += [
        *long_words,
        "a" * 100_001,
        " " * 999,
        make_prose(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*assign_doc_ids(texts), (0, texts[0]), (None, "no id")]

    vocabulary = bpe.load_vocabulary(path, match_special=match_special)
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows), "token_ids", "decoded_text"
    )
    results = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert_rows_preserved(results, rows)
    for row in results:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == (row.text or "")


def test_pre_tokenization_matches_tokenizers_across_code_points(path):
    pre_tokenizer = Tokenizer.from_file(path).pre_tokenizer
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for offset in range(0, len(characters), 256):
        text = "".join(
            f"a{character}1" for character in characters[offset : offset + 256]
        )
        words, _ = bpe._split_words([text], {})
        assert words.to_pylist() == [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]


def test_decode_matches_tokenizers_for_arbitrary_ids(spark, path):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(path)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(9)]
        for _ in range(300)
    ]
    token_ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, [], None, [50_256, None, -1]]],
        "token_ids ARRAY<INT>",
    )
    for ids, text in bpe.decode(token_ids_df, bpe.load_vocabulary(path)).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == tokenizer.decode(non_negative_ids, skip_special_tokens=False)


def test_round_trip_query_on_sample_documents(spark, data_root, path):
    tokenizer = Tokenizer.from_file(path)
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    }
    for doc_id, *actual in bpe_round_trip(spark, str(data_root / "sf0.001")).collect():
        ids = tokenizer.encode(
            text := texts_by_id.pop(doc_id), add_special_tokens=False
        ).ids
        assert actual == [
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (",".join(map(str, ids)), text)
            ),
        ]
    assert not texts_by_id


def test_empty_input(spark):
    assert (
        bpe.encode_and_decode(make_docs_df(spark, []), bpe.load_vocabulary()).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(Path(path).with_name("word_bpe_49k.json")))
