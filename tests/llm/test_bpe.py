import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockroutes.llm import bpe, queries
from dockroutes.llm.automaton import BYTES, compile_merges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    load_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, data_dir

FRAGMENTS = [
    *" \n\t\r'sdtlé0.😀中\0\x1c\x85\xa0 　°",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(*bpe.compile_file(get_tokenizer_path()))


def apply_merges_naively(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        token: token_id for token_id, token in enumerate([*BYTES, *tokens[2:]])
    }
    automaton = compile_merges(merges, vocabulary)
    for _ in range(200):
        word = bytes(rng.choices(b"aab", k=rng.randrange(30)))
        assert automaton.encode(word) == [
            *map(vocabulary.get, apply_merges_naively(word, merges))
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encode_matches_reference_for_edge_case_batches(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_all_vocabulary_tokens(library, codec):
    texts = library.decode_batch(
        [[token_id, token_id // 2] for token_id in range(50_257)], False
    )
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_for_all_unicode_letters_and_numbers(library, codec):
    # An apostrophe starts a new pre-token after a letter or number, but attaches to any other character.
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = [
        "'s".join([*characters[i : i + 500], ""])
        for i in range(0, len(characters), 500)
    ]
    expected = library.encode_batch(texts, add_special_tokens=False)
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_round_trip_preserves_edge_case_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        " " * 5000,
        generate_random_text(random.Random(1), 100_000),
    ]
    rows = [*enumerate(texts), (4, "x"), (None, "no id")]
    encoded_df = bpe.encode(create_documents_df(spark, rows))
    assert_same_rows(
        encoded_df, [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    )
    assert_same_rows(
        bpe.decode(encoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 70_000], k=20) for _ in range(50)
    ]
    rows = [*enumerate(sequences), (50, None), (51, [None, 64, -1])]
    expected = [*enumerate(library.decode_batch(sequences, False)), (50, ""), (51, "a")]
    assert_same_rows(
        bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>")), expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.compile_file(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_on_sample_table(spark, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = load_sample_rows("documents")
    encodings = library.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(encoding.ids),
            sha256_hex(",".join(map(str, encoding.ids))),
            sha256_hex(row["text"]),
        )
        for row, encoding in zip(rows, encodings)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir("sf0.01")), expected)
