import hashlib
import random
import re
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from feedsieve.llm import bpe, jobs
from feedsieve.llm.bpe_words import WordSplitter
from tests.llm.corpora import (
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import to_multiset, get_query_plan

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(jobs.VOCABULARY_FILE)


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *"ab c\n\t\r'sdé文🙂٣²\x00\x1c\x85\xa0 ​́",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)
    ]
    long_words = [
        "".join(rng.choices("abcdeé", k=size)) for size in (100, 215, 260, 5000)
    ]
    return [
        *mixed_texts,
        *long_words,
        "a" * 256,
        "a" * 257,
        " " * 999 + "x",
        "=" * 20_000,
        "7" * 300,
    ]


def test_word_splitter_matches_pretokenizer_regex():
    rng = random.Random(1)
    fragments = [*"'''   \n\xa0stmdlrevS1²!é🙂", "ll", "re"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    words, offsets = WordSplitter().split(pa.array(texts))
    actual = pa.LargeListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@pytest.mark.parametrize("shared_words", [0, 50])
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, shared_words):
    texts = make_edge_case_texts()
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, shared_words=shared_words
    )
    result_df = encoded_df.select(
        "text", "ids", bpe.decode(col("ids"), vocabulary).alias("bytes")
    )
    encode = make_reference_encoder(vocabulary)
    assert to_multiset(result_df) == Counter(
        (text, tuple(encode(text)), text.encode()) for text in texts
    )


def test_merge_can_enable_lower_rank_merge(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aba",
        b"bb",
        b"ab",
        b"abab",
        b"cabc",
    ]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["ababab", "abbb", "cabc", "ccabc", "ab" * 200 + "bba"]
    encode = make_reference_encoder(vocabulary)
    result_df = bpe.encode(documents(spark, texts), vocabulary, shared_words=4).select(
        "ids"
    )
    assert to_multiset(result_df) == Counter((tuple(encode(text)),) for text in texts)


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(
    spark, small_feeds, vocabulary
):
    encode = make_reference_encoder(vocabulary)
    expected = Counter()
    for row in jobs.read_table(spark, small_feeds, "documents").collect():
        ids = encode(row.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    result_df = jobs.token_round_trip(spark, small_feeds)
    assert not re.search(
        r"subquery#\d+, \[id=#\d+\] AS", get_query_plan(result_df)
    ), "a table in every row"
    assert to_multiset(result_df) == expected


def test_handles_edge_case_rows(spark, vocabulary):
    encode = make_reference_encoder(vocabulary)
    result_df = bpe.encode(
        make_edge_case_documents(spark), vocabulary, shared_words=100
    )
    assert to_multiset(result_df.select("doc_id", "ids", "words")) == Counter(
        (doc_id, tuple(encode(text or "")), "mine")
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    ids = lit([vocabulary.ranks[b"a"], 10**6, -1])
    (decoded,) = (
        spark.range(1).select(bpe.decode(ids, vocabulary).alias("bytes")).first()
    )
    assert decoded.decode() == "a��"


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.encode(make_empty_corpus(spark), vocabulary, shared_words=10).collect()
        == []
    )
