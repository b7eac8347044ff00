import hashlib
import random
import struct
from itertools import product

import pytest
import tiktoken
from pyspark.errors import PythonException

from skyledger.llm import bpe, queries
from tests.llm import plain
from tests.support import make_df, get_query_plan, collect_sorted_rows

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.multilingual_vocabulary()


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(spark, texts, vocabulary):
    encoded_df = make_df(spark, plain.DOCS_SCHEMA, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    encoder = make_tiktoken_encoder(vocabulary)
    for text, ids, decoded in encoded_df.select(
        "text", "ids", bpe.decode("ids", vocabulary)
    ).collect():
        assert ids == encoder.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_sample_digests_match_tiktoken(spark, sample_dir, vocabulary):
    encoder = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in plain.read_sample_texts(sample_dir):
        ids = encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                plain.sha256(text),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert get_query_plan(result_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(result_df)


def test_edge_cases_and_long_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(1)
    alphabet = "aaeth  \n\t\r'sLl.!019\x00\x1c\x85\xa0\u2028\u3000éß漢字😀\u0301²Ⅷ"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's we'LL  x \n",
        "a" * 20_001,
        "the" * 5_000,
        " " * 3_000 + "x",
        "ab " * 400_000,
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    assert_matches_tiktoken(
        spark, [*texts, "a".join(map(chr, range(0x800)))], vocabulary
    )


def test_unicode_character_classes_match_tiktoken(spark):
    # These merges apply only if the character is in the same pre-token as the preceding letter, digit or symbol.
    probe_vocabulary = bpe.Vocabulary(
        BYTES + [prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTES]
    )
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(prefix + character for character in characters) for prefix in "a1!"
    ]
    assert_matches_tiktoken(spark, texts, probe_vocabulary)


@pytest.mark.parametrize("seed", range(4))
def test_random_merge_ranks_match_sequential_merging(spark, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    texts = [
        "".join(rng.choices("ab", [3, 1 + seed], k=rng.randrange(40)))
        for _ in range(400)
    ]
    assert_matches_tiktoken(
        spark, texts, bpe.Vocabulary(BYTES + rng.sample(tokens, 45))
    )


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(spark):
    vocabulary = bpe.Vocabulary(BYTES)
    decoded_df = make_df(
        spark, "ids array<int>", [(None,), ([104, None, 105],)]
    ).select(bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(decoded_df) == [(b"",), (b"hi",)]
    with pytest.raises(PythonException, match="out of bounds"):
        make_df(spark, "ids array<int>", [([256],)]).select(
            bpe.decode("ids", vocabulary)
        ).collect()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary(BYTES[1:])
