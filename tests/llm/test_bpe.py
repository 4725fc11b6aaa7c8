import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewash.llm.bpe import (
    BytePairCodec,
    StreamDecoder,
    Transducer,
    compute_required_lookahead,
)
from tablewash.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted, documents, sort_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = [*word[:-1], word[-1] + "$"]
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def test_lookahead_equals_longest_merge_chain():
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert compute_required_lookahead([]) == 0
    with pytest.raises(ValueError, match="after its parts"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_streaming_encoder_matches_reference_bpe_for_random_merges():
    rng = random.Random(0)
    for _ in range(400):
        tokens, merges = ["a", "b", "c", "a$", "b$", "c$"], []
        for _ in range(rng.randint(1, 25)):
            left = rng.choice([token for token in tokens if "$" not in token])
            right = rng.choice(tokens)
            if left + right not in tokens and len(left + right) < 7:
                tokens.append(left + right)
                merges.append((left, right))
        transducer = Transducer(
            {token: token_id for token_id, token in enumerate(tokens)}, merges, "$"
        )
        word = "".join(rng.choices(tokens, k=rng.randint(1, 80))).replace("$", "")
        assert [
            tokens[token_id] for token_id in transducer.encode(word)
        ] == apply_bpe_merges(word, merges)


def test_streaming_encoder_yields_tokens_from_unbounded_input():
    transducer = Transducer({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    assert list(itertools.islice(transducer.encode(itertools.cycle("abb")), 4)) == [
        2,
        1,
        2,
        1,
    ]


def test_decoder_buffers_incomplete_multibyte_characters():
    vocabulary = Vocabulary.read(get_tokenizer_path(BYTES))
    decoder = StreamDecoder(vocabulary)
    tokenizer = vocabulary.tokenizer()
    first, second = tokenizer.encode("🙂").ids
    assert [
        decoder.feed(np.array([first])),
        decoder.feed(np.array([second])),
        decoder.finish(),
    ] == ["", "🙂", ""]
    for ids in np.random.default_rng(0).integers(0, 300, (200, 9)):
        assert "".join(
            map(decoder.feed, np.split(ids, 3))
        ) + decoder.finish() == tokenizer.decode(ids.tolist())


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_codec_matches_tokenizers_library_on_edge_cases(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    codec = BytePairCodec(get_tokenizer_path(name))
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded
    ]
    docs = documents(spark, EDGE_CASE_ROWS)

    encode_decode_df = docs.select(codec.encode("text").alias("ids")).select(
        "ids", codec.decode("ids")
    )
    assert collect_sorted(encode_decode_df) == sort_rows(expected)
    round_trip_df = docs.select(codec.round_trip("text").alias("coded")).select(
        "coded.*"
    )
    assert collect_sorted(round_trip_df) == sort_rows(
        (np.array(ids, "<u4").tobytes(), text) for ids, text in expected
    )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.sql("VALUES (array(64, NULL, -1, 999999, 65)), (NULL) AS t(ids)")
    assert collect_sorted(
        df.select(BytePairCodec(get_tokenizer_path(BYTES)).decode("ids"))
    ) == [("",), ("ab",)]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain BPE"):
        BytePairCodec(get_tokenizer_path("piece_bpe_32k.model"))
