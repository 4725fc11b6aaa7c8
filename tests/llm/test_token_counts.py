import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewash.llm.token_counts import count_tokens, read_cache
from tablewash.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted, documents, sort_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" \n\t\r'.,|<>!aZ9séß\u0301\u00a0\u0085\u2003\u2029\u3000\x1cя語",
    "'ll",
    "<|endoftext|>",
    "  ",
]


def make_reference_token_counter(name: str):
    if name == PIECES:
        model = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_level_caching_preserves_token_ids(name):
    vocabulary = Vocabulary.read(get_tokenizer_path(name))
    cached_encoder = vocabulary.library_encoder()
    tokenizer = vocabulary.tokenizer()

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
            ).map("".join),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist()
            for token_ids in cached_encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(
    ("name", "session"), [(BYTES, "large_scale"), (WORDS, "spark"), (PIECES, "spark")]
)
def test_edge_case_counts_match_reference_tokenizer(request, name, session, target):
    count_reference_tokens = make_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(text or ""), False)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = documents(request.getfixturevalue(session), EDGE_CASE_ROWS)
    assert collect_sorted(
        count_tokens(docs_df, get_tokenizer_path(name), target)
    ) == sort_rows(expected)


def test_cache_appends_only_distinct_misses_and_is_keyed_by_tokenizer(spark, target):
    def get_cache_hits(name: str, texts: list) -> list[bool]:
        counts_df = count_tokens(
            documents(spark, list(enumerate(texts))), get_tokenizer_path(name), target
        )
        return [row.cached for row in counts_df.orderBy("doc_id").collect()]

    assert get_cache_hits(WORDS, ["a b", "A  B", None, ""]) == [False] * 4
    assert read_cache(spark, target).count() == 2
    assert get_cache_hits(WORDS, ["a\tb", "c"]) == [True, False]
    assert get_cache_hits(BYTES, ["a b"]) == [False]
    assert read_cache(spark, target).count() == 4


def test_empty_table_returns_no_counts(spark, target):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(BYTES), target).collect()
        == []
    )
