"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

Unread input can only affect tokens within a bounded lookahead of the end of the buffer. The bound depends on
the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Earlier tokens are stable
and can be emitted, so a word of any length is encoded with a constant-size buffer.

The tokenizers library is used only for normalization and pre-tokenization, so that both follow its Unicode tables.
"""

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce

from tablewash.llm.frames import map_blocks, named, cache_per_worker, sanitize_text
from tablewash.llm.ragged import Ragged
from tablewash.llm.vocabulary import TOKENIZED_BLOCK_BYTES, Vocabulary, WordCache

_REMEMBERED_WORDS = 1 << 16
_REMEMBERED_LENGTH = 32
_IDS_PER_STEP = 1 << 16


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can change with further input.

    A change to a token propagates to the preceding token only through a merge of the two, and further left
    only through a later merge. The lookahead is the length of the longest such chain, in symbols.
    """
    merged_tokens = {left + right for left, right in merges}
    lengths: dict[str, int] = {}
    left_child: dict[str, str] = {}
    lookaheads: dict[str, int] = {}
    for left, right in merges:
        if left + right in lengths or any(
            part in merged_tokens and part not in lengths for part in (left, right)
        ):
            raise ValueError(
                f"each token must be made by one merge, after its parts: {left!r} + {right!r}"
            )
        chain_length, token = 0, right
        while token is not None:
            chain_length = max(chain_length, lookaheads.get(token, 0))
            token = left_child.get(token)
        lookaheads[left] = max(
            lookaheads.get(left, 0), chain_length + lengths.get(left, 1)
        )
        lengths[left + right], left_child[left + right] = (
            lengths.get(left, 1) + lengths.get(right, 1),
            left,
        )
    return max(lookaheads.values(), default=0)


class Transducer:
    """Streaming encoder from a word's symbols to token IDs, normally buffering at most twice the lookahead."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: Sequence[tuple[str, str]],
        end_of_word_suffix: str = "",
    ):
        self._ids = ids
        self._word_end = end_of_word_suffix
        self._rank = {pair: rank for rank, pair in enumerate(merges, 1)}
        # The last symbol read is also unstable: it gets the end-of-word suffix if the word ends there.
        self.lookahead = compute_required_lookahead(merges) + 1

    def _merge(self, symbols: list[str]) -> Iterator[str]:
        """Apply merges by rank, leftmost first on ties. Tokens form a circular linked list with a None sentinel."""
        get_rank = self._rank.get
        tokens = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank
        )
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = tokens[pos] + tokens[right], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                if rank := get_rank((tokens[prev_pos[pos]], tokens[pos])):
                    heappush(heap, (rank, prev_pos[pos]))
                if rank := get_rank((tokens[pos], tokens[next_pos[pos]])):
                    heappush(heap, (rank, pos))
        return filter(None, tokens)

    def encode(self, word: Iterable[str]) -> Iterator[int]:
        """Consume the word's symbols lazily and yield each token ID once it is stable."""
        symbol_iter = iter(word)
        capacity = 2 * self.lookahead
        buffer = list(islice(symbol_iter, capacity))
        while len(buffer) == capacity:
            num_consumed = 0
            for token in self._merge(buffer):
                if num_consumed + len(token) > capacity - self.lookahead:
                    break
                num_consumed += len(token)
                yield self._ids[token]
            # Grow the buffer if nothing was emitted: with a short merge list, a token can exceed the lookahead.
            capacity += 0 if num_consumed else self.lookahead
            del buffer[:num_consumed]
            buffer += islice(symbol_iter, capacity - len(buffer))
        if buffer:
            buffer[-1] += self._word_end
            yield from map(self._ids.__getitem__, self._merge(buffer))


def _load_validated_spec(vocabulary: Vocabulary) -> dict:
    spec = vocabulary.spec()
    model = spec["model"] if spec else {}
    if (
        model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or "ByteLevel" not in str(spec["pre_tokenizer"])
        or (spec["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(
            t[flag]
            for t in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
    ):
        raise ValueError("expected a tokenizers file with plain BPE over bytes")
    return spec


def _build_text_encoder(vocabulary: Vocabulary) -> WordCache:
    spec = _load_validated_spec(vocabulary)
    tokenizer = vocabulary.tokenizer()
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in spec["model"]["merges"]
    ]
    transducer = Transducer(
        spec["model"]["vocab"], merges, spec["model"]["end_of_word_suffix"] or ""
    )
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_re = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    encode_cached = lru_cache(_REMEMBERED_WORDS)(
        lambda word: tuple(transducer.encode(word))
    )

    def encode_text(text: str) -> list[int]:
        ids = []
        for part in special_re.split(text):
            if part in special_ids:
                ids.append(special_ids[part])
            elif part:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += (
                        encode_cached(word)
                        if len(word) <= _REMEMBERED_LENGTH
                        else transducer.encode(word)
                    )
        return ids

    return WordCache(
        lambda texts: Ragged.from_lists(list(map(encode_text, texts)), np.int32), spec
    )


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 bytes represent themselves; the rest count up from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


class StreamDecoder:
    """Incremental decoder from token IDs to text. Tracks whether decoding has started and any partial UTF-8 sequence.

    Matches the tokenizers library: tokens are joined with spaces if no decoder is configured, invalid UTF-8
    is replaced with U+FFFD, special tokens are kept, and unknown IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        spec = _load_validated_spec(vocabulary)
        byte_map = _build_symbol_to_byte_map()
        ids = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._separator = b"" if spec["decoder"] else b" "
        self._bytes = np.full(max(ids.values()) + 1, b"", object)
        for token, token_id in ids.items():
            is_byte_level = spec["decoder"] and all(
                symbol in byte_map for symbol in token
            )
            self._bytes[token_id] = (
                bytes(map(byte_map.get, token))
                if is_byte_level
                else self._separator + token.encode()
            )
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of token IDs, buffering any trailing partial character."""
        data = b"".join(
            self._bytes[ids[(ids >= 0) & (ids < len(self._bytes))]].tolist()
        )
        if data and not self._started:
            data, self._started = data[len(self._separator) :], True
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        self._started = False
        return self._characters.decode(b"", final=True)

    def decode(self, sequences: Ragged) -> pa.Array:
        texts = [
            "".join(
                self.feed(ids[i : i + _IDS_PER_STEP])
                for i in range(0, len(ids), _IDS_PER_STEP)
            )
            + self.finish()
            for ids in sequences
        ]
        return pa.array(texts, pa.string())


class BytePairCodec:
    """Column functions for BPE encoding and decoding that match the tokenizers library for the same tokenizer file.

    They run row by row without a shuffle, so document IDs, duplicate rows, extra columns and empty tables need no
    special handling. Null texts and ID arrays are treated as empty, null IDs are skipped, and nothing is truncated.
    """

    def __init__(self, tokenizer: str):
        vocabulary = Vocabulary.read(tokenizer)
        _load_validated_spec(vocabulary)
        self._encoder = cache_per_worker(lambda: _build_text_encoder(vocabulary))
        self._decoder = cache_per_worker(lambda: StreamDecoder(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an integer array of token IDs, without adding BOS or EOS tokens."""

        def encode_block(texts: pa.Array) -> pa.Array:
            return self._encoder().encode(texts).to_lists()

        return map_blocks(
            encode_block, sanitize_text(text), "array<int>", TOKENIZED_BLOCK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text."""

        def decode_block(sequences: pa.Array) -> pa.Array:
            return self._decoder().decode(Ragged.from_arrow(sequences))

        non_null_ids = coalesce(array_compact(named(ids)), array())
        return map_blocks(decode_block, non_null_ids, "string", TOKENIZED_BLOCK_BYTES)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` (little-endian int32) and ``decoded`` text."""

        def round_trip_block(texts: pa.Array) -> pa.Array:
            ids = self._encoder().encode(texts)
            return pa.StructArray.from_arrays(
                [ids.to_binary(), self._decoder().decode(ids)], ["ids", "decoded"]
            )

        return map_blocks(
            round_trip_block,
            sanitize_text(text),
            "ids binary, decoded string",
            TOKENIZED_BLOCK_BYTES,
        )
