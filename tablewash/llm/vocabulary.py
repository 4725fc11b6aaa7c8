"""Tokenizer loading, and a per-worker cache that avoids re-encoding repeated words."""

import hashlib
import importlib.metadata
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tablewash.llm.ragged import Ragged

Encode = Callable[[list[str]], Ragged]
"""A function that returns the token IDs of each input string."""

TOKENIZED_BLOCK_BYTES = 4 << 20
_CACHED_BYTES = 16 << 20
_STRINGS_PER_CALL = 2048
# Pre-tokenization regex used by word-level BPE tokenizers.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers", step.get("pretokenizers"))
            for leaf in _steps(child)
        ]
    return [step] if step else []


def _encodes_word_by_word(spec: dict) -> bool:
    """Return whether the tokenizer configuration is known to encode each word independently."""
    pre_tokenizers = [
        (
            step["type"],
            step.get("use_regex"),
            step.get("add_prefix_space"),
            step.get("pattern"),
            step.get("behavior"),
        )
        for step in _steps(spec["pre_tokenizer"])
    ]
    known_pre_tokenizer = pre_tokenizers in (
        [("ByteLevel", True, False, None, None)],
        [
            ("Split", None, None, {"Regex": _PRETOKENIZER_PATTERN}, "Removed"),
            ("ByteLevel", False, False, None, None),
        ],
    )
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    known_normalizer = all(
        s in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_spaces)
        for s in _steps(spec["normalizer"])
    )
    plain_added_tokens = not any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in spec["added_tokens"]
    )
    return known_pre_tokenizer and known_normalizer and plain_added_tokens


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizers ``.json`` or sentencepiece ``.model`` file. Only the driver needs the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        return cls(
            "sentencepiece" if path.endswith(".model") else "tokenizers",
            Path(path).read_bytes(),
        )

    @property
    def version(self) -> str:
        """A SHA-256 digest of the file contents and the tokenizer library's name and version."""
        release = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def spec(self) -> dict | None:
        return json.loads(self.content) if self.library == "tokenizers" else None

    def tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def library_encoder(self) -> "WordCache":
        """Return an encoder backed by the file's native library that adds no BOS, EOS or other special tokens."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return WordCache(
                lambda texts: Ragged.from_lists(
                    model.encode(texts, num_threads=1), np.int32
                ),
                None,
            )
        tokenizer = self.tokenizer()

        def encode(texts: list[str]) -> Ragged:
            batches = (
                tokenizer.encode_batch_fast(chunk, False, False)
                for chunk in batched(texts, _STRINGS_PER_CALL)
            )
            return Ragged.from_lists(
                [encoding.ids for batch in batches for encoding in batch], np.int32
            )

        return WordCache(encode, self.spec())


class WordCache:
    """An encoder that splits texts at guaranteed token boundaries and encodes only uncached words.

    The cache has a size limit and no eviction, since frequent words tend to appear early. Texts are not split
    if the tokenizer configuration is unrecognized.
    """

    def __init__(self, encode: Encode, spec: dict | None):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.from_lists([], np.int32)
        self._cuts = np.zeros((256, 256), bool)
        if spec and _encodes_word_by_word(spec):
            reserved = set("".join(token["content"] for token in spec["added_tokens"]))
            spaces, punctuation = (
                [ord(c) for c in set(chars) - reserved]
                for chars in (string.whitespace, string.punctuation)
            )
            self._cuts[0x21:0x7F, spaces] = True
            self._cuts[
                np.ix_(
                    list((string.ascii_letters + string.digits).encode()), punctuation
                )
            ] = True

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        prev_bytes = data[:-1].astype(np.uint16)
        # Two-byte characters from U+00C0 up are never whitespace, so treat their last byte as "~", which can end a word.
        prev_bytes[1:][data[:-2] >= 0xC3] = ord("~")
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._cuts.take(prev_bytes << 8 | data[1:])
        is_start[texts.offsets] = True
        return np.flatnonzero(is_start)

    def _look_up(self, words: pa.Array) -> Ragged:
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        misses = np.delete(np.arange(len(words)), positions[hits])
        new_words = words.take(misses)
        new_ids = self._encode(
            new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = self._ids.take(hits).followed_by(new_ids)
        if self._words.nbytes + new_words.nbytes <= _CACHED_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), self._ids.followed_by(new_ids)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([positions[hits], misses])] = np.arange(len(words))
        return token_ids.take(order)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        data = Ragged.from_arrow(texts)
        starts = self._word_starts(data)
        words = Ragged(data.values, starts).to_binary().dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            token_ids.values, token_ids.offsets[np.searchsorted(starts, data.offsets)]
        )
