"""Encode whole documents as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Operators output token ids as binary values packed with this dtype.
WIDE_ID = np.dtype("<u4")

# The cache uses about 100 MB per worker process. A smaller one makes encoding markedly slower.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_BYTES = 32 * 2**20
_WORDS_AT_A_TIME = 20_000

# Normalizer and pre-tokenizer configs, in tokenizer file format, that split text into lowercase
# words. None depends on context across whitespace, and a run of letters or punctuation is one word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]++[{_PLAIN_MARKS}]?")


@dataclass(frozen=True)
class DocumentEncoder:
    """A broadcast tokenizer with its end-of-document id and the smallest dtype that fits its ids."""

    definition: Broadcast = field(compare=False)
    checksum: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> "DocumentEncoder":
        """Broadcast a local tokenizer file, by default the word BPE in `$TOKENIZER_DIR`."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = np.dtype("<u2") if max_id < 2**16 else WIDE_ID
        checksum = sha256(definition.encode()).hexdigest()
        return cls(spark.sparkContext.broadcast(definition), checksum, end_id, id_type)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text without truncation or added special tokens, then append the end id."""
        end_bytes = self.end_id.to_bytes(self.id_type.itemsize, "little")
        return np.frombuffer(
            _get_worker_encoder(self).encode(text) + end_bytes, self.id_type
        )


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: bytes) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return self._pack(encoded.ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_type.char}", *ids)


class _CachingWordEncoder(_TextEncoder):
    """Produces the same ids several times faster, for tokenizers that encode words independently.

    Token ids are cached per word, with a hit rate above 90%. Most misses are plain words: Latin-1
    letters with an optional trailing punctuation mark. Normalization and pre-tokenization map those
    character by character, so a translation table replaces both steps and only the model has to
    run, once for all case and punctuation variants of a word.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        super().__init__(definition, id_type)
        tokenizer, char_map = self._tokenizer, {}
        for letter in _PLAIN_LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            ((char_map[letter], _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        self._spellings = str.maketrans(char_map)
        self._model = tokenizer.model
        self._known = _WordCache(self._encode_new_word)

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        lookup_ids = self._known.__getitem__
        chunks = (
            words[i : i + _WORDS_AT_A_TIME]
            for i in range(0, len(words), _WORDS_AT_A_TIME)
        )
        return b"".join(b"".join(map(lookup_ids, chunk)) for chunk in chunks)

    def _encode_new_word(self, word: bytes) -> bytes:
        text = word.decode()
        # Lowercase ASCII words are already in the form the model expects.
        if not (word.isalpha() and word.islower()):
            if not _PLAIN_WORD.fullmatch(text):
                return super().encode(word)
            if text[-1] in _PLAIN_MARKS:
                return self._known[word[:-1]] + self._known[word[-1:]]
            if text != text.lower():
                return self._known[text.lower().encode()]
            text = text.translate(self._spellings)
        return self._pack([token.id for token in self._model.tokenize(text)])


class _WordCache(dict):
    """A lazily populated cache of token ids by word.

    When full, it evicts the newest half. Frequent words are inserted early, so they stay cached.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        super().__init__()
        self._encode, self._bytes = encode_word, 0

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > _MAX_CACHED_WORDS or self._bytes > _MAX_CACHED_BYTES:
            self._forget_later_half()
        ids = self[word] = self._encode(word)
        self._bytes += len(word) + len(ids)
        return ids

    def _forget_later_half(self) -> None:
        while 2 * len(self) > _MAX_CACHED_WORDS or 2 * self._bytes > _MAX_CACHED_BYTES:
            word, ids = self.popitem()
            self._bytes -= len(word) + len(ids)


@lru_cache(maxsize=1)
def _get_worker_encoder(encoder: DocumentEncoder) -> _TextEncoder:
    """Return this worker process's encoder, which is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    definition = encoder.definition.value
    encoder_cls = (
        _CachingWordEncoder if encodes_words_independently(definition) else _TextEncoder
    )
    return encoder_cls(definition, encoder.id_type)


def encodes_words_independently(definition: str) -> bool:
    """Return whether a tokenizer is known to encode text as the concatenation of its words' ids."""
    config = json.loads(definition)
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
