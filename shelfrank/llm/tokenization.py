"""Batch-encode texts to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfrank.llm.ragged import Ragged, utf8_bytes

TOKEN_TYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHE_KEY_BYTES = 64
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default, of ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


class TextEncoder:
    """Produces the same ids as the tokenizer, adding no special tokens and treating any in the input as plain text.

    Byte-level BPE never merges across certain boundaries, such as before a word's leading space.
    Texts are split at these boundaries and each distinct segment is tokenized only once, which is
    many times faster. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null strings into one row of token ids each."""
        data = utf8_bytes(texts)
        is_boundary = (
            _token_boundaries(data.values)
            if self._may_cut
            else np.zeros(len(data.values) + 1, dtype=bool)
        )
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._remembered.get(s) or self._encode(s) for s in unique_segments],
            pa.large_binary(),
        )
        ids = utf8_bytes(encoded.take(segments.indices))
        byte_offsets = ids.offsets[np.searchsorted(boundaries, data.offsets)]
        return Ragged(ids.values.view(TOKEN_TYPE), byte_offsets // TOKEN_TYPE.itemsize)

    def _encode(self, segment: bytes) -> bytes:
        text = segment.decode()
        if self._may_cut and _LATIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._merge(
                    segment.decode("latin-1").translate(_BYTE_CHARACTERS)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = np.array(ids, TOKEN_TYPE).tobytes()
        if len(self._remembered) >= _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        if len(segment) <= _MAX_CACHE_KEY_BYTES:
            self._remembered[segment] = encoded
        return encoded


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where splitting cannot change the tokenization."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(2, np.uint8)])
    is_visible_ascii = (padded > 0x20) & (padded < 0x7F)
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    # No whitespace character starts with these UTF-8 lead bytes.
    starts_non_space = (
        is_visible_ascii | (padded > 0xC2) & (padded < 0xE1) | (padded > 0xE3)
    )
    before_word = (padded[2:-1] == ord(" ")) & starts_non_space[3:]
    after_word = is_letter[1:-2] & ~is_letter[2:-1] & (padded[2:-1] < 0x80)
    after_single_newline = (
        is_visible_ascii[:-3] & (padded[1:-2] == ord("\n")) & starts_non_space[2:-1]
    )
    return before_word | after_word | after_single_newline
