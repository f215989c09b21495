"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Maps a text column to a binary column of packed token ids.
Encode = Callable[[pa.Array], pa.Array]

# Latin-1 letters, whose normalization does not depend on the surrounding characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<stop>[.,]?)$"
_PROBE_TEXT = f" One  two,\tit's\n3 of\vthe\f(last)\r\n. {_LETTERS}. Été, "


class Vocabulary(NamedTuple):
    """A serialized tokenizer and the narrowest little-endian dtype that holds its token ids."""

    definition: str
    id_type: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from `$TOKENIZER_DIR`. Executors do not need the file."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, "<u2" if max_token_id < 1 << 16 else "<u4")

    def encoder(self) -> Encode:
        """Return a function that encodes texts without adding special tokens.

        If the tokenizer drops whitespace, texts can be encoded word by word, so each distinct word
        is encoded once per batch. A fast path is used only if it matches the full tokenizer on a
        probe text.
        """
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        full_encoder = partial(self._each, encode_text)
        probe = pa.array([_PROBE_TEXT])
        fast_encoder = partial(
            _encode_with_fast_path,
            partial(self._each, _make_model_encoder(tokenizer)),
            full_encoder,
        )
        candidates = partial(_encode_by_word, fast_encoder), partial(
            _encode_by_word, full_encoder
        )
        return next(
            (encode for encode in candidates if encode(probe) == full_encoder(probe)),
            full_encoder,
        )

    def _each(
        self, encode_text: Callable[[str], list[int]], texts: pa.Array
    ) -> pa.Array:
        format_char = np.dtype(self.id_type).char
        decoded = (
            text.decode(errors="replace")
            for text in np.asarray(texts.view(pa.binary()))
        )
        packed = [
            struct.pack(f"<{len(ids)}{format_char}", *ids)
            for ids in map(encode_text, decoded)
        ]
        return pa.array(packed, pa.binary())


def _make_model_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder for runs of `_LETTERS`, with normalization and pre-tokenization precomputed."""

    def preprocess(text: str) -> str:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    translation_table = [preprocess(chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize
    return lambda letters: [
        token.id for token in tokenize(letters.translate(translation_table))
    ]


def _encode_by_word(encode: Encode, texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(texts.view(pa.string()))
    ids = pa.ListArray.from_arrays(
        words.offsets, _encode_distinct(encode, words.values)
    )
    return pc.binary_join(ids, b"")


def _encode_with_fast_path(
    encode_letters: Encode, encode_fallback: Encode, words: pa.Array
) -> pa.Array:
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    encoded_letters = _encode_distinct(
        encode_letters, pc.utf8_lower(letters.fill_null(""))
    )
    return pc.binary_join_element_wise(
        encoded_letters,
        _encode_distinct(encode_fallback, pc.coalesce(punctuation, words)),
        b"",
    )


def _encode_distinct(encode: Encode, texts: pa.Array) -> pa.Array:
    dictionary_array = texts.dictionary_encode()
    return encode(dictionary_array.dictionary).take(dictionary_array.indices)
