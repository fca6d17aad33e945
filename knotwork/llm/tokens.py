"""Encode texts as token ids with the `tokenizers` library.

The library spends most of its time re-encoding repeated words. To avoid this, texts are split into fragments
at boundaries that no token crosses, and each Python worker caches the token ids per fragment.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from knotwork.llm.arrays import to_binary_array, flatten

ID_TYPE = np.dtype("<u4")
END_ID = 2
# Larger blocks have a higher proportion of duplicate words, which need no cache lookup.
ENCODED_BLOCK_BYTES = 4 << 20

# Per-worker cache limits: maximum number of fragments and maximum fragment length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 600_000, 40
_LETTERS = "".join(
    letter for letter in map(chr, (*range(128), *range(192, 256))) if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PUNCTUATION = '!"#$%&()*,.:;?@'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_PROBE_PARTS = [
    "a",
    "The",
    "é",
    "e\u0301",
    "'s",
    "7",
    ".",
    ",",
    "!",
    "×",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "字",
]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizer.json` so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _is_graphic(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _find_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines after visible characters, punctuation after Latin letters, and line-initial letters."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace has the UTF-8 leading byte C2, E1, E2 or E3.
    after_visible = _is_graphic(prev1) | (
        (prev1 > 0x7F) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    )
    after_letter = _is_letter(prev1) | ((prev2 == 0xC3) & ((prev1 | 0x20) != 0xB7))
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_line_start = _is_letter(data) & (prev1 == ord("\n")) & _is_graphic(prev2)
    return (
        (after_visible & ((data == ord(" ")) | (data == ord("\n"))))
        | (after_letter & is_punctuation)
        | is_line_start
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from Latin letters and a leading space to their normalised, pre-tokenized forms."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer is not None
            else [(text, 0)]
        )
        return "".join(piece for piece, _ in pieces)

    space_prefix = preprocess(" a").removesuffix(preprocess("a"))
    return str.maketrans(
        {" ": space_prefix} | {letter: preprocess(letter) for letter in _LETTERS}
    )


class Encoder:
    """Caching encoder that matches the tokenizer's full-text output, with no added special tokens, truncation or padding.

    If probe texts show that encoding by fragment changes the token ids, splitting is disabled for that tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, _spelling(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        added_token_probes = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *map("".join, product(_PROBE_PARTS, repeat=3)),
            _LETTERS,
            "a".join(_PUNCTUATION),
            *added_token_probes,
        ]
        self.cuts_texts = True
        self.cuts_texts = to_binary_array(
            *self.encode(pa.array(probes))
        ).to_pylist() == list(map(self._encode_whole, probes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = flatten(texts)
        is_boundary = np.append(_find_fragment_starts(data) & self.cuts_texts, True)
        is_boundary[text_bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, fragment_bounds).dictionary_encode()
        encoded = self._recall(fragments.dictionary.to_numpy(zero_copy_only=False))
        id_bytes, bounds = flatten(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            bounds[np.searchsorted(fragment_bounds, text_bounds)] // ID_TYPE.itemsize,
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `end_id` to each text."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _recall(self, fragments: Iterable[bytes]) -> list[bytes]:
        get_cached = self._known.get
        encoded = [
            get_cached(fragment) or self._learn(fragment) for fragment in fragments
        ]
        if len(self._known) > _REMEMBERED:
            # Evict the newest entries first, since frequent fragments tend to be cached early.
            for _ in range(len(self._known) - _REMEMBERED * 7 // 8):
                self._known.popitem()
        return encoded

    def _learn(self, fragment: bytes) -> bytes:
        """Encode a fragment, caching it if short. Plain words use the model directly, 4x faster than the full pipeline."""
        text = fragment.decode(errors="replace")
        if self.cuts_texts and _PLAIN_WORD.fullmatch(text):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            )
        else:
            ids = self._encode_whole(text)
        if len(fragment) <= _REMEMBERED_BYTES:
            self._known[fragment] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def get_cached_encoder(definition: str) -> Encoder:
    """Return this process's encoder, reused across tasks. Parallelism defaults to off: Spark runs one process per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
