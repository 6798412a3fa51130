"""Token ids of many texts, from a ``tokenizers`` definition."""

import json
import os
import re
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from courtcast.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
)
from courtcast.llm.text import hash_byte_ranges

# An encoder remembers up to this many words, and forgets them all once it holds this many ids.
MAX_CACHED_WORDS = 2**21
MAX_CACHED_IDS = 2**23

_WORDS_PER_CALL = 256

# The bytes before the last one of a white space character beyond ASCII, in UTF-8.
_IS_SPACE_PENULTIMATE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class Encoder:
    """Gives the ids that the tokenizer gives a whole text, without special tokens added.

    A byte-level BPE never merges a character with white space after it, nor a letter with
    punctuation. Texts are therefore cut into words there, and only words whose 64-bit hashes are
    not remembered go to the tokenizer. Any other kind of tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget(MAX_CACHED_IDS)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, which must be valid UTF-8 and not null."""
        if not self._by_words:
            return [self._tokenize([text]) for text in texts.to_pylist()]
        data, bounds = flatten_binary_array(texts)
        if self._used + len(data) > len(self._ids):
            self._forget(max(MAX_CACHED_IDS, len(data)))
        cuts = _find_word_boundaries(data, bounds)
        start, count = self._look_up(data, cuts)
        ids = self._ids[concat_ranges(start, count)]
        return np.split(
            ids, lengths_to_offsets(count)[np.searchsorted(cuts, bounds[1:-1])]
        )

    def _forget(self, room: int) -> None:
        self._memo = np.zeros(
            MAX_CACHED_WORDS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids, self._used = np.zeros(room, "<u4"), 0

    def _look_up(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start among the remembered ones, and how many they are."""
        lengths = np.diff(cuts)
        hashes = mix_hash(hash_byte_ranges(data.tobytes(), cuts[:-1], lengths), lengths)
        entries = self._memo.take((hashes % MAX_CACHED_WORDS).view(np.int64))
        missed = np.flatnonzero(entries["hash"] != hashes)
        distinct, first, number = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        new = missed[first]
        ids = self._tokenize(
            to_binary_array(data, cuts).take(new).cast(pa.string()).to_pylist()
        )
        # Each token stands for known bytes, so the ends of the words can be found among the ids.
        ends = self._used + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(lengths[new])
        )
        self._ids[self._used : ends[-1]], self._used = ids, ends[-1]
        learnt = np.rec.fromarrays(
            [distinct, ends[:-1], np.diff(ends)], self._memo.dtype
        )
        self._memo[distinct % MAX_CACHED_WORDS], entries[missed] = (
            learnt,
            learnt[number],
        )
        return entries["start"], entries["count"]

    def _tokenize(self, pieces: list[str]) -> np.ndarray:
        """The ids of the pieces, each tokenized by itself, end to end."""
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([some], is_pretokenized=True, add_special_tokens=False)
            for some in batched(pieces, _WORDS_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for [encoding] in encodings), "<u4"
        )


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``bounds`` of the texts, each space or line break that surely follows no other, and each
    of the marks from ``!`` to ``/`` that follows a letter."""
    previous, current = data[1:-1], data[2:]
    visible = (previous > 0x20) & (
        (previous < 0x80) | ~_IS_SPACE_PENULTIMATE_BYTE[data[:-2]]
    )
    letter = (previous | 0x20) - ord("a") < 26
    cut = np.zeros(len(data) + 1, bool)
    cut[2:-1] = visible & ((current == ord(" ")) | (current == ord("\n")))
    cut[2:-1] |= letter & (current >= ord("!")) & (current <= ord("/"))
    cut[bounds] = True
    return np.flatnonzero(cut)


def _supports_word_splitting(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            re.fullmatch("[0-~]+", token["content"])
            and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            for token in definition.get("added_tokens", [])
        )
    )
