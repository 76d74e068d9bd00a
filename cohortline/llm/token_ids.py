"""Batch tokenization of texts using a ``tokenizers`` JSON definition."""

import json
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortline.llm.arrays import to_binary_array, byte_view, lengths_to_offsets
from cohortline.llm.wordwise import (
    WordCache,
    Words,
    encode_chunk,
    iter_text_chunks,
    concat_token_lists,
)

# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Word splitting would break up any added token that matches this pattern.
_INNER_SPLIT_PATTERN = re.compile(r"[ \n]|[A-Za-z][\x00-@]")

# The library's per-text overhead exceeds its per-word cost, so words are batched into lines.
_WORDS_PER_LINE = 128


class Encoder:
    """Encodes texts to the same ids as tokenizing each in full, without adding special tokens.

    A byte-level tokenizer encodes each word independently of its context. For such tokenizers,
    the words in a batch are deduplicated and only cache misses are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _bytes_per_token(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_token_starts = [token.content.encode()[0] for token in added_tokens]
        self._begins_word = ~np.isin(
            np.arange(256), _WHITE_SPACE_STARTS + added_token_starts
        )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Return the token ids for each UTF-8 text."""
        if self._token_sizes is None:
            return self._encode_whole(texts)
        data, offsets = byte_view(texts)
        words = Words(data, offsets, self._cuts(data, offsets))
        return words.joined(
            (cache or WordCache()).look_up(words.distinct, self._encode_words)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte positions where concatenated texts can be split without changing their ids.

        Splits fall before a space or around a newline when a word follows in the same text, and
        between an ASCII letter and a digit, common punctuation mark or control character.
        """
        is_delimiter = data < ord("A")
        is_delimiter[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(is_delimiter)
        delimiters = data[positions]
        precedes_word = self._begins_word[data[1:][positions]]
        newlines = positions[(delimiters == ord("\n")) & precedes_word]
        non_spaces = positions[delimiters != ord(" ")]
        spaces = positions[(delimiters == ord(" ")) & precedes_word]
        return np.concatenate(
            [
                spaces,
                newlines,
                newlines + 1,
                non_spaces[_IS_LETTER[data[non_spaces - 1]]],
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(words)
        is_line_start = ~np.isin(offsets, self._cuts(data, offsets), kind="table")
        is_line_start[::_WORDS_PER_LINE] = True
        ids = self._encode_whole(to_binary_array(data, offsets[is_line_start])).values
        token_offsets = lengths_to_offsets(self._token_sizes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text per call so the library only uses the single core allocated to the task.
        return concat_token_lists(
            [encode_chunk(self._tokenizer, [text])[0] for text in chunk]
            for chunk in iter_text_chunks(texts)
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    return Encoder(definition)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if per-word encoding is unsupported."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(_INNER_SPLIT_PATTERN.search(token["content"]) for token in added_tokens)
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )
