"""Tests that per-word encoding matches full-text encoding, regardless of word separators."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortline.llm.token_ids import Encoder
from cohortline.llm.wordwise import WordCache

CHARACTERS = "  \n\n\t\r.,!'@17\x00\x1f\x85\xa0\u2003é日"
FRAGMENTS = [*CHARACTERS, "s", "ll", "The", "end", "<|endoftext|>"]


@pytest.mark.parametrize("added", [[], ["end"], ["The."], ["\n\n"]])
def test_matches_reference_tokenizer_on_random_text(added):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    cache = WordCache(20_000)
    rng = random.Random(0)
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2_000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.binary()), cache).to_pylist() == expected
        )
