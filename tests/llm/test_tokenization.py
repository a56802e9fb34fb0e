"""Ids of whole columns of texts against the tokenizers library, added tokens included; texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starload.llm.tokenization import TextEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    rng = random.Random(1)
    pieces = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", " ", "  ", "\n", "Word", "s", "|", "é", "\x1f", "7"]
    texts = ["", "<|endoftext|>", " <|endoftext|> ", "<|endoftext|> a", "plain words only"]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(2000)]
    library = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name))
    # The second time, chunks are remembered.
    for _ in range(2):
        found = []
        for _, ids, ends in encoder.encode(pa.array(texts, pa.string())):
            found += [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
