"""Ids read word by word equal those of the tokenizer itself, also after words were forgotten."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from herdmatch.llm import packing

TEXTS = ["Plain words, twice: plain words.", "ΣΑΣ σας İx ß ẞ ǅ", "éa. été,, Été!", "don't we'll a'. x.%& ...",
         "<|endoftext|> a<|b <|", "ª º ʰ a­b 　a b a\x1cb", "١٢ a1. 中文。 中文.", "�", ""]


@pytest.mark.parametrize("kept", [1, 1000])
def test_word_ids_equal_the_tokenizers(monkeypatch, kept):
    monkeypatch.setattr(packing, "CACHED_WORDS", kept)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    for text in TEXTS * 2:
        assert np.frombuffer(words.text(text.encode()), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids
