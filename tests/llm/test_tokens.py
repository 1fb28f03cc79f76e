"""Ids of words against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from sensorlake.llm.tokens import WordEncoder, vocabulary_path


def test_ids_equal_the_library():
    library, words = Tokenizer.from_file(vocabulary_path()), WordEncoder(vocabulary_path(), kept_words=500)
    rng = random.Random(1)
    characters = "abcAB'srteEdlm019.,-<|>_/\x1c\x1f\x7féÉßıİſµª²¼ñŒœσςΣ中ا́ \u0085 '' \t\n"
    texts = ["".join(rng.choice(characters) for _ in range(rng.randint(0, 12))) for _ in range(20000)]
    texts += ["<|endoftext|>", "a<|startoftext|>b", "It's we'LL they'd!'", "word. word.. WORD", ""]
    for text in texts + texts[:500]:
        assert words.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(words.encode(None)) == 0
