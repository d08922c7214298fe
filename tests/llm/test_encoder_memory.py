"""What a token encoder remembers has to stay small, as every Python worker holds one."""

import tracemalloc
from itertools import islice, product

from strata.llm import bpe_codec


def test_remembered_words_take_little_memory():
    encoder = bpe_codec.FragmentEncoder(bpe_codec.default_tokenizer())
    # words made up for the test, all different
    text = " ".join(map("".join, islice(product(["re", "in", "ter", "on", "al", "st", "an", "li", "ma", "de", "en", "tion"], repeat=5), 20_000)))
    tracemalloc.start()
    try:
        encoder.encode(text)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / 20_000 < 300  # bytes a word, with its text
