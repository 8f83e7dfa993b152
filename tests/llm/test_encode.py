"""Token ids against the tokenizers library, on random odd strings made up for the test."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from tickwise.llm.encode import encoder

PIECES = [
    "a", "B", "word", "Straße", "É", "é", "İ", "TARİHİ", "ΟΔΟΣ", "日本", "ﬁ", "ǅ", "ª", "7", "12", "'s", "'LL", ".", ",", "..", "!?", "_",
    " ", " ", " ", "\n", "\n", "\t", "\r\n", "\xa0", " ", "​", "　", "\x1c", "\x85", "\0", "</s>", "<|endoftext|>", "̇", "😀", "x.y",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    library, own, chance = Tokenizer.from_file(path), encoder(path), random.Random(5)
    texts = ["a\xa0b\xa0c\n\n\nd", "TARİHİ.", "BİRİNCİ, İKİNCİ", " a", "\na", "a ", "a\n", " ", "\n"]
    texts += ["".join(chance.choices(PIECES, k=chance.randrange(1, 14))) for _ in range(30_000)]
    wrong = [t for t in texts if own(t) != array("I", library.encode(t, add_special_tokens=False).ids).tobytes()]
    assert wrong == []
