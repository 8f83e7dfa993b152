"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

Natural text repeats its words, and both supported kinds of tokenizer treat what lies between single
white-space characters on its own. So each distinct stretch is encoded once per worker and looked up
afterwards; the ids equal those of encoding the whole text, which is what happens wherever white space
meets other white space, as a byte-level tokenizer takes such runs together.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

from tickwise.llm.worker import kept_in_worker

_MARKS = (".", ",")  # never joined to the letters before them
_LATIN = "\u0250"  # letters below are letters to every tokenizer, and none but \u0130 becomes two characters in lower case
_CACHED_CHARS = 10_000_000  # the lookup table starts anew beyond this many characters


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class _Encoder(dict):
    """Stretch of text -> its ids as bytes, for byte-level BPE tokenizers; None if it can't be cut out."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.letters = dict(enumerate(_byte_letters()))
        self.chars = 0
        self.drops_space = not self.whole(" \n")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, part: str) -> bytes:
        """One run of letters, with or without a space before it: the model's own unit."""
        if self.normalizer:
            part = part.lower() if part.isascii() else self.normalizer.normalize_str(part)
        coded = part.encode().decode("latin-1").translate(self.letters)
        return array("I", [x.id for x in self.model.tokenize(coded)]).tobytes()

    def __missing__(self, part: str) -> bytes | None:
        self.chars += len(part)
        letters = part.removeprefix(" ")
        plain = letters.rstrip("".join(_MARKS))
        if not self.drops_space and part != "\n" and (not letters or letters != letters.strip()):
            ids = None  # white space next to other white space
        elif plain.isalpha() and max(plain) < _LATIN and "\u0130" not in plain and len(letters) <= len(plain) + 1:
            ids = self.word(part[:-1]) + self[part[-1]] if letters != plain else self.word(part)
        else:
            ids = self.whole(part)
        self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if self.chars > _CACHED_CHARS:
            self.clear()
            self.chars = 0
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if "\0" in text:
            return self.whole(text)
        parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        if text[0] in " \n":
            parts = parts[1:]  # nothing stands before the first cut
        found = [*map(self.__getitem__, parts)]
        return self.whole(text) if None in found else b"".join(found)


def encoder(path: str) -> Callable[[str | None], bytes]:
    """The encoding function of the tokenizer file ``path``; a null text has no ids."""
    made = kept_in_worker(("encoder", path), lambda: _Encoder(path))
    return lambda text: made.ids(text) if text else b""
