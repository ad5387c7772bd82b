"""Token ids of whole texts by a public tokenizer file, with a cache of words.

The tokenizer of the file drops white space and never joins characters across it, so a text's ids are those of its
words in a row. Most words of a corpus recur, and looking one up costs far less than encoding it again.
"""

from __future__ import annotations

import os
import re
import string
from array import array

from tokenizers import Tokenizer

#: Words, and words without their marks, that a worker remembers; beyond them it starts afresh, which changes no result.
CACHED_WORDS = 300_000
CACHED_STEMS = 1_000_000
#: Words of Latin letters with marks of this list behind them: the tokenizer makes one piece of either part.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
MARKS = string.punctuation
TOKENIZER_FILE = "word_bpe_49k.json"

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        in_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(x): in_bytes(x)[0][0] for x in map(chr, range(0xC0, 0x100)) if x.isalpha()}

    def _stem(self, stem: str) -> bytes:
        """Ids of a run of lower-case Latin letters, which the tokenizer neither changes nor splits before its merges."""
        found = self.tokenizer.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))
        return array("I", [x.id for x in found]).tobytes()

    def _learn(self, words: set[str]) -> None:
        known, stems, rest = self.known, self.stems, []
        if len(stems) > CACHED_STEMS:
            stems.clear()
        for word in words:
            stem = word.rstrip(MARKS)
            if stem and (stem.isascii() and stem.isalpha() or LETTERS.fullmatch(stem)):
                lowered = stem.lower()
                ids = stems.get(lowered)
                if ids is None:
                    ids = stems[lowered] = self._stem(lowered)
                if len(stem) < len(word):
                    marks = word[len(stem) :]
                    if marks not in stems:
                        stems[marks] = self._whole([marks])[0]
                    ids += stems[marks]
                known[word] = ids
            else:
                rest.append(word)
        known.update(zip(rest, self._whole(rest)))

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null or empty."""
        words = (text or "").replace("\n", " ").split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            new = [place for place, found in enumerate(ids) if found is None]
            self._learn({words[place] for place in new})
            for place in new:
                ids[place] = self.known[words[place]]
        return b"".join(ids)


def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder of a tokenizer file, kept from one task to the next."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
