"""Token IDs of whole texts, word by word, with the tokenizers library."""

from __future__ import annotations

import string
import zlib
from array import array

from tokenizers import Tokenizer

# Words, and words without case and punctuation, kept per process; a full store starts afresh.
MOST_WORDS = 150_000
MOST_STEMS = 300_000
# Punctuation that ends a word and forms a token sequence of its own. An apostrophe may start a contraction.
CLOSING = string.punctuation.replace("'", "")
# First letter beyond the Latin blocks, whose letters have one lower-case letter each.
BEYOND_LATIN = "ɐ"


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: 256 + n for n, byte in enumerate(others)}


class WordTokenizer(dict):
    """Maps a word to its token IDs, packed as little-endian unsigned 32-bit integers.

    For vocabularies that lower-case, drop white space and never join characters
    across it. A text's IDs are then those of its words in order, and a word that
    occurs again costs one look-up. Plain words go straight to the merge model; all
    others take the whole tokenizer.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.stems: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        lowered = word.lower()
        stem = lowered.rstrip(CLOSING)
        if stem.isalpha() and max(stem) < BEYOND_LATIN:
            ids = self.stems.get(stem)
            if ids is None:
                if len(self.stems) >= MOST_STEMS:
                    self.stems.clear()
                ids = self.stems[stem] = self._merged(stem)
            if len(stem) < len(lowered):
                ids += self._merged(lowered[len(stem):])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _merged(self, run: str) -> bytes:
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(self.letters)
        found = self.model.tokenize(run)
        return found[0].id.to_bytes(4, "little") if len(found) == 1 else array("I", [token.id for token in found]).tobytes()

    def ids(self, text: str) -> bytes:
        """Packed IDs of a whole text."""
        if any(control in text for control in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[int, WordTokenizer] = {}


def word_tokenizer(vocabulary: bytes) -> WordTokenizer:
    """This process's tokenizer for a vocabulary file's content, kept between tasks."""
    key = zlib.crc32(vocabulary)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(vocabulary)
    return _loaded[key]
