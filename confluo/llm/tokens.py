"""Token ids of whole texts, with each distinct word encoded once per worker.

Neither kind of vocabulary read here ever merges across a space that follows a
non-space character: one kind drops white space, the other (byte-level, words
carry their leading space) starts a new pre-token there.  A text is therefore cut
at those spaces, each distinct piece goes through the ``tokenizers`` library
once, and the ids of a text are the ids of its pieces in order.  The result is
the library's own result for the whole text, special strings included.

Most pieces are Latin letters only, which no vocabulary splits before it merges; they go to the
merges directly.  A worker remembers a bounded number of pieces; when full, it forgets those
that it saw only once since it was last full.
"""

from __future__ import annotations

import re
from array import array

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Pieces after which a worker forgets those not seen again; it holds twice as many at most, about 150 bytes each.
REMEMBERED = 400_000
#: Signs of which a run behind letters is a pre-token, and no part of a special string.
SIGNS = ",.;:!?#$%&*"
#: The last of the letters that all versions of Unicode call letters.
LAST_LATIN = "\u024f"
_AFTER_WORD = re.compile(r"(?<=\S) ")
_LOADED: dict[tuple, object] = {}


def read_tokenizer_file(spark: SparkSession, path: str):
    """The tokenizer's JSON text (a few megabytes, bounded by the vocabulary) as a broadcast."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def once_per_worker(key: tuple, make):
    """``make()``, kept for later tasks of the same worker process."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make()
    return _LOADED[key]


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}


class Remembered(dict):
    """What ``find`` gives for each piece of text, filled on demand.

    When ``shrink`` finds it full, pieces move to ``before``; those asked for again come back, the
    others are forgotten the next time.
    """

    def __init__(self, find, most: int = REMEMBERED):
        self.find, self.most, self.before = find, most, {}

    def __missing__(self, piece: str):
        found = self.before[piece] if piece in self.before else self.find(piece)
        self[piece] = found
        return found

    def shrink(self) -> None:
        if len(self) > self.most:
            self.before = dict(self)
            self.clear()


class _Pieces(Remembered):
    """Piece of text -> packed ids; ``None`` marks pieces that are no unit by themselves.

    ``spaced`` pieces carry a leading space; ``lowers`` tells that capitals make no difference.
    """

    def __init__(self, encode, spaced: bool, lowers: bool, most: int):
        super().__init__(self._ids, most)
        self.encode, self.spaced, self.lowers = encode, spaced, lowers
        self.inner = Remembered(encode, most)  # signs behind a word, and what follows a line break

    def _ids(self, piece: str):
        if self.spaced and (not piece or piece[-1].isspace()):
            return None
        word = piece.rstrip(SIGNS)
        if word != piece and word[-1:].isalpha():  # all vocabularies split letters from signs
            return self[word] + self.inner[piece[len(word):]]
        if self.spaced and "\n" in piece:
            line, _, rest = piece.rpartition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():  # a single line break stands alone
                return self[line] + self.inner["\n"] + self.inner[rest]
        if self.lowers and piece.isascii() and piece.isalpha() and not piece.islower():
            return self[piece.lower()]
        return self.encode(f" {piece}" if self.spaced else piece)

    def shrink(self) -> None:
        super().shrink()
        self.inner.shrink()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does without added special tokens."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_spaces = len(self.tokenizer.encode(" ", add_special_tokens=False).ids) > 0
        self._letters = {b: c for c, b in byte_letters().items()}
        self._special = any(t.content.strip().isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        normal = self.tokenizer.normalizer
        self._lowers = not self._special and normal is not None and normal.normalize_str("Az") == "az"
        self._pieces = _Pieces(self._encoded, self.keeps_spaces, self._lowers, remembered)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encoded(self, text: str) -> bytes:
        """The ids of a piece; Latin letters, behind a space or not, are one pre-token and only need merging."""
        word = text[1:] if self.keeps_spaces and text[:1] == " " else text
        if self._special or not word.isalpha() or max(word) > LAST_LATIN:
            return self._whole(text)
        if self.tokenizer.normalizer is not None and not (self._lowers and word.isascii() and word.islower()):
            text = self.tokenizer.normalizer.normalize_str(text)
            if not text.isalpha():
                return self._whole(text)
        merged = self.tokenizer.model.tokenize("".join(map(self._letters.__getitem__, text.encode())))
        return array("I", [t.id for t in merged]).tobytes()

    def packed_ids(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; nothing for a null text."""
        if not text:
            return b""
        pieces = self._pieces
        pieces.shrink()
        if not self.keeps_spaces:
            return b"".join(map(pieces.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(pieces.__getitem__, rest))
        except TypeError:  # white space before a space: cut only behind words
            first, *rest = _AFTER_WORD.split(text)
            return self._whole(first) + b"".join(self._whole(f" {x}") for x in rest)


def encoder_in_worker(tokenizer_json: str) -> WordEncoder:
    return once_per_worker(("words", hash(tokenizer_json)), lambda: WordEncoder(tokenizer_json))
