"""Token counts of whole texts: words that are one token are counted, only the rest is merged.

``whole_words`` proves once, before any text is read, which strings of a word-end
vocabulary the library encodes alone as exactly one token.  In a text each pre-token
found in that set counts one; every other pre-token goes through the library's merges.
Vocabularies whose words carry a leading space work the same way.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confluo.llm.tokens import LAST_LATIN, REMEMBERED, SIGNS, Remembered, byte_letters
from confluo.llm.tokens import once_per_worker, read_tokenizer_file

WORD_END = "</w>"


def whole_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens (in byte letters) that the library encodes alone as one token, each tried once."""
    letters = byte_letters()
    words_end = any(v.endswith(WORD_END) for v in tokenizer.get_vocab(with_added_tokens=False))
    tried, texts = [], []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if words_end and not entry.endswith(WORD_END):
            continue
        word = entry.removesuffix(WORD_END) if words_end else entry
        try:
            texts.append(bytes(letters[c] for c in word).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character: never a pre-token
        tried.append(word)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(w for w, e in zip(tried, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of a bounded number of words."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str], remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_spaces = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._letters = {b: c for c, b in byte_letters().items()}
        self._words = Remembered(self.merged, remembered)

    def merged(self, text: str) -> int:
        """Tokens of a text: one for each whole word, the library's merges for other pre-tokens."""
        if not text:
            return 0
        if self.drops_spaces and not text.isalpha():
            word = text.rstrip(SIGNS)
            if word != text and word.isalpha():  # all vocabularies split letters from signs
                return self._words[word] + self._words[text[len(word):]]
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.drops_spaces and text.isalpha() and max(text) <= LAST_LATIN:  # Latin letters are one pre-token
            parts = ["".join(map(self._letters.__getitem__, text.encode()))]
        else:
            parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p in parts)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null and empty texts."""
        if not text:
            return 0
        if not self.drops_spaces:
            return self.merged(text)
        self._words.shrink()
        return sum(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", *, limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have 0 bytes and 0 tokens.  Every row is kept, repeats included;
    columns of the same names are replaced.
    """
    spark = docs.sparkSession
    file = read_tokenizer_file(spark, tokenizer_path)
    whole = spark.sparkContext.broadcast(whole_words(Tokenizer.from_str(file.value)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = once_per_worker(("counts", hash(file.value)), lambda: TokenCounter(file.value, whole.value))
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "n_tokens": count(text)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
