"""Token counts of whole texts with a shortcut for pre-tokens that are one token.

A byte-level BPE tokenizer cuts a text into pre-tokens and merges within each.
Which strings of the vocabulary come out as a single token is proved once, by
encoding every one of them.  Counting then looks pre-tokens up and merges only
those that are not among them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cartflow.llm.storage import small_batches

# The split pattern of byte-level BPE, for characters up to U+00FF but for the rarer white space.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPLIT = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\\s{_LETTERS}{_NUMBERS}]+|\\s+(?!\\S)|\\s+")
# Stretches with other characters are left to the library.
OTHER = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xff]")
# Stretches that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that, encoded alone, give just their own token."""
    ids = range(tokenizer.get_vocab_size())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, e in zip(ids, texts, encoded, strict=True) if e.ids == [i]]


class _Remembered(dict):
    """Values of ``compute`` by their argument, each computed when first asked for."""

    def __init__(self, compute: Callable[[str], int]):
        self.compute = compute

    def __missing__(self, key: str) -> int:
        self[key] = value = self.compute(key)
        return value


class TokenCounter:
    """Counts the tokens of texts as the tokenizer ``definition`` would, without begin or end tokens.

    Between two other characters, a single space always begins a pre-token.  So
    texts are cut there, and the count of each stretch is remembered.
    """

    def __init__(self, definition: str, whole: tuple[str, ...]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.whole = dict.fromkeys(whole, 1)
        self.known = _Remembered(lambda word: self._stretch(f" {word}"))
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.to_bytes = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(256)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        # Longer runs of spaces aren't cut apart, and special strings may hold spaces.
        if "  " in text or any(special in text for special in self.special):
            return self._encoded(text)
        first, *others = text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return self._stretch(first) + sum(map(self.known.__getitem__, others))

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _stretch(self, text: str) -> int:
        """Pre-tokens that are one token are looked up, and only the others merged."""
        if text in self.whole:
            return 1
        if OTHER.search(text):
            return self._encoded(text)
        # The model knows bytes by the characters that stand for them.
        return sum([self.whole.get(p) or len(self.model.tokenize(p.translate(self.to_bytes))) for p in SPLIT.findall(text)])


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    """The counter of this worker, kept from task to task."""
    return TokenCounter(definition, whole)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the column ``name``: tokens of each whole text.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library.
    Its special strings count as one token where a text holds them.  Null and
    empty texts have no tokens.  A column of that name is replaced.
    """
    small_batches(docs.sparkSession)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if json.loads(tokenizer.to_str())["pre_tokenizer"].get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), tuple(whole_tokens(tokenizer))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(name, n_tokens(text_col))
