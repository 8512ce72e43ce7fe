"""Token ids of whole texts by a lower-casing BPE tokenizer with word ends.

Such a tokenizer drops white space and merges within words, so the ids of a word
don't depend on what stands around it.  Each worker remembers the words it has
seen and asks the library only for new ones.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Letters and numbers up to U+00FF, after lower-casing.
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
WORD = re.compile(f"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\\s{_LETTERS}{_NUMBERS}]+")
# Characters whose words the library cuts and normalises itself.
OTHER = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xff]")
# Its special strings begin like this.
SPECIAL = "<|"
# Words that a worker remembers before it starts afresh.
REMEMBERED = 700_000


class WordIds:
    """Encodes texts as ``tokenizer`` does, without begin or end tokens, to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.whole: dict[str, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.to_bytes = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(128, 256)}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.known) + len(self.whole) > REMEMBERED:
            self.known.clear()
            self.whole.clear()
        if SPECIAL in text or OTHER.search(text):
            return b"".join(map(self._chunk, text.replace("\n", " ").split(" ")))
        return self._words(text)

    def _chunk(self, chunk: str) -> bytes:
        """A stretch without spaces or line ends."""
        if SPECIAL not in chunk and not OTHER.search(chunk):
            return self._words(chunk)
        if chunk not in self.whole:
            self.whole[chunk] = _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return self.whole[chunk]

    def _words(self, text: str) -> bytes:
        words, known = WORD.findall(text.lower()), self.known
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            for word in set(words).difference(known):
                known[word] = _packed([t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.to_bytes))])
            return b"".join([known[word] for word in words])


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The encoder of this worker, kept from task to task."""
    return WordIds(definition)


def read_definition(path: str) -> str:
    """The tokenizer file at ``path``, if it is of the kind that :class:`WordIds` knows."""
    definition = Tokenizer.from_file(path).to_str()
    parts = json.loads(definition)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    special = all(t["content"].startswith(SPECIAL) for t in parts["added_tokens"])
    if steps != ["NFC", "Replace", "Lowercase"] or not parts["model"].get("end_of_word_suffix") or not special:
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    return definition
