"""Benchmark passages in training documents, found with a suffix automaton.

The automaton holds every run of words of all benchmark items.  Reading a
document word by word, it knows the longest run that ends at each word and also
occurs in an item, so one pass finds every shared window, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import small_batches, written

# Words are runs of digits, letters a to z and everything beyond ASCII.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS = [c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122)]
_TO_WORDS = bytes(32 if c in _SEPARATORS and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Text of the items in one automaton, about 2 GB of it; more items take more passes over the documents.
PART_BYTES = 30_000_000

FOUND = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, with A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class PassageAutomaton:
    """All runs of words of ``items``, and which items each window of ``window`` words comes from.

    An item of fewer words is one window as a whole; one without words is none.
    """

    def __init__(self, items: tuple[tuple[str, str | None], ...], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words_of(text)) for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # By state: the items of its window, and items that end there as a whole.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, set[str]] = {}
        for item, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self._window_state(state), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(state, set()).add(item)

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` followed by ``word``, made if it isn't there."""
        if word in self.next[last]:
            return self._exactly(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exactly(last, word)
        return state

    def _exactly(self, state: int, word: bytes) -> int:
        """The target of ``word``, split off from longer runs if it also stands for those."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` inside windows of items, as first and last index, and those items."""
        moves, link, length, window = self.next, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            while word not in moves[state]:
                if not state:
                    break
                state = link[state]
                matched = length[state]
            else:
                state = moves[state][word]
                matched += 1
                if matched >= window:
                    items |= self.items[self._window_state(state)]
                    _add(spans, i - matched + 1, i)
                if self.short:
                    at = state
                    while at > 0:
                        if at in self.short and length[at] <= matched:
                            items |= self.short[at]
                            _add(spans, i - length[at] + 1, i)
                        at = link[at]
        return spans, items


def _add(spans: list[tuple[int, int]], first: int, last: int) -> None:
    """Add a span that ends after all others, and join it to those that it touches."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append((first, last))


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str | None], ...], window: int) -> PassageAutomaton:
    """The automaton of this worker, kept from task to task."""
    return PassageAutomaton(items, window)


class _Finder:
    """Finds passages of some items, and unites them with those found before."""

    def __init__(self, items, window: int):
        self.items, self.window = items, window

    def find(self, texts: pd.Series, before: pd.DataFrame) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the spans of them inside windows of items, and those items."""
        automaton = _automaton(self.items.value, self.window)
        for text, old_spans, old_items in zip(texts, before["spans"], before["items"], strict=True):
            words = words_of(text)
            spans, items = automaton.find(words)
            if old_items is not None and len(old_items):
                spans, both = [], sorted([*((s["first"], s["last"]) for s in old_spans), *spans], key=lambda span: span[::-1])
                for first, last in both:
                    _add(spans, first, last)
                items = items.union(old_items)
            yield len(words), spans, items


def _found(finder: _Finder, text: Column, before: Column) -> Column:
    @F.pandas_udf(FOUND)
    def passages(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = [(n, [{"first": a, "last": b} for a, b in spans], sorted(items)) for n, spans, items in finder.find(texts, earlier)]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return passages(text, before)


def _last_part(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str, text_col: str, window: int) -> tuple[DataFrame, _Finder]:
    """``docs`` as ``doc`` and ``text``, what all parts of the items but the last have ``found`` there, and a finder for the last."""
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        finder = _Finder(spark.sparkContext.broadcast(tuple(map(tuple, own))), window)
        if part < parts - 1:
            # Stored, so that no worker holds two automata.
            rows = written(rows.withColumn("found", _found(finder, F.col("text"), F.col("found"))), "passages-so-far")
    return rows, finder


def with_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``passages``: ``n_words``, ``spans`` of words inside benchmark windows, and the ``items`` they come from.

    A window is ``window`` words in a row of an item, or the whole of a shorter
    one.  Span ends are word indexes from 0, both included; spans that touch are
    one.  Items are sorted texts of their ids.  Null texts and texts without
    words have none of either.  A column named ``passages`` is replaced.
    """
    rows, finder = _last_part(docs, benchmark, item_col, item_text_col, text_col, window)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "passages"]
    return rows.select(*kept, _found(finder, F.col("text"), F.col("found")).alias("passages"))


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text_col``; other texts stay as they are.

    A passage goes if it is ``window`` words or longer, or covers a whole item.
    It goes from its first word to its last, with what stands between.
    Documents of which no word is left after that are dropped.
    """
    rows, finder = _last_part(docs, benchmark, item_col, item_text_col, text_col, window)

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        for texts, earlier in batches:
            found = finder.find(texts, earlier)
            yield pd.Series([_cut(text, spans) for text, (_, spans, _) in zip(texts, found, strict=True)], dtype=object)

    # A null stands for a document with nothing left; null texts pass by.  Nondeterministic, so that the
    # filter below does not run it a second time.
    rest = rows.withColumn("rest", cut.asNondeterministic()("text", "found"))
    kept = rest.where(F.col("text").isNull() | F.col("rest").isNotNull())
    return kept.select(*[F.col("rest").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])


def _cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(regex.sub("[A-Z]", "a", text))]
    kept, end = [], 0
    for first, last in spans:
        kept.append(text[end : places[first][0]])
        end = places[last][1]
    rest = "".join([*kept, text[end:]])
    return rest if words_of(rest) else None
