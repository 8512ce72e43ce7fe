"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of runs of up to four characters.  The models lie in
arrays sorted by the runs' hashes, one column per language, so a text is scored
against all languages at once.  The language with the lowest cross-entropy per
character wins; a text that fits far worse than labelled texts do is rejected,
even if each stretch of it may be in another of the languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import small_batches

ORDER = 4
# Labelled documents to learn from per language, about; chosen by a hash of their id.
SAMPLE_DOCS = 2_000
# Every so many-th sampled document is kept back to calibrate the rejection.
CALIBRATION_SHARE = 5
# Share of these that the rejection is measured by; the oddest of the rest may be no text of the language.
CALIBRATION_QUANTILE = 0.99
# Characters that are scored at a time.
CHUNK = 1 << 20
# Characters of a text that are taken to be in one language when its fit is judged.
STRETCH = 256
UNDETERMINED = "und"

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 32
_FIRST_MARK, _LAST_MARK = 0x300, 0x36F
FOUND = "lang string, score double, rejected boolean"


def _letters() -> np.ndarray:
    """Each character's code if it is a letter or combines with one, else that of a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    inside = np.fromiter((chr(c).isalpha() or _FIRST_MARK <= c <= _LAST_MARK for c in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(inside, codes, np.uint32(_SPACE))


class Letters:
    """Turns texts into character codes: letters in lower case, and single spaces for all else."""

    def __init__(self):
        self.table = _letters()

    def codes(self, text: str) -> np.ndarray:
        """Codes after ``ORDER - 1`` spaces that begin the text; none at all without a letter."""
        raw = self.table[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
        spaces = raw == _SPACE
        kept = raw[~(spaces & np.concatenate(([True], spaces[:-1])))] if len(raw) else raw
        if not ((kept != _SPACE) & ((kept < _FIRST_MARK) | (kept > _LAST_MARK))).any():
            return kept[:0]
        return np.concatenate((np.full(ORDER - 1, _SPACE, dtype=np.uint32), kept))


def _hashes(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` characters that end at ``ends``."""
    value = np.full(len(ends), length, dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        value = (value ^ codes[ends - back]) * _PRIME
        value ^= value >> np.uint64(29)
    return value


@dataclass
class Table:
    """Values of runs of characters, sorted by the runs' hashes; a column per language."""

    hashes: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(runs: list[str], values: np.ndarray) -> Table:
        length = len(runs[0])
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), dtype=np.uint32)
        hashes = _hashes(codes, np.arange(length - 1, len(codes), length), length) if length else np.zeros(1, dtype=np.uint64)
        order = np.argsort(hashes)
        return Table(hashes[order], values[order].astype(np.float32))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``hashes``, and which of them are in the table."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


@dataclass
class LanguageModel:
    """Kneser-Ney models of several languages, and how far from its labelled texts a text may lie."""

    languages: list[str]
    # By length less one: log-probabilities of runs, and log-weights of what follows a run one shorter.
    runs: list[Table]
    weights: list[Table]
    unseen: float
    typical: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    def totals(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of the character at each of ``ends``, a column per language."""
        out = np.zeros((len(ends), len(self.languages)), dtype=np.float32)
        left = np.arange(len(ends))
        for length in range(ORDER, 0, -1):
            at, known = self.runs[length - 1].find(_hashes(codes, ends[left], length))
            out[left[known]] += self.runs[length - 1].values[at[known]]
            left = left[~known]
            if not len(left):
                return out
            at, known = self.weights[length - 1].find(_hashes(codes, ends[left] - 1, length - 1))
            out[left[known]] += self.weights[length - 1].values[at[known]]
        out[left] += self.unseen
        return out

    def score(self, text: str | None, letters: Letters) -> tuple[np.ndarray, float, int]:
        """Log-probability of ``text`` in each language and in the best one of each stretch, and the characters that count."""
        codes = letters.codes(text or "")
        n = max(0, len(codes) - ORDER + 1)
        total, fit = np.zeros(len(self.languages)), 0.0
        if not self.languages:
            return total, fit, n
        for at in range(0, n, CHUNK):
            each = self.totals(codes, np.arange(at, min(n, at + CHUNK)) + ORDER - 1)
            stretches = np.add.reduceat(each, np.arange(0, len(each), STRETCH), axis=0, dtype=np.float64)
            total += stretches.sum(axis=0)
            fit += float(stretches.max(axis=1).sum())
        return total, fit, n

    def oddness(self, best: int, fit: float, n: int) -> float:
        """How much worse than usual ``fit`` is, in units of what is usual at ``n`` characters."""
        return float((self.typical[best] - fit / n) / (self.spread[best] * np.sqrt(1 + 100 / n)))

    def identify(self, text: str | None, letters: Letters) -> tuple[str, float, bool]:
        total, fit, n = self.score(text, letters)
        if not n or not self.languages:
            return UNDETERMINED, 0.0, True
        best = int(total.argmax())
        share = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
        return self.languages[best], float(share), self.oddness(best, fit, n) > self.limit[best]


def _smoothed(counts: pd.DataFrame) -> tuple[list[Table], list[Table], float]:
    """Tables of interpolated Kneser-Ney models from counts of runs of ``ORDER`` characters."""
    by_length = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        # A shorter run counts once for each different character before it.
        longer = by_length[length + 1]
        by_length[length] = (longer > 0).astype(float).groupby(longer.index.str[1:]).sum()
    unseen = 1 / (len(by_length[1]) + 1)
    below = pd.DataFrame(unseen, index=[""], columns=counts.columns)
    runs, weights = [], []
    for length in range(1, ORDER + 1):
        seen = by_length[length]
        context = seen.index.str[:-1]
        once, twice = (seen == 1).sum(), (seen == 2).sum()
        discount = (once / (once + 2 * twice).clip(lower=1)).clip(0.1, 0.9)
        total = seen.groupby(context).sum()
        weight = ((seen > 0).groupby(context).sum() * discount / total.where(total > 0)).fillna(1.0)
        own = (seen - discount).clip(lower=0).to_numpy() / total.where(total > 0, 1.0).loc[context].to_numpy()
        chance = own + weight.loc[context].to_numpy() * below.loc[seen.index.str[1:]].to_numpy()
        below = pd.DataFrame(chance, index=seen.index, columns=seen.columns)
        runs.append(Table.of(list(seen.index), np.log(chance)))
        weights.append(Table.of(list(weight.index), np.log(weight.to_numpy())))
    return runs, weights, float(np.log(unseen))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model of every language of ``labelled``.

    Learns from whole texts of about ``sample_docs`` documents per language, or
    all if there are fewer, chosen by a hash of their id.  A language of a single
    document is learnt from half its text, as the rest shows what is usual.  Rows
    without a text or a language teach nothing; without any other row, no
    language is known.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    ends = rows.groupBy("lang").agg(F.count("*").alias("count"), F.min("place").alias("first"), F.max("place").alias("last")).collect()
    sizes = {r["lang"]: r["count"] for r in ends}
    languages = sorted(sizes)
    places = 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(places, places * sample_docs // sizes[lang] + 1))]) if sizes else F.lit(None)
    sample = rows.where(F.pmod("place", F.lit(places)) < share[F.col("lang")]) if sizes else rows
    # However few documents a language has, one is kept back and one is learnt from.
    first, last = F.col("place").isin([r["first"] for r in ends]), F.col("place").isin([r["last"] for r in ends])
    back = ((F.pmod(F.floor(F.col("place") / places), F.lit(CALIBRATION_SHARE)) == 0) | first) & ~last
    alone = F.col("lang").isin([r["lang"] for r in ends if r["first"] == r["last"]])
    half = F.floor(F.length("text") / 2).cast("int")
    learnt = sample.where(alone | ~back).select("lang", F.when(alone, F.substring("text", F.lit(1), half)).otherwise(F.col("text")).alias("text"))
    kept_back = sample.where(alone | back).select("lang", F.when(alone, F.substring("text", half + 1, F.length("text"))).otherwise(F.col("text")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found: Counter[str] = Counter()
                for text in texts:
                    line = letters.codes(text).astype("<u4").tobytes().decode("utf-32-le", "replace")
                    found.update(line[i : i + ORDER] for i in range(len(line) - ORDER + 1))
                yield pd.DataFrame({"lang": lang, "run": list(found), "n": list(found.values())})

    counted = learnt.mapInPandas(count, "lang string, run string, n long")
    counts = counted.groupBy("run", "lang").agg(F.sum("n").alias("n")).toPandas()
    if not len(counts):
        return LanguageModel([], [], [], 0.0, *np.zeros((3, 0)))
    table = counts.pivot(index="run", columns="lang", values="n").fillna(0.0).sort_index()
    known = list(table.columns)
    ones = np.ones(len(known))
    model = LanguageModel(known, *_smoothed(table), 0 * ones, ones, np.inf * ones)
    _calibrate(model, kept_back)
    return model


def _calibrate(model: LanguageModel, kept_back: DataFrame) -> None:
    """Set what is usual for a language, and reject only what is far odder than nearly all texts kept back.

    Texts that another language fits better may be wrongly labelled and don't
    count.  A language without any others takes what is usual for all languages
    together; without a text for any language, nothing is rejected.
    """
    shared = kept_back.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, letters = shared.value, Letters()
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total, fit, n = model.score(text, letters)
                if n and lang in model.languages:
                    at = model.languages.index(lang)
                    if total[at] == total.max():
                        rows.append((at, fit / n, n))
            yield pd.DataFrame(rows, columns=["lang", "each", "n"])

    measured = kept_back.mapInPandas(measure, "lang int, each double, n long").toPandas()
    if not len(measured):
        return
    usual = {at: _usual(texts) for at, texts in measured.groupby("lang")}
    pooled = _usual(measured)
    for at in range(len(model.languages)):
        model.typical[at], model.spread[at], model.limit[at] = usual.get(at, pooled)


def _usual(texts: pd.DataFrame) -> tuple[float, float, float]:
    """Median and spread of the log-probability per character, and the oddness from which on to reject."""
    typical = float(texts["each"].median())
    spread = max(0.05, float((texts["each"] - typical).abs().median()))
    odd = (typical - texts["each"]) / (spread * np.sqrt(1 + 100 / texts["n"]))
    return typical, spread, 1.5 * max(4.0, float(odd.quantile(CALIBRATION_QUANTILE, interpolation="lower")))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with the struct ``name``: ``lang``, ``score`` (0 to 1) and ``rejected``.

    ``score`` is the share of the best language among all, given the whole text.
    Null texts and texts without a letter are ``und`` with score 0, and
    rejected.  Rejected texts with letters still name the nearest language.  A
    column of that name is replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(FOUND)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, letters = shared.value, Letters()
        for texts in batches:
            yield pd.DataFrame([model.identify(text, letters) for text in texts], columns=["lang", "score", "rejected"])

    return docs.withColumn(name, identify(text_col))
