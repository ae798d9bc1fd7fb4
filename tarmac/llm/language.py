"""Language identification as a mixture of languages.

Each language is a distribution over hashed byte trigrams of lower-cased letters.
A document may mix languages: expectation-maximisation finds the shares that make
its trigrams likeliest, and the set of languages is grown one by one as long as the
likelihood gains more than a penalty for another language.

A null text, or one without a letter, is ``und`` with a score of 0; so is every text
if nothing was learned.  Ties go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.texts import map_texts, with_texts

FEATURES = 1 << 15
WORD_SIGN = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters become spaces.
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Characters taken at once, so that memory stays bounded on very long texts.
BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    """Signs such as ½ or Ⅷ belong in words but are no letters."""
    return any(m[0].isalpha() for m in WORD_SIGN.finditer(text))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in a text."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text or ""), BLOCK):
        data = f" {text[at:at + BLOCK].lower()} ".encode("utf-8", "replace").translate(ONLY_LETTERS)
        b = np.frombuffer(data, np.uint8).astype(np.uint32)
        code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(17), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    log_p: np.ndarray  # a row per trigram, a column per language

    def __post_init__(self):
        self.p = np.exp(self.log_p)

    def mixture(self, text: str | None, rounds: int = 12) -> tuple[str, float, dict[str, float]]:
        """Main language, score and the share of each language of the chosen set."""
        if not self.languages or not text or not has_letter(text):
            return "und", 0.0, {}
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        # a letter is part of three trigrams, so each counts a third
        n, p = counts[seen] / 3, self.p[seen]
        alone = n @ self.log_p[seen]
        penalty = np.log(max(n.sum(), 2.0))
        chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
        while len(chosen) < len(self.languages):
            # a few rounds over all languages show which one would join, and if any can pay
            start = np.full(len(self.languages), 0.2 / len(self.languages))
            start[chosen] += 0.8 * shares
            spread, likelihood = self._fit(p, n, start, 4)
            if likelihood - best <= penalty:
                break
            spread[chosen] = -1
            more = [*chosen, int(spread.argmax())]
            tried, likelihood = self._fit(p[:, more], n, np.full(len(more), 1 / len(more)), rounds)
            if likelihood - best <= penalty:
                break
            chosen, shares, best = more, tried, likelihood
        main = min(range(len(chosen)), key=lambda i: (-shares[i], chosen[i]))
        sure = 1.0
        if len(chosen) == 1:  # how sure the language is against each other one
            sure = 1 / np.exp(np.minimum(alone - alone[chosen[0]], 0)).sum()
        return (self.languages[chosen[main]], float(min(shares[main] * sure, 1.0)),
                {self.languages[c]: float(s) for c, s in zip(chosen, shares)})

    @staticmethod
    def _fit(p: np.ndarray, n: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        total = n.sum()
        for _ in range(rounds):
            shares = shares * ((n / (p @ shares)) @ p) / total
        return shares, float(n @ np.log(p @ shares))


def learn(docs: DataFrame, language: str = "lang", text: str = "text", smoothing: float = 0.5) -> LanguageModel:
    """Trigram distributions of all rows that name their language.

    Each task sums the counts of its own rows; only one number per language and
    trigram reaches the driver.
    """
    def start():
        def count(texts: list) -> tuple:
            # the text follows its language, which has no line break
            sums: dict[str, np.ndarray] = {}
            for value in texts:
                name, _, body = value.partition("\n")
                sums[name] = sums.get(name, 0) + trigram_counts(body)
            rows = [(name, i, int(c[i])) for name, c in sums.items() for i in np.flatnonzero(c).tolist()]
            name, feature, n = map(list, zip(*rows)) if rows else ([], [], [])
            return [0] * len(rows), {"language": pa.array(name, pa.string()), "feature": pa.array(feature, pa.int32()),
                                     "n": pa.array(n, pa.int64())}
        return count

    name = F.regexp_replace(F.col(f"`{language}`"), "\n", " ")
    known = (docs.where(F.col(f"`{language}`").isNotNull() & F.col(f"`{text}`").isNotNull())
             .select(F.lit(0).alias("k"), F.concat(name, F.lit("\n"), F.col(f"`{text}`")).alias("t")))
    rows = (map_texts(known, "language string, feature int, n long", start, "k", "t")
            .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["language"].unique())
    counts = np.full((FEATURES, len(languages)), smoothing)
    counts[rows["feature"], [languages.index(x) for x in rows["language"]]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)) if languages else counts)


def predictor(docs: DataFrame, model: LanguageModel) -> Callable[[], Callable[[list], tuple]]:
    """What tasks run over texts: ``lang_pred``, ``score`` and ``lang_shares`` of each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        mixture = shared.value.mixture

        def predict(texts: list) -> tuple:
            found = [mixture(t) for t in texts]
            return None, {"lang_pred": pa.array([f[0] for f in found], pa.string()),
                          "score": pa.array([f[1] for f in found], pa.float64()),
                          "lang_shares": pa.array([list(f[2].items()) for f in found], pa.map_(pa.string(), pa.float64()))}
        return predict
    return start


COLUMNS = "lang_pred string, score double, lang_shares map<string,double>"


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``lang_pred``, ``score`` (0 to 1) and ``lang_shares`` of every row."""
    return map_texts(docs, COLUMNS, predictor(docs, model), key, text)


def in_known_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of which at least this share is in languages of the model, be it one or several."""
    known = F.aggregate(F.map_values(F.map_filter("lang_shares", lambda name, _: name != "und")), F.lit(0.0), lambda s, x: s + x)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    kept = with_texts(plain, COLUMNS, predictor(docs, model), f"c{docs.columns.index(text)}").where(known >= least)
    return kept.select(*plain.columns).toDF(*docs.columns)
