"""Toxic documents, with disguised words restored first.

A disguised word passed through a noisy channel: letters became look-alike digits and
signs, were repeated or set apart. Its possible readings form a lattice, and the Viterbi
algorithm finds the likeliest one under a language model of letters, whose counts come
from all documents. The restored words and their beginnings are then scored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.sampling import held_out, labelled_sample

#: Documents of each label that the scores of words are learned from, at most.
SAMPLE = 4000
#: Letters that digits and signs stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c", "€": "e"}
#: Natural logarithms of the channel's chances to replace a letter, and to add a sign or a repeated letter.
REPLACED, ADDED = -1.5, -2.5
#: Symbols of the language model: 0 for what is no letter, a to z, and five for all other letters.
SYMBOLS = 32
#: A word's beginnings of these lengths are scored like words.
BEGINNINGS = (4, 5, 6)
#: Toxic documents that a word must occur in before it counts.
LEAST = 8
#: Words that a Python worker keeps with their scores; when there are more, it starts anew.
KEPT_WORDS = 1_000_000
SPACED = re.compile(r"""(?<![^\s"'(\[{<])(?:[^\s,;:][ ._*-]){2,}[^\s,;:](?![^\s.,;:?!"')\]}>])""")
DISGUISED = re.compile(r"([^\W\d_])\1|[\d@$!+|(€]|[^\W\d_][._*-]+[^\W\d_]")
DECORATION = re.compile(r"([^\w\s])\1\1+")
EDGES = "\"'.,;:?!()[]{}<>*_~-"


def symbol(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + ord(letter) % 5 if letter.isalpha() else 0


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts."""
    table = np.array([symbol(chr(c).lower()[0]) for c in range(0x250)], "i4")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS**3, "i8")
        for batch in batches:
            for text in batch.text.dropna():
                data = np.frombuffer(text.encode("utf-32-le", "replace"), "u4")
                s = np.concatenate(([0, 0], table[np.minimum(data, 0x24F)], [0]))
                counts += np.bincount(s[:-2] * SYMBOLS**2 + s[1:-1] * SYMBOLS + s[2:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"code": found, "n": counts[found]})

    counts = np.zeros(SYMBOLS**3)
    for row in docs.select("text").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row.code] = row.n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """The likeliest reading of disguised words."""

    def __init__(self, counts: np.ndarray):
        pairs = (counts.sum(0) + 0.5) / (counts.sum((0, 1)) * 0 + counts.sum((0, 2))[:, None] + 0.5 * SYMBOLS)
        self.chance = np.log((counts + 20 * pairs[None]) / (counts.sum(2)[:, :, None] + 20))

    def read(self, word: str, whole: bool = False) -> str:
        """The best path through the word's lattice; its states are the last two symbols.

        With `whole`, no sign that can stand for a letter is taken for an added one.
        """
        paths = {(0, 0): (0.0, "")}
        for i, c in enumerate(word):
            if c.isalpha():
                arcs = [(c, 0.0)] + [("", ADDED)] * (i > 0 and word[i - 1] == c)
            else:
                arcs = [("", ADDED)] * (not whole or c not in LOOK_ALIKES) + [(x, REPLACED) for x in LOOK_ALIKES.get(c, "")]
            best: dict = {}
            for (a, b), (score, read) in paths.items():
                for letter, cost in arcs:
                    s = symbol(letter) if letter else b
                    now = (score + cost + (self.chance[a, b, s] if letter else 0), read + letter)
                    key = (b, s) if letter else (a, b)
                    if key not in best or now > best[key]:
                        best[key] = now
            paths = best
        return max((score + self.chance[a, b, 0], read) for (a, b), (score, read) in paths.items())[1]

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, and those read from letters that are set apart.

        The first or last letter set apart may be a word of its own, such as "a".
        """
        text = text.lower()
        return {*text.split(), *(self.read(part) for spaced in SPACED.findall(text) for part in (spaced, spaced[2:], spaced[:-2]))}

    def readings(self, word: str) -> set[str]:
        """The word as it stands and, if it may be disguised, what it may stand for.

        Short words such as "a" are likelier than longer ones whatever signs follow, so
        the reading that keeps all signs counts too, except for numbers.
        """
        bare = DECORATION.sub("", word)
        plain = bare.strip(EDGES)
        found = {plain}
        if DISGUISED.search(bare):
            found.add(self.read(bare))
            if not plain.isdecimal() and any(c in LOOK_ALIKES for c in plain):
                found.add(self.read(plain, whole=True))
        return found


class WordChances(dict):
    """The chance of toxicity that each word gives, worked out when first asked for."""

    def __init__(self, restorer: Restorer, chances: dict[str, float]):
        self.restorer, self.chances = restorer, chances

    def __missing__(self, word: str) -> float:
        found = self[word] = max((self.chances.get(x, 0.0) for w in self.restorer.readings(word) for x in features(w)), default=0.0)
        return found


class Toxicity:
    """Scores of texts from the chances of toxicity that their words give."""

    def __init__(self, restorer: Restorer, sample: pd.DataFrame):
        """`sample` has text and toxic. Near copies of one text count once, so its other words do not look toxic."""
        self.restorer = restorer
        seen: set = set()
        readings = cache(restorer.readings)
        toxic, clean = Counter(), Counter()
        for text, label in zip(sample.text, sample.toxic):
            words = set().union(*map(readings, restorer.words(text)))
            marks = phrase_marks(text)
            copy = bool(marks & seen)
            seen |= marks
            if not copy or not label:
                (toxic if label else clean).update({x for w in words for x in features(w)})
        self.known = WordChances(restorer, {x: n / (n + 1) for x, n in toxic.items() if n >= LEAST and not clean[x] * 20 > n})

    def score(self, text: str | None) -> float:
        """0 to 1: the chance that any of the text's distinct words marks it as toxic."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        found = [c for c in map(self.known.__getitem__, self.restorer.words(text or "")) if c]
        return float(1 - np.prod(1 - np.array(found)))


def phrase_marks(text: str, seeds: int = 4) -> set[tuple[int, int]]:
    """The smallest hash of a text's runs of five words for each seed; near copies share some."""
    words = text.split()
    hashes = np.array([zlib.crc32(" ".join(words[i : i + 5]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 4))], "u4")
    return {(k, int((hashes * np.uint32(2 * k + 0x9E3779B1)).min())) for k in range(seeds)}


def features(word: str) -> list[str]:
    return [word] * (len(word) > 2) + [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score and predicted for each row of `docs`. A null or blank text scores 0."""
    model = Toxicity(Restorer(letter_counts(docs)), labelled_sample(docs, labels, "toxic", SAMPLE))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.score(t) for t in batch.text])
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": scores, "predicted": (scores >= 0.5).astype("i4")})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
