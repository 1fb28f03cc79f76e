"""Languages of documents as mixtures.

A text's letter triples are seen as drawn from several languages at once.
Expectation-maximisation finds the proportions that explain them best, and a language
is only added to the set if the likelihood gains more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.sampling import held_out, labelled_sample

#: Documents of each language that the triples' likelihoods are learned from, at most.
SAMPLE = 600
#: Values that a hashed triple takes.
TRIPLES = 1 << 13
ROUNDS = 6
#: Log-likelihood that a further language must gain, times the logarithm of the number of triples.
PENALTY = 4.0
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed byte triples of a text, in lower case, and how often each occurs."""
    data = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), "u1").astype("u4")
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(19)
    counts = np.bincount(codes, minlength=TRIPLES)
    found = np.flatnonzero(counts)
    return found, counts[found]


class Languages:
    """Likelihoods of triples for each language."""

    def __init__(self, sample: pd.DataFrame):
        """`sample` has text and lang."""
        self.names = sorted(sample.lang.unique())
        counts = np.full((TRIPLES, len(self.names)), 0.5)
        for text, lang in zip(sample.text, sample.lang):
            found, n = triples(text)
            counts[found, self.names.index(lang)] += n
        self.likelihood = counts / counts.sum(0)

    def proportions(self, text: str) -> np.ndarray:
        """The share of each language in a text; the set of languages is chosen by penalised likelihood."""
        found, counts = triples(text)
        given = self.likelihood[found]
        total = counts.sum()
        best, shares = -np.inf, np.zeros(len(self.names))
        order = np.argsort(-self.expect(given, counts)[0], kind="stable")
        for n in range(1, len(order) + 1):
            chosen = order[:n]
            found_shares, likelihood = self.expect(given[:, chosen], counts)
            likelihood -= PENALTY * n * np.log(total)
            if likelihood <= best:
                break
            best, shares = likelihood, np.zeros(len(self.names))
            shares[chosen] = found_shares
        return shares

    @staticmethod
    def expect(given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions after ROUNDS rounds of expectation-maximisation, and their log-likelihood."""
        shares = np.full(given.shape[1], 1 / given.shape[1])
        for _ in range(ROUNDS if len(shares) > 1 else 0):
            shares = shares * (counts / (given @ shares) @ given) / counts.sum()
        return shares, float(counts @ np.log(given @ shares))


def identify(docs: DataFrame, sample: pd.DataFrame) -> DataFrame:
    """doc_id, lang_pred, score and shares for each row.

    lang_pred has the largest share, which is the score. A text that is null or has no
    letter is `und` with score 0, and so is every text if the sample is empty.
    """
    model = Languages(sample) if len(sample) else None

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                if model is None or not text or not LETTER.search(text):
                    rows.append((doc_id, UNKNOWN, 0.0, {}))
                    continue
                shares = model.proportions(text)
                top = int(shares.argmax())
                rows.append((doc_id, model.names[top], min(1.0, float(shares[top])), {model.names[i]: float(shares[i]) for i in np.flatnonzero(shares)}))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "shares"])

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double, shares map<string,double>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, labelled_sample(docs, docs, "lang", SAMPLE))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
