"""Language identification by rank-order n-gram profiles.

A profile is a list of the most frequent letter n-grams, best first.  A
document gets the language whose profile differs least from its own by
out-of-place distance: the sum over the document's n-grams of how far each
stands from its place in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"


# Filled once per process.
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters of the words of ``text``, as numbers.

    Lower case; everything but letters is one space.  Three code points of 21
    bits fit a 64-bit number, so different n-grams never share one.  Empty if
    the text has no letter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters()[points]
    if not is_letter.any():
        return np.empty(0, np.int64)
    padded = np.zeros(len(points) + 2, np.int64)
    padded[1:-1] = np.where(is_letter, points, 0)
    stays = np.ones(len(padded), bool)
    stays[1:] = (padded[1:] != 0) | (padded[:-1] != 0)
    padded = padded[stays]
    pairs = (padded[:-1] << 21) | padded[1:]
    triples = (pairs[:-1] << 21) | padded[2:]
    # A triple across a gap would join two words.
    triples = triples[padded[1:-1] != 0]
    return np.concatenate([padded[padded != 0], pairs, triples])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by number."""
    found, n = np.unique(grams, return_counts=True)
    return found[np.argsort(-n, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every language in ``labelled`` (``text``, ``lang``).

    N-grams are counted over all rows; rows with a null in either column teach
    nothing.  The result has ``size`` numbers per language.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                # A counted piece at a time, so that memory stays bounded.
                held: list[np.ndarray] = []
                total = 0
                for i, text in enumerate(texts, 1):
                    held.append(ngrams(text))
                    total += len(held[-1])
                    if total > 1 << 22 or i == len(texts):
                        grams, n = np.unique(np.concatenate(held), return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})
                        held, total = [], 0

    counted = (labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is 1 less the distance as a share of the greatest possible one.
    Texts that are null or have no letter, and all texts if there is no
    profile, are ``und`` with score 0.  Equal distances go to the first
    language in code-point order.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], dtype=np.int64))
    places = np.full((len(names), len(known) + 1), size, np.int32)
    for i, name in enumerate(names):
        places[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            mine = ranked(ngrams(text), size) if text and names else ()
            if not len(mine):
                out.append((UNKNOWN, 0.0))
                continue
            at = np.searchsorted(known, mine)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != mine)] = len(known)
            theirs = places[:, at]
            # An n-gram that a profile lacks is as far off as can be.
            away = np.where(theirs == size, size, np.abs(theirs - np.arange(len(mine)))).sum(axis=1)
            best = int(away.argmin())
            out.append((names[best], 1.0 - float(away[best]) / (size * len(mine))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predict("text").alias("_found")).select(*others, "_found.lang_pred", "_found.score")


def held_out(doc_id: Column) -> Column:
    """The third of the documents that never teaches a profile, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language that any document is labelled with.

    These are texts without a letter, and texts that share no n-gram with any
    profile, such as those in another script.
    """
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("*", F.struct(*docs.columns).alias("_row")).select("_row", "text"), profiles)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select("_row.*")
