"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds
(multiplies) the vectors of its letters, each permuted by its position, and a
text's vector bundles (adds) those of its n-grams.  A language's prototype
bundles all its training texts, and a text takes the language whose prototype
is nearest by cosine.

Since bundling is a sum, the dot product of a text with a prototype is the sum
of its n-grams' dot products.  Those are worked out once per n-gram, so a text
costs one table lookup per letter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import map_texts, prepare, read_documents, slices

DIMENSIONS = 4096
SYMBOLS = 64               # 0: a gap between words; 1-26: a-z; the rest: other letters, hashed
GRAMS = SYMBOLS ** 3
UNKNOWN = "und"
# A text is in no known language if its n-grams are, on average, less than this
# share as close to the prototype as those of the training texts, by more than
# this many standard errors.
LEAST_SHARE = 0.6
ERRORS = 4.0
HELD_OUT = 2               # this remainder of crc32(doc_id) by 4 is kept for testing
_TOP = 0x32400             # no letters lie above


def symbol_table() -> np.ndarray:
    """The symbol of every code point below ``_TOP``."""
    table = np.zeros(_TOP + 1, dtype=np.int32)
    for code in range(_TOP):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 7 % (SYMBOLS - 27)
    return table


def letter_grams(text: str, table: np.ndarray) -> np.ndarray:
    """Numbers of the three-symbol n-grams of a text; runs of non-letters count once."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")
    symbols = table[np.minimum(codes, _TOP)]
    letters = symbols > 0
    symbols = symbols[np.concatenate(([True], letters[1:] | letters[:-1]))]
    if len(symbols) < 3:
        return symbols[:0]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def gram_vectors(grams: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 11) -> np.ndarray:
    """The bound vectors of n-grams: letter vectors permuted by position and multiplied."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.float32),
                                                 (SYMBOLS, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[grams // SYMBOLS ** 2] * second[grams // SYMBOLS % SYMBOLS]
            * letters[grams % SYMBOLS])


@dataclass
class LanguageModel:
    """Languages and, per n-gram, the dot product with each normed prototype.

    ``usual`` and ``spread`` are the mean and the deviation of these products
    over the n-grams of each language's training texts.
    """
    languages: list[str]
    dots: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """n-gram counts per language over ``labelled`` (text, lang): at most ``GRAMS`` rows each."""
    def make():
        table = symbol_table()

        def work(rows):
            found: dict[str, np.ndarray] = {}
            for text, lang in zip(rows["text"], rows["lang"]):
                grams = letter_grams(text, table)
                if lang not in found:
                    found[lang] = np.zeros(GRAMS, dtype=np.int64)
                np.add.at(found[lang], grams, 1)
            seen = {lang: np.flatnonzero(counts) for lang, counts in found.items()}
            return {"lang": [lang for lang, grams in seen.items() for _ in grams],
                    "gram": np.concatenate([np.array([], dtype=np.int64), *seen.values()]),
                    "n": np.concatenate([np.array([], dtype=np.int64),
                                         *(found[lang][grams] for lang, grams in seen.items())])}
        return work

    counts = map_texts(labelled, ["text", "lang"], make, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Prototypes from rows with text and lang; rows with a null in either are left out.

    The driver holds the counts of at most ``GRAMS`` n-grams per language.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = gram_counts(usable).toPandas()
    languages = sorted(counts["lang"].unique())
    by_language = np.zeros((len(languages), GRAMS), dtype=np.float32)
    by_language[np.searchsorted(languages, counts["lang"]), counts["gram"]] = counts["n"]
    seen = np.flatnonzero(by_language.any(axis=0))
    blocks = np.array_split(seen, max(1, len(seen) // 4096))
    prototypes = np.zeros((len(languages), DIMENSIONS), dtype=np.float32)
    for grams in blocks:
        prototypes += by_language[:, grams] @ gram_vectors(grams)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    dots = np.zeros((GRAMS, len(languages)), dtype=np.float32)
    for grams in blocks:
        dots[grams] = gram_vectors(grams) @ prototypes.T
    weights = by_language.T / np.maximum(by_language.sum(axis=1), 1)
    usual = (weights * dots).sum(axis=0)
    spread = np.sqrt((weights * np.square(dots - usual)).sum(axis=0))
    return LanguageModel(languages, dots, usual, spread)


def nearest(text: str | None, model: LanguageModel, table: np.ndarray) -> tuple[int, float, float, int] | None:
    """Number of the nearest language, dot product, root of the summed squared n-gram counts, and n-grams.

    An n-gram that no training text has adds nothing to the dot products.  None
    for a text without letters.
    """
    grams = letter_grams(text or "", table)
    if not len(grams) or not model.languages:
        return None
    dots = model.dots[grams].sum(axis=0)
    best = int(np.argmax(dots))
    grams = np.sort(grams)
    runs = np.diff(np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1], [True]))))
    return best, float(dots[best]), math.sqrt(float(np.square(runs, dtype=np.float64).sum())), len(grams)


def identify(text: str | None, model: LanguageModel, table: np.ndarray) -> tuple[str, float]:
    """The nearest language and its cosine, from 0 to 1.

    The vectors of different n-grams are nearly orthogonal, so a text's norm
    follows from its n-gram counts.
    """
    found = nearest(text, model, table)
    if found is None:
        return UNKNOWN, 0.0
    best, dot, root, _ = found
    return model.languages[best], min(1.0, max(0.0, dot / (math.sqrt(DIMENSIONS) * root)))


def in_known_language(text: str | None, model: LanguageModel, table: np.ndarray,
                      least: float = LEAST_SHARE) -> bool:
    """Whether a text is like the training texts of its nearest language.

    The fewer different n-grams a text has, the more its mean may stray from
    theirs, so short texts are judged mildly.
    """
    found = nearest(text, model, table)
    if found is None:
        return False
    best, dot, root, n = found
    return dot + ERRORS * float(model.spread[best]) * root >= least * float(model.usual[best]) * n


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone.

    A null text, or one without letters, is ``und`` with score 0.  Repeated
    rows are predicted each; ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        table, fitted = symbol_table(), shared.value

        def work(rows):
            found = [identify(t, fitted, table) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found],
                    "score": [f[1] for f in found]}
        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), "text"], make,
                     "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """The documents in a language of the corpus, with all their columns.

    Texts without letters go, and so do random letters and most texts in other
    languages from about a hundred letters on.  Shorter ones stay.
    """
    labelled = docs.where(~held_out(F.col("doc_id"))).select("text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled))
    prepare(docs.sparkSession)

    def run(batches):
        table, model = symbol_table(), shared.value
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array([in_known_language(t, model, table, least)
                                            for t in part["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of the whole documents table, trained outside the held-out part."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return predict_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
