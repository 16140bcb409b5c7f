"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is
bound into one vector: the first letter's vector is permuted twice, the
second's once, and the three are multiplied.  A text is the sum of its
sequences' vectors and a language the sum over its texts; a text speaks the
language whose sum is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.tables import read_corpus

DIMENSIONS = 512
UNKNOWN = "und"
#: Characters and texts that are worked on at a time.
BLOCK_CHARS, BLOCK_TEXTS = 1 << 19, 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.int32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            table[ord(c)] = ord(c.lower()[0])
    return table


@lru_cache(maxsize=8192)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.float32), DIMENSIONS)


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of bounded size, with the number of texts before them."""
    first, held, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text or "")
        held += len(part[-1])
        if held > BLOCK_CHARS or len(part) == BLOCK_TEXTS:
            yield first, part
            first, held, part = i + 1, 0, []
    if part:
        yield first, part


def _sequences(texts: list[str], owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of three-letter sequences per owner, and the sequences' vectors.

    A run of other characters counts as one word boundary; ``owner`` gives the
    row that each text counts for.
    """
    codes = _letters()[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    row = np.repeat(owner, [len(t) + 2 for t in texts])
    kept = np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))
    kept[np.flatnonzero(row[1:] != row[:-1]) + 1] = True
    codes, row = codes[kept], row[kept]
    alphabet = np.flatnonzero(np.bincount(codes))
    place = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    place[alphabet] = np.arange(len(alphabet))
    n, at = len(alphabet), place[codes]
    triple = (at[:-2] * n + at[1:-1]) * n + at[2:]
    whole = (codes[1:-1] != 0) & (row[:-2] == row[2:])
    triple, row = triple[whole], row[:-2][whole]
    if n ** 3 <= 1 << 20:
        seen = np.flatnonzero(np.bincount(triple, minlength=1))
        index = np.zeros(n ** 3, dtype=np.int64)
        index[seen] = np.arange(len(seen))
        index = index[triple]
    else:
        seen, index = np.unique(triple, return_inverse=True)
    counts = np.bincount(row * len(seen) + index, minlength=owners * len(seen)).reshape(owners, len(seen))
    vectors = np.array([_letter_vector(int(c)) for c in alphabet], dtype=np.float32)
    bound = np.roll(vectors, 2, axis=1)[seen // (n * n)] * np.roll(vectors, 1, axis=1)[seen // n % n] * vectors[seen % n]
    return counts.astype(np.float32), bound


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) -> each language's sum of vectors in this task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, part in _blocks(texts):
            names, owner = np.unique(langs[first:first + len(part)], return_inverse=True)
            counts, bound = _sequences(part, owner, len(names))
            for name, vector in zip(names.tolist(), counts.astype(np.float64) @ bound):
                total[name] = total.get(name, 0) + np.rint(vector).astype(np.int64)
    for name, vector in total.items():
        yield pa.record_batch({"lang": pa.array([name] * DIMENSIONS), "dimension": pa.array(range(DIMENSIONS), pa.int32()),
                               "value": pa.array(vector, pa.int64())})


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per language, learned from every row of (text, lang) with a language.

    Sums run in Spark and are whole numbers, so their order doesn't matter;
    the driver gets one vector per language.
    """
    sums = (labelled.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(_sums, "lang string, dimension int, value long")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")))
    profiles: dict[str, np.ndarray] = {}
    for r in sums.collect():
        profiles.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["dimension"]] = r["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def language_of(profiles: dict[str, np.ndarray]):
    """A column function: text -> struct(lang_pred, score), for any number of rows."""
    names = [*profiles, UNKNOWN]
    prototypes = np.array(list(profiles.values()), dtype=np.float32).reshape(len(profiles), DIMENSIONS)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, scores = np.full(len(texts), len(profiles)), np.zeros(len(texts))
            for first, part in _blocks(texts.to_pylist()):
                counts, bound = _sequences(part, np.arange(len(part)), len(part))
                vectors = counts @ bound
                length = np.linalg.norm(vectors, axis=1)
                spoken = np.flatnonzero(length * (counts.sum(axis=1) > 0))
                if len(spoken) and len(profiles):
                    cosines = vectors[spoken] @ prototypes.T / length[spoken, None]
                    best[first + spoken] = cosines.argmax(axis=1)
                    scores[first + spoken] = np.clip(cosines.max(axis=1), 0, 1)
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, held_out, lang_pred, score).

    Profiles are learned from the documents that have a language and aren't
    held out.  A text without letters (or null) is ``und`` with score 0, as is
    every text when nothing could be learned.  ``score`` is the cosine with the
    predicted language, at least 0.
    """
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    predicted = docs.select("doc_id", language_of(profiles)("text").alias("p"))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "p.lang_pred", "p.score")


def with_known_language(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """The documents that resemble a known language; columns as given.

    Texts without letters and texts whose letter sequences are like those of no
    language are left out.
    """
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    spoken = language_of(profiles)("text")
    return docs.where((spoken["lang_pred"] != UNKNOWN) & (spoken["score"] > min_score))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the corpus."""
    return identify_languages(read_corpus(spark, folder, "documents"))
