"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.words import text_blocks

BUCKETS = 1 << 16
# Single characters and runs of three.
ORDERS = (1, 3)
UNKNOWN = "und"


def fold_table() -> np.ndarray:
    """Lower case of the characters below U+0250; what is no letter there becomes a space."""
    lower = [chr(c).lower() for c in range(0x250)]
    return np.array([ord(x[0]) if x[0].isalpha() else 32 for x in lower], np.uint32)


def ngram_buckets(data: np.ndarray, bounds: np.ndarray, fold: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order the bucket at every character, and the texts' bounds in characters.

    N-grams that would run over a text's end are counted in the last bucket,
    which carries no weight, as are those of spaces alone.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    cuts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    low = codes < len(fold)
    codes = np.where(low, fold[np.where(low, codes, 0)], codes)
    ends = np.unique(cuts[1:])
    for order in ORDERS:
        mixed = np.full(len(codes), order, np.uint32)
        blank = np.ones(len(codes), bool)
        for k in range(order):
            mixed[:len(codes) - k] = (mixed[:len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            blank[:len(codes) - k] &= codes[k:] == 32
        bucket = (mixed % np.uint32(BUCKETS - 1)).astype(np.int64)
        bucket[blank] = BUCKETS - 1
        for k in range(1, order):
            bucket[np.maximum(ends - k, 0)[ends >= k]] = BUCKETS - 1
        yield bucket, cuts


def learn_languages(labelled: DataFrame, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities per bucket, from all rows with ``text`` and a non-null ``lang``.

    Buckets are counted in Spark. The table that comes to the driver has one
    row of ``BUCKETS`` numbers a language, whatever the corpus size.
    """
    def count(batches):
        fold, totals = fold_table(), {}
        for rows, data, bounds in text_blocks(batches):
            langs, owner = np.unique(np.array(rows.column(1).to_pylist(), dtype=str), return_inverse=True)
            for bucket, cuts in ngram_buckets(data, bounds, fold):
                at = np.repeat(owner * BUCKETS, np.diff(cuts)) + bucket
                counts = np.bincount(at, minlength=len(langs) * BUCKETS).reshape(-1, BUCKETS)
                for lang, own in zip(langs.tolist(), counts):
                    totals[lang] = totals.get(lang, 0) + own
        for lang, own in totals.items():
            at = np.flatnonzero(own[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()),
                                              pa.array(own[at], pa.int64())], names=["lang", "bucket", "n"])

    counts = (labelled.where("text is not null and lang is not null")
              .select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), smoothing)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    logs = np.log(table[:, :-1] / table[:, :-1].sum(axis=1, keepdims=True))
    return languages, np.pad(logs, ((0, 0), (0, 1))).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability among the learned languages, of every row.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text where no language was learned. Equal texts get equal results, and ties
    go to the first language by name. Only ``text`` is looked at.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, logs))

    def run(batches):
        names, weights = model.value
        fold = fold_table()
        for rows, data, bounds in text_blocks(batches):
            sums = np.zeros((len(names), rows.num_rows))
            for bucket, cuts in ngram_buckets(data, bounds, fold):
                full = np.flatnonzero(np.diff(cuts))
                for i, own in enumerate(weights):
                    if len(full):
                        sums[i, full] += np.add.reduceat(own[bucket], cuts[full], dtype=np.float64)
            has_letter = np.array(rows.column(2).to_pylist(), bool) & bool(names)
            if names:
                best = sums.argmax(axis=0)
                score = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
            else:
                best = score = np.zeros(rows.num_rows, np.int64)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "doc_id": rows.column(0).to_pandas(types_mapper=pd.ArrowDtype),
                "lang_pred": [names[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)],
                "score": np.where(has_letter, score, 0.0)}), preserve_index=False)

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
