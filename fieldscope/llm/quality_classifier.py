"""Quality scores of texts by kernel ridge regression over document statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only
sums over documents: every task adds up its part of the normal equations, kept
apart by fold. Leaving one fold's sums out gives the models whose scores choose
the penalty and calibrate the result, without another fit over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.words import SPACES, WordHasher, class_table, mix, split_words, text_blocks
from fieldscope.session import stage_table

# Bytes counted for the statistics: each group's share of all bytes is one.
BYTE_GROUPS = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:?'\"-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", bytes(range(128, 256))]
STATISTICS = len(BYTE_GROUPS) + 7
FEATURES = 256
FOLDS = 4
PENALTIES = (1e-5, 1e-4, 1e-3, 1e-2)
# Raw scores are counted in this many steps from LOWEST to HIGHEST for the calibration.
STEPS, LOWEST, HIGHEST = 2000, -0.5, 1.5


def statistics(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher, in_word: np.ndarray) -> np.ndarray:
    """One row of figures per text: shares of byte groups, and lengths and repetition of its words."""
    sizes, n_texts = np.diff(bounds), len(bounds) - 1
    owner = np.repeat(np.arange(n_texts), sizes)
    group = np.full(256, len(BYTE_GROUPS))
    for k, members in enumerate(BYTE_GROUPS):
        group[list(members)] = k
    counts = np.bincount(owner * (len(BYTE_GROUPS) + 1) + group[data], minlength=n_texts * (len(BYTE_GROUPS) + 1)).reshape(n_texts, -1)

    starts, ends, firsts = split_words(data, bounds, in_word)
    words, n = hasher(data, starts, ends), np.diff(firsts)
    at = np.repeat(np.arange(n_texts), n)
    own = words ^ mix(at.astype(np.uint64))
    distinct = np.bincount(at[np.unique(own, return_index=True)[1]], minlength=n_texts)
    same, near = own[1:] == own[:-1], own[2:] == own[:-2]
    again = np.bincount(at[1:][same], minlength=n_texts)
    alternating = np.bincount(at[2:][near], minlength=n_texts)
    length = np.bincount(at, ends - starts, n_texts)
    spread = np.bincount(at, (ends - starts).astype(float) ** 2, n_texts)
    total, some = np.maximum(sizes, 1), np.maximum(n, 1)
    return np.column_stack([np.sqrt(counts[:, :-1] / total[:, None]), np.log1p(n), length / some, np.sqrt(spread / some), distinct / some,
                            again / some, alternating / some, np.log1p(n / (counts[:, 7] + 1))])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row of ``docs``; null texts count as empty, other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, in_word = WordHasher(), class_table(SPACES)
        for rows, data, bounds in text_blocks(batches):
            stats = statistics(data, bounds, hasher, in_word).astype(np.float32)
            yield pa.RecordBatch.from_arrays([rows.column(0), as_lists(stats)], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, stats array<float>")


def as_lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.reshape(-1)))


def as_table(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)


class KernelFeatures:
    """Random Fourier features of standardised statistics, with a constant in front."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.where(deviation > 0, deviation, 1.0)
        self.directions = draw.normal(0, 1 / np.sqrt(len(mean)), (len(mean), FEATURES))
        self.shifts = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        placed = np.clip((stats - self.mean) / self.scale, -10, 10)
        return np.column_stack([np.ones(len(stats)), np.cos(placed @ self.directions + self.shifts) * np.sqrt(2 / FEATURES)])


def normal_equations(labelled: DataFrame, features: KernelFeatures) -> np.ndarray:
    """Per fold the summed products of all features, the label among them, with each other.

    Tasks send one row of sums per fold and feature, and these are added up in
    tasks again; the driver gets ``FOLDS`` matrices, whatever the number of rows.
    """
    width = FEATURES + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, width, width))
        for batch in batches:
            table = np.column_stack([features(as_table(batch.column(0))), batch.column(1).to_numpy()])
            fold = batch.column(2).to_numpy()
            for k in np.unique(fold):
                own = table[fold == k]
                sums[k] += own.T @ own
        yield packed({i: row for i, row in enumerate(sums.reshape(-1, width))})

    def packed(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], names=["row", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows[i] = rows.get(i, 0) + np.frombuffer(sums.as_buffer())
        yield packed(rows)

    schema = "row int, sums binary"
    found = labelled.select("stats", "label", "fold").mapInArrow(products, schema).repartition("row").mapInArrow(added, schema).collect()
    table = np.zeros((FOLDS * width, width))
    for row, sums in found:
        table[row] = np.frombuffer(sums)
    return table.reshape(FOLDS, width, width)


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights from summed products; the constant is not held back."""
    squares, n = sums[:-1, :-1].copy(), max(sums[0, 0], 1.0)
    squares[np.diag_indices(len(squares))] += np.r_[1e-9, np.full(FEATURES, penalty)] * n
    return np.linalg.solve(squares, sums[:-1, -1])


def squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Summed squared error of the weights on the rows behind the sums."""
    signed = np.r_[weights, -1.0]
    return float(signed @ sums @ signed)


def increasing(positions: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best increasing fit to weighted means by pooling neighbours, as points to interpolate between."""
    blocks: list[list[float]] = []
    for x, y, w in zip(positions, means, weights):
        blocks.append([x * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def learn_quality(stats: DataFrame, labels: DataFrame) -> dict | None:
    """Fit the scores to ``labels`` (``doc_id``, ``label`` from 0 to 1) over the ``stats`` of all their documents.

    Null labels are left out; several labels of one document count as their mean.
    Without any labelled document there is no model.
    """
    each = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    labelled = stage_table(stats.join(each, "doc_id").select("stats", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")), "labelled")
    columns = [F.col("stats")[k].cast("double") for k in range(STATISTICS)]
    moments = labelled.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in columns]).first()
    if moments[0] is None:
        return None
    features = KernelFeatures(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))
    sums = normal_equations(labelled, features)
    rest = sums.sum(axis=0) - sums
    penalty = min(PENALTIES, key=lambda p: sum(squared_error(own, ridge(others, p)) for own, others in zip(sums, rest)))
    models = np.array([ridge(others, penalty) for others in rest])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STEPS))
        for batch in batches:
            raw = (features(as_table(batch.column(0))) * models[batch.column(2).to_numpy()]).sum(axis=1)
            step = np.clip((raw - LOWEST) / (HIGHEST - LOWEST) * STEPS, 0, STEPS - 1).astype(int)
            counts += [np.bincount(step, w, STEPS) for w in (None, batch.column(1).to_numpy())]
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], names=["step", "n", "label"])

    counted = np.array(labelled.select("stats", "label", "fold").mapInArrow(steps, "step long, n double, label double")
                       .groupBy("step").agg(F.sum("n"), F.sum("label")).orderBy("step").collect())
    at = LOWEST + (counted[:, 0] + 0.5) / STEPS * (HIGHEST - LOWEST)
    return {"features": features, "weights": ridge(sums.sum(axis=0), penalty), "curve": increasing(at, counted[:, 2] / counted[:, 1], counted[:, 1])}


def score_quality(stats: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id`` and ``score``, the share of good documents among those like it, of every row; 0.5 without a model."""
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, curve = shared.value["features"], shared.value["weights"], shared.value["curve"]
        for batch in batches:
            if len(batch):
                score = np.clip(np.interp(features(as_table(batch.column(1))) @ weights, *curve), 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")
