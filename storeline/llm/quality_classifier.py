"""Score how good a text is by a kernel ridge classifier over counts of its characters and words.

Random Fourier features turn a Gaussian kernel over a dozen text statistics
into a linear model: each partition of the training rows sums its own part of
the normal equations, Spark adds the parts, and the driver solves one system of
fixed size. Isotonic regression on rows kept apart then turns raw scores into
probabilities of label 1.

Labels are learnt only from rows whose crc32 of the id leaves a remainder of
1 to 4 by 5: 1 to 3 fit the ridge, 4 calibrates it, and 0 stays unseen, to measure.
At most about ``TRAINING_ROWS`` labelled rows are used, drawn by a hash of the id.
Neither ids nor languages nor sources enter a score.

Defined cases: a null text is scored as an empty one; labels that are null, or
that contradict one another for an id, teach nothing; without two kinds of
labels every score is the share of label 1, or 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import free_name, table
from storeline.llm.text_statistics import counts
from storeline.session import saved

TRAINING_ROWS = 40_000
FEATURES = 128
RIDGE = 1e-3
ACCEPT = 0.3
BINS = 400

_BYTE_KINDS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), (33, 63), (44, 46)]
NAMES = ["length", "distinct", "word_length", "symbols", "repeated_lines", "repeated_words",
         "upper_case", "lower_case", "digits", "non_ascii", "exclamations", "stops"]


def statistics(text: str | None) -> list[float]:
    """The model's inputs, in the order of ``NAMES``; shares of words or bytes but for the first."""
    text = text or ""
    words, chars, symbols, lines, again, repeated = counts(text)
    raw = text.encode("utf-8", "surrogatepass")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(words, 1)
    return [np.log1p(words), len(set(raw.split())) / n, chars / n, np.log1p(symbols / n), again / max(lines, 1),
            repeated / n, *(float(seen[list(kind)].sum()) / max(len(raw), 1) for kind in _BYTE_KINDS)]


def statistics_of(text: Column) -> Column:
    """Column with the array of ``statistics``."""
    @F.pandas_udf("array<double>")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([statistics(t) for t in batch], dtype=object)
    return run(text)


@dataclass
class Model:
    """Scales, random projection and ridge weights, with the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of the rows and a constant."""
        z = np.clip((rows - self.centre) / self.scale, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; a hundredth is the raw score, which orders equal steps."""
        raw = self.raw_scores(rows)
        return 0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 * np.clip(raw, 0, 1)


def _matrix(batch: pd.Series) -> np.ndarray:
    return np.stack(batch.to_numpy()) if len(batch) else np.empty((0, len(NAMES)))


def normal_equations(train: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y, summed in every partition and then over partitions."""
    size = len(model.phases) + 1

    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for frame in frames:
            z = model.features(_matrix(frame["x"]))
            total += z.T @ np.column_stack([z, frame["quality"].to_numpy(float)])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = train.select("x", "quality").mapInPandas(part, "cell int, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * (size + 1))
    total[found["cell"]] = found["value"]
    total = total.reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def isotonic(position: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of ``good`` by ``position``: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for x, n, g in zip(position, rows, good, strict=True):
        blocks.append([x * n, n, g])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 1], pooled[:, 2] / pooled[:, 1]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, seed: int = 7) -> Model:
    """Train on the labelled rows of ``docs``, about ``max_rows`` at most."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    usable = (labels.filter((fold > 0) & F.col("quality").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("_high"))
              .filter("quality = _high").drop("_high"))
    usable = saved(usable, "labels")
    share = min(1.0, max_rows / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    train = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(statistics_of(F.col("text")).alias("x"), "quality", (fold == 4).alias("apart")), "training")
    moments = train.agg(F.avg("quality"), F.min("quality") != F.max("quality"),
                        *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(NAMES)))).first()
    rng = np.random.default_rng(seed)
    k = len(NAMES)
    model = Model(np.zeros(k), np.ones(k), rng.normal(size=(k, FEATURES)) / np.sqrt(k),
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.array([0.5]))
    if not moments[1]:
        model.calibrated = np.array([0.5 if moments[0] is None else float(moments[0])])
        return model
    model.centre, spread = np.array(moments[2:2 + k]), np.array(moments[2 + k:])
    model.scale = np.where(spread > 1e-9, spread, 1.0)
    gram, target = normal_equations(train.filter("not apart"), model)
    model.weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1.0) * np.eye(len(gram)) / FEATURES, target)
    model.raw, model.calibrated = calibration(train, model)
    return model


def calibration(train: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic curve through the rows kept apart, counted in ``BINS`` steps of the raw score."""
    raw = F.pandas_udf(lambda x: pd.Series(model.raw_scores(_matrix(x))), "double")
    bins = (train.filter("apart").select(F.round(raw("x") * BINS).cast("int").alias("bin"), "quality")
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("good")).toPandas().sort_values("bin"))
    if not len(bins):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return isotonic(bins["bin"].to_numpy() / BINS, bins["n"].to_numpy(float), bins["good"].to_numpy(float))


def scorer(model: Model) -> Callable[[str], Column]:
    """A function from a text column to its scores."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([statistics(t) for t in batch]).reshape(-1, len(NAMES))
            yield pd.Series(model.scores(rows))
    return score


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score, and whether it is accepted; ``held_out`` rows taught nothing."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                        scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_accepted(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``ACCEPT``, with their columns."""
    score = free_name(docs, "_score")
    return docs.withColumn(score, scorer(model)("text")).filter(F.col(score) >= ACCEPT).drop(score)
