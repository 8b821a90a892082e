"""Toxicity by cumulative-link ordinal regression over sparse text features.

Severity has ordered grades: 0 clean, 1 mild, 2 severe.  One set of feature weights moves a text
along a single scale, and ordered thresholds on it separate the grades:
P(grade > k) = logistic(score - threshold_k).  The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import Hasher, owner, plain_text, text_chunks, word_bounds
from ridgeline.session import Workspace

MAX_LABELLED = 6_000
"""Labelled documents of each class that the model is fitted on, chosen by a seeded hash."""
LEAST_TOXIC = 2
"""Toxic texts of the sample that a feature must occur in, whatever the sample's size."""
PREFIXES = (4, 5)
SEVERE = 4
"""Distinct telling words from which a toxic document counts as severe."""

TOXIC = 0.2
"""Chance from which a document counts as toxic; a text without telling words stays far below."""


def features(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature hash) of every word and of its first four and five bytes, repeats included."""
    data, off = plain_text(data, off)
    starts, ends, first = word_bounds(data, off)
    hashes, doc = Hasher(data), owner(first)
    found = [(doc, hashes.slices(starts, ends))]
    for n in PREFIXES:
        long = ends - starts > n
        found.append((doc[long], hashes.slices(starts[long], starts[long] + n) + np.uint64(n)))
    return np.concatenate([d for d, _ in found]), np.concatenate([h for _, h in found])


@dataclass
class OrdinalModel:
    keys: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def present(self, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature number) pairs of the model's features."""
        doc, found = features(data, off)
        if not len(self.keys):
            return doc[:0], doc[:0]
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        hit = self.keys[at] == found
        pairs = np.unique(doc[hit] * len(self.keys) + at[hit])
        return pairs // len(self.keys), pairs % len(self.keys)

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray, keys: np.ndarray,
                grades: int = 3, penalty: float = 0.02, steps: int = 400) -> OrdinalModel:
    """Maximise the penalised likelihood of the grades by Adam; thresholds stay ordered by their gaps."""
    n = max(len(grade), 1)
    weights = np.zeros(len(keys))
    raw = np.array([1.0, *[0.5] * (grades - 2)])
    params = np.concatenate([weights, raw])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        weights, raw = params[:len(keys)], params[len(keys):]
        thresholds = np.cumsum(np.append(raw[0], np.exp(raw[1:])))
        score = np.bincount(doc, weights[feature], minlength=len(grade)) if len(doc) else np.zeros(len(grade))
        above = OrdinalModel(keys, weights, thresholds).above(score)
        edge = np.hstack([np.ones((len(grade), 1)), above, np.zeros((len(grade), 1))])
        slope = edge * (1 - edge)
        rows = np.arange(len(grade))
        chance = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-12)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_edge = np.zeros_like(edge)
        by_edge[rows, grade] -= slope[rows, grade] / chance
        by_edge[rows, grade + 1] += slope[rows, grade + 1] / chance
        down = by_edge[:, 1:-1].sum(axis=0)
        from_gap = np.cumsum(down[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature, by_score[doc], minlength=len(keys)) - penalty * weights,
            [from_gap[0]], from_gap[1:] * np.exp(raw[1:])]) / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params = params + 0.05 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-9)
    raw = params[len(keys):]
    return OrdinalModel(keys, params[:len(keys)], np.cumsum(np.append(raw[0], np.exp(raw[1:]))))


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in text_chunks(batches):
        doc, found = features(data, off)
        toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.lexsort((found, doc))
        doc, found = doc[order], found[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])) if len(doc) else np.zeros(0, bool)
        keys, group = np.unique(found[new], return_inverse=True)
        bad = np.bincount(group, toxic[doc[new]], minlength=len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(group, minlength=len(keys)) - bad)],
                                         ["feature", "n_toxic", "n_clean"])


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on at most MAX_LABELLED toxic and as many clean labelled documents.

    Features are all words and word beginnings at least eight times as common in toxic documents; the size of the
    sample bounds their number, and the penalty keeps the weights of rare ones low.  Labels
    only tell toxic from clean, so a toxic document is graded severe from SEVERE telling words on.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int"))
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED) for t in (0, 1)]
    sample = Workspace(spark, "toxicity").checkpoint(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic"), "sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    lift = F.log((F.col("n_toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("n_clean") + 0.5) / (n_clean + 1.0))
    telling = (sample.mapInArrow(_feature_counts, "feature long, n_toxic long, n_clean long")
               .groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
               .withColumn("lift", lift).filter((F.col("n_toxic") >= LEAST_TOXIC) & (F.col("lift") >= float(np.log(8)))).select("feature").collect())
    keys = np.sort(np.array([r["feature"] for r in telling], np.int64).view(np.uint64))
    model = OrdinalModel(keys, np.zeros(len(keys)), np.array([3.0, 4.0]))

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in text_chunks(batches):
            doc, feature = model.present(data, off)
            edges = np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.ListArray.from_arrays(edges, pa.array(feature.astype(np.int32)))],
                                             ["toxic", "features"])

    rows = sample.mapInArrow(present, "toxic int, features array<int>").toArrow()
    if not len(keys) or not rows.num_rows:
        return model
    lists = rows.column("features").combine_chunks()
    count = np.diff(lists.offsets.to_numpy())
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    grade = np.where(toxic > 0, np.where(count >= SEVERE, 2, 1), 0)
    return fit_ordinal(np.repeat(np.arange(len(count)), count), lists.flatten().to_numpy(), grade, keys)


def rate(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected severity of every whole text (0 to 2), its chance to be toxic at all, and the verdict.

    Null and empty texts have no features and rate as clean; repeated rows rate alike.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in text_chunks(batches):
            doc, feature = model.present(data, off)
            above = model.above(np.bincount(doc, model.weights[feature], minlength=rows.num_rows).astype(float))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= TOXIC)],
                                             ["doc_id", "severity", "toxic_chance", "toxic"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, severity double, toxic_chance double, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and rate the whole corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rate(docs, train(spark, docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
