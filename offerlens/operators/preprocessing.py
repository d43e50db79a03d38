"""Model input preparation: imputation, one-hot encoding and feature scaling.

Every fitted step is a small model object holding only parameters (fill
values, category vocabularies, per-feature statistics). Parameters are
computed with one distributed aggregate each; applying a model is a
column expression, so new data is encoded and scaled exactly the same way.
Points are carried as an ``x`` column of ``array<double>`` beside ``person``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.customers import NUMERIC_FEATURES

IMPUTE, DROP = "impute", "drop"


@dataclass
class ImputeModel:
    """Fill values for missing demographics: medians of age and income, mode of gender."""

    age: float | None
    income: float | None
    gender: str | None

    def transform(self, df: DataFrame) -> DataFrame:
        fills = {"age": self.age, "income": self.income, "gender": self.gender}
        return df.select(*[
            F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills and fills[c] is not None
            else F.col(c) for c in df.columns])


def fit_impute(features: DataFrame) -> ImputeModel:
    """Medians (interpolated) of age and income and the commonest gender, smallest on a tie."""
    row = features.agg(F.median("age").alias("age"), F.median("income").alias("income"),
                       F.mode("gender", deterministic=True).alias("gender")).first()
    return ImputeModel(row["age"], row["income"], row["gender"])


def deal_with_missing(features: DataFrame, how: str = IMPUTE) -> DataFrame:
    """``impute`` fills demographics from the fitted model; ``drop`` keeps complete rows only."""
    if how == IMPUTE:
        return fit_impute(features).transform(features)
    if how == DROP:
        return features.dropna(how="any")
    raise ValueError(f"unknown missing-value method {how!r}; use {IMPUTE!r} or {DROP!r}")


@dataclass
class FeatureEncoder:
    """Numeric features plus one indicator per gender value and join year, all kept."""

    numeric: list[str]
    genders: list[str]
    years: list[str]

    @property
    def names(self) -> list[str]:
        return (list(self.numeric) + [f"gender_{g}" for g in self.genders]
                + [f"became_member_on_{y}" for y in self.years])

    def columns(self) -> list[Column]:
        num = [F.col(c).cast("double") for c in self.numeric]
        gen = [F.coalesce((F.col("gender") == F.lit(g)).cast("double"), F.lit(0.0))
               for g in self.genders]
        yrs = [F.coalesce((F.col("became_member_on") == F.lit(y)).cast("double"), F.lit(0.0))
               for y in self.years]
        return num + gen + yrs

    def transform(self, df: DataFrame) -> DataFrame:
        """``person`` and the feature vector ``x`` (array<double>, in :attr:`names` order)."""
        return df.select("person", F.array(*self.columns()).alias("x"))

    def wide(self, df: DataFrame) -> DataFrame:
        return df.select("person", *[c.alias(n) for c, n in zip(self.columns(), self.names)])

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_encoder(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> FeatureEncoder:
    """Collect the category vocabularies (distinct genders and join years, sorted)."""
    genders = sorted(r[0] for r in df.select("gender").where(F.col("gender").isNotNull())
                     .distinct().collect())
    years = sorted(r[0] for r in df.select("became_member_on")
                   .where(F.col("became_member_on").isNotNull()).distinct().collect())
    return FeatureEncoder(list(numeric), genders, years)


def to_long(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """(person, feature, value) rows from the ``x`` vector column."""
    return points.select("person", F.posexplode("x").alias("_i", "value")).select(
        "person", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_i") + 1)
        .alias("feature"), "value")


@dataclass
class Scaler:
    """Per-feature affine scaling ``(x - offset) / scale``; a zero scale maps to 0."""

    kind: str
    names: list[str]
    offset: list[float]
    scale: list[float]
    extra: dict = field(default_factory=dict)

    def transform(self, points: DataFrame, col: str = "x") -> DataFrame:
        x = F.col(col)
        scaled = [F.lit(0.0) if s == 0 or s is None else (x[i] - F.lit(o)) / F.lit(s)
                  for i, (o, s) in enumerate(zip(self.offset, self.scale))]
        return points.withColumn(col, F.array(*scaled))

    def inverse(self, values: Sequence[float]) -> list[float]:
        return [v * s + o for v, o, s in zip(values, self.offset, self.scale)]


def _column_stats(points: DataFrame, d: int, *aggs) -> list[list[float]]:
    row = points.agg(*[agg(F.col("x")[i]).alias(f"s{j}_{i}")
                       for j, agg in enumerate(aggs) for i in range(d)]).first()
    return [[row[f"s{j}_{i}"] for i in range(d)] for j in range(len(aggs))]


def point_matrix(x: pa.Array) -> np.ndarray:
    """The vectors of an ``x`` column as the rows of one matrix, without a copy."""
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _merged(parts: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, means and centred co-moments of several sets of points together (Chan et al.)."""
    total = None
    for n, mean, co in parts:
        if total is None:
            total = n, mean, co
            continue
        n0, mean0, co0 = total
        apart = mean - mean0
        total = n0 + n, mean0 + apart * (n / (n0 + n)), co0 + co + np.outer(apart, apart) * (n0 * n / (n0 + n))
    return total


def moments(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, means and centred co-moments (d x d) of the points, in one pass; a task returns one row."""
    def one(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        # Relative to the first point, a constant feature has moments of exactly zero.
        mean = (x - x[0]).mean(0)
        centred = x - x[0] - mean
        return len(x), x[0] + mean, centred.T @ centred

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _merged(one(point_matrix(b.column(0))) for b in batches if len(b))
        if found:
            yield pa.RecordBatch.from_pydict({"n": [found[0]], "mean": [found[1]], "co": [found[2].ravel()]})

    parts = points.select("x").mapInArrow(run, "n long, mean array<double>, co array<double>").collect()
    found = _merged((r.n, np.array(r.mean), np.array(r.co).reshape(len(r.mean), -1)) for r in parts)
    if found is None or np.isnan(found[1]).any():
        raise ValueError("there are no points, or a feature has missing values")
    return found


def fit_standard(points: DataFrame, names: Sequence[str]) -> Scaler:
    """Mean and population standard deviation of each feature."""
    n, mean, co = moments(points)
    return Scaler("standard", list(names), mean.tolist(), np.sqrt(co.diagonal() / n).tolist())


def fit_minmax(points: DataFrame, names: Sequence[str]) -> Scaler:
    """Minimum and range of each feature; constant features map to 0."""
    lo, hi = _column_stats(points, len(names), F.min, F.max)
    return Scaler("minmax", list(names), [float(a) for a in lo],
                  [float(b) - float(a) for a, b in zip(lo, hi)])
