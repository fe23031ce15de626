"""Whitening of embeddings by incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has read. A
further vector changes the scatter by one centred outer product, so the new eigenvalues solve a
secular equation and no covariance matrix is decomposed. The partitions' spectra are combined in
the same way, one eigenvector of the one after the other added to the other. A last pass over all
vectors projects their exact covariance on the basis so found and refines it (Rayleigh-Ritz)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.stored import stored
from zonecast.workspace import cut_lineage

COMPONENTS = 16
#: Embeddings are rounded down to steps of 1 / SCALE; OFFSET makes them positive.
SCALE, OFFSET = 64, 1_000_000
#: Spectra that one task combines.
FAN_IN = 8
#: Relative size below which a change or a gap between eigenvalues counts as none.
TINY = 1e-14


def secular_roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(squares / (values - x)), one above each of the rising ``values``: the index of
    the nearest value, and the root's distance from it."""
    gap = np.append(np.diff(values), squares.sum())
    rows = np.arange(len(values))
    middle = 1 + (squares / (values - (values + gap / 2)[:, None])).sum(axis=1)
    near = rows + ((middle < 0) & (rows < len(values) - 1))
    away = values - values[near][:, None]
    low, high = np.where(near > rows, -gap / 2, 0), np.where(near > rows, 0, np.where(middle < 0, gap, gap / 2))
    for _ in range(40):
        x = (low + high) / 2
        below = (1 / (away - x[:, None])) @ squares < -1
        low, high = np.where(below, x, low), np.where(below, high, x)
    return near, (low + high) / 2


@dataclass
class Spectrum:
    """Count and sums of some vectors, and the eigenvalues (rising) and eigenvectors of their scatter."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, dtype=np.int64), np.zeros(length), np.eye(length))

    def add_outer(self, x: np.ndarray) -> None:
        """Add the outer product of ``x`` with itself to the scatter."""
        z = x @ self.vectors
        largest = self.values[-1] + z @ z
        if not largest:
            return
        # deflation: of equal eigenvalues only one direction can change
        edges = np.flatnonzero(np.diff(self.values) > TINY * largest) + 1
        for group in np.split(np.arange(len(z)), edges) if len(edges) < len(z) - 1 else ():
            if len(group) > 1 and (size := np.linalg.norm(z[group])):
                mirror = z[group].copy()
                mirror[-1] += np.copysign(size, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, group] -= 2 * np.outer(self.vectors[:, group] @ mirror, mirror)
                z[group] -= 2 * (z[group] @ mirror) * mirror
        # deflation: directions that x does not touch stay
        moved = np.flatnonzero(z ** 2 > (TINY ** 2) * largest)
        values, squares = self.values[moved], z[moved] ** 2
        near, off = secular_roots(values, squares)
        apart = (values[near][:, None] - values) + off[:, None]  # root less value
        gaps = values[:, None] - values
        np.fill_diagonal(gaps, 1)
        # the update that has exactly these roots gives orthogonal vectors
        exact = np.copysign(np.sqrt(np.abs((apart / gaps).prod(axis=0))), z[moved])
        turned = exact / apart
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.vectors[:, moved] = self.vectors[:, moved] @ turned.T
        self.values[moved] = values[near] + off
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, count: int, sums: np.ndarray, outer: Iterator[np.ndarray] | tuple = ()) -> None:
        """Add ``count`` vectors of the given ``sums`` whose own scatter is that of ``outer``."""
        for x in outer:
            self.add_outer(x)
        if self.count:
            self.add_outer((sums / count - self.sums / self.count) * np.sqrt(self.count * count / (self.count + count)))
        self.count, self.sums = self.count + count, self.sums + sums

    def row(self) -> dict:
        return {"count": self.count, "sums": self.sums, "values": self.values, "vectors": self.vectors.ravel()}


_SPECTRUM = "part int, count long, sums array<long>, values array<double>, vectors array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _spectra(points: DataFrame, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(length)
        for batch in batches:
            for x in _matrix(batch.column("x")):
                found.add(1, x)
        if found.count:
            yield pa.RecordBatch.from_pandas(pd.DataFrame([found.row()]))

    one = points.mapInArrow(read, _SPECTRUM.removeprefix("part int, "))
    return one.select(F.spark_partition_id().alias("part"), "*")


def _combine(spectra: pd.DataFrame) -> pd.DataFrame:
    first, *others = (
        Spectrum(r.count_, r.sums.copy(), r.values_.copy(), r.vectors.reshape(len(r.sums), -1).copy())
        for r in spectra.sort_values("part").rename(columns={"count": "count_", "values": "values_"}).itertuples())
    for other in others:
        first.add(other.count, other.sums, (np.sqrt(v) * x for v, x in zip(other.values, other.vectors.T) if v > 0))
    return pd.DataFrame([{"part": spectra["part"].min() // FAN_IN, **first.row()}])


def _projected_covariance(points: DataFrame, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all ``points``, centred first, in the directions of ``basis``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            y = (_matrix(batch.column("x")) * count - sums) / count @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    cells = points.mapInArrow(read, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    table = cells.orderBy("place").toPandas()  # one row for each two directions
    return table["value"].to_numpy().reshape(basis.shape[1], -1) / count


@dataclass(frozen=True)
class Whitening:
    """``components`` (columns) of unit length by falling variance (``values``), for vectors of ``count``
    and ``sums``; ``explained`` is each one's share of all variance. ``identity_error`` is the largest
    entry of the whitened vectors' covariance less the identity."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        """Components over their standard deviation; those without variance hold NaN."""
        return self.components / np.sqrt(np.where(self.values > 0, self.values, np.nan))


def fit_whitening(points: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit on the rows of ``points``, different vectors ``x`` (array<long>) of one ``length``."""
    spectra = cut_lineage(_spectra(points, length))
    while spectra.count() > 1:
        spectra = cut_lineage(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(_combine, _SPECTRUM))
    found = spectra.first()
    count, sums = found["count"], np.array(found["sums"])
    basis = np.linalg.qr(np.array(found["vectors"]).reshape(length, length))[0]
    values, turn = np.linalg.eigh(_projected_covariance(points, count, sums, basis))
    total = values.sum()
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    values = np.where(values > 1e-12 * total, values, 0)
    fitted = Whitening(count, sums, values, basis @ turn, values / total if total > 0 else values, 0.0)
    real = fitted.scaled[:, values > 0]
    error = np.abs(_projected_covariance(points, count, sums, real) - np.eye(real.shape[1])).max() if real.size else 0.0
    return Whitening(count, sums, values, fitted.components, fitted.explained, float(error))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` (``vec_id``, ``x``) with ``deviation``, the exact square sum of ``count * x - sums``, and ``whitened``,
    the vector's standard scores along the components. Those without variance have null."""
    count, sums, scaled = fitted.count, fitted.sums, fitted.scaled
    missing = np.isnan(scaled[0])

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        y = (np.stack(x) * count - sums) / count @ np.nan_to_num(scaled)
        return pd.Series([[None if m else v for v, m in zip(row, missing)] for row in y.tolist()])

    off = F.zip_with("x", F.array(*(F.lit(int(s)) for s in sums)), lambda a, s: (F.lit(count) * a - s).cast("decimal(19,0)"))
    square = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a * a).cast("decimal(38,0)"))
    return rows.select("vec_id", square.alias("deviation"), project("x").alias("whitened"))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) and component, from 1 by falling variance:
    ``n``, the number of different vectors fitted on, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null or hold a null or non-finite number are left out; an empty one has no
    component. Repeated vectors count once in the fit, and all their rows are returned. Vectors of another
    length have components of their own. Other columns are ignored."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(F.forall("v", finite))
    rows = sound.select("vec_id", F.transform("v", lambda c: F.floor(SCALE * c) + OFFSET).alias("x"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = stored(rows.select("x").distinct().repartition(parts, "x"), "points")
    lengths = sorted(r[0] for r in points.select(F.size("x")).distinct().collect())  # one number for each length
    found = [vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")]
    for length in filter(None, lengths):
        same = F.size("x") == length
        fitted = fit_whitening(points.where(same), length, components)
        shares = F.array(*map(F.lit, fitted.explained.tolist()))
        found.append(
            whiten(rows.where(same), fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
                "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
    return reduce(DataFrame.union, found)


def whitened_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's standard scores along the 16 directions of most variance."""
    found = whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
