"""Whitening of embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. A block of
directions Q is improved by passes over the data that each return XᵀXQ of the
centred vectors, so the covariance matrix is never formed and a pass costs as
little as the block is wide. A Chebyshev polynomial of the covariance, built up
by its three-term recurrence, damps the part of the spectrum that isn't wanted
and amplifies the rest; QR and a Rayleigh-Ritz step then turn the block towards
single components. This goes on until the residuals certify them.

The damped interval has to be tight where the spectrum is flat. One more column
in every pass runs a Lanczos recurrence, which tells where the spectrum begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import settings, ship_by_value, stored, table

ship_by_value(__name__)

#: A component c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Components that are returned, directions in the block, degree of the polynomial.
COMPONENTS, BLOCK, DEGREE = 8, 32, 8
#: Largest residual of a component, as a share of the largest eigenvalue, and steps within which it is reached.
RESIDUAL, STEPS = 1e-13, 100
#: Components in a row of the packed table, and rows that a task reads at once.
PACKED, AT_ONCE = 1 << 17, 8


def packed(vectors: DataFrame) -> DataFrame:
    """The vectors as stored blocks of integers, which all passes read: ``ids``, ``width``, ``codes``.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    coded = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + SHIFT)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, PACKED // max(1, pc.max(batch.column(1).value_lengths()).as_py() or 0))
            for at in range(0, batch.num_rows, step):
                ids, codes = (column.slice(at, step) for column in batch.columns)
                sizes = codes.value_lengths().to_numpy()
                values = np.full((len(codes), sizes.max()), SHIFT, "<i8")
                values[np.arange(values.shape[1]) < sizes[:, None]] = codes.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([values.shape[1]], pa.int32()), pa.array([values.tobytes()])],
                    ["ids", "width", "codes"])

    rows = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), coded.alias("codes"))
    return stored(rows.mapInArrow(pack, "ids array<long>, width int, codes binary"), "whitening")


@dataclass
class Moments:
    """Number of vectors and the sum of each dimension; ``centred`` gives n times the distance from the mean, exactly."""

    n: int
    sums: np.ndarray

    def codes(self, row: dict) -> np.ndarray:
        codes = np.frombuffer(row["codes"], "<i8").reshape(-1, row["width"]) if row["width"] else np.zeros((len(row["ids"]), 0), "<i8")
        return np.pad(codes, ((0, 0), (0, len(self.sums) - row["width"])), constant_values=SHIFT)

    def centred(self, row: dict) -> np.ndarray:
        return self.codes(row) * self.n - self.sums


def moments(blocks: DataFrame) -> Moments:
    """Counts and sums over all blocks; shorter vectors are filled up with zero components."""
    width = blocks.agg(F.max("width")).first()[0] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, np.int64)
        whole = Moments(1, sums.copy())
        for row in (row for batch in batches for row in batch.to_pylist()):
            codes = whole.codes(row)
            n, sums = n + len(row["ids"]), sums + codes.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, width)), pa.array([n, *sums.tolist()])], ["dimension", "total"])

    rows = blocks.mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total")).collect()
    totals = {r.dimension: r.total for r in rows}
    return Moments(totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(width)], np.int64))


def product(blocks: DataFrame, about: Moments, directions: np.ndarray) -> np.ndarray:
    """The covariance times ``directions``: one pass over the data, with a partial product from each task."""
    d, columns = directions.shape
    names = [f"q{i}" for i in range(columns)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, columns))
        for row in (row for batch in batches for row in batch.to_pylist()):
            x = about.centred(row) / about.n
            total += x.T @ (x @ directions)
        yield pa.RecordBatch.from_arrays([pa.array(range(d)), *map(pa.array, total.T / about.n)], ["dimension", *names])

    parts = blocks.mapInArrow(multiply, ", ".join(["dimension long", *(f"{name} double" for name in names)]))
    sums = ", ".join(f"sum({name})" for name in names)
    rows = blocks.sparkSession.sql(f"select dimension, {sums} from {{parts}} group by dimension order by dimension", parts=parts).collect()
    return np.array([row[1:] for row in rows])


class Spectrum:
    """Applies the covariance to blocks, and learns from each pass where its spectrum begins."""

    def __init__(self, apply, d: int, draw: np.random.Generator):
        self.apply_to, self.basis = apply, [_unit(draw.standard_normal(d))]
        self.diagonal: list[float] = []
        self.beside: list[float] = []

    def apply(self, block: np.ndarray) -> np.ndarray:
        both = self.apply_to(np.column_stack([block, self.basis[-1]]))
        if len(self.diagonal) < len(block):
            known, new = np.array(self.basis).T, both[:, -1]
            self.diagonal.append(float(self.basis[-1] @ new))
            for _ in range(2):
                new = new - known @ (known.T @ new)
            self.beside.append(float(np.linalg.norm(new)))
            self.basis.append(_unit(new))
        return both[:, :-1]

    def start(self) -> float:
        """A bound below which there are no eigenvalues."""
        inner = np.diag(self.beside[:-1], 1)
        return max(0.0, float(np.linalg.eigvalsh(np.diag(self.diagonal) + inner + inner.T)[0]) - self.beside[-1])


def _unit(v: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(v)
    return v / size if size else v


def filtered(spectrum: Spectrum, block: np.ndarray, low: float, high: float, degree: int = DEGREE) -> np.ndarray:
    """The Chebyshev polynomial of the covariance that is small on [low, high], times ``block``."""
    centre, half = (high + low) / 2, (high - low) / 2
    before, now = block, (spectrum.apply(block) - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (spectrum.apply(now) - centre * now) / half - before
    return now


def leading_components(apply, d: int, count: int = COMPONENTS, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors as columns, of the symmetric matrix behind ``apply``.

    The largest entry of each eigenvector is positive. An eigenvalue that is
    zero within rounding is left out.
    """
    draw = np.random.default_rng(11)
    spectrum = Spectrum(apply, d, draw)
    q = np.linalg.qr(draw.standard_normal((d, min(d, max(block, 2 * count)))))[0]
    for _ in range(STEPS):
        image = spectrum.apply(q)
        inner = q.T @ image
        values, turn = (x[..., ::-1] for x in np.linalg.eigh((inner + inner.T) / 2))
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:count]
        if residual.max(initial=0) <= RESIDUAL * values[0]:
            real = np.flatnonzero(values[:count] > values[0] * 1e-12)
            q = q[:, real]
            return values[real], q * np.sign(q[np.abs(q).argmax(axis=0), range(len(real))])
        high = max(values[-1], values[0] * 1e-12)
        low = spectrum.start()
        improved = filtered(spectrum, q, low if low < 0.99 * high else 0.0, high)
        q = np.linalg.qr(improved / np.linalg.norm(improved, axis=0))[0]
    raise RuntimeError(f"principal components not certified after {STEPS} steps: residuals {residual}")


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading components, scaled to unit variance.

    Returns a row for each vector and component (numbered from 1): ``vec_id``,
    ``component``, ``whitened``, ``explained`` (the component's share of the
    variance), ``n`` (vectors), ``deviation`` (n² times the squared distance
    from the mean, exact) and ``identity_error`` (the largest entry by which
    the covariance of the whitened vectors differs from the identity).

    Vectors shorter than the longest count as zero where they end; repeated
    rows count as often as they occur. Directions without variance are no
    components, so equal vectors and an empty table give no rows.
    """
    blocks = packed(vectors)
    with settings(vectors.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch=str(AT_ONCE)):  # each row holds a block
        about = moments(blocks)
        d = len(about.sums)
        values, axes = leading_components(lambda q: product(blocks, about, q), d, components) if about.n and d else (np.zeros(0), np.zeros((d, 0)))
        axes, count = axes / np.sqrt(values), len(values)
        covariance = axes.T @ product(blocks, about, axes) if count else np.zeros((0, 0))

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                x = about.centred(row)
                wide = float(np.abs(x).max(initial=0)) ** 2 * d >= 2**62
                deviation = [sum(v * v for v in r) for r in x.tolist()] if wide else (x * x).sum(axis=1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(map(Decimal, deviation), pa.decimal128(38)), pa.array((x / about.n @ axes).tolist(), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

        placed = stored(blocks.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>"), "whitened")
    variance = float(placed.agg(F.sum(F.col("deviation").cast("double"))).first()[0] or 0) / max(about.n, 1) ** 3
    explained = F.get(F.lit((values / variance).tolist() if count else [0.0]), F.col("component") - 1)
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).withColumn("component", F.col("component") + 1).select(
        "vec_id", "component", F.lit(about.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(float(np.abs(covariance - np.eye(count)).max(initial=0))).alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings on their eight leading components; a deviation beyond 64 bits ends the job in an error."""
    return whitened(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
