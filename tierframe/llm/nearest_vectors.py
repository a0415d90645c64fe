"""Approximate nearest neighbours by stable random projections and a kd-tree.

Gaussian projections keep distances: for two points at distance *d*, the squared
distance of their projections to *m* dimensions is *d*² times a chi-square variable
with *m* degrees of freedom.  So rows are verified by their true measure in the order of
their projected distance to a query.  Once even the k-th best so far would have a nearer
projection than the next row with probability ``confidence``, the search stops; a true
neighbour is then missed with a probability of at most one minus ``confidence``.

The largest inner product is the smallest distance after one more component is
added to the rows, which makes all of them equally long.  This is done in bands of
similar length, so that the component never outweighs the others.

The tree cuts each band into cells of bounded size, by quantiles of one projection after
the other.  Every query is first searched for in its own cell.  It then goes only to those
other cells whose nearest corner passes the test above.  Rows stay in their cell: what
travels is queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierframe.llm.arrow_text import lists, map_batches
from tierframe.session import cut_lineage
from tierframe.tables import read_table

NEIGHBOURS = 20
PROJECTIONS = 32
CONFIDENCE = 0.9
#: Rows of a cell, at most, and queries that are compared with them at a time.
CELL_ROWS = 8192
QUERY_ROWS = 256
#: Each of the first CUTS projections cuts a cell into up to FAN parts.
CUTS, FAN = 4, 16
#: Rows that are verified before the stopping test, and how this number grows.
FIRST_VERIFIED, GROWTH = 256, 4


def chi_square_limit(confidence: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of
    freedom stays below with probability ``confidence``, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**j / math.factorial(j) for j in range(freedom // 2))
        low, high = (2 * half, high) if below < confidence else (low, 2 * half)
    return high


@lru_cache(maxsize=4)
def directions(dimensions: int) -> np.ndarray:
    """The projections for vectors of so many dimensions, the last row being that of
    the added component."""
    return np.random.default_rng(dimensions).normal(size=(dimensions + 1, PROJECTIONS))


def project_rows(rows: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """Projections of rows, made as long as the square root of ``longest``."""
    missing = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", rows, rows), 0))
    return rows @ directions(rows.shape[1])[:-1] + missing[:, None] * directions(rows.shape[1])[-1]


class Cell:
    """Rows of similar length that lie near each other."""

    def __init__(self, names: np.ndarray, rows: np.ndarray, longest: float):
        self.names, self.rows, self.longest = names, rows, longest
        self.points = project_rows(rows, longest)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.verified = 0

    def search(self, names: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int, limit: float) -> Iterator[tuple]:
        """For each query ``(ids, products)`` of up to ``k`` rows whose inner product is
        at least its floor, without the row of the query's own name."""
        places = queries @ directions(queries.shape[1])[:-1]
        apart = self.squares - 2 * places @ self.points.T + np.einsum("ij,ij->i", places, places)[:, None]
        stops = [FIRST_VERIFIED * GROWTH**i for i in range(20) if FIRST_VERIFIED * GROWTH**i < len(self.rows)]
        ends = np.partition(apart, stops, axis=1)[:, stops] if stops else np.empty((len(queries), 0))
        for name, query, floor, distance, end in zip(names, queries, floors, apart, ends):
            asked = float(query @ query)
            # Products are compared in steps far above their rounding, so equal vectors tie.
            grain = max(math.sqrt(asked * self.longest), 1e-300) * 2.0**-43
            least = np.floor(floor / grain) - 1
            found, products, before = np.empty(0, np.int64), np.empty(0), -np.inf
            for until in [*end, np.inf]:
                reach = limit * max(asked + self.longest - 2 * grain * least, 0) * (1 + 1e-9)
                if before > reach:
                    break
                chosen = np.flatnonzero((distance > before) & (distance <= min(until, reach)))
                self.verified += len(chosen)
                product = np.rint(self.rows[chosen] @ query / grain)
                good = (product >= least) & (self.names[chosen] != name)
                found, products = np.append(found, chosen[good]), np.append(products, product[good])
                top = np.lexsort((self.names[found], -products))[:k]
                found, products, before = found[top], products[top], until
                if len(found) == k:
                    least = max(least, products[-1])
            yield self.names[found], np.einsum("kd,d->k", self.rows[found], query)


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1)


def _search_cells(k: int, limit: float):
    """Read cells one after the other, each with its rows before its queries."""
    names = ["query_id", "vec_id", "score", "cell", "box"]

    def packed(found: list[tuple], owners: np.ndarray) -> pa.RecordBatch:
        ids = np.concatenate([ids for ids, _ in found])
        scores = np.concatenate([scores for _, scores in found])
        owner = np.repeat(owners, [len(ids) for ids, _ in found])
        empty = [pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores), *empty], names=names)

    def boxed(name: str, cell: Cell) -> pa.RecordBatch:
        box = [cell.longest, *cell.points.min(axis=0), *cell.points.max(axis=0)]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.string(), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([None, None, None, name, box], kinds)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, cell = None, [], None
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((labels[1:] != labels[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *changes], [*changes, len(batch)]):
                if start == stop:
                    continue
                if labels[start] != current:
                    if parts:
                        yield boxed(current, _cell(parts))
                    current, parts, cell = labels[start], [], None
                rows = batch.slice(start, stop - start)
                if not asks[start]:
                    parts.append(rows)
                    continue
                if parts:
                    cell, parts = _cell(parts), []
                    yield boxed(current, cell)
                for at in range(0, len(rows) if cell else 0, QUERY_ROWS):
                    some = rows.slice(at, QUERY_ROWS)
                    ids = some.column(2).to_numpy()
                    floors = some.column(5).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                    yield packed(list(cell.search(ids, _matrix(some.column(3)), floors, k, limit)), ids)
        if parts:
            yield boxed(current, _cell(parts))

    def _cell(parts: list[pa.RecordBatch]) -> Cell:
        table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        return Cell(table.column(2).to_numpy(), _matrix(table.column(3)), table.column(4)[0].as_py())

    return run


def _into_cells(rows: DataFrame, cell_rows: int) -> DataFrame:
    """Add the name of each row's ``cell``.  Equal vectors can't be told apart by their
    projections; a cell that stays too large is dealt out by id."""
    parts = [F.array(*(F.lit(i / FAN) for i in range(1, FAN)))]
    placed = rows.withColumn("cell", F.concat_ws("/", F.size("v"), "band"))
    for axis in range(CUTS + 1):
        spot = F.get("point", F.lit(min(axis, CUTS - 1)))
        sizes = cut_lineage(placed.groupBy("cell").agg(F.count("*").alias("n"), F.percentile_approx(spot, *parts).alias("marks")))
        if (sizes.agg(F.max("n")).first()[0] or 0) <= cell_rows:
            break
        wanted = F.ceil(F.col("n") / cell_rows)
        if axis == CUTS:
            part = F.pmod(F.xxhash64("id"), wanted)
        else:
            step = F.greatest(F.lit(1), F.lit(FAN) / F.pow(F.lit(2), F.ceil(F.log2(wanted)))).cast("int")
            marks = F.filter("marks", lambda mark, i: (i + 1) % step == 0)
            part = F.size(F.filter(marks, lambda mark: mark < spot))
        placed = placed.join(sizes, "cell").withColumn("cell", F.concat_ws(".", "cell", part)).select(*placed.columns)
    return placed


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """For each row that ``queries`` marks, the ``k`` other rows with the largest
    inner product: ``query_id, rank`` (from 1), ``vec_id, score``.

    Ties go to the smaller id.  A query has fewer rows if there are fewer others.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id; vectors of different lengths don't meet.
    Rows that repeat an id count once, with the smallest of its vectors.  Other columns
    don't matter, whatever their names.

    The driver and each task hold the corners of all cells, about 500 bytes for each.
    """
    spark = vectors.sparkSession
    wrong = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = (
        vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull())
        .where(~wrong & F.exists("v", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
        .withColumn("square", square)
        # Within a band no vector is more than twice as long as another.
        .select("id", "v", "asks", "square", F.size("v").alias("size"), F.floor(F.coalesce(F.log2("square"), F.lit(-9999.0)) / 2).alias("band"))
    )
    rows = cut_lineage(rows)
    longest = rows.groupBy("size", "band").agg(F.max("square").alias("longest"))
    banded = rows.join(longest, ["size", "band"]).select("id", "v", "asks", "band", "longest")

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                points = project_rows(_matrix(same.column(1)), same.column(4).to_numpy())[:, :CUTS]
                bounds = np.arange(len(same) + 1) * CUTS
                yield pa.RecordBatch.from_arrays([*same.columns, lists(points.reshape(-1), bounds)], names=[*same.schema.names, "point"])

    schema = StructType([*banded.schema.fields, *StructType.fromDDL("point array<double>").fields])
    placed = _into_cells(map_batches(banded, project, schema), cell_rows)
    placed = cut_lineage(placed.select("cell", F.lit(False).alias("query"), "id", "v", "longest", "asks"))
    asking = placed.where("asks").drop("asks").withColumn("query", F.lit(True))
    limit = chi_square_limit(confidence, PROJECTIONS)
    n_cells = placed.select("cell").distinct().count()

    def search(asked: DataFrame) -> DataFrame:
        both = placed.drop("asks").withColumn("floor", F.lit(None).cast("double")).unionByName(asked)
        ordered = both.repartition(max(1, n_cells), "cell").sortWithinPartitions("cell", "query")
        return map_batches(ordered, _search_cells(k, limit), "query_id bigint, vec_id bigint, score double, cell string, box array<double>")

    home = cut_lineage(search(asking.withColumn("floor", F.lit(None).cast("double"))))
    boxes = {row.cell: np.array(row.box) for row in home.where("cell is not null").select("cell", "box").collect()}
    corners = spark.sparkContext.broadcast((list(boxes), np.array(list(boxes.values())).reshape(-1, 2 * PROJECTIONS + 1)))
    floors = home.where("query_id is not null").groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    known = asking.join(floors, asking["id"] == floors["query_id"], "left").select(
        "cell", "query", "id", "v", "longest", F.when(F.col("n") == k, F.col("least")).alias("floor")
    )

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = corners.value
        numbers = {name: i for i, name in enumerate(names)}
        sizes = np.array([int(name.split("/")[0]) for name in names])
        far, low, high = values[:, 0], values[:, 1 : PROJECTIONS + 1], values[:, PROJECTIONS + 1 :]
        for batch in batches:
            floors = batch.column(5).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            for i, (name, vector) in enumerate(zip(batch.column(0).to_pylist(), batch.column(3))):
                query = vector.values.to_numpy()
                place = query @ directions(len(query))[:-1]
                gap = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)
                near = gap <= limit * np.maximum(query @ query * (1 + 1e-9) + far * (1 + 1e-9) - 2 * floors[i], 0)
                near &= sizes == len(query)
                near[numbers[name]] = False
                cells = np.flatnonzero(near)
                row = batch.slice(i, 1).take(pa.array(np.zeros(len(cells), np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([names[c] for c in cells], pa.string()), *row.columns[1:]], names=row.schema.names)

    elsewhere = search(map_batches(known, route, known.schema))
    found = home.unionByName(elsewhere).where("query_id is not null")
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
