"""Near-duplicate embeddings by cosine, compared in tiles along their principal components.

1. Equal vectors of a label are one point with a number of copies.
2. Points are scaled to length one and turned onto the principal components of all points, which changes
   no cosine but gathers most of every product in the leading dimensions.
3. Points are sorted by label and first component and cut into tiles. Two tiles are compared unless the
   boxes around them lie farther apart than a linked pair can.
4. Inside a pair of tiles the leading dimensions are multiplied first. The rest of a product is at most
   the product of both suffix norms; where even that cannot reach the limit, the pair is given up.
   Only the others are multiplied out.

A tile pair returns a row per point, never its pairs: the number of links and one link that keeps the
point in its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import components
from .tables import read_table, stored

#: Least cosine of a link, dimensions multiplied first, and rows of a tile.
COSINE, LEADING, TILE_BITS = 0.93, 16, 11
#: Farthest that linked points of length one can lie apart.
REACH = (2 - 2 * COSINE) ** 0.5


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(values: np.ndarray) -> np.ndarray:
    largest = np.abs(values).max(axis=1, keepdims=True)
    values = values / largest  # keeps very small and very large numbers in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_axes(points: DataFrame, size: int) -> np.ndarray:
    """Directions of all points, the one of the largest variance first. Tasks sum up second moments, so
    the driver receives ``size * size`` numbers."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            unit = _unit(_matrix(batch.column("vector")))
            total += unit.T @ unit
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["cell", "value"])

    summed = points.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in summed.collect():
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, limit: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` with a cosine of ``limit`` or more."""
    head = a[:, :LEADING] @ b[:, :LEADING].T
    rest = np.outer(np.linalg.norm(a[:, LEADING:], axis=1), np.linalg.norm(b[:, LEADING:], axis=1))
    i, j = np.nonzero(head + rest >= limit - 1e-9)
    product = head[i, j]
    for first in range(0, len(i), 1 << 18):
        part = slice(first, first + (1 << 18))
        product[part] += np.einsum("ij,ij->i", a[i[part], LEADING:], b[j[part], LEADING:])
    close = product >= limit
    return i[close], j[close]


def _compare(rows: pa.Table) -> pa.Table:
    """Links of one pair of tiles: for each point their number, copies included, and a smaller point of
    its group."""
    side = rows.column("side").to_numpy()
    order = np.argsort(side, kind="stable")
    point, copies = (rows.column(c).to_numpy()[order] for c in ("point", "copies"))
    vector = _matrix(rows.column("vector").combine_chunks())[order]
    cut = int(np.count_nonzero(side == 0))
    if cut == len(side):  # a tile with itself
        i, j = linked(vector, vector)
        i, j = i[i != j], j[i != j]
    else:
        i, j = linked(vector[:cut], vector[cut:])
        i, j = np.concatenate([i, j + cut]), np.concatenate([j + cut, i])
    links = np.bincount(i, copies[j], len(point)).astype(np.int64)
    root = point.copy()
    while True:  # the smallest point reachable inside the pair of tiles
        before = root.copy()
        np.minimum.at(root, i, before[j])
        if (root == before).all():
            break
    has = links > 0
    return pa.table({"point": point[has], "links": links[has], "root": root[has]})


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` and ``component`` for every row of ``vectors``.

    ``n_links`` counts the other keys whose vector has the same label and a cosine of ``COSINE`` or more,
    ``component`` is the smallest key reachable over such links. Rows without a label, a key or a usable
    vector (null, empty, zero, or with a null or non-finite part) link with nothing, and vectors of different
    length do not link. Repeated rows stay and count once; other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & sound
    # vectors of different length are kept apart like those of different labels, and zeros change no cosine
    apart = F.struct("label", F.size("vector").alias("size"))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), size - F.size("vector")))
    rows = rows.where(usable).select("key", apart.alias("label"), filled.alias("vector")).withColumn("digest", F.xxhash64("label", "vector")).unionByName(
        rows.where(~F.coalesce(usable, F.lit(False))).select("key"), allowMissingColumns=True)

    keys = rows.where("digest IS NOT NULL").groupBy("digest", "key").agg(F.first("label").alias("label"))
    copies = stored(keys.groupBy("digest").agg(F.min("key").alias("point"), F.count("*").alias("copies")))
    first = rows.join(copies, ["digest"]).where("key = point").dropDuplicates(["digest"]).select("point", "digest", "copies", "label", "vector")
    points = stored(first)
    axes = principal_axes(points, size)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _unit(_matrix(batch.column("vector"))) @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * size, pa.int32()), pa.array(values.reshape(-1)))
            yield pa.record_batch([*batch.columns[:-1], lists], batch.schema.names)

    kind = points.schema["label"].dataType.simpleString()
    along = points.select("digest", "copies", "label", "vector").mapInArrow(turned, f"digest long, copies long, label {kind}, vector array<double>")
    ordered = along.orderBy("label", F.col("vector")[0], "digest").withColumn("place", F.monotonically_increasing_id())
    tiled = stored(ordered.withColumn("tile", F.shiftright("place", TILE_BITS)).drop("place"))

    corners = [f(F.col("vector")[d]).alias(f"{n}{d}") for d in range(min(size, 4)) for n, f in (("low", F.min), ("high", F.max))]
    boxes = tiled.groupBy("label", "tile").agg(F.count("*").alias("n"), *corners)
    other = boxes.select("label", *[F.col(c).alias(f"other_{c}") for c in boxes.columns if c != "label"])
    gap = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"other_low{d}") - F.col(f"high{d}"), F.col(f"low{d}") - F.col(f"other_high{d}")), 2)
               for d in range(min(size, 4))), F.lit(0.0))
    near = boxes.join(other, "label").where((F.col("tile") <= F.col("other_tile")) & (gap <= REACH**2 + 1e-9))
    pairs = near.select("label", "tile", "other_tile")
    left = pairs.select("label", "tile", "other_tile", F.col("tile").alias("of"), F.lit(0).alias("side"))
    right = pairs.where("tile <> other_tile").select("label", "tile", "other_tile", F.col("other_tile").alias("of"), F.lit(1).alias("side"))
    members = tiled.select("label", F.col("tile").alias("of"), F.col("digest").alias("point"), "copies", "vector")
    sides = left.unionByName(right).join(members, ["label", "of"])
    found = stored(sides.select("label", "tile", "other_tile", "side", "point", "copies", "vector").groupBy("label", "tile", "other_tile")
                   .applyInArrow(_compare, "point long, links long, root long"))

    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
    named = copies.select("digest", "point", "copies").join(joined, F.col("digest") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "digest"))
    smallest = named.groupBy("component").agg(F.min("point").alias("smallest"))
    known = named.join(smallest, "component").join(links.withColumnRenamed("point", "digest"), "digest", "left")
    known = known.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "smallest")
    return rows.select("key", "digest").join(known, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "key").alias("component"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, and whether it stands for its group."""
    grouped = vector_groups(read_table(spark, folder, "embeddings"))
    return grouped.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
