"""Embedding near-duplicates: exact pairs of vectors above a cosine threshold.

On unit vectors a cosine threshold is a distance threshold, so all pairs can
be found by walking two cover trees together.  A cover tree has nested levels
of centres with halving radii.  A pair of nodes is dropped, with everything
below it, when the distance of their centres exceeds the threshold by more
than both covering radii.

The top of the tree is shared: a bounded number of centres splits the vectors
into cells.  Each cell is cut at random into blocks of bounded size, each
block gets its own tree, and one task walks one pair of blocks whose cells are
close enough.  How much is pruned depends on the data: vectors without
clusters are far from each other but as far from every centre, so most pairs
of blocks are then visited and the work grows with the square of the number of
blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.components import connected_components, local_roots
from paytally.llm.storage import read_table, stored
from paytally.session import ship_package

MIN_COSINE = 0.95
# Cells have about this many vectors, and blocks at most about twice as many.
BLOCK_ROWS = 4096
# Upper bound on the cells, and so on what is collected and sent to each task.
MAX_CELLS = 512
RADII = (1.0, 0.5, 0.25, 0.125)
_SLACK = 1e-9
# A pair of vectors costs about this many times less in a matrix product than on its own.
DENSE_GAIN = 32
# New centres looked for at a time.
CENTRES = 256
# Components of vectors gathered at a time to compare pairs on their own; bounds memory for any length.
CHUNK_VALUES = 1 << 22


def _unit(vectors) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow for huge or tiny values."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * dots))


def cover_levels(x: np.ndarray, radii=RADII) -> np.ndarray:
    """For each point and radius, the centre that covers it; centres of one level stay centres below it.

    New centres are taken many at a time from the points that none covers yet,
    and are further apart than the radius.  Where a level would need more than
    half the points as centres it prunes nothing, so from there on every point
    is its own centre.
    """
    own = np.arange(len(x))
    centre, near, centres = np.zeros(len(x), np.int64), _distance(x @ x[0]), 1
    levels = []
    for radius in radii:
        while centres * 2 <= len(x) and len(far := np.flatnonzero(near > radius)[:CENTRES]):
            apart = _distance(x[far] @ x[far].T) > radius
            chosen = np.zeros(len(far), bool)
            for i in range(len(far)):
                chosen[i] = apart[i, :i][chosen[:i]].all()
            new = far[chosen]
            d = _distance(x @ x[new].T)
            d[new, np.arange(len(new))] = 0.0
            nearest = d.argmin(axis=1)
            closer = d[own, nearest] < near
            centre[closer], near[closer] = new[nearest[closer]], d[own, nearest][closer]
            centres += len(new)
        levels.append(centre.copy() if centres * 2 <= len(x) else own)
    for i in range(len(levels) - 2, -1, -1):
        levels[i] = levels[i][levels[i + 1]]
    return np.stack(levels, axis=1)


def _nodes(x: np.ndarray, levels: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level, the points that are nodes, their covering radii and their parents' places one level up."""
    out, above = [], np.zeros(len(x), np.int64)
    for column in levels:
        node, place = np.unique(column, return_inverse=True)
        radius = np.zeros(len(node))
        np.maximum.at(radius, place, _distance(np.einsum("ij,ij->i", x, x[column])))
        out.append((node, radius, above[node]))
        above = place
    return out


def _useful_levels(x_levels: np.ndarray, y_levels: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The levels of two trees, points last, without those that have over half as many pairs of nodes as the next."""
    kept = [(np.arange(len(x_levels)), np.arange(len(y_levels)))]
    pairs = len(x_levels) * len(y_levels)
    for a, b in zip(x_levels.T[::-1], y_levels.T[::-1], strict=True):
        if (here := len(np.unique(a)) * len(np.unique(b))) * 2 <= pairs:
            kept.append((a, b))
            pairs = here
    return [a for a, _ in kept[::-1]], [b for _, b in kept[::-1]]


def _children(up: np.ndarray, parents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes sorted by parent, and where each parent's nodes start and how many it has."""
    count = np.bincount(up, minlength=parents)
    return np.argsort(up, kind="stable"), np.cumsum(count) - count, count


def close_pairs(x: np.ndarray, y: np.ndarray, x_levels: np.ndarray, y_levels: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with cosine of ``x[i]`` and ``y[j]`` at least ``min_cosine``, by a walk down both trees.

    Where few pairs of nodes are left, only their children are compared; where
    many are, whole rows of nodes are multiplied at once, which costs less for each pair.
    """
    reach, chunk = float(np.sqrt(max(0.0, 2.0 - 2.0 * min_cosine))), CHUNK_VALUES // x.shape[1] + 1
    i, j, parents = np.zeros(1, np.int64), np.zeros(1, np.int64), (1, 1)
    x_useful, y_useful = _useful_levels(x_levels, y_levels)
    pairs = list(zip(_nodes(x, x_useful), _nodes(y, y_useful), strict=True))
    # Whole rows are first compared in single precision, less the most that rounding can take from a dot product.
    x_single, y_single, rounding = x.astype(np.float32), y.astype(np.float32), (x.shape[1] + 4) * 2.0**-23
    for depth, ((a, a_radius, a_up), (b, b_radius, b_up)) in enumerate(pairs):
        leaf = depth == len(pairs) - 1

        def near(dots: np.ndarray, radii: np.ndarray, leaf: bool = leaf) -> np.ndarray:
            return dots >= min_cosine if leaf else 2.0 - 2.0 * dots <= (radii + reach + _SLACK) ** 2

        (a_order, a_start, a_count), (b_order, b_start, b_count) = _children(a_up, parents[0]), _children(b_up, parents[1])
        below = a_count[i] * b_count[j]
        found = []
        if below.sum() * DENSE_GAIN < len(a) * len(b) and not (below > chunk).any():
            # Cut the pairs so that each piece has about ``chunk`` pairs of children.
            for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(below) // chunk)) + 1):
                pair = np.repeat(part, below[part])
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(below[part]) - below[part], below[part])
                r = a_order[a_start[i[pair]] + nth // b_count[j[pair]]]
                c = b_order[b_start[j[pair]] + nth % b_count[j[pair]]]
                keep = near(np.einsum("ij,ij->i", x[a[r]], y[b[c]]), a_radius[r] + b_radius[c])
                found.append((r[keep], c[keep]))
        else:
            alive = np.zeros(parents, bool)
            alive[i, j] = True
            rows, cols = np.flatnonzero(alive.any(axis=1)[a_up]), np.flatnonzero(alive.any(axis=0)[b_up])
            y_rows, widest = y_single[b[cols]].T, b_radius[cols].max(initial=0.0)
            for at in range(0, len(rows), 512):
                r = rows[at:at + 512]
                least = min_cosine if leaf else 1.0 - (a_radius[r, None] + widest + reach + _SLACK) ** 2 / 2.0
                r_at, c_at = np.nonzero(x_single[a[r]] @ y_rows >= np.float32(least - rounding))
                r_at, c_at = r[r_at], cols[c_at]
                open_pair = alive[a_up[r_at], b_up[c_at]]
                r_at, c_at = r_at[open_pair], c_at[open_pair]
                for part in range(0, len(r_at), chunk):
                    r, c = r_at[part:part + chunk], c_at[part:part + chunk]
                    keep = near(np.einsum("ij,ij->i", x[a[r]], y[b[c]]), a_radius[r] + b_radius[c])
                    found.append((r[keep], c[keep]))
        i, j = (np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64))
        parents = len(a), len(b)
    return i, j


def _cells(points: DataFrame, spark: SparkSession, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Points with their cell and block, and the pairs of cells that can hold close vectors."""
    total = points.count()
    n = min(MAX_CELLS, max(1, total // BLOCK_ROWS))
    # The centres: the n points with the smallest hash, a fixed pseudo-random choice for each dimension.
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("embedding").toPandas()
    by_dim = {d: _unit(g) for d, g in sample.groupby(sample.embedding.map(len)).embedding} if len(sample) else {}

    def assign(frames):
        for pdf in frames:
            cell, away = np.zeros(len(pdf), np.int32), np.full(len(pdf), 2.0)
            dims = pdf.embedding.map(len)
            for d in dims.unique():
                at = np.flatnonzero(dims == d)
                if d in by_dim:
                    dots = _unit(pdf.embedding.iloc[at]) @ by_dim[d].T
                    cell[at], away[at] = dots.argmax(axis=1), _distance(dots.max(axis=1))
            yield pdf.assign(dim=dims.astype("int32"), cell=cell, away=away)

    rows = points.select("vec_id", "embedding", "copies")
    schema = rows.select("*", F.lit(0).alias("dim"), F.lit(0).alias("cell"), F.lit(0.0).alias("away")).schema
    placed = stored(rows.mapInPandas(assign, schema), "vector-cells")
    sizes = placed.groupBy("dim", "cell").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius"))
    # At most MAX_CELLS cells of known dimensions, and one for each other dimension.
    cells = sizes.toPandas().sort_values(["dim", "cell"])
    close = []
    for dim, g in cells.groupby("dim"):
        parts = (g.rows // (2 * BLOCK_ROWS) + 1).tolist()
        ids, radius = g.cell.tolist(), g.radius.to_numpy()
        dots = by_dim[dim][ids] @ by_dim[dim][ids].T if dim in by_dim else np.ones((1, 1))
        reach = radius[:, None] + radius[None, :] + np.sqrt(max(0.0, 2 - 2 * min_cosine)) + _SLACK
        for i, j in zip(*np.nonzero(np.triu(_distance(dots) <= reach)), strict=True):
            close.append((int(dim), int(ids[i]), int(ids[j]), int(parts[i]), int(parts[j])))
    pairs = spark.createDataFrame(close, "dim INT, a_cell INT, b_cell INT, a_parts INT, b_parts INT")
    parts = spark.createDataFrame([(int(r.dim), int(r.cell), int(r.rows // (2 * BLOCK_ROWS) + 1)) for r in cells.itertuples()], "dim INT, cell INT, parts INT")
    blocked = placed.join(F.broadcast(parts), ["dim", "cell"]).withColumn("part", F.expr("pmod(xxhash64(vec_id, 1), parts)").cast("int"))
    return blocked.drop("away", "parts"), pairs


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Two vectors are linked when their cosine in double precision is at least
    ``min_cosine``.  ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest vec_id reachable, and
    ``kept`` marks the row that has it.  A vector that is null, empty, all
    zeros, or holds a null or non-finite component is linked with nothing, nor
    are vectors of different lengths.  Equal vectors are compared once.  Rows
    that repeat a vec_id each get a result row.  A row without a vec_id counts
    as a copy of an equal vector that has one; else it has no links, its
    component is null, and it is kept.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    # Floats are kept as they are; all other numbers are compared as doubles.
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{kind}>"))
    usable = F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    points = stored(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).filter("vec_id IS NOT NULL"), "vectors")
    blocks, cell_pairs = _cells(points, spark, min_cosine)
    tree_schema = f"dim INT, cell INT, part INT, vec_id BIGINT, embedding ARRAY<{kind}>, copies BIGINT, levels ARRAY<INT>"

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id", ignore_index=True)
        return pdf.assign(levels=list(cover_levels(_unit(pdf.embedding)).astype(np.int32)))[[c.split()[0] for c in tree_schema.split(", ")]]

    trees = stored(blocks.groupBy("dim", "cell", "part").applyInPandas(build, tree_schema), "vector-trees")
    tasks = (
        cell_pairs.withColumn("a_part", F.explode(F.expr("sequence(0, a_parts - 1)")))
        .withColumn("b_part", F.explode(F.expr("sequence(0, b_parts - 1)")))
        .filter("a_cell < b_cell OR a_part <= b_part")
        .select("dim", "a_cell", "a_part", "b_cell", "b_part")
    )
    pair = ["dim", "a_cell", "a_part", "b_cell", "b_part"]
    side = [trees.toDF("dim", f"{s}_cell", f"{s}_part", *trees.columns[3:]).join(tasks.toDF(*pair), ["dim", f"{s}_cell", f"{s}_part"]) for s in "ab"]

    def walk(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.sort_values("vec_id"), right.sort_values("vec_id")
        same = left.vec_id.iloc[0] == right.vec_id.iloc[0]
        i, j = close_pairs(_unit(left.embedding), _unit(right.embedding), np.stack(left.levels), np.stack(right.levels), min_cosine)
        if same:
            i, j = i[i != j], j[i != j]
        ids = np.concatenate([left.vec_id, right.vec_id][:2 - same])
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i, right.copies.to_numpy()[j])
        if not same:
            j = j + len(left)
            np.add.at(links, j, left.copies.to_numpy()[i])
        at = np.flatnonzero(links)
        return pd.DataFrame({"vec_id": ids[at], "links": links[at], "root": ids[local_roots(len(ids), i, j)[at]]})

    found = stored(
        side[0].groupBy(*pair).cogroup(side[1].groupBy(*pair)).applyInPandas(walk, "vec_id BIGINT, links BIGINT, root BIGINT"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = stored(
        points.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")),
        "vector-components",
    )
    joined = rows.withColumn("usable", usable).alias("r").join(classes.alias("c"), F.col("usable") & (F.col("r.embedding") == F.col("c.embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
