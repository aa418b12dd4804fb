"""Approximate nearest neighbours on shifted space-filling curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowpair.llm.storage import checkpointed

CURVES = 8
PROJECTED = 4  # dimensions of each projection
_BITS = 7  # cells along each of them: 2^7
SEGMENTS = 20  # ranges that each curve is cut into
REACH = 2  # neighbouring ranges searched on either side
BLOCK = 8_192  # vectors compared at once
FEW = 1_000  # of so many vectors of like length or fewer, each query sees all


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (row of coordinates below 2^bits) along the Hilbert curve.

    Turns coordinates into the curve's transposed index by undoing its
    reflections from the highest bit down, and then interleaves the bits.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        side, below = 1 << bit, (1 << bit) - 1
        for axis in axes:
            flipped = (axis & side) != 0
            swap = np.where(flipped, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flipped, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    parity = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where(axes[-1] & 1 << bit, (1 << bit) - 1, 0)
    axes ^= parity
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def _curve_keys(vectors: np.ndarray, scale: float, seed: int) -> np.ndarray:
    """Each vector's key on every curve; curves differ by projection and shift."""
    rng = np.random.default_rng(seed)
    keys = []
    for _ in range(CURVES):
        axes = rng.normal(size=(vectors.shape[1], PROJECTED)) / np.sqrt(vectors.shape[1])
        shift = rng.random(PROJECTED)
        # A normal spread along each axis is made even, so the cells fill up alike.
        even = 1 / (1 + np.exp(-1.7 * np.clip(vectors @ axes / scale, -20, 20)))
        keys.append(hilbert_keys(((even + shift) / 2 * (2**_BITS - 1)).astype(np.int64), _BITS))
    return np.stack(keys, 1)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", seed: int = 7) -> DataFrame:
    """The k nearest other rows of each query, by inner product in double precision.

    `is_query` is a boolean column; every row is a candidate. Vectors that are null or
    zero, or hold null or non-finite components, take no part; nor do rows
    without an id, repeated ids count once, and all vectors need one length.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.

    Vectors are grouped by length, each group reaching down to half its upper
    limit, so that a few long vectors do not crowd the others together. In each group,
    every vector gets a place on CURVES Hilbert curves. Each curve is cut into
    SEGMENTS equal ranges, and a query is compared with the vectors of its own
    range and REACH ranges on either side. What the groups and curves find is merged and
    ranked by exact scores. With the default windows, recall is above 0.9 even
    for vectors without any structure. Equal vectors are searched for once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), F.coalesce(F.col(is_query), F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    rows = rows.dropDuplicates(["vec_id"]).withColumn("vector_id", F.xxhash64("embedding"))
    copies = Window.partitionBy("vector_id").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)  # no query needs more copies of one vector
    few = checkpointed(few.select("vector_id", "vec_id", "copy", "embedding"))
    asked = rows.where("is_query").select("vector_id", F.col("vec_id").alias("query_id"))
    single = few.where("copy = 1")
    squared = F.greatest(F.lit(1e-300), F.least(F.lit(1e300), F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)))
    longest = single.agg(F.max(squared)).first()[0]
    if longest is None:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    # Counted from the longest vector, so that vectors of one length share a group despite rounding.
    single = single.withColumn("squared", squared).withColumn("band", F.floor((F.log2(F.lit(longest)) - F.log2("squared")) / 2 + 1e-6).cast("int"))
    limits = {row.band: row.limit for row in single.groupBy("band").agg(F.max("squared").alias("limit")).collect()}

    # With one more component that makes all candidates of a group equally long, the
    # largest inner product is the smallest angle; queries have a zero there.
    def place(batches):
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy())
            limit = batch["band"].map(limits).to_numpy()[:, None]
            length = (x * x).sum(1, keepdims=True)
            scale = np.sqrt(1 / x.shape[1])
            candidate = np.column_stack([x / np.sqrt(limit), np.sqrt(np.maximum(0, 1 - length / limit))])
            asking = np.column_stack([x / np.sqrt(length), np.zeros(len(x))])
            found = {side: list(_curve_keys(rows, scale, seed).astype(float)) for side, rows in (("c", candidate), ("q", asking))}
            yield pd.DataFrame({"vector_id": batch["vector_id"], "vec_id": batch["vec_id"], "embedding": batch["embedding"], "band": batch["band"], **found})

    placed = single.select("vector_id", "vec_id", "embedding", "band").mapInPandas(place, "vector_id long, vec_id long, embedding array<double>, band int, c array<double>, q array<double>")
    placed = checkpointed(placed)
    queries = placed.join(asked.select("vector_id").distinct(), "vector_id", "left_semi")
    n_queries = queries.count()
    shares = [i / SEGMENTS for i in range(1, SEGMENTS)]
    cuts = F.array(*[F.percentile_approx(F.col("c")[i], shares, 500) for i in range(CURVES)])
    small = F.col("n") <= FEW
    # One row for each group: where its curves are cut, and into how many blocks its ranges are split.
    bands = checkpointed(
        placed.groupBy("band").agg(F.count("*").alias("n"), cuts.alias("cuts")).select(
            "band", F.when(small, F.array(F.array().cast("array<double>"))).otherwise(F.col("cuts")).alias("cuts"),
            (1 + F.floor(F.col("n") / (SEGMENTS * BLOCK))).cast("int").alias("blocks"),
            F.when(small, 1 + n_queries // BLOCK).otherwise(1 + n_queries // (SEGMENTS * BLOCK)).alias("query_blocks"),
        )
    )
    spread = lambda n, salt: F.pmod(F.xxhash64("vector_id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    segment = lambda side: F.size(F.filter("at", lambda cut: cut < F.col(side)[F.col("curve")]))
    candidates = (
        placed.join(F.broadcast(bands), "band").select("*", F.posexplode("cuts").alias("curve", "at"))
        .select("vector_id", "vec_id", "embedding", "band", "curve", segment("c").alias("segment"), spread("blocks", 1).alias("block"), every("query_blocks").alias("query_block"))
    )
    asking = (
        queries.drop("band").crossJoin(F.broadcast(bands)).select("*", F.posexplode("cuts").alias("curve", "at")).withColumn("segment", segment("q"))
        .select("*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("segment") - REACH), F.least(F.size("at"), F.col("segment") + REACH))).alias("near"))
        .select(F.col("vector_id").alias("query"), F.col("embedding").alias("asked"), "band", "curve", F.col("near").alias("segment"), every("blocks").alias("block"), spread("query_blocks", 2).alias("query_block"))
    )
    group = ["band", "curve", "segment", "block", "query_block"]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "found": [], "first_id": [], "score": []})
        x, y = np.stack(left["asked"].to_numpy()), np.stack(right["embedding"].to_numpy())
        found, first_id = right["vector_id"].to_numpy(), right["vec_id"].to_numpy()
        keep = min(k + 1, len(y))
        rounding = 1e-12 * np.sqrt((x * x).sum(1) * (y * y).sum(1).max())
        out = []
        for start in range(0, len(x), 256):
            scores = x[start : start + 256] @ y.T
            best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            least = np.take_along_axis(scores, best, 1).min(1) - rounding[start : start + 256]
            for i in np.flatnonzero((scores >= least[:, None]).sum(1) > keep):  # ties at the last place
                tied = np.flatnonzero(scores[i] >= least[i])
                best[i] = tied[np.lexsort((first_id[tied], -(x[start + i] * y[tied]).sum(1)))[:keep]]
            query, best = np.repeat(np.arange(start, start + len(scores)), keep), best.ravel()
            exact = (x[query] * y[best]).sum(1)  # summed alike wherever a pair meets
            out.append(pd.DataFrame({"query": left["query"].to_numpy()[query], "found": found[best], "first_id": first_id[best], "score": exact}))
        return pd.concat(out)

    pairs = asking.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInPandas(compare, "query long, found long, first_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")  # a vector's smallest vec_id
    pairs = pairs.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    owners = few.select(F.col("vector_id").alias("found"), "vec_id")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = pairs.join(owners, "found").withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
    lists = lists.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(lists, F.col("vector_id") == F.col("query")).select("query_id", F.posexplode(others).alias("at", "row"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", "row.score")
    )
