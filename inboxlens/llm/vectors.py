"""Exact nearest vectors by inner product, with the threshold algorithm over sorted components."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import saved

BLOCK_ROWS = 16_384  # vectors that a task searches
QUERY_ROWS = 4_096  # queries that it answers
TOGETHER = 256  # queries that read the lists together
MOST = 10**38 - 1  # scores beyond this rank alike
FIRST_DEPTH = 32  # entries of each list that a search reads first


class SortedLists:
    """The vectors of a block, in the order in which its sorted components bring them up.

    Every component has two lists of all rows, from its largest value down and from its smallest
    up. A row comes up at the least depth that it has in any of them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        rows = len(ids)
        by_id = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[by_id], vectors[by_id]
        order = np.argsort(vectors, axis=0, kind="stable")
        self.rising = np.take_along_axis(vectors, order, axis=0)
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(rows)[:, None], axis=0)
        depth = np.minimum(rank, rows - 1 - rank).min(axis=1, initial=rows)
        self.place = np.argsort(depth, kind="stable")
        self.depth, self.vectors = depth[self.place], vectors[self.place]

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query, ties to smaller ids, without those of its own id.

        All queries read the lists together, ``FIRST_DEPTH`` entries at first and twice as many each
        time, and score the rows that come up. A query ends when its k-th best score is above what
        any row not yet seen can reach. Returns (query's position, id, score).
        """
        rows = len(self.ids)
        # Score and id in one number, so that no two rows of a query tie.
        best = np.full((len(queries), k), -np.inf, queries.dtype)
        open_, at, depth = np.arange(len(queries)), 0, FIRST_DEPTH
        while at < rows and len(open_):
            to = int(np.searchsorted(self.depth, depth)) if depth < rows else rows
            place, asking = self.place[at:to], queries[open_]
            marks = asking @ self.vectors[at:to].T * rows + (rows - 1 - place)
            marks[self.ids[place] == own_ids[open_, None]] = -np.inf
            marks = np.hstack([best[open_], marks])
            best[open_] = marks = np.partition(marks, -k, axis=1)[:, -k:]
            if to < rows:
                reach = (np.maximum(asking, 0) @ self.rising[rows - depth - 1]
                         + np.minimum(asking, 0) @ self.rising[depth])
                open_ = open_[marks[:, 0] < (reach + 1) * rows]
            at, depth = to, 2 * depth
        found, column = np.nonzero(best > -np.inf)
        marks = best[found, column]
        return found, self.ids[rows - 1 - (marks % rows).astype("i8")], marks // rows


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Components times 64, rounded down; shorter vectors end in zeros."""
    lengths = np.asarray(column.value_lengths())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype("f8") * 64)
    return rows


def _exact(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles if these hold every score times the number of rows, else as whole numbers."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    if largest * (len(vectors) + 1) < 2**53:
        return vectors, queries
    whole = np.vectorize(int, otypes=[object])
    return whole(vectors), whole(queries)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Components count as floor(64 * x), so scores are whole numbers and exact. The rows are
    dealt into even blocks; every block of queries searches every block of rows, and the best
    of each are merged. Returns (query_id, rank, vec_id, score), ties to the smaller id; fewer
    rows if there are fewer. A row is never compared with rows of its own id. Repeated rows count once. Rows without an
    id and vectors that are null or hold nulls or non-finite numbers take no part. Shorter
    vectors count as ending in zeros. Scores rank by up to 38 digits; those beyond 64 bits are
    returned as the nearest long.
    """
    fine = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = table.where(fine & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = saved(rows.distinct(), "vectors")
    count, asking, width = rows.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, groups = -(-count // BLOCK_ROWS) or 1, -(-asking // QUERY_ROWS) or 1

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    searched = rows.select("id", "vector", dealt(blocks).alias("block"), numbers(groups).alias("group"))
    queries = rows.where("asks").select("id", "vector", dealt(groups).alias("group"), numbers(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        made = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, asking = (t.column("id").to_numpy() for t in (left, right))
            vectors, wanted = _exact(*(_matrix(t.column("vector").combine_chunks(), width) for t in (left, right)))
            lists = SortedLists(ids, vectors)
            for at in range(0, len(asking), TOGETHER):
                own_ids = asking[at:at + TOGETHER]
                found, near, scores = lists.search(wanted[at:at + TOGETHER], own_ids, k)
                made["query_id"] += own_ids[found].tolist()
                made["vec_id"] += near.tolist()
                made["score"] += [min(max(int(s), -MOST), MOST) for s in scores]
        return pa.table([*(pa.array(made[name], pa.int64()) for name in ("query_id", "vec_id")),
                         pa.array(list(map(Decimal, made["score"])), pa.decimal128(38, 0))], names=list(made))

    found = (searched.groupBy("group", "block").cogroup(queries.groupBy("group", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score decimal(38, 0)"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id",
                    F.greatest(F.least("score", F.lit(2**63 - 1)), F.lit(-2**63)).cast("long").alias("score")))
