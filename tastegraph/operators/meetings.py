"""Requests meet the raters of their product, in cells that each fit one task.

A request (u, p) concerns every user v who rated p and shares a product with u.
There are very many such pairs, because a popular product has many requests and
many raters.  So the pairs never cross the network: requests and raters of a
product are dealt into blocks, every two blocks meet in a cell, and numpy adds up
a cell's pairs where they arise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Requests and raters of one product that share a cell side.
CELL_REQUESTS = 16_384
CELL_RATERS = 65_536
# Rows of small cells that are handled together, and shared products sorted at once.
SLICE_ROWS = 200_000
CHUNK = 250_000

RATER, ASKED, EARLIER = 0, 1, 2


@dataclass
class Meetings:
    """Some requests with the raters they meet in one cell.

    A pair is a request and a rater who share a product.  ``request``, ``rater``
    and ``count``, the number of shared products, have one item for each pair, in
    order.  ``asked`` and ``rated`` have one for each shared product of a pair, and
    ``order`` brings these into the order of pairs.
    """

    request: np.ndarray
    rater: np.ndarray
    count: np.ndarray
    order: np.ndarray
    asked: np.ndarray
    rated: np.ndarray
    x: np.ndarray
    y: np.ndarray
    shared_id: np.ndarray
    raters: np.ndarray
    dev: np.ndarray
    user_id: np.ndarray
    product_id: np.ndarray

    def shared(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The products shared by the pairs that a mask selects: number of the pair, asked and rated row."""
        order, count = self.order[np.repeat(pairs, self.count)], self.count[pairs]
        return np.repeat(np.arange(len(count)), count), self.asked[order], self.rated[order]

    def weights(self, pairs: np.ndarray) -> np.ndarray:
        """Pearson weight of the pairs that a mask selects, as ``stats.pearson_from_sums`` defines it."""
        n = self.count[pairs]
        pair, asked, rated = self.shared(pairs)
        x, y = self.x[asked], self.y[rated]
        with np.errstate(all="ignore"):
            sx, sy, sxy, sxx, syy = (np.bincount(pair, v, len(n)) for v in (x, y, x * y, x * x, y * y))
            c, vx, vy = n * sxy - sx * sy, n * sxx - sx * sx, n * syy - sy * sy
            weight = c / np.sqrt(vx * vy)
            weight = np.copysign(np.floor(np.abs(weight) * 1e9 + 0.5) / 1e9, weight)
            return np.where((c != 0) & (vx > 0) & (vy > 0) & np.isfinite(c) & np.isfinite(vx * vy), weight, 0.0)


def meet(
    asked: DataFrame, raters: DataFrame, requests: DataFrame, train: DataFrame, finish: Callable[[Meetings], dict], schema: pa.Schema
) -> DataFrame:
    """Apply ``finish`` to all meetings of requests and raters, and return its rows.

    ``asked`` has (product_id, shared_id, user_id, x, earlier): the products that a
    request's user rated.  Where ``earlier`` is true, raters of shared_id are left
    out instead.  ``raters`` has (product_id, shared_id, user_id, y, dev).
    """
    n_asked = requests.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_asked"))
    n_raters = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_raters"))
    blocks = n_asked.join(n_raters, "product_id").select(
        "product_id", F.ceil(F.col("n_asked") / CELL_REQUESTS).alias("rows"), F.ceil(F.col("n_raters") / CELL_RATERS).alias("columns")
    )
    # Few products need more than one cell, so this table is small whatever the input.
    blocks = F.broadcast(blocks.filter("rows > 1 or columns > 1"))

    def in_cells(side: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("user_id"), F.coalesce(own, F.lit(1)))
        other_block = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1))
        placed = side.join(blocks, "product_id", "left").withColumn("_own", own_block).withColumn("_other", other_block)
        row, column = ("_own", "_other") if own == "rows" else ("_other", "_own")
        cell = (F.col(row) * F.coalesce("columns", F.lit(1)) + F.col(column)).cast("int").alias("cell")
        return placed.select("product_id", cell, "shared_id", "kind", "user_id", "rating", "dev")

    kind = F.when(F.col("earlier"), EARLIER).otherwise(ASKED).cast("byte").alias("kind")
    asked = asked.select("product_id", "shared_id", kind, "user_id", F.col("x").alias("rating"), F.lit(None).cast("double").alias("dev"))
    raters = raters.select("product_id", "shared_id", F.lit(RATER).cast("byte").alias("kind"), "user_id", F.col("y").alias("rating"), "dev")
    both = in_cells(asked, "rows", "columns").unionByName(in_cells(raters, "columns", "rows"))
    dealt = both.repartition("product_id", "cell").sortWithinPartitions("product_id", "cell", "shared_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            for meetings in met(rows):
                yield pa.RecordBatch.from_pydict(finish(meetings), schema=schema)

    return dealt.mapInArrow(run, from_arrow_schema(schema))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Sorted rows in slices that end where a cell ends."""
    held, n, last = [], 0, None

    def joined() -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(held)
        return {name: table[name].to_numpy() for name in table.column_names}

    for batch in batches:
        if not batch.num_rows:
            continue
        product, cell = (batch.column(name).to_numpy() for name in ("product_id", "cell"))
        before = np.flatnonzero((product != product[-1]) | (cell != cell[-1]))
        start = before[-1] + 1 if len(before) else 0
        if start:
            held.append(batch.slice(0, start))
            n += start
        if n >= SLICE_ROWS and (start or last != (product[0], cell[0])):
            yield joined()
            held, n = [], 0
        held.append(batch.slice(start))
        n += batch.num_rows - start
        last = product[-1], cell[-1]
    if held:
        yield joined()


def met(rows: dict[str, np.ndarray]) -> Iterator[Meetings]:
    """The meetings in whole cells, some requests at a time."""
    changes = [np.diff(rows[name], prepend=rows[name][0]) != 0 for name in ("product_id", "cell", "shared_id")]
    cell = np.cumsum(changes[0] | changes[1])
    group = np.cumsum(changes[0] | changes[1] | changes[2])
    rated, asked = np.flatnonzero(rows["kind"] == RATER), np.flatnonzero(rows["kind"] != RATER)
    begin, end = (np.searchsorted(group[rated], group[asked], side) for side in ("left", "right"))
    asked, begin, n = asked[end > begin], begin[end > begin], (end - begin)[end > begin]
    if not len(asked):
        return

    # Number the raters and requests of each cell.
    users, code = np.unique(rows["user_id"], return_inverse=True)
    code = cell * len(users) + code
    raters, sample, rater = np.unique(code[rated], return_index=True, return_inverse=True)
    order = np.argsort(code[asked], kind="stable")
    asked, begin, n = asked[order], begin[order], n[order]
    requests, first_row = np.unique(code[asked], return_index=True)
    own = np.minimum(np.searchsorted(raters, requests), len(raters) - 1)
    own_rated = raters[own] == requests
    x, y = rows["rating"][asked], rows["rating"][rated]
    earlier, shared_id, dev = rows["kind"][asked] == EARLIER, rows["shared_id"][asked], rows["dev"][rated][sample]
    rater_ids, first_row = users[raters % len(users)], np.append(first_row, len(asked))
    size = np.cumsum(np.add.reduceat(n, first_row[:-1]))
    bits = len(raters).bit_length()

    start = 0
    while start < len(requests):
        stop = max(start + 1, np.searchsorted(size, (size[start - 1] if start else 0) + CHUNK, "right"))
        some, mine = slice(start, stop), slice(first_row[start], first_row[stop])
        times = n[mine]
        item = np.repeat(np.arange(len(times)), times)
        place = np.arange(len(item)) + np.repeat(begin[mine] - (np.cumsum(times) - times), times)
        request = np.repeat(np.arange(stop - start) << bits, np.diff(first_row[start : stop + 1]))

        # Few raters share a product with a request, so sorting finds its pairs faster than counting for every rater.
        item_bits = len(item).bit_length()
        order = np.sort((request[item] | rater[place]) << item_bits | np.arange(len(item)))
        pair, order = order >> item_bits, order & ((1 << item_bits) - 1)
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        pair, count = pair[first], np.diff(first, append=len(pair))
        request, met_rater = pair >> bits, pair & ((1 << bits) - 1)
        left_out = np.zeros(len(pair), bool)
        if own_rated[some].any():
            left_out = np.where(own_rated[some], own[some], -1)[request] == met_rater
        if earlier[mine].any():
            left_out |= np.logical_or.reduceat(earlier[mine][item[order]], first)
        if left_out.any():
            order = order[np.repeat(~left_out, count)]
            request, met_rater, count = request[~left_out], met_rater[~left_out], count[~left_out]

        yield Meetings(
            request, met_rater, count, order, item, place, x[mine], y, shared_id[mine], rater_ids, dev,
            users[requests[some] % len(users)], rows["product_id"][asked[first_row[start:stop]]],
        )
        start = stop


STEPS = float(1 << 40)
TERMS = pa.schema(
    [("user_id", pa.int64()), ("product_id", pa.int64()), ("n_neighbors", pa.int64())]
    + [(f"{name}_{part}", kind) for name in ("den", "dev") for part, kind in (("whole", pa.float64()), ("steps", pa.int64()))]
)
WEIGHTS = pa.schema([("user_id", pa.int64()), ("neighbor_id", pa.int64()), ("n_common", pa.int64()), ("weight", pa.float64())])
SHARED = pa.schema(
    [("user_id", pa.int64()), ("neighbor_id", pa.int64()), ("product_id", pa.int64()), ("x", pa.float64()), ("y", pa.float64())]
)


def request_terms(rho: float | None) -> Callable[[Meetings], dict]:
    """Per request: its neighbours, and the sums of |w| and w * dev in whole parts and 2^-40 steps.

    A single shared product gives weight 0, so only pairs with more are weighed.
    Whole parts add up exactly below 2^53, and steps as integers, so the sums
    don't depend on the order of rows.
    """

    def finish(m: Meetings) -> dict:
        several = m.count > 1
        request, w = m.request[several], m.weights(several)
        if rho is not None:
            w = w * np.abs(w) ** (rho - 1)
        with np.errstate(all="ignore"):
            term = w * m.dev[m.rater[several]]
        finite = np.isfinite(term)
        request, w, term = request[finite], np.abs(w[finite]), term[finite]
        ends = np.searchsorted(request, np.arange(len(m.user_id) + 1))
        out = {"user_id": m.user_id, "product_id": m.product_id, "n_neighbors": np.bincount(m.request, minlength=len(m.user_id))}
        for name, value in (("den", w), ("dev", term)):
            whole = np.rint(value)
            steps = np.append(0, np.cumsum(((value - whole) * STEPS).astype(np.int64)))
            out |= {f"{name}_whole": np.bincount(request, whole, len(m.user_id)), f"{name}_steps": np.diff(steps[ends])}
        return out

    return finish


def pair_weights(m: Meetings) -> dict:
    """Every pair of users with its shared products and Pearson weight."""
    weight, several = np.zeros(len(m.count)), m.count > 1
    weight[several] = m.weights(several)
    return {"user_id": m.user_id[m.request], "neighbor_id": m.raters[m.rater], "n_common": m.count, "weight": weight}


def shared_products(m: Meetings) -> dict:
    """Every product that a pair of users shares, with both ratings."""
    pair, asked, rated = m.shared(np.ones(len(m.count), bool))
    users = {"user_id": m.user_id[m.request[pair]], "neighbor_id": m.raters[m.rater[pair]]}
    return users | {"product_id": m.shared_id[asked], "x": m.x[asked], "y": m.y[rated]}
