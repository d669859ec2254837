"""Near-duplicate vectors from a pruned neighbour graph built on overlapping shards.

Vectors are split into shards around pivots, each vector in the shard of its nearest one and
in a second one that its links may reach.  Every shard links its vectors to varied close
neighbours; a vector's lists from all its shards are united.  A greedy search from the
shard's medoid then brings each vector to its surroundings, and widens there over all
neighbours that are similar enough.  A shard returns each vector's number of links and one
link towards its group, not the pairs.

Pivots that are similar to each other share one shard, so that a group of similar vectors
stays together however large it is.  A large shard that pivots do not divide is dealt into
blocks, and all pairs of its vectors are compared, one pair of blocks in each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.storage import stored
from eddy.llm.vectors import usable
from eddy.session import ship_package

#: A larger shard is split again, around this many pivots at most.
SHARD_ROWS, PIVOTS = 2_000, 1_024
#: Rows of a shard that one task at most gives to pivots, and rows compared with them at once.
SPLIT_ROWS, SPLIT_STEP = 20_000, 1_000
#: Rows of a block, of those shards that no longer split.
BLOCK_ROWS = 4_000
#: Neighbours looked at and kept for a vector in a shard, steps that a search goes on at least, and its width.
CANDIDATES, DEGREE, BEAM = 64, 16, 12
#: Random neighbours kept for a vector among those that it links with.
IN_RANGE = 8
#: Pairs of vectors compared at once.
PAIRS = 100_000
#: A neighbour is dropped if one kept before is closer to it by this factor than the vector itself.
ALPHA = 1.2


def neighbour_lists(x: np.ndarray, rng: np.random.Generator, least: float) -> np.ndarray:
    """Row numbers of up to ``DEGREE`` varied neighbours of each unit vector; -1 fills the rest.

    ``IN_RANGE`` random ones with cosine ``least`` or more follow: a tight cluster fills the
    other places with its own members, and would have no link to similar vectors around it.
    """
    n = len(x)
    apart = 1 - x @ x.T
    np.fill_diagonal(apart, np.inf)
    near = np.argpartition(apart, min(CANDIDATES, n - 1), axis=1)[:, :CANDIDATES] if n > 1 else np.zeros((n, 0), int)
    pool = np.concatenate([near, rng.integers(0, n, (n, CANDIDATES // 4))], axis=1)
    own = np.arange(n)
    order = np.where(apart <= 1 - least, rng.random((n, n), dtype=np.float32), np.inf)
    around = np.argpartition(order, min(IN_RANGE, n - 1), axis=1)[:, :IN_RANGE]
    around[np.isinf(order[own[:, None], around])] = -1
    cost = apart[own[:, None], pool]
    kept = np.full((n, DEGREE), -1)
    for i in range(DEGREE):
        best = np.argmin(cost, axis=1)
        open_ = np.isfinite(cost[own, best])
        pick = pool[own, best]
        kept[open_, i] = pick[open_]
        covered = ALPHA * apart[pick[:, None], pool] <= cost
        cost[covered] = np.inf
        cost[own, best] = np.inf
        cost[pool == pick[:, None]] = np.inf
    return np.concatenate([kept, around], axis=1)


def reach_all(x: np.ndarray, lists: list[np.ndarray], start: int) -> None:
    """Add links until a walk from ``start`` can reach every vector."""
    seen = np.zeros(len(x), dtype=bool)
    frontier = np.array([start])
    while True:
        while len(frontier):
            seen[frontier] = True
            ahead = np.unique(np.concatenate([lists[i] for i in frontier]))
            frontier = ahead[~seen[ahead]]
        missing = np.flatnonzero(~seen)
        if not len(missing):
            return
        inside = np.flatnonzero(seen)
        closest = inside[np.argmax(x[inside] @ x[missing[0]])]
        lists[closest] = np.append(lists[closest], missing[0])
        lists[missing[0]] = np.append(lists[missing[0]], closest)
        frontier = missing[:1]


def search(x: np.ndarray, lists: list[np.ndarray], start: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with cosine ``least`` or more, as met by searches for every row at once."""
    n = len(x)
    table = np.full((n, max(map(len, lists), default=0) + 1), start)
    for i, own in enumerate(lists):
        table[i, :len(own)] = own
    rows = np.arange(n)
    seen = np.zeros((n, n), dtype=bool)
    seen[:, start] = True
    beam, done = np.full((n, BEAM), start), np.ones((n, BEAM), dtype=bool)
    score = np.full((n, BEAM), -np.inf)
    score[:, 0], done[:, 0] = x @ x[start], False
    found = [np.stack([rows, np.full(n, start)])[:, score[:, 0] >= least]]

    def look(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        cos = np.concatenate([np.zeros(0)] + [np.einsum("ij,ij->i", x[a[i:i + PAIRS]], x[b[i:i + PAIRS]])
                                              for i in range(0, len(a), PAIRS)])
        found.append(np.stack([a, b])[:, cos >= least])
        return cos

    while not done.all():
        active = np.flatnonzero(~done.all(axis=1))
        pick = np.argmax(np.where(done[active], -np.inf, score[active]), axis=1)
        done[active, pick] = True
        ahead = table[beam[active, pick]]
        fresh = ~seen[active[:, None], ahead]
        seen[active[:, None], ahead] = True
        a, b = np.repeat(active, fresh.sum(axis=1)), ahead[fresh]
        cos = np.full(ahead.shape, -np.inf)
        cos[fresh] = look(a, b)
        every = np.concatenate([score[active], cos], axis=1)
        top = np.argpartition(-every, BEAM - 1, axis=1)[:, :BEAM]
        at = np.arange(len(active))[:, None]
        score[active] = every[at, top]
        beam[active] = np.concatenate([beam[active], ahead], axis=1)[at, top]
        done[active] = np.concatenate([done[active], ~fresh], axis=1)[at, top]
    ring = np.concatenate([*found, np.stack([rows, rows])], axis=1)  # a row's own neighbours count even if no walk met it
    found = [ring]
    while ring.shape[1]:  # widen over all neighbours of what is similar
        grown = len(found)
        for part in np.array_split(ring, ring.shape[1] * table.shape[1] // (20 * PAIRS) + 1, axis=1):
            a, b = np.repeat(part[0], table.shape[1]), table[part[1]].ravel()
            fresh = ~seen[a, b]
            a, b = np.divmod(np.unique(a[fresh] * n + b[fresh]), n)
            seen[a, b] = True
            look(a, b)
        ring = np.concatenate(found[grown:], axis=1)
    a, b = np.concatenate(found, axis=1)
    return a[a != b], b[a != b]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def _medoid(x: np.ndarray) -> int:
    return int(np.argmax(x @ x.sum(axis=0)))


def _build(least: float):
    def run(table: pa.Table) -> pa.Table:
        x, ids = _matrix(table), table.column("id").to_numpy()
        kept = neighbour_lists(x, np.random.default_rng(len(x)), least)
        a, b = np.nonzero(kept >= 0)
        links = np.stack([a, kept[a, b]])
        back = links[::-1, np.argsort(links[1], kind="stable")]  # both ways, but a vector that many choose keeps a few
        nth = np.arange(back.shape[1]) - np.searchsorted(back[0], back[0])
        links = np.concatenate([links, back[:, nth < DEGREE]], axis=1)
        return pa.table([ids[links[0]], ids[links[1]]], names=["id", "neighbour"])

    return run


def shared_before(homes: list[list[int]], others: list[list[int]], shard: int) -> np.ndarray:
    """Which rows also meet which ``others`` in a shard with a smaller number, where the pair counts instead."""
    numbers = {home: j for j, home in enumerate(sorted({home for own in homes for home in own if home < shard}))}

    def member(rows: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(rows), len(numbers)), dtype=np.float32)
        for i, own in enumerate(rows):
            out[i, [numbers[home] for home in own if home in numbers]] = 1
        return out

    return member(homes) @ member(others).T > 0


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first one that links lead to; ``a`` and ``b`` hold every link both ways."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def _search(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x, ids = _matrix(table), table.column("id").to_numpy()
        lists = []
        for near in table.column("near").to_pylist():
            at = np.minimum(np.searchsorted(ids, near or []), len(ids) - 1)
            lists.append(at[ids[at] == (near or [])])
        start = _medoid(x)
        reach_all(x, lists, start)
        linked = np.zeros((len(x), len(x)), dtype=bool)
        linked[search(x, lists, start, least)] = True
        linked |= linked.T
        homes = table.column("homes").to_pylist()
        linked &= ~shared_before(homes, homes, table.column("shard")[0].as_py())
        a, b = np.nonzero(linked)
        others = np.bincount(a, table.column("copies").to_numpy()[b], minlength=len(x)).astype(np.int64)
        rows = np.flatnonzero(others)
        return pa.table([ids[rows], others[rows], ids[smallest_reachable(len(x), a, b)[rows]]],
                        names=["id", "others", "first_linked"])

    return run


def smallest_linked(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, for the rows (ids ``a``) and the columns (ids ``b``) of a link matrix."""
    first_a, first_b = a.copy(), b.copy()
    open_a, open_b = linked.any(axis=1), linked.any(axis=0)
    while open_a.any():
        rows, walked = np.array([np.argmax(open_a)]), []
        while len(rows):
            open_a[rows] = False
            columns = np.flatnonzero(linked[rows].any(axis=0) & open_b)
            open_b[columns] = False
            walked.append((rows, columns))
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & open_a)
        rows, columns = (np.concatenate(x) for x in zip(*walked))
        first_a[rows] = first_b[columns] = min(a[rows].min(), b[columns].min())
    return first_a, first_b


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        block = table.column("block").to_numpy()
        one, two = (table.filter(pa.array(block == b)) for b in (low, high))
        x, y = _matrix(one), _matrix(two)
        linked = np.zeros((len(x), len(y)), dtype=bool)
        if linked.size:
            step = max(1, 20 * PAIRS // len(y))
            for i in range(0, len(x), step):
                linked[i:i + step] = x[i:i + step] @ y.T >= least
            linked &= ~shared_before(one.column("homes").to_pylist(), two.column("homes").to_pylist(),
                                     table.column("shard")[0].as_py())
        if low == high:
            np.fill_diagonal(linked, False)
        ids = [t.column("id").to_numpy() for t in (one, two)]
        others = [linked @ two.column("copies").to_numpy(), linked.T @ one.column("copies").to_numpy()]
        sides = list(zip(ids, others, smallest_linked(linked, *ids)))[:1 if low == high else 2]
        return pa.table([np.concatenate([side[i][side[1] > 0] for side in sides]) for i in range(3)],
                        names=["id", "others", "first_linked"])

    return run


def block_links(rows: DataFrame, least: float) -> DataFrame:
    """``links`` of the vectors in shards of several ``blocks``: every pair of a shard is compared."""
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", every)
             .select("shard", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "id", "v", "copies", "homes"))
    return pairs.groupBy("shard", "low", "high").applyInArrow(_compare(least), "id long, others long, first_linked long")


def one_shard(vectors: DataFrame) -> DataFrame:
    """All vectors of the same length in one shard of several blocks."""
    sizes = vectors.groupBy("dim").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks"))
    return vectors.join(sizes, "dim").withColumn("shard", F.col("dim").cast("long"))


def nearest_places(x: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector the place of its nearest pivot, and a second place or -1.

    Pivots that links join are one place.  The second place is the nearest one that a link of
    the vector can lead to, that is across the plane halfway between the two pivots.
    """
    place = smallest_reachable(len(pivots), *np.nonzero(pivots @ pivots.T >= least))
    if len(np.unique(place)) < 3:  # two places would both get every vector
        return np.zeros(len(x), dtype=int), np.full(len(x), -1)
    across = np.sqrt(2 - 2 * least) * np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0)) + 1e-9
    one, two = [], []
    for i in range(0, len(x), SPLIT_STEP):
        cos = x[i:i + SPLIT_STEP] @ pivots.T
        first = np.argmax(cos, axis=1)
        reached = (place != place[first][:, None]) & (np.max(cos, axis=1)[:, None] - cos <= across[first])
        second = np.argmax(np.where(reached, cos, -np.inf), axis=1)
        one.append(place[first])
        two.append(np.where(reached.any(axis=1), place[second], -1))
    return np.concatenate(one), np.concatenate(two)


def _divide(least: float, columns: list[str]):
    """Copy the rows of a shard into the new shards at their ``nearest_places``; without pivots all stay together."""
    def run(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        n = rows.num_rows
        first, second = np.zeros(n, dtype=int), np.full(n, -1)
        if n and pivots.num_rows:
            first, second = nearest_places(_matrix(rows), _matrix(pivots.sort_by("at")), least)
        again = np.flatnonzero(second >= 0)
        places = np.concatenate([first, second[again]]).tolist()
        rows = rows.take(pa.array(np.concatenate([np.arange(n), again])))
        old = rows.column("shard").to_pylist()
        shard = pa.array([hash((s, place)) for s, place in zip(old, places)], pa.int64())
        return rows.select(columns).append_column("shard", shard).append_column("parent", rows.column("size"))

    return run


def shards(vectors: DataFrame, least: float) -> DataFrame:
    """``id`` and unit vector ``v`` with a ``shard``, each vector in one or more of ``SHARD_ROWS`` rows or so.

    Pivots are members of the shard that is split, picked by a hash of the id; there are
    ``PIVOTS`` at most.  ``nearest_places`` says where the vectors go.  A shard that keeps
    more than half of the rows it was split from is not split again: copying its rows into
    ever more shards would cost more than comparing them all.  ``blocks`` is into how many
    blocks it is to be dealt, and 0 for small shards.
    """
    placed = vectors.withColumn("shard", F.col("dim").cast("long")).withColumn("parent", F.lit(None).cast("long"))
    done = None
    while True:
        sizes = placed.groupBy("shard").agg(F.count("*").alias("count"), F.max("parent").alias("parent"))
        tight = F.coalesce(F.col("count") > F.col("parent") / 2, F.lit(False))
        blocks = F.when(F.col("count") <= SHARD_ROWS, 0).when(tight, F.ceil(F.col("count") / BLOCK_ROWS)).cast("long")
        sizes = stored(sizes.select("shard", "count", blocks.alias("blocks")), "shard-sizes")
        ready = placed.drop("parent").join(sizes.where("blocks is not null").select("shard", "blocks"), "shard")
        done = ready if done is None else done.unionByName(ready)
        sizes = sizes.where("blocks is null").select("shard", "count")
        if sizes.isEmpty():
            return done
        wanted = F.least(F.lit(PIVOTS), F.ceil(F.col("count") * 3 / SHARD_ROWS))
        parts = F.ceil(F.col("count") / SPLIT_ROWS).cast("long")
        every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        draw = Window.partitionBy("shard").orderBy("draw", "id")
        rows = placed.drop("parent").join(sizes.withColumn("parts", parts), "shard")
        pivots = (rows.withColumn("draw", F.xxhash64("id", "shard"))
                  .where(F.pmod("draw", F.greatest(F.lit(1), F.floor(F.col("count") / (4 * wanted)))) == 0)
                  .withColumn("at", F.row_number().over(draw)).where(F.col("at") <= wanted)
                  .select(F.col("shard").alias("home"), every_part, "at", F.col("v").alias("v")))
        rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumnRenamed("count", "size").drop("parts")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
        split = rows.groupBy("shard", "part").cogroup(pivots.groupBy("home", "part")).applyInArrow(
            _divide(least, vectors.columns), f"{fields}, shard long, parent long")
        placed = stored(split, "vector-shards")


def links(vectors: DataFrame, least: float, exact: bool = False) -> DataFrame:
    """Links of unit vectors (``id``, ``v``, ``dim``, ``copies``) with cosine ``least`` or more, summed up per shard.

    Returns ``id``, ``others`` (copies of the vectors linked with it) and ``first_linked`` (the
    smallest id that links inside the shard lead to), so rows grow with the vectors and not with
    the pairs in a group.  A pair that meets in several shards counts in one of them.
    ``exact`` compares all pairs.
    """
    if exact:
        return block_links(one_shard(vectors).withColumn("homes", F.array("shard")), least)
    placed = stored(shards(vectors, least), "vector-shards")
    small = placed.where("blocks = 0")
    near = (small.groupBy("shard").applyInArrow(_build(least), "id long, neighbour long")
            .groupBy("id").agg(F.collect_set("neighbour").alias("near")))
    homes = placed.groupBy("id").agg(F.collect_set("shard").alias("homes"))
    found = (small.join(homes, "id").join(near, "id", "left").select("shard", "id", "v", "copies", "homes", "near")
             .groupBy("shard").applyInArrow(_search(least), "id long, others long, first_linked long"))
    large = placed.where("blocks > 0")
    return found if large.isEmpty() else found.union(block_links(large.join(homes, "id"), least))


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, vector ``v`` of length 1 and its ``dim``, of the rows that can link with others."""
    # One-element arrays hold the vector and its norm, so that neither is computed again for every component.
    doubles = F.when(usable(vector_col), F.transform(vector_col, lambda x: x.cast("double")))
    unit = F.transform(F.array(doubles), lambda v: F.transform(
        F.array(F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))),
        lambda norm: F.when((norm > 0) & (norm < float("inf")), F.transform(v, lambda x: x / norm)))[0])[0]
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), unit.alias("v"))
    return rows.where("id is not null and v is not null").select("id", "v", F.size("v").alias("dim"))


def recall(vectors: DataFrame, found: DataFrame, least: float = 0.95, id_col: str = "vec_id",
           vector_col: str = "embedding", queries: int = 256, links: int = 100, max_queries: int = 4096) -> float:
    """Share of the true links that ``near_duplicates`` counted, for vectors picked by a hash of their ids.

    The picked vectors are compared with all others: ``queries`` of them, and four times as many
    each time until they have ``links`` true links, or ``max_queries`` have been picked.  1.0 if
    even these have none.
    """
    ship_package(vectors.sparkSession)
    unit = unit_vectors(vectors, id_col, vector_col).dropDuplicates(["id"])
    counted = found.select(F.col(id_col).alias("id"), "n_links").dropDuplicates(["id"])
    drawn = unit.orderBy(F.xxhash64("id"), "id").limit(max(queries, max_queries)).select("id", "v").collect()
    true = seen = start = 0
    while start < len(drawn) and true < links:
        picked = [(r["id"], np.array(r["v"])) for r in drawn[start:queries]]
        sums = (unit.mapInArrow(_true_links(picked, least), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
                .join(counted, "id").agg(F.sum("links").alias("true"), F.sum("n_links").alias("counted")).first())
        true, seen = true + (sums["true"] or 0), seen + (sums["counted"] or 0)
        start, queries = queries, 4 * queries
    return seen / true if true else 1.0


def _true_links(picked: list[tuple[int, np.ndarray]], least: float):
    """Count the links of each picked vector with the vectors of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(picked), dtype=np.int64)
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                x, ids = _matrix(pa.table(own)), own.column("id").to_numpy()
                for i, (id_, v) in enumerate(picked):
                    if len(v) == dim:
                        links[i] += np.count_nonzero((x @ v >= least) & (ids != id_))
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in picked], pa.int64()), pa.array(links)], ["id", "links"])

    return count


def near_duplicates(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", exact: bool = False) -> DataFrame:
    """Links between vectors with cosine ``least`` or more, and their groups.

    Returns one row per input row: the id under its own name, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (id = component_id).  No pair below ``least`` is linked; some above it may be
    missed; ``recall`` measures how many.  ``exact`` misses none: it compares all pairs, so
    its time grows with the square of the rows.  Equal vectors are searched once and all linked.  Vectors that
    are null, empty or zero, or hold null or non-finite components, link with nothing; those
    of different length neither.  Rows that repeat an id and its vector count as one.  A null id stays null and alone.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    unit = unit_vectors(vectors, id_col, vector_col)
    unit = stored(unit.withColumn("same", F.xxhash64("v")), "unit-vectors")
    # Rows that repeat an id and its vector are one vector.
    classes = unit.dropDuplicates(["id", "same"]).groupBy("same", "v", "dim").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    found = stored(links(classes.select(F.col("first").alias("id"), "v", "dim", "copies"), least, exact), "vector-links")
    linked = found.groupBy(F.col("id").alias("first")).agg(F.sum("others").alias("others"))
    groups = components(found.select(F.col("id").alias("a"), F.col("first_linked").alias("b")))
    facts = (classes.join(linked, "first", "left")
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("same", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    placed = unit.join(facts, ["same", "v"]).select("id", "n_links", "component_id").dropDuplicates(["id"])
    component = F.coalesce("component_id", "id")
    return vectors.select(F.col(id_col).cast("long").alias("id")).join(placed, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
