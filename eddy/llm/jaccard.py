"""Exact Jaccard join of documents on word shingles, with token-combination prefixes.

Two texts that are similar enough differ in few shingles, so the first few shingles of
each, in one order for all texts, must overlap.  The order puts rare shingles first.  Rare
shingles are indexed alone; frequent ones in pairs, for which the prefix is extended so
that an overlap of a pair stays certain.

The index is built twice.  The first time it counts only shingles whose hash lies in a
fixed share of the hash range, which keeps the shuffles small and drops the texts that
resemble no other.  The second time it counts all shingles of the texts that are left.
Every candidate is then verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.shingles import mix, shingle_sets
from eddy.llm.storage import stored
from eddy.session import ship_package

#: A shingle in more texts than this is indexed in pairs.
FREQUENT = 256


def errors(n: int, percent: int) -> int:
    """How many members of a set of ``n`` a set similar to it can lack."""
    return n - -(-percent * n // 100)


def level(n: int, percent: int) -> int:
    """Size level: sets that are similar enough lie on the same or on neighbouring levels."""
    return int(math.log(n) / -math.log(percent / 100) + 1e-9)


def pair_groups(lvl: int, percent: int) -> int:
    """Groups that the frequent shingles of a level are dealt to; pairs form within a group."""
    return max(1, errors(int((100 / percent) ** lvl), percent) // 3)


ALL_COUNTED = 2**63 - 1
#: 64-bit words of a set's parity bitmap.  Two sets differ in at least as many members as their bitmaps in bits.
WORDS = 8


def counted_below(percent: int) -> int:
    """For the first index: shingle hashes below this are counted; the others follow them, by hash."""
    return min(ALL_COUNTED, int(-(2**63) + (1.6 * (1 - percent / 100) + 0.01) * 2**64))


def _summaries(k: int, percent: int, bound: int):
    """Per text: set size, digest of the set, its first members by hash, and its parity bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            for first, members, offsets in shingle_sets(batch.column(1), k):
                sizes = np.diff(offsets)
                low = np.concatenate([[0], np.cumsum(members < bound)])
                low = low[offsets[1:]] - low[offsets[:-1]]
                lack = sizes - -(-percent * sizes // 100)
                head = np.minimum(sizes, np.maximum(low, 2 * lack + 4))
                digests = [blake2b(members[s:e].tobytes(), digest_size=16).digest() if e > s else None
                           for s, e in zip(offsets[:-1], offsets[1:])]
                parity = [np.packbits(np.bincount(members[s:e] & (64 * WORDS - 1), minlength=64 * WORDS) & 1)
                          for s, e in zip(offsets[:-1], offsets[1:])]
                bits = pa.array(np.concatenate(parity).view(np.int64), pa.int64())
                ends = np.concatenate([[0], np.cumsum(head)])
                at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], head)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(low, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(members[at], pa.int64())),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * WORDS, pa.int32()), bits)],
                    ["id", "n", "digest", "low", "head", "bits"])

    return run


def _signatures(percent: int, bound: int):
    """Index entries of each text from its shared shingles, rare ones first."""

    def one(n: int, low: int, tokens: np.ndarray, counts: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
        inside = tokens < bound
        order = np.lexsort((tokens, np.where(inside, counts, 0), ~inside))
        tokens, counts, inside = tokens[order], counts[order], inside[order]
        need = errors(n, percent) + 1
        alone = low - int(inside.sum())  # counted shingles that no other text has: they come first
        found: set[tuple[int, int]] = set()
        if alone >= need:
            return alone, []
        own = level(n, percent)
        for lvl in (own, own + 1):
            groups, covered, dealt = pair_groups(lvl, percent), alone, {}
            for t, c, counted in zip(tokens.tolist(), counts.tolist(), inside.tolist()):
                if covered >= need:
                    break
                if counted and c > FREQUENT:
                    group = dealt.setdefault(t % groups, [])
                    covered += bool(group)
                    group.append(t)
                else:
                    covered += 1
                    found.add((lvl - own, hash((lvl, t))))
            for group in dealt.values():
                found.update((lvl - own, hash((lvl, *sorted(pair)))) for pair in combinations(group, 2))
        return alone, list(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, low, shared = (batch.column(i) for i in range(4))
            entries = shared.flatten()
            counts, tokens = (entries.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            ends = np.concatenate([[0], np.cumsum(shared.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
            out = [one(a, b, tokens[s:e], counts[s:e])
                   for a, b, s, e in zip(n.to_pylist(), low.to_pylist(), ends[:-1], ends[1:])]
            entry = pa.struct([("above", pa.int32()), ("signature", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [ids, n, pa.array([x for x, _ in out], pa.int64()),
                 pa.array([[{"above": u, "signature": v} for u, v in x] for _, x in out], pa.list_(entry))],
                ["id", "n", "alone", "signatures"])

    return run


def _whole_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, members, offsets in shingle_sets(batch.column(1), k):
                sets = [members[s:e].tobytes() for s, e in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["id", "members"])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(z.as_buffer(), dtype=np.int64) for z in (x, y))
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return run


def verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough. ``texts``: ``id``, ``text``."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = texts.join(ids, "id", "left_semi").mapInArrow(_whole_sets(k), "id long, members binary")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b").select("a", "b", "x", "y"))
    return both.mapInArrow(_similar(percent), "a long, b long")


def summarised(texts: DataFrame, k: int, percent: int, bound: int) -> DataFrame:
    """Shingle sets in short: ``id``, size ``n``, ``digest``, ``head`` with ``low`` counted members, and ``bits``."""
    return texts.mapInArrow(_summaries(k, percent, bound),
                            "id long, n long, digest binary, low long, head array<long>, bits array<long>")


def signature_table(summaries: DataFrame, representatives: DataFrame, percent: int, bound: int) -> DataFrame:
    """Index entries of the representatives: ``id``, ``n``, ``alone`` (shingles no other has), ``signature``.

    ``above`` is 1 for entries on the level above the text's own, where it meets larger texts only.
    """
    tokens = summaries.where("n > 1").select("id", F.explode("head").alias("t"))
    repeated = tokens.groupBy("t").count().where("count > 1").select("t")
    shared = stored(tokens.join(repeated, "t").join(representatives, "id", "left_semi"), "shared-shingles")
    counts = shared.groupBy("t").count().where("count > 1")
    texts = shared.join(counts, "t").groupBy("id").agg(F.collect_set(F.struct("count", "t")).alias("shared"))
    sizes = summaries.where("n > 1").select("id", "n", "low").dropDuplicates(["id"])
    return (texts.join(sizes, "id").select("id", "n", "low", "shared")
            .mapInArrow(_signatures(percent, bound), "id long, n long, alone long, signatures array<struct<above:int,signature:long>>")
            .select("id", "n", "alone", F.inline("signatures")))


def links_and_components(index: DataFrame, bitmaps: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Components of the similar pairs among the texts of a signature table.

    First every text is compared with one hub of each signature it has, the text with the
    smallest share of shingles of its own.  That joins most large groups at linear cost.
    Then all pairs that share a signature but not yet a component are compared, unless their
    sizes, the shingles that only one text has, or the bitmaps already rule a link out.

    ``slack`` says how many shingles of its own a text could still have.  Two texts link only if
    their slacks add up to 0 or more, so one of them must have some: pages of one template with
    too much text of their own are never paired with each other, however many there are.
    """
    slack = F.expr(f"{100 - percent} * n - {100 + percent} * alone")

    def possible(x: str, y: str) -> str:
        return (f"100 * least(n{x}, n{y}) >= {percent} * greatest(n{x}, n{y}) and "
                f"{100 + percent} * (alone{x} + alone{y}) <= {100 - percent} * (n{x} + n{y})")

    hubs = (index.groupBy("signature")
            .agg(F.count("*").alias("texts"), F.min(F.struct(F.expr("alone / n"), "id", "n", "alone")).alias("hub"))
            .where("texts > 1").select("signature", *(F.col(f"hub.{c}").alias(f"{c}_hub") for c in ("id", "n", "alone"))))
    near_hub = stored(index.join(hubs, "signature").where("id <> id_hub").where(possible("", "_hub"))
                      .select(F.least("id", "id_hub").alias("a"), F.greatest("id", "id_hub").alias("b")).distinct(),
                      "hub-pairs")
    links = stored(verified(near_hub, texts, k, percent), "hub-links")
    found = components(links)
    placed = (index.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("signature", "above", "id", "n", "alone", F.coalesce("component", "id").alias("part"), slack.alias("slack")))
    split = placed.groupBy("signature").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.max("slack").alias("most")).where("lo < hi and most >= 0")
    words = [f"w{i}" for i in range(WORDS)]
    bitmaps = bitmaps.dropDuplicates(["id"]).select("id", *(F.col("bits")[i].alias(w) for i, w in enumerate(words)))
    open_ = stored(placed.join(split.select("signature", "most"), "signature").where("slack + most >= 0").drop("most").join(bitmaps, "id"),
                   "open-signatures")
    left, right = (open_.select("signature", *(F.col(c).alias(f"{c}_{side}") for c in ("above", "id", "n", "alone", "part", "slack", *words)))
                   for side in "xy")
    differ = " + ".join(f"bit_count({w}_x ^ {w}_y)" for w in words)
    rest = (left.where("slack_x >= 0").join(right, "signature")
            .where("above_x + above_y < 2 and part_x <> part_y and (slack_y < 0 or part_x < part_y)").where(possible("_x", "_y"))
            .where(f"{100 + percent} * ({differ}) <= {100 - percent} * (n_x + n_y)")
            .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()
            .join(near_hub, ["a", "b"], "left_anti"))
    more = verified(stored(rest, "open-pairs"), texts, k, percent)
    return components(links.union(more))


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents linked by Jaccard similarity of their word shingles.

    Two documents link when ``100 * common >= percent * union`` holds for their sets of
    ``k``-word shingles.  Returns one row per input row: the id under its own name,
    ``n_shingles`` (set size) and ``component_id`` (smallest id reachable by links, itself
    included).  Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat an id and its text count as one document; a null id stays null and alone.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bound = counted_below(percent)
    summaries = stored(summarised(texts, k, percent, bound).drop("bits"), "shingle-summaries")
    classes = summaries.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    first = classes.select(F.col("first").alias("id"))
    rough = stored(signature_table(summaries, first, percent, bound), "rough-signatures")
    met = rough.groupBy("signature").count().where("count > 1").select("signature")
    left = stored(texts.join(rough.join(met, "signature").select("id").distinct(), "id", "left_semi"), "similar-texts")
    whole = stored(summarised(left, k, percent, ALL_COUNTED), "whole-summaries")
    index = stored(signature_table(whole, first, percent, ALL_COUNTED), "signatures")
    groups = links_and_components(index, whole, left, k, percent)
    placed = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    return summaries.select("id", "n", "digest").join(placed, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
