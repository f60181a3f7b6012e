"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

1. *Sign.* A text is the multiset of its shingles, five words each. BagMinHash signs it: every
   shingle runs Poisson processes over its weight, split into ranges of doubling width, and each part
   of the signature keeps the earliest point that falls to it. Two signatures agree in a part with a
   probability equal to the weighted Jaccard similarity. Texts with the same multiset share a digest
   and are one node from here on, however many copies there are.
2. *Band.* Nodes that agree in a whole band of parts meet in a bucket.
3. *Verify.* In every bucket the most central node, the one that meets most others, is compared with
   the rest by exact multiset overlap, which settles large groups of copies in as many comparisons as
   they have members. What a small bucket still holds apart is then compared pairwise. Large buckets
   that do so overlap widely, as their texts share a template; chained by their common nodes they form
   crowds, in which every text is compared with all that are not linked to it yet. Tasks take two
   blocks of a crowd each and count common shingles from an index, so no pair becomes a row.
4. *Join.* Connected components of the verified links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import components
from .tables import possibly_among, read_table, stored
from .words import Words, mixed, run_hashes, slices, split_words

#: Words of a shingle, and the least similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Bands and parts of each: a pair of the least similarity misses all bands once in 17,000 times.
BANDS, PARTS = 32, 6
#: Buckets up to this size are finished pair by pair.
SMALL_BUCKET = 8
#: Members that a task compares with one central node.
GROUP = 500
#: Shingles in a block of a crowd, about.
BLOCK = 500_000


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the bounds of each text's. A shorter text is one shingle."""
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    count = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], count)
    end = np.minimum(start + SHINGLE, np.repeat(words.bounds[1:], count))
    return run_hashes(hashes, start, end), bounds


def weighted(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with the text's index and the number of times each occurs."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])) if len(text) else order
    return hashes[first], text[first], np.diff(np.append(first, len(hashes)))


def bag_minhash(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int, parts: int) -> np.ndarray:
    """Signatures of ``n_texts`` weighted sets, one row each.

    A weight is cut into the ranges 0-1, 1-2, 2-4, 4-8 and so on. Each range has its own process, whose
    rate is the range's width; points beyond the weight are ignored, so sets share the points of the
    weight they have in common. A process ends once it can no longer lower its text's signature.
    """
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(hashes)), ranges)
    level = np.arange(len(source)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mixed(hashes[source] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    owner, top = text[source], weight[source]
    signature = np.full((n_texts, parts), np.inf)
    limit = np.full(n_texts, np.inf)
    time, turn = np.zeros(len(source)), 0
    while len(seed):
        turn += 1
        draw = mixed(seed + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width
        place = mixed(draw ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        part = (place & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
        inside = low + (place >> np.uint64(32)) * 2.0**-32 * width < top
        np.minimum.at(signature.reshape(-1), owner[inside] * parts + part[inside].astype(np.int64), time[inside])
        open_texts = np.unique(owner) if turn > 2 else np.arange(n_texts)
        limit[open_texts] = signature[open_texts].max(axis=1)
        alive = time < limit[owner]
        seed, owner, top, low, width, time = (x[alive] for x in (seed, owner, top, low, width, time))
    return signature


def digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each text that depends on its multiset of shingles alone."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        hashes, bounds = shingles(split_words(part.column("text")))
        signature = bag_minhash(*weighted(hashes, bounds), part.num_rows, BANDS * PARTS)
        values = signature.view(np.uint64).reshape(-1)
        starts = np.arange(0, len(values), PARTS)
        bands = run_hashes(values, starts, starts + PARTS).view(np.int64)
        empty = np.diff(bounds) == 0
        lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * BANDS, pa.int32()), pa.array(bands))
        columns = [part.column("key"), pa.array(digests(hashes, bounds), mask=empty), pa.array(np.diff(bounds)), lists]
        yield pa.record_batch(columns, ["key", "node", "shingles", "bands"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verified links from rows sorted so that a central node comes right before its members."""
    center, bag = None, None
    for part in (part for batch in batches for part in slices(batch, "text")):
        hashes, bounds = shingles(split_words(part.column("text")))
        node = digests(hashes, bounds)
        links = []
        rows = zip(part.column("center").to_pylist(), part.column("member").to_pylist(), node.tolist(), bounds[:-1], bounds[1:])
        for c, m, found, first, last in rows:
            if m != found:  # another text under a repeated id
                continue
            own = np.unique(hashes[first:last], return_counts=True)
            if c == m:
                center, bag = c, own
            elif c == center:
                _, i, j = np.intersect1d(bag[0], own[0], assume_unique=True, return_indices=True)
                common = np.minimum(bag[1][i], own[1][j]).sum()
                if common >= SIMILARITY * (bag[1].sum() + own[1].sum() - common):
                    links.append((c, m))
        a, b = zip(*links) if links else ((), ())
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may have a ``key`` of ``wanted``; only these are shuffled."""
    return possibly_among(docs, "key", wanted, "__wanted").where("__wanted").drop("__wanted")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``center``, ``member``) of nodes whose texts are similar enough, as ``a`` and ``b``.

    Members of one center are split into groups, each with its own copy of the center's text.
    """
    sizes = pairs.groupBy("center").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    grouped = pairs.join(sizes, "center").select("center", F.pmod(F.xxhash64("member"), "groups").alias("group"), "member")
    centers = sizes.select("center", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), F.col("center").alias("member"))
    wanted = stored(grouped.unionByName(centers).join(nodes.select(F.col("node").alias("member"), "key"), "member"))
    texts = wanted.join(_texts_of(wanted, docs), "key").select("center", "group", "member", "text")
    ordered = texts.repartition("center", "group").sortWithinPartitions("center", "group", F.col("member") != F.col("center"))
    return ordered.mapInArrow(_overlap, "a long, b long")


def similar_across(hashes: np.ndarray, text: np.ndarray, times: np.ndarray, component: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all texts of different components with at least the least similarity.

    ``hashes``, ``text`` and ``times`` are weighted shingles sorted by text. Only texts of different
    ``side`` are compared, or all if there is one side. A pair that earlier links join is left out.

    Each occurrence of a shingle counts as an element of its own, so the overlap of two texts is the
    number of elements they share. A similar text must hold one of the rarest elements, as the others
    are too few for the overlap; most texts are told apart by these alone.
    """
    n, two_sides = len(component), len(np.unique(side)) > 1
    copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner = np.repeat(text, times)
    _, element, held = np.unique(mixed(np.repeat(hashes, times) + copy.astype(np.uint64)), return_inverse=True, return_counts=True)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    element = rank[element]
    by_element = np.argsort(element, kind="stable")
    holders, at = owner[by_element], np.concatenate([[0], np.cumsum(np.sort(held))])
    elements, total = element[np.lexsort((element, owner))], np.bincount(owner, minlength=n)
    bounds = np.concatenate([[0], np.cumsum(total)])

    def shared(some: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([holders[a:b] for a, b in zip(at[some], at[some + 1])]), minlength=n)

    _, component, members = np.unique(component, return_inverse=True, return_counts=True)
    largest = component == members.argmax()
    waiting, links = np.ones(n, bool), []
    for i in np.flatnonzero(~largest):  # pairs with the largest component are met from their other text
        waiting[i] = False
        others = waiting & (component != component[i]) & (np.minimum(total, total[i]) >= SIMILARITY * np.maximum(total, total[i]))
        if two_sides:
            others &= side != side[i]
        own = elements[bounds[i] : bounds[i + 1]]
        rarest = int((1 - SIMILARITY) * len(own)) + 2  # one more than needed, against rounding
        if not others.any() or not (others & (shared(own[:rarest]) > 0)).any():
            continue
        common = shared(own)
        for j in np.flatnonzero(others & (common >= SIMILARITY * (total + total[i] - common))):
            if component[j] != component[i]:
                links.append((int(i), int(j)))
                component[component == component[j]] = component[i]
    return links


def _links_of_blocks(rows: pa.Table) -> pa.Table:
    """Links between the texts of one or two blocks of a crowd."""
    parts, kept, n = [], [], 0
    for part in (part for batch in rows.to_batches() for part in slices(batch, "text")):
        hashes, bounds = shingles(split_words(part.column("text")))
        right = digests(hashes, bounds) == part.column("node").to_numpy()  # else another text under a repeated id
        hashes, text, times = weighted(hashes, bounds)
        parts.append((hashes, text + n, times))
        kept.append(right)
        n += part.num_rows
    hashes, text, times = map(np.concatenate, zip(*parts))
    right = np.concatenate(kept)
    _, first = np.unique(np.where(right, rows["node"].to_numpy(), 0), return_index=True)
    once = np.zeros(n, bool)
    once[first] = True
    once &= right
    place, use = np.cumsum(once) - 1, once[text]
    node, component, side = (rows[name].to_numpy()[once] for name in ("node", "component", "block"))
    links = similar_across(hashes[use], place[text[use]], times[use], component, side) if len(node) > 1 else []
    return pa.table({"a": pa.array([node[i] for i, _ in links], pa.int64()), "b": pa.array([node[j] for _, j in links], pa.int64())})


def _across_crowds(met: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the components that the buckets of ``met`` (``band``, ``value``, ``node``,
    ``component``) hold apart, as ``a`` and ``b``."""
    heads = met.groupBy("band", "value").agg(F.min("node").alias("b"))
    chained = components(met.join(heads, ["band", "value"]).select(F.col("node").alias("a"), "b"))
    members = chained.select("node", F.col("component").alias("crowd")).join(met.select("node", "component").distinct(), "node").join(nodes, "node")
    blocks = members.groupBy("crowd").agg(F.ceil(F.sum("shingles") / BLOCK).alias("blocks"))
    placed = stored(members.join(blocks, "crowd").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))
    texts = placed.join(_texts_of(placed, docs), "key").select("crowd", "node", "component", "block", F.explode(pairs).alias("pair"), "text")
    return texts.groupBy("crowd", "pair").applyInArrow(_links_of_blocks, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group`` for every row of ``docs``: the smallest key among the row's near duplicates,
    its own if it has none.

    Rows with the same words in the same shingles are copies and share a group. A text without words
    (null, empty, blank) is a group of its own. Rows without a key are grouped with their copies only.
    Repeated rows stay; other columns are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    signed = stored(source.mapInArrow(_sign, f"key {kind}, node long, shingles long, bands array<long>"))
    nodes = stored(signed.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")))
    banded = nodes.where("key IS NOT NULL").select("node", F.posexplode("bands").alias("band", "value"))
    nodes = nodes.select("node", "key", "shingles")

    sizes = banded.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(banded.join(sizes, ["band", "value"]))
    reach = met.groupBy("node").agg(F.sum("size").alias("reach"))
    met = stored(met.join(reach, "node"))
    centers = met.groupBy("band", "value").agg(F.max_by("node", F.struct("reach", "node")).alias("center"))
    stars = met.join(centers, ["band", "value"]).where("node <> center").select("center", F.col("node").alias("member")).distinct()
    links = stored(_verified(stars, nodes, source))

    # buckets that still hold several components
    grouped = components(links)
    joined = met.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = joined.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_rows = stored(joined.join(split.select("band", "value"), ["band", "value"]).select("band", "value", "size", "node", "component"))
    small, large = open_rows.where(F.col("size") <= SMALL_BUCKET), open_rows.where(F.col("size") > SMALL_BUCKET)
    other = small.select("band", "value", F.col("node").alias("center"), F.col("component").alias("other"))
    pairs = small.join(other, ["band", "value"]).where("center < node AND component <> other")
    rest = pairs.select("center", F.col("node").alias("member")).distinct()
    tested = stars.unionByName(stars.select(F.col("member").alias("center"), F.col("center").alias("member")))
    untested = stored(rest.join(tested, ["center", "member"], "left_anti"))
    links = grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_verified(untested, nodes, source))
    links = links.unionByName(_across_crowds(large, nodes, source))

    linked = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("key").alias("group"))
    groups = linked.join(least, "component").select("node", "group")
    return signed.join(groups, "node", "left").select(F.col("key").alias(key), F.coalesce("group", "key").alias("group"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document stands for it."""
    grouped = near_duplicate_groups(read_table(spark, folder, "documents"))
    return grouped.select("doc_id", F.col("group").alias("group_id"), (F.col("doc_id") == F.col("group")).alias("kept"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key; rows without
    a key stay."""
    others = near_duplicate_groups(docs, key, text).where(F.col(key) != F.col("group")).select(key).distinct()
    return docs.join(others, key, "left_anti")
