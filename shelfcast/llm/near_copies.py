"""Near-duplicate documents: a Jaccard join on word shingles by vertical partitioning.

A document is the set of its shingles (runs of words), held as hashes. The
hashes have one global order, which is cut into fragments. Sets that differ in
fewer shingles than there are fragments agree in at least one whole fragment,
so a link can only exist between documents that share one. Equal sets are one
class from the start and never compared.

Documents that share a fragment, and whose sketches don't rule out a link, are
put in one neighbourhood, as are those that reach each other by such steps. So
no link leaves a neighbourhood, and within it every pair is compared: block by
block, as products of matrices. Only sums and a spanning forest of the links
leave a block, so the rows written don't grow with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.hashing import mix, word_hashes
from shelfcast.llm.marks import split_marked
from shelfcast.llm.text import full_text
from shelfcast.sources.tables import materialize

RATIO = 1.4  # sets of sizes up to this factor apart are cut alike
SKETCH = 64  # smallest hashes of a set, from which its similarity to others is estimated
MARGIN = 0.3  # pairs whose estimate is so far too low are not compared
BLOCK = 1000  # documents of a group that are compared with as many others at a time
BLOCK_SHINGLES = 1_000_000  # and how many shingles these have at most, on average
SMALL = 64  # in sets up to this size, all fragments that a pair shares may be empty


def shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted hashes; with fewer words, the whole sequence is one."""
    words = word_hashes(text)
    if not len(words):
        return words
    length = min(size, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = mix(runs + words[k : len(words) - length + 1 + k])
    return np.unique(runs)


def _places(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of each hash when the order of hashes is cut into equal parts."""
    return ((hashes >> np.uint64(33)) * np.uint64(fragments)) >> np.uint64(31)


def _fragment_keys(own: np.ndarray, similarity: float) -> list[np.ndarray]:
    """A key for each non-empty fragment of a set, at each way of cutting that a partner may use."""
    keys, sums = [], np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(own))))
    level = math.floor(math.log(len(own)) / math.log(RATIO) + 1e-9)
    for at in (level, level + 1):
        if at > level and len(own) / similarity < RATIO**at - 1:
            break  # no partner can be so large
        most = math.ceil(RATIO ** (at + 1))
        fragments = math.floor(most * (1 - similarity) / similarity) + 1
        places = _places(own, fragments)
        cuts = np.concatenate(([0], np.flatnonzero(places[1:] != places[:-1]) + 1, [len(own)]))
        keys.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(places[cuts[:-1]] + np.uint64(at << 32))))
        if len(own) <= SMALL and len(cuts) <= fragments:
            # Linked sets also share one of their first hashes, as many as may differ and one more.
            keys.append(mix(own[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1] + np.uint64(at)))
    return keys


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, content, sketch): documents with equal sets have equal content."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_buffer(), size) for t in batch.column(1)]
            content = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            sketches = pa.array([(s[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(content), sketches], ["doc_id", "n_shingles", "content", "sketch"]
            )

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, content long, sketch array<int>")


def _shared_fragments(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """(key, members): documents that share a fragment, as far as they were found in one task, with one row per task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, known = [], [], set()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = shingles(text.as_buffer(), size)
                content = own.tobytes() if len(own) < 4 else int(own.sum(dtype=np.uint64))
                if len(own) and content not in known:  # of equal sets here, one is enough
                    known.add(content)
                    for part in _fragment_keys(own, similarity):
                        keys.append(part)
                        ids.append(np.full(len(part), doc_id, np.int64))
            if keys:
                keys, ids = np.concatenate(keys), np.concatenate(ids)
                order = np.argsort(keys, kind="stable")
                keys, ids = keys[order], ids[order]
                heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                rest = np.ones(len(keys), bool)
                rest[heads] = False
                bounds = np.concatenate(([0], np.cumsum(rest)))[np.concatenate((heads, [len(keys)]))].astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[rest]), mask=pa.array(bounds[1:] == bounds[:-1]))
                table = pa.table([pa.array(keys[heads].view(np.int64)), pa.array(ids[heads]), others], names=["key", "doc_id", "others"])
                yield from table.to_batches(max_chunksize=50_000)

    rows = docs.mapInArrow(cut, "key long, doc_id long, others array<long>")
    shared = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1 or others is not null")
    members = F.concat(F.array("doc_id"), F.coalesce("others", F.array().cast("array<bigint>")))
    return shared.select("key", F.explode(members).alias("doc_id"))


def _in_blocks(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Deals each group of ``rows`` into blocks, and adds a row for each pair of blocks (low, high) with the row's own ``block``."""
    dealt = rows.withColumn("_n", n_blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("_n")).cast("int"))
    met = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))
    return dealt.withColumn("_met", F.explode(met)).select(*rows.columns, "block", "_met.*")


def _roots(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first of the ``n`` nodes that each one reaches; ``near`` tells which of the given nodes are next to a node."""
    roots, rest = np.arange(n), np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            found = near(reached.pop(), rest)
            roots[rest[found]] = root
            reached.extend(rest[found])
            rest = rest[~found]
    return roots


def _neighbours(shared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all documents which share a fragment and whose sketches don't rule out a link.

    Of the 64 smallest hashes of both sets, a pair at the threshold has so
    few in common less than once in a hundred million times.
    """
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = _in_blocks(shared.join(groups, "key").select("key", "class_id", "n"), F.ceil(F.col("n") / BLOCK))
    members = dealt.groupBy("key", "low", "high").agg(F.sort_array(F.collect_set("class_id")).alias("members")).select("members")
    # Near copies share many fragments; documents that meet again in the same company are looked at once.
    met = materialize(shared.sparkSession, members.where(F.size("members") > 1).distinct(), "shared_by")
    rows = met.select(F.xxhash64("members").alias("company"), F.get("members", 0).alias("first"), F.explode("members").alias("doc_id"))
    # The companies of one group mostly begin with the same document. Dealt by it, they meet in few
    # tasks, so the group is connected once and not again in every task.
    dealt = rows.join(sets.select("doc_id", "sketch"), "doc_id").repartition("first")
    sketched = dealt.groupBy("first", "company").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above = {}  # leads from each document to the first one that it reaches

        def first(doc_id: int) -> int:
            while (up := above.get(doc_id, doc_id)) != doc_id:
                above[doc_id] = above.get(up, up)
                doc_id = up
            return doc_id

        for batch in batches:
            edges = []
            for members in batch.column(0):
                ids, sketches = members.values.field(0).to_numpy(), members.values.field(1)
                if len(set(map(first, ids.tolist()))) == 1:
                    continue
                sizes = sketches.value_lengths().to_numpy()
                values, codes = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
                table = np.full((len(ids), SKETCH), len(values))
                table[np.arange(SKETCH) < sizes[:, None]] = codes

                def near(node: int, rest: np.ndarray, table=table, sizes=sizes, marks=len(values) + 1) -> np.ndarray:
                    own = np.zeros(marks, bool)
                    own[table[node, : sizes[node]]] = True
                    common = own[table[rest]].sum(1)
                    return common >= (similarity - MARGIN) * np.minimum(SKETCH, sizes[node] + sizes[rest] - common)

                for a, b in zip(ids.tolist(), ids[_roots(len(ids), near)].tolist(), strict=True):
                    if (low := first(a)) != (high := first(b)):
                        above[low] = high
                        edges.append((a, b))
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return sketched.select("members").mapInArrow(connect, "a long, b long")


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each two of the sets have in common."""
    _, codes, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners, several = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), n > 1
    held = several[codes]
    owners, codes = owners[held], (np.cumsum(several) - 1)[codes[held]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(several.sum()), width):
        here = slice(*np.searchsorted(codes, (at, at + width)))
        member = np.zeros((len(sets), min(width, int(several.sum()) - at)), np.float32)
        member[owners[here], codes[here] - at] = 1
        common += member @ member.T
    return common.astype(np.int64)


def _links(texts: DataFrame, classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """(class_id, root, n_links): compares all ``classes`` (class_id, n_shingles, copies, component) of each component.

    A class has a row for each block that it was compared in: how many
    documents it is linked with there, and one that it reaches by links.
    """
    # Short documents count for more shingles than they have, as each takes a row of the matrix.
    room = F.sum(F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK))) / BLOCK_SHINGLES
    sizes = materialize(texts.sparkSession, classes.groupBy("component").agg(room.alias("room")), "neighbourhoods")
    small = math.ceil(sizes.where("room <= 1").agg(F.sum("room")).first()[0] or 1)
    scope = F.when(F.col("room") <= 1, -1 - F.pmod(F.xxhash64("component"), F.lit(small))).otherwise(F.col("component"))
    placed = classes.join(sizes.select("component", "room", scope.alias("scope")), "component")
    marked, _ = split_marked(texts, classes.select(F.col("class_id").alias("doc_id")))
    placed = placed.join(marked.withColumnRenamed("doc_id", "class_id"), "class_id")
    dealt = _in_blocks(placed, F.ceil("room")).select("scope", "low", "high", "component", "block", "class_id", "copies", "text")

    def compare(table: pa.Table) -> pa.Table:
        low, high, component, block, ids, copies = (table.column(k).to_numpy() for k in range(1, 7))
        texts, order = table.column(7).to_pylist(), np.lexsort((ids, component))
        roots, n_links = ids.copy(), np.zeros(len(ids), np.int64)
        for own in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            sets = [shingles(texts[k], size) for k in own]
            sizes, common = np.array([len(s) for s in sets]), _common(sets)
            linked = 100 * common >= round(100 * similarity) * (sizes[:, None] + sizes - common)
            np.fill_diagonal(linked, False)
            if low[0] != high[0]:  # pairs within a block are compared where it meets itself
                linked &= block[own][:, None] != block[own]
            roots[own] = ids[own][_roots(len(own), lambda node, rest, linked=linked: linked[node, rest])]
            n_links[own] = linked @ copies[own]
        return pa.table([ids, roots, n_links], names=["class_id", "root", "n_links"])

    compared = dealt.groupBy("scope", "low", "high").applyInArrow(compare, "class_id long, root long, n_links long")
    return materialize(texts.sparkSession, compared, "compared")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (a, b) can reach: (node, component).

    In every round, each node merges with the first of its neighbours in an
    order drawn for that round, and edges within a merged node disappear. So
    edges and nodes shrink by a share of what is left, also in long chains,
    and a large group takes part in the first rounds only.
    """
    spark, merged = edges.sparkSession, []
    left = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = materialize(spark, left, "links")
    while not left.isEmpty():
        place = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(merged))).alias("place"), F.col(c).alias("node"))
        near = left.select("a", place("b").alias("near")).union(left.select(F.col("b").alias("a"), place("a").alias("near")))
        first = near.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        first = first.select("node", F.least(place("node"), "near")["node"].alias("into"))
        first = materialize(spark, first, "merged")
        beyond = first.select(F.col("node").alias("into"), F.col("into").alias("root"))
        merged.append(materialize(spark, first.join(beyond, "into").select("node", "root"), "merged"))
        for end in ("a", "b"):
            left = left.join(merged[-1].select(F.col("node").alias(end), F.col("root").alias(f"_{end}")), end)
        left = left.where("_a != _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
        left = materialize(spark, left, "links")
    if not merged:
        return spark.createDataFrame([], "node long, component long")
    found = merged[0]
    for step in merged[1:]:
        found = found.join(step.select(F.col("node").alias("root"), F.col("root").alias("_next")), "root", "left").select(
            "node", F.coalesce("_next", "root").alias("root")
        )
    found = materialize(spark, found, "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")


def near_copies(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``docs`` with a doc_id: ``n_shingles`` (distinct
    runs of ``size`` words, A-Z counting as a-z), ``n_links`` (other documents
    that it is linked with, exact copies included) and ``component_id``, the
    smallest doc_id that it reaches by links. Documents without words, or with a null
    text, have no shingles and are linked with nothing.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), full_text("text").cast("binary").alias("text"))
    sets = materialize(spark, _sets(texts, size), "shingle_sets")
    classes = sets.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members = materialize(spark, sets.join(classes, ["content", "n_shingles"]).select("doc_id", "class_id", "n_shingles").distinct(), "classes")

    shared = _shared_fragments(texts, size, similarity).join(members, "doc_id").select("key", "class_id", "n_shingles").distinct()
    shared = materialize(spark, shared, "shared_fragments")
    near = components(_neighbours(shared, sets, similarity))
    sizes = members.groupBy("class_id").agg(F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies"))
    links = _links(texts, sizes.join(near.withColumnRenamed("node", "class_id"), "class_id"), size, similarity)
    found = components(links.where("class_id != root").select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    degree = sizes.join(links.groupBy("class_id").agg(F.sum("n_links").alias("n_links")), "class_id", "left")
    degree = degree.select("class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    labelled = members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").join(degree, "class_id")
    return sets.select("doc_id", "n_shingles").join(labelled.select("doc_id", "class_id", "component", "n_links"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "class_id", "doc_id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, **rules) -> DataFrame:
    """Keeps one document of each group, the one with the smallest doc_id, and all that are in none.

    Rows without a doc_id are left out; repeated rows count as copies.
    """
    kept = near_copies(docs, **rules).where("doc_id = component_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id"]).join(kept, "doc_id").select(docs.columns)
