"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are hashed into groups. Two similar sets differ in few shingles, so
with more groups than possible differences some group must hold the same
shingles in both: equal groups bring candidates together, without listing pairs
by single shingles that many documents share. Within such a gathering every
document is first compared with the smallest one. Where that leaves documents
unlinked, the counts of their groups are points in an R-tree: the sum of the
smaller coordinates bounds the overlap of two sets, boxes and points below the
required overlap are passed over, and what remains is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import SliceHashes, slices, stable_order, word_bounds
from candlewick.llm.chunks import QUESTION, Question, in_chunks, key_ranges
from candlewick.llm.components import components
from candlewick.sources.storage import cut_lineage

#: Coordinates of a point, and points in a leaf of the tree.
COORDINATES = 256
LEAF = 64

#: Most points of one gathering that one task compares with each other.
BLOCK = 1024

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return h ^ (h >> np.uint64(29))


class Sets:
    """Distinct shingles of the documents of a chunk; rows of one id are one document."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        hashes = SliceHashes()
        ids, row = np.unique(docs.column("doc_id").to_numpy(), return_inverse=True)
        found, owners, at = [np.array([], np.uint64)], [np.array([], np.int64)], 0
        for texts in slices(docs.column("text")):
            data, starts, ends, counts = word_bounds([t.encode() for t in texts])
            words = hashes.of(LOWER[data], starts, ends)
            first = np.repeat(np.cumsum(counts) - counts, counts)
            rest = np.repeat(counts, counts) - (np.arange(len(words)) - first)
            begins = np.flatnonzero((rest >= width) | (np.arange(len(words)) == first))
            found.append(hashes.of_values(words, begins, begins + np.minimum(rest[begins], width)))
            owners.append(np.repeat(row[at:at + len(texts)], counts)[begins])
            at += len(texts)
        shingles, owner = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(shingles)
        order = order[stable_order(owner[order])]
        shingles, owner = shingles[order], owner[order]
        new = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][:len(order)]
        self.ids, self.shingles, self.owner = ids, shingles[new], owner[new]
        self.sizes = np.bincount(self.owner, minlength=len(ids))
        self.bounds = np.r_[0, np.cumsum(self.sizes)]

    def of(self, i: int) -> np.ndarray:
        return self.shingles[self.bounds[i]:self.bounds[i + 1]]

    def points(self) -> np.ndarray:
        cell = self.owner * COORDINATES + (self.shingles >> np.uint64(56)).astype(np.int64)
        return np.bincount(cell, minlength=len(self.ids) * COORDINATES).astype(np.int32).reshape(-1, COORDINATES)


def group_counts(percent: int, size_class: int) -> tuple[int, int]:
    """Groups for sets of a class and the next, and how many empty ones a set may have.

    Classes are so wide that sets of the required similarity lie in the same
    class or in neighbouring ones. More groups agree than can be empty.
    """
    t, width = percent / 100, 1 / (percent / 100 - 1e-6)
    differences = math.floor((1 - t) / (1 + t) * width ** (size_class + 1) * (1 + 1 / t) + 1e-6)
    if not differences:
        return 1, 0
    empty = (differences + 1) * math.exp(-(width ** size_class) / (differences + 1))
    allowed = math.ceil(1.3 * empty + 2 * math.sqrt(empty))
    return differences + 1 + allowed, allowed


def group_hashes(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups that are not empty, with the documents they belong to.

    A set with more empty groups than allowed is dealt out again by another
    hash, as often as it takes; of two similar sets, both have taken part in the
    first deal that suits either.
    """
    width = 1 / (percent / 100 - 1e-6)
    own = np.floor(np.log(np.maximum(sets.sizes, 1)) / math.log(width) + 1e-9).astype(np.int64)
    keys, docs = [np.array([], np.uint64)], [np.array([], np.int64)]
    table = np.array([group_counts(percent, c) for c in range(-1, int(own.max(initial=0)) + 1)])
    for size_class in (own, own - 1):
        groups, allowed = table[size_class + 1].T
        todo = sets.sizes > 0
        deal = 0
        while todo.any():
            part = todo[sets.owner]
            owner = sets.owner[part]
            h = mixed(sets.shingles[part] + np.uint64(deal * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            count = np.where(todo, groups, 0)
            base = np.cumsum(count) - count
            cell = base[owner] + (h % groups[owner].astype(np.uint64)).astype(np.int64)
            h = mixed(h)
            total = int(count.sum())
            low = np.bincount(cell, (h & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
            high = np.bincount(cell, (h >> np.uint64(32)).astype(float), total).astype(np.uint64)
            filled = np.bincount(cell, minlength=total) > 0
            doc = np.repeat(np.arange(len(count)), count)
            place = (np.arange(total) - base[doc]) + (size_class[doc] + 2) * (1 << 32) + (deal << 48)
            keys.append(mixed(low + (high << np.uint64(32)) + mixed(place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))[filled])
            docs.append(doc[filled])
            empty = np.bincount(doc[~filled], minlength=len(count))
            todo &= empty > allowed
            deal += 1
    return np.concatenate(keys), np.concatenate(docs)


def _similar(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (a + b - overlap)


def tree_search(queries: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) whose summed smaller coordinates allow the similarity.

    Points are packed into leaves by size; a leaf's box is kept by its upper
    corner and the size of its smallest set.
    """
    order = np.argsort(points.sum(1), kind="stable")
    found_q, found_p = [np.array([], np.int64)], [np.array([], np.int64)]
    n_queries = queries.sum(1)
    for at in range(0, len(order), LEAF):
        leaf = points[order[at:at + LEAF]]
        sizes = leaf.sum(1)
        inside = np.flatnonzero(_similar(np.minimum(queries, leaf.max(0)).sum(1), n_queries, sizes[0], percent))
        for some in np.array_split(inside, -(-len(inside) // 64) or 1):
            overlap = np.minimum(queries[some][:, None, :], leaf[None]).sum(2)
            q, p = np.nonzero(_similar(overlap, n_queries[some][:, None], sizes[None], percent))
            found_q.append(some[q])
            found_p.append(order[at + p])
    return np.concatenate(found_q), np.concatenate(found_p)


MEMBER = "chunk int, doc_id long, n_shingles long, smallest array<long>, text string"
TEXT = "chunk int, doc_id long, text string, other long"


def _gather(rows: pa.Table) -> pa.Table:
    """For every hash sent, the smallest document that has it, and whether several have it."""
    hashes = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
    docs = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32)) for d, n in zip(rows.column("docs").to_pylist(), rows.column("counts").to_pylist())])
    _, back, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    least = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(least, back, docs)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    return pa.table({"chunk": rows.column("chunk"), "key_range": rows.column("key_range"),
                     "bits": pa.array([np.packbits(b).tobytes() for b in np.split(counts[back] > 1, cuts)], pa.binary()),
                     "least": pa.array([b.tobytes() for b in np.split(least[back] ^ docs, cuts)], pa.binary())})


def _gatherings(chunks: DataFrame, width: int, percent: int, ranges: int) -> DataFrame:
    """Every document with the smallest documents of its gatherings; the text only where there are others."""
    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        sets = Sets(rows, width)
        keys, docs = group_hashes(sets, percent)
        return Question(keys, sets.ids[docs], ranges).rows(key[0].as_py())

    def tell(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = Sets(rows, width)
        keys, docs = group_hashes(sets, percent)
        question = Question(keys, sets.ids[docs], ranges)
        least = question.docs ^ question.values(answers, "least")
        shared = question.bits(answers)
        several = np.zeros(len(question.hashes), bool)
        several[question.entry[question.later]] = True
        shared |= several[question.entry]
        pairs = np.unique(np.c_[docs[shared], least[question.entry][shared]], axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(len(sets.ids) + 1))
        text = dict(zip(rows.column("doc_id").to_pylist(), rows.column("text")))
        return pa.Table.from_pylist(
            [{"chunk": key[0].as_py(), "doc_id": int(d), "n_shingles": int(n),
              "smallest": pairs[a:b, 1].tolist(), "text": text[int(d)].as_py() if b > a else None}
             for d, n, a, b in zip(sets.ids, sets.sizes, cuts, cuts[1:])],
            pa.schema([("chunk", pa.int32()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("smallest", pa.list_(pa.int64())), ("text", pa.string())]))

    answers = chunks.groupBy("chunk").applyInArrow(ask, QUESTION).groupBy("key_range").applyInArrow(_gather, "chunk int, key_range int, bits binary, least binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(tell, MEMBER)


def _links(texts: DataFrame, pairs: DataFrame, chunk: Column, other_chunk: Column, width: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose texts are similar; each text of ``b`` travels once to every chunk that asks for it."""
    def send(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        text = dict(zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()))
        ids = wanted.column("doc_id").to_pylist()
        return pa.table({"chunk": wanted.column("target"), "doc_id": ids, "text": pa.array([text[d] for d in ids], pa.string()), "other": pa.nulls(len(ids), pa.int64())},
                        schema=pa.schema([("chunk", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string()), ("other", pa.int64())]))

    def compare(rows: pa.Table, received: pa.Table) -> pa.Table:
        is_pair = received.column("other").is_valid()
        pairs, foreign = received.filter(is_pair), received.filter(pa.compute.invert(is_pair))
        wanted = rows.filter(pa.compute.is_in(rows.column("doc_id"), pairs.column("doc_id").combine_chunks()))
        own, others = Sets(wanted, width), Sets(foreign, width)
        a, b = pairs.column("doc_id").to_numpy(), pairs.column("other").to_numpy()
        i, j = np.searchsorted(own.ids, a), np.searchsorted(others.ids, b)
        overlap = np.array([np.intersect1d(own.of(x), others.of(y), assume_unique=True).size for x, y in zip(i, j)], np.int64)
        linked = _similar(overlap, own.sizes[i], others.sizes[j], percent)
        return pa.table({"a": a[linked].astype(np.int64), "b": b[linked].astype(np.int64)})

    requests = pairs.select(other_chunk.alias("chunk"), chunk.alias("target"), F.col("b").alias("doc_id")).distinct()
    foreign = texts.groupBy("chunk").cogroup(requests.groupBy("chunk")).applyInArrow(send, TEXT)
    asked = pairs.select(chunk.alias("chunk"), F.col("a").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.col("b").alias("other"))
    return texts.groupBy("chunk").cogroup(foreign.union(asked).groupBy("chunk")).applyInArrow(compare, "a long, b long")


def _labelled(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with the components that both belong to so far."""
    for side in ("a", "b"):
        label = labels.select(F.col("doc_id").alias(side), F.col("component_id").alias(f"label_{side}"))
        pairs = pairs.join(label, side, "left").withColumn(f"label_{side}", F.coalesce(f"label_{side}", side))
    return pairs


def _forest(sets: Sets, queries: np.ndarray, others: np.ndarray, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``queries`` and ``others`` that join components; each link makes two of them one.

    A pair that is in one component already is not compared, so there are fewer
    links than sets, however many pairs are similar.
    """
    points, links = sets.points(), []
    for some in np.array_split(queries, -(-len(queries) // LEAF)):
        found, at = tree_search(points[some], points[others], percent)
        for k in np.unique(found):
            rest = others[at[found == k]]
            while (rest := rest[component[rest] != component[some[k]]]).size:
                one, rest = rest[0], rest[1:]
                overlap = np.intersect1d(sets.of(some[k]), sets.of(one), assume_unique=True).size
                if _similar(overlap, sets.sizes[some[k]], sets.sizes[one], percent):
                    links.append((some[k], one))
                    component[component == component[one]] = component[some[k]]
    return links


def _open_links(members: DataFrame, labels: DataFrame, width: int, percent: int, tasks: int) -> DataFrame:
    """Links (``a``, ``b``) between different components within a gathering: at most one for each document of a block."""
    known = cut_lineage(_labelled(members.select(F.col("doc_id").alias("a"), F.explode("smallest").alias("b")), labels)
                        .select(F.col("a").alias("doc_id"), F.col("b").alias("smallest"), F.col("label_a").alias("label"), (F.col("label_a") != F.col("label_b")).alias("open")))
    sizes = (known.groupBy("smallest").agg(F.count(F.lit(1)).alias("n"), F.count_if("open").alias("m")).where("m > 0")
             .select("smallest", F.ceil(F.col("n") / BLOCK).cast("int").alias("n"), F.ceil(F.col("m") / BLOCK).cast("int").alias("m")))
    known = known.join(sizes, "smallest")
    mine, all_of = (F.pmod(F.xxhash64("doc_id"), F.col(c)).cast("int") for c in ("m", "n"))
    sides = (known.where("open").select("smallest", "doc_id", "label", mine.alias("i"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"), F.lit(True).alias("query"))
             .union(known.select("smallest", "doc_id", "label", F.explode(F.sequence(F.lit(0), F.col("m") - 1)), all_of, F.lit(False))))
    sides = sides.join(members.select("doc_id", "text"), "doc_id").withColumn("task", F.pmod(F.xxhash64("smallest", "i", "j"), F.lit(8 * tasks)))

    def search(rows: pa.Table) -> pa.Table:
        sets = Sets(rows, width)
        place, query = np.searchsorted(sets.ids, rows.column("doc_id").to_numpy()), rows.column("query").to_numpy()
        component = np.zeros(len(sets.ids), np.int64)
        component[place] = rows.column("label").to_numpy()
        key = np.c_[tuple(rows.column(c).to_numpy() for c in ("smallest", "i", "j"))]
        _, block = np.unique(key, axis=0, return_inverse=True)
        order = np.argsort(block, kind="stable")
        links = []
        for some in np.split(order, np.cumsum(np.bincount(block))[:-1]):
            if query[some].any():
                links += _forest(sets, place[some[query[some]]], place[some[~query[some]]], component, percent)
        pairs = sets.ids[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return sides.groupBy("task").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked by a Jaccard similarity of at least ``percent`` between their sets of ``width``-word shingles.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest id that links reach. Words are separated by ASCII white space
    and compared without the case of A-Z. Fewer than ``width`` words are one
    shingle; a text without words, or a null one, is linked with nothing. Rows
    with the same id count as one document that has the shingles of one of
    them; rows without an id come back with nulls. No link is missed; shingles
    are compared by 64-bit hashes.
    """
    ranges = key_ranges(docs)
    one_each = docs.where(F.col(id_col).isNotNull())
    chunks, number = in_chunks(one_each, id_col, text_col)
    members = cut_lineage(_gatherings(chunks, width, percent, ranges))
    texts = members.where("text is not null").select("chunk", "doc_id", "text")
    chunk_of = lambda c: F.pmod(F.xxhash64(c), F.lit(number)).cast("int")
    compared = lambda pairs: _links(texts, cut_lineage(pairs), chunk_of("a"), chunk_of("b"), width, percent)
    found = members.select("doc_id", F.col("doc_id").alias("component_id")).limit(0)
    turns = (
        # Every document with the smallest one it gathers with, then with those of its other gatherings, then with all that are left.
        lambda: compared(members.select(F.col("doc_id").alias("a"), F.array_min("smallest").alias("b")).where("a <> b")),
        lambda: compared(_labelled(members.select(F.col("doc_id").alias("a"), F.explode("smallest").alias("b")), found).where("label_a <> label_b").select("a", "b")),
        lambda: _open_links(members.where("text is not null"), found, width, percent, ranges),
    )
    for turn in turns:
        links = cut_lineage(turn())
        if not links.isEmpty():
            found = components(found.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(links))
    nameless = docs.where(F.col(id_col).isNull()).select(*(F.lit(None).cast("long").alias(c) for c in ("doc_id", "n_shingles", "component_id")))
    return members.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).union(nameless)
