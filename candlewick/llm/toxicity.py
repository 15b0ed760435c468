"""Toxicity of texts by a weighted lexicon that is learned from labelled rows.

Spelling tricks are undone first: letters of other scripts that look like
Latin ones, and digits or signs in place of letters. An Aho-Corasick automaton
then finds the lexicon's word beginnings in one pass over the text, whatever
the size of the lexicon. The summed weights are divided by the number of words,
and a logistic curve turns that density into a score. Longer phrases that
contain an entry but are harmless are exceptions and take their hits away.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.storage import cut_lineage

# Letters that look alike, then digits and signs written for letters. i, l, 1 and | share one form.
LOOKALIKES = str.maketrans(
    "авеікмнорстухѕјԁɡαβεικνορτυχ0134578@$|l",
    "abeikmhopctyxsjdgabeiknoptuxoieastbasii")

# Lengths of word beginnings that may become entries.
SHORTEST, LONGEST = 3, 10


def folded(text: str) -> str:
    """The text in lower case with lookalikes replaced, character by character."""
    return text.lower().translate(LOOKALIKES)


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the curve from density to score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    intercept: float = -3.0
    slope: float = 3.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * density))))


class Matcher:
    """Finds a lexicon's entries at the beginnings of words."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in lexicon.exceptions:
            self.automaton.add_word(folded(phrase), (len(phrase), 0.0))
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(folded(entry), (len(entry), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Logarithm of one plus the summed weights per hundred words."""
        if not len(self.automaton):
            return 0.0
        text = folded(text)
        hits, harmless = {}, []
        for end, (length, weight) in self.automaton.iter(text):
            start = end + 1 - length
            if start and text[start - 1].isalnum():
                continue
            if weight:
                hits[start] = max(weight, hits.get(start, 0.0))
            else:
                harmless.append((start, end))
        for a, b in harmless:
            for start in [s for s in hits if a <= s <= b]:
                del hits[start]
        return math.log1p(100 * sum(hits.values()) / max(1, len(text.split())))


def _beginnings(text: str) -> set[str]:
    words = set(re.findall(r"[^\W_]+", folded(text)))
    return {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def _sketch(text: str) -> list[int]:
    """Smallest hashes of the word triples in each of eight classes; copies with a few changes share most of them."""
    words = text.lower().split()
    least: dict[int, int] = {}
    for triple in zip(words, words[1:], words[2:]):
        h = zlib.crc32(" ".join(triple).encode("utf-8", "replace"))
        least[h & 7] = min(h, least.get(h & 7, h))
    return list(least.values())


def _without_copies(documents: Iterable[tuple[list[str], list[int]]]) -> list[list[str]]:
    """Entries of each document that shares no part of its sketch with an earlier one; copies would vouch for any word."""
    seen: set[int] = set()
    out = []
    for entries, sketch in documents:
        if not seen & set(sketch):
            out.append(entries)
        seen |= set(sketch)
    return out


def _choose(documents: list[list[str]], others: dict[str, int], share: float, enough: int) -> dict[str, int]:
    """Entries with the number of toxic documents that hold them.

    First all that occur in more toxic documents than chance explains at the
    given share of toxic rows, then those that explain documents left over.
    """
    holders: dict[str, set[int]] = {}
    for i, entries in enumerate(documents):
        for entry in entries:
            holders.setdefault(entry, set()).add(i)
    worth = {e: len(h) - 20 * others[e] for e, h in holders.items()}
    beyond_chance = max(enough, math.ceil(math.log(100 * max(1, len(worth))) / -math.log(min(0.5, max(share, 0.01)))))
    shadowed = {e[:-1] for e in worth if worth[e] >= worth.get(e[:-1], math.inf)}  # a longer entry says as much
    chosen: dict[str, int] = {}
    for entry in sorted((e for e, w in worth.items() if w >= beyond_chance and e not in shadowed), key=lambda e: (len(e), e)):
        if not any(entry[:n] in chosen for n in range(SHORTEST, len(entry))):
            chosen[entry] = len(holders[entry])
    left = set(range(len(documents))).difference(*(holders[e] for e in chosen))
    while left:
        gain = Counter(e for i in left for e in documents[i])
        best = max(gain, key=lambda e: (gain[e] - 20 * others[e], len(e), e), default=None)
        if best is None or gain[best] - 20 * others[best] < enough:
            break
        chosen[best] = len(holders[best])
        left -= holders[best]
    return chosen


def _curve(density: Iterable[float], toxic: Iterable[int]) -> tuple[float, float]:
    """Logistic curve by Newton's method with a slight ridge, both classes weighing the same."""
    x = np.c_[np.ones(len(y := np.array([*toxic], float))), np.array([*density], float)]
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - 0.05 * b
        b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), gradient)
    return float(b[0]), float(b[1])


def learn_lexicon(labelled: DataFrame, sample_rows: int = 20_000, enough: int = 4) -> Lexicon:
    """Lexicon from rows of ``text`` and ``toxic`` (0 or 1).

    At most about ``sample_rows`` rows are used, chosen by a hash of the text;
    an entry must account for ``enough`` toxic ones. Rows with a null label or
    text are left out. Without toxic rows the lexicon is empty.
    """
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    sample = cut_lineage(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen[int(toxic.as_py() > 0)].update(_beginnings(text.as_py()))
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())], names=["entry", "toxic", "n"])

    counts = (sample.mapInArrow(count, "entry string, toxic int, n long").groupBy("entry")
              .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("others"))
              .where(F.col("toxic") >= enough))
    # Entries are bounded by the sample: those hardly seen in other texts, most frequent first.
    entries = {r.entry: r.others for r in counts.where("toxic > 20 * others").orderBy(F.desc("toxic"), "entry").limit(50_000).collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([[e for e in _beginnings(t) if e in entries] for t in texts], pa.list_(pa.string())), pa.array(map(_sketch, texts), pa.list_(pa.int64()))],
                names=["entries", "sketch"])

    toxic = sample.where("toxic > 0").select("text").mapInArrow(held, "entries array<string>, sketch array<long>").collect()
    documents = _without_copies((r.entries, r.sketch) for r in toxic)
    chosen = _choose(documents, entries, len(toxic) / max(1, sample.count()), enough)
    if not chosen:
        return Lexicon()
    weights = {e: math.log((n + 0.5) / (entries[e] + 0.5)) for e, n in chosen.items()}
    longer = F.lit(False)
    for entry in chosen:
        longer |= F.col("entry").startswith(entry)
    harmless = (sample.where("toxic = 0").select("text", "toxic").mapInArrow(count, "entry string, toxic int, n long")
                .groupBy("entry").agg(F.sum("n").alias("others")).where(longer & (F.col("others") >= enough)))
    exceptions = [r.entry for r in harmless.join(counts.select("entry", "toxic"), "entry", "left").where("toxic is null").orderBy(F.desc("others"), "entry").limit(10_000).collect()]
    lexicon = Lexicon(weights, frozenset(exceptions))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([matcher.density(t.as_py()) for t in batch.column(0)], pa.float64()), batch.column(1)], names=["density", "toxic"])

    seen = sample.mapInArrow(densities, "density double, toxic int").collect()
    lexicon.intercept, lexicon.slope = _curve((r.density for r in seen), (int(r.toxic > 0) for r in seen))
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every row; a null text scores as the empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = [lexicon.score(matcher.density(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")
