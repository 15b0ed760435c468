"""Collocations: phrases whose words occur together far more often than apart.

Texts are dealt into shards. A shard numbers its words and indexes them by a
Burrows-Wheeler transform of the word numbers, ordered by as many words as a
phrase may have. All phrases of one length are intervals of that order; putting
each preceding word in front extends all of them at once, with their counts.
Shards add up their counts by hash first, and a phrase goes on only if it is
frequent in all shards together and so are the two phrases one word shorter
that it consists of. What is left is counted by its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrays import SliceHashes, ragged
from candlewick.llm.chunks import CHUNK_BYTES, QUESTION, Question, answer, key_ranges
from candlewick.llm.shingle_join import LOWER, mixed
from candlewick.sources.storage import cut_lineage

#: Bytes between words, and bytes that also end a piece.
BLANKS = b" \t"
BREAKS = b".,;:!?\n\v\f\r"

COUNTED = "lang string, words int, phrase string, n long"
COUNTED_ARROW = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def places_in_order(numbers: np.ndarray) -> np.ndarray:
    """Places of whole numbers from the smallest to the largest, equal ones as they come; sorts 16 bits at a time."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    for shift in range(16, int(numbers.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((numbers[order] >> shift).astype(np.uint16), kind="stable")]
    return order


class PhraseIndex:
    """Index of a row of word numbers; 0 stands between pieces, and first and last.

    ``order`` holds the places of the row, sorted by the ``depth`` words from
    each place on.
    """

    def __init__(self, row: np.ndarray, depth: int) -> None:
        bits = int(row.max(initial=0)).bit_length()
        following = [np.roll(row, -k) for k in range(depth)]
        if bits * depth < 64:
            key = np.zeros(len(row), np.int64)
            for words in following:
                key = key << bits | words
            self.order = places_in_order(key)
        else:
            self.order = np.lexsort(following[::-1])
        self.row = row
        self.first = row[self.order]
        #: The transform's word before each place, and where that word's own place comes in the order.
        before = row[self.order - 1]
        self.extended = np.empty(len(row), np.int64)
        self.extended[places_in_order(before)] = np.arange(len(row))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all words, as the starts and ends of their places in the order."""
        return self._intervals(np.zeros(len(self.row), np.int64))

    def extend(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of the given phrases with every word that stands before them, and the phrase that each extends."""
        phrase = np.full(len(self.row) + 1, 0, np.int64)
        phrase[starts] += np.arange(1, len(starts) + 1)
        phrase[ends] -= np.arange(1, len(starts) + 1)
        rest = np.empty(len(self.row), np.int64)
        rest[self.extended] = np.cumsum(phrase)[:-1] - 1
        lo, hi = self._intervals(rest)
        return lo, hi, rest[lo]

    def _intervals(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.flatnonzero(np.r_[True, (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])])
        used = (self.first[cuts] > 0) & (rest[cuts] >= 0)
        return cuts[used], np.r_[cuts[1:], len(rest)][used]


class Shard:
    """Phrases of one shard with their counts. A word of one language is not that of another."""

    def __init__(self, rows: pa.Table, depth: int) -> None:
        texts = [t.encode() for t in rows.column("text").to_pylist()]
        self.data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        kinds = np.zeros(256, np.uint8)
        kinds[list(BLANKS)], kinds[list(BREAKS)] = 1, 2
        kind = kinds[self.data]
        gap = np.r_[True, kind > 0, True]
        self.starts, self.ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        self.langs = rows.column("lang").to_pylist()
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        lang_hash = rows.column("lang_hash").to_numpy().view(np.uint64)
        hashes = mixed(self._word_hashes() + lang_hash[self.text])
        distinct, number = np.unique(hashes, return_inverse=True)
        breaks = np.r_[0, np.cumsum(kind == 2)]
        new = np.r_[True, breaks[self.starts[1:]] > breaks[self.ends[:-1]]][:len(number)]
        #: Places of words in the row, and the word at each place.
        place = np.arange(len(number)) + np.cumsum(new)
        row = np.zeros(len(number) + new.sum() + 1, np.int64)
        row[place] = number + 1
        self.word_at = np.zeros(len(row), np.int64)
        self.word_at[place] = np.arange(len(number))
        self.depth, self.index = depth, PhraseIndex(row, depth)
        # Phrases of no words: all words of a language.
        used, count = np.unique(lang_hash[self.text], return_counts=True)
        self.lang_counts = [(self.langs[int(np.flatnonzero(lang_hash == h)[0])], int(c)) for h, c in zip(used, count)]
        starts, ends = self.index.words()
        #: For each length so far: starts, ends and hashes of the phrases.
        self.levels = [(starts, ends, distinct[self.index.first[starts] - 1])]
        self.word_hash = distinct

    def _word_hashes(self, some: int = 1 << 17) -> np.ndarray:
        hasher, found = SliceHashes(), [np.array([], np.uint64)]
        for at in range(0, len(self.starts), some):
            starts, ends = self.starts[at:at + some], self.ends[at:at + some]
            found.append(hasher.of(self.data[starts[0]:ends[-1]], starts - starts[0], ends - starts[0]))
        return np.concatenate(found)

    def extend(self, frequent: np.ndarray) -> None:
        """Phrases of one more word, if both phrases that they consist of are frequent."""
        starts, ends, hashes = self.levels[-1]
        lo, hi, rest = self.index.extend(starts[frequent], ends[frequent])
        # The phrase without its last word is the interval around the new one.
        around = np.searchsorted(starts, lo, "right") - 1
        held = frequent[around]
        lo, hi, rest = lo[held], hi[held], rest[held]
        first = self.word_hash[self.index.first[lo] - 1]
        self.levels.append((lo, hi, mixed(first * np.uint64(0x9E3779B97F4A7C15) + hashes[frequent][rest])))

    def question(self, turn: int, ranges: int) -> Question:
        """Counts of the phrases that a turn asks for: at first those of one and of two words, then one length at a time."""
        levels = self.levels[:2] if turn == 0 else self.levels[turn + 1:turn + 2]
        return Question(np.concatenate([x[2] for x in levels]), np.concatenate([x[1] - x[0] for x in levels]), ranges)

    def extend_to(self, turn: int, answers: pa.Table, ranges: int) -> list[np.ndarray]:
        """Finds all phrases that ``turn`` asks for; which of the shorter ones are frequent."""
        self.extend(np.ones(len(self.levels[0][0]), bool))
        frequent: list[np.ndarray] = []
        for told in range(turn):
            bits = self.question(told, ranges).bits(answers.filter(pa.compute.equal(answers.column("turn"), told)))
            frequent += np.split(bits, [len(self.levels[0][0])]) if told == 0 else [bits]
            if len(self.levels) < self.depth:
                self.extend(frequent[-1])
        return frequent

    def counted(self, level: int, frequent: np.ndarray) -> pa.Table:
        """Language, phrase and count of the frequent phrases of one length."""
        starts, ends, _ = self.levels[level]
        starts, ends, size = starts[frequent], ends[frequent], level + 1
        first = self.word_at[self.index.order[starts]]
        words = (first[:, None] + np.arange(size)).ravel()
        lengths = self.ends[words] - self.starts[words] + 1
        letters, stops = self.data[ragged(self.starts[words], lengths)], np.cumsum(lengths)
        letters[stops - 1] = 0x20
        last = stops[size - 1::size]
        inside = np.ones(len(letters), bool)
        inside[last - 1] = False
        offsets = np.r_[0, last] - np.arange(len(starts) + 1)
        phrases = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[inside])).cast(pa.string())
        langs = pa.array(self.langs, pa.string()).take(pa.array(self.text[first]))
        return pa.Table.from_arrays([langs, pa.array(np.full(len(starts), size, np.int32)), phrases, pa.array(ends - starts)], schema=COUNTED_ARROW)


def phrase_counts(docs: DataFrame, most_words: int = 3, least: int = 10, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of every phrase of up to ``most_words`` words with ``least`` or more occurrences in its language.

    The phrase of no words stands for all words of a language. Texts compare
    without the case of A-Z; a phrase doesn't go across ``.,;:!?`` or a line
    break. A null text is empty, a null language ``und``; rows that share an id
    count each. An empty table has no phrases. One shard holds whole texts, so
    its memory grows with the longest one.
    """
    depth = max(most_words, 2)
    turns = depth - 1
    text, lang = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(lang_col), F.lit("und"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    number = max(key_ranges(docs), -(-size // CHUNK_BYTES))
    ranges = max(key_ranges(docs), number // 4)
    shards = docs.select(F.pmod(F.xxhash64(F.col(id_col), text), F.lit(number)).cast("int").alias("chunk"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), text.alias("text"))

    def asker(turn: int):
        def ask(key: tuple, rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            shard = Shard(rows, depth)
            shard.extend_to(turn, answers, ranges)
            return shard.question(turn, ranges).rows(key[0].as_py())
        return ask if turn else lambda key, rows: ask(key, rows)

    def count(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(rows, depth)
        totals = pa.Table.from_pylist([{"lang": lang, "words": 0, "phrase": "", "n": n} for lang, n in shard.lang_counts], COUNTED_ARROW)
        return pa.concat_tables([totals, *(shard.counted(k, f) for k, f in enumerate(shard.extend_to(turns, answers, ranges)[:most_words]))])

    def often(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, back = np.unique(hashes, return_inverse=True)
        return np.bincount(back, counts)[back] >= least

    # One plan for all turns, so that texts are dealt out once.
    answers = None
    for turn in range(turns):
        grouped = shards.groupBy("chunk")
        asked = (grouped.cogroup(answers.groupBy("chunk")) if turn else grouped).applyInArrow(asker(turn), QUESTION)
        told = answer(asked, often).withColumn("turn", F.lit(turn))
        answers = answers.unionByName(told) if turn else told
    counted = shards.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(count, COUNTED)
    # A shard has each phrase once, so counts are only added up where they meet.
    return counted.repartition("lang", "words", "phrase").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, contained_percent: int = 50, top: int = 2000, **columns: str) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    ``a * a / (l * r)`` in millionths, rounded down; the cut with the lowest
    score counts, the first one of equals. A phrase is left out if one longer
    phrase around it has ``contained_percent`` or more of its occurrences. Equal
    scores are ranked by ``a``, then by the phrase. ``n`` is the number of words in the
    language. For nulls and odd rows see :func:`phrase_counts`.
    """
    counts = cut_lineage(phrase_counts(docs, most_words, least, **columns))
    words = F.split("phrase", " ")
    cuts = (counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "words", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ends = counts.where("words > 2").select("lang", F.col("n").alias("longer"), words.alias("w"), "words")
    inner = ends.select("lang", "longer", F.explode(F.array(*(F.array_join(F.slice("w", F.lit(at), F.col("words") - 1), " ") for at in (1, 2)))).alias("phrase"))
    kept = (best.join(inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.where("words = 0").select("lang", "n")
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")))


# Reference SQL (DuckDB) with the same parameters.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda x: x <> '') AS w
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
grams AS (
  SELECT lang, k, phrase, count(*) AS n
  FROM (SELECT lang, k, unnest([array_to_string(w[i:i+k-1], ' ') for i in range(1, len(w) - k + 2)]) AS phrase
        FROM pieces, (SELECT unnest([1, 2, 3]) AS k))
  GROUP BY ALL),
candidates AS (SELECT lang, k, phrase, n AS a, string_split(phrase, ' ') AS w FROM grams WHERE k > 1 AND n >= 10),
cuts AS (
  SELECT c.lang, c.k, c.phrase, c.a, cut, l.n AS l, r.n AS r,
         CAST(1000000::HUGEINT * c.a * c.a // (l.n::HUGEINT * r.n) AS BIGINT) AS score
  FROM (SELECT *, unnest(range(1, k)) AS cut FROM candidates) c
  JOIN grams l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1:cut], ' ')
  JOIN grams r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[cut+1:], ' ')),
best AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
kept AS (
  SELECT * FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE b.k = 2 AND c.k = 3 AND c.lang = b.lang AND 100 * c.a >= 50 * b.a
                    AND (array_to_string(c.w[1:2], ' ') = b.phrase OR array_to_string(c.w[2:3], ' ') = b.phrase))),
totals AS (SELECT lang, CAST(sum(n) AS BIGINT) AS n FROM grams WHERE k = 1 GROUP BY lang)
SELECT lang, rank, phrase, a, l, r, t.n, score
FROM (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept) JOIN totals t USING (lang)
WHERE rank <= 2000
"""
