"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from candlewick.llm.arrays import stable_order
from candlewick.llm.byte_pairs import SPLIT_PATTERN, ColumnEncoder, code_point_classes, decode_ids, encode_texts, read_ranks, tokenizer_file
from candlewick.llm.components import components
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.licenses import NOTICES, license_notices
from candlewick.llm.packing import pack_documents, piece_bounds
from candlewick.llm.repeated_bytes import Pieces, remove_repeated_bytes
from candlewick.llm.repeated_passages import remove_repeated_passages
from candlewick.llm.shingle_join import Sets, _forest, similar_documents
from candlewick.llm.suffixes import starts_earlier
from candlewick.llm.toxicity import Lexicon, Matcher, learn_lexicon, toxicity_scores

SCHEMA = "doc_id long, text string, kept string, chunk int, score string"  # names that operators use themselves


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words with copies, changed copies and shared passages, and odd rows."""
    rnd = random.Random(5)
    words = [a + b for a, b in itertools.product(["ka", "lo", "Mi", "nu", "pe", "ra"], ["s", "té", "v.", "ng", "x", "中"])]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage = text(30)
    out = [None, "", "", " \n\t", "one", "ONE", "one two", "a\x0bb\xa0c", "same words here again " * 40, "x" * 30_000]
    for k in range(60):
        base = text(rnd.randrange(1, 120))
        out.append(base)
        if k % 3 == 0:
            changed = base.split(" ")
            changed[rnd.randrange(len(changed))] = "other"
            out += [base, base.upper(), " ".join(changed), base + "\n" + passage + " " + text(3)]
    rnd.shuffle(out)
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == want


def without_repeated_bytes(rows, length):
    """Brute force: every string of a length with the smallest document it starts in."""
    first, out = {}, {}
    for i, t in sorted(rows):
        t = (t or "").encode()
        for k in range(len(t) - length + 1):
            first.setdefault(t[k:k + length], i)
    for i, t in rows:
        t = (t or "").encode()
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if first[t[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeated_bytes(docs, rows, crowd):
    pieces = Pieces(pa.table({"doc_id": [i for i, _ in rows], "text": [t or "" for _, t in rows]}), 50, 8)
    assert max(pieces.anchor_counts()[1]) > 2
    assert {r[0]: tuple(r[1:4]) + (bytes(r[4]),) for r in remove_repeated_bytes(docs, crowd=crowd, block_bytes=5_000).collect()} == without_repeated_bytes(rows, 50)


def test_repeated_bytes_of_odd_rows(spark):
    same = "the same sixty characters stand in each of these odd rows, ok"
    odd = spark.createDataFrame([(None, same), (7, same), (7, same), (None, same), (8, None), (3, "short")], "doc_id long, text string")
    got = sorted(((r.doc_id or -1), r.n_bytes, r.n_removed) for r in remove_repeated_bytes(odd).collect())
    n = len(same)
    assert got == [(-1, n, n), (-1, n, n), (3, 5, 0), (7, n, 0), (7, n, 0), (8, 0, 0)]
    assert remove_repeated_bytes(odd.where("doc_id > 99")).count() == 0


def test_memory_for_repeated_bytes():
    """A chunk of 6 MB of made-up text takes a small multiple of its size."""
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("abcdefgh ", k=3_000)) for _ in range(1_000)] * 2
    rows = pa.table({"doc_id": range(len(texts)), "text": texts})
    pieces = Pieces(rows, 50, 1)
    hashes, counts = pieces.anchor_counts()
    reply = lambda turn, values: pa.table({"turn": [turn], "key_range": [0], "reply": [values.tobytes()]})
    tracemalloc.start()
    pieces.select(reply(1, np.full(len(hashes), 1, np.uint8)))
    gone = pieces.removed(reply(2, np.packbits(np.zeros(int(pieces.strings[pieces.kept].sum()), bool))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not gone[:3_000_000].any() and gone[3_000_000:].all()
    assert peak < 60 * len(gone), peak / len(gone)


def test_stable_order_of_few_and_many_numbers():
    for most in (5, 1 << 17):
        numbers = np.random.default_rng(2).integers(0, most, 300_000)
        assert (stable_order(numbers) == np.lexsort((np.arange(len(numbers)), numbers))).all()
    assert stable_order(np.array([], np.int64)).tolist() == []


def test_strings_on_the_transform():
    rnd = random.Random(3)
    for case in range(60):
        text = bytes(rnd.choices(b"ab" if case % 2 else b"abc", k=rnd.randrange(1, 90))) * (1 + case % 3)
        docs, length = sorted(rnd.choices(range(5), k=len(text))), rnd.randrange(1, 30)
        turned = [(text * 30)[k:k + length] for k in range(len(text))]
        first = {s: d for s, d in reversed(list(zip(turned, docs)))}
        assert starts_earlier(np.frombuffer(text, np.uint8), np.array(docs), length).tolist() == [first[s] < d for s, d in zip(turned, docs)]


def test_repeated_passages(docs, rows):
    seen, want = {}, {}
    for i, t in rows:
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).collect()} == want
    assert sum(w[1] for w in want.values()) > 100
    layout = {r.doc_id: r for r in remove_repeated_passages(docs, keep_layout=True).collect()}
    assert all(layout[i].kept == (t or "") for i, t in rows if not want[i][1])
    assert all(layout[i].kept.encode().split() == w[2].encode().split() for i, w in want.items())


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_documents(docs, rows, width, percent):
    sets = {}
    for i, t in rows:
        w = lower(t).encode().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}


def test_encoding_matches_the_library_on_odd_strings():
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rnd = ColumnEncoder(ranks, code_point_classes(), cache_size=500), random.Random(3)
    parts = ["a", "s", "t", "'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "1", "٣", "é", "中", "😀", "　", "\x85", "!", "$$", "\x1c", "́", "\r\n", "<|endoftext|>"]
    for _ in range(300):
        texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(10)]
        assert [x.tolist() for x in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_long_words_that_plain_power_sums_confuse(spark):
    """A word of 1,024 letters in Thue-Morse order and the same with its two letters swapped."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [x.tolist() for x in ColumnEncoder(ranks, code_point_classes()).encode([one, two])] == [library.encode_ordinary(t) for t in (one, two)]
    words = "a b c d e f g h i j k l "
    texts = spark.createDataFrame([(1, words + one), (2, words + two), (3, one), (4, two)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(texts).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
    assert {r.doc_id: r.component_id for r in similar_documents(texts.where("doc_id > 2")).collect()} == {3: 3, 4: 4}


def test_pieces_with_equal_hashes_keep_their_own_ids():
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoder = ColumnEncoder(ranks, code_point_classes())
    encoder.hashes.of = lambda data, starts, ends: np.full(len(starts), 7, np.uint64)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["one two three", "", "two é", "three"]
    assert [x.tolist() for x in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_few_links_of_a_crowd():
    """Copies that differ in one word each: as many links as join them, not one for each pair."""
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join([*words[:k], "other", *words[k + 1:]]) for k in range(0, 200, 2)]
    sets = Sets(pa.table({"doc_id": range(len(texts)), "text": texts}), 5)
    everyone = np.arange(len(texts))
    assert len(_forest(sets, everyone, everyone, everyone.copy(), 80)) == len(texts) - 1


def test_round_trip(docs, rows):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, ranks), ranks).collect()}
    assert {i: bytes(r.decoded).decode() for i, r in found.items()} == {i: t or "" for i, t in rows}
    assert all(len(r.ids) == len(r.offsets) == 4 * r.n_tokens for r in found.values())


def test_packing(docs, rows):
    capacity = 64
    found = pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), capacity=capacity).toPandas()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = {}
    for i, t in rows:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want |= {(i, k): (a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(piece_bounds(len(ids), capacity))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found.itertuples()} == want
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= capacity
    first_fit = []
    for n in sorted(found.length, reverse=True):
        at = next((k for k, room in enumerate(first_fit) if room >= n), None)
        if at is None:
            first_fit.append(capacity - n)
        else:
            first_fit[at] -= n
    assert found.sequence_id.nunique() <= len(first_fit)


def test_toxicity(spark):
    rnd = random.Random(9)
    plain = ["river", "stone", "green", "walk", "letter", "cloud", "paper", "garden", "winter"]
    text = lambda n, *more: " ".join(rnd.sample([*(rnd.choice(plain) + rnd.choice("abcdefgh") for _ in range(n)), *more], n + len(more)))
    labelled = [(text(30), 0) for _ in range(300)] + [(text(30, "grumbolt" + rnd.choice("abc")), 1) for _ in range(60)]
    lexicon = learn_lexicon(spark.createDataFrame(labelled + [(None, 1), ("river", None)], "text string, toxic int"))
    assert any("grumboit".startswith(e) for e in lexicon.weights)
    tried = {1: text(20, "grumbolta"), 2: text(20, "GRUMB0LTA"), 3: text(20, "grumbоlta"), 4: text(20), 5: "", 6: None}
    scores = {r.doc_id: r.score for r in toxicity_scores(spark.createDataFrame(list(tried.items()), "doc_id long, text string"), lexicon).collect()}
    assert {i for i, s in scores.items() if s >= 0.7} == {1, 2, 3} and scores[5] == scores[6]


def test_exception_phrases():
    matcher = Matcher(Lexicon({"badword": 2.0}, frozenset({"badwordless"})))
    assert matcher.density("a badword here") > 0 == matcher.density("a badwordless notbadword here")


def test_licenses(spark):
    texts = {1: "x y. Released under the MIT License.", 2: "Licensed under the APACHE license,\nversion 2.0", 3: "under the sea with the license", 4: None, 5: ""}
    found = license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0")}


def test_notice_of_three_words(spark):
    texts = {1: "All rights reserved.", 2: "one two (c) 2020. ALL RIGHTS\nRESERVED", 3: "all rights are reserved", 4: "rights reserved"}
    found = license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "All rights reserved", 1), (2, "All rights reserved", 5)}


def test_licenses_with_inserted_words(spark):
    """Made-up edits: every notice with as many words put in as a containment of 0.8 allows, each splitting one pair."""
    rnd, texts = random.Random(3), {1: ("MIT", "Released under the terms of the MIT License")}
    for name, notice in NOTICES.items():
        for _ in range(20):
            words = re.findall(r"\w+", notice)
            pairs = len(set(zip(map(str.lower, words), map(str.lower, words[1:]))))
            for at in sorted(rnd.sample(range(1, len(words)), pairs // 5), reverse=True):
                words.insert(at, "inserted")
            texts[len(texts) + 1] = (name, " ".join(["word"] * rnd.randrange(4) + words + ["end"]))
    found = license_notices(spark.createDataFrame([(i, t) for i, (_, t) in texts.items()], "doc_id long, text string")).collect()
    assert {(i, name) for i, (name, _) in texts.items()} <= {(r.doc_id, r.license) for r in found}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    for result in (exact_duplicates(none), remove_repeated_passages(none), similar_documents(none), encode_texts(none, ranks), pack_documents(none, ranks), license_notices(none), toxicity_scores(none, Lexicon())):
        assert result.count() == 0


def test_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(rows).collect()) == [False, False, True, True]
    assert remove_repeated_passages(rows).count() == 4
    assert sorted(str(r.component_id) for r in similar_documents(rows).collect()) == ["1", "None", "None"]


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star, settled = [(500, i) for i in range(470, 530)], [(i, 900) for i in range(901, 910)]
    ring = [(700 + i, 700 + (i * 7 + 7) % 20) for i in range(20)]
    links = chain + star + settled + ring + [(3, 3), (2, 1), (2, 1)]
    least = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(least) and {r.doc_id: r.component_id for r in found} == least
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
