"""Phrase mining, the conversation trie and packing against plain recounts. All texts and chat turns are made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from calltally.llm import packing, phrases, prefix_trie
from calltally.llm.common import table


def plain_collocations(rows, size, least, covered, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, size + 1) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longest = defaultdict(int)
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longest[lang, words[i : i + k]] = max(longest[lang, words[i : i + k]], a)
    listed = defaultdict(list)
    for (lang, words), a in found.items():
        if 100 * longest[lang, words] < covered * a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            listed[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, x, y, totals[lang], -s) for lang, all_ in listed.items()
            for rank, (s, a, p, x, y) in enumerate(sorted(all_)[:top], 1)}


COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def chatter(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice("the of a cat sat Mat é 漢字 x-y".split()) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))


def test_phrases_match_a_plain_recount(spark, monkeypatch):
    rows = [(None, None), ("en", ""), ("en", " .,\n"), ("en", "the cat"), ("en", "the cat"), (None, chatter(1, 300)), ("de", chatter(2, 5000))]
    rows += [("en", chatter(i, 400)) for i in range(3, 9)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    for size, least, top in ((3, 10, 2000), (4, 5, 7)):
        got = phrases.collocations(docs, size, least, top=top).select(*COLUMNS).collect()
        assert len(got) > 10 and {tuple(r) for r in got} == plain_collocations(rows, size, least, 50, top)
    # Groups too small for one word's suffixes give the same counts.
    want = {tuple(r) for r in phrases.phrase_counts(docs).filter("n >= 10").collect()}
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 5)
    assert {tuple(r) for r in phrases.phrase_counts(docs).filter("n >= 10").collect()} == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counting_phrases_leaves_no_shuffle_files(spark):
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {f for folder in folders for f in Path(folder).rglob("shuffle_*")}
    docs = spark.createDataFrame([("en", chatter(i, 400)) for i in range(9)], "lang string, text string")
    before = files()
    found = phrases.collocations(docs)
    began = time.monotonic()
    while (left := files() - before) and time.monotonic() - began < 10:
        time.sleep(0.2)
    assert not left and found.count() > 10


def test_document_phrases_match_a_plain_recount(spark, sf001):
    rows = [(r.lang, r.text) for r in table(spark, sf001, "documents").collect()]
    got = {tuple(r) for r in phrases.document_phrases(spark, sf001).select(*COLUMNS).collect()}
    assert got == plain_collocations(rows, 3, 10, 50, 2000)


def plain_trie(talks):
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = sorted(c for c in members[node] if len(talks[c]) == len(node))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words,
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("band", [2, 8])
def test_trie_matches_a_plain_one(spark, band):
    rng = random.Random(band)
    talks = {}
    for conv_id in range(60):
        start = talks[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        talks[conv_id] = start[: rng.randrange(len(start) + 1)] + [(rng.choice(["user", "", "bot"]), rng.choice(["", "hi", "two words", "é \x0b x"])) for _ in range(rng.randrange(6))]
    talks[70], talks[71], talks[72] = [("user", f"turn {i}") for i in range(90)], [("user", f"turn {i}") for i in range(85)], []
    rows = [(c, None if i == 0 else i, role or None, text or None, 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = sorted(map(tuple, prefix_trie.prefix_trie(turns, ids, band).collect()), key=str)
    assert got == plain_trie(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_best_fit_places_like_one_piece_at_a_time():
    rng = random.Random(1)
    for window in (8, 10, 64):
        sizes = sorted((rng.randrange(1, window + 1) for _ in range(300)), reverse=True)
        left = []
        for size in sizes:
            fits = [room for room in left if room >= size]
            if fits:
                left.remove(min(fits))
            left.append((min(fits) if fits else window) - size)
        used = defaultdict(list)
        for length, first, end, sequence, each, offset in packing.best_fit(Counter(sizes), window):
            for i in range(end - first):
                used[sequence + i // each].append((offset + i % each * length, length))
        assert sorted(window - sum(n for _, n in v) for v in used.values()) == sorted(left)
        for pieces in used.values():
            assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " \n", "same text", "same text", "Ça va? It's 漢字\x1c x <|endoftext|>y", *(chatter(i, 40 * i) for i in range(1, 40)), chatter(99, 9000)]
    docs = spark.createDataFrame([(None if i == 3 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    packed = packing.pack_documents(docs, window=512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    found = defaultdict(dict)
    for r in packed:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 512
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(found[None if i == 3 else i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
    rows = packing.sequences(packing.pack_documents(docs, window=512)).collect()
    assert sum(r.length for r in rows) == sum(r.length for r in packed) and all(len(r.ids) == 4 * r.length <= 2048 for r in rows)
    assert len(rows) <= sum(r.length for r in rows) / 512 + 2
    assert packing.pack_documents(docs.limit(0)).count() == 0
