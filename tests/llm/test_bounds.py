"""Stated error rates, sizes and rules of the secret scan, benchmark overlap, URL rules and archives."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from calltally.llm import decontamination, secret_scan, url_rules, web_archive


def test_random_keys_are_seldom_called_unlikely():
    rng = random.Random(5)
    for form, symbols in secret_scan.ENCODINGS:
        for length in (20, 33, 64, 700):
            keys = ("".join(rng.choices(symbols, k=length)) for _ in range(1500))
            values = [p for p in map(secret_scan.randomness, (k for k in keys if form.match(k))) if p is not None]
            # One in a hundred, and four standard deviations of a sample this large.
            assert np.mean(np.array(values) <= 0.01) <= 0.01 + 4 * (0.0099 / max(len(values), 1)) ** 0.5
    assert secret_scan.randomness("src/main/java/org/example/util2/util2/util2") < 0.001


def test_base_spans_equal_a_plain_search(spark):
    # Credentials made up for the test.
    texts = ["Password: hunter2hunter2 é token='abc'", "x api_key=ABCDEFGH12 apikey:short AKIA" + "Z9" * 8, "AKIAAKIA " + "0f" * 16 + "g" + "a" * 31, None, "", "secret=" + "ab12" * 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.test_tokens(docs).collect():
        t = r.text or ""
        plain = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", t) if len(m[1]) >= 8]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        assert [tuple(s) for s in r.base] == sorted(plain)


def test_overlap_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["Red", "blue", "é", "4x", "ÀB"], k=n))
    items = [("a", say(6)), ("b", say(5)), ("c", "blue"), (None, say(4)), ("d", "--"), ("e", None), ("a2", "RED, red; blue é")]
    items += [("again", items[0][1]), items[0]]
    docs = [(i, say(rng.randrange(60))) for i in range(40)] + [(40, None), (41, ""), (42, "...")]
    words = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or ""))).split()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for slice_bytes in (1_000_000, 40):
        for r in decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, 4, slice_bytes).collect():
            said, hits, owners = words(r.text), set(), set()
            for item, text in items:
                w = words(text)
                k = min(4, len(w))
                for i in range(len(w) - k + 1 if w else 0):
                    for j in range(len(said) - k + 1):
                        if said[j : j + k] == w[i : i + k]:
                            hits.update(range(j, j + k))
                            owners.add(item)
            assert (r.n_words, r.hits, r["items"]) == (len(said), sorted(hits), sorted(owners - {None}))


def test_large_benchmark_takes_little_memory():
    rng = random.Random(1)
    text = " ".join(f"{rng.randrange(10**6):x}" for _ in range(300_000))
    found = decontamination._windows([("a", text)], 10)
    lookup, places = found.found[10]
    assert len(found.text) + found.starts.nbytes + lookup.known.nbytes + lookup.seen.nbytes + places.nbytes < 6 * len(text)


def test_a_site_is_not_blocked_for_one_of_its_paths(spark):
    pages = [(f"http://www.example.com/{lang}/{i}",) for lang in ("de", "fr") for i in range(40)] + [("http://other.com/de/1",)]
    rows = url_rules.judge_urls(spark.createDataFrame(pages, "url string")).collect()
    assert all((r.verdict == "block") == ("example.com/de/" in r.url) for r in rows)


def test_labelled_urls_and_long_paths(spark):
    deep = "/".join(f"step{c}" for c in "abcdefghijklmnopqrstuvwxyzABCD")
    labelled = [(f"http://s{i}.info/{deep}", "block" if i % 20 else "allow") for i in range(400)]
    labelled += [(f"http://{a}.info/{b}/{i}", "block" if (a, b) == ("x", "y") else "allow") for a in "xz" for b in "yw" for i in range(50)]
    sought = [(f"http://new.org/{deep}", "block"), ("http://x.info/y/new", "block"), ("http://x.info/w/new", "allow"), ("http://z.info/y/new", "allow"), (None, "allow")]
    began = time.monotonic()
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u, _ in sought], "url string"), labelled=spark.createDataFrame(labelled, "url string, verdict string")).collect()
    assert {r.url: r.verdict for r in rows} == dict(sought) and time.monotonic() - began < 60
    none = spark.createDataFrame([], "url string, verdict string")
    assert url_rules.judge_urls(spark.createDataFrame(sought, "url string, v string"), labelled=none).filter(F.col("verdict") != "allow").count() == 0


def test_all_combinations_of_long_urls_are_mined(spark):
    # "a" and "b" mean "block" only together, and stand among many tokens with clearer verdicts.
    steps = [f"s{i:02}" for i in range(14)]
    rows = [([*steps, "a", "b"], "block")] * 50 + [(steps, "allow")] * 10 + [(["a", "c"], "allow")] * 50 + [(["b", "c"], "allow")] * 50 + [(["c"], "block")] * 9
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    found = {t: (v, c) for t, v, c in url_rules.mine_rules(labelled)}
    assert found["a", "b"] == ("block", 1.0) and found["a", "c"] == ("allow", 1.0)
    assert found == {t: (v, c) for t, v, c in url_rules.mine_rules(labelled, breadth=16)} == {t: (v, c) for t, v, c in url_rules.mine_rules(labelled, breadth=0)}


def test_archive_paths_of_object_stores():
    assert [web_archive._arrow_uri(p) for p in ("s3a://b/k", "dbfs:/x/y", "file:///t", "/t", "gs://b/k")] == ["s3://b/k", "/dbfs/x/y", "file:///t", "/t", "gs://b/k"]
