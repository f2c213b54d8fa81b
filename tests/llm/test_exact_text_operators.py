"""Fingerprint groups, periodic runs and collocations against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationflow.llm import collocations, fingerprint_groups, periodic_runs

SPACES = "[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("kolmun") + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, loops, null, empty, blank, tiny and long texts, repeated and missing ids, clashing columns."""
    base = prose(1, 400)
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 40)] + [" ".join(base).upper()] * 2
    texts += [None, "", " \n\t ", "a", "A  b\vc", "a b a b a b a b", "é é é é é é é. é é", " ".join(prose(2, 9000))]
    texts += ["x " * 40 + "y " + "x y z " * 9, " ".join(prose(3, 30) * 5 + prose(4, 7) * 6), "w" * 70_000]
    texts += [f"new york, new york city! the {w} big apple; big apple" for w in prose(5, 12)]
    rows = [(i, t, ("en", "fr", None)[i % 3], 1, "r", 2) for i, t in enumerate(texts)]
    rows += [(None, texts[0], "en", 1, "r", 2), (3, "a", "en", 1, "r", 2), (3, "a", "en", 1, "r", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, count int, place string, words int")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(SPACES, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_comparison_of_all_pairs(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, x) in enumerate(rows):
            group[i] = min(group[j] for j, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= 4)
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((doc, fp, least[g]) for (doc, fp), g in zip(rows, group))
    found = fingerprint_groups.fingerprint_groups(docs).collect()
    assert Counter((r.id, r.fp % 2 ** 64, r.group_id) for r in found) == expected
    assert len(set(group)) < len(rows) - 3


def test_no_close_pair_of_fingerprints_is_lost(spark, monkeypatch):
    """Chains of values that differ in up to four bits anywhere, with every anchor split over tasks."""
    monkeypatch.setattr(fingerprint_groups, "HOME_ROWS", 1)
    rng = random.Random(7)
    values = []
    for _ in range(60):
        x = rng.getrandbits(64)
        for step in range(12):
            values.append(x)
            for bit in rng.sample(range(64), 4 if step % 4 else 5):
                x ^= 1 << bit
    root = {v: v for v in values}
    for _ in range(12):
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in values for b in values if (a ^ b).bit_count() <= 4):
            break
    signed = np.array(values, dtype=np.uint64).view(np.int64)
    links = fingerprint_groups.close_fingerprints(spark.createDataFrame([(int(v),) for v in signed], "fp long")).collect()
    joined = {v: v for v in values}
    for _ in range(12):
        for r in links:
            a, b = r.a % 2 ** 64, r.b % 2 ** 64
            assert (a ^ b).bit_count() > 0
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == root


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def test_runs_equal_search_at_every_period(spark, docs):
    rng = random.Random(3)
    loops = []
    for i in range(300):
        words = []
        while len(words) < 60:
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 4, 5, 9])
        loops.append((1000 + i, " ".join(words)))
    docs = docs.select("doc_id", "text", "count").unionByName(spark.createDataFrame(loops, "doc_id long, text string"), True)
    expected = Counter()
    for r in docs.collect():
        words = re.findall(SPACES, r.text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[r.doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = periodic_runs.find_runs(docs).collect()
    assert Counter((r.id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == expected
    assert sum(len(r.runs) for r in found) > 300


def test_longest_run_is_the_first_of_equal_ones(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a b")], "doc_id long, text string")
    one, two = periodic_runs.run_summary(periodic_runs.find_runs(docs)).orderBy("id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)


def plain_collocations(rows, least: int, most: int) -> list[tuple]:
    counts, totals, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize("least, most", [(2, 50), (10, 2000)])
def test_collocations_equal_counts_of_all_phrases(docs, least, most):
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = collocations.find_collocations(docs, least_count=least, phrases=most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, least, most)


def test_filled_filter_changes_no_count(docs, monkeypatch):
    monkeypatch.setattr(collocations, "_frequent", lambda stretches, least: np.full(collocations.CELLS // 8, 255, np.uint8))
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = collocations.find_collocations(docs, least_count=10)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 10, 2000)


def test_empty_tables_give_empty_results(docs):
    none = docs.filter(F.lit(False))
    assert fingerprint_groups.fingerprint_groups(none).count() == 0
    assert periodic_runs.run_summary(periodic_runs.find_runs(none)).count() == 0
    assert collocations.find_collocations(none).count() == 0
