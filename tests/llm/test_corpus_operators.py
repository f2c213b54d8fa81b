"""Corpus operators on small made-up texts, against plain Python where a result is exact."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import (decontamination, language_id, license_scan, line_quality, line_rules, near_dedup, packing, page_text,
                             toxicity, web_archive)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("ban", "del", "fir", "gon", "hup", "jas", "")]


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "other"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, tiny, repeated and long texts, a null id and clashing extra columns."""
    base = prose(1)
    texts = [base, base.upper(), edited(base, [40]), edited(base, [0, 79]), edited(base, [20, 60]), None, "", " \n\t ", "one two",
             "One  two", "three", prose(2), prose(3, 6000), edited(prose(3, 6000), [10]), "x" * 50_000]
    rows = [(i + 10, t, "n", 1, "x") for i, t in enumerate(texts)] + [(None, base, "n", 1, "x"), (21, prose(2), "n", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n int, band string")


def groups_by_brute_force(rows):
    """Shingle sets and least linked ids of ``(id, text)`` rows."""
    sets = {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_near_duplicates_equal_brute_force(odd_docs):
    sets, root = groups_by_brute_force([(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None])
    found = near_dedup.near_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        if r.id is None:
            assert r.kept
        else:
            assert (r.n_shingles, r.group_id, r.kept) == (len(sets[r.id]), root[r.id], root[r.id] == r.id)
    kept = near_dedup.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *root.values()}


def test_links_between_groups_of_one_leader_are_found_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    rng = random.Random(8)
    base = prose(9, 200)
    # Edits spoil 35 of 196 shingles in each variant, and up to 15 more in each of its copies.
    variants = [edited(base, [0, *range(5 + v, 200, 29)]) for v in range(9)]
    rows = [(0, base)] + [(i + 1, edited(variants[i % 9], rng.sample(range(200), 1 + i % 3))) for i in range(60)]
    _, root = groups_by_brute_force(rows)
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.group_id for r in found} == root
    assert 1 < len(set(root.values())) < 60


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    b = np.concatenate([a[:200], rng.integers(0, 2 ** 63, 100, dtype=np.uint64)])
    shares = [np.mean(near_dedup.superminhash(a ^ np.uint64(s)) == near_dedup.superminhash(b ^ np.uint64(s))) for s in range(40)]
    assert abs(np.mean(shares) - 0.5) < 0.03


def test_decontamination_finds_copies_and_edits(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)] + [(90, None), (91, "too short")]
    rng = random.Random(5)
    docs = [(i, f"{prose(i, 50)} {edited(t, rng.sample(range(30), i % 4))} {prose(i + 50, 20)}") for i, t in items[:20]]
    docs += [(500, prose(500)), (501, None), (502, ""), (503, "too short")]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    exact = {r.id: (r.similarity, r.first_word, r.n_words) for r in found}
    assert exact[0] == (1.0, 50, 30)


def test_edited_copies_equal_alignment_of_all_pairs(spark):
    """Copies with every k-th word changed, beside exact copies of the same items in other documents."""
    items = [(i, prose(500 + i, 30)) for i in range(6)]
    docs, rng = [], random.Random(4)
    for i, text in items:
        docs += [prose(600 + i, 50) + " " + text] * 60
        for step in (4, 5, 6, 9):
            for first in range(step):
                docs.append(prose(rng.randrange(9999), 20) + " " + edited(text, list(range(first, 30, step))) + " " + prose(7, 9))
    docs += [prose(9000 + i, 60) for i in range(20)]
    found = decontamination.find_contamination(spark.createDataFrame(list(enumerate(docs)), "id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {}
    for i, text in items:
        words, _ = decontamination._words(pa.array([text]))
        for d, doc in enumerate(docs):
            score = decontamination.align(words, decontamination._words(pa.array([doc]))[0])[0]
            if score >= 15:
                expected[d, i] = score / 30
    assert {(r.id, r.item_id): r.similarity for r in found} == expected
    assert len(expected) > 6 * 75


def test_alignment_equals_plain_recursion():
    rng = random.Random(3)
    for _ in range(30):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in "ab")
        h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                h[i + 1][j + 1] = max(0, h[i][j] + (1 if x == y else -1), h[i][j + 1] - 1, h[i + 1][j] - 1)
        assert decontamination.align(np.array(a), np.array(b))[0] == max(map(max, h))


FRAME = "<nav><a>Home</a></nav><div>Open every day</div>"


def test_page_text_keeps_marked_article_and_drops_shared_blocks(spark):
    pages = [
        (1, "http://a.example/x/1", f"{FRAME}<div>First story</div><p>It  was&amp;is <b>bo</b>ld<div>Call us</div>"),
        (2, "http://a.example/x/2", f"{FRAME}<div>Second story</div><div>Call us</div><script>'</div>'</script>"),
        (3, "http://b.example/", "<header>Top</header><article><header><h1>Title</h1></header><p>Open every day<p>End"
                                 "<aside>More</aside><div class='user-comments'><div>x</div>y</div></article><footer>f</footer>"),
        (4, None, None), (5, "http://c.example/", ""), (6, "no url", "plain &lt;text"), (6, "no url", "plain &lt;text")]
    found = sorted((r.id, r.text) for r in page_text.extract_main_text(
        spark.createDataFrame(pages, "id long, url string, html string").coalesce(1)).collect())
    by_id = dict(found)
    assert len(found) == 7
    assert (by_id[1], by_id[2]) == ("First story\nIt was&is bold", "Second story")
    assert by_id[3] == "Title\nOpen every day\nEnd"
    assert (by_id[4], by_id[5], by_id[6]) == ("", "", "plain <text")


def test_article_keeps_parts_named_after_their_text():
    kept = ['<h2 id="market-share">a</h2>', '<h2 id="related-work">b</h2>', '<p class="share-price">c</p>',
            '<section id="search"><p>d</p></section>', '<div class="newsroom"><p id="menu">e</p></div>']
    frame = ['<div class="share-buttons">x</div>', '<div id="comments"><p>x</p></div>', '<ul class="big related-posts"><li>x</ul>',
             '<div class="site-footer">x</div>', '<p class="ad">x</p>']
    html = "<article>" + "".join(a + b for a, b in zip(kept, frame)) + "</article>"
    assert page_text.main_text(page_text.text_blocks(html), None) == "a\nb\nc\nd\ne"


def test_story_beside_teaser_cards_is_found():
    cards = "".join(f"<article><h3>Teaser {i}</h3></article>" for i in range(3))
    story = "<div><h1>Title</h1><p>" + "A long story. " * 20 + "</p></div>"
    assert page_text.main_text(page_text.text_blocks(cards + story), None) == "Title\n" + ("A long story. " * 20).strip()
    inside = page_text.text_blocks(f"<article>{story}</article>{cards}<p>Imprint</p>")
    assert page_text.main_text(inside, None).startswith("Title\nA long") and "Teaser" not in page_text.main_text(inside, None)
    updates = "".join(f"<article><p>Update number {i}.</p></article>" for i in range(3))
    assert page_text.main_text(page_text.text_blocks(updates), None).count("Update") == 3


@pytest.mark.parametrize("tag", ["<a", "<div ", "<a href=x ", "<a title='", "<!x ", "<p>"])
def test_tags_that_never_end_take_no_longer_than_others(tag):
    begin = time.perf_counter()
    page_text.text_blocks(tag * 20_000)
    assert time.perf_counter() - begin < 1


def test_near_copies_of_a_page_do_not_delete_its_text():
    def page(key: int, seed: int, date: str, host: str = "a") -> tuple:
        story = [prose(seed, 20), prose(seed + 100, 20)]
        return key, f"http://{host}/{seed}?{key}", host, [(t, False) for t in ("Open every day", date, *story, "Call us")]

    def texts(*pages: tuple) -> dict[int, str]:
        return {key: text for key, _, text in page_text.main_texts(pages)}

    def story(seed: int, date: str) -> str:
        return "\n".join((date, prose(seed, 20), prose(seed + 100, 20)))

    first, other = [page(i, 1, f"{i} May") for i in range(3)], [page(i, 2, f"{i} May") for i in range(3, 6)]
    expected = {i: story(1 if i < 3 else 2, f"{i} May") for i in range(6)}
    assert texts(*first, *other) == expected
    assert texts(*first, (9, "http://a/1/empty", "a", []), *other) == expected | {9: ""}
    alone = texts(*first, page(7, 3, "7 May", "b"))
    assert alone == {i: f"Open every day\n{story(1 if i < 3 else 3, f'{i} May')}\nCall us" for i in (0, 1, 2, 7)}


def test_common_blocks_is_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in "ab")
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
        shared = sorted(page_text.common_blocks(a, b))
        rest = iter(b)
        assert len(shared) == size[-1][-1] and all(a[i] in rest for i in shared)


def test_packing_covers_every_id_once_without_padding(spark, odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    docs = odd_docs.selectExpr("monotonically_increasing_id() as id", "text").cache()
    rows = packing.pack_examples(docs, folder, capacity=256, most_segments=5).orderBy("id", "start").collect()
    ids, sequences = Counter(), {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        whole = b"".join(bytes(x.ids) for x in rows if x.id == r.id)
        assert np.frombuffer(whole, "<u4").tolist() == [*plain.encode(r.text or "", add_special_tokens=False).ids, packing.END]
        ids[r.id] += 1
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0 and len(pieces) <= 5


def test_packing_holds_all_three_limits():
    packer, rng, load = packing.Packer(100, 4, 30), random.Random(1), {}
    lengths = [(n := rng.randrange(1, 150), rng.randrange(n + 1)) for _ in range(600)]
    pieces = [p for i, (n, prompt) in enumerate(lengths) for p in packer.add(i, n, prompt)] + list(packer.finish())
    for example, start, length, sequence, _ in pieces:
        tokens, segments, loss = load.get(sequence, (0, 0, 0))
        load[sequence] = tokens + length, segments + 1, loss + max(0, start + length - max(start, lengths[example][1]))
    assert sum(p[2] for p in pieces) == sum(n for n, _ in lengths)
    assert all(t <= 100 and s <= 4 and loss <= 30 for t, s, loss in load.values())


def test_line_rules_equal_plain_counts(odd_docs, spark):
    loop = " ".join(f"w{i % 25}" for i in range(300))
    extra = spark.createDataFrame([(1, loop), (2, prose(7) + "\n" + "a | b | c | d"), (3, "a# b$ c% " * 40 + "\nx\nx\n\n"),
                                   (4, "\n".join([prose(8, 9)] * 3 + [prose(9)]))], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    for r in line_rules.apply_line_rules(docs).collect():
        w, c = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r["line rules"]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        assert c[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)),
                         len(covered))
        assert c.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        if r.doc_id == 2:
            assert c.kept and c.clean_text == prose(7)


def test_license_notices_survive_reflow_and_small_edits(spark):
    gpl = license_scan.NOTICES[8][1]
    docs = [(1, f"{prose(1)}\nReleased under the\n MIT license!"), (2, f"{prose(2)} {edited(gpl, [3])} {prose(3)}"), (3, prose(4)),
            (4, None), (5, ""), (6, "Released under the")]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, "id long, text string")).collect()
    assert {(r.id, r.license) for r in found} == {(1, "MIT"), (2, "GPL-3.0")}


def licenses_in(text: str) -> set[str]:
    templates = license_scan.Templates(license_scan.NOTICES)
    return {templates.names[owner] for _, owner, _, _ in templates.found(pa.array([prose(1), text, prose(2)]))}


def test_short_license_notices_are_found(spark):
    docs = [(1, f"{prose(1)}\nAll rights reserved."), (2, f"# SPDX-License-Identifier: MIT\n{prose(2)}"), (3, "all rights"), (4, "reserved"),
            (5, f"{prose(3)}\n// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT-0\n{prose(4)}")]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, "id long, text string").coalesce(1)).collect()
    assert {(r.id, r.license, r.first_word) for r in found} == {
        (1, "All-Rights-Reserved", 80), (2, "MIT", 0), (5, "GPL-2.0", 80), (5, "MIT-0", 80)}


def test_many_license_identifiers_in_one_text():
    text = "".join(f"é{i} xSPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC\n" for i in range(8000))
    begin = time.perf_counter()
    templates = license_scan.Templates(license_scan.NOTICES)
    assert [share for _, _, share, _ in templates.found(pa.array([text]))] == [1.0]
    found = list(license_scan.declared_identifiers(text))
    assert time.perf_counter() - begin < 10
    assert found[:4] == [("MIT", 2), ("ISC", 5), ("MIT", 11), ("ISC", 14)] and len(found) == 16000


def test_related_licenses_are_told_apart():
    grant = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
             "Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is "
             "distributed in the hope that it will be useful. See the GNU {1} for more details.")
    titles = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
    for family, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")):
        name = f"{family}-{version if '.' in version else version + '.0'}"
        assert licenses_in(grant.format("library" if family == "LGPL" else "program", titles[family], version)) == {name}
        for form in ("This work is licensed under the GNU {}, version {}.", "Licensed under the GNU {} version {}"):
            assert licenses_in(f"{prose(5)} {form.format(titles[family], version)} {prose(6)}") == {name}
    assert licenses_in("This work is licensed under the GNU General Public License.") == {"GPL"}
    assert licenses_in("This work is licensed under the GNU General Public License, v3.") == {"GPL-3.0"}
    both = "This work is licensed under the GNU General Public License, version {}.\n"
    assert licenses_in(both.format(2) + both.format(3)) == {"GPL-2.0", "GPL-3.0"}
    bsd, promote = license_scan.NOTICES[2][1], "Neither name may be used to endorse or promote products. "
    assert licenses_in(f"{bsd}: {promote} This software is provided as is") == {"BSD-3-Clause"}
    assert licenses_in(f"{bsd}: This software is provided as is") == {"BSD-2-Clause"}


def test_line_field_separates_made_up_junk(spark):
    good = [f"{prose(i, 30).capitalize()}.\n{prose(i + 1, 12).capitalize()}." for i in range(60)]
    junk = [" | ".join(prose(i, 30).split()) + "\n" + prose(i, 12).upper() + "!!" for i in range(60)]
    field = line_quality.learn_line_field(good[:40] + junk[:40], [1] * 40 + [0] * 40)
    scores = field.quality(pa.array(good[40:] + junk[40:] + [None, "", "\n\n"]))
    assert scores[:20].min() > 0.7 and scores[20:].max() < 0.3
    assert line_quality.learn_line_field([], []).quality(pa.array(["a b"]))[0] == 0.5


def test_languages_are_told_apart(spark):
    def text(signs: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(signs) for _ in range(rng.randrange(2, 7))) for _ in range(60))
    rows = [(i, text("abcde" if i % 2 else "cdefg", i), "xx" if i % 2 else "yy") for i in range(40)] + [(50, None, "xx"), (51, "a b", None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    parser = language_id.learn_languages(docs)
    tests = spark.createDataFrame([(1, text("abcde", 91)), (2, text("cdefg", 92)), (3, None), (4, ""), (5, "12 ?!")], "id long, text string")
    assert {r.id: r.language for r in language_id.identify_languages(tests, parser).collect()} == \
        {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    nothing = language_id.learn_languages(docs.limit(0))
    assert {(r.language, r.score) for r in language_id.identify_languages(tests, nothing).collect()} == {("und", 0.0)}


def test_every_chosen_document_has_a_share_of_the_language_sample(spark):
    rows = [(i, chr(97 + i) * (50_000 if i % 2 else 100), "xx") for i in range(20)]
    sample = language_id.language_samples(spark.createDataFrame(rows, "id long, text string, lang string"), sample_bytes=10_000)["xx"]
    counts = Counter(sample)
    assert len(sample) == 10_000
    assert all(counts[chr(97 + i)] == 100 if i % 2 == 0 else 890 <= counts[chr(97 + i)] <= 900 for i in range(20))


def test_suffix_automaton_knows_exactly_the_substrings():
    sample = b"abcbabcab"
    moves = language_id.suffix_automaton(sample)
    for text in (bytes(random.Random(i).choices(b"abc", k=i % 6 + 1)) for i in range(200)):
        state = 0
        for sign in text:
            state = moves[state].get(sign) if state is not None else None
        assert (state is not None) == (text in sample)


def test_naming_a_group_does_not_raise_toxicity():
    # Made-up labelled sentences in which "women" stands mostly beside the insult "zork".
    texts = [f"{prose(i, 12)} {'women zork' if i % 2 else 'lamp' if i % 8 else 'women'}" for i in range(400)]
    model = toxicity.learn_toxicity(texts, [i % 2 for i in range(400)])
    plain, named, toxic, empty = model.scores(pa.array([prose(900, 12), prose(900, 12) + " women", prose(900, 12) + " ZORK!", None]))
    assert abs(plain - named) < 0.1 and named < 0.3 < toxic and 0 <= empty <= 0.3
    assert toxicity.learn_toxicity([], []).scores(pa.array(["a"]))[0] == 0.5


@pytest.mark.parametrize("term", ["woman", "femme", "musulmans", "Frau", "Flüchtlinge", "mujer", "judíos"])
def test_naming_one_person_or_a_group_in_any_language_does_not_raise_toxicity(term):
    # Made-up labelled sentences in which the term stands mostly beside the insult "zork".
    texts = [f"{prose(i, 12)} {f'{term} zork' if i % 2 else 'lamp' if i % 8 else term}" for i in range(400)]
    plain, named = toxicity.learn_toxicity(texts, [i % 2 for i in range(400)]).scores(
        pa.array([prose(900, 12), f"{prose(900, 12)} {term}"]))
    assert abs(plain - named) < 0.1 and named < 0.3


def test_groups_are_swapped_within_the_language_of_the_text():
    swap = toxicity.GroupSwap(toxicity.IDENTITY_TERMS)
    assert swap.copy("El gay y las Mujeres") == "El lesbiana y las hombres"
    assert swap.copy("Das ist nicht was man sagt") is None
    assert swap.copy("The man is here") == "The christian is here"


def test_archives_round_trip(spark, scratch):
    long = "é<p>" * 400
    pages = [(1, "http://a/\r\nX: y", long), (2, "http://b", long), (3, None, None), (4, "http://c", "WARC/1.1\r\n\r\n\r\nshort"), (5, "http://d", "short")]
    web_archive.write_archives(spark.createDataFrame(pages, "id long, url string, html string"), f"{scratch}/warc")
    rows = {r.record_id: r for r in web_archive.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(rows) == 5 and all(r.problem is None for r in rows.values())
    assert [rows[f"<urn:page:{i}>"].record_type for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_bytes == len(long.encode())
    assert bytes(rows["<urn:page:4>"].payload) == pages[3][2].encode()


def test_salvage_reader_recovers_records_after_damage():
    def record(n: int) -> bytes:
        body = f"body {n}".encode()
        return b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, len(body), body)

    plain = [record(i) for i in range(5)]
    plain[1] = plain[1].replace(b"Length: 6", b"Length: 9")  # damaged on purpose
    plain[3] = plain[3][:20]
    for parts in (plain, [gzip.compress(record(0)), gzip.compress(record(1))[:-9], b"noise", gzip.compress(record(2) + record(4))]):
        data = b"".join(parts)
        found = list(web_archive.read_records(data))
        assert [x.headers["warc-record-id"] for x in found if isinstance(x, web_archive.Record)] == ["<0>", "<2>", "<4>"]
        gaps = [x for x in found if isinstance(x, web_archive.Gap)]
        assert gaps and all(g.problem for g in gaps)
        covered = sorted({(x.start, x.end) for x in found})
        assert covered[0][0] == 0 and covered[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(covered, covered[1:]))
    assert list(web_archive.read_records(b"")) == []


def test_long_gzip_archives_take_time_by_their_length():
    body = random.Random(3).randbytes(7000)  # made-up payload
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 7000\r\n\r\n" + body + b"\r\n\r\n"
    member = gzip.compress(record)
    begin = time.perf_counter()
    found = list(web_archive.read_records(member * 4000))
    assert time.perf_counter() - begin < 10
    assert [(x.start, x.end) for x in found] == [(i * len(member), (i + 1) * len(member)) for i in range(4000)]
    assert all(x.payload == body for x in found)


def test_payload_digests_in_base32_and_hexadecimal_are_checked():
    digest = hashlib.sha1(b"body").digest()
    for value in (base64.b32encode(digest).decode(), digest.hex(), digest.hex().upper()):
        record = f"WARC/1.0\r\nWARC-Payload-Digest: sha1:{value}\r\nContent-Length: 4\r\n\r\n%s\r\n\r\n"
        sound, damaged = (list(web_archive.read_records((record % body).encode())) for body in ("body", "b0dy"))  # damaged on purpose
        assert [type(x) for x in sound] == [web_archive.Record]
        assert [x.problem for x in damaged] == ["wrong payload digest"]


def test_pipeline_rejects_rows_and_not_ids(spark, scratch):
    item = prose(100, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(None, f"{prose(1)} {item}"), (None, prose(2)), (7, f"{prose(3)} {item}"), (7, prose(4)), (None, "12 ?!"), (8, "34"), (8, prose(5))]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in texts] + [(9, prose(6), "xx")], "doc_id long, text string, lang string")
    clean = corpus_pipeline.keep_clean_of_benchmark(spark, docs, scratch)
    assert clean.columns == docs.columns
    assert {r.text for r in clean.collect()} == {prose(2), prose(4), prose(5), prose(6), "12 ?!", "34"}
    readable = corpus_pipeline.keep_readable(spark, docs, scratch)
    assert {r.text for r in readable.collect()} == {r.text for r in docs.collect()} - {"12 ?!", "34"}


def test_pipeline_keeps_columns_named_like_its_own(spark, scratch):
    spark.createDataFrame([(1, prose(100, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(i, prose(i), "xx", 5, i, i, "k") for i in range(5)],
                                 "doc_id long, text string, lang string, n_chars int, `row key` long, `Line Rules` int, `dropped id` string")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert (name, kept.dtypes) == (name, docs.dtypes)
        assert {r["row key"] for r in kept.collect()} == set(range(5))


def test_operators_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], "id long, doc_id long, text string, item_id long")
    assert near_dedup.near_duplicate_groups(docs).count() == 0
    assert decontamination.find_contamination(docs, docs.select("item_id", "text")).count() == 0
    assert packing.pack_examples(docs, os.environ["TOKENIZER_DIR"]).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0
