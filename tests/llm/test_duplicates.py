"""Exact and near duplicates against plain comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import exact, minhash
from ledgerline.llm.graph import components


def reachable(nodes, links):
    """The smallest node that each one reaches."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components(spark):
    draws = random.Random(3)
    links = [(draws.randrange(300), draws.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 440)] + [(500, 500 + i) for i in range(60)]
    expected = reachable({x for link in links if link[0] != link[1] for x in link}, [x for x in links if x[0] != x[1]])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def copies(seed, groups=25):
    """Made up for the test: groups of texts with some words exchanged, shorter and longer ones."""
    draws, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"w{draws.randrange(5000)}" for _ in range(draws.choice([3, 8, 60, 300]))]
        for _ in range(draws.choice([1, 2, 12])):
            changed = [f"x{draws.randrange(5000)}" if draws.random() < draws.choice([0, 0.02, 0.08]) else w for w in words]
            rows.append((len(rows) * 7 % 1009, " ".join(changed)))
    return rows


@pytest.mark.parametrize("width, block_rows", [(2, 1000), (2, 3), (5, 4)])
def test_near_duplicates_equal_all_pairs(documents, monkeypatch, width, block_rows):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block_rows)
    rows = copies(width) + [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "Éa b"), (2006, "éa b"), (2007, "two words"), (2008, "two\twords ")]
    sets = {i: shingle_set(text, width) for i, text in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(ids, links)
    found = minhash.near_duplicates(documents(*rows), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in ids}
    assert len(found) == len(rows)


def test_a_large_family_takes_one_pass(documents, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 50)
    unconnected, apart = minhash._unconnected, []
    monkeypatch.setattr(minhash, "_unconnected", lambda *of: apart.append(unconnected(*of)) or apart[-1])
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i % 200], f"x{i}", *words[i % 200 + 1 :]])) for i in range(600)]  # each one word from the first text
    assert {r.component_id for r in minhash.near_duplicates(documents(*rows)).collect()} == {0}
    assert apart[0].isEmpty()


def test_a_pair_is_found_behind_a_first_set_unlike_it(spark, monkeypatch):
    planes = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, (60, 8))
    planes[1] = planes[0] ^ [15, *[0] * 7]  # the other sets resemble none, but all are in one bucket
    sets = spark.createDataFrame([(bytes([i]), 100, row.tolist(), [7]) for i, row in enumerate(planes)], "set binary, n long, planes array<long>, bands array<long>")
    assert {bytes(r.node): bytes(r.component) for r in minhash._families(sets).collect()} == {b"\0": b"\0", b"\1": b"\0"}
    monkeypatch.setattr(minhash, "BUCKET_ROWS", 7)
    assert {bytes(r.node) for r in minhash._families(sets).collect()} == {b"\0", b"\1"}


def test_near_duplicates_of_odd_tables(spark, documents):
    rows = minhash.near_duplicates(documents((None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "x"), (None, "y z"))).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [(-1, -1, True), (-1, 3, False), (3, 3, True), (3, 3, True), (4, 4, True)]
    assert minhash.near_duplicates(documents((1, "a")).limit(0)).collect() == []


def test_exact_duplicates_equal_plain_grouping(documents):
    rows = [(5, "a b"), (3, "ab"), (9, "a\n b"), (4, "a  b"), (7, None), (6, ""), (8, " \t"), (10, "A b"), (11, "a b"), (12, "x" * 100_000), (2, "x" * 100_000), (13, "a\x0b\x0c\rb")]
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in rows}
    texts = dict(rows)
    found = exact.exact_duplicates(documents(*rows)).collect()
    for r in found:
        group = [i for i in plain if plain[i] == plain[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert len(found) == len(rows)


def test_texts_behind_one_hash_stay_apart(documents, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(exact.F, "md5", lambda text: F.substring(text, 1, 1))  # a poor hash, made up for the test
    found = exact.exact_duplicates(documents((1, "ab"), (2, "ac"), (3, "a b"), (4, "d"), (5, "d"))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {1: (3, 2), 3: (3, 2), 2: (2, 1), 4: (4, 2), 5: (4, 2)}


def test_exact_duplicates_of_odd_tables(documents):
    found = exact.exact_duplicates(documents((None, "a"), (1, "a"), (1, "a"), (None, "b"))).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in found) == [(-1, -1, 1, True), (-1, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact.exact_duplicates(documents((1, "a")).limit(0)).collect() == []
