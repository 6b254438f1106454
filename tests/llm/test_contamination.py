"""Passages of test items against a search through all places of all documents."""

import hashlib
import random
import re

import pytest

from ledgerline.llm import contamination, queries

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(docs, items, width=10):
    """(doc_id, n_words, hit places, item ids) for each document."""

    def split(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(item, words[at : at + width]) for item, text in items if (words := split(text)) for at in range(max(1, len(words) - width + 1))]
    found = []
    for doc, text in docs:
        words, hit, own = split(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    own.add(str(item))
        found.append((doc, len(words), sorted(hit), sorted(own)))
    return found


def made_up(seed=2):
    draws = random.Random(seed)
    vocabulary = ["The", "the", "of", "and", "ÄRGER", "ärger", "x1", "日本語", "É", "a", "b-c"]

    def text(most):
        return "".join(draws.choice(vocabulary) + draws.choice([" ", ", ", "\n", "\x7f", "_"]) for _ in range(draws.randrange(most)))

    items = [(i, text(25)) for i in range(30)] + [(40, "Solo"), (41, "two words"), (42, None), (43, "?!"), (44, "a a a a a a a a a a a a a"), (45, "Solo"), (9, text(14))]
    docs = [(i, text(60)) for i in range(150)]
    for i in range(150, 260):
        passage = draws.choice(items)[1] or ""
        docs.append((i, f"{text(8)}{passage[draws.randrange(5) :].upper() if i % 3 else passage}{text(8)}"))
    docs += [(300, None), (301, ""), (302, "solo"), (303, "so lo"), (304, "a " * 3000), (305, f"{items[3][1]} " * 400), (305, "solo"), (305, "solo"), (None, "two, WORDS two")]
    return docs, items


@pytest.mark.parametrize("most_windows", [250_000, 60])
def test_passages_equal_a_plain_search(spark, documents, monkeypatch, most_windows):
    monkeypatch.setattr(contamination, "CANDIDATES", 50)
    monkeypatch.setattr(contamination, "SLICE_BYTES", 2000)
    docs, items = made_up()
    table = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    found = contamination.contaminated_words(documents(*docs), table, most_windows=most_windows).collect()
    got = [(r.doc_id, r.n_words, [x for run in r.runs for x in range(run.start, run.end)], r["items"]) for r in found]
    assert sorted(got, key=str) == sorted(plain(docs, items), key=str)
    assert all(a.end < b.start for r in found for a, b in zip(r.runs, r.runs[1:], strict=False))


def test_columns_of_the_report(spark, documents, tmp_dir):
    docs, items = made_up(3)
    documents(*docs).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    found = queries.benchmark_overlap(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    expected = [(doc, n, len(hit), len(own), hashlib.sha256(",".join(own).encode()).hexdigest(), bool(hit)) for doc, n, hit, own in plain(docs, items)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_items_without_words_and_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, None), (2, "..."), (None, "a b")], "item_id long, text string")
    docs = documents((1, "x a b"), (2, None))
    assert [(r.doc_id, r.n_words, len(r.runs), r["items"]) for r in contamination.contaminated_words(docs, items).orderBy("doc_id").collect()] == [(1, 3, 1, []), (2, 0, 0, [])]
    assert [len(r.runs) for r in contamination.contaminated_words(docs, items.limit(0)).collect()] == [0, 0]
    assert contamination.contaminated_words(docs.limit(0), items).collect() == []
