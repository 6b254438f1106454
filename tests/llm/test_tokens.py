"""Token counts and packed sequences against the tokenizers library, token by token."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import tokens
from ledgerline.llm.balance import windows
from ledgerline.llm.bestfit import best_fit_decreasing
from ledgerline.llm.bpe import BatchEncoder

# Made up for the test: white space, cases, scripts and special strings that tokenizers treat apart.
ODD = [
    "", " ", "  ", "a  b", "a \n b", "aaaa aaaaaaa", "x  <|endoftext|> b<|endoftext|>", "<|startoftext|>x", "　 a", "Σας ΣΑΣ", "don't I'LL we'Ve", "İi", "1234 5²",
    "a  b", "\x00 a\x00b", " lead", "trail ", "trail  ", "\t\n a", "é x", "日本語 テキスト", "foo | bar", "a\x1f b", "_a_ __", "a\x0b b", " x", "😀 😀😀", "ÉCOLE école", "a" * 3000,
]


def random_texts(count, seed=0):
    draws = random.Random(seed)
    parts = ["the", " The", "  ", "\n", " naïve", " 42", "...", " <", "'s", "'S", " zzzz", "ß", " ÿ", "\r\n", "\t", " é", "ing", "!?", " |"]
    return ["".join(draws.choices(parts, k=draws.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_counts_equal_the_librarys(tokenizer, name):
    texts = [*ODD, *random_texts(3000)]
    encoder = BatchEncoder(tokenizer(name))
    expected = [x.ids for x in Tokenizer.from_str(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
    assert encoder.count(pa.array(texts, pa.large_string())).tolist() == [len(x) for x in expected]


def test_token_count_column(documents, tokenizer):
    docs = documents((1, None), (2, ""), (3, "Hello world"), (3, "Hello world"), (4, "x " * 50_000))
    rows = docs.withColumn("n_chars", tokens.token_count("text", tokenizer("byte_bpe_50k.json"))).collect()
    library = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    assert sorted((r.doc_id, r.n_chars) for r in rows) == [(1, 0), (2, 0), (3, 2), (3, 2), (4, len(library.encode("x " * 50_000).ids))]
    assert docs.limit(0).select(tokens.token_count("text", tokenizer("byte_bpe_50k.json"))).collect() == []


def texts_for_packing():
    draws = random.Random(5)
    return [(i, " ".join(draws.choices(["alpha", "beta", "gamma's", "Δ"], k=draws.choice([0, 1, 5, 40, 90, 400])))) for i in range(120)] + [(500, None)]


def test_balanced_packing_round_trip(documents, tokenizer):
    texts = texts_for_packing()
    pieces = tokens.pack_balanced(documents(*texts), tokenizer("word_bpe_49k.json"), window=128, piece=32).collect()
    library = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        of_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        of_sequence[p.sequence_id].append((p.offset, len(ids)))
    for doc_id, text in texts:
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(of_doc.pop(doc_id))
        assert [x for _, ids, _ in found for x in ids] == expected
        assert {n for *_, n in found} == {len(expected)}
        assert [s for s, *_ in found] == np.cumsum([0, *(len(ids) for _, ids, _ in found)])[:-1].tolist()
    assert not of_doc
    for parts in of_sequence.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 128
    total = sum(n for parts in of_sequence.values() for _, n in parts)
    assert len(of_sequence) * 128 < 1.1 * total


def test_best_fit_rows_round_trip(documents, tokenizer):
    texts = texts_for_packing()
    rows = tokens.pack_best_fit(documents(*texts), tokenizer("word_bpe_49k.json"), context=100, pad_id=7).collect()
    library = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    found = defaultdict(dict)
    for row in rows:
        ids, positions, bounds = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), row.cu_seqlens
        assert len(ids) == len(positions) == 100 and bounds[0] == 0 and len(bounds) == len(row.doc_ids) + 1
        for doc_id, start, a, b in zip(row.doc_ids, row.doc_starts, bounds[:-1], bounds[1:]):
            found[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
        assert (ids[bounds[-1] :] == 7).all() and positions[bounds[-1] :].tolist() == list(range(100 - bounds[-1]))
    for doc_id, text in texts:
        parts = found.pop(doc_id)
        assert [x for start in sorted(parts) for x in parts[start]] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert len(parts) == -(-sum(map(len, parts.values())) // 100)  # split only where it is too long
    assert not found and len({r.row_id for r in rows}) == len(rows)


def test_packing_of_no_documents(documents, tokenizer):
    nothing = documents((1, "a")).limit(0)
    assert tokens.pack_balanced(nothing, tokenizer("word_bpe_49k.json")).collect() == []
    assert tokens.pack_best_fit(nothing, tokenizer("word_bpe_49k.json")).collect() == []


def test_best_fit_leaves_the_same_room_as_a_plain_search():
    draws = np.random.default_rng(1)
    for _ in range(200):
        capacity = int(draws.integers(1, 40))
        sizes = draws.integers(1, capacity + 1, draws.integers(0, 60))
        free = []
        for size in sorted(sizes.tolist(), reverse=True):
            room = min((x for x in free if x >= size), default=None)
            if room is not None:
                free.remove(room)
            free.append((capacity if room is None else room) - size)
        assert sorted(capacity - np.bincount(best_fit_decreasing(sizes, capacity), sizes, len(free))) == sorted(free)


def test_windows_are_near_equal_and_never_too_full():
    draws = np.random.default_rng(2)
    for count in (0, 1, 2, 30, 3000):
        sizes = draws.integers(1, 513, count)
        used = np.bincount(windows(sizes, 2048), sizes)
        assert used.max(initial=0) <= 2048
        assert len(used) <= 1.01 * sizes.sum() / 2048 + 2
