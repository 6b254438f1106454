"""Byte-pair encoding of whole batches of texts with numpy.

A batch is cut into units that the tokenizer treats independently of their
neighbours, and each distinct unit is encoded once.  Its pre-tokens lie side by
side in one ragged array of symbols.  In every step each pre-token merges the
occurrences of its own lowest-ranked pair, all pre-tokens at the same time,
until no pair has a rank.  Units with special tokens or unusual characters are
left to the ``tokenizers`` library, so the ids are always the library's.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ledgerline.llm.ragged import coded, gather, offsets_of, sums, words

#: How byte-level tokenizers without a pattern of their own cut a text into pre-tokens.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pre-token always starts at a space between a character that isn't white space and one of these.
UNIT_START = r" ([\p{L}\p{N}\p{P}])"
#: Units of these characters only are merged here: ASCII and the Latin letters that have one code point each.
PLAIN = r"^[\n -;=-~\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]*$"
#: Units of letters alone are one pre-token.
WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+$"
NO_RANK = np.int32(2**31 - 1)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabularies of byte-level tokenizers."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BatchEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer, given as the text of its JSON file.

    Two kinds are known: those that keep white space, and those with a suffix
    for word ends, which lower-case the text and drop white space.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.suffix = model["end_of_word_suffix"] or ""
        if any(not x["content"].startswith("<") for x in config["added_tokens"]):
            raise ValueError("special tokens have to start with '<'")
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] if self.suffix else BYTE_LEVEL_PATTERN
        #: Units are searched together, each with a NUL behind it that is a piece of its own and ends the text before it.
        pattern = pattern.replace(r"[^\s", r"[^\x00\s").replace(r"(?!\S)", r"(?![^\x00\s])")
        self.pieces = regex.compile(rf"\x00|{pattern}")
        characters = _byte_characters()
        self.first = np.array([vocabulary[c] for c in characters], np.int32)
        self.last = np.array([vocabulary[c + self.suffix] for c in characters], np.int32)
        self.width = max(vocabulary.values()) + 1
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ragged ids of pre-tokens, none of them empty."""
        raw = tokens.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(raw) else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        symbols = self.first[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        ranks = np.full(len(symbols), NO_RANK, np.int32)  # of the pair that starts at each symbol
        ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
        ranks[offsets[1:] - 1] = NO_RANK
        owner = np.arange(len(raw))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            lowest = np.minimum.reduceat(ranks, offsets[:-1])
            going = lowest != NO_RANK
            if not going.all():
                ended = np.flatnonzero(~going)
                done.append((owner[ended], *gather(symbols, offsets, ended)))
                kept = np.repeat(going, np.diff(offsets))
                symbols, ranks = symbols[kept], ranks[kept]
                offsets = offsets_of(np.diff(offsets)[going])
                owner, lowest = owner[going], lowest[going]
                if not len(owner):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, np.diff(offsets)))
            # In a run like "aaaa" neighbouring pairs overlap: every other one merges, from the left.
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            if len(starts) < len(at):
                place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
                at = at[place % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            alive = np.ones(len(symbols), bool)
            alive[at + 1] = False
            place = np.cumsum(alive) - 1
            offsets = np.append(place[offsets[:-1]], place[-1] + 1)
            ends = np.zeros(place[-1] + 1, bool)
            ends[offsets[1:] - 1] = True
            symbols, ranks = symbols[alive], ranks[alive]
            at = place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed + 1 < len(symbols)]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            ranks[ends] = NO_RANK
        return self._joined(done, len(raw))

    @staticmethod
    def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rows: int) -> tuple[np.ndarray, np.ndarray]:
        """One ragged array from parts, each with the numbers of its rows."""
        if not parts:
            return np.zeros(0, np.int32), np.zeros(rows + 1, np.int64)
        owner = np.concatenate([p[0] for p in parts])
        offsets = offsets_of(np.concatenate([np.diff(p[2]) for p in parts]))
        place = np.empty(rows, np.int64)
        place[owner] = np.arange(rows)
        return gather(np.concatenate([p[1] for p in parts]), offsets, place)

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ragged ids of distinct units."""
        word = pc.match_substring_regex(units, WORD).to_numpy(zero_copy_only=False)
        plain = pc.match_substring_regex(units, PLAIN).to_numpy(zero_copy_only=False)
        whole, mixed, others = (np.flatnonzero(x) for x in (word, plain & ~word, ~plain))
        # A word is one pre-token; in other plain units the pattern finds them, with a NUL after each unit.
        text = "\0".join([*units.take(pa.array(mixed)).to_pylist(), ""])
        pieces = pa.array(self.pieces.findall(text.lower() if self.suffix else text), pa.large_string())
        single = units.take(pa.array(whole))
        tokens = pa.concat_arrays([pc.utf8_lower(single) if self.suffix else single, pieces]).dictionary_encode()
        codes, distinct = tokens.indices.to_numpy(zero_copy_only=False), tokens.dictionary
        ids, offsets = self.merge(distinct)
        parts = [(whole, *gather(ids, offsets, codes[: len(whole)]))]
        codes = codes[len(whole) :]
        if len(mixed):
            end = pc.index(distinct, pa.scalar("\0", distinct.type)).as_py()
            lengths = np.diff(offsets)
            lengths[end] = 0
            flat, _ = gather(ids, offsets, codes[codes != end])
            parts.append((mixed, flat, np.append(0, np.cumsum(lengths[codes])[codes == end])))
        if len(others):
            found = [x.ids for x in self.library.encode_batch(units.take(pa.array(others)).to_pylist(), add_special_tokens=False)]
            parts.append((others, np.array([i for x in found for i in x], np.int32), offsets_of(np.array([len(x) for x in found]))))
        return self._joined(parts, len(units))

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        if self.suffix:
            return words(texts)
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        return coded(pc.split_pattern(pc.replace_substring_regex(texts, UNIT_START, rf"{mark} \1"), mark))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ragged ids of texts, as the library gives them without added special tokens."""
        codes, offsets, units = self._units(texts)
        ids, starts = self._encode_units(units)
        flat, ends = gather(ids, starts, codes)
        return flat, ends[offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        codes, offsets, units = self._units(texts)
        _, starts = self._encode_units(units)
        return sums(np.diff(starts)[codes], offsets)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> BatchEncoder:
    """The encoder of a tokenizer, made once in each Python worker."""
    return BatchEncoder(tokenizer_json)
