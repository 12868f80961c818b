"""Token ids of whole texts by a public tokenizer that drops white space, at the cost of its distinct words.

The tokenizer never merges across white space, nor between a mark like a comma and a plain letter
or digit. So texts are cut there, and a worker encodes each distinct part once and looks it up afterwards.
Most parts are words of lower-case letters, which the tokenizer's normalisation and splitting leave as they
are. Those go straight to its merges, which takes half the time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courierlog.llm.wordscan import expand, not_space, scan_words, word_strings

#: Distinct parts that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Words of letters that the tokenizer gets as one text.
RUN_WORDS = 1024

_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # all but the apostrophe, which joins endings such as 's
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = True

#: Letters of one code point each that no normalisation but lower-casing changes.
_LETTERS = "^[a-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+$"
_KEEP_LETTERS = {"NFC", "Lowercase"}
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _merges_alone(tokenizer: Tokenizer) -> tuple[Tokenizer, np.ndarray] | None:
    """The tokenizer without the steps that keep a word of lower-case letters whole, and which ids end a word.

    It takes words with spaces between. None if the tokenizer may change or split such words, or doesn't mark their ends.
    """
    spec = json.loads(tokenizer.to_str())
    normal = (spec["normalizer"] or {}).get("normalizers", [])
    split, *to_bytes = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if not all(n["type"] in _KEEP_LETTERS or n == spaces for n in normal) or split.get("pattern") != {"Regex": _LETTER_RUNS} or [
            (b["type"], b.get("add_prefix_space"), b.get("use_regex")) for b in to_bytes] != [("ByteLevel", False, False)]:
        return None
    suffix = spec["model"].get("end_of_word_suffix")
    if not suffix:
        return None
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    words = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *to_bytes]}
    return Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": words, "added_tokens": []})), ends


def _parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mark, plain = _MARK[data], _PLAIN[data]
    fresh = np.zeros(len(data), dtype=bool)
    fresh[1:] = mark[1:] & plain[:-1] | plain[1:] & mark[:-1]
    return not_space(data)[0], fresh


class WordTokens:
    """A tokenizer file of lower-case vocabulary, with the ids of the parts seen so far."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merges = _merges_alone(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begin, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, parts: pa.Array) -> None:
        plain = pc.match_substring_regex(parts, _LETTERS).to_numpy(zero_copy_only=False) & (self.merges is not None)
        tokens = [e.ids for e in self.tokenizer.encode_batch_fast(parts.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int32, int(size.sum()))
        if plain.any():
            merges, ends = self.merges
            words = pc.utf8_lower(parts.filter(pa.array(plain))).to_pylist()
            runs = [" ".join(words[i:i + RUN_WORDS]) for i in range(0, len(words), RUN_WORDS)]
            ids = np.concatenate([np.array(e.ids, np.int32) for e in merges.encode_batch_fast(runs, add_special_tokens=False)])
            size = np.concatenate([size, np.diff(np.flatnonzero(ends[ids]), prepend=-1)])
            flat = np.concatenate([flat, ids])
        hashes = np.concatenate([hashes[~plain], hashes[plain]])
        begin = len(self.ids) + np.cumsum(size) - size
        order = np.argsort(hashes)
        hashes, begin, size = hashes[order], begin[order], size[order]
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, begin)
        self.size, self.known = np.insert(self.size, at, size), np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the number of the first, all their ids, and where each text's ids begin and the last one's end."""
        for words in scan_words(texts, lower=True, split=_parts):
            hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            at = np.searchsorted(self.known, hashes)
            new = at == len(self.known)
            new[~new] = self.known[at[~new]] != hashes[~new]
            if new.any():
                self._learn(hashes[new], word_strings(words, first[new]))
            at = np.searchsorted(self.known, hashes)[which]
            size = self.size[at]
            yield words.row0, self.ids[expand(self.begin[at], size)], np.concatenate([[0], np.cumsum(size)])[words.first]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
