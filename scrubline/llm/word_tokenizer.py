"""Token ids of whole texts, from a vocabulary that splits at white space and drops it.

A text's ids are then those of its words in turn, so each distinct word is encoded once and
looked up afterwards. Plain words of Latin letters, nearly all of most text, take a quicker road
through the same merges; every other word goes through the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a tokenizer keeps, at about 200 bytes each.
HELD_WORDS = 300_000
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|%$&*#]*)")
_WORD_END = "</w>"


def _byte_names() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}


class _PlainWords:
    """Byte-pair merges of words of Latin letters only.

    The vocabulary tells a byte at a word's end from the same byte inside. Few bytes occur in
    these words, so both forms fit into one-byte symbols, and a byte-pair encoder applies.
    """

    def __init__(self, vocabulary: dict[str, int]) -> None:
        names = _byte_names()
        inner = sorted({names[b] for c in _LETTERS for b in c.encode()})
        last = sorted({names[c.encode()[-1]] + _WORD_END for c in _LETTERS})
        symbols = [chr(i) for i in range(1, 128) if chr(i) != " "]
        code = dict(zip([*inner, *last], symbols, strict=False))
        ranks, ends = {}, np.zeros(max(vocabulary.values()) + 1, bool)
        for token, rank in vocabulary.items():
            parts = [*token.removesuffix(_WORD_END)]
            if token.endswith(_WORD_END) and parts:
                parts[-1] += _WORD_END
                ends[rank] = True
            if all(p in code for p in parts):
                ranks["".join(code[p] for p in parts).encode()] = rank
        self._ends = ends
        self._encoding = tiktoken.Encoding("plain-words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self._inner = {ord(c): "".join(code[names[b]] for b in c.encode()) for c in _LETTERS}
        self._last = {c: "".join(code[names[b]] for b in c.encode()[:-1]) + code[names[c.encode()[-1]] + _WORD_END] for c in _LETTERS}

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words. All go in one call; tokens that end a word show where to cut."""
        coded = " ".join([w[:-1].translate(self._inner) + self._last[w[-1]] for w in words])
        ids = np.array(self._encoding.encode_ordinary(coded), np.uint32)
        stops = (np.flatnonzero(self._ends[ids]) + 1) * 4
        joined, starts = ids.tobytes(), [0, *stops[:-1].tolist()]
        return [joined[a:b] for a, b in zip(starts, stops.tolist(), strict=True)]


class WordTokenizer:
    """Encodes texts with the vocabulary file at `path`; strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._plain = _PlainWords(model["vocab"]) if model.get("end_of_word_suffix") == _WORD_END else None
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        matches = [_PLAIN.fullmatch(t) for t in texts] if self._plain else [None] * len(texts)
        cores = [m[1].lower() if m else "" for m in matches]
        rests = [m[2] if m else t for m, t in zip(matches, texts, strict=True)]
        parts = self._parts
        plain = list(set(cores).difference(parts, ("",)))
        other = list(set(rests).difference(parts, ("",)))
        if plain:
            parts.update(zip(plain, self._plain.encode(plain), strict=True))
        ids = self._tokenizer.encode_batch_fast(other, add_special_tokens=False) if other else ()
        parts.update((w, np.array(x.ids, np.uint32).tobytes()) for w, x in zip(other, ids, strict=True))
        parts[""] = b""
        self._known.update((w, parts[core] + parts[rest]) for w, core, rest in zip(words, cores, rests, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        for held in (self._known, self._parts):
            if len(held) > HELD_WORDS:  # frequent words have come first, and stay
                for word in list(held)[HELD_WORDS // 2 :]:
                    del held[word]
        split = [t.encode().split() for t in texts]
        self._learn(list(set(chain.from_iterable(split)).difference(self._known)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, own)), np.uint32) for own in split]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a vocabulary, so that the tasks it runs in turn hold one, and use the words it has learned."""
    return WordTokenizer(path)
