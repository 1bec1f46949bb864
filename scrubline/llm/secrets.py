"""Find credentials in text.

Three formats are known: assignments to a secret's name, access key ids, and long hexadecimal
strings. Others show by token efficiency: a public vocabulary spells ordinary text in few
tokens and random strings in many, so few characters per token expose a random string.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Taken, Work, in_small_batches, map_texts

KINDS = ("assign", "access", "hex", "random")
#: Splits text before the vocabulary is applied; it belongs to the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_PER_TOKEN = 2.2
#: The limit for strings shaped like names. Of long names in source code, 1% have less; of 16 random letters in both cases, 99%.
NAME_CHARS_PER_TOKEN = 1.8
_NAMED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
_IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=+/-]+")
_NAME = re.compile(r"[A-Za-z]+(?:[_/-][A-Za-z]+)*[0-9]{0,4}|[^0-9]+")


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A rank file of base64 tokens; the strings of special tokens count as ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(value: str, vocabulary: tiktoken.Encoding) -> bool:
    """Few characters per token, for a string that is no digest, number or UUID. Names may have fewer than other strings."""
    if _DIGEST.fullmatch(value) or _IDENTIFIER.fullmatch(value):
        return False
    limit = NAME_CHARS_PER_TOKEN if _NAME.fullmatch(value) else CHARS_PER_TOKEN
    return len(value) < limit * len(vocabulary.encode_ordinary(value))


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """(start, end, kind) by start and kind. A random string is added only where no known format has matched."""
    known = [(*m.span(), "assign") for m in _NAMED.finditer(text) if len(m[1]) >= 6]
    known += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    known += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    taken = Taken(len(text), known)
    added = [(*m.span(), "random") for m in _UNBROKEN.finditer(text) if taken.is_free(*m.span()) and looks_random(m[0], vocabulary)]
    return sorted(known + added, key=lambda x: (x[0], KINDS.index(x[2])))


def without_spans(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with `mark` in the place of spans, which are in order and may overlap."""
    at, parts = 0, []
    for begin, end, _ in spans:
        if begin >= at:
            parts += [text[at:begin], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame, vocabulary_path: str, key: str = "doc_id") -> DataFrame:
    """key and spans (begin, end, kind; in characters) of every whole text. Null and empty texts have none.

    vocabulary_path is read on the executors.
    """

    def start() -> Work:
        vocabulary = load_vocabulary(vocabulary_path)
        return lambda texts: {"spans": [[{"begin": a, "end": b, "kind": k} for a, b, k in find_secrets(t, vocabulary)] for t in texts]}

    return map_texts(documents, key, "spans array<struct<begin: int, end: int, kind: string>>", start)


def redact_secrets(documents: DataFrame, vocabulary_path: str, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by `mark`; all columns stay. A null text stays null."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = load_vocabulary(vocabulary_path)
        for texts in batches:
            yield texts.map(lambda t: without_spans(t, find_secrets(t, vocabulary), mark), na_action="ignore")

    return in_small_batches(documents).withColumn("text", redacted("text"))
