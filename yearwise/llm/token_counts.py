"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Texts are encoded at most ``chunk`` characters at a time.  Longer ones go in
overlapping chunks that are spliced where both chunks provably agree: the
vocabulary's split pattern looks at nothing before the start of a match, so
once two chunks both start a match at one place, they agree from there on.
Such places are ends of words, numbers, punctuation and white space alike, so
texts without spaces have them too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 256
#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The vocabulary of a tokenizers JSON file as an encoding, and its special strings.

    Byte-level files write each byte as a printable character: visible Latin-1
    characters stand for themselves, the others follow from U+0100 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: Control characters that some libraries take for white space; no splice touches them.
_UNSURE = "\x1c\x1d\x1e\x1f\x85"
_MATCH = regex.compile(SPLIT)


def _match_starts(text: str) -> set[int]:
    """Where the split pattern starts a match, but for the last one, which later text may change."""
    starts = [m.start() for m in _MATCH.finditer(text)]
    return {i for i in starts[1:-1] if text[i] not in _UNSURE and text[i - 1] not in _UNSURE}


def _tokens_before(ids: list[int], token_bytes, size: int) -> int:
    """How many tokens the first ``size`` bytes hold."""
    count = 0
    while size > 0:
        size -= len(token_bytes(ids[count]))
        count += 1
    return count


def count_plain(encode, token_bytes, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text without special strings, in chunks of about ``chunk`` characters.

    ``encode`` gives token ids and ``token_bytes`` the bytes of one id.  The next
    chunk starts ``overlap`` characters before the end of the last.  They are spliced at
    the last place where both start a match of the split pattern.  Without one
    the overlap doubles, and once it covers the chunk, so does the chunk.
    """
    total, begin, size = 0, 0, chunk
    while begin + size < len(text):
        part, width, at = text[begin:begin + size], overlap, None
        mine = _match_starts(part)
        while at is None and width < size:
            low = size - width
            theirs = _match_starts(text[begin + low:begin + size])
            at = max((low + i for i in theirs if low + i in mine), default=None)
            width *= 2
        if at is None:
            size *= 2
            continue
        total += _tokens_before(encode(part), token_bytes, len(part[:at].encode("utf-8", "replace")))
        begin, size = begin + at, chunk
    return total + len(encode(text[begin:]))


def count_tokens(encoding, text: str | None, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a whole text; special strings inside it count as one token each."""
    text, specials = text or "", 0
    parts = [text]
    for name in encoding.special_tokens_set:
        if name in text:
            parts = [q for p in parts for q in p.split(name)]
            specials = sum(text.count(s) for s in encoding.special_tokens_set)
    return specials + sum(
        count_plain(encoding.encode_ordinary, encoding.decode_single_token_bytes, p, chunk, overlap)
        for p in parts if p)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``doc_id, text``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor
    has.  No begin or end tokens are added and nothing is cut.  Null and empty
    texts have no tokens; repeated rows and null ids stay as they are.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(vocabulary)
        for texts in batches:
            yield pd.Series([count_tokens(encoding, t, chunk) for t in texts], dtype="int64")

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       count("text").alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
