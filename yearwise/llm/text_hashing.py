"""Vectorised hashing of words and word shingles, for use inside Spark tasks.

Words are runs of ASCII letters, digits and non-ASCII characters of the
lower-cased text; everything else separates them.  Texts are hashed in slices
of bounded length, so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_CHARS = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True
_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    name = "inverse" if inverse else "base"
    kept = _powers.get(name)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 16), _STEP_INVERSE if inverse else _STEP, dtype=np.uint64)
        kept[0] = 1
        np.cumprod(kept, out=kept)
        _powers[name] = kept
    return kept[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes: entry ``i`` covers the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span ``[start, end)``, equal for equal spans anywhere."""
    raw = (prefix[ends] - prefix[starts]) * powers(len(prefix), inverse=True)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def _pieces(text: str) -> Iterator[str]:
    """A long text cut at spaces, so that no word is split."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = text.find(" ", start + SLICE_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _slice_words(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(pieces) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    borders = np.cumsum([len(p) + 1 for p in pieces])
    counts = np.diff(np.searchsorted(starts, borders), prepend=0)
    return span_hashes(prefix_hashes(data), starts, ends), counts


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of texts, slice by slice: ``(first text, hashes, words per text)``.

    Whole texts only: each slice holds complete texts, a null text has no words.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > SLICE_CHARS:
            yield first, *_slice_words(held)
            first, held, size = i, [], 0
        if len(text) > SLICE_CHARS:
            parts = [_slice_words([p.lower().encode("utf-8", "replace")])[0]
                     for p in _pieces(text)]
            words = np.concatenate(parts)
            yield i, words, np.array([len(words)])
            first = i + 1
            continue
        held.append(text.lower().encode("utf-8", "replace"))
        size += len(text)
    if held:
        yield first, *_slice_words(held)


def shingles(words: np.ndarray, counts: np.ndarray, width: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and how many each text has.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    if not len(words):
        return words, counts
    ends = np.cumsum(counts)
    owner_end = np.repeat(ends, counts)
    position = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(width):
        at = np.minimum(position + j, len(words) - 1)
        inside = position + j < owner_end
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, words[at], np.uint64(j + 1))
    first = position == np.repeat(ends - counts, counts)
    keep = (position + width <= owner_end) | (first & (np.repeat(counts, counts) < width))
    kept = np.add.reduceat(keep, (ends - counts)[counts > 0])
    out = np.zeros(len(counts), dtype=np.int64)
    out[counts > 0] = kept
    return mix(total[keep]), out
