"""Plain, slow versions of the text jobs, to compare with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def components(docs: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    """Least reachable id over links between documents whose shingle sets resemble each other."""
    sets = {}
    for doc, text in docs.items():
        found = SPACED.findall((text or "").encode().translate(LOWER))
        size = min(words, len(found)) or 1
        sets[doc] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}
    root = {doc: doc for doc in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return root


def hits(docs: dict[int, str | None], items: dict[int, str | None], window: int) -> dict[int, tuple[int, int, list[int]]]:
    """Words, words hit and items found of each document."""
    phrases = defaultdict(set)
    for item, text in items.items():
        words = ALPHANUMERIC.findall((text or "").encode().translate(LOWER))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            phrases[tuple(words[i:i + size])].add(item)
    out = {}
    for doc, text in docs.items():
        words = ALPHANUMERIC.findall((text or "").encode().translate(LOWER))
        hit, found = set(), set()
        for phrase, own in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= own
        out[doc] = len(words), len(hit), sorted(found)
    return out


def without_passages(docs: dict[int, str | None], span: int) -> dict[int, bytes]:
    """Words left of each document when passages that occur earlier are cut."""
    seen, out = set(), {}
    for doc in sorted(docs):
        words = SPACED.findall((docs[doc] or "").encode())
        gone = set()
        for i in range(len(words) - span + 1):
            window = tuple(words[i:i + span])
            if window in seen:
                gone.update(range(i, i + span))
            seen.add(window)
        out[doc] = b" ".join(word for i, word in enumerate(words) if i not in gone)
    return out


def without_bytes(docs: dict[int, str | None], span: int) -> dict[int, bytes]:
    """Bytes left of each document when strings that occur twice are cut."""
    texts = {doc: (text or "").encode() for doc, text in docs.items()}
    counts = Counter(text[i:i + span] for text in texts.values() for i in range(len(text) - span + 1))
    out = {}
    for doc, text in texts.items():
        gone = {j for i in range(len(text) - span + 1) if counts[text[i:i + span]] > 1 for j in range(i, i + span)}
        out[doc] = bytes(b for i, b in enumerate(text) if i not in gone)
    return out


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """How many sequences it takes to put the longest first, each where it leaves the least room."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else capacity) - length)
    return len(room)
