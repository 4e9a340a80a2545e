"""Token ids of whole texts with a public tokenizer file, fast enough for a corpus.

A tokenizer cuts text into words, numbers, punctuation and spaces before it merges bytes, and merges
never cross these cuts. So the ids of such a piece are the same wherever it stands. Texts are cut
where the two common patterns (see ``KNOWN``) cut for certain; a task remembers the pieces it has
met, up to a limit, and has the tokenizer encode only new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa

from fleetlake.llm.text import text_bytes

REMEMBERED_WORDS = 600_000
_encoders: dict[int, "Encoder"] = {}

# How byte-level tokenizers find words: with the blank before them, or after dropping all spaces.
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT = {"type": "Split", "pattern": {"Regex": _WORDS}, "behavior": "Removed", "invert": True}
_LOWER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
KNOWN = [(None, _BYTES), ({"type": "Sequence", "normalizers": _LOWER},
                          {"type": "Sequence", "pretokenizers": [_SPLIT, _BYTES | {"use_regex": False}]})]

# Kinds of bytes. Letters are those of Latin and Cyrillic in one or two bytes; OPEN starts another
# character that is no space; nothing is known of OTHER ones.
OTHER, BLANK, SPACE, LETTER, DIGIT, SIGN, QUOTE, OPEN = range(8)
KINDS = np.array([BLANK if c == 32 else SPACE if c in b"\t\n\r" else QUOTE if c == 39 else OTHER if c < 32 or c == 127
                  else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else SIGN for c in range(128)]
                 + [OPEN if c > 0xC2 and c not in (0xE1, 0xE2, 0xE3) else OTHER for c in range(128, 256)], np.uint8)
TWO_BYTES = np.isin(np.arange(256), [0xC3, 0xC4, 0xC5, 0xD0, 0xD1])
NO_LETTERS = [0xC397, 0xC3B7, 0xC4B0]  # two signs, and a letter that has two characters in lower case
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-ѿ]+")


def _pairs() -> np.ndarray:
    """By the kinds of two neighbours: 1 if the second begins a piece, 2 if the first does, 3 if both."""
    pairs, filled = np.zeros((8, 8), np.uint8), [LETTER, DIGIT, SIGN, QUOTE]
    for a in filled:
        pairs[a, [BLANK, SPACE]] = 1
        pairs[a, [b for b in filled if b != a]] = 1
    pairs[SIGN, QUOTE] = pairs[QUOTE, SIGN] = 0
    pairs[QUOTE, LETTER] = 0  # may be a short form, such as 's
    # The last of several spaces stands apart from the others, and a blank goes with what follows.
    pairs[BLANK, [*filled, OPEN]] = 2
    pairs[SPACE, [*filled, OPEN]] = 3
    return pairs.ravel()


PAIRS = _pairs()


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of texts that begin at ``at`` (whose last is the end)."""
    kinds = KINDS[data]
    two = np.flatnonzero(TWO_BYTES[data])
    letter = ~np.isin(data[two].astype(np.int64) << 8 | data[two + 1], NO_LETTERS)
    kinds[two] = kinds[two + 1] = np.where(letter, LETTER, OTHER)
    pairs = PAIRS[kinds[:-1] << 3 | kinds[1:]]
    edges = np.unique(at[(at > 0) & (at < len(data))])
    pairs[edges - 1] = 0
    begins = np.zeros(len(data), bool)
    begins[1:] = pairs & 1
    begins[:-1] |= pairs > 1
    begins[edges] = begins[:1] = True
    return np.flatnonzero(begins)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent along with the tasks that need it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian 32-bit ids, without adding special tokens."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, settings = Tokenizer.from_str(content), json.loads(content)
        self.model, self.printable = self.tokenizer.model, normalizers.ByteLevel()
        cut = settings["normalizer"], settings["pre_tokenizer"]
        self.known, self.drops_blanks = cut in KNOWN and settings["model"]["type"] == "BPE", cut == KNOWN[1]
        self.added = [token["content"] for token in settings["added_tokens"]]
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, pieces: list[str]) -> None:
        words = []
        for piece in pieces:
            if WORD.fullmatch(piece):
                words.append(piece)
            else:
                self.words[piece] = self.ids(piece)
        if not words:
            return
        # A single word needs no more cutting, only its bytes as the characters that the model merges.
        text = "\n".join(words)
        if self.drops_blanks:
            text = text.replace(" ", "").lower()
        forms = self.printable.normalize_str(text).split(self.printable.normalize_str("\n"))
        merge = self.model.tokenize
        known = {form: array("I", [token.id for token in merge(form)]).tobytes() for form in set(forms)}
        self.words.update(zip(words, map(known.__getitem__, forms)))

    def forget(self) -> None:
        """Give back the memory of all words; the process may be kept for other work."""
        self.words = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null has none."""
        # Texts that spell out a special token are not cut, nor any for a tokenizer with another pattern.
        whole = {i: self.ids(text) for i, text in enumerate(texts)
                 if text and (not self.known or any(token in text for token in self.added))}
        data, at = text_bytes(pa.array([None if i in whole else text for i, text in enumerate(texts)], pa.string()))
        if not data:
            return [whole.get(i, b"") for i in range(len(texts))]
        starts = piece_starts(np.frombuffer(data, np.uint8), at)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        present = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > REMEMBERED_WORDS:  # frequent words are among these texts' too
            self.words = {word: self.words[word] for word in present if word in self.words}
        self.learn([word for word in present if word not in self.words])
        found = pa.array([self.words[word] for word in present], pa.large_binary()).take(pieces.indices)
        _, ends, ids = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[np.searchsorted(starts, at)].tolist()
        ids = memoryview(ids)
        return [whole[i] if i in whole else bytes(ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def encoder(content: str) -> Encoder:
    """This process's encoder for a tokenizer."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = Encoder(content)
    return _encoders[key]
