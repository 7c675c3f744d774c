"""Token ids of whole texts with a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

VOCABULARY = "byte_bpe_50k.json"
CACHE = 700_000
# Longer parts seldom recur and are not remembered.
LONGEST = 64
_word = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def _spelling() -> dict[int, str]:
    """The printable character by which the vocabulary spells each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _boundaries() -> np.ndarray:
    """Where the vocabulary's split pattern starts a new piece in any text, by pairs of UTF-8 bytes.

    1: between the two, 2: before the first, 3: at both places.  The pattern
    keeps letters, digits, signs and white space apart, save for an apostrophe
    or a space before them.  Of white space before anything else, the last
    character stands alone, or leads the next piece if it is a space.
    """
    letter, digit, sign, blank = 1, 2, 3, 4
    kind = np.zeros(256, np.uint8)  # 0: unknown, as in characters of several bytes
    for byte in range(ord("!"), ord("~") + 1):
        kind[byte] = letter if chr(byte).isalpha() else digit if chr(byte).isdigit() else sign
    kind[list(b" \t\n\r")] = blank
    solid = (kind > 0) & (kind != blank)
    between = solid[:, None] & (kind > 0) & (kind[:, None] != kind)
    between[ord("'")] &= kind != letter
    solid[0xC3:0xE0] = solid[0xE4:0xF5] = True  # first bytes of characters that are never white space
    before = (kind == blank)[:, None] & solid
    between |= before & (np.arange(256) != ord(" "))[:, None]
    return (between + 2 * before).astype(np.uint8).ravel()


SPELLED = _spelling()
BOUNDARIES = _boundaries()


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary's content, from ``folder`` or else the one named by ``TOKENIZER_DIR``.

    The content travels with a job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, remembering the ids of words seen before."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.size = self.tokenizer.get_vocab_size()
        # Encodes words that are spelled as in the vocabulary, with a line feed after each.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = Split(SPELLED[10], "isolated")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        special = {i: _ids(self.tokenizer, text).tobytes() for i, text in enumerate(texts) if any(s in text for s in self.special)}
        parts, firsts = _parts(pa.array(["" if i in special else text for i, text in enumerate(texts)], pa.large_string()))
        ids = pa.array(self._lookup(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        _, ends, raw = ids.buffers()
        places = np.frombuffer(ends, np.int64)[firsts].tolist() if len(ids) else [0] * len(firsts)
        raw = memoryview(raw or b"")
        return [special[i] if i in special else bytes(raw[start:end]) for i, (start, end) in enumerate(zip(places, places[1:]))]

    def _lookup(self, parts: list[str]) -> list[bytes]:
        """Ids of different parts of texts."""
        if len(self.known) > CACHE:
            self.known.clear()
        found = [*map(self.known.get, parts)]
        new = [part for part, ids in zip(parts, found) if ids is None]
        if not new:
            return found
        fresh = self._learn(new)
        self.known.update((part, ids) for part, ids in fresh.items() if len(part) <= LONGEST)
        return [fresh[part] if ids is None else ids for part, ids in zip(parts, found)]

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Encode new parts in one go, and those that are plain words without looking for pieces in them."""
        words = [part for part in parts if _word(part)]
        spelled = "\n".join([*words, ""]).encode("utf-8").decode("latin-1").translate(SPELLED)
        learnt = _between(words, _ids(self.words, spelled), self.words.token_to_id(SPELLED[10]))
        others = [part for part in parts if part not in learnt]
        mark, number = next(iter(self.special.items()))
        return learnt | _between(others, _ids(self.tokenizer, mark.join([*others, ""])), number)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        spelled = {character: byte for byte, character in SPELLED.items()}
        names = (self.tokenizer.id_to_token(i) or "" for i in range(self.size))
        return [name.encode() if name in self.special else bytes(spelled[c] for c in name) for name in names]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        return b"".join([self.pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """The library's own ids of a text; its fast call leaves out where each token stands."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _between(parts: list[str], ids: np.ndarray, mark: int) -> dict[str, bytes]:
    """The ids of each part, from those of all parts with a mark after each."""
    raw, start, out = ids.tobytes(), 0, {}
    for part, end in zip(parts, (np.flatnonzero(ids == mark) * 4).tolist()):
        out[part] = raw[start:end]
        start = end + 4
    return out


def _parts(texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut at every sure boundary, and the number of each text's first part, with one more number at the end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)
    raw = np.frombuffer(data or b"", np.uint8, offsets[-1])
    starts = np.zeros(len(raw) + 1, bool)
    if len(raw):
        found = BOUNDARIES[(raw[:-1].astype(np.uint16) << 8) | raw[1:]]
        found[offsets[(offsets > 0) & (offsets < len(raw))] - 1] = 0  # a text's end and the next one's beginning
        starts[1:-1] = found & 1
        starts[:-2] |= found > 1
    starts[offsets] = True
    places = np.flatnonzero(starts)
    parts = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), data])
    return parts.dictionary_encode(), np.searchsorted(places, offsets)


@lru_cache(maxsize=2)
def encoder(content: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    return TextEncoder(content)
