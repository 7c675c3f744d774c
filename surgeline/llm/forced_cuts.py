"""BPE ids of whole texts, encoded in fragments between forced boundaries, and the way back.

A merge joins two neighbours into one token of the vocabulary.  Two bytes that
stand side by side inside no token are thus never joined, in any text: between
them there is certain to be a boundary.  A text is cut there, each fragment is
encoded by itself, and the ids are put in a row.  White space is the commonest
such boundary, for the vocabulary drops it.  Fragments recur far more often
than texts or words, so most are encoded once for each Python worker.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from surgeline.llm.frames import extend, slices, table, whole_text, with_columns

VOCABULARY = "word_bpe_49k.json"
# Words and fragments that a worker remembers before it starts afresh.
REMEMBERED = 600_000
_blank = re.compile(r"[\t-\r]").sub


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The content of a vocabulary file in ``folder``, or else in the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class FragmentEncoder:
    """Ids as the tokenizers library gives them, for a BPE vocabulary that drops white space."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        parts = json.loads(content)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.parts = re.compile(f"({'|'.join(map(re.escape, special))})").split
        # A word never holds a space, so none is taken for a special token.
        self.special = {f" {text}": np.array([i], "<i4").tobytes() for text, i in special.items()}
        # The vocabulary's own pattern finds the words of printable ASCII text; what holds anything else is left to the library.
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
        self.plain, self.mixed = re.compile(pattern).findall, re.compile(f"[!-~]*[^ -~][^ ]*|{pattern}").findall
        # A token's text has one character for each byte that it covers.
        covered = (token.removesuffix(suffix) for token in model["vocab"])
        self.joined = {token[i:i + 2] for token in covered for i in range(len(token) - 1)}
        # The last fragment of a word carries the mark of a word's end, the others don't.
        self.last = Tokenizer(self.tokenizer.model)
        self.last.pre_tokenizer = WhitespaceSplit()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.tokenizer.get_vocab_size())])
        self.inner = BPE(model["vocab"], [tuple(merge) for merge in model["merges"]]).tokenize
        self.words: dict[str, bytes] = dict(self.special)
        self.fragments: dict[str, bytes] = {}

    def cut(self, word: str) -> list[str]:
        """A word's fragments: it is cut between bytes that no token holds side by side."""
        if self.joined.issuperset(map(add, word, word[1:])):
            return [word]
        ends = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *ends], [*ends, len(word)])]

    def _split(self, text: str) -> list[str]:
        """A text's words, and its special tokens with a space before them."""
        out = []
        for at, part in enumerate(self.parts(text)):
            if at % 2:
                out.append(f" {part}")
            else:
                part = _blank(" ", part).lower() if part.isascii() else self.tokenizer.normalizer.normalize_str(part)
                out += (self.plain if part.isascii() and part.isprintable() else self.mixed)(part)
        return out

    def _learn(self, words: set[str]) -> None:
        """Encode new words by their fragments, and all new last fragments in one go."""
        cut = {}
        for word in words:
            plain = [word] if word.isascii() and word.isprintable() else [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
            cut[word] = [self.cut(part) for part in plain]
        new = list({fragments[-1] for parts in cut.values() for fragments in parts}.difference(self.fragments))
        ids = np.array(self.last.encode_batch_fast([" ".join(new)])[0].ids, "<i4")
        raw, start = ids.tobytes(), 0
        for fragment, end in zip(new, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()):
            self.fragments[fragment] = raw[start:end]
            start = end
        for word, parts in cut.items():
            self.words[word] = b"".join([self._inner(inner) + self.fragments[last] for *inner, last in parts])

    def _inner(self, fragments: list[str]) -> bytes:
        return np.array([t.id for fragment in fragments for t in self.inner(fragment)], "<i4").tobytes() if fragments else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers."""
        if len(self.words) + len(self.fragments) > REMEMBERED:
            self.words, self.fragments = dict(self.special), {}
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(new)
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in split]

    @cached_property
    def tokens(self) -> list[str]:
        """The text of each id."""
        return [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]


@lru_cache(maxsize=2)
def encoder(content: str) -> FragmentEncoder:
    """One encoder for each vocabulary and Python worker."""
    return FragmentEncoder(content)


def encode(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``documents`` with ``ids array<int>``, the token ids of each whole ``text``.

    Null, empty and blank texts have no ids.  Rows that repeat are each encoded.
    An input column named ``ids`` is replaced; all others stay as they are.
    """
    content = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_folder))

    def run(batches):
        tokens = encoder(content.value)
        for rows in slices(batches, "text"):
            raw = tokens.encode([text or "" for text in rows.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in raw)]).astype(np.int32)
            yield extend(rows, ids=pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(raw), "<i4"))))

    return documents.mapInArrow(run, with_columns(documents, ids="array<int>"))


def decode(encoded: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of its ``ids``, joined by spaces.

    That is what the tokenizers library gives for a vocabulary without a
    decoder.  No ids, or null, give an empty text; an id that the vocabulary
    lacks is an error.  An input column named ``decoded`` is replaced.
    """
    content = encoded.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_folder))

    def run(batches):
        spelled = encoder(content.value).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [" ".join([spelled[i] for i in ids or ()]) for ids in rows.column("ids").to_pylist()]
                yield extend(rows, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, with_columns(encoded, decoded="string"))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again: counts and digests of the ids and of the decoded texts."""
    documents = table(spark, folder, "documents").select("doc_id", whole_text().alias("text"))
    both = decode(encode(documents).drop("text"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
