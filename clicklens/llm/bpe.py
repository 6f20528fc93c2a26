"""BPE encoding and decoding with a published word-level vocabulary, exactly as its tokenizer file defines it.

Each word is merged on a contiguous rank array: the array holds the word's part boundaries and, beside
each, the rank of the pair that starts there. The smallest rank is found by scanning, its right boundary
is deleted, and only the two neighbouring ranks are looked up again. For the short words that texts are
made of, this beats heaps and linked lists. Distinct words are merged once per task.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm.frames import with_values
from clicklens.sources.tables import read_table

NO_RANK = 1 << 60
LONG_WORD = 2000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: visible Latin-1 characters stand for themselves,
    the other bytes take the code points from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def unassigned() -> str:
    """A character class of all code points that this Python's Unicode tables do not know (and some more)."""
    runs: list[list[int]] = []
    for c in range(0x34000):
        if unicodedata.category(chr(c)) == "Cn":
            if runs and runs[-1][1] == c - 1:
                runs[-1][1] = c
            else:
                runs.append([c, c])
    return "[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in [*runs, [0x34000, 0x10FFFF]]) + "]"


class WordBPE:
    """Encoder and decoder for a tokenizer file of kind BPE with word ends.

    Takes the file's content. Only the settings such files use are supported; others raise ValueError.
    """

    def __init__(self, content: str, cache_size: int = 500_000):
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not split["invert"]:
            raise ValueError("only lower-casing word BPE files without a decoder are supported")
        self.end = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.word = regex.compile(split["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = byte_letters()
        self.newer = re.compile(unassigned())
        self.content = content
        self.cache_size = cache_size
        self.cache: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library's reading of the file, for the rare words and characters that need it."""
        return Tokenizer.from_str(self.content)

    def merge(self, symbols: str) -> list[str]:
        """The parts of one word after all merges, by contiguous arrays of parts and of ranks between them.

        Scanning takes time with the square of the length, so words of thousands of letters go to the library.
        """
        if len(symbols) > LONG_WORD:
            return [token.value for token in self.library.model.tokenize(symbols)]
        parts = [*symbols[:-1], symbols[-1] + self.end]
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_RANK:
                break
            i = ranks.index(least)
            parts[i] += parts[i + 1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, given as the letters of its bytes, as little-endian 32-bit integers."""
        parts = self.merge(word)
        return np.array([self.vocab[p] for p in parts if p in self.vocab], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; special tokens written in it count as such."""
        out, cache = [], self.cache
        for piece in self.specials.split(text) if "<|" in text else [text]:
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
                continue
            if not piece.isascii() and self.newer.search("".join(set(piece))):
                # The file's own rules decide about characters newer than Python's tables.
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))
                out.extend(self.encode_word(word) for word, _ in split)
                continue
            # Capital sigma always becomes the plain small one here; str.lower() alone looks at its place.
            found = self.word.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
            if len(cache) > self.cache_size:
                cache.clear()
            for word in set(found).difference(cache):
                cache[word] = self.encode_word("".join(self.letters[b] for b in word.encode()))
            out.extend(map(cache.__getitem__, found))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces, as tokenizer files without a decoder define it."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_vocabulary(spark: SparkSession, folder: str | None = None, name: str = "word_bpe_49k.json"):
    """Send a tokenizer file's content (a fixed few MB) to the executors; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the text's token ids as packed little-endian 32-bit integers.

    Null and empty texts give an empty value. Repeated rows stay; a column already named ``ids`` is replaced.
    """

    def start():
        bpe = WordBPE(vocabulary.value)
        return lambda value: (bpe.encode(value or ""),)

    return with_values(docs, text, {ids: pa.binary()}, start)


def decode(encoded: DataFrame, vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the tokens of packed ids joined by spaces; null ids give an empty text."""

    def start():
        bpe = WordBPE(vocabulary.value)
        return lambda value: (bpe.decode(value or b""),)

    return with_values(encoded, ids, {text: pa.string()}, start)


def digests(docs: DataFrame, vocabulary, text: str = "text") -> DataFrame:
    """Encode and decode each text, keeping the token count and SHA-256 digests of the ids and the decoded text.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` without moving ids or decoded texts out of the task.
    """

    def start():
        bpe = WordBPE(vocabulary.value)

        def both(value: str | None) -> tuple[int, str, str]:
            ids = bpe.encode(value or "")
            return len(ids) // 4, sha256(ids).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()

        return both

    return with_values(
        docs, text, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}, start
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return digests(docs, load_vocabulary(spark)).drop("text")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with the token ids of their texts (``ids``, packed) and their number ``n_tokens``; such columns are replaced.

    Null and empty texts have no tokens. Repeated rows stay, each with its ids.
    """
    out = encode(docs, load_vocabulary(spark))
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
