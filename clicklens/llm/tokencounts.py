"""Token counts that follow edits without encoding whole texts again.

A document's text is cut at white space into leaves of a segment tree, whose inner nodes hold sums of characters
and tokens. An edit finds its leaves by the character sums; only their text is encoded again, with the leaf
before it when the white space between them is gone, and the sums above are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clicklens.llm.bpe import WordBPE
from clicklens.llm.frames import with_values
from clicklens.llm.textbytes import slices

LEAF_CHARS = 512
LEAF = re.compile(rf".{{{LEAF_CHARS}}}[^ \n]*|.+", re.S)


class CountTree:
    """Leaves of one text with their token counts; ``count`` gives the tokens of a piece that ends at white space."""

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[int] | None = None):
        """``leaves`` holds characters and tokens of each leaf in turn, as ``stored`` gives them."""
        self.count, self.n_encoded = count, 0
        if leaves is None:
            self.texts = LEAF.findall(text)
            self.rebuild([self.encode(t) for t in self.texts])
        else:
            self.texts, at = [], 0
            for size in leaves[::2]:
                self.texts.append(text[at : at + size])
                at += size
            self.rebuild(leaves[1::2])

    def encode(self, piece: str) -> int:
        self.n_encoded += len(piece)
        return self.count(piece)

    def rebuild(self, tokens: list[int]) -> None:
        self.width = 1 << max(len(self.texts) - 1, 0).bit_length()
        padding = [0] * (self.width - len(self.texts))
        self.chars = [0] * self.width + [len(t) for t in self.texts] + padding
        self.tokens = [0] * self.width + list(tokens) + padding
        for node in range(self.width - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last leaf for the end), and the place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def edit(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``; places beyond the text mean its end."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        if not self.texts:
            self.texts = [""]
        (i, before), (j, after) = self.find(start), self.find(end)
        text = self.texts[i][:before] + new + self.texts[j][after:]
        while i and text[:1] not in (" ", "\n"):
            i -= 1
            text = self.texts[i] + text
        if len(text) > 8 * LEAF_CHARS:
            pieces = LEAF.findall(text)
            tokens = self.tokens[self.width : self.width + len(self.texts)]
            tokens[i : j + 1] = map(self.encode, pieces)
            self.texts[i : j + 1] = pieces
            self.rebuild(tokens)
            return
        for leaf in range(i, j + 1):
            self.texts[leaf] = text if leaf == i else ""
            node = self.width + leaf
            self.chars[node] = len(self.texts[leaf])
            self.tokens[node] = self.encode(text) if leaf == i else 0
            while node > 1:
                node //= 2
                self.add_up(node)

    def stored(self) -> list[int]:
        """Characters and tokens of the leaves, to go on from later."""
        return [n for i, t in enumerate(self.texts) if t for n in (len(t), self.tokens[self.width + i])]


def token_counter(content: str) -> Callable[[str], int]:
    bpe = WordBPE(content)
    return lambda piece: len(bpe.encode(piece)) // 4


def with_token_trees(docs: DataFrame, vocabulary, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``leaves``, the stored tree of each text; null and empty texts have no leaves."""

    def start():
        count = token_counter(vocabulary.value)

        def build(value: str | None) -> tuple[int, list[int]]:
            tree = CountTree(value or "", count)
            return tree.tokens[1], tree.stored()

        return build

    return with_values(docs, text, {"n_tokens": pa.int64(), "leaves": pa.list_(pa.int32())}, start)


def apply_edits(docs: DataFrame, edits: DataFrame, vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``edits`` to documents that have their trees, and update text, ``n_tokens`` and ``leaves``.

    ``edits`` has ``key``, ``step``, ``start``, ``end`` and ``replacement``; a document's edits follow each other by
    ``step`` (ties by place), each counted in characters of the text as it then is. Edits with a null place or of unknown
    documents are ignored, a null replacement deletes. Adds ``n_edits`` and ``n_encoded``, the characters encoded
    again. Repeated rows all get their key's edits; documents without edits stay as they are.
    """
    step = F.struct("step", "start", "end", F.coalesce("replacement", F.lit("")).alias("replacement"))
    known = edits.where("start IS NOT NULL AND end IS NOT NULL").groupBy(key).agg(F.sort_array(F.collect_list(step)).alias("_edits"))
    base = docs.drop("n_edits", "n_encoded")
    joined = base.join(known, key, "left").select(*base.columns, "_edits")
    changed = {
        text: StringType(), "n_tokens": LongType(), "leaves": ArrayType(IntegerType()), "n_edits": LongType(), "n_encoded": LongType(),
    }
    others = [f for f in base.schema.fields if f.name not in changed]
    schema = StructType([*others, *(StructField(n, t) for n, t in changed.items())])
    kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(vocabulary.value)
        for batch in slices(batches, text, 8 << 20):
            out = []
            for value, tokens, leaves, steps in zip(*(batch[c].to_pylist() for c in (text, "n_tokens", "leaves", "_edits"))):
                if not steps:
                    out.append((value, tokens, leaves, 0, 0))
                    continue
                tree = CountTree(value or "", count, leaves)
                for s in steps:
                    tree.edit(s["start"], s["end"], s["replacement"])
                out.append(("".join(tree.texts), tree.tokens[1], tree.stored(), len(steps), tree.n_encoded))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *columns], names=schema.names)

    return joined.mapInArrow(run, schema)
