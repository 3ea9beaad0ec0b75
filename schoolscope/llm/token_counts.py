"""Token counts of documents that follow edits without encoding whole texts anew."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns
from schoolscope.llm.tokens import encode, vocabulary_path
from schoolscope.sources.tables import read_table

#: Characters of a segment at least.
SEGMENT_CHARS = 256

#: Places that no token reaches over: before white space, and where letters, digits and other characters
#: meet.  An apostrophe may begin a token with the letters after it, and bars stand in special tokens.
_BREAK = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}|])|(?<=\p{N})(?=[^\s\p{N}|])|(?<=[^\s\p{L}\p{N}'|])(?=[\p{L}\p{N}])")
_WORD = regex.compile(r"\p{L}+")

TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())),
                     T.StructField("tokens", T.ArrayType(T.IntegerType()))])


def cut_segments(text: str) -> list[str]:
    """Cut a text at breaks, so that its tokens are those of the segments in turn."""
    cuts, at = [0], SEGMENT_CHARS
    while found := _BREAK.search(text, at):
        cuts.append(found.start())
        at = found.start() + SEGMENT_CHARS
    return [text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)])]


def count_ids(path: str, text: str) -> int:
    """Tokens of a text under a vocabulary file."""
    return len(encode(text, path))


def count_words(text: str) -> int:
    """Runs of letters in a text."""
    return sum(1 for _ in _WORD.finditer(text))


class CountedText:
    """A text and the segment tree of its characters and tokens.

    Both sums are arrays in which node i has the children 2i and 2i + 1; the
    leaves are the segments, and node 1 holds the totals.  ``count`` counts
    the tokens of a segment.
    """

    def __init__(self, text: str, count: Callable[[str], int], tree: dict | None = None) -> None:
        self.text, self.count, self.encoded = text, count, 0
        if tree is None:
            self._build(self._counted(cut_segments(text)))
        else:
            self.chars, self.tokens = list(tree["chars"]), list(tree["tokens"])
            self.leaves = len(self.chars) // 2

    def tree(self) -> dict:
        return {"chars": self.chars, "tokens": self.tokens}

    def _counted(self, segments: list[str]) -> list[tuple[int, int]]:
        self.encoded += sum(map(len, segments))
        return [(len(s), self.count(s)) for s in segments]

    def _build(self, segments: list[tuple[int, int]]) -> None:
        """A new tree over counted segments, with room for half as many more."""
        self.leaves = 1 << (len(segments) * 3 // 2).bit_length()
        self.chars, self.tokens = [0] * 2 * self.leaves, [0] * 2 * self.leaves
        self._fill(0, segments)

    def _fill(self, first: int, segments: list[tuple[int, int]]) -> None:
        """Put counted segments into the leaves from ``first`` on and add up the nodes above."""
        for i, (chars, tokens) in enumerate(segments, self.leaves + first):
            self.chars[i], self.tokens[i] = chars, tokens
        low, high = self.leaves + first, self.leaves + first + len(segments) - 1
        while low > 1:
            low, high = low // 2, high // 2
            for i in range(low, high + 1):
                self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
                self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place`` (or the last), and where it starts."""
        node, start = 1, 0
        place = min(place, len(self.text) - 1)
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replace the characters from ``start`` up to ``stop``; both are cut to the text.

        Only the segments touched, and a neighbour whose break the edit may
        undo, are encoded again.
        """
        start = max(0, min(start, len(self.text)))
        stop = max(start, min(stop, len(self.text)))
        text = self.text[:start] + new + self.text[stop:]
        if not self.text:
            self.text = text
            self._build(self._counted(cut_segments(text)))
            return
        # A break needs the characters on both of its sides to stay.
        first, begin = self._leaf_at(max(0, start - 2))
        last, at = self._leaf_at(stop)
        end = at + self.chars[self.leaves + last] + len(text) - len(self.text)
        self.text = text
        segments, room = self._counted(cut_segments(text[begin:end])), last - first + 1
        while len(segments) > room and last + 1 < self.leaves and not self.chars[self.leaves + last + 1]:
            last, room = last + 1, room + 1
        if len(segments) > room:
            leaves = list(zip(self.chars[self.leaves:], self.tokens[self.leaves:]))
            self._build([leaf for leaf in [*leaves[:first], *segments, *leaves[last + 1:]] if leaf[0]] or [(0, 0)])
        else:
            self._fill(first, segments + [(0, 0)] * (room - len(segments)))


def count_tokens(docs: DataFrame, count: Callable[[str], int], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``tree``, each text's segment tree; ``tree.tokens[1]`` is its number of tokens.

    NULL counts as an empty text.
    """
    def compute(texts: pa.Array):
        return [[CountedText(t or "", count).tree() for t in texts.to_pylist()]]

    return append_columns(docs, text_col, T.StructType([T.StructField("tree", TREE)]), compute, keep)


_EDITED = T.StructType([T.StructField("new_text", T.StringType()), T.StructField("new_tree", TREE),
                        T.StructField("encoded_chars", T.LongType())])


def apply_edits(counted: DataFrame, count: Callable[[str], int], text_col: str = "text",
                edits_col: str = "edits", keep: list[str] | None = None) -> DataFrame:
    """Apply edits to counted documents and bring their trees up to date.

    ``edits_col`` lists edits (``start``, ``stop``, ``text``) in order; places
    are characters of the text as the edits before left it.  An edit without a
    place is skipped, one without a text deletes.  Appends ``new_text``,
    ``new_tree`` and ``encoded_chars``, the characters that were counted again.
    ``keep`` lists the input columns to pass on (default: all).
    """
    def compute(rows: pa.Array):
        texts, trees, encoded = [], [], []
        for row in rows.to_pylist():
            counted_text = CountedText(row["text"] or "", count, row["tree"])
            for edit in row["edits"] or []:
                if edit and edit["start"] is not None and edit["stop"] is not None:
                    counted_text.edit(edit["start"], edit["stop"], edit["text"] or "")
            texts.append(counted_text.text)
            trees.append(counted_text.tree())
            encoded.append(counted_text.encoded)
        return [texts, trees, encoded]

    keep = counted.columns if keep is None else keep
    row = F.struct(F.col(text_col).alias("text"), "tree", F.col(edits_col).alias("edits"))
    return append_columns(counted.withColumn("__row", row), "__row", _EDITED, compute, keep)


def with_edits(docs: DataFrame, edits: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Append ``edits``, each document's edits in the order of ``edit_id``; edits of unknown documents drop out."""
    steps = F.array_sort(F.collect_list(F.struct("edit_id", "start", "stop", "text")))
    return docs.join(edits.groupBy(id_col).agg(steps.alias("edits")), id_col, "left")


def recount_edited(docs: DataFrame, count: Callable[[str], int], id_col: str = "doc_id") -> DataFrame:
    """Token counts before and after each document's ``edits``, and how much was counted again for them."""
    counted = count_tokens(docs.select(id_col, "text", "edits"), count)
    edited = apply_edits(counted, count, keep=[id_col, "tree", "edits"])
    return edited.select(id_col, F.get("tree.tokens", F.lit(1)).cast("long").alias("tokens_before"),
                         F.get("new_tree.tokens", F.lit(1)).cast("long").alias("tokens_after"),
                         F.length("new_text").cast("long").alias("n_chars"), "encoded_chars",
                         F.coalesce(F.size("edits"), F.lit(0)).cast("long").alias("edits"))


def _edited(spark: SparkSession, tables: str) -> DataFrame:
    return with_edits(read_table(spark, tables, "documents", ["doc_id", "text"]), read_table(spark, tables, "document_edits"))


def recount_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary tokens of all documents before and after their edits."""
    return recount_edited(_edited(spark, tables), partial(count_ids, vocabulary_path()))


def edited_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Characters and words of all documents after their edits."""
    found = recount_edited(_edited(spark, tables), count_words)
    return found.select("doc_id", "edits", "n_chars", F.col("tokens_after").alias("tokens"))
