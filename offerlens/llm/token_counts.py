"""Update token counts incrementally after edits, without re-encoding whole documents.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently. Every document has a
segment tree whose leaves are runs of whole pre-tokens and whose nodes sum character and token counts. An edit
locates the affected leaves by the character sums, re-encodes only those, and updates their ancestors.

The trees are stored in ordinary columns: persist the output of :func:`build_trees` and pass it to
:func:`apply_edits` whenever a cleaning step changes the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import add

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    row_number,
    sort_array,
    struct,
)

from offerlens.llm.corpus import texts
from offerlens.llm.scratch import stored
from offerlens.llm.tasks import map_slices

LEAF_CHARS = 256
EDITS_PER_PASS = 50_000
TREE_SCHEMA = (
    "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>, "
    "n_tokens_built long, n_reencoded_chars long"
)

# Pre-tokenization regex used with the byte-level rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches character pairs that span a pre-token boundary regardless of context. Leaves are split only at these
# boundaries, so an edit needs just one unchanged character of context on each side.
_SAFE_TOKEN_BOUNDARY = regex.compile(
    r"\S[ \t\r\n]|[\p{L}\p{N}]\p{P}|[A-Za-z][0-9]|[0-9][A-Za-z]"
)


def build_trees(
    docs_df: DataFrame, rank_file: bytes, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Count tokens and build a segment tree for each text, returning one ``TREE_SCHEMA`` row per input row.

    ``rank_file`` is the content of a ``.tiktoken`` file. A leaf ends at the first safe pre-token boundary after
    ``leaf_chars`` characters; 1 gives about one leaf per pre-token, and the default keeps a tree at a tenth of the
    text size. Null and empty texts have 0 tokens, and special-token strings are encoded as ordinary text.
    """
    ranks_broadcast = docs_df.sparkSession.sparkContext.broadcast(rank_file)

    def build_batch_trees(batch: pa.RecordBatch) -> list:
        count_tokens = token_counter(ranks_broadcast.value)
        trees = [
            TokenTree.of_text(text, count_tokens, leaf_chars)
            for text in batch["text"].to_pylist()
        ]
        token_counts = [tree.n_tokens for tree in trees]
        sums = [tree.char_sums for tree in trees], [tree.token_sums for tree in trees]
        return [
            batch["doc_id"],
            batch["text"],
            token_counts,
            *sums,
            token_counts,
            [0] * len(trees),
        ]

    return map_slices(texts(docs_df), build_batch_trees, TREE_SCHEMA)


def apply_edits(
    trees_df: DataFrame,
    edits_df: DataFrame,
    rank_file: bytes,
    leaf_chars: int = LEAF_CHARS,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply edits to the texts and update their trees and token counts, returning one row per ``trees_df`` row.

    An edit ``doc_id, edit_no, position, n_deleted, inserted`` replaces ``n_deleted`` characters at the 0-based
    ``position`` in the text produced by earlier edits. Edits run in ``edit_no`` order, with ties broken by the
    remaining fields. Ranges are clamped to the text, a null position appends, and a null ``n_deleted`` or
    ``inserted`` deletes or inserts nothing. An edit applies to every row with its ``doc_id``, and is ignored if
    that id is null or unmatched.

    ``n_tokens_built`` keeps the token count at build time, and ``n_reencoded_chars`` accumulates the characters
    re-encoded since. Documents with more than ``edits_per_pass`` edits are processed in multiple passes, so that
    no row holds an unbounded array.
    """
    ranks_broadcast = trees_df.sparkSession.sparkContext.broadcast(rank_file)

    def apply_batch_edits(batch: pa.RecordBatch) -> list:
        count_tokens = token_counter(ranks_broadcast.value)
        rows = batch.to_pylist()
        for row in rows:
            if edits := row.pop("edits"):
                tree = TokenTree.restore(
                    row["text"], row["char_sums"], row["token_sums"]
                )
                for edit in edits:
                    edit_args = (
                        edit["position"],
                        edit["n_deleted"] or 0,
                        edit["inserted"] or "",
                    )
                    row["n_reencoded_chars"] += tree.replace(
                        *edit_args, count_tokens, leaf_chars
                    )
                row.update(
                    text=tree.text,
                    n_tokens=tree.n_tokens,
                    char_sums=tree.char_sums,
                    token_sums=tree.token_sums,
                )
        return list(zip(*(row.values() for row in rows)))

    grouped_edits_df = stored(_group_edits_by_pass(edits_df, edits_per_pass))
    trees_df = trees_df.select(*(field.split()[0] for field in TREE_SCHEMA.split(", ")))
    for pass_no in range((grouped_edits_df.agg(F.max("pass_no")).first()[0] or 0) + 1):
        pass_edits_df = (
            grouped_edits_df.filter(col("pass_no") == pass_no)
            .drop("pass_no")
            .hint("shuffle_hash")
        )
        trees_df = map_slices(
            (stored(trees_df) if pass_no else trees_df).join(
                pass_edits_df, "doc_id", "left"
            ),
            apply_batch_edits,
            TREE_SCHEMA,
        )
    return trees_df


@lru_cache(maxsize=1)
def token_counter(rank_file: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text. The most recent one is cached per process."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


class TokenTree:
    """A document's segment tree in heap order: node 1 is the root, and the second half of the nodes are the leaves."""

    def __init__(
        self, leaves: list[str], char_sums: list[int], token_sums: list[int]
    ) -> None:
        self.leaves = leaves
        self.char_sums = char_sums
        self.token_sums = token_sums

    @classmethod
    def of_text(
        cls, text: str, count_tokens: Callable[[str], int], leaf_chars: int = LEAF_CHARS
    ) -> TokenTree:
        """Build a tree by encoding the full text."""
        tree = cls([], [], [])
        leaves = _split_into_leaves(text, leaf_chars)
        tree._lay_out(leaves, list(map(count_tokens, leaves)))
        return tree

    @classmethod
    def restore(
        cls, text: str, char_sums: list[int], token_sums: list[int]
    ) -> TokenTree:
        """Restore a tree from its stored sums without re-encoding."""
        offsets = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        return cls(
            [text[start:end] for start, end in pairwise(offsets)], char_sums, token_sums
        )

    @property
    def text(self) -> str:
        """The current text."""
        return "".join(self.leaves)

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the current text."""
        return self.token_sums[1]

    def replace(
        self,
        position: int | None,
        n_deleted: int,
        inserted: str,
        count_tokens: Callable[[str], int],
        leaf_chars: int,
    ) -> int:
        """Apply one edit and return the number of characters re-encoded."""
        size = self.char_sums[1]
        start = size if position is None else min(max(position, 0), size)
        end = min(start + max(n_deleted, 0), size)
        (first, offset), (last, _) = self._locate(max(start - 1, 0)), self._locate(
            min(end, max(size - 1, 0))
        )
        old_region = "".join(self.leaves[first : last + 1])
        new_region = (
            old_region[: start - offset] + inserted + old_region[end - offset :]
        )

        # Leaves may grow in place to twice the target size before the tree needs additional leaves.
        n_slots = last + 1 - first
        fits_in_place = len(new_region) <= 2 * leaf_chars * n_slots
        segments = _split_into_leaves(
            new_region,
            (
                max(leaf_chars, -(-len(new_region) // n_slots))
                if fits_in_place
                else leaf_chars
            ),
        )
        if len(segments) <= n_slots:
            for leaf_index, segment in enumerate(
                segments + [""] * (n_slots - len(segments)), first
            ):
                self._set_leaf(leaf_index, segment, count_tokens(segment))
        else:
            token_counts = self.token_sums[len(self.leaves) :]
            self.leaves[first : last + 1], token_counts[first : last + 1] = (
                segments,
                map(count_tokens, segments),
            )
            self._lay_out(
                [leaf for leaf in self.leaves if leaf],
                [n_tokens for n_tokens in token_counts if n_tokens],
            )
        return len(new_region)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.char_sums[node]:
                offset += self.char_sums[node]
                node += 1
        return node - len(self.leaves), offset

    def _set_leaf(self, leaf_index: int, segment: str, n_tokens: int) -> None:
        node = len(self.leaves) + leaf_index
        char_delta = len(segment) - self.char_sums[node]
        token_delta = n_tokens - self.token_sums[node]
        self.leaves[leaf_index] = segment
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def _lay_out(self, leaves: list[str], token_counts: list[int]) -> None:
        n_padding = 2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves)
        self.leaves = leaves + [""] * n_padding
        self.char_sums = _build_sum_tree(list(map(len, self.leaves)))
        self.token_sums = _build_sum_tree(token_counts + [0] * n_padding)


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    offsets = [0]
    while boundary := _SAFE_TOKEN_BOUNDARY.search(text, offsets[-1] + leaf_chars - 1):
        offsets.append(boundary.start() + 1)
    return [text[start:end] for start, end in pairwise([*offsets, len(text)])]


def _build_sum_tree(level: Sequence[int]) -> list[int]:
    """Build a sum tree in heap order from a power-of-two number of leaf values. Node 0 is unused."""
    nodes = list(level)
    while len(level) > 1:
        level = list(map(add, level[0::2], level[1::2]))
        nodes[:0] = level
    return [0, *nodes]


def _group_edits_by_pass(edits_df: DataFrame, edits_per_pass: int) -> DataFrame:
    column_types = {
        "doc_id": "long",
        "edit_no": "long",
        "position": "long",
        "n_deleted": "long",
        "inserted": "string",
    }
    typed_df = edits_df.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    ).filter("doc_id IS NOT NULL")
    edit_window = Window.partitionBy("doc_id").orderBy(
        "edit_no", "position", "n_deleted", "inserted"
    )
    numbered_df = typed_df.withColumn("turn", row_number().over(edit_window) - 1)
    return numbered_df.groupBy(
        "doc_id", floor(col("turn") / edits_per_pass).alias("pass_no")
    ).agg(
        sort_array(
            collect_list(struct("turn", "position", "n_deleted", "inserted"))
        ).alias("edits")
    )
