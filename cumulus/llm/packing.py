"""Pack tokenised documents into training sequences of a fixed length.

Documents become token ids, each closed by an end-of-document id.  Only
documents longer than a sequence are cut.  What remains is packed by best-fit
decreasing: documents are placed longest first, each into the open sequence
with the least room that still holds it.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.

Spark deals the pieces evenly into groups of bounded size and every group is
packed on its own; a group wastes at most its last few sequences, so packing
stays dense while no task ever holds more than one group.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import by_text_size

PIECES = "doc_id long, piece int, start long, length long, ids binary"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"  # its id follows the ranked ones
# White space so long that the split pattern would run out of memory; it is one piece, but for a last character before text.
_LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f]|\Z)")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """A function from a text to its ids."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={_END_OF_TEXT: len(table)})
    blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        if len(text) >= 100_000:
            for blank in _LONG_BLANK.finditer(text):
                ids += words.encode(text[start:blank.start()], allowed_special="all") + blanks.encode_ordinary(blank[0])
                start = blank.end()
        return ids + words.encode(text[start:], allowed_special="all")

    return encode


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece: all but the first are exactly ``size`` long."""
    first = len(ids) % size or min(len(ids), size)
    yield 0, first
    for start in range(first, len(ids), size):
        yield start, size


def tokenized_pieces(docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids``.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken's rank format,
    read once on the driver.  ``ids`` holds little-endian unsigned 32-bit ids.
    A null text counts as empty and gives one piece with the closing id.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def encode(batches):
        for batch in by_text_size(batches, "text"):
            encode_text, rows = encoder(ranks.value), []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array(encode_text(text or "") + [end_id], dtype="<u4")
                rows += [(doc_id, n, start, length, ids[start:start + length].tobytes())
                         for n, (start, length) in enumerate(cut(ids, size))]
            doc_id, piece, start, length, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each length, by best-fit decreasing."""
    leaves = 1 << size.bit_length()
    tree = [0] * (2 * leaves)  # open bins below each node; leaf ``leaves + r`` counts bins with r left
    open_bins: dict[int, list[int]] = {}
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            tree[node] += change
            node >>= 1

    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = leaves + length
        while node > 1 and not tree[node]:  # climb until a subtree to the right has an open bin
            while node & 1:
                node >>= 1
            node += 1 if node else 0
            if node & (node - 1) == 0:  # fell off the right edge of the tree
                node = 0
        if node and tree[node]:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = open_bins[room].pop()
            count(room, -1)
        else:
            room, chosen, made = size, made, made + 1
        bins[i], offsets[i] = chosen, size - room
        if room > length:
            open_bins.setdefault(room - length, []).append(chosen)
            count(room - length, 1)
    return bins, offsets


def packed(pieces: DataFrame, documents: int, size: int = 2048, group: int = 16_384) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece in its sequence.

    ``pieces`` names a ``doc_id``, ``piece`` and ``length`` of 1 to ``size``;
    other columns pass through.  ``documents`` sets how many groups of about
    ``group`` pieces are dealt out.  Pieces are dealt by position, not by key,
    so repeated ids do not crowd one group.  Sequences are gapless from 0; no
    piece is left out.  An empty table gives an empty result.
    """
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(batches):
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def close():
            nonlocal first
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table["length"].to_numpy(), size)
            table = table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
            first += len(bins)
            held.clear()
            return table.to_batches()

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group - sum(b.num_rows for b in held))
                held.append(part)
                batch = batch.slice(part.num_rows)
                if sum(b.num_rows for b in held) >= group:
                    yield from close()
        if held:
            yield from close()

    order = F.xxhash64("doc_id", "piece")  # mixes lengths, and a repeated task sees the same order
    return (pieces.repartition(max(1, math.ceil(documents / group)))
            .sortWithinPartitions(order, "doc_id", "piece", "length").mapInArrow(pack, schema))


def sequences(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """The packed token sequences: ``sequence_id, ids`` with ids in order of offset.

    ``pieces`` come from :func:`tokenized_pieces`, ``plan`` from :func:`packed`.
    A sequence gathers at most one sequence length of ids, so groups stay small.
    """
    placed = pieces.select("doc_id", "piece", "start", "length", "ids").join(
        plan.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    return joined(placed).select("sequence_id", "ids")


def joined(placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids``, and the ``pieces`` they come from.

    ``placed`` comes from :func:`packed` over pieces that kept their ``ids``.  No key of
    the documents is joined on, so rows with a repeated or missing ``doc_id`` are whole too.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    ids = F.aggregate("parts", F.lit("").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", ids.alias("ids"), pieces.alias("pieces")))
