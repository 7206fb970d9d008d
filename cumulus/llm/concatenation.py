"""Pack tokenised documents into training sequences by concatenating and cutting them.

All documents form one stream of tokens, cut every ``size`` tokens, so no
sequence but the last is short.  Where a document begins in the stream follows
from two passes: the first tokenises, stores the ids and counts the tokens before
each document in its partition; the second adds the totals of all earlier
partitions.  A document that crosses a cut lies in several sequences, with one
record for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import by_text_size
from cumulus.llm.word_bpe import encoder
from cumulus.session import run_folder

TOKENS = "doc_id long, part int, before long, length long, ids array<int>"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ROWS = 256  # documents handed to Python at once while cutting


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, part, before, length, ids``: tokens with their place in the partition ``part``."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches):
        ids_of, part, before = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in by_text_size(batches, "text"):
            ids = [np.append(ids_of(text or ""), end_id).astype(np.int32) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids))],
                names=["doc_id", "part", "before", "length", "ids"])
            before += int(ends[-1])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENS)


def windows(begin: int, end: int, total: int, size: int) -> Iterator[tuple[int, int, int]]:
    """(sequence, offset, length) of each piece of the tokens ``begin`` to ``end`` in a stream of ``total``.

    What is left after the last full sequence is cut into powers of two, longest
    first, since such lengths need no padding.
    """
    full, rest = divmod(total, size)
    while begin < end:
        sequence, offset = divmod(begin, size)
        room = size - offset
        if sequence == full:
            bit = (rest ^ offset).bit_length()  # the highest bit in which they differ is the part's length
            earlier = rest >> bit
            sequence, offset, room = full + earlier.bit_count(), offset - (earlier << bit), 1 << bit - 1
            room -= offset
        length = min(room, end - begin)
        yield sequence, offset, length
        begin += length


def concatenated(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``docs`` names a ``doc_id`` and a ``text``; each text is closed by ``end_id``
    and a null text counts as empty, so every row has at least one token.
    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of
    them; ``ids`` holds little-endian unsigned 32-bit ids.  Sequences are gapless
    from 0.  Rows that repeat an id are documents of their own.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "tokens")
    tokenized(docs, tokenizer_file, end_id).write.parquet(path)
    tokens = spark.read.parquet(path)
    # One row per task of the first pass, whatever the number of documents.
    totals = dict(tokens.groupBy("part").agg(F.sum("length")).orderBy("part").collect())
    firsts = spark.createDataFrame(
        list(zip(totals, accumulate(totals.values(), initial=0))), "part int, first long")
    total = sum(totals.values())

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                pieces = []
                for doc_id, begin, ids in zip(rows["doc_id"].to_pylist(), rows["begin"].to_pylist(), rows["ids"]):
                    ids, start = ids.values.to_numpy().astype("<u4"), 0
                    for sequence, offset, length in windows(begin, begin + len(ids), total, size):
                        pieces.append((doc_id, start, length, len(ids), sequence, offset,
                                       ids[start:start + length].tobytes()))
                        start += length
                columns = [pa.array(column, pa.int64()) for column in list(zip(*pieces))[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([piece[-1] for piece in pieces], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (tokens.join(F.broadcast(firsts), "part")
            .select("doc_id", (F.col("first") + F.col("before")).alias("begin"), "ids").mapInArrow(cut, PIECES))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token sequences that the pieces of :func:`concatenated` make up."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit("").cast("binary"), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))
