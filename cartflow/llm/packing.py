"""Training sequences of fixed length, packed from neighbouring documents along a space-filling curve.

Each document's token counts are hashed to a short vector and projected to three
dimensions.  The Hilbert curve through these visits similar documents one after
the other.  Rows are range-sorted by their place on it, and each task cuts its
stretch of the curve into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import small_batches, written
from cartflow.llm.word_ids import read_definition, word_ids

HASHED = 512
DIMENSIONS = 3
BITS = 16
# Projected values lie within this distance of zero; beyond it they count as at the edge.
REACH = 4.0
# Tokens of one id in a packed text.
ID_BYTES = 4
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of ``points``, rows of whole coordinates of ``bits`` bits each."""
    axes = points.T.astype(np.int64).copy()
    last = len(axes) - 1
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            # In the upper half the first axis is mirrored, in the lower half the two axes change places.
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(last):
        axes[i + 1] ^= axes[i]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[last] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    keys = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def curve_places(texts: list[np.ndarray]) -> np.ndarray:
    """Where token ids of whole texts lie on the curve."""
    hashed = np.stack([np.bincount(ids % HASHED, minlength=HASHED) for ids in texts]) ** 0.5
    hashed /= np.linalg.norm(hashed, axis=1, keepdims=True)
    axes = np.random.default_rng(0).standard_normal((HASHED, DIMENSIONS))
    cells = (hashed @ axes / REACH + 1) / 2 * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, a power of two.

    A document is its text's token ids and then ``end_id``; a null or empty text
    is the latter alone.  Documents are cut where a sequence ends.  What is left
    at the end of a task's stretch goes to shorter sequences, whose lengths are
    powers of two, so nothing is padded.

    Returns a row per piece: ``id_col``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique, with gaps) and ``offset`` in the sequence.  Repeated
    rows and null ids are packed like others.  An empty table gives no rows.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("ids binary, place long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(shared.value)
        for texts in batches:
            ids = [encoder.encode(text) + end for text in texts]
            places = curve_places([np.frombuffer(i, dtype="<u4") for i in ids]) if ids else []
            yield pd.DataFrame({"ids": ids, "place": places})

    # As text, ids keep all their digits on the way through Python, even beside nulls.
    rows = docs.select(F.col(id_col).cast("string").alias("doc"), encode(text_col).alias("encoded"))
    encoded = written(rows.select("doc", "encoded.*", F.monotonically_increasing_id().alias("row")), "token-ids")
    # The row number cuts up large groups of copies, which share a place.
    order = ["place", "row"]
    along = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc", "ids")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, filled = TaskContext.get().partitionId() << 33, 0
        # Pieces of the sequence that isn't full yet.
        rest: list[tuple] = []
        for batch in batches:
            done = []
            for doc, ids in zip(batch["doc"], batch["ids"], strict=True):
                tokens, start = len(ids) // ID_BYTES, 0
                while start < tokens:
                    offset = filled % length
                    n = min(length - offset, tokens - start)
                    rest.append((doc, start, n, ids[start * ID_BYTES : (start + n) * ID_BYTES], tokens, first + filled // length, offset))
                    start, filled = start + n, filled + n
                    if not filled % length:
                        done += rest
                        rest = []
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame(_in_powers(rest, first + filled // length, filled % length), columns=columns)

    columns = ["doc", *(field.split()[0] for field in PIECE.split(", "))]
    pieces = along.mapInPandas(pack, f"doc string, {PIECE}")
    return pieces.select(F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), *columns[1:])


def _in_powers(pieces: list[tuple], sequence: int, left: int) -> list[tuple]:
    """``pieces`` of one sequence of ``left`` tokens, cut into sequences as long as the powers of two in it, longest first."""
    sizes = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
    found, begins = [], 0
    for size in sizes:
        for doc, start, n, ids, tokens, _, offset in pieces:
            low, high = max(offset, begins), min(offset + n, begins + size)
            if low < high:
                part = ids[(low - offset) * ID_BYTES : (high - offset) * ID_BYTES]
                found.append((doc, start + low - offset, high - low, part, tokens, sequence, low - begins))
        begins, sequence = begins + size, sequence + 1
    return found
