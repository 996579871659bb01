"""Packing documents into training sequences by best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). A document is split only
if it exceeds the sequence length, and then into full-length pieces and one remainder.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickengine.functions.columns import alias_columns
from tickengine.llm.arrays import concat_ranges
from tickengine.llm.batches import map_groups, sanitize_utf8
from tickengine.llm.tokens import BatchEncoder
from tickengine.session import shuffle_partitions
from tickengine.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
# Holds thousands of documents: enough to pack tightly, while the tokens still fit in a small task.
POOL_BYTES = 32 << 20

# Fixed per-row overhead, regardless of text length.
_ROW_BYTES = 64
_PIECES_PER_BATCH = 1024
_PLACEMENT_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", *_PLACEMENT_COLUMNS], pa.int64()) | {"ids": pa.binary()}
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``sequence_length`` tokens, with one row per piece.

    A document is tokenized into ``doc_tokens`` ids, ending with ``end_id``. A piece holds ``length``
    tokens from ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset`` in sequence
    ``sequence_id``. Documents are hash-partitioned into pools of about ``pool_bytes``, each packed
    by one task, so the result does not depend on input order, partitioning or retries.

    A null or empty text is encoded as just ``end_id``. Pieces of equal length are packed in
    ``doc_id`` order. Every row is packed, including rows with a null id and duplicate rows.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input yields no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    pack = partial(
        _pack_pools,
        definition=documents.sparkSession.sparkContext.broadcast(tokenizer_definition),
        capacity=sequence_length,
        end_id=end_id,
    )
    return map_groups(
        _partition_into_pools(rows, pool_bytes),
        ["pool"],
        _PIECES_SCHEMA,
        pack,
        rows.columns,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``n_tokens`` and ``piece_lengths``.

    Sequences are padded to ``sequence_length``, unless their length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(
            n_tokens="sum(length)",
            own="sort_array(collect_list(struct(offset, length, ids)))",
        )
    )
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length})"
    concatenated_ids = (
        "aggregate(own.ids, X'', (before, piece) -> concat(before, piece))"
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    padded_ids = f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{pad_hex}')"
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *alias_columns(piece_lengths="own.length", ids=padded_ids),
    )


class OpenSequences:
    """Sequences indexed by remaining capacity, with a segment tree for best-fit lookups.

    Leaf ``r`` holds ``r`` if some sequence has that remaining capacity, else 0. Each internal node
    holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` with its remaining capacity, or return None."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        sequence = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence, remaining

    def _set_leaf(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        sequence, remaining = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[piece], offsets[piece] = sequence, capacity - remaining
        if remaining > length:
            open_sequences.add(sequence, remaining - length)
    return sequences, offsets


def _partition_into_pools(rows: DataFrame, pool_bytes: int) -> DataFrame:
    """Add a hash-based ``pool`` column and distribute the pools evenly across partitions."""
    size_expr = f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES})"
    sizes_by_id = rows.groupBy("doc_id").agg(
        *alias_columns(size=size_expr, copies="count(*)")
    )
    total_bytes, max_duplicate_bytes = sizes_by_id.selectExpr(
        "sum(size)", "max(IF(copies > 1, size, 0))"
    ).first()
    if total_bytes and max_duplicate_bytes > pool_bytes:
        # Identical rows hash to one pool, so salt them. Materialize to keep salts stable on retry.
        rows = materialize(
            rows.withColumn("copy", F.monotonically_increasing_id()), "numbered"
        )
    num_pools = (total_bytes or 0) // pool_bytes + 1
    pooled = rows.selectExpr(
        "doc_id", "text", f"int(pmod(xxhash64(*), {num_pools})) AS pool"
    )
    return pooled.repartitionById(
        min(num_pools, shuffle_partitions(rows.sparkSession)), "pool"
    )


def _pack_pools(
    rows: pa.RecordBatch,
    bounds: list[int],
    definition: Broadcast,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(definition.value)
    eos_bytes = end_id.to_bytes(4, "little")
    for start, end in pairwise(bounds):
        pool = rows[start:end]
        lengths, token_ids = encoder.encode(pool["text"])
        encoded_docs = (ids.tobytes() + eos_bytes for ids in token_ids)
        yield from _pack_pool(pool, lengths + 1, encoded_docs, capacity)


def _pack_pool(
    pool: pa.RecordBatch,
    token_counts: np.ndarray,
    encoded_docs: Iterator[bytes],
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one pool using only piece lengths, so the token ids can be streamed to the output."""
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(pool)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    sequences, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = (pool["pool"][0].as_py() << 32) + sequences
    placement = np.stack(
        [starts, lengths, token_counts[doc_indices], sequence_ids, offsets]
    )

    piece_bytes = 4 * capacity
    pieces = (
        ids[pos : pos + piece_bytes]
        for ids in encoded_docs
        for pos in range(0, len(ids), piece_bytes)
    )
    for batch_start in range(0, len(doc_indices), _PIECES_PER_BATCH):
        batch = slice(batch_start, batch_start + _PIECES_PER_BATCH)
        ids = list(islice(pieces, _PIECES_PER_BATCH))
        columns = [pool["doc_id"].take(doc_indices[batch]), *placement[:, batch], ids]
        yield pa.record_batch(columns, schema=_PIECES_SCHEMA)
