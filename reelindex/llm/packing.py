"""Pack documents into fixed-capacity training sequences, splitting only documents that are too long.

The pipeline has three DataFrame stages: ``tokenize_and_chunk``, ``pack_chunks`` and ``assemble_sequences``.
``pack_documents`` runs all three, while ``plan_packing`` only computes each chunk's placement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, struct
from pyspark.sql.types import StructType

from reelindex.llm.bin_search import best_fit_decreasing, improve_by_swaps
from reelindex.llm.corpus import prepare_texts
from reelindex.llm.encoding import TextEncoder
from reelindex.llm.ragged import to_list_array, compute_checksums, list_lengths
from reelindex.llm.workers import BatchColumns, map_batches, map_texts, share
from reelindex.storage.scratch import materialize


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize a corpus and pack it into training sequences."""
    return assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs, vocabulary, capacity, eos_id), capacity)
    )


def plan_packing(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return each chunk's checksum and placement. Token ids never leave the task that produced them."""
    return pack_chunks(
        tokenize_and_chunk(docs, vocabulary, capacity, eos_id).drop("ids"), capacity
    )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Encode each full text with a ``tokenizers`` file, append ``eos_id``, and split into ``capacity``-token chunks.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``,
        ``ids_crc32`` and ``ids``. Only a document's last chunk may be shorter than ``capacity``. A null or
        empty text yields one chunk containing only ``eos_id``. Every row is chunked independently,
        including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = share(docs.sparkSession, TextEncoder(vocabulary))

    def chunk_batch(batch: pa.RecordBatch) -> BatchColumns:
        token_ids = encoder.value.encode(batch["text"], eos_id)
        token_counts = list_lengths(token_ids)
        chunk_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        lengths = np.minimum(
            capacity, token_counts[doc_indices] - chunk_indices * capacity
        )
        chunks = to_list_array(token_ids.flatten(), lengths)
        return (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            lengths,
            compute_checksums(chunks),
            chunks,
        )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return map_texts(prepare_texts(docs), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, pieces_per_task: int = 16_384
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    Rows are repartitioned round-robin, regardless of id or content. Each partition is packed with best-fit
    decreasing, then improved by swaps between underfilled sequences. A partition fills thousands of
    sequences, so the space wasted in its last few is negligible. Rows of equal length are placed in input
    order. Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces empty output.

    Args:
        chunks: Rows with a ``length`` from 1 to ``capacity``. Any other length fails the job.
        pieces_per_task: Target number of chunks per task, which bounds task memory.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_partitions = max(1, math.ceil(chunks.count() / pieces_per_task))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        if not (buffered_batches := list(batches)):
            return
        rows = pa.concat_batches(buffered_batches)
        lengths = rows["length"].to_pylist()
        if not all(length is not None and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every length must be from 1 to {capacity}")
        bin_ids, offsets = np.empty((2, len(rows)), np.int64)
        for bin_id, items in enumerate(
            improve_by_swaps(best_fit_decreasing(lengths, capacity), lengths, capacity)
        ):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += lengths[item]
        yield *rows.columns, bin_ids * num_partitions + TaskContext.get().partitionId(), offsets

    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    # Materialize so that all downstream readers see the same packing.
    return materialize(
        map_batches(chunks.repartition(num_partitions), pack_partition, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id`` and ``ids``, without padding.

    ``doc_ids`` and ``offsets`` mark where each chunk starts, for masking cross-document attention.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
