"""Store a tokenized corpus in binary files with random access to individual documents.

Each document is a separate Zstandard frame. Short frames have too little history to compress well, so
all frames share one dictionary, trained on serialized token id arrays. A store is a directory containing:

``frames/*.bin``
    Eight magic bytes, the dictionary's SHA-256, then frames in ascending ``doc_id`` order. A frame
    holds little-endian unsigned token ids: 16-bit if the vocabulary fits, otherwise 32-bit.
``index/``
    Parquet, one row per document: ``doc_id``, ``start`` (the token count of all preceding documents),
    ``n_tokens``, and the frame's ``file``, ``offset`` and ``length``.
``dictionary.zdict``, ``manifest.json``
    The compression dictionary, and the settings and hashes. The manifest is written last.

Each task attempt writes uniquely named files, and only files referenced by the index that Spark commits
belong to the store, so failed or retried tasks can't corrupt it. The directory must be on a file system
accessible to both Spark and ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reelindex.llm.corpus import text_or_empty
from reelindex.llm.encoding import TextEncoder
from reelindex.llm.ragged import (
    to_list_array,
    compute_checksums,
    to_numpy_arrays,
    list_lengths,
)
from reelindex.llm.workers import BatchColumns, map_batches, share, slices
from reelindex.storage.folders import children
from reelindex.storage.scratch import scratch_space

MAGIC = b"RLXTOK01"
# The dictionary mainly benefits short documents, so it is trained only on documents up to this size.
_SHORT_TEXT_BYTES = 4096
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class StoreSettings:
    """Settings for writing a store. The dictionary settings affect only file size.

    Attributes:
        end_id: The end-of-document token id appended to every document.
        dictionary_bytes: The size of the compression dictionary.
        dictionary_documents: The maximum number of short documents, sampled by hash, to train the dictionary on.
        level: The compression level.
    """

    end_id: int = 0
    dictionary_bytes: int = 64 * 1024
    dictionary_documents: int = 2000
    level: int = 3


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    settings: StoreSettings = StoreSettings(),
) -> TokenStore:
    """Tokenize every text, without truncation, using a ``tokenizers`` file and write a new store.

    Null or empty text is stored as just the end token. Rows are not deduplicated. Null ids sort first,
    and rows with the same id are ordered by a hash of their text. Other columns are ignored. Empty
    input produces a store with no documents.

    Raises:
        FileExistsError: If ``folder`` isn't empty.
    """
    spark = docs.sparkSession
    if children(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_size = octet_length("text")
    total_bytes, num_short_texts = texts.select(
        F.sum(text_size + 1), count_if(text_size <= _SHORT_TEXT_BYTES)
    ).first()

    encoder = TextEncoder(tokenizer_path)
    id_type = (
        "<u2"
        if max(settings.end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    samples = _sample_short_texts(texts, num_short_texts, settings.dictionary_documents)
    dictionary = _train_dictionary(
        to_numpy_arrays(encoder.encode(samples, settings.end_id), id_type), settings
    )
    files = _FrameFiles(folder, dictionary, id_type)
    _write_file(f"{folder}/dictionary.zdict", dictionary)

    # Size each output file to hold about one input partition's worth of text.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (total_bytes or 0) / spark._jconf.filesMaxPartitionBytes(),
    )
    sort_keys = ["doc_id", "tie"]
    # Salt with the source partition id so that heavily duplicated rows spread across several files.
    keyed_df = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        math.ceil(num_partitions), *sort_keys, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("part")
    )
    with scratch_space(spark) as materialize:
        _add_global_offsets(
            materialize(_write_frames(sorted_df, encoder, files, settings))
        ).write.parquet(f"{folder}/index")

    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "vocabulary_sha256": encoder.sha256,
        "id_type": id_type,
        "end_id": settings.end_id,
    }
    _write_file(f"{folder}/manifest.json", json.dumps(manifest, indent=2).encode())
    return TokenStore(spark, folder)


class TokenStore:
    """A reader for a completed store. Reads fail if the dictionary or a frame doesn't match its checksum."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.manifest = json.loads(_read_file(f"{folder}/manifest.json"))
        dictionary = _read_file(f"{folder}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"{folder} was written with another dictionary")
        self._files = _FrameFiles(folder, dictionary, self.manifest["id_type"])

    @cached_property
    def index(self) -> DataFrame:
        """The index of document locations, with one row per document."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Decode all documents, or only those in the given index ``entries``.

        Returns ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` (computed over the ids as little-endian
        unsigned 32-bit integers) and ``ids``.
        """
        files = self._files

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            for batch in batches:
                for (file_name, _), group in groupby(
                    batch.to_pylist(), itemgetter("file", "stretch")
                ):
                    get_fields = itemgetter("doc_id", "start", "offset", "length")
                    doc_ids, starts, offsets, lengths = zip(*map(get_fields, group))
                    ids = files.read(file_name, offsets, lengths)
                    yield list(doc_ids), list(starts), list_lengths(
                        ids
                    ), compute_checksums(ids), ids

        entries = self.index if entries is None else entries
        entries = entries.withColumn("stretch", expr(f"start div {_IDS_PER_BATCH}"))
        # The index is tiny compared with the frames, so base parallelism on the file count instead of its size.
        num_partitions = max(1, entries.select("file").distinct().count())
        sorted_entries = entries.repartitionByRange(
            num_partitions, "start"
        ).sortWithinPartitions("start")
        schema = (
            "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
        )
        return map_batches(sorted_entries, decode_batches, schema)

    def ids_of(self, doc_id: int) -> list[int]:
        """Read one document's token ids with a single seek. If ``doc_id`` is duplicated, return the first match."""
        entry = self.index.filter(col("doc_id") == doc_id).orderBy("start").first()
        if entry is None:
            raise KeyError(doc_id)
        return self._files.read(entry["file"], (entry["offset"],), (entry["length"],))[
            0
        ].as_py()


@dataclass(frozen=True)
class _FrameFiles:
    folder: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def path_of(self, file_name: str) -> str:
        return f"{self.folder}/frames/{file_name}"

    def read(
        self, file_name: str, offsets: tuple[int, ...], lengths: tuple[int, ...]
    ) -> pa.ListArray:
        """Decode frames from one file with a single range read. ``offsets`` must be in ascending order."""
        fs, path = _resolve_filesystem(self.path_of(file_name))
        with fs.open_input_file(path) as source:
            if source.read(len(self.header)) != self.header:
                raise ValueError(f"{file_name} was written with another dictionary")
            content = memoryview(
                source.read_at(offsets[-1] + lengths[-1] - offsets[0], offsets[0])
            )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        frames = (
            content[offset - offsets[0] :][:length]
            for offset, length in zip(offsets, lengths)
        )
        id_arrays = [
            np.frombuffer(decompressor.decompress(frame), self.id_type)
            for frame in frames
        ]
        return to_list_array(
            np.concatenate(id_arrays).astype(np.int32), [len(ids) for ids in id_arrays]
        )


def _sample_short_texts(
    texts: DataFrame, num_short_texts: int, sample_size: int
) -> pa.Array:
    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(1, num_short_texts)))
    sampled_df = texts.filter(
        (octet_length("text") <= _SHORT_TEXT_BYTES) & (hash_bucket < sample_size)
    )
    return pa.array(
        [
            row["text"]
            for row in sampled_df.orderBy(hash_bucket, "text").take(sample_size)
        ],
        pa.string(),
    )


def _train_dictionary(samples: list[np.ndarray], settings: StoreSettings) -> bytes:
    serialized = list(dict.fromkeys(ids.tobytes() for ids in samples))
    # Training needs enough samples, and more data than the dictionary holds. Otherwise use the raw samples.
    if len(serialized) < 16 or sum(map(len, serialized)) <= settings.dictionary_bytes:
        return b"".join(serialized)[: settings.dictionary_bytes]
    trained = zstandard.train_dictionary(
        settings.dictionary_bytes, serialized, k=256, d=6, level=settings.level
    )
    return trained.as_bytes()


def _write_frames(
    sorted_df: DataFrame,
    encoder: TextEncoder,
    files: _FrameFiles,
    settings: StoreSettings,
) -> DataFrame:
    """Write one file per partition and return index entries whose ``start`` is relative to that file."""
    shared_encoder = share(sorted_df.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"{first_batch['part'][0].as_py():07d}-{uuid.uuid4().hex[:12]}.bin"
        tokens_written = 0
        dictionary = zstandard.ZstdCompressionDict(files.dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, dictionary, write_checksum=True, write_dict_id=False
        )
        with _open_output_stream(files.path_of(file_name)) as sink:
            sink.write(files.header)
            for batch in chain.from_iterable(
                map(slices, chain([first_batch], batches))
            ):
                ids = shared_encoder.value.encode(batch["text"], settings.end_id)
                frames = [
                    compressor.compress(id_array)
                    for id_array in to_numpy_arrays(ids, files.id_type)
                ]
                counts, lengths = list_lengths(ids), np.array(
                    [len(frame) for frame in frames]
                )
                starts, offsets = (
                    tokens_written + np.cumsum(counts) - counts,
                    sink.tell() + np.cumsum(lengths) - lengths,
                )
                sink.write(b"".join(frames))
                tokens_written += counts.sum()
                yield batch["doc_id"], starts, counts, [file_name] * len(
                    batch
                ), offsets, lengths

    return map_batches(
        sorted_df,
        write_partition,
        "doc_id long, start long, n_tokens long, file string, offset long, length long",
    )


def _add_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of all preceding files to each ``start``. The global window has only one row per file."""
    file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_offsets = file_totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - col("total")).alias("earlier"),
    )
    shifted = entries.join(file_offsets, "file").withColumn(
        "start", col("start") + col("earlier")
    )
    return shifted.select(*entries.columns).sortWithinPartitions("start")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    )


def _open_output_stream(path: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(path)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path)


def _write_file(path: str, content: bytes) -> None:
    with _open_output_stream(path) as sink:
        sink.write(content)


def _read_file(path: str) -> bytes:
    fs, path = _resolve_filesystem(path)
    with fs.open_input_stream(path) as source:
        return source.read()
