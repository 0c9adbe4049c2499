"""Tests for token store round trips and the on-disk file format."""

import hashlib
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from reelindex.llm.encoding import get_vocabulary_path
from reelindex.llm.token_store import (
    MAGIC,
    StoreSettings,
    TokenStore,
    write_token_store,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_as_dicts

VOCABULARY = "byte_bpe_50k.json"
ROWS = make_edge_case_rows() + [
    (1000 + seed, generate_text(seed, 25)) for seed in range(300)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "a store"
    settings = StoreSettings(dictionary_bytes=8192)
    write_token_store(
        documents(spark, ROWS), str(folder), get_vocabulary_path(VOCABULARY), settings
    )
    return folder


@pytest.fixture(scope="module")
def store(spark, folder):
    return TokenStore(spark, str(folder))


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]


def test_round_trip_preserves_all_rows_in_doc_id_order(store, encoded):
    rows = sorted(collect_as_dicts(store.read()), key=lambda row: row["start"])
    assert sort_rows((row["doc_id"], row["ids"]) for row in rows) == sort_rows(encoded)
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in rows
    )


def test_reads_individual_documents_by_id(store, encoded):
    assert store.ids_of(1007) == dict(encoded)[1007]
    subset_df = store.read(store.index.filter("doc_id IN (1001, 1004, 1290)"))
    assert collect_sorted_tuples(subset_df, "doc_id", "ids") == [
        (doc_id, dict(encoded)[doc_id]) for doc_id in (1001, 1004, 1290)
    ]
    with pytest.raises(KeyError):
        store.ids_of(999)


def test_frames_are_contiguous_and_dictionary_improves_compression(store, folder):
    dictionary = (folder / "dictionary.zdict").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    rebuilt_files = {}
    size_with_dict = 0
    size_without_dict = 0
    for entry in collect_as_dicts(store.index.orderBy("start")):
        frame = (folder / "frames" / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["length"]
        ]
        rebuilt_files[entry["file"]] = (
            rebuilt_files.get(
                entry["file"], MAGIC + hashlib.sha256(dictionary).digest()
            )
            + frame
        )
        if entry["n_tokens"] < 200:
            size_with_dict += len(frame)
            size_without_dict += len(
                zstandard.ZstdCompressor(write_checksum=True).compress(
                    decompressor.decompress(frame)
                )
            )
    assert list(rebuilt_files) == sorted(rebuilt_files) and len(rebuilt_files) > 1
    assert rebuilt_files == {
        path.name: path.read_bytes() for path in (folder / "frames").iterdir()
    }
    assert (
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        and size_with_dict < 0.9 * size_without_dict
    )


def test_ignores_orphaned_files_and_rejects_mismatched_dictionary(
    spark, folder, tmp_path
):
    store_copy = shutil.copytree(folder, tmp_path / "copy")
    # Both files are deliberately corrupt.
    (store_copy / "frames" / "0000000-abandoned.bin").write_bytes(b"cut off")
    assert TokenStore(spark, str(store_copy)).read().count() == len(ROWS)
    (store_copy / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(store_copy))


def test_write_fails_if_store_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), str(folder), get_vocabulary_path(VOCABULARY)
        )


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, [70_000])])])
def test_handles_empty_input_and_large_token_ids(spark, tmp_path, rows, expected):
    settings = StoreSettings(end_id=70_000)
    store_uri = (tmp_path / "new").as_uri()
    store = write_token_store(
        documents(spark, rows), store_uri, get_vocabulary_path(VOCABULARY), settings
    )
    assert collect_sorted_tuples(store.read(), "doc_id", "ids") == expected


def test_heavily_duplicated_row_is_distributed_across_files(spark, tmp_path):
    docs_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the' AS text"
    )
    store = write_token_store(
        docs_df, str(tmp_path / "store"), get_vocabulary_path(VOCABULARY)
    )
    assert collect_sorted_tuples(store.read(), "start", "n_tokens") == sort_rows(
        (2 * i, 2) for i in range(4000)
    )
    assert len(set(collect_sorted_tuples(store.index, "file"))) >= min(
        4, spark.sparkContext.defaultParallelism
    )
