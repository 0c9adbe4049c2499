"""All persisted state for one installation of the film catalogue, stored under a single root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, format_string, lit

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.functions.analysis import Analyzer
from reelindex.operators.frames import create_literal_df
from reelindex.schemas import TABLE_SCHEMAS, UNPARSED_COLUMN
from reelindex.search.definition import build_collection_definition
from reelindex.search.index import IndexStore, SearchIndex
from reelindex.storage import folders
from reelindex.storage.cursors import CursorStore
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.publisher import RECEIPT_SCHEMA, Publisher
from reelindex.storage.search_service import SearchService
from reelindex.sync.collection import Collection


class Workspace:
    """The document collection and its cursors, search index and publish receipts, stored under ``folder``.

    Stop words are persisted on first use of the analyzer, from ``stop_words`` (columns ``word`` and
    ``lang``) or the standard list. Later runs reuse them, so query analysis always matches the index.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.collection = Collection(
            spark, FILM_MODEL, f"{folder}/documents", f"{folder}/quarantine"
        )
        self.cursors = CursorStore(spark, f"{folder}/cursors")
        self._first_stop_words = stop_words

    @cached_property
    def analyzer(self) -> Analyzer:
        """The text analyzer used by this workspace's index."""
        table = KeyedTable(
            self.spark,
            f"{self.folder}/stop_words",
            TABLE_SCHEMAS["stop_words"],
            key=("word",),
        )
        if not table.version:
            table.replace(
                self._standard_stop_words()
                if self._first_stop_words is None
                else self._first_stop_words
            )
        return Analyzer.from_table(table.read())

    @cached_property
    def index(self) -> IndexStore:
        """The persisted search index over all text fields."""
        return IndexStore(
            self.spark,
            f"{self.folder}/index",
            FILM_SEARCH_MAPPING.text_fields,
            self.analyzer,
        )

    def publisher(self, service: SearchService) -> Publisher:
        """Create a downstream consumer that publishes the collection to a search service."""
        definition = build_collection_definition(
            FILM_MODEL.schema, FILM_SEARCH_MAPPING, self.analyzer
        )
        return Publisher(
            self.spark,
            f"{self.folder}/receipts/{service.collection}",
            service,
            definition,
        )

    def documents(self) -> DataFrame:
        """Read the stored documents. Raise if the folder was never loaded, as that usually means a mistyped path."""
        if not self.collection.documents.version:
            raise FileNotFoundError(f"{self.folder} holds no collection")
        return self.collection.documents.read()

    def searchable(self) -> tuple[SearchIndex, DataFrame]:
        """Return the search index and the document snapshot as of its last update."""
        indexed_version = (
            self.index.postings.progress if self.collection.documents.version else 0
        )
        if not indexed_version:
            raise FileNotFoundError(f"{self.folder} holds no search index")
        return self.index.open(), self.collection.documents.read(indexed_version)

    def rejected(self) -> DataFrame:
        """Return unresolved quarantined documents and documents that a search service still rejects."""
        documents = self.collection.documents
        rejected_df = self.collection.quarantine.unresolved(documents)
        rejected_df = rejected_df.select(
            "id", "title", "reasons", "nameless_ids", UNPARSED_COLUMN
        )
        for name, receipts in self._receipts().items():
            failed_df = (
                receipts.read()
                .filter(col("error").isNotNull())
                .join(documents.read(), "id", "left")
            )
            reason = format_string("%s answered %d: %s", lit(name), "status", "error")
            rejected_df = rejected_df.unionByName(
                failed_df.select("id", "title", array(reason).alias("reasons")), True
            )
        return rejected_df

    def obsolete_folders(self) -> list[str]:
        """List the folders of old table versions that neither new readers nor lagging consumers need."""
        index = IndexStore(
            self.spark,
            f"{self.folder}/index",
            FILM_SEARCH_MAPPING.text_fields,
            Analyzer(),
        )
        stats_tables = [index.frequencies.table, index.lengths.table]
        receipt_tables = self._receipts().values()
        obsolete = _find_obsolete_folders(
            self.collection.documents, followers=[index.postings, *receipt_tables]
        )
        obsolete += _find_obsolete_folders(index.postings, followers=stats_tables)
        for table in (
            self.collection.quarantine.table,
            self.cursors.table,
            *stats_tables,
            *receipt_tables,
        ):
            obsolete += table.obsolete_folders()
        return obsolete

    def _receipts(self) -> dict[str, KeyedTable]:
        names = folders.children(self.spark, f"{self.folder}/receipts")
        return {
            name: KeyedTable(
                self.spark, f"{self.folder}/receipts/{name}", RECEIPT_SCHEMA
            )
            for name in names
        }

    def _standard_stop_words(self) -> DataFrame:
        rows = [
            (word, lang)
            for lang, words in Analyzer.standard().stop_words.items()
            for word in words
        ]
        return create_literal_df(self.spark, rows, TABLE_SCHEMAS["stop_words"])


def _find_obsolete_folders(table: KeyedTable, followers: list[KeyedTable]) -> list[str]:
    min_consumed_version = min(
        (follower.progress for follower in followers if follower.version), default=None
    )
    return table.obsolete_folders(as_of=min_consumed_version)
