"""Helpers for collecting scan and shuffle metrics, and generators for synthetic test data."""

from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

from tests.small_catalogue import LOADED_AT, later

FILM_COUNT, CAST_SIZE, TEXT_BYTES = 600, 6, 2048


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    size: int
    parts: int


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the metrics of each shuffle. Requires adaptive execution to be off."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes, shuffles = [execution.executedPlan()], []
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
            shuffles.append(
                ShuffleMetrics(
                    set(node.schema().fieldNames()),
                    *write_metrics,
                    node.numPartitions(),
                )
            )
    return shuffles


class Scan(NamedTuple):
    columns: set[str]
    rows: int


def collect_scan_metrics(df):
    """Execute a DataFrame and return the metrics of each Parquet scan. Requires adaptive execution to be off."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    return [
        Scan(
            set(leaf.schema().fieldNames()),
            leaf.metrics().apply("numOutputRows").value(),
        )
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]


def count_shuffled_rows_with_column(column, shuffles):
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def create_long_texts_df(spark, start, end, edition=0):
    """Create documents whose ``text`` is a single incompressible token of ``TEXT_BYTES`` bytes."""
    hashes_expr = f"transform(sequence(1, {TEXT_BYTES // 64}), n -> sha2(concat_ws(' ', id, n, {edition}), 256))"
    return spark.range(start, end, numPartitions=2).selectExpr(
        "string(id) AS id", f"array_join({hashes_expr}, '') AS text"
    )


def key(name):
    return str(uuid5(NAMESPACE_URL, name))


def build_catalogue_tables():
    """Build a catalogue in which every person acts in three films and person ``n`` was last updated on day ``n``."""
    films = range(FILM_COUNT)
    persons = range(2 * FILM_COUNT)
    credits = [
        (film, (2 * film + cast_index) % len(persons))
        for film in films
        for cast_index in range(CAST_SIZE)
    ]
    return {
        "film_work": [
            (key(f"f{n}"), f"Film {n}", f"About {n}", None, "movie", LOADED_AT)
            for n in films
        ],
        "person": [(key(f"p{n}"), f"Person {n}", later(days=n)) for n in persons],
        "genre": [("g", "Drama", LOADED_AT)],
        "person_film_work": [
            (key(f"f{film}"), key(f"p{person}"), "actor") for film, person in credits
        ],
        "genre_film_work": [(key(f"f{n}"), "g") for n in films],
    }
