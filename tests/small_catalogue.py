"""A synthetic four-film dataset, small enough to verify by hand, and a mutable in-memory source for it."""

from datetime import datetime, timedelta

from reelindex.sources.base import Source
from tests.support import create_df

LOADED_AT = datetime(2024, 1, 1)


def later(**offset):
    return LOADED_AT + timedelta(**offset)


def build_small_tables():
    films = [
        ("f1", "Camp", None, 8.6, "movie"),
        ("f2", "Rock N Roll", "Songs by lamp light", 0.0, "movie"),
        ("f3", "Quiet Harbour", None, None, "tv_show"),
        ("f4", "Звёздные войны", "Книги и фильмы", 7.0, "movie"),
    ]
    names = [
        "Nora Field",
        "Ivan Stone",
        "Nora Hill",
        "Omar Field",
        "Ivan Stone",
        "Lena Brook",
    ]
    credits = """f1 p1 actor, f1 p1 actor, f1 p1 director, f1 p2 writer, f2 p3 actor, f2 p4 actor,
        f4 p2 actor, f4 p5 actor, f4 p1 producer, f4 p9 actor"""
    return {
        "film_work": [(*film, LOADED_AT) for film in films],
        "person": [
            (f"p{number}", name, LOADED_AT)
            for number, name in enumerate(names, start=1)
        ],
        "genre": [
            ("g1", "Drama", LOADED_AT),
            ("g2", "Sci-Fi", LOADED_AT),
            ("g3", "Western", LOADED_AT),
        ],
        "person_film_work": [tuple(credit.split()) for credit in credits.split(",")],
        "genre_film_work": [
            ("f1", "g1"),
            ("f1", "g1"),
            ("f1", "g2"),
            ("f2", "g2"),
            ("f4", "g1"),
            ("f4", "g9"),
        ],
    }


class EditableSource(Source):
    def __init__(self, spark):
        super().__init__(spark)
        self.tables = build_small_tables()
        self.outages = 0

    def edit(self, table, key, **values):
        """Upsert a row: update the given columns, or insert the row if the key does not exist."""
        columns = self.schemas[table].names
        existing_row = next(
            (row for row in self.tables[table] if row[0] == key), (key,)
        )
        self.delete(table, key)
        self.tables[table].append(
            tuple(
                {
                    **dict.fromkeys(columns),
                    **dict(zip(columns, existing_row)),
                    **values,
                }.values()
            )
        )

    def delete(self, table, key):
        self.tables[table] = [row for row in self.tables[table] if row[0] != key]

    def _scan(self, table, schema):
        if self.outages:
            self.outages -= 1
            raise ConnectionRefusedError("the source is down")
        return create_df(self.spark, schema, self.tables[table])
