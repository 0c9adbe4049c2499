"""Generate a small test catalogue in which nearly every row is an edge case.

All names, texts and malformed JSON here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.search.requests import REQUEST_KINDS

WORDS = """camp Camp CAMPING camps lamp cmap harbour harbor horbuor relational rational ponies caresses Lucas's it's
    don’t N/A sci-fi 3.14 1,000 K.V.R. tv_show the of a city night young erin Thor café café 𝐀'b 😀 ｚ x ii
    Книги фильмы и ещё верностью вернувшись город гроод Ёлка "quoted" back\\slash 100%""".split()
TYPOS = ["kamp", "nihgt yuong", "ahrbuor", "Vlera stonn", "кинги"]
NAMES = [
    "Velra Camp",
    "Velra Stone",
    "Omar Camp",
    "Ivan Stone",
    "ivan  stone",
    "Анна Ёлкина",
    "N/A",
    "",
    "The",
]
GENRE_NAMES = [
    "Drama",
    "Drama",
    "drama",
    "Drama ",
    "Sci-Fi",
    "Coming of Age",
    "Сказки и легенды",
    "",
    None,
]
ROLES = (
    ["actor"] * 5
    + ["director", "writer"] * 2
    + ["Actor", "actor ", "producer", "", None]
)
STOP_WORDS = {"en": "a and it of the", "ru": "и еще не"}
START = datetime(2024, 5, 25)

EDGE_CASE_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    " { } \n",
    '{"title":"cut off',
    '{"title":"a"} x',
    '{"title":"a"}}',
    '{"title":"a"}]',
    '{"title":"a"},{"title":"b"}',
    '{"title":"a"},"x":1',
    "{'title':'a'}",
    '{"title":"a",}',
    '{"title":"a","title":"b"}',
    '{"title":"a","\\u0074itle":"b"}',
    '{"\\u0074itle":"escaped key"}',
    '{"title":"raw\nline break"}',
    '{\r\n"title":\t"spaced"}',
    '{"x":{"y":1,"y":2}}',
    '{"":1}',
    '{"a.b":null}',
    '{"Title":"a"}',
    '{"title":null}',
    '{"title":7}',
    '{"title":["a"]}',
    '{"id":"other"}',
    '{"id":null}',
    '{"description":null}',
    '{"description":false}',
    '{"imdb_rating":0}',
    '{"imdb_rating":"0"}',
    '{"imdb_rating":1e1}',
    '{"imdb_rating":"-07.50"}',
    '{"imdb_rating":""}',
    '{"imdb_rating":null}',
    '{"imdb_rating":"N/A"}',
    '{"imdb_rating":"7,5"}',
    '{"imdb_rating":" 7"}',
    '{"imdb_rating":"7\\n"}',
    '{"imdb_rating":"1e1"}',
    '{"imdb_rating":"NaN"}',
    '{"imdb_rating":NaN}',
    '{"imdb_rating":07}',
    '{"imdb_rating":true}',
    '{"imdb_rating":{}}',
    '{"imdb_rating":0.30000000000000004}',
    '{"actors":null}',
    '{"actors":{"id":"1","age":3}}',
    '{"actors":"[]"}',
    '{"actors":[null]}',
    '{"actors":["a"]}',
    '{"actors":[{"id":"1"}]}',
    '{"actors":[{"id":1,"name":"a"}]}',
    '{"actors":[{"id":"1","name":null}]}',
    '{"actors":[7,{"id":"1","name":"a","age":null},{"age":1}]}',
    '{"genres":[[{"age":1}]]}',
    '{"genres":[{"id":{"deep":1},"name":"a"}]}',
    '{"actors_names":[null]}',
    '{"actors_names":"a"}',
    '{"actors_names":[{"age":1}]}',
    '{"title":7,"budget":1}',
    '{"actors_names":["a",1]}',
    '{"actors_names":["a",null]}',
    '{"actors_names":["a",["b"]]}',
    '{"actors":[{}]}',
    '{"actors":[{"name":"a","id":"1"},{"id":"2"}]}',
    '{"actors":[{"id":"1","name":"a"},null]}',
    '{"actors":[{"id":"1","name":"a"},{"id":2,"name":"b"}]}',
    '{"actors":[{"id: STRING, name":"a"}]}',
    '{"actors":[{"id":"1","name":"a"},{"id":"2","name":"b","age":null}]}',
    '{"actors":[{"id":"1","name":"a"},{"ID":"2","name":"b"}]}',
    '{"actors":[{"id":"1","name":"a","Name":"b"}]}',
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, nulls=0.1):
        return None if self.random() < nulls else value

    def text(self, max_words):
        return self.choice([" ", " ", ", ", "\n", "\t"]).join(
            self.choices(WORDS, k=self.randint(0, max_words))
        )

    def time(self, first_day=0, days=16):
        """Return a timestamp near a day boundary, so many values tie or differ by an hour or a microsecond."""
        offset = self.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(hours=-1),
                timedelta(microseconds=-1),
            ]
        )
        return START + timedelta(days=first_day + self.randrange(days)) + offset

    def rating(self):
        return self.choice([None, 0.0, 5.5, 5.5, 8.6, 10.0])

    def skewed(self, ids):
        """Return a random ID, with the first ID as a hot key that gets about a third of the rows."""
        return ids[0] if self.random() < 1 / 3 else self.choice(ids)

    def film(self):
        film_type = self.choice(["movie", "Movie", "tv_show"])
        return {
            "title": self.maybe(self.text(3), 0.05),
            "description": self.maybe(self.text(25)),
            "rating": self.rating(),
            "type": self.maybe(film_type, 0.05),
        }

    def document(self, person_ids, genre_ids, nulls):
        document = {
            "imdb_rating": self.rating(),
            "title": self.text(3),
            "description": self.maybe(self.text(25)),
        }
        document["filmwork_type"] = self.choice(["movie", "Movie", "tv_show", ""])
        for field in FILM_MODEL.lists:
            ids, names = (
                (genre_ids, GENRE_NAMES[:-1])
                if field == "genres"
                else (person_ids, NAMES)
            )
            members = [
                {
                    "id": self.maybe(self.skewed(ids), nulls),
                    "name": self.maybe(self.choice(names), nulls),
                }
                for _ in range(self.randrange(4))
            ]
            document[field] = [self.maybe(member, nulls) for member in members]
            document[f"{field}_names"] = [member["name"] for member in members]
        return document


def generate_edge_case_tables(seed=7):
    """Return all tables keyed by name. Only the unique and non-null key constraints are guaranteed to hold."""
    rng = _RandomDataGenerator(seed)
    film_ids = [f"f{i:x}" for i in range(76)] + ["", "ｆ", "😀", "F1"]
    person_ids = [f"p{i}" for i in range(59)] + ["f1"]
    genre_ids = [f"g{i}" for i in range(len(GENRE_NAMES))]
    all_ids = {
        "film_work": film_ids + ["new-film"],
        "person": person_ids + ["new-person"],
        "genre": genre_ids + ["new-genre"],
    }
    return {
        **_generate_source_tables(rng, film_ids, person_ids, genre_ids, all_ids),
        **_generate_change_tables(rng, all_ids),
        **_generate_collection_tables(
            rng, film_ids[20:] + [f"orphan{i}" for i in range(20)], all_ids
        ),
        **_generate_order_tables(rng),
        "stop_words": [
            (word, lang) for lang, words in STOP_WORDS.items() for word in words.split()
        ]
        + [("city", "de")],
        "documents": [(doc_id, rng.maybe(rng.text(60))) for doc_id in range(40)],
    }


def _generate_source_tables(rng, film_ids, person_ids, genre_ids, all_ids):
    def generate_link(table):
        return rng.maybe(rng.skewed(all_ids["film_work"]), 0.03), rng.maybe(
            rng.skewed(all_ids[table]), 0.03
        )

    names = ["Uncredited Contributor"] + [
        rng.maybe(rng.choice(NAMES), 0.05) for _ in person_ids[1:]
    ]
    return {
        "film_work": [
            {"id": key, **rng.film(), "updated_at": rng.maybe(rng.time(), 0.2)}
            for key in film_ids
        ],
        "person": [
            (key, name, rng.maybe(rng.time(), 0.2))
            for key, name in zip(person_ids, names)
        ],
        "genre": [
            (key, name, rng.maybe(rng.time(), 0.5))
            for key, name in zip(genre_ids, GENRE_NAMES)
        ],
        "person_film_work": [
            (*generate_link("person"), rng.choice(ROLES)) for _ in range(220)
        ],
        "genre_film_work": [generate_link("genre") for _ in range(120)],
    }


def _generate_change_tables(rng, all_ids):
    edits, records = [], []
    for edit_id in range(60):
        table = rng.choice(["film_work", "film_work", "person", "person", "genre"])
        poll_no = rng.randint(1, 3)
        edits.append(
            {
                "edit_id": edit_id,
                "poll_no": poll_no,
                "table_name": rng.choice([table] * 9 + [table.upper()]),
                "id": rng.skewed(all_ids[table][::-1]),
                **rng.film(),
                "name": rng.maybe(rng.choice(NAMES)),
                "updated_at": rng.maybe(rng.time(first_day=13 + poll_no, days=3)),
            }
        )
    for _ in range(90):
        table = rng.choice(["film_work"] * 15 + ["person"] * 8 + ["genre"])
        event_time = rng.time()
        feed = rng.choice(
            [f"{table}_data"] * 8 + [f"{table}_data".upper(), "award_data"]
        )
        delay = rng.choice(
            [
                timedelta(seconds=seconds)
                for seconds in (-5, 0, 60, 60.000001, 3 * 86400)
            ]
        )
        records.append(
            (feed, rng.skewed(all_ids[table][::-1]), event_time, event_time + delay)
        )
    cursor_days = {"film_work_data": 7, "person_data": 13, "retired_data": 0}
    cursors = [(feed, START + timedelta(days=day)) for feed, day in cursor_days.items()]
    return {
        "source_edits": edits,
        "change_feed": records + records[:15],
        "sync_cursors": cursors,
    }


def _generate_collection_tables(rng, stored_ids, all_ids):
    def generate_document(nulls):
        return rng.document(all_ids["person"], all_ids["genre"], nulls)

    def generate_partial_json():
        fields = rng.sample(sorted(generate_document(0).items()), rng.randint(1, 5))
        return json.dumps(
            dict(fields), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    bodies = EDGE_CASE_JSON + [generate_partial_json() for _ in range(120)]
    rng.shuffle(bodies)
    target_ids = (
        stored_ids[:25] + ["", 'new "quoted"\n'] + [f"new{i}" for i in range(25)]
    )
    actions = [
        (i - 20, rng.skewed(target_ids), body, rng.time())
        for i, body in enumerate(bodies)
    ]
    return {
        "movie_docs": [
            {"id": key, **generate_document(nulls=0.07)} for key in stored_ids
        ],
        "bulk_actions": rng.sample(actions, len(actions)) + rng.sample(actions, 20),
        "search_requests": [
            (request_id, *_request(rng, stored_ids)) for request_id in range(300)
        ],
    }


def _request(rng, stored_ids):
    def generate_query_text():
        candidates = [
            rng.choice(texts)
            for texts in (NAMES, GENRE_NAMES, TYPOS, TYPOS, stored_ids)
        ]
        return rng.choice([rng.text(3)] * 7 + candidates)

    def choose_field():
        return rng.choice(
            [
                *FILM_SEARCH_MAPPING.top_level,
                *["description"] * 10,
                "actors.name",
                "budget",
                None,
            ]
        )

    kind = rng.choice([*REQUEST_KINDS, *REQUEST_KINDS, "MATCH"])
    if kind == "term":
        lookups = [
            ("id", rng.choice(stored_ids)),
            ("title", ""),
            ("genres_names", rng.choice(GENRE_NAMES)),
        ]
        lookups += [
            ("actors.id", "p0"),
            ("genres.id", "g1"),
            ("writers.id", None),
            ("filmwork_type", "movie"),
        ]
        return kind, *rng.choice(lookups), None
    if kind == "prefix":
        return (
            kind,
            choose_field(),
            rng.maybe(rng.choice(WORDS)[: rng.randrange(5)].swapcase()),
            None,
        )
    if kind == "nested":
        path = rng.choice([*FILM_MODEL.lists, "actors", "title", None])
        fields = [f"{path}.name"] * 9 + ["writers.name"]
        clauses = [
            (rng.choice(fields), rng.choice(NAMES + ["drama"])) for _ in range(2)
        ]
    else:
        path, clauses = choose_field(), [
            (choose_field(), generate_query_text()) for _ in range(2)
        ]
    clauses = [
        rng.maybe({"field_name": field, "query_text": text}, 0.05)
        for field, text in clauses
    ]
    return (
        kind,
        path,
        generate_query_text(),
        rng.maybe(clauses[: rng.choice([0, 1, 1, 2, 2, 2])], 0.05),
    )


def _generate_order_tables(rng):
    flags = ["A", "N", "R", "a", None]
    return {
        "orders": [(key, rng.maybe("F")) for key in range(15)],
        "part": [(key, rng.maybe(rng.choice(NAMES))) for key in range(12)],
        "supplier": [(key, rng.maybe(rng.choice(NAMES))) for key in range(12)],
        "lineitem": [
            (
                rng.randrange(2, 17),
                rng.maybe(rng.randrange(14)),
                rng.maybe(rng.randrange(14)),
                rng.choice(flags),
            )
            for _ in range(90)
        ],
    }
