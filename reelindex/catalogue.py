"""Document model and search mapping for the film catalogue."""

from reelindex.model import DocumentModel, Entity, Relation, SearchMapping
from reelindex.schemas import FILM_DOCUMENT_SCHEMA

FILM_FEED = "film_work_data"
PERSON_FEED = "person_data"
GENRE_FEED = "genre_data"

GENRE_RELATION = Relation(
    member=Entity("genre", feed=GENRE_FEED),
    name_column="name",
    link_table="genre_film_work",
    root_ref="film_work_id",
    member_ref="genre_id",
    lists={"genres": None},
)

CREDIT_RELATION = Relation(
    member=Entity("person", feed=PERSON_FEED),
    name_column="full_name",
    link_table="person_film_work",
    root_ref="film_work_id",
    member_ref="person_id",
    lists={"directors": "director", "actors": "actor", "writers": "writer"},
    role_column="role",
)

FILM_MODEL = DocumentModel(
    root=Entity("film_work", feed=FILM_FEED),
    fields={
        "imdb_rating": "rating",
        "title": "title",
        "description": "description",
        "filmwork_type": "type",
    },
    relations=(GENRE_RELATION, CREDIT_RELATION),
    schema=FILM_DOCUMENT_SCHEMA,
    required=("title", "filmwork_type"),
)

COLLECTION_NAME = "movies"

FILM_SEARCH_MAPPING = SearchMapping(
    top_level=(
        "title",
        "description",
        "filmwork_type",
        "genres_names",
        "directors_names",
        "actors_names",
        "writers_names",
    ),
    nested=("genres.name", "directors.name", "actors.name", "writers.name"),
    search_box=(
        "actors_names",
        "writers_names",
        "title",
        "description",
        "genres_names",
    ),
    keywords=(
        "id",
        "title",
        "genres_names",
        "genres.id",
        "directors.id",
        "actors.id",
        "writers.id",
    ),
    completion="title",
    prominence="imdb_rating",
)
