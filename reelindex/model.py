"""Declarative mapping from relational tables to nested documents.

A single model drives denormalization, change tracing, validation and audits, so supporting
another schema only requires another ``DocumentModel``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Entity:
    """A table with a unique ``key``. If ``feed`` is set, changes are tracked using the ``changed_at`` column."""

    table: str
    key: str = "id"
    feed: str | None = None
    changed_at: str = "updated_at"


@dataclass(frozen=True)
class Relation:
    """A many-to-many relation from the root to members, which documents embed as ``(id, name)``.

    Attributes:
        member: The member table.
        name_column: The member column exposed as ``name``.
        link_table: The link table. It may contain duplicate rows and null or dangling foreign keys.
        root_ref: The link table's foreign key to the root.
        member_ref: The link table's foreign key to the member.
        lists: Maps each nested list to the role that populates it; ``None`` includes every link.
        role_column: The link table's role column, if any.
    """

    member: Entity
    name_column: str
    link_table: str
    root_ref: str
    member_ref: str
    lists: Mapping[str, str | None]
    role_column: str | None = None

    def __post_init__(self) -> None:
        if not self.lists:
            raise ValueError(f"{self.link_table} must fill at least one list")
        if any(
            (role is None) != (self.role_column is None) for role in self.lists.values()
        ):
            raise ValueError(
                f"the lists of {self.link_table} need roles exactly when it has a role column"
            )


@dataclass(frozen=True)
class DocumentModel:
    """Defines one document per row of ``root``, keyed by ``id``.

    Attributes:
        root: The table that provides the document ids.
        fields: Maps each scalar document field to its source column in the root table.
        relations: The relations that populate the nested lists. Each list ``x`` also provides ``x_names``.
        schema: The stored document schema, which selects and orders those fields and lists.
        required: The scalar fields that must be populated in a valid document.
    """

    root: Entity
    fields: Mapping[str, str]
    relations: tuple[Relation, ...]
    schema: StructType
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        available_fields = {"id", *self.fields, *self.lists, *map(names_of, self.lists)}
        unknown_fields = sorted({*self.schema.names, *self.required} - available_fields)
        if unknown_fields:
            raise ValueError(f"nothing fills the document fields {unknown_fields}")

    @property
    def lists(self) -> list[str]:
        """The names of the nested lists."""
        return [name for relation in self.relations for name in relation.lists]

    @property
    def entities(self) -> list[Entity]:
        """The root and all member tables."""
        return [self.root, *(relation.member for relation in self.relations)]

    @property
    def feeds(self) -> dict[str, Entity]:
        """The change-tracked entities, keyed by feed name."""
        return {entity.feed: entity for entity in self.entities if entity.feed}

    @property
    def tables(self) -> list[str]:
        """The names of all tables that documents are built from."""
        return [entity.table for entity in self.entities] + [
            relation.link_table for relation in self.relations
        ]


@dataclass(frozen=True)
class SearchMapping:
    """Defines how document fields can be searched. Fields of nested lists are written as ``list.field``.

    Attributes:
        top_level: Analyzed text and text array fields, scored per document.
        nested: Analyzed fields of nested lists, scored per member.
        search_box: The top-level fields used for multi-field queries.
        keywords: The fields that can be looked up by their exact, unanalyzed value.
        completion: The field used for prefix autocompletion.
        prominence: The field that ranks completions, in descending order.
    """

    top_level: tuple[str, ...]
    nested: tuple[str, ...]
    search_box: tuple[str, ...]
    keywords: tuple[str, ...]
    completion: str
    prominence: str

    @property
    def text_fields(self) -> tuple[str, ...]:
        """All analyzed fields."""
        return self.top_level + self.nested


def names_of(list_name: str) -> str:
    """Return the name of the field that holds a nested list's member names for flat search."""
    return f"{list_name}_names"
