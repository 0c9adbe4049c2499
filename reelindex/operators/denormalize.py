"""Denormalization of a root table and its many-to-many links into nested documents or flat exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
)

from reelindex.model import DocumentModel, Entity, Relation, Tables, names_of
from reelindex.operators.changes import (
    TimeRange,
    has_invalid_timestamp,
    ranges_after_cursors,
    reached_by,
)
from reelindex.operators.frames import estimate_size_bytes, is_small
from reelindex.operators.keys import has_string_ids, unpack_id, with_packed_ids
from reelindex.operators.links import (
    has_listed_role,
    has_role,
    join_by_member,
    join_by_root,
    select_links,
    select_members,
    select_roots,
)
from reelindex.operators.sieve import prefilter_by_keys
from reelindex.operators.validation import is_storable
from reelindex.schemas import UNPARSED_COLUMN
from reelindex.storage.scratch import Materialize, materialize, with_known_size

# Above this fraction of the roots, materializing their links costs more than it saves.
_SMALL_SUBSET_FRACTION = 0.05


def denormalize(tables: Tables, model: DocumentModel) -> DataFrame:
    """Build one nested document per root row.

    Each list holds the distinct ``(id, name)`` of its members, ordered by id, and is empty rather than
    null. Links are deduplicated; null links, dangling links and links with unlisted roles are ignored.

    Each relation is aggregated to one row per root before it is joined to the others. Joining them
    first would produce the cross product of a root's credits and genres.
    """
    pack_ids = _should_pack_ids(tables, model)
    list_dfs = [
        _build_nested_lists(
            _get_listed_role_links(tables, relation),
            select_members(tables, relation),
            relation,
            pack_ids,
        )
        for relation in model.relations
    ]
    return _assemble_documents(
        select_roots(tables, model), list_dfs, model, pack_ids
    ).select(*model.schema.names)


def denormalize_subset(
    tables: Tables,
    model: DocumentModel,
    subset: DataFrame,
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Build documents for the roots in ``subset``, which must be unique by ``id``, keeping its other columns.

    Roots and links are filtered as they are read, so shuffle size is proportional to the number of documents
    built. For a small subset, the links are materialized first and then used to prefilter the members.
    """
    (roots, passthrough_columns), ids = _get_roots_with_parse_errors(
        tables, model
    ), subset.select("id")
    is_small_subset = is_small(ids) and estimate_size_bytes(
        ids
    ) < _SMALL_SUBSET_FRACTION * estimate_size_bytes(roots.select("id"))
    pack_ids = (
        not is_small_subset
        and has_string_ids([ids])
        and _should_pack_ids(tables, model)
    )
    list_dfs = []
    for relation in model.relations:
        base_links = _get_listed_role_links(tables, relation)
        members = select_members(tables, relation)
        links = prefilter_by_keys(base_links, ids)
        if is_small_subset and not is_small(members):
            # Deduplicate first: duplicate links would compress to a file that only looks small enough to broadcast.
            base_links = links = with_known_size(links.distinct(), materialize_fn)
            if not is_small(links):
                members = prefilter_by_keys(members, links.select("member_id"))
        list_dfs.append(
            _build_nested_lists(links, members, relation, pack_ids, table=base_links)
        )
    roots = prefilter_by_keys(roots, ids) if pack_ids or not is_small(subset) else roots
    documents = _assemble_documents(roots, list_dfs, model, pack_ids, subset)
    return documents.select(
        *model.schema.names, *passthrough_columns, *subset.drop("id").columns
    )


def denormalize_changed(
    tables: Tables,
    model: DocumentModel,
    ranges: Mapping[str, TimeRange],
    *later_ranges: Mapping[str, TimeRange],
) -> DataFrame:
    """Build the documents affected by changes within ``ranges``, with a ``reached_by`` flag per feed.

    Intended for changes that affect nearly all documents. The flags are joined along with the member names,
    so the links are read and shuffled once, instead of once to trace the changes and again to build.
    ``later_ranges`` adds the documents and flags of later cycles, which ``filter_to_cycle`` can separate.
    """
    ranges_by_cycle = dict(enumerate([ranges, *later_ranges]))

    def build_change_flag(entity: Entity, cycle: int) -> Column:
        time_range = ranges_by_cycle[cycle].get(entity.feed)
        is_changed = (
            time_range.contains(col(entity.changed_at)) if time_range else lit(False)
        )
        return (is_changed | has_invalid_timestamp(tables, entity)).alias(
            reached_by(entity.feed, cycle)
        )

    def build_change_flags(entity: Entity) -> list[Column]:
        return (
            [build_change_flag(entity, cycle) for cycle in ranges_by_cycle]
            if entity.feed
            else []
        )

    list_dfs = []
    pack_ids = _should_pack_ids(tables, model)
    for relation in model.relations:
        members = select_members(tables, relation, *build_change_flags(relation.member))
        list_dfs.append(
            _build_nested_lists(
                select_links(tables, relation).dropna(subset="id"),
                members,
                relation,
                pack_ids,
            )
        )

    flag_columns = [
        reached_by(feed, cycle) for cycle in ranges_by_cycle for feed in model.feeds
    ]
    roots, passthrough_columns = _get_roots_with_parse_errors(
        tables, model, *build_change_flags(model.root)
    )
    documents = _assemble_documents(roots, list_dfs, model, pack_ids).fillna(
        False, flag_columns
    )
    return documents.filter(array_contains(array(*flag_columns), True)).select(
        *model.schema.names, *passthrough_columns, *flag_columns
    )


def filter_to_cycle(
    documents: DataFrame, model: DocumentModel, cycle: int
) -> DataFrame:
    """Filter multi-cycle ``denormalize_changed`` output to the result for a single zero-based ``cycle``."""
    flags = {reached_by(feed): col(reached_by(feed, cycle)) for feed in model.feeds}
    passthrough_columns = (
        [UNPARSED_COLUMN] if UNPARSED_COLUMN in documents.columns else []
    )
    affected_documents = documents.withColumns(flags).filter(
        array_contains(array(*flags), True)
    )
    return affected_documents.select(*model.schema.names, *passthrough_columns, *flags)


def build_loadable_documents(tables: Tables, model: DocumentModel) -> DataFrame:
    """Build the documents an initial load stores: those that are valid and have a timestamped source row."""
    documents = denormalize_changed(tables, model, ranges_after_cursors(model, {}))
    return documents.filter(is_storable(model, documents)).select(*model.schema.names)


def with_name_fields(documents: DataFrame, model: DocumentModel) -> DataFrame:
    """Derive each ``*_names`` field from its list, preserving order and duplicate names."""
    return documents.withColumns(
        {names_of(name): col(f"{name}.name") for name in model.lists}
    )


def flatten(tables: Tables, model: DocumentModel, relation: Relation) -> DataFrame:
    """Return one row per link of an existing root, plus one row for each root without links.

    Each row has the root's fields, the link's ``role``, the member's ``member_id`` and ``name`` (both
    null unless the member exists), and ``listed``: whether the document would include the member.
    """
    roots = select_roots(tables, model)
    links = select_links(tables, relation)
    members = select_members(tables, relation).withColumn("found_id", col("member_id"))
    linked = join_by_root(join_by_member(links, members, "left"), roots, table=links)
    linked = linked.select(
        *roots.columns, col("found_id").alias("member_id"), "name", "role"
    )
    unlinked = roots.join(links.select("id").distinct(), "id", "left_anti")
    flattened = linked.unionByName(unlinked, allowMissingColumns=True)
    return flattened.withColumn(
        "listed", col("member_id").isNotNull() & has_listed_role(relation)
    )


def _get_roots_with_parse_errors(
    tables: Tables, model: DocumentModel, *extra_columns: Column
) -> tuple[DataFrame, list[str]]:
    """Return the roots and their passthrough column names: ``UNPARSED_COLUMN``, if present, rekeyed by document field."""
    if UNPARSED_COLUMN not in tables[model.root.table].columns:
        return select_roots(tables, model, *extra_columns), []
    column_to_field = map_from_arrays(
        lit(list(model.fields.values())), lit(list(model.fields))
    )
    errors_by_field = transform_keys(
        UNPARSED_COLUMN, lambda column, _: coalesce(column_to_field[column], column)
    )
    return select_roots(
        tables, model, *extra_columns, errors_by_field.alias(UNPARSED_COLUMN)
    ), [UNPARSED_COLUMN]


def _get_listed_role_links(tables: Tables, relation: Relation) -> DataFrame:
    return select_links(tables, relation).filter(has_listed_role(relation))


def _should_pack_ids(tables: Tables, model: DocumentModel) -> bool:
    """Return whether to pack ids. Links are mostly ids, and are shuffled twice unless members can be broadcast."""
    members = [select_members(tables, relation) for relation in model.relations]
    if all(map(is_small, members)):
        return False
    links = (select_links(tables, relation) for relation in model.relations)
    return has_string_ids([select_roots(tables, model), *members, *links])


def _build_nested_lists(
    links: DataFrame,
    members: DataFrame,
    relation: Relation,
    pack_ids: bool,
    table: DataFrame | None = None,
) -> DataFrame:
    """Return one row per linked root ``id`` with the relation's lists and each member flag ORed across members.

    Duplicates are dropped before the shuffle, so a group is no larger than the resulting document.
    All roles share one set: a task sees only one or two links for most roots, so per-role sets would
    shuffle mostly empty sets. With ``pack_ids``, ids are packed for the shuffle and the root id stays packed.
    """
    roles = list(relation.lists.values())

    def to_member_struct(entry: Column) -> Column:
        member_id = unpack_id(entry["member_id"]) if pack_ids else entry["member_id"]
        return struct(member_id.alias("id"), entry["name"].alias("name"))

    def build_role_list(role: str | None) -> Column:
        role_entries = F.filter(
            "_entries", lambda entry: entry["role_no"] == roles.index(role)
        )
        return sort_array(transform(role_entries, to_member_struct))

    if pack_ids:
        links, members, table = map(
            with_packed_ids, (links, members, links if table is None else table)
        )
    role_index = coalesce(
        *(when(has_role(role), index) for index, role in enumerate(roles))
    )
    entries = collect_set(
        when(
            role_index.isNotNull(),
            struct(role_index.alias("role_no"), "member_id", "name"),
        )
    )
    flag_columns = [
        column for column in members.columns if column not in ("member_id", "name")
    ]
    by_root = join_by_member(links, members, table=table).groupBy("id")
    aggregated = by_root.agg(
        entries.alias("_entries"), *(bool_or(flag).alias(flag) for flag in flag_columns)
    )
    return aggregated.select(
        "id",
        *(build_role_list(role).alias(name) for name, role in relation.lists.items()),
        *flag_columns,
    )


def _assemble_documents(
    roots: DataFrame,
    list_dfs: Sequence[DataFrame],
    model: DocumentModel,
    pack_ids: bool,
    subset: DataFrame | None = None,
) -> DataFrame:
    documents = with_packed_ids(roots, ["id"]) if pack_ids else roots
    if subset is not None:
        documents = documents.join(
            with_packed_ids(subset, ["id"]) if pack_ids else subset, "id"
        )
    for list_df in list_dfs:
        documents = documents.join(list_df, "id", "left")
    if pack_ids:
        documents = documents.withColumn("id", unpack_id(col("id")))
    return with_name_fields(
        documents.withColumns(
            {name: expr(f"ifnull({name}, array())") for name in model.lists}
        ),
        model,
    )
