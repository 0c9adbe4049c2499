"""Test the graph jobs against a pure-Python breadth-first search."""

from reelindex.plans import graph
from tests.support import assert_same_rows, index_by_key, group_by_key


def build_credit_graph(catalogue, persons):
    films = index_by_key(catalogue.rows("film_work"))
    credits = catalogue.rows("person_film_work")
    edges = [
        (("film", row["film_work_id"]), ("person", row["person_id"])) for row in credits
    ]
    edges = [
        (film, person)
        for film, person in edges
        if film[1] in films and person[1] in persons
    ]
    return group_by_key(edges + [(person, film) for film, person in edges])


def breadth_first_search(adjacency, sources):
    """Map each reachable node to ``(hops, source)`` for its nearest source, breaking ties by smallest source."""
    visited, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        visited.update(frontier)
        candidates = (
            (neighbour, (hops + 1, source))
            for node, (hops, source) in frontier.items()
            for neighbour in adjacency[node]
        )
        frontier = {
            node: min(paths)
            for node, paths in group_by_key(candidates).items()
            if node not in visited
        }
    return visited


def test_connected_components(spark, catalogue):
    adjacency = build_credit_graph(catalogue, index_by_key(catalogue.rows("person")))
    expected = {}
    for film_id in index_by_key(catalogue.rows("film_work")):
        if film_id not in expected:
            nodes = group_by_key(breadth_first_search(adjacency, [("film", film_id)]))
            component = dict(
                component=min(nodes["film"]),
                films=len(nodes["film"]),
                persons=len(nodes["person"]),
            )
            expected.update(
                {node_id: {"id": node_id, **component} for node_id in nodes["film"]}
            )
    assert_same_rows(
        graph.credit_components(spark, catalogue.folder), expected.values()
    )


def test_collaboration_distance(spark, catalogue):
    names = {row["id"]: row["full_name"] for row in catalogue.rows("person")}
    names = {
        person_id: name
        for person_id, name in names.items()
        if name != graph.PLACEHOLDER_PERSON
    }
    sources = [
        ("person", person_id)
        for person_id, name in names.items()
        if name == "Velra Camp"
    ]
    expected = [
        dict(id=node_id, distance=hops // 2, origin_id=source[1])
        for (node_type, node_id), (hops, source) in breadth_first_search(
            build_credit_graph(catalogue, names), sources
        ).items()
        if node_type == "person"
    ]
    assert_same_rows(graph.collaboration_distance(spark, catalogue.folder), expected)
