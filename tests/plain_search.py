"""Pure-Python reference implementation of search that scans every document for each request."""

import math
import unicodedata
from collections import Counter
from functools import cache
from statistics import mean

from reelindex.catalogue import FILM_SEARCH_MAPPING
from tests.stemmers import porter_stem, snowball_russian_stem


def tokens(text):
    """Split text into lowercase tokens by scanning one character at a time."""
    text = f" {text or ''} "
    categories = [unicodedata.category(char)[0] for char in text]
    chars = []
    for i in range(1, len(text) - 1):
        adjacent = categories[i - 1] + categories[i + 1]
        is_joiner = (adjacent == "LL" and text[i] in "'’.:") or (
            adjacent == "NN" and text[i] in ".,;'"
        )
        chars.append(
            text[i] if categories[i] in "LMN" or text[i] == "_" or is_joiner else " "
        )
    return [word.lower() for word in "".join(chars).split(" ") if word]


def strip_possessive(word):
    return word[:-2] if word.endswith(("'s", "’s")) else word


def alignment_distance(source, target):
    distances = [
        [i + j for j in range(len(target) + 1)] for i in range(len(source) + 1)
    ]
    for i in range(1, len(source) + 1):
        for j in range(1, len(target) + 1):
            costs = [distances[i - 1][j] + 1, distances[i][j - 1] + 1]
            costs.append(distances[i - 1][j - 1] + (source[i - 1] != target[j - 1]))
            if i > 1 and j > 1 and source[i - 2 : i] == target[j - 2 : j][::-1]:
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i][j] = min(costs)
    return distances[-1][-1]


def expand_term(query_term, vocabulary, limit=50):
    """Return the closest fuzzy matches in the vocabulary as ``(term, edits, weight)`` tuples."""
    max_edits = 0 if len(query_term) <= 2 else 1 if len(query_term) <= 5 else 2
    candidates = (
        term for term in vocabulary if abs(len(term) - len(query_term)) <= max_edits
    )
    candidates = (
        term for term in candidates if len(set(term) - set(query_term)) <= max_edits
    )
    distances = ((term, alignment_distance(query_term, term)) for term in candidates)
    matches = [
        (term, edits, 1 - edits / min(len(term), len(query_term)))
        for term, edits in distances
        if edits <= max_edits
    ]
    return sorted(matches, key=lambda match: (-match[2], match[0]))[:limit]


def rank_by_score(scores):
    return sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))


def get_first_page(request_id, scores):
    return [
        {
            "request_id": request_id,
            "rank": rank,
            "id": doc_id,
            "score": scores[doc_id],
            "total_hits": len(scores),
        }
        for rank, doc_id in enumerate(rank_by_score(scores)[:10], start=1)
    ]


class ReferenceAnalyzer:
    def __init__(self, stop_words):
        self.english = {row["word"] for row in stop_words if row["lang"] == "en"}
        self.russian = {row["word"] for row in stop_words if row["lang"] == "ru"}
        self.term = cache(self._term)

    def _term(self, token):
        stem = strip_possessive(porter_stem(token))
        return (
            None
            if token in self.english or stem in self.russian
            else snowball_russian_stem(stem)
        )

    def slots(self, text):
        return [self.term(token) for token in tokens(text)]

    def terms(self, *texts):
        return [term for text in texts for term in self.slots(text) if term is not None]


def get_field_values(document, field):
    """Return a field's values as a list. Supports scalar, array and nested (``parent.child``) fields."""
    name, _, subfield = field.partition(".")
    value = document.get(name)
    if subfield:
        return [member and member[subfield] for member in value or []]
    return value if isinstance(value, list) else [value]


class ReferenceIndex:
    def __init__(self, documents, stop_words):
        self.documents = {document["id"]: document for document in documents}
        self.analyzer = ReferenceAnalyzer(stop_words)
        self.units = {field: {} for field in FILM_SEARCH_MAPPING.text_fields}
        for doc_id, document in self.documents.items():
            for field, units in self.units.items():
                texts = get_field_values(document, field)
                for elem, unit_texts in (
                    enumerate([[text] for text in texts])
                    if "." in field
                    else [(-1, texts)]
                ):
                    if term_counts := Counter(self.analyzer.terms(*unit_texts)):
                        units[doc_id, elem] = term_counts
        self.df, self.mean_dl = {}, {}
        for field, units in self.units.items():
            self.df[field] = Counter(
                term for term_counts in units.values() for term in term_counts
            )
            self.mean_dl[field] = mean(
                [float(term_counts.total()) for term_counts in units.values()] or [0]
            )

    def postings(self):
        return [
            {
                "field": field,
                "term": term,
                "id": doc_id,
                "elem": elem,
                "tf": tf,
                "dl": length,
            }
            for field, units in self.units.items()
            for (doc_id, elem), term_counts in units.items()
            for length in [term_counts.total()]
            for term, tf in term_counts.items()
        ]

    def occurrences(self, field):
        return Counter(
            term
            for term_counts in self.units[field].values()
            for term in term_counts.elements()
        )

    def idf(self, field, term):
        return math.log(
            1
            + (len(self.units[field]) - self.df[field][term] + 0.5)
            / (self.df[field][term] + 0.5)
        )

    def weight(self, field, term_counts, term):
        length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / self.mean_dl[field])
        return (
            self.idf(field, term)
            * term_counts[term]
            * 2.2
            / (term_counts[term] + length_norm)
        )

    def match(self, field, text, fuzzy=False):
        """Return BM25 scores, keyed by ``(doc_id, elem)``, for the units that match any query term."""
        query_terms = [(term, 0, 1.0) for term in self.analyzer.terms(text)]
        if fuzzy:
            query_terms = [
                expansion
                for term, _, _ in query_terms
                for expansion in expand_term(term, self.df[field])
            ]
        scores = Counter()
        for unit_key, term_counts in self.units[field].items():
            for term, _, boost in query_terms:
                if term in term_counts:
                    scores[unit_key] += boost * self.weight(field, term_counts, term)
        return scores

    def scores(self, request):
        """Return scores by document ID for a request whose kind is ranked by relevance."""
        kind = request["kind"]
        text = request.get("query_text")
        if kind in ("match", "bool", "nested"):
            nested_fields = {f"{request.get('field_name')}.name"} & set(
                FILM_SEARCH_MAPPING.nested
            )
            clauses = [request] if kind == "match" else request["clauses"]
            return self._all_clauses(
                clauses,
                nested_fields if kind == "nested" else FILM_SEARCH_MAPPING.top_level,
            )
        max_scores = Counter()
        for field in (
            FILM_SEARCH_MAPPING.top_level
            if kind == "query_string"
            else FILM_SEARCH_MAPPING.search_box
        ):
            max_scores |= Counter(
                {
                    doc_id: score
                    for (doc_id, _), score in self.match(
                        field, text, kind == "fuzzy"
                    ).items()
                }
            )
        if kind == "query_string" and text in self.documents:
            max_scores |= Counter(
                {text: math.log(1 + (len(self.documents) - 0.5) / 1.5)}
            )
        return max_scores

    def _all_clauses(self, clauses, allowed_fields):
        if not clauses or not all(
            clause and clause["field_name"] in allowed_fields for clause in clauses
        ):
            return {}
        matches = [
            self.match(clause["field_name"], clause["query_text"]) for clause in clauses
        ]
        scores_by_doc = {}
        for unit_key in set.intersection(*map(set, matches)):
            scores_by_doc.setdefault(unit_key[0], []).append(
                sum(scores[unit_key] for scores in matches)
            )
        return {doc_id: mean(scores) for doc_id, scores in scores_by_doc.items()}

    def phrase_occurrences(self, request):
        phrase_terms = [
            (pos, term)
            for pos, term in enumerate(self.analyzer.slots(request["query_text"]))
            if term
        ]
        counts = Counter()
        if phrase_terms and request["field_name"] in FILM_SEARCH_MAPPING.top_level:
            for doc_id, _ in self.match(request["field_name"], request["query_text"]):
                for text in get_field_values(
                    self.documents[doc_id], request["field_name"]
                ):
                    terms_by_pos = dict(enumerate(self.analyzer.slots(text)))
                    for start in terms_by_pos:
                        counts[doc_id] += all(
                            terms_by_pos.get(start + pos - phrase_terms[0][0]) == term
                            for pos, term in phrase_terms
                        )
        return +counts

    def hits_in_order(self, request):
        """Return the matching document IDs in result order for any supported request kind."""
        kind = request["kind"]
        field = request["field_name"]
        text = request["query_text"]
        if kind == "phrase":
            return sorted(self.phrase_occurrences(request))
        if kind == "term":
            is_valid = text is not None and field in FILM_SEARCH_MAPPING.keywords
            return sorted(
                doc_id
                for doc_id, row in self.documents.items()
                if is_valid and text in get_field_values(row, field)
            )
        if kind == "prefix":
            hits = [
                row
                for row in self.documents.values()
                if text and row["title"].lower().startswith(text.lower())
            ]
            return rank_by_score(
                {
                    row["id"]: -1 if row["imdb_rating"] is None else row["imdb_rating"]
                    for row in hits
                }
            )
        return rank_by_score(self.scores(request))


@cache
def plain_index(catalogue, statement="SELECT * FROM movie_docs"):
    """Build and cache a reference index over the documents returned by a SQL statement."""
    return ReferenceIndex(catalogue.query(statement), catalogue.rows("stop_words"))
