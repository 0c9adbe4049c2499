"""Index settings and mappings that make an external search service analyze documents as this library does."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from reelindex.functions.analysis import Analyzer
from reelindex.model import SearchMapping

ANALYZER_NAME = "ru_en"

# Maps each analyzer stage to the search service's equivalent token filter definition.
_TOKEN_FILTERS = {
    "lowercase": {"type": "lowercase"},
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stem": {"type": "stemmer", "language": "english"},
    "possessive": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stem": {"type": "stemmer", "language": "russian"},
}


def build_collection_definition(
    schema: StructType, mapping: SearchMapping, analyzer: Analyzer
) -> dict:
    """Build the request body that creates a collection with a strict mapping for ``schema``.

    If the analyzer defines no stop words for a language, the service's built-in list is used.
    """
    filters = {stage: dict(_TOKEN_FILTERS[stage]) for stage in analyzer.stages}
    for stage, definition in filters.items():
        if stop_words := analyzer.stop_words_of(stage):
            definition["stopwords"] = list(stop_words)
    analyzer_config = {"tokenizer": "standard", "filter": list(analyzer.stages)}
    return {
        "settings": {
            "refresh_interval": "1s",
            "analysis": {
                "filter": filters,
                "analyzer": {ANALYZER_NAME: analyzer_config},
            },
        },
        "mappings": _build_strict_mapping(schema, mapping, prefix=""),
    }


def _build_strict_mapping(
    schema: StructType, mapping: SearchMapping, prefix: str
) -> dict:
    properties = {
        field.name: _field(prefix + field.name, field.dataType, mapping)
        for field in schema
    }
    return {"dynamic": "strict", "properties": properties}


def _field(path: str, data_type: DataType, mapping: SearchMapping) -> dict:
    if isinstance(data_type, ArrayType):
        return _field(path, data_type.elementType, mapping)
    if isinstance(data_type, StructType):
        return {
            "type": "nested",
            **_build_strict_mapping(data_type, mapping, prefix=f"{path}."),
        }
    if isinstance(data_type, (FractionalType, IntegralType)):
        return {"type": "float" if isinstance(data_type, FractionalType) else "long"}
    if path not in mapping.text_fields:
        return {"type": "keyword"}
    keyword_subfield = (
        {"fields": {"raw": {"type": "keyword"}}} if path in mapping.keywords else {}
    )
    return {"type": "text", "analyzer": ANALYZER_NAME, **keyword_subfield}
