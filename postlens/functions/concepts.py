"""Column expressions over concept-graph URIs and edge metadata.

Concept URIs look like ``/c/<lang>/<name with _ for blanks>[/<sense>[/...]]``,
relationships like ``/r/<Name>`` or ``/r/<namespace>/<name>``. All parsing is a
``split`` on '/', so the derived columns are computed inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default expansion filter: languages accepted on both ends of an edge.
DEFAULT_LANGUAGES = ["en", "nl", "id", "ms"]

# Default expansion filter: relationships accepted, exactly as written.
DEFAULT_RELATIONSHIPS = [
    "/r/IsA",
    "/r/PartOf",
    "/r/HasA",
    "/r/UsedFor",
    "/r/CapableOf",
    "/r/AtLocation",
    "/r/Causes",
    "/r/HasSubEvent",
    "/r/MotivatedByGoal",
    "/r/Desires",
    "/r/CreatedBy",
    "/r/Synonym",
    "/r/DerivedFrom",
    "/r/Entails",
    "/r/MannerOf",
    "/r/LocatedNear",
    "/r/EtymologicallyRelatedTo",
    "/r/dbpedia/genre",
    "/r/dbpedia/influencedBy",
    "/r/dbpedia/knownFor",
    "/r/dbpedia/occupation",
    "/r/dbpedia/language",
    "/r/dbpedia/field",
    "/r/dbpedia/product",
]

# Default lowest edge weight accepted for expansion.
DEFAULT_MIN_WEIGHT = 0.5

# Sense variants a sense-less seed also tries: noun, verb, adjective.
SENSE_VARIANTS = ["n", "v", "a"]


def _part(uri: Column, i: int) -> Column:
    """Part ``i`` of ``uri`` split at '/', counted from 0 (part 0 is empty); null when missing."""
    return F.get(F.split(uri, "/"), i)


def relationship_name(rel: Column) -> Column:
    """'/r/IsA' -> 'IsA'; '/r/dbpedia/genre' -> 'dbpedia/genre'; '_' becomes a blank."""
    parts = F.split(rel, "/")
    name = F.when(F.size(parts) == 4, F.concat_ws("/", F.get(parts, 2), F.get(parts, 3))).otherwise(
        F.get(parts, 2)
    )
    return F.regexp_replace(name, "_", " ")


def concept_language(uri: Column) -> Column:
    return _part(uri, 2)


def concept_name(uri: Column) -> Column:
    return F.regexp_replace(_part(uri, 3), "_", " ")


def concept_sense(uri: Column) -> Column:
    return _part(uri, 4)


def parsed_weight(meta: Column) -> Column:
    """The top-level numeric ``weight`` of the meta JSON, or null when absent or invalid."""
    # Invalid JSON gives a null struct, a quoted or boolean weight a null field. The
    # parser stops after the first object. It is named once, so the text is parsed once.
    weight = F.from_json(meta, "weight double", {"allowNonNumericNumbers": "false"}).getField("weight")
    return F.when(meta.rlike(r"\}\s*$"), weight)


def edge_weight(meta: Column) -> Column:
    """Edge weight: meta's numeric weight, 1.0 when meta is null, invalid or has none."""
    return F.coalesce(parsed_weight(meta), F.lit(1.0))


def concept_key(language: Column, term_tokenized: Column, sense: Column) -> Column:
    """Concept URI of a dictionary term: /c/<lang, id written ms>/<term, blanks as _>[/<sense>]."""
    lang = F.when(language == "id", F.lit("ms")).otherwise(language)
    base = F.concat(F.lit("/c/"), lang, F.lit("/"), F.regexp_replace(term_tokenized, " ", "_"))
    return F.when(
        language.isNull() | term_tokenized.isNull(), F.lit(None).cast("string")
    ).otherwise(
        F.when(F.coalesce(sense, F.lit("")) != "", F.concat(base, F.lit("/"), sense)).otherwise(base)
    )
