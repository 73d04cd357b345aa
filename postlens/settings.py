"""Settings of a labelling run: how the dictionary grows, what counts as a word, and when a word resembles a term."""

from __future__ import annotations

from dataclasses import dataclass

from .functions.concepts import DEFAULT_LANGUAGES, DEFAULT_MIN_WEIGHT, DEFAULT_RELATIONSHIPS
from .operators.matching import DEFAULT_MIN_TOKEN_LENGTH, DEFAULT_THRESHOLD


@dataclass(frozen=True)
class Labelling:
    #: Concept-graph edges that the dictionary follows.
    languages: tuple[str, ...] = tuple(DEFAULT_LANGUAGES)
    relationships: tuple[str, ...] = tuple(DEFAULT_RELATIONSHIPS)
    min_weight: float | None = DEFAULT_MIN_WEIGHT
    #: Approximate matches need tokens longer than ``min_length`` and at least this similarity.
    similarity: float = DEFAULT_THRESHOLD
    min_length: int = DEFAULT_MIN_TOKEN_LENGTH
    #: Shortest word kept from a post.
    word_length: int = 3


DEFAULT = Labelling()
