"""Configuration for the built-in queries and the corpus pipeline."""

from tillhouse.llm.mixing import Recipe

SHARDS = 24

_SOURCES = {
    "web": range(10),
    "news": range(10, 14),
    "books": range(14, 18),
    "wiki": range(18, 20),
}

# The token budget equals the corpus size. Edited text is upweighted relative to web crawls.
TRAINING_MIX = Recipe(
    domains={
        f"src{n}": domain for domain, source_ids in _SOURCES.items() for n in source_ids
    },
    weights={
        "domain": {"web": 8, "news": 4, "books": 5, "wiki": 3},
        "lang": {"en": 3, "de": 1, "es": 1, "fr": 1},
    },
    budget=1.0,
    max_epochs=2,
)
