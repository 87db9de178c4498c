"""The genre vocabulary and expressions for normalizing and encoding genre names."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_GENRE = "Other"

# Default genre names, in vector index order. Children"s has a double quote in existing encodings, so
# Children and Children's map to Other.
DEFAULT_VOCABULARY = (
    "Action",
    "Adventure",
    "Animation",
    'Children"s',
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    OTHER_GENRE,
)


def get_genre_labels(vocabulary: Sequence[str]) -> list[str]:
    """Return the label for each index of a genre vector. Other is always included."""
    return list(dict.fromkeys([*vocabulary, OTHER_GENRE]))


def genre_labels_literal(vocabulary: Sequence[str]) -> Column:
    """Return the result of ``get_genre_labels`` as a constant array column."""
    return F.from_json(F.lit(json.dumps(get_genre_labels(vocabulary))), "array<string>")


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-separated string into genre names, keeping empty names."""
    return F.split(genres, r"\|")


def normalize_genres(names: Column | str, vocabulary: Sequence[str]) -> Column:
    """Map an array of names to distinct genres. Matching is exact, and unknown names become Other."""
    labels = genre_labels_literal(vocabulary)
    return F.array_distinct(
        F.transform(
            names,
            lambda name: F.when(F.array_contains(labels, name), name).otherwise(
                OTHER_GENRE
            ),
        )
    )


def multi_hot_genres(names: Column | str, vocabulary: Sequence[str]) -> Column:
    """Multi-hot encode an array of names in ``get_genre_labels`` order, matching them as ``normalize_genres`` does."""
    labels = genre_labels_literal(vocabulary)
    has_unknown = F.size(F.array_except(names, labels)) > 0
    return F.transform(
        labels,
        lambda genre: (
            F.array_contains(names, genre) | ((genre == OTHER_GENRE) & has_unknown)
        ).cast("double"),
    )
