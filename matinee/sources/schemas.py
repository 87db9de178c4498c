"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "genre_slots": "slot bigint, genre string",
    "rating_lines": "file_name string, line_no bigint, raw_line string",
    "movie_lines": "file_name string, line_no bigint, raw_line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"
    ),
    "movie_edits": (
        "edit_id bigint, movie_id bigint, edit_kind string, title string, genres string, edited_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
    "list_requests": (
        "request_id bigint, user_id bigint, list_size int, threshold double, requested_at timestamp"
    ),
}

# Mappings from CSV header name to (column name, data type).
RATINGS_CSV = {
    "userId": ("user_id", "bigint"),
    "movieId": ("movie_id", "bigint"),
    "rating": ("rating", "double"),
    "timestamp": ("ts", "bigint"),
}
MOVIES_CSV = {
    "movieId": ("movie_id", "bigint"),
    "title": ("title", "string"),
    "genres": ("genres", "string"),
}
