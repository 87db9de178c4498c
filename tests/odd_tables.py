"""Small input tables covering edge cases. All data, including the corrupt lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

HOT_MOVIE_ID = 1
HOT_USER_ID = 42
HUGE_ID = 2**62

# The night before a daylight saving time transition in the test time zone.
START_TIME = datetime(2025, 3, 8, 23, 0, tzinfo=UTC)

MOVIE_IDS = [*range(140), -7, HUGE_ID]
USER_IDS = [*range(260), -3, HUGE_ID]
RATING_VALUES = [step / 2 for step in range(1, 11)]


def build() -> dict[str, list[tuple]]:
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(7)
    ratings = _make_ratings(rng)
    feed = _make_rating_feed(rng, ratings)
    return {
        "ratings": ratings,
        "movies": _movies(rng),
        "genre_slots": [
            (70, "Action"),
            (-1, "Drama"),
            (3, 'Children"s'),
            (9, "Noir's"),
            (12, "War"),
        ],
        "rating_lines": _make_rating_lines(rng),
        "movie_lines": _make_movie_lines(),
        "rating_feed": feed,
        "movie_edits": _make_catalog_edits(),
        "score_requests": _make_score_requests(rng, feed),
        "list_requests": _make_list_requests(rng),
    }


def _make_ratings(rng):
    def make_row(user, movie, rating=None):
        return (
            user,
            movie,
            rng.choice(RATING_VALUES) if rating is None else rating,
            rng.randrange(-40, 60) * 200_000,
        )

    rows = [
        make_row(user, movie)
        for user in USER_IDS[:150] + USER_IDS[-2:]
        for movie in rng.sample(MOVIE_IDS[12:], 5)
    ]
    rows += [make_row(user, HOT_MOVIE_ID) for user in USER_IDS[:190]]
    rows += [make_row(HOT_USER_ID, movie) for movie in MOVIE_IDS[10:]]
    rows += [
        make_row(user, movie, rating)
        for user in USER_IDS[190:250]
        for movie, rating in ((1, 5.0), (2, 1.0), (3, 3.5))
    ]
    rows += [make_row(250, movie, 3.0) for movie in (1, 20, 21)] + [
        make_row(251, movie, 0.0) for movie in (4, 20)
    ]
    rows += [
        make_row(252, 900, 4.0),
        make_row(253, 20, 3.3),
        make_row(253, 21, 0.7),
        make_row(253, 1, 4.1),
    ]
    rows += [(HOT_USER_ID, 30, 2.0, 5)] * 300 + [
        make_row(HOT_USER_ID, 31) for _ in range(100)
    ]
    rows += [
        (5, 5, 4.0, 10),
        (5, 5, 0.0, 11),
        (6, 6, 2.0, None),
        (6, 6, 1.0, -5),
        (7, 7, 1.0, 3),
        (7, 7, 4.5, 3),
    ]
    rows += [
        (8, 8, 2.5, None),
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (None, None, None, None),
    ] * 2
    rows += [
        (7, 7, invalid_rating, 10**9)
        for invalid_rating in (None, math.nan, math.nan, math.inf, -1.0, 5.5)
    ]
    rng.shuffle(rows)
    return rows


def _movies(rng):
    genres = [
        "Action",
        "Drama",
        "Drama",
        "Action|Drama",
        "War|Noir's",
        "Drama|Drama|",
        "drama| War",
        "Other",
        "",
        None,
    ]
    genres += ['Children"s|Action', "Children's|Children", "Action|Drama|War"]
    titles = ["Plain (1999)", 'A "B", C\\', " padded ", "", None, "two\nlines", "映画"]
    return [
        (movie, rng.choice(titles), rng.choice(genres))
        for movie in MOVIE_IDS
        if movie not in (20, 77)
    ]


def _make_rating_feed(rng, ratings):
    rows = []
    for event_id in range(400):
        received_at = START_TIME + timedelta(hours=event_id / 3, microseconds=event_id)
        user, movie, _, original_ts = rng.choice(ratings)
        if event_id % 3 == 0:
            user = rng.choice([*USER_IDS[:20], *range(300, 315)])
            movie = rng.choice([*MOVIE_IDS, 901, 902])
        clock_skew = rng.choice([0, -5, -86_400, -86_401, 86_400, 86_401])
        ts = rng.choice(
            [int(received_at.timestamp()) + clock_skew] * 5
            + [original_ts, None, -(10**15)]
        )
        rows.append(
            (
                event_id,
                user,
                movie,
                rng.choice([*RATING_VALUES, 0.0, 0.0, None, 7.0]),
                ts,
                received_at,
            )
        )
    rows += [
        (400, 252, 900, 0.0, 10**10, START_TIME),
        (401, 189, HOT_MOVIE_ID, 0.0, 10**10, START_TIME),
    ]
    rows += [(event_id, 9, 9, 3.0, 10**10, START_TIME) for event_id in (404, 402, 403)]
    return rows + rng.sample(rows, 40)


def _make_score_requests(rng, feed):
    requests = [
        (
            rng.choice([*USER_IDS, None, 999]),
            rng.choice([*MOVIE_IDS, None, 999]),
            START_TIME,
        )
        for _ in range(300)
    ]
    requests += [
        (user, movie, START_TIME)
        for user in USER_IDS[::3]
        for movie in (HOT_MOVIE_ID, 2)
    ]
    requests += [(HOT_USER_ID, movie, START_TIME) for movie in MOVIE_IDS[::4] * 2] + [
        (None, HOT_MOVIE_ID, START_TIME),
        (None, None, START_TIME),
    ]
    delays = [
        timedelta(0),
        timedelta(seconds=1.7),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
    ]
    requests += [
        (user, movie, received_at - rng.choice([*delays, -delays[1]]))
        for _, user, movie, _, _, received_at in feed[:150]
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_list_requests(rng):
    users = [*USER_IDS[::9], None, 999, 250, 251, *[HOT_USER_ID] * 8]
    sizes = [None, 10, 10, 1, 3, 40, 0, -1, 2**31 - 1]
    thresholds = [None, 0.0, 0.0, 0.1, 0.5, 1.0, -0.4, math.nan]
    return [
        (
            request_id,
            rng.choice(users),
            rng.choice(sizes),
            rng.choice(thresholds),
            START_TIME,
        )
        for request_id in range(150)
    ]


def _make_catalog_edits():
    next_day = START_TIME + timedelta(days=1)
    return [
        (1, 1, "upsert", "Newer", "War", next_day),
        (2, 1, "delete", None, None, START_TIME),
        (3, 2, "upsert", "Tie, lower id", "War", START_TIME),
        (4, 2, "upsert", None, None, START_TIME),
        (5, 3, "delete", None, None, None),
        (6, 500, "upsert", "New", "Drama", START_TIME),
        (7, 500, "delete", None, None, None),
        (8, 501, "delete", None, None, START_TIME),
        (9, 4, "UPSERT", "Ignored", "", START_TIME),
        (10, None, "upsert", "Ignored", "", START_TIME),
        (11, 5, None, "Ignored", "", START_TIME),
    ]


def _number_lines(files):
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _make_rating_lines(rng):
    valid_lines = [
        f"{rng.randrange(12)},{rng.randrange(1, 9)},{rng.choice(RATING_VALUES)},{ts}"
        for ts in range(80)
    ]
    edge_case_lines = [
        "",
        "1,2,3",
        "1,2,3,4,5",
        ' "007" ,2, 3.5 ,\r',
        "u1,2,3,4",
        "-1,2,3,4",
        "1,１２,3,4",
        f"{'9' * 19},2,3,4",
    ]
    edge_case_lines += [
        "1,2,5.5,4",
        "1,2,3.,4",
        "1,2,NaN,4",
        "1,2,,4",
        "1,2,0,4",
        "1,2,3,2020-01-01",
        "1,2,3,4\t",
        "x" * 20_000,
    ]
    header = "userId,movieId,rating,timestamp"
    files = {
        "a.csv": [header, *valid_lines, *edge_case_lines, header],
        "b.csv": ['timestamp, "rating",movieId,userId\r', "5,4.0,3,2\r", "5,4.0,3,2\r"],
        "c.csv": ["userid,movieId,rating,timestamp", "1,2,3,4"],
        "d.csv": ["userId,userId,rating,timestamp", "1,2,3,4"],
        "e.csv": [f"{header},extra", "1,2,3,4"],
        "f.csv": [header],
    }
    return [*_number_lines(files), ("headless.csv", 2, "1,2,3,4")]


def _make_movie_lines():
    long_title = 'say ""no"", ' * 3_000
    valid_lines = [
        "1,Old,Action",
        '2,"Beta, The",Drama|War\r',
        '"3","Gamma ""G""","Children""s|"',
        "4,,",
        "5,back\\,Drama",
    ]
    valid_lines += [
        f'6,"{long_title}",War',
        '7,"",Action|Action',
        '8,"""",é|Z\r\r',
        "1,Older?,Drama",
    ]
    malformed_lines = [
        "",
        '9,"open,Drama',
        '9,in"side,Drama',
        '9,"a"b,Drama',
        "9,two",
        "9,a,b,c",
        "x9,a,b",
        ",a,b",
        " 9,a,b",
    ]
    return _number_lines(
        {
            "m1.csv": ["movieId,title,genres", *valid_lines, *malformed_lines],
            "m2.csv": ["10,First line,War", "001,New,War"],
        }
    )
