"""A small edge-case dataset with many ties, duplicates, nulls, hot keys and boundary values.

All data is synthetic, including the deliberately malformed lines and pages.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import utc

HOT_USER, HOT_MOVIE = 1, 3
USER_IDS = [*range(-1, 36), 2**32 + 1, 2**63 - 1]
CATALOGUE_IDS = [*range(1, 34), -7, 2**32 + 1]
MOVIE_IDS = [*CATALOGUE_IDS[2:], 900, 901]

RATING_VALUES = [0.5, 1.0, 2.0, 3.0, 3.5, 3.5, 4.0, 4.0, 4.0, 4.5, 5.0, 5.0] * 3
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 3.75, 10.0]
TITLES = [
    "Alpha (1994)",
    "Alpha (1994)",
    "alpha (1994) ",
    'The "Q", A (2001)',
    "봄날 (2019)",
]
TITLES += ["Back\\slash", "", None, "Two\nLines (1987)", "(1960) Revisited (2025)"]
GENRES = ["Drama"] * 6 + [
    "Drama|Comedy",
    "Comedy|Drama",
    "Music",
    "Musical|Drama|Drama|",
] * 2
GENRES += ["(none)", "", None]
TAGS = [
    "funny",
    " Funny ",
    "slow",
    "dark",
    "null",
    "",
    "  ",
    None,
    "a,b",
    'say "hi"',
    "end\\",
]
TAGS += ["caf\u00e9", "cafe\u0301", "🎬", "\uffee", "tab\t", "x\r\ny"]
REQUESTED_GENRES = [
    "Drama",
    "drama",
    "Music",
    "Musical",
    "Musicals",
    "",
    "%",
    ".*",
    "a|C",
    "r",
    None,
]
WORDS = [
    "Great",
    "great",
    "dull",
    "좋아요",
    "10/10",
    "plot",
    "a\tb",
    '"so"',
    "x\ny",
    "é",
    "\\",
]

# Boundary timestamps for the hold-out split, the refresh, a chart window, a leap day and the epoch.
BASE_TIMESTAMPS = list(
    map(utc, ["2024-01-01", "2024-07-01", "2024-01-04", "2024-02-29", "1970-01-01"])
)
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, -30, 7 * 1440, -28 * 1440)
]

RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "",
    None,
    "1,3,4,1735689600",
    "1,3,4.0,1735689600",
    "1,3,0.5,1735689600",
    " 2 , 4 , 3.5 , 5 ",
    "77,5,-1,9999999999",
    "2,5,3,5,1735689600",
    "2,5",
    ",,,",
    "n/a,5,4,1735689600",
    "9223372036854775808,5,4,1735689600",
    "2.0,5,4,1735689600",
    "2,5,NaN,1735689600",
    "2,5,4d,1735689600",
    "2,5,1e0,1735689600",
    "2,5,\t4,1735689600",
    "2,5,4,1735689600000",
    "2,5,4,-5",
    '"2",5,4,1735689600',
]
TAG_LINES = [
    "userId,movieId,tag,timestamp",
    "",
    None,
    '1,3,"x ""y"", z",1735689600',
    '1,3,"ends, in \\",1735689600',
    " 1 , 3 , padded , 7 ",
    "1,3,,7",
    '1,3,"",7',
    '"1","3","quoted","7"',
    "1,3,null,7",
    '1,3,"two\nlines",7',
    f'1,3,"{'long ""text"", ' * 3000}",7',
    '1,3,"unclosed,7',
    '1,3,"closed"early,7',
    "1,3,a,7,extra",
    "1,3,a,",
    "u1,3,a,7",
]
MOVIE_LINES = [
    "movieId,title,genres",
    None,
    '500,"New, The (2025)",Drama',
    "500,Newer (2025),",
    " 3 ,,",
    "501,,",
    '4,"Unclosed,Drama',
    "5,Too,Many,Fields",
    ",No Id,Drama",
]
MALFORMED_PAGES = [
    None,
    "",
    '[{"id": 1, "movie_id": 3}, {"id": 2',
    '{"id": 1}',
    '[{"id": 1}] more',
]
MALFORMED_PAGES += ["[{'id': 1}]", '[{"id": 1}]]', '[{"id": 1}], [{"id": 2}]', "null"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    choice = rng.choice

    def choose_skewed_key(hot_key, keys):
        return hot_key if rng.random() < 0.33 else choice([*keys, None])

    def generate_timestamp():
        jitter = timedelta(microseconds=choice([0, 0, 0, 1, -1]))
        return (
            None
            if rng.random() < 0.08
            else choice(BASE_TIMESTAMPS) + choice(OFFSETS) + jitter
        )

    def generate_events(values, count):
        rows = [
            (
                choose_skewed_key(HOT_USER, USER_IDS[1:]),
                choose_skewed_key(HOT_MOVIE, MOVIE_IDS),
                choice(values),
                generate_timestamp(),
            )
            for _ in range(count)
        ]
        return add_duplicates(rows)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 12
        return rng.sample(rows, len(rows))

    def generate_vectors(ids):
        shared_vectors = [[0.0] * 10, [0.5] * 10]
        return [
            (
                i,
                choice(
                    [*shared_vectors, *([choice(range(5)) / 4 for _ in range(10)],) * 8]
                ),
            )
            for i in ids
        ]

    def generate_line_rows(lines):
        return [
            (i, choice([1, 2, 3]), line) for i, line in enumerate(lines + lines[3:6])
        ]

    def generate_review():
        fields = {
            "id": choice([*range(50), None]),
            "movie_id": choice([*MOVIE_IDS[:6], 900, None]),
            "author": choice(WORDS),
            "date": choice(
                ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29T10:00", None]
            ),
            "text": choice(WORDS) + ' {"id": 55}',
            "reply": {"id": 56},
        }
        return dict(rng.sample(list(fields.items()), 5))

    def generate_page():
        elements = [
            choice([7, None, [{"id": 57}], '{"id": 58}', *[generate_review()] * 16])
            for _ in range(12)
        ]
        return json.dumps(elements, indent=2, ensure_ascii=choice([True, False]))

    routes = ["/movie", "/genre", "/recommendation", "/recommendation"] * 3 + [
        "/MOVIE",
        None,
    ]
    requested_titles = [
        *TITLES,
        "alpha",
        "ALPHA (1995)",
        "Alph",
        "봄 (2019)",
        "No Such Film",
        "x",
    ]
    requests = [
        (
            i,
            generate_timestamp(),
            choice(routes),
            choice(requested_titles),
            choice(REQUESTED_GENRES),
            choose_skewed_key(HOT_USER, USER_IDS),
        )
        for i in range(220)
    ]
    texts = [
        None,
        "",
        " outer ",
        *(" ".join(rng.choices(WORDS, k=5)) for _ in range(30)),
    ]
    reviews = [
        (i, choice(texts), choice([0, 0, 0, 1, 1, 1, None, -1, 2]))
        for i in range(10, 90)
    ]
    return {
        "movies": [
            (i, choice([*TITLES, *[f"Film {i} (2003)"] * 5]), choice(GENRES))
            for i in CATALOGUE_IDS
        ],
        "ratings": generate_events(RATING_VALUES + EDGE_CASE_RATINGS, 800),
        "movie_tags": generate_events(TAGS, 400),
        "requests": add_duplicates(requests),
        "reviews": add_duplicates(
            [(10272934, "checked", 0), (8112052, "mislabelled", 0), *reviews]
        ),
        "review_dumps": list(
            enumerate([*MALFORMED_PAGES, "[]", *(generate_page() for _ in range(6))])
        ),
        "rating_lines": generate_line_rows(RATING_LINES),
        "tag_lines": generate_line_rows(TAG_LINES),
        "movie_lines": generate_line_rows(MOVIE_LINES),
        "user_factors": generate_vectors([*USER_IDS[:26], *USER_IDS[-2:], 700]),
        "movie_factors": generate_vectors(
            [*CATALOGUE_IDS[1:28], *CATALOGUE_IDS[-2:], 900]
        ),
    }
