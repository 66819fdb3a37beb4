"""Small test tables. All titles, ratings and corrupted lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A twelve-rating dataset, small enough to compute expected results by hand.
HANDCRAFTED_MOVIES = [
    (1, "Alpha (1995)", "Action|Thriller"),
    (2, "Beta: The Return (1995)", "Comedy|Drama"),
    (3, "2001 Nights (1968)", "Drama"),
    (4, '"Gamma" (a.k.a. G) (1999)', "Comedy|Romance"),
    (5, "Delta (2002)", "Documentary"),
    (6, "No Year", "Drama"),
]
HANDCRAFTED_RATINGS = [
    (1, 1, 4.0, 946684800),
    (1, 2, 3.0, 946684799),
    (1, 3, 5.0, 978307200),
    (1, 6, 3.0, 978307200),
    (2, 1, 2.0, 946684800),
    (2, 2, 3.5, 978307200),
    (2, 4, 0.5, 978307200),
    (2, 99, 4.0, 978307200),
    (3, 3, 3.0, 946684800),
    (3, 4, 1.5, 978307200),
    (3, 5, 5.0, 978307200),
    (4, 1, 4.5, 978307200),
]

EDGE_CASE_MOVIES = [
    *HANDCRAFTED_MOVIES,
    (7, "Alpha (1995)", "Drama|Action"),
    (8, "alpha (1995)", "Comedy-Drama|Thriller"),
    (9, "Caf\N{LATIN SMALL LETTER E WITH ACUTE} (1995)", "Dark Comedy|Live Action"),
    (10, "Cafe\N{COMBINING ACUTE ACCENT} (1995)", "Comedy|Dark Comedy|Thriller"),
    (
        11,
        "\N{CLAPPER BOARD} 1995\N{CLAPPER BOARD}",
        "Drama|Drama|Action|\N{CLAPPER BOARD}",
    ),
    (
        12,
        "\N{FULLWIDTH LATIN CAPITAL LETTER A} (1995)",
        "Thriller|\N{FULLWIDTH DIGIT ONE}",
    ),
    (13, "Wide (" + "\N{FULLWIDTH DIGIT ONE}" * 4 + ")", "Drama"),
    (14, "Space After (1995) ", "drama| Drama ||Comedy"),
    (15, ' Back\\slash, "quoted"\t(0000)', "Action|Comedy|Drama|Thriller"),
    (16, "Serial 46138", "Thriller|"),
    (17, "1999", ""),
    (18, "", "Action"),
    (19, None, "Comedy"),
    (20, "No Genres (2010)", None),
    (-21, "Negative (2030)", "Action|Comedy"),
    (2**63 - 1, "Greatest Id (1990-1994)", "Drama|Thriller"),
]
UNRATED_MOVIE = (22, "Never Rated (2019)", "Drama|Western")
UNKNOWN_MOVIE_ID = 99

EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -86_400,
    -2_208_988_800,
    946_684_799,
    946_684_800,
    4_102_444_799,
]

CORRUPTED_RATING_LINES = [
    "\N{BYTE ORDER MARK}1::2::3::4",
    "",
    " ",
    "user::movie::stars::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1,2,3,4",
    "::2::3::4",
    "+1::2::3::4",
    "1.0::2::3::4",
    "\t1::2::3::4",
    "\N{ARABIC-INDIC DIGIT ONE}::2::3::4",
    "9223372036854775808::2::3::4",
    "-9223372036854775808::2::3::4",
    " 0000000000000000000001 :: 002 :: 04.50 :: -5 ",
    *[
        f"1::2::{rating}::4"
        for rating in ("", "NA", "NaN", "3,5", "3.", ".5", "1e0", "4d")
    ],
    *[
        f"2::3::{rating}::4"
        for rating in ("10", "-1", "0", "-0", "0.0", "3.14159", "5.0001")
    ],
    *[
        f"3::1::4::{timestamp}"
        for timestamp in ("", "2011-03-09", "4\N{NEXT LINE}", "9223372036854775807")
    ],
    *[
        f"3::2::4::{timestamp}"
        for timestamp in (253402300799, 253402300800, -62135596800, -62135596801)
    ],
]
CORRUPTED_MOVIE_LINES = [
    "",
    "30",
    "31::Only A Title (2000)",
    "32::Two::Parts (2001)::Drama",
    " 33 ::Padded Id (2002)::Comedy",
    "m34::Unreadable Id (2003)::Action",
    "1::Alpha (1995)::Action|Thriller",
    "2::Another Beta (1996)::Drama",
    "2::Another Beta (1996)::Comedy|Drama",
    "35:::Colon (2004):::",
]


def _random_ratings(rng: Random, user_ids: list[int], n_rows: int) -> list[tuple]:
    movie_ids = [movie[0] for movie in EDGE_CASE_MOVIES] + [UNKNOWN_MOVIE_ID]
    rating_values = [None, *[step / 2 for step in range(11)], 3.0, 3.0, 4.0, 4.0]

    def random_timestamp() -> int | None:
        is_edge_case = rng.random() < 0.2
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if is_edge_case
            else rng.randrange(8 * 10**8, 16 * 10**8)
        )

    return [
        (*map(rng.choice, (user_ids, movie_ids, rating_values)), random_timestamp())
        for _ in range(n_rows)
    ]


def _format_line(row: tuple) -> str:
    return "::".join("" if value is None else str(value) for value in row)


def format_delimited_text(rows: list[tuple]) -> str:
    """Format rows as the contents of a "::"-delimited file."""
    return "".join(f"{_format_line(row)}\n" for row in rows)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate all six tables with nulls, duplicates and ties. A third of the ratings duplicate one row."""
    rng = Random(7)
    active_user_ids = [-3, 2**63 - 1, *range(1, 13)]
    ratings = [
        *HANDCRAFTED_RATINGS,
        *_random_ratings(rng, active_user_ids, 450),
        *_random_ratings(rng, list(range(100, 190)), 120),
    ]
    ratings += rng.sample(ratings, 40) + [(1, 2, 4.0, 10**9)] * 310
    new_ratings = [
        *_random_ratings(rng, [*active_user_ids, 100, 101, 500, 501], 200),
        *rng.sample(ratings, 30),
        *[row for row in ratings if None in row][:8],
        (1, UNRATED_MOVIE[0], 5.0, 10**9),
        (1, 777, 2.0, 10**9),
        *[(2, 7, 3.5, 15 * 10**8)] * 120,
    ]
    requests = [
        (user_id, movie_id)
        for user_id in (None, None, None, 1, 1, 4, 100, 101, 500)
        for movie_id in (1, 2, 5, 6, 15, 19, 20, UNRATED_MOVIE[0], UNKNOWN_MOVIE_ID)
    ]
    rng.shuffle(ratings)
    rng.shuffle(new_ratings)

    def add_id_and_arrival_time(rows: list[tuple]) -> list[tuple]:
        start = datetime(2020, 1, 1)
        return [
            (i, *row, start + timedelta(minutes=23 * i)) for i, row in enumerate(rows)
        ]

    movies = [*EDGE_CASE_MOVIES, UNRATED_MOVIE]
    return {
        "ratings": ratings,
        "movies": movies,
        "new_ratings": add_id_and_arrival_time(new_ratings),
        "score_requests": add_id_and_arrival_time(requests),
        "rating_lines": list(
            enumerate([*CORRUPTED_RATING_LINES, *map(_format_line, ratings)])
        ),
        "movie_lines": list(
            enumerate([*CORRUPTED_MOVIE_LINES, *map(_format_line, movies)])
        ),
    }


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of table `name`."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all six tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
