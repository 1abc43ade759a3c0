"""Small test tables covering edge cases. All hosts, titles and malformed lines are synthetic."""

import gzip
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastetrail.sources.catalog import SCHEMAS

MAX_LONG = 2**63 - 1
# IDs that collide with small IDs when truncated to 32 bits, are negative, or are at the 64-bit limit.
BIGINT_IDS = [2**32 + 1, 2**32 + 2, -3, MAX_LONG]


def log_line(
    host: str,
    stamp: str = "05/Mar/2024:10:00:00",
    request: str = "GET / HTTP/1.0",
    reply: str = "200 10",
) -> str:
    return f'{host} - - [{stamp} -0400] "{request}" {reply}'


MALFORMED_LOG_LINES = [
    "",
    " ",
    "word",
    "200",
    "404 17",
    " - -",
    "a.x.edu - - - - [05/Mar/2024:10:00:00 -0400]",
    'a.x.edu - ann [05/Mar/2024:10:00:00 -0400] "GET / HTTP/1.0" 200 10',
    'a.x.edu - - [] "" 200 10',
    "a.x.edu - - [05/Mar/2024:10:00:00",
    'a.x.edu - - [05/Mar/2024:10:00:00] "GET /cut',
    log_line(""),
    log_line(" a.x.edu"),
    log_line("a.x.edu") + " ",
    log_line("a.x.edu") + ' "-" "browser/1.0"',
    *[
        log_line("a.x.edu", request=text)
        for text in ['GET /a"b HTTP/1.0', "GET /a]b", "GET /q - - x", "GET /q - - [x"]
    ],
    *[
        log_line("b.x.edu", request=text)
        for text in ["-", "  GET   /two?a?b  x", "GET ?only", "GET Others", "\x01 é"]
    ],
    *[
        log_line("b.x.edu", reply=text)
        for text in ["404 -", "+200 -5", "2.5 1e3", "٢٠٠ ١", "200 7\t"]
    ],
    *[
        log_line("b.x.edu", reply=text)
        for text in ["2147483648 4294967296", "200 99999999999999999999"]
    ],
    *[log_line("huge.y.edu", reply=f"206 {MAX_LONG - offset}") for offset in (0, 1)],
    *[
        log_line("a.x.edu", stamp)
        for stamp in [
            "29/Feb/2024:23:59:59",
            "29/Feb/2023:00:00:00",
            "31/Apr/2024:00:00:00",
            "00/Mar/2024:00:00:00",
            "10/Mar/2024:02:30:00",
            "10/mar/2024:02:30:00",
            "10/Foo/2024:02:30:00",
            "10/Mar/2024:24:00:00",
            "10/Mar/2024:10:60:00",
            "10/Mar/2024:10:00:60",
            "1/Mar/2024:10:00:00",
            "10/Mar/0000:10:00:00",
        ]
    ],
    log_line("old.example.org", "10/Oct/1582:12:00:00"),
]

RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "",
    " ",
    ",,,",
    "1,1,4.5,5000000000",
    "1,1,4.5,5000000000",
    "2,1,3,",
    '"3","2","2.5","1600000000"',
    '"",2,2.5,7',
    "+4,-3,-1.0,+7",
    "4,2,,7",
    f"{MAX_LONG},2,10.0,1",
    f"{MAX_LONG + 1},2,4.0,1",
    "5,2",
    "5,2,4.0,1,web",
    "5;2;4.0;1",
    '5,2,"4,5",1',
    '5,2,"4.5,1',
    '5,2,"4"5,1',
    "5,2,4.0,1.5",
    "5,2,4.0,2024-01-01",
    "5,2,1e1,1",
    "5,2,NaN,1",
    "5,2,.5,1",
    " 5,2,4.0,1",
    "u5,2,n/a,1",
]

MOVIE_LINES = [
    "movieId,title,genres",
    "",
    ",,",
    "1,Plain (2001),Drama|Farce",
    "1,Plain (2001),Drama|Farce",
    '2,"Comma, The (2002)",Drama',
    '3,"A ""B"", C",X',
    '"4","",""',
    '5,Inch 5" Tall ,  Drama',
    '6,"""",物語',
    '7,"Unclosed, Drama',
    '8,"Closed" early,Drama',
    "9,Unquoted, comma,Drama",
    "10,Short",
    "m11,Lettered,Drama",
    ",No id,Drama",
    '12,"long, ' + 'and ""quoted"" ' * 5000 + '",Drama',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    user_ids = [*range(1, 61), *BIGINT_IDS]
    movie_ids = [*range(1, 31), *BIGINT_IDS]
    user_vectors = _vectors(rng, user_ids[:50] + BIGINT_IDS + [900])
    movie_vectors = _vectors(rng, movie_ids[2:] + [901])
    centers = [features for _, features in user_vectors[3:9]]
    files = ["ratings a+b%20.csv", "2024", "ratings/1.csv"]
    one_line_files = [("", "empty.csv"), ("1,2,3,4", "ok.csv")]
    return {
        "access_log": _generate_access_log(rng),
        "host_groups": [
            ("JP", "ac.jp", ".ac.jp", 3),
            ("US", ".edu", ".edu", 2),
            ("deep", "x.edu", ".x.edu", 9),
            ("flat", ".jp", ".ac.jp", 1),
            ("wild", "_%'", ".a_%'", 2),
            ("é", "é.fr", ".Né.fr", 2),
            ("everyone", "", "", 2),
            ("nobody", ".none", ".none", 2),
        ],
        "ratings": _generate_ratings(rng, user_ids, movie_ids),
        "movies": _movies(rng, movie_ids[1:]),
        "rating_lines": [(line, rng.choice(files)) for line in RATING_LINES]
        + one_line_files,
        "movie_lines": [(line, "movies.csv") for line in MOVIE_LINES],
        "user_vectors": user_vectors,
        "movie_vectors": movie_vectors,
        # Include a duplicate cluster center and one that is far from every user.
        "segment_centers": list(
            zip(
                [7, -2, 2**40, 3, 11, 5, 4, 0],
                [*centers, centers[0], [50.0] * 10],
                strict=True,
            )
        ),
    }


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def _generate_access_log(rng: random.Random) -> list[tuple]:
    hosts = [
        f"h{i}.u{i % 12}.{suffix}" for i in range(24) for suffix in ("edu", "ac.jp")
    ]
    hosts += [
        "b.x.edu",
        "x.edu",
        "a.xx.edu",
        "A.X.EDU",
        "a.x.edu.",
        "www.mac.jp",
        "192.0.2.1",
        "edu",
    ]
    hosts += [
        "büro.Né.fr",
        "büro.né.fr",
        "BÜRO.NÉ.FR",
        "￿.x.edu",
        "🙂.x.edu",
        "q.a_%'",
        "q.abc'",
    ]
    rows = []
    for _ in range(900):
        month, day = rng.choice([(2, 28), (3, 2), (3, 9), (3, 10), (3, 11), (3, 28)])
        time_of_day = ":".join(
            f"{rng.choice(values):02d}"
            for values in ([0, 1, 2, 3, 23], [0, 29, 30, 59], [0, 1])
        )
        line = log_line(
            "a.x.edu" if rng.random() < 1 / 3 else rng.choice(hosts),
            f"{day:02d}/{'Feb' if month == 2 else 'Mar'}/2024:{time_of_day}",
            f"GET /page{rng.randrange(14)}?q={rng.randrange(3)} HTTP/1.0",
            rng.choice([f"200 {rng.randrange(5000)}", "304 0", "500 -"]),
        )
        log_file = f"access-2024-{month:02d}-{day + (rng.random() < 0.1):02d}.gz"
        rows += [(line, log_file)] * rng.choice([1, 1, 1, 2])
    edge_case_files = [
        "access-2024-02-30.gz",
        "access-2024-03-12.gz",
        "old access-2024-03-12.gz",
    ]
    return rows + [(line, rng.choice(edge_case_files)) for line in MALFORMED_LOG_LINES]


def _generate_ratings(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    def make_rating(user: int | None, movie: int | None) -> tuple:
        ts = (
            1_500_000_000
            if rng.random() < 1 / 3
            else rng.randrange(1_400_000_000, 1_700_000_000)
        )
        return user, movie, rng.randrange(1, 11) / 2, ts

    rows = [
        make_rating(
            1 if rng.random() < 1 / 3 else rng.choice(user_ids), rng.choice(movie_ids)
        )
        for _ in range(1200)
    ]
    rows += rows[:40] + [(2, 3, 5.0, 1_450_000_000)] * 50
    rows += [
        make_rating(None, 3),
        make_rating(3, None),
        make_rating(None, None),
        (None, 3, 5.0, 1_450_000_000),
    ]
    edge_case_ratings = [None, math.nan, math.inf, -math.inf, 0.0, 7.5, 3.3]
    edge_case_timestamps = [
        None,
        None,
        -1,
        1_704_067_200,
        253_402_300_800,
        MAX_LONG,
        -MAX_LONG - 1,
    ]
    rows += [(4, 4, value, ts) for value in edge_case_ratings for ts in (0, 2 * 10**9)]
    rows += [(5, 5, 4.0, ts) for ts in edge_case_timestamps]
    rows += [(None, None, None, None)] * 2
    # Add cold-start users and movies that first appear late in the time range.
    return rows + [
        (user, movie, 4.5, 1_699_999_999)
        for user, movie in [(700, 3), (6, 701), (700, 701), (6, 901)]
    ]


def _movies(rng: random.Random, ids: list[int]) -> list[tuple]:
    genre_names = ["Drama", "Farce", "Heist", "Quest", "Revue", "Stunt", "Others"]
    genres = [None, "", "Drama|Drama", "Drama|", " drama", "(none given)", 'A "B", C']
    genres += [
        "|".join(rng.sample(genre_names, rng.randrange(1, 4)))
        for _ in ids[len(genres) :]
    ]
    titles = [None, "", 'A "B", C', "Two\nlines ", "Back\\slash"] + [
        f"Film {i}" for i in ids[5:]
    ]
    return list(zip(ids, titles, genres, strict=True))


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate a random vector per ID. The first is the zero vector and the last five are identical."""
    vectors = [[rng.gauss(0.6, 0.4) for _ in range(10)] for _ in ids]
    vectors[0], vectors[-5:] = [0.0] * 10, [[0.9 + i / 30 for i in range(10)]] * 5
    return list(zip(ids, vectors, strict=True))
