"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from tests.support import write_tables

HOT_MOVIE = 7
HEAVY_USER = 2**40
MOVIES = [-3, 0, *range(1, 37), 2**33, 2**63 - 1]
USERS = [-(2**63), -1, *range(1, 58), HEAVY_USER]

PLOTS = [
    None,
    "",
    "   ",
    "The and of the",
    "SPACE space War",
    "Zoé's j.j.rect a_b x 42 m²",
    "Война и мир\r\nвойна",
    "cafe\u0301 drama 🎬 物語",
    "space " * 300 + "opera",
]
WORDS = "space war drama opera love heist ghost city night river the of".split()
MALFORMED_JSON_LISTS = [
    None,
    "",
    "oops",
    "[]",
    '{"name": "Lone"}',
    '[{"name": "Cut',
    "[{'name': 'Quoted'}]",
    '[{"name": "A"}] x',
]
EDGE_CASE_JSON_LISTS = [
    ' [{"name": "Drama"}, 3, null, {"id": 1}, {"name": null}, {"name": ""}, {"name": "Drama"}] '
]
PEOPLE = [
    "Ann Lee",
    "Jo Day-Ray",
    "Zoé Kim",
    "J. J. Rect",
    "Al\u00a0Set",
    'Bo "Q" Tee',
    "The",
]
JOBS = ["Director", "Art Director", "director", "Editor"]

CATALOG_FILES = {
    "a.csv": (
        "title,id,overview,vote_count,extra,vote_average,popularity\r\n"
        '"Two, ""Quoted""",2,"space\r\nwar \\",12,x,7.5,1e2\r\n'
        "New,500,ghost city unknownword,1.5,x,NaN,\r\n"
        "Short,501\r\n"
        "Bad id,5x,,,,,\r\n"
    ),
    "b.csv": 'id,overview,genres\n500,river night,"[{""name"": ""Drama""}]"\n+502,,\n500,love heist,[]',
    "c.csv": "id,title\n",
}
CREDITS_FILES = {
    "d.csv": 'movie_id,title,cast,crew\n500,New,"[{""name"": ""Ann Lee""}]",[]\n3,,[],\n4,Long,[],[],x\n'
}


def _ratings(rng: random.Random, n_rows: int, user_ids: list[int]) -> list[tuple]:
    """Generate skewed ratings: about a third are for one movie, and about a third are from one user."""
    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 6 + [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        3.75,
        10.0,
    ]
    rows = []
    for _ in range(n_rows):
        user_id = HEAVY_USER if rng.random() < 1 / 3 else rng.choice(user_ids)
        movie_id = HOT_MOVIE if rng.random() < 1 / 3 else rng.choice([*MOVIES, 999])
        rows.append(
            (
                user_id,
                movie_id,
                rng.choice(rating_values),
                rng.choice([None, -900, *range(0, 9000, 900)]),
            )
        )
    return rows + rows[:20]


def _random_names_json(
    rng: random.Random, names: list[str], jobs: list[str] | None = None
) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_JSON_LISTS + EDGE_CASE_JSON_LISTS * 3)
    entries = [
        {"name": rng.choice(names)} | ({"job": rng.choice(jobs)} if jobs else {})
        for _ in range(rng.randrange(6))
    ]
    return json.dumps(entries)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(1)
    titles = [None, "Twin", "Twin", "twin", "Twin ", ""] + [
        f"Movie {i}" for i in range(len(MOVIES))
    ]
    plots = (
        PLOTS
        + ["A heist in the city"] * 13
        + [" ".join(rng.choices(WORDS, k=5)) for _ in MOVIES]
    )
    catalog = [
        (
            movie_id,
            title,
            plot,
            rng.choice([None, 0, 0, 3, 40, 200, 200]),
            rng.choice([None, math.nan, math.inf, 0.0, 6.5, 6.5, 8.0, 9.1]),
            rng.choice([None, math.nan, math.inf, 1.5, 1.5, 20.0]),
            _random_names_json(rng, ["time travel", "heist", "drama"]),
            _random_names_json(
                rng, ["Drama", "drama", "Science Fiction", "Kids' Show"]
            ),
        )
        for movie_id, title, plot in zip(MOVIES, titles, plots)
    ]
    credits = [
        (
            movie_id,
            None,
            _random_names_json(rng, PEOPLE),
            _random_names_json(rng, PEOPLE, JOBS),
        )
        for movie_id in [*MOVIES[:-3], *MOVIES[-2:], 777]
    ]
    genres = [None, "", "Drama", "Drama| Drama|", "drama|Comedy", "Éclat|Zoo"]
    requests = [
        (request_id, rng.choice([*USERS, 900]), rng.choice([*MOVIES, 555]), None)
        for request_id in range(60)
    ]
    return write_tables(
        output_dir,
        ratings=[*_ratings(rng, 2000, USERS), (70, 1000, 0.0, 1), (70, 1, 0.0, 1)],
        new_ratings=[
            (*row, rng.choice([-1, 0, 5]))
            for row in _ratings(rng, 200, [1, 2, 100, 101, 102])
        ],
        movies=[
            (movie_id, title, rng.choice(genres))
            for movie_id, title in zip([*MOVIES[1:], 888], titles)
        ],
        user_profiles=[
            (
                user_id,
                rng.choice(["F", "F", "M", "f", None]),
                rng.choice([18, 25, None]),
                1,
                "01",
            )
            for user_id in [*USERS[3:], 800]
        ],
        movie_catalog=catalog,
        movie_credits=credits + credits[:5],
        metadata_files=[(name, "catalog", body) for name, body in CATALOG_FILES.items()]
        + [(name, "credits", body) for name, body in CREDITS_FILES.items()],
        later_metadata_files=[
            (
                "0.csv",
                "catalog",
                f"id,title,overview\n{MOVIES[2]},Later,A heist in space\n777,Found,A city heist\n",
            ),
            (
                "1.csv",
                "credits",
                f'id,title,cast,crew\n{MOVIES[-3]},,"[{{""name"": ""{PEOPLE[0]}""}}]",[]\n',
            ),
        ],
        title_requests=[
            (request_id, rng.choice([None, 1, 900]), title, None)
            for request_id, title in enumerate(titles[:25] + ["Twin", "Unknown"])
        ],
        score_requests=requests + requests[:5],
        stop_words=[("the",), ("and",), ("of",), ("in",)],
    )
