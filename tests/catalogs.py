"""Builders for small test catalogues. All songs, names and corrupted bytes are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from songlab import schemas
from songlab.sources.tables import CATALOG_TABLES

NAN, INF = math.nan, math.inf
FIRST_DAY = datetime(2024, 3, 1, tzinfo=timezone.utc)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "Nonesuch",
    "NULL",
    "null",
    "a\tb",
    "q\"'",
    "é",
    "é",
    "ﬁ",
    "𝄞",
]
EDGE_CASE_TERMS = [
    "Rock",
    "rock",
    "rock ",
    "hard  rock",
    "The Art of ROCK",
    "and",
    "É",
    "",
    "ﬁ",
    "𝄞",
]
INVALID_UTF8 = [
    b"\xff",
    b"caf\xe9",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"\xe2\x82",
]


def song(track_id: str, **changes) -> dict:
    """Build a complete raw song record, overriding the defaults with ``changes``."""
    return {
        "track_id": track_id,
        "artist_familiarity": 0.5,
        "artist_hotttnesss": 0.25,
        "artist_id": "A1",
        "artist_latitude": NAN,
        "artist_location": "",
        "artist_longitude": None,
        "artist_name": "Artist",
        "release": "Album",
        "song_hotttnesss": NAN,
        "title": "Title",
        "danceability": 0.0,
        "duration": 40.0,
        "end_of_fade_in": 1.0,
        "energy": 0.0,
        "key": 7,
        "loudness": -8.0,
        "mode": 1,
        "start_of_fade_out": 38.0,
        "tempo": 120.0,
        "time_signature": 4,
        "year": 1999,
        "artist_terms": ["rock", "pop"],
        "bars_start": [1.0, 3.0],
        "beats_start": [0.5, 1.0, 1.5],
        "sections_start": [0.0, 20.0],
        "segments_start": [0.0, 1.0, 2.0, 3.0],
        "tatums_start": [0.25],
        **changes,
    }


def make_delivery(file_id: int, raw_song: dict, hours: float = 0, **changes) -> dict:
    """Build the song file record for a raw song, modified ``hours`` after ``FIRST_DAY``."""
    terms = raw_song["artist_terms"]
    return {
        "file_id": file_id,
        "path": f"data/{file_id}.h5",
        "modified_at": FIRST_DAY + timedelta(hours=hours),
        **{
            group: {name: raw_song[name] for name in fields.names}
            for group, fields in schemas.RECORD_GROUPS.items()
        },
        "artist_terms": terms
        and [term if term is None else term.encode() for term in terms],
        **{name: raw_song[name] for name in schemas.ONSET_COLUMNS},
        **changes,
    }


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(CATALOG_TABLES[table]))


def append_part_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Atomically append a Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(to_arrow_table(table, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write(data_dir: Path | str, parts: int = 3, **tables: list[dict]) -> str:
    """Write each table to the data directory as ``parts`` files. Omitted tables are empty."""
    for table in CATALOG_TABLES:
        for part in range(parts):
            append_part_file(data_dir, table, tables.get(table, [])[part::parts])
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate five tables with nulls, ties, duplicates, malformed values and hot keys."""
    rng = random.Random(seed)
    tracks = [
        _make_edge_case_song(rng, track_id)
        for track_id in [*EDGE_CASE_TEXTS, *map("T{}".format, range(180))]
    ]
    songs = [*tracks, *rng.sample(tracks, 20), *[song("HOT")] * 100]
    track_ids = [*[track["track_id"] for track in tracks], "HOT", "unknown"]
    genre_names = ["rock"] * 4 + ["pop", "pop", "Rock", "hip hop", "", "ﬁ", "𝄞", None]
    genres = [
        {"track_id": track_id, "genre": rng.choice(genre_names)}
        for track_id in rng.sample(track_ids, 170)
    ]
    tables = {
        "songs": songs,
        "song_files": _make_edge_case_deliveries(rng, track_ids),
        "song_genres": genres + rng.sample(genres, 30),
        "label_lines": _make_edge_case_label_lines(rng, track_ids),
        "topic_terms": _make_edge_case_topic_terms(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _make_edge_case_song(rng: random.Random, track_id: str) -> dict:
    def make_onsets() -> list:
        valid_onsets = [rng.randrange(400) / 4 for _ in range(rng.randrange(1, 6))]
        variants = [valid_onsets, [*valid_onsets, None, NAN, INF], [None], [NAN], []]
        return rng.choices(variants, [20, 2, 1, 1, 1])[0]

    terms = [*EDGE_CASE_TERMS, *map("tag {}".format, range(12)), None]
    row = song(
        track_id,
        **{name: rng.random() for name in ("artist_familiarity", "artist_hotttnesss")},
        **{
            name: rng.choice([*EDGE_CASE_TEXTS, *["hot"] * 6])
            for name in schemas.NAME_COLUMNS[:4]
        },
        **{name: make_onsets() for name in schemas.ONSET_COLUMNS},
        artist_location=rng.choice([*EDGE_CASE_TEXTS, None]),
        song_hotttnesss=rng.choice([NAN, 0.0, 0.7]),
        duration=rng.choice([0.0, INF, *[rng.uniform(20, 70)] * 18]),
        end_of_fade_in=0.1,
        loudness=rng.choice([-INF, -0.0, *[rng.randrange(-20, 0) / 2] * 12]),
        tempo=rng.uniform(60, 200),
        key=rng.randrange(-1, 13),
        mode=rng.choice([0, 1] * 8 + [-1, 2]),
        year=rng.choice([0, -1, 1920, 1921, 1970, 1970, 1999, 2010]),
        artist_terms=rng.choices(terms, k=rng.choice([0, 1, 2, 4, 5, 5, 6, 6, 9, 40])),
    )
    for name in list(row)[1:]:
        if rng.random() < 0.01:
            row[name] = (
                NAN if isinstance(row[name], float) and rng.random() < 0.5 else None
            )
    return row


def _make_edge_case_deliveries(rng: random.Random, track_ids: list[str]) -> list[dict]:
    null_fields = dict.fromkeys([*schemas.RECORD_GROUPS, *schemas.LIST_COLUMNS])
    faults = [
        *[
            {"path": f"data/x{suffix}"}
            for suffix in (".txt", ".H5", ".h5.tmp", ".h5 ", "")
        ],
        *[{group: None} for group in schemas.RECORD_GROUPS],
        *[
            {"artist_terms": [b"rock"] * 6 + [None, invalid_term]}
            for invalid_term in INVALID_UTF8
        ],
        {"analysis": {"tempo": 90.0}},
        null_fields,
        {**null_fields, "path": "notes.txt"},
    ]
    candidate_ids = [*track_ids[:40], *map("NEW{}".format, range(40)), *["HOT"] * 40]
    hours = [0, 12, 23.99, 24, 71]
    files = [
        make_delivery(
            file_id,
            _make_edge_case_song(rng, rng.choice(candidate_ids)),
            rng.choice(hours),
            **fault,
        )
        for file_id, fault in enumerate([*faults, *[{}] * 140])
    ]
    return files + files[::7] + [files[-1]] * 60


def _make_edge_case_label_lines(rng: random.Random, track_ids: list[str]) -> list[dict]:
    genres = ["rock", "rock", "pop", " ROCK ", "Pop", "jazz", "É", "", " ", "ﬁ", "𝄞"]
    confidences = [
        "0.5",
        " 1 ",
        "+2e-1",
        "-3E2",
        "n/a",
        "NaN",
        "0,85",
        "0.91d",
        ".5",
        "1.",
        "1\n",
        "",
    ]
    candidate_ids = [*track_ids, *["HOT"] * 60, "t1", "T1 "]
    labels = [
        "\t".join(map(rng.choice, (candidate_ids, genres, confidences)))
        for _ in range(240)
    ]
    malformed = ["", "# a comment", "T1\trock", "T1\trock\t1\t", "\t\t", "\tpop\t"]
    lines = labels + labels[:10] + malformed
    header = "track_id\tgenre\tconfidence"
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, file_lines in (("a.txt", lines[::2]), ("b.txt", lines[1::2]))
        for line_no, line in enumerate([header, *file_lines], start=1)
    ]


def _make_edge_case_topic_terms(rng: random.Random) -> list[dict]:
    terms = [*EDGE_CASE_TERMS, *map("tag {}".format, range(8)), "unused", "also unused"]
    weights = [1.0, 1.0, 2.0, 2.0, 7.5, 0.125, 40.0, 0.0, -1.0, NAN, INF]
    rows = [
        (topic, term, rng.choice(weights))
        for topic in (-1, 0, 1, 4, 9, 12)
        for term in rng.sample(terms, 11)
    ]
    rows += [
        (2, "rock", 3.0),
        (3, "unused", 2.0),
        (3, "tag 1", 1.0),
        (5, "only broken", NAN),
    ]
    return [dict(zip(schemas.TOPIC_TERMS.names, row)) for row in rows]
