"""A small synthetic encyclopedia dataset with known communities and edge-case rows.

Four editor communities each edit their own 100 documents, which share a vocabulary and a vector centroid.
"""

import json
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from thawline.sources.tables import SCHEMAS

COMMUNITIES = 4
DOCS_EACH = 100
USERS = 240
TOPICS = 50
LARGE = 2**40
DOCS = [LARGE * (i % 2) + 7 * i + 3 for i in range(COMMUNITIES * DOCS_EACH)]
UNEDITED_DOCS = list(range(100_000, 100_120))
BOT, UNLISTED_BOT = 900_001, 900_002

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_EDGE_CASE_TITLES = [
    '"List of kilns"',
    "Specialist of bees",
    "3D kilns",
    "Deaths May 7",
    "Fair at the 2012 games",
    "Election, 1996",
    None,
    "",
    ' \t""Quoted "twice" over""\r',
    "Twin",
    "Twin",
    "twin",
    "Żółć – 東京",
    "Sept 11",
    "List_of_rivers",
]


def write(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


@cache
def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = np.random.default_rng(7)
    revisions = _generate_revisions(rng)
    term_counts = _generate_term_counts(rng)
    return {
        "revisions": revisions,
        "articles": [
            (doc, 4 if i == 20 else 0, _make_title(i))
            for i, doc in enumerate(DOCS)
            if i != 21
        ],
        "bot_names": [
            (" Tidy Bot\r",),
            ("Tidy Bot",),
            ("",),
            ("\t",),
            ("Never Edits",),
        ],
        "term_counts": term_counts,
        "concept_terms": [(doc + 1, term, n) for doc, term, n in term_counts]
        + [(5, 1, 1)],
        "concept_docs": [(doc + 1, doc) for doc in DOCS[1:]]
        + [(DOCS[0] + 1, None), (DOCS[31] + 1, DOCS[30])] * 2,
        "vocabulary": [
            (term, 0, None if term == 101 else f"word{term // 2}")
            for term in range(215)
        ],
        "doc_vectors": _generate_doc_vectors(rng),
        "page_views": _generate_page_views(rng),
        "id_lists": _generate_id_lists(),
        "replies": _generate_replies(rng),
        "dump_lines": _generate_dump_lines(revisions),
        "documents": [
            (1, "Kiln, kiln; KILN's 2nd glaze"),
            (2, None),
            (3, "12 34"),
            (4, "Żółć 東京 żółć"),
            (5, "kiln"),
        ],
    }


def _make_user_id(number: int) -> int:
    return LARGE * (number % 3 == 0) + 11 * number + 1


def _make_title(i: int) -> str | None:
    return (
        _EDGE_CASE_TITLES[i]
        if i < len(_EDGE_CASE_TITLES)
        else f"Subject {chr(65 + i // DOCS_EACH)}{i}"
    )


def _generate_revisions(rng: np.random.Generator) -> list[tuple]:
    edits = []
    for user_index in range(USERS):
        doc_offset = user_index % COMMUNITIES * DOCS_EACH
        n_docs = 3 if user_index % 12 == 5 else rng.integers(38, 62)
        for i in [
            *(doc_offset + rng.choice(DOCS_EACH, n_docs, replace=False)),
            *rng.choice(len(DOCS), 3),
        ]:
            name = (
                None
                if i % 17 == 0
                else f"Editor {user_index}{' (renamed)' * (user_index == 1 and i % 2)}"
            )
            edits += [(_make_user_id(user_index), DOCS[i], name)] * rng.geometric(0.7)
    edits += [(0, DOCS[i], "203.0.113.9") for i in rng.choice(len(DOCS), 900)]
    edits += [(None, DOCS[40], None), (None, 55_555, "Tidy Bot")]
    edits += [(_make_user_id(2), 44_444, "Editor 2"), (_make_user_id(4), DOCS[50], "")]
    edits += [(BOT, doc, "Tidy Bot") for doc in DOCS] + [
        (UNLISTED_BOT, doc, "tidy bot") for doc in DOCS[::2]
    ]
    timestamps = (
        datetime(2021, 1, 1) + timedelta(hours=int(hours))
        for hours in rng.integers(0, 24 * 420, len(edits))
    )
    rows = [
        (LARGE + i, doc, ts, user, name, None)
        for i, ((user, doc, name), ts) in enumerate(zip(edits, timestamps))
    ]
    rows += rows[100:160] + [rows[7]] * 30
    return [rows[i] for i in rng.permutation(len(rows))]


def _generate_term_counts(rng: np.random.Generator) -> list[tuple]:
    rows = [(DOCS[23], 0, 99), (DOCS[24], 0, 60), (DOCS[24], 0, 40), (33_333, 0, 500)]
    for i, doc in enumerate(DOCS):
        if i not in (22, 23, 24):
            community_terms = (
                100 + i // DOCS_EACH * 30 + rng.choice(30, 9, replace=False)
            )
            rows += [
                (doc, int(term), int(rng.integers(1, 9))) for term in community_terms
            ]
            rows += [(doc, 0, 95), (doc, 1, 4), (doc, LARGE + i, 1)]
    return rows + rows[10:30]


def _generate_doc_vectors(rng: np.random.Generator) -> list[tuple]:
    centroids = rng.normal(0, 0.12, (COMMUNITIES, TOPICS))
    vectors = np.vstack(
        [centroids.repeat(DOCS_EACH, axis=0), np.zeros((len(UNEDITED_DOCS), TOPICS))]
    )
    vectors = (vectors + rng.normal(0, 0.05, vectors.shape)).round(3)
    vectors[[30, 31]] = 0.0
    vectors[33:38] = vectors[32]
    return [
        (doc, vector.tolist())
        for doc, vector in zip(DOCS + UNEDITED_DOCS, vectors)
        if doc != DOCS[39]
    ]


def _generate_page_views(rng: np.random.Generator) -> list[tuple]:
    def make_payload(indent: int | None = None) -> str:
        titles = [
            _make_title(i).replace(" ", "_")
            for i in rng.choice(range(9, len(DOCS)), 330)
        ]
        entries = [
            None,
            {"views": 3},
            *({"article": title, "views": 9} for title in ["Nowhere", *titles]),
        ]
        return json.dumps(
            {"items": [{"articles": entries}, {"articles": [{"article": "Twin"}]}]},
            indent=indent,
        )

    payloads = [
        make_payload(),
        None,
        '{"error": "later"}',
        '{"items": []}',
        make_payload(1),
        make_payload()[:-40],
    ]
    return [
        (i, datetime(2023, 1 + i, 1), payload) for i, payload in enumerate(payloads)
    ]


def _generate_id_lists() -> list[tuple]:
    exclusions = [("discard_docs", None, doc) for doc in (DOCS[60], DOCS[60], 1, None)]
    exclusions += [
        ("discard_users", user, None) for user in (_make_user_id(6), 2, None)
    ]
    return exclusions + [
        ("panel_users", user, None)
        for user in (*map(_make_user_id, range(0, USERS, 3)), 0, None, _make_user_id(3))
    ]


def _generate_replies(rng: np.random.Generator) -> list[tuple]:
    replies = [
        (user_id, int(question), int(rng.integers(-3, 4)), int(rng.integers(3)))
        for user_id in map(_make_user_id, range(USERS - 14, USERS + 6))
        for question in rng.choice(12, 10)
    ]
    replies += [(7, question, 0, 0) for question in range(TOPICS)]
    replies += [
        (8, 50, 1, 0),
        (8, -1, 1, 0),
        (8, 3, None, 0),
        (9, 3, 2, 0),
        (9, 3, 4, 1),
        (9, 3, None, 2),
    ]
    rows = [
        (i, *reply, datetime(2024, 1, 1 + day))
        for i, (*reply, day) in enumerate(replies)
    ]
    return [(rows + rows[:9])[i] for i in rng.permutation(len(rows) + 9)]


def _generate_dump_lines(revisions: list[tuple]) -> list[tuple]:
    duplicate, conflicting = [row for row in revisions if row[3] and row[4]][:2]
    feeds = {
        "revisions": [
            f"{duplicate[0]}\t{duplicate[1]}\tx\t{duplicate[3]}\t{duplicate[4]}\r",
            f"{conflicting[0]}\t{DOCS[99]}\tx\t{_make_user_id(9)}\tEditor 9\tnote\twith tabs",
            f"1\t{DOCS[50]}\tx\t5\tAda L",
            f"1\t{DOCS[51]}\tx\t5\t",
            f'2\t{DOCS[20]}\tx\t6\t"Q" \\',
            f"3\t{DOCS[52]}\tx\t0\t203.0.113.1",
            f"4\t{DOCS[53]}\tx\t{BOT}\tTidy Bot",
            "",
            "5\t6\tx\t7",
            "rev\tdoc\ttime\tuser\tname",
            "\\N\t1\tx\t2\tA",
            "6\t12.0\tx\t2\tA",
            "7 1 x 2 A",
        ],
        "articles": [
            f"{DOCS[50]}\t0\t{_make_title(50)}",
            f"{DOCS[51]}\t1\t{_make_title(51)}",
            f'{DOCS[6]}\t0\t""',
            "8\t0\tFirst",
            ' 8\t0\t "Town\t Shire" \r',
            "9\tx\tNo namespace",
            "10\t0\t",
            "-1\t0\tNegative",
            "",
        ],
        "term_counts": [
            f"{DOCS[50]}\t0\t5",
            f"{DOCS[50]}\t0\t5\textra",
            f"{DOCS[50]}\t999\t1\r",
            "8\t100\t2",
            f"{DOCS[51]}\t0\t0",
            "8\t100",
            f"8\t{10**18}\t1",
            "",
        ],
    }
    lines = [
        (feed, f"{feed}.tsv", text) for feed, texts in feeds.items() for text in texts
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)][::-1]
