"""Test the fill-in-the-middle transformation against a string-slicing reference. All texts are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_sorted_rows,
)
from thawline.llm import queries, queries_sql
from thawline.llm.fill_in_middle import InfillingSettings, fill_in_middle, restore

EDGE_CASE_TEXTS = [
    None,
    "",
    "x",
    "<P>",
    "a <S> b",
    "<M",
    "<<P<S>",
    "P><S",
    "\x00\r\n",
    "é🙂👩\u200d💻語",
    "<m>",
]
ROWS = [
    *(
        (100 * repeat + i, text)
        for repeat in range(8)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (-n, "".join(random.Random(n).choices("<>PSMé語🙂 ", k=n % 25)))
        for n in range(1, 300)
    ),
    *((doc_id, "one row, several times") for doc_id in (7_000, 7_000, None, 2**63 - 1)),
    *((doc_id, generate_text(doc_id, 200_000, "east")) for doc_id in (8_000, 8_001)),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, settings=InfillingSettings()):
    text, digest = text or "", sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}"
    )
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or h3 % 100 >= settings.rate_percent
    ):
        return doc_id, len(text), "plain", None, None, text
    middle_start, middle_end = sorted(
        hash_value % (len(text) + 1) for hash_value in (h1, h2)
    )
    prefix = settings.prefix + text[:middle_start]
    middle = settings.middle + text[middle_start:middle_end]
    suffix = settings.suffix + text[middle_end:]
    form, output = (
        ("spm", suffix + prefix)
        if h4 % 100 < settings.spm_percent
        else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(text),
        form,
        middle_start,
        middle_end - middle_start,
        output + middle,
    )


def test_query_matches_python_and_sql_references(spark, tmp_path):
    ids, texts = map(pa.array, zip(*ROWS))
    folder = write_table(tmp_path, "documents", doc_id=ids, text=texts)
    expected = [(reference_fill_in_middle(*row), row[1] or "") for row in ROWS]
    assert {row[2] for row, _ in expected} == {"plain", "psm", "spm"}
    result_df = queries.infilling_report(spark, folder)
    assert_rows_equal(
        result_df,
        [(*row[:-1], sha256(row[-1]), sha256(text)) for row, text in expected],
    )
    assert_matches_sql(result_df, queries_sql.INFILLING_REPORT, folder)


def test_query_matches_reference_sql_on_shared_dataset(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(
        queries.infilling_report(spark, folder), queries_sql.INFILLING_REPORT, folder
    )


def test_custom_sentinels_round_trip_without_shuffle(table):
    settings = InfillingSettings(
        100, 50, prefix="⟦pre⟧", middle="<|fim_middle|>", suffix="\ue000", seed=9
    )
    transformed_df = fill_in_middle(
        with_conflicting_columns(table(DOCS_SCHEMA, ROWS)).selectExpr("*", "1 AS form"),
        settings,
    )
    assert_rows_equal(
        transformed_df, [reference_fill_in_middle(*row, settings) for row in ROWS]
    )
    restored_df = restore(transformed_df, settings)
    assert_rows_equal(restored_df, [(doc_id, text or "") for doc_id, text in ROWS])
    assert "Exchange" not in get_physical_plan(restored_df)


def test_restore_returns_null_for_malformed_output(table):
    malformed = [
        ("psm", "<P>a<M>b"),
        ("psm", "<S>c<P>a<M>b"),
        ("spm", "x<S>c<P>a<M>b"),
        ("psm", "<P>a<M>b<S>c"),
    ]
    malformed += [
        ("plain", None),
        ("psm", None),
        (None, "abc"),
        ("other", "<P>a<S>c<M>b"),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*malformed, ("spm", "<S>c<P>a<M>b")])
    ]
    restored = collect_sorted_rows(
        restore(table("doc_id long, form string, output string", rows).coalesce(1))
    )
    assert [text for _, text in restored] == [None] * len(malformed) + ["abc"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(table, rows):
    expected = [(doc_id, 0, "plain", None, None, "", "") for doc_id, _ in rows]
    assert (
        collect_sorted_rows(fill_in_middle(table(DOCS_SCHEMA, rows), round_trip=True))
        == expected
    )


@pytest.mark.parametrize(
    "change",
    [{"prefix": "<M>"}, {"prefix": ""}, {"prefix": "##"}, {"rate_percent": 101}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        InfillingSettings(**change)
