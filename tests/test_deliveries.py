"""Tests for applying incremental deliveries to the store. The log lines are synthetic."""

import pytest

from tests import encyclopedia
from tests.support import collect_sorted_rows
from thawline.operators.terms import FrequencyBand
from thawline.plans import deliveries
from thawline.sources.tables import Inputs


def test_merge_revisions_applies_corrections_and_is_idempotent(
    spark, table, lines, tmp_path
):
    store = deliveries.open_store(spark, tmp_path)
    revisions = [
        (1, 10, 7, "Ada"),
        (1, 10, 7, "Ada"),
        (2, 11, 7, "Ada"),
        (3, 11, None, None),
        (4, 12, 8, None),
    ]
    deliveries.load_edits(
        store,
        table("rev_id long, doc_id long, user_id long, user_name string", revisions),
    )
    deliveries.load_matrix(store)
    corrections = "1\t99\tx\t7\tAda", "1\t11\tx\t7\tAda", "3\t11\tx\t8\tBo"
    delivery = lines(*corrections, "4\t12\tx\t8\t", "5\t12\tx\t0\tx", "1\t2")

    changes = deliveries.merge_revisions(store, delivery)
    assert collect_sorted_rows(changes, "rev_id", "status") == [
        (1, "updated"),
        (3, "updated"),
        (5, "inserted"),
    ]
    snapshot = {
        name: collect_sorted_rows(store.read(name))
        for name in ("edits", "matrix", "quarantine")
    }
    assert snapshot["matrix"] == [(7, 11, 2), (8, 11, 1), (8, 12, 1)]
    matrix_delta = spark.read.parquet(str(tmp_path / "v000003/matrix"))
    assert collect_sorted_rows(matrix_delta) == [(7, 10, 0), (7, 11, 2), (8, 11, 1)]
    assert collect_sorted_rows(store.read("quarantine"), "raw_line", "reason") == [
        ("1\t2", "short")
    ]

    assert deliveries.merge_revisions(store, delivery).isEmpty()
    assert {
        name: collect_sorted_rows(store.read(name)) for name in snapshot
    } == snapshot


def test_load_edits_rejects_null_rev_id(spark, table, tmp_path):
    store = deliveries.open_store(spark, tmp_path)
    with pytest.raises(Exception, match="needs a rev_id"):
        deliveries.load_edits(
            store, table("revisions", [(None, 10, None, 7, "Ada", None)])
        )
    assert not store.has("edits")


def test_upsert_articles_is_idempotent(spark, table, lines, tmp_path):
    store = deliveries.open_store(spark, tmp_path)
    articles = [(1, 0, ' "Kiln"'), (2, 0, None), (3, 0, "Glaze"), (4, 0, "Old")]
    deliveries.load_articles(store, table("articles", articles))
    delivery = lines(
        "1\t0\tKiln",
        '2\t0\t""',
        "3\t0\tglaze",
        "5\t1\tNew",
        "4\t1234567890\tMoved too far",
    )
    changes = deliveries.upsert_articles(store, delivery)
    assert collect_sorted_rows(changes, "doc_id", "status") == [
        (2, "updated"),
        (3, "updated"),
        (5, "inserted"),
    ]
    assert deliveries.upsert_articles(store, delivery).isEmpty()
    assert collect_sorted_rows(store.read("articles")) == [
        (1, 0, "Kiln"),
        (2, 0, ""),
        (3, 0, "glaze"),
        articles[3],
        (5, 1, "New"),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "reason") == [("bad_number",)]


def test_updated_doc_replaces_all_previous_term_counts(spark, table, lines, tmp_path):
    store = deliveries.open_store(spark, tmp_path)
    deliveries.load_term_counts(
        store, table("term_counts", [(1, 5, 2), (1, 5, 1), (1, 6, 1), (2, 6, 4)])
    )
    delivery = lines("1\t7\t3", "1\t7\t3", "3\t6\t1", "2\t5\t0")
    assert collect_sorted_rows(
        deliveries.refresh_document_frequency(store, delivery)
    ) == [(5, 1, 0), (6, 2, 2), (7, 0, 1)]
    assert collect_sorted_rows(
        deliveries.refresh_document_frequency(store, delivery)
    ) == [(6, 2, 2), (7, 1, 1)]
    assert collect_sorted_rows(store.read("term_counts")) == [
        (1, 7, 3),
        (1, 7, 3),
        (2, 6, 4),
        (3, 6, 1),
    ]
    assert collect_sorted_rows(store.read("frequencies")) == [(6, 2), (7, 1)]


def test_doc_rename_removes_editor_from_matrix_idempotently(spark, table, tmp_path):
    edits = [(7, 1)] * 20 + [(7, 2)] * 5 + [(8, 2)] * 20
    tables = {
        "revisions": [
            (rev_id, doc, None, user, "Ada", None)
            for rev_id, (user, doc) in enumerate(edits)
        ],
        # If it were cleaned twice, the title of doc 2 would begin with a digit.
        "articles": [(1, 0, "Kiln"), (2, 0, '" 3 glazes"')],
        "term_counts": [(1, 5, 100), (2, 5, 100)],
        "bot_names": [],
    }
    for name, rows in tables.items():
        encyclopedia.write(tmp_path / f"{name}.parquet", name, rows)
    inputs = Inputs(spark, tmp_path)
    store = deliveries.open_store(spark, tmp_path / "store")
    deliveries.load_inputs(store, inputs)
    malformed_rows = [
        (0, feed, "day.tsv", "1") for feed in ("revisions", "articles", "term_counts")
    ]
    delivery = table(
        "dump_lines",
        [*malformed_rows, (1, "articles", "day.tsv", "1\t0\tList of kilns")],
    )

    unchanged_row = (8, 2, 20, 20, "train", "train")
    changes = deliveries.apply_delivery(store, delivery, inputs["bot_names"])
    assert collect_sorted_rows(changes) == [
        (7, 1, 20, 0, "train", None),
        (7, 2, 5, 0, "train", None),
        unchanged_row,
    ]
    assert collect_sorted_rows(
        deliveries.apply_delivery(store, delivery, inputs["bot_names"])
    ) == [unchanged_row]
    assert (
        collect_sorted_rows(store.read("doc_index")) == [(2, 0)]
        and store.read("quarantine").count() == 3
    )


def test_embeds_delivered_docs_without_refitting_content_space(
    spark, table, lines, tmp_path
):
    store = deliveries.open_store(spark, tmp_path)
    counts = [
        (doc, term, 1 + doc % 3)
        for doc in range(12)
        for term in (doc % 4, (doc + 1) % 4)
    ]
    deliveries.load_content_space(
        store, table("term_counts", counts), rank=6, band=FrequencyBand(1, 0.9)
    )
    initial_terms = collect_sorted_rows(store.read("space_terms"))
    initial_embeddings = dict(collect_sorted_rows(store.read("embeddings")))
    assert any(initial_embeddings[1]) and initial_embeddings[1][-2:] == [0, 0]

    delivery = lines(
        "20\t1\t1", "20\t2\t2", "20\t1\t1", "20\t77\t5", "0\t77\t1", "3\t1\t0", "21\t1"
    )
    assert collect_sorted_rows(deliveries.embed_delivered_docs(store, delivery)) == [
        (0, True),
        (20, False),
    ]
    for _ in range(2):
        assert dict(
            collect_sorted_rows(store.read("embeddings"))
        ) == initial_embeddings | {0: [0] * 5, 20: initial_embeddings[1]}
        assert collect_sorted_rows(store.read("quarantine"), "raw_line") == [
            ("21\t1",),
            ("3\t1\t0",),
        ]
        assert collect_sorted_rows(store.read("space_terms")) == initial_terms
        deliveries.embed_delivered_docs(store, delivery)
