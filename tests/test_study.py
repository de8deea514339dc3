"""End-to-end CLI tests from raw files to the published questionnaire, including resuming an interrupted run."""

import json

import numpy as np
import pytest

from tests import encyclopedia
from tests.support import collect_sorted_rows, collect_factor_matrix
from thawline.cli import main
from thawline.plans import deliveries, matrices, questionnaire, topics
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.tables import Inputs

STAGES = ["bundle", "counts", "edit_matrix", "factors", "keep_lists", "prior", "tf_idf"]


def run(job, *args, **options):
    main(
        [
            job,
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_input_file(path, rows):
    lines = (
        "\t".join("" if value is None else str(value) for value in row) + "\n"
        for row in rows
    )
    path.write_text("".join(lines), encoding="utf-8")
    return path


def count_stage_versions(output_dir):
    return {stage.name: len(list(stage.iterdir())) for stage in output_dir.iterdir()}


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Ingest the synthetic encyclopedia from raw files, with term counts keyed by concept."""
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = encyclopedia.tables()
    (raw_dir / "views.json").write_text(tables["page_views"][4][2])
    run(
        "ingest",
        output=raw_dir / "inputs",
        revisions=write_input_file(raw_dir / "log.tsv", tables["revisions"]),
        layout="1,3,4,0,2",
        articles=write_input_file(raw_dir / "articles.tsv", tables["articles"]),
        term_counts=write_input_file(raw_dir / "words.tsv", tables["concept_terms"]),
        concept_map=write_input_file(raw_dir / "concepts.tsv", tables["concept_docs"]),
        bots=write_input_file(raw_dir / "bots.txt", tables["bot_names"]),
        page_views=raw_dir / "*.json",
    )
    return raw_dir / "inputs"


def test_page_view_response_is_ingested_as_single_row(spark, ingested):
    assert collect_sorted_rows(Inputs(spark, ingested)["page_views"]) == [
        (0, None, encyclopedia.tables()["page_views"][4][2])
    ]


def test_interrupted_study_resumes_and_reruns_only_changed_stages(
    spark, ingested, tmp_path, monkeypatch
):
    study_dir = tmp_path / "study"
    settings = {
        "by_concept": True,
        "rank": 4,
        "schedule": {"steps": 6},
        "pole_width": 3,
    }

    def run_study(job="questionnaire", **overrides):
        (tmp_path / "settings.json").write_text(json.dumps(settings | overrides))
        run(job, inputs=ingested, output=study_dir, settings=tmp_path / "settings.json")

    def fail_after_partial_write(spark, tf_idf_dir, output_dir, rank):
        ArtifactStore(spark, output_dir).write("doc_factors", spark.range(1))
        raise InterruptedError

    run_study("profile")
    assert count_stage_versions(study_dir) == {"counts": 1, "keep_lists": 1}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(topics, "learn_content_prior", fail_after_partial_write)
        run_study()
    run_study()
    run_study()
    assert count_stage_versions(study_dir) == dict.fromkeys(STAGES, 1) | {"prior": 2}
    run_study(pole_width=5)
    assert count_stage_versions(study_dir) == dict.fromkeys(STAGES, 1) | {
        "prior": 2,
        "bundle": 2,
    }

    matrix = matrices.EditMatrix.read(spark, study_dir / "edit_matrix/v000001")
    fitted_users = collect_sorted_rows(
        ArtifactStore(spark, study_dir / "factors/v000001").read(
            "user_factors", "user_id long"
        )
    )
    assert not matrix.test.isEmpty() and fitted_users == sorted(
        set(collect_sorted_rows(matrix.train, "user_id"))
    )
    doc_ids, factors = collect_factor_matrix(
        topics.read_doc_factors(spark, study_dir / "factors/v000001")
    )
    bundle_df = questionnaire.read_serving_bundle(spark, study_dir / "bundle/v000002")
    assert collect_sorted_rows(bundle_df, "doc_id", "doc_idx") == collect_sorted_rows(
        matrix.doc_index
    )
    assert (collect_factor_matrix(bundle_df)[1] == factors).all()
    top_poles_df = questionnaire.read_poles(spark, study_dir / "bundle/v000002").filter(
        "side = 'top'"
    )
    expected_top_docs = np.array(doc_ids)[
        np.argsort(-factors, axis=0, kind="stable")[:5].T
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(top_poles_df, "topic", "pole_rank", "doc_id")
    ] == expected_top_docs.ravel().tolist()


def test_deliver_bootstraps_from_inputs_and_updates_incrementally(
    spark, ingested, tmp_path
):
    for day, doc in enumerate([70, 71]):
        revisions_path = write_input_file(
            tmp_path / f"day{day}.tsv", [(1, doc, "x", 5, "Ada L")]
        )
        run(
            "deliver",
            inputs=ingested,
            output=tmp_path / "store",
            revisions=revisions_path,
        )
    matrix_df = deliveries.open_store(spark, tmp_path / "store").read("matrix")
    assert (
        collect_sorted_rows(matrix_df.filter("user_id = 5")) == [(5, 71, 1)]
        and matrix_df.count() > 10_000
    )


def test_query_writes_result_and_stream_prints_result(
    spark, ingested, tmp_path, capsys
):
    run("query", "bot_list_report", inputs=ingested, output=tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == [
        ("Never Edits", 0, 0, 0),
        ("Tidy Bot", 400, 400, 1),
    ]
    run("stream", "activity", inputs=ingested, output=tmp_path / "activity")
    assert "partners" in capsys.readouterr().out


# These settings are intentionally invalid, including the misspelled key.
@pytest.mark.parametrize(
    "settings", ['{"rnak": 3}', '{"rank": 1}', '{"schedule": {"steps": 0}}', "{", "[]"]
)
def test_invalid_settings_raise_usage_error(tmp_path, settings, capsys):
    (tmp_path / "settings.json").write_text(settings)
    with pytest.raises(SystemExit):
        run(
            "experiment",
            inputs=tmp_path,
            output=tmp_path / "study",
            settings=tmp_path / "settings.json",
        )
    assert "--settings" in capsys.readouterr().err
