"""Parse raw files into typed tables and write malformed lines to `quarantine/`.

Run these jobs with the same output directory, then use it as the input directory for downstream jobs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thawline.operators.joins import join_by_key
from thawline.operators.ordering import dense_index
from thawline.session import run_concurrently
from thawline.sources import feeds, page_views
from thawline.sources.artifacts import ArtifactStore


@dataclass(frozen=True)
class IngestResult:
    """The tables written by an ingest job: typed `rows` and `quarantine` (source, text and `reason` per rejected line)."""

    rows: DataFrame
    quarantine: DataFrame

    def line_statuses(self) -> DataFrame:
        """Union valid and quarantined rows with a `status` column. Typed columns are null for quarantined rows."""
        valid_rows = self.rows.select(lit(feeds.OK).alias("status"), "*")
        return valid_rows.unionByName(
            self.quarantine.select(col("reason").alias("status")),
            allowMissingColumns=True,
        )


def read_revisions(
    spark: SparkSession,
    path: str,
    output_dir: str,
    layout: feeds.RevisionLayout = feeds.RevisionLayout(),
) -> IngestResult:
    """Ingest edit log files using the field positions in `layout`."""
    parsed = feeds.parse_revisions(feeds.read_lines(spark, path), layout)
    return _write_ingest_result(
        parsed, feeds.get_valid_records(parsed).drop("line_id"), output_dir, "revisions"
    )


def read_term_counts(
    spark: SparkSession, path: str, output_dir: str, *, by_concept: bool = False
) -> IngestResult:
    """Ingest (doc, term, count) records, or (concept, term, count) records if `by_concept` is set."""
    key, table_name = (
        ("concept_id", "concept_terms") if by_concept else ("doc_id", "term_counts")
    )
    parsed = feeds.parse_term_counts(feeds.read_lines(spark, path), key=key)
    return _write_ingest_result(
        parsed, feeds.get_valid_records(parsed).drop("line_id"), output_dir, table_name
    )


def read_concept_map(spark: SparkSession, path: str, output_dir: str) -> IngestResult:
    """Ingest (concept, doc) pairs."""
    parsed = feeds.parse_concept_map(feeds.read_lines(spark, path))
    return _write_ingest_result(
        parsed,
        feeds.get_valid_records(parsed).drop("line_id"),
        output_dir,
        "concept_docs",
    )


def read_articles(spark: SparkSession, path: str, output_dir: str) -> IngestResult:
    """Ingest (doc, namespace, title) catalogue records, keeping the latest valid record per doc."""
    parsed = feeds.parse_articles(feeds.read_lines(spark, path))
    return _write_ingest_result(
        parsed, feeds.get_latest_valid_records(parsed, "doc_id"), output_dir, "articles"
    )


def read_bot_names(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Ingest the bot list, one name per line."""
    return ArtifactStore(spark, output_dir).write(
        "bot_names.parquet", feeds.read_name_list(spark, path)
    )


def read_view_responses(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Ingest page view snapshots, one JSON response per file, assigning `snapshot_id` in file name order."""
    responses = page_views.read_responses(spark, path)
    snapshots = join_by_key(
        responses, dense_index(responses, "file_path", "snapshot_id"), "file_path"
    )
    return ArtifactStore(spark, output_dir).write(
        "page_views.parquet", snapshots.select("snapshot_id", "payload")
    )


def export_title_dictionary(
    spark: SparkSession, path: str, output_dir: str
) -> IngestResult:
    """Export `doc_id` and `title` from the catalogue files as JSON Lines, ignoring the namespace field."""
    output = ArtifactStore(spark, output_dir)
    parsed = feeds.parse_articles(feeds.read_lines(spark, path), with_namespace=False)
    tables = run_concurrently(
        spark,
        lambda: output.write_json(
            "titles", feeds.get_latest_valid_records(parsed, "doc_id")
        ),
        lambda: output.write("quarantine/titles", feeds.rejected(parsed)),
    )
    return IngestResult(*tables)


def flatten_page_views(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write the ranked titles from each snapshot, and the unusable snapshots with their rejection reasons."""
    tables = ArtifactStore(snapshots.sparkSession, output_dir).write_all(
        viewed_titles=page_views.viewed_titles(snapshots),
        unusable_snapshots=page_views.unusable_snapshots(snapshots),
    )
    return tables["viewed_titles"]


def _write_ingest_result(
    parsed: DataFrame, valid_rows: DataFrame, output_dir: str, table_name: str
) -> IngestResult:
    output = ArtifactStore(parsed.sparkSession, output_dir)
    tables = output.write_all(
        **{
            f"{table_name}.parquet": valid_rows,
            f"quarantine/{table_name}": feeds.rejected(parsed),
        }
    )
    return IngestResult(*tables.values())
