"""Streaming ingestion of raw log lines into the typed edit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from thawline import defaults
from thawline.operators.cleaning import normalize_bot_names, filter_article_namespace
from thawline.operators.joins import flag_ids
from thawline.sources import feeds
from thawline.streaming.base import StreamJob


class IngestStream(StreamJob):
    """Keeps the latest record per edit ID, flagged `usable` if a registered, non-bot user edited an article.

    Malformed lines are written to the `quarantine` table.
    """

    keys = {"edits": ["rev_id"], "quarantine": ["line_id"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        articles: DataFrame,
        bot_names: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self._articles = articles
        self._bot_names = bot_names

    def changes(self, source: DataFrame) -> DataFrame:
        # The state store holds each edit's latest line, so a late-arriving line cannot overwrite a newer
        # one, and the stored table is never read. Malformed lines have no edit ID, so they are keyed by line ID.
        is_malformed = col("status") != feeds.OK
        parsed_df = feeds.parse_revisions(source, feeds.KEYED_LAYOUT)
        pruned_df = parsed_df.withColumns(
            {name: when(is_malformed, col(name)) for name in ("file_name", "raw_line")}
        )
        grouped_lines = pruned_df.groupBy(
            col("rev_id").alias("edit"),
            when(is_malformed, col("line_id")).alias("stray"),
        )
        return grouped_lines.agg(
            max_by(struct(*pruned_df.columns), "line_id").alias("line")
        ).select("line.*")

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        lines = self._hold(batch_df)
        edits = flag_ids(
            feeds.get_valid_records(lines),
            normalize_bot_names(self._bot_names),
            "user_name",
            "by_bot",
        )
        edits = flag_ids(
            edits, filter_article_namespace(self._articles), "doc_id", "on_article"
        )
        is_usable = (
            (col("user_id") != defaults.ANONYMOUS_USER)
            & ~col("by_bot")
            & col("on_article")
        )
        edits = edits.select(
            "rev_id", "doc_id", "user_id", "user_name", is_usable.alias("usable")
        )
        return {"edits": edits, "quarantine": feeds.rejected(lines)}

    def result(self) -> DataFrame:
        return self.store.read("edits")
