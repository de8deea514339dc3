"""Streaming aggregations over the edit log.

Edits can arrive arbitrarily late and any number of times, so there is no watermark: the state
store retains every edit ID, along with the running counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from thawline import defaults
from thawline.functions.arrow import distinct_within_batches
from thawline.functions.text import month_label
from thawline.functions.vectors import vector_sum
from thawline.operators.activity import to_bidirectional_edges
from thawline.operators.cleaning import (
    drop_anonymous,
    drop_bots,
    edit_id,
    edit_month,
    filter_article_edits,
)
from thawline.operators.factors import get_vector_size, round_factors
from thawline.operators.ordering import top_per_group
from thawline.sources.scratch import materialize_with_partitioning
from thawline.streaming.base import StreamJob

_HOT_KEY_FRACTION = 0.01
_SALTED_DOC_KEY = ["doc_id", "salt"]


def _deduplicate_edits(revisions: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns of registered editors' edits, deduplicated by `rev_id` on first arrival."""
    return _deduplicate_stream(
        drop_anonymous(revisions).select(edit_id(), *columns), ["rev_id"]
    )


def _deduplicate_stream(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream. This shuffles every row, so deduplicate each Arrow batch first to reduce hot-key skew."""
    return df.mapInArrow(distinct_within_batches, df.schema).dropDuplicates(key_columns)


class ActivityStream(StreamJob):
    """Maintains exact edit and distinct partner counts for every user and doc, with an `active` flag."""

    keys = {"activity": ["kind", "id"]}

    def __init__(
        self, spark: SparkSession, folder: str, min_edits: int = defaults.MIN_USER_EDITS
    ) -> None:
        super().__init__(spark, folder)
        self._min_edits = min_edits

    def changes(self, source: DataFrame) -> DataFrame:
        # Counting deduplicated user-doc pairs keeps a user's partners as separate state rows, not as one growing set.
        distinct_pairs = _deduplicate_stream(
            drop_anonymous(source).select("user_id", "doc_id"), ["user_id", "doc_id"]
        )
        events = to_bidirectional_edges(
            _deduplicate_edits(source, "user_id", "doc_id"), lit(True).alias("is_edit")
        ).unionByName(
            to_bidirectional_edges(distinct_pairs, lit(False).alias("is_edit"))
        )
        counts = events.groupBy("kind", "id").agg(
            count_if("is_edit").alias("edits"),
            count_if(~col("is_edit")).alias("partners"),
        )
        return counts.withColumn("active", col("edits") >= self._min_edits)

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"activity": batch_df}

    def result(self) -> DataFrame:
        return self.store.read("activity")


class MatrixStream(StreamJob):
    """Maintains the edit matrix of registered, non-bot users and articles, with each cell's `last_rev_id`."""

    keys = {"matrix": ["user_id", "doc_id"]}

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
        edits = _deduplicate_edits(
            drop_bots(source, self._bot_names), "user_id", "doc_id"
        )
        return edits.groupBy("user_id", "doc_id").agg(
            count("*").alias("edits"), F.max("rev_id").alias("last_rev_id")
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        # Join the articles table here, where edits are already aggregated and AQE can split a hot doc's partition.
        return {"matrix": filter_article_edits(self._hold(batch_df), self._articles)}

    def result(self) -> DataFrame:
        return self.store.read("matrix")


class MonthlyPopularityStream(StreamJob):
    """Maintains each month's `k` most edited docs, updating the rankings when late edits arrive."""

    keys = {"rankings": ["edit_month"]}

    def __init__(
        self, spark: SparkSession, folder: str, k: int = max(defaults.CUTOFFS)
    ) -> None:
        super().__init__(spark, folder)
        self._k = k

    def changes(self, source: DataFrame) -> DataFrame:
        counts = (
            _deduplicate_edits(source, "doc_id", "rev_ts")
            .groupBy(edit_month(), "doc_id")
            .count()
        )
        return counts.select(
            month_label("month").alias("edit_month"),
            "doc_id",
            col("count").alias("edits"),
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        # Counts only increase, so a month's new top k must come from its previous top k and the updated docs.
        candidates = batch_df
        if self.store.has("rankings"):
            batch_df = self._hold(batch_df)
            previous_top_k = self.result().join(
                batch_df.select("edit_month").distinct(), "edit_month", "semi"
            )
            combined_df = batch_df.unionByName(previous_top_k.drop("pop_rank"))
            candidates = combined_df.groupBy("edit_month", "doc_id").agg(
                F.max("edits").alias("edits")
            )
        ranked_df = top_per_group(
            candidates, ["edit_month"], [desc("edits"), "doc_id"], self._k, "pop_rank"
        )
        return {
            "rankings": ranked_df.select("edit_month", "pop_rank", "doc_id", "edits")
        }

    def result(self) -> DataFrame:
        return self.store.read("rankings")


class TopicAnswersStream(StreamJob):
    """Maintains every editor's projection onto all topics. The result reports the topic with the largest magnitude.

    The state store holds the running sums, so a micro-batch never reads the stored projections. The
    vectors are partitioned and sorted by the join key once, so the join does not shuffle them again.

    Streaming joins have no adaptive skew handling, so docs with over `_HOT_KEY_FRACTION` of `historical_edits`
    are salted. Salting does not affect the sums, so the hot keys can be recomputed on every restart.
    """

    keys = {"projections": ["user_id"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factors: DataFrame,
        historical_edits: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._dims = get_vector_size(factors)
        hot_doc_ids = (
            []
            if historical_edits is None
            else historical_edits.freqItems(["doc_id"], _HOT_KEY_FRACTION).first()[0]
        )
        self._n_salts = when(col("doc_id").isin(hot_doc_ids), n_partitions).otherwise(1)
        salted_factors = factors.select(
            "doc_id", "vec", explode(sequence(lit(0), self._n_salts - 1)).alias("salt")
        )
        self._factors = materialize_with_partitioning(
            salted_factors.repartition(
                n_partitions, *_SALTED_DOC_KEY
            ).sortWithinPartitions(*_SALTED_DOC_KEY)
        )

    def with_vectors(self, edits: DataFrame) -> DataFrame:
        """Join each edit to its doc's `vec`, dropping edits whose doc has no vector."""
        return edits.withColumn("salt", pmod(F.hash("rev_id"), self._n_salts)).join(
            self._factors, _SALTED_DOC_KEY
        )

    def changes(self, source: DataFrame) -> DataFrame:
        edit_vectors = self.with_vectors(
            _deduplicate_edits(source, "user_id", "doc_id")
        )
        projection = vector_sum("vec", self._dims).cast("array<double>")
        return edit_vectors.groupBy("user_id").agg(
            count("*").alias("edits"), projection.alias("vec")
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"projections": batch_df}

    def result(self) -> DataFrame:
        magnitudes = transform("vec", F.abs)
        dominant_topic = (array_position(magnitudes, array_max(magnitudes)) - 1).cast(
            "int"
        )
        users = round_factors(self.store.read("projections")).withColumn(
            "topic", dominant_topic
        )
        return users.select(
            "user_id", "edits", "topic", get("vec", "topic").alias("projection")
        )
