"""Newcomers' recommendations, refreshed as their replies arrive or change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from thawline import defaults
from thawline.operators.answers import replies_to_answers, reply_rejection_reason
from thawline.operators.factors import get_vector_size
from thawline.operators.questions import topic_poles
from thawline.operators.scoring import DocBlocks
from thawline.sources.scratch import materialize
from thawline.streaming.base import StreamJob


class NewcomerStream(StreamJob):
    """Maintains each newcomer's top `k` docs, excluding those shown in the questions that they answered.

    The state store holds each user's latest reply to each question, so a micro-batch looks up and ranks
    only its own users, and reads no stored table. Rejected replies are written to the `set_aside` table.
    """

    keys = {"replies": ["user_id"], "lists": ["user_id"], "set_aside": ["reply_id"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factors: DataFrame,
        k: int = defaults.LIST_LENGTH,
    ) -> None:
        super().__init__(spark, folder)
        self._docs, self._k = DocBlocks.exact(factors), k
        self._n_questions = get_vector_size(factors)
        self._shown = topic_poles(factors).select(
            col("topic").alias("question"), "doc_id"
        )

    def changes(self, source: DataFrame) -> DataFrame:
        validated_df = source.withColumn(
            "fault", reply_rejection_reason(self._n_questions)
        )
        if not self._n_questions:
            return validated_df
        reply = struct("question", "replied_at", "reply_id", "rating")
        latest_per_question = array(
            *(
                F.max(when(col("question") == question, reply))
                for question in range(self._n_questions)
            )
        )
        replies_by_user = (
            validated_df.filter(isnull("fault"))
            .groupBy("user_id")
            .agg(latest_per_question.alias("latest"))
        )
        latest_replies = replies_by_user.select(
            "user_id", inline(array_compact("latest"))
        )
        return validated_df.filter(isnotnull("fault")).unionByName(
            latest_replies, allowMissingColumns=True
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        replies = self._hold(batch_df)
        latest_replies = replies.filter(isnull("fault")).drop("fault")
        rejected_replies = replies.filter(isnotnull("fault")).distinct()
        return {
            "replies": latest_replies,
            "lists": self._lists(latest_replies),
            "set_aside": rejected_replies,
        }

    def result(self) -> DataFrame:
        return self.store.read("lists").select("user_id", inline("docs"))

    def _lists(self, latest_replies: DataFrame) -> DataFrame:
        """Return one row per user, even with no recommendations left, so that the upsert replaces their old list."""
        shown_docs = latest_replies.join(self._shown, "question")
        ranking = self._docs.search(
            materialize(replies_to_answers(latest_replies, self._n_questions)),
            self._k,
            excluded=shown_docs,
        )
        sorted_docs = sort_array(collect_list(struct("pos", "doc_id", "score")))
        recommendations = ranking.groupBy("user_id").agg(sorted_docs.alias("docs"))
        return (
            latest_replies.select("user_id")
            .distinct()
            .join(recommendations, "user_id", "left")
        )
