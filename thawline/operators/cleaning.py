"""Filters that remove bots, non-articles, lists and dated pages from the edit log.

These edits carry little signal about user interests and would dominate the topics.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from thawline import defaults
from thawline.functions.text import (
    clean_title,
    is_dated,
    is_list_like,
    month_start,
    trim_whitespace,
)
from thawline.operators.joins import anti_join_ids, flag_ids, join_by_key, semi_join_ids
from thawline.sources.scratch import materialize

CATALOGUE_RULES = ("off", "listed", "ns0")


@dataclass(frozen=True)
class PageRules:
    """Page-level rules for filtering edits.

    `catalogue` keeps every page ('off'), the catalogued ones ('listed') or those in the article
    namespace ('ns0'). A page that is not catalogued, or has no title, passes both title rules.
    """

    catalogue: str = "ns0"
    drop_lists: bool = True
    drop_dated: bool = True

    def __post_init__(self) -> None:
        if self.catalogue not in CATALOGUE_RULES:
            raise ValueError(
                f"catalogue must be one of {CATALOGUE_RULES}, not {self.catalogue!r}"
            )

    def are_met(self) -> Column:
        """Return a predicate that is true for `classify_titles` rows that pass the rules."""
        is_article = col("ns").eqNullSafe(defaults.ARTICLE_NAMESPACE) | lit(
            self.catalogue != "ns0"
        )
        return (
            is_article
            & ~(col("list_like") & lit(self.drop_lists))
            & ~(col("dated") & lit(self.drop_dated))
        )


def edit_id() -> Column:
    """Return `rev_id` as a deduplication key. Nulls raise an error, since they would collapse into one edit."""
    return coalesce(
        "rev_id", raise_error("the edit log needs a rev_id in every row")
    ).alias("rev_id")


def edit_month() -> Column:
    """Truncate `rev_ts` to the start of its `month`. Nulls raise an error, since they would collapse into one month."""
    return coalesce(
        month_start("rev_ts"), raise_error("the edit log needs a rev_ts in every row")
    ).alias("month")


def titles(articles: DataFrame) -> DataFrame:
    """Strip surrounding whitespace and quotes from the catalogue's titles."""
    return articles.withColumn("title", clean_title("title"))


def with_titles(df: DataFrame, articles: DataFrame) -> DataFrame:
    """Add each doc's cleaned `title`, or null if the doc is not in the catalogue."""
    return join_by_key(df, titles(articles).select("doc_id", "title"), "doc_id", "left")


def classify_titles(articles: DataFrame) -> DataFrame:
    """Clean the catalogue's titles and add the flags `list_like` and `dated`."""
    title = col("title")
    return titles(articles).withColumns(
        {"list_like": is_list_like(title), "dated": is_dated(title)}
    )


def normalize_bot_names(bot_names: DataFrame) -> DataFrame:
    """Trim whitespace from bot names, preserving case, inner spaces and Unicode form."""
    return bot_names.select(trim_whitespace("user_name").alias("user_name"))


def drop_bots(revisions: DataFrame, bot_names: DataFrame) -> DataFrame:
    """Drop edits whose user name is in the bot list. Edits without a user name are kept."""
    return anti_join_ids(revisions, normalize_bot_names(bot_names), "user_name")


def drop_anonymous(edits: DataFrame) -> DataFrame:
    """Keep edits by registered users, dropping the shared anonymous id and hidden (null) ids."""
    return edits.filter(col("user_id") != defaults.ANONYMOUS_USER)


def filter_article_namespace(articles: DataFrame) -> DataFrame:
    """Filter the catalogue to the article namespace and apply `classify_titles`."""
    return classify_titles(articles.filter(col("ns") == defaults.ARTICLE_NAMESPACE))


def filter_article_edits(edits: DataFrame, articles: DataFrame) -> DataFrame:
    """Keep edits to the pages returned by `filter_article_namespace`."""
    return semi_join_ids(edits, filter_article_namespace(articles), "doc_id")


def filter_by_page_rules(
    edits: DataFrame, articles: DataFrame, rules: PageRules
) -> DataFrame:
    """Keep edits to pages that pass `rules`, using a single join."""
    pages = classify_titles(articles)
    if rules.catalogue == "off":
        return anti_join_ids(edits, pages.filter(~rules.are_met()), "doc_id")
    return semi_join_ids(edits, pages.filter(rules.are_met()), "doc_id")


def drop_list_titles(edits: DataFrame, articles: DataFrame) -> DataFrame:
    """Drop edits to pages with list-like titles."""
    return anti_join_ids(edits, classify_titles(articles).filter("list_like"), "doc_id")


def drop_dated_titles(edits: DataFrame, articles: DataFrame) -> DataFrame:
    """Drop edits to pages whose title refers to a year or a date."""
    return anti_join_ids(edits, classify_titles(articles).filter("dated"), "doc_id")


def interaction_matrix(
    revisions: DataFrame, *, keep_anonymous: bool = False
) -> DataFrame:
    """Count edit log rows per user and doc. Hidden users (null `user_id`) are always excluded."""
    filtered = (
        revisions.filter(isnotnull("user_id"))
        if keep_anonymous
        else drop_anonymous(revisions)
    )
    return filtered.groupBy("user_id", "doc_id").agg(count("*").alias("edits"))


def clean_edits(
    revisions: DataFrame,
    *,
    articles: DataFrame | None = None,
    bot_names: DataFrame | None = None,
    rules: PageRules = PageRules(),
    discard_docs: DataFrame | None = None,
    discard_users: DataFrame | None = None,
) -> DataFrame:
    """Build the interaction matrix, applying each filter whose table is provided. The anonymous user is kept.

    Only the bot filter needs individual edits, so the log is aggregated before the other joins.
    """
    if bot_names is not None:
        revisions = drop_bots(revisions, bot_names)
    interactions = interaction_matrix(revisions, keep_anonymous=True)
    if articles is not None:
        interactions = filter_by_page_rules(interactions, articles, rules)
    if discard_docs is not None:
        interactions = anti_join_ids(interactions, discard_docs, "doc_id")
    if discard_users is not None:
        interactions = anti_join_ids(interactions, discard_users, "user_id")
    return interactions


def label_edit_outcomes(
    revisions: DataFrame,
    articles: DataFrame,
    bot_names: DataFrame,
    discard_docs: DataFrame,
    discard_users: DataFrame,
) -> DataFrame:
    """Label each edit (`user_id`, `doc_id`) with its `outcome`: the first rule that rejects it, or 'kept'."""
    edits = flag_ids(revisions, normalize_bot_names(bot_names), "user_name", "bot")
    edits = join_by_key(edits, filter_article_namespace(articles), "doc_id", "left")
    edits = flag_ids(edits, discard_docs, "doc_id", "discarded_doc")
    edits = flag_ids(edits, discard_users, "user_id", "discarded_user")
    outcome = (
        when(isnull("user_id"), "hidden_user")
        .when(col("bot"), "bot")
        .when(isnull("ns"), "not_article")
        .when(col("list_like"), "list_title")
        .when(col("dated"), "dated_title")
        .when(col("discarded_doc"), "discarded_doc")
        .when(col("discarded_user"), "discarded_user")
        .when(col("user_id") == defaults.ANONYMOUS_USER, "anonymous")
        .otherwise("kept")
    )
    return edits.select("user_id", "doc_id", outcome.alias("outcome"))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count edits, distinct users and distinct docs per outcome."""
    return outcomes.groupBy("outcome").agg(
        count("*").alias("edits"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("doc_id").alias("n_docs"),
    )


def sweep_page_rules(
    interactions: DataFrame, articles: DataFrame, candidates: Sequence[PageRules]
) -> DataFrame:
    """Count the edits, users, docs and matrix cells retained by each of up to 63 `candidates` in a single pass.

    Each interaction gets a bitmask with one bit per candidate. A candidate retains a user or doc if it
    retains any of its interactions.
    """
    if not 1 <= len(candidates) <= 63:
        raise ValueError("a sweep takes 1 to 63 candidates")
    mask = sum(
        rules.are_met().cast("long") * (1 << bit)
        for bit, rules in enumerate(candidates)
    )
    uncatalogued_mask = sum(
        1 << bit for bit, rules in enumerate(candidates) if rules.catalogue == "off"
    )
    flagged = join_by_key(
        interactions,
        classify_titles(articles).select("doc_id", mask.alias("bits")),
        "doc_id",
        "left",
    )
    flagged = materialize(
        flagged.withColumn("bits", coalesce("bits", lit(uncatalogued_mask)))
    )
    counts = flagged.groupBy("bits").agg(
        F.sum("edits").alias("edits"), count("*").alias("n_cells")
    )
    for key, name in ("user_id", "n_users"), ("doc_id", "n_docs"):
        id_counts = (
            flagged.groupBy(key)
            .agg(bit_or("bits").alias("bits"))
            .groupBy("bits")
            .agg(count("*").alias(name))
        )
        counts = counts.unionByName(id_counts, allowMissingColumns=True)

    def summarize_candidate(bit: int, rules: PageRules) -> Column:
        labels = (lit(value).alias(name) for name, value in asdict(rules).items())
        metrics = {
            name: col(name) * getbit("bits", lit(bit))
            for name in ("edits", "n_users", "n_docs", "n_cells")
        }
        return struct(
            *labels,
            *(
                zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ),
        )

    summaries = array(
        *(summarize_candidate(bit, rules) for bit, rules in enumerate(candidates))
    )
    return counts.agg(summaries.alias("rows")).select(inline("rows"))


def classify_bot_accounts(revisions: DataFrame, bot_names: DataFrame) -> DataFrame:
    """Count `bot_edits` and `kept_edits` per non-null user id, and classify each as 'kept', 'removed' or 'partial'."""
    edits = flag_ids(
        revisions.filter(isnotnull("user_id")),
        normalize_bot_names(bot_names),
        "user_name",
        "bot",
    )
    bot_edits = count_if("bot")
    kept_edits = count_if(~col("bot"))
    status = (
        when(bot_edits == 0, "kept")
        .when(kept_edits == 0, "removed")
        .otherwise("partial")
    )
    return edits.groupBy("user_id").agg(
        bot_edits.alias("bot_edits"),
        kept_edits.alias("kept_edits"),
        status.alias("status"),
    )


def bot_list_report(revisions: DataFrame, bot_names: DataFrame) -> DataFrame:
    """Count the edits, docs and accounts matched by each bot name. Unmatched names get zero counts."""
    names = normalize_bot_names(bot_names).filter(col("user_name") != "").distinct()
    matches = (
        semi_join_ids(revisions, names, "user_name")
        .groupBy("user_name")
        .agg(
            count("*").alias("edits"),
            count_distinct("doc_id").alias("n_docs"),
            count_distinct("user_id").alias("n_accounts"),
        )
    )
    return (
        names.join(matches, "user_name", "left")
        .fillna(0)
        .withColumnRenamed("user_name", "bot_name")
    )
