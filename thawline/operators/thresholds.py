"""Filter users and docs by activity thresholds."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from thawline import defaults
from thawline.operators.activity import (
    DOC,
    USER,
    activity,
    to_bidirectional_edges,
    filter_by_kind,
)
from thawline.operators.components import connected_components
from thawline.operators.joins import anti_join_ids, join_by_key, semi_join_ids
from thawline.operators.ordering import exact, global_rank
from thawline.sources.scratch import LoopState, frees_unread_tables, materialize
from thawline.sources.tables import create_local_dataframe

# K-core peeling is considered slow if the number of removals per pass has not halved over this many passes.
_SLOW_PASSES = 3

_MEMBER_KEYS = ("setting", "kind", "id")


@dataclass(frozen=True)
class ActivityThresholds:
    """Minimum activity for users and docs. A minimum of 0 disables that threshold.

    Each threshold applies to edits, or to distinct partners if its `*_distinct` flag is set.
    """

    user_min: int = defaults.MIN_USER_EDITS
    doc_min: int = defaults.MIN_DOC_EDITS
    user_distinct: bool = False
    doc_distinct: bool = False

    def __post_init__(self) -> None:
        if self.user_min < 0 or self.doc_min < 0:
            raise ValueError(f"activity minimums cannot be negative: {self}")

    def are_met(self) -> Column:
        """Return whether a (`kind`, `edits`, `partners`) row meets its threshold."""
        return self.measure() >= self.minimum()

    def measure(self) -> Column:
        """Return the activity metric that applies to a (`kind`, `edits`, `partners`) row."""
        return when(
            col("kind") == USER, _activity_column(self.user_distinct)
        ).otherwise(_activity_column(self.doc_distinct))

    def minimum(self) -> Column:
        """Return the minimum `measure` required for a row's `kind`."""
        return when(col("kind") == USER, self.user_min).otherwise(self.doc_min)


def _activity_column(distinct: bool) -> Column:
    return col("partners" if distinct else "edits")


def filter_min_activity(
    cells: DataFrame, key: str, minimum: int, *, distinct: bool = False
) -> DataFrame:
    """Keep the cells of users or docs (`key`) with at least `minimum` edits, or distinct partners."""
    return semi_join_ids(
        cells, activity(cells, key).filter(_activity_column(distinct) >= minimum), key
    )


def filter_max_activity(
    cells: DataFrame, key: str, maximum: int, *, distinct: bool = True
) -> DataFrame:
    """Drop the cells of keys with more than `maximum` distinct partners, or edits, to remove unlisted bots."""
    outliers = materialize(
        activity(cells, key).filter(_activity_column(distinct) > maximum)
    )
    return cells if outliers.isEmpty() else anti_join_ids(cells, outliers, key)


def get_top_percentile_docs(
    doc_edits: DataFrame, percentile: float = defaults.DOC_PERCENTILE
) -> DataFrame:
    """Return docs whose zero-based `doc_rank`, by ascending edits and id, is at least `percentile` of the doc count."""
    if not 0 <= percentile <= 1:
        raise ValueError(f"the percentile must lie between 0 and 1, not {percentile}")
    ranked = global_rank(
        doc_edits.select("doc_id", "edits"), ["edits", "doc_id"], "doc_rank"
    )
    return ranked.filter(
        col("doc_rank") >= math.ceil(exact(percentile) * ranked.count())
    ).drop("edits")


def filter_top_percentile(
    revisions: DataFrame, percentile: float = defaults.DOC_PERCENTILE
) -> DataFrame:
    """Keep the revisions of the docs selected by `get_top_percentile_docs`, adding their `doc_rank`."""
    doc_edits = revisions.groupBy("doc_id").agg(F.count("*").alias("edits"))
    return join_by_key(
        revisions, get_top_percentile_docs(doc_edits, percentile), "doc_id"
    )


@frees_unread_tables
def core_members(cells: DataFrame, settings: Sequence[ActivityThresholds]) -> DataFrame:
    """Compute the k-core by iteratively removing users and docs until all remaining ones meet their thresholds.

    Returns (`setting`, `kind`, `id`, `edits`, `partners`), with the activity inside the core, for
    each index in `settings`. The cells are scanned once per pass, so pass a materialized table.

    Each pass subtracts the cells of newly removed members from their partners' counts. Most removals happen
    in the first pass, so the cells are filtered once after it. From then on only counts are rewritten.
    Removals usually taper off within a few passes. If they do not, they are cascading along chains of
    members, and a single pass removes all such chains in full.
    """
    spark = cells.sparkSession
    meets_threshold = array(*(thresholds.are_met() for thresholds in settings))[
        col("setting")
    ]
    setting_idx = explode(sequence(lit(0), lit(len(settings) - 1))).alias("setting")
    member_state = LoopState(spark)
    removal_state = LoopState(spark)
    members = member_state.replace(
        activity(to_bidirectional_edges(cells, "edits"), "kind", "id").select(
            setting_idx, "*"
        )
    )
    removal_counts: list[int] = []
    for pass_idx in count():
        removed = removal_state.replace(
            members.filter(~meets_threshold).select(*_MEMBER_KEYS)
        )
        removal_counts.append(removed.count())
        if not removal_counts[-1]:
            return members
        if pass_idx == 1:
            cells = materialize(_filter_cells_by_members(cells, members))
        remaining = members.filter(meets_threshold)
        if (
            len(removal_counts) > _SLOW_PASSES
            and 2 * removal_counts[-1] > removal_counts[-1 - _SLOW_PASSES]
        ):
            removed = removal_state.replace(
                removed.union(_find_cascading_removals(cells, members, settings))
            )
            removal_counts = []
            remaining = join_by_key(remaining, removed, _MEMBER_KEYS, "anti")
        # Decrements for members that were already removed sum to a negative count, so the filter drops them again.
        members = member_state.replace(
            remaining.unionByName(partner_losses(cells, removed))
            .groupBy("setting", "kind", "id")
            .agg(F.sum("edits").alias("edits"), F.sum("partners").alias("partners"))
            .filter(col("partners") > 0)
        )


def partner_losses(cells: DataFrame, leavers: DataFrame) -> DataFrame:
    """Return the partner's count decrements for each cell of the removed members `leavers` (`setting`, `kind`, `id`).

    Materialize `leavers` first, so the planner can tell when it is small and avoid shuffling the cells.
    """

    def get_decrements(kind: str, partner_kind: str) -> DataFrame:
        return join_by_key(cells, filter_by_kind(leavers, kind), f"{kind}_id").select(
            "setting",
            lit(partner_kind).alias("kind"),
            col(f"{partner_kind}_id").alias("id"),
            (-col("edits")).alias("edits"),
            lit(-1).alias("partners"),
        )

    # Joining on a plain id is far cheaper than building bidirectional edges for all cells, since few of them match.
    return get_decrements(USER, DOC).union(get_decrements(DOC, USER))


def _find_cascading_removals(
    cells: DataFrame, members: DataFrame, settings: Sequence[ActivityThresholds]
) -> DataFrame:
    """Find members that still meet their threshold but are linked to a removed member by a path of critical edges.

    An edge (cell) is critical if neither endpoint meets its threshold without it. Members connected by such
    edges are removed together. Their connected components are found in a logarithmic number of passes over
    those edges alone.
    """

    def select_by_setting(get_column: Callable[[ActivityThresholds], Column]) -> Column:
        return array(*map(get_column, settings))[col("setting")]

    slack = select_by_setting(ActivityThresholds.measure) - select_by_setting(
        ActivityThresholds.minimum
    )
    # Members below their threshold sort first, so a component that contains any uses one as its id.
    vertex = struct((slack >= 0).alias("stays"), *_MEMBER_KEYS)
    at_risk = members.filter(
        slack < select_by_setting(ActivityThresholds.minimum)
    ).select(*_MEMBER_KEYS, slack.alias("spare"), vertex.alias("end"))
    users, docs = (
        filter_by_kind(at_risk, kind).withColumnRenamed("end", kind)
        for kind in (USER, DOC)
    )

    def filter_critical_edges(kind: str, edges: DataFrame) -> DataFrame:
        edge_activity = edges.withColumns({"kind": lit(kind), "partners": lit(1)})
        return edge_activity.filter(
            select_by_setting(ActivityThresholds.measure) > col("spare")
        ).drop("spare")

    critical_edges = filter_critical_edges(USER, join_by_key(cells, users, "user_id"))
    critical_edges = filter_critical_edges(
        DOC, join_by_key(critical_edges, docs, ["setting", "doc_id"])
    )
    components = connected_components(critical_edges.select(USER, DOC))
    return components.filter("id.stays AND NOT component_id.stays").select(
        *(f"id.{name}" for name in _MEMBER_KEYS)
    )


def _filter_cells_by_members(cells: DataFrame, members: DataFrame) -> DataFrame:
    return semi_join_ids(
        semi_join_ids(cells, filter_by_kind(members, DOC), "doc_id"),
        filter_by_kind(members, USER),
        "user_id",
    )


def filter_k_core(
    cells: DataFrame, minimums: ActivityThresholds = ActivityThresholds()
) -> DataFrame:
    """Return the largest subset of cells in which every user and doc meets its minimum. Pass a materialized table."""
    return _filter_cells_by_members(cells, core_members(cells, [minimums]))


def compute_k_core_sizes(
    cells: DataFrame, settings: Sequence[ActivityThresholds]
) -> DataFrame:
    """Count the users, docs, cells and edits in the k-core for each setting; zeros for an empty core."""
    is_user = col("kind") == USER
    sizes = (
        core_members(materialize(cells), settings)
        .groupBy("setting")
        .agg(
            count_if(is_user).alias("n_users"),
            count_if(~is_user).alias("n_docs"),
            F.sum(when(is_user, col("partners"))).alias("n_cells"),
            F.sum(when(is_user, col("edits"))).alias("edits"),
        )
    )
    settings_df = create_local_dataframe(
        cells.sparkSession,
        [
            (idx, thresholds.user_min, thresholds.doc_min)
            for idx, thresholds in enumerate(settings)
        ],
        "setting int, user_min int, doc_min int",
    )
    return settings_df.join(sizes, "setting", "left").drop("setting").fillna(0)
