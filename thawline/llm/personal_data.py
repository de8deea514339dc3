"""Personal data (PII) detection using bootstrapped contextual extraction.

Strict formats find the seeds: e-mail addresses, IP addresses, card and phone numbers. The words
around each mention are lexical patterns, and patterns and values form a bipartite graph. Bootstrapping
alternates between scoring patterns by their values and values by their patterns. For example,
"call me on 555 010 2233" is detected once "call me on" is known to precede phone numbers.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from thawline.llm.documents import DOCUMENT_KEY, text_key, join_findings
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import LoopState, frees_unread_tables, materialize

# Possessive quantifiers and lookbehinds do not affect the matches. They keep the scan linear and avoid stack overflows.
SEED_FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_FORMATS)
KINDS = (*SEED_KINDS, *(f"{kind}_like" for kind in SEED_KINDS))

# Candidate identifiers: seven or more grouped digits, or a token with a digit, @, _ or [at].
_IDENTIFIER_HINT_PATTERN = r"[0-9@_\[]"
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9_.@%+\-])(?:"
    r"\+?\(?[0-9](?:[\x20().\-]{0,2}[0-9]){6,}+[\p{L}0-9_@]*+"
    r"|(?=[\p{L}.%+\-]*+(?:[0-9@_]|\[at\]))[\p{L}0-9_@]++(?:(?:[.%+:\-]|\[at\]|\[dot\])[\p{L}0-9_@]++)*+)"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 60
_UNKNOWN_KIND = "unknown"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting context patterns.

    A pattern's confidence in a kind is `agreeing / (agreeing + conflict_weight * values of other
    kinds + unknown_weight * unknown values + doubt)`. It is computed over distinct values, so duplicate
    texts add no evidence. A discovered value's contribution to `agreeing` is its own confidence.

    Bootstrapping runs until a round finds no new values. `rounds` caps the iterations; 0 keeps only the seeds.
    """

    rounds: int | None = None
    min_confidence: float = 0.8
    conflict_weight: float = 2.0
    unknown_weight: float = 0.25
    doubt: float = 2.0

    def __post_init__(self) -> None:
        if (
            (self.rounds or 0) < 0
            or not 0.5 < self.min_confidence < 1
            or self.doubt <= 0
        ):
            raise ValueError("need rounds >= 0, 0.5 < min_confidence < 1 and doubt > 0")

    @property
    def least_support(self) -> int:
        """Lower bound on the number of values a pattern needs to reach `min_confidence`."""
        return int(self.doubt * self.min_confidence / (1 - self.min_confidence))


@frees_unread_tables
def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and `spans` for each row of `docs`. Spans are (start, end, kind, confidence), sorted by start.

    Seeds have a kind in `SEED_KINDS` and confidence 1. A discovered identifier has the kind
    `<seed kind>_like`, is marked wherever it occurs, and never overlaps a seed. Null and empty texts
    have no spans. Duplicate rows get the same spans, and ids may be null. Texts are never truncated.
    Confidence ties go to the kind that sorts last. Empty input returns no rows.
    """
    mentions = materialize(find_mentions(docs))
    discovered = discover_identifiers(mentions, settings).withColumn(
        "kind", concat("kind", lit("_like"))
    )
    seeds = mentions.filter(col("kind") != _UNKNOWN_KIND).withColumn(
        "confidence", lit(1.0)
    )
    discovered_mentions = join_by_key(
        mentions.filter(col("kind") == _UNKNOWN_KIND).drop("kind"), discovered, "value"
    )
    spans = sort_array(collect_list(struct("start", "end", "kind", "confidence")))
    return join_findings(
        docs,
        seeds.unionByName(discovered_mentions)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("spans")),
        "spans",
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and candidate identifiers with their `kind`, `start`, `end`, `value` and `patterns`."""
    texts = docs.select("doc_id", text_key(), "text").filter(
        col("text").rlike(_IDENTIFIER_HINT_PATTERN)
    )
    formats = SEED_FORMATS | {_UNKNOWN_KIND: _IDENTIFIER_PATTERN}
    scans = texts.select(
        *DOCUMENT_KEY,
        inline(array(*(_scan_format(kind, regex) for kind, regex in formats.items()))),
    )
    gaps = col("gaps")
    matches = transform(
        "matches",
        lambda match, index: struct(
            index.alias("number"),
            match.alias("match"),
            (length(gaps[index]) + length(match)).alias("advance"),
            F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )
    match_rows = (
        scans.select(*DOCUMENT_KEY, "kind", inline(matches))
        .distinct()
        .repartition(*DOCUMENT_KEY)
    )

    cumulative_window = (
        Window.partitionBy(*DOCUMENT_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = match_rows.withColumn(
        "end", F.sum("advance").over(cumulative_window).cast("int")
    )
    valid_matches = with_offsets.withColumn(
        "start", col("end") - length("match")
    ).filter(_is_valid_match(col("kind"), col("match")))

    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    is_seed = col("kind") != _UNKNOWN_KIND
    overlaps_previous_seed = F.max(when(is_seed, col("end"))).over(
        doc_window.orderBy("start")
    ) > col("start")
    overlaps_next_seed = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    ) < col("end")
    mentions = valid_matches.withColumn(
        "stays",
        is_seed | ~coalesce(overlaps_previous_seed | overlaps_next_seed, lit(False)),
    ).filter("stays")
    patterns = _extract_context_patterns(col("before"), col("after")).alias("patterns")
    return mentions.select(
        *DOCUMENT_KEY, "kind", "start", "end", lower("match").alias("value"), patterns
    )


def discover_identifiers(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return `value`, `kind` and `confidence` for non-seed values that occur in high-confidence patterns."""
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    pattern_support = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    graph = materialize(
        join_by_key(
            edges,
            pattern_support.filter(col("n_values") >= settings.least_support),
            "pattern",
        )
    )

    seeds = (
        mentions.filter(col("kind") != _UNKNOWN_KIND)
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    state = LoopState(mentions.sparkSession)
    known_values = state.replace(
        seeds.withColumns({"confidence": lit(1.0), "round": lit(0)})
    )
    for round_number in islice(count(1), settings.rounds):
        trusted_patterns = score_patterns(graph, known_values, settings).filter(
            col("confidence") >= settings.min_confidence
        )
        extracted = join_by_key(
            join_by_key(graph, trusted_patterns, "pattern"),
            known_values.select("value"),
            "value",
            "anti",
        )
        # A mention's patterns overlap and are not independent evidence, so use only the highest confidence.
        best_matches = extracted.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        known_values = state.replace(
            known_values.unionByName(
                best_matches.select("value", "best.*", lit(round_number).alias("round"))
            )
        )
        if known_values.filter(col("round") == round_number).isEmpty():
            break
    return known_values.filter(col("round") > 0).drop("round")


def score_patterns(
    graph: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Compute each pattern's top `kind` and its `confidence` from edges (`pattern`, `value`, `n_values`)."""
    votes = join_by_key(graph, known_values, "value").groupBy(
        "pattern", "n_values", "kind"
    )
    votes = votes.agg(F.sum("confidence").alias("agreeing"), F.count("*").alias("n"))
    pattern_stats = votes.groupBy("pattern", "n_values").agg(
        F.max(struct("agreeing", "n", "kind")).alias("lead"),
        F.sum("n").alias("n_known"),
    )
    n_conflicts = col("n_known") - col("lead.n")
    n_unknown = col("n_values") - col("n_known")
    penalty = (
        settings.conflict_weight * n_conflicts
        + settings.unknown_weight * n_unknown
        + settings.doubt
    )
    agreement = col("lead.agreeing")
    return pattern_stats.select(
        "pattern", "lead.kind", (agreement / (agreement + penalty)).alias("confidence")
    )


def _scan_format(kind: str, regex: str) -> Column:
    """Extract regex matches and the gaps around them. Their cumulative lengths give the match offsets."""
    text = (
        when(col("text").contains("@"), col("text")) if kind == "email" else col("text")
    )
    matches = regexp_extract_all(text, lit(regex), 0)
    gaps = split(text, regex)
    return struct(lit(kind).alias("kind"), matches.alias("matches"), gaps.alias("gaps"))


def _is_valid_match(kind: Column, match: Column) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == _UNKNOWN_KIND, length(match) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(position: Column) -> Column:
        value = substring(digits, -position, 1).try_cast("int") * (2 - position % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            sequence(lit(1), length(digits)),
            lit(0),
            lambda acc, position: acc + checksum_term(position),
        )
        % 10
        == 0
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from up to three tokens before a mention, two after, or one on each side. A tab marks the mention."""
    token_regex = lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")
    left, right = (
        regexp_extract_all(lower(side), token_regex, 0) for side in (before, after)
    )

    def build_pattern(n_left: int, n_right: int) -> Column:
        words = concat(
            F.slice(left, -max(n_left, 1), n_left),
            array(lit("\t")),
            F.slice(right, 1, n_right),
        )
        return when(
            (size(left) >= n_left) & (size(right) >= n_right), array_join(words, " ")
        )

    context_sizes = (1, 0), (2, 0), (3, 0), (1, 1), (0, 2)
    return F.filter(
        array(*(build_pattern(*sizes) for sizes in context_sizes)),
        lambda pattern: pattern.rlike(r"\p{L}"),
    )
