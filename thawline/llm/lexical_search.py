"""Ranked lexical search using an Aho-Corasick scan instead of a document index.

The terms of all query items are compiled into one automaton, each wrapped in delimiters so that only whole
terms match. The automaton is broadcast and counts terms directly in the texts. Matches are mapped to the
items containing each term, and each task emits only its top documents per item. Neither texts nor
counts are shuffled.
"""

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    zeroifnull,
)

from thawline.functions.arrow import run_starts, get_string_buffers, to_binary_array
from thawline.functions.selection import best_per_row
from thawline.functions.workers import broadcast
from thawline.llm.batches import split_batches_by_bytes, iter_bounded_slices
from thawline.llm.documents import text_or_empty
from thawline.operators.factors import sum_over_batches
from thawline.operators.joins import join_by_key
from thawline.operators.ordering import global_rank, top_per_group
from thawline.sources.scratch import frees_unread_tables, materialize
from thawline.sources.tables import create_local_dataframe

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Map every byte between terms to the space delimiter. Non-ASCII bytes are always part of a term.
_CASE_FOLD_TABLE = b"".join(
    bytes([byte]).lower() if re.match(TERM_PATTERN, chr(byte)) else b" "
    for byte in range(256)
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The ahocorasick library recurses over a term's characters, so long terms are hashed in both queries and documents.
_LONG_TERM = re.compile(rb"(?<= )[^ ]{256,}")

_TERM_COUNT_DTYPE = np.dtype([("term", "i4"), ("tf", "i4")])
_TOP_HITS_SCHEMA = "item_id long, doc_id long, score long"
_BYTES_PER_TERM = 8
_BYTES_AT_ONCE, _SCORES_AT_ONCE = 1 << 20, 1 << 21


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. k1 is in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"need k1_tenths >= 0 and 0 <= b_percent <= 100: {self}")

    def weights(self, frequencies: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequencies, in thousandths."""
        ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampings(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return k1 times each document's length norm, in thousandths. The intermediate product may exceed 64 bits."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


@frees_unread_tables
def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    ranking: Bm25 = Bm25(),
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Return the top `k` documents per query item (`item_id`, `text`) as (`item_id`, `rank`, `doc_id`, `score`).

    Terms are matches of `TERM_PATTERN` with ASCII letters lowercased, and are deduplicated within each item.
    Only positive scores are returned. Ties are broken by ascending `doc_id`, nulls last.

    Null and empty texts have no terms: such documents are excluded from corpus statistics, and such items
    return no rows. If either input is empty, so is the result. Texts are never truncated. Duplicate rows in
    `docs` count as separate documents. Rows of `items` with the same ID, including null, form a single item.

    Items are processed in blocks, with one scan per block. A block's terms take at most `block_bytes` plus
    the size of the largest item's terms, which bounds the broadcast size.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    block_hits = [
        _search_block(texts, block.toArrow(), k, ranking)
        for block in _split_item_blocks(items, block_bytes)
    ]
    candidates = reduce(
        DataFrame.union,
        block_hits,
        create_local_dataframe(docs.sparkSession, [], _TOP_HITS_SCHEMA),
    )
    return _rank_top_hits(candidates, k).select("item_id", "rank", "doc_id", "score")


class TermScanner:
    """Counts occurrences of a fixed set of terms using an Aho-Corasick automaton."""

    def __init__(self, terms: list[bytes]) -> None:
        delimited_terms = [b" %b " % term for term in terms]
        self._n_terms = len(terms)
        self._has_long_terms = any(map(_LONG_TERM.search, delimited_terms))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(delimited_terms):
            self._automaton.add_word(_hash_long_terms(term).decode("latin-1"), term_id)
        self._automaton.make_automaton()

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total term count and packed (`term`, `tf`) records for its matched terms."""
        folded = [b" " + text.translate(_CASE_FOLD_TABLE) for text in texts]
        folded = [*map(_hash_long_terms, folded)] if self._has_long_terms else folded
        offsets = np.cumsum([0, *map(len, folded)])
        content = b"".join([*folded, b" "])
        is_delimiter = np.frombuffer(content, np.uint8) == ord(" ")
        lengths = np.diff(
            np.searchsorted(
                np.flatnonzero(is_delimiter[:-1] & ~is_delimiter[1:]), offsets
            )
        )

        partial_counts = [
            np.unique_counts(
                (np.searchsorted(offsets, ends) - 1) * self._n_terms + term_ids
            )
            for ends, term_ids in self._matches(content)
        ]
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        rows, term_ids = np.divmod(keys[order[starts]], self._n_terms)
        records = np.rec.fromarrays(
            [term_ids, np.add.reduceat(counts[order], starts)], _TERM_COUNT_DTYPE
        )
        return lengths, to_binary_array(
            records,
            np.searchsorted(rows, range(len(texts) + 1)) * _TERM_COUNT_DTYPE.itemsize,
        )

    def _matches(self, content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and term IDs of all matches, one chunk at a time. Adjacent chunks share a delimiter."""
        start, last = 0, len(content) - 1
        while start < last:
            end = content.index(b" ", min(start + _BYTES_AT_ONCE, last))
            matches = self._automaton.iter(content[start : end + 1].decode("latin-1"))
            ends, term_ids = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            yield start + ends, term_ids
            start = end


@dataclass(frozen=True)
class _Scorer:
    """Corpus statistics and an inverted index: term `t` maps to items `holders[first_holder[t]:first_holder[t+1]]`."""

    ranking: Bm25
    n_docs: int
    n_terms: int
    weights: np.ndarray
    item_ids: pa.Array
    first_holder: np.ndarray
    holders: np.ndarray

    def leaders(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each item's top `k` documents within a partition."""
        min_scores = np.ones(len(self.item_ids), np.int64)
        items_per_term = np.diff(self.first_holder)
        for batch in split_batches_by_bytes(batches, "counts", 8 * _BYTES_AT_ONCE):
            batch = batch.sort_by("doc_id")
            records, offsets = _unpack_term_counts(batch)
            cumulative_cost = np.append(0, items_per_term[records["term"]].cumsum())[
                offsets
            ] + np.arange(len(offsets)) * len(min_scores)
            for row_slice in iter_bounded_slices(cumulative_cost, _SCORES_AT_ONCE):
                scores = self._scores(batch[row_slice])
                items, rows, top_scores = best_per_row(
                    scores, np.arange(scores.shape[1]), k, floor=min_scores
                )
                is_kth = np.arange(len(items)) - np.searchsorted(items, items) == k - 1
                min_scores[items[is_kth]] = top_scores[is_kth]
                ids = {
                    "item_id": self.item_ids.take(items),
                    "doc_id": batch["doc_id"][row_slice].take(rows),
                }
                yield pa.record_batch(ids | {"score": top_scores})

    def _scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the BM25 score matrix of shape (items, documents)."""
        records, offsets = _unpack_term_counts(batch)
        term_ids = records["term"]
        tf = records["tf"].astype(np.int64)
        rows = np.repeat(range(len(batch)), np.diff(offsets))
        length_norms = self.ranking.dampings(
            batch["length"].to_numpy(), self.n_docs, self.n_terms
        )
        term_scores = self.weights[term_ids] * (
            10**9 * tf // (1000 * tf + length_norms[rows])
        )

        fanout = self.first_holder[term_ids + 1] - self.first_holder[term_ids]
        items = self.holders[
            np.arange(fanout.sum())
            + np.repeat(self.first_holder[term_ids + 1] - fanout.cumsum(), fanout)
        ]
        scores = np.zeros((len(self.item_ids), len(batch)), np.int64)
        np.add.at(
            scores.ravel(),
            items * len(batch) + np.repeat(rows, fanout),
            np.repeat(term_scores, fanout),
        )
        return scores


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split distinct (`item_id`, `term`) pairs into balanced blocks, assigning whole items round-robin by size."""
    terms = regexp_extract_all(
        translate("text", _UPPER, _UPPER.lower()), lit(TERM_PATTERN), 0
    )
    # Wrap the ID in a single-field struct to make the join key null-safe.
    item_key = struct(col("item_id").cast("long").alias("item_id")).alias("item")
    pairs = materialize(items.select(item_key, explode(terms).alias("term")).distinct())
    sizes = pairs.groupBy("item").agg(
        F.sum(octet_length("term") + _BYTES_PER_TERM).alias("size")
    )
    ranked_items = global_rank(sizes, [desc("size"), "item"], "place")
    n_blocks = math.ceil(
        ranked_items.agg(
            least(zeroifnull(F.sum("size")) / block_bytes, F.count("*"))
        ).first()[0]
    )
    ranked_pairs = join_by_key(pairs, ranked_items, "item").select(
        "item.item_id", col("term").cast("binary"), "place"
    )
    return [
        ranked_pairs.filter(col("place") % n_blocks == block).drop("place")
        for block in range(n_blocks)
    ]


@frees_unread_tables
def _search_block(
    texts: DataFrame, pairs: pa.Table, k: int, ranking: Bm25
) -> DataFrame:
    """Return the top `k` documents per item in a block. Term counts are materialized so texts are scanned only once."""
    spark = texts.sparkSession
    items, terms = (
        pc.dictionary_encode(column.combine_chunks(), "encode")
        for column in pairs.sort_by("term").columns
    )
    n_terms = len(terms.dictionary)
    scanner = broadcast(spark, TermScanner(terms.dictionary.to_pylist()))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            lengths, counts = scanner.value.count(batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "length": lengths, "counts": counts}
            )

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["length"].to_numpy()
        frequencies = np.bincount(
            _unpack_term_counts(batch)[0]["term"], minlength=n_terms
        )
        return np.append([np.count_nonzero(lengths), lengths.sum()], frequencies)

    term_counts = materialize(
        texts.mapInArrow(count_terms, "doc_id long, length long, counts binary")
    )
    scanner.destroy()
    corpus_stats = sum_over_batches(
        term_counts.drop("doc_id"), compute_batch_stats, (2 + n_terms,)
    ).astype(np.int64)
    postings = np.append(
        run_starts(terms.indices.to_numpy()), len(pairs)
    ), items.indices.to_numpy().astype(np.int64)
    weights = ranking.weights(corpus_stats[2:], int(corpus_stats[0]))
    scorer = broadcast(
        spark,
        _Scorer(
            ranking, *corpus_stats[:2].tolist(), weights, items.dictionary, *postings
        ),
    )
    candidates = term_counts.filter(F.length("counts") > 0).mapInArrow(
        lambda batches: scorer.value.leaders(batches, k), _TOP_HITS_SCHEMA
    )
    top_hits = materialize(_rank_top_hits(candidates, k).drop("rank"))
    scorer.destroy()
    return top_hits


def _rank_top_hits(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )


def _unpack_term_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch's `counts` column into (`term`, `tf`) records and row offsets."""
    content, offsets = get_string_buffers(batch["counts"])
    return content.view(_TERM_COUNT_DTYPE), offsets // _TERM_COUNT_DTYPE.itemsize


def _hash_long_terms(folded: bytes) -> bytes:
    """Replace long terms with their digest, prefixed with `#` to avoid collisions with real terms."""
    return _LONG_TERM.sub(
        lambda match: b"#" + hashlib.sha256(match[0]).hexdigest().encode(), folded
    )
