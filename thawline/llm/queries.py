"""Corpus operators with production settings, each applied to a full table in an input directory."""

import hashlib
import os
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, crc32, isnotnull, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema

from thawline.llm import bpe, personal_data, secret_scan
from thawline.llm.batches import iter_values
from thawline.llm.chat import ChatTemplate, format_conversations
from thawline.llm.chosen_path import ChosenPathForest
from thawline.llm.embedding_dedup import similar_embeddings
from thawline.llm.exact_dedup import exact_copies
from thawline.llm.fill_in_middle import fill_in_middle
from thawline.llm.language import fit_languages, identify_languages
from thawline.llm.lexical_search import search
from thawline.llm.licenses import find_licenses
from thawline.llm.mixing import plan_mix, assign_cyclic_weights
from thawline.llm.near_dedup import near_duplicates
from thawline.llm.spans import format_spans
from thawline.llm.token_counts import count_tokens
from thawline.llm.tokenizations import read_tokenizer_spec
from thawline.session import configure
from thawline.sources import files

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_misplaced": pa.int64(),
        "complete": pa.bool_(),
    }
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the input directory."""
    return configure(spark).read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame, row_group_bytes: int = 128 << 20) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle, since processing each text is expensive.

    The scan already splits large files, so large tables are returned without a shuffle.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(paths) > cores
        or 2 * sum(files.size(spark, unquote(path)) for path in paths)
        > cores * row_group_bytes
    ):
        return df
    return df.repartition(cores)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the production tokenizer. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary of the production tokenizer."""
    return bpe.read_vocabulary(tokenizer_path(tokenizer_dir))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate language identification."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the strict-format matches."""
    findings = personal_data.find_personal_data(_documents(spark, input_dir))
    return _read_documents(findings, personal_data.SEED_KINDS, personal_data.KINDS)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        _documents(spark, input_dir), ChosenPathForest(threshold=0.85)
    )


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    return exact_copies(_documents(spark, input_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most 3x upsampling."""
    docs = _documents(spark, input_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component at a cosine similarity of at least 0.95."""
    return similar_embeddings(read_table(spark, input_dir, "embeddings"), 0.95)


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the fixed-format matches."""
    findings = secret_scan.find_secrets(_documents(spark, input_dir))
    return _read_documents(findings, secret_scan.FORMAT_KINDS, secret_scan.KINDS)


def token_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        _documents(spark, input_dir), load_vocabulary(), packed=True, round_trip=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the known licenses that match each document as a whole, or one of its paragraphs or lines."""
    return find_licenses(_documents(spark, input_dir))


def language_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the held-out split."""
    docs = _documents(spark, input_dir)
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits",
        "rejected",
    )


def benchmark_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search score."""
    return search(
        _documents(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )


def infilling_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of the output and the restored text."""
    transformed = fill_in_middle(_documents(spark, input_dir), round_trip=True)
    digests = (
        sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")
    )
    return transformed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def token_count_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(
        _documents(spark, input_dir), read_tokenizer_spec(tokenizer_path())
    )


def _read_documents(
    findings: DataFrame, base_kinds: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Summarize each (`doc_id`, `spans`) row as a count per base kind, a digest of those spans and all spans as text."""
    base_spans = F.filter("spans", lambda span: span.kind.isin(*base_kinds))
    other_counts = {kind: size(array_remove("spans.kind", kind)) for kind in base_kinds}
    counts = (
        (size("spans") - n).cast("long").alias(f"n_{kind}")
        for kind, n in other_counts.items()
    )
    digest = sha2(format_spans(base_spans, kinds), 256)
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(col("spans"), kinds).alias("spans"),
    )


def audit_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and the text that contributes to the loss.

    Hashing is order-dependent, so the chunks of a long conversation are streamed sequentially through one task.
    """

    def audit_conversation(conv_id: int | None, chunks: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_misplaced = 0
        for chunk in chunks:
            for role, text in template.read_turns(chunk["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(segment["text"])
                for segment in chunk["segments"]
                if segment["loss"]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(chunk["text"])
            n_misplaced += len(chunk["misplaced"])
            complete = chunk["complete"]
        summary = (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return conv_id, *summary, n_misplaced, complete

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_values(batch))
        audits = (
            audit_conversation(*conversation)
            for conversation in groupby(chunks, lambda chunk: chunk["conv_id"])
        )
        while rows := list(islice(audits, 4096)):
            yield pa.record_batch([*map(list, zip(*rows))], _AUDIT_SCHEMA)

    formatted = format_conversations(turns, template)
    is_unsplit = (col("first_turn") == 0) & isnotnull("complete")
    sorted_chunks = (
        formatted.where(~is_unsplit)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        formatted.where(is_unsplit)
        .union(sorted_chunks)
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, input_dir, "documents"))
