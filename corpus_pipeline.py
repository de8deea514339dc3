"""Convert raw documents to token IDs: filter by language, deduplicate, mix sources and tokenize.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input directory must contain `documents.parquet` with columns `doc_id`, `text`, `lang` and `source`.
Each stage's output is written to the shared checkpoint directory and read back by the next stage, so
losing an executor requires recomputing at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from thawline.llm import bpe
from thawline.llm.exact_dedup import drop_exact_copies
from thawline.llm.language import drop_rejected, fit_languages
from thawline.llm.mixing import mix, assign_cyclic_weights
from thawline.llm.near_dedup import drop_near_duplicates
from thawline.llm.queries import (
    SOURCE_WEIGHTS,
    load_vocabulary,
    repartition_if_small,
    read_table,
)
from thawline.session import configure, get_session
from thawline.sources.scratch import LoopState, frees_unread_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Texts that are null, empty or contain no letters are dropped. If no document has a label, all are
    dropped. A null `lang` only excludes a row from training. Long texts are scored without truncation, and
    duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    docs = _prepare_documents(spark, docs)
    return drop_rejected(docs, fit_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID in each group.

    Null and empty texts form one group, and null IDs sort last. Long texts are compared without truncation.
    Duplicate rows are reduced to one, while distinct texts that share an ID are all kept. Empty input
    produces empty output.
    """
    return drop_exact_copies(_prepare_documents(spark, docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each connected component.

    Documents are linked at a similarity threshold of 0.8 over five-word shingles. Rows with a null ID,
    null text or no words are kept. Long texts are shingled without truncation. Rows that share an ID,
    including duplicates, are kept or dropped together. Empty input produces empty output.
    """
    return drop_near_duplicates(_prepare_documents(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, preserving the total word count.

    A null source is treated as its own source, and null and empty texts count as zero words. Long texts
    are never split. Duplicate rows are counted separately. Empty input produces empty output.
    """
    docs = _prepare_documents(spark, docs)
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as little-endian 32-bit token IDs and include a SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens, and long texts are encoded without truncation. Duplicate rows
    are preserved. Empty input produces empty output.
    """
    encoded = bpe.encode(
        _prepare_documents(spark, docs), load_vocabulary(), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


@frees_unread_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = LoopState(spark)
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return repartition_if_small(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.inputs).write.parquet(arguments.output)
