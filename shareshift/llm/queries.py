"""Predefined jobs that run each operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    struct,
    substring,
    translate,
)

from shareshift.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from shareshift.llm.exact_dedup import find_exact_duplicates
from shareshift.llm.html_extraction import extract_main_text
from shareshift.llm.language_id import fit_language_model, identify_languages
from shareshift.llm.license_scan import (
    find_license_matches,
    build_license_report,
    read_templates,
)
from shareshift.llm.license_templates import build_standard_templates
from shareshift.llm.piece_encoding import encode_pieces
from shareshift.llm.pre_tokens import TokenizerFile
from shareshift.llm.simhash import find_near_duplicates
from shareshift.llm.substring_dedup import remove_repeated_passages
from shareshift.llm.token_counts import count_tokens
from shareshift.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_warc,
    with_originals,
)
from shareshift.llm.warc_writer import write_warc
from shareshift.scratch import resolve_output_folder
from shareshift.sources.tables import read_table_repartitioned, read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out a third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table_repartitioned(spark, data_dir, DOCUMENTS).select(
        "doc_id", "text", "lang", held_out
    )
    predictions = identify_languages(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        carry=["doc_id", "held_out"],
    )
    return predictions.drop("n_letters")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    counts = count_tokens(
        read_table_repartitioned(spark, data_dir, DOCUMENTS),
        TokenizerFile.read(tokenizer),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other boilerplate."""
    texts = extract_main_text(read_table_repartitioned(spark, data_dir, PAGES))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_licenses(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Detect any licenses in each document; ``template_dir`` adds full license texts to the built-in templates."""
    docs = read_table_repartitioned(spark, data_dir, DOCUMENTS)
    templates = build_standard_templates() + (
        read_templates(spark, template_dir) if template_dir else []
    )
    return build_license_report(docs, find_license_matches(docs, templates))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(
        read_table_repartitioned(spark, data_dir, DOCUMENTS),
        shingle_words=3,
        max_distance=2,
    )
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to the original text."""
    return encode_pieces(
        read_table_repartitioned(spark, data_dir, DOCUMENTS), TokenizerFile.read(model)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is kept."""
    return find_exact_duplicates(
        read_table_repartitioned(spark, data_dir, DOCUMENTS)
    ).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the item with the highest containment."""
    docs = read_table_repartitioned(spark, data_dir, DOCUMENTS)
    return build_contamination_report(
        docs, find_benchmark_items(docs, read_table(spark, data_dir, BENCHMARK))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; report each document's removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table_repartitioned(spark, data_dir, DOCUMENTS), window_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and report every row, including duplicates."""
    archive_dir = resolve_output_folder(spark, "archived_pages", output_dir)
    write_warc(
        read_table_repartitioned(spark, data_dir, PAGES),
        archive_dir,
        min_revisit_bytes=0,
    )
    payload_summary = struct(
        length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1")
    )
    records = read_warc(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "fields",
        "intact",
        payload_summary.alias("payload"),
    )
    page_id = metadata_field("page-id").cast("long").alias("page_id")
    captures = assemble_captures(records).select(
        page_id,
        "record_id",
        "refers_to",
        "response.record_type",
        "response.payload",
        "copies",
    )
    payload = coalesce("original.payload", "payload")
    exploded = with_originals(captures).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return exploded.select(
        "page_id",
        payload["size"].alias("payload_bytes"),
        _hex_to_base32(payload["sha1"]).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32; every ten hex digits map to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
