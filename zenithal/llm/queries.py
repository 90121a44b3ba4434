"""Queries that run each corpus operator on a full table and return a row-level report.

Queries that write data use a new staging directory under `spark.checkpoint.dir` and report on the
data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from zenithal.functions.formulas import select_columns
from zenithal.llm import (
    infilling,
    language_model,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from zenithal.llm.byte_bpe import ByteBpe
from zenithal.llm.decontamination import find_leaks
from zenithal.llm.packing import pack_documents
from zenithal.llm.quality import quality_report
from zenithal.llm.token_shards import write_token_store
from zenithal.operators.joins import spread
from zenithal.workspace import new_staging_path

N_SHARDS = 40
END_ID = 2

# DuckDB reference query for validating `archive_pages` on small tables. Every five hex digits
# of a digest map to four base32 digits.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
copies AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM copies
"""

# DuckDB reference query for validating `fill_in_middle` on small tables.
INFILLED_TEXTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * k, 8))::BIGINT FOR k IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT doc_id, whole, n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1:n], ''), '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form,
       IF(form = 'plain', NULL, length(head)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as seekable WARC files, then read them back and return record metadata."""
    archive_dir = new_staging_path(spark, "warc")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, omitting clean documents."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(_read_documents(spark, data_dir), benchmark)


def interleave_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards stratified by source, and return each document's shard assignment.

    `size` includes 16 bytes of framing per text. Shards are balanced by `rows` rather than assigned
    by a stable key, so `grown_shard` (a row's assignment after adding a shard) is always null.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return sharding.write_shards(
        docs, new_staging_path(spark, "shards"), N_SHARDS
    ).selectExpr(
        "document.doc_id",
        "coalesce(octet_length(document.text), 0) + 16L AS size",
        "crc32(coalesce(document.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain: `spam` first, then `toxic` conditioned on it.

    Documents labelled as low quality are treated as spam.
    """
    docs = _read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    categories = select_columns(labels, "doc_id", "toxic", spam="1 - quality")
    scored = toxicity.classify(
        docs, toxicity.fit_chain(docs, categories, ["spam", "toxic"])
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "spam", "spam_probability"
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of pattern matches."""
    scanned = secret_scan.find_secrets(_read_documents(spark, data_dir))
    pattern_kinds = secret_scan.PATTERN_KINDS

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return select_columns(
        scanned,
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind in pattern_kinds
        },
        base_sha256=f"sha2({format_spans(f'filter(spans, s -> s.kind IN {pattern_kinds})')}, 256)",
        spans=format_spans("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = language_model.is_held_out()
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from its language reference, and `kept` flag."""
    return quality_report(_read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    return (
        ByteBpe(spark)
        .encode_with_digests(_read_documents(spark, data_dir))
        .drop("token_ids")
    )


def wavelet_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all token ids as wavelet matrices, and read back each document's span and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stored = write_token_store(
        docs, new_staging_path(spark, "tokens"), END_ID
    ).documents(packed=True)
    return select_columns(
        stored, "doc_id", "start", "n_tokens", ids_crc32="crc32(token_ids)"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with their BM25 neighbours, and return each piece with its checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir))
    piece_columns = (
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
    )
    return pieces.selectExpr(*piece_columns, "sequence_id", "offset", "score")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM splits and format, with digests of the output and restored text."""
    examples = infilling.apply_fim(_read_documents(spark, data_dir))
    texts = {
        "output_sha256": col("output"),
        "restored_sha256": infilling.restored_text(),
    }
    digests = {name: sha2(text, 256) for name, text in texts.items()}
    return examples.withColumns(digests).drop("output")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
