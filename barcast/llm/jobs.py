"""Jobs that run the text operators on full corpus tables with production parameters.

``data_dir`` contains ``documents``, ``benchmark``, ``pages`` and ``conversations``, each stored as
``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from barcast.llm import bpe, quality_rules
from barcast.llm.contamination import find_contamination, find_passages
from barcast.llm.near_duplicates import find_near_duplicates
from barcast.llm.page_text import extract_main_text
from barcast.llm.quotations import build_chats
from barcast.llm.sharding import assign_shards, shard_for_key, write_shards
from barcast.llm.shared_lines import deduplicate_lines
from barcast.llm.token_counts import count_tokens
from barcast.llm.tokenizer_files import tokenizer_path
from barcast.llm.url_rules import apply_url_rules
from barcast.session import new_shared_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under two policies.

    ``base_failed`` means the base policy rejects it; ``kept`` means the current policy accepts it.
    """
    ledger = quality_rules.build_quality_ledger(
        read_corpus_table(spark, data_dir, "documents"), ledger_dir
    )
    base_failed = ~quality_rules.BASE_POLICY.accepts(col("failures"))
    verdicts = quality_rules.apply_policy(ledger).withColumn("base_failed", base_failed)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return verdicts.select(
        *leading_cols,
        *(column for column in verdicts.columns if column not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy and rule, the documents that fail the rule and those it alone removes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_rules.compute_rule_ablations(
        quality_rules.build_quality_ledger(docs)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten conversations into linear chats in reply order, with quoted text removed."""
    return build_chats(read_corpus_table(spark, data_dir, "conversations"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        *("page_id", "url", "text", "bigint(length(text)) AS n_chars"),
        "* EXCEPT (page_id, url, text)",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Apply (host, path, verdict) rules to each page. Pages that match no rule are allowed."""
    rule_arrays = spark.range(1, numPartitions=1).select(
        explode(lit([list(rule) for rule in rules]).cast("array<array<string>>")).alias(
            "rule"
        )
    )
    rules_df = rule_arrays.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one.

    ``size`` is the text's byte length plus one separator; null text has the same size and checksum
    as an empty string. ``law`` records the sharding strategy: the key alone determines the shard.
    """
    records = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = shard_for_key("doc_id", shards + 1).alias("grown_shard")
    return assign_shards(records, shards).select(
        *records.columns, "shard", "slot", grown_shard
    )


def export_document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 16,
    shard_dir: str | None = None,
) -> DataFrame:
    """Write the documents as shards and return each shard's row count and text size in bytes.

    ``shard_dir`` must not already exist; it defaults to a new path in the shared directory.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = write_shards(
        docs, shard_dir or new_shared_path(spark, "shards"), shards
    )
    return sharded_docs.groupBy("shard").agg(
        expr("count(*) AS n_documents"),
        expr("coalesce(sum(octet_length(text)), 0) AS n_bytes"),
    )


def tokenizer_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning ``tokens``, their count and digests of both outputs."""
    path = tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(docs, path).selectExpr(
        "doc_id",
        "length(tokens) DIV 4 AS n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "tokens",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return tokenizer_round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return find_contamination(docs, items).selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "contaminated",
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passage that a document shares with a benchmark item, with its position."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_passages(docs, items)


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that appear in earlier documents."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
