"""Jobs that run each corpus operator on a full table in ``data_dir`` with production settings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from emberbook.functions.columns import collection_literal
from emberbook.llm.corpus import read_corpus
from emberbook.llm.decontamination import find_contamination
from emberbook.llm.domains import train_domain_model
from emberbook.llm.language import identify_language, train_language_model
from emberbook.llm.mixing import Mixture, fit_mixture
from emberbook.llm.quality import evaluate_quality
from emberbook.llm.quotations import link_quotations, render_conversations
from emberbook.llm.secret_scan import BASE_RULES, find_secrets
from emberbook.llm.sharding import assign_shards, stored_size
from emberbook.llm.simhash import find_near_duplicate_groups
from emberbook.llm.token_counts import Vocabulary, count_tokens, section_parts
from emberbook.llm.urls import apply_url_rules
from emberbook.workspace import materialize

NUM_SHARDS = 8

# Target fraction of tokens per domain in the mixed corpus.
DOMAIN_WEIGHTS = {"prose": 0.92, "noisy": 0.06, "toxic": 0.02}

# Allow/block verdicts, keyed by host and path prefix.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Advertising, gambling and spam sites, blocked when no URL rule matches.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to contiguous shards of roughly equal byte size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(materialize(manifest), shards, size=col("size")).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.5
) -> DataFrame:
    """Flag benchmark contamination per document, with the tiles of its highest-coverage item."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leak = struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    top_leaks = (
        find_contamination(docs, benchmark, min_coverage=min_coverage)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min(leak).alias("leak"))
    )
    return docs.join(materialize(top_leaks), "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "leak.item_id",
        zeroifnull("leak.coverage").alias("coverage"),
        "leak.tiles",
    )


def fit_labelled_mixture(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> Mixture:
    """Fit sampling rates for domains derived from the ``quality`` and ``toxic`` flags."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "noisy")
        .when((col("quality") == 1) & (col("toxic") == 0), "prose")
    )
    model = train_domain_model(
        docs, labels.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )
    return fit_mixture(docs, model, weights)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that achieve the target domain weights."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    probs = (
        col("posteriors")[i].alias(f"p_{name}") for i, name in enumerate(DOMAIN_WEIGHTS)
    )
    rates = fit_labelled_mixture(docs, labels).rates
    return rates.select(
        col("key.id").alias("doc_id"), "n_tokens", *probs, "rate", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a 75/25 train/holdout split."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] = URL_RULES,
    blocked_hosts: Sequence[str] = BLOCKED_HOSTS,
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, or else by the host blocklist."""
    raw_rules = spark.range(1).select(
        explode(collection_literal(dict(rules), "map<string,string>")).alias(
            "rule", "verdict"
        )
    )
    parsed_rules = raw_rules.select(
        substring_index("rule", "/", 1).alias("host"),
        regexp_extract("rule", "/.*", 0).alias("path"),
        "verdict",
    )
    hosts = explode(collection_literal(list(blocked_hosts), "array<string>")).alias(
        "host"
    )
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        parsed_rules,
        spark.range(1).select(hosts),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def build_chat_transcripts(messages: DataFrame) -> DataFrame:
    """Build chat transcripts from ``conv_id``, ``turn``, ``role`` and quotations in ``text``."""
    return render_conversations(link_quotations(messages)).select(
        col("scope").alias("conv_id"),
        col("conversation.order").alias("first_turn"),
        "part",
        col("replies_to.order").alias("replies_to_turn"),
        size("turns").alias("n_turns"),
        col("turns.order").alias("turns"),
        "chat",
    )


def quoted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link messages that quote each other, and render each reply chain as a chat transcript."""
    return build_chat_transcripts(read_corpus(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, without exposing their values."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics, and flag outliers within each language and source."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        array_join("outliers", ",").alias("outliers"),
    )


def section_token_counts(
    spark: SparkSession,
    data_dir: str,
    unit: str = "sentence",
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Count each document's tokens, in total and per sentence or line."""
    docs = read_corpus(spark, data_dir, "documents")
    vocabulary = Vocabulary.read(vocabulary_file)
    token_counts = count_tokens(docs, section_parts("text", unit), vocabulary)
    return token_counts.select("doc_id", "n_tokens", "n_crossing", "sections")
