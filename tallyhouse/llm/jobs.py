"""Jobs that run each operator on its input table with production settings.

`source` is a directory with one `<table>.parquet` per table. `tokenizers` is a directory of vocabulary files
and defaults to `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chat import ChatTemplate, chat_digests, format_chats
from tallyhouse.llm.embedding_duplicates import link_embeddings
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.mixing import (
    TemperedTarget,
    keyword_topic,
    mix_to_targets,
    word_count,
)
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.quality import (
    BASE_METRICS_SCHEMA,
    fit_references,
    evaluate_quality,
    with_base_metrics,
)
from tallyhouse.llm.text_duplicates import mark_near_duplicates
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizer import load_tokenizer
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhouse.llm.urls import classify_urls
from tallyhouse.plans.scratch import new_scratch_path

CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 1
TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.json"
DUPLICATE_COSINE_THRESHOLD = 0.93

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Sample half of all tokens, rebalancing strongly by source and only slightly by language and topic.
MIX_SAMPLE_FRACTION = 0.5
SOURCE_TARGET = TemperedTarget(0.5, max_boost=3)
LANGUAGE_TARGET = TemperedTarget(0.8, max_boost=1.4)
TOPIC_TARGET = TemperedTarget(0.95, max_boost=1.1)
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "All rights reserved"),
    "technical": (" = ", "();", "```"),
    "contact": ("@", "Phone:", "Tel."),
}


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        load_tokenizer(COUNTING_VOCABULARY, tokenizers),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token shards, then read back each document's location and checksum."""
    output_dir = target or new_scratch_path(spark)
    tokenizer = load_tokenizer(TRAINING_VOCABULARY, tokenizers)
    write_token_files(
        read_table(spark, source, "documents"), output_dir, tokenizer, EOS_TOKEN_ID
    )
    return _with_checksum(read_token_files(spark, output_dir)).drop("ids")


def build_training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Split documents into pieces that fit the context length, with their token ids and checksums."""
    return _with_checksum(
        tokenize_into_pieces(
            docs,
            load_tokenizer(TRAINING_VOCABULARY, tokenizers),
            EOS_TOKEN_ID,
            CONTEXT_TOKENS,
        )
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, and return each piece's sequence and offset."""
    return pack_pieces(
        build_training_pieces(read_table(spark, source, "documents"), tokenizers).drop(
            "ids"
        ),
        CONTEXT_TOKENS,
    )


def export_chats(
    turns: DataFrame, target: str | None = None, tokenizers: str | None = None
) -> DataFrame:
    """Write conversations as token ids with loss masks, and return their digests computed from the written files."""
    spark = turns.sparkSession
    template = ChatTemplate(load_tokenizer(CHAT_VOCABULARY, tokenizers))
    output_dir = target or new_scratch_path(spark)
    format_chats(turns, template).write.parquet(output_dir)
    return chat_digests(spark.read.parquet(output_dir), template)


def formatted_chats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Format all conversations for fine-tuning on the assistant's turns."""
    return export_chats(read_table(spark, source, "conversations"), target, tokenizers)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the embeddings within each label by cosine similarity, and mark one per cluster to keep."""
    linked = link_embeddings(
        read_table(spark, source, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark one per cluster to keep."""
    return mark_near_duplicates(read_table(spark, source, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Add each document's topic, word count, sampling probability and `sampled` flag for the production mix."""
    topic = keyword_topic("text", TOPIC_KEYWORDS, "general")
    enriched = docs.withColumns({"topic": topic, "n_tokens": word_count("text")})
    targets = {"source": SOURCE_TARGET, "lang": LANGUAGE_TARGET, "topic": TOPIC_TARGET}
    return mix_to_targets(enriched, targets, MIX_SAMPLE_FRACTION)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents selected for a sample balanced by source, language and topic."""
    mixed = training_mix(read_table(spark, source, "documents"))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out the labels of a deterministic 20% of the documents."""
    train_labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out for evaluation."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document, and flag those suitable for training."""
    docs = read_table(spark, source, "documents")
    evaluated = evaluate_quality(docs, fit_references(docs))
    return evaluated.select(
        "doc_id",
        *BASE_METRICS_SCHEMA.names,
        "kept",
        "closest_lang",
        "char_distance",
        "word_distance"
    )


def label_page_outcomes(pages: DataFrame) -> DataFrame:
    """Return (url, bad), flagging pages whose visible text is sparse or repetitive. Skips pages with null HTML."""
    markup_regex = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
    texts = pages.filter(F.isnotnull("html")).select(
        "url", F.regexp_replace("html", markup_regex, " ").alias("text")
    )
    return with_base_metrics(texts).select("url", F.col("base_failed").alias("bad"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the quality of its host's pages."""
    pages = read_table(spark, source, "pages")
    rules = spark.createDataFrame(URL_RULES.items(), "rule string, verdict string")
    classified = classify_urls(pages, rules, label_page_outcomes(pages))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )
