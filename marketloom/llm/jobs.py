"""Corpus jobs. Each reads full tables from a data directory and applies one operator to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import (
    curriculum,
    extraction,
    packing,
    recipe,
    secret_scan,
    sharding,
    simhash,
    token_files,
    vector_search,
)
from marketloom.llm.corpus import read_table, text_or_empty, word_count
from marketloom.llm.tokens import ids_crc32, vocabulary_file
from marketloom.llm.toxicity import DEFAULT_THRESHOLD
from marketloom.session import materialize, output_folder


def tokenize_to_orc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ORC and return a per-document summary of the output."""
    path = output_folder(spark, output_dir)
    vocabulary_path = vocabulary_file(recipe.ARCHIVE_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, vocabulary_path, recipe.ARCHIVE_END_ID)
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each host's page template and use it to extract the article from every page."""
    pages = read_table(spark, data_dir, "pages")
    articles = extraction.extract_main_text(pages, extraction.infer_wrappers(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page.page_id", "page.url", "text", n_chars)


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Shuffle documents into shards of equal row count and return each document's shard and slot.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard to a uniform
    shuffle reassigns all rows.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.shuffle_into_shards(docs, shards, from_files=True)
    text_bytes = text_or_empty().cast("binary")
    return sharding.write_shards(sharded_docs, output_folder(spark, output_dir)).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix, returning each document's sampled word count and training positions."""
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            word_count().alias("size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    scheduled_docs = recipe.assign_curriculum_positions(doc_sizes, F.col("size"))
    doc_usage = (
        curriculum.explode_in_training_order(scheduled_docs)
        .groupBy("doc.row_id")
        .agg(
            F.sum("size").alias("taken"), F.collect_list("position").alias("positions")
        )
    )
    all_docs = scheduled_docs.select("doc.*", "source_size", "target")
    return all_docs.join(doc_usage, "row_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "sort_array(coalesce(positions, array())) AS positions",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity filter and score every document.

    `predicted` uses the default threshold; `rejected` uses the language-specific threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    return (
        recipe.train_toxicity_filter(spark, data_dir)
        .judge(docs)
        .select(
            "doc.doc_id",
            recipe.is_held_out(F.col("doc.doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
            "threshold",
            "rejected",
        )
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of the rule-based matches.

    A rule's span covers its full match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return (
        recipe.train_secret_scanner(docs)
        .scan(docs, whole_matches=True)
        .select(
            "doc.doc_id",
            *(
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in rule_kinds
            ),
            F.sha2(secret_scan.format_spans(filter_spans(*rule_kinds)), 256).alias(
                "base_sha256"
            ),
            secret_scan.format_spans(F.col("spans")).alias("spans"),
        )
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    query_step: int = 50,
) -> DataFrame:
    """Index all embeddings and find the top `k` matches for each id divisible by `query_step`."""
    vectors = vector_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    index = vector_search.write_index(vectors, output_folder(spark, output_dir))
    return vector_search.top_k(
        index, vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as length-bucketed training sequences and return one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = recipe.pack(docs, output_folder(spark, output_dir), tokenizer_dir)
    return packing.list_pieces(sequences).drop("ids")
