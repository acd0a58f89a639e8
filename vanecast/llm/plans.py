"""Corpus operators exposed as functions of `(spark, data)`, where `data` is a directory of `<table>.parquet`.

Each function runs one operator over a whole table, and returns digests in place of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from vanecast.llm import (
    bpe,
    decontamination,
    nearest,
    passages,
    sharding,
    simhash,
    urls,
)
from vanecast.llm.chunks import vocabulary_path
from vanecast.llm.language import train_language_id
from vanecast.llm.token_shards import write_token_shards
from vanecast.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, train_toxicity
from vanecast.runtime import (
    configure_session,
    scratch_folder,
    repartition_for_parallelism,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Configure the session for the operators and read one table from the `data` directory."""
    configure_session(spark)
    return spark.read.parquet(f"{data.rstrip('/')}/{name}.parquet")


def simhash_components(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(
    spark: SparkSession, data: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` matches for each quantized embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, data, "embeddings").select(
        "vec_id", nearest.quantize("embedding").alias("vector")
    )
    return nearest.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def bpe_round_trip(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        _read_documents(spark, data).select("doc_id", "text"),
        vocabulary_path(RANKS_FILE, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data: str, shards: int = 40) -> DataFrame:
    """Write size-balanced shards split by language and length, and return each document's shard and slot."""
    sharded = sharding.assign_shards(
        read_table(spark, data, "documents"), ["lang", "n_chars"], shards=shards
    )
    output_dir = scratch_folder(spark)
    sharding.write_shards(sharded, output_dir)
    return sharding.read_shards(spark, output_dir, sharded.schema).select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return each text with the number of bytes removed."""
    deduplicated = passages.remove_repeated_passages(
        _read_documents(spark, data).select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (removed_bytes > 0).alias("has_repeat"),
        removed_bytes.alias("removed_bytes"),
        "text",
    )


def token_files(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix files, and read back each document's offset, token count and checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    shards = write_token_shards(
        read_table(spark, data, "documents"),
        scratch_folder(spark),
        tokenizer_path,
        end_id=0,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data: str
) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the labels of the third held out for evaluation."""
    return train_toxicity(
        docs, read_table(spark, data, "labels").filter(~_is_toxicity_holdout())
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and the per-language threshold."""
    docs = read_table(spark, data, "documents").select("doc_id", "text", "lang")
    scored = fit_toxicity_model(spark, docs, data).judge(
        repartition_for_parallelism(docs)
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data), read_table(spark, data, "benchmark")
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language with a model trained without the fifth held out for evaluation."""
    docs = read_table(spark, data, "documents")
    is_holdout = _is_in_fold(0, of=5)
    predictions = train_language_id(docs.filter(~is_holdout)).identify(
        repartition_for_parallelism(docs.select("doc_id", "text"))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def make_url_rules_df(spark: SparkSession) -> DataFrame:
    """Return `URL_RULES` as a DataFrame."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rules))
        .toDF("verdict", "host", "path")
    )


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Classify each page as allowed or blocked, either by a rule or as an alias of a blocked URL."""
    return urls.classify_urls(
        read_table(spark, data, "pages"), make_url_rules_df(spark)
    )


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. A document with a null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(1, of=3)
