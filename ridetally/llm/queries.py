"""Predefined corpus jobs, each of which processes a full table from a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    sha2,
    transform,
)

from ridetally.llm.batches import spread
from ridetally.llm.markov import RandomnessModel
from ridetally.llm.mixing import Amounts, Mixer, allocate_by_weight
from ridetally.llm.near_duplicates import cluster_near_duplicates
from ridetally.llm.neighbours import find_nearest_neighbours
from ridetally.llm.packing import pack_sequences
from ridetally.llm.page_differencing import extract_main_text
from ridetally.llm.quality_classifier import fit_quality_network, quality_score
from ridetally.llm.quality_rules import fit_quality_trees, evaluate_quality
from ridetally.llm.secret_samples import bootstrap_samples
from ridetally.llm.secret_scan import PATTERNS, RANDOM_TOKEN_KIND, SecretScanner
from ridetally.llm.token_store import write_token_store
from ridetally.llm.tokenizing import vocabulary_path
from ridetally.llm.training import is_held_out
from ridetally.llm.web_archive import write_archive
from ridetally.runtime import new_output_path
from ridetally.sources.tables import read_table

# Data mix settings: weights are cycled over the sources in order; size is relative to the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = 1.5
MAX_COPIES = 2

_ID_BYTES = 4


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, holding out a third of labels for testing."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    network = fit_quality_network(docs, labels.filter(~is_held_out()))
    scored = spread(docs).select(
        "doc_id", is_held_out().alias("held_out"), quality_score(network).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    evaluation = evaluate_quality(
        fit_quality_trees(docs, labels.filter(~is_held_out()))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = (
        spread(docs)
        .select("doc_id", evaluation.alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices, then read back and checksum them."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_output_path(spark, "tokens")
    store = write_token_store(
        docs, output_dir, vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows matching the source distribution and return the pieces."""
    return pack_into_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest for known patterns, plus all spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = spread(docs).select(
        "doc_id", fit_secret_scanner(docs).spans().alias("found")
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("found", lambda span: span["kind"] != RANDOM_TOKEN_KIND)
    return scanned.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted mix of sources."""
    mixer = Mixer(read_table(spark, data_dir, "documents"))
    sizes = mixer.sizes()
    targets = compute_source_targets(mixer)
    rows = [(source, size, targets[source]) for source, size in sizes.items()]
    sources = spark.createDataFrame(
        rows, "name string, source_size bigint, target double"
    )
    copies = mixer.mix({"source": targets}, MAX_COPIES).copies()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copies.join(broadcast(sources), expr("source <=> name")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every twentieth id as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "shared_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then look each URL up in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    records = write_archive(pages, new_output_path(spark, "archive")).lookup(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fit_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Return a secret scanner whose randomness model is trained on tokens from `docs`."""
    return SecretScanner(RandomnessModel.fit(bootstrap_samples(docs)))


def compute_source_targets(mixer: Mixer) -> Amounts:
    """Return each source's target word count from `SOURCE_WEIGHTS`, `MIX_SIZE` and `MAX_COPIES`."""
    sizes = mixer.sizes()
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return allocate_by_weight(
        sizes, weights, MIX_SIZE * sum(sizes.values()), MAX_COPIES
    )


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack into 2,048-token windows and return one row per piece, with its `ids` and checksum."""
    sequences = pack_sequences(docs, vocabulary_path("word_bpe_49k.json"), end_id=1)
    piece_ids = col("ids").substr(
        col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
