"""Jobs that run the corpus operators on the tables in a data directory, replacing large outputs with checksums.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.llm import (
    alignment,
    bpe,
    packing,
    prefix_trie,
    quality,
    quality_rules,
    repeats,
    secrets,
    simhash,
    templates,
    toxicity,
    vector_search,
)
from needmap.llm.execution import text_or_empty
from needmap.llm.tokenizer_pair import TokenizerPair
from needmap.session import materialize_as_table
from needmap.sources.tables import read_with_stored_schema

TOKENIZER_PAIR_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
QUERY_ID_STRIDE = 50


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte passages of earlier documents, and checksum the remainder."""
    deduplicated = repeats.remove_repeated_passages(
        read_texts(spark, data_dir), width=50
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group.

    Uses three-word shingles and a maximum Hamming distance of 3.
    """
    groups = simhash.find_near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and holding out the rest for evaluation."""
    docs = read_texts(spark, data_dir)
    scored = quality.with_quality_score(
        docs,
        quality.fit_quality_model(docs, read_training_quality_labels(spark, data_dir)),
    )
    return scored.select(
        _prediction_columns(_is_in_fold(0, 5), quality.QUALITY_THRESHOLD)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    return tokenize_and_pack(
        read_texts(spark, data_dir), tokenizer_dir=tokenizer_dir, keep_ids=False
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest cosine neighbours, among all other rows, of each embedding whose id is divisible by 50."""
    vectors = read_with_stored_schema(spark, data_dir, "embeddings")
    return vector_search.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0), k=k
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials matching known patterns in each document, and list them with other high-entropy strings."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secrets.with_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate the toxic spans, training on two thirds of the labels."""
    docs = read_texts(spark, data_dir)
    is_held_out = _is_in_fold(1, 3)
    tagger = toxicity.fit_from_document_labels(
        docs, _read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return toxicity.with_toxicity(docs, tagger).select(
        *_prediction_columns(is_held_out, toxicity.TOXICITY_THRESHOLD), "spans"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load("word_bpe_49k.json", tokenizer_dir)
    return bpe.encode_texts(
        read_texts(spark, data_dir), vocabulary, packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report the dropped line numbers."""
    docs = read_texts(spark, data_dir).withColumn(
        "n_lines", F.size(F.split(text_or_empty(), "\n")).cast("long")
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return templates.drop_template_lines(docs).select(
        "doc_id", "n_lines", n_dropped, "dropped_lines", "text"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, returning alignment counts, pair frequencies and a checksum of groups."""
    docs = read_texts(spark, data_dir)
    tokenizers = TokenizerPair.load(*TOKENIZER_PAIR_FILES, tokenizer_dir)
    aligned = alignment.with_alignment(
        docs, tokenizers, alignment.count_pairs(docs, tokenizers)
    )
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(
        "doc_id", *alignment.COUNT_COLUMNS, checksum.alias("groups_sha256")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check each document against length and repetition rules and the tokenizer fertility bands for its language."""
    docs = read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = quality_rules.with_quality_metrics(
        docs, TokenizerPair.load(*TOKENIZER_PAIR_FILES, tokenizer_dir)
    )
    metrics = materialize_as_table(metrics.drop("text"))
    flagged = quality_rules.with_quality_flags(
        metrics,
        quality_rules.fit_bands(metrics.where(~quality_rules.fails_base_rules())),
    )
    return flagged.select(
        "doc_id",
        *quality_rules.WORD_STAT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *quality_rules.METRIC_COLUMNS,
        F.array_join("out_of_band", ",").alias("out_of_band"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix of conversation turns and the number of words saved by sharing it."""
    return build_trie_report(read_with_stored_schema(spark, data_dir, "conversations"))


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes for ``turns``, each with a checksum of the conversations that end at that node."""
    return (
        prefix_trie.build_trie(turns, conversations)
        .nodes(checksums=True)
        .drop("n_words")
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )


def read_training_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return _read_labels(spark, data_dir, "quality").where(~_is_in_fold(0, 5))


def tokenize_and_pack(
    docs: DataFrame, *, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Tokenize, chunk and pack documents. If ``keep_ids`` is false, chunk checksums are shuffled without the ids."""
    chunks = packing.chunk_documents(
        docs,
        bpe.Vocabulary.load("byte_bpe_50k.json", tokenizer_dir),
        end_id=END_OF_DOCUMENT_ID,
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        *columns, *["ids"] * keep_ids
    )
    packed = packing.pack_pieces(chunks, packing.compute_group_count(docs))
    return packed.select(*columns, "sequence_id", "offset", *["ids"] * keep_ids)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_with_stored_schema(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
