"""The corpus operators applied to whole tables, as functions of (session, folder of tables)."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch.llm.alignment import aligned, with_link_counts
from ladenbuch.llm.benchmarks import benchmark_overlap
from ladenbuch.llm.chat import format_trees, read_conversation, threads, unescape
from ladenbuch.llm.languages import fit_languages, predicted_languages
from ladenbuch.llm.licenses import scan_licenses
from ladenbuch.llm.manifest import folded, manifest, row_digest, siblings
from ladenbuch.llm.near_duplicates import near_duplicates
from ladenbuch.llm.neighbours import nearest_neighbours
from ladenbuch.llm.packing import packed, tokenised_pieces
from ladenbuch.llm.repeated_bytes import remove_repeated_bytes
from ladenbuch.llm.toxicity import fit_toxicity_chain, toxicity_probabilities
from ladenbuch.llm.windows import remove_repeated_windows
from ladenbuch.sources.intermediate import written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word sequences of 35 words that repeat."""
    found = remove_repeated_windows(table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and toxicity for every document, from a chain fitted on the labelled ones."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Score all documents; ``toxic`` tells which are more likely toxic than not.

    Labels belong to documents by ``doc_id``; the result's ``doc_id`` is from
    ``id_column``. Without any labelled document, nothing is toxic and the probabilities
    are null.
    """
    categories = ["low_quality", "toxic"]
    chain = fit_toxicity_chain(documents, labels.withColumn("low_quality", 1 - F.col("quality")), categories)
    if chain is None:
        unknown = F.lit(None).cast("double")
        return documents.select(
            F.col(id_column).alias("doc_id"), *[unknown.alias(f"{c}_probability") for c in categories],
            F.lit(False).alias("toxic"),
        )
    return toxicity_probabilities(documents, chain, id_column=id_column).withColumn("toxic", F.col("toxic_probability") >= 0.5)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents show by their sentences."""
    return scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all document pieces in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document piece, with a checksum of its IDs; the vocabulary is from TOKENIZER_DIR unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenised_pieces(documents, path, capacity=2048)
    return packed(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity=2048)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), count=20)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations written out as chat training texts, with checksums of what reading them back gives."""
    formatted = format_trees(threads(turns))

    def digest(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                turns = read_conversation(text)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch["tree_id"], *map(pa.array, columns, kinds)], names)

    return formatted.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document has."""
    found = remove_repeated_bytes(table(spark, folder, "documents"), length=50)
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, each checked on the row as received.

    To show that a proof finds changed rows, half of the documents (by a checksum of
    their ID) count as received without their line breaks.
    """

    def digest(text: Column) -> Column:
        return row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)

    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = digest(F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    proved = manifest(table(spark, folder, "documents"), digest(F.col("text")), carried={"received": received})
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with the vocabularies of TOKENIZER_DIR."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = aligned(table(spark, folder, "documents"), *paths).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    )
    scored = with_link_counts(written(found, "alignments"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones and held out from the rest."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = fit_languages(documents.where(~held_out))
    found = predicted_languages(documents, network, carried={"held_out": held_out})
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score")
