"""Queries that build, validate and maintain the search corpus."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.functions.vectors import norm
from dustjacket.plans import corpus, quality
from dustjacket.plans.live_corpus import ENTRY_KEYS, DISPLAY_COLUMNS, LiveCorpus
from dustjacket.queries import inputs
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.stored import StoredTable


def build_search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV export of embeddings into a typed corpus table."""
    export = inputs.round_trip_export(spark, folder)
    return corpus.import_export(export, scratch_path(spark, "corpus"))


def export_vectors_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus to CSV with vectors serialized as text, then read it back."""
    corpus_df = inputs.corpus(spark, folder, spread=True)
    return corpus.export_corpus(corpus_df, scratch_path(spark, "corpus-export"))


def validate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each stored vector is searchable and report the reason for any failure."""
    corpus_df = inputs.corpus(spark, folder, spread=True)
    return corpus.validate_vectors(corpus_df, scratch_path(spark, "validated-corpus"))


def dedup_search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the corpus by title and vector."""
    deduplicated = corpus.deduplicate_corpus(
        inputs.corpus(spark, folder), scratch_path(spark, "merged-corpus")
    )
    return deduplicated.select("cover_id", "title", "image_url", "copies", "editions")


def upsert_cover_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the stored corpus, keeping one vector per edition and ISBN."""
    store = corpus.CoverVectorStore(spark, scratch_path(spark, "pairs"))
    store.merge_corpus(inputs.corpus(spark, folder))
    store.merge_export(inputs.export(spark, folder))
    vectors = store.vectors().withColumn("norm", norm("image_embedding"))
    return vectors.select(
        *corpus.PAIR_KEYS, "action", "cover_id", "export_id", "title", "norm"
    )


def update_corpus_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus from the dump, apply the change log and return each entry with its action."""
    dump = inputs.dump(spark, folder)
    live_corpus = LiveCorpus(spark, scratch_path(spark, "live-corpus"))
    embedding_args = inputs.responses(spark, folder), inputs.image_encoder(
        spark, folder
    )
    live_corpus.build(dump, *embedding_args)
    actions = live_corpus.update(dump, inputs.changes(spark, folder), *embedding_args)
    entries = (
        live_corpus.rows().join(actions, ENTRY_KEYS, "full").fillna("kept", "action")
    )
    return entries.select(*ENTRY_KEYS, "action", *DISPLAY_COLUMNS, "image_embedding")


def prune_stale_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows whose edition or ISBN no longer exists from a corpus copy and return them."""
    corpus_copy = StoredTable(spark, scratch_path(spark, "pruned-corpus"))
    corpus_copy.replace(inputs.corpus(spark, folder, spread=True))
    return corpus.prune_stale(
        corpus_copy, inputs.dump(spark, folder), inputs.changes(spark, folder)
    )


def reembed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Re-embed the corpus with the image model and report the drift of each vector."""
    return corpus.reembed(
        inputs.corpus(spark, folder),
        inputs.responses(spark, folder),
        inputs.image_encoder(spark, folder),
        scratch_path(spark, "reembedded-corpus"),
    )


def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the embedding and token counts of each description in the corpus."""
    corpus_df = inputs.corpus(spark, folder, spread=True)
    embedded = quality.embed_descriptions(corpus_df, inputs.text_encoder(spark, folder))
    return embedded.select("cover_id", "n_tokens", "n_known", "text_embedding")


def cover_description_match(spark: SparkSession, folder: str) -> DataFrame:
    """Score the similarity between each cover and its book's description."""
    corpus_df = inputs.corpus(spark, folder, spread=True)
    return quality.score_description_similarity(
        corpus_df, inputs.text_encoder(spark, folder)
    )


def tag_covers_with_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the three most similar subjects for each cover."""
    return quality.tag_covers(
        inputs.corpus(spark, folder),
        inputs.dump(spark, folder),
        inputs.text_encoder(spark, folder),
    )
