"""Run the catalog, cover and search jobs. Output directories must not already exist."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from dustjacket.functions.isbn import COVER_URL
from dustjacket.kernels.codecs import require_jpeg_decoder
from dustjacket.operators.collection import VectorCollection
from dustjacket.operators.editions import RECENT_FICTION, Criteria
from dustjacket.operators.image_encoder import GridImageEncoder, ImageEncoder
from dustjacket.operators.ivf import DEFAULT_PROBES, IvfIndex
from dustjacket.operators.pretrained import PretrainedEncoder
from dustjacket.operators.text_encoder import MeanTokenEncoder, TextEncoder
from dustjacket.plans import (
    corpus,
    covers,
    end_to_end,
    indexing,
    profiles,
    search,
    selection,
)
from dustjacket.plans.live_corpus import LiveCorpus
from dustjacket.queries import AREAS, inputs
from dustjacket.sources.cover_service import CoverSource, LiveService, ResponseLog
from dustjacket.sources.csv_files import write_csv
from dustjacket.sources.dump_files import read_dump, stream_dump
from dustjacket.sources.folders import Folder
from dustjacket.sources.stored import StoredTable
from dustjacket.sources.tables import SCHEMAS, read_table
from dustjacket.sources.vector_files import read_corpus, read_export
from dustjacket.streaming import jobs
from dustjacket.streaming.sinks import StreamJob

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def profile_years(spark: SparkSession, args: Arguments) -> None:
    """Write a CSV report of edition counts by publication year for one language."""
    profiles.write_year_report(_load_dump(spark, args), args.output, args.language)


def profile_subjects(spark: SparkSession, args: Arguments) -> None:
    """Write a CSV report of subjects ranked by frequency for one language."""
    ranked_df = profiles.rank_subjects(_load_dump(spark, args), args.language)
    write_csv(ranked_df.orderBy("rank", "subject"), args.output)


def select(spark: SparkSession, args: Arguments) -> None:
    """Filter the dump and write the selected editions as CSV shards."""
    selection.write_selection(
        _load_dump(spark, args), args.output, _criteria(args), args.shards
    )


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Download covers for the selected editions into a table for use with --responses."""
    editions_df = selection.read_selection(spark, args.selection)
    covers.fetch_covers(
        editions_df, _create_cover_source(spark, args), args.output, args.cover_url
    )


def embed(spark: SparkSession, args: Arguments) -> None:
    """Compute cover embeddings for the selected editions and export them as CSV."""
    embeddings_df = covers.embed_covers(
        selection.read_selection(spark, args.selection),
        *_load_source_and_encoder(spark, args),
        require_both=not args.either_list,
        template=args.cover_url,
        numbered=True,
    )
    covers.export_covers(embeddings_df, args.output)


def embed_resumably(spark: SparkSession, args: Arguments) -> None:
    """Compute cover embeddings for the selected editions in chunks, resuming any previous run."""
    covers.embed_in_chunks(
        selection.read_selection(spark, args.selection),
        *_load_source_and_encoder(spark, args),
        StoredTable(spark, args.work),
        args.chunks,
        template=args.cover_url,
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Join what embed-resumably stored back to the selection, into a CSV export."""
    editions_df = selection.read_selection(spark, args.selection)
    stored_df = StoredTable(spark, args.work).read()
    joined_df = covers.join_stored_embeddings(
        editions_df, stored_df, not args.either_list, args.cover_url
    )
    covers.export_covers(joined_df, args.output)


def update_corpus(spark: SparkSession, args: Arguments) -> None:
    """Apply catalog changes to a live corpus, first building it from the dump if it is missing."""
    live_corpus = LiveCorpus(spark, args.corpus, _criteria(args), args.cover_url)
    dump_df = _load_dump(spark, args)
    source, encoder = _load_source_and_encoder(spark, args)
    if not live_corpus.exists():
        live_corpus.build(dump_df, source, encoder)
    actions_df = live_corpus.update(
        dump_df, spark.read.parquet(args.changes), source, encoder
    )
    log.info(
        "Entries changed: %s",
        dict(sorted(actions_df.groupBy("action").count().collect())),
    )


def import_corpus(spark: SparkSession, args: Arguments) -> None:
    """Convert a CSV export to a Parquet corpus, quarantining invalid vectors."""
    corpus.import_export(read_export(spark, args.export), args.output)


def search_sentences(spark: SparkSession, args: Arguments) -> None:
    """Run an exact nearest-neighbor search over a corpus using text queries."""
    queries = search.build_sentence_queries(
        _create_sentences_df(spark, args), _load_text_encoder(spark, args)
    )
    _write_hits(_search(spark, args, queries), args)


def search_pictures(spark: SparkSession, args: Arguments) -> None:
    """Run an exact nearest-neighbor search over a corpus using image queries."""
    images_df = spark.read.load(args.pictures, "binaryFile").selectExpr(
        "path", "content AS body"
    )
    queries = search.build_image_queries(images_df, _load_image_encoder(spark, args))
    _write_hits(_search(spark, args, queries), args)


def search_batch(spark: SparkSession, args: Arguments) -> None:
    """Run all queries in search_requests and query_images and write the hits as Parquet."""
    queries = search.build_batch_queries(
        read_table(spark, args.tables, "search_requests"),
        read_table(spark, args.tables, "query_images"),
        _load_text_encoder(spark, args),
        _load_image_encoder(spark, args),
    )
    _search(spark, args, queries).write.parquet(args.output)


def create_collection(spark: SparkSession, args: Arguments) -> None:
    """Create an empty collection, replacing any existing collection with the same name."""
    collection = VectorCollection(spark, args.root, args.name)
    log.info("Dropped %d rows", collection.create(replace=True))
    indexing.describe_collection(collection).show()


def drop_collection(spark: SparkSession, args: Arguments) -> None:
    """Drop a collection and print the directories that are now safe to delete."""
    for folder in VectorCollection(spark, args.root, args.name).drop():
        print(folder)


def load_collection(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export into a collection, writing rejected rows to the output directory."""
    collection = VectorCollection(spark, args.root, args.name)
    rejected_df = indexing.load_export(
        collection, read_export(spark, args.export), args.output
    )
    log.info("Rejected %d rows", rejected_df.count())


def search_collection(spark: SparkSession, args: Arguments) -> None:
    """Search a collection's index using text queries."""
    results_df = indexing.search_titles(
        VectorCollection(spark, args.root, args.name),
        _create_sentences_df(spark, args),
        _load_text_encoder(spark, args),
        probes=args.probes,
    )
    for row in results_df.orderBy("query_id").collect():
        print(f"# {args.sentences[row.query_id]}\n{row.titles}")


def rebuild_collection(spark: SparkSession, args: Arguments) -> None:
    """Retrain the IVF cells of a collection's index."""
    VectorCollection(spark, args.root, args.name).rebuild_index()


def rebuild_index(spark: SparkSession, args: Arguments) -> None:
    """Retrain a stored IVF index; searches use the old cells until the rebuild completes."""
    log.info("The index has %d cells", len(IvfIndex(spark, args.index).rebuild().cells))


def grow_collection(spark: SparkSession, args: Arguments) -> None:
    """Stream cover vectors from the inbox directory into a collection and maintain its index."""
    collection = VectorCollection(spark, args.root, args.name)
    stream_df = _read_input_stream(spark, args, "cover_vectors")
    _run_streaming_job(jobs.growing_collection(stream_df, args.work, collection), args)


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run select, embed and search end to end, reusing completed stages in the work directory."""
    hits_df = end_to_end.dump_to_search(
        _load_dump(spark, args),
        _create_sentences_df(spark, args),
        *_load_source_and_encoder(spark, args),
        _load_text_encoder(spark, args),
        args.work,
        _criteria(args),
        args.hits,
        args.skip,
        args.cover_url,
    )
    _write_hits(hits_df, args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table in the work directory from new files in the inbox directory."""
    table, job_factory, *input_loaders = _STREAMING_JOBS[args.job]
    if input_loaders and not args.tables:
        raise SystemExit(f"The stream {args.job} needs --tables")
    static_inputs = (loader(spark, args.tables) for loader in input_loaders)
    _run_streaming_job(
        job_factory(_read_input_stream(spark, args, table), args.work, *static_inputs),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a directory of tables."""
    result_df = get_named_queries()[args.query](spark, args.tables)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (import_module(f"dustjacket.queries.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Job name -> (source table, job factory, *static input loaders).
_STREAMING_JOBS = {
    "year-counts": ("edition_dump", jobs.year_counts),
    "embedding-queue": ("edition_changes", jobs.embedding_queue),
    "edition-states": ("edition_changes", jobs.edition_states),
    "fetch-health": ("cover_responses", jobs.fetch_health),
    "cover-vectors": ("cover_responses", jobs.cover_vectors, inputs.image_encoder),
    "saved-searches": ("cover_vectors", jobs.saved_searches, inputs.sentences),
    "text-answers": (
        "search_requests",
        jobs.text_answers,
        inputs.corpus,
        inputs.text_encoder,
    ),
}

_OPTIONS = {
    "dump": {"help": "tab-separated dump files"},
    "selection": {"help": "the CSV shards that 'select' wrote"},
    "export": {"help": "the CSV files that 'embed' wrote"},
    "corpus": {"help": "stored cover vectors"},
    "pictures": {"help": "a picture file, or a folder of them"},
    "tables": {"help": "a folder of input tables"},
    "changes": {"help": "the Parquet log of all changes since the dump"},
    "index": {"help": "the folder of a stored index"},
    "inbox": {"help": "the folder in which input files arrive"},
    "output": {"help": "a new folder"},
    "work": {"help": "a folder that keeps the job's progress between runs"},
    "root": {"help": "the folder that holds the collections"},
    "name": {"help": "the collection's name"},
    "sentences": {"nargs": "+", "metavar": "sentence"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "query": {
        "choices": sorted(get_named_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "--no-header": {
        "action": "store_true",
        "help": "the dump files start with a record",
    },
    "--language": {"default": RECENT_FICTION.language},
    "--require": {
        "nargs": "*",
        "default": RECENT_FICTION.required_terms,
        "metavar": "TERM",
    },
    "--exclude": {
        "nargs": "*",
        "default": RECENT_FICTION.excluded_terms,
        "metavar": "TERM",
    },
    "--min-pages": {"type": int, "default": RECENT_FICTION.min_pages},
    "--min-year": {"type": int, "default": RECENT_FICTION.min_year},
    "--shards": {"type": int, "default": selection.SHARDS},
    "--chunks": {
        "type": int,
        "default": covers.DEFAULT_CHUNKS,
        "help": "how often to store finished work",
    },
    "--model": {
        "required": True,
        "help": "a folder with the model tables or a pretrained network",
    },
    "--responses": {
        "help": "a Parquet log of the cover service, used instead of downloading"
    },
    "--cover-url": {"default": COVER_URL, "help": "a URL template with {isbn} in it"},
    "--either-list": {
        "action": "store_true",
        "help": "keep editions with only one kind of ISBN",
    },
    "--format": {"choices": ["parquet", "csv", "live"], "default": "parquet"},
    "--hits": {"type": int, "default": 15},
    "--skip": {
        "type": int,
        "default": 1,
        "help": "how many of the best matches to pass over",
    },
    "--probes": {
        "type": int,
        "default": DEFAULT_PROBES,
        "help": "index cells to search",
    },
    "--tables": {
        "help": "a folder with the models, sentences and corpus that stand still"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'",
    },
    "--batch-bytes": {
        "type": int,
        "default": 8 << 30,
        "help": "the most input of one batch",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet instead of showing it",
    },
}
_CRITERIA_OPTIONS = "--no-header --language --require --exclude --min-pages --min-year"
_COVER_OPTIONS = "--model --responses --cover-url"
_SEARCH_OPTIONS = "--model --format --hits --skip"
_COMMANDS = {
    profile_years: "dump output --no-header --language",
    profile_subjects: "dump output --no-header --language",
    select: f"dump output {_CRITERIA_OPTIONS} --shards",
    fetch: "selection output --responses --cover-url",
    embed: f"selection output {_COVER_OPTIONS} --either-list",
    embed_resumably: f"selection work {_COVER_OPTIONS} --chunks",
    export: "selection work output --cover-url --either-list",
    import_corpus: "export output",
    update_corpus: f"corpus dump changes {_CRITERIA_OPTIONS} {_COVER_OPTIONS}",
    search_sentences: f"corpus sentences {_SEARCH_OPTIONS} --save",
    search_pictures: f"corpus pictures {_SEARCH_OPTIONS} --save",
    search_batch: f"corpus tables output {_SEARCH_OPTIONS}",
    create_collection: "root name",
    drop_collection: "root name",
    load_collection: "root name export output",
    search_collection: "root name sentences --model --probes",
    rebuild_collection: "root name",
    rebuild_index: "index",
    grow_collection: "root name inbox work --every --batch-bytes",
    run_all: f"dump work sentences {_CRITERIA_OPTIONS} {_COVER_OPTIONS} --hits --skip --save",
    stream: "job inbox work --tables --every --batch-bytes",
    query: "query tables --save",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dustjacket", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dustjacket").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("dustjacket").config(
        "spark.ui.enabled", "false"
    )
    args.command(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def _load_dump(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_dump(spark, args.dump, header=not args.no_header)


def _criteria(args: Arguments) -> Criteria:
    return Criteria(
        args.language,
        tuple(args.exclude),
        tuple(args.require),
        args.min_pages,
        args.min_year,
    )


def _create_cover_source(spark: SparkSession, args: Arguments) -> CoverSource:
    return (
        ResponseLog(spark.read.parquet(args.responses))
        if args.responses
        else LiveService()
    )


def _load_source_and_encoder(
    spark: SparkSession, args: Arguments
) -> tuple[CoverSource, ImageEncoder]:
    """Return the cover source and image encoder.

    The live service returns JPEGs, so fail before downloading if no JPEG decoder is available.
    """
    if not args.responses:
        require_jpeg_decoder()
    return _create_cover_source(spark, args), _load_image_encoder(spark, args)


def _load_image_encoder(spark: SparkSession, args: Arguments) -> ImageEncoder:
    if Folder(spark, args.model).contains("image_weights.parquet"):
        return GridImageEncoder.from_table(
            read_table(spark, args.model, "image_weights")
        )
    return PretrainedEncoder.load(spark, args.model)


def _load_text_encoder(spark: SparkSession, args: Arguments) -> TextEncoder:
    if Folder(spark, args.model).contains("text_weights.parquet"):
        return MeanTokenEncoder(read_table(spark, args.model, "text_weights"))
    return PretrainedEncoder.load(spark, args.model)


def _create_sentences_df(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(args.sentences)), SCHEMAS["query_sentences"]
    )


def _search(spark: SparkSession, args: Arguments, queries: DataFrame) -> DataFrame:
    if args.format == "live":
        corpus_df = LiveCorpus(spark, args.corpus).rows()
    else:
        corpus_df = read_corpus(spark, args.corpus, args.format)
    return search.search_covers(queries, corpus_df, args.hits, args.skip)


def _write_hits(hits_df: DataFrame, args: Arguments) -> None:
    """Write the hits as Parquet if ``--save`` is set; otherwise print them as JSON lines."""
    if args.save:
        hits_df.write.parquet(args.save)
    else:
        for hit in hits_df.orderBy(hits_df.columns[0], "rank").toLocalIterator():
            print(json.dumps(hit.asDict(), ensure_ascii=False))


def _read_input_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    if table == "edition_dump":
        return stream_dump(spark, args.inbox, maxBytesPerTrigger=args.batch_bytes)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", args.batch_bytes
    )
    return reader.parquet(args.inbox, recursiveFileLookup=True)


def _run_streaming_job(job: StreamJob, args: Arguments) -> None:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
