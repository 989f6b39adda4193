"""End-to-end pipeline from dump files to text search results."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from dustjacket.functions.isbn import COVER_URL
from dustjacket.operators.editions import RECENT_FICTION, Criteria
from dustjacket.operators.image_encoder import ImageEncoder
from dustjacket.operators.neighbours import nearest, searchable
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.plans.covers import embed_covers
from dustjacket.plans.search import COPIES, build_sentence_queries
from dustjacket.plans.selection import selection
from dustjacket.sources.cover_service import CoverSource
from dustjacket.sources.stored import StoredTable

log = logging.getLogger(__name__)

_COVER_KEYS = ("edition_key", "isbn_single", "title")


def dump_to_search(
    dump: DataFrame,
    sentences: DataFrame,
    source: CoverSource,
    image_encoder: ImageEncoder,
    text_encoder: TextEncoder,
    work_dir: str,
    criteria: Criteria = RECENT_FICTION,
    k: int = 15,
    skip: int = 1,
    template: str = COVER_URL,
) -> DataFrame:
    """Select editions, embed their covers and search them for each sentence.

    The selected editions and embeddings are checkpointed under ``work_dir``. Rerunning with the
    same directory resumes after the last completed stage; use a new directory for a new dump.
    """

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(dump.sparkSession, f"{work_dir}/{name}")
        if table.exists():
            log.info("Stage %s is already finished", name)
        else:
            table.replace(compute())
        return table.read()

    editions = run_stage("selection", lambda: selection(dump, criteria).distinct())
    embed = partial(embed_covers, editions, source, image_encoder, template=template)
    covers = run_stage("vectors", embed)
    hits = nearest(
        build_sentence_queries(sentences, text_encoder),
        searchable(covers, *_COVER_KEYS),
        k,
        skip=skip,
        ties=_COVER_KEYS,
        distinct=COPIES,
    )
    return hits.withColumnRenamed("score", "cos_sim")
