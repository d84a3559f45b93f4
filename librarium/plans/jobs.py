"""Runnable jobs over a folder of catalogue tables.

Each function takes a session and the folder holding the Parquet tables
(``edition_dump``, ``dump_delta_lines``, ``cover_fetches``, ``cover_vectors``,
``search_requests``) and returns the job's result as a DataFrame, without
collecting it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.payload import parse_string_array
from librarium.functions.vectors import title_reason, vector_reason
from librarium.operators import ivf
from librarium.operators.corpus import collection_table
from librarium.operators.corpus import dedupe_corpus as dedupe_corpus_rows
from librarium.operators.embedding import embed_texts
from librarium.plans import books, index, keywords, quality
from librarium.plans.corpus import build_search_corpus
from librarium.plans.resume import resume_cover_embeddings
from librarium.session import materialize, scratch_path
from librarium.sources.collection import write_vector_collection
from librarium.sources.staged import read_embedding_csv, write_embedding_csv
from librarium.functions.text import extract_year, parse_pages
from librarium.operators import covers as _cv
from librarium.operators import editions as ed
from librarium.operators import profile as pr
from librarium.plans import catalogue as cat
from librarium.plans import covers as _covers
from librarium.plans import curation as cur
from librarium.plans import search as _search
from librarium.plans import similar as _similar
from librarium.plans.downloads import download_covers
from librarium.plans.refresh import refresh_embeddings, renew_embeddings
from librarium.sources.dump import parse_delta_lines, read_delta_lines_with_header

logger = logging.getLogger(__name__)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A catalogue table of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _dump(spark, tables):
    return table(spark, tables, "edition_dump")


# --- payload projection and field readers -------------------------------------------------


def project_editions(spark: SparkSession, tables: str) -> DataFrame:
    """The ten edition fields of every dump row."""
    return ed.project_editions(_dump(spark, tables))


def payload_maps(spark: SparkSession, tables: str) -> DataFrame:
    """Every dump row's key with its payload as a map."""
    return ed.payload_maps(_dump(spark, tables))


def publication_years(spark: SparkSession, tables: str) -> DataFrame:
    """``key, publish_date, year`` for every dump row."""
    e = ed.project_editions(_dump(spark, tables))
    return e.select("key", "publish_date", extract_year(F.col("publish_date")).alias("year"))


def page_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``key, number_of_pages, pages`` for every dump row."""
    e = ed.project_editions(_dump(spark, tables))
    return e.select("key", "number_of_pages", parse_pages(F.col("number_of_pages")).alias("pages"))


def subject_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """``key, subjects`` with the subjects parsed into an array, for every dump row."""
    e = ed.project_editions(_dump(spark, tables))
    return e.select("key", parse_string_array(F.col("subjects")).alias("subjects"))


# --- single curation predicates ---------------------------------------------------------


def english_editions(spark: SparkSession, tables: str) -> DataFrame:
    """Edition rows whose languages list English."""
    return cur.english_editions(_dump(spark, tables))


def exclude_juvenile(spark: SparkSession, tables: str) -> DataFrame:
    """Edition rows whose subjects mention neither juvenile nor children."""
    return ed.exclude_subjects(ed.project_editions(_dump(spark, tables)))


def fiction_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Edition rows whose subjects mention fiction."""
    return ed.require_subject(ed.project_editions(_dump(spark, tables)))


def min_pages_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Edition rows with at least 100 pages, pages parsed leniently."""
    return ed.filter_min_pages(ed.project_editions(_dump(spark, tables)))


def min_year_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Edition rows published in 2010 or later."""
    return ed.filter_min_year(ed.project_editions(_dump(spark, tables)))


# --- curation -----------------------------------------------------------------------------


def recent_fiction(spark: SparkSession, tables: str) -> DataFrame:
    """Recent English fiction not aimed at children, from every dump row."""
    return cur.recent_fiction(_dump(spark, tables))


def recent_fiction_whole_word(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction with 'fiction' required as a whole word."""
    return cur.recent_fiction(_dump(spark, tables), whole_word=True)


def count_curated(spark: SparkSession, tables: str) -> DataFrame:
    """The number of recent fiction rows."""
    return cur.count_curated(cur.recent_fiction(_dump(spark, tables)))


def fiction_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction rows per publication year."""
    return cur.fiction_year_counts(cur.recent_fiction(_dump(spark, tables)))


def recent_fiction_current(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction curated from each record's current revision."""
    return cat.recent_fiction_current(_dump(spark, tables))


def staged_csv_roundtrip(spark: SparkSession, tables: str, path: str, shards: int = 500) -> DataFrame:
    """Recent fiction written as ``shards`` headed CSV files at ``path`` and read back with its schema."""
    kept = cur.stage_recent_fiction(_dump(spark, tables), path, shards=shards)
    logger.info("%d recent fiction rows written to %s", kept, path)
    return cur.read_curated(spark, path)


# --- profiles -----------------------------------------------------------------------------


def profile_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Subject entries of English editions per subject, most frequent first."""
    return cur.profile_subjects(_dump(spark, tables))


def profile_years(spark: SparkSession, tables: str) -> DataFrame:
    """English editions per publication year."""
    return cur.profile_years(_dump(spark, tables))


def top_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent subjects of English editions, ranked."""
    return pr.top_subjects(pr.subject_counts(cur.subject_entries(_dump(spark, tables))), 20)


def explode_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """One row per subject entry of every English edition row."""
    return cur.subject_entries(_dump(spark, tables))


def subject_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Subject entries of English editions per subject and year."""
    return cur.subject_year_counts(_dump(spark, tables))


def language_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Dump rows per listed language code."""
    return pr.language_counts(ed.project_editions(_dump(spark, tables)))


def dump_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct keys and unreadable payloads per record type."""
    return pr.dump_type_counts(_dump(spark, tables))


def payload_field_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """How often each edition field is present in edition payloads."""
    return pr.payload_field_coverage(_dump(spark, tables))


def malformed_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Dump rows whose payload is missing or unreadable."""
    return pr.malformed_payloads(_dump(spark, tables))


# --- revisions and deltas -----------------------------------------------------------------


def latest_editions(spark: SparkSession, tables: str) -> DataFrame:
    """The current revision of every record that is still an edition."""
    return cat.latest_editions(_dump(spark, tables))


def duplicate_isbns(spark: SparkSession, tables: str) -> DataFrame:
    """ISBNs claimed by more than one current edition record."""
    return cat.duplicate_isbns(cat.latest_editions(_dump(spark, tables)))


def parse_dump_lines(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """Good delta-file lines as typed dump records.

    The rejected lines are written to ``quarantine_path`` with file, line number
    and reason; by default to a new folder below the session's checkpoint folder.
    """
    good, rejected = parse_delta_lines(table(spark, tables, "dump_delta_lines"))
    rejected.write.parquet(quarantine_path or scratch_path(spark, "rejected-lines"))
    return good


def parse_dump_lines_header(spark: SparkSession, tables: str) -> DataFrame:
    """Delta-file lines read leniently with the first line of each file taken as a header."""
    return read_delta_lines_with_header(table(spark, tables, "dump_delta_lines"))


def catalogue_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The latest-revision catalogue after merging the delta lines into the dump."""
    catalogue, _ = cat.catalogue_upsert(_dump(spark, tables), table(spark, tables, "dump_delta_lines"))
    return catalogue


def stale_delta_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Good delta lines older than their record's current revision in the dump."""
    return cat.stale_delta_lines(_dump(spark, tables), table(spark, tables, "dump_delta_lines"))


# --- ISBN expansion -------------------------------------------------------------------------


def combine_isbns(spark: SparkSession, tables: str) -> DataFrame:
    """Each recent fiction row's ISBN-13 and ISBN-10 lists joined into one list."""
    return ed.combine_isbns(cur.recent_fiction(_dump(spark, tables)))


def explode_isbns(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ISBN of every recent fiction row."""
    return ed.explode_isbns(cur.recent_fiction(_dump(spark, tables)))


def explode_isbns_both(spark: SparkSession, tables: str) -> DataFrame:
    """As explode_isbns, but an edition lacking either ISBN list gives no rows."""
    return ed.explode_isbns(cur.recent_fiction(_dump(spark, tables)), require_both=True)


# --- cover work lists and downloads ---------------------------------------------------------



def _work(spark, tables):

    return materialize(_covers.cover_work_list(cur.recent_fiction(_dump(spark, tables))))


def recent_fiction_isbns(spark: SparkSession, tables: str) -> DataFrame:
    """The cover URL of every ISBN of the recent fiction editions."""
    return _work(spark, tables).select("key", "isbn_pos", "isbn_single", "image_url")


def sql_cover_url(spark: SparkSession, tables: str) -> DataFrame:
    """The ISBN work list computed by SQL with the registered ``get_image_url`` function."""
    exploded = ed.explode_isbns(cur.recent_fiction(_dump(spark, tables)))
    return _covers.cover_work_list_sql(spark, exploded)


def cover_url_list(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct cover URL the recent fiction editions need, with its number of ISBN rows."""
    return _covers.cover_url_list(_work(spark, tables))


def latest_cover_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """The latest download outcome of every URL in the fetch log."""
    return _cv.latest_fetches(table(spark, tables, "cover_fetches"))


def decode_covers(spark: SparkSession, tables: str) -> DataFrame:
    """RGB pixels of every URL whose latest download decodes."""
    return _cv.decode_covers(_cv.latest_fetches(table(spark, tables, "cover_fetches")))


def placeholder_covers(spark: SparkSession, tables: str) -> DataFrame:
    """URLs whose latest download is a real cover (decodable and not 1x1), with its size."""
    latest = _cv.latest_fetches(table(spark, tables, "cover_fetches")).filter("ok")
    decoded = _cv.decode_bodies(latest, pixels=False).filter("width is not null")
    return _cv.drop_placeholder_covers(decoded).select("url", "width", "height")


def cover_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How many latest successful downloads decode to each image size (null size: undecodable)."""
    return _covers.cover_size_profile(table(spark, tables, "cover_fetches"))


def cover_fetch_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Every needed cover URL without a usable cover, with the reason."""
    return _covers.cover_fetch_errors(_work(spark, tables), table(spark, tables, "cover_fetches"))


def refetch_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Needed cover URLs worth fetching again."""
    return _covers.refetch_candidates(_work(spark, tables), table(spark, tables, "cover_fetches"))


def embed_cover_images(spark: SparkSession, tables: str, encoder_factory, batch_size: int = 64) -> DataFrame:
    """One embedding per real cover URL of the fetch log, from the supplied image encoder."""
    latest = _cv.latest_fetches(table(spark, tables, "cover_fetches"))
    return _covers.embedded_covers(latest, encoder_factory, batch_size).select("url", "image_embedding")


def cover_embeddings(spark: SparkSession, tables: str, encoder_factory, batch_size: int = 64) -> DataFrame:
    """The embedding table: one row per recent fiction ISBN with a real cover."""
    curated = cur.recent_fiction(_dump(spark, tables))
    return _covers.cover_embeddings(curated, table(spark, tables, "cover_fetches"), encoder_factory, batch_size)


def cover_embedding_files(spark: SparkSession, tables: str, encoder_factory, root: str, batch_size: int = 64) -> DataFrame:
    """The embedding table written as CSV (``<root>/embeddings``) and read back; failed URLs go to ``<root>/failures``."""
    curated = cur.recent_fiction(_dump(spark, tables))
    _covers.write_cover_embeddings(curated, table(spark, tables, "cover_fetches"), encoder_factory,
                                   f"{root}/embeddings", f"{root}/failures", batch_size)
    return _covers.read_cover_embeddings(spark, f"{root}/embeddings")


def fetch_covers(spark: SparkSession, tables: str, fetcher_factory, store: str, tasks: int | None = None) -> DataFrame:
    """Every cover the recent fiction editions need, downloaded once into ``store``, with failures."""
    return download_covers(spark, _covers.cover_url_list(_work(spark, tables)), fetcher_factory, store, tasks)


def refresh_search_corpus(spark: SparkSession, tables: str, encoder_factory, path: str) -> DataFrame:
    """The embedding table after the delta files, written to ``path``; covers with a stored vector are not encoded again."""
    return refresh_embeddings(spark, catalogue_upsert(spark, tables), _covers_table(spark, tables),
                              table(spark, tables, "cover_fetches"), encoder_factory, path)


def renew_changed_covers(spark: SparkSession, tables: str, encoder_factory, path: str) -> DataFrame:
    """The embedding table written to ``path`` with replaced covers encoded again."""
    return renew_embeddings(spark, _covers_table(spark, tables), table(spark, tables, "cover_fetches"), encoder_factory, path)


def resume_cover_embedding(spark: SparkSession, tables: str, encoder_factory, state_dir: str,
                           stops: int = 2, buckets: int = 4) -> DataFrame:
    """The embedding table built by a run that is stopped ``stops`` times and restarted.

    ``state_dir`` holds the run's stored bytes, embeddings and failures, and
    the final table (``<state_dir>/final``).
    """
    state = state_dir
    out = f"{state}/final"
    curated = cur.recent_fiction(_dump(spark, tables))
    fetches = table(spark, tables, "cover_fetches")
    for _ in range(stops):
        if resume_cover_embeddings(spark, curated, fetches, encoder_factory, state, out, buckets=buckets, max_rounds=1):
            break
    while not resume_cover_embeddings(spark, curated, fetches, encoder_factory, state, out, buckets=buckets):
        pass
    return spark.read.parquet(out)


# --- search ------------------------------------------------------------------------------------


def _requests(spark, tables):
    return table(spark, tables, "search_requests")


def _covers_table(spark, tables):
    return table(spark, tables, "cover_vectors")


def search_request_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each search request can be searched, and why not."""
    return _search.request_validation(_requests(spark, tables))


def score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable request scored against every usable corpus cover."""
    return _search.score_pairs(_requests(spark, tables), _covers_table(spark, tables))


def dedupe_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Scored pairs with equal title and score collapsed per request."""
    return _search.distinct_hits(_requests(spark, tables), _covers_table(spark, tables))


def top_k_cosine(spark: SparkSession, tables: str) -> DataFrame:
    """The four highest-cosine covers per request, no de-duplication."""
    return _search.top_k_cosine(_requests(spark, tables), _covers_table(spark, tables), k=4, offset=0)


def top_k_l2(spark: SparkSession, tables: str) -> DataFrame:
    """The exact three nearest collection covers by L2 per text request."""
    return _search.top_k_l2(_requests(spark, tables), _covers_table(spark, tables), k=3)


def attach_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Exact L2 hits with title, description and cover URL."""
    return _search.attach_fields(_requests(spark, tables), _covers_table(spark, tables), k=3)


def text_search_exact(spark: SparkSession, tables: str) -> DataFrame:
    """15 covers per text request by cosine, best hit skipped, duplicates removed."""
    return _search.search_by_text(_requests(spark, tables), _covers_table(spark, tables), k=15, offset=1)


def text_search_offset0(spark: SparkSession, tables: str) -> DataFrame:
    """4 covers per text request by cosine, best hit kept, duplicates removed."""
    return _search.search_by_text(_requests(spark, tables), _covers_table(spark, tables), k=4, offset=0)


def image_search_exact(spark: SparkSession, tables: str) -> DataFrame:
    """15 covers per image request by cosine, best hit skipped, duplicates removed."""
    return _search.search_by_image(_requests(spark, tables), _covers_table(spark, tables), k=15, offset=1)


def typed_text_search(spark: SparkSession, tables: str, encoder_factory, k: int = 15, offset: int = 1) -> DataFrame:
    """15 covers per text request by what it says, encoded here; best hit skipped, duplicates removed."""
    return _search.search_typed_text(_requests(spark, tables), _covers_table(spark, tables), encoder_factory, k, offset)


def cover_url_search(spark: SparkSession, tables: str, encoder_factory, k: int = 15, offset: int = 1) -> DataFrame:
    """15 covers per image request by the cover at its URL, encoded here; best hit skipped, duplicates removed."""
    return _search.search_cover_urls(_requests(spark, tables), table(spark, tables, "cover_fetches"),
                                     _covers_table(spark, tables), encoder_factory, k, offset)


def similar_covers(spark: SparkSession, tables: str) -> DataFrame:
    """The four covers most similar to each cover of the corpus."""
    return _similar.similar_covers(_covers_table(spark, tables), k=4)


def nonempty_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cover rows carrying a non-empty embedding."""
    c = _covers_table(spark, tables)
    return c.filter(F.col("image_embedding").isNotNull() & (F.size("image_embedding") > 0))


def validate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every cover row with the reason it cannot enter the vector collection, if any."""
    c = _covers_table(spark, tables)
    reason = F.coalesce(vector_reason(F.col("image_embedding")), title_reason(F.col("title")))
    return c.select("key", "isbn_single", "image_url", reason.alias("reason"))


def dedupe_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The search corpus with repeated covers (same title and vector) removed."""
    return dedupe_corpus_rows(_search.valid_corpus(_covers_table(spark, tables)))


def vector_collection_load(spark: SparkSession, tables: str, path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """The vector collection rows with unique ids.

    With ``path``, the collection there is dropped and recreated, rejected rows
    go to ``quarantine_path`` with their reason, the ids are checked for
    uniqueness, and the written table is returned.
    """
    valid, rejected = collection_table(_covers_table(spark, tables))
    if path is None:
        return valid
    write_vector_collection(spark, valid, path, rejected, quarantine_path)
    return spark.read.parquet(path)


def embed_query_texts(spark: SparkSession, tables: str, encoder_factory, batch_size: int = 64) -> DataFrame:
    """The supplied text encoder's vector for each text request (null when it cannot encode)."""
    text_requests = _requests(spark, tables).filter(_search.request_mode() == "text")
    return embed_texts(text_requests, encoder_factory, batch_size=batch_size)


def embedding_csv_roundtrip(spark: SparkSession, tables: str, path: str) -> DataFrame:
    """Cover vectors exported as CSV at ``path`` with comma-joined floats and parsed back."""
    rows = _covers_table(spark, tables).filter(
        F.col("image_embedding").isNotNull() & (F.size("image_embedding") > 0)
        & ~F.exists("image_embedding", lambda x: x.isNull())
    )
    write_embedding_csv(rows.select("key", "isbn_single", "image_url", "image_embedding"), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("key", "isbn_single", "image_url", "image_embedding_str")])
    back = read_embedding_csv(spark, path, schema)
    return back.select("key", "isbn_single", "image_url", "image_embedding_str", "image_embedding")


def dump_to_search_corpus(spark: SparkSession, tables: str, encoder_factory, root: str, batch_size: int = 64,
                          shards: int = 500) -> DataFrame:
    """Dump to vector collection, each stage written below ``root``; returns the collection."""
    return build_search_corpus(spark, _dump(spark, tables), table(spark, tables, "cover_fetches"), encoder_factory,
                               root, batch_size=batch_size, shards=shards)


# --- books and search quality -------------------------------------------------------------------


def search_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction records per year, and how many of them have an ISBN and a cover to search by."""
    return books.search_coverage(latest_editions(spark, tables), table(spark, tables, "cover_fetches"))


def recent_fiction_works(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction with all editions of a work as one book with one cover."""
    return books.works(latest_editions(spark, tables), table(spark, tables, "cover_fetches"))


def recent_fiction_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Recent fiction records that the delta files add, change or remove."""
    return books.changes(_dump(spark, tables), table(spark, tables, "dump_delta_lines"))


def standard_isbns(spark: SparkSession, tables: str) -> DataFrame:
    """Every current record's ISBNs in the 13-digit form, or what is wrong with them."""
    return books.standard_isbns(latest_editions(spark, tables))


def keyword_search(spark: SparkSession, tables: str) -> DataFrame:
    """15 recent fiction records per text request by the words of title and description."""
    return keywords.keyword_search(_requests(spark, tables), latest_editions(spark, tables), k=15)


def search_precision(spark: SparkSession, tables: str) -> DataFrame:
    """The share of relevant covers among the judged hits of four searches."""
    searches = {search.__name__: search(spark, tables) for search in (text_search_exact, image_search_exact, text_search_offset0, top_k_l2)}
    return quality.search_precision(searches, table(spark, tables, "relevance_judgements"))


def title_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Titles that different cover vectors share."""
    return quality.title_collisions(_covers_table(spark, tables))


# --- inverted-file index ------------------------------------------------------------------------


def ivf_train(spark: SparkSession, tables: str, nlist: int = 768, seed: int = 0) -> DataFrame:
    """Centroids of ``nlist`` L2 cells trained on the collection rows."""
    return ivf.train_centroids(_search.collection_rows(_covers_table(spark, tables)), nlist=nlist, seed=seed)


def ivf_assign(spark: SparkSession, tables: str, centroids: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Every collection row filed under its nearest centroid (trained here when none is given).

    The rows are written to ``path`` partitioned by cell and read back; by
    default that is a new folder below the session's checkpoint folder.
    """
    rows = _search.collection_rows(_covers_table(spark, tables)).select(
        "image_url", "isbn_single", "title", "image_embedding")
    if centroids is None:
        centroids = ivf_train(spark, tables)
    path = path or scratch_path(spark, "cells")
    ivf.assign_cells(rows, ivf.centroid_matrix(centroids)).write.partitionBy("cell_id").parquet(path)
    return spark.read.parquet(path).select("image_url", "isbn_single", "title", "cell_id")


def ivf_build(spark: SparkSession, tables: str, nlist: int = 768, seed: int = 0) -> DataFrame:
    """The collection rows with their cell after training the index."""
    _, assigned = index.build_index(_covers_table(spark, tables), nlist, seed)
    return assigned.select("image_url", "isbn_single", "cell_id")


def ivf_search(spark: SparkSession, tables: str, nprobe: int = 16, nlist: int = 768) -> DataFrame:
    """Top three hits per text request among the ``nprobe`` nearest cells."""
    centroids, assigned = index.build_index(_covers_table(spark, tables), nlist)
    return index.ivf_search(_requests(spark, tables), materialize(assigned), centroids, 3, nprobe)


def ivf_recall(spark: SparkSession, tables: str, nlist: int = 768) -> DataFrame:
    """Recall@3 of the indexed search against exact search for several probe counts."""
    return index.ivf_recall(_requests(spark, tables), _covers_table(spark, tables), nlist=nlist)


def indexed_search(spark: SparkSession, tables: str, nprobe: int = 64) -> DataFrame:
    """Titles of the three nearest covers per text request through the index."""
    return index.indexed_search(_requests(spark, tables), _covers_table(spark, tables), nprobe=nprobe)
