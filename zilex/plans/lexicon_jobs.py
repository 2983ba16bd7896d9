"""The lexicon build: snapshot, frequency tables, words, and index documents.

A build lives in one folder under the shared work root, named after its inputs
and parameters. Each step writes one folder and is skipped when that folder's
write has committed (``_SUCCESS``), so a build stopped anywhere resumes where it
stopped and ends in the same state; no step appends, so nothing is duplicated.

Folders of a build::

    snapshot/                         item_name, goods_category (JSON Lines)
    frequency/goods_category=c/position=p/   top characters (JSON Lines); c = 0 global, p = 0 any
    words/goods_category=c/name_len=n/       words (Parquet); c = 0 global

The snapshot and frequency tables are small exchange files; the word table and
the index hold up to k⁴ rows per scope and use Parquet.
    index/goods-category/batch=00-global/    global documents
    index/goods-category/batch=01-category/  category documents, resolved
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.romanize import register_pinyin
from zilex.operators import catalog, index, publish, words
from zilex.plans import catalog_jobs
from zilex.session import job_dir, input_key, work_dir
from zilex.sources import files, fs, search_index, tables
from zilex.sources.tables import FREQUENCY, NAME_COUNTS, WORDS

GLOBAL_BATCH = "00-global"
CATEGORY_BATCH = "01-category"


def _code_key() -> str:
    """Changes when the library's code changes, so an old build is not reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for base, _dirs, names in sorted(os.walk(root)):
        for name in sorted(names):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


@dataclass(frozen=True)
class Build:
    root: str
    k: int = settings.TOP_K
    min_count: int = settings.MIN_COUNT
    lengths: tuple[int, ...] = settings.LENGTHS
    categories: tuple[int, ...] = settings.CATEGORIES

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def frequency(self) -> str:
        return f"{self.root}/frequency"

    @property
    def words(self) -> str:
        return f"{self.root}/words"

    @property
    def index(self) -> str:
        return f"{self.root}/index"

    @property
    def marks_producers(self) -> bool:
        """Whether each word records all categories making it. Category codes above 62 don't
        fit; words of such a build are then resolved by a shuffle."""
        return max(self.categories) <= publish.MAX_MASK_CATEGORY


def build_for(spark: SparkSession, sf_dir: str, **params) -> Build:
    """The build folder for the tables in ``sf_dir`` and the given parameters."""
    key = input_key(spark, tables.table_path(sf_dir, "goods"), tables.table_path(sf_dir, "readings"))
    tag = hashlib.sha256(repr(sorted(params.items())).encode()).hexdigest()[:8]
    root = work_dir(spark, "lexicon", f"{key}-{_code_key()}-{tag}")
    return Build(root, **params)


def _run_once(spark: SparkSession, path: str, step) -> None:
    if not fs.is_complete(spark, path):
        step()


# ------------------------------------------------------------------ steps


def ensure_snapshot(spark: SparkSession, goods: DataFrame, b: Build) -> None:
    _run_once(spark, b.snapshot, lambda: catalog_jobs.extract_snapshot(goods, b.snapshot))


def ensure_frequency(spark: SparkSession, b: Build) -> None:
    def step():
        items = catalog_jobs.snapshot_items(spark, b.snapshot)
        catalog_jobs.write_frequency_tables(items, b.frequency, k=b.k, categories=b.categories)

    _run_once(spark, b.frequency, step)


def frequency_slice(spark: SparkSession, b: Build, category: int | None = None, position: int | None = None) -> DataFrame:
    df = files.read_json(spark, b.frequency, FREQUENCY)
    if category is not None:
        df = df.where(F.col("goods_category") == category)
    if position is not None:
        df = df.where(F.col("position") == position)
    return df


def top_chars_global(spark: SparkSession, b: Build) -> DataFrame:
    return frequency_slice(spark, b, settings.GLOBAL_SCOPE, 0).select("name", "counts")


def top_chars_by_category(spark: SparkSession, b: Build) -> DataFrame:
    return frequency_slice(spark, b, position=0).where(F.col("goods_category") > 0).select(
        "goods_category", "name", "counts"
    )


def top_position_chars_by_category(spark: SparkSession, b: Build) -> DataFrame:
    return frequency_slice(spark, b).where((F.col("goods_category") > 0) & (F.col("position") > 0)).select(
        "goods_category", "position", "name", "counts"
    )


def all_words(
    spark: SparkSession, b: Build, readings: DataFrame | None = None, scopes: Sequence[int] | None = None
) -> DataFrame:
    """Global (scope 0) and per-category words, generated from the frequency tables; with
    ``scopes``, those of the given categories only.

    With ``readings``, every character list also carries each character's
    scope mask for its step, so the words come out with their producing scopes
    (see ``operators.publish``) at no extra pass.
    """
    glob_first, glob_steps = words.global_word_lists(top_chars_global(spark, b), b.lengths)
    cat_first, cat_steps = words.category_word_lists(
        top_chars_by_category(spark, b), top_position_chars_by_category(spark, b), b.lengths, b.min_count
    )
    first = glob_first.unionByName(cat_first)
    steps = {n: glob_steps[n].unionByName(cat_steps[n]) for n in glob_steps}
    if scopes is not None:
        wanted = F.col("goods_category").isin(list(scopes))
        first, steps = first.where(wanted), {n: chars.where(wanted) for n, chars in steps.items()}
    if readings is None or not b.marks_producers:
        return words.build_words(first, steps, lengths=b.lengths).withColumn("producers", F.lit(None).cast("long"))
    lookup = F.broadcast(word_lookup(spark, b, readings))

    def annotate(chars: DataFrame, step: int) -> DataFrame:
        return chars.join(lookup.select(F.col("ch").alias("name"), F.col(f"m{step}").alias("producers")), "name", "left")

    return words.build_words(annotate(first, 1), {n: annotate(df, n) for n, df in steps.items()}, with_pinyin=True, lengths=b.lengths)


def ensure_words(spark: SparkSession, b: Build, readings: DataFrame) -> None:
    """Write the word table: every scope's words with their producing scopes."""

    def step():
        cols = ["name", "counts", "goods_category", "name_len", "producers"]
        out = all_words(spark, b, readings).select(*cols)
        files.write_parquet(out, b.words, partition_by=["goods_category", "name_len"])

    _run_once(spark, b.words, step)


def words_ready(spark: SparkSession, sf_dir: str) -> Build:
    """The build for ``sf_dir`` with its snapshot, frequency tables and words in place."""
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    ensure_words(spark, b, tables.read_readings(spark, sf_dir))
    return b


def read_words(spark: SparkSession, b: Build) -> DataFrame:
    """Every word of the build with its scope, read with a declared schema."""
    return files.read_parquet(spark, b.words, WORDS).select("goods_category", "name", "counts", "name_len")


WORDS_RESOLVED = tables.extended(WORDS, producers="long")


def word_lookup(spark: SparkSession, b: Build, readings: DataFrame) -> DataFrame:
    """Per character of any list: reading and scope masks (see ``operators.publish``)."""
    glob = top_chars_global(spark, b)
    by_cat = top_chars_by_category(spark, b)
    by_pos = top_position_chars_by_category(spark, b)
    masks = None
    if b.marks_producers:
        masks = publish.category_masks(by_cat, by_pos, b.lengths, b.min_count, top_chars_global=glob)
    chars = glob.select("name").unionByName(by_cat.select("name")).unionByName(by_pos.select("name"))
    return publish.char_lookup(chars, readings, masks, max(b.lengths))


def ensure_index(spark: SparkSession, b: Build, readings: DataFrame) -> None:
    """Publish global documents, then category documents, as two index batches.

    The word table already records each word's producing scopes, so category
    documents that a higher category overwrites are dropped row by row before
    the write; the pinyin comes from broadcast lookups. Nothing is shuffled.
    """
    lookup = word_lookup(spark, b, readings)
    resolved = files.read_parquet(spark, b.words, WORDS_RESOLVED)

    def publish_global():
        glob = resolved.where(F.col("goods_category") == settings.GLOBAL_SCOPE)
        search_index.write_batch(publish.documents_with_pinyin(glob, lookup, max(b.lengths)), b.index, GLOBAL_BATCH)

    def publish_categories():
        cats = resolved.where(F.col("goods_category") > settings.GLOBAL_SCOPE)
        if b.marks_producers:
            docs = publish.documents_with_pinyin(cats.where(publish.survives()), lookup, max(b.lengths))
        else:
            docs = index.last_write_wins(publish.documents_with_pinyin(cats, lookup, max(b.lengths)))
        search_index.write_batch(docs, b.index, CATEGORY_BATCH)

    _run_once(spark, search_index.batch_path(b.index, GLOBAL_BATCH), publish_global)
    _run_once(spark, search_index.batch_path(b.index, CATEGORY_BATCH), publish_categories)


def final_documents(spark: SparkSession, b: Build, readings: DataFrame) -> DataFrame:
    """The documents the index holds after the build.

    Every category document survives (they were resolved before writing); a
    global document survives when no category makes the same word, which the
    word table records per row. Nothing is shuffled, unless category codes are too high
    for that record.
    """
    cats = search_index.read_batch(spark, b.index, CATEGORY_BATCH)
    resolved = files.read_parquet(spark, b.words, WORDS_RESOLVED)
    glob = resolved.where(F.col("goods_category") == settings.GLOBAL_SCOPE)
    if b.marks_producers:
        glob = glob.where(publish.survives())
    else:
        glob = glob.join(cats.select("name"), "name", "left_anti").select(*glob.columns)
    return cats.unionByName(publish.documents_with_pinyin(glob, word_lookup(spark, b, readings), max(b.lengths)))


def run_build(spark: SparkSession, sf_dir: str, **params) -> Build:
    """Run (or resume) every step of the build over the tables in ``sf_dir``."""
    b = build_for(spark, sf_dir, **params)
    goods = tables.read_goods(spark, sf_dir)
    readings = tables.read_readings(spark, sf_dir)
    ensure_snapshot(spark, goods, b)
    ensure_frequency(spark, b)
    ensure_words(spark, b, readings)
    ensure_index(spark, b, readings)
    return b


# ------------------------------------------------------------- query jobs


def lexicon_build_all_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole build from goods to the word index; returns the index's documents."""
    b = run_build(spark, sf_dir)
    return final_documents(spark, b, tables.read_readings(spark, sf_dir))


def global_words_job(spark: SparkSession, sf_dir: str, lengths: Sequence[int] = settings.LENGTHS) -> DataFrame:
    """Every 2- to 4-permutation of the global top characters; one folder per length."""
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    out = job_dir(spark, "global_words", sf_dir)
    glob = words.global_words(top_chars_global(spark, b), tuple(lengths))
    files.write_json(glob.select("name", "counts", "name_len"), out, partition_by=["name_len"])
    return files.read_json(spark, out, tables.extended(NAME_COUNTS, name_len="long"))


def category_words_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's 2- to 4-character words; one folder per category and length.

    The category and category-position top-character folders are read back with
    a declared schema; the output folder is replaced as a whole, so a slice that
    became empty keeps no old files. Its files are compressed, as the words of a
    slice repeat almost everything.
    """
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    out = job_dir(spark, "category_words", sf_dir)
    cat = words.category_words(top_chars_by_category(spark, b), top_position_chars_by_category(spark, b))
    cat = cat.select("name", "counts", "goods_category", "name_len")
    files.write_json(cat, out, partition_by=["goods_category", "name_len"], compression="gzip")
    return files.read_json(spark, out, WORDS).select("goods_category", "name", "counts", "name_len")


def category_words_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The category words of the (resumed) build for ``sf_dir``."""
    b = words_ready(spark, sf_dir)
    return read_words(spark, b).where(F.col("goods_category") > settings.GLOBAL_SCOPE)


def lexicon_all_scopes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Global and category words together, one row per scope and word."""
    b = words_ready(spark, sf_dir)
    return read_words(spark, b)


def index_collisions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words made by several scopes, of which the index keeps only one.

    Only words whose producer mask has two or more scopes reach the grouping,
    so the shuffle carries collisions, not the whole lexicon.
    """
    b = words_ready(spark, sf_dir)
    marked = files.read_parquet(spark, b.words, WORDS_RESOLVED)
    colliding = marked.where(F.bit_count("producers") >= 2).select("goods_category", "name", "counts", "name_len")
    return index.collisions(colliding)


def top_words_by_category_job(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` best words per category and length."""
    top = words.top_words(category_words_of(spark, sf_dir), n)
    return top.select("goods_category", "name_len", "rank", "name", "counts")


def word_slice_lookup_job(spark: SparkSession, sf_dir: str, category: int = 7, length: int = 2) -> DataFrame:
    """One category's words of one length, read from that slice's folder only."""
    b = words_ready(spark, sf_dir)
    return word_slice(spark, b.words, category, length)


def word_slice(spark: SparkSession, words_root: str, category: int, length: int) -> DataFrame:
    return files.read_slice(spark, words_root, WORDS, fmt="parquet", goods_category=category, name_len=length).select(
        "name", "counts"
    )


def slice_row_counts_job(
    spark: SparkSession,
    sf_dir: str,
    categories: Sequence[int] = settings.CATEGORIES,
    lengths: Sequence[int] = settings.LENGTHS,
) -> DataFrame:
    """Words per category and length, 0 for empty slices."""
    counts = category_words_of(spark, sf_dir).groupBy("goods_category", "name_len").agg(
        F.count(F.lit(1)).alias("words")
    )
    grid = spark.createDataFrame(
        [(int(c), int(n)) for c in categories for n in lengths], "goods_category long, name_len long"
    )
    return grid.join(F.broadcast(counts), ["goods_category", "name_len"], "left").select(
        "goods_category", "name_len", F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("words")
    )


def observed_word_hits(
    cat_words: DataFrame,
    items: DataFrame,
    lengths: Sequence[int] = settings.LENGTHS,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Per category word: how many items of its category contain it in their cleaned name.

    Each item contributes each distinct substring of a word length once; the
    (category, substring) item counts are then joined to the words by equality,
    so no word is compared with any item directly. With ``lookup`` (the build's
    per-character scope masks), substrings that their category cannot have made
    are dropped first, which leaves a count table small enough to broadcast, so
    the words are never shuffled.
    """

    def substrings(n: int):
        starts = F.sequence(F.lit(1), F.greatest(F.col("han_len").cast("int") - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.col("clean_name").substr(i, F.lit(n)))

    grams = items.where(F.col("han_len") >= min(lengths)).select(
        "goods_category",
        F.explode(F.array_distinct(F.flatten(F.array(*[substrings(n) for n in lengths])))).alias("name"),
    ).where(F.length("name") >= min(lengths))
    if lookup is not None:
        marked = publish.with_producers(grams, lookup, max(lengths))
        made_here = F.expr("shiftright(producers, cast(goods_category AS INT)) & 1 = 1")
        grams = marked.where(catalog.in_categories() & made_here).select("goods_category", "name")
    hits = grams.groupBy("goods_category", "name").agg(F.count(F.lit(1)).alias("hits"))
    return cat_words.join(hits, ["goods_category", "name"], "left").select(
        "goods_category", "name", "counts", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")
    )


def observed_word_hits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    items = catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, sf_dir)))
    b = words_ready(spark, sf_dir)
    lookup = word_lookup(spark, b, tables.read_readings(spark, sf_dir))
    return observed_word_hits(category_words_of(spark, sf_dir), items, b.lengths, lookup)


# ----------------------------------------------------------- publishing


def publish_global_words_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Global words as index documents (category 0), one index batch per length.

    Lengths are read slice by slice with a declared schema; an empty length
    writes nothing. ``pinYin`` is registered for SQL as well.
    """
    b = words_ready(spark, sf_dir)
    readings = tables.read_readings(spark, sf_dir)
    register_pinyin(spark, readings)
    glob = top_chars_global(spark, b)
    lookup = publish.char_lookup(glob, readings, None, max(b.lengths))
    root = job_dir(spark, "publish_global_words", sf_dir)
    for n in b.lengths:
        slice_df = files.read_slice(spark, b.words, WORDS, fmt="parquet", goods_category=settings.GLOBAL_SCOPE, name_len=n)
        if slice_df.isEmpty():
            continue
        docs = publish.resolve_documents(slice_df, lookup, max(b.lengths))
        search_index.write_batch(docs, root, f"{GLOBAL_BATCH}-len{n}")
    return index_state_or_empty(spark, root)


def publish_category_words_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every category's words as documents keyed by the word, higher categories
    winning, resolved before the write so task order cannot matter."""
    b = words_ready(spark, sf_dir)
    readings = tables.read_readings(spark, sf_dir)
    by_cat = top_chars_by_category(spark, b)
    by_pos = top_position_chars_by_category(spark, b)
    masks = publish.category_masks(by_cat, by_pos, b.lengths, b.min_count)
    chars = by_cat.select("name").unionByName(by_pos.select("name"))
    lookup = publish.char_lookup(chars, readings, masks, max(b.lengths))
    cats = read_words(spark, b).where(F.col("goods_category") > settings.GLOBAL_SCOPE)
    root = job_dir(spark, "publish_category_words", sf_dir)
    search_index.write_batch(publish.resolve_documents(cats, lookup, max(b.lengths)), root, CATEGORY_BATCH)
    # The index holds this batch alone, in which no id occurs twice.
    return search_index.read_batch(spark, root, CATEGORY_BATCH)


def index_state_or_empty(spark: SparkSession, root: str) -> DataFrame:
    if not fs.exists(spark, f"{root}/{settings.INDEX_NAME}"):
        return spark.createDataFrame([], tables.DOCUMENT)
    return search_index.index_state(spark, root)


def index_bulk_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The build's documents as bulk request pairs, written as compressed NDJSON files:
    their lines repeat almost everything, so that this saves most of the disk."""
    docs = lexicon_build_all_job(spark, sf_dir)
    pairs = search_index.bulk_pairs(docs)
    out = job_dir(spark, "index_bulk_export", sf_dir)
    search_index.write_bulk_files(pairs, out, compression="gzip")
    return pairs


def build_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lexicon_build_all_job(spark, sf_dir)


def stored_not_built(spark: SparkSession, b: Build, stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored documents whose id the build does not produce.

    Whether a build makes a word follows from the characters' scope masks
    alone, so each stored row is checked by broadcast lookups: the new
    documents (up to k⁴ per scope) are never shuffled against the stored index.
    """
    lookup = word_lookup(spark, b, readings)
    cols = stored.columns
    renamed = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.col("doc_id").alias("name"))
    marked = publish.with_producers(renamed, lookup, max(b.lengths))
    return marked.where(~publish.is_built(lengths=b.lengths)).select(*[F.col(f"_s_{c}").alias(c) for c in cols])


def _build_and_stored(spark: SparkSession, sf_dir: str):
    b = run_build(spark, sf_dir)
    readings = tables.read_readings(spark, sf_dir)
    stored = tables.read_lexicon_index(spark, sf_dir)
    return b, readings, stored


def index_upsert_merge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored index with the build's documents upserted, written as a new table.

    New documents replace stored ones with the same id; stored documents the
    build does not produce are kept as they are.
    """
    b, readings, stored = _build_and_stored(spark, sf_dir)
    new = index.as_stored(final_documents(spark, b, readings))
    kept = stored_not_built(spark, b, stored, readings).select(
        "doc_id", "name", "counts", "goods_category", "name_len", "pin_yin", F.lit("kept").alias("source")
    )
    out = job_dir(spark, "index_upsert_merge", sf_dir)
    files.write_parquet(new.unionByName(kept), out)
    return spark.read.parquet(out)


def index_change_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each id of the build or the stored index: added, removed, changed or same.

    New documents meet the stored ones in a left join (the stored side is the
    one Spark can broadcast when small); removed ids come from the scope masks.
    """
    b, readings, stored = _build_and_stored(spark, sf_dir)
    docs = final_documents(spark, b, readings)
    seen = index.change_report(docs, stored, how="left")
    removed = stored_not_built(spark, b, stored, readings).select(
        "doc_id", F.lit("removed").alias("status"), F.col("counts").alias("old_counts"), F.lit(None).cast("long").alias("new_counts")
    )
    return seen.unionByName(removed)


def index_stale_docs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored documents the new build no longer produces."""
    b, readings, stored = _build_and_stored(spark, sf_dir)
    return stored_not_built(spark, b, stored, readings).select("doc_id", "goods_category", "name_len", "counts", "indexed_at")


def index_state_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return index.state_summary(build_documents(spark, sf_dir))


def pinyin_homophones_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return index.homophones(build_documents(spark, sf_dir))


# ------------------------------------------------------ permutation jobs


def pair_permutations_sorted_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered pairs of different global top characters, ranked by score, written
    as JSON Lines in rank order.

    There are at most k·(k-1) pairs, so the global ranking runs in one task on a
    table whose size is fixed by k, not by the catalogue.
    """
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    pairs = words.global_words(top_chars_global(spark, b), (2,), partitions=1)
    ranked = pairs.select(
        "name", "counts", F.row_number().over(Window.orderBy(F.col("counts").desc(), F.col("name").asc())).cast("long").alias("rank")
    )
    out = job_dir(spark, "pair_permutations_sorted", sf_dir)
    files.write_json(ranked.orderBy("rank"), out)
    return files.read_json(spark, out, tables.extended(NAME_COUNTS, rank="long"))


def quad_permutation_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered 4-tuples of different global top characters, sharded by the rank
    indexes of their first two characters, ranked within each shard and written
    one folder per shard in rank order."""
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    top = top_chars_global(spark, b)
    indexed = top.select(
        F.col("name").alias("_ch"),
        (F.row_number().over(Window.orderBy(F.col("counts").desc(), F.col("name").asc())) - 1).cast("long").alias("_i"),
    )
    quads = words.global_words(top, (2, 3, 4)).where(F.col("name_len") == 4)
    first = F.broadcast(indexed.select(F.col("_ch").alias("_c1"), F.col("_i").alias("shard_i")))
    second = F.broadcast(indexed.select(F.col("_ch").alias("_c2"), F.col("_i").alias("shard_j")))
    sharded = (
        quads.join(first, F.col("name").substr(1, 1) == F.col("_c1"))
        .join(second, F.col("name").substr(2, 1) == F.col("_c2"))
        .select("shard_i", "shard_j", "name", "counts")
    )
    w = Window.partitionBy("shard_i", "shard_j").orderBy(F.col("counts").desc(), F.col("name").asc())
    ranked = sharded.withColumn("shard_rank", F.row_number().over(w).cast("long"))
    out = job_dir(spark, "quad_permutation_shards", sf_dir)
    files.write_json(ranked, out, partition_by=["shard_i", "shard_j"], sort_within=["shard_rank"])
    schema = tables.extended(NAME_COUNTS, shard_rank="long", shard_i="long", shard_j="long")
    return files.read_json(spark, out, schema).select("shard_i", "shard_j", "name", "counts", "shard_rank")


def category_words_beam(
    items: DataFrame,
    max_len: int = 6,
    beam: int = 1000,
    k: int = settings.TOP_K,
    min_count: int = settings.MIN_COUNT,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Per category, extend the kept words one position at a time, keeping the
    ``beam`` best words of every length.

    Each stage joins at most ``beam`` words per category with at most ``k``
    characters (broadcast), and the cut is a per-category ranking that Spark
    limits map-side before its shuffle, so every stage moves at most
    beam·k rows per category. The kept words are checkpointed between stages so
    the plan does not grow with the length.
    """
    from zilex.operators import frequency as freq

    scoped = items.where(catalog.in_categories(categories))
    positions = tuple(range(2, max_len + 1))
    pos_counts = freq.position_counts_by_category(scoped, positions, categories)
    pos_top = freq.top_k(pos_counts, ["goods_category", "position"], k).where(F.col("counts") >= min_count)
    first = freq.top_k(freq.char_counts_by_category(scoped, categories), ["goods_category"], k)
    current = first.select("goods_category", "name", "counts", F.lit(1).cast("long").alias("name_len"))
    kept = []
    w = Window.partitionBy("goods_category").orderBy(F.col("counts").desc(), F.col("name").asc())
    for n in positions:
        chars = pos_top.where(F.col("position") == n).drop("position")
        cand = words.extend(current, chars)
        current = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= beam).drop("_r")
        current = current.checkpoint()
        kept.append(current)
    result = kept[0]
    for more in kept[1:]:
        result = result.unionByName(more)
    return result.select("goods_category", "name", "counts", "name_len")


def category_words_beam_job(spark: SparkSession, sf_dir: str, max_len: int = 6, beam: int = 1000) -> DataFrame:
    from zilex.session import checkpoint_root

    checkpoint_root(spark)
    items = catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, sf_dir)))
    return category_words_beam(items, max_len, beam)


def top_chars_with_readings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's top characters with their first reading and all readings."""
    from zilex.plans.text_jobs import top_chars_with_readings

    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    return top_chars_with_readings(top_chars_by_category(spark, b), tables.read_readings(spark, sf_dir))


def polyphonic_top_chars_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Global and per-category top characters with two or more readings."""
    b = build_for(spark, sf_dir)
    ensure_snapshot(spark, tables.read_goods(spark, sf_dir), b)
    ensure_frequency(spark, b)
    top = frequency_slice(spark, b, position=0).select("goods_category", "name", "counts")
    readings = tables.read_readings(spark, sf_dir).select(F.col("ch").alias("name"), "readings")
    joined = top.join(F.broadcast(readings), "name")
    return joined.where(F.size("readings") >= 2).select("goods_category", "name", "counts", "readings")


def word_observed_ratio(hits: DataFrame) -> DataFrame:
    """Per category and length: how many synthesized words occur in at least one
    item name of the category, out of all its words."""
    return hits.groupBy("goods_category", F.length("name").cast("long").alias("name_len")).agg(
        F.count(F.lit(1)).alias("words"),
        F.sum((F.col("hits") > 0).cast("long")).alias("observed"),
    ).select("goods_category", "name_len", "words", "observed", (F.col("observed") / F.col("words")).alias("ratio"))


def word_observed_ratio_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The share of each category's candidate words that real item names contain."""
    return word_observed_ratio(observed_word_hits_job(spark, sf_dir))
