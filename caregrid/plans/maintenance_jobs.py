"""Directory maintenance jobs: folding and applying the change feed,
reference resolution, cascading deletes, term connection and vocabulary
loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.operators import maintenance as M
from caregrid.plans.directory_jobs import load_directory
from caregrid.sources.sinks import RunOutputs
from caregrid.sources.tables import read_table


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "directory_changes")


def latest_change_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Net field values and final state of every changed entity."""
    return M.latest_change_per_target(_changes(spark, root))


def resolve_refs(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Id-or-slug references of change documents resolved to foreign keys;
    unresolved ones are also written as rejects."""
    d = load_directory(spark, root)
    refs = M.resolve_refs(M.reference_items(M.parse_changes(_changes(spark, root))), d)
    out = outputs or RunOutputs(spark, "resolve_refs")
    out.write("refs", refs)
    result = out.read("refs")
    out.write("rejected", result.filter(~F.col("resolved")))
    return result.select("change_id", "field", "position", "resolved_id", "resolved")


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by the feed's deletes, with descendants and links."""
    deletes = _changes(spark, root).filter(F.col("op") == "delete")
    return M.delete_cascade(load_directory(spark, root), deletes)


def connect_or_create_terms(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Amenity links requested by upserts of existing entities, creating
    missing terms; writes the new terms and the rejected items."""
    d = load_directory(spark, root)
    parsed = M.parse_changes(_changes(spark, root))
    items = M.reference_items(parsed).filter(F.col("field") == "amenities")
    existing = (d.orgs.select(F.lit("org").alias("entity"), F.col("id").alias("target_id"))
                .unionByName(d.campuses.select(F.lit("campus").alias("entity"), F.col("id").alias("target_id")))
                .unionByName(d.programs.select(F.lit("program").alias("entity"), F.col("id").alias("target_id"))))
    items = (items.join(existing, ["entity", "target_id"], "left_semi")
             .select(F.col("entity").alias("owner_type"), F.col("target_id").alias("owner_id"),
                     "change_id", "position", "ref_id", "ref_slug"))
    result = M.connect_or_create_terms(d, items)
    out = outputs or RunOutputs(spark, "connect_or_create_terms")
    out.write("new_terms", result["new_terms"])
    out.write("rejected", result["rejected"])
    out.write("links", result["links"])
    return out.read("links").select("owner_type", "owner_id", "kind", "term_slug", "created")


def load_vocabulary(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Load the vocabulary table into an empty one, then again: failing items
    are rejected, one row per key comes out and the second load adds nothing."""
    terms = read_table(spark, root, "vocab_terms")
    first = M.load_vocabulary(terms.limit(0), terms)
    result = M.load_vocabulary(first["table"], terms)
    out = outputs or RunOutputs(spark, "load_vocabulary")
    out.write("rejected", result["rejected"])
    out.write("table", result["table"])
    return out.read("table").select("kind", "slug", "code", "display_name")


def apply_directory_changes(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Apply the change feed to organisations, campuses and programs.

    The new entity and link tables are written to a new location, rejected
    changes are quarantined with a reason, and the summary of every entity
    after all changes is returned.
    """
    result = M.apply_changes(load_directory(spark, root), _changes(spark, root))
    out = outputs or RunOutputs(spark, "apply_directory_changes")
    for name in ("orgs", "campuses", "programs", "links", "rejected", "summary"):
        key = {"orgs": "org", "campuses": "campus", "programs": "program"}.get(name, name)
        out.write(name, result[key])
    return out.read("summary")


def to_wire_payload(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Request bodies of upsert changes with wire field names, containing only the fields each change sets (explicit
    nulls kept). Changes with a field of the wrong type are written apart, with the fields' names."""
    parsed = M.parse_changes(_changes(spark, root)).filter(F.col("parse_ok") & (F.col("op") == "upsert"))
    rendered = M.to_wire_payload(parsed)
    out = outputs or RunOutputs(spark, "to_wire_payload")
    out.write("rejected", rendered.filter(F.col("payload").isNull()).select("change_id", "entity", "target_id", "doc", "bad_fields"))
    return rendered.filter(F.col("payload").isNotNull()).select("change_id", "entity", "target_id", "payload")


def stream_directory_changes(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Land the change feed as a stream (exactly once per change, surviving
    restarts through the checkpoint) and apply it once drained; writes the new
    tables and the quarantine, and returns the per-entity summary."""
    from caregrid.sources.tables import stream_table
    from caregrid.streaming import changes_stream as S
    out = outputs or RunOutputs(spark, "stream_directory_changes")
    source = stream_table(spark, root, "directory_changes", max_files_per_trigger=1)
    S.run_change_stream(spark, source, f"{out.root}/log", f"{out.root}/checkpoint")
    result = S.apply_landed(spark, load_directory(spark, root), f"{out.root}/log")
    for name in ("orgs", "campuses", "programs", "links", "rejected", "summary"):
        key = {"orgs": "org", "campuses": "campus", "programs": "program"}.get(name, name)
        out.write(name, result[key])
    return out.read("summary").select("entity", "id", "slug", "name", "last_seq")


def create_nested(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Create documents of the change feed split into entity, link and
    owned-content rows; rejects are written aside. Returns all of them as one
    long table: ``row_type`` entity, link, review, story, testimonial or
    media, with the columns that row type fills."""
    result = M.create_nested(load_directory(spark, root), _changes(spark, root))
    out = outputs or RunOutputs(spark, "create_nested")
    out.write("rejected", result["rejected"])

    def none(name, typ="string"):
        return F.lit(None).cast(typ).alias(name)

    content_cols = [none("position", "int")] + [none(c, "int" if c == "rating" else "string")
                                                for c in M.OWNED_COLUMNS]
    ents = result["entities"].select(F.lit("entity").alias("row_type"), "change_id", "entity", "id", "parent_id",
                                     "name", "slug", none("kind"), none("term_id", "bigint"), *content_cols)
    links = result["links"].select(F.lit("link").alias("row_type"), "change_id", F.col("owner_type").alias("entity"),
                                   F.col("owner_id").alias("id"), none("parent_id"), none("name"), none("slug"),
                                   "kind", "term_id", *content_cols)
    owned = result["content"].select(F.col("content_type").alias("row_type"), "change_id",
                                     F.col("owner_type").alias("entity"), F.col("owner_id").alias("id"),
                                     none("parent_id"), none("name"), none("slug"), none("kind"),
                                     none("term_id", "bigint"), "position", *M.OWNED_COLUMNS)
    return ents.unionByName(links).unionByName(owned)
