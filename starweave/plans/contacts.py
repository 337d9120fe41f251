"""Contacts: system A and B contact dimensions, golden contacts and stitching reports.

Id rules:

* A contact's stitched id is ``D`` plus the key reached by following its
  duplicate-of pointer for at most two hops, over all contacts.
* A system B contact adopts the stitched id of the current system A contact
  its cross-reference names; otherwise it keeps its group id, ``M`` plus its
  master id or ``C`` plus its own number.
* A golden row is a record that represents itself: an A contact whose own
  key gives its stitched id, or a B contact whose group id is its stitched
  id. Two different golden rows for one id reject the golden load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import blank_to_null, non_blank_key, norm_key, prefixed_id
from starweave.operators.identity import connected_components, follow_pointers, left_lookup, walk_pointer_chains
from starweave.operators.quality import KeyGateError
from starweave.plans.catalog import conform, spec
from starweave.session import ensure_checkpoint_dir
from starweave.sinks.warehouse import Warehouse, merge_upsert, publish, run_load
from starweave.sources.tables import Sources

log = logging.getLogger(__name__)

WORK_EMAIL_KIND = "CE"  # e-mail kind of the work address; it is the one with a blank location
REDIRECT_HOPS = 2


# ---- builders ---------------------------------------------------------


def _pointer_lookup(person_contact: DataFrame) -> DataFrame:
    return person_contact.select(
        norm_key("contact_key").alias("contact_key"), non_blank_key("duplicate_of").alias("_ptr")
    )


def work_email(emails: str = "emails") -> F.Column:
    """Address of the work entry (kind CE, location exactly ''), or '' when there is none."""
    work = F.filter(F.col(emails), lambda e: (e["kind"] == F.lit(WORK_EMAIL_KIND)) & (e["location"] == F.lit("")))
    return F.when(F.size(work) > 0, F.try_element_at(work, F.lit(1))["address"]).otherwise(F.lit(""))


def resolve_contact_redirects(person_contact: DataFrame, hops: int = REDIRECT_HOPS) -> DataFrame:
    """Every contact with the key its duplicate pointer lands on after at most ``hops`` hops."""
    lookup = _pointer_lookup(person_contact)
    resolved = follow_pointers(lookup, lookup, "contact_key", "_ptr", hops)
    return resolved.select("contact_key", "resolved_key", "hops")


def build_dim_contact_a(person_contact: DataFrame, hops: int = REDIRECT_HOPS) -> DataFrame:
    """Current system A contacts with work e-mail and stitched id.

    Pointers resolve against all contacts; only current ones (status not
    NULL) are resolved and output, so the filter runs before the joins.
    """
    current = person_contact.filter(F.col("status").isNotNull()).select(
        norm_key("contact_key").alias("contact_key"),
        non_blank_key("duplicate_of").alias("_ptr"),
        norm_key("base_location").alias("base_location"),
        "first_name",
        "last_name",
        "job_code",
        "person_id",
        "status",
        "job_bucket",
        "created",
        work_email().alias("email"),
    )
    resolved = follow_pointers(current, _pointer_lookup(person_contact), "contact_key", "_ptr", hops)
    out = resolved.withColumn("stitched_id", prefixed_id("D", "resolved_key"))
    return conform(out, "dim_contact_a")


def build_dim_contact_b(member_contact: DataFrame, master_person: DataFrame, dim_contact_a: DataFrame) -> DataFrame:
    """System B contacts with master overrides, group id and adopted stitched id.

    A master's value wins unless it is NULL (an empty master value still
    wins). Links are optional and often NULL, so both lookups spread NULL
    keys across partitions.
    """
    masters = master_person.select(
        F.col("master_id").alias("_mid"),
        F.col("first_name").alias("_mfirst"),
        F.col("last_name").alias("_mlast"),
        F.col("email").alias("_memail"),
    )
    m = left_lookup(member_contact, masters, F.col("master_id"), "_mid", F.col("contact_no"))
    m = m.select(
        "contact_no",
        norm_key("provider").alias("provider"),
        norm_key("location_no").alias("location_no"),
        norm_key("xref").alias("xref"),
        F.coalesce("_mfirst", "first_name").alias("first_name"),
        F.coalesce("_mlast", "last_name").alias("last_name"),
        F.coalesce("_memail", "email").alias("email"),
        F.coalesce(prefixed_id("M", "master_id"), prefixed_id("C", "contact_no")).alias("group_id"),
    )
    adopted = dim_contact_a.select(F.col("contact_key").alias("_akey"), F.col("stitched_id").alias("_aid"))
    out = left_lookup(m, adopted, blank_to_null("xref"), "_akey", F.concat(F.lit("\u0000"), F.col("contact_no").cast("string")))
    out = out.withColumn("stitched_id", F.coalesce("_aid", "group_id"))
    return conform(out, "dim_contact_b")


def golden_contact_rows(dim_contact_a: DataFrame, dim_contact_b: DataFrame) -> DataFrame:
    """Distinct (stitched_id, first_name, last_name, email) of self-representing records."""
    cols = ["stitched_id", "first_name", "last_name", "email"]
    a = dim_contact_a.filter(prefixed_id("D", "contact_key") == F.col("stitched_id")).select(*cols)
    b = dim_contact_b.filter(F.col("group_id") == F.col("stitched_id")).select(*cols)
    return a.unionByName(b).distinct()


def golden_contact_conflicts(golden: DataFrame) -> DataFrame:
    """Stitched ids with more than one golden row: the cause of a rejected golden load."""
    return (
        golden.groupBy("stitched_id")
        .agg(F.count(F.lit(1)).alias("golden_rows"), F.countDistinct("email").alias("distinct_emails"))
        .filter(F.col("golden_rows") >= 2)
    )


def contacts_without_golden_row(dim_contact_a: DataFrame, golden: DataFrame) -> DataFrame:
    """Current A contacts whose stitched id has no golden row (chain ends mid-way or off the dimension)."""
    ids = golden.select("stitched_id").distinct()
    return dim_contact_a.join(ids, "stitched_id", "left_anti").select("contact_key", "stitched_id")


def contact_stitch_coverage(dim_contact_b: DataFrame) -> DataFrame:
    """B contacts by how their stitched id was decided: A (adopted), M (master group) or C (own number)."""
    basis = (
        F.when(F.col("stitched_id").startswith("D"), F.lit("A"))
        .when(F.col("stitched_id").startswith("M"), F.lit("M"))
        .when(F.col("stitched_id").startswith("C"), F.lit("C"))
    )
    return dim_contact_b.groupBy(basis.alias("basis")).agg(
        F.count(F.lit(1)).alias("contacts"), F.countDistinct("stitched_id").alias("distinct_ids")
    )


def contact_email_directory(person_contact: DataFrame) -> DataFrame:
    """One row per contact and distinct cleaned e-mail address, with its kinds and a work flag.

    The nested lists are flattened with ``explode`` inside each task; the
    grouping is per contact and address, which stays small per key.
    """
    entries = person_contact.select(norm_key("contact_key").alias("contact_key"), F.explode("emails").alias("e"))
    cleaned = entries.select(
        "contact_key",
        F.lower(F.regexp_replace(F.col("e.address"), r"^\s+|\s+$", "")).alias("address_clean"),
        F.col("e.kind").alias("kind"),
        ((F.col("e.kind") == F.lit(WORK_EMAIL_KIND)) & (F.col("e.location") == F.lit(""))).alias("_work"),
    ).filter(F.col("address_clean").isNotNull() & (F.col("address_clean") != F.lit("")))
    return cleaned.groupBy("contact_key", "address_clean").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.coalesce(F.bool_or(F.coalesce("_work", F.lit(False))), F.lit(False)).alias("is_work"),
    )


def redirect_chain_resolution(person_contact: DataFrame) -> DataFrame:
    """Every contact's pointer chain followed to its end, however long, with cycle detection.

    A pointer is usable when it is not blank and names an existing contact.
    """
    nodes = _pointer_lookup(person_contact)
    keys = nodes.select(F.col("contact_key").alias("_target")).distinct()
    usable = left_lookup(nodes, keys, F.col("_ptr"), "_target", F.concat(F.lit("\u0000"), F.col("contact_key")))
    usable = usable.select("contact_key", F.when(F.col("_target").isNotNull(), F.col("_ptr")).alias("pointer"))
    graph = usable.groupBy("contact_key").agg(F.min("pointer").alias("pointer"))
    walked = walk_pointer_chains(graph.withColumnRenamed("contact_key", "key"), "key", "pointer")
    out = nodes.select("contact_key").join(walked.withColumnRenamed("key", "contact_key"), "contact_key")
    return out.select("contact_key", "terminal_key", "depth", "in_cycle")


def identity_components(person_contact: DataFrame, member_contact: DataFrame, master_person: DataFrame) -> DataFrame:
    """Connected identity clusters over A contacts, B contacts and masters.

    Nodes: ``D`` + contact key (A), ``C`` + contact number (B), ``M`` +
    master id (masters and every non-NULL member master id). Edges: an A
    contact to the contact its pointer names, a B contact to its master, and
    a B contact to the A contact its cross-reference names. Each node gets
    the smallest label in its component.
    """
    a = person_contact.select(norm_key("contact_key").alias("k"), non_blank_key("duplicate_of").alias("p"))
    a_keys = a.select(F.col("k").alias("_t")).distinct()
    nodes = (
        a.select(prefixed_id("D", "k").alias("node"), F.lit("A").alias("kind"))
        .unionByName(member_contact.select(prefixed_id("C", "contact_no").alias("node"), F.lit("B").alias("kind")))
        .unionByName(master_person.select(prefixed_id("M", "master_id").alias("node"), F.lit("M").alias("kind")))
        .unionByName(
            member_contact.filter(F.col("master_id").isNotNull()).select(
                prefixed_id("M", "master_id").alias("node"), F.lit("M").alias("kind")
            )
        )
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    a_edges = a.join(a_keys, a["p"] == a_keys["_t"], "left_semi").select(
        prefixed_id("D", "k").alias("src"), prefixed_id("D", "p").alias("dst")
    )
    m_edges = member_contact.filter(F.col("master_id").isNotNull()).select(
        prefixed_id("C", "contact_no").alias("src"), prefixed_id("M", "master_id").alias("dst")
    )
    x = member_contact.select("contact_no", non_blank_key("xref").alias("x"))
    x_edges = x.join(a_keys, x["x"] == a_keys["_t"], "left_semi").select(
        prefixed_id("C", "contact_no").alias("src"), prefixed_id("D", "x").alias("dst")
    )
    edges = a_edges.unionByName(m_edges).unionByName(x_edges)
    return connected_components(nodes, edges).select("node", "kind", "component")


# ---- jobs over a folder of extracts -------------------------------------


def publish_contacts(wh: Warehouse, src: Sources, raise_errors: bool = True) -> dict[str, object]:
    """Load dim_contact_a, then dim_contact_b from the published A table, then dim_contact."""
    results = {}
    results["dim_contact_a"] = run_load(wh, spec("dim_contact_a"), lambda: build_dim_contact_a(src.person_contact), raise_errors=raise_errors)
    results["dim_contact_b"] = run_load(
        wh,
        spec("dim_contact_b"),
        lambda: build_dim_contact_b(src.member_contact, src.master_person, wh.read("dim_contact_a")),
        raise_errors=raise_errors,
    )
    results["dim_contact"] = run_load(
        wh,
        spec("dim_contact"),
        lambda: golden_contact_rows(wh.read("dim_contact_a"), wh.read("dim_contact_b")),
        raise_errors=False,
    )
    return results


def upsert_golden_contacts(wh: Warehouse, golden: DataFrame) -> DataFrame:
    """Reload the golden contacts in upsert mode and report what became of every stitched id.

    ``outcome`` is ``inserted``, ``replaced`` (also with equal values) or
    ``kept``, for ids that lost their golden row: they stay until a full
    refresh. An id with several golden rows fails the key gate. Then nothing is
    published, the failure is logged, and the rows returned show the merge
    without those ids, which ``golden_contact_conflicts`` lists.
    """
    name = "dim_contact"
    before = wh.spark.read.schema(wh.read(name).schema).parquet(wh.location(name))  # this version stays readable
    with wh.staged(golden, name) as rows:
        result = run_load(wh, spec(name), rows, mode="upsert", raise_errors=False)
        if result.error is not None and not isinstance(result.error, KeyGateError):
            raise result.error
        if result.error is not None:
            log.warning("%d stitched ids have several golden rows; dim_contact stays as it was", result.error.report.duplicate_keys)
            rows = rows.join(golden_contact_conflicts(rows), "stitched_id", "left_anti")
        outcome = F.when(~F.col("_in_source"), "kept").when(F.col("_in_target"), "replaced").otherwise("inserted")
        merged = merge_upsert(before, rows, spec(name).keys).select("stitched_id", "first_name", "last_name", "email", outcome.alias("outcome"))
        ensure_checkpoint_dir(wh.spark)
        merged = merged.checkpoint()
    log.info("golden contacts by outcome: %s", dict(merged.groupBy("outcome").count().collect()))
    return merged


def dim_contact_a_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish dim_contact_a by full refresh into a fresh warehouse and read it back by name."""
    wh = Warehouse.fresh(spark, "dim_contact_a")
    return publish(wh, spec("dim_contact_a"), lambda: build_dim_contact_a(Sources(spark, source_root).person_contact))


def dim_contact_b_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish dim_contact_a, then dim_contact_b against the published A table."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "dim_contact_b")
    run_load(wh, spec("dim_contact_a"), lambda: build_dim_contact_a(src.person_contact))
    return publish(wh, spec("dim_contact_b"), lambda: build_dim_contact_b(src.member_contact, src.master_person, wh.read("dim_contact_a")))


def dim_contact_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the golden contacts; when the gate rejects them, return the rejected set unpublished."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "dim_contact")
    results = publish_contacts(wh, src)
    if results["dim_contact"].status == "Success":
        return wh.read("dim_contact")
    return golden_contact_rows(wh.read("dim_contact_a"), wh.read("dim_contact_b"))


def _contact_dims(spark: SparkSession, source_root: str) -> tuple[DataFrame, DataFrame]:
    src = Sources(spark, source_root)
    a = build_dim_contact_a(src.person_contact)
    b = build_dim_contact_b(src.member_contact, src.master_person, a)
    return a, b


def contact_redirect_resolution_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every system A contact with the key its duplicate pointer reaches in at most two hops."""
    return resolve_contact_redirects(Sources(spark, source_root).person_contact)


def golden_contact_conflicts_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Stitched contact ids with more than one distinct golden row, which reject the golden load."""
    a, b = _contact_dims(spark, source_root)
    return golden_contact_conflicts(golden_contact_rows(a, b))


def contacts_without_golden_row_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Current system A contacts whose stitched id has no golden row."""
    a, b = _contact_dims(spark, source_root)
    return contacts_without_golden_row(a, golden_contact_rows(a, b))


def contact_stitch_coverage_job(spark: SparkSession, source_root: str) -> DataFrame:
    """System B contacts counted by how their stitched id was decided."""
    _, b = _contact_dims(spark, source_root)
    return contact_stitch_coverage(b)


def contact_email_directory_job(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per system A contact and distinct cleaned e-mail address."""
    return contact_email_directory(Sources(spark, source_root).person_contact)


def redirect_chain_full_resolution_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every contact's pointer chain followed to its end, with cycles detected."""
    return redirect_chain_resolution(Sources(spark, source_root).person_contact)


def identity_components_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Connected identity clusters over both systems' contacts and the master records."""
    src = Sources(spark, source_root)
    return identity_components(src.person_contact, src.member_contact, src.master_person)


def published_table_catalog_read_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish dim_contact_a twice by full refresh and resolve it by name through the catalog."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "catalog_read")
    for _ in range(2):
        run_load(wh, spec("dim_contact_a"), lambda: build_dim_contact_a(src.person_contact))
    return spark.table(wh.qualified("dim_contact_a"))
