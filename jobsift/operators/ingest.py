"""Adding staged batches to the posting store.

A batch is cleaned on its own, length-checked, and rows whose id is already
stored (in any category) are dropped; stored rows are never updated, so the
first stored sighting of a posting wins forever and replaying a batch adds
nothing.

Running many batches in landing order is computed set-wise: every batch is
cleaned independently (one ``groupBy`` over all of them), and a posting is
added by the earliest batch in which it is valid, unless the initial store
holds it.  That equals ingesting the batches one after the other, without a
driver-side loop over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.operators import cleaning
from jobsift.session import reliable_checkpoint

REJECT_REASONS = ["duplicate", "missing_field", "bad_time", "bad_link", "too_long", "already_stored"]


def new_postings(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Rows whose job_ID occurs nowhere in the store (any category).

    Only the store's id column is read; the anti join shuffles on job_ID.
    """
    return candidates.join(store.select("job_ID"), "job_ID", "left_anti")


def ingest_batch(raw_batch: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Cleaned, length-checked rows of one staged batch that are not yet stored."""
    storable = cleaning.storable_postings(raw_batch.select(*schema.POSTING_COLUMNS), now)
    return new_postings(storable, store).select(*schema.POSTING_COLUMNS)


def storable_by_batch(raw: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Every batch cleaned on its own: ``batch_id`` + nine store columns."""
    return cleaning.storable_postings(raw.select("batch_id", *schema.POSTING_COLUMNS), now,
                                      partition_cols=["batch_id"])


def batch_order(raw: DataFrame) -> DataFrame:
    """``batch_id`` with its landing position: smallest landed_at, then batch_id."""
    firsts = raw.groupBy("batch_id").agg(F.min("landed_at").alias("first_landed"))
    return firsts.withColumn("batch_seq", F.struct("first_landed", "batch_id"))


def backfill(raw: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Rows each batch adds when batches are ingested in landing order, each
    against the store as left by the ones before it: nine store columns and
    the ``batch_id`` that added the posting."""
    valid = new_postings(storable_by_batch(raw, now), store)
    ordered = valid.join(batch_order(raw).select("batch_id", "batch_seq"), "batch_id")
    first = ordered.groupBy("job_ID").agg(
        F.min(F.struct("batch_seq", *[c for c in schema.POSTING_COLUMNS[1:]], "batch_id")).alias("_f"))
    return first.select("job_ID", *[F.col(f"_f.{c}").alias(c) for c in schema.POSTING_COLUMNS[1:]],
                        F.col("_f.batch_id").alias("batch_id"))


def per_batch_new_rows(raw: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Each batch ingested alone against the store as given: ``batch_id`` +
    the nine columns of the rows it would insert."""
    return new_postings(storable_by_batch(raw, now), store)


def ingest_report(raw: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Per batch ingested alone: ``inserted`` and the store ``total`` after it."""
    store_rows = store.count()
    inserted = per_batch_new_rows(raw, store, now).groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    batches = raw.select("batch_id").distinct()
    return (batches.join(inserted, "batch_id", "left")
            .select("batch_id", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))
            .withColumn("total", F.col("inserted") + F.lit(store_rows)))


def _row_hash():
    """256 bits of a row's nine columns; equal rows share them, NULLs included."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in schema.POSTING_COLUMNS)), 256)


def counted_rejects(raw: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """The different staged rows ingest would not store, with the first rule each
    fails and how many copies it stands for (``rejected``).

    Exact copies are counted rather than kept one by one: within each batch
    the distinct rows carry their multiplicity; the dedup survivor's group
    gives one survivor and ``n - 1`` duplicates, other groups ``n``
    duplicates.  The survivor goes through the row rules in ingest order.
    """
    cols = schema.POSTING_COLUMNS
    counted = (raw.groupBy("batch_id", _row_hash().alias("_row"))
               .agg(F.first(F.struct(*cols)).alias("_first"), F.count(F.lit(1)).alias("_n")).select("batch_id", "_row", "_first.*", "_n"))
    counted = reliable_checkpoint(counted)
    survivors = (cleaning.dedup_postings(counted.select("batch_id", *cols), ["batch_id"])
                 .select("batch_id", _row_hash().alias("_row"), F.lit(True).alias("_survivor")))
    marked = counted.join(survivors, ["batch_id", "_row"], "left").withColumn("_survivor", F.coalesce("_survivor", F.lit(False)))

    # Reasons for a survivor, in the order ingest applies its rules.
    cleaned = (marked.transform(cleaning.fill_defaults)
               .transform(cleaning.normalize_columns)
               .transform(cleaning.strip_salary_currency)
               .withColumn("_raw_time", F.col("timeScraped"))
               .transform(lambda d: cleaning.default_timestamp(d, now)))
    stored_ids = store.select(F.col("job_ID").alias("_stored_id")).distinct()
    # Rows without an id can never match the store; keeping them out of the
    # join stops a large NULL-id group from landing in one shuffle partition.
    with_id = cleaned.filter(F.col("job_ID").isNotNull()) \
        .join(stored_ids, F.col("job_ID") == F.col("_stored_id"), "left")
    without_id = cleaned.filter(F.col("job_ID").isNull()).withColumn("_stored_id", F.lit(None).cast("string"))
    checked = with_id.unionByName(without_id)
    raw_missing = cleaning.missing_required()
    reason = (F.when(raw_missing, F.lit("missing_field"))
              .when(F.col("timeScraped").isNull(), F.lit("bad_time"))
              .when(cleaning.bad_link(), F.lit("bad_link"))
              .when(~cleaning.within_max_lengths(), F.lit("too_long"))
              .when(F.col("_stored_id").isNotNull(), F.lit("already_stored")))
    with_reason = checked.select("batch_id", "job_ID", F.col("_raw_time").alias("timeScraped"),
                                 "_n", "_survivor", reason.alias("_reason"))
    duplicates = F.when(F.col("_survivor"), F.col("_n") - 1).otherwise(F.col("_n"))
    return (with_reason.select("batch_id", "job_ID", "timeScraped", F.lit("duplicate").alias("reason"), duplicates.alias("rejected"))
            .unionByName(with_reason.filter("_survivor and _reason is not null")
                         .select("batch_id", "job_ID", "timeScraped", F.col("_reason").alias("reason"), F.lit(1).cast("long").alias("rejected")))
            .filter("rejected > 0"))


def quarantine_rejects(raw: DataFrame, store: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Every staged row ingest would not store, with the first rule it fails; each
    exact copy is a row."""
    rejects = counted_rejects(raw, store, now)
    return rejects.select("batch_id", "job_ID", "reason", "timeScraped", F.explode(F.sequence(F.lit(1), F.col("rejected"))).alias("_copy")).drop("_copy")


def rejection_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per batch and reason, from :func:`counted_rejects`."""
    return rejects.groupBy("batch_id", "reason").agg(F.sum("rejected").alias("rejected"))


def quality_audit(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row count, repeated ids and missing required fields, per stage."""
    def audit(df: DataFrame, stage: str) -> DataFrame:
        per_id = (df.filter(F.col("job_ID").isNotNull()).groupBy("job_ID").count()
                  .agg(F.count_if(F.col("count") > 1).alias("repeated_ids")))
        totals = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("job_ID").isNull()).alias("null_ids"),
            F.count_if(F.col("job_title").isNull()).alias("null_titles"),
            F.count_if(F.col("job_link").isNull()).alias("null_links"),
            F.count_if(F.col("company").isNull()).alias("null_companies"),
        )
        # Both sides hold exactly one row: a join on a literal stage key.
        return (totals.withColumn("stage", F.lit(stage))
                .join(per_id.withColumn("stage", F.lit(stage)), "stage")
                .select("stage", "rows", "repeated_ids", "null_ids", "null_titles",
                        "null_links", "null_companies"))
    return audit(raw, "raw").unionByName(audit(cleaned, "clean"))


def union_postings(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Store and new postings stacked by column name (UNION ALL) with ``source``."""
    cols = schema.POSTING_COLUMNS
    return (store.select(*cols).withColumn("source", F.lit("store"))
            .unionByName(new_rows.select(*cols).withColumn("source", F.lit("new"))))


def first_seen_valid(raw: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Rows valid on their own (row rules and length limits, no dedup)."""
    return cleaning.clean_rows(raw, now).transform(cleaning.enforce_max_lengths)


def ingest_into_store(store, raw_batch: DataFrame, now: str = schema.DEFAULT_NOW, batch_id: int | None = None):
    """Ingest one staged batch into a :class:`~jobsift.sources.store.PostingStore`.

    The new rows are materialised, counted with the store (before writing)
    and appended; the counts go to the store's report table under
    ``batch_id``.  Returns the materialised rows and the report; running the
    same batch again inserts nothing.
    """
    new_rows = ingest_batch(raw_batch, store.read(), now)
    return store.ingest(new_rows, "ingest-batch", batch_id)


def backfill_store(store, raw: DataFrame, now: str = schema.DEFAULT_NOW):
    """Ingest every staged batch into ``store`` in landing order.

    The rows each batch adds are computed set-wise (:func:`backfill`) and
    written once, in a folder for each batch.  The folders are then appended in
    landing order, so the store always holds a prefix of the batch sequence.  Returns
    the added rows (with ``batch_id``) and ``(batch_id, inserted, total)`` in
    landing order, which the store's report table keeps.
    """
    added, folders = store.stage_by_batch(backfill(raw, store.read(), now))
    total = store.read().count()
    counts = {r["batch_id"]: r["n"] for r in
              added.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = [r["batch_id"] for r in
             batch_order(raw).orderBy("first_landed", "batch_id").select("batch_id").collect()]
    report = []
    for batch_id in order:
        inserted = counts.get(batch_id, 0)
        if inserted:
            store.append_staged(folders, batch_id)
        total += inserted
        report.append((batch_id, inserted, total))
    store.report(report)
    return added, report
