"""Order versions across exports: latest state, history and transitions.

An order (``id_pedido``, compared as cleaned text) is exported again when
its status changes or when a file is re-sent. Its versions are its clean
rows, ordered by the manifest time of their file (files missing from the
manifest count as earliest), then file name, then line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ingest import ORDER_FIELDS
from orderlake.sources.snapshots import make_current, new_folder, publish_snapshot, read_snapshot, snapshot_folder

VERSION_ORDER = ("exported_at", "export_file", "line_no")
CURRENT_COLUMNS = ORDER_FIELDS + ("versions", "exported_at")
MERGED_COLUMNS = ORDER_FIELDS + VERSION_ORDER + ("versions",)


def with_manifest_time(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Clean rows with ``exported_at`` of their file (NULL when unlisted).

    The manifest has one row per file; Spark broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    times = manifest.select("export_file", "exported_at")
    return clean.join(times, "export_file", "left")


def latest_order_state(clean: DataFrame, manifest: DataFrame, fields: Sequence[str] = ORDER_FIELDS[1:]) -> DataFrame:
    """One row per ``id_pedido``: the fields of its last version, its number
    of versions and its file's ``exported_at``.

    ``fields`` names the order fields to carry. Optimisers can't see into the
    struct below, so a job that needs two fields should name them: the others
    are then neither parsed nor shuffled.

    ``max`` over a struct led by the version order picks the last version
    in a single aggregation with map-side partial aggregation, so an order
    with many copies never gathers its rows in one place. NULL
    ``exported_at`` orders first, as unlisted files must.
    """
    rows = with_manifest_time(clean, manifest)
    agg = rows.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct(*VERSION_ORDER, *fields)).alias("last")
    )
    return agg.select("id_pedido", *[F.col("last." + c) for c in fields], "versions", "last.exported_at")


def merge_order_versions(table: DataFrame | None, clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """The current-orders table after a delivery of clean rows: new orders are
    added, and a version replaces the one in ``table`` only if it is newer.

    A table made by this function keeps the place of each order's last version
    (``export_file, line_no``) beside :data:`CURRENT_COLUMNS`, so deliveries may
    come in any order. ``table`` is None before the first one. Write the result to
    a new folder and switch readers over: the old table then survives a failure,
    and a repeated merge starts from it again. Each file is to be merged once,
    because its rows count as versions."""
    rows = with_manifest_time(clean, manifest).select(*MERGED_COLUMNS[:-1], F.lit(1).cast("long").alias("versions"))
    return merge_versions(rows if table is None else rows.unionByName(table.select(*MERGED_COLUMNS)))


def merge_versions(entries: DataFrame) -> DataFrame:
    """One row per order from several with :data:`MERGED_COLUMNS`: its last version,
    and the versions of all of them."""
    rest = [c for c in ORDER_FIELDS if c != "id_pedido"]
    merged = entries.groupBy("id_pedido").agg(
        F.sum("versions").alias("versions"), F.max(F.struct(*VERSION_ORDER, *rest)).alias("last")
    )
    return merged.select("id_pedido", "last.*", "versions").select(*MERGED_COLUMNS)


def merge_delivery(spark: SparkSession, table_path: str, clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Merge the clean rows of a delivery of export files into the stored current-orders
    table at ``table_path``, and return what happened to each order in it: id_pedido,
    action, old_status and new_status.

    action is ``inserted`` for an order that the table didn't have, ``replaced`` if its
    last version now comes from the delivery, else ``kept``. Deliveries may come in any
    order. Each merge is a new snapshot (see :mod:`orderlake.sources.snapshots`) which
    also lists the files merged so far: a merge that stopped leaves the table as it was,
    and one that is repeated changes nothing and returns the same report. Read the table
    with :func:`stored_current_orders`."""
    files = read_snapshot(spark, table_path, "files")
    fresh = clean if files is None else clean.join(files, "export_file", "left_anti")
    if files is not None and fresh.isEmpty():
        number = files.join(clean.select("export_file").distinct(), "export_file", "left_semi").agg(F.max("number")).first()[0]
        return _changes(read_snapshot(spark, table_path, "orders", number or 0), spark)
    rest = [c for c in ORDER_FIELDS if c != "id_pedido"]
    rows = with_manifest_time(fresh, manifest).select(*MERGED_COLUMNS[:-1], F.lit(1).cast("long").alias("versions"), F.lit(True).alias("fresh"))
    stored = read_snapshot(spark, table_path, "orders")
    if stored is not None:
        rows = rows.unionByName(stored.select(*MERGED_COLUMNS, F.lit(False).alias("fresh")))
    merged = rows.groupBy("id_pedido").agg(
        F.sum("versions").alias("versions"),
        F.max(F.struct(*VERSION_ORDER, *rest, "fresh")).alias("last"),
        F.max("fresh").alias("delivered"),
        F.max(~F.col("fresh")).alias("had"),
        F.max(F.when(~F.col("fresh"), F.col("status_entrega"))).alias("old_status"),
    )
    action = F.when(~F.col("had"), "inserted").when(F.col("fresh"), "replaced").otherwise("kept")
    orders = merged.select("id_pedido", "last.*", "versions", "delivered", "had", "old_status").select(
        *MERGED_COLUMNS, F.when(F.col("delivered"), action).alias("action"), "old_status"
    )
    known = fresh.select("export_file").distinct().withColumn("number", F.lit(_next_number(spark, table_path)).cast("long"))
    publish_snapshot(spark, table_path, orders=orders, files=known if files is None else known.unionByName(files))
    return _changes(read_snapshot(spark, table_path, "orders"), spark)


def _next_number(spark: SparkSession, table_path: str) -> int:
    last = snapshot_folder(spark, table_path)
    return last[0] + 1 if last else 1


def _changes(orders: DataFrame | None, spark: SparkSession) -> DataFrame:
    if orders is None:  # the delivery had no rows at all
        return spark.createDataFrame([], "id_pedido string, action string, old_status string, new_status string")
    return orders.where("action is not null").select("id_pedido", "action", "old_status", F.col("status_entrega").alias("new_status"))


def withdraw_files(spark: SparkSession, table_path: str, clean: DataFrame, manifest: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Take faulty export files (``withdrawn``, with export_file) back out of the table that
    :func:`merge_delivery` keeps, and return what happened to each order in them:
    id_pedido, action, old_status and new_status.

    action is ``removed`` for an order that no other file has, ``restored`` if an older
    version takes the place of a withdrawn one, else ``kept``. ``clean`` has the rows of all
    files merged so far, because the table only keeps last versions. The orders of other
    files are carried over as they are. The result is a new snapshot: a withdrawal that
    stopped leaves the table as it was, and a repeated one changes nothing. The files may be
    merged again later."""
    gone = withdrawn.select("export_file").distinct()
    rest = [c for c in ORDER_FIELDS if c != "id_pedido"]
    sound = F.col("gone").isNull()
    rows = with_manifest_time(clean, manifest).join(gone.withColumn("gone", F.lit(True)), "export_file", "left")
    settled = (
        rows.groupBy("id_pedido")
        .agg(
            F.count_if(sound).alias("versions"), F.count_if(~sound).alias("lost"),
            F.max(F.struct(*VERSION_ORDER, "status_entrega", "gone")).alias("before"),
            F.max(F.when(sound, F.struct(*VERSION_ORDER, *rest))).alias("after"),
        )
        .where("lost > 0")
    )
    files = read_snapshot(spark, table_path, "files")
    if files is not None and not files.join(gone, "export_file", "left_semi").isEmpty():
        folder = new_folder()
        settled.write.parquet(f"{table_path}/{folder}/withdrawn")
        settled = spark.read.parquet(f"{table_path}/{folder}/withdrawn")
        others = read_snapshot(spark, table_path, "orders").select(*MERGED_COLUMNS).join(settled, "id_pedido", "left_anti")
        restored = settled.where("after is not null").select("id_pedido", "after.*", "versions").select(*MERGED_COLUMNS)
        others.unionByName(restored).write.parquet(f"{table_path}/{folder}/orders")
        files.join(gone, "export_file", "left_anti").write.parquet(f"{table_path}/{folder}/files")
        make_current(spark, table_path, folder)
    action = F.when(F.col("after").isNull(), "removed").when(F.col("before.gone"), "restored").otherwise("kept")
    return settled.select(
        "id_pedido", action.alias("action"), F.col("before.status_entrega").alias("old_status"), F.col("after.status_entrega").alias("new_status")
    )


def stored_current_orders(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-orders table that :func:`merge_delivery` keeps at ``table_path``."""
    orders = read_snapshot(spark, table_path, "orders")
    return None if orders is None else orders.select(*CURRENT_COLUMNS)


def order_status_history(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every clean row numbered as a version of its order, with the status of
    the version before it. Numbering is range-partitioned (see
    :func:`orderlake.operators.ranking.sequence_within_key`), so an order with
    a huge number of copies is spread over many tasks."""
    from orderlake.operators.ranking import sequence_within_key

    rows = with_manifest_time(clean, manifest).select(
        "id_pedido", "export_file", "line_no", "exported_at", "status_entrega"
    )
    seq = sequence_within_key(rows, "id_pedido", list(VERSION_ORDER), "status_entrega")
    return seq.select(
        "id_pedido",
        F.col("seq").alias("version"),
        "export_file",
        "line_no",
        "exported_at",
        "status_entrega",
        F.col("previous").alias("previous_status"),
    )


def order_status_transitions(history: DataFrame) -> DataFrame:
    """Counts of consecutive-version status pairs, and of orders having each."""
    pairs = history.where(F.col("version") > 1).select(
        F.col("previous_status").alias("from_status"), F.col("status_entrega").alias("to_status"), "id_pedido"
    )
    per_order = pairs.groupBy("from_status", "to_status", "id_pedido").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("orders")
    )


def conflicting_order_versions(clean: DataFrame) -> DataFrame:
    """Orders whose versions disagree on a field other than status.

    A field has two or more values (a NULL counting as one) exactly when its
    minimum and maximum differ, or when it is NULL on some rows but not all.
    That needs only min/max/count in one aggregation with partial
    aggregation, instead of one distinct-count expansion per field. NaN
    equals NaN in Spark's ordering, so it is one value.
    """
    fields = [c for c in ORDER_FIELDS if c not in ("id_pedido", "status_entrega")]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in fields:
        aggs += [F.min(c).alias("lo_" + c), F.max(c).alias("hi_" + c), F.count(c).alias("nn_" + c)]
    per_order = clean.groupBy("id_pedido").agg(*aggs)

    def several(c: str):
        nn = F.col("nn_" + c)
        return (F.col("lo_" + c) != F.col("hi_" + c)) | ((nn > 0) & (nn < F.col("versions")))

    differing = F.array_compact(F.array(*[F.when(several(c), F.lit(c)) for c in sorted(fields)]))
    return (
        per_order.select("id_pedido", "versions", differing.alias("differing_fields"))
        .where(F.size("differing_fields") > 0)
    )
