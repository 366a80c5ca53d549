"""Streaming job that loads catalog files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.text import fold
from tallyhouse.operators.catalog_load import CatalogLoad
from tallyhouse.operators.verdicts import filter_rejected
from tallyhouse.plans.key_ranges import build_key_range_filter, cluster_by_key
from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.sources.catalog_files import catalog_feed
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, StreamJob


def _with_name_hash(products: DataFrame) -> DataFrame:
    return products.select(F.xxhash64(fold("name")).alias("name_hash"), "*")


class CatalogLoadStream(StreamJob):
    """Loads uploads in `upload_id` order, validating each batch against the previously published catalog.

    The target stores the last assigned ids and a product name index to avoid scanning the catalog in every batch.
    """

    log = "catalog_upload"
    arrives_by = "upload_id"
    tables = {
        "upload_verdicts": "upload_id bigint, message string, products_added bigint, catalog_size bigint",
        "rejected_uploads": "upload_id bigint, file_name string, message string",
    }

    def prepare(self, release: Release) -> None:
        last_ids = {
            name: self.store.last_id(name) for name in ("product", "productcategory")
        }
        release.copy_state(self.store, own=("product", "category", "productcategory"))
        release.note(catalog_size=self.store["product"].count())
        release.note_last_ids(**last_ids)
        release.replace(
            "product_names",
            cluster_by_key(
                _with_name_hash(self.store["product"].drop("price")), "name_hash"
            ),
        )

    def apply(self, batch: DataFrame, release: Release) -> None:
        previous = release.previous
        feed = catalog_feed(batch)
        incoming_names = _with_name_hash(
            feed.select(F.split_part("line", F.lit(","), F.lit(2)).alias("name"))
        )
        candidate_matches = previous["product_names"].filter(
            build_key_range_filter(incoming_names, "name_hash")
        )
        catalog = previous.with_tables(
            product=candidate_matches,
            productcategory=previous["productcategory"].limit(0),
        )
        additions, verdicts = CatalogLoad(
            catalog, feed, order_by=["upload_id"]
        ).outcome()
        product_count, link_count = verdicts.agg(
            total("products_added"), total("links_added")
        ).first()
        previous_size = previous.notes["catalog_size"]
        last_ids = previous.notes["last_ids"]
        release.note_last_ids(
            product=last_ids["product"] + product_count,
            productcategory=last_ids["productcategory"] + link_count,
        )
        release.append_all(additions).note(catalog_size=previous_size + product_count)
        release.append(
            "product_names",
            cluster_by_key(
                _with_name_hash(additions["product"].drop("price")), "name_hash"
            ),
        )

        running_totals = with_running_sums(
            verdicts, [], ["upload_id"], added_so_far=F.col("products_added")
        )
        catalog_size = (F.col("added_so_far") + previous_size).alias("catalog_size")
        release.append(
            "upload_verdicts",
            running_totals.select(
                "upload_id", "message", "products_added", catalog_size
            ),
        )
        release.append(
            "rejected_uploads",
            filter_rejected(verdicts).select("upload_id", "file_name", "message"),
        )

    def result(self, published: Store) -> DataFrame:
        return published["upload_verdicts"]


def stream_catalog_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Load catalog files as they arrive, validating each against the catalog including earlier uploads."""
    return CatalogLoadStream(open_store(spark, source), target).catch_up(inbox, batches)
