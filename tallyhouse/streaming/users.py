"""Streaming job that incrementally updates the user directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import users
from tallyhouse.operators.verdicts import filter_accepted
from tallyhouse.plans.frames import semi_join, anti_join
from tallyhouse.plans.key_ranges import build_key_range_filter, cluster_by_key
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.requests import (
    DELETE,
    SIGN_UP_ROLES,
    filter_by_route,
    redact_secrets,
)
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, StreamJob

_MEMBER_COLUMNS = ("email_key", "user_id", "request_id")


def _select_with_email_hash(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.xxhash64("email_key").alias("email_hash"), *columns)


class UserDirectoryStream(StreamJob):
    """Applies sign-ups and account closures to `app_user` and `userrole`, handling out-of-order arrival.

    A late closure can make a previously rejected sign-up valid, so all well-formed requests are retained
    (without passwords) and each email in a batch is re-evaluated from its full history. Remaining users
    keep their IDs. `members` and `member_links` index users and their role links by email.
    """

    log = "api_request"
    arrives_by = "logged_at"
    tables = {
        "account_requests": (
            "email_hash bigint, email_key string, request_id bigint, ts timestamp, signs_up boolean, "
            "role_code int, email string, forename string, surname string"
        )
    }

    def prepare(self, release: Release) -> None:
        stored_users = users.get_stored_users(self.store).withColumn(
            "request_id", F.lit(None).cast("bigint")
        )
        role_links = _select_with_email_hash(
            self.store["userrole"].join(stored_users, "user_id"), "user_id", "id"
        )
        release.copy_state(self.store, own=("app_user", "userrole")).note_last_ids(
            **users.get_last_user_ids(self.store)
        )
        release.replace(
            "members",
            cluster_by_key(
                _select_with_email_hash(stored_users, *_MEMBER_COLUMNS), "email_hash"
            ),
        )
        release.replace("member_links", cluster_by_key(role_links, "email_hash"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return redact_secrets(filter_by_route(stream, DELETE, *SIGN_UP_ROLES))

    def apply(self, batch: DataFrame, release: Release) -> None:
        previous = release.previous
        last_ids = release.previous.notes["last_ids"]
        history = previous["account_requests"]
        incoming = materialize(
            _select_with_email_hash(
                filter_accepted(users.account_requests(batch)), *history.columns[1:]
            )
        )
        key_filter = build_key_range_filter(incoming, "email_hash")
        prior_requests, members = (
            semi_join(df.filter(key_filter), incoming, "email_key")
            for df in (history, previous["members"])
        )
        members = materialize(members)
        # Deleting a pre-existing user is permanent, so only those still in the directory need re-evaluating.
        stored_users = members.filter(F.isnull("request_id"))
        remaining = materialize(
            users.get_remaining_users(
                stored_users, incoming.unionByName(prior_requests).distinct()
            )
        )
        deleted_users = materialize(
            anti_join(anti_join(members, remaining, "user_id"), remaining, "request_id")
        )
        new_users = users.assign_user_ids(
            anti_join(remaining.filter(F.isnull("user_id")), members, "request_id"),
            last_ids,
        )

        inserts = users.build_user_inserts(new_users)
        insert_count = new_users.count()
        release.upsert(
            "app_user",
            inserts["app_user"],
            ["id"],
            removed=deleted_users.withColumnRenamed("user_id", "id"),
        )
        deleted_links = semi_join(
            previous["member_links"].filter(key_filter), deleted_users, "user_id"
        )
        release.upsert("userrole", inserts["userrole"], ["id"], removed=deleted_links)
        release.note_last_ids(
            **{name: last_ids[name] + insert_count for name in inserts}
        )
        release.upsert(
            "members",
            _select_with_email_hash(new_users, *_MEMBER_COLUMNS),
            ["email_hash", "user_id"],
            removed=deleted_users,
        )
        release.append(
            "member_links",
            _select_with_email_hash(new_users, "user_id", "link_id").withColumnRenamed(
                "link_id", "id"
            ),
        )
        release.append("account_requests", incoming.sortWithinPartitions("email_hash"))

    def result(self, published: Store) -> DataFrame:
        stored_id = F.when(F.isnull("request_id"), F.col("user_id")).alias("stored_id")
        roles = F.array_join("roles", "|").alias("roles")
        profiles = users.get_user_profiles(published).join(
            published["members"], "user_id"
        )
        return profiles.select(
            "email", "forename", "surname", "request_id", stored_id, roles
        )


def stream_user_directory(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Incrementally update the user and role link tables from a stream of sign-ups and account closures."""
    return UserDirectoryStream(open_store(spark, source), target).catch_up(
        inbox, batches
    )
