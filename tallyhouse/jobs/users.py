"""Jobs that maintain and query the user directory. No output contains a password."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import users, views
from tallyhouse.operators.verdicts import filter_accepted, filter_rejected
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, open_store


def user_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user with all their role names, as reported at login."""
    return users.get_user_profiles(open_store(spark, source)).withColumn(
        "roles", F.array_join("roles", "|")
    )


def users_with_role(
    spark: SparkSession, source: Source, role: str = "courier"
) -> DataFrame:
    """Return the users who have the given role, each with all their roles."""
    return users.get_users_with_role(open_store(spark, source), role).withColumn(
        "roles", F.array_join("roles", "|")
    )


def lookup_order_users(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the user for each order. Orders are retained after account closure, so some have no match."""
    store = open_store(spark, source)
    return views.lookup(views.orders(store), store["app_user"], "email").select(
        "order_id",
        "email",
        "found",
        F.col("match.id").alias("user_id"),
        "match.forename",
        "match.surname",
    )


def register_users(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate sign-ups and insert the valid ones as customers or couriers."""
    store = open_store(spark, source)
    validated = materialize(users.validate_registrations(store, store["api_request"]))
    new_users = users.assign_user_ids(
        filter_accepted(validated), users.get_last_user_ids(store)
    )
    rejected = filter_rejected(validated).select("request_id", "message")
    release = (
        Release(spark, target)
        .copy_state(store)
        .append_all(users.build_user_inserts(new_users))
    )
    release.replace("rejected_sign_ups", rejected).publish()
    return union_all(
        [rejected, new_users.select("request_id", "user_id", "email", "role_code")]
    )


def delete_users(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Process account closure requests, deleting users and their role links but retaining their orders."""
    store = open_store(spark, source)
    verdicts = materialize(users.validate_account_closures(store, store["api_request"]))
    release = (
        Release(spark, target)
        .copy_state(store)
        .replace_all(users.remove_users(store, verdicts))
    )
    release.publish(last_ids=users.get_last_user_ids(store))
    link_counts = (
        store["userrole"].groupBy("user_id").agg(F.count("*").alias("links_removed"))
    )
    closed = filter_accepted(verdicts).join(link_counts, "user_id", "left")
    return union_all([filter_rejected(verdicts), closed]).fillna(0, "links_removed")


def user_directory_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply sign-ups and closures in time order, so that users can re-register after closing an account."""
    store = open_store(spark, source)
    merge = users.UserDirectoryMerge(store, store["api_request"])
    retained = users.remove_users(store, merge.departed)
    inserts = users.build_user_inserts(merge.joined)
    merged = {name: retained[name].unionByName(inserts[name]) for name in retained}
    Release(spark, target).copy_state(store).replace_all(merged).publish(
        last_ids=merge.last_ids
    )
    retained_users = retained["app_user"].withColumnRenamed("id", "user_id")
    return union_all([retained_users, merge.joined]).select(
        "user_id", "email", "forename", "surname", "request_id"
    )
