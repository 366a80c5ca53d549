"""User profiles, roles, sign-ups and account closures. Email comparison ignores case and accents."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import first_error_message
from tallyhouse.functions.text import fold, is_email
from tallyhouse.operators.verdicts import filter_accepted
from tallyhouse.plans.frames import semi_join, with_columns_once, skew_join, union_all
from tallyhouse.plans.ordered import (
    with_global_row_number,
    with_previous_non_null,
    with_group_row_number,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.requests import parse_account_closures, parse_sign_ups
from tallyhouse.sources.schemas import ROLE_CODES
from tallyhouse.sources.store import Store

# Error messages returned to the caller for a rejected sign-up or closure.
FIELD_MISSING = "Field {} is missing."
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_TAKEN = "Email already exists."
UNKNOWN_USER = "Unknown user."

MIN_PASSWORD_LENGTH = 8

_REQUEST_ORDER = ["ts", "request_id"]


def get_user_profiles(store: Store) -> DataFrame:
    """Return (user_id, forename, surname, email, roles) per user; `roles` lists distinct role names alphabetically."""
    role_names = [
        F.when(F.bool_or(F.col("role_code") == code), name)
        for name, code in sorted(ROLE_CODES.items())
    ]
    roles = (
        store["userrole"]
        .groupBy("user_id")
        .agg(F.array_compact(F.array(*role_names)).alias("roles"))
    )
    users = store["app_user"].withColumnRenamed("id", "user_id")
    return users.join(roles, "user_id", "left").withColumn(
        "roles", F.coalesce("roles", F.array())
    )


def get_users_with_role(store: Store, role: str) -> DataFrame:
    """Return the profiles of users with the given role."""
    if role not in ROLE_CODES:
        raise ValueError(f"Unknown role {role!r}; choose from {', '.join(ROLE_CODES)}.")
    return get_user_profiles(store).filter(F.array_contains("roles", role))


def get_stored_users(store: Store) -> DataFrame:
    """Return (user_id, forename, surname, email, email_key) per stored user; `email_key` is the normalized email."""
    return with_columns_once(
        store["app_user"].withColumnRenamed("id", "user_id"), email_key=fold("email")
    )


def _validate_sign_up_fields(requests: DataFrame) -> DataFrame:
    """Parse sign-ups, adding `email_key` and the error `message` from field-level validation."""
    required = {
        "forename": "forename",
        "surname": "surname",
        "email": "email",
        "password": "password_length",
    }
    message = first_error_message(
        *[
            (F.col(column).isNull(), FIELD_MISSING.format(field))
            for field, column in required.items()
        ],
        (~is_email(F.col("email")), INVALID_EMAIL),
        (F.col("password_length") < MIN_PASSWORD_LENGTH, INVALID_PASSWORD),
    )
    return with_columns_once(
        parse_sign_ups(requests), message=message, email_key=fold("email")
    ).drop("password_length")


def validate_registrations(store: Store, requests: DataFrame) -> DataFrame:
    """Return sign-ups with their error `message`, ignoring closures. A rejected sign-up does not reserve its email."""
    validated = materialize(_validate_sign_up_fields(requests))
    candidates = union_all(
        [
            filter_accepted(validated).select("email_key", *_REQUEST_ORDER),
            get_stored_users(store).select("email_key"),
        ]
    )
    # Stored users take precedence because their ordering columns are null, and nulls sort first.
    email_owners = candidates.groupBy("email_key").agg(
        F.min(F.struct(*_REQUEST_ORDER))["request_id"].alias("holder")
    )
    duplicate_error = F.when(
        ~F.col("holder").eqNullSafe(F.col("request_id")), EMAIL_TAKEN
    )
    joined = skew_join(validated, email_owners, "email_key", "left")
    return joined.withColumn("message", F.coalesce("message", duplicate_error)).drop(
        "holder"
    )


def get_last_user_ids(store: Store) -> dict[str, int]:
    """Return the id high-water marks of both user tables. Jobs that delete users publish them to prevent id reuse."""
    return {name: store.last_id(name) for name in ("app_user", "userrole")}


def assign_user_ids(sign_ups: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """Assign a sequential `user_id` and role `link_id` to accepted sign-ups, continuing from `get_last_user_ids`."""
    new_users = with_global_row_number(
        sign_ups, _REQUEST_ORDER, "user_id", last_ids["app_user"] + 1
    )
    return new_users.withColumn(
        "link_id", F.col("user_id") - last_ids["app_user"] + last_ids["userrole"]
    )


def build_user_inserts(new_users: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to insert, keyed by table name, from the output of `assign_user_ids`."""
    return {
        "app_user": new_users.select(
            F.col("user_id").alias("id"), "forename", "surname", "email"
        ),
        "userrole": new_users.select(
            F.col("link_id").alias("id"), "user_id", "role_code"
        ),
    }


def validate_account_closures(store: Store, requests: DataFrame) -> DataFrame:
    """Return (request_id, message, user_id) for each closure request, ignoring sign-ups.

    If several users share an email, the first closure removes the lowest id, the second removes the
    next, and so on.
    """
    closures = with_columns_once(
        parse_account_closures(requests), email_key=fold("email")
    ).drop("email")
    affected_users = semi_join(get_stored_users(store), closures, "email_key")
    combined = union_all([closures, affected_users.select("email_key", "user_id")])
    ranked = with_group_row_number(
        combined.withColumn("is_user", F.col("user_id").isNotNull()),
        ["email_key", "is_user"],
        [*_REQUEST_ORDER, "user_id"],
        "place",
    )
    users = ranked.filter("is_user").select("email_key", "place", "user_id")
    matched = (
        ranked.filter(~F.col("is_user"))
        .drop("user_id")
        .join(users, ["email_key", "place"], "left")
    )
    return matched.select(
        "request_id",
        F.when(F.col("user_id").isNull(), UNKNOWN_USER).alias("message"),
        "user_id",
    )


def remove_users(store: Store, users_to_remove: DataFrame) -> dict[str, DataFrame]:
    """Return the user and role link tables without the given `user_id`s. Their orders are retained."""
    ids = users_to_remove.select("user_id").dropna()
    return {
        "app_user": store["app_user"].join(ids.toDF("id"), "id", "left_anti"),
        "userrole": store["userrole"]
        .join(ids, "user_id", "left_anti")
        .select("id", "user_id", "role_code"),
    }


def account_requests(requests: DataFrame) -> DataFrame:
    """Union sign-ups and closures, with a `signs_up` flag and the error `message` from field-level validation."""
    closures = with_columns_once(
        parse_account_closures(requests), email_key=fold("email")
    )
    return union_all(
        [
            _validate_sign_up_fields(requests).withColumn("signs_up", F.lit(True)),
            closures.withColumns(
                {
                    "signs_up": F.lit(False),
                    "message": F.when(F.col("email").isNull(), UNKNOWN_USER),
                }
            ),
        ]
    )


def get_remaining_users(
    stored_users: DataFrame, valid_requests: DataFrame
) -> DataFrame:
    """Return the users that remain after applying well-formed `account_requests` to `get_stored_users` rows.

    An email's last closure removes all earlier users, and the first sign-up after it is kept. For an
    email with no closure, its stored users are kept, or its first sign-up if there are none.
    """
    sort_key = F.struct(*_REQUEST_ORDER)
    last_closures = (
        valid_requests.filter(~F.col("signs_up"))
        .groupBy("email_key")
        .agg(F.max(sort_key).alias("closed"))
    )
    # Stored users have null ordering columns, so they sort before every request.
    candidates = skew_join(
        union_all([stored_users, valid_requests.filter("signs_up")]),
        last_closures,
        "email_key",
        "left",
    )
    eligible = candidates.filter(
        F.col("closed").isNull() | (sort_key > F.col("closed"))
    ).drop("closed")
    earliest = eligible.groupBy("email_key").agg(F.min(sort_key).alias("earliest"))
    return (
        skew_join(eligible, earliest, "email_key")
        .filter(sort_key == F.col("earliest"))
        .drop("earliest")
    )


class UserDirectoryMerge:
    """Merge interleaved sign-ups and closures into a store's users. A closure frees its email for a new sign-up."""

    def __init__(self, store: Store, requests: DataFrame):
        self._store = store
        self._requests = requests
        self._ids_before = get_last_user_ids(store)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The `account_requests` with their final validation `message`.

        An email is in use after any well-formed sign-up and free after any closure. Each request is therefore
        validated against the previous well-formed request for its email, or the stored users if there is none.
        """
        is_well_formed = F.col("message").isNull()
        with_prior_state = with_previous_non_null(
            account_requests(self._requests),
            ["email_key"],
            _REQUEST_ORDER,
            in_use=F.when(is_well_formed, F.col("signs_up")),
        )
        stored_emails = (
            get_stored_users(self._store)
            .select("email_key", F.lit(True).alias("stored"))
            .distinct()
        )
        in_use = F.coalesce("in_use", "stored", F.lit(False))
        message = first_error_message(
            (~is_well_formed, F.col("message")),
            (F.col("signs_up") & in_use, EMAIL_TAKEN),
            (~F.col("signs_up") & ~in_use, UNKNOWN_USER),
        )
        validated = skew_join(
            with_prior_state, stored_emails, "email_key", "left"
        ).withColumn("message", message)
        return materialize(validated.drop("in_use", "stored"))

    @cached_property
    def added(self) -> DataFrame:
        """All accepted sign-ups with ids from `assign_user_ids`, including accounts that are later closed."""
        return assign_user_ids(
            filter_accepted(self.verdicts).filter("signs_up"), self._ids_before
        )

    @property
    def last_ids(self) -> dict[str, int]:
        """The id high-water marks of both user tables after the merge."""
        added_count = self.added.count()
        return {
            name: last_id + added_count for name, last_id in self._ids_before.items()
        }

    @property
    def _closures(self) -> DataFrame:
        last_closure = F.max(F.struct(*_REQUEST_ORDER)).alias("closed")
        return (
            filter_accepted(self.verdicts)
            .filter(~F.col("signs_up"))
            .groupBy("email_key")
            .agg(last_closure)
        )

    @property
    def joined(self) -> DataFrame:
        """The users in `added` whose accounts are still open after the merge."""
        with_closure = skew_join(self.added, self._closures, "email_key", "left")
        return with_closure.filter(
            F.col("closed").isNull() | (F.struct(*_REQUEST_ORDER) > F.col("closed"))
        ).drop("closed")

    @property
    def departed(self) -> DataFrame:
        """The `user_id`s of the stored users whose accounts were closed."""
        return skew_join(
            get_stored_users(self._store), self._closures, "email_key", "left_semi"
        ).select("user_id")
